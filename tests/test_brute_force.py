"""Jobs without an SQL statement checked against direct NumPy computations."""

import math
import os

import numpy as np
import pytest

from tillroll.functions.ranking import exact_percentiles
from tillroll.operators import clustering, metrics, monitoring
from tillroll.plans import jobs


def _split_frame(spark, path):
    split, cols = jobs._split(spark, path)
    return split.toPandas(), cols


def test_drift_statistics_match_direct_formulas(spark, data_root):
    path = os.path.join(data_root, "odd")
    split, cols = jobs._split(spark, path)
    stats = {r.column: r for r in monitoring.drift_statistics(monitoring.long_values(split, cols)).collect()}
    pdf = split.toPandas()
    for col in cols:
        ref = pdf.loc[pdf.side == "reference", col].dropna().to_numpy(dtype=float)
        cur = pdf.loc[pdf.side == "current", col].dropna().to_numpy(dtype=float)
        values = np.union1d(ref, cur)
        f_ref = np.searchsorted(np.sort(ref), values, side="right") / len(ref)
        f_cur = np.searchsorted(np.sort(cur), values, side="right") / len(cur)
        ks = np.max(np.abs(f_ref - f_cur))
        w1 = np.sum(np.abs(f_ref - f_cur)[:-1] * np.diff(values))
        p = np.array([(ref == v).sum() for v in values]) / len(ref)
        q = np.array([(cur == v).sum() for v in values]) / len(cur)
        m = (p + q) / 2
        js = math.sqrt(0.5 * np.sum(np.where(p > 0, p * np.log(np.where(p > 0, p, 1) / m), 0))
                       + 0.5 * np.sum(np.where(q > 0, q * np.log(np.where(q > 0, q, 1) / m), 0)))
        row = stats[col]
        assert row.ks_d == pytest.approx(ks, abs=1e-12)
        assert row.w1 == pytest.approx(w1, rel=1e-9, abs=1e-9)
        assert row.js == pytest.approx(js, abs=1e-9)
        assert row.ref_std == pytest.approx(ref.std(), rel=1e-9)


def test_tail_probabilities():
    assert monitoring._chi2_sf(3.0, 2) == pytest.approx(math.exp(-1.5), rel=1e-9)
    assert monitoring._chi2_sf(5.0, 4) == pytest.approx(math.exp(-2.5) * (1 + 2.5), rel=1e-9)
    assert monitoring._chi2_sf(2.0, 1) == pytest.approx(math.erfc(1.0), rel=1e-9)
    # Kolmogorov distribution: P(K > 1.36) is about 0.049
    assert monitoring._ks_p(1.36 / math.sqrt(10_000 / 2), 10_000, 10_000) == pytest.approx(0.049, abs=0.003)


def _kmeans_numpy(x, k, seed, iters=300):
    rng = np.random.default_rng(seed)
    centres = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d = np.min(((x[:, None, :] - np.array(centres)[None]) ** 2).sum(2), axis=1)
        centres.append(x[rng.choice(len(x), p=d / d.sum())])
    c = np.array(centres)
    for _ in range(iters):
        lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(2), axis=1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(2), axis=1)
    return float(((x - c[lab]) ** 2).sum())


def test_kmeans_inertia_close_to_independent_best(spark, data_root):
    path = os.path.join(data_root, "odd")
    feats = metrics.cluster_features(jobs._customers(spark, path))
    out, model = clustering.kmeans_clusters(feats, k=6, starts=10)
    x = out.select(*metrics.Z_COLUMNS).toPandas().to_numpy(dtype=float)
    labels = out.select("Cluster").toPandas()["Cluster"].to_numpy()
    centres = np.array([x[labels == j].mean(0) for j in np.unique(labels)])
    ours = float(sum(((x[labels == j] - centres[i]) ** 2).sum() for i, j in enumerate(np.unique(labels))))
    best = min(_kmeans_numpy(x, 6, s) for s in range(10))
    assert ours <= best * 1.01
    d = ((x[:, None, :] - centres[None]) ** 2).sum(2)
    own = d[np.arange(len(x)), np.searchsorted(np.unique(labels), labels)]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_exact_percentiles_interpolate_per_group(spark):
    values = {"a": [5.0, 1.0, 1.0, 2.0, 9.0, 9.0], "b": [3.5], "c": [0.0, -1.0, 4.0, 4.0]}
    rows = [(g, v) for g, vs in values.items() for v in vs] + [("a", None)]
    cuts = exact_percentiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", {"low": 0.3, "mid": 0.5, "top": 1.0})
    found = {r.g: (r.low, r.mid, r.top) for r in cuts.collect()}
    assert found == {g: pytest.approx(tuple(np.quantile(vs, [0.3, 0.5, 1.0]))) for g, vs in values.items()}
