"""Models that look back from a cutoff, on the stored tables and on made-up customers."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import churn, metrics, rfm
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def then_and_now(spark, folder):
    clean = jobs.clean_transactions(spark, folder)
    latest = clean.agg(F.max("InvoiceDate")).first()[0]
    return clean, latest, *rfm.metrics_then_and_now(clean, 90)


def test_metrics_at_the_cutoff_use_earlier_lines_only(then_and_now):
    clean, latest, then, now = then_and_now
    lines = clean.select("CustomerID", "Invoice", "InvoiceDate").toPandas()
    cutoff = np.datetime64(latest) - np.timedelta64(89, "D")
    early, late = lines[lines.InvoiceDate < cutoff], lines[lines.InvoiceDate >= cutoff]
    got = then.toPandas().set_index("CustomerID")
    assert got.Frequency.to_dict() == early.groupby("CustomerID").Invoice.nunique().to_dict()
    days = (cutoff - early.groupby("CustomerID").InvoiceDate.max()).dt.days
    assert got.Recency.to_dict() == days.to_dict()
    got = now.toPandas().set_index("CustomerID")
    since = late.groupby("CustomerID").Invoice.nunique()
    assert got.invoices_since.to_dict() == {c: since.get(c, 0) for c in lines.CustomerID.unique()}
    assert set(got.index[got.known]) == set(early.CustomerID)


def test_new_customers_get_the_nearest_saved_center(spark, folder, then_and_now):
    _, _, then, now = then_and_now
    rows = jobs.score_new_customers(spark, folder).toPandas()
    assert set(rows.CustomerID) == {r.CustomerID for r in now.select("CustomerID").collect()}
    centers = {r.Cluster: (r.ClusterLabel, tuple(r.center)) for r in rows.itertuples()}
    assert all(centers[r.Cluster] == (r.ClusterLabel, tuple(r.center)) for r in rows.itertuples())
    points = rows[["z_recency", "z_frequency", "z_monetary"]].to_numpy()
    own = ((points - np.array(rows.center.tolist())) ** 2).sum(axis=1)
    for _, center in centers.values():
        assert (own <= ((points - np.array(center)) ** 2).sum(axis=1) + 1e-9).all()
    scaler = metrics.feature_scaler(then).first()
    recency = {r.CustomerID: r.Recency for r in now.collect()}
    z = [(recency[c] - scaler.mean_z_recency) / scaler.deviation_z_recency for c in rows.CustomerID]
    assert np.allclose(z, rows.z_recency)


def test_next_period_model_ranks_customers_by_what_they_did_later(spark):
    rng = np.random.default_rng(5)
    recency = rng.integers(0, 300, 1500)
    stayed_away = rng.random(1500) < recency / 300
    rows = [(f"c{i}", int(r), int(f), float(f * 20)) for i, (r, f) in enumerate(zip(recency, rng.integers(1, 9, 1500)))]
    then = spark.createDataFrame(rows, "CustomerID string, Recency bigint, Frequency bigint, Monetary double")
    now = spark.createDataFrame([(f"c{i}", 0 if s else 2) for i, s in enumerate(stayed_away)], "CustomerID string, invoices_since int")
    known, _ = churn.train_next_period(then, now)
    test = known.filter("split = 'test'").join(then, "CustomerID").cache()
    assert test.count() == 300
    model, plain = (metrics.roc_auc(test, "churned", c).first()[0] for c in ("CutoffProb", "Recency"))
    assert model >= plain - 0.03 > 0.7


def test_churn_of_the_next_period_covers_every_customer(spark, folder, then_and_now):
    _, _, then, now = then_and_now
    rows = jobs.churn_next_90_days(spark, folder).toPandas()
    assert len(rows) == now.count() and rows.CustomerID.is_unique
    assert rows.ChurnProb.between(0, 1).all()
    assert rows.CutoffProb.notna().sum() == rows.churned.notna().sum() == then.count()
