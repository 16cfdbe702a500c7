"""Model quality measures computed as Spark aggregations.

AUC, the classification report, MAPE and the silhouette are computed from
the scored rows with built-in aggregates; no scores are collected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import scalar_row
from pyspark.sql import types as T

from tillroll.session import ship_package

from tillroll.functions.ranking import running_totals


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def roc_auc(scored: DataFrame, label: str = "Churned", score: str = "ChurnProb") -> DataFrame:
    """One row: the probability that a positive outscores a negative, ties counting one half.

    Rows are counted per distinct score; running negative counts over the
    sorted scores come from ``running_totals`` (range-partitioned), so the
    number of distinct scores is not limited by one task.  Null when a class
    is absent.
    """
    rows = scored.filter(_col(score).isNotNull() & _col(label).isNotNull())
    per_score = rows.groupBy(F.lit("all").alias("_g"), _col(score).cast("double").alias("_s")).agg(
        F.count_if(_col(label) == 1).alias("_pos"),
        F.count_if(_col(label) != 1).alias("_neg"),
    )
    cum = running_totals(per_score, "_g", "_s", ["_neg"])
    return cum.agg(
        F.try_divide(
            F.sum(F.col("_pos") * (F.col("cum__neg") - F.col("_neg") * 0.5)),
            (F.sum("_pos") * F.sum("_neg")).cast("double"),
        ).alias("auc")
    ).select(F.when(F.col("auc").isNotNull() & ~F.isnan("auc"), F.col("auc")).alias("auc"))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def confusion_counts(scored: DataFrame, label: str, score: str, threshold: float, by=()) -> DataFrame:
    pred = (_col(score) >= threshold).cast("int")
    truth = _col(label)
    return scored.filter(_col(score).isNotNull()).groupBy(*by).agg(
        F.count_if((pred == 1) & (truth == 1)).alias("tp"),
        F.count_if((pred == 1) & (truth != 1)).alias("fp"),
        F.count_if((pred == 0) & (truth != 1)).alias("tn"),
        F.count_if((pred == 0) & (truth == 1)).alias("fn"),
    )


def classification_report(
    scored: DataFrame, label: str = "Churned", score: str = "ChurnProb", threshold: float = 0.5
) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    c = confusion_counts(scored, label, score, threshold)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    acc = _ratio(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f.cast("double").alias("f1"), s.cast("bigint").alias("support"),
        )

    rows = [
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, n), _ratio(r0 * s0 + r1 * s1, n),
            _ratio(f1_0 * s0 + f1_1 * s1, n), n),
    ]
    return c.select(F.inline(F.array(*rows)))


def performance_by_side(
    scored: DataFrame, label: str = "Churned", score: str = "ChurnProb", threshold: float = 0.5,
    side: str = "side",
) -> DataFrame:
    """Confusion matrix, accuracy, precision, recall and F1 (positive class 1) per side."""
    c = confusion_counts(scored, label, score, threshold, by=[side])
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    p, r = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return c.select(
        side, "tp", "fp", "tn", "fn",
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        p.alias("precision"), r.alias("recall"), _f1(p, r).alias("f1"),
    )


def mape(rows: DataFrame, actual: str, predicted: str, by=()) -> DataFrame:
    """100 × mean |(actual − predicted) / actual| over rows with both values and actual ≠ 0."""
    usable = _col(actual).isNotNull() & _col(predicted).isNotNull() & (_col(actual) != 0)
    err = F.abs((_col(actual) - _col(predicted)) / _col(actual))
    return rows.groupBy(*by).agg(
        (F.avg(F.when(usable, err)) * 100).alias("mape"),
        F.count_if(usable).alias("n"),
    )


# --- clustering quality ---------------------------------------------------------

Z_COLUMNS = ["z_recency", "z_log_frequency", "z_log_monetary"]


def _unscaled() -> dict[str, Column]:
    return {
        "z_recency": F.col("Recency").cast("double"),
        "z_log_frequency": F.log1p(F.col("Frequency").cast("double")),
        "z_log_monetary": F.log1p(F.col("Monetary").cast("double")),
    }


def feature_scaler(customers: DataFrame) -> DataFrame:
    """One row: mean and population deviation of each clustering feature."""
    return customers.agg(
        *[F.avg(x).alias(f"mean_{z}") for z, x in _unscaled().items()],
        *[F.stddev_pop(x).alias(f"deviation_{z}") for z, x in _unscaled().items()],
    )


def cluster_features(customers: DataFrame, scaler: DataFrame | None = None) -> DataFrame:
    """Recency, ln(1+Frequency), ln(1+Monetary) as z-scores; a constant feature becomes 0.

    The means and deviations are those of ``scaler``, by default of the rows themselves.
    """
    of = scalar_row(feature_scaler(customers) if scaler is None else scaler)
    return customers.withColumns({
        z: F.when(of[f"deviation_{z}"] > 0, (x - of[f"mean_{z}"]) / of[f"deviation_{z}"]).otherwise(F.lit(0.0))
        for z, x in _unscaled().items()
    })


def _silhouette_scores(anchors: pd.DataFrame, ref_x: np.ndarray, ref_c: np.ndarray) -> np.ndarray:
    x = anchors[Z_COLUMNS].to_numpy(dtype=float)
    c = anchors["_cluster"].to_numpy()
    labels = np.unique(ref_c)
    d = np.sqrt(((x[:, None, :] - ref_x[None, :, :]) ** 2).sum(axis=2))
    sums = np.stack([d[:, ref_c == k].sum(axis=1) for k in labels], axis=1)
    counts = np.array([(ref_c == k).sum() for k in labels], dtype=float)
    own = np.searchsorted(labels, c)
    own_count = counts[own] - 1.0
    a = np.where(own_count > 0, sums[np.arange(len(c)), own] / np.maximum(own_count, 1.0), 0.0)
    mean_other = sums / counts[None, :]
    mean_other[np.arange(len(c)), own] = np.inf
    b = mean_other.min(axis=1)
    s = np.where(own_count > 0, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0)
    return s


def silhouette(
    features: DataFrame, cluster: str = "Cluster", sample_size: int = 3000, seed: int = 42
) -> DataFrame:
    """One row: mean Euclidean silhouette, null with fewer than two clusters.

    Computed on a seeded uniform sample of at most ``sample_size`` rows (the
    whole table when smaller).  The sample is a distributed top-k of a hash
    key and is broadcast as a small matrix; each task scores its share of the
    sampled points against it in vectorised NumPy, so no pair of rows is ever
    materialised as a Spark row.
    """
    spark = features.sparkSession
    ship_package(spark)
    cols = [F.col(c).cast("double").alias(c) for c in Z_COLUMNS]
    keyed = features.select(
        *cols, F.col(cluster).alias("_cluster"),
        F.xxhash64(F.lit(seed), *[F.col(c) for c in features.columns]).alias("_k"),
    )
    sample = keyed.orderBy("_k").limit(sample_size)
    pdf = sample.toPandas()
    if pdf["_cluster"].nunique() < 2:
        return spark.createDataFrame([(None,)], "silhouette double")
    ref_x = pdf[Z_COLUMNS].to_numpy(dtype=float)
    ref_c = pdf["_cluster"].to_numpy()
    bx = spark.sparkContext.broadcast((ref_x, ref_c))

    def score(batches):
        rx, rc = bx.value
        for b in batches:
            for start in range(0, len(b), 256):
                chunk = b.iloc[start:start + 256]
                yield pd.DataFrame({"s": _silhouette_scores(chunk, rx, rc)})

    anchors = spark.createDataFrame(pdf.drop(columns=["_k"])).repartition(
        max(1, min(64, len(pdf) // 500 + 1))
    )
    scores = anchors.mapInPandas(score, T.StructType([T.StructField("s", T.DoubleType())]))
    return scores.agg(F.avg("s").alias("silhouette"))


def label_clusters(customers: DataFrame, cluster: str = "Cluster") -> DataFrame:
    """Name clusters by mean Monetary, richest first; beyond six, 'Segment r'."""
    means = customers.groupBy(cluster).agg(F.avg("Monetary").alias("avg_monetary"))
    w = Window.orderBy(F.col("avg_monetary").desc(), F.col(cluster).asc())
    names = F.array(*[F.lit(x) for x in CLUSTER_NAMES])
    rank = F.row_number().over(w)
    return means.select(
        F.col(cluster).cast("int").alias(cluster),
        "avg_monetary",
        F.when(rank <= len(CLUSTER_NAMES), F.element_at(names, rank.cast("int")))
        .otherwise(F.concat(F.lit("Segment "), rank.cast("string")))
        .alias("ClusterLabel"),
    )


# Cluster names by mean spend, richest first.
CLUSTER_NAMES = [
    "Champions", "Loyal Customers", "Potential Loyalists", "At-Risk Customers", "Hibernating",
    "Lost Customers",
]


def cluster_summary(clustered: DataFrame) -> DataFrame:
    """Size and mean R/F/M (1 place) per cluster label, richest first."""
    return clustered.groupBy("ClusterLabel").agg(
        F.count(F.lit(1)).alias("Count"),
        F.rint(F.avg(F.col("Recency").cast("double")) * 10) / 10,
        F.rint(F.avg(F.col("Frequency").cast("double")) * 10) / 10,
        F.rint(F.avg("Monetary") * 10) / 10,
    ).toDF("ClusterLabel", "Count", "Avg_Recency", "Avg_Frequency", "Avg_Monetary").orderBy(
        F.col("Avg_Monetary").desc(), "ClusterLabel"
    )
