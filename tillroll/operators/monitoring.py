"""Drift and model-quality monitoring between a baseline and a current slice.

The scored customer table is split by a global order (first 70% by customer id
as text are the baseline).  Columns are unpivoted to a long table
``(column, side, value)`` so every statistic is one grouped aggregation over
all monitored columns at once.  Distribution distances need running counts
over sorted values; those come from ``running_totals``, which never gathers a
column into one task.  Only the final tail probabilities (a handful of numbers
per column) are evaluated in Python, on executors, with a vectorised UDF.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import scalar_row
from pyspark.sql import types as T

from tillroll.functions.ranking import exact_percentiles, global_row_number, running_totals
from tillroll.operators.metrics import performance_by_side
from tillroll.session import ship_package

# Columns never watched for drift: labels, cluster ids and the three scores.
EXCLUDED_COLUMNS = ["Churned", "ChurnLabel", "Cluster", "R_Score", "F_Score", "M_Score"]

# Statistical tests are used up to this many baseline rows, distances beyond.
SMALL_BASELINE_ROWS = 1000
TEST_P_VALUE = 0.05
DISTANCE_THRESHOLD = 0.1
FEW_VALUES = 5


def monitored_columns(df: DataFrame) -> list[tuple[str, int]]:
    """Numeric columns (integer or floating) other than labels, cluster ids and scores."""
    out = []
    for i, f in enumerate(df.schema.fields, start=1):
        numeric = isinstance(f.dataType, (T.IntegralType, T.FractionalType))
        if numeric and f.name not in EXCLUDED_COLUMNS:
            out.append((f.name, i))
    return out


def monitored_columns_table(df: DataFrame) -> DataFrame:
    rows = monitored_columns(df)
    return df.sparkSession.createDataFrame(rows, "column string, position int")


def reference_current_split(
    customers: DataFrame, fraction: float = 0.7, order_by: str = "CustomerID"
) -> DataFrame:
    """Add ``side``: the first floor(fraction × n) rows by ``order_by`` are 'reference'.

    Ties are broken by every remaining column, so the split is reproducible.
    The global order comes from a range-partitioned rank, not a single task.
    """
    rest = [c for c in customers.columns if c != order_by]
    order = [F.col(order_by).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]
    ranked = global_row_number(customers, order, "_pos")
    n = customers.agg(F.count(F.lit(1)).alias("_n"))
    return ranked.withColumns(scalar_row(n)).withColumn(
        "side",
        F.when(F.col("_pos") <= F.floor(F.col("_n") * F.lit(fraction)), "reference").otherwise("current"),
    ).drop("_pos", "_n")


def long_values(split: DataFrame, columns: list[str]) -> DataFrame:
    """(column, side, value) for every non-null monitored value."""
    stacked = split.select(
        "side",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_e"),
    ).select("_e.column", "side", "_e.value")
    return stacked.filter(F.col("value").isNotNull())


def _norm_sf(z):
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _ks_p(d: float, n1: float, n2: float) -> float:
    """Asymptotic two-sample Kolmogorov–Smirnov p-value (Kolmogorov series)."""
    if n1 <= 0 or n2 <= 0:
        return float("nan")
    en = math.sqrt(n1 * n2 / (n1 + n2))
    lam = (en + 0.12 + 0.11 / en) * d
    if lam < 1e-3:
        return 1.0
    total = 0.0
    for j in range(1, 101):
        term = 2.0 * (-1) ** (j - 1) * math.exp(-2.0 * j * j * lam * lam)
        total += term
        if abs(term) < 1e-12:
            break
    return min(max(total, 0.0), 1.0)


def _chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution (regularised incomplete gamma)."""
    if dof <= 0:
        return float("nan")
    if math.isinf(x):
        return 0.0
    a, z = dof / 2.0, x / 2.0
    if z <= 0:
        return 1.0
    if z < a + 1:
        term = total = 1.0 / a
        k = a
        for _ in range(1000):
            k += 1
            term *= z / k
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        lower = total * math.exp(-z + a * math.log(z) - math.lgamma(a))
        return max(0.0, 1.0 - lower)
    # continued fraction for the upper tail
    b = z + 1 - a
    c = 1e300
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-z + a * math.log(z) - math.lgamma(a)) * h


@F.pandas_udf(T.DoubleType())
def _p_value(method: pd.Series, stat: pd.Series, n1: pd.Series, n2: pd.Series, dof: pd.Series) -> pd.Series:
    out = []
    for m, s, a, b, k in zip(method, stat, n1, n2, dof):
        if m == "ks":
            out.append(_ks_p(float(s), float(a), float(b)))
        elif m == "chisquare":
            out.append(_chi2_sf(float(s), int(k)))
        elif m == "z":
            out.append(2.0 * _norm_sf(abs(float(s))) if np.isfinite(s) else 1.0)
        else:
            out.append(float("nan"))
    return pd.Series(out, dtype="float64")


def drift_statistics(long: DataFrame) -> DataFrame:
    """Per column: sizes, KS D, Wasserstein distance, JS distance, chi-square, z and counts."""
    counts = long.groupBy("column", "value").agg(
        F.count_if(F.col("side") == "reference").alias("_r"),
        F.count_if(F.col("side") == "current").alias("_c"),
    )
    sizes = counts.groupBy("column").agg(
        F.sum("_r").alias("n_ref"), F.sum("_c").alias("n_cur"),
        F.count_if(F.col("_r") > 0).alias("ref_values"), F.count(F.lit(1)).alias("all_values"),
        F.min("value").alias("_v0"),
    )
    cum = running_totals(counts, "column", "value", ["_r", "_c"]).join(F.broadcast(sizes), "column")
    def div(a, b):
        return F.try_divide(a.cast("double"), b.cast("double"))

    fr = div(F.col("cum__r"), F.col("n_ref"))
    fc = div(F.col("cum__c"), F.col("n_cur"))
    p = div(F.col("_r"), F.col("n_ref"))
    q = div(F.col("_c"), F.col("n_cur"))
    m = (p + q) / 2
    exp = div(F.col("_r") * F.col("n_cur"), F.col("n_ref"))

    def xlogy(a, b):
        return F.when(a > 0, a * F.log(a / b)).otherwise(F.lit(0.0))

    per_col = cum.groupBy("column", "n_ref", "n_cur", "ref_values", "all_values", "_v0").agg(
        F.max(F.abs(fr - fc)).alias("ks_d"),
        F.sum(F.abs(fr - fc) * F.coalesce(F.col("next_value") - F.col("value"), F.lit(0.0))).alias("w1"),
        F.sqrt(F.greatest(F.lit(0.0), 0.5 * F.sum(xlogy(p, m)) + 0.5 * F.sum(xlogy(q, m)))).alias("js"),
        F.sum(F.when(exp > 0, (F.col("_c") - exp) * (F.col("_c") - exp) / exp)
              .when(F.col("_c") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))).alias("chi2"),
        F.max(F.when(F.col("value") == F.col("_v0"), F.col("_r"))).alias("_r0"),
        F.max(F.when(F.col("value") == F.col("_v0"), F.col("_c"))).alias("_c0"),
    )
    spread = long.filter(F.col("side") == "reference").groupBy("column").agg(
        F.stddev_pop("value").alias("ref_std")
    )
    pooled = div(F.col("_r0") + F.col("_c0"), F.col("n_ref") + F.col("n_cur"))
    z = div(
        div(F.col("_r0"), F.col("n_ref")) - div(F.col("_c0"), F.col("n_cur")),
        F.sqrt(pooled * (1 - pooled) * (div(F.lit(1), F.col("n_ref")) + div(F.lit(1), F.col("n_cur")))),
    )
    return per_col.join(spread, "column", "left").withColumn(
        "z", F.when((pooled > 0) & (pooled < 1), z).otherwise(F.lit(0.0))
    )


def drift_decisions(stats: DataFrame, binary_columns: list[str] = ()) -> DataFrame:
    """Pick the method per column, compute its statistic and the drift flag."""
    small = F.col("n_ref") <= SMALL_BASELINE_ROWS
    binary = (F.col("all_values") <= 2) | F.col("column").isin(list(binary_columns) or ["__none__"])
    few = F.col("ref_values") <= FEW_VALUES
    method = (
        F.when(small & binary, "z")
        .when(small & few, "chisquare")
        .when(small, "ks")
        .when(few, "jensenshannon")
        .otherwise("wasserstein")
    )
    with_m = stats.withColumn("method", method)
    test_stat = (
        F.when(F.col("method") == "ks", F.col("ks_d"))
        .when(F.col("method") == "chisquare", F.col("chi2"))
        .otherwise(F.col("z"))
    )
    pval = _p_value(F.col("method"), test_stat, F.col("n_ref").cast("double"), F.col("n_cur").cast("double"),
                    (F.col("all_values") - 1).cast("double"))
    statistic = (
        F.when(F.col("method") == "wasserstein",
               F.when(F.col("ref_std") > 0, F.try_divide(F.col("w1"), F.col("ref_std"))).otherwise(F.col("w1")))
        .when(F.col("method") == "jensenshannon", F.col("js"))
        .otherwise(pval)
    )
    is_test = F.col("method").isin("ks", "chisquare", "z")
    return with_m.withColumn("statistic", statistic).withColumn(
        "drifted",
        F.when(is_test, F.col("statistic") < TEST_P_VALUE).otherwise(F.col("statistic") >= DISTANCE_THRESHOLD),
    )


def data_drift(split: DataFrame, columns: list[str]) -> DataFrame:
    """Per monitored column: method, statistic, drift flag, drifted share and data-set flag."""
    ship_package(split.sparkSession)
    decided = drift_decisions(drift_statistics(long_values(split, columns)))
    share = decided.agg(F.avg(F.col("drifted").cast("double")).alias("share"))
    return decided.withColumns(scalar_row(share)).select(
        "column", "method", "statistic", "drifted", "share", (F.col("share") >= 0.5).alias("dataset_drift")
    )


def data_quality_profile(split: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and side: rows, missing, distinct, moments, quartiles, extremes, mode.

    The quartiles and the mode come from one row per distinct value, so no task holds
    a whole column.
    """
    stacked = split.select(
        "side",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_e"),
    ).select(F.concat_ws("/", "side", "_e.column").alias("_group"), "_e.column", "side", "_e.value")
    moments = stacked.groupBy("_group", "column", "side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_distinct("value").alias("distinct"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    by_value = stacked.filter(F.col("value").isNotNull()).groupBy("_group", "value").agg(F.count(F.lit(1)).alias("_n"))
    # Of equally common values, the smallest.
    common = by_value.groupBy("_group").agg(F.max(F.struct("_n", (-F.col("value")).alias("_minus"))).alias("_most"))
    quartiles = exact_percentiles(stacked, "_group", "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return moments.join(common, "_group", "left").join(quartiles, "_group", "left").select(
        "column", "side", "rows", "missing", "distinct", "mean", "std", "min", "p25", "p50", "p75", "max",
        (-F.col("_most._minus")).alias("most_common"),
    )


def target_drift(split: DataFrame, columns: list[str], label: str = "Churned") -> DataFrame:
    """Label drift (binary rule) plus each side's correlation of the label with every column."""
    if label not in split.columns:
        return split.sparkSession.createDataFrame(
            [], "column string, side string, statistic double, drifted boolean, corr double"
        )
    label_long = split.select(
        F.lit(label).alias("column"), "side", F.col(label).cast("double").alias("value")
    ).filter(F.col("value").isNotNull())
    ship_package(split.sparkSession)
    decided = drift_decisions(drift_statistics(label_long), [label])
    label_row = decided.select(
        "column", F.lit(None).cast("string").alias("side"), "statistic", "drifted",
        F.lit(None).cast("double").alias("corr"),
    )
    others = [c for c in columns if c != label]
    stacked = split.select(
        "side", F.col(label).cast("double").alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in others])).alias("_e"),
    ).select("_e.column", "side", "_y", "_e.value").filter(F.col("_y").isNotNull() & F.col("value").isNotNull())
    corr = stacked.groupBy("column", "side").agg(
        F.corr("_y", "value").alias("_r"), F.stddev_pop("_y").alias("_sy"), F.stddev_pop("value").alias("_sx")
    ).select(
        "column", "side", F.lit(None).cast("double").alias("statistic"), F.lit(None).cast("boolean").alias("drifted"),
        F.when((F.col("_sy") > 0) & (F.col("_sx") > 0), F.col("_r")).alias("corr"),
    )
    return label_row.unionByName(corr)


def classification_performance(split: DataFrame) -> DataFrame:
    return performance_by_side(split, "Churned", "ChurnProb", 0.5, "side")


def drift_report(customers: DataFrame, fraction: float = 0.7) -> dict[str, DataFrame]:
    """All four monitoring tables for one split of the scored customer table."""
    cols = [c for c, _ in monitored_columns(customers)]
    split = reference_current_split(customers, fraction)
    out = {
        "data_drift": data_drift(split, cols),
        "data_quality": data_quality_profile(split, cols),
        "target_drift": target_drift(split, cols),
    }
    if "ChurnProb" in customers.columns:
        out["classification_performance"] = classification_performance(split)
    return out


# --- metric history ------------------------------------------------------------

# Targets of the tracked metrics: (metric, comparison, bound).
METRIC_TARGETS = [("auc_roc", ">=", 0.80), ("mape", "<=", 15.0), ("silhouette", ">=", 0.35)]


def meets_target(metric: str = "metric", value: str = "value"):
    m, v = F.col(metric), F.col(value)
    expr = None
    for name, op, bound in METRIC_TARGETS:
        test = (v >= bound) if op == ">=" else (v <= bound)
        expr = (F.when(m == name, test) if expr is None else expr.when(m == name, test))
    return expr.otherwise(F.lit(True))


def metric_targets(flat: DataFrame) -> DataFrame:
    return flat.withColumn("meets_target", meets_target())
