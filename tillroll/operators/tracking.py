"""Tracked model metrics: this run's AUC, MAPE and silhouette, checked against targets.

Each metric is a one-row aggregation; a metric that cannot be computed (one
churn class only, no usable forecast day, one cluster) yields no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import round_half_even
from tillroll.operators import metrics, monitoring, reports


def _metric(df: DataFrame, model: str, metric: str, value_col: str, places: int) -> DataFrame:
    return df.filter(F.col(value_col).isNotNull()).select(
        F.lit(model).alias("model"), F.lit(metric).alias("metric"),
        round_half_even(value_col, places).alias("value"),
    )


def tracked_auc(customers: DataFrame) -> DataFrame:
    return _metric(metrics.roc_auc(customers), "churn_xgboost", "auc_roc", "auc", 4)


def tracked_mape(forecast_rows: DataFrame, series: str = "TOTAL") -> DataFrame:
    rows = reports.valid_forecast_rows(forecast_rows).filter(
        (F.col("series") == series) & (F.col("type") == "actual")
    )
    return _metric(metrics.mape(rows, "y_actual", "yhat"), "forecasting", "mape", "mape", 2)


def tracked_silhouette(customers: DataFrame, sample_size: int = 3000) -> DataFrame:
    feats = metrics.cluster_features(customers)
    return _metric(metrics.silhouette(feats, "Cluster", sample_size), "segmentation_kmeans", "silhouette",
                   "silhouette", 4)


def current_metrics(customers: DataFrame, forecast_rows: DataFrame) -> DataFrame:
    """This run's computable metrics as (model, metric, value) rows."""
    return (
        tracked_auc(customers)
        .unionByName(tracked_mape(forecast_rows))
        .unionByName(tracked_silhouette(customers))
    )
