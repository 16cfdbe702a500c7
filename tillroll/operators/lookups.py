"""Lookups over the saved tables: churn by customer, forecast horizon, segment and risk lists.

These are the batch forms of point queries: a table of requests is joined to
the saved table, so a million lookups cost one join, not a million scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import round_half_even, scalar_row, strip_ws
from tillroll.operators.reports import valid_forecast_rows

CHURN_THRESHOLD_DAYS = 90

# Sort choices of the inventory risk query and the columns they sort by.
INVENTORY_SORTS = {"demand": "avg_daily_demand", "reorder": "reorder_point", "revenue": "total_revenue"}


def normalised_customer_id(c):
    """Trimmed id without one trailing '.0', so '17850.0' and ' 17850' both match '17850'."""
    return F.regexp_replace(strip_ws(c), r"\.0$", "")


def churn_lookup(
    customers: DataFrame, requests: DataFrame, threshold: int = CHURN_THRESHOLD_DAYS
) -> DataFrame:
    """Churn probability, label, segment, R/F/M and risk band per requested id.

    ``requests`` has one column ``customer_id``.  A request matching several
    saved rows (a re-scored customer) gives one row per match; an unknown id
    gives one row with ``found`` false.
    """
    req = requests.select(F.col("customer_id"), strip_ws("customer_id").alias("_key"))
    saved = customers.select(
        normalised_customer_id(F.col("CustomerID")).alias("_key"),
        "ChurnProb", "ChurnLabel", "Segment", "Recency", "Frequency", "Monetary",
    )
    joined = req.join(saved, "_key", "left")
    # A matched row always has Frequency (never null in the saved table).
    found = F.col("Frequency").isNotNull()
    fallback = F.when(F.col("Recency") >= threshold, F.lit(1.0)).otherwise(F.lit(0.0))
    prob = round_half_even(F.coalesce(F.col("ChurnProb"), fallback), 4)
    out = joined.select(
        "customer_id",
        found.alias("found"),
        F.when(found, prob).alias("churn_prob"),
        F.when(found, F.coalesce(F.col("ChurnLabel"), (prob >= 0.5).cast("int"))).cast("int").alias("churn_label"),
        F.when(found, F.coalesce(F.col("Segment"), F.lit("Unknown"))).alias("segment"),
        F.col("Recency").alias("recency_days"),
        F.col("Frequency").alias("frequency"),
        round_half_even("Monetary", 2).alias("monetary"),
        F.when(found, F.when(prob >= 0.8, "High").when(prob >= 0.5, "Medium").otherwise("Low")).alias("risk_level"),
    )
    return out


def forecast_horizon(forecast_rows: DataFrame, days: int = 30) -> DataFrame:
    """Per series, the first ``days`` forecast days floored at 0, with their mean and total."""
    if not 1 <= days <= 90:
        raise ValueError("days must be between 1 and 90")
    rows = valid_forecast_rows(forecast_rows).filter(F.col("type") == "forecast")
    w = Window.partitionBy("series").orderBy("ds", "yhat", "yhat_lower", "yhat_upper")
    kept = rows.withColumn("_k", F.row_number().over(w)).filter(F.col("_k") <= days)

    def floor0(c):
        return F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c))

    per = Window.partitionBy("series")
    return kept.select(
        "series", "ds",
        round_half_even(floor0("yhat"), 2).alias("forecast"),
        round_half_even(floor0("yhat_lower"), 2).alias("lower_ci"),
        round_half_even(floor0("yhat_upper"), 2).alias("upper_ci"),
        round_half_even(F.avg(floor0("yhat")).over(per), 2).alias("avg_daily"),
        round_half_even(F.sum(floor0("yhat")).over(per), 2).alias("total"),
        F.lit(days).cast("int").alias("horizon_days"),
    )


def list_segment_customers(customers: DataFrame, segment: str | None = None, limit: int = 100) -> DataFrame:
    """Customers of one segment (case-insensitive) or all, first ``limit`` by id."""
    if not 1 <= limit <= 5000:
        raise ValueError("limit must be between 1 and 5000")
    src = customers
    if segment is not None:
        src = src.filter(F.lower(F.col("Segment")) == F.lit(segment.lower()))
    order = [F.col("CustomerID").asc(), F.col("Recency").asc(), F.col("Frequency").asc(),
             F.col("Monetary").asc(), F.col("ChurnProb").asc_nulls_first()]
    top = src.orderBy(*order).limit(limit)
    names = customers.filter(F.col("Segment").isNotNull()).agg(
        F.sort_array(F.collect_set("Segment")).alias("segments")
    )
    rows = top.select(
        F.col("CustomerID").alias("customer_id"),
        F.coalesce(F.col("Segment"), F.lit("Unknown")).alias("segment"),
        F.col("Recency").alias("recency"),
        F.col("Frequency").alias("frequency"),
        round_half_even("Monetary", 2).alias("monetary"),
        F.col("RFM_Total").alias("rfm_total"),
        round_half_even("ChurnProb", 4).alias("churn_prob"),
    )
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return rows.withColumns(scalar_row(total) | scalar_row(names))


def inventory_risk_query(
    inventory: DataFrame, tier: str | None = None, sort: str = "demand", limit: int = 50
) -> DataFrame:
    """Products of one tier or all, sorted descending, first ``limit``, with overall counts."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    key = INVENTORY_SORTS.get(sort, "avg_daily_demand")
    src = inventory
    if tier is not None:
        src = src.filter(F.lower(F.col("risk_tier")) == F.lit(tier.lower()))
    top = src.orderBy(F.col(key).desc_nulls_last(), F.col("StockCode").asc()).limit(limit)
    rows = top.select(
        F.col("StockCode").alias("sku"),
        F.col("Description").alias("description"),
        round_half_even("avg_daily_demand", 2).alias("avg_daily_demand"),
        "safety_stock", "reorder_point",
        F.col("total_sold").cast("double").alias("total_sold"),
        "risk_tier",
        round_half_even("total_revenue", 2).alias("total_revenue"),
    )
    counts = inventory.agg(
        F.count(F.lit(1)).alias("total_skus"),
        F.count_if(F.col("risk_tier") == "High").alias("high_risk_count"),
    )
    returned = rows.agg(F.count(F.lit(1)).alias("filtered_count"))
    return rows.withColumns(scalar_row(counts) | scalar_row(returned))
