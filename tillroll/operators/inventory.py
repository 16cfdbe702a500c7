"""Inventory planning per product: demand statistics, reorder points, risk tiers, metadata.

Daily demand is a partial aggregate keyed by (product, day); the per-product
statistics are a second aggregation over that much smaller table.  Tier cut
points are one-row frames joined by broadcast.
"""

from __future__ import annotations

import logging
import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import money_sum, round_half_even, round_whole, scalar_row
from tillroll.functions.ranking import exact_percentiles

log = logging.getLogger(__name__)

LEAD_TIME_DAYS = 7
SERVICE_LEVEL = 0.95


def z_score(service_level: float = SERVICE_LEVEL) -> float:
    """Standard normal quantile of the service level (1.6448536… at 0.95)."""
    return NormalDist().inv_cdf(service_level)


def sku_demand_stats(clean: DataFrame) -> DataFrame:
    """Mean, sample std (0 for one day), max of daily units over selling days; totals."""
    daily = clean.groupBy("StockCode", "Date").agg(F.sum("Quantity").alias("_q"))
    return daily.groupBy("StockCode").agg(
        round_half_even(F.avg(F.col("_q").cast("double")), 2).alias("avg_daily_demand"),
        round_half_even(F.coalesce(F.stddev_samp(F.col("_q").cast("double")), F.lit(0.0)), 2).alias(
            "std_daily_demand"
        ),
        round_half_even(F.max("_q").cast("double"), 2).alias("max_daily_demand"),
        F.sum("_q").cast("bigint").alias("total_sold"),
        F.count(F.lit(1)).cast("bigint").alias("days_with_sales"),
    )


def reorder_columns(
    lead_time: int = LEAD_TIME_DAYS, service_level: float = SERVICE_LEVEL
) -> dict[str, Column]:
    z = z_score(service_level)
    safety = round_whole(F.lit(z) * F.col("std_daily_demand") * F.lit(math.sqrt(lead_time)))
    lead = round_whole(F.col("avg_daily_demand") * F.lit(float(lead_time)))
    return {"safety_stock": safety, "lead_time_demand": lead, "reorder_point": safety + lead}


def reorder_points(
    stats: DataFrame, lead_time: int = LEAD_TIME_DAYS, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Safety stock and lead-time demand, each rounded half to even, and their sum."""
    return stats.withColumns(reorder_columns(lead_time, service_level))


def _tier(value: Column, high: Column, mid: Column) -> Column:
    return F.when(value >= high, "High").when(value >= mid, "Medium").otherwise("Low")


def demand_cuts(stats: DataFrame) -> DataFrame:
    """One row: exact 75th and 50th percentiles of mean daily demand, interpolated."""
    demand = stats.select(F.lit(0).alias("_all"), "avg_daily_demand")
    return exact_percentiles(demand, "_all", "avg_daily_demand", {"_p75": 0.75, "_p50": 0.5}).drop("_all")


def inventory_risk_tiers(stats: DataFrame) -> DataFrame:
    """High at or above the 75th percentile of mean demand, Medium at or above the median."""
    cuts = demand_cuts(stats)
    return stats.withColumns(scalar_row(cuts)).withColumn(
        "risk_tier", _tier(F.col("avg_daily_demand"), F.col("_p75"), F.col("_p50"))
    ).drop("_p75", "_p50")


def approx_demand_tiers(stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Tiers from approximate percentiles, for product counts too large for exact ones.

    ``percentile_approx`` keeps a bounded sketch per partition; with the
    default accuracy the rank error is at most 1/10,000 of the product count.
    """
    cuts = stats.agg(
        F.percentile_approx("avg_daily_demand", [0.75, 0.5], accuracy).alias("_c")
    ).select(F.col("_c")[0].alias("cut75"), F.col("_c")[1].alias("cut50"))
    return stats.withColumns(scalar_row(cuts)).select(
        "StockCode",
        "avg_daily_demand",
        _tier(F.col("avg_daily_demand"), F.col("cut75"), F.col("cut50")).alias("risk_tier"),
        "cut75",
        "cut50",
    )


def sku_metadata(clean: DataFrame) -> DataFrame:
    """First description by (InvoiceDate, Invoice, Description), main country, revenue."""
    first = F.min_by(
        "Description",
        F.when(
            F.col("Description").isNotNull(),
            F.struct(F.col("InvoiceDate"), F.col("Invoice"), F.col("Description")),
        ),
    )
    main = clean.groupBy("StockCode").agg(
        first.alias("Description"),
        round_half_even(money_sum("TotalPrice"), 2).alias("total_revenue"),
    )
    country = (
        clean.filter(F.col("Country").isNotNull())
        .groupBy(F.col("StockCode").alias("_code"), "Country")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .groupBy("_code")
        .agg(
            F.min_by("Country", F.struct((-F.col("_lines")).alias("a"), F.col("Country").alias("b")))
            .alias("primary_country")
        )
    )
    # Lines without a code are one group, which has a country too.
    return main.join(country, F.col("StockCode").eqNullSafe(F.col("_code")), "left").select(
        "StockCode", "Description", "primary_country", "total_revenue"
    )


INVENTORY_COLUMNS = [
    "StockCode", "avg_daily_demand", "std_daily_demand", "max_daily_demand", "total_sold",
    "days_with_sales", "safety_stock", "lead_time_demand", "reorder_point", "risk_tier",
    "Description", "primary_country", "total_revenue",
]


def inventory_table(
    clean: DataFrame,
    lead_time: int = LEAD_TIME_DAYS,
    service_level: float = SERVICE_LEVEL,
    exact_tiers: bool = True,
) -> DataFrame:
    """Demand statistics, reorder points, tiers and metadata per product.

    ``exact_tiers=False`` takes the tier cuts from approximate percentiles, for
    product counts too large for the exact ones.
    """
    stats = reorder_points(sku_demand_stats(clean), lead_time, service_level)
    if exact_tiers:
        tiered = inventory_risk_tiers(stats)
    else:
        tiers = approx_demand_tiers(stats).select("StockCode", "risk_tier")
        tiered = stats.join(tiers, "StockCode")
    facts = sku_metadata(clean).withColumnRenamed("StockCode", "_code")
    return tiered.join(facts, F.col("StockCode").eqNullSafe(F.col("_code")), "left").select(*INVENTORY_COLUMNS)


def sorted_for_publishing(inventory: DataFrame) -> DataFrame:
    """Tier text ascending (High, Low, Medium), then revenue descending, then code."""
    return inventory.orderBy("risk_tier", F.col("total_revenue").desc(), "StockCode")


def inventory_tier_summary(inventory: DataFrame) -> DataFrame:
    """Products, mean and max reorder point per tier, plus an all-tiers row (tier null)."""
    return inventory.rollup("risk_tier").agg(
        F.count(F.lit(1)).alias("skus"),
        F.avg(F.col("reorder_point").cast("double")).alias("avg_reorder_point"),
        F.max("reorder_point").cast("bigint").alias("max_reorder_point"),
    )


def reorder_point_backtest(
    clean: DataFrame, points: DataFrame, lead_time: int = LEAD_TIME_DAYS, target: float = SERVICE_LEVEL
) -> DataFrame:
    """How often each product's reorder point would have covered the demand of a lead time.

    Every run of ``lead_time`` days between a product's first and last selling day is
    tried.  The units of a run change only where a selling day enters or leaves it, so
    runs between two such changes are counted together and quiet days need no rows.
    """
    daily = clean.groupBy("StockCode", "Date").agg(F.sum("Quantity").alias("_q"))
    bounds = daily.groupBy("StockCode").agg(F.min("Date").alias("_lo"), F.max("Date").alias("_hi"))
    bounds = bounds.withColumn("_runs", F.greatest(F.lit(0), F.date_diff("_hi", "_lo") + 2 - lead_time).cast("bigint"))
    bounds = bounds.join(
        points.select(F.col("StockCode").alias("_code"), "reorder_point"), F.col("StockCode").eqNullSafe(F.col("_code"))
    ).drop("_code")
    first = F.greatest(F.lit(0), F.date_diff("_d", "_lo") + 1 - lead_time)
    changes = daily.select(F.col("StockCode").alias("_code"), F.col("Date").alias("_d"), "_q").join(
        bounds, F.col("_code").eqNullSafe(F.col("StockCode"))
    ).select(
        "StockCode", "reorder_point", "_runs",
        F.inline(F.array(
            F.struct(first.alias("_at"), F.col("_q").alias("_change")),
            F.struct((F.date_diff("_d", "_lo") + 1).alias("_at"), (-F.col("_q")).alias("_change")),
        )),
    )
    in_order = Window.partitionBy("StockCode").orderBy("_at")
    steps = (
        changes.groupBy("StockCode", "reorder_point", "_runs", "_at").agg(F.sum("_change").alias("_change"))
        .withColumn("_units", F.sum("_change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_until", F.least("_runs", F.coalesce(F.lead("_at").over(in_order), F.col("_runs"))))
        .withColumn("_n", F.greatest(F.lit(0), F.col("_until") - F.col("_at")))
    )
    level = F.try_divide(F.col("covered_windows"), F.col("windows"))
    return steps.groupBy("StockCode", "reorder_point", F.col("_runs").alias("windows")).agg(
        F.coalesce(F.sum(F.when(F.col("_units") <= F.col("reorder_point"), F.col("_n"))), F.lit(0)).alias("covered_windows"),
        F.max(F.when(F.col("_n") > 0, F.col("_units"))).alias("max_window_units"),
    ).select(
        "StockCode", "reorder_point", "windows", "covered_windows", "max_window_units",
        level.alias("service_level"), (level >= target).cast("int").alias("meets_target"),
    )


def log_tiers(inventory: DataFrame) -> None:
    for row in inventory_tier_summary(inventory).orderBy("risk_tier").collect():
        log.info("tier %s: %s products, mean reorder point %.1f, max %s", row.risk_tier, row.skus,
                 row.avg_reorder_point or 0.0, row.max_reorder_point)
