"""Report queries: headline figures, filters, rankings and histograms.

Sales reports read the cleaned lines, filtered first by a set of years and an
optional country (the filter is pushed into the scan; on a Year-partitioned
cleaned table it prunes whole folders).  Customer and inventory reports read
the saved customer and inventory tables.  Top-k reports use ``orderBy().limit``
(a distributed top-k); ranks are numbered on the kept rows only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import MONEY, monday_of, parse_day, round_half_even, scalar_row
from tillroll.functions.ranking import exact_percentiles

WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def filter_sales(clean: DataFrame, years: Iterable[int] | None = None, country: str | None = None) -> DataFrame:
    """Keep lines of the chosen years (None keeps all; an empty set keeps none) and country."""
    out = clean
    if years is not None:
        ys = [int(y) for y in years]
        out = out.filter(F.col("Year").isin(ys)) if ys else out.filter(F.lit(False))
    if country is not None:
        out = out.filter(F.col("Country") == F.lit(country))
    return out


def _round_money(c: Column) -> Column:
    return round_half_even(c.cast("double"), 2)


def overview_kpis(clean: DataFrame) -> DataFrame:
    return clean.agg(
        _round_money(F.coalesce(F.sum(F.col("TotalPrice").cast(MONEY)), F.lit(0))).alias("revenue"),
        F.count_distinct("Invoice").alias("orders"),
        F.count_distinct("CustomerID").alias("customers"),
        F.count_distinct("StockCode").alias("skus"),
        F.count_distinct("Country").alias("countries"),
    )


def approx_overview_kpis(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Headline figures with HyperLogLog sketches for the distinct counts.

    ``hll_sketch_agg`` keeps a fixed-size sketch per task (about 16 KB at
    ``lg_k`` 14, relative standard error about 0.8%).  While a sketch has seen
    few values it keeps them as a list of 26-bit hash coupons, so small counts
    (such as countries) come out exact; large ones (invoices, customers) are
    estimates, and no distinct value set is ever shuffled.
    """

    def approx(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("bigint")

    return clean.agg(
        _round_money(F.coalesce(F.sum(F.col("TotalPrice").cast(MONEY)), F.lit(0))).alias("revenue"),
        approx("Invoice").alias("orders"),
        approx("CustomerID").alias("customers"),
        approx("StockCode").alias("skus"),
        approx("Country").alias("countries"),
    )


def filter_options(clean: DataFrame, customers: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sorted distinct choices per filter: years, countries, segments, tiers."""
    parts = [
        clean.select(F.lit("year").alias("option"), F.col("Year").cast("string").alias("value"),
                     F.col("Year").cast("double").alias("_num")),
        clean.select(F.lit("country").alias("option"), F.col("Country").alias("value"),
                     F.lit(None).cast("double").alias("_num")),
        customers.select(F.lit("segment").alias("option"), F.col("Segment").alias("value"),
                         F.lit(None).cast("double").alias("_num")),
        inventory.select(F.lit("tier").alias("option"), F.col("risk_tier").alias("value"),
                         F.lit(None).cast("double").alias("_num")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    distinct = out.filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("option").orderBy(F.col("_num").asc_nulls_last(), F.col("value"))
    return distinct.select("option", "value", F.row_number().over(w).cast("int").alias("position"))


def sales_kpis(lines: DataFrame) -> DataFrame:
    """Revenue, invoices, mean invoice value and units of already filtered lines."""
    main = lines.agg(
        _round_money(F.sum(F.col("TotalPrice").cast(MONEY))).alias("_rev"),
        F.count_distinct("Invoice").alias("orders"),
        F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("items"),
    )
    per_invoice = (
        lines.groupBy("Invoice")
        .agg(F.sum(F.col("TotalPrice").cast(MONEY)).alias("_t"))
        .agg(_round_money(F.avg("_t")).alias("avg_order_value"))
    )
    return main.withColumns(scalar_row(per_invoice)).select(
        F.coalesce(F.col("_rev"), F.lit(0.0)).alias("revenue"), "orders", "avg_order_value", "items"
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.date_format("InvoiceDate", "yyyy-MM").alias("YearMonth")).agg(
        _round_money(F.sum(F.col("TotalPrice").cast(MONEY))).alias("revenue")
    )


def _top_by_revenue(lines: DataFrame, key: str, n: int) -> DataFrame:
    totals = lines.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum(F.col("TotalPrice").cast(MONEY)).alias("_rev")
    )
    top = totals.orderBy(F.col("_rev").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("_rev").desc(), F.col(key).asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), key, _round_money(F.col("_rev")).alias("revenue")
    )


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n descriptions with most revenue (grouped by Description text, not code)."""
    return _top_by_revenue(lines, "Description", n)


def top_countries(lines: DataFrame, n: int = 15) -> DataFrame:
    return _top_by_revenue(lines, "Country", n)


def revenue_by_weekday(lines: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(x) for x in WEEKDAY_NAMES])
    return lines.groupBy("DayOfWeek").agg(
        _round_money(F.sum(F.col("TotalPrice").cast(MONEY))).alias("revenue")
    ).select(
        F.col("DayOfWeek").cast("int").alias("DayOfWeek"),
        F.element_at(names, F.col("DayOfWeek") + 1).alias("day_name"),
        "revenue",
    )


def seasonality_pivot(lines: DataFrame) -> DataFrame:
    """Year × month revenue with all twelve month columns, 0 where empty."""
    piv = lines.groupBy("Year").pivot("Month", list(range(1, 13))).agg(
        F.sum(F.col("TotalPrice").cast(MONEY))
    )
    return piv.select(
        F.col("Year").cast("int").alias("Year"),
        *[
            F.coalesce(_round_money(F.col(str(m))), F.lit(0.0)).alias(f"m{m:02d}")
            for m in range(1, 13)
        ],
    )


def sales_preview(clean: DataFrame, n: int = 500) -> DataFrame:
    """The first n lines in time order (a distributed top-k, not a full sort).

    Missing values sort last, except a missing Description, which sorts first.
    """
    return clean.orderBy(
        F.col("InvoiceDate").asc_nulls_last(), F.col("Invoice").asc_nulls_last(),
        F.col("StockCode").asc_nulls_last(), F.col("Description").asc_nulls_first(),
        F.col("Quantity").asc_nulls_last(), F.col("Price").asc_nulls_last(),
        F.col("CustomerID").asc_nulls_last(), F.col("Country").asc_nulls_last(),
    ).limit(n)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table, one row per table.

    Each count is one aggregation over its own table; the results are stacked
    with a union, so no table's rows meet another's.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- customer reports ------------------------------------------------------


def customer_kpis(customers: DataFrame, segment: str | None = None) -> DataFrame:
    src = customers if segment is None else customers.filter(F.col("Segment") == F.lit(segment))
    return src.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("Monetary").alias("avg_monetary"),
        F.avg(F.col("Recency").cast("double")).alias("avg_recency"),
        F.count_if(F.col("ChurnProb") >= 0.7).alias("high_churn"),
    )


def customer_sample(customers: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """A reproducible sample of at most n rows.

    Each row's key is a seeded hash of its cells, so the choice does not
    depend on partitioning or row position; the n smallest keys are kept with
    a distributed top-k.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in customers.columns])
    return customers.withColumn("_k", key).orderBy("_k").limit(n).drop("_k")


def churn_histogram(customers: DataFrame, bins: int = 30) -> DataFrame:
    """Scores in equal-width bins over [0, 1]; 1.0 falls in the last bin; empty bins are 0."""
    spark = customers.sparkSession
    b = F.least(F.floor(F.col("ChurnProb") * bins) + 1, F.lit(bins)).cast("int")
    counts = customers.filter(F.col("ChurnProb").isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("lower"),
        (F.col("bin") / F.lit(float(bins))).alias("upper"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("bigint").alias("customers"),
    )


def rfm_total_histogram(customers: DataFrame) -> DataFrame:
    return customers.groupBy("RFM_Total").agg(F.count(F.lit(1)).alias("customers"))


def top_churn_risk(customers: DataFrame, n: int = 20) -> DataFrame:
    """The n highest churn scores with display text for spend and score."""
    order = [F.col("ChurnProb").desc_nulls_last(), F.col("CustomerID").asc(), F.col("Recency").asc()]
    top = customers.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "CustomerID", "Recency", "Frequency", "Segment",
        F.concat(F.lit("£"), F.format_number("Monetary", 2)).alias("Monetary"),
        F.concat(F.format_number(F.col("ChurnProb") * 100, 1), F.lit("%")).alias("ChurnProb"),
    )


def segment_summary(customers: DataFrame) -> DataFrame:
    return customers.filter(F.col("Segment").isNotNull()).groupBy("Segment").agg(
        F.count(F.lit(1)).alias("Customers"),
        round_half_even(F.avg(F.col("Recency").cast("double")), 1).alias("Avg_Recency"),
        round_half_even(F.avg(F.col("Frequency").cast("double")), 1).alias("Avg_Frequency"),
        round_half_even(F.avg("Monetary"), 1).alias("Avg_Monetary"),
    ).orderBy(F.col("Customers").desc(), "Segment")


# --- forecast reports --------------------------------------------------------


def valid_forecast_rows(forecast_rows: DataFrame) -> DataFrame:
    """Saved forecast rows with a valid day, repeated rows once."""
    return (
        forecast_rows.withColumn("ds", parse_day("ds"))
        .filter(F.col("ds").isNotNull())
        .dropDuplicates()
    )


def forecast_kpis(forecast_rows: DataFrame, horizon: int = 30) -> DataFrame:
    """History length and the mean and peak forecast over the first ``horizon`` days."""
    rows = valid_forecast_rows(forecast_rows)
    w = Window.partitionBy("series", "type").orderBy("ds", "yhat", "yhat_lower", "yhat_upper", "y_actual")
    numbered = rows.withColumn("_k", F.row_number().over(w))
    in_horizon = (F.col("type") == "forecast") & (F.col("_k") <= horizon)
    return numbered.groupBy("series").agg(
        F.count_if(F.col("type") == "actual").alias("historical_days"),
        F.avg(F.when(in_horizon, F.col("yhat"))).alias("avg_forecast"),
        F.max(F.when(in_horizon, F.col("yhat"))).alias("peak_forecast"),
        F.count_if(in_horizon).alias("horizon_rows"),
    )


def weekly_actuals(forecast_rows: DataFrame) -> DataFrame:
    rows = valid_forecast_rows(forecast_rows).filter(F.col("type") == "actual")
    return rows.groupBy("series", monday_of("ds").alias("week")).agg(F.sum("y_actual").alias("y_actual"))


# --- inventory reports ---------------------------------------------------------


def inventory_kpis(inventory: DataFrame) -> DataFrame:
    return inventory.agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(F.col("risk_tier") == "High").alias("high_risk"),
        F.avg(F.col("reorder_point").cast("double")).alias("avg_reorder_point"),
        F.avg(F.col("safety_stock").cast("double")).alias("avg_safety_stock"),
    )


def demand_without_outliers(inventory: DataFrame, q: float = 0.95) -> DataFrame:
    """Products with mean demand strictly below its q-th percentile (interpolated)."""
    demand = inventory.select(F.lit(0).alias("_all"), "avg_daily_demand")
    cut = exact_percentiles(demand, "_all", "avg_daily_demand", {"_p": q}).drop("_all")
    return inventory.withColumns(scalar_row(cut)).filter(F.col("avg_daily_demand") < F.col("_p")).drop("_p")


def top_high_risk_skus(inventory: DataFrame, n: int = 20) -> DataFrame:
    top = (
        inventory.filter(F.col("risk_tier") == "High")
        .orderBy(F.col("avg_daily_demand").desc(), F.col("StockCode").asc())
        .limit(n)
    )
    return top.select("StockCode", "Description", "avg_daily_demand", "reorder_point").orderBy(
        "reorder_point", "StockCode"
    )


def inventory_listing(inventory: DataFrame, tier: str | None = None, n: int = 200) -> DataFrame:
    src = inventory if tier is None else inventory.filter(F.col("risk_tier") == F.lit(tier))
    return src.orderBy(F.col("avg_daily_demand").desc(), F.col("StockCode").asc()).limit(n).select(
        "StockCode", "Description", "avg_daily_demand", "safety_stock", "reorder_point", "total_sold",
        "risk_tier",
    )

