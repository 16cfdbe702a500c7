"""Sales time series: daily, weekly and per-key series, lags, trailing statistics, calendars.

Series tables are long: ``(keys…, ds, value)``.  Every window is partitioned by
the series keys and ordered by day, so many series (per product, per country)
are processed in parallel, one task per group of series.  A single total
series has one row per day, which stays small at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import (
    MONEY, monday_of,
    money_sum,
    parse_day,
    round_half_even,
    weekday_mon0,
)

LAGS = (1, 7, 14, 28)
ROLLING_WINDOWS = (7, 14, 28)


def _sales_agg() -> list[Column]:
    return [
        round_half_even(money_sum("TotalPrice"), 2).alias("y"),
        F.count_distinct("Invoice").cast("bigint").alias("orders"),
        F.sum("Quantity").cast("bigint").alias("items"),
    ]


def daily_sales(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue (cents exact, then 2 places), distinct invoices and units per day with sales.

    With ``by`` keys the series is per key (rows with a null key are left
    out).  Days without sales are absent.
    """
    src = clean
    for k in by:
        src = src.filter(F.col(k).isNotNull())
    return src.groupBy(*by, F.col("Date").alias("ds")).agg(*_sales_agg())


def weekly_sales(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same per Monday-to-Sunday week, labelled with its Monday."""
    src = clean
    for k in by:
        src = src.filter(F.col(k).isNotNull())
    return src.groupBy(*by, monday_of("Date").alias("ds")).agg(*_sales_agg())


def top_products(clean: DataFrame, top_n: int = 50) -> DataFrame:
    """The ``top_n`` StockCodes by total revenue (ties by code), one row each.

    Lines without a code are no product and take no place.

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps
    its best ``top_n`` and only those reach the final task.
    """
    totals = clean.filter(F.col("StockCode").isNotNull()).groupBy("StockCode").agg(money_sum("TotalPrice").alias("_total"))
    return totals.orderBy(F.col("_total").desc(), F.col("StockCode").asc()).limit(top_n).select(
        "StockCode"
    )


def sku_daily_sales(clean: DataFrame, top_n: int = 50) -> DataFrame:
    """Daily revenue and units of the ``top_n`` products with most revenue.

    The chosen codes (at most ``top_n`` rows) are broadcast into a semi join,
    so only their lines are aggregated.
    """
    chosen = top_products(clean, top_n)
    return (
        clean.join(F.broadcast(chosen), "StockCode", "left_semi")
        .groupBy("StockCode", F.col("Date").alias("ds"))
        .agg(money_sum("TotalPrice").alias("y"), F.sum("Quantity").cast("bigint").alias("qty"))
    )


def _series_window(keys: Sequence[str], order: str = "ds"):
    return Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)


def lag_features(
    series: DataFrame, target: str = "y", keys: Sequence[str] = (), lags: Sequence[int] = LAGS
) -> DataFrame:
    """``lag_{k}d`` = the target k rows earlier in the series (rows, not days)."""
    w = _series_window(keys)
    return series.withColumns({f"lag_{k}d": F.lag(target, k).over(w) for k in lags})


def rolling_features(
    series: DataFrame,
    target: str = "y",
    keys: Sequence[str] = (),
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Trailing mean, sample std and max over the previous w rows, current row excluded.

    The mean is the exact sum, as a double, over the count, so it is the same
    whatever order the values were added in.
    """
    base = _series_window(keys)
    cols = {}
    for w in windows:
        frame = base.rowsBetween(-w, -1)
        total = F.sum(F.col(target).cast(MONEY)).over(frame).cast("double")
        cols[f"roll_mean_{w}d"] = round_half_even(F.try_divide(total, F.count(target).over(frame)), 2)
        cols[f"roll_std_{w}d"] = round_half_even(F.stddev_samp(target).over(frame), 2)
        cols[f"roll_max_{w}d"] = round_half_even(F.max(target).over(frame), 2)
    return series.withColumns(cols)


def calendar_features(days: DataFrame, col: str = "ds") -> DataFrame:
    """Weekday (Monday 0), month day, ISO week, month, quarter, year and 0/1 flags."""
    d = F.col(col)
    dow = weekday_mon0(d)
    return days.withColumns(
        {
            "day_of_week": dow.cast("int"),
            "day_of_month": F.dayofmonth(d),
            "week_of_year": F.weekofyear(d),
            "month": F.month(d),
            "quarter": F.quarter(d),
            "year": F.year(d),
            "is_weekend": (dow >= 5).cast("int"),
            "is_month_end": (d == F.last_day(d)).cast("int"),
            "is_q4": (F.month(d) >= 10).cast("int"),
        }
    )


def enriched_daily(clean: DataFrame) -> DataFrame:
    """Daily sales with lags, trailing statistics and calendar columns.

    One row per day, so the unpartitioned day-ordered window holds at most a
    few thousand rows regardless of the line count.
    """
    daily = daily_sales(clean)
    return calendar_features(rolling_features(lag_features(daily)))


def time_feature_tables(clean: DataFrame, top_n: int = 50) -> dict[str, DataFrame]:
    """The four series tables: daily, weekly, top-product daily and enriched daily."""
    return {
        "daily_sales": daily_sales(clean),
        "weekly_sales": weekly_sales(clean),
        "sku_daily_sales": sku_daily_sales(clean, top_n),
        "daily_enriched": enriched_daily(clean),
    }


def daily_sales_summary(daily: DataFrame) -> DataFrame:
    return daily.agg(
        F.avg("y").alias("avg_daily_revenue"),
        F.max("y").alias("max_daily_revenue"),
        F.avg(F.col("orders").cast("double")).alias("avg_daily_orders"),
        F.count(F.lit(1)).alias("days"),
        F.min("ds").alias("first_day"),
        F.max("ds").alias("last_day"),
    )


def saved_actuals(forecast_rows: DataFrame) -> DataFrame:
    """Observed days of a saved forecast table: valid day, type 'actual', copies once."""
    return (
        forecast_rows.filter(F.col("type") == "actual")
        .withColumn("ds", parse_day("ds"))
        .filter(F.col("ds").isNotNull())
        .dropDuplicates()
    )


def fill_daily_gaps(
    series: DataFrame, keys: Sequence[str] = ("series",), target: str = "y_actual"
) -> DataFrame:
    """Every day from each series' first to last day; y = the value or 0, filled = 1 when added.

    The calendar is generated per series from its first and last day
    (``sequence``), then left-joined to the observations on (keys, ds).
    """
    bounds = series.groupBy(*keys).agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    calendar = bounds.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("ds"))
    obs = series.select(*keys, "ds", F.col(target).alias("_v"))
    joined = calendar.join(obs, [*keys, "ds"], "left")
    return joined.select(
        *keys,
        "ds",
        F.coalesce(F.col("_v"), F.lit(0.0)).alias("y"),
        F.col("_v").isNull().cast("int").alias("filled"),
    )
