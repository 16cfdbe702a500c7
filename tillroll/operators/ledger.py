"""Sales together with the returns that cleaning drops.

Cancelled invoices list returned goods as negative quantities.  One pass over the raw
lines parses and tells apart both kinds; reports then set them against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import MONEY, null_safe_in, round_half_even
from tillroll.operators.cleaning import TEST_STOCK_CODES, fix_dtypes, has_customer, is_cancellation, valid_quantity_price
from tillroll.schemas import BUSINESS_COLUMNS


def sales_and_returns(raw: DataFrame) -> DataFrame:
    """Every distinct sales line as cleaning keeps it, and every distinct return.

    A return is a line of a cancelled invoice with a negative quantity and a positive
    price that passes the other cleaning rules.  ``sold`` and ``returned`` hold the
    line's units (0 on the other kind), ``amount`` its value, never negative.
    """
    # Sales rules look at the invoice number as typed, so this is settled before it is trimmed.
    parsed = fix_dtypes(raw.filter(has_customer()).withColumn("_open", ~is_cancellation()))
    product = F.col("InvoiceDate").isNotNull() & ~null_safe_in("StockCode", TEST_STOCK_CODES)
    back = is_cancellation() & (F.col("Quantity") < 0) & (F.col("Price") > 0)
    lines = (
        parsed.select(
            *BUSINESS_COLUMNS,
            (product & F.col("_open") & valid_quantity_price()).alias("_sale"),
            (product & F.coalesce(back, F.lit(False))).alias("_return"),
        )
        .groupBy(*BUSINESS_COLUMNS)
        .agg(F.max("_sale").alias("_sale"), F.max("_return").alias("_return"))
        .filter(F.col("_sale") | F.col("_return"))
    )
    units = F.abs("Quantity")
    return lines.select(
        *BUSINESS_COLUMNS,
        F.when(F.col("_sale"), units).otherwise(F.lit(0)).alias("sold"),
        F.when(F.col("_return"), units).otherwise(F.lit(0)).alias("returned"),
        round_half_even(units.cast("double") * F.col("Price"), 2).alias("amount"),
    )


def _money(when, name: str):
    return F.coalesce(F.sum(F.when(when, F.col("amount").cast(MONEY))), F.lit(0)).alias(name)


def returns_report(ledger: DataFrame) -> DataFrame:
    """Per product (null is one too): units and revenue sold, returned and left over."""
    totals = ledger.groupBy("StockCode").agg(
        F.sum("sold").alias("units_sold"),
        F.sum("returned").alias("units_returned"),
        _money(F.col("sold") > 0, "_gross"),
        _money(F.col("returned") > 0, "_back"),
        F.count_distinct(F.when(F.col("returned") > 0, F.col("CustomerID"))).alias("returning_customers"),
    )
    return totals.select(
        "StockCode", "units_sold", "units_returned",
        F.try_divide(F.col("units_returned"), F.col("units_sold")).alias("return_rate"),
        F.col("_gross").cast("double").alias("gross_revenue"),
        F.col("_back").cast("double").alias("returned_value"),
        (F.col("_gross") - F.col("_back")).cast("double").alias("net_revenue"),
        "returning_customers",
    )


def net_sales(ledger: DataFrame) -> DataFrame:
    """Per customer, product and time: units and revenue sold, less what later came back.

    Returns undo the latest sale that still has units left, so units lie on a stack.  Its
    height is the running total of sales less returns, raised by what returns found no
    sale for.  A sale keeps the units that the stack never again falls below.
    """
    keys = ["CustomerID", "StockCode"]
    moments = ledger.groupBy(*keys, "InvoiceDate").agg(
        F.sum("sold").alias("units_sold"), F.sum("returned").alias("_back"), _money(F.col("sold") > 0, "_gross")
    )
    so_far = Window.partitionBy(*keys).orderBy("InvoiceDate").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy(*keys).orderBy("InvoiceDate")
    # In reverse order, so that each frame only grows.
    from_here = Window.partitionBy(*keys).orderBy(F.desc("InvoiceDate")).rowsBetween(Window.unboundedPreceding, 0)
    heights = (
        moments.withColumn("_sum", F.sum(F.col("units_sold") - F.col("_back")).over(so_far))
        .withColumn("_missing", -F.least(F.lit(0), F.min("_sum").over(so_far)))
        .withColumn("_height", F.col("_sum") + F.col("_missing"))
        .withColumn("_before", F.lag("_height", 1, 0).over(in_order))
        .withColumn("units_unmatched", F.col("_missing") - F.lag("_missing", 1, 0).over(in_order))
        .withColumn("_lowest", F.min("_height").over(from_here))
    )
    left = F.greatest(F.lit(0), F.least(F.col("units_sold"), F.col("_lowest") - F.col("_before")))
    gross = F.col("_gross").cast("double")
    return heights.select(
        *keys, "InvoiceDate", "units_sold",
        (F.col("units_sold") - left).alias("units_cancelled"),
        "units_unmatched",
        gross.alias("gross_revenue"),
        F.coalesce(F.try_divide(gross * left, F.col("units_sold")), F.lit(0.0)).alias("net_revenue"),
    )
