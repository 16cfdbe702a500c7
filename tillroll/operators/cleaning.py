"""Cleaning raw invoice lines into typed, valid, distinct sales lines.

The rules run in a fixed order (customer, cancellation, parsing, quantity and
price, test codes, duplicates, missing date) and each is a separate function so
that users can audit or reuse them.  Every rule is a narrow transformation
except the duplicate rule, which is the pipeline's only shuffle; Spark fuses the
rest into one scan stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exprs import (
    MONEY, null_safe_in,
    parse_decimal,
    parse_invoice_time,
    parse_whole,
    round_half_even,
    scalar_row,
    strip_ws,
    weekday_mon0,
)
from tillroll.schemas import BUSINESS_COLUMNS, CLEAN_COLUMNS

log = logging.getLogger(__name__)

# Customer ids that stand for an anonymous sale.
MISSING_CUSTOMER_TEXT = ["", "nan", "None"]

# Non-product stock codes: postage, discount, manual, bank charges, pads,
# dotcom postage and charity.
TEST_STOCK_CODES = ["POST", "D", "M", "BANK CHARGES", "PADS", "DOT", "CRUK"]

RULES = [
    (1, "drop_missing_customer"),
    (2, "remove_cancellations"),
    (3, "fix_dtypes"),
    (4, "remove_invalid_quantities"),
    (5, "remove_test_skus"),
    (6, "drop_duplicates"),
    (7, "drop_remaining_nulls"),
]

#: Lines that one task of the audit compares.
LINES_PER_TASK = 500_000


def has_customer(c: str | Column = "CustomerID") -> Column:
    cid = F.col(c) if isinstance(c, str) else c
    return cid.isNotNull() & ~null_safe_in(strip_ws(cid), MISSING_CUSTOMER_TEXT)


def is_cancellation(c: str | Column = "Invoice") -> Column:
    inv = F.col(c) if isinstance(c, str) else c
    return F.coalesce(inv.startswith("C"), F.lit(False))


def drop_missing_customer(df: DataFrame) -> DataFrame:
    """Drop lines whose customer is null, blank, 'nan' or 'None' after trimming."""
    return df.filter(has_customer())


def remove_cancellations(df: DataFrame) -> DataFrame:
    """Drop lines whose untrimmed invoice number starts with upper-case C."""
    return df.filter(~is_cancellation())


def drop_point_zero(c: Column) -> Column:
    """Remove one trailing '.0' (ids exported as floating-point numbers)."""
    return F.when(c.endswith(".0"), F.substring(c, F.lit(1), F.length(c) - 2)).otherwise(c)


def fix_dtypes(df: DataFrame) -> DataFrame:
    """Parse text cells and tidy identifiers; failures become null, never errors."""
    return df.withColumns(
        {
            "Invoice": strip_ws("Invoice"),
            "StockCode": F.upper(strip_ws("StockCode")),
            "CustomerID": drop_point_zero(strip_ws("CustomerID")),
            "Country": strip_ws("Country"),
            "Quantity": parse_whole("Quantity"),
            "Price": parse_decimal("Price"),
            "InvoiceDate": parse_invoice_time("InvoiceDate"),
        }
    )


def valid_quantity_price() -> Column:
    return F.coalesce((F.col("Quantity") > 0) & (F.col("Price") > 0), F.lit(False))


def remove_invalid_quantities(df: DataFrame) -> DataFrame:
    """Keep parsed lines with Quantity > 0 and Price > 0; nulls fail."""
    return df.filter(valid_quantity_price())


def remove_test_skus(df: DataFrame) -> DataFrame:
    """Drop postage, manual, discount, fee and charity codes (null codes stay)."""
    return df.filter(~null_safe_in("StockCode", TEST_STOCK_CODES))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row per distinct combination of the eight business columns.

    Source position columns are dropped first, so the shuffle carries only the
    business columns and partial aggregation removes copies map-side.
    """
    return df.select(*BUSINESS_COLUMNS).distinct()


def drop_remaining_nulls(df: DataFrame) -> DataFrame:
    """Drop parsed lines that still lack a date, quantity or price."""
    return df.filter(
        F.col("InvoiceDate").isNotNull() & F.col("Quantity").isNotNull() & F.col("Price").isNotNull()
    )


def add_derived_columns(df: DataFrame) -> DataFrame:
    """Line total to cents (half to even) and the calendar parts of the invoice time."""
    ts = F.col("InvoiceDate")
    return df.withColumns(
        {
            "TotalPrice": round_half_even(F.col("Quantity").cast("double") * F.col("Price"), 2),
            "Year": F.year(ts),
            "Month": F.month(ts),
            "DayOfWeek": weekday_mon0(ts),
            "Hour": F.hour(ts),
            "Date": ts.cast("date"),
        }
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Apply every cleaning rule in order and add line totals and calendar parts.

    Equivalent to running the rule functions one after another, but planned so
    that each text cell is parsed once: the two rules on raw text filter
    first; the parsing and the rules on parsed values are one projection (a
    ``_keep`` flag shares the parsed sub-expressions with the columns); and the
    duplicate rule groups by the eight business columns keeping a line when
    any of its copies passes.  Filtering on parsed values directly would be
    pushed below the projection and parse every cell twice.
    """
    keep = (
        valid_quantity_price()
        & ~null_safe_in("StockCode", TEST_STOCK_CODES)
        & F.col("InvoiceDate").isNotNull()
    )
    parsed = fix_dtypes(raw.filter(has_customer() & ~is_cancellation())).select(
        *BUSINESS_COLUMNS, keep.alias("_keep")
    )
    distinct = (
        parsed.groupBy(*BUSINESS_COLUMNS)
        .agg(F.max("_keep").alias("_keep"))
        .filter(F.col("_keep"))
        .drop("_keep")
    )
    return add_derived_columns(distinct).select(*CLEAN_COLUMNS)


def cleaning_audit(raw: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Rows removed and left after each cleaning rule, in order.

    One pass: each row is tagged with the first row-wise rule it fails, and the
    rows are grouped by their eight parsed business columns (the duplicate
    rule's key), with per-rule counts and whether any copy survives.  A second,
    one-row aggregation adds those up, so the raw table is scanned and parsed
    once and shuffled once (after map-side partial aggregation).
    """
    # Rules 1 and 2 read the untrimmed text, rules 4 and 5 the parsed values.
    tagged = raw.withColumn("_fail", F.when(~has_customer(), 1).when(is_cancellation(), 2))
    tagged = fix_dtypes(tagged).withColumn(
        "_fail",
        F.coalesce(
            F.col("_fail"),
            F.when(~valid_quantity_price(), 4).when(null_safe_in("StockCode", TEST_STOCK_CODES), 5),
        ),
    )
    parts = -(-raw.count() // lines_per_task)
    if parts > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        # Not by Price: grouping changes -0.0 to 0.0 first, so the lines would be shuffled again.
        tagged = tagged.select(*BUSINESS_COLUMNS, "_fail").repartition(parts, *[c for c in BUSINESS_COLUMNS if c != "Price"])
    per_line = tagged.groupBy(*BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("_fail") == k).alias(f"_r{k}") for k in (1, 2, 4, 5)],
        F.max(F.col("_fail").isNull()).alias("_kept"),
    )
    both = per_line.agg(
        F.sum("_n").alias("n0"),
        *[F.sum(f"_r{k}").alias(f"r{k}") for k in (1, 2, 4, 5)],
        F.count_if(F.col("_kept")).alias("n6"),
        F.count_if(F.col("_kept") & F.col("InvoiceDate").isNull()).alias("r7"),
    )
    both = both.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in both.columns]
    )
    left = {
        0: F.col("n0"),
        1: F.col("n0") - F.col("r1"),
        2: F.col("n0") - F.col("r1") - F.col("r2"),
    }
    left[3] = left[2]
    left[4] = left[3] - F.col("r4")
    left[5] = left[4] - F.col("r5")
    left[6] = F.col("n6")
    left[7] = F.col("n6") - F.col("r7")
    names = ["input"] + [name for _, name in RULES]
    rows = [
        F.struct(
            F.lit(step).cast("int").alias("step"),
            F.lit(names[step]).alias("rule"),
            (left[step - 1] - left[step] if step > 0 else F.lit(0)).cast("bigint").alias("rows_removed"),
            left[step].cast("bigint").alias("rows_left"),
        )
        for step in range(8)
    ]
    return both.select(F.inline(F.array(*rows)))


def data_quality_report(clean: DataFrame) -> DataFrame:
    """One-row summary of the cleaned lines.

    The per-invoice totals behind the mean invoice value are a partial
    aggregate on Invoice; both results are single rows.
    """
    null_cells = sum(
        (F.count_if(F.col(c).isNull()) for c in CLEAN_COLUMNS), F.lit(0).cast("bigint")
    )
    main = clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("CustomerID").alias("unique_customers"),
        F.count_distinct("Invoice").alias("unique_invoices"),
        F.count_distinct("StockCode").alias("unique_skus"),
        F.count_distinct("Country").alias("unique_countries"),
        F.min("InvoiceDate").alias("first_date"),
        F.max("InvoiceDate").alias("last_date"),
        F.sum(F.col("TotalPrice").cast(MONEY)).alias("_rev"),
        null_cells.alias("null_cells"),
    )
    per_invoice = (
        clean.groupBy("Invoice")
        .agg(F.sum(F.col("TotalPrice").cast(MONEY)).alias("_t"))
        .agg(F.avg("_t").alias("_aov"))
    )
    return main.withColumns(scalar_row(per_invoice)).select(
        "total_rows", "unique_customers", "unique_invoices", "unique_skus", "unique_countries",
        "first_date", "last_date",
        round_half_even(F.col("_rev").cast("double"), 2).alias("total_revenue"),
        round_half_even(F.col("_aov").cast("double"), 2).alias("avg_order_value"),
        "null_cells",
    )


def log_audit(audit: DataFrame) -> None:
    """Log rows removed and left per rule (a handful of rows)."""
    for row in audit.orderBy("step").collect():
        log.info("cleaning step %s %s: removed %s, left %s", row.step, row.rule, row.rows_removed,
                 row.rows_left)
