"""Column expressions shared by every job.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the cleaning rules understand it: spaces, tabs, line breaks.
WHITE_SPACE = " \t\n\r\f\u000b"

# A decimal number as typed in a workbook cell: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.  Words, commas,
# NaN, inf and blanks do not match.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# A decimal number with a whole value written without exponent: '6', '-6', '6.0'.
WHOLE_TEXT = r"^[+-]?[0-9]+([.]0*)?$"

# The two timestamp layouts found in the sales sheets.
ISO_STAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
US_STAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
ISO_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding spaces, tabs and line breaks (plain ``trim`` keeps tabs)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Scale, round half to even, scale back: the rounding of NumPy and pandas.

    ``rint(x * 100) / 100`` reproduces it exactly; Spark's ``round`` rounds half
    up and ``bround`` rounds the decimal value, and both differ on many doubles.
    """
    scale = float(10**places)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def round_whole(c: str | Column) -> Column:
    """Round half to even to a whole number, as a bigint."""
    return F.rint(col_of(c)).cast("bigint")


def parse_decimal(c: str | Column) -> Column:
    """Text that reads as a decimal number becomes a double, anything else null."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_whole(c: str | Column) -> Column:
    """Text that reads as a whole number ('6', '-6', '6.0') becomes a bigint, else null.

    One regular-expression test, then the digits before the point are cast;
    values beyond the bigint range give null.
    """
    t = strip_ws(c)
    return F.when(t.rlike(WHOLE_TEXT), F.substring_index(t, ".", 1).try_cast("bigint"))


def _stamp(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    ok = s.cast("int") < 60
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), s.cast("int")
        ),
    )


def parse_invoice_time(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm`` as a zone-less timestamp.

    Each layout is recognised with one regular-expression test; the parts are
    then cut out with plain substring functions and assembled with
    ``try_make_timestamp_ntz``, so the session time zone never shifts a
    wall-clock time (a parse through a zoned timestamp moves times inside a
    daylight-saving gap).  Impossible dates and any other text give null.
    """
    t = col_of(c)
    iso = _stamp(
        F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2),
        F.substring(t, 12, 2), F.substring(t, 15, 2), F.substring(t, 18, 2),
    )
    day_part = F.substring_index(t, " ", 1)
    time_part = F.substring_index(t, " ", -1)
    us = _stamp(
        F.substring_index(day_part, "/", -1),
        F.substring_index(day_part, "/", 1),
        F.substring_index(F.substring_index(day_part, "/", 2), "/", -1),
        F.substring_index(time_part, ":", 1),
        F.substring_index(time_part, ":", -1),
        F.lit("0"),
    )
    return F.when(t.rlike(ISO_STAMP), iso).when(t.rlike(US_STAMP), us)


def parse_day(c: str | Column) -> Column:
    """Parse a ``yyyy-MM-dd`` day; blanks, impossible dates and other text give null."""
    t = col_of(c)
    parts = [F.substring(t, 1, 4).cast("int"), F.substring(t, 6, 2).cast("int"), F.substring(t, 9, 2).cast("int")]
    return F.when(t.rlike(ISO_DAY), F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


#: Amounts in cents: wide enough for any 64-bit quantity at any usual price.
MONEY = "decimal(28,2)"


def money_sum(c: str | Column) -> Column:
    """Exact sum of amounts held in cents, returned as a double.

    Summing doubles depends on the order of addition, which varies between
    runs and cluster layouts; summing ``decimal(38,2)`` does not.
    """
    return F.sum(col_of(c).cast(MONEY)).cast("double")


def days_between_floor(earlier: str | Column, later: str | Column) -> Column:
    """Whole days of elapsed time from ``earlier`` to ``later``, floored.

    Elapsed time, not calendar days: 1 Dec 18:00 to 10 Dec 12:00 is 8.
    Negative when ``later`` is before ``earlier``.
    """
    micros = F.timestamp_diff("MICROSECOND", col_of(earlier), col_of(later))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def monday_of(c: str | Column) -> Column:
    """The Monday on or before a date (``trunc`` ignores the session zone)."""
    return F.trunc(col_of(c).cast("date"), "week")


def weekday_mon0(c: str | Column) -> Column:
    """Day of week with Monday 0 … Sunday 6."""
    return F.weekday(col_of(c))


def quintile_bin(rank: str | Column, n: str | Column) -> Column:
    """Quintile 1–5 of a 1-based rank among ``n``: ``max(1, ceil(5(r−1)/(n−1)))``.

    Computed in integers so no floating error can move an edge.  ``ntile(5)``
    splits ranks differently and is not used.  One row gets bin 1.
    """
    r = col_of(rank).cast("bigint")
    m = col_of(n).cast("bigint")
    b = F.greatest(F.lit(1), F.floor((F.lit(5) * (r - 1) + m - 2) / (m - 1)))
    return F.when(m <= 1, F.lit(1)).otherwise(b).cast("int")


def null_safe_in(c: str | Column, values) -> Column:
    """True when the value is one of ``values``; false (never null) on null input."""
    return F.coalesce(col_of(c).isin(list(values)), F.lit(False))


def scalar_row(one_row) -> dict[str, Column]:
    """The columns of a one-row aggregate as scalar-subquery columns.

    The subquery runs once and its values are inlined into the outer plan, so
    attaching global figures (a total, a percentile, a count) to every row
    needs no join at all.
    """
    value = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return {c: value.getField(c) for c in one_row.columns}
