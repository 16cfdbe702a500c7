"""Stacking the exported sales sheets into one raw line table.

Each source is a table of workbook rows read as text (the current sheets and
the legacy sheet with older header names).  Headers are stripped of white
space first and then renamed to the current names, business cells stay text,
and the source position columns are kept so every line can be traced back to
its file, sheet and row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import BUSINESS_COLUMNS, RAW_LINES, SOURCE_COLUMNS

# Legacy header names and the current names they map to.
HEADER_RENAMES = {
    "Customer ID": "CustomerID",
    "Customer_ID": "CustomerID",
    "UnitPrice": "Price",
}


class MissingColumnsError(ValueError):
    """A source lacks business columns after its headers were normalised."""


def normalise_headers(df: DataFrame) -> DataFrame:
    """Strip header white space, then rename legacy headers to current ones."""
    stripped = {c: c.strip() for c in df.columns if c != c.strip()}
    if stripped:
        df = df.withColumnsRenamed(stripped)
    renames = {c: HEADER_RENAMES[c] for c in df.columns if c in HEADER_RENAMES}
    return df.withColumnsRenamed(renames) if renames else df


def conform_source(df: DataFrame, name: str) -> DataFrame:
    """Normalise one source to the raw line layout, failing if columns are missing."""
    df = normalise_headers(df)
    missing = [c for c in BUSINESS_COLUMNS if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"source {name!r} lacks required columns: {', '.join(missing)}")
    cols = []
    for field in RAW_LINES.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def stack_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Stack every source, in the order given, into one raw line table.

    Nothing is filtered, trimmed or parsed; the result is a plain union, so no
    data moves between executors.
    """
    if not sources:
        raise ValueError("no sources to stack")
    parts = [conform_source(df, name) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_raw(df: DataFrame, path: str) -> None:
    """Write the stacked raw table as Parquet, replacing any earlier one.

    Overwrite is atomic per job commit, so a rerun after a stop yields the same
    table.
    """
    df.write.mode("overwrite").parquet(path)


__all__ = [
    "HEADER_RENAMES", "MissingColumnsError", "normalise_headers", "conform_source",
    "stack_sources", "write_raw", "SOURCE_COLUMNS",
]
