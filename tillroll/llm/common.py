"""Helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import ship_package
from tillroll.sources.tables import fresh_folder, read_table

#: Spark's pattern of one word: anything but space and the controls 0x09-0x0D.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read files, so a lost executor never restarts the steps before,
    and Spark knows the table's true size when it plans joins with it.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def on_workers(spark: SparkSession) -> None:
    """Let Python workers import this package."""
    ship_package(spark)


def bucket_count(spark: SparkSession, per_partition: int = 2) -> int:
    """How many groups to deal fingerprints into: it follows the session's shuffle
    partitions, which are sized so that a partition fits in a task's memory."""
    return per_partition * max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores in front until no column of ``taken`` has it."""
    lowered = {c.lower() for c in taken}
    while name.lower() in lowered:
        name = "_" + name
    return name


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, so that their names can't clash with others."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def sums_before(df: DataFrame, keys: list[str], order: Column, value: Column, name: str, parts: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``keys`` (never null) name the group; ``order`` is a 64-bit hash that puts a
    group's rows in an arbitrary but repeatable order.  A group is cut into
    ``parts`` ranges of that hash: each range is summed on its own, the few range
    totals are added up, and both meet again.  So no group is ordered as a whole
    in one task, however many of the rows it holds.
    """
    at, part, own = (free_name(df.columns, x) for x in ("_at", "_part", "_own"))
    df = df.withColumns({at: order, own: value}).withColumn(part, F.pmod(F.col(at), F.lit(parts)))
    totals = df.groupBy(*keys, part).agg(F.sum(own).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, part, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, part).orderBy(at, own).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn(name, F.coalesce(F.sum(own).over(within), F.lit(0)))
    return (
        local.join(offsets, [*keys, part])
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop(at, part, own, "_offset")
    )
