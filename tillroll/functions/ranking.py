"""Exact global ranks without funnelling a table through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
task.  Here the table is range-partitioned on the sort keys instead and sorted
within each range, so each partition holds one contiguous key range in order.
``monotonically_increasing_id`` then numbers rows within their range (its high
bits are the partition index), a per-range row count (one row per partition)
turns into start offsets, and offset plus local position is the global rank.
Cost: one sampling pass and one range shuffle; the offsets table has one row
per range and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exprs import scalar_row
from tillroll.sources.tables import cut_lineage


def _target_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def global_row_number(
    df: DataFrame,
    order_by: list[str | Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order_by``.

    ``order_by`` must be a total order (end it with a unique key) for the
    result to be deterministic.
    """
    n = partitions or _target_partitions(df)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    mid = F.monotonically_increasing_id()
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", mid)
        .withColumn("_range", F.shiftright("_mid", 33))
    )
    # Both branches below must see the same range assignment, so the numbered
    # table is checkpointed once (a reliable checkpoint in the shared folder).
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_range"), 33) + 1
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + local).cast("bigint"))
        .drop("_range", "_mid", "_offset")
    )


def ranks_by_columns(
    df: DataFrame, key: str, metrics: list[str], prefix: str = "_r_", partitions: int | None = None
) -> DataFrame:
    """Add ``prefix + metric`` = rank of each row by (metric, key), for every metric at once.

    The metrics are stacked into one long table (metric index, value, key) and
    ranked in a single range-partitioned pass; since every metric contributes
    exactly one row per input row, the rank within metric ``i`` is the global
    rank minus ``i × n``.  The ranks are folded back to one row per key and
    joined to the input on ``key``, which must be unique and non-null.
    """
    stacked = df.select(
        key,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_m"), F.col(m).cast("double").alias("_v"))
                    for i, m in enumerate(metrics)
                ]
            )
        ).alias("_e"),
    ).select(key, "_e._m", "_e._v")
    ranked = global_row_number(stacked, ["_m", "_v", key], "_g", partitions)
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    within = ranked.withColumns(scalar_row(n)).withColumn(
        "_w", F.col("_g") - F.col("_m").cast("bigint") * F.col("_n")
    )
    folded = within.groupBy(key).agg(
        *[F.max(F.when(F.col("_m") == i, F.col("_w"))).alias(prefix + m) for i, m in enumerate(metrics)]
    )
    return df.join(folded, key)


def running_totals(
    df: DataFrame,
    group: str,
    order: str,
    sums: list[str],
    partitions: int | None = None,
) -> DataFrame:
    """Per ``group``, inclusive running sums of ``sums`` in ``order``, and the next ``order`` value.

    ``order`` must be unique within a group.  Adds ``cum_<c>`` for each summed
    column and ``next_<order>`` (null on a group's last row).  The table is
    range-partitioned on (group, order): running sums restart at each range
    and are shifted by the totals of earlier ranges of the same group (a table
    of at most ranges × groups rows, broadcast), so no group is ever gathered
    into one task however many rows it has.
    """
    n = partitions or _target_partitions(df)
    ranged = cut_lineage(
        df.repartitionByRange(n, F.col(group), F.col(order)).withColumn("_range", F.spark_partition_id())
    )
    local = Window.partitionBy("_range", group).orderBy(order)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    with_local = ranged.withColumns(
        {f"_loc_{c}": F.sum(c).over(upto) for c in sums}
        | {"_next_loc": F.lead(order).over(local)}
    )
    per_range = ranged.groupBy("_range", group).agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sums], F.min(order).alias("_first")
    )
    earlier = Window.partitionBy(group).orderBy("_range")
    shifts = per_range.select(
        "_range",
        group,
        *[
            F.coalesce(
                F.sum(f"_tot_{c}").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias(f"_off_{c}")
            for c in sums
        ],
        F.lead("_first").over(earlier).alias("_next_first"),
    )
    joined = with_local.join(F.broadcast(shifts), ["_range", group])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums],
        F.coalesce(F.col("_next_loc"), F.col("_next_first")).alias(f"next_{order}"),
    )


def exact_percentiles(df: DataFrame, group: str, value: str, fractions: dict[str, float]) -> DataFrame:
    """Per ``group`` (few, never null), each named percentile of ``value``, interpolated; nulls don't count.

    Works on one row per distinct value and its running count, so no task holds
    all the values of a group.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = running_totals(counts, group, value, ["_n"])
    totals = upto.groupBy(group).agg(F.sum("_n").alias("_total"))

    def cut(fraction: float) -> Column:
        position = (F.col("_total") - 1) * F.lit(fraction)
        low, high = F.floor(position), F.ceil(position)
        between = (high - position) * F.col(value) + (position - low) * F.col(f"next_{value}")
        here = (low < F.col("cum__n")) & (low >= F.col("cum__n") - F.col("_n"))
        return F.max(F.when(here, F.when(high < F.col("cum__n"), F.col(value)).otherwise(between)))

    return (
        upto.join(F.broadcast(totals), group)
        .groupBy(group)
        .agg(*[cut(fraction).alias(name) for name, fraction in fractions.items()])
    )
