"""Mixing sources to target weights, in a training order that changes over time.

Each source has a share of the mix and a tilt: how its weight rises or falls
between the first and the last training step.  The integral of that weight is the
demand for the source's words up to a step; inverting it gives every document the
step at which its words are wanted.  Sorting by step yields the training order.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import global_row_number
from tillroll.llm.common import WORD, documents, stored, sums_before, whole_row

#: A source is repeated at most this often.
MAX_REPEATS = 3
#: Weights of the sources in code point order, null last, repeating.
WEIGHTS = (1, 2, 3)
#: With each weight: the change of a source's weight over the training, from
#: -1 (all early) to 1 (all late).
TILTS = (-0.5, 0.0, 0.5)


def pick(values: tuple, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(index, F.lit(len(values))) + 1).cast("int"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words wanted of each source: (has_source, name, source_size, target, tilt).

    All targets add up to all words.  A source stops at ``MAX_REPEATS`` times its
    size and the others share the excess by weight.  Ordered by size over weight,
    the sources that stop come first, so one running sum finds the level at which
    the rest is shared.  The table has one row per source.
    """
    totals = sizes.groupBy("has_source", "name").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.desc("has_source"), "name")) - 1
    ranked = totals.withColumn("_place", place).select(
        "*", pick(WEIGHTS, F.col("_place")).alias("_weight"), pick(TILTS, F.col("_place")).alias("tilt")
    )
    most = (F.col("source_size") * MAX_REPEATS).cast("double")
    by_level = Window.orderBy(F.col("source_size") / F.col("_weight"), "_place")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(0, Window.unboundedFollowing)
    everyone = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = ranked.withColumn(
        "_level",
        (F.sum("source_size").over(everyone) - MAX_REPEATS * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        / F.sum("_weight").over(rest),
    )
    # The first source that its level doesn't fill sets the level of all after it.
    shared = F.first(F.when(F.col("_level") * F.col("_weight") <= most, F.col("_level")), ignorenulls=True)
    return levels.withColumn("_level", shared.over(everyone)).select(
        "has_source", "name", "source_size", F.least(most, F.col("_level") * F.col("_weight")).alias("target"), "tilt"
    )


def step_of(share: Column, tilt: Column) -> Column:
    """The time in [0, 1] at which ``share`` of a source's words has been asked for.

    With a weight that runs from 1 - tilt to 1 + tilt, the demand up to time t is
    (1 - tilt) t + tilt t**2; this is its inverse.
    """
    start = 1 - tilt
    root = F.sqrt(start * start + 4 * tilt * share)
    return F.when(tilt == 0, share).otherwise((root - start) / (2 * tilt))


def mix_plan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies``, ``taken`` and ``position``.

    ``copies`` is how often the mix takes the whole document, 0 to ``MAX_REPEATS``:
    a source's documents follow each other, again and again, up to its target, and
    one that crosses the target goes in if its middle does not.  ``position`` is the
    training time of the first copy (null if not taken).  A null text has size 0, null sources are
    one source, repeated rows count each time, and reruns agree.
    """
    keyed = docs.withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"),
            "has_source": F.col("source").isNotNull(),
            "name": F.coalesce("source", F.lit("")),
            "_hash": F.xxhash64("doc_id", "text"),
        }
    )
    targets = stored(source_targets(keyed.select("has_source", "name", "size")), "mix-targets")
    placed = sums_before(keyed, ["has_source", "name"], F.col("_hash"), F.col("size"), "_before")
    middle = F.col("_before") + F.col("size") / 2
    # A source without words has neither size nor target.
    copies = F.greatest(F.ceil(F.try_divide(F.col("target") - middle, F.col("source_size"))), F.lit(0))
    return (
        placed.join(targets, ["has_source", "name"])
        .withColumn("copies", F.when(F.col("size") > 0, F.least(copies, F.lit(MAX_REPEATS))).otherwise(0).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .withColumn("_share", F.try_divide(middle, F.col("target")))
        .withColumn("position", F.when(F.col("copies") > 0, step_of(F.least("_share", F.lit(1.0)), F.col("tilt"))))
        .drop("has_source", "name", "_hash")
    )


def training_copies(plan: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of one row for each copy that the mix takes, with ``_copy`` and ``_step``.

    ``_step`` is the training time at which the copy's words are wanted.
    """
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("_copy")
    taken = plan.filter(F.col("copies") > 0).withColumns({"_of": F.col("source_size") / F.col("target"), "_tilt": F.col("tilt")})
    taken = taken.select(*columns, "_share", "_of", "_tilt", copy)
    share = F.least(F.col("_share") + F.col("_copy") * F.col("_of"), F.lit(1.0))
    return taken.withColumn("_step", step_of(share, F.col("_tilt"))).drop("_share", "_of", "_tilt")


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix in training order, repeated as often as it takes them."""
    plan = mix_plan(docs.select(whole_row(docs).alias("_row"), "doc_id", "text", "source"))
    copies = training_copies(plan, "_row")
    return copies.repartitionByRange("_step").sortWithinPartitions("_step").select("_row.*")


def places_in_mix(docs: DataFrame) -> DataFrame:
    """What the ordered mix holds of every document.

    The copies are put in training order and numbered from 1.  ``taken`` adds up the
    words of a document's copies, ``place`` is the number of the first (null if none).
    """
    given = ["doc_id", "source", "size", "source_size", "target", "position", "_before"]
    plan = stored(mix_plan(docs).select(*given, "copies", "_share", "tilt"), "mix-plan")
    # No two documents with words begin at the same word of their source.
    ordered = global_row_number(training_copies(plan, *given), ["_step", "source", "_before", "_copy"], "_place")
    held = ordered.groupBy(*given).agg(F.sum("size").alias("taken"), F.min("_place").alias("place"))
    left_out = plan.filter(F.col("copies") == 0).select(
        *given, F.lit(0).cast("bigint").alias("taken"), F.lit(None).cast("bigint").alias("place")
    )
    return held.unionByName(left_out).drop("_before")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, target and words taken of every document, with its place in training."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    return places_in_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "position", "place")
