"""Hard negatives: for an anchor and one of its positives, near vectors of other labels.

A vector is summed up by the mean and the deviation of each of its segments.  The inner
product of two segments of n components is n times the product of their means, give or
take n times the product of their deviations, so summaries bound a score from both
sides.  Rows that can't be among the best of a score range are ruled out with few long
segments, then with more short ones; the rest are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import on_workers, stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these shares (in per cent) of its positive's score.
LEAST, MOST = 30, 90
#: Segments of a vector, from coarse to fine.
SEGMENTS = (4, 16)
#: Anchors and vectors that meet in one task, and scores held at once.
GROUP_ROWS = 65_536
SCORES_AT_ONCE = 1 << 20

NEAREST = "anchor_id bigint, positive_id bigint, positive_score bigint"
MINED = NEAREST + ", negative_id bigint, negative_score bigint"


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, times the root of its length."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    root = np.sqrt(np.diff(edges))
    mean = np.add.reduceat(vectors, edges[:-1], axis=1) / root
    square = np.add.reduceat(vectors * vectors, edges[:-1], axis=1)
    return mean, np.sqrt(np.maximum(square - mean * mean, 0))


def bounds(anchors: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible score of each anchor with each row, given their summaries."""
    centre, spread = anchors[0] @ rows[0].T, anchors[1] @ rows[1].T
    # A little more, for what floating-point sums may lose.
    spread += 0.5 + 1e-9 * (np.abs(centre) + spread)
    return centre - spread, centre + spread


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row; minus infinity if there are fewer."""
    if scores.shape[1] < k:
        return np.full((len(scores), 1), -np.inf)
    return np.partition(scores, -k, axis=1)[:, -k, None]


def best_in_ranges(
    anchors: np.ndarray, rows: np.ndarray, allowed: np.ndarray, ranges: list[tuple[np.ndarray, np.ndarray]], k: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The ``k`` best allowed rows of each anchor within each range of scores.

    ``ranges`` holds a least and a largest score per anchor.  Yields range, anchor, rows
    and their scores, best first; of equal scores the earlier row comes first.
    """
    open_ = np.arange(len(rows))
    for segments in SEGMENTS:
        low, high = bounds(summary(anchors, segments), summary(rows[open_], segments))
        possible = np.zeros(len(open_), bool)
        for least, most in ranges:
            inside = allowed[:, open_] & (high >= least) & (low <= most)
            sure = np.where(inside & (low >= least) & (high <= most), low, -np.inf)
            possible |= (inside & (high >= _kth_best(sure, k))).any(axis=0)
        open_ = open_[possible]
    scores = anchors @ rows[open_].T
    for number, (least, most) in enumerate(ranges):
        mine = np.where(allowed[:, open_] & (scores >= least) & (scores <= most), scores, -np.inf)
        found = (mine >= _kth_best(mine, k)) & (mine > -np.inf)
        for anchor in np.flatnonzero(found.any(axis=1)):
            at = np.flatnonzero(found[anchor])
            at = at[np.argsort(-mine[anchor, at], kind="stable")[:k]]
            yield number, anchor, open_[at], mine[anchor, at]


def _by_width(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors: their positions in the table and their whole components."""
    table = table.combine_chunks()
    if not table.num_rows:
        return {}
    column = table["embedding"].chunk(0)
    widths = column.value_lengths().to_numpy()
    values = np.floor(column.flatten().to_numpy().astype(np.float64) * SCALE)
    return {
        int(w): (np.flatnonzero(widths == w), values[np.repeat(widths == w, widths)].reshape(-1, w))
        for w in np.unique(widths)
    }


def _mine(positives: bool, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of one block for each anchor of one group: of its label, or of others."""
    rows = rows.sort_by("vec_id")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    found, blocks = [], _by_width(rows)
    if not positives:
        of_positives = [anchors[c].combine_chunks().to_pylist() for c in ("positive_ids", "positive_scores")]
    for width, (mine, vectors) in _by_width(anchors).items():
        at, block = blocks.get(width, (None, np.zeros((0, width))))
        step = max(1, SCORES_AT_ONCE // max(1, len(block)))
        for low in range(0, len(mine) if len(block) else 0, step):
            part = mine[low : low + step]
            same = anchor_labels[part, None] == labels[at]
            if positives:
                allowed = same & (anchor_ids[part, None] != ids[at])
                everything = np.full((len(part), 1), np.inf)
                ranges, k = [(-everything, everything)], POSITIVES
            else:
                allowed, k = ~same, NEGATIVES
                scores = np.full((len(part), POSITIVES), -1, np.int64)
                for i, anchor in enumerate(part):
                    scores[i, : len(of_positives[1][anchor])] = of_positives[1][anchor]
                ranges = [(-(-LEAST * s // 100), MOST * s // 100) for s in np.split(scores, POSITIVES, axis=1)]
            for number, i, best, best_scores in best_in_ranges(vectors[low : low + step], block, allowed, ranges, k):
                anchor = part[i]
                pair = [] if positives else [of_positives[0][anchor][number], of_positives[1][anchor][number]]
                head = [np.full(len(best), x, np.int64) for x in (anchor_ids[anchor], *pair)]
                found.append([*head, ids[at[best]], best_scores.astype(np.int64)])
    names = [c.split()[0] for c in (NEAREST if positives else MINED).split(", ")]
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table(columns, names)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a vector whose components are all finite numbers."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(F.col("label").isNotNull() & x.isNotNull() & (F.size(x) > 0) & finite).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding"
    )


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Up to ``NEGATIVES`` rows of other labels for each anchor and each of its positives.

    Both inputs have vec_id, embedding and label.  Scores are inner products of
    floor(``SCALE`` x), exact up to 2**53.  An anchor's positives are its ``POSITIVES``
    best other rows of the same label; a negative scores ``LEAST`` to ``MOST`` per cent
    of the positive's score.  Higher scores come first, ties by smaller vec_id.

    Rows whose label or vector is null, or whose vector is empty or holds a null or a
    non-finite component, take no part; vectors of different lengths don't meet.
    Repeated rows are candidates each, but one anchor.  No rows give no rows.

    Every group of anchors meets every block of vectors once.  Both are dealt by hash,
    so that neither a frequent label nor a frequent vector gathers in one task.
    """
    spark = vectors.sparkSession
    on_workers(spark)
    rows = usable_vectors(vectors)
    anchors = usable_vectors(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("_first"))
    anchors = anchors.select("vec_id", "_first.*")
    groups = -(-anchors.count() // GROUP_ROWS) or 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-rows.count() // GROUP_ROWS), -(-tasks // groups))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int):
        # Both sides need keys of one type: a bigint and an int of equal value hash to different tasks.
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.select("*", part, everywhere).groupBy("group", "block")

    def best(anchors: DataFrame, positives: bool, order: str, keys: list[str], k: int) -> DataFrame:
        met = dealt(anchors, "group", groups, "block", blocks).cogroup(dealt(rows, "block", blocks, "group", groups))
        found = met.applyInArrow(partial(_mine, positives), NEAREST if positives else MINED)
        ranked = Window.partitionBy(*keys).orderBy(F.desc(order + "_score"), order + "_id")
        return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)

    near = stored(best(anchors, True, "positive", ["anchor_id"], POSITIVES), "positives")
    # A negative score leaves no room between its shares.
    pairs = near.filter(F.col("positive_score") >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("_pairs")
    )
    with_positives = anchors.join(pairs, "vec_id").select(
        "vec_id", "label", "embedding",
        F.col("_pairs.positive_id").alias("positive_ids"), F.col("_pairs.positive_score").alias("positive_scores"),
    )
    return best(with_positives, False, "negative", ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
