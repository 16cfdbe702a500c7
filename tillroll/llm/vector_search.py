"""Exact nearest vectors by inner product, over a bit-sliced index.

Vector components are small integers.  A block of vectors is kept as bitmaps: one
for each component and binary digit, with a bit per vector.  The products of a query
with all vectors of the block are sums of such bitmaps, formed by carry-save adders;
the best rows are then read off from the most significant result bitmap downward.
The lowest digits are left out of the sums, so rows near the boundary are scored
again exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import on_workers
from tillroll.sources.tables import read_table

SCALE = 64
NEIGHBOURS = 20
QUERY_EVERY = 20
#: Vectors in a block of the index, and queries that meet a block together.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 1_024
#: Digits left out of the index.
DROPPED = 1


def _ones(bits: np.ndarray) -> int:
    return int(np.bitwise_count(bits).sum())


def add_bitmaps(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of bitmaps by binary place: ``columns[p]`` holds arrays of bitmaps worth 2**p."""
    total, place = [], 0
    while columns:
        worth = columns.pop(place, [])
        rows = np.concatenate(worth) if worth else []
        carries = columns.pop(place + 1, [])
        while len(rows) > 2:
            third = len(rows) // 3
            a, b, c = rows[:third], rows[third : 2 * third], rows[2 * third : 3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            rows = np.concatenate([half ^ c, rows[3 * third :]])
        if len(rows) == 2:
            carries.append((rows[:1] & rows[1:]))
            rows = rows[:1] ^ rows[1:]
        if carries:
            columns[place + 1] = carries
        total.append(rows[0] if len(rows) else None)
        place += 1
    return total


class BitSlicedBlock:
    """Integer vectors of one length as bitmaps by component and digit."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n, width = vectors.shape
        raised = (vectors - vectors.min(axis=0)) >> DROPPED
        self.digits = max(1, int(raised.max()).bit_length())
        words = -(-n // 64)
        bits = np.zeros((width, self.digits, words * 8), np.uint8)
        for digit in range(self.digits):
            rows = np.packbits((raised.T >> digit) & 1, axis=1, bitorder="little")
            bits[:, digit, : rows.shape[1]] = rows
        self.slices = bits.view(np.uint64)
        everyone = np.zeros(words * 8, np.uint8)
        everyone[: -(-n // 8)] = np.packbits(np.ones(n, np.uint8), bitorder="little")
        self.everyone = everyone.view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the coarse products, lowest digit first, up to a constant.

        A negative factor counts its magnitude times the complement of the component.
        """
        columns: dict[int, list[np.ndarray]] = {0: [np.zeros((1, self.slices.shape[2]), np.uint64)]}
        size, negative = np.abs(query), query < 0
        for bit in range(int(size.max()).bit_length() if len(size) else 0):
            on = (size >> bit) & 1 == 1
            for digit in range(self.digits):
                rows = np.concatenate([self.slices[on & ~negative, digit], ~self.slices[on & negative, digit]])
                if len(rows):
                    columns.setdefault(bit + digit, []).append(rows)
        blank = np.zeros(self.slices.shape[2], np.uint64)
        return [blank if s is None else s for s in add_bitmaps(columns)]

    def top(self, query: np.ndarray, k: int, without: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores of the ``k`` best, and of all rows that tie with the last.

        ``without`` lists rows that take no part.
        """
        allowed = self.everyone.copy()
        for row in without:
            allowed[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        sums = self.sums(query)
        # The k-th largest coarse sum, digit by digit from the top.
        sure, open_, kth = 0, allowed, 0
        if _ones(allowed) > k:
            for place in range(len(sums) - 1, -1, -1):
                high = open_ & sums[place]
                count = _ones(high)
                if sure + count >= k:
                    open_, kth = high, kth | (1 << place)
                else:
                    sure, open_ = sure + count, open_ & ~sums[place]
            # The dropped digits may add up to this much to a sum, counted in kept digits.
            kth = max(0, kth - (int(np.abs(query).sum()) * ((1 << DROPPED) - 1) >> DROPPED))
        above, equal = np.zeros_like(allowed), allowed
        for place in range(len(sums) - 1, -1, -1):
            if kth >> place & 1:
                equal = equal & sums[place]
            else:
                above, equal = above | (equal & sums[place]), equal & ~sums[place]
        rows = np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))
        scores = self.vectors[rows] @ query
        if len(rows) > k:
            best = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[best], scores[best]
        return rows, scores


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, components one after the other, and the length of each vector."""
    table = table.combine_chunks()
    vectors = table["vector"].chunk(0) if table.num_rows else pa.array([], pa.list_(pa.int64()))
    return table["vec_id"].to_numpy(), vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy()


def nearest_in_block(queries: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of one block for each query of one group."""
    found = []
    query_ids, query_values, query_widths = _matrix(queries)
    ids, values, widths = _matrix(rows)
    for width in np.intersect1d(query_widths, widths):
        own = widths == width
        block_ids = ids[own]
        # By id, so that ties keep the smaller ids.
        order = np.argsort(block_ids, kind="stable")
        block_ids = block_ids[order]
        block = BitSlicedBlock(values[np.repeat(own, widths)].reshape(-1, width)[order])
        mine = query_widths == width
        for query_id, query in zip(query_ids[mine], query_values[np.repeat(mine, query_widths)].reshape(-1, width)):
            same = np.arange(*np.searchsorted(block_ids, [query_id, query_id + 1]))
            at, scores = block.top(query, NEIGHBOURS, same)
            keep = np.argsort(-scores, kind="stable")[:NEIGHBOURS]
            found.append((np.full(len(keep), query_id), block_ids[at[keep]], scores[keep]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "score"])


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and floor(SCALE x) of every component; incomplete vectors are left out."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v * SCALE).cast("bigint"))
    return vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("bigint"), scaled.alias("vector")
    )


def nearest_vectors(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` vectors with the largest inner product for each query.

    Both inputs have vec_id and embedding.  Every group of queries meets every block
    of vectors once.  A query is not its own neighbour; ties go to the smaller vec_id;
    vectors of another length than the query's are no candidates; vectors that are
    null, empty, or hold a null or a non-finite component take no part.
    """
    spark = vectors.sparkSession
    on_workers(spark)
    vectors, queries = whole_vectors(vectors), whole_vectors(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    groups = -(-queries.count() // BLOCK_QUERIES) or 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # Both sides need keys of one type: a bigint and an int of equal value hash to different tasks.
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        return df.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    pairs = dealt(queries, "group", groups, "block", blocks).groupBy("group", "block")
    rows = dealt(vectors, "block", blocks, "group", groups).groupBy("group", "block")
    found = pairs.cogroup(rows).applyInArrow(nearest_in_block, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= NEIGHBOURS)
        .select("query_id", "rank", "vec_id", "score")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
