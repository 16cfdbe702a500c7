import math
import random

import pytest

from tillroll.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<float>"


def expected(rows, k=20):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, q in whole:
        if i % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i and len(v) == len(q)]
            out += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [16_384, 300])
def test_against_all_products(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
    rng = random.Random(14)
    # Values that floats hold exactly, with many ties.
    rows = [(i, [rng.randint(-64, 64) / 64 for _ in range(24)]) for i in range(1500)]
    rows += [(1500 + i, rows[7][1]) for i in range(60)]
    rows += [(2000, None), (2020, []), (2040, [None] * 24), (2060, [math.nan] * 24), (2080, [math.inf] + [0.0] * 23)]
    rows += [(2100, [0.5] * 8), (2101, [0.25] * 8), (2120, [0.0] * 24), (2140, [3.0] * 24)]
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as vector", "2 as block")
    got = vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0")).collect()
    assert sorted(tuple(r) for r in got) == expected(rows)


def test_groups_meet_in_separate_tasks(spark, monkeypatch):
    """Large tables keep their shuffle partitions apart; no block may miss its queries then."""
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    rng = random.Random(15)
    rows = [(i, [rng.randint(-64, 64) / 64 for _ in range(8)]) for i in range(400)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(tuple(r) for r in got) == expected(rows)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_search.nearest_vectors(none, none).count() == 0
