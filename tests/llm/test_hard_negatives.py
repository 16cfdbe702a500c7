import math
import random

import numpy as np

from tillroll.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, anchor_id string"


def brute_force(rows, anchor_ids):
    """Every anchor with every row, by plain sums."""
    def usable(r):
        return r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])

    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in filter(usable, rows)]
    out = []
    for anchor, v, label in {r[0]: r for r in rows if r[0] in anchor_ids}.values():
        scored = [(-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in rows if i != anchor and len(w) == len(v)]
        scored.sort()
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            out += [(anchor, positive_id, n + 1, i, -positive, -s) for n, (s, i, _) in enumerate(fit)]
    return sorted(out)


def test_same_as_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(700):
        vector = [rng.gauss(0, 0.125) + (0.2 if i % 3 else 0) for _ in range(21)]
        rows.append((i, vector, rng.choice([0, 0, 0, 1, 2, 3]), "x"))
    # Many copies of one vector under two labels, so that ties decide.
    rows += [(1000 + i, rows[4][1], i % 2, None) for i in range(200)]
    rows += [(2000, None, 1, ""), (2001, [], 1, ""), (2002, [0.1] * 20 + [None], 1, ""), (2003, [math.inf] * 21, 0, ""),
             (2004, [math.nan] * 21, 0, ""), (2005, rows[0][1], None, ""), (2006, [0.3, 0.2], 0, ""), (2007, [0.2, 0.2], 1, ""),
             (2008, [0.25, 0.25], 0, ""), (2009, [0.0] * 21, 5, ""), (2010, [0.0] * 21, 5, "")]
    anchors = {r[0] for r in rows if r[0] % 20 == 0 or r[0] > 2000}
    table = spark.createDataFrame(rows, SCHEMA)
    got = hn.hard_negatives(table, table.filter("vec_id % 20 = 0 OR vec_id > 2000"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, anchors)


def test_groups_meet_in_separate_tasks(spark):
    """Large tables keep their shuffle partitions apart; no block may miss its anchors then."""
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0.1, 0.125) for _ in range(12)], i % 4, "x") for i in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = hn.hard_negatives(table, table.filter("vec_id % 20 = 0")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, got)) == brute_force(rows, set(range(0, 400, 20)))


def test_repeated_anchors_and_empty_tables(spark):
    rows = [(1, [0.5, 0.5], 0, ""), (1, [0.5, 0.5], 0, ""), (2, [0.5, 0.4], 0, ""), (3, [0.2, 0.3], 1, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in hn.hard_negatives(table, table.filter("vec_id = 1")).collect()]
    assert got == [(1, 2, 1, 3, 128 * (128 + 102), 128 * (51 + 76))]
    assert hn.hard_negatives(table.limit(0), table).count() == 0
    assert hn.hard_negatives(table, table.limit(0)).count() == 0


def test_bounds_hold_for_all_pairs():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-300, 300, (40, 64)).astype(float), rng.integers(-300, 300, (50, 64)).astype(float)
    for segments in (1, 4, 16, 64, 100):
        low, high = hn.bounds(hn.summary(a, segments), hn.summary(b, segments))
        assert (low <= a @ b.T).all() and (a @ b.T <= high).all()
    assert np.allclose(low, high, atol=1.1)
