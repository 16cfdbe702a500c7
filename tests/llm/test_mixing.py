import random
from collections import defaultdict

import pytest

from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, vocabulary, words_of
from tillroll.llm import mixing


def make_docs(spark):
    rng, words = random.Random(6), vocabulary()
    rows = [(i, t, "en", "odd") for i, t in enumerate(ODD_TEXTS)]
    for source, n in (("web", 600), ("news", 90), ("é", 60), (None, 120), ("forum", 5)):
        rows += [(len(rows) + 50 + i, prose(rng, words, rng.randint(5, 150)), "en", source) for i in range(n)]
    rows += rows[-3:] + [(None, "no id at all", "en", "web"), (7000, None, "en", "silent")]
    return rows, spark.createDataFrame(rows, SCHEMA)


def expected_targets(rows):
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, full, left = {}, set(), sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        target |= {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if target[s] > 3 * sizes[s]]
        if not over:
            return sizes, target
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
            full.add(s)


def test_targets_are_met(spark):
    rows, docs = make_docs(spark)
    plan = mixing.mix_plan(docs).collect()
    assert len(plan) == len(rows)
    sizes, target = expected_targets(rows)
    taken, longest = defaultdict(int), defaultdict(int)
    for r in plan:
        assert r.size == len(words_of(r.text)) and 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        assert (r.position is None) == (r.copies == 0)
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
    for source in sizes:
        assert abs(taken[source] - target[source]) <= longest[source]
    again = mixing.mix_plan(docs.repartition(7)).collect()
    key = lambda r: (str(r.doc_id), r.copies, r.position or -1)
    assert sorted(map(key, plan)) == sorted(map(key, again))


def test_weights_change_over_time(spark):
    """A source that falls off is used up earlier than one that rises."""
    rng, words = random.Random(8), vocabulary()
    rows = [(i, prose(rng, words, 50), "en", "abc"[i % 3]) for i in range(900)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, SCHEMA)).filter("copies > 0").collect()
    mean = {s: sum(r.position for r in plan if r.source == s) / sum(r.source == s for r in plan) for s in "abc"}
    assert mean["a"] < 0.47
    positions = [r.position for r in plan]
    assert 0 <= min(positions) and max(positions) <= 1


def test_mixed_documents(spark):
    rows, docs = make_docs(spark)
    wide = docs.selectExpr("*", "1 as size", "doc_id as position", "2 as `a.b`", "3 as _row")
    mixed = mixing.mixed(wide)
    assert mixed.columns == wide.columns
    copies = defaultdict(int)
    for r in mixed.collect():
        copies[r.doc_id, r.text] += 1
    planned = defaultdict(int)
    for r in mixing.mix_plan(docs).collect():
        if r.copies:
            planned[r.doc_id, r.text] += r.copies
    assert copies == planned


def test_places_follow_the_training_order(spark):
    """Every copy has a place of its own, and earlier times come first."""
    rows, docs = make_docs(spark)
    got = mixing.places_in_mix(docs).collect()
    assert len(got) == len(rows)
    planned = sorted((str(r.doc_id), r.size, r.taken, r.position or -1) for r in mixing.mix_plan(docs).collect())
    assert sorted((str(r.doc_id), r.size, r.taken, r.position or -1) for r in got) == planned
    held = sorted((r for r in got if r.taken), key=lambda r: r.place)
    assert all(r.place is None for r in got if not r.taken)
    assert len({r.place for r in held}) == len(held)
    assert 1 == held[0].place and held[-1].place <= sum(r.taken // r.size for r in held)
    assert [r.position for r in held] == sorted(r.position for r in held)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mix_plan(none).count() == 0
    assert mixing.mixed(none).count() == 0
    assert mixing.places_in_mix(none).count() == 0
