import random

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, SCHEMA, lowered, prose, vocabulary, words_of
from tillroll.llm import duplicates


def shingles(text, size):
    words = words_of(lowered(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = [(i, shingles(t, size)) for i, t, *_ in rows]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (_, a) in enumerate(sets):
        for j in range(i):
            b = sets[j][1]
            if a and b and min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)):
                common = len(a & b)
                if 100 * common >= percent * (len(a) + len(b) - common):
                    root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(sets):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(s), least[find(i)]) for i, (doc_id, s) in enumerate(sets))


def make_rows():
    """Chains of edits, so that similarities lie on both sides of the limit at all lengths."""
    rng, words = random.Random(12), vocabulary(2000)
    rows = [(i, t, "en", "odd") for i, t in enumerate(ODD_TEXTS * 2)]
    for n in (4, 5, 8, 14, 25, 30, 60, 120, 250, 400, 900, 2500):
        for _ in range(4):
            text = [rng.choice(words) for _ in range(n)]
            for _ in range(7):
                rows.append((len(rows) + 100, " ".join(text), "en", "web"))
                text = list(text)
                for _ in range(rng.randint(0, max(1, n // 45))):
                    text[rng.randrange(n)] = rng.choice(words).upper()
    # One large group that shares nearly everything, and copies.
    base = [rng.choice(words) for _ in range(200)]
    for i in range(150):
        text = list(base)
        for _ in range(rng.randint(0, 9)):
            text[rng.randrange(200)] = rng.choice(words)
        rows.append((len(rows) + 100, " ".join(text), "en", "web"))
    rows += [(len(rows) + 100 + i, rows[60][1].title(), "en", "web") for i in range(50)]
    rows.append((9999, prose(rng, words, 60_000), "en", "web"))
    return rows


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_against_all_pairs(spark, size, percent):
    rows = make_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = duplicates.duplicate_groups(docs, size, percent).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, size, percent)


def test_one_of_each_group_stays(spark):
    rows = make_rows()
    docs = spark.createDataFrame(rows + rows[:3] + [(None, rows[60][1], "en", "x")], SCHEMA).selectExpr("*", "1 as node", "2 as _order")
    kept = duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    leaders = {i for i, _, least in expected(rows, 5, 80) if i == least}
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(leaders) and ids.count(None) == 1


def test_rows_with_the_same_or_no_id(spark):
    rng, words = random.Random(8), vocabulary(2000)
    a, b = ([rng.choice(words) for _ in range(200)] for _ in range(2))
    # The first and the last text are linked only through the middle one, which has no doc_id.
    middle = a[:20] + b[:15] + a[35:]
    chain = [" ".join(t) for t in (a, middle, middle[:100] + b[20:35] + middle[115:])]
    assert [r[2] for r in expected(list(enumerate(chain)), 5, 80)] == [0, 0, 0]
    assert [r[2] for r in expected([(0, chain[0]), (2, chain[2])], 5, 80)] == [0, 2]
    rows = [(5, chain[0], "en", "x"), (None, chain[1], "en", "x"), (6, chain[2], "en", "x"), (5, " ".join(b), "en", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.component_id for r in duplicates.duplicate_groups(docs).collect()} == {5}
    # The second text under 5 is no copy of the first one.
    kept = duplicates.one_of_each_group(docs).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(5, chain[0]), (5, " ".join(b)), (None, chain[1])], key=str)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert duplicates.duplicate_groups(none).count() == 0
    assert duplicates.one_of_each_group(none).count() == 0


def test_profiles_never_rule_out_similar_sets():
    rng = np.random.default_rng(4)
    like = duplicates.Similarity(5, 80)
    for size in (500, 2_100, 30_000, 90_000):
        pool = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2)
        # The second set shares nine tenths of the first one, the third nothing.
        sets = [pool[:size], pool[size // 10 : size + size // 10], pool[size:]]
        unit = duplicates.profile_unit(np.array([size]))
        coarse = [-(-np.bincount(s >> np.uint64(56), minlength=256) // unit) for s in sets]
        assert duplicates.near_enough(coarse[0][None], coarse[1][None], np.array([size]), np.array([size]), like)[0]
        fine = [np.frombuffer(duplicates.fine_profile(s), np.uint8).astype(int) for s in sets]
        if size <= duplicates.COARSE_SIZE:
            assert not len(fine[0])
        else:
            assert size - size // 10 <= np.minimum(fine[0], fine[1]).sum()
            assert np.minimum(fine[0], fine[2]).sum() < 0.88 * size


def test_signatures_of_the_same_nodes_are_kept_once(spark):
    rows = [(1, 10), (1, 11), (2, 10), (2, 11), (3, 10), (3, 12), (4, 10), (4, 11), (4, 12)]
    members = spark.createDataFrame(rows, "signature bigint, node bigint")
    kept = duplicates.one_signature_each(members).collect()
    assert sorted(map(tuple, kept)) == [r for r in rows if r[0] != 2]
