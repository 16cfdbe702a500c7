import random
from collections import Counter

from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, vocabulary, words_of
from tillroll.llm import quality


def expected(text):
    words = words_of(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines, seen, repeats = (text or "").split("\n"), set(), 0
    for line in lines:
        if words_of(line):
            repeats += line in seen
            seen.add(line)
    return (
        len(words),
        sum(map(len, words)),
        sum((text or "").count(c) for c in "#*$%&|<>"),
        repeats,
        len(covered),
    )


def make_docs(spark):
    rng, words = random.Random(5), vocabulary()
    rows = [(i, t, None if i % 2 else "en", None) for i, t in enumerate(ODD_TEXTS)]
    rows += [(100 + i, prose(rng, words, rng.randint(60, 300)), "en", "web") for i in range(300)]
    # A source of tables: every second word is a bar, which is normal there and nowhere else.
    rows += [(1000 + i, " | ".join(prose(rng, words, 80).split()), "en", "tables") for i in range(300)]
    rows += [(2000, " | ".join(prose(rng, words, 80).split()), "en", "web")]
    rows += [(2001, "word " * 30_000, "en", "web"), (2002, prose(rng, words, 200_000), "en", "web")]
    rows += [rows[-1], (None, prose(rng, words, 90), "en", "web")]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_counts_and_verdicts(spark):
    rows, docs = make_docs(spark)
    got = quality.quality_verdicts(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc_id, text, _, _ in rows:
        r, want = by_id[doc_id], expected(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, (doc_id, text and text[:40])
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)
    assert not by_id[2000].kept, "bars are unusual for this source"
    assert all(by_id[1000 + i].kept for i in range(300)), "bars are usual for this source"
    assert sum(by_id[100 + i].kept for i in range(300)) >= 297


def test_small_sources_have_limits_of_their_own(spark):
    rng, words = random.Random(6), vocabulary()
    rows = [(i, prose(rng, words, 90), "en", "web") for i in range(300)]
    for first, size in ((1000, 1), (2000, 5), (3000, 40), (4000, 199)):
        rows += [(first + i, " | ".join(prose(rng, words, 80).split()), "en", f"tables {size}") for i in range(size)]
    rows += [(5000 + i, prose(rng, words, 90), "en", "notes") for i in range(20)]
    rows += [(6000, " | ".join(prose(rng, words, 80).split()), "en", "notes")]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in verdicts if not r.kept] == [6000], "bars are unusual for the notes alone"


def test_kept_documents_keep_their_columns(spark):
    rows, docs = make_docs(spark)
    wide = docs.selectExpr("*", "1 as _counts", "doc_id as _kept", "'x' as `_lang`", "2 as min_repeat_words")
    kept = quality.keep_good(wide)
    assert kept.columns == wide.columns
    good = sorted((r.doc_id or -1) for r in quality.quality_verdicts(docs).collect() if r.kept)
    assert sorted((r._kept or -1) for r in kept.collect()) == good


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.quality_verdicts(none).count() == 0
    assert quality.keep_good(none).count() == 0
