import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, SCHEMA, lowered, prose, vocabulary, words_of
from tillroll.llm import scoring
from tillroll.llm.textwords import text_slices


def tokens(text):
    return [*words_of(lowered(text)), None]


def make_rows():
    rng, words = random.Random(9), vocabulary(3000)
    rows = [(i, t, "en", "odd") for i, t in enumerate(ODD_TEXTS)]
    # Word pairs that follow each other, so that the word before tells something.
    chains = [" ".join(rng.sample(words, 6)) for _ in range(60)]
    rows += [(20 + i, " ".join(rng.choices(chains, k=rng.randint(1, 40))).title(), "en", "web") for i in range(400)]
    rows += [(1000 + i, prose(rng, vocabulary(3000, seed=77), 60), "en", "web") for i in range(30)]
    return rows + [rows[30], (None, "no id here", "en", "web")]


def held_out(doc_id="doc_id"):
    return F.coalesce(F.col(doc_id) % 7 == 2, F.lit(False))


def test_single_word_scores_and_counts(spark):
    rows = make_rows()
    got = scoring.score_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), held_out()).collect()
    counts = Counter(t for i, text, *_ in rows if i is None or i % 7 != 2 for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    want = sorted(
        (str(i), len(tokens(x)), sum(counts[t] > 0 for t in tokens(x)), round(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens(x)), 5))
        for i, x, *_ in rows
    )
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    apart = [r for r in got if r.held_out and r.doc_id and 20 <= r.doc_id < 1000]
    assert sum(r.score for r in apart) > 0.75 * sum(r.base_score for r in apart), "the word before must help"


def test_many_rare_words_are_counted_in_groups(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 16)
    test_single_word_scores_and_counts(spark)


def test_scores_do_not_depend_on_what_fits_in_the_filter(spark, monkeypatch):
    docs = spark.createDataFrame(make_rows(), SCHEMA).repartition(4)

    def scores():
        return sorted((str(r.doc_id), r.n_tokens, r.score) for r in scoring.score_documents(docs, held_out()).collect())

    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 16)
    want = scores()
    # A full filter finds a digit too many now and then; the smallest one holds almost nothing.
    for bits, close in ((1 << 14, 0.03), (1 << 10, 1e-6)):
        monkeypatch.setattr(scoring, "FILTER_BITS", bits)
        got = scores()
        assert [r[:2] for r in got] == [r[:2] for r in want]
        assert [r[2] for r in got] == pytest.approx([r[2] for r in want], rel=close)


def test_probabilities_add_up_to_one_at_most(spark):
    rows = make_rows()
    model = scoring.learn(spark.createDataFrame(rows, SCHEMA))
    words = sorted({t for _, text, *_ in rows for t in words_of(lowered(text))})
    for before in words[::400]:
        texts = [f"{before} {w}" for w in words] + [before]
        _, column = next(text_slices(pa.array(texts)))
        code, of = scoring.tokens_of(column)
        p = 10 ** model.log_probabilities(code, model.frequent(code))
        # The second token of each text follows ``before``.
        second = [i for i in range(1, len(code)) if of[i] == of[i - 1] and (i < 2 or of[i - 2] != of[i])]
        assert len(second) == len(texts)
        assert 0 < p[second].sum() <= 1.0 + 1e-9


def test_no_documents(spark):
    assert scoring.score_documents(spark.createDataFrame([], SCHEMA), held_out()).count() == 0


def test_nothing_to_learn_from(spark):
    (row,) = scoring.score_documents(spark.createDataFrame([(2, "a b", "en", "x")], SCHEMA), held_out()).collect()
    assert (row.train_tokens, row.n_tokens, row.n_known) == (0, 3, 0)
    assert row.base_score == pytest.approx(0.0)


def test_counting_takes_little_more_memory_than_the_codes():
    codes = np.random.default_rng(5).integers(0, 1 << 20, 1 << 20).astype(np.uint64)
    held = scoring.HeldCodes(0, 24)
    tracemalloc.start()
    for part in np.split(codes, 8):
        held.add(part)
    for _ in held.counts():
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * codes.nbytes
    got = Counter()
    for part in np.split(codes, 8):
        held.add(part)
    for batch in held.counts():
        for row in batch.to_pylist():
            c = np.frombuffer(row["codes"], np.uint64)
            assert (c % 24 == row["bucket"]).all()
            n = np.frombuffer(row["counts"], np.uint32) if row["kind"] == 0 else np.ones(len(c), int)
            got.update(dict(zip(c.tolist(), n.tolist())))
    assert got == Counter(codes.tolist())
