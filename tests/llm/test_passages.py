import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, vocabulary, words_of
from tillroll.llm import passages


def expected(rows):
    first = {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        for i in range(len(words) - 12):
            key = tuple(words[i : i + 13])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text, *_ in rows:
        words, gone = words_of(text), set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < doc_id:
                gone.update(range(i, i + 13))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), kept))
    return sorted(out, key=str)


def make_rows():
    rng, words = random.Random(7), vocabulary()
    shared = [prose(rng, words, n) for n in (12, 13, 14, 60, 200)]
    rows = [(i, t, "en", "odd") for i, t in enumerate(ODD_TEXTS)]
    for i in range(300):
        parts = [prose(rng, words, rng.randint(0, 80)) for _ in range(3)]
        if i % 3 == 0:
            parts.insert(rng.randint(0, 3), rng.choice(shared))
        if i % 7 == 0:
            parts.insert(rng.randint(0, 3), rng.choice(shared))
        rows.append((rng.randint(20, 10**12), rng.choice([" ", "\n", "  "]).join(parts), "en", "web"))
    # Copies, overlapping repeats, a text that repeats itself, a long one, and rows that share an id.
    rows += [(5_000 + i, rows[40][1], "en", "web") for i in range(40)]
    rows += [(6_000, "la " * 500, None, None), (6_001, "la " * 400 + "end", None, None)]
    rows += [(6_002, prose(rng, words, 60_000) + " " + shared[4], "en", "web")]
    rows += [(6_003, shared[3], "en", "web"), (6_003, prose(rng, words, 90), "en", "web"), rows[50]]
    return rows


def test_against_all_windows(spark):
    rows = make_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = passages.remove_repeats(docs, "n_words", "n_removed").collect()
    found = sorted(((r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text))) for r in got), key=str)
    assert found == expected(rows)


def test_checksum_of_kept_words(spark, tmp_path):
    rows = make_rows()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = passages.unrepeated_words(spark, str(tmp_path)).collect()
    found = sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in got)
    assert found == sorted((str(a), b, c, hashlib.sha256(d.encode()).hexdigest()) for a, b, c, d in expected(rows))


def test_columns_stay(spark):
    rows = [(1, "a " * 20, "en", "x"), (None, "a " * 20, "en", "x"), (3, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"part": F.lit(1), "c0": F.lit("y"), "ids": F.array(F.lit(2))})
    got = passages.remove_repeats(docs)
    assert got.columns == docs.columns
    by_id = {r.doc_id: r for r in got.collect()}
    assert by_id[1].text == "a " * 20 and by_id[None].text == "" and by_id[3].text is None
    assert by_id[1].part == 1 and by_id[1].c0 == "y" and by_id[1].ids == [2]
    assert passages.remove_repeats(docs.limit(0)).count() == 0
