import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, SCHEMA, prose, vocabulary
from tillroll.llm import packing


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_is_in_one_piece(spark, vocabulary_file):
    from tokenizers import Tokenizer

    rng, words = random.Random(3), vocabulary()
    rows = [(i, t, "en", "odd") for i, t in enumerate(ODD_TEXTS)]
    rows += [(50 + i, prose(rng, words, int(rng.paretovariate(0.8) * 20) % 6000), "en", "web") for i in range(300)]
    rows += [(900, "Ünïcode, İstanbul! don't é ​ 1,000.5 [PAD] </s>", "en", "web"), (901, "x" * 30_000, "en", "web")]
    rows += [rows[70], (None, "no id", "en", "web")]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), vocabulary_file).collect()

    tokenizer = Tokenizer.from_file(vocabulary_file)
    wanted = defaultdict(list)
    for doc_id, text, *_ in rows:
        wanted[doc_id].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == wanted.keys()
    for doc_id, texts in wanted.items():
        sums = []
        for r in pieces[doc_id]:
            ids = texts[0][r.start : r.start + r.length]
            assert r.doc_tokens == len(texts[0]) and len(ids) == r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
            sums.append(r.start)
        assert sum(r.length for r in pieces[doc_id]) == sum(map(len, texts))
        assert len(set(sums)) * len(texts) == len(sums)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= 2048
    tokens = sum(r.length for r in got)
    assert len(sequences) <= 1.02 * tokens / 2048 + 2


def test_patterns_use_every_length_once():
    rng = random.Random(4)
    for size in (1, 5, 300):
        histogram = {rng.randint(1, 2048): rng.randint(1, 10**9) for _ in range(size)}
        used = defaultdict(int)
        for pattern, count in packing.packing_patterns(histogram):
            assert sum(pattern) <= 2048 and count > 0
            for length in pattern:
                used[length] += count
        assert used == histogram


def test_sequences_follow_the_stored_order(spark, vocabulary_file, tmp_path):
    rng, words = random.Random(5), vocabulary()
    rows = [(i, prose(rng, words, rng.randint(20, 900)), "en", "web") for i in range(2_000)]
    # Two files, each in order; the numbers of the documents run backwards.
    docs = spark.createDataFrame([(2_000 - i, *r) for i, *r in rows], SCHEMA)
    docs.repartitionByRange(2, (-docs.doc_id)).sortWithinPartitions((-docs.doc_id)).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    got = packing.pack_documents(stored, vocabulary_file, in_order=True).collect()
    sequences = 1 + max(r.sequence_id for r in got)
    assert {r.doc_id for r in got} == {2_000 - i for i in range(2_000)}
    total, before = sum(r.length for r in got), 0
    for r in sorted(got, key=lambda r: (-r.doc_id, r.start)):
        assert abs(r.sequence_id / sequences - before / total) < 1.5 / packing.SPANS
        before += r.length
    assert sequences <= 1.05 * total / 2048 + packing.SPANS


def test_no_documents(spark, vocabulary_file):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(none, vocabulary_file).count() == 0
    assert packing.pack_documents(none, vocabulary_file, in_order=True).count() == 0
