import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS
from tillroll.llm.alignment import align_documents, document_alignments, group_ends

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(_byte_characters())}
    assert ByteLevel().decode([c for c, b in byte_of.items() if b < 128]) == "".join(map(chr, range(128)))
    return a, SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model")), byte_of


def _byte_characters():
    """The character that stands for each byte in byte-level entries."""
    shown = {b for b in range(256) if chr(b).isprintable() and b != 32}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def aligned_by_hand(text, tokenizers):
    """Tokenise the whole text and walk along both sides byte by byte."""
    a, b, byte_of = tokenizers
    if not text:
        return [], [], []
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    spelled_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    spelled_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                 for i in ids_b]
    if not b"".join(spelled_a) == b"".join(spelled_b) == b" " + text.encode():
        return [], [], []
    ends_a = dict(zip(np.cumsum([*map(len, spelled_a)]).tolist(), range(len(ids_a))))
    ends_b = dict(zip(np.cumsum([*map(len, spelled_b)]).tolist(), range(len(ids_b))))
    groups, links, low_a, low_b = [], [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        high_a, high_b = ends_a[end] + 1, ends_b[end] + 1
        groups.append(",".join(map(str, ids_a[low_a:high_a])) + "|" + ",".join(map(str, ids_b[low_b:high_b])))
        links.append((ids_a[high_a - 1], ids_b[high_b - 1]))
        low_a, low_b = high_a, high_b
    return (ids_a, ids_b), groups, links


ODD_SPACE = ["a\r\nb\r\n\r\n  c;\r\n", "x   y  z", "tabs\t\there \t", " lead and trail  \n", "▁ mark", "a　 b",
             "if (x) {\r\n\treturn;\r\n}", "<|endoftext|> <s> </s>", "é ﬁ ａ", "\x1c \x1f  q", "   \n\nz",
             "one\u0085  two", "word" * 9000, "many    words \n" * 9000]


def test_groups_equal_a_walk_along_the_whole_text(spark, tokenizers):
    rng = random.Random(11)
    parts = ["the", "Cat", "  ", " ", "\n", "\r\n", "\t", " ", "é", "123", "!?", "'s", "’", "naïve", ");\r", "日本", " "]
    texts = ODD_TEXTS + ODD_SPACE + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "text AS links")
    rows = {r.doc_id: r for r in align_documents(docs, FOLDER).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids, groups, links = aligned_by_hand(text, tokenizers)
        assert rows[i].groups == ";".join(groups), repr(text)
        assert (rows[i].n_a, rows[i].n_b) == (len(ids[0]), len(ids[1])) if ids else (0, 0)
        assert len(rows[i].links) == 4 * len(links)
    assert align_documents(docs.limit(0), FOLDER).count() == 0


def test_counts_cover_the_whole_corpus(spark, tokenizers, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    found = {i: aligned_by_hand(t, tokenizers) for i, t in texts.items()}
    counts = Counter(link for _, _, links in found.values() for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = document_alignments(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids, groups, links = found[r.doc_id]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert (r.n_groups, r.n_links, r.groups_sha256) == (len(groups), len(links), digest)
        assert r.n_best == sum(counts[link] == best[link[1]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links)


def test_long_components_end_at_the_first_common_end():
    # Both sides are shifted against each other by one byte until the very end.
    n = 10_000
    ends_a, ends_b = np.append(np.arange(2, 2 * n, 2), 2 * n), np.append(np.arange(1, 2 * n, 2), 2 * n)
    assert set(group_ends(ends_a, ends_b).tolist()) == {len(ends_b) - 1}
