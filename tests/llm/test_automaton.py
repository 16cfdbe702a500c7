import hashlib
import os
import random

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS
from tillroll.llm.automaton import MergeAutomaton, WordEncoder, decode_documents, document_tokens, encode_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def merged(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Apply the merges one after the other, each from left to right."""
    parts = [*word[:-1], word[-1] + "</w>"]
    for u, v in merges:
        at = 0
        while at < len(parts):
            if parts[at : at + 2] == [u, v]:
                parts[at : at + 2] = [u + v]
            at += 1
    return parts


def test_small_random_vocabularies_give_the_merged_parts():
    rnd = random.Random(5)
    for _ in range(60):
        symbols = ["a", "b", "c", "a</w>", "b</w>", "c</w>"]
        tokens, merges = list(symbols), []
        while len(merges) < 14:
            u, v = rnd.choice(tokens), rnd.choice(tokens)
            if "</w>" not in u and u + v not in tokens:
                merges.append((u, v))
                tokens.append(u + v)
        automaton = MergeAutomaton({t: i for i, t in enumerate(tokens)}, merges)
        for _ in range(60):
            word = "".join(rnd.choice("abc") for _ in range(rnd.randint(1, 12)))
            assert [tokens[i] for i in automaton.encode(word)] == merged(word, merges), (word, merges)


def test_words_are_encoded_as_the_library_does(library):
    rnd = random.Random(7)
    words = ["".join(rnd.choice("aeionrstlhdm") for _ in range(rnd.randint(1, 16))) for _ in range(3000)]
    words += ["a" * n for n in range(1, 50)] + ["xin" * n for n in range(1, 20)]
    words += ["don't", "I'LL", "été", "ΑΣΣ", "İstanbul", "a b", "1234", "日本語", "\x00", "\U0001f469‍\U0001f467"]
    words += ["x<|endoftext|>", "<|startoftext|><|endoftext|>Y", "<|endoftext"]
    ids = WordEncoder(open(FILE, encoding="utf-8").read()).encode([w.encode() for w in words])[0]
    got = [ids.values[a:b].tolist() for a, b in zip(ids.bounds, ids.bounds[1:])]
    assert got == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_documents_round_trip(spark, library):
    texts = ["The cat\n\n sat, on 12 mats!", None, "", " \t\n ", "the the the", "the the the", "<|endoftext|> is text",
             "wood" * 30_000, "many words " * 20_000, *ODD_TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "text AS ids")
    encoded = encode_documents(docs, FILE)
    rows = {r.doc_id: r for r in decode_documents(encoded, FILE).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == want
        assert rows[i].text == library.decode(want, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), FILE).collect() == []


def test_every_document_has_its_digests(spark, library, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = document_tokens(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
