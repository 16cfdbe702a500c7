"""Byte-pair encoding by an automaton over tokens.

The automaton reads tokens and accepts exactly the correct encodings, so a word has a
single path whose labels spell it.  At first each symbol may follow any other.  Each
merge (u, v), in order, adds one gadget: the arc ``uv`` runs beside every path u, v and
ends in the state that v led to, and the state after u loses its arc v.

Two facts keep the table small.  All arcs with one label lead to the same state, so a
state is named by its last token.  And a state has the arc t unless a gadget took away
t, or the token that t grew from before t had grown: the merges themselves tell.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.llm.common import documents, on_workers
from tillroll.llm.textwords import binary_sizes, binary_values, packed, runs_of, text_slices, words_of
from tillroll.llm.wordstore import Ragged, WordStore, without_last

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
#: Arcs whose presence is remembered.
KNOWN_ARCS = 1_000_000
#: Parts of words (without their punctuation, say) whose ids are remembered.
KNOWN_PARTS = 200_000
#: Documents are decoded in slices of about this many ids (a longer one alone).
SLICE_IDS = 1 << 18


class MergeAutomaton:
    """States and arcs of a vocabulary whose words end in ``</w>``."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.size = max(vocab.values()) + 1
        #: Merge number of a pair of tokens, and of each merged token.
        self.cut: dict[int, int] = {}
        self.born = [-1] * self.size
        self.left, self.right = [-1] * self.size, [-1] * self.size
        self.arcs: dict[int, bool] = {}
        usable = [True] * self.size
        for number, (u, v) in enumerate(merges):
            first, second, both = vocab[u], vocab[v], vocab[u + v]
            # Without a path u, v there is nothing for the new arc to run beside.
            usable[both] = usable[first] and usable[second] and self._follows(first, second, number)
            self.left[both], self.right[both], self.born[both] = first, second, number
            self.cut[first * self.size + second] = number
        #: Tokens that end a word, other tokens, and their beginnings (-1).
        self.last: dict[str, int] = {}
        self.inner: dict[str, int] = {}
        for text, token in vocab.items():
            if usable[token]:
                text, end, _ = text.partition(WORD_END)
                (self.last if end else self.inner)[text] = token
                for i in range(1, len(text)):
                    self.inner.setdefault(text[:i], -1)
        self.longest = max(map(len, self.last), default=0)

    def _follows(self, before: int, token: int, when: int) -> bool:
        """Whether the state after ``before`` has the arc ``token`` when merge ``when`` is due."""
        while token >= 0:
            state, until = before, when
            while state >= 0:
                if self.cut.get(state * self.size + token, until) < until:
                    return False
                # The state began as a copy of the one after its right part.
                until = min(until, self.born[state])
                state = self.right[state]
            # A gadget that joins a token to itself takes the arc away before it adds the new one.
            when = min(when, self.born[token] + 1)
            token = self.left[token]
        return True

    def follows(self, before: int, token: int) -> bool:
        key = before * self.size + token
        known = self.arcs.get(key)
        if known is None:
            if len(self.arcs) >= KNOWN_ARCS:
                self.arcs.clear()
            known = self.arcs[key] = self._follows(before, token, len(self.born))
        return known

    def encode(self, word: str) -> list[int]:
        """Labels of the path that spells ``word``.

        Long arcs are tried first.  Each beginning of the word has a single path too,
        so a place from which the word can't be finished is never entered again.
        """
        path, open_, closed = [], [], set()
        last, inner, arcs, states, longest = self.last, self.inner, self.arcs, self.size, self.longest
        start, size = 0, len(word)
        while start < size:
            if size - start <= longest:
                token = last.get(word[start:])
                if token is not None and (not path or self.follows(path[-1], token)):
                    path.append(token)
                    return path
            choices = []
            for end in range(start + 1, size):
                token = inner.get(word[start:end])
                if token is None:
                    break
                if token >= 0:
                    choices.append((token, end))
            while True:
                while choices:
                    token, end = choices.pop()
                    if end in closed:
                        continue
                    # The table of known arcs first: nearly all are there.
                    if not path or arcs.get(path[-1] * states + token) or self.follows(path[-1], token):
                        break
                else:
                    closed.add(start)
                    choices, start = open_.pop()
                    path.pop()
                    continue
                break
            open_.append((choices, start))
            path.append(token)
            start = end
        return path


class WordEncoder:
    """Token ids of words that white space separates, by the rules of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers

        rules = json.loads(tokenizer_json)
        model = rules["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges)
        self.added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.added_text = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.parts: dict[str, list[int]] = {}
        self.split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        # White space only separates words, so its own normalisation can be left out.
        self.normalise = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str

    def plain(self, words: list[str]) -> list[list[int]]:
        """Ids of words without special tokens, all split in one call."""
        text = self.normalise("\n".join(words))
        found: list[list[int]] = [[] for _ in words]
        line_ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 10)
        parts = self.split(text)
        owner = np.searchsorted(line_ends, np.fromiter((at for _, (at, _) in parts), np.int64, len(parts)))
        known = self.parts
        if len(known) > KNOWN_PARTS:
            known.clear()
        for (part, _), word in zip(parts, owner.tolist()):
            ids = known.get(part)
            if ids is None:
                ids = known[part] = self.automaton.encode(part)
            found[word].extend(ids)
        return found

    def encode(self, words: list[bytes]) -> list[Ragged]:
        texts = [w.decode() for w in words]
        special = [i for i, t in enumerate(texts) if self.added_text and self.added_text.search(t)]
        pieces = {i: self.added_text.split(texts[i]) for i in special}
        for i in special:
            texts[i] = ""
        found = self.plain(texts) if texts else []
        for i, parts in pieces.items():
            ids = self.plain(parts[::2])
            for at, name in enumerate(parts[1::2]):
                ids[at].append(self.added[name])
            found[i] = [x for part in ids for x in part]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return [Ragged(np.fromiter((x for ids in found for x in ids), np.uint32, sizes.sum()), sizes)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordStore:
    """The worker's automaton with the words it met in earlier tasks."""
    return WordStore(WordEncoder(tokenizer_json).encode)


def _tokenizer_text(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    if json.loads(text).get("decoder") is not None:
        raise ValueError("only vocabularies without a decoder are supported")
    return spark.sparkContext.broadcast(text)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ``ids``: the document's token ids as little-endian 32-bit integers.

    A null or empty text has no ids; repeated rows are encoded each; texts and words of
    any length are encoded whole; no documents give no rows; other columns are left out.
    """
    on_workers(docs.sparkSession)
    tokenizer = _tokenizer_text(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = word_encoder(tokenizer.value)
        for batch in batches:
            for low, texts in text_slices(batch["text"]):
                words, data = words_of(texts), texts.data.tobytes()
                entry = store.entries(words.code, lambda i: data[words.start[i] : words.end[i]])
                ids = store.facts[0].take(entry)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(low, len(texts)), packed(ids.values, ids.regroup(words.counts))],
                    ["doc_id", "ids"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def token_labels(tokenizer_json: str) -> Ragged:
    """The label of each id, with the space that follows it."""
    rules = json.loads(tokenizer_json)
    names = rules["model"]["vocab"] | {t["content"]: t["id"] for t in rules["added_tokens"]}
    labels = [b""] * (max(names.values()) + 1)
    for name, token in names.items():
        labels[token] = name.encode() + b" "
    return Ragged(np.frombuffer(b"".join(labels), np.uint8), np.array([len(x) for x in labels]))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text``: the labels of its ``ids``, separated by spaces; null for null."""
    on_workers(encoded.sparkSession)
    tokenizer = _tokenizer_text(encoded.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = token_labels(tokenizer.value)
        for batch in batches:
            sizes = binary_sizes(batch["ids"]) // 4
            for low, high in runs_of(sizes, SLICE_IDS):
                rows = batch.slice(low, high - low)
                labelled = labels.take(binary_values(rows["ids"], np.dtype("<u4")))
                # The last label of a document has no space after it.
                text = packed(*without_last(labelled.values, labelled.regroup(sizes[low:high]))).cast(pa.string())
                text = pc.if_else(rows["ids"].is_valid(), text, None)
                yield pa.RecordBatch.from_arrays([*rows.columns, text], [*rows.schema.names, "text"])

    rest = encoded.drop("text")
    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField("text", StringType())]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to.

    The vocabulary is read from the folder in ``TOKENIZER_DIR``.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = decode_documents(encode_documents(documents(spark, data_dir), file), file)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
