"""Aligning the tokens that two tokenizers cut the same text into.

Tokens of both sides overlap where they share bytes.  Every token points to the token
of the other side that reaches farthest to the right among those it overlaps.  Doubling
these pointers (each token takes over its target's target) leads every token to the last
one of its connected component after a few steps, whatever the component's size; tokens
with one target form a group, and groups end where tokens of both sides end.

Neither tokenizer joins text across the start of white space, so texts are cut there and
each distinct word is tokenised and aligned once.

One of two tokens that end together is an ending of the other.  The two vocabularies
therefore fix all pairs that can ever be linked, a few hundred thousand, and what is
counted for them doesn't grow with the corpus.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, on_workers, stored
from tillroll.llm.textwords import (
    Texts,
    binary_sizes,
    binary_values,
    packed,
    range_code,
    running_code,
    runs_of,
    text_slices,
)
from tillroll.llm.wordstore import Ragged, WordStore, without_last

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BLANK = 32
#: Links are scored in slices of about this many (a longer document's alone).
SLICE_LINKS = 1 << 18

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, groups string, links binary"
SCORED = "doc_id bigint, n_links bigint, n_best bigint, count_sum bigint"

#: Ends of characters that tokenizers may take for white space besides the ASCII ones.
_SPACE_ENDS = np.array(
    [int.from_bytes(chr(c).encode()[-3:]) for c in range(0x1C, 0x3001) if c != BLANK and chr(c).isspace()]
)


def word_starts(texts: Texts) -> np.ndarray:
    """Where texts can be cut: at their start, and where white space follows other text.

    Not before a carriage return, which pieces may end with, nor after other white space.
    """
    data = texts.data
    space = (data == BLANK) | ((data >= 9) & (data <= 13))
    at = np.flatnonzero(space[1:] & ~space[:-1] & (data[1:] != 13)) + 1
    before = [np.where(at >= i, data[at - i], 0).astype(np.int64) for i in (1, 2, 3)]
    tail = before[0] | before[1] << 8 | before[2] << 16
    odd = np.zeros(len(at), bool)
    for mask in (0xFF, 0xFFFF, 0xFFFFFF):
        odd |= np.isin(tail & mask, _SPACE_ENDS[(_SPACE_ENDS <= mask) & (_SPACE_ENDS > mask >> 8)])
    return np.unique(np.concatenate([texts.offsets[:-1], at[~odd]]))


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For all tokens of side A, then of side B: the last token of side B in their group.

    ``ends_a`` and ``ends_b`` are the increasing byte positions where tokens end; both
    sides cover the same bytes.
    """
    # The token that holds another one's last byte reaches farthest of all it overlaps.
    over_a, over_b = np.searchsorted(ends_a, ends_b), np.searchsorted(ends_b, ends_a)
    own = len(ends_a) + np.arange(len(ends_b))
    target = np.concatenate([len(ends_a) + over_b, np.where(ends_a[over_a] > ends_b, over_a, own)])
    while True:
        further = target[target]
        if np.array_equal(further, target):
            return target - len(ends_a)
        target = further


class Aligner:
    """Both tokenizers, the bytes of their tokens, and all pairs that can be linked."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_vocabulary)
        # Byte-level entries spell printable bytes as themselves, the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        entries = self.a.get_vocab()
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, token in entries.items():
            self.bytes_a[token] = bytes(byte_of[c] for c in entry) if all(c in byte_of for c in entry) else b""
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(len(self.b))))
        ]
        self.spelled_a, self.spelled_b = (
            Ragged(np.frombuffer(b"".join(x), np.uint8), np.array([*map(len, x)])) for x in (self.bytes_a, self.bytes_b)
        )
        numbers = [b"%d," % i for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.numbers = Ragged(np.frombuffer(b"".join(numbers), np.uint8), np.array([*map(len, numbers)]))
        self.pairs = self._pairs()

    def _pairs(self) -> np.ndarray:
        """Sorted codes (A id times size of B, plus B id) of tokens of which one ends with the other."""
        ids_a, ids_b = defaultdict(list), defaultdict(list)
        for ids, spelled in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            for token, text in enumerate(spelled):
                ids[text].append(token)
        found = {
            a * len(self.bytes_b) + b
            for short, long_, swap in ((ids_b, ids_a, False), (ids_a, ids_b, True))
            for text, tokens in long_.items()
            for cut in range(len(text))
            for other in short.get(text[cut:], ())
            for token in tokens
            for a, b in [(other, token) if swap else (token, other)]
        }
        return np.array(sorted(found), np.int64)

    def align(self, words: list[bytes]) -> list[Ragged]:
        """Facts of each word: its tokens on both sides and whether both spell it; its links; its groups as text."""
        texts = [w.decode() for w in words]
        found_a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # The line break takes the space that the tokenizer puts first; both are cut off again.
        found_b = [ids[2:] for ids in self.b.encode(["\n" + t for t in texts], num_threads=1)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        sides, whole = [], np.ones(len(words), bool)
        source = Ragged(np.frombuffer(b"".join(words), np.uint8), sizes)
        for found, spelled in ((found_a, self.spelled_a), (found_b, self.spelled_b)):
            counts = np.fromiter(map(len, found), np.int64, len(found))
            tokens = Ragged(np.fromiter(chain.from_iterable(found), np.int64, counts.sum()), counts)
            sides.append(tokens)
            text = spelled.take(tokens.values)
            lengths = np.diff(text.regroup(counts))
            same = np.flatnonzero(whole & (lengths == sizes))
            spelled_same = Ragged(text.values, lengths).take(same).values == source.take(same).values
            whole[:] = False
            whole[same] = np.diff(np.concatenate([[0], np.cumsum(~spelled_same)])[source.take(same).bounds]) == 0
        rows = np.flatnonzero(whole)
        a, b = sides[0].take(rows), sides[1].take(rows)
        ends_a, ends_b = (np.cumsum(np.diff(s.bounds)[x.values]) for s, x in ((self.spelled_a, a), (self.spelled_b, b)))
        last = group_ends(ends_a, ends_b) if len(rows) else np.zeros(0, np.int64)
        ends = np.unique(last)
        linked = a.values[np.searchsorted(ends_a, ends_b[ends])] * len(self.bytes_b) + b.values[ends]
        links = np.searchsorted(self.pairs, linked).astype(np.uint32)
        n_links = np.zeros(len(words), np.int64)
        n_links[rows] = np.diff(np.searchsorted(ends, b.bounds))
        # In the text of a group, A's ids come first.
        order = np.argsort(2 * last + (np.arange(len(last)) >= len(a.values)), kind="stable")
        text = self.numbers.take(np.concatenate([a.values, b.values])[order])
        group, side = last[order], order >= len(a.values)
        values = text.values
        stop = np.append(group[1:] != group[:-1], True) if len(group) else np.zeros(0, bool)
        turn = np.append(side[1:] != side[:-1], True) if len(group) else np.zeros(0, bool)
        values[text.bounds[1:] - 1] = np.where(stop, ord(";"), np.where(turn, ord("|"), ord(",")))
        n_text = np.zeros(len(words), np.int64)
        n_text[rows] = np.diff(text.regroup(np.diff(a.bounds) + np.diff(b.bounds)))
        counts = np.stack([np.diff(sides[0].bounds), np.diff(sides[1].bounds), ~whole], axis=1)
        return [Ragged(counts.ravel(), np.full(len(words), 3)), Ragged(links, n_links), Ragged(values, n_text)]


@lru_cache(maxsize=1)
def word_aligner(byte_vocabulary: str, piece_vocabulary: bytes) -> WordStore:
    """The worker's tokenizers with the words they met in earlier tasks."""
    return WordStore(Aligner(byte_vocabulary, piece_vocabulary).align)


def _vocabularies(tokenizer_dir: str) -> tuple[str, bytes]:
    with open(os.path.join(tokenizer_dir, BYTE_VOCABULARY), encoding="utf-8") as f:
        byte_vocabulary = f.read()
    with open(os.path.join(tokenizer_dir, PIECE_VOCABULARY), "rb") as f:
        return byte_vocabulary, f.read()


def align_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Both tokenisations of each document and how they match, text by text.

    Returns doc_id, the numbers of tokens n_a and n_b, ``groups`` (for each group the A
    ids, a bar, the B ids; groups are separated by semicolons) and ``links``: for each
    pair of tokens that end together its number among all possible pairs, as 32-bit
    integers.  The text is read with a space in front, which the second tokenizer adds
    by itself.  A text that is null, empty, or not spelled by the tokens of both sides has
    no tokens.  Repeated rows are aligned each; texts and words of any length are read
    whole; no documents give no rows; other columns are left out.
    """
    on_workers(docs.sparkSession)
    files = docs.sparkSession.sparkContext.broadcast(_vocabularies(tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = word_aligner(*files.value)
        for batch in batches:
            for low, raw in text_slices(batch["text"]):
                texts = Texts(np.insert(raw.data, raw.offsets[:-1], BLANK), raw.offsets + np.arange(len(raw) + 1))
                start = word_starts(texts)
                end = np.append(start[1:], len(texts.data))
                data = texts.data.tobytes()
                entry = store.entries(range_code(running_code(texts), start, end), lambda i: data[start[i] : end[i]])
                words = np.diff(np.searchsorted(start, texts.offsets))
                counts = np.add.reduceat(store.facts[0].take(entry).values.reshape(-1, 3), np.cumsum(words) - words)
                good = (counts[:, 2] == 0) & (np.diff(raw.offsets) > 0)
                entry, words = entry[np.repeat(good, words)], np.where(good, words, 0)
                links, groups = store.facts[1].take(entry), store.facts[2].take(entry)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(low, len(texts)),
                        pa.array(np.where(good, counts[:, 0], 0)),
                        pa.array(np.where(good, counts[:, 1], 0)),
                        packed(*without_last(groups.values, groups.regroup(words))).cast(pa.string()),
                        packed(links.values, links.regroup(words)),
                    ],
                    ["doc_id", "n_a", "n_b", "groups", "links"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, pairs: int) -> np.ndarray:
    """How many links of the corpus have each of the possible pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(pairs, np.int64)
        for batch in batches:
            total += np.bincount(binary_values(batch["links"], np.uint32), minlength=pairs)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    # At most one row for each pair of the vocabularies.
    found = aligned.select("links").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    table = found.toArrow()
    counts = np.zeros(pairs, np.int64)
    counts[table["pair"].to_numpy()] = table["n"].to_numpy()
    return counts


def link_scores(aligned: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``aligned`` with, for each document, how usual its links are in the whole corpus.

    n_links counts them; n_best those whose pair is the most frequent one of its B token,
    ties included; count_sum adds up how often each link's pair occurs in the corpus.
    ``aligned`` must be a stored table, as it is read twice.
    """
    spark = aligned.sparkSession
    aligner = Aligner(*_vocabularies(tokenizer_dir))
    counts = pair_counts(aligned, len(aligner.pairs))
    second = aligner.pairs % len(aligner.bytes_b)
    highest = np.zeros(len(aligner.bytes_b), np.int64)
    np.maximum.at(highest, second, counts)
    weights = spark.sparkContext.broadcast(np.stack([np.ones_like(counts), counts == highest[second], counts], axis=1))
    names = ["n_links", "n_best", "count_sum"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = binary_sizes(batch["links"]) // 4
            for low, high in runs_of(sizes, SLICE_LINKS):
                rows = batch.slice(low, high - low)
                sums = np.zeros((int(sizes[low:high].sum()) + 1, 3), np.int64)
                np.cumsum(weights.value[binary_values(rows["links"], np.uint32)], axis=0, out=sums[1:])
                own = np.diff(sums[np.concatenate([[0], np.cumsum(sizes[low:high])])], axis=0)
                rest = rows.select([c for c in rows.schema.names if c != "links"])
                yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, own.T)], [*rest.schema.names, *names])

    schema = ", ".join(f"`{c}` {t}" for c, t in aligned.drop("links").dtypes)
    return aligned.mapInArrow(score, schema + "".join(f", {n} bigint" for n in names))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of every document under the two tokenizers in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = align_documents(documents(spark, data_dir), folder).select(
        "doc_id", "n_a", "n_b", groups.alias("groups_sha256"), "links"
    )
    return link_scores(stored(aligned, "alignments"), folder).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )
