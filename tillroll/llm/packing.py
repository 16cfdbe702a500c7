"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence.  A histogram of the piece
lengths, at most one entry per length, is packed on its own: longest lengths first,
each into the shortest sequences it fits in.  The result says how often each pattern
of lengths is used; pieces then find their place by their rank among the pieces of
the same length.  Documents in training order are packed span by span, so that early
documents lie in early sequences.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.common import documents, on_workers, stored, sums_before
from tillroll.llm.textwords import text_slices, words_of
from tillroll.llm.wordstore import Ragged, WordStore

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Equal spans of the training whose documents share sequences, where they come in order.
SPANS = 16

PIECES = "start bigint, length int, ids_crc32 bigint, doc_tokens bigint"
#: Where a row lies: its file, the part of the file, and its number there.
PLACE = ["file", "block", "partition", "row"]


class WordTokenizer:
    """Token ids of many words at once.

    The tokenizer drops white space and never joins text across it, so each word is
    encoded once and its ids are looked up from then on.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known = WordStore(self.encode)

    def encode(self, words: list[bytes]) -> list[Ragged]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return [Ragged(np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()), sizes)]

    def documents(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``END_ID``, and where each text's ids begin."""
        words, data = words_of(texts), texts.data.tobytes()
        entry = self.known.entries(words.code, lambda i: data[words.start[i] : words.end[i]])
        ids = self.known.facts[0].take(entry)
        bounds = ids.regroup(words.counts)
        return np.insert(ids.values, bounds[1:], END_ID), bounds + np.arange(len(bounds))


@lru_cache(maxsize=1)
def word_tokenizer(vocabulary: str) -> WordTokenizer:
    """The worker's tokenizer, with the words it learned in earlier tasks."""
    return WordTokenizer(vocabulary)


def token_pieces(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pieces of every document: start, length, checksum of its ids, ids of the document.

    Each piece has its document's columns but for ``text``.
    """
    spark = docs.sparkSession
    on_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary.value)
        for batch in batches:
            for low, texts in text_slices(batch["text"]):
                ids, bounds = tokenizer.documents(texts)
                tokens = np.diff(bounds)
                cuts = -(-tokens // SEQUENCE_TOKENS)
                doc = np.repeat(np.arange(len(texts)), cuts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * SEQUENCE_TOKENS
                length = np.minimum(tokens[doc] - start, SEQUENCE_TOKENS)
                begin = bounds[doc] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin, begin + length)]
                rows = pa.array(doc + low)
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch[c].take(rows) for c in others.names],
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int32()),
                        pa.array(sums, pa.int64()),
                        pa.array(tokens[doc], pa.int64()),
                    ],
                    [*others.names, "start", "length", "ids_crc32", "doc_tokens"],
                )

    others = docs.drop("text").schema
    return docs.mapInArrow(run, StructType(others.fields + StructType.fromDDL(PIECES).fields))


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``PLACE``; to be called where a table is read."""
    return docs.withColumns(
        {
            "file": F.substring_index(F.input_file_name(), "/", -1),
            "block": F.input_file_block_start(),
            "partition": F.spark_partition_id(),
            "row": F.monotonically_increasing_id(),
        }
    )


def in_spans(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``span``, the part of the training that they fall in, instead of ``PLACE``.

    Tokens are summed up within each part of a file; only the totals of the parts are
    ordered as a whole.
    """
    parts = PLACE[:3]
    totals = pieces.groupBy(*parts).agg(F.sum("length").alias("_tokens"))
    before = Window.orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_offset"), F.sum("_tokens").over(Window.partitionBy()).alias("_all")
    )
    within = Window.partitionBy(*parts).orderBy("row", "start").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("_offset") + F.coalesce(F.col("_before"), F.lit(0))
    return (
        pieces.withColumn("_before", F.sum("length").over(within))
        .join(offsets, parts)
        .withColumn("span", F.floor(at * SPANS / F.col("_all")).cast("int"))
        .drop(*PLACE, "_before", "_offset", "_all")
    )


def packing_patterns(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Shortest pack first: (lengths in a sequence, number of such sequences).

    ``histogram`` counts the pieces of each length.  The work depends on the number
    of different lengths, not on the number of pieces.
    """
    by_total: dict[int, list[tuple[list[int], int]]] = {}
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        for total in sorted(t for t in by_total if t + length <= capacity):
            packs = by_total[total]
            while packs and left:
                pattern, count = packs.pop()
                used = min(count, left)
                if used < count:
                    packs.append((pattern, count - used))
                grown.append((pattern + [length], used, total + length))
                left -= used
            if not packs:
                del by_total[total]
            if not left:
                break
        while left:
            # No open sequence takes more; several of these short pieces can share one.
            each = min(left, max(1, capacity // length))
            used = left // each
            grown.append(([length] * each, used, each * length))
            left -= each * used
        for pattern, count, total in grown:
            by_total.setdefault(total, []).append((pattern, count))
    return [p for packs in by_total.values() for p in packs]


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the sequence of each and its offset in it.

    ``pieces`` must be a stored table, as it is read twice.  Those of each ``span`` are
    packed on their own, in order of the spans.  Pieces of equal length are ranked; each
    place in a pattern takes a range of ranks.
    """
    spark = pieces.sparkSession
    histograms: dict[int, dict[int, int]] = {}
    for r in pieces.groupBy("span", "length").agg(F.count(F.lit(1)).alias("n")).collect():
        histograms.setdefault(r["span"], {})[r["length"]] = r["n"]
    places, sequences = [], 0
    for span, histogram in sorted(histograms.items()):
        taken = dict.fromkeys(histogram, 0)
        for pattern, count in packing_patterns(histogram):
            offset = 0
            for length in pattern:
                places.append((span, length, taken[length], taken[length] + count, sequences - taken[length], offset))
                taken[length] += count
                offset += length
            sequences += count
    table = spark.createDataFrame(places, "_span int, _length int, low bigint, high bigint, shift bigint, offset bigint")
    order = F.xxhash64("doc_id", "start", "ids_crc32")
    ranked = sums_before(pieces, ["span", "length"], order, F.lit(1), "_rank", parts=256)
    inside = (F.col("_rank") >= F.col("low")) & (F.col("_rank") < F.col("high"))
    same = (F.col("span") == F.col("_span")) & (F.col("length") == F.col("_length"))
    # At most a few places for each span and length up to SEQUENCE_TOKENS, whatever the input.
    return (
        ranked.join(F.broadcast(table), same & inside)
        .withColumn("sequence_id", F.col("_rank") + F.col("shift"))
        .select(*[c for c in pieces.columns if c != "span"], "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, in_order: bool = False) -> DataFrame:
    """One row per piece of every document with its place in the packed sequences.

    A null or empty text is a lone end token; repeated rows are packed each; texts
    of any length are cut into pieces; no documents give no rows.  ``in_order`` says that
    ``docs`` is a table stored in training order, which the sequences then follow.
    """
    slim = docs.select(F.col("doc_id").cast("bigint"), "text")
    pieces = stored(token_pieces(placed(slim) if in_order else slim, tokenizer_file), "token-pieces")
    pieces = stored(in_spans(pieces), "token-spans") if in_order else pieces.withColumn("span", F.lit(0))
    return packed_sequences(pieces).withColumn("length", F.col("length").cast("bigint"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens.

    The vocabulary ``word_bpe_49k.json`` is read from the folder in ``TOKENIZER_DIR``.
    """
    return pack_documents(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
