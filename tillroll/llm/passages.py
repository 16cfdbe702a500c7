"""Removing passages that an earlier document already has.

Every word of a document starts a suffix.  A suffix tree over all documents would show
repeated passages as its deep internal nodes: suffixes of several documents that begin
with the same words.  The tree is built in parts.  A suffix goes to the part named by its
prefix, which ends with the three-word run of smallest hash among its first words; so
prefixes vary in length, equal beginnings always meet, neighbouring suffixes mostly
travel together.  The number of parts follows the shuffle partitions; suffixes that share
a very frequent run stay in one part.  Within a part, sorting the suffixes cut off at the
least passage length yields the nodes of that depth.
Neighbouring repeated suffixes of one document join into its maximal repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.common import bucket_count, documents, on_workers
from tillroll.llm.textwords import (
    binary_values,
    first_of_runs,
    free_unused,
    mix,
    packed,
    range_code,
    running_code,
    shingle_codes,
    text_slices,
    words_of,
)

#: Words that must agree.
PASSAGE_WORDS = 13
#: Words of the run that ends a prefix.
ANCHOR_WORDS = 3
#: Bytes kept of each suffix's fingerprint; its part adds to what they tell apart.
CODE_BYTES = 7

#: Texts are cut in slices of about this many bytes, as whole groups of them are in memory.
CUT_BYTES = 1 << 18

_NO_ID = np.iinfo(np.int64).max
#: A place holds a start word, 12 bits of the text's fingerprint, and a number of suffixes.
_TAG_BITS, _RUN_BITS = 12, 4
_LONGEST_RUN = (1 << _RUN_BITS) - 1


def prefix_codes(words, at: np.ndarray) -> np.ndarray:
    """For the suffixes starting at ``at``: the smallest anchor among their first words."""
    anchors = np.full(len(words.code), np.iinfo(np.uint64).max)
    code, start = shingle_codes(words, ANCHOR_WORDS)
    anchors[start] = code
    width, least = PASSAGE_WORDS - ANCHOR_WORDS + 1, anchors
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    return np.minimum(least[at], least[at + width - span])


def runs_of(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of the runs of neighbouring suffixes that agree in ``same``."""
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1] + 1
    for values in same:
        new[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(new)
    new[(np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))) % _LONGEST_RUN == 0] = True
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(at)))


def document_part(ids: np.ndarray, parts: int) -> np.ndarray:
    return (ids ^ (ids >> 11) ^ (ids >> 23)) % parts


def document_part_column(doc_id: str, parts: int) -> Column:
    """The same as ``document_part``, of a column."""
    ids = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_NO_ID))
    return F.pmod(ids.bitwiseXOR(F.shiftright(ids, 11)).bitwiseXOR(F.shiftright(ids, 23)), F.lit(parts)).cast("int")


def text_tags(texts, sums: np.ndarray) -> np.ndarray:
    """A few bits of each text, to tell rows apart that share a doc_id."""
    return range_code(sums, texts.offsets[:-1], texts.offsets[1:]) >> np.uint64(64 - _TAG_BITS)


def _groups(by: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by part, the parts that have rows, and the bounds of each."""
    order = np.argsort(by, kind="stable")
    edges = np.searchsorted(by[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(edges))
    return order, full, np.append(edges[full], edges[-1])


def repeated_places(docs: DataFrame, parts: int) -> DataFrame:
    """Suffixes whose first words an earlier document has: (part, ids, places), packed.

    ``part`` is that of ``document_part``.  Within a slice of the input, a suffix that
    repeats one of an earlier document there is settled at once and only its place
    travels on; so a passage of many documents reaches its part once per slice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            for low, texts in text_slices(batch["text"]):
                sums = running_code(texts)
                words = words_of(texts, sums=sums)
                code, at = shingle_codes(words, PASSAGE_WORDS)
                if not len(code):
                    continue
                text = words.text[at]
                ids = doc_ids[low + text]
                first_word = np.cumsum(words.counts) - words.counts
                tags = text_tags(texts, sums)
                order = np.argsort(code)
                starts = first_of_runs(code[order])
                earliest = np.minimum.reduceat(ids[order], starts)
                known = np.zeros(len(code), bool)
                known[order] = ids[order] > np.repeat(earliest, np.diff(np.append(starts, len(order))))
                prefix = mix(prefix_codes(words, at))
                for kind, own in ((0, np.flatnonzero(~known)), (1, np.flatnonzero(known))):
                    route = prefix[own] if kind == 0 else text[own]
                    first, size = runs_of(at[own], text[own], route)
                    place = (at[own[first]] - first_word[text[own[first]]]).astype(np.uint64)
                    place = (place << np.uint64(_TAG_BITS)) | tags[text[own[first]]]
                    place = (place << np.uint64(_RUN_BITS)) | size.astype(np.uint64)
                    id_ = ids[own[first]]
                    part = (route[first] % np.uint64(parts)).astype(np.int64) if kind == 0 else document_part(id_, parts)
                    by, full, bounds = _groups(part, parts)
                    columns = [pa.array(full.astype(np.int32)), packed(id_[by], bounds), packed(place[by], bounds)]
                    if kind == 0:
                        # The fingerprints of each run, in the runs' new order.
                        ends = np.concatenate([[0], np.cumsum(size[by])])
                        take = np.arange(ends[-1]) + np.repeat(first[by] - ends[:-1], size[by])
                        short = code[own[take]].view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]
                        columns.append(packed(short.ravel(), ends[bounds] * CODE_BYTES))
                    else:
                        columns.append(pa.nulls(len(full), pa.binary()))
                    yield pa.RecordBatch.from_arrays(columns, ["part", "ids", "places", "codes"])

    def subtree(table: pa.Table) -> pa.Table:
        free_unused()
        settled = pa.compute.is_null(table["codes"])
        done, table = table.filter(settled), table.filter(pa.compute.invert(settled))
        ids, places = binary_values(table["ids"], np.int64), binary_values(table["places"], np.uint64)
        size = (places & np.uint64(_LONGEST_RUN)).astype(np.int64)
        codes = np.zeros((int(size.sum()), 8), np.uint8)
        codes[:, :CODE_BYTES] = binary_values(table["codes"], np.uint8).reshape(-1, CODE_BYTES)
        code = codes.view(np.uint64).ravel()
        run = np.repeat(np.arange(len(size)), size)
        order = np.argsort(code)
        starts = first_of_runs(code[order])
        own = ids[run[order]]
        if len(starts):
            earliest = np.repeat(np.minimum.reduceat(own, starts), np.diff(np.append(starts, len(order))))
            hit = np.sort(order[own > earliest])
        else:
            hit = order
        first, count = runs_of(hit, run[hit])
        of = run[hit[first]]
        shift = hit[first] - (np.cumsum(size) - size)[of]
        place = places[of] - (places[of] & np.uint64(_LONGEST_RUN)) + count.astype(np.uint64)
        place += shift.astype(np.uint64) << np.uint64(_TAG_BITS + _RUN_BITS)
        by, full, bounds = _groups(document_part(ids[of], parts), parts)
        found = pa.table(
            [pa.array(full.astype(np.int32)), packed(ids[of][by], bounds), packed(place[by], bounds)],
            ["part", "ids", "places"],
        )
        return pa.concat_tables([done.select(["part", "ids", "places"]), found])

    slim = docs.select(F.col("doc_id").cast("bigint"), "text")
    sent = slim.mapInArrow(run, "part int, ids binary, places binary, codes binary")
    return sent.groupBy("part").applyInArrow(subtree, "part int, ids binary, places binary")


def without_places(column: pa.Array, doc_ids: np.ndarray, ids: np.ndarray, places: np.ndarray) -> list[pa.Array]:
    """The texts without the repeated passages, their words before, and the words removed."""
    order = np.argsort(ids, kind="stable")
    ids, places = ids[order], places[order]
    tag = (places >> np.uint64(_RUN_BITS)) & np.uint64((1 << _TAG_BITS) - 1)
    start = (places >> np.uint64(_TAG_BITS + _RUN_BITS)).astype(np.int64)
    size = (places & np.uint64(_LONGEST_RUN)).astype(np.int64)
    kept, n_words, n_removed = [pa.array([], pa.string())], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for low, texts in text_slices(column, CUT_BYTES):
        sums = running_code(texts)
        words = words_of(texts, sums=sums)
        own = doc_ids[low : low + len(texts)]
        begin, end = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
        row = np.repeat(np.arange(len(texts)), end - begin)
        at = np.arange(len(row)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin) + begin[row]
        same = tag[at] == text_tags(texts, sums)[row]
        row, at = row[same], at[same]
        first = (np.cumsum(words.counts) - words.counts)[row] + start[at]
        change = np.zeros(len(words.code) + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + size[at] + PASSAGE_WORDS - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        # A word goes with the blanks behind it.
        next_start = np.minimum(np.append(words.start[1:], len(texts.data)), texts.offsets[1:][words.text])
        change = np.zeros(len(texts.data) + 1, np.int32)
        change[words.start[gone]] += 1
        np.subtract.at(change, next_start[gone], 1)
        keep = np.cumsum(change[:-1]) == 0
        ends = np.concatenate([[0], np.cumsum(texts.total(keep))]).astype(np.int32)
        data = np.ascontiguousarray(texts.data[keep])
        kept.append(pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(data)]))
        n_words.append(words.counts)
        n_removed.append(np.bincount(words.text[gone], minlength=len(texts)))
    return [pa.concat_arrays(kept), pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed))]


def remove_repeats(docs: DataFrame, n_words: str | None = None, n_removed: str | None = None) -> DataFrame:
    """``docs`` with every passage cut from ``text`` that a document of smaller doc_id has.

    A passage is any run of ``PASSAGE_WORDS`` words or more.  All texts are judged as they
    were given.  Optional columns count the words before and the words removed.  A null
    text stays null and has no words; rows that share a doc_id don't affect each other; a
    null doc_id counts as larger than all others; other columns stay as they are.
    """
    spark = docs.sparkSession
    on_workers(spark)
    parts = bucket_count(spark)
    names = docs.columns
    text_at, id_at = names.index("text"), names.index("doc_id")
    # Inside, columns go by position, so any names may come along.
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    schema = StructType(
        [StructField(f"c{i}", f.dataType) for i, f in enumerate(docs.schema.fields)]
        + [StructField("words", LongType()), StructField("removed", LongType())]
    )

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        free_unused()
        texts = texts.select([f"c{i}" for i in range(len(names))]).combine_chunks()
        ids, places = binary_values(repeats["ids"], np.int64), binary_values(repeats["places"], np.uint64)
        if not texts.num_rows:
            none = pa.array([], pa.int64())
            return texts.append_column("words", none).append_column("removed", none)
        column = texts.column(text_at).chunk(0)
        doc_ids = texts.column(id_at).chunk(0).cast(pa.int64()).fill_null(_NO_ID).to_numpy()
        kept, before, gone = without_places(column, doc_ids, ids, places)
        kept = pa.compute.if_else(column.is_valid(), kept.cast(column.type), pa.scalar(None, column.type))
        texts = texts.set_column(text_at, f"c{text_at}", kept)
        return texts.append_column("words", before).append_column("removed", gone)

    dealt = plain.withColumn("part", document_part_column(f"c{id_at}", parts)).groupBy("part")
    result = dealt.cogroup(repeated_places(docs, parts).groupBy("part")).applyInArrow(cut, schema)
    counts = [F.col(c).alias(name) for c, name in (("words", n_words), ("removed", n_removed)) if name]
    return result.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], *counts)


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without repeated passages, and its checksum."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    return remove_repeats(docs, "n_words", "n_removed").select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
