"""Language identification with one filter for all languages.

The filter is a table of bit masks, one bit per language.  A character sequence is
hashed to a few places of the table; the languages whose bit is set in all of them
contain it.  For each text the hits per language are counted, the hits expected from
chance collisions are taken off, and the language with the largest rest wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, on_workers
from tillroll.llm.textwords import mix, text_slices

#: Bytes in a sequence.
GRAM = 4
PLACES = 1 << 20
HASHES = 2
#: The filter learns from about this many texts of each language, chosen by hash.
TEXTS_PER_LANGUAGE = 4_000
#: Sequences rarer than this in a language are not kept, so it has at most 1 / MIN_SHARE.
MIN_SHARE = 1e-5
#: A language owns a sequence if it is at least this often as frequent as in any other.
OWN_RATIO = 0.2
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_PLAIN = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32).astype(np.uint32)


def grams(texts) -> tuple[np.ndarray, np.ndarray]:
    """All byte sequences of lower-cased texts, anything but letters read as space, and their texts."""
    data = _PLAIN[texts.data]
    n = max(0, len(data) - GRAM + 1)
    code = np.zeros(n, np.uint32)
    for i in range(GRAM):
        code = (code << np.uint32(8)) | data[i : n + i]
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    # Within one text, and not two spaces at the start.
    ok = (text[:n] == text[GRAM - 1 :]) & (code >> np.uint32(16) != 0x2020)
    return code[ok], text[:n][ok]


def in_training(doc_id: str = "doc_id") -> Column:
    """Whether a labelled document may be learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 != 2, F.lit(True))


def gram_shares(labelled: DataFrame) -> DataFrame:
    """(lang, gram, share): how much of each language's text a frequent sequence makes up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            of_row = langs.indices.to_numpy()
            for low, texts in text_slices(pc.utf8_lower(batch["text"])):
                code, text = grams(texts)
                key = of_row[low + text].astype(np.uint64) << np.uint64(32) | code
                unique, count = np.unique(key, return_counts=True)
                lang = langs.dictionary.take(pa.array((unique >> np.uint64(32)).astype(np.int64)))
                gram = (unique & np.uint64(0xFFFFFFFF)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([lang, pa.array(gram), pa.array(count)], ["lang", "gram", "n"])

    counts = (
        labelled.select("lang", "text")
        .mapInArrow(run, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("_all"))
    shares = counts.join(totals, F.col("lang") == F.col("_lang")).withColumn("share", F.col("n") / F.col("_all"))
    return shares.filter(F.col("share") >= MIN_SHARE).select("lang", "gram", "share")


class LanguageFilter:
    """The table of language masks; more than 64 languages take further tables."""

    def __init__(self, langs: list[str], owned: list[np.ndarray]):
        self.langs = langs
        self.tables = np.zeros((-(-len(langs) // 64) or 1, PLACES), np.uint64)
        for i, codes in enumerate(owned):
            for places in self.places(codes):
                self.tables[i // 64][places] |= np.uint64(1) << np.uint64(i % 64)
        fill = [((t >> np.uint64(b)) & np.uint64(1)).mean() for t in self.tables for b in range(64)]
        self.by_chance = np.array(fill[: len(langs)]) ** HASHES

    @staticmethod
    def places(codes: np.ndarray) -> list[np.ndarray]:
        hashed = mix(codes.astype(np.uint64) + np.uint64(1))
        return [((hashed >> np.uint64(20 * i)) % np.uint64(PLACES)).astype(np.int64) for i in range(HASHES)]

    def hit_shares(self, texts) -> np.ndarray:
        """Per text and language: the share of its sequences that the language owns."""
        code, text = grams(texts)
        # Each different sequence of the slice is looked up once.
        unique, inverse = np.unique(code, return_inverse=True)
        places, hits = self.places(unique), []
        for table in self.tables:
            masks = table[places[0]]
            for other in places[1:]:
                masks = masks & table[other]
            for bit in range(min(64, len(self.langs) - len(hits))):
                found = ((masks >> np.uint64(bit)) & np.uint64(1)).astype(bool)
                hits.append(np.bincount(text[found[inverse]], minlength=len(texts)))
        total = np.maximum(np.bincount(text, minlength=len(texts)), 1)
        return (np.array(hits).T / total[:, None] - self.by_chance) / (1 - self.by_chance)


def learn(labelled: DataFrame) -> LanguageFilter:
    """Learn from rows with text and lang; each language gives a bounded sample."""
    on_workers(labelled.sparkSession)
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    langs = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not langs:
        return LanguageFilter([], [])
    shares = F.create_map(*[F.lit(v) for x in langs for v in (x, min(1.0, TEXTS_PER_LANGUAGE / sizes[x]))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(shares, F.col("lang")) * (1 << 20)
    table = gram_shares(labelled.filter(drawn)).toPandas()
    own = table[table.share >= OWN_RATIO * table.groupby("gram").share.transform("max")]
    return LanguageFilter(langs, [own.gram[own.lang == x].to_numpy() for x in langs])


def identify(text: str, model: LanguageFilter, spark: SparkSession) -> Column:
    """A struct column with ``lang`` and ``score``, the share of sequences that speak for it.

    ``und`` for a null text or one without a letter; a text that no language knows gets
    the most frequent one with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = np.array([*model.langs, UNKNOWN], object)
        for column in batches:
            best, score = np.full(len(column), len(model.langs)), np.zeros(len(column))
            if model.langs:
                for low, texts in text_slices(pc.utf8_lower(column.fill_null(""))):
                    shares = model.hit_shares(texts)
                    high = low + len(texts)
                    best[low:high] = shares.argmax(axis=1)
                    score[low:high] = shares.max(axis=1).clip(0, 1)
                    plain = texts.total((_PLAIN[texts.data] != 32) & (texts.data < 128)) > 0
                    for i in np.flatnonzero(~plain):
                        content = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()
                        if not _LETTER.search(content):
                            best[low + i], score[low + i] = len(model.langs), 0.0
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    return F.arrow_udf(run, "struct<lang: string, score: double>")(F.col(text))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, data_dir)
    model = learn(docs.filter(in_training() & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    return docs.select("doc_id", (~in_training()).alias("held_out"), identify("text", model, spark).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
