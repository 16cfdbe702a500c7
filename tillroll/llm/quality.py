"""Quality rules whose limits adapt to each language and source.

Every text is measured; for each (language, source) a mergeable quantile sketch
of every measure gives the quartiles, and a text is rejected when a measure lies
far outside them.  So a source of tables or code keeps its own idea of normal.
The fewer texts a source has, the less its quartiles are certain and the wider are its limits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import documents, on_workers, stored, whole_row
from tillroll.llm.textwords import (
    first_of_runs,
    mix,
    range_code,
    running_code,
    shingle_codes,
    text_slices,
    words_of,
)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]
STATS_TYPE = "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">"

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"

#: Per measure: how far beyond the quartiles a text may lie, in quartile distances,
#: and the least width allowed where a group hardly varies.
LIMITS = {
    "mean_word_chars": (5.0, 1.5),
    "symbols_per_word": (5.0, 0.15),
    "dup_line_words": (5.0, 0.3),
    "repeat_words": (5.0, 0.3),
    "marks_per_word": (5.0, 0.2),
    "capitals_per_char": (5.0, 0.2),
}
#: Base rules, the same everywhere: fewest words, and the largest share of repeated words.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: The quartiles of n texts are uncertain by about a quartile distance over the root of n.
#: Limits are wider by this many times 1 / sqrt(n).
WIDER_IF_FEW = 2.0


def _is_one_of(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _MARK = _is_one_of(SYMBOLS), _is_one_of(MARKS)
_NOT_BLANK = ~_is_one_of(b" \t\n\x0b\x0c\r")
_CAPITAL = _is_one_of(bytes(range(65, 91)))
_CHAR_START = (np.arange(256) & 0xC0) != 0x80


def _repeated_lines(texts, sums) -> np.ndarray:
    """Lines per text that hold a word and equal an earlier line of the text."""
    data, offsets = texts.data, texts.offsets
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    owner = np.searchsorted(offsets, start, side="right") - 1
    # A line ends at its break, or with its text.
    end = np.minimum(np.append(start[1:], len(data) + 1) - 1, offsets[1:][np.minimum(owner, len(texts) - 1)])
    worded = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_NOT_BLANK[data], out=worded[1:])
    ok = (owner < len(texts)) & (end > start)
    start, end, owner = start[ok], end[ok], owner[ok]
    # The last text's end is no break, so its last byte belongs to the line.
    at_edge = np.isin(end + 1, offsets[1:]) & (data[np.minimum(end, len(data) - 1)] != 10)
    end = np.where(at_edge, end + 1, end)
    ok = worded[end] > worded[start]
    start, end, owner = start[ok], end[ok], owner[ok]
    key = mix(range_code(sums, start, end) + mix(owner.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    repeat = np.ones(len(order), bool)
    repeat[first_of_runs(key[order])] = False
    return np.bincount(owner[order[repeat]], minlength=len(texts))


def _repeated_words(words, n_texts: int) -> np.ndarray:
    """Words per text inside a three-word run that the text holds twice or more."""
    code, at = shingle_codes(words, 3)
    key = mix(code + mix(words.text[at].astype(np.uint64)))
    order = np.argsort(key)
    starts = first_of_runs(key[order])
    size = np.diff(np.append(starts, len(order)))
    again = at[order[np.repeat(size > 1, size)]]
    covered = np.zeros(len(words.code), bool)
    for shift in range(3):
        covered[again + shift] = True
    return np.bincount(words.text[covered], minlength=n_texts)


def measure(column: pa.Array) -> pa.Array:
    """The counts named in ``COUNTS`` for each text; a null text has none of anything."""
    parts = []
    for _, texts in text_slices(column):
        sums = running_code(texts)
        words = words_of(texts, sums=sums)
        parts.append(
            [
                words.counts,
                texts.total(_NOT_BLANK[texts.data] & _CHAR_START[texts.data]),
                texts.total(_SYMBOL[texts.data]),
                _repeated_lines(texts, sums),
                _repeated_words(words, len(texts)),
                texts.total(_MARK[texts.data]),
                texts.total(_CAPITAL[texts.data]),
            ]
        )
    columns = zip(*parts) if parts else [[np.zeros(0)] for _ in COUNTS]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns], COUNTS)


def text_counts(text: str) -> Column:
    """A struct column with the counts of ``measure``."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield measure(column)

    # Marked so, Spark doesn't measure a text again for a filter on the result.
    return F.arrow_udf(run, STATS_TYPE).asNondeterministic()(F.col(text))


def measures(counts: str) -> dict[str, Column]:
    """What the adaptive limits look at: shares, so that long and short texts compare."""
    c = F.col(counts)
    words, chars = F.greatest(c.n_words, F.lit(1)), F.greatest(c.word_chars, F.lit(1))
    return {
        "mean_word_chars": c.word_chars / words,
        "symbols_per_word": c.n_symbols / words,
        "dup_line_words": c.n_dup_lines / words,
        "repeat_words": c.n_repeat_words / words,
        "marks_per_word": c.n_marks / words,
        "capitals_per_char": c.n_capitals / chars,
    }


def base_failed(counts: str) -> Column:
    c = F.col(counts)
    return (c.n_words < MIN_WORDS) | (100 * c.n_repeat_words > MAX_REPEAT_PERCENT * c.n_words)


def adaptive_limits(measured: DataFrame, counts: str) -> DataFrame:
    """Lowest and highest allowed value of each measure, per language and source.

    One row per (lang, source), nulls being groups of their own.  Texts that fail
    the base rules don't shape the limits.
    """
    m = measures(counts)
    sketches = (
        measured.filter(~base_failed(counts))
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(v).alias(k) for k, v in m.items()])
    )
    sketches = stored(sketches, "quality-sketches")
    wider = 1 + WIDER_IF_FEW / F.sqrt("_n")
    limits = []
    for k in m:
        low, high = (F.kll_sketch_get_quantile_double(F.col(k), F.lit(q)) for q in (0.25, 0.75))
        times, least = LIMITS[k]
        width = wider * F.greatest(F.lit(times) * (high - low), F.lit(least))
        limits += [(low - width).alias("min_" + k), (high + width).alias("max_" + k)]
    return sketches.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits)


def judge(measured: DataFrame, limits: DataFrame, counts: str, kept: str) -> DataFrame:
    """``measured`` with a boolean ``kept``: false if a base rule or an adaptive limit fails."""
    columns = measured.columns
    inside = F.lit(True)
    for k, v in measures(counts).items():
        inside &= v.between(F.col("min_" + k), F.col("max_" + k))
    same_group = measured["lang"].eqNullSafe(F.col("_lang")) & measured["source"].eqNullSafe(F.col("_source"))
    # A group without limits holds only texts that fail the base rules.
    return measured.join(limits, same_group, "left").select(
        *columns, (~base_failed(counts) & F.coalesce(inside, F.lit(True))).alias(kept)
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its counts, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails; repeated rows are judged alike;
    null languages and sources form groups of their own; columns other than
    doc_id, text, lang and source are ignored; no documents give no rows.
    """
    on_workers(docs.sparkSession)
    measured = stored(docs.select("doc_id", "lang", "source", text_counts("text").alias("counts")), "quality-counts")
    judged = judge(measured, adaptive_limits(measured, "counts"), "counts", "kept")
    return judged.select(
        "doc_id",
        *[F.col("counts")[c].alias(c) for c in COUNTS[:5]],
        base_failed("counts").alias("base_failed"),
        "kept",
        *[F.col("counts")[c].alias(c) for c in COUNTS[5:]],
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``quality_verdicts`` keeps, with their columns as they are."""
    on_workers(docs.sparkSession)
    slim = docs.select("lang", "source", text_counts("text").alias("_counts"))
    limits = stored(adaptive_limits(stored(slim, "quality-counts"), "_counts"), "quality-limits")
    measured = docs.select(whole_row(docs).alias("_row"), "lang", "source", text_counts("text").alias("_counts"))
    return judge(measured, limits, "_counts", "_kept").filter("_kept").select("_row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(documents(spark, data_dir))
