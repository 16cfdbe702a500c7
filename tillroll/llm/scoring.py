"""Scoring documents with an n-gram language model held in one filter.

Words and word pairs of the training documents are counted across the cluster.  Each
count is quantised to its number of binary digits and entered into a Bloom filter
once per digit; how many of these entries are found again gives the count back, at a
fraction of a table's size.  The filter is cut into segments by hash.  Every segment is
built where its n-grams are counted and takes the most frequent ones that fit, so the
filter has a fixed size, small enough to give every worker a copy.  N-grams that did not
fit are counted where all their occurrences meet, in groups by hash, and are scored there
with the same quantised counts; so the scores don't depend on what fits.

The base score needs exact word counts.  Only a bounded list of frequent words is sent
to the workers for it; other words meet their counts in groups by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import bucket_count, documents, on_workers, stored
from tillroll.llm.textwords import binary_values, first_of_runs, free_unused, mix, packed, text_slices, words_of

#: Size of the whole filter: 32 MB.
FILTER_BITS = 1 << 28
HASHES = 3
#: Words whose exact counts every worker knows.
FREQUENT_WORDS = 1 << 18
#: Tokens counted together before their n-grams are sent on.
COUNTED_TOGETHER = 4_000_000
#: Parts of these that are sorted and packed one after the other.
SHARES = 16
#: Weight of the single-word model, in words, against what followed the word before.
PRIOR_WORDS = 200.0

#: The end of a text; it also stands before the first word.
END = np.uint64(0x2545F4914F6CDD1D)


def tokens_of(texts) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all lower-cased words, each text closed by ``END``, and the text of each."""
    words = words_of(texts, lower=True)
    last = np.cumsum(words.counts)
    return np.insert(words.code, last, END), np.insert(words.text, last, np.arange(len(texts)))


def pair_codes(code: np.ndarray) -> np.ndarray:
    """A code for each token with the one before it."""
    before = np.concatenate([[END], code[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + mix(code))


def counted(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order and the sum of their counts."""
    if counts is None:
        ordered = np.sort(codes)
        starts = first_of_runs(ordered)
        return ordered[starts], np.diff(np.append(starts, len(ordered)))
    order = np.argsort(codes)
    starts = first_of_runs(codes[order])
    return codes[order][starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def digits_of(counts: np.ndarray) -> np.ndarray:
    """Binary digits of each count, 0 for 0."""
    return np.frexp(counts.astype(np.float64))[1].astype(np.int64)


def at_least(digits: np.ndarray) -> np.ndarray:
    """The smallest count with so many binary digits."""
    return np.where(digits > 0, 2.0 ** (digits - 1), 0)


def at_most(digits: np.ndarray) -> np.ndarray:
    """The largest count with so many binary digits."""
    return 2.0**digits - 1


class CountFilter:
    """Quantised counts by code: ``segments`` has one row of bytes per bucket.

    N-grams whose count has at most ``left_out`` digits did not fit in their bucket's segment.
    """

    def __init__(self, segments: np.ndarray, left_out: np.ndarray):
        self.segments, self.left_out = segments, left_out

    @staticmethod
    def segment_bytes(buckets: int) -> int:
        return FILTER_BITS // 8 // buckets

    @staticmethod
    def bits(codes: np.ndarray, digit: int, size: int) -> list[np.ndarray]:
        """The places in a segment of ``size`` bits that stand for a digit of each count."""
        hashed = mix(codes + mix(np.array([digit], np.uint64)))
        step = (hashed >> np.uint64(32)) | np.uint64(1)
        return [((hashed + np.uint64(i) * step) % np.uint64(size)).astype(np.int64) for i in range(HASHES)]

    @classmethod
    def segment(cls, codes: np.ndarray, counts: np.ndarray, width: int) -> tuple[bytes, int]:
        """A segment of ``width`` bytes from its n-grams, and the digits up to which they are left out."""
        size = width * 8
        digits = digits_of(counts)
        # Entries that n-grams with at least 1, 2, ... digits need together.
        needed = np.cumsum(np.bincount(digits, weights=digits, minlength=2)[::-1])[::-1][1:]
        # At this load, half of the bits are set.
        left_out = int(np.count_nonzero(needed > size * np.log(2) / HASHES))
        codes, digits = codes[digits > left_out], digits[digits > left_out]
        flags = np.zeros(size, np.uint8)
        for digit in range(1, int(digits.max(initial=0)) + 1):
            for places in cls.bits(codes[digits >= digit], digit, size):
                flags[places] = 1
        return np.packbits(flags, bitorder="little").tobytes(), left_out

    def digits(self, codes: np.ndarray) -> np.ndarray:
        """Binary digits of the count of each code, 0 if it was not entered."""
        found, left = np.zeros(len(codes), np.int64), np.arange(len(codes))
        buckets, width = self.segments.shape
        flat = self.segments.ravel()
        digit = 1
        while len(left) and digit < 64:
            own = codes[left]
            base = (own % np.uint64(buckets)).astype(np.int64) * width
            present = np.ones(len(left), bool)
            for places in self.bits(own, digit, width * 8):
                present &= (flat[base + (places >> 3)] >> (places & 7).astype(np.uint8)) & 1 == 1
            left = left[present]
            found[left] = digit
            digit += 1
        return found

    def settles(self, codes: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Whether the ``digits`` found for each code are its count's, and not those of one left out."""
        left_out = self.left_out[(codes % np.uint64(len(self.left_out))).astype(np.int64)]
        return (left_out == 0) | (digits > left_out)


@dataclass
class Lookup:
    """What the model tells of each token.

    ``score`` is the log10 probability without the terms that are still open: the count of
    an ``open_word``, and the count of an ``open_pair`` together with ``prior``.
    """

    score: np.ndarray
    open_word: np.ndarray
    pair: np.ndarray
    open_pair: np.ndarray
    prior: np.ndarray


class WordModel:
    """Totals, the counts of frequent words, and the filter for all other counts."""

    def __init__(self, tokens: int, words: int, codes: np.ndarray, counts: np.ndarray, filter: CountFilter):
        self.tokens, self.words = tokens, words
        order = np.argsort(codes)
        self.codes, self.counts = codes[order], counts[order]
        self.filter = filter

    def frequent(self, codes: np.ndarray) -> np.ndarray:
        """Exact counts; 0 for words that are not frequent."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.counts[at], 0)

    def look_up(self, code: np.ndarray, exact: np.ndarray) -> Lookup:
        """Each token's probability after the token before it, as far as the filter has the counts.

        Follower counts are rounded down and the count of the word before is rounded
        up, so the probabilities of all followers don't add up to more than one.
        """
        unique, first, inverse = np.unique(code, return_index=True, return_inverse=True)
        count = exact[first].astype(np.float64)
        rare = np.flatnonzero(count == 0)
        digits = self.filter.digits(unique[rare])
        low, high, open_word = count, count.copy(), np.zeros(len(count), bool)
        low[rare], high[rare] = at_least(digits), at_most(digits)
        open_word[rare] = ~self.filter.settles(unique[rare], digits)
        open_word = open_word[inverse]
        prior = PRIOR_WORDS * ((low + 1) / (self.tokens + self.words + 1))[inverse]
        # The last token is an end, which also stands before the first.
        before, open_before = np.roll(high[inverse], 1), np.roll(open_word, 1)
        pair = pair_codes(code)
        unique, inverse = np.unique(pair, return_inverse=True)
        digits = self.filter.digits(unique)
        open_pair = ~self.filter.settles(unique, digits)[inverse] | open_word | open_before
        together = np.minimum(at_least(digits)[inverse], before)
        score = np.where(open_pair, 0, np.log10(together + prior))
        score -= np.where(open_before, 0, np.log10(before + PRIOR_WORDS))
        return Lookup(score, open_word, pair, open_pair, prior)

    def log_probabilities(self, code: np.ndarray, exact: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the token before it, without open terms."""
        return self.look_up(code, exact).score


class HeldCodes:
    """Codes that wait to be counted together, dealt into shares by their bucket.

    Sorting and packing take several times the memory of the codes, so one share is
    counted and given away at a time.
    """

    def __init__(self, kind: int, buckets: int):
        self.kind, self.buckets = kind, buckets
        self.shares: list[list[np.ndarray]] = [[] for _ in range(min(SHARES, buckets))]

    def add(self, codes: np.ndarray) -> None:
        share = codes % np.uint64(self.buckets) % np.uint64(len(self.shares))
        for i, held in enumerate(self.shares):
            held.append(codes[share == i])

    def counts(self) -> Iterator[pa.RecordBatch]:
        """The distinct codes of each bucket with their counts; none are held afterwards."""
        for share, held in enumerate(self.shares):
            if not held:
                continue
            codes, counts = counted(np.concatenate(held))
            held.clear()
            own = np.arange(share, self.buckets, len(self.shares), dtype=np.int32)
            # Most n-grams occur once; these travel without a count.
            for once in (True, False):
                some = (counts == 1) == once
                c, n = codes[some], counts[some].astype(np.uint32)
                bucket = (c % np.uint64(self.buckets)).astype(np.int32)
                by = np.argsort(bucket, kind="stable")
                edges = np.append(np.searchsorted(bucket[by], own), len(c))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(own),
                        pa.array(np.full(len(own), self.kind + 2 * once, np.int32)),
                        packed(c[by], edges),
                        packed(n[:0], np.zeros(len(own) + 1)) if once else packed(n[by], edges),
                    ],
                    ["bucket", "kind", "codes", "counts"],
                )


def learn(texts: DataFrame) -> WordModel:
    """Count the words and word pairs of all rows of ``text``."""
    spark = texts.sparkSession
    on_workers(spark)
    buckets = bucket_count(spark)
    width = CountFilter.segment_bytes(buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = HeldCodes(0, buckets), HeldCodes(1, buckets)
        held = 0
        for batch in batches:
            for _, part in text_slices(batch["text"]):
                code, _ = tokens_of(part)
                words.add(code)
                pairs.add(pair_codes(code))
                held += len(code)
                if held >= COUNTED_TOGETHER:
                    yield from words.counts()
                    yield from pairs.counts()
                    held = 0
        yield from words.counts()
        yield from pairs.counts()
        free_unused()

    def total(table: pa.Table) -> pa.Table:
        free_unused()
        kind = table["kind"].to_numpy()
        sums = []
        for k in (0, 1):
            many, once = table.filter(pa.array(kind == k)), table.filter(pa.array(kind == k + 2))
            single = binary_values(once["codes"], np.uint64)
            codes = np.concatenate([single, binary_values(many["codes"], np.uint64)])
            counts = np.concatenate([np.ones(len(single), np.int64), binary_values(many["counts"], np.uint32)])
            sums.append(counted(codes, counts.astype(np.int64)))
        (words, n), (pairs, m) = sums
        top = np.argsort(-n, kind="stable")[: max(1, FREQUENT_WORDS // buckets)]
        rest = np.ones(len(words), bool)
        rest[top] = False
        segment, left_out = CountFilter.segment(np.concatenate([words[rest], pairs]), np.concatenate([n[rest], m]), width)
        row = [table["bucket"][0].as_py(), int(n.sum()), len(n), words[top].tobytes(), n[top].tobytes(), segment, left_out]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int32()]
        names = ["bucket", "tokens", "words", "codes", "counts", "segment", "left_out"]
        return pa.table([pa.array([v], t) for v, t in zip(row, types)], names)

    grams = texts.select("text").mapInArrow(run, "bucket int, kind int, codes binary, counts binary")
    parts = stored(
        grams.groupBy("bucket").applyInArrow(
            total, "bucket int, tokens bigint, words bigint, codes binary, counts binary, segment binary, left_out int"
        ),
        "word-counts",
    )
    segments = np.zeros((buckets, width), np.uint8)
    left_out = np.zeros(buckets, np.int64)
    tokens, words, codes, counts = 0, 0, [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    # One row per bucket; together they have the fixed size of the filter and the word list.
    for row in parts.toLocalIterator():
        segments[row.bucket], left_out[row.bucket] = np.frombuffer(row.segment, np.uint8), row.left_out
        tokens, words = tokens + row.tokens, words + row.words
        codes.append(np.frombuffer(row.codes, np.uint64))
        counts.append(np.frombuffer(row.counts, np.int64))
    return WordModel(tokens, words, np.concatenate(codes), np.concatenate(counts), CountFilter(segments, left_out))


SCORED = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double"
#: What texts ask of a bucket; the rows that ask have nothing in the columns of ``SCORED``.
ASKED = "bucket int, codes binary, pairs binary, priors binary, asks binary, first bigint"
#: What a bucket answers to a text; the answers to many texts travel as one value.
ANSWER = np.dtype([("row", np.int64), ("n_known", np.int32), ("base", np.float64), ("score", np.float64)])


def asks_of(table: pa.Table) -> np.ndarray:
    """Twice the row of the text that asks, plus one if it is learned from."""
    own = binary_values(table["asks"], np.uint32)
    sizes = pa.compute.binary_length(table["asks"]).to_numpy() // own.itemsize
    return own + 2 * np.repeat(table["first"].to_numpy(), sizes)


def learned_counts(codes: np.ndarray, asks: np.ndarray) -> np.ndarray:
    """For each code, how many of its occurrences are in texts that are learned from."""
    order = np.argsort(codes)
    starts = first_of_runs(codes[order])
    counts = np.zeros(len(codes), np.int64)
    if len(starts):
        sums = np.add.reduceat(asks[order] & 1, starts)
        counts[order] = np.repeat(sums, np.diff(np.append(starts, len(order))))
    return counts


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: token counts, exact single-word score, and the model's score.

    The model learns from all rows where ``held_out`` is false.  A null text counts as
    empty and has the end token alone; repeated rows are learned and scored each; no
    documents give no rows.
    """
    spark = docs.sparkSession
    slim = docs.select(F.col("doc_id").cast("bigint"), "text", held_out.alias("held_out"))
    model = learn(slim.filter(~F.col("held_out")))
    shared, buckets = spark.sparkContext.broadcast(model), bucket_count(spark)
    outcomes = model.tokens + model.words + 1
    names = [c.split()[0] for c in f"{ASKED}, {SCORED}".split(", ")]
    scored = names[-len(SCORED.split(", ")) :]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        next_row = TaskContext.get().partitionId() << 36
        for batch in batches:
            apart = batch["held_out"].to_numpy(zero_copy_only=False)
            for low, texts in text_slices(batch["text"]):
                n = len(texts)
                code, text = tokens_of(texts)
                exact = model.frequent(code)
                rows = next_row + np.arange(n)
                next_row += n
                found = model.look_up(code, exact)
                # The lowest bit tells whether the text is learned from.
                asks = (2 * np.arange(n) + ~apart[low : low + n]).astype(np.uint32)[text]
                first = pa.array(np.full(buckets, rows[0]))
                own = [
                    pa.array(rows),
                    batch["doc_id"].slice(low, n),
                    batch["held_out"].slice(low, n),
                    pa.array(np.bincount(text, minlength=n)),
                    pa.array(np.bincount(text[exact > 0], minlength=n).astype(np.int64)),
                    pa.array(np.bincount(text, np.log10(exact + 1.0), n)),
                    pa.array(np.bincount(text, found.score, n)),
                ]
                spread = pa.array((rows % buckets).astype(np.int32))
                yield pa.RecordBatch.from_arrays([spread, *[pa.nulls(n, pa.binary())] * 4, pa.nulls(n, pa.int64()), *own], names)
                nothing = [pa.nulls(buckets, a.type) for a in own]
                rare = (exact == 0) & ~found.open_word
                # All occurrences of a pair ask in one place: with an open word, where that word is counted.
                for tokens, sent in (
                    (rare, {"codes": code}),
                    (found.open_word, {"codes": code, "pairs": found.pair}),
                    (found.open_pair & ~found.open_word, {"pairs": found.pair, "priors": found.prior.astype(np.float32)}),
                ):
                    at = np.flatnonzero(tokens)
                    if not len(at):
                        continue
                    bucket = (next(iter(sent.values()))[at] % np.uint64(buckets)).astype(np.int64)
                    at = at[np.argsort(bucket, kind="stable")]
                    edges = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))])
                    sent = {c: packed(v[at], edges) for c, v in (sent | {"asks": asks}).items()}
                    asked = [sent.get(c, pa.nulls(buckets, pa.binary())) for c in names[1:5]]
                    to = pa.array(np.arange(buckets, dtype=np.int32))
                    yield pa.RecordBatch.from_arrays([to, *asked, first, *nothing], names)

    def count_rare(table: pa.Table) -> pa.Table:
        free_unused()
        has = {c: pa.compute.is_valid(table[c]) for c in ("row", "codes", "pairs")}
        asked = table.filter(has["codes"])
        asks = asks_of(asked)
        count = learned_counts(binary_values(asked["codes"], np.uint64), asks)
        told = [(asks, count > 0, np.log10(count + 1.0), np.zeros(len(asks)))]

        asked = table.filter(pa.compute.and_(has["codes"], has["pairs"]))
        asks = asks_of(asked)
        word = digits_of(learned_counts(binary_values(asked["codes"], np.uint64), asks))
        pair = digits_of(learned_counts(binary_values(asked["pairs"], np.uint64), asks))
        prior = PRIOR_WORDS * (at_least(word) + 1) / outcomes
        # An open word also stands before the next token.
        score = np.log10(at_least(pair) + prior) - np.log10(at_most(word) + PRIOR_WORDS)
        told.append((asks, np.zeros(len(asks)), np.zeros(len(asks)), score))

        asked = table.filter(pa.compute.and_not(has["pairs"], has["codes"]))
        asks, prior = asks_of(asked), binary_values(asked["priors"], np.float32).astype(np.float64)
        pair = digits_of(learned_counts(binary_values(asked["pairs"], np.uint64), asks))
        told.append((asks, np.zeros(len(asks)), np.zeros(len(asks)), np.log10(at_least(pair) + prior)))

        asks, *values = (np.concatenate(v) for v in zip(*told))
        rows, at = np.unique(asks >> 1, return_inverse=True)
        answers = np.zeros(len(rows), ANSWER)
        answers["row"] = rows
        for name, value in zip(ANSWER.names[1:], values):
            answers[name] = np.bincount(at, value, len(rows))
        home = rows % buckets
        edges = np.concatenate([[0], np.cumsum(np.bincount(home, minlength=buckets))])
        whole = table.filter(has["row"]).select(["bucket", *scored])
        sent = {"bucket": pa.array(np.arange(buckets, dtype=np.int32))}
        sent |= {f.name: pa.nulls(buckets, f.type) for f in whole.schema if f.name != "bucket"}
        answered = pa.table(sent | {"answers": packed(answers[np.argsort(home, kind="stable")], edges)})
        return pa.concat_tables([whole.append_column("answers", pa.nulls(len(whole), pa.binary())), answered])

    def add_up(table: pa.Table) -> pa.Table:
        whole = table.filter(pa.compute.is_valid(table["row"])).select(scored).sort_by("row")
        answers = binary_values(table.filter(pa.compute.is_null(table["row"]))["answers"], ANSWER)
        at = np.searchsorted(whole["row"].to_numpy(), answers["row"])
        for name in ANSWER.names[1:]:
            i = whole.schema.get_field_index(name)
            total = whole[name].to_numpy() + np.bincount(at, answers[name], len(whole))
            whole = whole.set_column(i, name, pa.array(total).cast(whole.schema.field(i).type))
        return whole

    asked = slim.mapInArrow(run, f"{ASKED}, {SCORED}")
    parts = asked.groupBy("bucket").applyInArrow(count_rare, f"bucket int, {SCORED}, answers binary")
    each = parts.groupBy("bucket").applyInArrow(add_up, SCORED)
    scale = float(np.log10(outcomes))
    return each.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; one in seven, by hash of its id, is not learned from."""
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(documents(spark, data_dir), apart)
