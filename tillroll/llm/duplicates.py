"""Near-duplicate documents: a similarity join of their word shingles, without missed links.

Two sets of Jaccard similarity s differ in few elements for their size.  The shingles
are dealt into parts by hash; with more parts than half the differences allowed, some
part differs in one element at most, and of its three subparts two agree entirely.  So
each document is given one signature for every two of the three subparts of every
part, and all similar pairs share a signature.  The number of parts depends on the size
band of the set.  Documents with a common signature are then compared exactly.

Identical shingle sets count as one node from the start, so groups of copies, however
large, never meet as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import bucket_count, documents, free_name, on_workers, stored
from tillroll.llm.textwords import (
    Words,
    binary_values,
    first_of_runs,
    free_unused,
    mix,
    packed,
    shingle_codes,
    text_slices,
    words_of,
)

#: Sizes of a band lie within this power of the similarity of each other.
BAND_POWER = 2
#: Parts beyond those the differences can spoil: as many signatures may be empty.
SPARE_PARTS = 2
#: Bytes kept of a shingle's fingerprint when two sets are compared.
CODE_BYTES = 5
#: Cells of a profile, and how many shingles a set may have for each unit of its counts:
#: a cell then holds about 78 units, far from the 255 it has room for.
PROFILE = 256
PROFILED_SIZE = 20_000
#: Larger sets have a second profile with a cell for every four to eight shingles; the first
#: one says little about them.
COARSE_SIZE = 2_048
#: Up to so many nodes of a signature are paired by a join, more in blocks of bounded size.
FEW_NODES = 16
BLOCK_NODES = 512
#: Different nodes that a group's nodes are compared with in the second round.
HUBS = 16
#: Size of the bitmap of wanted rows: 4 MB.
BITMAP_BITS = 1 << 25


class Similarity:
    """Shingle length and least similarity in percent, with what follows from them."""

    def __init__(self, shingle_words: int, percent: int):
        self.shingle_words, self.percent = shingle_words, percent
        ratio = percent / 100
        self.band_edges = [1]
        while self.band_edges[-1] < 1 << 40:
            self.band_edges.append(max(self.band_edges[-1] + 1, int(self.band_edges[-1] / ratio**BAND_POWER)))
        self.starts = np.array(self.band_edges, np.int64)
        # Sets of sizes a and b and this similarity differ in (a + b)(1 - s) / (1 + s) elements at most.
        differ = 2 * (np.append(self.starts[1:], self.starts[-1] * 2) - 1) * (100 - percent) // (100 + percent)
        self.parts = differ // 2 + 1 + SPARE_PARTS

    def bands(self, sizes: np.ndarray) -> list[np.ndarray]:
        """The band of each size, and the next band where a similar set may lie in it (else -1)."""
        own = np.searchsorted(self.starts, sizes, side="right") - 1
        reach = np.searchsorted(self.starts, sizes * 100 // self.percent, side="right") - 1
        return [own, np.where(reach > own, own + 1, -1)]


def shingle_sets(texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order: fingerprints, their texts, and the size of each set.

    A text with fewer words than a shingle has one, made of all its words.
    """
    words: Words = words_of(texts, lower=True)
    code, at = shingle_codes(words, shingle_words)
    owner = words.text[at]
    first = np.cumsum(words.counts) - words.counts
    for size in range(1, shingle_words):
        short = first[words.counts == size]
        if len(short):
            part = Words(
                np.repeat(np.arange(len(short)), size), words.code[(short[:, None] + np.arange(size)).ravel()], short, short, short
            )
            code = np.concatenate([code, mix(shingle_codes(part, size)[0] + np.uint64(size))])
            owner = np.concatenate([owner, words.text[short]])
    order = np.lexsort((code, owner))
    code, owner = code[order], owner[order]
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
    code, owner = code[keep], owner[keep]
    return code, owner, np.bincount(owner, minlength=len(texts))


def set_codes(code: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One fingerprint for each whole set; empty sets have 0."""
    sums = np.zeros(n, np.uint64)
    np.add.at(sums, owner, mix(code))
    return mix(sums) | (np.bincount(owner, minlength=n) > 0).astype(np.uint64)


def signatures(code: np.ndarray, owner: np.ndarray, sizes: np.ndarray, like: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of the sets, and the set of each."""
    found, owners = [], []
    spread = mix(code + np.uint64(0x5851F42D4C957F2D))
    for band in like.bands(sizes):
        band = np.where(sizes > 0, band, -1)
        parts = np.where(band >= 0, like.parts[band], 0)
        offset = np.cumsum(parts) - parts
        own = parts[owner] > 0
        set_, value = owner[own], spread[own]
        # The subpart comes from the high bits of the hash, the sum from all of them.
        subpart = ((value >> np.uint64(32)) * (3 * parts[set_]).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(3 * int(parts.sum()), np.uint64)
        np.add.at(sums, 3 * offset[set_] + subpart, value | np.uint64(1))
        sums = sums.reshape(-1, 3)
        part_set = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(len(part_set)) - offset[part_set]
        place = (band[part_set].astype(np.uint64) << np.uint64(44)) + number.astype(np.uint64) * np.uint64(4)
        pairs = [(0, 1), (0, 2), (1, 2)]
        empty = np.stack([(sums[:, a] == 0) & (sums[:, b] == 0) for a, b in pairs])
        # Where few parts have an empty pair, some other part vouches for each similar set.
        crowded = np.bincount(part_set, weights=empty.any(axis=0), minlength=len(sizes)) > SPARE_PARTS
        for i, (a, b) in enumerate(pairs):
            use = ~empty[i] | crowded[part_set]
            found.append(mix(mix(sums[use, a] + mix(place[use] + np.uint64(i))) + sums[use, b]))
            owners.append(part_set[use])
    return np.concatenate(found), np.concatenate(owners)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """key, doc_id and text; only rows that repeat both doc_id and text share a key."""
    return docs.select(row_key(), F.col("doc_id").cast("bigint"), "text")


def row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("key")


def document_sets(docs: DataFrame, like: Similarity) -> DataFrame:
    """key, doc_id, node (fingerprint of its shingle set, null if empty) and n_shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in text_slices(batch["text"]):
                code, owner, sizes = shingle_sets(texts, like.shingle_words)
                node = set_codes(code, owner, len(texts)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].slice(low, len(texts)),
                        batch["doc_id"].slice(low, len(texts)),
                        pa.array(node, mask=sizes == 0),
                        pa.array(sizes),
                    ],
                    ["key", "doc_id", "node", "n_shingles"],
                )

    return keyed_texts(docs).mapInArrow(run, "key bigint, doc_id bigint, node bigint, n_shingles bigint")


def shared_signatures(docs: DataFrame, like: Similarity) -> DataFrame:
    """(signature, node) for all signatures that two or more different nodes have.

    Signatures travel in packed groups by hash.  Of the nodes that share one within a
    slice of the input, only the smallest is sent to the signature's group; the others
    are known to share it and go to groups of their own, so that no group grows with
    the number of similar documents.
    """
    buckets = bucket_count(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                code, owner, sizes = shingle_sets(texts, like.shingle_words)
                nodes = set_codes(code, owner, len(texts)).view(np.int64)
                # One text for each node.
                first = np.unique(nodes, return_index=True)[1]
                single = np.zeros(len(texts), bool)
                single[first] = True
                keep = single[owner]
                signature, set_ = signatures(code[keep], owner[keep], np.where(single, sizes, 0), like)
                order = np.lexsort((nodes[set_], signature))
                signature, node = signature[order], nodes[set_[order]]
                starts = first_of_runs(signature)
                size = np.diff(np.append(starts, len(signature)))
                probe = np.zeros(len(signature), bool)
                probe[starts] = True
                known = np.repeat(size > 1, size)
                # The smallest node is sent both as a probe and, if shared here, as known.
                for mask, kind in ((probe, 0), (known, 1)):
                    s, n = signature[mask], node[mask]
                    bucket = ((s if kind == 0 else mix(n.view(np.uint64) ^ s)) % np.uint64(buckets)).astype(np.int64)
                    by = np.argsort(bucket, kind="stable")
                    edges = np.searchsorted(bucket[by], np.arange(buckets + 1))
                    full = np.flatnonzero(np.diff(edges))
                    bounds = np.append(edges[full], edges[-1])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(full.astype(np.int32)),
                            pa.array(np.full(len(full), kind, np.int32)),
                            packed(s[by], bounds),
                            packed(n[by], bounds),
                        ],
                        ["bucket", "kind", "signatures", "nodes"],
                    )

    def meet(table: pa.Table) -> pa.Table:
        free_unused()
        kind = table["kind"].to_numpy()
        known, probes = table.filter(pa.array(kind == 1)), table.filter(pa.array(kind == 0))
        s, n = binary_values(probes["signatures"], np.uint64), binary_values(probes["nodes"], np.int64)
        order = np.lexsort((n, s))
        s, n = s[order], n[order]
        new = np.ones(len(s), bool)
        new[1:] = (s[1:] != s[:-1]) | (n[1:] != n[:-1])
        s, n = s[new], n[new]
        starts = first_of_runs(s)
        size = np.diff(np.append(starts, len(s)))
        shared = np.repeat(size > 1, size)
        s = np.concatenate([s[shared].view(np.int64), binary_values(known["signatures"], np.int64)])
        n = np.concatenate([n[shared], binary_values(known["nodes"], np.int64)])
        return pa.table([pa.array(s), pa.array(n)], ["signature", "node"])

    sent = docs.select("text").mapInArrow(run, "bucket int, kind int, signatures binary, nodes binary")
    found = sent.groupBy("bucket").applyInArrow(meet, "signature bigint, node bigint")
    return found.distinct()


def _set_bytes(code: np.ndarray, sizes: np.ndarray) -> pa.Array:
    short = code.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]
    return packed(short.ravel(), np.concatenate([[0], np.cumsum(sizes)]) * CODE_BYTES)


def _set_codes(value: pa.Scalar) -> np.ndarray:
    whole = np.zeros((len(value.as_buffer()) // CODE_BYTES, 8), np.uint8)
    whole[:, :CODE_BYTES] = np.frombuffer(value.as_buffer(), np.uint8).reshape(-1, CODE_BYTES)
    return np.sort(whole.view(np.uint64).ravel())


def profile_unit(sizes: np.ndarray) -> np.ndarray:
    """How many shingles one unit of a profile stands for."""
    return 1 + np.asarray(sizes, np.int64) // PROFILED_SIZE


def near_enough(x: np.ndarray, y: np.ndarray, n_x, n_y, like: Similarity) -> np.ndarray:
    """Which pairs of sets their sizes and profiles don't rule out.

    A profile counts a set's shingles by hash value, rounded up to whole units; two sets
    can't have more shingles in common than their profiles have.
    """
    x, y = np.broadcast_arrays(x, y)
    units = [np.broadcast_to(profile_unit(n), len(x)) for n in (n_x, n_y)]
    common = np.minimum(x, y).sum(axis=1, dtype=np.int64)
    # Only the largest sets count in units of several shingles.
    large = np.flatnonzero((units[0] > 1) | (units[1] > 1))
    common[large] = np.minimum(x[large] * units[0][large, None], y[large] * units[1][large, None]).sum(axis=1)
    return (100 * common >= like.percent * (n_x + n_y - common)) & (
        100 * np.minimum(n_x, n_y) >= like.percent * np.maximum(n_x, n_y)
    )


def near_pairs(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The node pairs (a, b) that ``near_enough`` leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (binary_values(batch[c], np.uint8).reshape(-1, PROFILE) for c in ("profile_a", "profile_b"))
            near = near_enough(x, y, batch["n_a"].to_numpy(), batch["n_b"].to_numpy(), like)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    sides = [
        sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("profile").alias(f"profile_{x}"))
        for x in ("a", "b")
    ]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(run, "a bigint, b bigint")


def fine_profile(code: np.ndarray) -> bytes:
    """How many shingles of one set lie in each equal range of hash values; empty for a small set."""
    if len(code) <= COARSE_SIZE:
        return b""
    bits = (len(code) // 8).bit_length()
    return np.bincount(code >> np.uint64(64 - bits), minlength=1 << bits).clip(max=255).astype(np.uint8).tobytes()


def finely_near_pairs(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The node pairs (a, b) that the second profiles don't rule out, where both have one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.ones(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = (np.frombuffer(batch[c][i].as_buffer(), np.uint8) for c in ("fine_a", "fine_b"))
                if len(x) and len(y):
                    cells = min(len(x), len(y))
                    x, y = (v.reshape(cells, -1).sum(axis=1, dtype=np.int64) for v in (x, y))
                    common = int(np.minimum(x, y).sum())
                    near[i] = 100 * common >= like.percent * (int(x.sum() + y.sum()) - common)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    a, b = (sets.select(F.col("node").alias(x), F.col("fine").alias(f"fine_{x}")) for x in ("a", "b"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(run, "a bigint, b bigint")


def near_pairs_in_blocks(members: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The same for all pairs of a signature's nodes that are not connected yet.

    The nodes of a signature are dealt into blocks of bounded size and each two blocks
    meet in a task of their own; only the pairs that pass become rows.  ``members`` has
    signature, node, component and the number of nodes of the signature.
    """

    def meet(table: pa.Table) -> pa.Table:
        free_unused()
        table = table.combine_chunks()
        node, component, block, n = (table[c].to_numpy() for c in ("node", "component", "block", "n"))
        profile = binary_values(table["profile"], np.uint8).reshape(-1, PROFILE)
        apart = table["low"][0].as_py() != table["high"][0].as_py()
        found = [np.zeros((0, 2), np.int64)]
        for i in range(len(node) - 1):
            other = i + 1 + np.flatnonzero((component[i + 1 :] != component[i]) & (~apart | (block[i + 1 :] != block[i])))
            other = other[near_enough(profile[other], profile[i], n[other], n[i], like)]
            found.append(np.stack([np.minimum(node[other], node[i]), np.maximum(node[other], node[i])], axis=1))
        pairs = np.concatenate(found)
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    blocks = F.ceil(F.col("members") / BLOCK_NODES).cast("int")
    dealt = members.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    profiled = dealt.join(sets.select("node", "n", "profile"), "node")
    return profiled.groupBy("signature", "low", "high").applyInArrow(meet, "a bigint, b bigint")


def compare(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """Of the node pairs (a, b), those whose shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = _set_codes(batch["of_a"][i]), _set_codes(batch["of_b"][i])
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep[i] = 100 * common >= like.percent * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(keep))
            free_unused()

    pairs = stored(finely_near_pairs(pairs, sets, like), "finely-near-pairs")
    sets = only_listed(sets, pairs.select(F.explode(F.array("a", "b")).alias("node")), "node")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b").mapInArrow(run, "a bigint, b bigint")


def only_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``listed``, before any shuffle.

    The keys are hashed into a bitmap of fixed size that every worker gets.  It lets all
    listed rows through, and others by chance; a join must follow.
    """
    spark = rows.sparkSession
    place = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))
    parts = (
        listed.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    )
    bitmap = np.zeros((BITMAP_BITS // 32768 + 1, 4096), np.uint8)
    for part in parts.toLocalIterator():
        bitmap[part.bucket] = np.frombuffer(part.bits, np.uint8)
    # Bucket b holds the places from 32768 (b - 1) + 1 on; place 0 is in bucket 0 or 1.
    shared = spark.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for bucket, bit in batches:
            b, i = bucket.to_numpy(), bit.to_numpy()
            yield pa.array((shared.value[b, i >> 3] >> (i & 7).astype(np.uint8)) & 1 == 1)

    passes = F.arrow_udf(run, "boolean")
    return rows.filter(passes(F.bitmap_bucket_number(place), F.bitmap_bit_position(place)))


def node_sets(docs: DataFrame, nodes: DataFrame, like: Similarity) -> DataFrame:
    """Size, profiles and shingles of some nodes, each taken from one document.

    ``nodes`` has node and the key of that document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in text_slices(batch["text"]):
                code, owner, sizes = shingle_sets(texts, like.shingle_words)
                node = pa.array(set_codes(code, owner, len(texts)).view(np.int64))
                cells = owner * PROFILE + (code >> np.uint64(56)).astype(np.int64)
                profile = np.bincount(cells, minlength=PROFILE * len(texts))
                profile = -(-profile // np.repeat(profile_unit(sizes), PROFILE)).clip(max=255).astype(np.uint8)
                fine = [fine_profile(c) for c in np.split(code, np.cumsum(sizes)[:-1])]
                columns = [node, pa.array(sizes), packed(profile, np.arange(len(texts) + 1) * PROFILE), pa.array(fine, pa.binary())]
                columns.append(_set_bytes(code, sizes))
                out = pa.RecordBatch.from_arrays(columns, ["node", "n", "profile", "fine", "shingles"])
                # Another text may have the same key by chance.
                yield out.filter(pa.compute.equal(node, batch["wanted"].slice(low, len(texts))))

    wanted = stored(nodes.select("key", F.col("node").alias("wanted")), "wanted-documents")
    texts = only_listed(keyed_texts(docs).select("key", "text"), wanted, "key")
    texts = texts.join(wanted, "key").select("wanted", "text")
    return texts.mapInArrow(run, "node bigint, n bigint, profile binary, fine binary, shingles binary").dropDuplicates(["node"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the links (a, b): the smallest node reachable.

    Each round, every node takes the smallest label next to it and then that label's
    own label, so the rounds grow with the logarithm of a component's width.  Links
    and labels stay distributed; a node with many links is a sum by key, not a group.
    """
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("label").alias("of_low"))
        new = stored(
            lower.join(jump, "low").select("node", F.least("low", "of_low").alias("new"), "label"), "labels"
        )
        changed = new.filter(F.col("new") != F.col("label")).limit(1).count()
        labels = new.select("node", F.col("new").alias("label"))
        if not changed:
            return labels.withColumnRenamed("label", "component")


def hub_pairs(members: DataFrame, hubs: int) -> DataFrame:
    """Node pairs (a, b): every node with one node, the hub, of each of its signatures.

    Nodes that are connected already are left out.  Signatures of the same nodes have up
    to ``hubs`` different hubs among them.
    """
    rank = F.xxhash64("node", F.pmod("signature", F.lit(hubs)))
    hub = members.groupBy("signature").agg(F.min_by(F.struct("node", "component"), rank).alias("hub"))
    spokes = members.join(hub, "signature").filter(F.col("component") != F.col("hub.component"))
    return spokes.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()


def unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of signatures whose nodes are not all connected, with the number of members."""
    current = members.select("signature", "node").join(labels, "node", "left")
    current = current.withColumn("component", F.coalesce("component", "node"))
    groups = current.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members")
    )
    # Two nodes of one signature have been compared already.
    groups = groups.filter((F.col("low") != F.col("high")) & (F.col("members") > 2)).select("signature", "members")
    return stored(current.join(groups, "signature"), "open-signatures")


def one_signature_each(members: DataFrame) -> DataFrame:
    """``members`` with only one of the signatures that exactly the same nodes have."""
    marks = members.groupBy("signature").agg(
        F.bit_xor(F.xxhash64("node")).alias("mark"), F.count(F.lit(1)).alias("size")
    )
    one = marks.groupBy("mark", "size").agg(F.min("signature").alias("signature")).select("signature")
    return members.join(one, "signature", "left_semi")


def similar_links(members: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """(node, component) over all links between nodes that share a signature.

    First every node is compared with one node of each of its signatures, then again with
    several.  A signature whose nodes are then all connected is settled, whatever its
    size; hardly any large group of similar documents is left.  For the other signatures,
    all pairs that are not connected yet are compared, so no link is lost.
    """
    links, open_ = None, members.withColumn("component", F.col("node"))
    for hubs in (1, HUBS):
        found = compare(stored(near_pairs(hub_pairs(open_, hubs), sets, like), "near-pairs"), sets, like)
        links = stored(links.union(found) if links else found, "similar-pairs")
        open_ = unsettled(members, components(links))

    few = open_.filter(F.col("members") <= FEW_NODES)
    x, y = (few.select("signature", F.col("node").alias(n), F.col("component").alias(f"of_{n}")) for n in ("a", "b"))
    pairs = x.join(y, "signature").filter((F.col("a") < F.col("b")) & (F.col("of_a") != F.col("of_b")))
    near = near_pairs(pairs.select("a", "b").distinct(), sets, like)
    near = near.union(near_pairs_in_blocks(open_.filter(F.col("members") > FEW_NODES), sets, like))
    more = compare(stored(near.distinct(), "near-pairs"), sets, like)
    return components(stored(links.union(more), "similar-pairs"))


def named_rows(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """key, doc_id, n_shingles, component and component_id of every document.

    ``component`` is the group's own mark, null where a text has no words.
    """
    spark = docs.sparkSession
    on_workers(spark)
    like = Similarity(shingle_words, percent)
    each = stored(document_sets(docs, like), "shingle-sets")
    members = stored(one_signature_each(stored(shared_signatures(docs, like), "all-signatures")), "shared-signatures")
    smallest = each.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("key").alias("key"))
    wanted = members.select("node").distinct().join(smallest, "node")
    sets = stored(node_sets(docs, wanted, like), "candidate-sets")
    labels = similar_links(members, sets, like)
    group = smallest.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = group.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = group.join(names, "component").select("node", "component", "component_id")
    return each.join(named, "node", "left").select(
        "key", "doc_id", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked when the Jaccard similarity of their sets of lower-cased word
    shingles is at least ``percent``; ``component_id`` is the smallest doc_id reachable
    by links.  A text with fewer words than a shingle has one shingle of all its words;
    a null text or one without words is linked with nothing; repeated rows give a row
    each; a null doc_id links like others but never names a group that has another.
    """
    return named_rows(docs, shingle_words, percent).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each near-duplicate group.

    Only rows of the same group replace each other, whatever their doc_id.  Of rows that
    repeat both doc_id and text one stays; rows without a doc_id stay as they are.
    """
    columns, key, order = docs.columns, free_name(docs.columns, "_key"), free_name(docs.columns, "_order")
    rows = stored(named_rows(docs, shingle_words, percent).filter("doc_id is not null"), "duplicate-groups")
    leaders = rows.filter("component is not null and doc_id = component_id").groupBy("component").agg(F.min("key").alias(key))
    alone = rows.filter("component is null").select(F.col("key").alias(key)).distinct()
    named = docs.filter(F.col("doc_id").isNotNull()).withColumn(key, row_key())
    named = named.join(leaders.select(key).union(alone), key, "left_semi")
    named = named.withColumn(order, F.row_number().over(Window.partitionBy(key).orderBy(key))).filter(F.col(order) == 1)
    return named.select(*columns).unionByName(docs.filter(F.col("doc_id").isNull()))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return duplicate_groups(documents(spark, data_dir), shingle_words=4, percent=85)
