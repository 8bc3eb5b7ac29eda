"""Texts that share most of their five-word shingles.

A join on Jaccard similarity in three steps.  MinHash bands bring documents
together that may be alike, and linked bands form groups.  Within a group,
pairs are compared by further MinHash values, a few at a time, and dropped as
soon as it is very unlikely that they reach the threshold (the posterior after
the agreements seen so far).  The shingle sets of the rest are compared in full.

Documents with equal shingle sets count as copies and are compared once.  Large
groups are compared in blocks of bounded size over many tasks.  A task returns
sums and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import connected_components
from shoplake.llm.scratch import Scratch
from shoplake.llm.words import MIX, blocks, scramble, windows

#: A pair at 0.8 misses all bands with a probability of 0.00006.
BANDS, BAND_SIZE = 32, 6
#: MinHash values compared at a time, and how many times.
STEP, STEPS = 16, 8
BLOCK_BYTES = 16 << 20


class MinHash:
    def __init__(self, size: int, seed: int):
        draw = np.random.default_rng(seed)
        self.flip = draw.integers(0, 2**32, size, np.uint32)
        self.times = draw.integers(0, 2**31, size, np.uint32) * np.uint32(2) + np.uint32(1)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        out = np.full(len(self.flip), 2**32 - 1, np.uint32)
        for i in range(0, len(low), 512):
            np.minimum(out, ((low[i : i + 512, None] ^ self.flip) * self.times).min(axis=0), out)
        return out


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text; a shorter text is one shingle."""
    for block in blocks(column):
        starts, ends, bounds = block.words()
        hashes = block.word_hashes(starts, ends)
        for a, b in zip(bounds, bounds[1:], strict=False):
            yield np.unique(windows(hashes[a:b], min(words, b - a)) if b > a else hashes[:0])


def least_agreements(threshold: float, tolerance: float) -> list[int]:
    """How many of the first 16, 32, ... values must agree: below that, the
    posterior probability of reaching the threshold is under the tolerance.

    With a uniform prior, the posterior after m agreements of n is a beta
    distribution, and its upper tail a sum of binomial terms.
    """
    out = []
    for n in range(STEP, STEP * STEPS + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


class Group:
    """Documents of one group, or of two blocks of a large one."""

    def __init__(self, threshold: float, needed: list[int]):
        self.threshold, self.needed = threshold, needed
        self.nodes: list[int] = []
        self.copies: list[int] = []
        self.blocks: list[int] = []
        self.sets: list[np.ndarray] = []

    def links(self, minhash: MinHash, across: bool) -> tuple[np.ndarray, np.ndarray]:
        """Per document the number of documents it is linked to (with copies),
        and the place of the first document of its linked set.

        With ``across``, only pairs from different blocks are compared.
        """
        n = len(self.nodes)
        copies, block = np.array(self.copies), np.array(self.blocks)
        sizes = np.array([len(s) for s in self.sets])
        values = np.array([minhash(s) for s in self.sets])
        ids = np.split(np.unique(np.concatenate(self.sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        marked = np.zeros(max((i.max() for i in ids if len(i)), default=0) + 1, bool)
        count, first = np.zeros(n, np.int64), np.arange(n)
        for i in range(n - 1):
            other = np.arange(i + 1, n)
            if across:
                other = other[block[other] != block[i]]
            agreed = np.zeros(len(other), np.int64)
            for step, least in enumerate(self.needed):
                part = slice(step * STEP, (step + 1) * STEP)
                agreed += (values[other, part] == values[i, part]).sum(axis=1)
                other, agreed = other[agreed >= least], agreed[agreed >= least]
                if not len(other):
                    break
            if not len(other):
                continue
            marked[ids[i]] = True
            starts = np.cumsum(sizes[other]) - sizes[other]
            common = np.add.reduceat(marked[np.concatenate([ids[j] for j in other])].astype(np.int64), starts)
            marked[ids[i]] = False
            linked = other[common >= self.threshold * (sizes[i] + sizes[other] - common) - 1e-9]
            count[i] += copies[linked].sum()
            count[linked] += copies[i]
            together = np.unique(first[np.append(linked, i)])
            if len(together) > 1:
                first[np.isin(first, together)] = together[0]
        return count, first


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5, tolerance: float = 1e-6, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Every document with its class of linked texts.

    Two documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``threshold``; a class holds all that
    are linked directly or through others.  Returns ``doc_id``, ``row_hash`` (a
    hash of id and text), ``class_id`` (the smallest id of the class),
    ``n_links`` (the number of other documents it is linked to) and ``kept``
    (whether it stands for its class).

    Texts without words, also null, are copies of each other.  A missing id
    counts as larger than all others.  Identical rows are counted each, and
    share the value of ``kept``.  An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("row_hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
        "text",
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash, band = MinHash(BANDS * BAND_SIZE, 1), np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            keys, bands = [], []
            for shingles in shingle_sets(batch.column(3), words):
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                key = band * MIX
                for part in minhash(shingles).reshape(BANDS, BAND_SIZE).T:
                    key = scramble(key + part)
                bands.append(key.view(np.int64) if len(shingles) else key[:0].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "row_hash", "bytes", "set_key", "bands"],
            )

    sketches = scratch.store(
        "sketches",
        texts.mapInArrow(
            sketch, f"doc_id {id_type}, row_hash long, bytes long, set_key binary, bands array<long>"
        ),
    )
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_hash", "bytes")
    sets = scratch.store(
        "sets",
        sketches.groupBy("set_key")
        .agg(F.min(row).alias("row"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()),
    )
    banded = sets.select("node", F.explode("bands").alias("band"))
    hubs = scratch.store(
        "hubs",
        banded.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
    )
    # A document's hubs belong together, so each of them is linked to the smallest
    # one only.  Many documents share the same few hubs, and their links coincide.
    shared = banded.join(hubs, "band").groupBy("node").agg(F.collect_set("hub").alias("hubs"))
    ends = shared.select(F.explode(F.array_union("hubs", F.array("node"))).alias("a"), F.array_min("hubs").alias("b"))
    candidates = scratch.store("candidates", ends.where("a != b").distinct())
    groups = connected_components(scratch, "groups", candidates)

    members = scratch.store("members", groups.join(sets.select("node", "row", "copies"), "node"))
    sizes = members.groupBy("component").agg(F.ceil(F.sum("row.bytes") / block_bytes).alias("blocks"))
    sizes = scratch.store("sizes", sizes.select("component", F.greatest("blocks", F.lit(1)).alias("blocks")))
    placed = members.join(sizes, "component").select(
        F.col("row.row_hash").alias("row_hash"),
        F.col("row.bytes").alias("bytes"),
        "component",
        "node",
        "copies",
        "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"),
    )
    # A block meets itself and every other block of its group once.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    pairs = (
        texts.drop("doc_id")
        .join(placed, ["row_hash", "bytes"])
        .select("*", other)
        .select(
            "component",
            F.least("block", "other").alias("left"),
            F.greatest("block", "other").alias("right"),
            "node",
            "copies",
            "block",
            "text",
        )
        .repartition("component", "left", "right")
        .sortWithinPartitions("component", "left", "right", "node")
    )
    needed = least_agreements(threshold, tolerance)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash, key, group = MinHash(STEP * STEPS, 2), None, None

        def result() -> pa.RecordBatch:
            count, first = group.links(minhash, across=key[1] != key[2])
            nodes = np.array(group.nodes)
            return pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(nodes[first]), pa.array(count)], ["node", "first", "links"]
            )

        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(6)]
            for *now, node, copies, block, shingles in zip(*columns, shingle_sets(batch.column(6), words), strict=True):
                if now != key:
                    if group:
                        yield result()
                    key, group = now, Group(threshold, needed)
                if group.nodes and group.nodes[-1] == node:
                    continue  # the same row again
                group.nodes.append(node)
                group.copies.append(copies)
                group.blocks.append(block)
                group.sets.append(shingles)
        if group:
            yield result()

    found = scratch.store("links", pairs.mapInArrow(compare, "node long, first long, links long").where("links > 0"))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = found.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    classes = connected_components(scratch, "classes", scratch.store("joined", joined))
    described = scratch.store(
        "described",
        sets.select("node", "set_key", "row", "copies")
        .join(classes, "node", "left")
        .join(linked, "node", "left")
        .select(
            "set_key",
            "row",
            F.coalesce("component", "node").alias("class"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        ),
    )
    heads = scratch.store("heads", described.groupBy("class").agg(F.min("row").alias("head")))
    by_set = scratch.store("by-set", described.join(heads, "class").select("set_key", "head", "n_links"))
    scratch.drop("hubs", "candidates", "members", "sizes", "links", "joined", "described", "heads", "sets")
    return (
        sketches.select("doc_id", "row_hash", "set_key")
        .join(by_set, "set_key")
        .select(
            "doc_id",
            "row_hash",
            F.col("head.doc_id").alias("class_id"),
            "n_links",
            (F.col("row_hash") == F.col("head.row_hash")).alias("kept"),
        )
    )
