"""Removal of passages that an earlier document holds word for word.

Level-wise doubling: runs of words that occur in only one document at half the
length cannot be part of a longer repeat.  So runs of half the length are
counted first, and only windows around a repeated one are extended to the full
length and compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.repeats import anchor_places, hash_filter
from shoplake.llm.scratch import Scratch
from shoplake.llm.words import Block, blocks, windows

#: Orders documents without an id after all others.
LAST = 2**63 - 1


def _anchored(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a block: document, first word in it, hash; and the place
    of each window's anchor with the hashes of all half-length runs."""
    starts, ends, bounds = block.words()
    hashes = block.word_hashes(starts, ends)
    half = windows(hashes, (length + 1) // 2)
    full = windows(hashes, length)
    place = anchor_places(half, length - (length + 1) // 2 + 1)
    doc = np.repeat(np.arange(len(block)), np.diff(bounds))[: len(full)]
    at = np.arange(len(full))
    inside = at + length <= bounds[1:][doc]
    doc, at = doc[inside], at[inside]
    return doc, at - bounds[doc], full[inside], place[inside], half


def without_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Every document without the words that an earlier document repeats.

    A word goes if a window of ``length`` words around it also occurs in a
    document with a smaller id; windows are judged on the input, not on what is
    left.  Words are kept as they are, and joined by one space.  Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the text that is left).

    Null and empty texts have no words.  A missing id counts as larger than all
    others; rows with the same id do not take words from each other.  Windows
    are compared by a 64-bit hash.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "passages")
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("rank"),
        F.xxhash64("doc_id", "text").alias("row_hash"),
        "doc_id",
        "text",
    )

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                doc, _, _, place, half = _anchored(block, length)
                place, first = np.unique(place, return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(half[place].view(np.int64)), pa.array(rank[block.first + doc[first]])], ["hash", "rank"]
                )

    repeated = scratch.store("repeated", _shared(rows.select("rank", "text").mapInArrow(anchors, "hash long, rank long")))
    sent = spark.sparkContext.broadcast(hash_filter(repeated))

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, row_hash = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for block in blocks(batch.column(2)):
                doc, at, full, place, half = _anchored(block, length)
                again = sent.value.has(half[place])
                row = block.first + doc[again]
                columns = [full[again].view(np.int64), rank[row], row_hash[row], at[again].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["hash", "rank", "row_hash", "at"])

    candidates = rows.select("rank", "row_hash", "text").mapInArrow(
        extended, "hash long, rank long, row_hash long, at int"
    )
    firsts = scratch.store("firsts", _shared(candidates.select("hash", "rank")))
    covered = (
        candidates.join(firsts, "hash")
        .where(F.col("rank") > F.col("first"))
        .groupBy("row_hash")
        .agg(F.collect_set("at").alias("at"))
    )
    covered = scratch.store("covered", covered)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for block in blocks(batch.column(1)):
                starts, ends, bounds = block.words()
                data = block.raw.tobytes()
                for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    edge = np.zeros(b - a + 1, np.int64)
                    windows_at = batch.column(2)[block.first + i].values
                    if windows_at is not None:
                        at = windows_at.to_numpy()
                        edge[at] += 1
                        edge[at + length] -= 1
                    left = np.flatnonzero(np.cumsum(edge[:-1]) == 0) + a
                    total.append(b - a)
                    removed.append(b - a - len(left))
                    kept.append(b" ".join([data[s:e] for s, e in zip(starts[left], ends[left], strict=True)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string"
    return rows.join(covered, "row_hash", "left").select("doc_id", "text", "at").mapInArrow(keep, schema)


def _shared(hashes: DataFrame) -> DataFrame:
    """The hashes that occur in documents of different rank, and the first."""
    return (
        hashes.groupBy("hash")
        .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
        .where("first < last")
        .select("hash", "first")
    )
