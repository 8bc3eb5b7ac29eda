"""Removal of byte strings that already occur earlier in the corpus.

Every window of the given width is sent to a task by its anchor, together with
its neighbours of the same anchor as one short string; equal windows meet in
the same task.  There the strings are aligned by their anchors and their suffixes
sorted column by column; windows with a common prefix of the full width are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.passage_dedup import LAST
from shoplake.llm.repeats import anchor_places, hash_filter
from shoplake.llm.scratch import Scratch
from shoplake.llm.suffix_order import aligned, sorted_columns
from shoplake.llm.words import Block, blocks, scramble, windows

#: Strings that a task sorts together, unless one anchor has more.
TOGETHER = 3000
_BYTES = scramble(np.arange(1, 257, dtype=np.uint64))


def _anchored(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a block: document and first byte; and the place of each
    window's anchor with the hashes of all runs of a third of the width."""
    run = max(1, width // 3)
    hashes = windows(_BYTES[block.raw], run)
    place = anchor_places(hashes, width - run + 1)
    doc = np.repeat(np.arange(len(block)), np.diff(block.bounds))[: len(place)]
    at = np.arange(len(place))
    inside = at + width <= block.bounds[1:][doc]
    return doc[inside], at[inside], place[inside], hashes


def runs(places: np.ndarray) -> list[dict[str, int]]:
    """Rising numbers as runs of consecutive ones."""
    cut = np.flatnonzero(np.diff(places) != 1) + 1
    first, last = np.append(0, cut), np.append(cut, len(places)) - 1
    return [{"from": int(a), "to": int(b)} for a, b in zip(places[first], places[last], strict=True)] if len(places) else []


def later_windows(strings: list[bytes], anchors: np.ndarray, origin: np.ndarray, width: int) -> list[np.ndarray]:
    """Per string, where windows start that occur earlier in some string.

    ``anchors`` has the place of each string's anchor: equal windows have it at
    the same distance, so they start in the same column once anchors are aligned.
    ``origin`` orders the first bytes of the strings over the whole corpus.
    """
    table, starts = aligned(strings, anchors)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for column, string, common in sorted_columns(table):
        group = np.flatnonzero(common < width)
        if len(group) == len(string):
            continue
        offset = column - starts[string]
        order = origin[string] + offset
        least = np.repeat(np.minimum.reduceat(order, group), np.diff(np.append(group, len(order))))
        later = order > least
        found.append((string[later], offset[later]))
    string, offset = (np.concatenate(x) for x in zip(*found, strict=True))
    by = np.lexsort((offset, string))
    return np.split(offset[by], np.searchsorted(string[by], np.arange(1, len(strings))))


def without_repeated_strings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Every document without the bytes that repeat an earlier string.

    Texts are UTF-8 bytes.  A byte goes if a string of ``width`` bytes around it
    also starts earlier: in a document with a smaller id, or further to the
    front of the same document.  Strings are judged on the input, not on what is
    left, and never reach over the end of a document.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``
    (the bytes that are left).

    A null text is empty.  A missing id counts as larger than all others.  Rows
    with the same id are ordered by a hash of their text; identical rows do not
    take bytes from each other.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "strings")
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("rank"),
        F.xxhash64("doc_id", "text").alias("row_hash"),
        "doc_id",
        "text",
    )

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                _, _, place, hashes = _anchored(block, width)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[np.unique(place)].view(np.int64))], ["hash"])

    counted = rows.select("text").mapInArrow(anchors, "hash long").groupBy("hash").agg(F.count("hash").alias("n"))
    sent = spark.sparkContext.broadcast(hash_filter(scratch.store("repeated", counted.where("n > 1").select("hash"))))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, row_hash = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for block in blocks(batch.column(2)):
                doc, at, place, hashes = _anchored(block, width)
                again = sent.value.has(hashes[place])
                doc, at, place = doc[again], at[again], place[again]
                new = np.ones(len(at), bool)
                new[1:] = (place[1:] != place[:-1]) | (at[1:] != at[:-1] + 1)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(at))[: len(first)] - 1
                data, row = block.raw.tobytes(), block.first + doc[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[place[first]].view(np.int64)),
                        pa.array(rank[row]),
                        pa.array(row_hash[row]),
                        pa.array(at[first] - block.bounds[doc[first]]),
                        pa.array(place[first] - at[first]),
                        pa.array([data[a : b + width] for a, b in zip(at[first], at[last], strict=True)], pa.binary()),
                    ],
                    ["hash", "rank", "row_hash", "at", "anchor", "string"],
                )

    found = (
        rows.select("rank", "row_hash", "text")
        .mapInArrow(strings, "hash long, rank long, row_hash long, at long, anchor long, string binary")
        .withColumn("key", F.xxhash64("string"))
    )
    distinct = (
        found.groupBy("hash", "key")
        .agg(
            F.min(F.struct("rank", "row_hash", "at")).alias("first"),
            F.first("anchor").alias("anchor"),
            F.first("string").alias("string"),
        )
        .repartition("hash")
        .sortWithinPartitions("hash")
        .select("hash", "key", "first.rank", "first.row_hash", "first.at", "anchor", "string")
    )
    run_type = "array<struct<from: long, to: long>>"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def result() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            rank, row_hash, at = (table[c].to_numpy() for c in ("rank", "row_hash", "at"))
            by = np.lexsort((row_hash, rank))
            new = np.append(False, (rank[by][1:] != rank[by][:-1]) | (row_hash[by][1:] != row_hash[by][:-1]))
            origin = np.empty(len(by), np.int64)
            origin[by] = np.cumsum(new) << 32
            # Equal windows share an anchor, and windows of one string never are equal.
            _, anchor, size = np.unique(table["hash"].to_numpy(), return_inverse=True, return_counts=True)
            shared = np.flatnonzero(size[anchor] > 1)
            later = [shared[:0]] * len(table)
            if len(shared):
                strings = table["string"].take(pa.array(shared)).to_pylist()
                anchors = table["anchor"].to_numpy()[shared]
                for i, places in zip(shared, later_windows(strings, anchors, (origin + at)[shared], width), strict=True):
                    later[i] = places
            columns = [table[c].combine_chunks() for c in ("hash", "key", "rank", "row_hash", "at")]
            kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array([runs(x) for x in later], kind)], ["hash", "key", "rank", "row_hash", "at", "later"]
            )

        for batch in batches:
            hashes = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            at = 0
            for cut in cuts:
                held = sum(len(x) for x in waiting)
                full = held + cut - at >= TOGETHER
                if full and (cut or (waiting and waiting[-1].column(0)[-1].as_py() != hashes[0])):
                    waiting.append(batch.slice(at, cut - at))
                    yield result()
                    waiting.clear()
                    at = cut
            waiting.append(batch.slice(at))
        if sum(len(x) for x in waiting):
            yield result()

    sorted_out = scratch.store(
        "sorted",
        distinct.mapInArrow(
            compare, f"hash long, key long, rank long, row_hash long, at long, later {run_type}"
        ),
    )
    firsts = sorted_out.select("hash", "key", F.struct("rank", "row_hash", "at").alias("first"), "later")
    # A string that is not the first of its kind repeats as a whole.
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("last").alias("to"))).cast(run_type)
    repeats = (
        found.select("hash", "key", "rank", "row_hash", "at", (F.octet_length("string") - width).cast("long").alias("last"))
        .join(firsts, ["hash", "key"])
        .withColumn("later", F.when(F.struct("rank", "row_hash", "at") == F.col("first"), F.col("later")).otherwise(whole))
        .where(F.size("later") > 0)
        .select("row_hash", F.transform("later", lambda x: F.struct(x["from"] + F.col("at"), x["to"] + F.col("at"))).alias("later"))
    )
    covered = scratch.store(
        "covered",
        repeats.groupBy("row_hash")
        .agg(F.flatten(F.collect_list("later")).alias("runs"))
        .select("row_hash", F.col("runs.col1").alias("first"), F.col("runs.col2").alias("last")),
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block in blocks(batch.column(1)):
                for i, (a, b) in enumerate(zip(block.bounds, block.bounds[1:], strict=False)):
                    first, last = (batch.column(c)[block.first + i].values for c in (2, 3))
                    edge = np.zeros(b - a + 1, np.int64)
                    if first is not None:
                        np.add.at(edge, first.to_numpy(), 1)
                        np.add.at(edge, last.to_numpy() + width, -1)
                    gone = np.cumsum(edge[:-1]) > 0
                    spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
                    out.append((b - a, np.count_nonzero(gone), spans, block.raw[a:b][~gone].tobytes()))
            columns = [*zip(*out, strict=True)] or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(covered, "row_hash", "left")
        .select("doc_id", "text", "first", "last")
        .mapInArrow(keep, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
