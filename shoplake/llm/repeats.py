"""Shared parts of the search for passages that occur more than once.

A passage is found through an anchor: among the shorter runs inside a window,
the one with the smallest hash.  Equal windows have equal anchors, so a window
whose anchor occurs once in the corpus cannot be a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_BITS = 1 << 16


def anchor_places(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` consecutive hashes, the place of the smallest."""
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    # The low bits hold the place, so that minima can be taken by doubling.
    mixed = (hashes & ~np.uint64(0xFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    done = 1
    while done < span:
        step = min(done, span - done)
        mixed = np.minimum(mixed[: len(mixed) - step], mixed[step:])
        done += step
    return (mixed & np.uint64(0xFFFFFFFF)).astype(np.int64)


class HashFilter:
    """A bit table of hashes: it knows all that were put in, and a few more."""

    def __init__(self, bits: int, pages: list[tuple[int, bytes]]):
        self.mask = np.uint64(bits - 1)
        self.table = np.zeros(bits // 8, np.uint8)
        for page, data in pages:
            self.table[page * PAGE_BITS // 8 : (page + 1) * PAGE_BITS // 8] = np.frombuffer(data, np.uint8)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes & self.mask
        return (self.table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0


def hash_filter(hashes: DataFrame, most_bits: int = 1 << 30) -> HashFilter:
    """The filter of a stored column ``hash``, built page by page in tasks.

    It has 16 bits a hash, but never more than ``most_bits`` (128 MB): beyond
    that it lets more through, and the exact comparison after it does more work.
    """
    bits = PAGE_BITS
    while bits < min(16 * hashes.count(), most_bits):
        bits *= 2

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, marks = None, None
        for batch in batches:
            slots = batch.column(0).to_numpy(zero_copy_only=False)
            for now in np.unique(slots // PAGE_BITS):
                if now != page:
                    if marks is not None:
                        yield done(page, marks)
                    page, marks = now, np.zeros(PAGE_BITS, np.uint8)
                marks[slots[slots // PAGE_BITS == now] % PAGE_BITS] = 1
        if marks is not None:
            yield done(page, marks)

    def done(page: int, marks: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"page": [int(page)], "data": [np.packbits(marks, bitorder="little").tobytes()]})

    slots = hashes.select(F.col("hash").bitwiseAND(F.lit(bits - 1)).alias("slot"))
    pages = (
        slots.repartition((F.col("slot") / PAGE_BITS).cast("long"))
        .sortWithinPartitions("slot")
        .mapInArrow(fill, "page long, data binary")
    )
    return HashFilter(bits, [tuple(r) for r in pages.collect()])
