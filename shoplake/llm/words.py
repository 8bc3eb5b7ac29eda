"""Vectorised splitting and hashing of whole texts inside Arrow batches.

Words are runs of bytes other than space and 0x09-0x0D.  A batch is worked on
in blocks of about 256 KB (or one document, if that is longer), so a task's
memory depends on its longest document, not on the number of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

MIX = np.uint64(0x9E3779B97F4A7C15)
MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)
#: Keeps the first n bytes of eight.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longer words are hashed one by one.
LONG_WORD = 4096


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX2
    return h ^ (h >> np.uint64(32))


class Block:
    """Some whole documents of a batch: ``raw`` bytes and ``bounds`` of each."""

    def __init__(self, first: int, raw: np.ndarray, bounds: np.ndarray):
        self.first = first
        self.raw = raw
        self.bounds = bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and per document the bounds of its
        words in those arrays."""
        inside = ~SPACE[self.raw]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word's bytes, taken eight bytes at a time."""
        padded = np.concatenate([self.raw, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.raw) + 1, np.uint64, padded, 0, (1,))
        left = ends - starts
        out = left.astype(np.uint64) * MIX
        long = left > LONG_WORD
        todo, at = np.flatnonzero(~long), starts[~long]
        left = left[~long]
        while len(todo):
            out[todo] = scramble(out[todo] + (eights[at] & _FIRST[np.minimum(left, 8)]))
            more = left > 8
            todo, at, left = todo[more], at[more] + 8, left[more] - 8
        for i in np.flatnonzero(long):
            digest = hashlib.blake2b(self.raw[starts[i] : ends[i]], digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        return out


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its values; null is empty."""
    filled = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(filled.type) else np.int32
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, kind)[filled.offset : filled.offset + len(filled) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, bounds


def blocks(column: pa.Array) -> Iterator[Block]:
    """The documents of a string column in order, in blocks."""
    if not len(column):
        return
    raw, bounds = texts(column)
    at, n = 0, len(column)
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1)
        to = min(to, n)
        yield Block(at, raw[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive items.

    Built by doubling: a run of 2n is two runs of n; the last step overlaps.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    done, out = 1, hashes
    while done < length:
        step = min(done, length - done)
        out = scramble(out[: len(out) - step] * MIX2 + out[step:])
        done += step
    return out
