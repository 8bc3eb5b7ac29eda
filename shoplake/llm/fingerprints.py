"""Document fingerprints by winnowing.

The bytes of a text are hashed in overlapping grams with a rolling hash.  Of
every window of consecutive grams the smallest hash is chosen, the rightmost if
several are equal.  Two texts that share a run of ``gram + window - 1`` bytes
share a whole window, and so always have a fingerprint entry in common.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplake.llm.words import scramble, texts

#: Bytes of a gram, and grams of a window: shared runs of 64 bytes are never missed.
GRAM, WINDOW = 25, 40

#: An odd number and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
PLACE = np.uint64(0xFFFFFFFF)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def rolling_hashes(text: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit hash of every run of ``gram`` bytes.

    The sum of all bytes so far, each times a power of the base, rolls from one
    gram to the next; dividing by the power of its first byte makes the hash
    independent of where the gram stands.
    """
    size = 1 << len(text).bit_length()
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * _powers(BASE, size)[: len(text)], out=total[1:])
    own = (total[gram:] - total[:-gram]) * _powers(INVERSE, size)[: len(text) - gram + 1]
    return scramble(own) >> np.uint64(32)


def winnow(text: np.ndarray, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The places and hashes that make up a text's fingerprint, in order.

    A text shorter than a gram is one gram, and one with fewer grams than a
    window is one window.  In a stretch that repeats itself, neighbouring
    windows choose equal hashes; only the first place is kept.
    """
    if not len(text):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    hashes = rolling_hashes(text, min(gram, len(text)))
    # The low bits fall from left to right, so that equal hashes give way to the rightmost.
    least = (hashes << np.uint64(32)) | (PLACE - np.arange(len(hashes), dtype=np.uint64))
    done, window = 1, min(window, len(hashes))
    while done < window:
        step = min(done, window - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    chosen = (least >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate([[True], chosen[1:] != chosen[:-1]])
    return (PLACE - (least[first] & PLACE)).astype(np.uint32), chosen[first]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of two fingerprints' distinct hashes that is common to both,
    from 0 to 1: twice the common ones over the sum of both counts.  Two empty
    texts are alike, an empty one and another are not."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) + len(b):
        return 1.0
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b))


def fingerprints(
    docs: DataFrame,
    text_column: str = "text",
    others: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
    gram: int = GRAM,
    window: int = WINDOW,
) -> DataFrame:
    """The fingerprint of every row's whole text, and of other texts beside it.

    Returns the ``keep`` columns and ``fingerprint``; for each column of
    ``others`` also ``<column>_fingerprint`` and ``<column>_likeness``, its
    likeness to the first text.  A fingerprint is written in hexadecimal, 16
    digits an entry: the byte where the gram starts, then its hash.

    Equal texts have equal fingerprints.  A null text counts as empty, and an
    empty text has an empty fingerprint.  Every row gives one row, also repeated
    ones; an empty table gives none.  Other columns are not read.
    """
    columns = [text_column, *others]
    fields = [docs.schema[c] for c in keep] + [T.StructField("fingerprint", T.StringType())]
    for other in others:
        fields.append(T.StructField(f"{other}_fingerprint", T.StringType()))
        fields.append(T.StructField(f"{other}_likeness", T.DoubleType()))

    def written(places: np.ndarray, hashes: np.ndarray) -> str:
        return np.column_stack([places, hashes]).astype(">u4").tobytes().hex()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(len(keep), len(keep) + len(columns)):
                raw, ends = texts(batch.column(i))
                found.append([winnow(raw[a:b], gram, window) for a, b in zip(ends, ends[1:], strict=False)])
            arrays = [*batch.columns[: len(keep)], pa.array([written(*f) for f in found[0]], pa.string())]
            for other in found[1:]:
                arrays.append(pa.array([written(*f) for f in other], pa.string()))
                alike = [likeness(f[1], o[1]) for f, o in zip(found[0], other, strict=True)]
                arrays.append(pa.array(alike, pa.float64()))
            yield pa.RecordBatch.from_arrays(arrays, [f.name for f in fields])

    return docs.select(*keep, *columns).mapInArrow(compute, T.StructType(fields))
