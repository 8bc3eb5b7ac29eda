"""The order of the suffixes of many short strings, column by column.

The strings stand below each other in a table.  Each round puts the next symbol
to the left in front of every string's suffix.  Two things are updated: the
symbols before the sorted suffixes (a column of the Burrows-Wheeler transform),
which tell the next order, and the length of the common prefix with the suffix
before.  A round reads and writes one entry a string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def aligned(strings: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strings as a table of symbols, and the column where each starts.

    The byte at its place is in the same column for every string.  Rows of the
    table are columns of the strings; 0 stands where a string has no byte.
    """
    sizes = np.array([len(s) for s in strings], np.int64)
    starts = places.max() - places
    table = np.zeros((int((starts + sizes).max()), len(strings)), np.uint8)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # UTF-8 has no byte 255, so all symbols fit above 0.
    table[np.repeat(starts, sizes) + within, np.repeat(np.arange(len(strings)), sizes)] = (
        np.frombuffer(b"".join(strings), np.uint8) + np.uint8(1)
    )
    return table, starts


def sorted_columns(table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each column, from the last to the first: the strings in the order of
    their suffixes from there, and each one's common prefix with the one before.

    Strings without a symbol in the column come first and share nothing.
    """
    count = table.shape[1]
    string, common = np.arange(count), np.zeros(count + 1, np.int32)
    for column in range(len(table) - 1, -1, -1):
        before = table[column][string]
        order = np.argsort(before, kind="stable")
        before, string = before[order], string[order]
        same = (before[1:] == before[:-1]) & (before[1:] > 0)
        # From one suffix with this symbol to the next: the least of all between.
        least = np.minimum.reduceat(common, order + 1)[:-1]
        common = np.zeros(count + 1, np.int32)
        common[1:-1][same] = least[same] + 1
        yield column, string, common[:-1]
