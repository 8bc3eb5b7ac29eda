"""Benchmark passages that occur in documents, word for word or with edits.

A passage may differ in a share of its characters.  If it is cut into one piece
more than the edits allowed, at least one piece must occur unchanged, so all
pieces are searched in one pass, and only around a hit is the edit distance
computed, with Myers' bit-parallel method.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Passages are sent to the tasks in portions of at most about this many bytes.
PORTION_BYTES = 16 << 20


def plain(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join((text or "").lower().split())


def best_distance(masks: dict[str, int], length: int, text: str) -> int:
    """The least edit distance between a pattern and any part of ``text``.

    ``masks`` has a bit for each place of a character in the pattern.
    """
    ones = (1 << length) - 1
    last = 1 << (length - 1)
    up, down, distance = ones, 0, length
    best = length
    for char in text:
        match = masks.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise = down | ~(diagonal | up) & ones
        fall = up & diagonal
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
            best = min(best, distance)
        rise, fall = rise << 1 & ones, fall << 1 & ones
        up = fall | ~(diagonal | rise) & ones
        down = rise & diagonal
    return best


def _within_word(text: str, start: int, end: int) -> bool:
    """Whether a cut at either end goes through a word or number.  Only scripts
    with capital letters count, since some others have no spaces."""

    def joined(at: int) -> bool:
        around = text[at - 1 : at + 1] if 0 < at < len(text) else " "
        return all(c.isdigit() or c.upper() != c for c in around)

    return joined(start) or joined(end)


class Passages:
    """Finds passages in texts with at most ``edits`` per character."""

    def __init__(self, items: list[tuple[object, str]], edits: float):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = plain(text)
            if not text:
                continue
            allowed = int(len(text) * edits)
            masks: dict[str, int] = {}
            for i, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << i
            cuts = [len(text) * i // (allowed + 1) for i in range(allowed + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[a:b], []).append((len(self.items), a))
            self.items.append((item_id, text, allowed, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """The least distance of each passage found, by its place in ``items``."""
        found: dict[int, int] = {}
        if not self.items:
            return found
        text = plain(text)
        seen: dict[int, int] = {}
        for end, (size, places) in self.automaton.iter(text):
            for item, offset in places:
                _, passage, allowed, masks = self.items[item]
                start = end + 1 - size - offset
                # Pieces of one occurrence lead to the same place, give or take the edits.
                if found.get(item) == 0 or seen.get(item) == start:
                    continue
                seen[item] = start
                if not allowed and _within_word(text, start, start + len(passage)):
                    continue
                near = text[max(0, start - allowed) : start + len(passage) + allowed]
                distance = 0 if passage in near else best_distance(masks, len(passage), near)
                if distance <= min(allowed, found.get(item, allowed)):
                    found[item] = distance
        return found


def _portions(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The benchmark in portions of bounded size, one after the other."""
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    count = total // PORTION_BYTES + 1
    for i in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i).collect()]


def contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.05) -> DataFrame:
    """One row per document and benchmark passage found in it.

    Returns ``doc_id``, ``item_id`` and ``distance`` (the edits between the
    passage and its closest occurrence, at most ``edits`` per character of the
    passage).  Case and white space do not count.  A passage too short for an
    edit has to stand as words of its own: "art" is not found in "party".  Null
    or empty texts and passages match nothing; rows with the same or no id are
    searched each on their own.  A benchmark too large to send at once is
    searched in portions.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("item_id", benchmark.schema["item_id"].dataType),
            T.StructField("distance", T.IntegerType()),
        ]
    )
    context, found = docs.sparkSession.sparkContext, None
    for portion in _portions(benchmark):
        sent = context.broadcast(portion)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            passages = Passages(sent.value, edits)
            for batch in batches:
                hits = [(row, *x) for row, t in enumerate(batch.column(1)) for x in passages.find(t.as_py()).items()]
                rows, items, distances = zip(*hits, strict=True) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        pa.array([passages.items[i][0] for i in items], pa.int64())
                        if schema["item_id"].dataType == T.LongType()
                        else pa.array([passages.items[i][0] for i in items]),
                        pa.array(distances, pa.int32()),
                    ],
                    schema.names,
                )

        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.05) -> DataFrame:
    """The rows of ``docs``, unchanged, that hold no benchmark passage."""
    context, place = docs.sparkSession.sparkContext, docs.columns.index("text")
    for portion in _portions(benchmark):
        sent = context.broadcast(portion)

        def keep(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            passages = Passages(sent.value, edits)
            for batch in batches:
                clean = np.array([not passages.find(t.as_py()) for t in batch.column(place)], bool)
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
