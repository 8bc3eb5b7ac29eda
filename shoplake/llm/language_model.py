"""How well a corpus predicts a text: prediction by partial matching.

The model is a trie of byte contexts with the number of times that each byte
followed, counted over all training texts.  A byte is predicted in its longest
known context; if it never followed there, an escape leads to the next shorter
context, where the bytes that the longer one would have predicted are excluded.
An escape takes half an occurrence from every different byte seen (method D).

A word model, the share of each word among all training words, serves as a
baseline.  Both models are sent to the tasks in portions of bounded size, and
each portion adds its part to the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.scratch import Scratch
from shoplake.llm.words import Block, blocks

ORDER = 5
#: Entries of the models that a task holds at once (16 bytes each).
PORTION = 8_000_000
#: Counts that a task gathers before it passes them on.
GATHERED = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
#: Stands for the end of a document among the words.
END_WORD = np.uint64(0x0E4D)


def lowered(column: pa.Array) -> Iterator[Block]:
    for block in blocks(column):
        yield Block(block.first, _LOWER[block.raw], block.bounds)


def contexts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the documents and an end mark (0), as the last byte of a
    number that holds the ``ORDER`` bytes before it; and documents' bounds.
    Zeros stand before a document."""
    n, gap = len(block), ORDER
    bounds = block.bounds + np.arange(n + 1) * gap
    raw = np.zeros(bounds[-1] + gap, np.uint64)
    raw[np.arange(len(block.raw)) + gap * (np.repeat(np.arange(n), np.diff(block.bounds)) + 1)] = block.raw
    code = np.zeros(len(raw) + 1, np.uint64)
    padded = np.append(raw, np.uint64(0))
    for back in range(ORDER + 1):
        code[back:] |= padded[: len(padded) - back] << np.uint64(8 * back)
    # Of each document, its bytes and the one zero after them.
    lengths = np.diff(block.bounds) + 1
    starts = bounds[:-1] + gap
    take = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return code[take], np.append(0, np.cumsum(lengths))


def word_codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, with an end after each document, and bounds."""
    starts, ends, bounds = block.words()
    return np.insert(block.word_hashes(starts, ends), bounds[1:], END_WORD), bounds + np.arange(len(bounds))


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``kind, code, n``: how often each word (kind 0) and each byte with its
    context (kind 1) occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = ([], [])

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            codes = np.concatenate([c for c, _ in waiting[kind]])
            counts = np.concatenate([n for _, n in waiting[kind]])
            codes, place = np.unique(codes, return_inverse=True)
            return codes, np.bincount(place, counts, len(codes)).astype(np.int64)

        def passed(kind: int) -> pa.RecordBatch:
            codes, counts = merged(kind)
            waiting[kind].clear()
            kinds = np.full(len(codes), kind, np.int32)
            return pa.RecordBatch.from_arrays([*map(pa.array, (kinds, codes.view(np.int64), counts))], ["kind", "code", "n"])

        for batch in batches:
            for block in lowered(batch.column(0)):
                for kind, codes in enumerate((word_codes(block)[0], contexts(block)[0])):
                    waiting[kind].append(np.unique(codes, return_counts=True))
                    if sum(len(c) for c, _ in waiting[kind]) > GATHERED:
                        waiting[kind][:] = [merged(kind)]
                        if len(waiting[kind][0][0]) > GATHERED // 2:
                            yield passed(kind)
        for kind in (0, 1):
            if waiting[kind]:
                yield passed(kind)

    counted = docs.select("text").mapInArrow(count, "kind int, code long, n long")
    return counted.groupBy("kind", "code").agg(F.sum("n").alias("n"))


class Trie:
    """The contexts whose last byte is in a portion of the 256 bytes."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, last: np.ndarray, symbols: np.ndarray):
        self.last = last
        self.levels = []
        # In shorter contexts a byte counts once for each longer context that it followed in.
        seen = [(codes, counts)]
        for order in range(ORDER - 1, 0, -1):
            seen.append(np.unique(seen[-1][0] & np.uint64((1 << 8 * (order + 1)) - 1), return_counts=True))
        seen.append((np.flatnonzero(symbols).astype(np.uint64), symbols[symbols > 0]))
        shorter = None
        for order, (grams, n) in enumerate(reversed(seen)):
            known, first = np.unique(grams >> np.uint64(8), return_index=True)
            if len(grams):
                total, kinds = np.add.reduceat(n, first), np.diff(np.append(first, len(grams)))
            else:
                total, kinds = np.zeros(0), np.zeros(0)
            left, left_kinds = np.zeros(len(known)), np.zeros(len(known))
            if shorter and len(grams):
                below, below_n, below_known, below_total, below_kinds = shorter
                mask = np.uint64((1 << 8 * order) - 1)
                up = np.searchsorted(below_known, (known & (mask >> np.uint64(8))) if order > 1 else known * np.uint64(0))
                covered = np.add.reduceat(below_n[np.searchsorted(below, grams & mask)], first)
                left, left_kinds = below_total[up] - covered, below_kinds[up] - kinds
            self.levels.append((grams, n, known, total, kinds, left, left_kinds))
            shorter = grams, n, known, total, kinds

    def score(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte in its context."""
        out = np.zeros(len(codes))
        todo = np.arange(len(codes))
        total, kinds = np.full(len(codes), -1.0), np.zeros(len(codes))
        for order in range(ORDER, -1, -1):
            grams, n, known, all_total, all_kinds, left, left_kinds = self.levels[order]
            if not len(grams):
                continue
            gram = codes[todo] & np.uint64((1 << 8 * (order + 1)) - 1)
            context = gram >> np.uint64(8)
            at = np.minimum(np.searchsorted(known, context), len(known) - 1)
            here = known[at] == context
            fresh = here & (total[todo] < 0)
            total[todo[fresh]], kinds[todo[fresh]] = all_total[at[fresh]], all_kinds[at[fresh]]
            place = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
            hit = grams[place] == gram
            out[todo[hit]] += np.log10((n[place[hit]] - 0.5) / total[todo[hit]])
            missed = here & ~hit & (kinds[todo] > 0)
            rows = todo[missed]
            out[rows] += np.log10(kinds[rows] / (2 * total[rows]))
            rows = todo[here & ~hit]
            total[rows], kinds[rows] = left[at[here & ~hit]], left_kinds[at[here & ~hit]]
            todo = todo[~hit]
        out[todo] -= np.log10(max(1, 256 - len(self.levels[0][0])))
        return out


def _portions(sizes: dict[int, int]) -> list[list[int]]:
    """Keys in groups whose sizes add up to about ``PORTION`` at most."""
    out, room = [[]], PORTION
    for key, size in sorted(sizes.items()):
        if size > room and out[-1]:
            out.append([])
            room = PORTION
        out[-1].append(key)
        room -= size
    return out


def _arrays(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.select("code", "n").toArrow().combine_chunks()
    codes = table["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], table["n"].to_numpy()[order]


def score_texts(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Every document with its probability under the counts of a corpus.

    ``counts`` is a stored result of ``corpus_counts``.  Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (those that the corpus has),
    ``train_tokens``, ``base_score`` (log10 probability under the word model,
    with one added to each count) and ``score`` (under the byte model).  Letters
    A to Z count as small.  A null or empty text is an end alone.  An empty
    corpus gives each byte the same probability.
    """
    spark = docs.sparkSession
    scratch, held = Scratch(spark, "scores"), [0, 0]
    words, grams = counts.where("kind = 0"), counts.where("kind = 1")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).head()
    rare = np.log10(total + distinct + 1)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text string, n_tokens long, n_known long, base_score double, score double"
    zero = F.lit(0).cast("long")
    scored = docs.select(
        "doc_id",
        "text",
        zero.alias("n_tokens"),
        zero.alias("n_known"),
        F.lit(0.0).alias("base_score"),
        F.lit(0.0).alias("score"),
    )

    def add(frame: DataFrame, entries: int, parts: Callable[[Block], dict[int, np.ndarray]]) -> DataFrame:
        """Add the sums that ``parts`` gives for some columns to the scores.

        Passes that follow each other run at the same time, so the scores so
        far are stored before the models of all passes outgrow a task.
        """
        if held[0] and held[0] + entries > PORTION:
            held[:] = 0, held[1] + 1
            frame = scratch.store(f"pass-{held[1]}", frame)
        held[0] += entries

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [batch.column(i).to_numpy().copy() for i in range(2, 6)]
                for block in lowered(batch.column(1)):
                    for i, values in parts(block).items():
                        columns[i][block.first : block.first + len(block)] += values
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns)], batch.schema.names)

        return frame.mapInArrow(run, schema)

    shards = distinct // PORTION + 1
    for shard in range(shards):
        sent = spark.sparkContext.broadcast(_arrays(words.where(F.pmod("code", F.lit(shards)) == shard)))

        def of_words(block: Block, sent=sent, shard=shard) -> dict[int, np.ndarray]:
            codes, bounds = word_codes(block)
            known, n = sent.value
            mine = codes.view(np.int64) % shards == shard
            count = np.zeros(len(codes))
            if len(known):
                at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                count = np.where(known[at] == codes, n[at], 0)
            sums = [mine, mine & (count > 0), np.where(mine, np.log10(count + 1) - rare, 0)]
            return {i: np.add.reduceat(x.astype(float if i == 2 else np.int64), bounds[:-1]) for i, x in enumerate(sums)}

        scored = add(scored, distinct // shards, of_words)

    symbols = np.zeros(256)
    pairs = grams.select(F.col("code").bitwiseAND(F.lit(0xFFFF)).alias("pair")).distinct()
    for r in pairs.groupBy(F.col("pair").bitwiseAND(F.lit(255)).alias("byte")).agg(F.count("pair").alias("n")).collect():
        symbols[r.byte] = r.n
    last = F.shiftright("code", 8).bitwiseAND(F.lit(255))
    sizes = dict.fromkeys(range(256), 0) | {r.last: r["count"] for r in grams.groupBy(last.alias("last")).count().collect()}
    for portion in _portions(sizes):
        chosen = np.isin(np.arange(256), portion)
        part = spark.sparkContext.broadcast((*_arrays(grams.where(last.isin(portion))), chosen))
        tries: list[Trie] = []

        def of_bytes(block: Block, part=part, tries=tries) -> dict[int, np.ndarray]:
            if not tries:
                tries.append(Trie(*part.value, symbols))
            codes, bounds = contexts(block)
            distinct, place = np.unique(codes, return_inverse=True)
            mine = tries[0].last[(distinct >> np.uint64(8) & np.uint64(255)).astype(np.int64)]
            scores = np.zeros(len(distinct))
            scores[mine] = tries[0].score(distinct[mine])
            return {3: np.add.reduceat(scores[place], bounds[:-1])}

        scored = add(scored, sum(sizes[key] for key in portion), of_bytes)
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )
