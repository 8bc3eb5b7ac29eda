"""Packing documents into token sequences of a fixed length.

Bounded-space online best fit: each task keeps a fixed number of open
sequences.  A piece goes into the open sequence that it fills best; if none has
room a new one opens, and if too many are open the fullest closes first.  Open
sequences are found through a bitset with one bit per amount of free space.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOCABULARY = "byte_bpe_50k.tiktoken"
# How this vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Has an id of its own wherever it stands in a text.
SPECIAL = {"<|endoftext|>": 50256}
DOCUMENT_END = 0


# A long run of white space, which the splitting rule would search again and again.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{500,}")


class Encoder:
    """Turns texts into token ids."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, vocabulary.splitlines())}
        self.split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        """The ids of the whole text.  Long white space is cut out as the rule
        would do it: its last character belongs to what follows, unless that is
        the end or a special token."""
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(tuple(SPECIAL), end):
                end -= 1
            ids += self.split.encode(text[at : run.start()], allowed_special="all")
            ids += self.whole.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.split.encode(text[at:], allowed_special="all")


@lru_cache(maxsize=1)
def encoder(vocabulary: bytes) -> Encoder:
    return Encoder(vocabulary)


class OpenSequences:
    """Open sequences of ``capacity`` tokens, at most ``limit`` of them."""

    def __init__(self, capacity: int, limit: int):
        self.capacity = capacity
        self.limit = limit
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.filled = 0  # bit n is set if a sequence with n free places is open
        self.count = 0
        self.next = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.filled &= ~(1 << free)
        self.count -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length`` tokens."""
        fitting = self.filled >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next
            self.next += 1
            if self.count == self.limit:
                self._take((self.filled & -self.filled).bit_length() - 1)
        if free > length:
            self.by_free[free - length].append(sequence)
            self.filled |= 1 << (free - length)
            self.count += 1
        return sequence, self.capacity - free


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    open_sequences: int = 4096,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The place of every document's tokens in sequences of ``capacity`` tokens.

    A document is the token ids of its whole text (a null text is empty), then
    id 0.  Only a document longer than ``capacity`` is cut; its first piece
    takes the remainder, so that all later ones fill a sequence each.

    Returns per piece ``doc_id``, ``piece``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset``; with ``with_ids`` also ``ids``.
    Rows with the same or no id are packed each on their own.  An empty table
    gives no rows.  The documents of one Arrow batch are placed longest first,
    which leaves less space unused.

    ``tokenizer_dir`` holds the vocabulary, which the caller's machine reads
    and sends to the tasks (under 1 MB); the default is ``$TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [
        T.StructField("doc_id", docs.schema[id_column].dataType),
        T.StructField("piece", T.IntegerType()),
        *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "sequence_id", "offset")],
    ]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value)
        bins = OpenSequences(capacity, open_sequences)
        first_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.array([*encode(text.as_py() or ""), DOCUMENT_END], "<u4")
                cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                if len(tokens) <= capacity:
                    cuts = [0, len(tokens)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(tokens[a:b].tobytes()))
                    if with_ids:
                        ids.append(tokens[a:b].astype(np.int32))
            places = np.zeros((len(rows), 2), np.int64)
            for i in np.argsort(-np.array(lengths, np.int64), kind="stable"):
                places[i] = bins.place(lengths[i])
            columns = {
                "doc_id": batch.column(0).take(pa.array(rows, pa.int64())),
                "piece": pa.array(pieces, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
                "sequence_id": pa.array(places[:, 0] + first_id),
                "offset": pa.array(places[:, 1]),
            }
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(id_column, text_column).mapInArrow(pack, T.StructType(fields))
