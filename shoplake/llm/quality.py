"""Text quality from random-indexing word vectors and a small network.

Random indexing: every word has a fixed sparse random vector, and a word's
context vector is the sum of the random vectors around its occurrences.  Words
share a table of fixed size through hashing, so the model does not grow with
the vocabulary.  A document is the mean and the spread of its words' vectors, with the
likeness of neighbours; a two-layer network scores it, and a temperature fitted on rows that the network
has not seen makes the scores probabilities.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplake.llm.words import SPACE, Block, blocks, scramble

BUCKETS = 1 << 15
WIDTH = 32
NONZERO = 4
REACH = 2
HIDDEN = 32
FEATURES = 2 * WIDTH + 1 + REACH

_LETTER, _DIGIT, _SYMBOL = 1, 2, 3
_KIND = np.full(256, _SYMBOL, np.uint8)
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = _LETTER
_KIND[0x30:0x3A] = _DIGIT
_KIND[SPACE] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_UPPER = np.zeros(257, bool)
_UPPER[0x41:0x5B] = True
#: Stands for every word in capitals.
CAPITALS = 0


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the runs of letters, digits or symbols in a block, and the
    bounds of each document's runs."""
    kind = _KIND[block.raw]
    change = np.ones(len(kind) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[block.bounds] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    full = kind[starts] > 0
    starts, ends = starts[full], ends[full]
    lower = Block(0, _LOWER[block.raw], block.bounds)
    found = (lower.word_hashes(starts, ends) % np.uint64(BUCKETS - 1)).astype(np.uint16) + np.uint16(1)
    padded = np.append(block.raw, np.uint8(0))
    found[(ends - starts > 1) & _UPPER[padded[starts]] & _UPPER[padded[starts + 1]]] = CAPITALS
    return found, np.searchsorted(starts, block.bounds)


def context_vectors(documents: list[np.ndarray]) -> np.ndarray:
    """A unit vector for each bucket from the words around its occurrences."""
    seed = scramble(np.arange(1, BUCKETS * NONZERO + 1, dtype=np.uint64)).reshape(BUCKETS, NONZERO)
    place = (seed % np.uint64(WIDTH)).astype(np.int64)
    sign = np.where(seed >> np.uint64(63), 1.0, -1.0)
    total = np.zeros(BUCKETS * WIDTH)
    # Documents are joined with gaps, which have no random vector.
    gap = np.full(REACH, -1, np.int64)
    run = np.concatenate([x for d in documents for x in (d.astype(np.int64), gap)] or [gap])
    for step in range(1, REACH + 1):
        for word, near in ((run[step:], run[:-step]), (run[:-step], run[step:])):
            both = (word >= 0) & (near >= 0)
            word, near = word[both], near[both]
            for k in range(NONZERO):
                total += np.bincount(word * WIDTH + place[near, k], sign[near, k], BUCKETS * WIDTH)
    vectors = total.reshape(BUCKETS, WIDTH)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(vectors: np.ndarray, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean and spread of the vectors of each document's words, how alike words
    close to each other are, and a measure of their number.  A document without
    words is all zeros."""
    counts = np.diff(bounds)
    out = np.zeros((len(counts), FEATURES), np.float32)
    some = counts > 0
    if some.any():
        rows, n = vectors[found], counts[some, None]
        at = bounds[:-1][some]
        mean = np.add.reduceat(rows, at) / n
        square = np.add.reduceat(rows * rows, at) / n
        alike = []
        for step in range(1, REACH + 1):
            near = np.zeros(len(found), np.float32)
            near[:-step] = np.einsum("ij,ij->i", rows[:-step], rows[step:])
            # Words at the end of a document have no such neighbour.
            for back in range(1, step + 1):
                near[np.maximum(bounds[1:][some] - back, at)] = 0
            alike.append(np.add.reduceat(near, at)[:, None] / n)
        out[some] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)), np.log1p(n) / 10, *alike])
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """One hidden layer, trained with Adam, and a calibrated output."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, epochs: int = 200, rate: float = 3e-3) -> Network:
        random = np.random.default_rng(5)
        order = random.permutation(len(x))
        check, train = order[: len(x) // 5], order[len(x) // 5 :]
        mid, scale = x[train].mean(0), x[train].std(0) + 1e-3
        w = {
            "a": random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
            "b": np.zeros(HIDDEN),
            "c": random.normal(0, HIDDEN**-0.5, HIDDEN),
            "d": np.zeros(1),
        }
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        z, step = (x - mid) / scale, 0
        for _ in range(epochs):
            for part in np.array_split(random.permutation(train), max(1, len(train) // 128)):
                step += 1
                hidden = np.tanh(z[part] @ w["a"] + w["b"])
                error = (_sigmoid(hidden @ w["c"] + w["d"]) - y[part]) / len(part)
                back = np.outer(error, w["c"]) * (1 - hidden**2)
                slopes = {"a": z[part].T @ back, "b": back.sum(0), "c": hidden.T @ error, "d": error.sum(keepdims=True)}
                for k, slope in slopes.items():
                    slope = slope + 1e-4 * w[k]
                    first, second = moments[k]
                    first += 0.1 * (slope - first)
                    second += 0.001 * (slope**2 - second)
                    w[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        net = cls(w | {"mid": mid, "scale": scale, "temperature": np.ones(1)})
        if len(check):
            raw = net.raw(x[check])
            loss = [-np.log(np.where(y[check] > 0, _sigmoid(raw / t), _sigmoid(-raw / t))).mean() for t in _HEATS]
            net.w["temperature"] = np.array([_HEATS[int(np.argmin(loss))]])
        return net

    def raw(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.w["mid"]) / self.w["scale"] @ self.w["a"] + self.w["b"])
        return hidden @ self.w["c"] + self.w["d"]

    def score(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.raw(x) / self.w["temperature"])


_HEATS = np.geomspace(0.25, 8, 61)


def train_quality_model(sample: DataFrame) -> bytes:
    """Fit word vectors and network to ``text, label`` rows.

    One task reads the sample, so its size must be bounded by the caller.
    Without any row every text scores 0.5.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, labels = [], []
        for batch in batches:
            for block in blocks(batch.column(0)):
                found, bounds = tokens(block)
                documents += np.split(found, bounds[1:-1])
            labels += batch.column(1).to_pylist()
        vectors = context_vectors(documents)
        x = np.vstack([pooled(vectors, d, np.array([0, len(d)])) for d in documents] or [np.zeros((1, FEATURES))])
        net = Network.fit(x, np.array(labels or [0.5], float))
        file = io.BytesIO()
        np.savez_compressed(file, vectors=vectors, **net.w)
        yield pa.RecordBatch.from_pydict({"model": [file.getvalue()]})

    ordered = sample.repartition(1).sortWithinPartitions("label", "text")
    row = ordered.mapInArrow(train, "model binary").head()
    return row.model if row else next(train(iter(())))["model"][0].as_py()


def _scorer(model: bytes) -> Callable[[pa.Array], np.ndarray]:
    weights = dict(np.load(io.BytesIO(model)))
    vectors, net = weights.pop("vectors"), Network(weights)
    return lambda column: np.concatenate(
        [net.score(pooled(vectors, *tokens(block))) for block in blocks(column)] or [np.zeros(0)]
    )


def score_quality(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, score`` of every row: the probability of good quality, from 0
    to 1.  Null and empty texts get the score of a document without words."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(sent.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def with_quality(docs: DataFrame, model: bytes, least: float) -> DataFrame:
    """The rows of ``docs``, unchanged, whose score is at least ``least``."""
    sent, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _scorer(sent.value)
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column(place)) >= least))

    return docs.mapInArrow(keep, docs.schema)
