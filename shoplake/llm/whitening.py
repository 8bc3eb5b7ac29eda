"""Whitening of embedding vectors: uncorrelated components of equal spread.

The leading components are found by Chebyshev-filtered subspace iteration.  A
small block of directions is multiplied by the covariance again and again; each
multiplication is one pass over the vectors, which never leave the executors.
A Chebyshev polynomial combines the products so that directions outside the
leading ones fade.  Then QR and a Rayleigh-Ritz step turn the block towards the
components, until the residual of each shows that it has been found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.scratch import Scratch

#: Degree of the filter: passes over the vectors between two checks.
DEGREE = 10
#: A component is found if its residual is below this share of the largest eigenvalue.
RESIDUAL = 1e-13
#: Components whose eigenvalue is below this share of the largest carry only rounding errors.
LEAST_SHARE = 1e-12
BATCH_VALUES = 1 << 20


@dataclass
class Whitening:
    """A fitted whitening.  ``sums`` are those of each dimension over the ``n``
    vectors, exact for vectors of integers."""

    n: int
    sums: list
    components: np.ndarray  # one column each, by falling eigenvalue
    eigenvalues: np.ndarray
    trace: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.eigenvalues / self.trace


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` of the rows whose vector is neither null nor empty and has
    only finite entries."""
    finite = F.forall(vector_column, lambda c: F.abs(c.cast("double")) < float("inf"))
    return vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(vector_column) > 0)).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )


def _matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a batch as matrices of bounded size."""
    width = len(column[0]) if len(column) else 1
    rows = max(1, BATCH_VALUES // width)
    for i in range(0, len(column), rows):
        yield column[i : i + rows].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all vectors, added up in tasks.

    Each task returns one array, and Spark adds these entry by entry, so the
    caller gets a single array however many tasks there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for matrix in _matrices(batch.column(0)):
                now = part(matrix).ravel()
                total = now if total is None else total + now
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [total]})

    entries = vectors.select("vector").mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part"))
    rows = entries.groupBy("pos").agg(F.sum("col").alias("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, rows))])


def _centre(n: int, sums: list) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean; for integers without rounding its whole part."""
    whole = np.array([s // n for s in sums])
    rest = np.array([(s - w * n) / n for s, w in zip(sums, whole.tolist(), strict=True)])
    return lambda matrix: (matrix - whole) - rest


def _least_eigenvalue(steps: list[tuple[np.ndarray, np.ndarray]]) -> float:
    """A lower bound of the spectrum from Lanczos steps (vector, its product)."""
    basis = np.array([v for v, _ in steps])
    small = basis @ np.array([p for _, p in steps]).T
    values, turned = np.linalg.eigh((small + small.T) / 2)
    ritz = turned[:, 0] @ basis
    product = turned[:, 0] @ np.array([p for _, p in steps])
    return max(0.0, values[0] - float(np.linalg.norm(product - values[0] * ritz)))


def fit_whitening(vectors: DataFrame, components: int = 32, spare: int = 16, seed: int = 1) -> Whitening | None:
    """Fit on a stored table of :func:`usable_vectors`, all of one length.

    The block holds ``spare`` directions more than asked for.  If the filter
    cannot tell the last components from the rest, because their eigenvalues are
    too close, the block doubles; a block of all dimensions needs no filter.
    Fewer components come back if the vectors vary in fewer directions.
    Returns None for an empty table.
    """
    n = vectors.count()
    if not n:
        return None
    whole_numbers = isinstance(vectors.schema["vector"].dataType.elementType, T.IntegralType)
    kind = "long" if whole_numbers else "double"
    sums = _total(vectors, lambda m: m.sum(axis=0, dtype=np.int64 if whole_numbers else np.float64), kind).tolist()
    centre, width = _centre(n, sums), len(sums)

    def product(block: np.ndarray) -> np.ndarray:
        """The covariance times a block of directions."""

        def part(matrix: np.ndarray) -> np.ndarray:
            centred = centre(matrix)
            return centred.T @ (centred @ block)

        return _total(vectors, part, "double").reshape(block.shape) / n

    trace = float(_total(vectors, lambda m: np.array([(centre(m) ** 2).sum()]), "double")[0]) / n
    if not trace:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 1.0)

    draw = np.random.default_rng(seed)
    size = min(width, components + spare)
    block = np.linalg.qr(draw.standard_normal((width, size)))[0]
    probe = draw.standard_normal(width)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    last = np.inf
    while True:
        image = product(block)
        small = block.T @ image
        values, turned = np.linalg.eigh((small + small.T) / 2)
        turned = turned[:, ::-1]
        values, block, image = values[::-1], block @ turned, image @ turned
        wanted = min(components, int((values > LEAST_SHARE * values[0]).sum()))
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / values[0]
        if residual <= RESIDUAL or size == width:
            return Whitening(n, sums, block[:, :wanted], values[:wanted], trace)
        if residual > last / 10:
            if residual < 1e-11:  # as exact as sums of doubles allow
                return Whitening(n, sums, block[:, :wanted], values[:wanted], trace)
            more = draw.standard_normal((width, min(width, 2 * size) - size))
            size, last = min(width, 2 * size), np.inf
            block = np.linalg.qr(np.hstack([block, more]))[0]
            continue
        last = residual

        # Fade everything between the least eigenvalue and the block's last one.
        low = _least_eigenvalue(steps) if steps else 0.0
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, LEAST_SHARE * values[0])
        first = scale = half / (values[0] - middle)
        before, now = block, (image - middle * block) * (scale / half)
        for _ in range(DEGREE - 1):
            if steps and len(steps) >= DEGREE - 1:
                image = product(now)
            else:  # the probe for the least eigenvalue shares the first passes
                for vector, _ in steps * 2:
                    probe = probe - (vector @ probe) * vector
                probe = probe / np.linalg.norm(probe)
                both = product(np.column_stack([now, probe]))
                image = both[:, :-1]
                steps.append((probe, both[:, -1]))
                probe = both[:, -1]
            following = 1 / (2 / first - scale)
            before, now = now, 2 * (image - middle * now) * (following / half) - scale * following * before
            scale = following
        block = np.linalg.qr(now)[0]


def with_whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``: the centred vector along each component, divided by the
    component's standard deviation."""
    centre, turn = _centre(model.n, model.sums), model.components / np.sqrt(model.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 4096):
                part = batch.slice(i, 4096)
                values = np.vstack([centre(m) @ turn for m in _matrices(part.column("vector"))])
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * turn.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "whitened"])

    fields = [*vectors.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    return vectors.mapInArrow(project, T.StructType(fields))


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of stored whitened vectors is from the identity:
    the largest absolute difference of an entry."""
    vectors = whitened.select(F.col("whitened").alias("vector"))
    n = vectors.count()
    mean = _total(vectors, lambda m: m.sum(axis=0), "double") / n
    covariance = _total(vectors, lambda m: (m - mean).T @ (m - mean), "double").reshape(len(mean), -1) / n
    return float(np.abs(covariance - np.eye(len(mean))).max())


def whiten(
    vectors: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "embedding"
) -> tuple[DataFrame, Whitening | None, float]:
    """Whiten all usable vectors of a table.

    Returns the stored rows ``id, vector, whitened``, the fitted whitening and
    the measured :func:`identity_error`.  Rows with a null, empty or non-finite
    vector are left out, and so are vectors of another length than most (if two
    lengths are equally common, the longer one stays).  Repeated rows and rows
    without an id count each.  An empty table gives no rows and no model; if all
    vectors are equal, ``whitened`` is empty.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    usable = scratch.store("usable", usable_vectors(vectors, id_column, vector_column))
    lengths = usable.groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).head()
    if common is None:
        return usable.withColumn("whitened", F.array().cast("array<double>")), None, 0.0
    usable = usable.where(F.size("vector") == common["length"])
    model = fit_whitening(usable, components)
    whitened = scratch.store("whitened", with_whitened(usable, model))
    return whitened, model, identity_error(whitened) if model.components.size else 0.0
