"""Whitening of embeddings: uncorrelated components of variance one.

Spark sums up counts, sums and centred products of all vectors; the driver only
sees those sums, whose size depends on the number of dimensions. The leading
components of the covariance are then found by spectrum slicing:

1. The covariance, brought to tridiagonal form, minus a shift is factorised as
   LDLᵀ. By Sylvester's law the number of positive entries of D is the number of
   eigenvalues above the shift. Such counts close in on each leading eigenvalue.
2. Rayleigh quotient iteration starts inside that bracket and converges cubically.
3. Counts just below and above the result certify its number. If another
   eigenvalue was met, the bracket is narrowed further.

Entries are first rounded down to whole ``1 / STEPS``, so sums are exact and the
components do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.llm.common import python_workers, saved, table

COMPONENTS = 32
STEPS = 64
# Added to each entry in steps.
ORIGIN = 1_000_000
# Entries of this size and more have no exact value in steps.
TOO_LARGE = 2.0**40
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """Fitted components, strongest first. All sums are in steps."""

    rows: int
    sums: tuple[int, ...]  # exact, one for each dimension
    vectors: np.ndarray  # a unit vector in each column
    values: np.ndarray  # their eigenvalues
    trace: float


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues of a tridiagonal matrix are above it."""
    tiny = _EPS * _EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0.0)) + np.finfo(float).tiny
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = d - shifts - b * b / pivot
        above += pivot > 0
    return above


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and next diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = np.array(matrix, float)
    beside = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        mirror = a[k + 1 :, k].copy()
        beside[k] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= beside[k]
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            rest = a[k + 1 :, k + 1 :]
            product = rest @ mirror
            product -= (mirror @ product) * mirror
            rest -= 2 * (np.outer(mirror, product) + np.outer(product, mirror))
    return np.diag(a).copy(), beside


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    size = len(matrix)
    count = min(count, size)
    if not np.any(matrix):
        return np.zeros(count), np.eye(size, count)
    diagonal, beside = tridiagonal(matrix)
    edge = np.abs(np.r_[beside, 0.0]) + np.abs(np.r_[0.0, beside])
    close = 16 * size * _EPS * max(np.abs(diagonal + edge).max(), np.abs(diagonal - edge).max())
    low = np.full(count, (diagonal - edge).min() - close)
    high = np.full(count, (diagonal + edge).max() + close)
    number = np.arange(1, count + 1)

    def halve(which: np.ndarray) -> None:
        middle = (low[which] + high[which]) / 2
        reached = eigenvalues_above(diagonal, beside, middle) >= number[which]
        low[which] = np.where(reached, middle, low[which])
        high[which] = np.where(reached, high[which], middle)

    def isolated() -> np.ndarray:
        alone = eigenvalues_above(diagonal, beside, low) - eigenvalues_above(diagonal, beside, high) == 1
        return alone | (high - low <= close)

    while not (apart := isolated()).all():
        halve(np.flatnonzero(~apart))

    start = np.random.default_rng(20240229).standard_normal((size, count))
    values, vectors = np.zeros(count), np.zeros((size, count))
    for k in range(count):
        while True:
            value, vector = _rayleigh(matrix, (low[k] + high[k]) / 2, start[:, k], vectors[:, :k], close)
            below, above = eigenvalues_above(diagonal, beside, np.array([value - close, value + close]))
            if below > k >= above or high[k] - low[k] <= close:
                break
            halve(np.array([k]))
        values[k], vectors[:, k] = value, vector
    return values, vectors


def _rayleigh(
    matrix: np.ndarray, shift: float, vector: np.ndarray, earlier: np.ndarray, close: float
) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to the ``earlier`` ones."""
    last = np.inf
    for step in range(40):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += close / 16
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - earlier @ (earlier.T @ vector)
        vector = vector / np.linalg.norm(vector)
        value = vector @ matrix @ vector
        error = np.linalg.norm(matrix @ vector - value * vector)
        if error <= close / 64 or (error <= close and error >= last / 2):
            break
        last = error
        if step:  # two steps with the bracket's middle first, so that the nearest eigenvalue wins
            shift = value
    return float(value), vector


def _steps(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable and have ``dims`` entries, and their entries in steps."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    usable = (sizes == dims) & np.asarray(column.is_valid())
    entries = column.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dims)
    good = (np.abs(entries) < TOO_LARGE).all(axis=1)  # not so for null, which reads as NaN
    usable[usable] = good
    return usable, np.floor(STEPS * entries[good]).astype("int64") + ORIGIN


def _usual_size(vectors: DataFrame) -> int:
    """The most common number of entries; the larger of two equally common ones."""
    sizes = vectors.where("size(v) > 0").groupBy(F.size("v").alias("dims")).agg(F.count(F.lit(1)).alias("rows"))
    most = sizes.orderBy(F.desc("rows"), F.desc("dims")).first()
    return most.dims if most else 0


def _sums(vectors: DataFrame, dims: int) -> tuple[int, list[int]]:
    """Number of usable vectors and the exact sum of each dimension."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, [0] * dims
        for batch in batches:
            _, x = _steps(batch.column(0), dims)
            rows += len(x)
            total = [a + int(b) for a, b in zip(total, x.sum(axis=0))]
        values = pa.array([Decimal(t) for t in [rows, *total]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(range(dims + 1), pa.int32()), values], names=["place", "total"])

    parts = vectors.mapInArrow(add, "place int, total decimal(38,0)")
    found = {r.place: int(r.total) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).collect()}
    return found.get(0, 0), [found.get(k + 1, 0) for k in range(dims)]


def _products(centred: DataFrame, dims: int) -> np.ndarray:
    """Sum of ``v vᵀ`` over all rows of ``v``, flat arrays of vectors around zero."""
    upper = np.triu_indices(dims)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            v = batch.column(0).flatten().to_numpy().reshape(-1, dims)
            total += v.T @ v
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(upper[0]), dtype="int32")), pa.array(total[upper])], names=["place", "total"]
        )

    parts = centred.mapInArrow(add, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    matrix = np.zeros((dims, dims))
    for r in parts.collect():
        matrix[upper[0][r.place], upper[1][r.place]] = matrix[upper[1][r.place], upper[0][r.place]] = r.total
    return matrix


def fit_whitening(df: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Components of all usable vectors of ``df``; ``None`` if there is no usable vector.

    Not usable are vectors that are null, hold a null, infinite or immense
    entry, or differ in length from most. Directions without variance give no
    component, so there may be fewer than ``components``.
    """
    python_workers(df.sparkSession)
    vectors = df.select(F.col(vector_col).alias("v"))
    dims = _usual_size(vectors)
    rows, sums = _sums(vectors, dims) if dims else (0, [])
    if not rows:
        return None
    # Centring on whole steps keeps the products exact; the rest is taken off below.
    centre = np.array([(2 * s + rows) // (2 * rows) for s in sums], "int64")
    off = np.array([float(s - int(c) * rows) / rows for s, c in zip(sums, centre)])

    def centred(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = _steps(batch.column(0), dims)
            yield _lists({}, (x - centre).astype(float))

    covariance = _products(vectors.mapInArrow(centred, "v array<double>"), dims) / rows - np.outer(off, off)
    values, axes = leading_components(covariance, components)
    real = values > 16 * dims * _EPS * max(values.max(), 0.0)
    return Whitening(rows, tuple(sums), axes[:, real], values[real], float(np.trace(covariance)))


def _lists(columns: dict[str, pa.Array], matrix: np.ndarray) -> pa.RecordBatch:
    """``columns`` and the rows of ``matrix`` as lists ``v``."""
    offsets = np.arange(len(matrix) + 1, dtype="int32") * matrix.shape[1]
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))
    return pa.RecordBatch.from_arrays([*columns.values(), lists], names=[*columns, "v"])


def whiten(df: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, deviation, v)`` for each usable vector: its whitened components ``v``, strongest first.

    ``deviation`` is the squared distance from the mean in steps, times
    ``rows ** 2``; null where that is beyond a long. Ids may be null or repeat.
    """
    python_workers(df.sparkSession)
    rows, dims = model.rows, len(model.sums)
    sums = np.array(model.sums, object)
    axes = model.vectors / np.sqrt(model.values)
    centre = np.array([s // rows for s in model.sums], "int64")
    left = np.array([s - int(c) * rows for s, c in zip(model.sums, centre)], "int64")

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = _steps(batch.column(1), dims)
            apart = (x - centre).astype(float) * rows - left
            squares = (apart * apart).sum(axis=1)
            if len(x) and squares.max() < 2.0**62:
                times = (x - centre) * rows - left
                deviation = pa.array((times * times).sum(axis=1))
            else:
                exact = [int((d * d).sum()) for d in x.astype(object) * rows - sums]
                deviation = pa.array([d if d < 2**63 else None for d in exact], pa.int64())
            yield _lists({"id": batch.column(0).filter(pa.array(usable)), "deviation": deviation}, apart / rows @ axes)

    ids = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, vector_col).mapInArrow(project, f"id {ids}, deviation bigint, v array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry of the covariance of ``v`` minus the identity, over all rows."""
    vectors = whitened.select("v")
    sums = vectors.select(F.posexplode("v")).groupBy("pos").agg(F.avg("col").alias("mean")).collect()
    mean = np.zeros(components)
    for r in sums:
        mean[r.pos] = r.mean

    def centred(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _lists({}, batch.column(0).flatten().to_numpy().reshape(-1, components) - mean)

    covariance = _products(vectors.mapInArrow(centred, "v array<double>"), components) / whitened.count()
    return float(np.abs(covariance - np.eye(components)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding in its leading components, one row for each of them."""
    vectors = table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors)
    empty = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None or not len(model.values):
        return spark.createDataFrame([], empty)
    found = saved(whiten(vectors, model), "whitened")
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    error = identity_error(found, len(model.values))
    return found.select("id", "deviation", F.posexplode("v").alias("at", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"),
        "deviation", "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
