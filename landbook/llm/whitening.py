"""Whiten embeddings: centred, uncorrelated components of unit variance.

The covariance's eigenvectors are learned incrementally.  Every task keeps a
spectrum (count, sums, eigenvalues and eigenvectors of the scatter matrix)
and adds each vector by one centred rank-one update, which solves a secular
equation for the new eigenvalues.  Directions that an update leaves alone are
deflated: equal eigenvalues are first turned so that one of them takes the
whole update.  The tasks' spectra are merged in groups, again by rank-one
updates, one for each eigenvector.  Thousands of updates leave small errors,
so a last pass over all vectors projects the exact covariance on the merged
eigenvectors and solves that small problem (Rayleigh-Ritz).

Vectors enter as integers, ``floor(scale * entry) + shift``, which makes sums
exact and equal vectors equal; the fit takes every distinct vector once.

Defined results for unusual rows: rows whose vector is null, empty or holds
null or non-finite entries are dropped, and so are those of another length
than most vectors have (the longer of two equally frequent lengths stays).
Scaled entries beyond 2^40 are cut to that.  Repeated rows all get their
result.  Components without variance are left out, so an empty table, or one
distinct vector, gives no rows.  A deviation beyond 64 bits is null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook.llm.tables import read_table
from landbook.session import checkpointed

#: Spectra that one task merges; each takes 8 * (dimensions^2) bytes.
MERGED_AT_ONCE = 16
#: Largest scaled entry.
LARGEST = 1 << 40

SPECTRUM = "part long, n long, sums array<double>, values array<double>, vectors array<double>"


def _turned(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, near: float) -> None:
    """Turn eigenvectors of (nearly) equal values so that one of each set takes the set's whole ``z``."""
    starts = np.flatnonzero(np.concatenate([[True], np.diff(values) > near]))
    for a, b in zip(starts, [*starts[1:], len(values)]):
        if b - a > 1 and (length := np.linalg.norm(z[a:b])) > 0:
            mirror = z[a:b].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
            z[a : b - 1], z[b - 1] = 0.0, -np.copysign(length, z[b - 1])


def _smaller_root(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The root of ``c x^2 - a x + b = 0`` that lies between two poles, without cancellation."""
    root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x)) = 0``, one above each pole, as (nearest pole, distance from it).

    Each step fits the terms of the poles on both sides of a root by simple
    fractions; a step that would leave the root's bracket halves it instead.
    """
    count, each = len(poles), np.arange(len(poles))
    ends = np.append(poles[1:], poles[-1] + weights.sum() * (1 + 1e-12))
    gap = ends - poles
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(1)
    # the last root has no pole above it, so it is measured from its own pole
    upper = (middle < 0) & (each < count - 1)
    origin = np.where(upper, np.minimum(each + 1, count - 1), each)
    delta = poles - poles[origin][:, None]
    low = np.where(upper, -gap / 2, np.where(middle < 0, gap / 2, 0.0))
    high = np.where(upper, 0.0, np.where(middle < 0, gap, gap / 2))
    other, own, done = np.where(upper, -gap, gap), weights[origin], np.zeros(count, bool)
    # start from the two nearest poles, with all others as they are in the middle
    their = np.append(weights[1:], 0.0)
    their = np.where(upper, weights, their)
    rest = middle + 2 * (own - their) / other
    x = _smaller_root(rest * other + own + their, own * other, rest)
    x = np.where((x > low) & (x < high), x, (low + high) / 2)
    for _ in range(60):
        apart = delta - x[:, None]
        terms = weights / apart
        value = 1 + terms.sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # the weights that are worked out from the roots make small errors of the roots harmless
        done |= (np.abs(value * x) <= 1e-9 * own) | (high - low <= 1e-12 * np.abs(x))
        if done.all():
            break
        rising = (terms / apart).sum(1)
        near, far = -x, other - x
        c = value - far * rising + other * own / (x * x)
        a, b = (near + far) * value - near * far * rising, near * far * value
        step = _smaller_root(a, b, c)
        # all poles lie below the last root, where one simple fraction fits them together
        step[-1] = (value[-1] - 1) * value[-1] / rising[-1]
        tried = x + step
        x = np.where(done, x, np.where((tried > low) & (tried < high), tried, (low + high) / 2))
    return origin, x


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after adding ``change`` times its transpose."""
    vectors, z = vectors.copy(), vectors.T @ change
    size = max(values[-1], z @ z)
    if size == 0:
        return values, vectors
    _turned(values, vectors, z, 1e-14 * size)
    live = np.flatnonzero(z * z > 1e-30 * size)
    if not len(live):
        return values, vectors
    poles, weights = values[live], z[live] ** 2
    origin, distance = _secular_roots(poles, weights)
    # poles minus roots, without cancellation; the weights that make these roots exact keep the vectors orthogonal
    apart = poles[:, None] - poles[origin] - distance
    apart[apart == 0] = -np.finfo(float).tiny
    others = poles[:, None] - poles
    np.fill_diagonal(others, 1.0)
    exact = np.sqrt(np.abs(np.prod(apart / others.T, axis=1, where=np.eye(len(live)) == 0) * np.diag(apart)))
    turn = np.copysign(exact, z[live])[:, None] / apart
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[live], vectors[:, live] = poles[origin] + distance, vectors[:, live] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, sums, and the eigenvalues and eigenvectors of the scatter matrix of some vectors."""

    def __init__(self, dims: int):
        self.n, self.sums = 0, np.zeros(dims)
        self.values, self.vectors = np.zeros(dims), np.eye(dims)

    def add(self, x: np.ndarray) -> None:
        if self.n:
            change = (x - self.sums / self.n) * np.sqrt(self.n / (self.n + 1))
            self.values, self.vectors = rank_one_update(self.values, self.vectors, change)
        self.n, self.sums = self.n + 1, self.sums + x

    def merge(self, other: Spectrum) -> None:
        if self.n and other.n:
            apart = (self.sums / self.n - other.sums / other.n) * np.sqrt(self.n * other.n / (self.n + other.n))
            for change in [*(other.vectors * np.sqrt(np.maximum(other.values, 0))).T, apart]:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, change)
        elif other.n:
            self.values, self.vectors = other.values, other.vectors
        self.n, self.sums = self.n + other.n, self.sums + other.sums

    def row(self, part: int) -> pa.RecordBatch:
        lists = [pa.array([x.ravel().tolist()], pa.list_(pa.float64())) for x in (self.sums, self.values, self.vectors)]
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([self.n], pa.int64()), *lists],
            ["part", "n", "sums", "values", "vectors"],
        )

    @classmethod
    def read(cls, row: dict) -> Spectrum:
        out = cls(len(row["sums"]))
        out.n, out.sums, out.values = row["n"], np.array(row["sums"]), np.array(row["values"])
        out.vectors = np.array(row["vectors"]).reshape(len(out.sums), -1)
        return out


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _learned(fit: DataFrame, dims: int, shift: int) -> Spectrum:
    """The merged spectrum of ``fit``, whose column x holds distinct vectors of integers."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        spectrum = Spectrum(dims)
        for batch in batches:
            for x in _matrix(batch.column("x")) - float(shift):
                spectrum.add(x)
        if spectrum.n:
            yield spectrum.row(TaskContext.get().partitionId())

    def merge(table: pa.Table) -> pa.Table:
        total = Spectrum(dims)
        for row in sorted(table.to_pylist(), key=lambda r: r["part"]):
            total.merge(Spectrum.read(row))
        return pa.Table.from_batches([total.row(row["part"] // MERGED_AT_ONCE)])

    spectra = checkpointed(fit.select("x").mapInArrow(learn, SPECTRUM))
    while spectra.count() > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInArrow(merge, SPECTRUM)
        spectra = checkpointed(spectra)
    return Spectrum.read(spectra.first().asDict())


def _summed(fit: DataFrame, projection: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sum over ``fit`` of the outer products of its centred and projected vectors."""
    size = projection.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = (_matrix(batch.column("x")) - centre) @ projection
            total += y.T @ y
        at = pa.array(range(size * size), pa.int32())
        yield pa.RecordBatch.from_arrays([at, pa.array(total.ravel())], ["at", "value"])

    sums = fit.select("x").mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    out = np.zeros(size * size)
    for row in sums.collect():  # one row for each pair of dimensions
        out[row["at"]] = row["value"]
    return out.reshape(size, size)


def scaled_vectors(table: DataFrame, vector: str, scale: float, shift: int) -> DataFrame:
    """The usable rows of ``table``, with x: the vector's entries as integers."""
    whole = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + shift)
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = table.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(usable)
    return rows.withColumn("x", F.transform(whole, lambda c: c.cast("long")))


def whiten(
    table: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 16, scale: float = 64.0, shift: int = 0
) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for every usable row and component.

    ``n`` counts the distinct vectors that were learned from, ``deviation``
    is the sum of squares of n times the vector's distance from their mean,
    ``explained`` the component's share of all variance, and
    ``identity_error`` the largest entry by which the covariance of the
    whitened distinct vectors departs from the identity.
    """
    names = f"`{key}` {table.schema[key].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = scaled_vectors(table.select(key, vector), vector, scale, shift).select(key, "x")
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None:
        return table.sparkSession.createDataFrame([], names)
    dims = lengths["dims"]
    rows = rows.where(F.size("x") == dims)
    fit = checkpointed(rows.select("x").distinct())
    totals = fit.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count(F.lit(1)).alias("n")
    ).orderBy("at").collect()
    n, sums = totals[0]["n"], [int(r["total"]) for r in totals]
    centre = np.array([total / n for total in sums])

    basis, _ = np.linalg.qr(_learned(fit, dims, shift).vectors)
    values, turn = np.linalg.eigh(_summed(fit, basis, centre) / n)
    order = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * max(values.max(), 1e-300)]
    projection = basis @ turn[:, order] / np.sqrt(values[order])
    explained = values[order] / values.sum()
    error = float(np.abs(_summed(fit, projection, centre) / n - np.eye(len(order))).max()) if order else 0.0
    schema = pa.schema([("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()), ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = _matrix(batch.column("x")), len(order)
            if not len(x) or not k:
                continue
            y = (x - centre) @ projection
            # integers of 64 bits where no sum of squares can pass them, else of any size
            largest = max(float(np.abs(x - centre).max()), 1.0) * n
            kind = np.int64 if largest * largest * dims < 2**62 and np.abs(x).max() * float(n) < 2**62 else object
            squares = ((x.astype(kind) * n - np.array(sums, dtype=kind)) ** 2).sum(1)
            fits = [int(s) if s < 2**63 else None for s in squares]
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), n, np.int64)),
                pa.array(fits, pa.int64()).take(pa.array(each)),
                pa.array(y.ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(each)), *columns], [key, *schema.names])

    return rows.mapInArrow(project, names)


def whitened_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whiten(read_table(spark, folder, "embeddings"), shift=1_000_000)
