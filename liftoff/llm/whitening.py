"""Whitening of vectors: their principal components, each scaled to variance one.

Every task keeps the eigendecomposition of the scatter of the vectors it has
seen and updates it by centred rank-one terms: a batch is first reduced to the
rows of its triangular factor, which have the same scatter. An update finds the
new eigenvalues as roots of the secular equation. The tasks' decompositions are
combined in the same way, a few at a time. As rounding adds up on the way, one
more pass projects all vectors on the components found and solves the small
problem that remains (Rayleigh-Ritz), which brings them to double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Components with a smaller share of the largest variance count as rounding errors.
LEAST_VARIANCE = 1e-12
#: Tasks that combine the decompositions of all others, before one combines theirs.
COMBINING_TASKS = 32
_EPS = np.finfo(float).eps


def rank_one_update(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors (columns) of ``basis @ diag(values) @ basis.T + outer(vector, vector)``.

    Directions that the vector doesn't touch stay as they are, and of those that
    share an eigenvalue only one has to change (deflation).
    """
    z, values, basis = basis.T @ vector, values.copy(), basis.copy()
    small = 8 * _EPS * max(values[-1], z @ z, np.finfo(float).tiny)
    for run in np.split(np.arange(len(z)), np.flatnonzero(np.diff(values) > small) + 1):
        length = np.linalg.norm(z[run])
        if len(run) > 1 and length:
            mirror = z[run].copy()
            mirror[-1] += math.copysign(length, mirror[-1])
            basis[:, run] -= np.outer(basis[:, run] @ mirror, mirror) * (2 / (mirror @ mirror))
            z[run[:-1]], z[run[-1]] = 0, -math.copysign(length, z[run[-1]])
    moved = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > small)
    if len(moved):
        distance = _secular_roots(values[moved], z[moved])  # of each root from each old eigenvalue
        old = values[moved]
        apart = old[None, :] - old[:, None]
        np.fill_diagonal(apart, 1)
        ratio = distance / apart.T
        weights = np.sqrt(np.abs(np.prod(ratio, axis=0)))  # the vector for which the roots are exact
        turn = np.copysign(weights, z[moved])[None, :] / distance
        turn /= np.linalg.norm(turn, axis=1, keepdims=True)
        basis[:, moved] = basis[:, moved] @ turn.T
        values[moved] = old + np.diagonal(distance)
        order = np.argsort(values, kind="stable")
        values, basis = values[order], basis[:, order]
    return values, basis


def _secular_roots(old: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Roots of ``1 + sum(z**2 / (old - x))``, one above each old eigenvalue: row i has ``root i - old``.

    Bisection works on the distance to the nearer old eigenvalue, so that small
    distances keep their digits.
    """
    squares, width = z * z, np.append(np.diff(old), z @ z)
    at = np.arange(len(old))

    def above(origin: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return 1 + (squares / ((old[None, :] - old[origin][:, None]) - shift[:, None])).sum(axis=1) > 0

    right = ~above(at, width / 2)
    right[-1] = False
    origin = at + right
    low, high = np.where(right, -width / 2, 0), np.where(right, 0, width / 2)
    high[-1] = width[-1]
    for _ in range(64):
        middle = (low + high) / 2
        over = above(origin, middle)
        low, high = np.where(over, low, middle), np.where(over, middle, high)
    shift = np.where(right, low, high)
    return (old[origin][:, None] - old[None, :]) + shift[:, None]


@dataclass
class Spectrum:
    """Number, sums and mean of some vectors, and the eigendecomposition of their scatter around it."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.zeros(size), np.eye(size))

    def absorb(self, n: int, sums: np.ndarray, mean: np.ndarray, rows: np.ndarray) -> None:
        """Adds ``n`` vectors whose scatter around their mean is ``rows.T @ rows``."""
        step = math.sqrt(self.n * n / (self.n + n)) * (mean - self.mean)
        for row in [*rows, step]:
            self.values, self.basis = rank_one_update(self.values, self.basis, row)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n, self.sums = self.n + n, self.sums + sums

    def absorb_vectors(self, x: np.ndarray) -> None:
        mean = x.mean(axis=0)
        self.absorb(len(x), x.sum(axis=0), mean, np.linalg.qr(x - mean, mode="r"))

    def absorb_spectrum(self, n: int, sums: np.ndarray, mean: np.ndarray, values: np.ndarray, basis: np.ndarray) -> None:
        self.absorb(n, sums, mean, np.sqrt(np.maximum(values, 0))[:, None] * basis.T)


@dataclass
class Whitening:
    """What ``fit_whitening`` found: variances fall, and ``components`` has a row for each."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> list[float]:
        return (self.variances / self.variances.sum()).tolist()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable_vectors(table: DataFrame, vector_col: str) -> DataFrame:
    """The rows of ``table`` whose vector has only finite entries and the length that most such vectors have."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    kept = table.filter(F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0))
    lengths = kept.groupBy(F.size(vector_col).alias("length")).count()
    usual = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return kept.filter(F.size(vector_col) == F.lit(usual))


def fit_whitening(vectors: DataFrame, vector_col: str) -> Whitening | None:
    """The principal components of all ``vectors``, whole numbers in arrays of one length; None if there are none."""
    x = vectors.select(vector_col)
    schema = "n long, sums array<long>, mean array<double>, spread array<double>, basis array<double>"

    def emitted(found: Spectrum | None) -> Iterator[pa.RecordBatch]:
        if found:
            row = [found.n, found.sums.tolist(), found.mean.tolist(), found.values.tolist(), found.basis.ravel().tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["n", "sums", "mean", "spread", "basis"])

    def decomposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if len(batch):
                part = _matrix(batch.column(0))
                found = found or Spectrum.empty(part.shape[1])
                found.absorb_vectors(part)
        yield from emitted(found)

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for r in batch.to_pylist():
                size = len(r["mean"])
                found = found or Spectrum.empty(size)
                found.absorb_spectrum(r["n"], *(np.array(r[c]) for c in ("sums", "mean", "spread")), np.array(r["basis"]).reshape(size, size))
        yield from emitted(found)

    parts = x.mapInArrow(decomposed, schema)
    for count in (COMBINING_TASKS, 1):
        parts = parts.repartition(count).mapInArrow(combined, schema)
    found = parts.first()
    if found is None:
        return None
    size, n, sums = len(found.sums), found.n, found.sums
    basis = np.array(found.basis).reshape(size, size)
    # Rayleigh-Ritz: the exact covariance within the basis found is nearly diagonal.
    inner = projected_covariance(x, vector_col, n, sums, basis)
    variances, turn = np.linalg.eigh(inner)
    order = np.argsort(-variances, kind="stable")
    return Whitening(n, sums, np.maximum(variances[order], 0), (basis @ turn[:, order]).T)


def projected_covariance(vectors: DataFrame, vector_col: str, n: int, sums: list[int], basis: np.ndarray) -> np.ndarray:
    """The covariance of all ``vectors``, centred at ``sums / n``, in terms of the columns of ``basis``."""
    mean, size = np.array(sums) / n, basis.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                y = (_matrix(batch.column(0)) - mean) @ basis
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["total"])

    cells = vectors.select(vector_col).mapInArrow(products, "total array<double>").select(F.posexplode("total").alias("cell", "v"))
    found = cells.groupBy("cell").agg(F.sum("v").alias("v")).toPandas()  # one row for each cell of a small matrix
    return found.sort_values("cell")["v"].to_numpy().reshape(size, size) / n


def whiten(vectors: DataFrame, vector_col: str, model: Whitening, components: int) -> DataFrame:
    """``vectors`` with the column ``whitened``: an array of at most so many ``components``.

    A component without variance can't be scaled and is left out, so a table of
    equal vectors has empty arrays.
    """
    count = min(components, int((model.variances > LEAST_VARIANCE * model.variances[0]).sum()))
    mean = np.array(model.sums) / model.n
    scaled = (model.components[:count] / np.sqrt(model.variances[:count])[:, None]).T
    at = vectors.columns.index(vector_col)
    names = [*vectors.columns, "whitened"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                y = (_matrix(batch.column(at)) - mean) @ scaled
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(y), pa.list_(pa.float64()))], names)

    schema = T.StructType([*vectors.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return vectors.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, size: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity matrix: its largest difference."""
    n = whitened.count()
    found = projected_covariance(whitened, "whitened", n, [0] * size, np.eye(size))
    return float(np.abs(found - np.eye(size)).max())
