"""Whitening of vectors: principal components by incremental eigendecomposition, refined over all rows.

Each task keeps the spectrum of the vectors it has read. A vector adds a rank-one matrix to the
covariance, and the new eigenvalues solve a secular equation; directions that the update doesn't touch,
or that share an eigenvalue, are deflated. Of a block with more vectors than dimensions, the rows of its
triangular factor stand for the vectors, as their rank-one matrices have the same sum. The tasks'
spectra are combined in groups by further rank-one updates, one for each direction and one for the
distance of the means. A last pass projects the exact covariance of all rows on these directions
(Rayleigh-Ritz), which gives the components to double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.session import Scratch

#: Vectors of a block, and spectra that one task combines.
BLOCK, FAN = 8192, 16
_TINY = np.finfo(float).eps


def updated(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of V diag(values) V' + added added'."""
    z = vectors.T @ added
    square = z @ z
    if square == 0:
        return values, vectors
    scale = max(np.abs(values).max(), square)
    values, vectors = values.copy(), vectors.copy()
    last = -1
    for i in range(len(values)):  # of directions with one eigenvalue, the last is turned to take the whole update
        if abs(z[i]) <= 8 * _TINY * np.sqrt(scale):
            z[i] = 0
            continue
        if last >= 0 and values[i] - values[last] <= 8 * _TINY * scale:
            r = np.hypot(z[last], z[i])
            c, s = z[i] / r, z[last] / r
            vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
            z[last], z[i] = 0, r
        last = i
    live = np.flatnonzero(z)
    if not len(live):
        return values, vectors
    d, w = values[live], z[live]
    # Each root lies above its eigenvalue and below the next; it is sought as the distance from the nearer one.
    gap = np.append(np.diff(d), w @ w)
    middle = 1 + (w**2 / (d[None, :] - d[:, None] - gap[:, None] / 2)).sum(1)
    near = np.arange(len(d)) + ((middle < 0) & (np.arange(len(d)) < len(d) - 1))
    poles = d[None, :] - d[near][:, None]
    low = np.where(near > np.arange(len(d)), -gap / 2, 0.0)
    high = np.where(near > np.arange(len(d)), 0.0, np.where(middle < 0, gap, gap / 2))
    low = np.where((near == np.arange(len(d))) & (middle < 0), gap / 2, low)
    for _ in range(60):
        root = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (w**2 / (poles - root[:, None])).sum(1) > 0
        low, high = np.where(above, low, root), np.where(above, root, high)
    root = (low + high) / 2
    own = np.arange(len(d)) == near[:, None]
    for _ in range(8):  # halving leaves few digits of roots very near an eigenvalue; there this converges fast
        rest = 1 + (np.where(own, 0.0, w**2) / np.where(own, 1.0, poles - root[:, None])).sum(1)
        root = np.where(np.abs(root) < gap / 256, w[near] ** 2 / rest, root)
    away = poles - root[:, None]  # eigenvalue j less root i
    # The vector of which these are the exact roots, so that the directions stay at right angles.
    apart = d[None, :] - d[:, None]
    np.fill_diagonal(apart, 1.0)
    ratio = np.abs(away) / np.where(np.eye(len(d), dtype=bool), 1.0, np.abs(apart))
    exact = np.sqrt(np.exp(np.log(ratio).sum(0))) * np.sign(w)
    turn = exact[None, :] / away
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    vectors[:, live] = vectors[:, live] @ turn.T
    values[live] = d[near] + root
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count, mean, and eigenvalues and eigenvectors of the scatter of some vectors around their mean."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> "Spectrum":
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def _moved(self, n: int, mean: np.ndarray) -> None:
        """Takes in ``n`` more vectors at ``mean``."""
        away = mean - self.mean
        if self.n:
            self.values, self.vectors = updated(self.values, self.vectors, away * np.sqrt(self.n * n / (self.n + n)))
        self.mean = self.mean + away * (n / (self.n + n))
        self.n += n

    def add(self, block: np.ndarray) -> None:
        """Takes in the rows of a block."""
        mean = block.mean(0)
        rest = block - mean
        for row in np.linalg.qr(rest, mode="r") if len(rest) > rest.shape[1] else rest:
            self.values, self.vectors = updated(self.values, self.vectors, row)
        self._moved(len(block), mean)

    def merge(self, other: "Spectrum") -> None:
        for value, direction in zip(other.values, other.vectors.T, strict=True):
            self.values, self.vectors = updated(self.values, self.vectors, direction * np.sqrt(max(value, 0.0)))
        self._moved(other.n, other.mean)


_SPECTRUM = "n long, mean array<double>, directions array<double>, eigenvalues array<double>"


def _table(s: Spectrum) -> dict:
    return {"n": [s.n], "mean": [s.mean], "directions": [s.vectors.ravel()], "eigenvalues": [s.values]}


def _merged(rows: Iterable[dict]) -> Spectrum | None:
    total = None
    for r in rows:
        size = len(r["mean"])
        s = Spectrum(r["n"], np.array(r["mean"]), np.array(r["eigenvalues"]), np.array(r["directions"]).reshape(size, size))
        if total is None:
            total = s
        else:
            total.merge(s)
    return total


def _matrix(column: pa.Array, kind: type = float) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


@dataclass
class Whitening:
    """Fitted on ``n`` vectors: their sums by dimension, and the components (rows) with their variances, largest first."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``."""
        return (x - np.array([s / self.n for s in self.sums])) @ (self.components / np.sqrt(self.variances)[:, None]).T


def usable(vector: str) -> Column:
    """True for vectors with entries, none of them null, infinite or undefined."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def _summed(vectors: DataFrame, values, kind: type = float) -> list:
    """Sum over all rows of what ``values`` makes of a matrix of vectors; a partial sum for each task, added up by place."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = values(_matrix(batch.column(0), kind))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total]})

    name, wide = ("long", "decimal(38,0)") if kind is np.int64 else ("double", "double")
    parts = vectors.mapInArrow(partial, f"total array<{name}>").select(F.posexplode("total").alias("at", "part"))
    return [r["part"] for r in parts.groupBy("at").agg(F.sum(F.col("part").cast(wide)).alias("part")).orderBy("at").collect()]  # as many as places


def fit(vectors: DataFrame, count: int) -> Whitening | None:
    """Components of the largest variance of ``vectors``, one column of whole numbers all of one length; None for no rows.

    There are at most ``count``, and none of a direction in which the vectors don't differ.
    """
    n, *sums = [int(s) for s in _summed(vectors, lambda x: np.append(len(x), x.sum(0)), np.int64)] or [0]
    if not n:
        return None
    size, mean = len(sums), np.array([s / n for s in sums])

    def spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = Spectrum.empty(size), []
        for batch in batches:
            held.append(_matrix(batch.column(0)) - mean)
            if sum(map(len, held)) >= BLOCK:
                total.add(np.concatenate(held))
                held = []
        if any(map(len, held)):
            total.add(np.concatenate(held))
        if total.n:
            yield pa.RecordBatch.from_pydict(_table(total))

    scratch = Scratch(vectors.sparkSession, "spectra")
    spectra = scratch.keep(vectors.mapInArrow(spectrum, _SPECTRUM), "spectra")
    while (parts := spectra.count()) > FAN:
        groups = spectra.groupBy(F.pmod(F.xxhash64("mean"), F.lit(-(-parts // FAN))).alias("group"))
        spectra = scratch.keep(groups.applyInArrow(lambda t: pa.table(_table(_merged(t.to_pylist()))), _SPECTRUM), "spectra")
    total = _merged(r.asDict() for r in spectra.collect())
    basis = np.linalg.qr(total.vectors[:, ::-1])[0]

    def scatter(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ basis
        return (y.T @ y).ravel()

    values, turn = np.linalg.eigh(np.reshape(_summed(vectors, scatter), (size, size)) / n)
    trace = float(values.sum())
    best = [i for i in range(size - 1, -1, -1) if values[i] > 1e-12 * trace][:count]
    model = Whitening(n, sums, (basis @ turn[:, best]).T, values[best], trace)
    if best:
        def spread(x: np.ndarray) -> np.ndarray:
            y = model.project(x)
            return (y.T @ y).ravel()

        found = np.reshape(_summed(vectors, spread), (len(best), -1)) / n
        model.identity_error = float(np.abs(found - np.eye(len(best))).max())
    return model


def deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """For each row the sum over dimensions of (n * x - sum) squared, in whole numbers of any size."""
    away = np.array([max(abs(n * int(low) - s), abs(n * int(high) - s)) for low, high, s in zip(x.min(0), x.max(0), sums, strict=True)], object)
    kind = np.int64 if sum(int(a) ** 2 for a in away) < 1 << 63 and n * int(np.abs(x).max()) < 1 << 63 else object
    y = x.astype(kind) * n - np.array(sums, kind)
    return (y * y).sum(1).tolist()


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id, vector of whole numbers): a row for each row and component.

    Returns vec_id, component (from 1, by falling variance), n (rows that take part), deviation (decimal: the
    sum over dimensions of (n * x - the dimension's sum) squared), whitened (deviation along the component over
    its standard deviation), explained (the component's share of all variance), identity_error (the largest
    difference of the covariance of ``whitened`` from the identity). Rows without a usable vector, or of
    another length than most, take no part; repeated rows count each. There is no component for a direction
    without variance, so equal vectors and empty tables give no rows. A row without an id keeps its null.
    """
    spark = vectors.sparkSession
    fine = vectors.where(usable("vector")).select(F.col("vec_id").cast("long"), F.col("vector").try_cast("array<long>").alias("vector"))
    size = fine.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if size is None:
        return spark.createDataFrame([], schema)
    fine = fine.where(F.size("vector") == size["size"])
    model = fit(fine.select("vector"), count)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(model.components):
                x = _matrix(batch.column("vector"), np.int64)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "deviation": pa.array([str(d) for d in deviation(x, model.n, model.sums)]),
                    "whitened": pa.array(list(model.project(x.astype(float))))})

    rows = fine.mapInArrow(placed, "vec_id long, deviation string, whitened array<double>")
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.variances]) if len(model.variances) else F.array().cast("array<double>")
    return rows.select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
