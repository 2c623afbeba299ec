"""Embedding whitening: turn embeddings into uncorrelated components of equal variance.

The covariance is summed up over all distinct vectors on the executors.  Only
this matrix, whose size depends on the dimension alone, reaches the driver.  There
it is taken apart by spectral divide and conquer: the polar factor of the matrix
less a shift is +1 on the space of the larger eigenvalues and -1 on that of the
smaller ones.  The two projectors that follow from it split the matrix into two
blocks, and each block is split again until single components are left.  Polar
factors come from dynamically weighted Halley steps with QR decompositions
(QDWH).  The components then go to all executors, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from captionflow.session import table_path

# Embedding entries are turned into whole multiples of this fraction.
UNITS = 256
COMPONENTS = 4
_EPS = np.finfo(np.float64).eps
_LONG_MAX = 2 ** 63 - 1


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by QR-based dynamically weighted Halley steps."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    # All singular values lie between this bound and 1; each step lifts it towards 1, in seven steps or so.
    low = _EPS
    while low < 1 - 10 * _EPS:
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(low * (a + b * low ** 2) / (1 + c * low ** 2), 1.0)
    return x


def split_spectrum(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the spaces of the larger and of the smaller eigenvalues; None if all are equal."""
    n, middle = len(matrix), np.trace(matrix) / len(matrix)
    spread = np.linalg.norm(matrix - middle * np.eye(n))
    if spread <= 4 * n * _EPS * np.linalg.norm(matrix):
        return None
    pick = np.random.default_rng(n)
    # The mean parts the eigenvalues.  If one of them is the mean itself, a shift beside it does.
    for aside in (0, 0.01, -0.01, 0.003, -0.003, 0.03, -0.03, 1e-4, -1e-4):
        larger = (polar_factor(matrix - (middle + aside * spread / n) * np.eye(n)) + np.eye(n)) / 2
        size = round(np.trace(larger))
        if 0 < size < n and np.linalg.norm(larger @ larger - larger) < 1e-10:
            start = pick.standard_normal((n, n))
            basis, _ = np.linalg.qr(np.hstack([larger @ start[:, :size], start[:, size:] - larger @ start[:, size:]]))
            return basis[:, :size], basis[:, size:]
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and, as columns, their unit eigenvectors."""
    def parts(basis: np.ndarray) -> Iterator[np.ndarray]:
        block = basis.T @ covariance @ basis
        halves = split_spectrum((block + block.T) / 2) if basis.shape[1] > 1 else None
        if halves is None:
            yield basis
        else:
            for half in halves:
                yield from parts(basis @ half)

    vectors = np.hstack(list(parts(np.eye(len(covariance)))))
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """What ``n`` distinct vectors with sums ``sums`` say: directions, their variances, and the total variance."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors on each component, with variance 1; 0 on a component without variance."""
        scale = np.where(self.variances > 0, np.sqrt(np.maximum(self.variances, np.finfo(float).tiny)), np.inf)
        return (vectors - np.array(self.sums, float) / self.n) @ self.directions / scale

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distance of n times each vector to the sums, exactly; None if it needs over 64 bits."""
        far = max(int(np.abs(vectors).max(initial=0)) * self.n, max(map(abs, self.sums))) * 2
        kind = np.int64 if far ** 2 * len(self.sums) <= _LONG_MAX else object
        apart = vectors.astype(kind) * self.n - np.array(self.sums, kind)
        return [value if value <= _LONG_MAX else None for value in map(int, (apart * apart).sum(axis=1))]


def _matrix(column: pa.Array, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind, copy=False)


def whole_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(<id_col>, x)``: usable vectors in whole units.

    Vectors that are NULL or empty, or hold NULL or non-finite entries, are left
    out, and so are those of another length than most (of the longest, if
    lengths are equally common), as they can't come from the same model.
    """
    entries = F.col(vector_col)
    usable = embeddings.filter((F.size(entries) > 0) & F.forall(
        entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))))
    usual = usable.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.filter(F.size(entries) == (usual["length"] if usual else 0)).select(
        id_col, F.transform(entries, lambda c: F.floor(c.cast("double") * UNITS)).alias("x"))


def _covariance(vectors: DataFrame, centre: np.ndarray, n: int, whitening: Whitening | None = None) -> np.ndarray:
    """Covariance of the column x, or of what ``whitening`` makes of it, around ``centre``."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("x"))
                rows = (rows if whitening is None else whitening.project(rows)) - centre
                total += rows.T @ rows
        cells = pa.array(np.arange(total.size, dtype=np.int64))
        yield pa.RecordBatch.from_arrays([cells, pa.array(total.ravel())], ["cell", "product"])

    cells = vectors.select("x").mapInArrow(products, "cell bigint, product double").groupBy("cell").sum("product")
    total = np.zeros(len(centre) ** 2)
    for cell, product in cells.collect():
        total[cell] = product / n
    return total.reshape(len(centre), -1)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """Whitening of the distinct vectors x, and the largest error of the whitened covariance; None without vectors.

    Each distinct vector counts once, however many rows hold it.
    """
    distinct = vectors.select("x").distinct().checkpoint()
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    n, whole = sums[0]["n"], tuple(int(row["sum"]) for row in sums)
    covariance = _covariance(distinct, np.array(whole, float) / n, n)
    variances, directions = principal_components(covariance)
    total = float(np.trace(covariance))
    # Rounding leaves traces of variance on components that have none.
    variances = np.where(variances > len(whole) * _EPS * total, variances, 0.0)[:components]
    whitening = Whitening(n, whole, directions[:, :components], variances, total)
    found = _covariance(distinct, np.zeros(len(variances)), n, whitening)
    return whitening, float(np.abs(found - np.diag((variances > 0).astype(float))).max())


def whiten(vectors: DataFrame, whitening: Whitening, id_col: str = "vec_id") -> DataFrame:
    """``(<id_col>, deviation, whitened)`` for every row: its distance from the mean and its whitened components."""
    schema = vectors.select(id_col, F.lit(0).cast("bigint").alias("deviation"),
                            F.array(F.lit(0.0)).alias("whitened")).schema

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("x"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col), pa.array(whitening.deviations(rows), pa.int64()),
                     pa.array(list(whitening.project(rows)), pa.list_(pa.float64()))], schema.names)

    return vectors.select(id_col, "x").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding on the first components, a row for each, with how much variance a component explains."""
    vectors = whole_vectors(spark.read.parquet(table_path(tables, "embeddings")))
    fitted = fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                         "explained double, identity_error double")
    whitening, error = fitted
    shares = F.array(*(F.lit(float(v / whitening.total) if whitening.total else 0.0) for v in whitening.variances))
    return whiten(vectors, whitening).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(whitening.n).cast("bigint").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))
