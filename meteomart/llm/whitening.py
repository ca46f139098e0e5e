"""Whiten embeddings by shifted Cholesky QR.

Whitened vectors have mean zero, no correlation between components, and a variance of one in each.
Embeddings are first turned into whole numbers, whose counts and sums are exact.  Centred rows are then
made orthogonal in passes over the cluster: each pass adds up the products of all pairs of columns (a
square as small as a vector is long), factors that square on the driver, and the next pass solves every row
against the factors so far.  The shift keeps the factoring stable when dimensions depend on one another.
The composed factor has the singular values and directions of all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.session import run_folder

_PASSES = 3
_LARGEST = np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame, vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``vectors`` with ``point``, each number times ``scale`` rounded down, as longs.

    Rows whose vector is null or holds null or non-finite numbers are dropped; a column named ``point`` is
    replaced.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN isn't less
    return vectors.where(v.isNotNull() & finite).withColumn(
        "point", F.transform(v, lambda x: F.floor(x.cast("double") * scale)))


@dataclass
class Whitening:
    """The fitted components, as columns of ``directions`` by falling ``variances``."""

    rows: int  # different vectors
    sums: np.ndarray  # by dimension, exact
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0  # of the whitened rows' covariance, measured on all of them

    def offsets(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances from the mean as whole numbers and the part below one, in ``rows``-ths: in steps,
        as the difference of two large numbers would lose digits."""
        near = (2 * self.sums + self.rows) // (2 * self.rows)
        return points - near, self.sums - near * self.rows

    def centred(self, points: np.ndarray) -> np.ndarray:
        whole, part = self.offsets(points)
        return whole - part / self.rows

    def deviations(self, points: np.ndarray) -> list[int | None]:
        """Per row the sum over dimensions of (rows * value - sum)², exact; None beyond a long."""
        whole, part = self.offsets(points)
        most = (float(np.abs(whole).max(initial=0)) + 1) * self.rows
        if most ** 2 * max(1, points.shape[1]) >= _LARGEST:
            whole, part = whole.astype(object), part.astype(object)
        found = ((whole * self.rows - part) ** 2).sum(axis=1)
        return [int(d) if d <= _LARGEST else None for d in found]

    def whitened(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ self.directions / np.sqrt(self.variances)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _added(points: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of ``part``, which turns a block of rows into a square or a list of fixed size.

    Tasks send one sum each, and Spark adds these up cell by cell.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for block in _blocks(batches):
            found = part(block).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "value": total})

    cells = points.select("point").mapInArrow(run, f"cell long, value {kind}")
    return cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")["value"].to_numpy()


def solved(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix, column after column."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _factor(square: np.ndarray) -> np.ndarray:
    """Upper Cholesky factor, after the least shift of the diagonal that makes the matrix positive."""
    size = len(square)
    shift = size * (size + 1) * np.finfo(float).eps * np.trace(square)
    while True:
        try:
            return np.linalg.cholesky(square + shift * np.eye(size)).T
        except np.linalg.LinAlgError:
            shift *= 10


def _root(square: np.ndarray) -> np.ndarray:
    """Symmetric square root; directions without any extent stay without."""
    values, vectors = np.linalg.eigh(square)
    return vectors * np.sqrt(np.maximum(values, 0)) @ vectors.T


def fit_whitening(points: DataFrame, components: int | None = None) -> Whitening | None:
    """Fit on each different ``point`` once, up to ``components`` of them (all if None).

    Components without variance are left out, so equal points or a single one have none.  Vectors whose
    length isn't the commonest (of equally common ones the greatest) are passed over.  None without vectors.
    """
    spark = points.sparkSession
    path = f"{run_folder(spark, 'whitening')}/points"
    points.select("point").distinct().write.parquet(path)
    stored = spark.read.parquet(path)
    lengths = stored.groupBy(F.size("point").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if not lengths or not lengths["length"]:
        return None
    size, rows = lengths["length"], lengths["count"]
    stored = stored.where(F.size("point") == size)
    sums = _added(stored, lambda block: block.sum(axis=0), "long")
    fit = Whitening(rows, sums, np.empty((size, 0)), np.empty(0), 0.0)

    def square(factors: list[np.ndarray]) -> np.ndarray:
        def products(block: np.ndarray) -> np.ndarray:
            left = fit.centred(block)
            for factor in factors:
                left = solved(left, factor)
            return left.T @ left
        return _added(stored, products).reshape(size, size)

    factors: list[np.ndarray] = []
    left = square(factors)
    fit.total_variance = float(np.trace(left)) / rows
    if not fit.total_variance:
        return fit
    composed = np.eye(size)
    for _ in range(_PASSES):
        factors = [*factors, _factor(left)]
        composed = factors[-1] @ composed
        left = square(factors)
    # What is left of the products is close to the identity; its root completes the factor.
    _, extents, directions = np.linalg.svd(_root(left) @ composed)
    kept = extents > extents[0] * size * 1e-14
    chosen = directions[kept][:components]
    chosen *= np.sign(chosen[np.arange(len(chosen)), np.abs(chosen).argmax(axis=1)])[:, None]
    fit.directions, fit.variances = chosen.T, extents[kept][:components] ** 2 / rows

    def moments(block: np.ndarray) -> np.ndarray:
        white = np.column_stack((fit.whitened(block), np.ones(len(block))))
        return white.T @ white

    found = _added(stored, moments).reshape(len(chosen) + 1, -1) / rows
    covariance = found[:-1, :-1] - np.outer(found[-1, :-1], found[-1, :-1])
    fit.identity_error = float(np.abs(covariance - np.eye(len(chosen))).max())
    return fit


def whiten(points: DataFrame, fit: Whitening | None) -> DataFrame:
    """``points`` with ``whitened``, one number per component, and ``deviation``, the exact sum over dimensions
    of (rows * value - sum)² (null where it exceeds a long).  Columns of these names are replaced.

    Both are null for vectors of another length than the fitted ones, and without a fit.
    """
    @F.pandas_udf("deviation long, whitened array<double>")
    def run(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"deviation": pd.array([None] * len(column), "Int64"), "whitened": None})
        usable = column.map(lambda p: fit is not None and p is not None and len(p) == len(fit.sums)).to_numpy(bool)
        if usable.any():
            block = np.stack(column[usable].to_numpy())
            out.loc[usable, "deviation"] = pd.array(fit.deviations(block), "Int64")
            out.loc[usable, "whitened"] = pd.Series(list(fit.whitened(block)), index=column.index[usable])
        return out

    return points.withColumn("__white", run("point")).withColumns({
        "whitened": F.col("__white.whitened"), "deviation": F.col("__white.deviation")}).drop("__white")
