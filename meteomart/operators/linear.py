"""Least squares from sums gathered in one pass over the rows.

A linear model and its squared errors depend on the rows only through their number, means and covariances.
One pass collects these, for all rows or per group, with a partial step in each task; the systems left to
solve are as small as the number of features.  A missing lag enters as a zero beside an indicator column, so
the same sums serve whatever value stands in for it later, such as the training rows' mean in test rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteomart.schemas import SERIES_KEYS

# Model inputs in their fixed order, and the label.
FEATURES = ["temperature", "precipitation", "avg_temp_7days", "total_precip_7days",
            "sales_7days_ago", "day_of_week", "month"]
LABEL = "sales"
LAG = "sales_7days_ago"
TERMS = ["intercept", *FEATURES]

_K = len(FEATURES)
_LAG_AT = FEATURES.index(LAG)
_UPPER = np.triu_indices(_K + 2)  # the features, the missing-lag indicator and the label
# Smallest eigenvalue of the feature correlation matrix accepted as full rank.
_RANK_TOLERANCE = 1e-10

NO_LAG = ("every sales_7days_ago value is NULL; the lag cannot be imputed "
          "(each series needs more than seven cleaned rows)")


@dataclass(frozen=True)
class LinearModel:
    """One coefficient per feature, the intercept, and the value that replaces a NULL lag."""

    intercept: float
    coefficients: tuple[float, ...]
    imputation: float

    def terms(self) -> list[tuple[str, float]]:
        return list(zip(TERMS, (self.intercept, *self.coefficients)))

    def prediction(self) -> Column:
        """The prediction as an expression over the feature columns."""
        out = F.lit(self.intercept)
        for name, weight in zip(FEATURES, self.coefficients):
            value = F.col(name).cast("double")
            if name == LAG:
                value = F.coalesce(value, F.lit(self.imputation))
            out = out + F.lit(weight) * value
        return out


def _measured() -> list[Column]:
    """The features, with 0 for a missing lag, the missing-lag indicator and the label."""
    columns = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c == LAG else F.col(c).cast("double")
               for c in FEATURES]
    return columns + [F.col(LAG).isNull().cast("double"), F.col(LABEL).cast("double")]


def gather_moments(frame: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``rows``, ``means`` and ``covariances`` of features and label, per key or of all rows.

    Covariances are kept by stable updates, so large means cost no digits.
    """
    columns = _measured()
    return frame.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.array(*map(F.avg, columns)).alias("means"),
        F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in zip(*_UPPER)]).alias("covariances"))


class Moments:
    """The sums of one group, decoded from a row of :func:`gather_moments`."""

    def __init__(self, rows: int, means: Sequence[float], covariances: Sequence[float]):
        self.rows = int(rows)
        self._means = np.array(means, dtype=float)
        self._covariances = np.zeros((_K + 2, _K + 2))
        self._covariances[_UPPER] = self._covariances.T[_UPPER] = np.array(covariances, dtype=float)

    def __add__(self, other: Moments) -> Moments:
        """The sums of both groups together."""
        rows = self.rows + other.rows
        if not self.rows or not other.rows:
            return self if self.rows else other
        share, apart = other.rows / rows, other._means - self._means
        both = Moments(rows, self._means + share * apart, np.zeros(len(_UPPER[0])))
        both._covariances = ((1 - share) * self._covariances + share * other._covariances
                             + share * (1 - share) * np.outer(apart, apart))
        return both

    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        """Means and covariances as :func:`gather_moments` gives them."""
        return self._means, self._covariances[_UPPER]

    def lag_mean(self) -> float | None:
        """Mean of the lags that aren't NULL; None without any."""
        present = 1 - self._means[_K]
        return float(self._means[_LAG_AT] / present) if self.rows and present * self.rows > 0.5 else None

    def _filled(self, imputation: float) -> tuple[np.ndarray, np.ndarray]:
        """Means and covariances of features and label with NULL lags replaced."""
        turn = np.delete(np.eye(_K + 2), _K, axis=0)
        turn[_LAG_AT, _K] = imputation
        return turn @ self._means, turn @ self._covariances @ turn.T

    def fit(self, exact_rank: bool = False, without: Sequence[str] = ()) -> LinearModel | None:
        """Least squares with an intercept; None without any lag.

        Features named in ``without`` have no part in it.  With ``exact_rank``, also None for features that
        depend on one another, which otherwise share their effect.
        """
        imputation = self.lag_mean()
        if imputation is None or exact_rank and self.rows <= _K:
            return None
        means, covariances = self._filled(imputation)
        left_out = np.isin(FEATURES, list(without))
        covariances[:_K][left_out] = 0
        covariances.T[:_K][left_out] = 0
        scale = np.sqrt(np.diag(covariances)[:_K])
        if exact_rank and not (scale > 0).all():
            return None
        scale = np.where(scale > 0, scale, 1)
        correlations = covariances[:_K, :_K] / np.outer(scale, scale)
        values, vectors = np.linalg.eigh(correlations)
        usable = values > _RANK_TOLERANCE
        if exact_rank and not usable.all():
            return None
        turned = vectors[:, usable]
        weights = turned @ (turned.T @ (covariances[:_K, _K] / scale) / values[usable]) / scale
        return LinearModel(float(means[_K] - weights @ means[:_K]), tuple(map(float, weights)), imputation)

    def errors(self, model: LinearModel) -> tuple[float | None, float | None]:
        """Mean squared error and R² of ``model`` on these rows; R² is None when the label is constant."""
        if not self.rows:
            return None, None
        means, covariances = self._filled(model.imputation)
        turn = np.append(-np.array(model.coefficients), 1.0)
        squared = max(0.0, float(turn @ covariances @ turn)) + float(turn @ means - model.intercept) ** 2
        spread = covariances[_K, _K]
        return squared, float(1 - squared / spread) if spread > 0 else None


_NO_ROWS = Moments(0, np.zeros(_K + 2), np.zeros(len(_UPPER[0])))


def _task_moments(frame: DataFrame, key: Column) -> list[tuple[object, Moments]]:
    """The sums of each task's rows per value of ``key``, which has few values.

    Each batch of rows is one matrix product, centred on the batch's own means, so large means cost no digits.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[object, Moments] = {}
        for batch in batches:
            for value, rows in batch.groupby("key", dropna=False, sort=False):
                x = rows.drop(columns="key").to_numpy(float)
                means = x.mean(axis=0)
                apart = x - means
                new = Moments(len(x), means, (apart.T @ apart / len(x))[_UPPER])
                value = None if pd.isna(value) else value
                found[value] = found[value] + new if value in found else new
        yield pd.DataFrame([(value, m.rows, *m.parts()) for value, m in found.items()],
                           columns=["key", "rows", "means", "covariances"])

    measured = [c.alias(f"x{i}") for i, c in enumerate(_measured())]
    parts = frame.select(key.cast("string").alias("key"), *measured).mapInPandas(
        run, "key string, rows bigint, means array<double>, covariances array<double>")
    return [(r["key"], Moments(r["rows"], r["means"], r["covariances"])) for r in parts.collect()]


def all_moments(frame: DataFrame) -> Moments:
    """The sums of all rows, gathered in one pass."""
    return sum((m for _, m in _task_moments(frame, F.lit(""))), _NO_ROWS)


def moments_by(frame: DataFrame, key: str) -> dict[str, Moments]:
    """The sums per value of ``key``, a text column with few values, from one pass."""
    out: dict[str, Moments] = {}
    for value, rows in _task_moments(frame, F.col(key)):
        out[value] = out.get(value, _NO_ROWS) + rows
    return out


def fit_linear(frame: DataFrame) -> LinearModel:
    """Ordinary least squares of sales on the seven features, from one read of ``frame``.

    A NULL lag is replaced by the mean of the others, which stays with the model.
    """
    return require_model(all_moments(frame).fit())


def require_model(model: LinearModel | None) -> LinearModel:
    if model is None:
        raise ValueError(NO_LAG)
    return model


# ------------------------------------------------------------------ per series

def _per_series(moments: DataFrame, keys: Sequence[str], columns: str,
                solve: Callable[[pd.Series], list[tuple]]) -> DataFrame:
    """One small solve per row of ``moments``; ``solve`` gives the rows of ``columns``."""
    names = [*keys, *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(*(row[k] for k in keys), *found) for _, row in batch.iterrows()
                                for found in solve(row)], columns=names)

    return moments.mapInPandas(run, ", ".join([*(f"{k} string" for k in keys), columns]))


def linear_fit_by_series(frame: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One least-squares fit per series, all series at once.

    A series without full column rank gets NULL coefficients.
    """
    def solve(row: pd.Series) -> list[tuple]:
        model = Moments(row["rows"], row["means"], row["covariances"]).fit(exact_rank=True)
        terms = model.terms() if model else [(t, None) for t in TERMS]
        return [(term, row["rows"], value) for term, value in terms]

    return _per_series(gather_moments(frame, keys), keys, "term string, rows bigint, coefficient double", solve)


def linear_test_metrics_by_series(frame: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Test error and R² of one linear model per series, fitted on the series' own training rows.

    ``frame`` has a ``split`` column with 'train' and 'test'.  Both measures are NULL where the training rows
    lack full column rank, and R² also where the test sales are constant.
    """
    sides = gather_moments(frame, [*keys, "split"])
    both = sides.groupBy(*keys).agg(*[
        F.max(F.when(F.col("split") == side, F.col(c))).alias(f"{side}_{c}")
        for side in ("train", "test") for c in ("rows", "means", "covariances")])

    def solve(row: pd.Series) -> list[tuple]:
        train, test = (Moments(row[f"{s}_rows"], row[f"{s}_means"], row[f"{s}_covariances"])
                       if row[f"{s}_means"] is not None else None for s in ("train", "test"))
        model = train.fit(exact_rank=True) if train else None
        found = test.errors(model) if model and test else (None, None)
        return [(train.rows if train else 0, test.rows if test else 0, *found)]

    return _per_series(both, keys, "train_rows bigint, test_rows bigint, mean_squared_error double, r2_score double",
                       solve)
