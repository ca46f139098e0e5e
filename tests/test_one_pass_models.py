"""Splits, least squares from sums and training metrics against plain Python and NumPy on made-up rows."""

import datetime as dt
import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteomart.operators import linear as L
from meteomart.operators import models as M
from meteomart.operators.positions import with_position_in_key
from meteomart.plans import training as TR
from meteomart.schemas import WEATHER_SALES

LOADED = dt.datetime(2024, 1, 1)


def history(spark, seed=1):
    """Stores of different sizes: one of few days, one of constant sales, one with days loaded up to three times."""
    rng, rows = random.Random(seed), []
    for store, days in (("S1", 90), ("S2", 60), ("S3", 9), ("flat", 40), ("one", 1)):
        for d in range(days):
            date = dt.date(2023, 1, 1) + dt.timedelta(days=5 * d)
            t, p = rng.uniform(-5, 30), rng.choice([0.0, 0.0, rng.uniform(0, 9)])
            sales = 50 if store == "flat" else int(80 + 2 * t - p + rng.gauss(0, 9))
            rows += [("C", store, date, t, p, sales, LOADED)] * (rng.choice([1, 2, 3]) if store == "S2" else 1)
    rows += [("C", "S1", None, 9.0, 0.0, 70, LOADED), ("C", "S1", dt.date(2023, 2, 2), 99.0, 0.0, 70, LOADED)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, WEATHER_SALES)


def features(rows):
    """Per series the dated rows in order, each with its hash key, seven features and sales."""
    series = {}
    for r in rows:
        if -50 <= r.temperature <= 50:
            series.setdefault(r.store, []).append(r)
    out = {}
    for store, found in series.items():
        found.sort(key=lambda r: (r.date is not None, r.date or 0, r.temperature, r.precipitation, r.sales))
        out[store] = []
        for i, r in enumerate(found):
            near = found[max(0, i - 6):i + 1]
            if r.date:
                key = hashlib.md5(f"42|{r.location}|{store}|{r.date}|{r.sales}".encode()).hexdigest()
                out[store].append(((key, r.temperature, r.precipitation, i), [
                    r.temperature, r.precipitation, np.mean([n.temperature for n in near]),
                    sum(n.precipitation for n in near), found[i - 7].sales if i >= 7 else np.nan,
                    r.date.isoweekday() % 7 + 1, r.date.month], r.sales))
    return out


def split_metrics(rows):
    """Train and test size, test error and R² of least squares on the train rows."""
    ordered = sorted(rows, key=lambda r: r[0])
    size = math.ceil(len(ordered) / 5)
    x, y = np.array([r[1] for r in ordered], float), np.array([r[2] for r in ordered], float)
    lag = x[size:, 4]
    if np.isnan(lag).all():
        return len(y) - size, size, None, None
    x[:, 4] = np.where(np.isnan(x[:, 4]), np.nanmean(lag), x[:, 4])
    x = np.column_stack((np.ones(len(x)), x))
    if np.linalg.matrix_rank(x[size:]) < 8:
        return len(y) - size, size, None, None
    error = y[:size] - x[:size] @ np.linalg.lstsq(x[size:], y[size:], rcond=None)[0]
    spread = ((y[:size] - y[:size].mean()) ** 2).sum()
    return len(y) - size, size, (error ** 2).mean(), 1 - (error ** 2).sum() / spread if spread else None


def same(got, expected):
    return len(got) == len(expected) and all(
        a is b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
        for a, b in zip(got, expected))


def test_each_series_is_split_and_scored_by_itself(spark):
    rows = history(spark)
    found = L.linear_test_metrics_by_series(TR.split_frame(rows.repartition(5), within_series=True)).collect()
    expected = {store: split_metrics(r) for store, r in features(rows.collect()).items()}
    assert {r.store for r in found} == set(expected) == {"S1", "S2", "S3", "flat", "one"}
    for r in found:
        assert same(r[2:], expected[r.store]), (r, expected[r.store])
    assert expected["S1"][3] is not None and expected["S3"][2] is None


def test_the_fit_reads_each_row_once(spark):
    frame = M.training_frame(TR.split_frame(history(spark))).drop("split")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = L.all_moments(frame.mapInPandas(count, frame.schema))
    model = rows.fit()
    squared, r2 = rows.errors(model)
    assert seen.value == rows.rows == frame.count()
    scored = frame.withColumn("prediction", model.prediction())
    assert same(M.regression_metrics(scored).first(), (rows.rows, squared, r2))


def test_dependent_features_still_give_the_best_fit(spark):
    frame = M.training_frame(TR.split_frame(history(spark))).withColumn("avg_temp_7days", F.col("temperature") * 2)
    rows = L.all_moments(frame.withColumn("month", F.lit(3)))
    x = np.array([[*r[3:7], np.nan if r[7] is None else r[7], r[8]] for r in frame.collect()], float)
    x[:, 4] = np.where(np.isnan(x[:, 4]), np.nanmean(x[:, 4]), x[:, 4])
    y = np.array([r.sales for r in frame.collect()], float)
    x = np.column_stack((np.ones(len(x)), x))
    best = ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).mean()
    assert rows.errors(rows.fit())[0] == pytest.approx(best, rel=1e-6) and rows.fit(exact_rank=True) is None


def test_positions_within_keys_cut_into_blocks(spark):
    rng = random.Random(2)
    rows = [("hot" if i % 3 else f"k{i % 7}", rng.randrange(50)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(6)
    found = with_position_in_key(df, ["k"], [F.col("v")], total_col="n", block_rows=16).collect()
    assert sorted((r.k, r.v) for r in found) == sorted(rows)
    for key in {k for k, _ in rows}:
        values = sorted(v for k, v in rows if k == key)
        assert [r.v for r in sorted(found, key=lambda r: r.pos) if r.k == key] == values
        assert sorted(r.pos for r in found if r.k == key) == list(range(1, len(values) + 1))
        assert {r.n for r in found if r.k == key} == {len(values)}


def test_sums_over_tasks_keep_their_digits(spark, monkeypatch):
    """Sales far from zero, dealt over tasks of which some are empty; one matrix product per batch, not 45 aggregates."""
    rng = np.random.default_rng(5)
    values = rng.normal(size=(300, 7)).round(6)
    values[:, :2] += 1e7
    rows = [(*map(float, v), int(1e9 + 30 * v[0] + 10 * v[2]), None if i % 9 == 0 else "train")
            for i, v in enumerate(values)]
    names = [*L.FEATURES, L.LABEL, "split"]
    frame = spark.createDataFrame(rows, names).repartition(7)
    monkeypatch.setattr(L, "gather_moments", None)
    both, train = L.all_moments(frame), L.moments_by(frame, "split")
    assert (both.rows, train["train"].rows, train[None].rows) == (300, 266, 34)
    for found, x in ((both, values), (train["train"], np.delete(values, slice(0, 300, 9), axis=0))):
        assert np.allclose(found.parts()[0][:7], x.mean(axis=0), rtol=1e-14)
        covariances = np.zeros((9, 9))
        covariances[np.triu_indices(9)] = found.parts()[1]
        assert np.allclose(np.triu(covariances[:7, :7]), np.triu(np.cov(x.T, bias=True)), rtol=1e-7, atol=1e-9)
    assert L.all_moments(frame.limit(0)).rows == 0
