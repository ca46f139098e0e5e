"""Models: least squares against NumPy, metrics, split, forest laws, storage."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteomart import jobs
from meteomart.operators import linear as L
from meteomart.operators import models as M
from meteomart.plans import training as TR
from tests.conftest import data_dir


def design(rows):
    lag = np.array([np.nan if r.sales_7days_ago is None else r.sales_7days_ago for r in rows],
                   dtype=float)
    lag[np.isnan(lag)] = np.nanmean(lag)
    cols = [[getattr(r, f) for r in rows] for f in M.FEATURES if f != M.LAG]
    x = np.column_stack([np.ones(len(rows))] + [np.array(c, dtype=float) for c in cols[:4]]
                        + [lag] + [np.array(c, dtype=float) for c in cols[4:]])
    y = np.array([r.sales for r in rows], dtype=float)
    return x, y


@pytest.fixture(scope="module")
def frame(spark):
    return jobs.training_frame_job(spark, data_dir("sf0.001"))


def test_linear_fit_matches_numpy(spark, frame):
    rows = frame.collect()
    x, y = design(rows)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = dict(L.fit_linear(frame).terms())
    names = ["intercept", *M.FEATURES]
    for name, b in zip(names, beta):
        assert math.isclose(got[name], b, rel_tol=1e-6, abs_tol=1e-6), name


def test_linear_fit_by_series_matches_numpy(spark, frame):
    got = {(r.location, r.store, r.term): r for r in L.linear_fit_by_series(frame).collect()}
    series = {(r.location, r.store) for r in frame.select("location", "store").collect()}
    for loc, store in series:
        rows = frame.where((F.col("location") == loc) & (F.col("store") == store)).collect()
        x, y = design(rows)
        beta = np.linalg.lstsq(x, y, rcond=None)[0]
        for name, b in zip(["intercept", *M.FEATURES], beta):
            r = got[(loc, store, name)]
            assert r.rows == len(rows)
            assert math.isclose(r.coefficient, b, rel_tol=1e-6, abs_tol=1e-6)


def test_rank_deficient_series_gets_null_coefficients(spark, frame):
    one_month = frame.where(F.col("month") == 3).withColumn("location", F.lit("X"))
    got = L.linear_fit_by_series(one_month).collect()
    assert got and all(r.coefficient is None for r in got)


def test_metrics_golden(spark):
    df = spark.createDataFrame([(10, 12.0), (20, 18.0), (30, 33.0), (40, 37.0)],
                               "sales bigint, prediction double")
    m = M.regression_metrics(df).first()
    assert m.rows == 4 and math.isclose(m.mean_squared_error, 6.5)
    assert math.isclose(m.r2_score, 0.948)
    flat = spark.createDataFrame([(10, 12.0), (10, 9.0)], "sales bigint, prediction double")
    assert M.regression_metrics(flat).first().r2_score is None


def test_forest_tasks_get_a_bounded_number_of_rows(spark, frame, monkeypatch):
    given = []
    prepared = M._prepared
    monkeypatch.setattr(M, "_prepared", lambda rows: given.append(rows) or prepared(rows))
    forest = M.fit_forest(frame.coalesce(1), trees=2, task_rows=100)
    sizes = [n for (n,) in given[0].groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == frame.count() and max(sizes) <= 110
    assert M.forest_trees(forest) == 2


def test_forest_deals_its_rows_once(spark, frame, monkeypatch):
    kept = []
    prepared = M._prepared
    monkeypatch.setattr(M, "_prepared", lambda rows: kept.append((rows, rows.is_cached)) or prepared(rows))
    M.fit_forest(frame, trees=2, task_rows=100)
    (rows, cached), = kept
    assert cached and not rows.is_cached
    assert rows.rdd.getNumPartitions() % spark.sparkContext.defaultParallelism == 0


def test_store_and_reload(spark, frame, tmp_path):
    model = L.fit_linear(frame)
    folder = str(tmp_path / "models")
    TR.store_model(model, folder)
    TR.store_model(model, folder)
    assert os.listdir(folder) == [TR.MODEL_NAME]
    loaded = TR.load_model(folder)
    assert loaded == model
    a = M.predict(model, frame).select("prediction").collect()
    b = M.predict(loaded, frame).select("prediction").collect()
    assert a == b


def test_all_null_lags_fail_clearly(spark):
    rows = [("C", "S", dt.date(2023, 1, d), 1.0 + d, 0.0, 1.0, 0.0, None, 1, 1, d)
            for d in range(1, 6)]
    df = spark.createDataFrame(rows, "location string, store string, date date, temperature double, "
                               "precipitation double, avg_temp_7days double, total_precip_7days double, "
                               "sales_7days_ago bigint, day_of_week int, month int, sales bigint")
    with pytest.raises(ValueError, match="sales_7days_ago"):
        L.fit_linear(df)
