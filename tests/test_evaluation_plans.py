"""Backtests, drift, retraining and forecasts against NumPy and hand-written rows, all made up."""

import datetime as dt
import math

import numpy as np
import pytest

from meteomart.operators import linear as L
from meteomart.operators.cleaning import outlier_filter
from meteomart.plans import training as TR
from meteomart.plans.forecast import forecast
from meteomart.schemas import WEATHER_SALES
from tests.test_one_pass_models import history


@pytest.fixture(scope="module")
def frame(spark):
    return TR.split_frame(history(spark)).persist()


def design(rows, imputation):
    x = np.array([[*r[3:7], np.nan if r[7] is None else r[7], *r[8:10]] for r in rows], float)
    x[:, 4] = np.where(np.isnan(x[:, 4]), imputation, x[:, 4])
    return np.column_stack((np.ones(len(x)), x)), np.array([r.sales for r in rows], float)


def lag_mean(rows):
    return np.mean([r.sales_7days_ago for r in rows if r.sales_7days_ago is not None])


def errors(train, test, columns=range(8)):
    """Error and R² on ``test`` of least squares on ``train`` with the given columns."""
    columns = list(columns)
    x, y = design(train, lag_mean(train))
    if np.linalg.matrix_rank(x) < 8:
        return None, None
    left = design(test, lag_mean(train))
    error = left[1] - left[0][:, columns] @ np.linalg.lstsq(x[:, columns], y, rcond=None)[0]
    return (error ** 2).mean(), 1 - (error ** 2).mean() / left[1].var()


def test_forecast_of_the_days_after_each_series(spark):
    loaded, end = dt.datetime(2024, 1, 1), dt.date(2023, 3, 10)
    def row(store, back, sales):
        return ("C", store, end - dt.timedelta(days=back), float(back), 1.0, sales, loaded)

    rows = [row("long", b, 100 + b) for b in range(12)] + [row("short", b, 50 + b) for b in range(3)]
    rows += [("C", "undated", None, 1.0, 1.0, 5, loaded), ("dry", "S", end, 1.0, 1.0, 5, loaded)]
    weather = [("C", end + dt.timedelta(days=d), t, p) for d, t, p in
               [(0, 1.0, 1.0), (1, 20.0, 2.0), (2, 99.0, 0.0), (3, 21.0, None), (4, 24.0, 0.0), (7, 27.0, 0.0), (8, 1.0, 1.0)]]
    daily = spark.createDataFrame(weather, "location string, date date, temperature double, precipitation double")
    model = L.LinearModel(0.5, (1.0, 0.0, 1.0, 1.0, 1.0, 0.0, 0.0), 9.0)
    found = {(r.store, (r.date - end).days): r for r in
             forecast(outlier_filter(spark.createDataFrame(rows, WEATHER_SALES)), daily, model).collect()}
    assert set(found) == {(s, d) for s in ("long", "short") for d in (1, 4, 7)}
    # Lags count rows: the second and third forecast day look at the sixth and fifth row from the end.
    assert [found["long", d].sales_7days_ago for d in (1, 4, 7)] == [106, 105, 104]
    assert [found["short", d].sales_7days_ago for d in (1, 4, 7)] == [None] * 3
    last = found["long", 4]
    temperatures, rain = [4, 3, 2, 1, 0, 20, 24], 5 * 1.0 + 2.0
    assert math.isclose(last.prediction, 0.5 + 24 + np.mean(temperatures) + rain + 105)
    assert math.isclose(found["short", 1].prediction, 0.5 + 20 + (2 + 1 + 0 + 20) / 4 + 5.0 + 9)
    with pytest.raises(ValueError):
        forecast(daily, daily, model, days=8)
