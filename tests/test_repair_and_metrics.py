import datetime as dt

import pytest

from meteomart.operators.cleaning import repair_history
from meteomart.operators.models import full_regression_metrics
from meteomart.schemas import WEATHER_SALES


def test_all_error_measures(spark):
    rows = [(10, 12.0), (20, 18.0), (30, 33.0), (40, 37.0)]
    got = full_regression_metrics(spark.createDataFrame(rows, "sales long, prediction double")).first()
    assert got.rows == 4 and got.mean_absolute_error == 2.5 and got.median_absolute_error == 2.5
    assert got.mean_squared_error == 6.5 and got.explained_variance == pytest.approx(0.948)
    odd = full_regression_metrics(spark.createDataFrame(rows[:3], "sales long, prediction double")).first()
    assert odd.median_absolute_error == 2.0


def test_latest_load_of_a_day_stays(spark):
    day, early, late = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    at = {f.name: i for i, f in enumerate(WEATHER_SALES.fields)}
    def row(**v):
        return tuple(({"location": "C", "store": "S", "date": day} | v).get(n) for n in at)
    rows = [row(sales=9, loaded_at=early), row(sales=5, loaded_at=late), row(sales=None, loaded_at=late),
            row(date=None, loaded_at=early), row(date=None, loaded_at=early)]
    once = repair_history(spark.createDataFrame(rows, WEATHER_SALES))
    got = sorted((r.date is not None, r.sales) for r in once.collect())
    assert got == [(False, None), (False, None), (True, 5)]
    assert sorted(map(str, repair_history(once).collect())) == sorted(map(str, once.collect()))
