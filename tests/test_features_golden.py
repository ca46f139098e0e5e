"""Hand-built series: the filter, row-based frames, lag and calendar columns."""

import datetime as dt
import math

from meteomart.operators import analysis as A
from meteomart.plans.processing import processed_frame
from meteomart.schemas import WEATHER_SALES

D = dt.date
NAN = float("nan")
LOADED = dt.datetime(2023, 3, 1)

# (date, temperature, precipitation, sales); rows 3, 5, 7, 9 and 11 are implausible.
ROWS = [
    (D(2023, 1, 1), -50.0, 0.0, 0), (D(2023, 1, 2), 50.0, 1.0, 20), (D(2023, 1, 3), 50.5, 0.0, 999),
    (D(2023, 1, 4), 3.0, 2.0, 30), (D(2023, 1, 5), 1.0, -0.5, 999), (D(2023, 1, 6), 5.0, 0.0, 40),
    (D(2023, 1, 7), 2.0, 0.0, -1), (D(2023, 1, 8), 2.0, 4.0, 50), (D(2023, 1, 9), None, 0.0, 999),
    (D(2023, 1, 10), 8.0, 0.0, 60), (D(2023, 1, 11), 1.0, NAN, 999), (D(2023, 1, 12), 3.0, 0.5, 70),
    (D(2023, 1, 31), 6.0, 1.5, 90), (D(2023, 2, 1), 1.0, 0.0, 90),
]

# date -> (avg_temp_7days, total_precip_7days, sales_7days_ago, day_of_week, month)
EXPECTED = {
    D(2023, 1, 1): (-50, 0, None, 1, 1), D(2023, 1, 2): (0, 1, None, 2, 1),
    D(2023, 1, 4): (1, 3, None, 4, 1), D(2023, 1, 6): (2, 3, None, 6, 1),
    D(2023, 1, 8): (2, 7, None, 1, 1), D(2023, 1, 10): (3, 7, None, 3, 1),
    D(2023, 1, 12): (3, 7.5, None, 5, 1), D(2023, 1, 31): (11, 9, 0, 3, 1),
    D(2023, 2, 1): (4, 8, 20, 4, 2),
}


def history(spark, rows=ROWS, location="Testville", store="ST1"):
    return spark.createDataFrame(
        [(location, store, d, t, p, s, LOADED) for d, t, p, s in rows], WEATHER_SALES)


def test_golden_series(spark):
    got = {r["date"]: r for r in processed_frame(history(spark)).collect()}
    assert set(got) == set(EXPECTED)
    for day, (avg_t, total_p, lag, dow, month) in EXPECTED.items():
        r = got[day]
        assert math.isclose(r["avg_temp_7days"], avg_t, abs_tol=1e-12)
        assert math.isclose(r["total_precip_7days"], total_p, abs_tol=1e-12)
        assert r["sales_7days_ago"] == lag
        assert (r["day_of_week"], r["month"]) == (dow, month)


def test_golden_summaries(spark):
    cleaned = processed_frame(history(spark))
    s = A.validation_summary(cleaned).first()
    assert (s.total_rows, s.unique_dates) == (9, 9)
    assert math.isclose(s.avg_temperature, 28 / 9) and s.max_precipitation == 4.0
    assert s.avg_sales == 50.0
    monthly = {r.month: r.avg_sales for r in A.monthly_sales(cleaned).collect()}
    assert monthly == {1: 45.0, 2: 90.0}
    corr = A.temp_sales_correlation(cleaned).first().temp_sales_corr
    assert math.isclose(corr, 0.211228, abs_tol=1e-6)
    best = A.best_sales_day(A.top_sales_days(cleaned)).first()
    assert (best.date, best.sales) == (D(2023, 1, 31), 90)


def test_keyed_run_equals_union_of_single_series(spark):
    a = history(spark, location="A")
    b = history(spark, rows=[(d, t, p, s + 1 if s is not None else None)
                             for d, t, p, s in ROWS], location="B", store="ST2")
    keyed = processed_frame(a.unionByName(b))
    single = processed_frame(a).unionByName(processed_frame(b))
    assert keyed.exceptAll(single).count() == 0 and single.exceptAll(keyed).count() == 0


def test_short_series_has_only_null_lags(spark):
    rows = [(D(2023, 1, i), 1.0, 0.0, i) for i in range(1, 8)]
    got = processed_frame(history(spark, rows)).collect()
    assert len(got) == 7 and all(r.sales_7days_ago is None for r in got)


def test_degenerate_inputs(spark):
    empty = processed_frame(history(spark, rows=[]))
    s = A.validation_summary(empty).first()
    assert tuple(s) == (0, 0, None, None, None)
    assert A.monthly_sales(empty).count() == 0 and A.top_sales_days(empty).count() == 0
    one = processed_frame(history(spark, rows=[(D(2023, 1, 1), 3.0, 0.0, 5)]))
    assert A.temp_sales_correlation(one).first().temp_sales_corr is None
    flat = processed_frame(history(spark, rows=[(D(2023, 1, i), 3.0, 0.0, i) for i in range(1, 5)]))
    assert A.temp_sales_correlation(flat).first().temp_sales_corr is None


def test_results_do_not_depend_on_partitioning(spark):
    base = history(spark)
    a = processed_frame(base.repartition(1)).collect()
    b = processed_frame(base.repartition(7)).collect()
    key = lambda r: r.date
    assert sorted(a, key=key) == sorted(b, key=key)


def test_top_days_tie_break_and_marker_size(spark):
    rows = [(D(2023, 1, i), float(i), float(i % 3), 100 - (i // 2)) for i in range(1, 25)]
    top = A.top_sales_days(processed_frame(history(spark, rows))).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert top[0].date == D(2023, 1, 1)
    sized = A.top_days_weather(A.top_sales_days(processed_frame(history(spark, rows)))).collect()
    sizes = {r.precipitation: r.point_size for r in sized}
    assert sizes[min(sizes)] == 20.0 and sizes[max(sizes)] == 200.0
    const = [(D(2023, 1, i), 1.0, 0.5, i) for i in range(1, 5)]
    flat = A.top_days_weather(A.top_sales_days(processed_frame(history(spark, const)))).collect()
    assert all(r.point_size == 20.0 for r in flat)


def test_block_frames_equal_window_frames(spark):
    from meteomart.operators.cleaning import outlier_filter
    from meteomart.operators.features import add_features, add_features_in_blocks
    long = [(D(2023, 1, 1) + dt.timedelta(days=i % 50), float(i % 13), float(i % 3), i % 17)
            for i in range(120)]
    hist = history(spark, long).unionByName(history(spark, ROWS, location="B"))
    by_window = add_features(outlier_filter(hist)).collect()
    by_position = add_features_in_blocks(outlier_filter(hist), block_rows=10).collect()
    key = lambda r: (r.location, r.date is not None, r.date, r.temperature, r.precipitation,
                     r.sales, r.sales_7days_ago)
    a, b = sorted(by_window, key=key), sorted(by_position, key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.sales_7days_ago == y.sales_7days_ago
        assert (x.day_of_week, x.month) == (y.day_of_week, y.month)
        assert math.isclose(x.avg_temp_7days, y.avg_temp_7days, abs_tol=1e-9)
        assert math.isclose(x.total_precip_7days, y.total_precip_7days, abs_tol=1e-9)
