"""States of the merged table and store segments, on small made-up rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from meteomart.operators import segments as SG
from meteomart.plans.versions import merged_versions
from meteomart.sources import sales_csv as S

DAY = dt.date(2024, 5, 1)


def at(hour):
    return dt.datetime(2024, 5, 2) + dt.timedelta(hours=hour)


def arrivals(spark):
    weather = [(1, "A", DAY, 10.0, 0.0, at(1)), (2, "A", DAY, 10.0, 0.0, at(3)), (3, "A", DAY, None, 0.0, at(5)),
               (4, "A", DAY, None, 0.0, at(6)), (6, "A", DAY, 10.0, 0.0, at(8)), (5, "A", DAY, 99.0, 0.0, at(8)),
               (6, "A", DAY, 10.0, 0.0, at(8)), (7, "B", DAY, 4.0, 1.0, at(2))]
    sales = [("f1", 2, "A", "S", DAY, 5, at(0)), ("f1", 3, "A", "S", DAY, 6, at(0)), ("f2", 2, "A", "S", DAY, 7, at(5)),
             ("f3", 2, "A", "S", DAY, 6, at(7)), ("f3", 2, "A", "T", DAY, 1, at(9)), ("f0", 2, "A", "T", DAY, 1, at(9)),
             ("f4", 2, "C", "U", DAY, 1, at(1))]
    return (spark.createDataFrame(weather, "response_id long, location string, date date, temperature double, "
                                           "precipitation double, fetched_at timestamp"),
            spark.createDataFrame(sales, "file_name string, line_no int, location string, store string, date date, "
                                         "sales long, file_time timestamp"))


def test_a_state_starts_only_where_a_value_changes(spark):
    found = merged_versions(*arrivals(spark)).where("store = 'S'").orderBy("valid_from").collect()
    assert [tuple(r[3:]) for r in found] == [
        (10.0, 0.0, 6, at(1), at(5)), (None, 0.0, 7, at(5), at(7)), (None, 0.0, 6, at(7), at(8)),
        (10.0, 0.0, 6, at(8), None)]
    weather, sales = arrivals(spark)
    assert merged_versions(weather.limit(0), sales).count() == 0


def store_days(spark, weights):
    """A year of sales for each store, ``weights[i]`` times as many on Sundays and in July."""
    rows = [("A", f"S{i}", dt.date(2023, 1, 1) + dt.timedelta(n), 100 * (i + 1) * w[0 if n % 7 else 1]
             * (w[2] if 181 <= n < 212 else 1)) for i, w in enumerate(weights) for n in range(365)]
    return spark.createDataFrame(rows, "location string, store string, date date, sales long")


def test_profiles_leave_out_stores_with_gaps(spark):
    days = store_days(spark, [(1, 3, 2), (1, 1, 1), (0, 0, 0)])
    short = days.where("store = 'S1' and month(date) < 12").withColumn("store", F.lit("short"))
    dateless = days.where("store = 'S1'").withColumn("date", F.lit(None).cast("date")).limit(3)
    found = {r.store: r.profile for r in SG.sales_profiles(days.union(short).union(dateless)).collect()}
    assert set(found) == {"S0", "S1"} and found["S1"] == [1.0] * 19
    sales = np.array([r.sales for r in days.where("store = 'S0'").orderBy("date").collect()], float)
    assert np.allclose(found["S0"][0], sales[::7].mean() / sales.mean())
    assert np.allclose(found["S0"][13], sales[181:212].mean() / sales.mean())


def segments_of(spark, profiles):
    rows = spark.createDataFrame([("A", f"S{i}", p.tolist()) for i, p in enumerate(profiles)],
                                 "location string, store string, profile array<double>")
    return {int(r.store[1:]): (r.segment, r.distance) for r in SG.store_segments(rows).collect()}


def test_no_store_is_nearer_to_another_segment(spark):
    rng = np.random.default_rng(3)
    for profiles in (rng.normal(1, 0.3, (200, 19)), np.repeat(rng.normal(1, 0.3, (6, 19)), [90, 1, 1, 1, 1, 1], axis=0)):
        found = segments_of(spark, profiles)
        segment = np.array([found[i][0] for i in range(len(profiles))])
        assert set(segment) == {1, 2, 3, 4, 5}
        centres = np.array([profiles[segment == s].mean(axis=0) for s in range(1, 6)])
        away = np.linalg.norm(profiles[:, None] - centres, axis=2)
        own = away[np.arange(len(profiles)), segment - 1]
        assert np.allclose(own, [found[i][1] for i in range(len(profiles))])
        assert (own <= away.min(axis=1) + SG.TOLERANCE).all()


def test_few_different_profiles_are_a_segment_each(spark):
    profiles = np.ones((6, 19)) * np.array([1, 2, 1, 3, 2, 1])[:, None]
    found = segments_of(spark, profiles)
    assert [found[i] for i in range(6)] == [(1, 0.0), (2, 0.0), (1, 0.0), (3, 0.0), (2, 0.0), (1, 0.0)]
    assert SG.store_segments(SG.sales_profiles(store_days(spark, [(0, 0, 0)]))).count() == 0
