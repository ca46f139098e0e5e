"""Tables that exist already, stops midway, and whole jobs, on hand-written rows made up for the tests."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from meteomart import jobs
from meteomart.operators.cleaning import repair_history
from meteomart.plans.processing import run_processing, run_repair
from meteomart.plans.stations import StationDays
from meteomart.schemas import (SALES_ARCHIVES, SALES_CSV_LINES, STATION_RESPONSES, WEATHER_RESPONSES,
                               WEATHER_SALES)
from meteomart.sources import tables
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1)


def day(n):
    return dt.date(2023, 1, 1) + dt.timedelta(days=n)


def past(spark, days=range(3), store="S"):
    return spark.createDataFrame([("C", store, day(d), 10.0 + d, 0.0, 100 + d, T0) for d in days], WEATHER_SALES)


# ---------------------------------------------------------------------- tables

def test_append_create_and_replace_an_existing_table(spark, tmp_path):
    path = str(tmp_path / "t")
    assert tables.create_table_if_absent(spark, path, WEATHER_SALES)
    assert spark.read.parquet(path).count() == 0 and spark.read.parquet(path).columns == WEATHER_SALES.fieldNames()
    later = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    tables.append_rows(past(spark), path)
    tables.append_rows(past(spark), path, load_time=later)
    rows = tables.read_written(spark, path, WEATHER_SALES)
    assert rows.count() == 6 and rows.where(F.col("loaded_at") == F.lit(later)).count() == 3
    assert not tables.create_table_if_absent(spark, path, WEATHER_SALES)
    assert tables.read_written(spark, path, WEATHER_SALES).count() == 6
    tables.replace_table(past(spark, [7, 5, 6]).coalesce(1), path, sort_within=["date"])
    assert [r.date for r in tables.read_written(spark, path, WEATHER_SALES).collect()] == [day(5), day(6), day(7)]


def test_a_stop_midway_leaves_the_old_content(spark, tmp_path):
    table = tables.VersionedTable(spark, str(tmp_path / "history"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    old = past(spark).unionByName(past(spark).withColumn("loaded_at", F.lit(T0 + dt.timedelta(days=1))))
    table.replace(old)

    def stop(batches):
        for batch in batches:
            yield batch
            raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped"):
        table.replace(repair_history(table.read()).mapInPandas(stop, WEATHER_SALES))
    assert table.read().count() == 6
    repaired = run_repair(table)
    assert sorted(r.date for r in repaired.collect()) == [day(0), day(1), day(2)]
    assert sorted(map(str, run_repair(table).collect())) == sorted(map(str, repaired.collect()))


def test_a_range_of_station_days_opens_only_its_months(spark, tmp_path):
    def reply(request, first, temps):
        records = ",".join(f'{{"day":"{day(first + i):%Y%m%d}","temp":{t},"rain":""}}' for i, t in enumerate(temps))
        return (request, "7", day(first), day(first + len(temps)), 200, f'{{"records":[{records}]}}',
                T0 + dt.timedelta(days=request))

    days = StationDays(spark, str(tmp_path / "days"))
    days.apply(0, spark.createDataFrame([reply(1, 0, range(90))], STATION_RESPONSES))
    days.apply(1, spark.createDataFrame([reply(2, 40, [-1, -2])], STATION_RESPONSES))
    days.apply(1, spark.createDataFrame([reply(2, 40, [-1, -2])], STATION_RESPONSES))
    assert days.table().count() == 90
    folders = {f for f in os.listdir(tmp_path / "days") if f.startswith("month=")}
    assert folders == {"month=202301", "month=202302", "month=202303"}
    for folder, _, names in os.walk(tmp_path / "days" / "month=202303"):
        for name in names:  # files that can't be read show whether anyone tries
            if name.endswith(".parquet"):
                os.remove(os.path.join(folder, "." + name + ".crc"))
                with open(os.path.join(folder, name), "wb") as out:
                    out.write(b"damaged")
    found = {r.day: r.temperature for r in days.between("2023-01-31", "2023-02-12", stations=["7"]).collect()}
    assert len(found) == 13 and (found[day(39)], found[day(40)], found[day(41)]) == (39, -1, -2)
    assert {r.day for r in days.trailing("2023-02-28").collect()} == {day(d) for d in range(28, 59)}
    assert days.between("2023-02-02", "2023-02-01").count() == 0
    assert days.between("2023-02-01", "2023-02-02", stations=["8"]).count() == 0
    with pytest.raises(Exception):
        days.between("2023-02-27", "2023-03-01").collect()


# ------------------------------------------------------------------ whole jobs

def inputs(spark, days=range(3, 60)):
    replies = [(d, "C", day(d), 200, f'{{"main":{{"temp":{d % 25}}}}}', T0) for d in days]
    replies.append((999, "C", day(1), 200, "{cut", T0))
    lines = ["date,sales,store,location"] + [f"{day(d)},{120 + 3 * (d % 25) + d * d % 7},S,C" for d in days]
    lines.append("not a day,1,S,C")
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as out:
        out.writestr("sales_data.csv", f"date,sales,store,location\n{day(5)},77,Z,C\n{day(5)},x,Z,C\n")
    return (spark.createDataFrame(replies, WEATHER_RESPONSES),
            spark.createDataFrame([("a.csv", T0, i + 1, text) for i, text in enumerate(lines)], SALES_CSV_LINES),
            spark.createDataFrame([("a.zip", T0, packed.getvalue()), ("b.zip", T0, b"no zip")], SALES_ARCHIVES))


def test_processing_replaces_an_older_table(spark, tmp_path):
    path = str(tmp_path / "processed")
    run_processing(spark, past(spark, range(20)), path)
    odd = past(spark, [1]).withColumn("temperature", F.lit(99.0))
    result = run_processing(spark, past(spark, range(9)).unionByName(odd), path)
    rows = result.table.orderBy("date").collect()
    assert [r.sales_7days_ago for r in rows] == [None] * 7 + [100, 101]
    assert (rows[8].avg_temp_7days, rows[1].avg_temp_7days, rows[0].day_of_week) == (15.0, 10.5, 1)
    assert result.validation.first() == (9, 9, 14.0, 0.0, 104.0)


def test_summary_job_equals_its_parts(spark):
    folder = data_dir("sf0.001")
    got = jobs.summary_report_job(spark, folder).first()
    low, high = jobs.monthly_sales_range_job(spark, folder).first()
    best = jobs.best_sales_day_job(spark, folder).first()
    assert (got[0], got[1], got.best_day, got.best_day_sales) == (low, high, best["date"], best["sales"])
    assert got.temp_sales_corr == pytest.approx(jobs.temp_sales_correlation_job(spark, folder).first()[0])
    assert got.linear_mse == pytest.approx(jobs.mean_squared_error_job(spark, folder).first()[1])
    assert got.linear_r2 == pytest.approx(jobs.r2_score_job(spark, folder).first()[1])
    forest = jobs.forest_fit_job(spark, folder).first()
    assert (got.forest_mse, got.forest_r2) == (pytest.approx(forest[3], rel=0.05), pytest.approx(forest[4], rel=0.05))
