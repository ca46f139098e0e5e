"""Landing-folder streams: exactly-once files, replayed batches, latest-wins upserts."""

import datetime as dt

from pyspark.sql import functions as F

from meteomart.schemas import SALES_CSV_LINES, STATION_RESPONSES, WEATHER_RESPONSES
from meteomart.streaming.sales_stream import SalesFileStream
from meteomart.streaming.upsert_streams import StationObservationStream, WeatherDailyStream

T0 = dt.datetime(2023, 2, 1, 8, 0)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def sales_file(name, time, data_lines, header="date,sales,store,location"):
    return [(name, time, 1, header)] + [(name, time, i + 2, line)
                                         for i, line in enumerate(data_lines)]


def test_sales_stream_restart_and_replay(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Export files and their bad lines are made up for the test.
    land(spark, sales_file("a.csv", T0, ["2023-01-01,5,S1,C", "bad,5,S1,C"]), SALES_CSV_LINES,
         landing)
    SalesFileStream(spark, landing, out, files_per_trigger=1).run_available()
    # a late file and a re-issued file land after the first run stopped
    land(spark, sales_file("b.csv", T0 + dt.timedelta(days=90), ["2023-01-02,7,S1,C"]),
         SALES_CSV_LINES, landing)
    land(spark, sales_file("a-r1.csv", T0 + dt.timedelta(days=1),
                           ["2023-01-01,6,S1,C", "", "2023-01-03,1,S1"]),
         SALES_CSV_LINES, landing)
    stream = SalesFileStream(spark, landing, out, files_per_trigger=1)
    stream.run_available()
    stream.run_available()
    got = sorted((r.file_name, r.line_no, r.sales) for r in stream.sales().collect())
    assert got == [("a-r1.csv", 2, 6), ("a.csv", 2, 5), ("b.csv", 2, 7)]
    bad = sorted((r.file_name, r.line_no, r.reason) for r in stream.quarantine().collect())
    assert bad == [("a-r1.csv", 4, "field_count"), ("a.csv", 3, "bad_date")]
    # replaying a batch id rewrites that batch instead of adding to it
    batch = spark.read.parquet(landing).where(F.col("file_name") == "b.csv")
    stream._handle(batch, 1)
    stream._handle(batch, 1)
    assert stream.sales().where(F.col("file_name") == "b.csv").count() == 1


def test_export_spread_over_batches_loses_no_line(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Export files are made up for the test; the last one never shows a header.
    first = sales_file("a.csv", T0, ["2023-01-01,5,S1,C", "2023-01-02,6,S1,C", "x,7,S1,C"])
    late = sales_file("b.csv", T0, ["2023-01-03,8,S1,C", ""])
    none = sales_file("c.csv", T0, ["2023-01-04,9,S1,C"])[1:]
    for part in (first[:2] + late[1:], first[2:] + none, late[:1]):
        land(spark, part, SALES_CSV_LINES, landing)
        stream = SalesFileStream(spark, landing, out, files_per_trigger=1)
        stream.run_available()
    assert sorted((r.file_name, r.line_no, r.sales) for r in stream.sales().collect()) == [
        ("a.csv", 2, 5), ("a.csv", 3, 6), ("b.csv", 2, 8)]
    assert sorted((r.file_name, r.line_no, r.reason) for r in stream.quarantine().collect()) == [
        ("a.csv", 4, "bad_date"), ("c.csv", 2, "missing_column")]


def test_weather_stream_latest_wins_whatever_the_order(spark, tmp_path):
    def reply(rid, day, temp, minutes, status=200):
        body = '{"main":{"temp":%s}}' % temp if status == 200 else None
        return (rid, "C", dt.date(2023, 1, day), status, body, T0 + dt.timedelta(minutes=minutes))

    # Replies, including the cut-off body, are made up for the test.
    late = [reply(3, 1, 9.5, 60 * 24 * 40)]
    early = [reply(1, 1, 1.0, 0), reply(2, 2, 2.0, 5), reply(4, 2, 0.0, 1, status=500),
             (5, "C", dt.date(2023, 1, 3), 200, "{cut", T0)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, late, WEATHER_RESPONSES, landing)
    WeatherDailyStream(spark, landing, out).run_available()
    land(spark, early + late, WEATHER_RESPONSES, landing)  # late reply redelivered
    stream = WeatherDailyStream(spark, landing, out)
    stream.run_available()
    got = {r.date.day: (r.temperature, r.response_id) for r in stream.table().collect()}
    assert got == {1: (9.5, 3), 2: (2.0, 2)}
    assert [(r.response_id, r.reason) for r in stream.quarantine().collect()] == [
        (5, "invalid_json")]


def test_station_stream_revisions(spark, tmp_path):
    def reply(rid, temp, days_later):
        body = '{"records":[{"day":"20230105","temp":%s,"rain":""}]}' % temp
        return (rid, "108", dt.date(2023, 1, 1), dt.date(2023, 1, 31), 200, body,
                T0 + dt.timedelta(days=days_later))

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, [reply(2, 3.5, 7)], STATION_RESPONSES, landing)
    StationObservationStream(spark, landing, out).run_available()
    land(spark, [reply(1, 1.5, 0)], STATION_RESPONSES, landing)
    stream = StationObservationStream(spark, landing, out)
    stream.run_available()
    assert [(r.temperature, r.request_id) for r in stream.table().collect()] == [(3.5, 2)]
