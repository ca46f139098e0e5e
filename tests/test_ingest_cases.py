"""Weather bodies, station bodies, CSV lines, archives and the two merges."""

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from meteomart.functions import dates as D
from meteomart.functions.text import two_decimal_text
from meteomart.schemas import (SALES_CSV_LINES, STATION_RESPONSES,
                               WEATHER_RESPONSES)
from meteomart.sources import sales_csv as S
from meteomart.sources import station as ST
from meteomart.sources import weather as W

T0 = dt.datetime(2023, 1, 2, 1, 0)


def responses(spark, bodies):
    rows = [(i, "C", dt.date(2023, 1, 1), status, body, T0 + dt.timedelta(minutes=i))
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, WEATHER_RESPONSES)


def test_weather_bodies(spark):
    # Reply bodies, including broken ones, are made up for the test.
    bodies = [
        (200, '{"main":{"temp":3},"rain":{"1h":0.5}}'),
        (200, '{"main":{"temp":3}}'),
        (200, '{"main":{"temp":3},"rain":{"3h":2}}'),
        (200, '{"main":{"temp":3},"rain":null}'),
        (200, '{oops'),
        (200, None),
        (200, '{"main":{"temp":null}}'),
        (200, '{"main":{"temp":"3"}}'),
        (200, '[1, 2]'),
        (200, '{"main":{"temp":2},"rain":{"1h":"0.5"}}'),
        (500, '{"main":{"temp":3}}'),
        (204, '{"main":{"temp":3}}'),
        (200, '{"main":{"temp":3}},"end of body"'),
    ]
    df = responses(spark, bodies)
    got = {r.response_id: r for r in W.weather_json_fields(df).collect()}
    assert sorted(got) == [*range(10), 12]
    assert (got[0].temperature, got[0].precipitation, got[0].accepted) == (3.0, 0.5, True)
    assert (got[1].temperature, got[1].precipitation, got[1].accepted) == (3.0, 0.0, True)
    assert (got[6].temperature, got[6].precipitation, got[6].accepted) == (None, 0.0, True)
    rejects = {r.response_id: r.reason for r in W.weather_response_rejects(df).collect()}
    assert rejects == {2: "bad_rain", 3: "bad_rain", 4: "invalid_json", 5: "invalid_json",
                       7: "bad_temp", 8: "invalid_json", 9: "bad_rain", 12: "invalid_json"}
    assert W.successful_responses(df).count() == 11


def test_latest_reply_wins_and_copies_count_once(spark):
    rows = [(1, "C", dt.date(2023, 1, 1), 200, '{"main":{"temp":1}}', T0),
            (1, "C", dt.date(2023, 1, 1), 200, '{"main":{"temp":1}}', T0),
            (2, "C", dt.date(2023, 1, 1), 200, '{"main":{"temp":2}}', T0 + dt.timedelta(days=40)),
            (3, "C", dt.date(2023, 1, 2), 200, '{"main":{"temp":5}}', T0),
            (4, "C", dt.date(2023, 1, 2), 200, '{"main":{"temp":6}}', T0)]
    df = spark.createDataFrame(rows, WEATHER_RESPONSES)
    got = {r.date: (r.temperature, r.response_id) for r in W.weather_daily(df).collect()}
    assert got == {dt.date(2023, 1, 1): (2.0, 2), dt.date(2023, 1, 2): (6.0, 4)}
    assert W.weather_json_ingest(df).count() == 4


def test_station_records(spark):
    # Station records, including a malformed day and a non-object, are made up for the test.
    body = ('{"records":[{"station":"108","day":"20230130","temp":-1.5,"rain":""},'
            '{"station":"108","day":"20230131","temp":" 2.5 ","rain":"1.2"},'
            '{"station":"108","day":"2023013","temp":1},"junk",'
            '{"station":"108","day":"20230130","temp":-2.5,"rain":"0.4"}]}')
    rows = [(1, "108", dt.date(2023, 1, 1), dt.date(2023, 1, 31), 200, body, T0),
            (2, "108", dt.date(2023, 1, 1), dt.date(2023, 1, 31), 500, None, T0),
            (3, "108", dt.date(2023, 2, 1), dt.date(2023, 1, 1), 200, body, T0),
            (4, "108", dt.date(2023, 1, 1), dt.date(2023, 1, 31), 200,
             '{"records":[{"day":"20230131","temp":9}]}', T0 + dt.timedelta(days=7))]
    df = spark.createDataFrame(rows, STATION_RESPONSES)
    obs = {(r.request_id, r.day): (r.temperature, r.precipitation)
           for r in ST.station_observations(df).collect()}
    assert obs == {(1, dt.date(2023, 1, 30)): (-2.5, 0.4), (1, dt.date(2023, 1, 31)): (2.5, 1.2),
                   (4, dt.date(2023, 1, 31)): (9.0, None)}
    daily = {r.day: r.request_id for r in ST.station_daily_observations(df).collect()}
    assert daily == {dt.date(2023, 1, 30): 1, dt.date(2023, 1, 31): 4}
    env = {r.request_id: r.observation for r in ST.observation_envelope(df).collect()}
    assert env[2] is None and env[1] == body
    window = ST.trailing_days(ST.station_daily_observations(df), as_of="2023-03-01")
    assert window.count() == 2
    assert ST.trailing_days(ST.station_daily_observations(df), as_of="2023-03-02").count() == 1
    assert ST.station_date_range(ST.station_daily_observations(df), ["108"], "2023-02-01",
                                 "2023-01-01").count() == 0


def csv_lines(spark, files):
    rows = []
    for name, (time, lines) in files.items():
        rows += [(name, time, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SALES_CSV_LINES)


def test_csv_binds_by_header_and_classifies(spark):
    # Export lines, including the unreadable ones, are made up for the test.
    files = {
        "a.csv": (T0, ["sales,store,date,location", " 12 ,ST1,2023-01-01,C", "+7,ST1,2023-01-02,C",
                       "12.5,ST1,2023-01-03,C", ",ST1,2023-01-04,C", "1_000,ST1,2023-01-05,C",
                       "   ", "", "5,ST1,2023/01/06,C", "5,ST1,2023-01-07", "-3, ST1 ,2023-01-08,C"]),
        "b.csv": (T0, ['store,location,date,sales,note', 'ST2,C,2023-01-01,4,"a, ""b"""',
                       'ST2,C,2023-02-30,4,x']),
        "c.csv": (T0, ["date,sales,store", "2023-01-01,1,ST3"]),
    }
    df = csv_lines(spark, files)
    ok = {(r.file_name, r.line_no): (r.store, r.date, r.sales)
          for r in S.sales_csv_ingest(df).collect()}
    assert ok == {("a.csv", 2): ("ST1", dt.date(2023, 1, 1), 12),
                  ("a.csv", 3): ("ST1", dt.date(2023, 1, 2), 7),
                  ("a.csv", 11): ("ST1", dt.date(2023, 1, 8), -3),
                  ("b.csv", 2): ("ST2", dt.date(2023, 1, 1), 4)}
    bad = {(r.file_name, r.line_no): r.reason for r in S.sales_csv_rejects(df).collect()}
    assert bad == {("a.csv", 4): "bad_sales", ("a.csv", 5): "bad_sales", ("a.csv", 6): "bad_sales",
                   ("a.csv", 9): "bad_date", ("a.csv", 10): "field_count",
                   ("b.csv", 3): "bad_date", ("c.csv", 2): "missing_column"}
    check = {r.file_name: r for r in S.header_check(df).collect()}
    a = check["a.csv"]
    assert (a.data_lines, a.blank_lines, a.accepted_lines, a.rejected_lines) == (10, 2, 3, 5)
    assert check["c.csv"].has_required is False and check["c.csv"].accepted_lines == 0
    parsed = {r.line_no: (r.sales_text, r.sales) for r in S.parse_sales(df).collect()
              if r.file_name == "a.csv"}
    assert parsed[2] == (" 12 ", 12) and parsed[5] == ("", None) and 10 not in parsed


def test_latest_file_wins(spark):
    files = {"f.csv": (T0, ["date,sales,store,location", "2023-01-01,5,ST1,C"]),
             "f-r1.csv": (T0 + dt.timedelta(days=3), ["date,sales,store,location",
                                                       "2023-01-01,6,ST1,C"])}
    got = S.sales_daily(csv_lines(spark, files)).collect()
    assert [(r.sales, r.file_name) for r in got] == [(6, "f-r1.csv")]


def zipped(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_dates_and_text(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),)], "date date")
    r = df.select(D.epoch_seconds(F.col("date")).alias("e"), D.iso_text("date").alias("i"),
                  D.compact_text("date").alias("c")).first()
    assert (r.e, r.i, r.c) == (1672531200, "2023-01-01", "20230101")
    bounds = spark.createDataFrame([("C", dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
                                    ("R", dt.date(2023, 3, 1), dt.date(2023, 1, 1))],
                                   "location string, start date, end date")
    spine = D.day_spine(bounds)
    assert spine.where("location = 'C'").count() == 365 and spine.where("location = 'R'").count() == 0
    nums = spark.createDataFrame([(0.125,), (2.675,), (-0.001,), (None,), (1234567.891,)], "x double")
    assert [r.t for r in nums.select(two_decimal_text("x").alias("t")).collect()] == \
        ["0.12", "2.67", "-0.00", None, "1234567.89"]
