"""Inputs that are damaged or only look right; all of them are made up for the test."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from meteomart.functions import text as T
from meteomart.jobs import date_spine
from meteomart.sources import sales_csv, station, weather

NOW = dt.datetime(2024, 1, 5)
DAY = dt.date(2024, 1, 1)


def column(spark, values, expression):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in sorted(frame.select("i", expression(F.col("v"))).collect())]


def test_long_quoted_field_is_read(spark):
    note = 'x, ""' * 200_000
    fields = column(spark, [f'a,"{note}",,b'], T.unquoted_fields)[0]
    assert fields == ["a", note.replace('""', '"'), "", "b"]


def test_lines_without_quotes_are_cut_at_every_comma(spark):
    lines = ["", ",", "a,,b,", 'a,b"c,d', None]
    assert column(spark, lines, T.unquoted_fields) == [[""], ["", ""], ["a", "", "b", ""], ["a", 'b"c', "d"], None]


def test_only_real_days_in_full_iso_form_are_dates(spark):
    days = ["2024-02-29", "2023-02-29", " 2024-01-05 ", "2024-1-5", "2024-01-05T00", "2024-13-01", "0000-01-00", ""]
    assert column(spark, days, T.iso_date_or_null) == [
        dt.date(2024, 2, 29), None, dt.date(2024, 1, 5), None, None, None, None, None]


def test_columns_are_looked_up_once_per_file(spark):
    """Header names are searched on the side with a row per file, so no line carries them or searches them again."""
    lines = spark.createDataFrame([("f", NOW, 1, "date,sales,store,location"), ("f", NOW, 2, "2024-01-01,5,S,C")],
                                  "file_name string, file_time timestamp, line_no int, line string")
    classified = sales_csv.classify_lines(lines)
    assert "forall" not in classified._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.status, r.sales, r.store) for r in classified.collect()] == [("accepted", 5, "S")]


def test_integer_text_ends_with_its_digits(spark):
    assert column(spark, ["12\u0085", " 12 ", "+7", "-3", "12\n", "1_0"], T.integer_or_null) == [
        None, 12, 7, -3, 12, None]


def test_only_decimal_text_is_a_number(spark):
    values = ["NaN", "Infinity", "2d", "1.5f", "0x1p3", " 1.5 ", "-2", ".5", "1e3", "", None]
    assert column(spark, values, T.number_or_null) == [None] * 5 + [1.5, -2.0, 0.5, 1000.0, None, None]


@pytest.mark.parametrize("body, reason", [
    ('{"main":{"temp":3}}', None),
    ('  {"main":{"temp":3}}  ', None),
    ('{"main":{"temp":3}} junk', "invalid_json"),
    ('{"main":{"temp":3}},{}', "invalid_json"),
    ('{"main":{"temp":3}}],[1', "invalid_json"),
    ('{"main":{"temp":3}', "invalid_json"),
    ("", "invalid_json"),
    (None, "invalid_json"),
])
def test_text_after_the_reply_is_rejected(spark, body, reason):
    frame = spark.createDataFrame([(body,)], "body string")
    assert weather.parse_bodies(frame).first().reason == reason


def test_station_day_is_text(spark):
    body = '{"records":[{"day":20240101,"temp":1},{"day":"20240102","temp":"2d","rain":" 3 "}]}'
    row = (1, "7", DAY, DAY, 200, body, NOW)
    found = station.station_observations(spark.createDataFrame(
        [row], "request_id long, location string, start_date date, end_date date, status_code int, "
               "body string, fetched_at timestamp")).collect()
    assert [(r.day, r.temperature, r.precipitation) for r in found] == [(dt.date(2024, 1, 2), None, 3.0)]


def test_each_bound_of_the_spine_is_replaced_alone(spark):
    asked = spark.createDataFrame([("A", DAY), ("A", DAY + dt.timedelta(4))], "location string, date date")
    assert date_spine(asked).count() == 5
    assert date_spine(asked, start="2024-01-04").count() == 2
    assert date_spine(asked, end="2024-01-02").count() == 2
    assert date_spine(asked, start="2023-12-31", end="2024-01-01").count() == 2
