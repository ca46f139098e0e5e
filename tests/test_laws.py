"""Laws of the queries whose values have no exact SQL statement."""

from pyspark.sql import functions as F

from meteomart import jobs
from meteomart.operators import analysis as A
from meteomart.operators.cleaning import outlier_filter
from meteomart.sources.tables import read_table
from meteomart.sources.weather import weather_daily
from tests.conftest import data_dir


def test_distinct_date_estimate_within_five_percent(spark):
    d = data_dir("odd")
    cleaned = outlier_filter(read_table(spark, d, "weather_sales"))
    exact = {(r.location, r.store): r.unique_dates
             for r in A.validation_summary_by_series(cleaned).collect()}
    est = A.validation_summary_approx(cleaned.unionByName(cleaned)).collect()
    assert {(r.location, r.store) for r in est} == set(exact)
    for r in est:
        e = exact[(r.location, r.store)]
        assert abs(r.unique_dates_estimate - e) <= 0.05 * e


def test_fetch_status_accounting(spark):
    for folder in ("sf0.001", "odd"):
        for r in jobs.weather_fetch_status_summary_job(spark, data_dir(folder)).collect():
            assert r.responses == r.ok_responses + r.failed_responses
            assert r.days_without_weather >= 0
            assert r.rejected_responses <= r.ok_responses


def test_header_check_accounting(spark):
    for folder in ("sf0.001", "odd"):
        rows = jobs.sales_file_header_check_job(spark, data_dir(folder)).collect()
        assert rows
        for r in rows:
            assert r.data_lines == r.blank_lines + r.accepted_lines + r.rejected_lines
            if not r.has_required:
                assert r.accepted_lines == 0


def test_every_data_line_is_accepted_or_rejected_once(spark):
    d = data_dir("odd")
    ok = jobs.sales_csv_ingest_job(spark, d).select("file_name", "line_no")
    bad = jobs.sales_csv_rejects_job(spark, d).select("file_name", "line_no")
    assert ok.join(bad, ["file_name", "line_no"]).count() == 0
    lines = read_table(spark, d, "sales_csv_lines").where(
        (F.col("line_no") > 1) & (F.regexp_replace("line", r"\s+", "") != ""))
    assert ok.count() + bad.count() == lines.count()


def test_weather_is_independent_of_copies(spark):
    d = data_dir("odd")
    responses = read_table(spark, d, "weather_responses")
    a = weather_daily(responses)
    b = weather_daily(responses.unionByName(responses).repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
