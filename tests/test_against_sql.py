"""Every deterministic job equals its SQL statement on the small and odd tables."""

import pytest

from meteomart import jobs
from meteomart.operators import analysis_sql as AS
from meteomart.operators import merge_sql as MS
from meteomart.sources import sales_csv_sql as SS
from meteomart.sources import station_sql as STS
from meteomart.sources import weather_sql as WS
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "outlier_filter": (jobs.outlier_filter_job, AS.OUTLIER_FILTER_SQL),
    "avg_temp_7days": (jobs.avg_temp_7days_job, AS.AVG_TEMP_7DAYS_SQL),
    "total_precip_7days": (jobs.total_precip_7days_job, AS.TOTAL_PRECIP_7DAYS_SQL),
    "sales_7days_ago": (jobs.sales_7days_ago_job, AS.SALES_7DAYS_AGO_SQL),
    "processed_weather_sales": (jobs.processed_weather_sales_job, AS.PROCESSED_WEATHER_SALES_SQL),
    "day_of_week": (jobs.day_of_week_job, AS.DAY_OF_WEEK_SQL),
    "month_of_year": (jobs.month_of_year_job, AS.MONTH_OF_YEAR_SQL),
    "validation_summary": (jobs.validation_summary_job, AS.VALIDATION_SUMMARY_SQL),
    "validation_summary_by_series": (jobs.validation_summary_by_series_job,
                                     AS.VALIDATION_SUMMARY_BY_SERIES_SQL),
    "two_decimal_text": (jobs.two_decimal_text_job, AS.TWO_DECIMAL_TEXT_SQL),
    "chronological_order": (jobs.chronological_order_job, AS.CHRONOLOGICAL_ORDER_SQL),
    "duplicate_series_dates": (jobs.duplicate_series_dates_job, AS.DUPLICATE_SERIES_DATES_SQL),
    "series_date_gaps": (jobs.series_date_gaps_job, AS.SERIES_DATE_GAPS_SQL),
    "monthly_sales": (jobs.monthly_sales_job, AS.MONTHLY_SALES_SQL),
    "monthly_sales_by_location": (jobs.monthly_sales_by_location_job,
                                  AS.MONTHLY_SALES_BY_LOCATION_SQL),
    "monthly_sales_range": (jobs.monthly_sales_range_job, AS.MONTHLY_SALES_RANGE_SQL),
    "temp_sales_correlation": (jobs.temp_sales_correlation_job, AS.TEMP_SALES_CORRELATION_SQL),
    "temp_sales_correlation_by_series": (jobs.temp_sales_correlation_by_series_job,
                                         AS.TEMP_SALES_CORRELATION_BY_SERIES_SQL),
    "top_sales_days": (jobs.top_sales_days_job, AS.TOP_SALES_DAYS_SQL),
    "top_sales_days_by_series": (jobs.top_sales_days_by_series_job,
                                 AS.TOP_SALES_DAYS_BY_SERIES_SQL),
    "best_sales_day": (jobs.best_sales_day_job, AS.BEST_SALES_DAY_SQL),
    "top_days_weather": (jobs.top_days_weather_job, AS.TOP_DAYS_WEATHER_SQL),
    "sales_by_weather": (jobs.sales_by_weather_job, AS.SALES_BY_WEATHER_SQL),
    "history_repair": (jobs.history_repair_job, AS.HISTORY_REPAIR_SQL),
    "eda_analysis": (jobs.eda_analysis_job, AS.EDA_ANALYSIS_SQL),
    "training_frame": (jobs.training_frame_job, AS.TRAINING_FRAME_SQL),
    "train_test_split": (jobs.train_test_split_job, AS.TRAIN_TEST_SPLIT_SQL),
    "successful_responses": (jobs.successful_responses_job, WS.SUCCESSFUL_RESPONSES_SQL),
    "weather_json_fields": (jobs.weather_json_fields_job, WS.WEATHER_JSON_FIELDS_SQL),
    "weather_json_ingest": (jobs.weather_json_ingest_job, WS.WEATHER_JSON_INGEST_SQL),
    "weather_response_rejects": (jobs.weather_response_rejects_job,
                                 WS.WEATHER_RESPONSE_REJECTS_SQL),
    "weather_daily": (jobs.weather_daily_job, WS.WEATHER_DAILY_SQL),
    "weather_fetch_status_summary": (jobs.weather_fetch_status_summary_job,
                                     WS.WEATHER_FETCH_STATUS_SUMMARY_SQL),
    "epoch_seconds": (jobs.epoch_seconds_job, WS.EPOCH_SECONDS_SQL),
    "date_strings": (jobs.date_strings_job, WS.DATE_STRINGS_SQL),
    "date_spine": (jobs.date_spine_job, WS.DATE_SPINE_SQL),
    "weather_refetch_plan": (jobs.weather_refetch_plan_job, WS.WEATHER_REFETCH_PLAN_SQL),
    "observation_envelope": (jobs.observation_envelope_job, STS.OBSERVATION_ENVELOPE_SQL),
    "station_observation_ingest": (jobs.station_observation_ingest_job,
                                   STS.STATION_OBSERVATION_INGEST_SQL),
    "station_daily_observations": (jobs.station_daily_observations_job,
                                   STS.STATION_DAILY_OBSERVATIONS_SQL),
    "station_date_range": (jobs.station_date_range_job, STS.STATION_DATE_RANGE_SQL),
    "trailing_days": (jobs.trailing_days_job, STS.TRAILING_DAYS_SQL),
    "parse_sales": (jobs.parse_sales_job, SS.PARSE_SALES_SQL),
    "sales_csv_ingest": (jobs.sales_csv_ingest_job, SS.SALES_CSV_INGEST_SQL),
    "sales_csv_rejects": (jobs.sales_csv_rejects_job, SS.SALES_CSV_REJECTS_SQL),
    "sales_daily": (jobs.sales_daily_job, SS.SALES_DAILY_SQL),
    "sales_file_header_check": (jobs.sales_file_header_check_job,
                                SS.SALES_FILE_HEADER_CHECK_SQL),
    "date_merge": (jobs.date_merge_job, MS.DATE_MERGE_SQL),
    "positional_merge": (jobs.positional_merge_job, MS.POSITIONAL_MERGE_SQL),
}

# Jobs whose result carries a position among rows that are interchangeable
# when equal in every ordering column; they are compared without the position.
POSITION_FREE = {"chronological_order": 0}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    got = job(spark, path).collect()
    expected = duck(path).execute(sql).fetchall()
    if name in POSITION_FREE:
        i = POSITION_FREE[name]
        assert sorted(r[i] for r in got) == list(range(1, len(got) + 1))
        got = [tuple(v for j, v in enumerate(r) if j != i) for r in got]
        expected = [tuple(v for j, v in enumerate(r) if j != i) for r in expected]
    assert_same_rows(got, expected)
