"""Ready-to-run jobs over a folder of stored inputs.

Each function takes a session and the folder holding the input tables
(``<data_dir>/<name>.parquet``) and returns the job's result as a DataFrame.
Jobs that write tables, models or reports do so below a fresh run folder in
the shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions import dates as D
from meteomart.functions.text import two_decimal_text
from meteomart.operators import analysis as A
from meteomart.operators import linear as L
from meteomart.operators import models as M
from meteomart.operators import report as R
from meteomart.operators import segments as SG
from meteomart.operators import split as SP
from meteomart.operators.cleaning import outlier_filter
from meteomart.operators.merge import date_merge, positional_merge
from meteomart.plans import eda as E
from meteomart.plans import evaluation as EV
from meteomart.plans import ingest as I
from meteomart.plans import processing as P
from meteomart.plans import training as TR
from meteomart.plans.forecast import forecast
from meteomart.plans.project import run_project
from meteomart.plans.stations import StationDays
from meteomart.plans.versions import merged_versions
from meteomart.session import cut_lineage, run_folder
from meteomart.sources import archives as AR
from meteomart.sources import sales_csv as S
from meteomart.sources import station as ST
from meteomart.sources import weather as W
from meteomart.sources.tables import VersionedTable, read_table


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_sales")


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlier_filter(_history(spark, data_dir))


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.processed_frame(_history(spark, data_dir))


def _responses(spark, data_dir):
    return read_table(spark, data_dir, "weather_responses")


def _stations(spark, data_dir):
    return read_table(spark, data_dir, "station_responses")


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "sales_csv_lines")


def _archives(spark, data_dir):
    return read_table(spark, data_dir, "sales_archives")


# ------------------------------------------------------------------ processing

def outlier_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible history rows: temperature in [-50, 50], rain and sales >= 0."""
    return _cleaned(spark, data_dir)


def processed_weather_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, replace and validate the processed table; returns its rows."""
    folder = run_folder(spark, "processing")
    result = P.run_processing(spark, _history(spark, data_dir), f"{folder}/processed_weather_sales")
    result.validation.collect()
    return result.table


def avg_temp_7days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row rolling mean temperature per store series."""
    return _processed(spark, data_dir).select(
        "location", "store", "date", "temperature", "avg_temp_7days")


def total_precip_7days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row rolling precipitation total per store series."""
    return _processed(spark, data_dir).select(
        "location", "store", "date", "precipitation", "total_precip_7days")


def sales_7days_ago_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales seven rows earlier in each store series."""
    return _processed(spark, data_dir).select(
        "location", "store", "date", "sales", "sales_7days_ago")


def day_of_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday number (Sunday 1) of every distinct history day."""
    days = _history(spark, data_dir).where(F.col("date").isNotNull()).select("date").distinct()
    return days.select("date", D.day_of_week("date").alias("day_of_week"))


def month_of_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month number of every distinct history day."""
    days = _history(spark, data_dir).where(F.col("date").isNotNull()).select("date").distinct()
    return days.select("date", D.month_of_year("date").alias("month"))


def validation_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row check of the cleaned history."""
    return A.validation_summary(_cleaned(spark, data_dir))


def validation_summary_by_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation summary per store series, with repeated dates."""
    return A.validation_summary_by_series(_cleaned(spark, data_dir))


def validation_summary_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series row count and estimated distinct dates."""
    return A.validation_summary_approx(_cleaned(spark, data_dir))


def two_decimal_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation summary's values as two-decimal text."""
    summary = A.validation_summary(_cleaned(spark, data_dir))
    return summary.select(two_decimal_text("avg_temperature").alias("avg_temperature_text"),
                          two_decimal_text("max_precipitation").alias("max_precipitation_text"),
                          two_decimal_text("avg_sales").alias("avg_sales_text"))


def chronological_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with their exact position in date order."""
    return A.chronological_order(_cleaned(spark, data_dir))


def duplicate_series_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-days held by more than one history row."""
    return A.duplicate_series_dates(_history(spark, data_dir))


def series_date_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days missing inside each store series."""
    return A.series_date_gaps(_history(spark, data_dir))


# -------------------------------------------------------------------- analysis

def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per calendar month over the cleaned history."""
    return A.monthly_sales(_cleaned(spark, data_dir))


def monthly_sales_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales per city and calendar month."""
    return A.monthly_sales(_cleaned(spark, data_dir), keys=["location"])


def monthly_sales_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest monthly mean."""
    return A.monthly_sales_range(A.monthly_sales(_cleaned(spark, data_dir)))


def temp_sales_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of temperature and sales, pooled."""
    return A.temp_sales_correlation(_cleaned(spark, data_dir))


def temp_sales_correlation_by_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of temperature and sales per series."""
    return A.temp_sales_correlation(_cleaned(spark, data_dir), keys=["location", "store"])


def top_sales_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best sales rows in a fixed order."""
    return A.top_sales_days(_cleaned(spark, data_dir))


def top_sales_days_by_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best sales rows of each store series."""
    return A.top_sales_days_by_series(_cleaned(spark, data_dir))


def best_sales_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single best sales day."""
    return A.best_sales_day(A.top_sales_days(_cleaned(spark, data_dir)))


def top_days_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top days with rain mapped to a marker size from 20 to 200."""
    return A.top_days_weather(A.top_sales_days(_cleaned(spark, data_dir)))


def sales_by_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by temperature band on dry and wet days, relative to each store's own mean."""
    return A.sales_by_weather(_cleaned(spark, data_dir))


def store_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores in five groups by how their sales spread over the week and the year."""
    return SG.store_segments(SG.sales_profiles(_cleaned(spark, data_dir)))


def eda_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means, correlation and best days in long form, from one read."""
    return E.analysis_table(_cleaned(spark, data_dir))


# ------------------------------------------------------------ weather replies

def successful_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather replies with status 200."""
    return W.successful_responses(_responses(spark, data_dir))


def weather_json_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, rain and acceptance of every status-200 reply."""
    return W.weather_json_fields(_responses(spark, data_dir))


def weather_json_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per accepted weather reply."""
    return W.weather_json_ingest(_responses(spark, data_dir))


def weather_response_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable status-200 weather replies with the reason."""
    return W.weather_response_rejects(_responses(spark, data_dir))


def weather_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted weather per city and day."""
    return W.weather_daily(_responses(spark, data_dir))


def weather_fetch_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city accounting of weather requests."""
    return W.fetch_status_summary(_responses(spark, data_dir))


def _requested_days(spark, data_dir):
    return _responses(spark, data_dir).select("date").distinct()


def epoch_seconds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested days as Unix seconds at midnight UTC."""
    return _requested_days(spark, data_dir).select(
        "date", D.epoch_seconds(F.col("date")).alias("epoch_seconds"))


def date_strings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested days as ISO and compact text."""
    return _requested_days(spark, data_dir).select(
        "date", D.iso_text("date").alias("date_iso"), D.compact_text("date").alias("date_compact"))


def date_spine(responses: DataFrame, start: dt.date | str | None = None,
               end: dt.date | str | None = None) -> DataFrame:
    """Every day of each city's requested span; ``start`` and ``end`` each replace a bound."""
    first = F.min("date") if start is None else F.first(D.as_date(start))
    last = F.max("date") if end is None else F.first(D.as_date(end))
    return D.day_spine(responses.groupBy("location").agg(first.alias("start"), last.alias("end")))


def date_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of each city's requested span."""
    return date_spine(_responses(spark, data_dir))


def weather_refetch_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-days of the span without usable weather, with request parameters."""
    responses = _responses(spark, data_dir)
    missing = date_spine(responses).join(
        W.weather_daily(responses).select("location", "date"), ["location", "date"], "left_anti")
    return missing.select("location", "date",
                          D.epoch_seconds(F.col("date")).alias("request_epoch"),
                          D.iso_text("date").alias("date_iso"),
                          D.compact_text("date").alias("date_compact"))


def history_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history's content replaced by one row per store and day.

    The table is a copy in the run folder, as the inputs in ``data_dir`` are only read.
    """
    table = VersionedTable(spark, f"{run_folder(spark, 'repair')}/weather_sales")
    table.replace(_history(spark, data_dir))
    return P.run_repair(table)


# ------------------------------------------------------------------ station

def observation_envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station replies with a nullable payload."""
    return ST.observation_envelope(_stations(spark, data_dir))


def station_observation_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per station record."""
    return ST.station_observations(_stations(spark, data_dir))


def station_daily_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest station observation per station and day."""
    return ST.station_daily_observations(_stations(spark, data_dir))


def _station_days(spark, data_dir) -> StationDays:
    """All replies in a table by month, as ranges are read many times once it is there."""
    days = StationDays(spark, f"{run_folder(spark, 'stations')}/station_days")
    days.apply(0, _stations(spark, data_dir))
    return days


def station_date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station observations for the default stations and range."""
    return _station_days(spark, data_dir).between()


def trailing_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station observations for the 31 days up to the default as-of day."""
    return _station_days(spark, data_dir).trailing()


# -------------------------------------------------------------------- sales

def parse_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales text of readable CSV lines and its integer value."""
    return S.parse_sales(_lines(spark, data_dir))


def sales_csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CSV data lines bound by header name."""
    return S.sales_csv_ingest(_lines(spark, data_dir))


def sales_csv_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable CSV data lines with the first failing reason."""
    return S.sales_csv_rejects(_lines(spark, data_dir))


def sales_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sales line per store and day."""
    return S.sales_daily(_lines(spark, data_dir))


def sales_file_header_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: header and accepted, rejected and blank lines."""
    return S.header_check(_lines(spark, data_dir))


def sales_archive_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines of every archive; bad archives and lines are quarantined."""
    archives = _archives(spark, data_dir)
    folder = run_folder(spark, "archive-ingest")
    lines = AR.stored_lines(archives, f"{folder}/lines")
    AR.archive_rejects(archives, lines).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return AR.sales_archive_ingest(archives, lines)


# -------------------------------------------------------------------- merge

def date_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather joined with daily CSV sales on city and day."""
    return date_merge(W.weather_daily(_responses(spark, data_dir)),
                      S.sales_daily(_lines(spark, data_dir)))


def positional_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The i-th weather day of a city paired with the i-th sales line of a store."""
    return positional_merge(W.weather_daily(_responses(spark, data_dir)),
                            S.sales_csv_ingest(_lines(spark, data_dir)))


def weather_sales_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge replies, CSV exports and archives and append them to the history."""
    folder = run_folder(spark, "ingest")
    result = I.run_ingest(spark, _responses(spark, data_dir), _lines(spark, data_dir),
                          _archives(spark, data_dir), f"{folder}/weather_sales",
                          f"{folder}/quarantine")
    return result.appended


def weather_sales_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of the merged rows, with the time from which and to which it was the latest."""
    return merged_versions(W.weather_json_ingest(_responses(spark, data_dir)),
                           I.all_accepted_sales(_lines(spark, data_dir), _archives(spark, data_dir)))


# ------------------------------------------------------------------- models

def _frame(spark, data_dir):
    return M.training_frame(_processed(spark, data_dir))


def training_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven features and the label for every dated processed row."""
    return _frame(spark, data_dir)


def train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 split of the training rows."""
    return SP.train_test_split(_cleaned(spark, data_dir)).where(F.col("date").isNotNull()).select(
        "location", "store", "date", "temperature", "precipitation", "sales", "split")


def linear_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of sales on the seven features, all rows."""
    return spark.createDataFrame(L.fit_linear(_frame(spark, data_dir)).terms(), "term string, coefficient double")


def linear_fit_by_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients per store series."""
    return L.linear_fit_by_series(_frame(spark, data_dir))


def linear_test_metrics_by_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For which stores weather predicts sales: test error and R² of one linear model per series."""
    return L.linear_test_metrics_by_series(TR.split_frame(_history(spark, data_dir), within_series=True))


def model_store_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store under the fixed name (replacing), load back by name."""
    folder = run_folder(spark, "models")
    TR.store_model(L.fit_linear(_frame(spark, data_dir)), folder)
    loaded = TR.load_model(folder)
    return spark.createDataFrame([(*term, loaded.imputation) for term in loaded.terms()],
                                 "term string, coefficient double, imputation double")


def linear_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored linear model scored on the rows it was trained on, which are read once for both."""
    folder = run_folder(spark, "models")
    rows = L.all_moments(_frame(spark, data_dir))
    TR.store_model(L.require_model(rows.fit()), folder)
    return spark.createDataFrame([(rows.rows, *rows.errors(TR.load_model(folder)))],
                                 "rows bigint, mean_squared_error double, r2_score double")


def linear_evaluate_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored linear model on its training rows, with all error measures."""
    folder = run_folder(spark, "models")
    frame = _frame(spark, data_dir)
    TR.store_model(L.fit_linear(frame), folder)
    return M.full_regression_metrics(M.predict(TR.load_model(folder), frame))


def _linear_test_metrics(spark, data_dir) -> DataFrame:
    """The linear model's errors on the test rows, from one read of the features."""
    sides = L.moments_by(TR.split_frame(_history(spark, data_dir)), "split")
    model = L.require_model(sides[SP.TRAIN].fit() if SP.TRAIN in sides else None)
    return spark.createDataFrame([(sides[SP.TEST].rows, *sides[SP.TEST].errors(model))],
                                 "test_rows bigint, mean_squared_error double, r2_score double")


def mean_squared_error_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split mean squared error of the linear model."""
    return _linear_test_metrics(spark, data_dir).select("test_rows", "mean_squared_error")


def r2_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split R squared of the linear model."""
    return _linear_test_metrics(spark, data_dir).select("test_rows", "r2_score")


def _stored_split(spark, data_dir) -> DataFrame:
    return TR.stored_frame(spark, TR.split_frame(_history(spark, data_dir)))


def forest_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree forest fitted on the train split and scored on the test split."""
    frame = _stored_split(spark, data_dir)
    train = frame.where(F.col("split") == SP.TRAIN)
    forest = M.fit_forest(train)
    metrics = M.regression_metrics(M.predict(forest, frame.where(F.col("split") == SP.TEST)))
    return metrics.select(
        F.lit(M.forest_trees(forest)).alias("trees"), F.lit(train.count()).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"), "mean_squared_error", "r2_score")


def predict_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for every test row."""
    frame = _stored_split(spark, data_dir)
    forest = M.fit_forest(frame.where(F.col("split") == SP.TRAIN))
    return M.predict(forest, frame.where(F.col("split") == SP.TEST)).select(
        "location", "store", "date", "sales", "prediction")


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model and forest metrics on the same split."""
    return R.model_comparison(_stored_split(spark, data_dir)).select("model", "mean_squared_error", "r2_score")


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job: split, fit and store, fit forest, metrics."""
    folder = run_folder(spark, "training")
    return TR.run_training(spark, TR.split_frame(_history(spark, data_dir)), folder).metrics


def walk_forward_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month predicted by the linear model from earlier months alone."""
    return EV.walk_forward_backtest(_frame(spark, data_dir))


def feature_contribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature, and all weather, adds to the prediction of held-out sales."""
    return EV.feature_contribution(TR.split_frame(_history(spark, data_dir)))


def _grown_frame(spark, data_dir) -> DataFrame:
    merged = I.merged_weather_sales(_responses(spark, data_dir), _lines(spark, data_dir), _archives(spark, data_dir))
    return EV.grown_frame(_history(spark, data_dir), merged)


def stored_model_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear model of the history, loaded by name and scored on newly merged rows per city and month."""
    folder = run_folder(spark, "models")
    TR.store_model(L.fit_linear(_frame(spark, data_dir)), folder)
    return EV.model_drift(_grown_frame(spark, data_dir).where("fresh"), TR.load_model(folder))


def model_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored linear model against a fresh one on the latest 90 days; the better one stays stored."""
    folder = run_folder(spark, "models")
    TR.store_model(L.fit_linear(_frame(spark, data_dir)), folder)
    found = EV.retrain(_grown_frame(spark, data_dir), folder)
    return spark.createDataFrame([dataclasses.astuple(found)],
                                 "test_from date, train_rows bigint, test_rows bigint, stored_mse double, "
                                 "fresh_mse double, replaced boolean")


def week_ahead_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted sales of every store for the week after its history ends."""
    return forecast(_cleaned(spark, data_dir), W.weather_daily(_responses(spark, data_dir)),
                    L.fit_linear(_frame(spark, data_dir)))


def raw_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything from stored replies and files to the report, in one run that can start again."""
    return run_project(spark, _history(spark, data_dir), _responses(spark, data_dir), _lines(spark, data_dir),
                       _archives(spark, data_dir), run_folder(spark, "project"))


def summary_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine report values in one row; the report text is written too."""
    cleaned = _cleaned(spark, data_dir)
    monthly = A.monthly_sales(cleaned)
    summary = R.summary_report(A.monthly_sales_range(monthly), A.temp_sales_correlation(cleaned),
                               A.best_sales_day(A.top_sales_days(cleaned)),
                               R.model_comparison(_stored_split(spark, data_dir)))
    summary = cut_lineage(summary)
    R.write_report(summary, f"{run_folder(spark, 'report')}/summary_report")
    return summary
