"""Processing job: clean the history, derive features, replace the processed
table, validate it; and the repair of a history with repeated days."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.operators.analysis import validation_summary
from meteomart.operators.cleaning import outlier_filter, repair_history
from meteomart.operators.features import PROCESSED_COLUMNS, add_features_in_blocks
from meteomart.schemas import PROCESSED_WEATHER_SALES
from meteomart.sources.tables import VersionedTable, create_table_if_absent, read_written, replace_table


def processed_frame(history: DataFrame, folder: str | None = None) -> DataFrame:
    """Cleaned history with rolling, lag and calendar features per series."""
    return add_features_in_blocks(outlier_filter(history), folder=folder)


@dataclass
class ProcessingResult:
    table: DataFrame
    validation: DataFrame


def run_processing(spark: SparkSession, history: DataFrame, table_path: str) -> ProcessingResult:
    """Create the processed table if absent, replace its content, validate it.

    The table is written sorted by series and date inside each file, as the
    processed rows are consumed in date order.  Rerunning after a stop
    rebuilds the same content from the history.
    """
    create_table_if_absent(spark, table_path, PROCESSED_WEATHER_SALES)
    replace_table(processed_frame(history).select(*PROCESSED_COLUMNS), table_path,
                  sort_within=["location", "store", F.col("date").asc_nulls_first()])
    table = read_written(spark, table_path, PROCESSED_WEATHER_SALES)
    return ProcessingResult(table=table, validation=validation_summary(table))


def run_repair(history: VersionedTable) -> DataFrame:
    """Replace the history's content by one row per store and day, the latest loaded.

    A stop midway leaves the history as it was, and a rerun changes nothing more.
    """
    history.replace(repair_history(history.read()))
    return history.read()
