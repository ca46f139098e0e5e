"""Analysis job: monthly means, correlation and best days, returned together."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.operators import analysis as A
from meteomart.session import cut_lineage

MONTHLY_SALES = "monthly_sales"
TEMP_SALES_CORRELATION = "temp_sales_correlation"
TOP_SALES_DAYS = "top_sales_days"


def run_analysis(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The three analyses by name, computed from one read of the cleaned history.

    Only the six columns the analyses use are read and kept (memory, spilling
    to disk), so the table is scanned once however many results are taken.  The
    processed table will do too; its rolling features aren't used.
    Call :func:`release` with the result when done.
    """
    rows = (cleaned.select("date", "location", "store", "temperature", "precipitation", "sales")
            .persist(StorageLevel.MEMORY_AND_DISK))
    return {
        MONTHLY_SALES: A.monthly_sales(rows),
        TEMP_SALES_CORRELATION: A.temp_sales_correlation(rows),
        TOP_SALES_DAYS: A.top_sales_days(rows),
        _ROWS: rows,
    }


_ROWS = "_rows"


def release(results: dict[str, DataFrame]) -> None:
    """Drop the rows :func:`run_analysis` kept for its single read."""
    results[_ROWS].unpersist()


def analysis_table(cleaned: DataFrame) -> DataFrame:
    """The three analyses in long form, computed from one read and written to
    the shared checkpoint folder; at most 12 + 1 + 1 + 10 rows."""
    results = run_analysis(cleaned)
    try:
        return cut_lineage(long_form(results))
    finally:
        release(results)


def long_form(results: dict[str, DataFrame]) -> DataFrame:
    """The three analyses as rows of (analysis, item, date, location, store, value)."""
    none_date, none_text = F.lit(None).cast("date"), F.lit(None).cast("string")
    monthly = results[MONTHLY_SALES].select(
        F.lit(MONTHLY_SALES).alias("analysis"), F.col("month").cast("int").alias("item"),
        none_date.alias("date"), none_text.alias("location"), none_text.alias("store"),
        F.col("avg_sales").cast("double").alias("value"))
    corr = results[TEMP_SALES_CORRELATION].select(
        F.lit(TEMP_SALES_CORRELATION).alias("analysis"), F.lit(1).alias("item"),
        none_date.alias("date"), none_text.alias("location"), none_text.alias("store"),
        F.col("temp_sales_corr").alias("value"))
    top = results[TOP_SALES_DAYS].select(
        F.lit(TOP_SALES_DAYS).alias("analysis"), F.col("rank").cast("int").alias("item"),
        "date", "location", "store", F.col("sales").cast("double").alias("value"))
    return monthly.unionByName(corr).unionByName(top)
