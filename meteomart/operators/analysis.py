"""Summaries, monthly trends, correlations, rankings and history checks.

Every aggregate here has a map-side partial step, so a city or store holding
a large share of the rows is combined before the shuffle.  Rankings use a per-key window limited to the top rows, which Spark
executes as a partial group limit ahead of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteomart.functions.dates import month_of_year
from meteomart.operators.positions import with_global_position
from meteomart.schemas import SERIES_KEYS

# Number of best sales days the analysis reports.
TOP_DAYS = 10
# Marker sizes of the driest and the wettest top day in the chart data.
POINT_SIZE_MIN = 20.0
POINT_SIZE_MAX = 200.0


# ---------------------------------------------------------------- validation

def validation_summary(processed: DataFrame) -> DataFrame:
    """One row: row count, distinct dates, mean temperature, top rain, mean sales."""
    return processed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("date").alias("unique_dates"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("precipitation").alias("max_precipitation"),
        F.avg("sales").alias("avg_sales"),
    )


def validation_summary_by_series(processed: DataFrame,
                                 keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The validation summary per series, plus the number of repeated dates.

    Rows are first combined per (series, date), which collapses re-run loads
    early; the per-series step then sees at most one row per day.
    """
    per_day = processed.groupBy(*keys, "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("temperature").alias("t_sum"),
        F.max("precipitation").alias("p_max"),
        F.sum("sales").alias("s_sum"),
    )
    n = F.sum("n")
    dated = F.sum(F.when(F.col("date").isNotNull(), F.col("n")).otherwise(0))
    return per_day.groupBy(*keys).agg(
        n.alias("total_rows"),
        F.count("date").alias("unique_dates"),
        (dated - F.count("date")).alias("duplicate_dates"),
        (F.sum("t_sum") / n).alias("avg_temperature"),
        F.max("p_max").alias("max_precipitation"),
        (F.sum("s_sum").cast("double") / n).alias("avg_sales"),
    )


def validation_summary_approx(processed: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                              rsd: float = 0.01) -> DataFrame:
    """Per series: exact row count and a HyperLogLog++ estimate of distinct dates."""
    return processed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("date", rsd).cast("double").alias("unique_dates_estimate"),
    )


# ------------------------------------------------------------ monthly trends

def monthly_sales(processed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean sales by calendar month, pooling years (and series unless keyed)."""
    return (processed.groupBy(*keys, month_of_year("date").alias("month"))
            .agg(F.avg("sales").alias("avg_sales")))


def monthly_sales_range(monthly: DataFrame) -> DataFrame:
    """Lowest and highest monthly mean: extremes of means, not of daily sales."""
    return monthly.agg(F.min("avg_sales").alias("min_avg_sales"),
                       F.max("avg_sales").alias("max_avg_sales"))


# --------------------------------------------------------------- correlation

def pearson(x: str, y: str) -> Column:
    """Pearson correlation that is NULL, not an error, for constant input."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def temp_sales_correlation(processed: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    cols = [F.count(F.lit(1)).alias("rows")] if keys else []
    return processed.groupBy(*keys).agg(
        *cols, pearson("temperature", "sales").alias("temp_sales_corr"))


# ------------------------------------------------------------------ rankings

def top_day_order() -> list[Column]:
    return [F.col("sales").desc(), F.col("date").asc_nulls_last(), F.col("location").asc(),
            F.col("store").asc(), F.col("temperature").asc(), F.col("precipitation").asc()]


def top_sales_days(processed: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """The ``k`` best rows by sales in a fixed order, with their rank.

    Sort plus limit plans as TakeOrderedAndProject: each task keeps its own
    best ``k`` rows and only those reach the final merge.
    """
    top = (processed.select("date", "location", "store", "temperature", "precipitation", "sales")
           .orderBy(*top_day_order()).limit(k))
    rank = F.row_number().over(Window.orderBy(*top_day_order()))
    return top.select(rank.alias("rank"), "date", "location", "store",
                      "temperature", "precipitation", "sales")


def top_sales_days_by_series(processed: DataFrame, k: int = TOP_DAYS,
                             keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    order = [F.col("sales").desc(), F.col("date").asc_nulls_last(),
             F.col("temperature").asc(), F.col("precipitation").asc()]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (processed.select(*keys, "date", "temperature", "precipitation", "sales",
                             rank.alias("rank"))
            .where(F.col("rank") <= k)
            .select(*keys, "rank", "date", "temperature", "precipitation", "sales"))


def best_sales_day(top: DataFrame) -> DataFrame:
    return top.where(F.col("rank") == 1).select("date", "location", "store", "sales")


def top_days_weather(top: DataFrame) -> DataFrame:
    """Top days with rain mapped linearly to a marker size from 20 to 200."""
    everything = Window.partitionBy()
    lo, hi = F.min("precipitation").over(everything), F.max("precipitation").over(everything)
    span = POINT_SIZE_MAX - POINT_SIZE_MIN
    scaled = F.try_divide(F.col("precipitation") - lo, hi - lo)
    size = F.lit(POINT_SIZE_MIN) + F.lit(span) * F.coalesce(scaled, F.lit(0.0))
    return top.select("rank", "date", "temperature", "precipitation", "sales",
                      size.alias("point_size"))


def chronological_order(processed: DataFrame) -> DataFrame:
    """Cleaned rows with their 1-based position in date order."""
    order = [F.col("date").asc_nulls_first(), F.col("location").asc(), F.col("store").asc(),
             F.col("temperature").asc(), F.col("precipitation").asc(), F.col("sales").asc()]
    cols = ["location", "store", "date", "temperature", "precipitation", "sales"]
    return with_global_position(processed.select(*cols), order).select("pos", *cols)


# ------------------------------------------------------------ history checks

def duplicate_series_dates(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Store-days held by two or more history rows, with their load times.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, so the first
    step counts distinct value triples exactly.
    """
    day = [*keys, "date"]
    per_value = (history.where(F.col("date").isNotNull())
                 .groupBy(*day, "temperature", "precipitation", "sales")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")))
    return (per_value.groupBy(*day).agg(
                F.sum("n").alias("rows"),
                F.count(F.lit(1)).alias("distinct_values"),
                F.min("first").alias("first_loaded_at"),
                F.max("last").alias("last_loaded_at"))
            .where(F.col("rows") >= 2))


def series_date_gaps(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Calendar days missing between a series' first and last date.

    Only the gaps are expanded: each distinct day is paired with the next
    distinct day of its series and the days strictly between them are listed,
    so the output, not the span, sets the cost.
    """
    days = history.where(F.col("date").isNotNull()).select(*keys, "date").distinct()
    nxt = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    pairs = days.select(*keys, "date", nxt.alias("next_date")).where(
        F.datediff("next_date", "date") > 1)
    missing = F.sequence(F.date_add("date", 1), F.date_sub("next_date", 1))
    return pairs.select(*keys, F.explode(missing).alias("date"))


# Width of the temperature bands in which sales are compared.
TEMPERATURE_BAND = 5


def sales_by_weather(cleaned: DataFrame, band: int = TEMPERATURE_BAND) -> DataFrame:
    """Sales on dry and wet days by temperature band, also relative to each store's own mean.

    Large stores don't outweigh small ones in ``relative_sales``.  Stores that sold nothing are left out.  Rows are
    reduced to one per store, band and wetness before anything else happens.
    """
    store = Window.partitionBy("location", "store")
    groups = (cleaned.groupBy("location", "store",
                              (F.floor(F.col("temperature") / band) * band).cast("int").alias("temperature_from"),
                              (F.col("precipitation") > 0).alias("wet"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("sales").alias("sold"))
              .withColumn("mean", F.sum("sold").over(store) / F.sum("n").over(store)))
    return (groups.where("mean > 0").groupBy("temperature_from", "wet")
            .agg(F.sum("n").alias("rows"), (F.sum("sold") / F.sum("n")).alias("avg_sales"),
                 (F.sum(F.col("sold") / F.col("mean")) / F.sum("n")).alias("relative_sales")))
