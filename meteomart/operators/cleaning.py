"""Plausibility filter applied to the history before any feature is built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Plausible ranges of the history measures, both bounds inclusive.
TEMPERATURE_MIN = -50.0
TEMPERATURE_MAX = 50.0
PRECIPITATION_MIN = 0.0
SALES_MIN = 0


def plausible(temperature_min: float = TEMPERATURE_MIN,
              temperature_max: float = TEMPERATURE_MAX):
    """The keep-condition: in-range temperature, non-negative rain and sales.

    A NULL in any of the three columns makes the condition NULL, which drops
    the row; NaN rain is dropped explicitly because NaN >= 0 holds in Spark.
    """
    t, p, s = F.col("temperature"), F.col("precipitation"), F.col("sales")
    return (t.between(temperature_min, temperature_max)
            & (p >= PRECIPITATION_MIN) & ~F.isnan(p)
            & (s >= SALES_MIN))


def repair_history(history: DataFrame) -> DataFrame:
    """One row per store and day: the latest loaded, ties to the greatest sales, then
    precipitation, then temperature.

    Re-run loads append days again, which shortens the reach of row-based
    windows.  Values are kept as they are, and so are all rows without a date.
    """
    best = F.max(F.struct("loaded_at", "sales", "precipitation", "temperature"))
    dated = (history.where(F.col("date").isNotNull())
             .groupBy("location", "store", "date").agg(best.alias("_b"))
             .select("location", "store", "date", "_b.temperature", "_b.precipitation", "_b.sales",
                     "_b.loaded_at"))
    return dated.unionByName(history.where(F.col("date").isNull()).select(*dated.columns))


def outlier_filter(history: DataFrame, temperature_min: float = TEMPERATURE_MIN,
                   temperature_max: float = TEMPERATURE_MAX) -> DataFrame:
    """Keep plausible rows; all columns pass unchanged, NULL dates included.

    The predicate is a plain conjunction of column comparisons, so Catalyst
    pushes it into the Parquet scan.
    """
    return history.where(plausible(temperature_min, temperature_max))
