"""Sales of the days after each series ends, from their weather and the linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteomart.operators.cleaning import TEMPERATURE_MAX, TEMPERATURE_MIN
from meteomart.operators.features import LAG_ROWS, ROLLING_ROWS, add_features
from meteomart.operators.linear import LinearModel
from meteomart.schemas import SERIES_KEYS

# Days predicted after a series' last one; no more than the lag, whose sales are then always known.
FORECAST_DAYS = 7


def forecast(cleaned: DataFrame, weather_daily: DataFrame, model: LinearModel, days: int = FORECAST_DAYS) -> DataFrame:
    """Predicted sales per series for those of the next ``days`` days that have plausible weather.

    Only the last rows of a series reach into the new days' windows, so just these are kept: Spark picks them in
    each task before the shuffle, and no task gets a whole series.
    """
    if not 1 <= days <= LAG_ROWS:
        raise ValueError(f"days must be from 1 to {LAG_ROWS}")
    latest = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.desc_nulls_last("date"), F.desc("temperature"), F.desc("precipitation"), F.desc("sales"))
    tail = (cleaned.select(*SERIES_KEYS, "date", "temperature", "precipitation", "sales")
            .withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= max(LAG_ROWS, ROLLING_ROWS - 1))
            .drop("_n"))
    last = F.col("last")
    ahead = (tail.groupBy(*SERIES_KEYS).agg(F.max("date").alias("last")).where(last.isNotNull())
             .select(*SERIES_KEYS, F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days))).alias("date")))
    rain = F.col("precipitation")
    plausible = weather_daily.where(F.col("temperature").between(TEMPERATURE_MIN, TEMPERATURE_MAX)
                                    & (rain >= 0) & ~F.isnan(rain))
    coming = (ahead.join(plausible.select("location", "date", "temperature", "precipitation"), ["location", "date"])
              .withColumn("sales", F.lit(None).cast("bigint")))
    return (add_features(tail.unionByName(coming)).where(F.col("sales").isNull())  # cleaned rows have sales
            .withColumn("prediction", model.prediction())
            .select(*SERIES_KEYS, "date", "temperature", "precipitation", "sales_7days_ago", "prediction"))
