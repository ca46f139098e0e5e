"""Every state that merged weather and sales have had as replies and files arrived.

Late replies and re-issued files replace earlier values.  Past training data and reports can be worked out
again from the rows that were valid at their time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _states(rows: DataFrame, keys: Sequence[str], time: str, order: Sequence[str], values: Sequence[str],
            since: str, until: str) -> DataFrame:
    """The values of each key from ``since`` to before ``until``, which is NULL for the last ones.

    Rows win by ``time``, then by ``order``.  An arrival that changes no value starts no state.  Copies and
    rows of one time are reduced in each task before the shuffle; the three steps after it share one sort.
    """
    best = F.max(F.struct(*order, *values))
    arrivals = (rows.groupBy(*keys, F.col(time).alias(since)).agg(best.alias("_best"))
                .select(*keys, since, *[F.col(f"_best.{v}").alias(v) for v in values]))
    by_time = Window.partitionBy(*keys).orderBy(since)
    now = F.struct(*values)
    return (arrivals.withColumn("_before", F.lag(now).over(by_time))
            .where(F.col("_before").isNull() | (F.col("_before") != now))
            .withColumn(until, F.lead(since).over(by_time)).drop("_before"))


def merged_versions(accepted_weather: DataFrame, accepted_sales: DataFrame) -> DataFrame:
    """One row per store, day and unbroken stretch of time with the same temperature, rain and sales.

    At any time, the rows with ``valid_from`` up to it and ``valid_to`` after it (or NULL) are the merge of the
    latest weather and sales that had arrived by then.  A state of the day's weather meets the states of a
    store's sales that it overlaps; both change at the ends of their states alone, so no two rows in a row are equal.
    """
    weather = _states(accepted_weather, ["location", "date"], "fetched_at", ["response_id"],
                      ["temperature", "precipitation"], "_weather_from", "_weather_to")
    sales = _states(accepted_sales, ["location", "store", "date"], "file_time", ["file_name", "line_no"],
                    ["sales"], "_sales_from", "_sales_to")

    def starts_before_end(start: str, end: str) -> Column:
        return F.col(end).isNull() | (F.col(start) < F.col(end))

    return (sales.join(weather, ["location", "date"])
            .where(starts_before_end("_weather_from", "_sales_to") & starts_before_end("_sales_from", "_weather_to"))
            .select("location", "store", "date", "temperature", "precipitation", "sales",
                    F.greatest("_weather_from", "_sales_from").alias("valid_from"),
                    F.least("_weather_to", "_sales_to").alias("valid_to")))
