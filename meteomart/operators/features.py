"""Rolling, lag and calendar features per store series.

A series is one store of one city.  Within a series rows are ordered by date
(NULL dates first), then temperature, precipitation and sales, and the
frames count rows, not calendar days: after a missing or removed day a
seven-row frame reaches further back in time.  All three window expressions
share one partitioning and one ordering, so the plan has a single shuffle on
the series key, a single sort and a single Window node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteomart.functions.dates import day_of_week, month_of_year
from meteomart.operators.positions import with_global_position
from meteomart.schemas import SERIES_KEYS

# Frame length of the rolling features and distance of the sales lag, in rows.
ROLLING_ROWS = 7
LAG_ROWS = 7
# Rows of sorted history that one window task may get from a single series.
BLOCK_ROWS = 1_000_000

PROCESSED_COLUMNS = [
    "location", "store", "date", "temperature", "precipitation", "sales",
    "avg_temp_7days", "total_precip_7days", "sales_7days_ago", "day_of_week", "month",
]


def series_order() -> list[Column]:
    return [F.col("date").asc_nulls_first(), F.col("temperature").asc(),
            F.col("precipitation").asc(), F.col("sales").asc()]


def series_window(keys: Sequence[str] = SERIES_KEYS):
    return Window.partitionBy(*keys).orderBy(*series_order())


def avg_temp_7days(keys: Sequence[str] = SERIES_KEYS, rows: int = ROLLING_ROWS) -> Column:
    """Mean temperature of the row and up to ``rows - 1`` rows before it."""
    return F.avg("temperature").over(series_window(keys).rowsBetween(-(rows - 1), 0))


def total_precip_7days(keys: Sequence[str] = SERIES_KEYS, rows: int = ROLLING_ROWS) -> Column:
    """Precipitation total over the same frame as :func:`avg_temp_7days`."""
    return F.sum("precipitation").over(series_window(keys).rowsBetween(-(rows - 1), 0))


def sales_7days_ago(keys: Sequence[str] = SERIES_KEYS, lag: int = LAG_ROWS) -> Column:
    """Sales ``lag`` rows earlier in the series; NULL for the first ``lag`` rows."""
    return F.lag("sales", lag).over(series_window(keys))


def add_features(cleaned: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The processed table: cleaned rows plus the five derived columns."""
    return cleaned.select(
        *[F.col(k) for k in keys if k not in ("location", "store")],
        "location", "store", "date", "temperature", "precipitation", "sales",
        avg_temp_7days(keys).alias("avg_temp_7days"),
        total_precip_7days(keys).alias("total_precip_7days"),
        sales_7days_ago(keys).alias("sales_7days_ago"),
        day_of_week("date").alias("day_of_week"),
        month_of_year("date").alias("month"),
    )


def add_features_in_blocks(cleaned: DataFrame, block_rows: int = BLOCK_ROWS,
                           folder: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The same columns as :func:`add_features`, however long a series is, and the columns named in ``keep``.

    Rows that are equal in the series order follow the order of the kept columns.

    A distributed sort gives every row its exact position, with the rows of a
    series side by side, and positions are cut into blocks.  Each block gets
    copies of the rows just before it, as many as the frames reach back, so
    the windows of a block see all they need and no task holds a whole series.
    """
    ranked = with_global_position(
        cleaned.select(*SERIES_KEYS, "date", "temperature", "precipitation", "sales", *keep),
        [*[F.col(k) for k in SERIES_KEYS], *series_order(), *map(F.col, keep)], pos_col="_pos", folder=folder)
    own = F.floor(F.col("_pos") / block_rows)
    reached = F.floor((F.col("_pos") + max(ROLLING_ROWS - 1, LAG_ROWS)) / block_rows)
    blocks = ranked.withColumn("_block", F.explode(F.sequence(own, reached)))
    window = Window.partitionBy(*SERIES_KEYS, "_block").orderBy("_pos")
    frame = window.rowsBetween(-(ROLLING_ROWS - 1), 0)
    return blocks.select(
        "*", F.avg("temperature").over(frame).alias("avg_temp_7days"),
        F.sum("precipitation").over(frame).alias("total_precip_7days"),
        F.lag("sales", LAG_ROWS).over(window).alias("sales_7days_ago"),
    ).where(F.col("_block") == own).select(
        "location", "store", "date", "temperature", "precipitation", "sales",
        "avg_temp_7days", "total_precip_7days", "sales_7days_ago",
        day_of_week("date").alias("day_of_week"), month_of_year("date").alias("month"), *keep)
