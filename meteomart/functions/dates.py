"""Calendar expressions and the day spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_of_week(date: Column | str) -> Column:
    """Weekday number, Sunday 1 through Saturday 7."""
    return F.dayofweek(date)


def month_of_year(date: Column | str) -> Column:
    """Calendar month, 1 to 12."""
    return F.month(date)


def epoch_seconds(date: Column | str) -> Column:
    """Whole seconds from 1970-01-01 UTC to midnight UTC of ``date``.

    Computed from the day count, so no session or machine time zone enters.
    """
    return (F.unix_date(F.to_date(date) if isinstance(date, str) else date)
            .cast("bigint") * F.lit(86400))


def iso_text(date: Column | str) -> Column:
    """``yyyy-MM-dd`` text, as the weather service takes it."""
    return F.date_format(date, "yyyy-MM-dd")


def compact_text(date: Column | str) -> Column:
    """``yyyyMMdd`` text, as the station service takes it."""
    return F.date_format(date, "yyyyMMdd")


def day_spine(bounds: DataFrame, start_col: str = "start", end_col: str = "end",
              date_col: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both inclusive, per bounds row.

    A row whose start is after its end gives no days; ``sequence`` alone would
    count backwards.
    """
    start, end = F.col(start_col), F.col(end_col)
    days = F.when(start <= end, F.sequence(start, end))
    return (bounds.withColumn(date_col, F.explode(days))
            .drop(start_col, end_col))


def as_date(value: dt.date | str | None) -> Column | None:
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
