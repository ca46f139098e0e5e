"""Station observations by day, kept current from stored replies and read by range of days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meteomart.plans.upsert import LatestTable
from meteomart.sources import station as ST

STATION_ROWS = ("location string, day date, temperature double, precipitation double, "
                "request_id bigint, fetched_at timestamp")


def _day(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


class StationDays:
    """One observation per station and day, from the latest reply that holds it.

    The table has a partition per month, so a range of days costs what its months hold, however many
    years are stored.  A batch of replies that runs again under its id replaces what it wrote.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._stored = LatestTable(spark, path, STATION_ROWS, ["location", "day"], ["fetched_at", "request_id"],
                                   month_of="day")

    def apply(self, batch_id: int, responses: DataFrame) -> None:
        """Add a batch of stored replies."""
        self._stored.write(ST.station_observations(responses), batch_id)

    def table(self) -> DataFrame:
        return self._stored.read().drop("fetched_at")

    def between(self, start: dt.date | str = ST.DEFAULT_START, end: dt.date | str = ST.DEFAULT_END,
                stations: Sequence[str] | None = None) -> DataFrame:
        """Observations from ``start`` to ``end``, both inclusive, of the given stations or of all.

        No rows when ``start`` is after ``end``.
        """
        rows = self._stored.read_days(_day(start), _day(end)).drop("fetched_at")
        return ST.station_date_range(rows, stations, start, end)

    def trailing(self, as_of: dt.date | str = ST.DEFAULT_AS_OF, days: int = ST.TRAILING_DAYS) -> DataFrame:
        """Observations from ``days`` days before ``as_of`` through ``as_of``."""
        return self.between(_day(as_of) - dt.timedelta(days=days), _day(as_of))
