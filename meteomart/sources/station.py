"""Stored replies of the station-observation service.

A reply covers one station and a date range; a successful body carries a
``records`` array with one object per day (``day`` as ``yyyyMMdd``, ``temp``
and ``rain``).  Replies overlap, since each station is asked weekly for the
preceding month, and later replies may revise a day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteomart.functions.dates import as_date
from meteomart.functions.text import number_or_null
from meteomart.sources.weather import whole_json

# JSON path of the observation list inside a reply body, and the record's
# day (yyyyMMdd), temperature and rain fields.
RECORD_PATH = "$.records"
DAY_FIELD = "day"
TEMP_FIELD = "temp"
RAIN_FIELD = "rain"
# Default station request window.
DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2023, 3, 31)
# Trailing window: as-of day and the thirty days before it.
TRAILING_DAYS = 30
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def observation_envelope(responses: DataFrame) -> DataFrame:
    """Each reply with its body as ``observation`` when the request succeeded
    (status below 400) and NULL otherwise; failed requests stay as rows."""
    return responses.select(
        "request_id", "location", "start_date", "end_date", "status_code",
        F.when(F.col("status_code") < 400, F.col("body")).alias("observation"))


def _variant_number(v: Column) -> Column:
    """A JSON number, or text that reads as a number after trimming."""
    as_text = F.try_variant_get(v, "$", "string")
    return number_or_null(as_text)


def station_observations(responses: DataFrame, record_path: str = RECORD_PATH,
                         day_field: str = DAY_FIELD, temp_field: str = TEMP_FIELD,
                         rain_field: str = RAIN_FIELD) -> DataFrame:
    """One row per (reply, day) from the records of successful replies.

    Non-object elements and elements without a valid ``yyyyMMdd`` day are
    skipped; when a reply lists a day twice the later element wins.  A request
    whose range is reversed (start after end) adds nothing.
    """
    ok = responses.where((F.col("status_code") == 200)
                         & (F.col("start_date") <= F.col("end_date")))
    records = F.try_variant_get(whole_json(F.col("body")), record_path, "array<variant>")
    exploded = ok.select("request_id", "location", "fetched_at",
                         F.posexplode(records).alias("idx", "rec"))
    is_object = F.coalesce(F.schema_of_variant("rec").startswith("OBJECT"), F.lit(False))
    day_value = F.try_variant_get("rec", f"$['{day_field}']", "variant")
    day_text = F.when(F.schema_of_variant(day_value) == "STRING",
                      F.try_variant_get(day_value, "$", "string"))
    day = F.when(day_text.rlike(r"^[0-9]{8}\z"), F.try_to_date(day_text, "yyyyMMdd"))
    rows = exploded.where(is_object).select(
        "request_id", "location", "fetched_at", "idx",
        day.alias("day"),
        _variant_number(F.try_variant_get("rec", f"$['{temp_field}']", "variant"))
        .alias("temperature"),
        _variant_number(F.try_variant_get("rec", f"$['{rain_field}']", "variant"))
        .alias("precipitation"),
    ).where(F.col("day").isNotNull())
    last = F.max_by(F.struct("temperature", "precipitation"), "idx")
    return (rows.groupBy("request_id", "location", "day", "fetched_at").agg(last.alias("_r"))
            .select("request_id", "location", "day", "_r.temperature", "_r.precipitation",
                    "fetched_at"))


def latest_observations(observations: DataFrame) -> DataFrame:
    """One row per (station, day) from the reply with the greatest fetched_at,
    ties to the greater request_id; NULL values are copied as they are."""
    best = F.max(F.struct("fetched_at", "request_id", "temperature", "precipitation"))
    return (observations.groupBy("location", "day").agg(best.alias("_b"))
            .select("location", "day", "_b.temperature", "_b.precipitation", "_b.request_id"))


def station_daily_observations(responses: DataFrame) -> DataFrame:
    return latest_observations(station_observations(responses))


def station_date_range(daily: DataFrame, stations: Sequence[str] | None = None,
                       start: dt.date | str = DEFAULT_START,
                       end: dt.date | str = DEFAULT_END) -> DataFrame:
    """Observations of the given stations between two days, both inclusive.

    An empty result when start is after end.  The predicate is pushed to the
    scan when ``daily`` is read from storage.
    """
    cond = F.col("day").between(as_date(start), as_date(end))
    if stations is not None:
        cond = cond & F.col("location").isin(list(stations))
    return daily.where(cond)


def trailing_days(daily: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                  days: int = TRAILING_DAYS) -> DataFrame:
    """Observations from ``days`` days before ``as_of`` through ``as_of``."""
    end = as_date(as_of)
    return daily.where(F.col("day").between(F.date_sub(end, days), end))
