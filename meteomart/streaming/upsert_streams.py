"""Streams that keep a latest-value table current by key.

Daily weather is keyed by (city, day) and ordered by (fetched_at,
response_id); station observations by (station, day) and (fetched_at,
request_id).  A micro-batch reduces its replies to one row per key and
writes them under its batch id; rejected weather replies go to a
quarantine keyed by response id.  Because reading takes the greatest
ordering tuple, replays, redeliveries and late replies all converge to the
same table whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteomart.plans.stations import StationDays
from meteomart.plans.upsert import LatestTable
from meteomart.schemas import STATION_RESPONSES, WEATHER_RESPONSES
from meteomart.sources.weather import weather_json_ingest, weather_response_rejects
from meteomart.streaming.common import FILES_PER_TRIGGER, landing_stream, run_available

WEATHER_ROWS = ("location string, date date, temperature double, precipitation double, "
                "response_id bigint, fetched_at timestamp")
REJECTED_REPLIES = ("response_id bigint, location string, date date, fetched_at timestamp, "
                    "reason string")


class WeatherDailyStream:
    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str,
                 files_per_trigger: int = FILES_PER_TRIGGER):
        self.spark = spark
        self.landing_dir = landing_dir
        self.weather = LatestTable(spark, f"{output_dir}/weather_daily", WEATHER_ROWS,
                                   ["location", "date"], ["fetched_at", "response_id"])
        self.rejects = LatestTable(spark, f"{output_dir}/quarantine", REJECTED_REPLIES,
                                   ["response_id"], ["fetched_at"])
        self.checkpoint_dir = f"{output_dir}/_progress"
        self.files_per_trigger = files_per_trigger

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.weather.write(weather_json_ingest(batch), batch_id)
        self.rejects.write(weather_response_rejects(batch), batch_id)

    def run_available(self) -> None:
        stream = landing_stream(self.spark, self.landing_dir, WEATHER_RESPONSES,
                                self.files_per_trigger)
        run_available(stream, self._handle, self.checkpoint_dir)

    def table(self) -> DataFrame:
        return self.weather.read()

    def quarantine(self) -> DataFrame:
        return self.rejects.read()


class StationObservationStream:
    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str,
                 files_per_trigger: int = FILES_PER_TRIGGER):
        self.spark = spark
        self.landing_dir = landing_dir
        self.observations = StationDays(spark, f"{output_dir}/station_daily")
        self.checkpoint_dir = f"{output_dir}/_progress"
        self.files_per_trigger = files_per_trigger

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self.observations.apply(batch_id, batch)

    def run_available(self) -> None:
        stream = landing_stream(self.spark, self.landing_dir, STATION_RESPONSES,
                                self.files_per_trigger)
        run_available(stream, self._handle, self.checkpoint_dir)

    def table(self) -> DataFrame:
        return self.observations.table()
