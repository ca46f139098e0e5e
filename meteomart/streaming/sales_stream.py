"""Continuous ingest of sales CSV exports.

Exports land as Parquet files of lines (``file_name, file_time, line_no,
line``).  Each micro-batch binds columns by header name, appends the accepted
lines to the sales table and the rejected ones to the quarantine, both under
the batch id.  An export may be spread over several micro-batches: headers are
kept by file name, and lines that arrive before their header wait for it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.plans.upsert import read_batches, write_batch
from meteomart.schemas import SALES_CSV_LINES
from meteomart.sources.sales_csv import accepted_rows, classify_lines, rejected_rows
from meteomart.streaming.common import FILES_PER_TRIGGER, landing_stream, run_available

LINES = "file_name string, file_time timestamp, line_no int, line string"
SALES = ("file_name string, line_no int, location string, store string, date date, sales bigint, "
         "file_time timestamp")
REJECTS = "file_name string, line_no int, line string, reason string"


class SalesFileStream:
    def __init__(self, spark: SparkSession, landing_dir: str, output_dir: str,
                 files_per_trigger: int = FILES_PER_TRIGGER):
        self.spark = spark
        self.landing_dir = landing_dir
        self.sales_path = f"{output_dir}/sales"
        self.quarantine_path = f"{output_dir}/quarantine"
        self.headers_path = f"{output_dir}/headers"
        self.waiting_path = f"{output_dir}/waiting"
        self.checkpoint_dir = f"{output_dir}/_progress"
        self.files_per_trigger = files_per_trigger

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("file_name", "file_time", "line_no", "line")
        earlier = F.col("batch") < batch_id
        known = read_batches(self.spark, self.headers_path, LINES).where(earlier).drop("batch")
        fresh = batch.where(F.col("line_no") == 1).join(known, "file_name", "left_anti")
        headers = known.join(batch, "file_name", "left_semi").unionByName(fresh)
        data = batch.where(F.col("line_no") > 1)
        # Lines of earlier batches whose header has come with this one.
        released = (read_batches(self.spark, self.waiting_path, LINES).where(earlier).drop("batch")
                    .join(fresh, "file_name", "left_semi"))
        ready = data.join(headers, "file_name", "left_semi").unionByName(released)
        classified = classify_lines(ready.unionByName(headers)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(data.join(headers, "file_name", "left_anti"), self.waiting_path, batch_id)
            write_batch(accepted_rows(classified), self.sales_path, batch_id)
            write_batch(rejected_rows(classified), self.quarantine_path, batch_id)
            write_batch(fresh, self.headers_path, batch_id)
        finally:
            classified.unpersist()

    def run_available(self) -> None:
        """Ingest every file that has landed and is not yet ingested."""
        stream = landing_stream(self.spark, self.landing_dir, SALES_CSV_LINES,
                                self.files_per_trigger)
        run_available(stream, self._handle, self.checkpoint_dir)

    def sales(self) -> DataFrame:
        return read_batches(self.spark, self.sales_path, SALES).drop("batch")

    def quarantine(self) -> DataFrame:
        """Rejected lines, and those whose file has shown no header so far."""
        headers = read_batches(self.spark, self.headers_path, LINES)
        waiting = (read_batches(self.spark, self.waiting_path, LINES).drop("batch")
                   .join(headers, "file_name", "left_anti"))
        return (read_batches(self.spark, self.quarantine_path, REJECTS).drop("batch")
                .unionByName(rejected_rows(classify_lines(waiting))))

    def batches(self) -> DataFrame:
        """How many files each batch took accepted lines from."""
        return read_batches(self.spark, self.sales_path, SALES).groupBy("batch").agg(
            F.countDistinct("file_name").alias("files"))
