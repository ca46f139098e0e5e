"""Shared pieces of the landing-folder streams."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Files taken per micro-batch unless the caller says otherwise.
FILES_PER_TRIGGER = 4


def landing_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                   files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Parquet files of ``landing_dir`` as a stream, oldest file first.

    ``maxFileAge`` is lifted so that a file landing long after its neighbours
    is still picked up.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .option("maxFileAge", "36500d")
            .parquet(landing_dir))


def run_available(stream: DataFrame, handler, checkpoint_dir: str,
                  name: str | None = None) -> StreamingQuery:
    """Process everything that has landed, in as many batches as it takes,
    then stop; progress lives in ``checkpoint_dir``, so the next run resumes
    after the last committed batch."""
    def guarded(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.foreachBatch(guarded)
              .option("checkpointLocation", checkpoint_dir)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
