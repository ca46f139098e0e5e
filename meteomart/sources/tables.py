"""Table scans and sinks.

Inputs live as ``<data_dir>/<name>.parquet``.  Sinks are Parquet folders:
``append_rows`` adds rows, ``create_table_if_absent`` creates an empty table
and leaves an existing one alone, ``replace_table`` swaps in new content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteomart.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored input with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def create_table_if_absent(spark: SparkSession, path: str,
                           schema: T.StructType) -> bool:
    """Create an empty Parquet table at ``path`` unless one exists.

    Returns True when the table was created.
    """
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


def replace_table(df: DataFrame, path: str, sort_within: list | None = None) -> None:
    """Replace the whole content of the table at ``path`` with ``df``.

    ``df`` must not read from ``path`` itself; callers that rebuild a table from
    its own rows checkpoint first.  Rows are sorted within each output file
    when ``sort_within`` is given, which keeps files ordered for readers.
    """
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    out.write.mode("overwrite").parquet(path)


class VersionedTable:
    """A table whose whole content is replaced in one step.

    Each content is written to a folder of its own below ``path`` and counts once Spark has marked it as
    complete.  A stop at any moment leaves either the old content or the new one, and readers of
    the old one aren't disturbed.  Earlier contents stay until someone removes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _versions(self) -> dict[int, bool]:
        """Numbers of all contents begun so far, and whether each is complete."""
        if not table_exists(self.spark, self.path):
            return {}
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(self.path)
        found = folder.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(folder)
        names = [f.getPath().getName() for f in found]
        return {int(n.partition("=")[2]): table_exists(self.spark, f"{self.path}/{n}/_SUCCESS")
                for n in names if n.startswith("version=")}

    def exists(self) -> bool:
        return any(self._versions().values())

    def read(self, before: int | None = None) -> DataFrame:
        """The newest complete content, or the newest with a number below ``before``."""
        complete = [n for n, done in self._versions().items() if done and (before is None or n < before)]
        if not complete:
            raise FileNotFoundError(f"{self.path} has no complete content")
        return self.spark.read.parquet(f"{self.path}/version={max(complete)}")

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Replace the content with ``df``, which may be made from the present content.

        A caller that numbers its runs gives the run's ``number``: run again, it replaces what it wrote itself.
        """
        mode = "errorifexists" if number is None else "overwrite"
        if number is None:
            number = max(self._versions(), default=-1) + 1
        df.write.mode(mode).parquet(f"{self.path}/version={number}")


def append_rows(df: DataFrame, path: str, load_time_col: str | None = "loaded_at",
                load_time=None) -> None:
    """Append ``df`` to the table at ``path``; nothing is deduplicated.

    With ``load_time_col`` every row gets the load time of this append:
    ``load_time`` when given (so the caller can find the batch again), else
    the query's current timestamp.
    """
    if load_time_col:
        stamp = F.lit(load_time).cast("timestamp") if load_time else F.current_timestamp()
        df = df.withColumn(load_time_col, stamp)
    df.write.mode("append").parquet(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
