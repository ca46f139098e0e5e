"""Exact global row positions without funnelling rows through one task.

``Window.orderBy`` without a partition key moves every row into a single
partition.  Instead the rows are range-partitioned and sorted by Spark's
distributed sort, and each row is tagged with its partition and its index
inside that sorted partition.  The tagged rows are written once to a table
in the shared work folder; per-partition counts over that written copy turn
the indexes into global positions.  Reading the counts and the rows from the
same written copy keeps them consistent even if an executor is lost, and the
count table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteomart.session import run_folder

# Sorted rows of one key that a join task may get.
_BLOCK_ROWS = 1_000_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                         total_col: str | None = None, folder: str | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order``.

    Rows equal in every ordering column get distinct, arbitrary positions; a
    hidden tie-break spreads such runs over several range partitions, so even a
    value repeated in a third of all rows does not land in one task.  With
    ``total_col`` the total row count is added as well.  The sorted rows are
    written below ``folder`` (a fresh run folder by default).
    """
    spark = df.sparkSession
    path = f"{folder or run_folder(spark, 'positions')}/sorted"
    tie = "__tie"
    (df.withColumn(tie, F.monotonically_increasing_id())
     .orderBy(*order, F.col(tie))
     .drop(tie)
     .withColumn("__mid", F.monotonically_increasing_id())
     .write.mode("errorifexists").parquet(path))
    tagged = spark.read.parquet(path)
    part = F.shiftright(F.col("__mid"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        *([F.sum("__n").over(Window.partitionBy()).alias(total_col)] if total_col else []),
    )
    local = F.col("__mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.join(F.broadcast(offsets), part == F.col("__part"))
            .withColumn(pos_col, F.col("__offset") + local + F.lit(1))
            .drop("__mid", "__part", "__offset"))


def with_position_in_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], pos_col: str = "pos",
                         total_col: str | None = None, block_rows: int = _BLOCK_ROWS) -> DataFrame:
    """Add the 1-based position in ``order`` of each row among the rows with the same ``keys`` (none NULL).

    It is the row's global position less that of its key's first row.  A key may hold any share of all rows: its
    sorted rows are cut into blocks, and each block meets a row with the key's first position, so no
    task gets a whole key.  With ``total_col`` the number of rows of the key is added as well.
    """
    ranked = with_global_position(df, [*[F.col(k) for k in keys], *order], pos_col="__at")
    block = F.floor(F.col("__at") / block_rows)
    spans = (ranked.groupBy(*keys).agg(F.min("__at").alias("__first"), F.max("__at").alias("__last"))
             .withColumn("__block", F.explode(F.sequence(F.floor(F.col("__first") / block_rows),
                                                         F.floor(F.col("__last") / block_rows)))))
    placed = ranked.withColumn("__block", block).join(spans, [*keys, "__block"])
    total = [(F.col("__last") - F.col("__first") + 1).alias(total_col)] if total_col else []
    return placed.select(*df.columns, (F.col("__at") - F.col("__first") + 1).alias(pos_col), *total)
