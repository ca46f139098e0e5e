"""Assign records to weighted shards by rendezvous hashing.

Every record draws one score per shard from a hash of its key and the shard's
number, and goes to the shard with the highest score.  A record's scores for the
old shards do not depend on how many shards there are, so adding a shard only
moves the records for which the new shard wins, and removing one only moves the
records it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 4096  # slices per shard that are numbered in parallel


def _score(key: Column, shard: int, weight: float) -> Column:
    """Weighted rendezvous score: w / -ln(u), u uniform in (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)  # 53 bits fit a double
    u = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.lit(float(weight)) / -F.log(u)


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record key.

    A shard receives records in proportion to its weight; weight 0 closes it.
    A null key counts as one more key value.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    best = F.array_max(F.array(*[
        F.struct(_score(key, i, w).alias("score"), F.lit(-i).alias("shard"))
        for i, w in enumerate(weights) if w > 0]))
    return (-best["shard"]).cast("int")


def with_slot(df: DataFrame, shard_col: str, key_col: str, slot_col: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is cut into hash slices of its keys.  Slice sizes, at most 4,096 per
    shard, give each slice its first slot, and rows are numbered inside slices,
    so no task sees a whole shard.  Rows that share a key get neighbouring slots
    in an undefined order.
    """
    sliced = df.withColumn("__slice", F.pmod(F.xxhash64(F.col(key_col), F.lit("slice")),
                                             F.lit(_BUCKETS)))
    before = (Window.partitionBy("__s").orderBy("__b")
              .rowsBetween(Window.unboundedPreceding, -1))
    first = (sliced.groupBy(F.col(shard_col).alias("__s"), F.col("__slice").alias("__b"))
             .agg(F.count(F.lit(1)).alias("__n"))
             .select("__s", "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first")))
    rank = F.row_number().over(Window.partitionBy(shard_col, "__slice").orderBy(key_col))
    return (sliced.withColumn("__rank", rank)
            .join(F.broadcast(first), (F.col(shard_col) == F.col("__s"))
                  & (F.col("__slice") == F.col("__b")))
            .withColumn(slot_col, F.col("__first") + F.col("__rank") - F.lit(1))
            .drop("__s", "__b", "__slice", "__rank", "__first"))


def assign_shards(df: DataFrame, key_col: str, weights: Sequence[float],
                  grown_weights: Sequence[float] | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, and with ``grown_weights`` also ``grown_shard``,
    the shard each record would have under those weights.

    Columns of these names in ``df`` are replaced.  An empty table stays empty.
    """
    out = df.withColumn("shard", shard_of(F.col(key_col), weights))
    if grown_weights is not None:
        out = out.withColumn("grown_shard", shard_of(F.col(key_col), grown_weights))
    return with_slot(out, "shard", key_col)
