"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for inputs whose rows sharing a key are exact copies.

    An aggregate with a partial step in each task, so copies are dropped
    map-side before the shuffle.  Written as an explicit aggregate rather than
    ``dropDuplicates(keys)``, whose rewrite in Spark 4.1 breaks a later
    ``exceptAll`` over a repartitioned result.
    """
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in rest]).select(*df.columns)


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a frame holding exactly one row (a global
    aggregate) to every row of ``df``.

    The one-row side is broadcast: its size is one row by construction.
    """
    key = "__one"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
            .drop(key))
