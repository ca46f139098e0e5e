"""Computing an expensive per-row value once.

Catalyst substitutes a projected expression into every place that uses it,
including the branches of CASE expressions and filters pushed below the
projection, so a costly value (a regex split of a line, a parsed JSON
document) can end up evaluated many times per row.  Producing it from a
one-element ``inline`` generator makes it a real column: filters and
projections above it refer to the stored value instead of re-deriving it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the given columns, each evaluated exactly once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
