"""Connected components of a link table, in alternating star rounds.

Each round points every node's larger neighbours at the smallest node around it
(large star), then every node's smaller neighbours likewise (small star).  The
number of rounds grows with the logarithm of the longest chain.  Links of a round
are written to the shared work folder, so a lost executor costs one round at most
and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.session import run_folder


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links ``(a, b)`` with a > b, rewired to the minimum of each neighbourhood."""
    around = links
    if large:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = (around.groupBy("a").agg(F.min("b").alias("m"))
             .select(F.col("a").alias("c"), F.least("a", "m").alias("m")))
    pairs = around.join(least, F.col("a") == F.col("c"))
    if large:
        moved = pairs.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = (pairs.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select(F.col("c").alias("a"), F.col("m").alias("b"))))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """``(node, component)`` for every node that has a link; the component is the
    smallest node reachable.

    ``links`` has two comparable columns, in any order and with repeats; rows with
    a null end or two equal ends link nothing.
    """
    spark = links.sparkSession
    folder = folder or run_folder(spark, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(
        a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    state, step = None, 0
    while True:
        path = f"{folder}/links-{step}"
        now.write.parquet(path)
        now = spark.read.schema(now.schema).parquet(path)
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen[0] == 0 or seen == state:
            break
        state, step = seen, step + 1
        now = _star(_star(now, large=True), large=False)
    ends = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component"))
                            .distinct())
