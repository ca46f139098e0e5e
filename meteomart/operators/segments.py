"""Groups of stores whose sales spread alike over the week and the year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteomart.functions.dates import day_of_week, month_of_year
from meteomart.schemas import SERIES_KEYS
from meteomart.session import stored

SEGMENTS = 5
TOLERANCE = 0.001  # by which another segment's centre may be nearer
_SEED = 42


def sales_profiles(cleaned: DataFrame) -> DataFrame:
    """Per store its mean sales on each weekday (Sunday first) and in each month, over its mean of all days.

    Rows without a date don't count.  Stores that lack a weekday or a month, or sold nothing, have no profile.
    """
    parts = [(day_of_week("date"), range(1, 8)), (month_of_year("date"), range(1, 13))]
    means = [F.avg(F.when(part == n, F.col("sales"))) for part, numbers in parts for n in numbers]
    found = (cleaned.where(F.col("date").isNotNull()).groupBy(*SERIES_KEYS)
             .agg(F.avg("sales").alias("_mean"), F.array(*means).alias("_means")))
    whole = (F.col("_mean") > 0) & F.forall("_means", lambda m: m.isNotNull())
    return found.where(whole).select(*SERIES_KEYS, F.transform("_means", lambda m: m / F.col("_mean")).alias("profile"))


def _distance(centre: Sequence[float]) -> Column:
    squares = F.zip_with("profile", F.array(*[F.lit(float(c)) for c in centre]), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def _nearest(profiles: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """``profiles`` with the number of the nearest centre, from 1, and the distance to it."""
    best = F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(n).alias("segment"))
                                 for n, c in enumerate(centres, 1)]))
    return profiles.withColumn("_best", best).select(*profiles.columns, "_best.segment", "_best.distance")


def _settled(profiles: DataFrame, centres: list, segments: int, tolerance: float) -> DataFrame:
    """Move centres to the mean of their stores until no store is nearer to another one."""
    places = range(len(centres[0]))
    while True:
        placed = _nearest(profiles, centres).drop("distance")
        means = [list(row[1:]) for row in placed.groupBy("segment").agg(
            *[F.avg(F.get("profile", F.lit(i))) for i in places]).orderBy("segment").collect()]  # a row per segment
        if len(means) < segments:  # a segment without stores starts again at the store that fits worst
            worst = _nearest(profiles, means).orderBy(F.desc("distance"), *SERIES_KEYS).first()
            centres = [*means, worst.profile]
            continue
        own = F.get(F.array(*map(_distance, means)), F.col("segment") - 1)
        found = placed.withColumn("distance", own)
        excess = F.col("distance") - F.least(*map(_distance, means))
        if found.agg(F.max(excess)).first()[0] <= tolerance:
            return found
        centres = means


def store_segments(profiles: DataFrame, segments: int = SEGMENTS, tolerance: float = TOLERANCE) -> DataFrame:
    """``(location, store, segment, distance)``: the segment of each store, and how far its profile is from the
    mean profile of that segment.

    Spark's k-means finds the segments.  With no more different profiles than segments, each is one.
    """
    profiles = stored(profiles, "segments")
    different = [row.profile for row in profiles.select("profile").distinct().limit(segments + 1).collect()]
    if len(different) <= segments:
        found = _nearest(profiles, sorted(different)) if different else profiles.select(
            "*", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    else:
        model = KMeans(k=segments, seed=_SEED, maxIter=100, tol=1e-6).fit(
            profiles.select(array_to_vector("profile").alias("features")))
        found = _settled(profiles, [c.tolist() for c in model.clusterCenters()], segments, tolerance)
    return found.select(*SERIES_KEYS, "segment", "distance")
