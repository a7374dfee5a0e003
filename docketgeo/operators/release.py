"""Single cases released in groups large enough that none points to a home."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Area and period that released cases share, finest first.
ROUNDS = (("tract", "month"), ("tract", "year"), ("zip", "year"), ("county", "year"))


def best_points(geocodes: DataFrame) -> DataFrame:
    """The most accurate geocode of each ``id``; ties go to the latest, then the lowest ``lat``, then ``lon``."""
    order = F.struct("geo_accuracy", "geocoded_at", (-F.col("lat")).alias("south"), (-F.col("lon")).alias("west"))
    best = geocodes.groupBy("id").agg(F.max(order).alias("best"))
    return best.select("id", (-F.col("best.south")).alias("lat"), (-F.col("best.west")).alias("lon"))


def release_cases(cases: DataFrame, least: int = 10, rounds=ROUNDS) -> DataFrame:
    """One row per released case: the area and period it shares with at least ``least - 1`` others.

    ``cases`` has ``status``, one column per area with its id or null, and
    ``month`` and ``year`` as text.  Cases that are in no large enough group of
    one round go on to the next; those left after the last are not released.
    The groups are settled on counts per combination of areas and month, so a
    place with many cases weighs no more than others.
    """
    areas = list(dict.fromkeys(area for area, _ in rounds))
    place = F.struct(*areas, "month", "year")  # equal structs may hold nulls
    groups = (cases.groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n"))
              .select("place", "place.*", "n", F.lit(None).cast(
                  "struct<area_type: string, area_id: string, period: string, group_size: bigint>").alias("release")))
    for area, period in rounds:
        waiting = F.col("release").isNull() & F.col(area).isNotNull()
        size = F.sum(F.when(waiting, F.col("n"))).over(Window.partitionBy(area, period))
        shared = F.struct(F.lit(area).alias("area_type"), F.col(area).alias("area_id"), F.col(period).alias("period"), F.col("size").alias("group_size"))
        groups = (groups.withColumn("size", size)
                  .withColumn("release", F.when(waiting & (F.col("size") >= least), shared).otherwise(F.col("release"))))
    released = groups.filter("release is not null").select("place", "release")
    return (cases.select("status", place.alias("place")).join(released, "place")
            .select("release.area_type", "release.area_id", "release.period", "status", "release.group_size"))
