"""Neighbourhoods where a rate is high or low together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_clusters(rates: DataFrame, contacts: DataFrame) -> DataFrame:
    """How far the mean of each zone's neighbourhood lies from what chance would give.

    ``rates`` has ``id``, ``year`` and ``efr``, and ``contacts`` the pairs
    ``id``, ``other`` of zones that touch, in both directions.  A neighbourhood
    is the zone itself and the ``k`` - 1 zones it touches that have a rate in
    that year.  ``z`` sets the mean of its rates, ``local_mean``, against all
    draws of ``k`` of the year's ``n`` zones: in units of their standard
    deviation, positive where high rates gather.  It is null where all rates
    are equal or the neighbourhood holds every zone.
    """
    known = rates.filter("efr is not null").select("id", "year", "efr")
    years = known.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.avg("efr").alias("mean"), F.stddev_pop("efr").alias("spread"),
                                      (F.max("efr") > F.min("efr")).alias("differ"))
    pairs = (contacts.filter("id <> other").select("id", "other")
             .unionByName(known.select("id", F.col("id").alias("other"))).distinct())
    around = (pairs.join(known.select(F.col("id").alias("other"), "year", F.col("efr").alias("near")), "other")
              .groupBy("id", "year").agg(F.count(F.lit(1)).cast("int").alias("k"), F.avg("near").alias("local_mean")))
    n, k = F.col("n"), F.col("k")
    z = (F.col("local_mean") - F.col("mean")) / (F.col("spread") * F.sqrt((n - k) / (k * (n - 1))))
    return (known.join(around, ["id", "year"]).join(years, "year")
            .select("id", "year", "efr", "k", "local_mean", F.when(F.col("differ") & (k < n), z).alias("z")))
