"""How filings repeat, end and become known over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def outcomes_by_zone(claims: DataFrame, case_zones: DataFrame) -> DataFrame:
    """How cases end and how long they take, per zone, filing year and disposition.

    ``claims`` has ``case_number``, ``date_filed``, ``date_closed`` and
    ``disposition``; ``case_zones`` has distinct ``case_number`` and ``id``.
    Repeated claims of one case collapse before anything is counted.
    ``share`` relates a disposition's cases to all cases of the zone and
    year, and a case whose claims end differently counts under each.  Open
    cases and those closed before they were filed have no duration.
    """
    days = F.when(F.col("date_closed") >= F.col("date_filed"), F.datediff("date_closed", "date_filed"))
    cases = (claims.select("case_number", F.year("date_filed").alias("year"), "disposition", days.alias("days"))
             .distinct().join(case_zones, "case_number"))
    # one row per case, holding its dispositions, gives both counts
    per_case = cases.groupBy("id", "year", "case_number").agg(
        F.collect_list(F.struct("disposition", "days")).alias("ends"))
    totals = per_case.groupBy("id", "year").agg(F.count(F.lit(1)).alias("all_cases"))
    ends = per_case.select("id", "year", F.inline("ends"))
    return (ends.groupBy("id", "year", "disposition")
            .agg(F.count(F.lit(1)).alias("n_cases"), F.median("days").alias("median_days"))
            .join(totals, ["id", "year"])
            .select("id", "year", "disposition", "n_cases",
                    (F.col("n_cases") / F.col("all_cases")).alias("share"), "median_days"))


def plain_address(text: Column) -> Column:
    """Upper case, single spaces, none at the ends; null when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(text), " +", " ")), F.lit(""))


def repeat_filings(cases: DataFrame, geocodes: DataFrame, days: int = 365) -> DataFrame:
    """Homes where a case follows another one there within ``days`` days.

    ``cases`` has ``id`` and ``date_filed``; ``geocodes`` has ``case_ref``,
    ``address_line`` and ``unit``.  Cases are first counted per home and
    date.  A date's cases are all repeats if the home's previous date is near
    enough, so a large complex needs one row per date and no pairs of cases.
    """
    homes = geocodes.select(F.col("case_ref").alias("id"), plain_address(F.col("address_line")).alias("address"),
                            plain_address(F.col("unit")).alias("unit")).filter("address is not null")
    per_date = (cases.select("id", "date_filed").distinct().join(homes, "id").distinct()
                .groupBy("address", "unit", "date_filed").agg(F.count(F.lit(1)).alias("n")))
    before = F.lag("date_filed").over(Window.partitionBy("address", "unit").orderBy("date_filed"))
    repeats = F.when(F.datediff("date_filed", before) <= days, F.col("n")).otherwise(0)
    return (per_date.withColumn("repeats", repeats).groupBy("address", "unit")
            .agg(F.sum("n").alias("n_cases"), F.sum("repeats").alias("n_repeats"),
                 F.min("date_filed").alias("first_date"), F.max("date_filed").alias("last_date"))
            .filter("n_repeats > 0"))


def first_refresh_after(moment: Column, day: int) -> Column:
    """Date of the first refresh, on ``day`` of each month, that starts after ``moment``."""
    month = F.trunc(moment, "month")
    return F.date_add(F.when(F.dayofmonth(moment) < day, month).otherwise(F.add_months(month, 1)), day - 1)


def known_by_refresh(counts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Share of each month's rows known at every monthly refresh in a later month.

    ``counts`` has ``month`` (its first day), ``known`` (the first refresh
    that sees the rows) and ``n``.  Refreshes run from ``first`` to ``last``
    on the same day of the month.  Rows known later than ``last`` count in
    ``total`` alone.
    """
    start = F.greatest(F.lit(first), F.date_add(F.add_months("month", 1), first.day - 1))
    new = counts.groupBy("month", F.greatest("known", start).alias("refresh")).agg(F.sum("n").alias("new"))
    spine = (counts.groupBy("month").agg(F.sum("n").alias("total")).filter(start <= F.lit(last))
             .select("month", "total", F.explode(F.sequence(start, F.lit(last), F.expr("interval 1 month"))).alias("refresh")))
    so_far = Window.partitionBy("month").orderBy("refresh")
    n = F.coalesce(F.sum("new").over(so_far), F.lit(0)).cast("long")
    return (spine.join(new, ["month", "refresh"], "left")
            .select("month", "refresh", n.alias("n"), "total", (n / F.col("total")).alias("share")))


def growth_to_come(known: DataFrame) -> DataFrame:
    """How much the count of a month of each age still grows, from how earlier months filled up.

    ``known`` is the result of :func:`known_by_refresh`.  A month's ``age`` is
    the number of calendar months up to a refresh.  Growth from one age to the
    next is taken over all months that reached the next one, and is 1 where
    nothing was known yet; ``factor`` multiplies it from ``age`` on.
    """
    age = F.months_between(F.trunc("refresh", "month"), "month").cast("int")
    after = F.lead("n").over(Window.partitionBy("month").orderBy("refresh"))
    growth = (known.select(age.alias("age"), "n", after.alias("after")).filter("after is not null").groupBy("age")
              .agg(F.when(F.sum("n") == 0, 1.0).otherwise(F.sum("after") / F.sum("n")).alias("growth")))
    return (growth.select(F.explode(F.sequence(F.lit(1), "age")).alias("age"), "growth")
            .groupBy("age").agg(F.product("growth").alias("factor")))


def points_from_neighbours(cases: DataFrame, geocodes: DataFrame, located: DataFrame) -> DataFrame:
    """Points for cases without a usable geocode, from other cases at their address.

    ``cases`` has ``id``; ``geocodes`` has all rows with ``case_ref`` and
    ``address_line``, and ``located`` those that are usable, with ``lat`` and
    ``lon``.  An address stands at the point that most of its located cases
    have (``n_agree`` of ``n_cases``), ties going to the lower latitude, then
    longitude.  A case with several such addresses takes the one with the most
    located cases, then the first in code point order.  Every address is
    reduced to one row before cases are joined to it, so a large complex makes
    no pairs of cases.
    """
    address = plain_address(F.col("address_line")).alias("address")
    votes = located.select(address, "case_ref", "lat", "lon").filter("address is not null").distinct()
    points = votes.groupBy("address", "lat", "lon").agg(F.count(F.lit(1)).alias("n_agree"))
    places = points.groupBy("address").agg(F.min(F.struct((-F.col("n_agree")).alias("order"), "lat", "lon", "n_agree")).alias("point"))
    sizes = votes.select("address", "case_ref").distinct().groupBy("address").agg(F.count(F.lit(1)).alias("n_cases"))
    lost = cases.select("id").distinct().join(located.select(F.col("case_ref").alias("id")), "id", "left_anti")
    homes = lost.join(geocodes.select(F.col("case_ref").alias("id"), address).distinct(), "id")
    best = F.min(F.struct((-F.col("n_cases")).alias("order"), "address", "point", "n_cases")).alias("best")
    return (homes.join(places.join(sizes, "address"), "address").groupBy("id").agg(best)
            .select("id", "best.address", "best.point.lat", "best.point.lon", "best.n_cases", "best.point.n_agree"))
