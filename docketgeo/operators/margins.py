"""Margins of error of census indicators, carried through sums, ratios, means and area weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketgeo.config import ACS_VARIABLES, APPORTIONED, INDICATORS
from docketgeo.operators.census import acs_wide, rent_burdened

#: Indicators that are one estimate, and those that divide one count by another.
SINGLE = {"pop": "tot_pop", "rhh": "rohh", "mgr": "med_rent", "mpv": "med_val", "mhi": "med_inc"}
RATIOS = {"pvr": ("pop_bp", "tot_pop"), "cpr": ("bp_u18", "pop_u18"), "prh": ("rohh", "thh"), "rb": ("rcb", "rohh"),
          "pca": ("as_pop", "tot_pop"), "pcb": ("bl_pop", "tot_pop"), "pcw": ("wh_pop", "tot_pop"), "pch": ("his_pop", "tot_pop")}
MEDIANS = ("med_rent", "med_val", "med_inc")


def estimates_with_margins(census: DataFrame, year: int, survey: str) -> DataFrame:
    """One row per geography and zone: every count and median, and its margin under the same name with ``_m``.

    ``rcb`` sums the five rent-burden bands; its margin is the root of their
    summed squared margins.
    """
    value = acs_wide(census, year, survey)
    margin = acs_wide(census.withColumn("estimate", F.col("moe")), year, survey).drop("name")
    margin = margin.withColumnsRenamed({f"{a}E": f"{a}_m" for a in ACS_VARIABLES})
    bands = sum((F.col(f"rcb{i}_m") ** 2 for i in range(2, 6)), F.col("rcb1_m") ** 2)
    names = [a for a in (*APPORTIONED, *MEDIANS) if a != "rcb"]
    return value.join(margin, ["geography", "geoid"]).select(
        "geography", "geoid", *(F.col(f"{a}E").alias(a) for a in names), *(f"{a}_m" for a in names),
        rent_burdened().alias("rcb"), F.sqrt(bands).alias("rcb_m"))


def _whole(total: Column, *needed: Column) -> Column:
    """``total``, or null as soon as one row lacks what it needs."""
    lacks = needed[0]
    for c in needed[1:]:
        lacks = lacks | c
    return F.when(F.count_if(lacks) == 0, total)


def interpolated_estimates(weights: DataFrame, tracts: DataFrame) -> DataFrame:
    """Counts and medians of target zones with their margins, from those of tracts.

    A target's count adds its tracts' counts times their unrounded area
    weights, and so do the squares of their margins.  Its medians are plain
    means of the tract medians there are.
    """
    w = F.col("weight")
    columns = []
    for a in APPORTIONED:
        columns += [_whole(F.sum(w * F.col(a)), F.col(a).isNull()).alias(a),
                    _whole(F.sqrt(F.sum((w * F.col(f"{a}_m")) ** 2)), F.col(f"{a}_m").isNull()).alias(f"{a}_m")]
    for a in MEDIANS:
        known = F.col(a).isNotNull()
        spread = F.sqrt(F.sum(F.when(known, F.col(f"{a}_m") ** 2)))
        columns += [F.avg(a).alias(a), _whole(F.try_divide(spread, F.count(a)), known & F.col(f"{a}_m").isNull()).alias(f"{a}_m")]
    return weights.join(tracts.withColumnRenamed("geoid", "tract_id"), "tract_id").groupBy("layer", "target_id").agg(*columns)


def ratio_margin(share: Column, part: Column, whole: Column, total: Column) -> Column:
    """Margin of ``share`` of ``total``, from the margins of ``part`` and ``whole``.

    Where the part's margin is too small for a proportion, the formula for
    ratios of separate counts stands in.
    """
    inner, outer = part ** 2, (share * whole) ** 2
    return F.try_divide(F.sqrt(F.when(inner >= outer, inner - outer).otherwise(inner + outer)), total)


def indicator_margins(profile: DataFrame, estimates: DataFrame) -> DataFrame:
    """``layer``, ``id``, ``indicator``, ``value`` and ``moe`` for every zone of ``profile``.

    ``estimates`` has the zones' counts, medians and margins by ``layer`` and
    ``id``.  A margin is null where the value or a margin that it needs is.
    """
    e = estimates.select(F.col("layer"), F.col("id"), F.struct(*[c for c in estimates.columns if c not in ("layer", "id")]).alias("e"))
    margin = {i: F.col(f"e.{a}_m") for i, a in SINGLE.items()}
    margin |= {i: ratio_margin(F.col(i), F.col(f"e.{a}_m"), F.col(f"e.{b}_m"), F.col(f"e.{b}")) for i, (a, b) in RATIOS.items()}
    rows = F.array(*(F.struct(F.lit(i).alias("indicator"), F.col(i).cast("double").alias("value"),
                              F.when(F.col(i).isNotNull(), margin[i]).alias("moe")) for i in INDICATORS))
    return profile.join(e, ["layer", "id"], "left").select("layer", "id", F.inline(rows))
