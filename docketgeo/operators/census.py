"""Census estimates: the wide table per zone and the direct indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketgeo.config import ACS_VARIABLES
from docketgeo.functions.text import clean_census_name


def acs_wide(census: DataFrame, year: int, survey: str,
             variables: dict[str, str] = ACS_VARIABLES,
             geographies: list[str] | None = None) -> DataFrame:
    """One row per geography and zone with an ``<alias>E`` estimate column.

    Exact duplicate staging rows count once; a missing or suppressed
    estimate gives null.  The pivot runs as one grouped aggregation with the
    variable codes given up front, so Spark needs no extra pass to find them.
    """
    rows = census.filter((F.col("year") == year) & (F.col("survey") == survey)
                         & F.col("variable").isin(list(variables.values())))
    if geographies is not None:
        rows = rows.filter(F.col("geography").isin(geographies))
    rows = rows.select("geography", "geoid", "name", "variable", "estimate").distinct()
    code_to_alias = {code: alias for alias, code in variables.items()}
    wide = (rows.groupBy("geography", "geoid")
            .pivot("variable", list(variables.values()))
            .agg(F.first("estimate", ignorenulls=True)))
    names = rows.groupBy("geography", "geoid").agg(F.min("name").alias("name"))
    return wide.join(names, ["geography", "geoid"]).select(
        "geography", "geoid", "name",
        *[F.col(f"`{code}`").cast("double").alias(f"{code_to_alias[code]}E")
          for code in variables.values()])


def rent_burdened(prefix: str = "", suffix: str = "E") -> Column:
    """Households in the five rent-burden bands; null if any band is null."""
    total = None
    for i in range(1, 6):
        c = F.col(f"{prefix}rcb{i}{suffix}")
        total = c if total is None else total + c
    return total


def ratio(num: Column, den: Column) -> Column:
    """Fraction, null for a null operand or a zero denominator."""
    return F.try_divide(num, den)


def direct_indicators(wide: DataFrame) -> DataFrame:
    """The thirteen indicators of a directly published zone, under its
    census name."""
    e = lambda a: F.col(f"{a}E")
    return wide.select(
        "geography", F.col("geoid").alias("id"), "name",
        e("tot_pop").alias("pop"),
        ratio(e("pop_bp"), e("tot_pop")).alias("pvr"),
        ratio(e("bp_u18"), e("pop_u18")).alias("cpr"),
        ratio(e("rohh"), e("thh")).alias("prh"),
        e("rohh").alias("rhh"),
        e("med_rent").alias("mgr"),
        e("med_val").alias("mpv"),
        e("med_inc").alias("mhi"),
        ratio(rent_burdened(), e("rohh")).alias("rb"),
        ratio(e("as_pop"), e("tot_pop")).alias("pca"),
        ratio(e("bl_pop"), e("tot_pop")).alias("pcb"),
        ratio(e("wh_pop"), e("tot_pop")).alias("pcw"),
        ratio(e("his_pop"), e("tot_pop")).alias("pch"))


def clean_zone_names(census: DataFrame, year: int, tract_suffix: str) -> DataFrame:
    """Display names of the census zones of one year."""
    return (census.filter(F.col("year") == year)
            .select("geography", "geoid", "name").distinct()
            .select("geography", "geoid",
                    clean_census_name(F.col("geography"), F.col("name"), tract_suffix).alias("name")))
