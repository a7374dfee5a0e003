"""Dashboard measures: filings per zone, rates, rolling averages and classes.

Filing counts come from the located rows and the per-point match weights of
:mod:`docketgeo.operators.rollups`, so they count the wide located table
without building it.  Census figures come from the zone profile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketgeo.config import INDICATORS
from docketgeo.operators.layers import LOCATED_LAYERS

# Display kind of each dashboard metric.
METRIC_KINDS: dict[str, str] = {
    "pop": "count", "rhh": "count", "ef": "count",
    "mgr": "money", "mpv": "money", "mhi": "money",
}


def layer_of_key(key_col: str) -> str:
    """Located layer label whose download key is ``key_col``."""
    for spec in LOCATED_LAYERS:
        if spec.key_col == key_col:
            return spec.label
    raise ValueError(f"unknown layer key {key_col}")


def filings_by_zone(rows: DataFrame, weights: DataFrame, key_col: str,
                    start: dt.date | None, end: dt.date | None = None) -> DataFrame:
    """Located rows per zone of one layer within an inclusive date range; an
    open end keeps every later date.  Zones without filings are absent."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end))
    per_point = rows.filter(cond).groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n"))
    layer = layer_of_key(key_col)
    w = weights.filter((F.col("layer") == layer) & F.col("key").isNotNull())
    return (per_point.join(w, ["lon", "lat"])
            .groupBy(F.col("key").alias("id"))
            .agg(F.sum(F.col("n") * F.col("w")).cast("long").alias("ef")))


def filing_rate(profile_layer: DataFrame, filings: DataFrame, per: float = 1000.0) -> DataFrame:
    """Filings per ``per`` renter households for every profiled zone; zones
    without filings get 0, and a missing or zero denominator gives null."""
    return (profile_layer.select("id", "rhh").join(filings, "id", "left")
            .select("id", F.coalesce(F.col("ef"), F.lit(0)).cast("long").alias("ef"), "rhh")
            .withColumn("efr", F.try_divide(F.lit(per) * F.col("ef"), F.col("rhh")))
            .select("id", "ef", "rhh", "efr"))


def yearly_filings(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Located rows per layer, zone and year: ``layer``, ``key``, ``year`` and ``ef``."""
    per_point = rows.groupBy("lon", "lat", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    return (per_point.join(weights.filter(F.col("key").isNotNull()), ["lon", "lat"]).groupBy("layer", "key", "year")
            .agg(F.sum(F.col("n") * F.col("w")).cast("long").alias("ef")))


def yearly_rates(zones: DataFrame, filings: DataFrame, years: range, per: float = 1000.0) -> DataFrame:
    """Filings per ``per`` renter households of every zone (``layer``, ``id``, ``rhh``) in every year, also where there are none."""
    listed = zones.select("layer", "id", "rhh", F.explode(F.array(*map(F.lit, years))).alias("year"))
    return listed.join(filings, ["layer", "id", "year"], "left").select(
        "layer", "id", "year", F.coalesce("ef", F.lit(0)).cast("long").alias("ef"), "rhh",
        F.try_divide(F.lit(per) * F.coalesce("ef", F.lit(0)), F.col("rhh")).alias("efr"))


def daily_counts(rows: DataFrame, weights: DataFrame, key_col: str) -> DataFrame:
    """Located rows per zone and day."""
    per_point = rows.groupBy("lon", "lat", "date").agg(F.count(F.lit(1)).alias("n"))
    w = weights.filter((F.col("layer") == layer_of_key(key_col)) & F.col("key").isNotNull())
    return (per_point.join(w, ["lon", "lat"])
            .groupBy(F.col("key").alias("id"), F.col("date").alias("day"))
            .agg(F.sum(F.col("n") * F.col("w")).alias("c")))


def rolling_daily_average(daily: DataFrame, cutoff: dt.date, spans=(7, 30)) -> DataFrame:
    """Trailing means of daily filings per zone, empty days counting as zero.

    Each zone gets a day spine from its first filing to the cut-off; a range
    window over the day number sums the trailing span.  A zone's partition
    holds one row per calendar day, so its size is bounded by the period.
    """
    first = daily.groupBy("id").agg(F.min("day").alias("first"))
    spine = first.select("id", F.explode(F.sequence(F.col("first"), F.lit(cutoff))).alias("day"))
    filled = (spine.join(daily, ["id", "day"], "left")
              .withColumn("c", F.coalesce(F.col("c"), F.lit(0)))
              .withColumn("dn", F.unix_date("day")))
    out = filled
    for span in spans:
        win = Window.partitionBy("id").orderBy("dn").rangeBetween(1 - span, 0)
        out = out.withColumn(f"avg{span}", F.sum("c").over(win) / F.lit(float(span)))
    return out.select("id", "day", *[f"avg{span}" for span in spans])


def unpivot_metrics(profile: DataFrame, metrics=INDICATORS, drop_null: bool = True) -> DataFrame:
    """(layer, id, metric, value) rows of a zone profile."""
    long = profile.select("layer", "id", *[F.col(m).cast("double") for m in metrics]).unpivot(
        ["layer", "id"], list(metrics), "metric", "value")
    return long.filter(F.col("value").isNotNull()) if drop_null else long


def class_bounds(long: DataFrame, lo_q: float = 0.01, hi_q: float = 0.99,
                 exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Robust bounds per layer and metric; the rent-burden share uses its
    minimum and maximum.  Exact bounds interpolate linearly between order
    statistics; approximate ones come from mergeable quantile sketches."""
    if exact:
        lo = F.percentile("value", lo_q)
        hi = F.percentile("value", hi_q)
    else:
        lo = F.percentile_approx("value", lo_q, accuracy)
        hi = F.percentile_approx("value", hi_q, accuracy)
    is_rb = F.col("metric") == "rb"
    return (long.groupBy("layer", "metric")
            .agg(F.count(F.lit(1)).alias("n"), lo.alias("q_lo"), hi.alias("q_hi"),
                 F.min("value").alias("v_min"), F.max("value").alias("v_max"))
            .select("layer", "metric", "n",
                    F.when(is_rb, F.col("v_min")).otherwise(F.col("q_lo")).cast("double").alias("lo"),
                    F.when(is_rb, F.col("v_max")).otherwise(F.col("q_hi")).cast("double").alias("hi")))


def choropleth_classes(long: DataFrame, bounds: DataFrame, amount: int = 5) -> DataFrame:
    """Equal-width class of each value between its group's bounds, clamped."""
    v = F.least(F.greatest(F.col("value"), F.col("lo")), F.col("hi"))
    raw = F.floor(F.lit(float(amount)) * (v - F.col("lo")) / (F.col("hi") - F.col("lo"))).cast("int") + 1
    cls = (F.when(F.col("hi") == F.col("lo"), F.lit(1))
           .otherwise(F.least(F.lit(amount), raw)))
    return (long.join(F.broadcast(bounds.drop("n")), ["layer", "metric"])
            .select("layer", "id", "metric", "value", "lo", "hi", cls.alias("class")))


def zone_metrics(profile: DataFrame, rate: DataFrame, rate_layer: str,
                 excluded: tuple[tuple[str, str], ...] = (("county", "rb"),)) -> DataFrame:
    """Long table of zone, metric, value and display kind for the dashboard."""
    long = unpivot_metrics(profile, drop_null=False)
    rates = rate.select(F.lit(rate_layer).alias("layer"), "id",
                        F.col("ef").cast("double"), F.col("efr").cast("double")).unpivot(
        ["layer", "id"], ["ef", "efr"], "metric", "value")
    out = long.unionByName(rates)
    for layer, metric in excluded:
        out = out.filter(~((F.col("layer") == layer) & (F.col("metric") == metric)))
    kind = F.lit("ratio")
    for metric, k in METRIC_KINDS.items():
        kind = F.when(F.col("metric") == metric, F.lit(k)).otherwise(kind)
    return out.withColumn("kind", kind)


def top_rates(rate: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with the highest rate; ties by more filings, then id.

    A top-k report: Spark keeps the best ``k`` rows per task and merges
    them, so no full sort runs."""
    top = (rate.filter(F.col("efr").isNotNull())
           .orderBy(F.desc("efr"), F.desc("ef"), F.asc("id")).limit(k))
    win = Window.orderBy(F.desc("efr"), F.desc("ef"), F.asc("id"))
    return top.select(F.row_number().over(win).cast("int").alias("rank"), "id", "ef", "efr")


def hotspots(rows: DataFrame, weights: DataFrame, key_col: str, threshold: int) -> DataFrame:
    """Points shared by many filings, per zone: rows and distinct cases.

    Distinct cases are counted per point in two levels, and the zone key
    comes from the point's matches, so a point shared by a third of all rows
    is reduced map-side before any shuffle."""
    per_point = rows.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n_rows"))
    cases = (rows.select("lon", "lat", "case_number").distinct()
             .groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n_cases")))
    w = weights.filter((F.col("layer") == layer_of_key(key_col)) & F.col("key").isNotNull())
    return (per_point.join(cases, ["lon", "lat"]).filter(F.col("n_cases") >= threshold)
            .join(w, ["lon", "lat"])
            .groupBy(F.col("key").alias("id"), "lat", "lon")
            .agg(F.sum(F.col("n_rows") * F.col("w")).cast("long").alias("n"),
                 F.max("n_cases").cast("long").alias("n_cases")))
