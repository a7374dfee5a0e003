"""Stage one and the screening of geocodes: cases, claims and their points.

All operators are narrow transformations or single equi-joins; the filters
on cases reach the Parquet scan, and the claim filter turns the left join
into an inner one, so the optimizer is free to pick the join strategy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketgeo.config import EVICTION_PATTERN


def complete_months_only(as_of: dt.date | Column) -> Column:
    """Last day of the month before ``as_of``; later filings are incomplete."""
    day = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    return F.date_sub(F.trunc(day, "month"), 1)


def filter_cases(cases: DataFrame, district: str | None, case_type: str,
                 start: dt.date, as_of: dt.date) -> DataFrame:
    """Cases of one district and type filed from ``start`` to the cut-off.

    District and type compare exactly, without trimming or case folding; a
    null filing date never lies in the period.  Without a district, cases of
    all districts count.
    """
    chosen = cases if district is None else cases.filter(F.col("district") == F.lit(district))
    return (chosen
            .filter((F.col("case_type") == F.lit(case_type))
                    & F.col("date_filed").between(F.lit(start), complete_months_only(as_of)))
            .select("case_id", "district", "date_filed", "date_closed", "status"))


def eviction_issue_filter(description: Column, pattern: str = EVICTION_PATTERN) -> Column:
    """Case-sensitive, unanchored match of the eviction pattern."""
    return description.rlike(pattern)


def filter_eviction_issues(issues: DataFrame, pattern: str = EVICTION_PATTERN) -> DataFrame:
    """Claims whose description marks an eviction; null descriptions drop."""
    return issues.filter(eviction_issue_filter(F.col("description"), pattern))


def join_issues(cases: DataFrame, issues: DataFrame, how: str = "left") -> DataFrame:
    """One row per case and claim; claim columns get their own names."""
    claims = issues.select(F.col("case_id").alias("_issue_case"), "issue_id",
                           "description", "disposition")
    return (cases.join(claims, cases["case_id"] == claims["_issue_case"], how)
            .select(F.col("case_id").alias("id"), "district", "date_filed", "date_closed",
                    "status", "issue_id", "description", "disposition"))


def extract_filings(cases: DataFrame, issues: DataFrame, district: str, case_type: str,
                    start: dt.date, as_of: dt.date,
                    pattern: str = EVICTION_PATTERN) -> DataFrame:
    """Eviction filings: selected cases times their matching claims.

    The claim filter is applied before the join so that only eviction claims
    are shuffled; the result equals filtering after the left join because a
    case without a matching claim is dropped either way.
    """
    selected = filter_cases(cases, district, case_type, start, as_of)
    return join_issues(selected, filter_eviction_issues(issues, pattern), "inner")


def pseudonymize_ids(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Replace a case id by the hex MD5 of its UTF-8 text.

    The hash is unsalted and sits beside exact coordinates, so the output is
    pseudonymous, not anonymous.
    """
    return df.withColumn(alias, F.md5(F.col(column).cast("binary"))).drop(column)


def join_geocodes(filings: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Every geocode of a filing's case; filings without one keep null points."""
    points = geocodes.select(F.col("case_ref"), "lat", "lon", "geo_accuracy")
    return filings.join(points, filings["id"] == points["case_ref"], "left").drop("case_ref")


def filings_with_geocodes(filings: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Extract rows joined to all their geocodes, case id replaced by its MD5."""
    joined = join_geocodes(filings, geocodes)
    return pseudonymize_ids(joined, "id", "case_number").select(
        "case_number", F.col("date_filed").alias("date"), "issue_id", "description",
        "lat", "lon", "geo_accuracy")


def usable(lat: Column, accuracy: Column, min_accuracy: float) -> Column:
    """A geocode is usable with a latitude and accuracy at or above the cut."""
    return lat.isNotNull() & (F.coalesce(accuracy >= F.lit(min_accuracy), F.lit(False)))


def filter_geocodes(df: DataFrame, min_accuracy: float) -> DataFrame:
    """Rows with a latitude and good accuracy; the longitude is not tested."""
    return df.filter(usable(F.col("lat"), F.col("geo_accuracy"), min_accuracy))


def usable_points(cases: DataFrame, issues: DataFrame, geocodes: DataFrame,
                  min_accuracy: float) -> DataFrame:
    """Selected cases times their eviction claims times their usable geocodes.

    The columns of ``cases`` and ``loaded_at`` of the claim, ``lon``, ``lat``
    and ``geocoded_at`` of the geocode, which has both coordinates.
    """
    claims = filter_eviction_issues(issues).select("case_id", "loaded_at")
    points = filter_geocodes(geocodes, min_accuracy).filter(F.col("lon").isNotNull()).select(
        F.col("case_ref").alias("case_id"), "lon", "lat", "geocoded_at")
    return cases.join(claims, "case_id").join(points, "case_id")


def geocode_quality(df: DataFrame, min_accuracy: float) -> DataFrame:
    """Missing and poor geocodes among joined filing rows, before screening.

    A row with a null latitude and a low accuracy counts in both columns, and
    the combined count is their sum.
    """
    n = F.count(F.lit(1))
    na = F.count_if(F.col("lat").isNull())
    bad = F.count_if(F.col("geo_accuracy") < F.lit(min_accuracy))
    agg = df.agg(n.alias("n"), na.alias("count_NA"), bad.alias("count_badAccuracy"))
    pct = lambda c: F.try_divide(F.lit(100.0) * F.col(c), F.col("n").cast("double"))
    return (agg.withColumn("count_combined", F.col("count_NA") + F.col("count_badAccuracy"))
            .select("count_NA", pct("count_NA").alias("percent_NA"),
                    "count_badAccuracy", pct("count_badAccuracy").alias("percent_badAccuracy"),
                    "count_combined", pct("count_combined").alias("percent_combined")))


def accuracy_histogram(geocodes: DataFrame, bins: int = 30, cutoff: float = 0.85) -> DataFrame:
    """Equal-width histogram of accuracy between its minimum and maximum.

    The bounds are two scalar subqueries over one partial aggregation; the
    counts are one grouped aggregation with map-side combine. Empty bins come
    from a generated range of ``bins`` rows and a left join.
    """
    values = geocodes.select(F.col("geo_accuracy").alias("x")).filter(F.col("x").isNotNull())
    lo_all = values.select(F.min("x")).scalar()
    hi_all = values.select(F.max("x")).scalar()
    width = (hi_all - lo_all) / F.lit(bins)

    def lower(b: Column) -> Column:
        return F.when(hi_all == lo_all, lo_all).otherwise(lo_all + (b - 1) * width)

    def upper(b: Column) -> Column:
        return F.when((hi_all == lo_all) | (b == bins), hi_all).otherwise(lo_all + b * width)

    guess = F.when(hi_all == lo_all, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.greatest(F.lit(1),
                F.floor((F.col("x") - lo_all) / width).cast("int") + 1)))
    # The guess is moved by one bin where rounding put x across a bound, so
    # that every row satisfies lo <= x < hi with the published bounds.
    binned = (values.withColumn("g", guess)
              .withColumn("bin", F.when(F.col("x") < lower(F.col("g")), F.col("g") - 1)
                          .when((F.col("x") >= upper(F.col("g"))) & (F.col("g") < bins),
                                F.col("g") + 1)
                          .otherwise(F.col("g")))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
    spark = geocodes.sparkSession
    frame = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
             .filter(lo_all.isNotNull() & ((hi_all > lo_all) | (F.col("bin") == 1))))
    b = F.col("bin")
    return (frame.join(binned, "bin", "left")
            .select(b.cast("int").alias("bin"), lower(b).alias("lo"), upper(b).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    (upper(b) <= F.lit(cutoff)).alias("below_cutoff")))


def add_year_month(df: DataFrame, column: str = "date") -> DataFrame:
    """Calendar year and month of the filing date."""
    return df.withColumns({"year": F.year(column), "month": F.month(column)})


def geocode_coverage_by_month(rows: DataFrame, min_accuracy: float) -> DataFrame:
    """Per filing month, joined filing rows and those with a usable geocode."""
    ok = usable(F.col("lat"), F.col("geo_accuracy"), min_accuracy)
    return (add_year_month(rows.filter(F.col("date").isNotNull()))
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(ok).alias("n_usable"))
            .withColumn("share", F.col("n_usable") / F.col("n_rows"))
            .select(F.col("year").cast("int"), F.col("month").cast("int"),
                    "n_rows", "n_usable", "share"))


def accuracy_quantiles(geocodes: DataFrame, probs=(0.05, 0.25, 0.5, 0.75, 0.95),
                       accuracy: int = 10000) -> DataFrame:
    """Approximate accuracy quantiles per geocoder, rank error below 1/accuracy.

    The quantile sketches are merged partially per task, so a geocoder that
    holds most rows never gathers them in one place.
    """
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    q = F.percentile_approx("geo_accuracy", list(probs), accuracy)
    return (geocodes.filter(F.col("geo_accuracy").isNotNull())
            .groupBy("geocoder")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("geocoder", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))
