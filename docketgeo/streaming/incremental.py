"""Incremental refresh of the located filings table.

A stored version of the table is refreshed from the rows that changed since
its high-water mark instead of locating every filing again:

1. cases whose row, claims or geocodes carry a timestamp newer than the mark
   are the changed cases;
2. only those cases are extracted, screened and located (the spatial work
   runs on their points alone);
3. the new version is the old one without the changed cases plus their
   fresh rows, so changed cases replace their rows, cases that left the
   period or district disappear, and late claims and geocodes appear;
4. the version is written to its own folder and only then is the new mark
   appended to the marks table, which is the commit.  A run that stops
   before the commit leaves the previous version current, and the next run
   repeats the refresh from the same mark: nothing is lost or doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketgeo.config import Settings
from docketgeo.plans import locate as LC
from docketgeo.session import cut_lineage
from docketgeo.sources.tables import Tables

STORED_COLUMNS = ("case_number", "date", "lat", "lon", "tract_id", "zip_id", "council_id")
MARKS_SCHEMA = "version long, high_water timestamp_ntz, path string"


def as_of(tables: Tables, mark: dt.datetime | None) -> Tables:
    """The tables as they stood at ``mark``: rows changed later are absent."""
    if mark is None:
        return tables
    m = F.lit(mark).cast("timestamp_ntz")
    return Tables(cases=tables.cases.filter(F.col("updated_at") <= m),
                  issues=tables.issues.filter(F.col("loaded_at") <= m),
                  geocodes=tables.geocodes.filter(F.col("geocoded_at") <= m),
                  boundaries=tables.boundaries, census=tables.census)


def high_water(tables: Tables) -> DataFrame:
    """One row: the newest change timestamp over cases, claims and geocodes."""
    return (tables.cases.select(F.col("updated_at").alias("t"))
            .unionByName(tables.issues.select(F.col("loaded_at").alias("t")))
            .unionByName(tables.geocodes.select(F.col("geocoded_at").alias("t")))
            .agg(F.max("t").alias("t")))


def changed_cases(tables: Tables, mark: dt.datetime | None) -> DataFrame:
    """Ids of cases with a change after ``mark``, distinct, and the time ``t`` of their newest change.

    Without a mark no row is known yet, so all cases count as changed.
    """
    rows = (tables.cases.select(F.col("case_id").alias("id"), F.col("updated_at").alias("t"))
            .unionByName(tables.issues.select(F.col("case_id").alias("id"), F.col("loaded_at").alias("t")))
            .unionByName(tables.geocodes.select(F.col("case_ref").alias("id"), F.col("geocoded_at").alias("t"))))
    new = rows if mark is None else rows.filter(F.col("t") > F.lit(mark).cast("timestamp_ntz"))
    return new.groupBy("id").agg(F.max("t").alias("t"))


def located_rows(tables: Tables, settings: Settings, only: DataFrame | None = None) -> DataFrame:
    """Located filing rows, restricted to the case ids of ``only`` if given."""
    t = tables
    if only is not None:
        t = Tables(cases=tables.cases.join(only.withColumnRenamed("id", "case_id"), "case_id",
                                           "left_semi"),
                   issues=tables.issues.join(only.withColumnRenamed("id", "case_id"), "case_id",
                                             "left_semi"),
                   geocodes=tables.geocodes.join(only.withColumnRenamed("id", "case_ref"),
                                                 "case_ref", "left_semi"),
                   boundaries=tables.boundaries, census=tables.census)
    return LC.locate(t, settings).wide().select(*STORED_COLUMNS)


def read_marks(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(MARKS_SCHEMA).parquet(f"{store}/_marks")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], MARKS_SCHEMA)


def current_version(spark: SparkSession, store: str):
    """(version, high water, path) of the last committed version, or None."""
    row = read_marks(spark, store).orderBy(F.desc("version")).limit(1).collect()
    return (row[0]["version"], row[0]["high_water"], row[0]["path"]) if row else None


def _commit(spark: SparkSession, store: str, version: int, mark: dt.datetime, path: str) -> None:
    spark.createDataFrame([(version, mark, path)], MARKS_SCHEMA).write.mode("append").parquet(
        f"{store}/_marks")


def refresh(spark: SparkSession, tables: Tables, settings: Settings, store: str,
            snapshot: dt.datetime | None = None) -> DataFrame:
    """Bring the stored table up to date with ``tables`` and return it.

    With no committed version yet, the table is built in full from the
    tables as of ``snapshot`` (all rows when None).  Otherwise only the
    cases changed since the last mark are located again.
    """
    current = current_version(spark, store)
    if current is None:
        view = as_of(tables, snapshot)
        mark = high_water(view).first()["t"]
        version, path = 0, f"{store}/v=0"
        located_rows(view, settings).write.mode("overwrite").parquet(path)
    else:
        old_version, old_mark, old_path = current
        # written once: the new mark, the kept rows and the fresh ones all depend on it
        changed = cut_lineage(changed_cases(tables, old_mark))
        mark = changed.agg(F.max("t").alias("t")).first()["t"]
        if mark is None:
            return spark.read.parquet(old_path)
        changed = changed.withColumn("case_number", F.md5(F.col("id")))
        kept = spark.read.parquet(old_path).join(changed.select("case_number"), "case_number",
                                                  "left_anti")
        fresh = located_rows(tables, settings, only=changed.select("id"))
        version, path = old_version + 1, f"{store}/v={old_version + 1}"
        kept.select(*STORED_COLUMNS).unionByName(fresh).write.mode("overwrite").parquet(path)
    _commit(spark, store, version, mark, path)
    return spark.read.parquet(path)
