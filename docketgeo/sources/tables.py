"""Readers for the court, geocode, boundary and census tables.

Each table is read with a declared schema, so types never depend on
inference; Catalyst prunes the columns a job does not use and pushes its
filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# Parts -> rings -> vertices; the first ring of a part is its shell.
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

SCHEMAS: dict[str, T.StructType] = {
    "court_cases": T.StructType([
        T.StructField("case_id", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("case_type", T.StringType()),
        T.StructField("date_filed", T.DateType()),
        T.StructField("date_closed", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]),
    "case_issues": T.StructType([
        T.StructField("issue_id", T.LongType()),
        T.StructField("case_id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("disposition", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "address_geocodes": T.StructType([
        T.StructField("case_ref", T.StringType()),
        T.StructField("address_line", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("geo_accuracy", T.DoubleType()),
        T.StructField("geocoder", T.StringType()),
        T.StructField("geocoded_at", T.TimestampNTZType()),
    ]),
    "boundary_zones": T.StructType([
        T.StructField("layer", T.StringType()),
        T.StructField("vintage", T.IntegerType()),
        T.StructField("statefp", T.StringType()),
        T.StructField("countyfp", T.StringType()),
        T.StructField("geoid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("namelsad", T.StringType()),
        T.StructField("district_code", T.StringType()),
        T.StructField("tribal_utm", T.DoubleType()),
        T.StructField("tribal_area", T.StringType()),
        T.StructField("geometry", GEOMETRY),
        T.StructField("srid", T.IntegerType()),
    ]),
    "census_estimates": T.StructType([
        T.StructField("geography", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("survey", T.StringType()),
        T.StructField("geoid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("moe", T.DoubleType()),
    ]),
}


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def stream_path(tables_dir: str, table: str) -> str:
    """Where a stream finds the files of a table, be it one file or a folder of them.

    A stream lists the folder it is given but takes no path of a single file;
    a pattern that only the table's own name matches serves both.
    """
    return f"{tables_dir.rstrip('/')}/{{{table}}}.parquet"


def clean_geocodes(df: DataFrame) -> DataFrame:
    """NaN coordinates and accuracies become null, so that a comparison such
    as ``accuracy >= 0.85`` never accepts them."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double"))
                           for c in ("lat", "lon", "geo_accuracy")})


def scan_table(spark: SparkSession, tables_dir: str, table: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema.

    NaN coordinates and accuracies are turned into nulls on ingest, so that a
    comparison such as ``accuracy >= 0.85`` never accepts them.
    """
    schema = SCHEMAS[table]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, table))
    if table == "address_geocodes":
        df = clean_geocodes(df)
    if columns is not None:
        df = df.select(*columns)
    return df


@dataclass(frozen=True)
class Tables:
    """The five input tables of a refresh."""

    cases: DataFrame
    issues: DataFrame
    geocodes: DataFrame
    boundaries: DataFrame
    census: DataFrame


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Lazily open all input tables of ``tables_dir``.

    The boundary and census tables are reference data of fixed size (they do
    not grow with filings); they are persisted so that the many layers and
    indicators read them from memory after the first scan.  The court and
    geocode tables are scanned by each plan with its own pruned columns and
    pushed filters.
    """
    return Tables(
        cases=scan_table(spark, tables_dir, "court_cases"),
        issues=scan_table(spark, tables_dir, "case_issues"),
        geocodes=scan_table(spark, tables_dir, "address_geocodes"),
        boundaries=scan_table(spark, tables_dir, "boundary_zones").persist(StorageLevel.MEMORY_AND_DISK),
        census=scan_table(spark, tables_dir, "census_estimates").persist(StorageLevel.MEMORY_AND_DISK),
    )
