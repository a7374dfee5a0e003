"""Outputs kept current while claims or geocodes arrive as a stream.

Geocodes and claims land as files in a folder; cases and boundaries are
static.  Late rows are never dropped: no watermark discards anything,
because every output here is exact over all rows that ever arrived.

* The eviction extract is a stream-static join appended to a file sink;
  the checkpoint and the sink's own log make a restart neither lose nor
  repeat rows.
* Geocode quality and monthly counts are additive over geocode rows (per
  case for quality).  Each micro-batch writes its partial sums to a folder
  named after its batch id, overwriting it, so a batch replayed after a
  failure replaces its own output instead of adding to it.  The current
  result sums the partials, a small grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketgeo.config import Settings
from docketgeo.operators import filings as FL
from docketgeo.operators import rollups as RU
from docketgeo.plans import locate as LC
from docketgeo.sources.tables import SCHEMAS, Tables, clean_geocodes


def read_stream(spark: SparkSession, source: str, table: str,
                files_per_trigger: int | None = None, glob: str | None = None):
    """A streaming read of the files of folder ``source`` (those matching
    ``glob`` when given) with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    df = reader.parquet(source)
    return clean_geocodes(df) if table == "address_geocodes" else df


def _run(writer, until_done: bool = True):
    query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    query.awaitTermination()
    return query


def stream_eviction_extract(spark: SparkSession, claims_source: str, tables: Tables,
                            settings: Settings, sink: str, checkpoint: str,
                            files_per_trigger: int | None = None,
                            glob: str | None = None) -> DataFrame:
    """Append the eviction extract as claims arrive; return the sink's rows.

    The selected cases are a static table joined to every micro-batch, so a
    claim loaded years after its case was filed still finds it.
    """
    claims = read_stream(spark, claims_source, "case_issues", files_per_trigger, glob)
    cases = FL.filter_cases(tables.cases, settings.district, settings.case_type,
                            settings.start, settings.as_of)
    extract = FL.join_issues(cases, FL.filter_eviction_issues(claims), "inner")
    _run(extract.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink))
    return spark.read.schema(extract.schema).parquet(sink)  # without claims the sink has no file to tell its columns


def _foreach_partial(partial_fn, state: str):
    """A foreachBatch function writing ``partial_fn(batch)`` to the batch's
    own folder, replaced when the batch is replayed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        partial_fn(batch).write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
    return write


def stream_partials(spark: SparkSession, source: str, table: str, partial_fn,
                    state: str, checkpoint: str, files_per_trigger: int | None = None,
                    glob: str | None = None) -> None:
    """Run a stream whose micro-batches each write additive partial sums."""
    rows = read_stream(spark, source, table, files_per_trigger, glob)
    _run(rows.writeStream.foreachBatch(_foreach_partial(partial_fn, state))
         .option("checkpointLocation", checkpoint))


def read_partials(spark: SparkSession, state: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(state)
    except Exception as exc:  # no batch has written yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


# -- geocode quality --------------------------------------------------------------

def quality_partial(extract_cases: DataFrame, min_accuracy: float):
    """Per case of the extract: geocode rows, those without a latitude and
    those with low accuracy, in one micro-batch."""
    def partial(batch: DataFrame) -> DataFrame:
        g = batch.join(extract_cases, batch["case_ref"] == extract_cases["id"], "left_semi")
        return g.groupBy(F.col("case_ref").alias("id")).agg(
            F.count(F.lit(1)).alias("n_geo"),
            F.count_if(F.col("lat").isNull()).alias("n_na"),
            F.count_if(F.col("geo_accuracy") < F.lit(min_accuracy)).alias("n_bad"))
    return partial


QUALITY_PARTIAL_SCHEMA = "id string, n_geo long, n_na long, n_bad long"


def current_quality(spark: SparkSession, extract: DataFrame, state: str) -> DataFrame:
    """The quality report over all geocodes that have arrived.

    A filing row of a case with geocodes stands for one joined row per
    geocode; one without stands for a single row with a null latitude.
    """
    per_case = (read_partials(spark, state, QUALITY_PARTIAL_SCHEMA).groupBy("id")
                .agg(F.sum("n_geo").alias("n_geo"), F.sum("n_na").alias("n_na"),
                     F.sum("n_bad").alias("n_bad")))
    issues = extract.groupBy("id").agg(F.count(F.lit(1)).alias("k"))
    joined = issues.join(per_case, "id", "left")
    has = F.col("n_geo").isNotNull()
    n = F.sum(F.col("k") * F.when(has, F.col("n_geo")).otherwise(1))
    na = F.sum(F.col("k") * F.when(has, F.col("n_na")).otherwise(1))
    bad = F.sum(F.col("k") * F.when(has, F.col("n_bad")).otherwise(0))
    totals = joined.agg(F.coalesce(n, F.lit(0)).alias("n"),
                        F.coalesce(na, F.lit(0)).alias("count_NA"),
                        F.coalesce(bad, F.lit(0)).alias("count_badAccuracy"))
    pct = lambda c: F.try_divide(F.lit(100.0) * F.col(c), F.col("n").cast("double"))
    return (totals.withColumn("count_combined", F.col("count_NA") + F.col("count_badAccuracy"))
            .select(F.col("count_NA").cast("long"), pct("count_NA").alias("percent_NA"),
                    F.col("count_badAccuracy").cast("long"),
                    pct("count_badAccuracy").alias("percent_badAccuracy"),
                    F.col("count_combined").cast("long"),
                    pct("count_combined").alias("percent_combined")))


# -- monthly counts per zone -------------------------------------------------------

def monthly_partial(filings: DataFrame, zones_deg: DataFrame, settings: Settings):
    """Located filing rows per layer key, year and month in one micro-batch
    of geocodes.  The zones are static and persisted, so each batch only
    locates its own distinct points."""
    def partial(batch: DataFrame) -> DataFrame:
        rows = LC.screened(FL.filings_with_geocodes(filings, batch), settings)
        loc = LC.locate_rows(rows, zones_deg, settings, materialize=False)
        return RU.monthly_counts_all_layers(loc.rows, loc.weights())
    return partial


MONTHLY_PARTIAL_SCHEMA = "NAME string, Geography string, layer_rank int, year int, month int, tot_evic long"


def current_monthly_counts(spark: SparkSession, state: str) -> DataFrame:
    sums = (read_partials(spark, state, MONTHLY_PARTIAL_SCHEMA)
            .groupBy("NAME", "Geography", "layer_rank", "year", "month")
            .agg(F.sum("tot_evic").cast("long").alias("tot_evic")))
    return RU.order_download(sums)
