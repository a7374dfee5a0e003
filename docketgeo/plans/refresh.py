"""Publication and the full refresh: every output table and file of a run.

``refresh_all`` runs extraction, location and profiling over one set of
input tables and replaces the published outputs below one folder, all at
once when every one of them is written:

* ``extract`` — eviction filings (CSV);
* ``geocode_quality`` and ``outside_county`` — the screening report (CSV);
* ``located`` — located filings without a geometry column (CSV);
* ``download`` — monthly counts per zone of every layer, ordered (CSV);
* ``demographics`` and ``bubbles`` — one feature collection per layer.

The located zone matches are materialised once and every count reads
them; the profile is computed once and feeds both collections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketgeo.config import INDICATORS, Settings
from docketgeo.operators import filings as FL
from docketgeo.operators import rollups as RU
from docketgeo.operators import spatial as SP
from docketgeo.plans import locate as LC
from docketgeo.plans import profile as PF
from docketgeo.plans import statewide as SW
from docketgeo.session import cut_lineage, keep_small
from docketgeo.sources import files as IO
from docketgeo.sources.publication import Publication
from docketgeo.sources.tables import Tables


def publish_zone_files(tables: Tables, settings: Settings, folder: str,
                       prefix: str = "larkspur", profile: DataFrame | None = None,
                       outlines: DataFrame | None = None) -> dict[str, str]:
    """Write the demographics (simplified outline and indicators) and bubble
    (label point, population, renter households) collections of every
    layer.  Label points are placed on the full outlines, so they lie inside
    the zone itself."""
    prof = keep_small(profile if profile is not None else PF.profile_zones(tables, settings))
    shapes = outlines if outlines is not None else PF.simplified_outlines(tables, settings).select(
        "layer", "id", "geometry")
    demo = IO.finite_or_null(prof, list(INDICATORS)).join(shapes, ["layer", "id"], "inner")
    demo_rows = demo.select(IO.published_file(prefix, "demographics", F.col("layer")).alias("file"),
                            IO.polygon_features(demo, ["id", "name", *INDICATORS]).alias("feature"))
    bubbles = IO.finite_or_null(PF.zone_bubbles(tables, settings, prof), ["pop", "rhh"])
    bubble_rows = bubbles.select(IO.published_file(prefix, "bubble", F.col("layer")).alias("file"),
                                 IO.point_features(bubbles, ["id", "name", "pop", "rhh"]).alias("feature"))
    paths = {"demographics": f"{folder}/demographics", "bubbles": f"{folder}/bubbles"}
    IO.write_geojson(demo_rows, paths["demographics"])
    IO.write_geojson(bubble_rows, paths["bubbles"])
    return paths


def published_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Published collections read back as one zones table: layer, kind, id,
    name, the properties, and the outline or label point."""
    feats = IO.read_geojson(spark, f"{folder}/demographics").unionByName(
        IO.read_geojson(spark, f"{folder}/bubbles"))
    parsed = F.regexp_extract(F.col("file"), r"^[^_]+_(demographics|bubble)_(.+)$", 2)
    return feats.select(
        F.when(parsed == "zip", F.lit("zcta")).otherwise(parsed).alias("layer"),
        F.regexp_extract(F.col("file"), r"^[^_]+_(demographics|bubble)_", 1).alias("kind"),
        F.col("properties")["id"].alias("id"), F.col("properties")["name"].alias("name"),
        "properties", "geometry_type", "geometry", "lon", "lat")


def write_extract(tables: Tables, settings: Settings, folder: str) -> DataFrame:
    """Stage one: write the eviction filings to ``extract`` and return them."""
    extract = cut_lineage(LC.extract_filings(tables, settings))
    IO.write_csv(extract, f"{folder}/extract")
    return extract


def write_located(extract: DataFrame, tables: Tables, settings: Settings, folder: str) -> LC.Places:
    """Stage two: write the screening reports and the located filings, and return their places."""
    joined = cut_lineage(FL.filings_with_geocodes(extract, tables.geocodes).drop("issue_id", "description"))
    IO.write_csv(FL.geocode_quality(joined, settings.min_accuracy), f"{folder}/geocode_quality")
    rows = LC.screened(joined, settings)
    zones_deg = LC.zones_in_degrees(tables, settings)
    IO.write_csv(SP.county_screen_counts(rows, LC.study_area(zones_deg), settings.cell_deg,
                                         settings.broadcast_max_bytes), f"{folder}/outside_county")
    loc = LC.locate_places(rows, zones_deg, settings)
    IO.write_csv(loc.wide(), f"{folder}/located")
    return loc


def write_download(loc: LC.Places, folder: str) -> DataFrame:
    """Write the monthly counts of every layer to ``download`` in published order and return them."""
    counts = cut_lineage(RU.monthly_counts_all_layers(loc.counted(), loc.weights()))
    IO.write_csv(RU.order_download(counts), f"{folder}/download")
    return RU.order_download(counts)


def write_statewide_download(tables: Tables, settings: Settings, folder: str) -> DataFrame:
    """Write the monthly counts of every county of the state to ``statewide`` and return them."""
    counts = RU.order_download(cut_lineage(SW.monthly_counts(tables, settings)), scope=("county_id",))
    IO.write_csv(counts, f"{folder}/statewide")
    return counts


def write_profile(tables: Tables, settings: Settings, folder: str) -> DataFrame:
    """Stage three: publish outlines and label points of every profiled zone and return its indicators."""
    profile = cut_lineage(PF.profile_zones(tables, settings))
    publish_zone_files(tables, settings, folder, profile=profile)
    return profile


def refresh_all(spark: SparkSession, tables: Tables, settings: Settings, folder: str,
                prefix: str = "larkspur") -> DataFrame:
    """Run the three stages and replace every output below ``folder`` together.

    Returns the outputs read back from storage with their row counts.
    """
    with Publication(spark, folder) as run:
        extract = write_extract(tables, settings, run.aside)
        loc = write_located(extract, tables, settings, run.aside)
        write_download(loc, run.aside)
        published = publish_zone_files(tables, settings, run.aside, prefix)
    counts = None
    for name in ("extract", "geocode_quality", "outside_county", "located", "download", *published):
        path = f"{run.folder}/{name}"
        rows = IO.read_geojson(spark, path) if name in published else spark.read.options(**IO.CSV_OPTIONS, multiLine=True).csv(path)
        row = rows.agg(F.lit(name).alias("output"), F.lit(path).alias("path"), F.count(F.lit(1)).alias("rows"))
        counts = row if counts is None else counts.unionByName(row)
    return cut_lineage(counts)  # the files may be replaced before the counts are read
