"""Stages one and two: extract eviction filings and place them in zones.

The plan joins filings to all their geocodes, screens them, keeps the rows
strictly inside the study county and assigns every boundary layer.  All
spatial work runs on distinct coordinates; the table of their zone matches
is the one intermediate that is materialised, because every published count
reads it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketgeo.config import Settings
from docketgeo.operators import filings as FL
from docketgeo.operators import layers as LY
from docketgeo.operators import release as RE
from docketgeo.operators import rollups as RU
from docketgeo.operators import spatial as SP
from docketgeo.session import cut_lineage, keep_small
from docketgeo.sources.tables import Tables


def extract_filings(tables: Tables, settings: Settings) -> DataFrame:
    """Stage one: small-claims cases of the period with eviction claims."""
    return FL.extract_filings(tables.cases, tables.issues, settings.district,
                              settings.case_type, settings.start, settings.as_of)


def filings_with_geocodes(tables: Tables, settings: Settings) -> DataFrame:
    return FL.filings_with_geocodes(extract_filings(tables, settings), tables.geocodes)


def screened(rows: DataFrame, settings: Settings) -> DataFrame:
    """Rows with both coordinates and a usable accuracy."""
    return FL.filter_geocodes(rows, settings.min_accuracy).filter(F.col("lon").isNotNull())


def zones_in_degrees(tables: Tables, settings: Settings, specs=LY.LOCATED_LAYERS) -> DataFrame:
    """The located layers in degrees, persisted: the index and the zone
    attributes read the same rows, so each feature keeps one ``zkey``."""
    return keep_small(LY.in_degrees(LY.normalize_boundary_layers(tables.boundaries, settings, specs)))


def study_area(zones_deg: DataFrame) -> DataFrame:
    return zones_deg.filter(F.col("layer") == "county")


@dataclass
class Location:
    """Intermediate tables of stage two."""

    rows: DataFrame        # screened filing rows; those outside the county have no matches
    matches: DataFrame     # distinct inside point x matching zone, with attributes
    zones: DataFrame       # the located layers in degrees

    def weights(self) -> DataFrame:
        return RU.match_weights(self.matches)

    def wide(self) -> DataFrame:
        """The located filings table: one row per filing row and combination
        of zone matches."""
        wide = RU.located_wide(self.matches)
        cols = ["case_number", "date", "lat", "lon", *LY.located_columns()]
        return self.rows.join(wide, ["lon", "lat"], "inner").select(*cols)


@dataclass
class Places:
    """Located rows, each with its place: all points that lie in the same zones.

    The layers' boundaries bound the number of places, however many points
    there are.  One point of each place stands for it.
    """

    rows: DataFrame        # screened filing rows inside the county, with ``place``, the point that stands for theirs
    matches: DataFrame     # the zones of every place, with attributes

    def counted(self) -> DataFrame:
        """The rows' dates at the points that stand for their places."""
        return self.rows.select("date", "place.lon", "place.lat")

    def weights(self) -> DataFrame:
        return RU.match_weights(self.matches)

    def wide(self) -> DataFrame:
        """The located filings table, as by :meth:`Location.wide`."""
        wide = RU.located_wide(self.matches).withColumn("place", F.struct("lon", "lat")).drop("lon", "lat")
        return self.rows.join(wide, "place").select("case_number", "date", "lat", "lon", *LY.located_columns())


def classified_points(points: DataFrame, zones_deg: DataFrame, settings: Settings) -> DataFrame:
    """Zones of distinct points strictly inside the study area.

    The study area is tested first, so other points never meet the remaining layers.
    """
    index = keep_small(SP.zone_index(zones_deg, settings.cell_deg))
    inside = (SP.classify_points(points, study_area(index), settings.cell_deg, settings.broadcast_max_bytes)
              .filter("interior").select("lon", "lat").distinct())
    return SP.classify_points(inside, index, settings.cell_deg, settings.broadcast_max_bytes)


def point_matches(points: DataFrame, zones_deg: DataFrame, settings: Settings) -> DataFrame:
    """Zone matches of distinct points strictly inside the study area, with attributes."""
    return RU.zone_matches(classified_points(points, zones_deg, settings), zones_deg)


def locate_places(rows: DataFrame, zones_deg: DataFrame, settings: Settings) -> Places:
    """Zone assignment of screened filing rows by place, for tables and counts of all layers.

    ``rows`` are read twice, so they should come from a table.
    """
    zones = F.array_sort(F.collect_list(F.struct("layer", "id", "zkey"))).alias("zones")
    sites = cut_lineage(classified_points(SP.distinct_points(rows), zones_deg, settings).groupBy("lon", "lat").agg(zones))
    places = cut_lineage(sites.groupBy("zones").agg(F.min(F.struct("lon", "lat")).alias("place")))
    placed = cut_lineage(rows.join(sites.join(places, "zones").drop("zones"), ["lon", "lat"])
                         .select("case_number", "date", "lat", "lon", "place"))
    return Places(placed, cut_lineage(RU.zone_matches(places.select("place.*", F.inline("zones")), zones_deg)))


def locate(tables: Tables, settings: Settings, materialize: bool = True) -> Location:
    """Stage two up to the zone assignment."""
    rows = screened(filings_with_geocodes(tables, settings), settings)
    return locate_rows(rows, zones_in_degrees(tables, settings), settings, materialize)


def locate_rows(rows: DataFrame, zones_deg: DataFrame, settings: Settings,
                materialize: bool = True, written: bool = False) -> Location:
    """Zone assignment of screened filing rows (``case_number, date, lat,
    lon``): the spatial work runs once per distinct point.  ``written`` rows
    are read from a table and need not be written again."""
    if materialize and not written:  # read by the spatial work and again by every count
        rows = cut_lineage(rows)
    matches = point_matches(SP.distinct_points(rows), zones_deg, settings)
    if materialize:
        matches = cut_lineage(matches)
    return Location(rows=rows, matches=matches, zones=zones_deg)


def cases_by_area(tables: Tables, settings: Settings) -> DataFrame:
    """One row per located case: ``status``, the ``month`` and ``year`` it was filed in, and the ``tract``,
    ``zip`` and ``county`` of its best geocode, the lowest id where several areas meet."""
    cases = extract_filings(tables, settings).select("id", "date_filed", "status").distinct()
    points = screened(tables.geocodes, settings).select(F.col("case_ref").alias("id"), "lat", "lon", "geo_accuracy", "geocoded_at")
    rows = cut_lineage(cases.join(points, "id"))
    matches = locate_rows(rows, zones_in_degrees(tables, settings), settings, written=True).matches
    areas = matches.groupBy("lon", "lat").agg(*(F.min(F.when(F.col("layer") == a, F.col("id"))).alias(a) for a in ("tract", "zip", "county")))
    best = RE.best_points(rows.join(areas, ["lon", "lat"], "left_semi"))
    return (rows.select("id", "date_filed", "status").distinct().join(best, "id").join(areas, ["lon", "lat"])
            .select("status", F.date_format("date_filed", "yyyy-MM").alias("month"), F.date_format("date_filed", "yyyy").alias("year"),
                    "tract", "zip", "county"))
