"""Monthly filing counts of every county of a state in one run.

Each county has its own court, whose district is the county's name in upper
case, and its own county, precinct and school zones; all other layers are
shared.  Points are placed once in the zones of the whole state, and a
point's matches are then restricted to those that its county uses.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketgeo.config import Settings
from docketgeo.operators import filings as FL
from docketgeo.operators import layers as LY
from docketgeo.operators import rollups as RU
from docketgeo.operators import spatial as SP
from docketgeo.plans import locate as LC
from docketgeo.session import cut_lineage, keep_small
from docketgeo.sources.tables import Tables

COUNTY_LAYERS = ("county", "precinct", "school")
STATE_SPECS = tuple(replace(spec, keep=None) if spec.label in COUNTY_LAYERS else spec for spec in LY.LOCATED_LAYERS)


def monthly_counts(tables: Tables, settings: Settings) -> DataFrame:
    """Located rows per county, zone of every layer, year and month."""
    staged = LY.of_state(tables.boundaries, settings)
    counties = staged.filter("layer = 'county'").select(
        F.col("geoid").alias("county_id"), F.col("countyfp").alias("county_fp"),
        F.upper("name").alias("district")).distinct()
    cases = FL.filter_cases(tables.cases, None, settings.case_type, settings.start, settings.as_of)
    rows = cut_lineage(FL.usable_points(cases.join(counties, "district"), tables.issues, tables.geocodes,
                                        settings.min_accuracy)
                       .select("county_id", F.col("date_filed").alias("date"), "lon", "lat"))

    zones = LC.zones_in_degrees(tables, settings, STATE_SPECS)
    index = keep_small(SP.zone_index(zones, settings.cell_deg))
    classified = SP.classify_points(SP.distinct_points(rows), index, settings.cell_deg, settings.broadcast_max_bytes)
    sites = cut_lineage(RU.sites(classified))
    places = cut_lineage(sites.groupBy("zones").agg(F.min(F.struct("lon", "lat")).alias("place")))
    placed = cut_lineage(SP.classify_points(places.select("place.*"), index, settings.cell_deg,
                                            settings.broadcast_max_bytes))
    inside = (placed.filter("layer = 'county' and interior").select("lon", "lat", F.col("id").alias("county_id"))
              .distinct().join(counties, "county_id"))
    owners = LY.with_feature_key(staged).select("zkey", F.col("countyfp").alias("owner"))
    own = (F.when(F.col("layer") == "county", F.col("id") == F.col("county_id"))
           .when(F.col("layer") == "precinct", F.col("owner") == F.col("county_fp"))
           .when(F.col("layer") == "school", F.col("owner") == F.col("district"))
           .otherwise(True))
    matches = RU.zone_matches(placed, zones).join(owners, "zkey").join(inside, ["lon", "lat"]).filter(own)
    weights = RU.match_weights(matches, scope=("county_id",))
    return RU.monthly_counts_all_layers(rows, weights, scope=("county_id",), places=sites.join(places, "zones"))
