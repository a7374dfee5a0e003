"""Stage three: census indicators, outlines and label points per zone.

Four census geographies are published from their own estimates; eight
custom layers get area-weighted figures from tracts.  The numbers and the
outlines are separate branches of one plan, joined on ``(layer, id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketgeo.config import INDICATORS, Settings
from docketgeo.functions.text import clean_census_name
from docketgeo.operators import census as CE
from docketgeo.operators import interpolate as IP
from docketgeo.operators import trapezoids as TZ
from docketgeo.operators import layers as LY
from docketgeo.operators import margins as MG
from docketgeo.operators import outlines as OL
from docketgeo.operators import overlay as OV
from docketgeo.operators import simplify as SI
from docketgeo.functions import geometry as G
from docketgeo.operators import spatial as SP
from docketgeo.session import cut_lineage, keep_small
from docketgeo.sources.tables import Tables


# Profile layer that matches each located layer.
PROFILE_LAYER_OF: dict[str, str] = {
    "county": "county", "precinct": "precinct", "tract": "tract", "zip": "zcta",
    "city": "place", "council": "council", "school": "school", "federal_house": "congress",
    "state_house": "state_house", "state_senate": "state_senate", "judicial": "judicial",
    "tribal": "tribal",
}


def acs_wide(tables: Tables, settings: Settings) -> DataFrame:
    return CE.acs_wide(tables.census, settings.acs_year, settings.acs_survey)


def source_tracts(tables: Tables, settings: Settings) -> DataFrame:
    """Tracts of the profiled vintage in degrees, persisted (small, reused)."""
    return keep_small(LY.in_degrees(LY.normalize_layer(tables.boundaries, LY.SOURCE_TRACTS,
                                                       settings)))


def interpolation_targets(tables: Tables, settings: Settings) -> DataFrame:
    """The eight interpolated layers in degrees, persisted."""
    return keep_small(LY.in_degrees(LY.normalize_boundary_layers(
        tables.boundaries, settings, LY.INTERPOLATED_LAYERS)))


def area_weights(tables: Tables, settings: Settings) -> DataFrame:
    tracts = keep_small(source_tracts(tables, settings))
    targets = keep_small(interpolation_targets(tables, settings))
    return IP.area_weights(tracts, targets, settings.cell_deg, settings.strip_m,
                           settings.min_weight, settings.broadcast_max_bytes)


def _weights_onto(zones: DataFrame, tables: Tables, settings: Settings, min_weight: float) -> DataFrame:
    """Share of each source tract in each of ``zones`` (``layer``, ``id``, ``geometry`` in degrees)."""
    targets = keep_small(zones.select("layer", "id", "geometry").withColumns(G.bbox(F.col("geometry"))))
    return IP.area_weights(source_tracts(tables, settings), targets, settings.cell_deg, settings.strip_m, min_weight,
                           settings.broadcast_max_bytes)


def profile_layer(zones: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Interpolated indicators of any layer that a caller brings.

    ``zones`` has ``layer``, ``id`` and ``geometry`` in degrees, with closed
    and oriented rings, and one row per zone.  Adds ``covered``, the share of
    the zone's area that source tracts cover; figures of zones that reach
    beyond the tracts lack what lies outside.
    """
    weights = cut_lineage(_weights_onto(zones, tables, settings, settings.min_weight))
    area = F.sum(G.area_m2(F.col("geometry")))
    tract_area = (source_tracts(tables, settings).dropDuplicates(["id", "geometry"])
                  .groupBy(F.col("id").alias("tract_id")).agg(area.alias("tract_area")))
    inside = weights.join(tract_area, "tract_id").groupBy("layer", "target_id").agg(F.sum(F.col("weight") * F.col("tract_area")).alias("inside"))
    covered = (zones.select("layer", F.col("id").alias("target_id"), G.area_m2(F.col("geometry")).alias("whole"))
               .join(inside, ["layer", "target_id"]).select("layer", "target_id", (F.col("inside") / F.col("whole")).alias("covered")))
    figures = IP.interpolate(IP.apportion(weights, tract_estimates(tables, settings)))
    return covered.join(figures, ["layer", "target_id"], "left").withColumnRenamed("target_id", "id")


def interpolation_accuracy(tables: Tables, settings: Settings, layers: tuple[str, ...] = ("place", "zcta"),
                           min_covered: float = 0.999) -> DataFrame:
    """Interpolated beside published indicators, for zones that tracts cover."""
    published = keep_small(direct_profile(tables, settings, layers))
    zones = keep_small(profile_outlines(tables, settings).join(published.select("layer", "id"), ["layer", "id"], "left_semi"))
    own = profile_layer(zones, tables, settings).filter(F.col("covered") >= min_covered)
    both = F.array(*(F.struct(F.lit(i).alias("indicator"), F.col(f"p.{i}").cast("double").alias("published"),
                              F.col(f"o.{i}").cast("double").alias("interpolated")) for i in INDICATORS))
    joined = own.alias("o").join(published.alias("p"), ["layer", "id"])
    return joined.select("layer", "id", F.inline(both)).withColumn("ratio", F.try_divide("interpolated", "published"))


def renters_in_current_tracts(tables: Tables, settings: Settings) -> DataFrame:
    """``id`` and ``rhh`` of the tracts that filings are placed in, carried over from the tracts of the survey.

    Renter households are split by area.  A tract is null where one of those
    it takes ground from has no estimate.
    """
    spec = next(s for s in LY.LOCATED_LAYERS if s.label == "tract")
    current = LY.in_degrees(LY.normalize_layer(tables.boundaries, spec, settings)).filter(F.col("id").isNotNull())
    renters = tract_estimates(tables, settings).select(F.col("geoid").alias("tract_id"), F.col("rohhE").alias("renters"))
    carried = F.sum(F.col("weight") * F.col("renters"))
    return (_weights_onto(current, tables, settings, 1e-9).join(renters, "tract_id", "left").groupBy(F.col("target_id").alias("id"))
            .agg(F.when(F.count_if(F.col("renters").isNull()) == 0, carried).alias("rhh")))


def touching_tracts(tables: Tables, settings: Settings) -> DataFrame:
    """Pairs ``id``, ``other`` of current tracts that share at least one point; each pair comes in both directions."""
    spec = next(s for s in LY.LOCATED_LAYERS if s.label == "tract")
    tracts = keep_small(LY.in_degrees(LY.normalize_layer(tables.boundaries, spec, settings)).filter("id is not null"))
    names = tracts.select("zkey", "id")
    return (SP.zone_contacts(tracts, tracts, settings.cell_deg, settings.broadcast_max_bytes)
            .join(names.toDF("z_zkey", "id"), "z_zkey").join(names.toDF("a_zkey", "other"), "a_zkey")
            .select("id", "other").distinct())


def outline_pieces(tables: Tables, settings: Settings) -> DataFrame:
    """What each interpolated zone shares with each tract, as trapezoids."""
    return TZ.outline_pieces(source_tracts(tables, settings), interpolation_targets(tables, settings),
                             settings.cell_deg, settings.min_weight)


def tract_estimates(tables: Tables, settings: Settings) -> DataFrame:
    return acs_wide(tables, settings).filter(F.col("geography") == "tract")


def apportioned(tables: Tables, settings: Settings, weights: DataFrame | None = None) -> DataFrame:
    weights = area_weights(tables, settings) if weights is None else weights
    return IP.apportion(weights, tract_estimates(tables, settings))


def interpolated(tables: Tables, settings: Settings, compat: bool = False, weights: DataFrame | None = None) -> DataFrame:
    return IP.interpolate(apportioned(tables, settings, weights), compat=compat)


def _zones_of(tables: Tables, settings: Settings, source: str) -> DataFrame:
    spec = LY.LayerSpec(source, source, lambda s: F.col("geoid"), lambda s: F.col("namelsad"))
    return keep_small(LY.in_degrees(LY.normalize_layer(tables.boundaries, spec, settings)))


def county_touching(tables: Tables, settings: Settings,
                    layers: tuple[str, ...] = ("place", "zcta")) -> DataFrame:
    """Place and zip zones sharing at least one point with the study county."""
    county = _zones_of(tables, settings, "county").filter(F.col("id") == settings.county_geoid)
    zones = None
    for layer in layers:
        part = _zones_of(tables, settings, layer)
        zones = part if zones is None else zones.unionByName(part)
    return SP.zones_intersecting(keep_small(zones), county, settings.cell_deg,
                                 settings.broadcast_max_bytes)


def direct_profile(tables: Tables, settings: Settings,
                   layers: tuple[str, ...] = ("county", "tract", "place", "zcta")) -> DataFrame:
    """Indicators of the county, its tracts, and the places and zip areas
    that touch it (census-designated places left out), for ``layers``."""
    ind = CE.direct_indicators(acs_wide(tables, settings))
    touching = county_touching(tables, settings,
                               tuple(l for l in ("place", "zcta") if l in layers) or ("zcta",)).select(
        F.col("layer").alias("geography"), F.col("id"))
    tracts = (tables.boundaries.filter((F.col("layer") == "tract")
                                       & (F.col("vintage") == settings.tract_vintage_profiled))
              .select(F.lit("tract").alias("geography"), F.col("geoid").alias("id")))
    county = ind.filter((F.col("geography") == "county") & (F.col("id") == settings.county_geoid))
    tract = ind.join(tracts, ["geography", "id"], "left_semi")
    place = (ind.filter(~F.col("name").contains("CDP"))
             .join(touching.filter(F.col("geography") == "place"), ["geography", "id"], "left_semi"))
    zcta = ind.join(touching.filter(F.col("geography") == "zcta"), ["geography", "id"], "left_semi")
    parts = {"county": county, "tract": tract, "place": place, "zcta": zcta}
    out = None
    for layer in layers:
        out = parts[layer] if out is None else out.unionByName(parts[layer])
    return out.select(F.col("geography").alias("layer"), "id",
                      clean_census_name(F.col("geography"), F.col("name"),
                                        settings.tract_name_suffix).alias("name"),
                      *INDICATORS)


def interpolated_profile(tables: Tables, settings: Settings, compat: bool = False,
                         weights: DataFrame | None = None) -> DataFrame:
    # Features repeated under one id are one zone; it keeps one name.
    names = (LY.normalize_boundary_layers(tables.boundaries, settings, LY.INTERPOLATED_LAYERS)
             .groupBy("layer", F.col("id").alias("target_id")).agg(F.min("name").alias("name")))
    return (interpolated(tables, settings, compat, weights).join(names, ["layer", "target_id"])
            .select("layer", F.col("target_id").alias("id"), "name", *INDICATORS))


DIRECT = ("county", "tract", "place", "zcta")


def profile_zones(tables: Tables, settings: Settings, compat: bool = False,
                  layers: tuple[str, ...] | None = None, weights: DataFrame | None = None) -> DataFrame:
    """Indicators for every zone of the twelve profiled layers, or of the
    direct ``layers`` only (no interpolation runs then).  ``weights`` may give
    area weights that are computed already."""
    if layers is not None and all(l in DIRECT for l in layers):
        return direct_profile(tables, settings, layers)
    return direct_profile(tables, settings).unionByName(
        interpolated_profile(tables, settings, compat, weights))


def profile_margins(tables: Tables, settings: Settings) -> DataFrame:
    """Every indicator of every profiled zone with its margin of error."""
    weights = cut_lineage(area_weights(tables, settings))
    known = keep_small(MG.estimates_with_margins(tables.census, settings.acs_year, settings.acs_survey))
    carried = MG.interpolated_estimates(weights, known.filter("geography = 'tract'")).withColumnRenamed("target_id", "id")
    direct = known.withColumnsRenamed({"geography": "layer", "geoid": "id"})
    return MG.indicator_margins(profile_zones(tables, settings, weights=weights), direct.unionByName(carried))


def profile_outlines(tables: Tables, settings: Settings) -> DataFrame:
    """Outline in degrees of every profiled zone, one row per layer and id.

    Direct layers take their census outlines (tracts of the profiled
    vintage); interpolated layers take the target zones.  Features repeated
    under one id are merged into one multipolygon.
    """
    direct = None
    for layer, source in LY.DIRECT_LAYERS:
        rows = tables.boundaries.filter(F.col("layer") == source)
        if layer == "tract":
            rows = rows.filter(F.col("vintage") == settings.tract_vintage_profiled)
        part = LY.with_feature_key(rows).select("zkey", F.lit(layer).alias("layer"),
                                                F.col("geoid").alias("id"), "geometry", "srid")
        direct = part if direct is None else direct.unionByName(part)
    custom = LY.normalize_boundary_layers(tables.boundaries, settings, LY.INTERPOLATED_LAYERS)
    both = direct.unionByName(custom.select("zkey", "layer", "id", "geometry", "srid"))
    deg = LY.in_degrees(both.filter(F.col("id").isNotNull()))
    return OL.merge_features(deg)


def zone_bubbles(tables: Tables, settings: Settings, profile: DataFrame | None = None) -> DataFrame:
    """Label point of every profiled zone with its population and renter
    households."""
    prof = profile if profile is not None else profile_zones(tables, settings)
    outlines = profile_outlines(tables, settings)
    return OL.generate_bubbles(prof.select("layer", "id", "name", "pop", "rhh")
                               .join(outlines, ["layer", "id"], "inner"))


def overlay_fragments(tables: Tables, settings: Settings) -> DataFrame:
    """Kept boundary fragments of every tract and target intersection."""
    # a feature that comes twice would cut its own border
    tracts = source_tracts(tables, settings).dropDuplicates(["id", "geometry"])
    targets = interpolation_targets(tables, settings).dropDuplicates(["layer", "id", "geometry"])
    pairs = IP.bbox_pairs(tracts, targets, settings.cell_deg)
    return OV.overlay_fragments(tracts, targets, pairs, settings.cell_deg,
                                settings.broadcast_max_bytes)


def tract_target_overlay(tables: Tables, settings: Settings) -> DataFrame:
    """Intersection pieces with both sides' ids and names, the shared
    geometry in degrees and its spherical area."""
    frags = cut_lineage(overlay_fragments(tables, settings))
    tracts = source_tracts(tables, settings).select(F.col("id").alias("tract_id"),
                                                    F.col("name").alias("tract_name"))
    targets = interpolation_targets(tables, settings).select(
        "layer", F.col("id").alias("target_id"), F.col("name").alias("target_name"))
    return (OV.pieces(frags).join(tracts.dropDuplicates(["tract_id"]), "tract_id")
            .join(targets.dropDuplicates(["layer", "target_id"]), ["layer", "target_id"])
            .select("layer", "target_id", "target_name", "tract_id", "tract_name", "geometry",
                    G.area_m2(F.col("geometry")).alias("area_m2")))


def dissolved_targets(tables: Tables, settings: Settings) -> DataFrame:
    """Each target's pieces unioned: its outline clipped to the tracts."""
    frags = cut_lineage(overlay_fragments(tables, settings))
    targets = interpolation_targets(tables, settings).select(
        "layer", F.col("id").alias("target_id"), "name")
    return (OV.dissolve(frags).join(targets.dropDuplicates(["layer", "target_id"]),
                                    ["layer", "target_id"])
            .select("layer", "target_id", "name", "geometry",
                    G.area_m2(F.col("geometry")).alias("area_m2")))


def simplified_outlines(tables: Tables, settings: Settings, keep: float = 0.2) -> DataFrame:
    """Profiled outlines with about ``keep`` of each layer's vertices."""
    return SI.simplify_layer(profile_outlines(tables, settings), keep)
