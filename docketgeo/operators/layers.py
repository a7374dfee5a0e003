"""Boundary layers: selection, normalisation, reference systems and areas.

The staged ``boundary_zones`` table holds every source layer with its own
attribute names.  A :class:`LayerSpec` maps one source layer onto the uniform
zones schema (layer, id, name, extras, geometry, srid, bounding box); the
twelve default specs are the layers filings are placed in.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketgeo.config import Settings
from docketgeo.functions import geometry as G
from docketgeo.functions import text as X

ColumnRule = Callable[[Settings], Column]


@dataclass(frozen=True)
class LayerSpec:
    """How one source layer becomes a zones layer and its located columns."""

    label: str
    source: str
    id: ColumnRule
    name: ColumnRule
    keep: ColumnRule | None = None
    # Located-table column for the zone name (None: not published) and id.
    name_col: str | None = None
    id_col: str | None = None
    # Extra located columns: column name -> rule over the source row.
    extras: dict[str, ColumnRule] = field(default_factory=dict)
    # The column whose value keys the monthly download.
    key_col: str = ""


def _c(name: str) -> ColumnRule:
    return lambda s: F.col(name)


LOCATED_LAYERS: tuple[LayerSpec, ...] = (
    LayerSpec("county", "county", _c("geoid"), _c("namelsad"),
              keep=lambda s: F.col("geoid") == F.lit(s.county_geoid),
              name_col="county", id_col="county_id", key_col="county_id"),
    LayerSpec("precinct", "precinct", _c("geoid"), _c("namelsad"),
              keep=lambda s: F.col("countyfp") == F.lit(s.county_fp),
              name_col="precinct", id_col="precinct_id", key_col="precinct_id"),
    LayerSpec("tract", "tract", _c("geoid"), _c("namelsad"),
              keep=lambda s: F.col("vintage") == F.lit(s.tract_vintage_located),
              name_col="tract", id_col="tract_id", key_col="tract_id"),
    LayerSpec("zip", "zcta", _c("geoid"), lambda s: F.lit(None).cast("string"),
              id_col="zip_id", key_col="zip_id"),
    LayerSpec("city", "place", _c("geoid"), _c("name"),
              name_col="city", id_col="city_id", key_col="city",
              extras={"municipal_designation": lambda s: X.municipal_designation(F.col("namelsad"))}),
    LayerSpec("council", "council", _c("district_code"),
              lambda s: F.concat(F.lit("City Council "), F.col("name")),
              name_col="council", id_col="council_id", key_col="council_id"),
    LayerSpec("school", "school", _c("district_code"), _c("name"),
              keep=lambda s: F.col("countyfp") == F.lit(s.school_county),
              name_col="school", id_col="school_id", key_col="school_id"),
    LayerSpec("federal_house", "congress", _c("geoid"), _c("namelsad"),
              name_col="federal_house", id_col="federal_house_id", key_col="federal_house_id"),
    LayerSpec("state_house", "state_house", _c("geoid"), _c("namelsad"),
              name_col="state_house", id_col="state_house_id", key_col="state_house_id"),
    LayerSpec("state_senate", "state_senate", _c("geoid"), _c("namelsad"),
              name_col="state_senate", id_col="state_senate_id", key_col="state_senate_id"),
    LayerSpec("judicial", "judicial", _c("district_code"),
              lambda s: F.concat(F.lit("Judicial District "), F.col("district_code")),
              name_col="judicial", id_col="judicial_id", key_col="judicial_id"),
    LayerSpec("tribal", "tribal", lambda s: X.integer_text(F.col("tribal_utm")), _c("name"),
              keep=lambda s: F.col("name").isNotNull(),
              name_col="tribal_nation", id_col="tribal_id", key_col="tribal_id",
              extras={"tribal": lambda s: X.clean_area_name(F.col("tribal_area"))}),
)

EXTRA_COLUMNS: tuple[str, ...] = tuple(
    dict.fromkeys(c for spec in LOCATED_LAYERS for c in spec.extras))


def zone_key(spec: LayerSpec) -> str:
    """'id' or 'name': which zones column holds the download key."""
    return "name" if spec.key_col == spec.name_col else "id"


def located_columns(specs=LOCATED_LAYERS) -> list[str]:
    """Zone columns of the located table, in layer order."""
    cols: list[str] = []
    for spec in specs:
        if spec.name_col and spec.key_col == spec.name_col:
            cols.append(spec.name_col)
            cols.extend(spec.extras)
            cols.append(spec.id_col)
            continue
        if spec.name_col:
            cols.append(spec.name_col)
        cols.extend(spec.extras)
        if spec.id_col:
            cols.append(spec.id_col)
    return cols


def zone_id_any() -> Column:
    """A zone's own identifier in the staged table: geoid, else district code,
    else the tribal number as integer text."""
    return F.coalesce(F.col("geoid"), F.col("district_code"), X.integer_text(F.col("tribal_utm")))


def with_feature_key(rows: DataFrame) -> DataFrame:
    """Add ``zkey``, a key per staged feature: a hash of the whole source
    row and the row's number among identical copies.

    Features that share an id, or even every column, stay apart; the key is
    deterministic up to swapping identical copies, so every plan derived
    from the same rows agrees on it and persisted indexes are reused across
    jobs.  The window groups only identical rows, so no group is large.
    """
    h = F.xxhash64(*[F.col(c) for c in rows.columns])
    copies = Window.partitionBy("_h").orderBy("_h")
    return (rows.withColumn("_h", h)
            .withColumn("zkey", F.xxhash64(F.col("_h"), F.row_number().over(copies)))
            .drop("_h"))


def of_state(boundaries: DataFrame, settings: Settings) -> DataFrame:
    """Staged features of the state that a run is about."""
    return boundaries.filter(F.col("statefp") == F.lit(settings.state))


def normalize_layer(boundaries: DataFrame, spec: LayerSpec, settings: Settings) -> DataFrame:
    """One source layer as rows of the uniform zones schema."""
    rows = of_state(boundaries, settings).filter(F.col("layer") == F.lit(spec.source))
    if spec.keep is not None:
        rows = rows.filter(spec.keep(settings))
    extras = {c: rule(settings).cast("string") for c, rule in spec.extras.items()}
    rows = with_feature_key(rows)
    return rows.select(
        "zkey",
        F.lit(spec.label).alias("layer"),
        spec.id(settings).cast("string").alias("id"),
        spec.name(settings).cast("string").alias("name"),
        *[extras.get(c, F.lit(None).cast("string")).alias(c) for c in EXTRA_COLUMNS],
        "geometry", "srid",
        *[v.alias(k) for k, v in G.bbox(F.col("geometry")).items()])


def normalize_boundary_layers(boundaries: DataFrame, settings: Settings,
                              specs=LOCATED_LAYERS) -> DataFrame:
    """All located layers as one zones table; the bounding box stays in the
    layer's own units, the geometry as delivered.

    When every spec reads a different source layer, all of them come from
    one scan with one projection (each column a CASE over the source layer);
    otherwise the layers are normalised one by one and stacked.
    """
    sources = [spec.source for spec in specs]
    if len(set(sources)) != len(sources):
        out = None
        for spec in specs:
            part = normalize_layer(boundaries, spec, settings)
            out = part if out is None else out.unionByName(part)
        return out
    src = F.col("layer")

    def case(rule_of) -> Column:
        expr = None
        for spec in specs:
            value = rule_of(spec)
            if value is None:
                continue
            expr = F.when(src == spec.source, value) if expr is None else expr.when(src == spec.source, value)
        return expr if expr is not None else F.lit(None)

    keep = None
    for spec in specs:
        cond = (src == spec.source) & (spec.keep(settings) if spec.keep is not None else F.lit(True))
        keep = cond if keep is None else keep | cond
    rows = with_feature_key(of_state(boundaries, settings).filter(src.isin(sources)).filter(keep))
    extras = {c: case(lambda spec, c=c: spec.extras[c](settings).cast("string") if c in spec.extras else None)
              .cast("string") for c in EXTRA_COLUMNS}
    return rows.select(
        "zkey",
        case(lambda spec: F.lit(spec.label)).alias("layer"),
        case(lambda spec: spec.id(settings).cast("string")).cast("string").alias("id"),
        case(lambda spec: spec.name(settings).cast("string")).cast("string").alias("name"),
        *[extras[c].alias(c) for c in EXTRA_COLUMNS],
        "geometry", "srid",
        *[v.alias(k) for k, v in G.bbox(F.col("geometry")).items()])


def in_degrees(zones: DataFrame) -> DataFrame:
    """Zones with geometry in degrees, rings closed, deduplicated and oriented,
    the bounding box recomputed in degrees, and a ``zkey`` per feature.

    Ids may repeat within a layer (two features under one id); the spatial
    index keys each feature's rings by ``zkey`` so that such features are
    tested separately and each contributes its own match.
    """
    g = G.clean_geometry(G.to_degrees(F.col("geometry"), F.col("srid")))
    if "zkey" not in zones.columns:
        zones = zones.withColumn("zkey", F.xxhash64("layer", "id", "geometry", "srid"))
    out = zones.withColumn("geometry", g).withColumn("srid", F.lit(4269))
    return out.withColumns(G.bbox(F.col("geometry")))


def zones_in_common_crs(boundaries: DataFrame) -> DataFrame:
    """Every vertex of every zone in degrees on EPSG:4269, positions kept."""
    deg = boundaries.select("layer", zone_id_any().alias("zone"),
                            G.to_degrees(F.col("geometry"), F.col("srid")).alias("g"))
    parts = deg.select("layer", "zone", F.posexplode("g").alias("part", "p"))
    rings = parts.select("layer", "zone", "part", F.posexplode("p").alias("ring", "r"))
    verts = rings.select("layer", "zone", "part", "ring", F.posexplode("r").alias("idx", "v"))
    return verts.select("layer", "zone", F.col("part").cast("int"), F.col("ring").cast("int"),
                        F.col("idx").cast("int"), F.col("v.x").alias("x"), F.col("v.y").alias("y"),
                        F.lit(4269).alias("srid"))


def zone_areas(boundaries: DataFrame) -> DataFrame:
    """Spherical area of every staged zone in square metres."""
    g = G.clean_geometry(G.to_degrees(F.col("geometry"), F.col("srid")))
    return boundaries.select("layer", "vintage", zone_id_any().alias("zone"),
                             G.area_m2(g).alias("area_m2"))


def incorporated_places(boundaries: DataFrame) -> DataFrame:
    """Places that are not census-designated places."""
    return (boundaries.filter((F.col("layer") == "place") & ~F.col("namelsad").contains("CDP"))
            .select("geoid", "name", "namelsad"))


def place_designations(boundaries: DataFrame) -> DataFrame:
    return (boundaries.filter(F.col("layer") == "place")
            .select("geoid", "namelsad",
                    X.municipal_designation(F.col("namelsad")).alias("municipal_designation")))


def county_display_names(boundaries: DataFrame) -> DataFrame:
    return (boundaries.filter(F.col("layer") == "county")
            .select("geoid", X.county_display_name(F.col("name")).alias("display_name")))


def tribal_area_names(boundaries: DataFrame) -> DataFrame:
    return (boundaries.filter(F.col("layer") == "tribal")
            .select("tribal_utm", "name", X.clean_area_name(F.col("tribal_area")).alias("tribal")))


# Custom layers profiled by area weighting from tracts, with their published
# ids and display names; labels are the staged layer names.
INTERPOLATED_LAYERS: tuple[LayerSpec, ...] = (
    LayerSpec("council", "council", _c("district_code"),
              lambda s: F.concat(F.lit("City Council District "), F.col("district_code"))),
    LayerSpec("school", "school", _c("district_code"),
              lambda s: F.concat(F.col("name"), F.lit(" Public Schools"))),
    LayerSpec("congress", "congress", _c("geoid"), _c("namelsad"),
              keep=lambda s: F.col("name").isin(list(s.congress_profiled))),
    LayerSpec("state_house", "state_house", _c("geoid"), _c("namelsad")),
    LayerSpec("state_senate", "state_senate", _c("geoid"), _c("namelsad")),
    LayerSpec("judicial", "judicial", _c("district_code"),
              lambda s: F.concat(F.lit("Judicial District "), F.col("district_code"))),
    LayerSpec("precinct", "precinct", _c("geoid"),
              lambda s: F.concat(F.lit("Precinct "), F.col("name")),
              keep=lambda s: F.col("countyfp") == F.lit(s.county_fp)),
    LayerSpec("tribal", "tribal", lambda s: X.integer_text(F.col("tribal_utm")),
              lambda s: F.concat(F.col("name"), F.lit(" Reservation")),
              keep=lambda s: F.col("name").isNotNull()),
)

# The tracts that interpolation starts from.
SOURCE_TRACTS = LayerSpec("tract", "tract", _c("geoid"), _c("namelsad"),
                          keep=lambda s: F.col("vintage") == F.lit(s.tract_vintage_profiled))

# Census geographies published directly, and the staged layer each one's
# outlines come from.
DIRECT_LAYERS: tuple[tuple[str, str], ...] = (
    ("county", "county"), ("tract", "tract"), ("place", "place"), ("zcta", "zcta"))
