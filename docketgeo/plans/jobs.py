"""Named jobs over a folder of input tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
that folder with the default :class:`~docketgeo.config.Settings`, and returns
a lazy DataFrame.  They are the entry points a scheduler or a notebook calls.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketgeo.config import DEFAULT, Settings
from docketgeo.operators import faults as FT
from docketgeo.operators import filings as FL
from docketgeo.operators import history as HI
from docketgeo.operators import layers as LY
from docketgeo.operators import release as RE
from docketgeo.operators import rollups as RU
from docketgeo.operators import spatial as SP
from docketgeo.operators import census as CE
from docketgeo.operators import clusters as CL
from docketgeo.operators import interpolate as IP
from docketgeo.operators import metrics as MT
from docketgeo.operators import simplify as SI
from docketgeo.functions import geometry as G
from docketgeo.plans import locate as LC
from docketgeo.plans import profile as PF
from docketgeo.plans import statements as ST
from docketgeo.plans import refresh as RF
from docketgeo.plans import web_map as WM
from docketgeo.session import cut_lineage
from docketgeo.session import keep_small, publish_dir, work_dir
from docketgeo.sources.publication import Publication
from docketgeo.streaming import continuous as SC
from docketgeo.streaming import incremental as IR
from docketgeo.sources.tables import Tables, load_tables, stream_path


# -- stage one -----------------------------------------------------------------

def small_claims_in_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases of the district and case type filed from the start date to the end of the last
    complete month; district and type match exactly."""
    t = load_tables(spark, tables_dir)
    s = DEFAULT
    return FL.filter_cases(t.cases, s.district, s.case_type, s.start, s.as_of)


SMALL_CLAIMS_IN_PERIOD_SQL = """
SELECT case_id, district, date_filed, date_closed, status FROM court_cases
WHERE district = 'LARKSPUR' AND case_type = 'SC'
  AND date_filed BETWEEN DATE '2018-01-01' AND DATE '2024-06-30'
"""


def eviction_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims whose description contains RENT, FORCI, EVICT or DETAIN, case-sensitively anywhere
    in the text."""
    t = load_tables(spark, tables_dir)
    return FL.filter_eviction_issues(t.issues).select(
        "issue_id", "case_id", "seq", "description", "disposition")


EVICTION_ISSUES_SQL = """
SELECT issue_id, case_id, seq, description, disposition FROM case_issues
WHERE regexp_matches(description, 'RENT|FORCI|EVICT|DETAIN')
"""


def extract_eviction_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage one: the selected cases joined to their eviction claims, one row
    per case and claim, also written as CSV below the output root."""
    with Publication(spark, publish_dir(spark)) as run:
        return RF.write_extract(load_tables(spark, tables_dir), DEFAULT, run.aside)


EXTRACT_EVICTION_FILINGS_SQL = "WITH " + ST.EXTRACT_CTE + " SELECT * FROM extract"


def usable_geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocode rows with a latitude and an accuracy at or above the cut-off (NaN counts as
    missing)."""
    t = load_tables(spark, tables_dir)
    return FL.filter_geocodes(t.geocodes, DEFAULT.min_accuracy).select(
        "case_ref", "lat", "lon", "geo_accuracy", "geocoder", "geocoded_at")


USABLE_GEOCODES_SQL = """
SELECT case_ref, lat, lon, geo_accuracy, geocoder, geocoded_at FROM address_geocodes
WHERE lat IS NOT NULL AND NOT isnan(lat) AND geo_accuracy >= 0.85 AND NOT isnan(geo_accuracy)
"""


def filings_with_geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract rows joined to every geocode of their case; the case id is replaced by its MD5."""
    return LC.filings_with_geocodes(load_tables(spark, tables_dir), DEFAULT)


FILINGS_WITH_GEOCODES_SQL = "WITH " + ST.JOINED_CTE + """
SELECT case_number, date, issue_id, description, lat, lon, geo_accuracy FROM joined
"""


def geocode_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined filing rows lacking a latitude or with poor accuracy, before screening, as counts
    and percents."""
    t = load_tables(spark, tables_dir)
    joined = FL.join_geocodes(LC.extract_filings(t, DEFAULT), t.geocodes)
    return FL.geocode_quality(joined, DEFAULT.min_accuracy)


GEOCODE_QUALITY_REPORT_SQL = "WITH " + ST.JOINED_CTE + """,
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE lat IS NULL) AS na,
             count(*) FILTER (WHERE geo_accuracy < 0.85) AS bad FROM joined)
SELECT na AS count_NA, 100.0 * na / nullif(n, 0) AS percent_NA,
       bad AS count_badAccuracy, 100.0 * bad / nullif(n, 0) AS percent_badAccuracy,
       na + bad AS count_combined, 100.0 * (na + bad) / nullif(n, 0) AS percent_combined
FROM c
"""


def accuracy_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of geocode accuracy between its minimum and maximum, flagged
    against the cut-off."""
    t = load_tables(spark, tables_dir)
    return FL.accuracy_histogram(t.geocodes, 30, DEFAULT.min_accuracy)


ACCURACY_HISTOGRAM_SQL = """
WITH v AS (SELECT geo_accuracy AS x FROM address_geocodes
           WHERE geo_accuracy IS NOT NULL AND NOT isnan(geo_accuracy)),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin,
             CASE WHEN r.hi = r.lo THEN r.lo ELSE r.lo + (range - 1) * (r.hi - r.lo) / 30 END AS lo,
             CASE WHEN r.hi = r.lo OR range = 30 THEN r.hi
                  ELSE r.lo + range * (r.hi - r.lo) / 30 END AS hi
      FROM range(1, 31), r WHERE r.lo IS NOT NULL AND (r.hi > r.lo OR range = 1))
SELECT b.bin, b.lo, b.hi,
       (SELECT count(*) FROM v WHERE v.x >= b.lo AND (v.x < b.hi OR (v.x = b.hi AND b.hi = (SELECT hi FROM r))))
         AS n,
       b.hi <= 0.85 AS below_cutoff
FROM b
"""


def geocode_coverage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing month, joined filing rows and those with a usable geocode."""
    rows = LC.filings_with_geocodes(load_tables(spark, tables_dir), DEFAULT)
    return FL.geocode_coverage_by_month(rows, DEFAULT.min_accuracy)


GEOCODE_COVERAGE_BY_MONTH_SQL = "WITH " + ST.JOINED_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE lat IS NOT NULL AND geo_accuracy >= 0.85) AS n_usable,
       count(*) FILTER (WHERE lat IS NOT NULL AND geo_accuracy >= 0.85) / count(*) AS share
FROM joined GROUP BY ALL
"""


def approx_accuracy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate accuracy quantiles per geocoder from mergeable sketches (rank error under 1%)."""
    return FL.accuracy_quantiles(load_tables(spark, tables_dir).geocodes)


# -- boundary layers -------------------------------------------------------------

def normalize_boundary_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve located layers as one zones table: layer, id, name, reference system and
    bounding box."""
    t = load_tables(spark, tables_dir)
    return LY.normalize_boundary_layers(t.boundaries, DEFAULT).select(
        "layer", "id", "name", "srid", "xmin", "ymin", "xmax", "ymax")


NORMALIZE_BOUNDARY_LAYERS_SQL = "WITH " + ST.ZONES_CTE + """
SELECT layer, id, name, srid,
       list_min(list_transform(flatten(flatten(geometry)), lambda v: v.x)) AS xmin,
       list_min(list_transform(flatten(flatten(geometry)), lambda v: v.y)) AS ymin,
       list_max(list_transform(flatten(flatten(geometry)), lambda v: v.x)) AS xmax,
       list_max(list_transform(flatten(flatten(geometry)), lambda v: v.y)) AS ymax
FROM zones
"""


def incorporated_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places that are not census-designated places."""
    return LY.incorporated_places(load_tables(spark, tables_dir).boundaries)


INCORPORATED_PLACES_SQL = """
SELECT geoid, name, namelsad FROM boundary_zones
WHERE layer = 'place' AND NOT contains(namelsad, 'CDP')
"""


def place_designations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's municipal designation, the first 'city' or 'town' in its long name."""
    return LY.place_designations(load_tables(spark, tables_dir).boundaries)


PLACE_DESIGNATIONS_SQL = """
SELECT geoid, namelsad, nullif(regexp_extract(namelsad, 'city|town'), '') AS municipal_designation
FROM boundary_zones WHERE layer = 'place'
"""


def county_display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County names in title case, ending in ' County' once."""
    return LY.county_display_names(load_tables(spark, tables_dir).boundaries)


COUNTY_DISPLAY_NAMES_SQL = """
WITH t AS (
  SELECT geoid, array_to_string(list_transform(string_split(name, ' '),
           lambda w: upper(w[1]) || lower(w[2:])), ' ') AS tc
  FROM boundary_zones WHERE layer = 'county')
SELECT geoid, CASE WHEN tc LIKE '%County' THEN tc ELSE tc || ' County' END AS display_name FROM t
"""


def tribal_area_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tribal area names title-cased with small words lowered and the recurring misspelling fixed."""
    return LY.tribal_area_names(load_tables(spark, tables_dir).boundaries)


TRIBAL_AREA_NAMES_SQL = "SELECT tribal_utm, name, " + ST.TRIBAL_NAME_SQL + """ AS tribal
FROM boundary_zones WHERE layer = 'tribal'
"""


def zones_in_common_crs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex of every zone in degrees on one reference system, positions kept."""
    return LY.zones_in_common_crs(load_tables(spark, tables_dir).boundaries)


ZONES_IN_COMMON_CRS_SQL = """
WITH z AS (
  SELECT layer, coalesce(geoid, district_code, CAST(CAST(tribal_utm AS BIGINT) AS VARCHAR)) AS zone,
         srid, geometry FROM boundary_zones),
p AS (SELECT layer, zone, srid, unnest(geometry) AS part, generate_subscripts(geometry, 1) - 1 AS pn FROM z),
r AS (SELECT layer, zone, srid, pn, unnest(part) AS ring, generate_subscripts(part, 1) - 1 AS rn FROM p),
v AS (SELECT layer, zone, srid, pn, rn, unnest(ring) AS v, generate_subscripts(ring, 1) - 1 AS vn FROM r)
SELECT layer, zone, CAST(pn AS INTEGER) AS part, CAST(rn AS INTEGER) AS ring, CAST(vn AS INTEGER) AS idx,
       CASE WHEN srid = 3857 THEN degrees(v.x / 6378137.0) ELSE v.x END AS x,
       CASE WHEN srid = 3857 THEN degrees(2 * atan(exp(v.y / 6378137.0)) - pi() / 2) ELSE v.y END AS y,
       4269 AS srid
FROM v
"""


def zone_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area of every zone on the sphere in square metres, holes subtracted and islands added."""
    return LY.zone_areas(load_tables(spark, tables_dir).boundaries)


# -- stage two: location -----------------------------------------------------------

def filings_in_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened filing rows whose point lies strictly inside the study county."""
    t = load_tables(spark, tables_dir)
    rows = LC.screened(LC.filings_with_geocodes(t, DEFAULT), DEFAULT)
    area = LC.study_area(LC.zones_in_degrees(t, DEFAULT))
    return SP.points_within(rows, area, DEFAULT.cell_deg, DEFAULT.broadcast_max_bytes).select(
        "case_number", "date", "lat", "lon")


FILINGS_IN_COUNTY_SQL = "WITH " + ST.SCREENED_CTE + ", zones AS (SELECT * FROM (" + "WITH " + ST.ZONES_CTE + " SELECT * FROM zones) WHERE layer = 'county'), " + ST.EDGES_CTE + "," + ST.pip_cte("SELECT DISTINCT lon AS px, lat AS py FROM screened") + """
SELECT s.case_number, s.date, s.lat, s.lon FROM screened s
JOIN matches m ON m.px = s.lon AND m.py = s.lat AND m.interior
"""


def filings_outside_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened filing rows inside, on the boundary of and outside the study county."""
    t = load_tables(spark, tables_dir)
    rows = LC.screened(LC.filings_with_geocodes(t, DEFAULT), DEFAULT)
    area = LC.study_area(LC.zones_in_degrees(t, DEFAULT))
    return SP.county_screen_counts(rows, area, DEFAULT.cell_deg, DEFAULT.broadcast_max_bytes)


FILINGS_OUTSIDE_COUNTY_SQL = "WITH " + ST.SCREENED_CTE + ", zones AS (SELECT * FROM (" + "WITH " + ST.ZONES_CTE + " SELECT * FROM zones) WHERE layer = 'county'), " + ST.EDGES_CTE + "," + ST.pip_cte("SELECT DISTINCT lon AS px, lat AS py FROM screened") + """
SELECT count(*) FILTER (WHERE m.interior) AS n_inside,
       count(*) FILTER (WHERE m.px IS NOT NULL AND NOT m.interior) AS n_boundary,
       count(*) FILTER (WHERE m.px IS NULL) AS n_outside
FROM screened s LEFT JOIN matches m ON m.px = s.lon AND m.py = s.lat
"""


def point_zone_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left spatial join of geocoded points to the tracts containing or touching them."""
    t = load_tables(spark, tables_dir)
    pts = t.geocodes.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "case_ref", "lat", "lon")
    tracts = keep_small(LY.in_degrees(LY.normalize_layer(t.boundaries, LY.LOCATED_LAYERS[2], DEFAULT)))
    return SP.point_in_polygon_join(pts, tracts, DEFAULT.cell_deg,
                                    DEFAULT.broadcast_max_bytes).select(
        "case_ref", "lat", "lon", "zone_id")


POINT_ZONE_MATCHES_SQL = "WITH zones AS (SELECT * FROM (WITH " + ST.ZONES_CTE + " SELECT * FROM zones) WHERE layer = 'tract'), " + ST.EDGES_CTE + ", g AS (SELECT case_ref, lat, lon FROM address_geocodes WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon))," + ST.pip_cte("SELECT DISTINCT lon AS px, lat AS py FROM g") + """
SELECT g.case_ref, g.lat, g.lon, m.id AS zone_id FROM g
LEFT JOIN matches m ON m.px = g.lon AND m.py = g.lat
"""


def locate_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage two: screened filing rows inside the county with the zones of all
    twelve layers, also written as CSV with the two screening reports."""
    t = load_tables(spark, tables_dir)
    with Publication(spark, publish_dir(spark)) as run:
        return RF.write_located(LC.extract_filings(t, DEFAULT), t, DEFAULT, run.aside).wide()


LOCATE_FILINGS_SQL = ST.LOCATED_CTE + " SELECT * FROM wide"


def monthly_filings_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public download: located rows per zone, year and month for every
    layer, ordered, also written as CSV."""
    with Publication(spark, publish_dir(spark)) as run:
        t = load_tables(spark, tables_dir)
        rows = cut_lineage(LC.screened(LC.filings_with_geocodes(t, DEFAULT), DEFAULT))
        return RF.write_download(LC.locate_places(rows, LC.zones_in_degrees(t, DEFAULT), DEFAULT), run.aside)


MONTHLY_FILINGS_ALL_LAYERS_SQL = ST.LOCATED_CTE + ", d AS (" + ST.download_rows() + """)
SELECT NAME, Geography, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS tot_evic
FROM d WHERE NAME IS NOT NULL GROUP BY ALL
"""


def yearly_filings_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located rows per zone and year for every layer."""
    loc = LC.locate(load_tables(spark, tables_dir), DEFAULT)
    counts = RU.monthly_counts_all_layers(loc.rows, loc.weights(), by_month=False)
    return RU.order_download(counts, by_month=False)


YEARLY_FILINGS_ALL_LAYERS_SQL = ST.LOCATED_CTE + ", d AS (" + ST.download_rows() + """)
SELECT NAME, Geography, CAST(year(date) AS INTEGER) AS year, count(*) AS tot_evic
FROM d WHERE NAME IS NOT NULL GROUP BY ALL
"""


def monthly_distinct_cases_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cases per zone, year and month for every layer."""
    loc = LC.locate(load_tables(spark, tables_dir), DEFAULT)
    return RU.monthly_distinct_cases(loc.rows, loc.matches)


MONTHLY_DISTINCT_CASES_ALL_LAYERS_SQL = ST.LOCATED_CTE + ", d AS (" + ST.download_rows() + """)
SELECT NAME, Geography, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(DISTINCT case_number) AS n_cases
FROM d WHERE NAME IS NOT NULL GROUP BY ALL
"""


def approx_distinct_cases_by_zone_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cases per zone and month; small groups are counted exactly."""
    loc = LC.locate(load_tables(spark, tables_dir), DEFAULT)
    return RU.approx_distinct_cases(loc.rows, loc.matches)


def unmatched_filings_by_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layer, located rows and those that fall in no zone of the layer."""
    loc = LC.locate(load_tables(spark, tables_dir), DEFAULT)
    return RU.unmatched_by_layer(loc.rows, loc.matches)


UNMATCHED_FILINGS_BY_LAYER_SQL = ST.LOCATED_CTE + ", d AS (" + ST.download_rows() + """),
labels AS (SELECT DISTINCT Geography FROM d)
SELECT l.Geography, count(d.Geography) AS n_rows,
       count(d.Geography) FILTER (WHERE d.NAME IS NULL) AS n_null
FROM labels l LEFT JOIN d ON d.Geography = l.Geography GROUP BY l.Geography
"""


# -- stage three: census profile ----------------------------------------------------

def acs_wide_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census estimates pivoted to one row per zone with one column per variable alias."""
    return PF.acs_wide(load_tables(spark, tables_dir), DEFAULT)


ACS_WIDE_BY_ZONE_SQL = "WITH " + ST.ACS_WIDE_CTE + " SELECT * FROM acs"


def direct_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen indicators of every zone with published estimates."""
    return CE.direct_indicators(PF.acs_wide(load_tables(spark, tables_dir), DEFAULT))


DIRECT_INDICATORS_SQL = "WITH " + ST.DIRECT_CTE + " SELECT * FROM direct"


def clean_zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short display names of census zones."""
    t = load_tables(spark, tables_dir)
    return CE.clean_zone_names(t.census, DEFAULT.acs_year, DEFAULT.tract_name_suffix)


CLEAN_ZONE_NAMES_SQL = """
SELECT DISTINCT geography, geoid,
  CASE geography
    WHEN 'place' THEN regexp_replace(name, ' city| town', '')
    WHEN 'tract' THEN regexp_replace(name, ', Larkspur County, Westmark', '')
    WHEN 'zcta' THEN regexp_replace(name, '^ZCTA5 ', '')
    ELSE name END AS name
FROM census_estimates WHERE year = 2019
"""


def zones_touching_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole place and zip zones sharing at least one point with the study county."""
    return PF.county_touching(load_tables(spark, tables_dir), DEFAULT).select(
        F.when(F.col("layer") == "zcta", "zcta").otherwise(F.col("layer")).alias("layer"),
        F.col("id").alias("geoid"), F.col("name").alias("namelsad"))


ZONES_TOUCHING_COUNTY_SQL = "WITH " + ST.TOUCHING_CTE + """
SELECT layer, id AS geoid, name AS namelsad FROM touching_zones
"""


def area_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each tract's area lying in each target zone of the interpolated layers."""
    return PF.area_weights(load_tables(spark, tables_dir), DEFAULT)


def apportioned_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tract count estimates split onto target zones by area weight, rounded per piece."""
    return PF.apportioned(load_tables(spark, tables_dir), DEFAULT).select(
        "layer", "target_id", "tract_id", "tot_pop", "pop_bp", "pop_u18", "bp_u18", "rohh",
        "thh", "rcb", "as_pop", "bl_pop", "wh_pop", "his_pop")


def interpolate_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-weighted indicators of the interpolated layers."""
    return PF.interpolated(load_tables(spark, tables_dir), DEFAULT)


def interpolate_demographics_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated rent-burden and Asian shares with the original publication's formulas."""
    return PF.interpolated(load_tables(spark, tables_dir), DEFAULT, compat=True).select(
        "layer", "target_id", "pop", "rb", "pca")


def interpolation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per interpolated layer, the tract population its zones receive and its share."""
    t = load_tables(spark, tables_dir)
    return IP.coverage(PF.interpolated(t, DEFAULT), PF.tract_estimates(t, DEFAULT))


def profile_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage three: indicators of every zone of the twelve profiled layers,
    whose outlines and label points are also published as GeoJSON."""
    with Publication(spark, publish_dir(spark)) as run:
        return RF.write_profile(load_tables(spark, tables_dir), DEFAULT, run.aside)


# -- dashboard measures ------------------------------------------------------------

def profile_margins_of_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indicator of every profiled zone with its margin of error, to tell differences from survey noise."""
    return PF.profile_margins(load_tables(spark, tables_dir), DEFAULT)


def interpolation_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators of zip areas and places interpolated from tracts, beside their published values."""
    return PF.interpolation_accuracy(load_tables(spark, tables_dir), DEFAULT)


def filing_rates_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly filings per thousand renter households for every zone of all layers.

    Filings lie in the current tracts and renters were counted in earlier
    ones, so the renters are carried over by area.
    """
    t = load_tables(spark, tables_dir)
    by_id = tuple(replace(spec, key_col=spec.id_col) for spec in LY.LOCATED_LAYERS)
    loc = LC.locate(t, DEFAULT)
    filings = MT.yearly_filings(loc.rows, RU.match_weights(loc.matches, by_id))
    names = F.create_map(*(F.lit(x) for pair in PF.PROFILE_LAYER_OF.items() for x in pair))
    filings = filings.select(names[F.col("layer")].alias("layer"), F.col("key").alias("id"), "year", "ef")
    zones = PF.profile_zones(t, DEFAULT).filter("layer <> 'tract'").select("layer", "id", F.col("rhh").cast("double").alias("rhh"))
    tracts = PF.renters_in_current_tracts(t, DEFAULT).select(F.lit("tract").alias("layer"), "id", "rhh")
    return MT.yearly_rates(zones.unionByName(tracts), filings, range(DEFAULT.start.year, DEFAULT.cutoff.year + 1))


def _zip_rate(t, loc, profile: DataFrame | None = None) -> DataFrame:
    if profile is None:
        profile = PF.profile_zones(t, DEFAULT, layers=("zcta",))
    filings = MT.filings_by_zone(loc.rows, loc.weights(), "zip_id", DEFAULT.start)
    return MT.filing_rate(profile, filings)


def monthly_filings_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located rows per tract, year and month."""
    loc = LC.locate(load_tables(spark, tables_dir), DEFAULT)
    counts = RU.monthly_counts_all_layers(loc.rows, loc.weights().filter("layer = 'tract'"))
    return counts.select("NAME", "year", "month", "tot_evic")


MONTHLY_FILINGS_BY_ZONE_SQL = ST.LOCATED_CTE + """
SELECT tract_id AS NAME, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS tot_evic
FROM wide WHERE tract_id IS NOT NULL GROUP BY ALL
"""


def filings_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located rows per council district from 2023 on."""
    loc = LC.locate(load_tables(spark, tables_dir), DEFAULT)
    return MT.filings_by_zone(loc.rows, loc.weights(), "council_id", dt.date(2023, 1, 1))


FILINGS_BY_ZONE_SQL = ST.LOCATED_CTE + """
SELECT council_id AS id, count(*) AS ef FROM wide
WHERE council_id IS NOT NULL AND date >= DATE '2023-01-01' GROUP BY ALL
"""


def filing_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per thousand renter households for every profiled zip area."""
    t = load_tables(spark, tables_dir)
    return _zip_rate(t, LC.locate(t, DEFAULT))


# Profiled zip areas and their filings, for the statements of this section.
ZIP_RATE_CTE = ST.LOCATED_CTE + "," + ST.DIRECT_CTE + "," + ST.TOUCHING_CTE + """,
zprof AS (SELECT d.id, regexp_replace(d.name, '^ZCTA5 ', '') AS name, d.pop, d.pvr, d.prh, d.rhh, d.mgr, d.rb FROM direct d
          JOIN (SELECT DISTINCT layer, id FROM touching_zones) t ON t.layer = 'zcta' AND t.id = d.id
          WHERE d.geography = 'zcta'),
ef AS (SELECT zip_id AS id, count(*) AS ef FROM wide
       WHERE zip_id IS NOT NULL AND date >= DATE '2018-01-01' GROUP BY ALL),
rate AS (SELECT p.id, coalesce(e.ef, 0) AS ef, p.rhh, 1000.0 * coalesce(e.ef, 0) / nullif(p.rhh, 0) AS efr
         FROM zprof p LEFT JOIN ef e ON e.id = p.id)
"""

FILING_RATE_SQL = ZIP_RATE_CTE + "SELECT * FROM rate"


def highest_filing_rate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten zip areas with the highest filing rate."""
    t = load_tables(spark, tables_dir)
    return MT.top_rates(_zip_rate(t, LC.locate(t, DEFAULT)), 10)


HIGHEST_FILING_RATE_ZONES_SQL = ZIP_RATE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY efr DESC, ef DESC, id) AS INTEGER) AS rank, id, ef, efr
FROM rate WHERE efr IS NOT NULL ORDER BY rank LIMIT 10
"""


def zone_dashboard_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profiled zip area: filings, rate and the main indicators."""
    t = load_tables(spark, tables_dir)
    profile = keep_small(PF.profile_zones(t, DEFAULT, layers=("zcta",)))
    rate = _zip_rate(t, LC.locate(t, DEFAULT), profile).drop("rhh")
    return profile.join(rate, "id", "left").select(
        "id", "name", "pop", "pvr", "prh", "rhh", "mgr", "rb",
        F.coalesce(F.col("ef"), F.lit(0)).cast("long").alias("ef"), "efr")


ZONE_DASHBOARD_TABLE_SQL = ZIP_RATE_CTE + """
SELECT p.id, p.name, p.pop, p.pvr, p.prh, p.rhh, p.mgr, p.rb, r.ef, r.efr
FROM zprof p JOIN rate r ON r.id = p.id
"""


def rolling_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7- and 30-day mean daily filings per zip area, empty days counting as zero."""
    loc = LC.locate(load_tables(spark, tables_dir), DEFAULT)
    return MT.rolling_daily_average(MT.daily_counts(loc.rows, loc.weights(), "zip_id"),
                                    DEFAULT.cutoff)


ROLLING_DAILY_AVERAGE_SQL = ST.LOCATED_CTE + """,
daily AS (SELECT zip_id AS id, date AS day, count(*) AS c FROM wide WHERE zip_id IS NOT NULL GROUP BY ALL),
spine AS (SELECT id, CAST(unnest(generate_series(min(day), DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day
          FROM daily GROUP BY id),
filled AS (SELECT s.id, s.day, coalesce(d.c, 0) AS c FROM spine s LEFT JOIN daily d USING (id, day))
SELECT id, day,
  sum(c) OVER (PARTITION BY id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS avg7,
  sum(c) OVER (PARTITION BY id ORDER BY day RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) / 30.0 AS avg30
FROM filled
"""


def choropleth_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five equal-width colour classes per layer and metric between the 1st and 99th percentiles."""
    long = MT.unpivot_metrics(PF.profile_zones(load_tables(spark, tables_dir), DEFAULT))
    return MT.choropleth_classes(long, MT.class_bounds(long))


def approx_choropleth_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate class bounds per layer and metric from quantile sketches."""
    long = MT.unpivot_metrics(PF.profile_zones(load_tables(spark, tables_dir), DEFAULT))
    return MT.class_bounds(long, exact=False)


def zone_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long table of zone, metric, value and display kind for the dashboard."""
    t = load_tables(spark, tables_dir)
    profile = keep_small(PF.profile_zones(t, DEFAULT))
    rate = _zip_rate(t, LC.locate(t, DEFAULT), profile.filter("layer = 'zcta'"))
    return MT.zone_metrics(profile, rate, "zcta")


def zone_filing_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points in a tract shared by at least fifty cases, with rows and cases."""
    loc = LC.locate(load_tables(spark, tables_dir), DEFAULT)
    return MT.hotspots(loc.rows, loc.weights(), "tract_id", 50)


ZONE_FILING_HOTSPOTS_SQL = ST.LOCATED_CTE + """
SELECT tract_id AS id, lat, lon, count(*) AS n, count(DISTINCT case_number) AS n_cases
FROM wide WHERE tract_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT case_number) >= 50
"""


def preview_located_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 5,000 located rows in a fixed order, for a map preview."""
    return RU.preview(LC.locate(load_tables(spark, tables_dir), DEFAULT).wide(), 5000).select(
        "case_number", "date", "lat", "lon", "tract_id")


PREVIEW_LOCATED_POINTS_SQL = ST.LOCATED_CTE + """
SELECT case_number, date, lat, lon, tract_id FROM wide
ORDER BY date, case_number, lat, lon, county_id, precinct_id, tract_id, zip_id, city_id, council_id,
         school_id, federal_house_id, state_house_id, state_senate_id, judicial_id, tribal_id NULLS LAST
LIMIT 5000
"""


def multi_zone_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layer, screened points inside the county matching no zone or several zones."""
    t = load_tables(spark, tables_dir)
    pts = FL.filter_geocodes(t.geocodes, DEFAULT.min_accuracy).filter(F.col("lon").isNotNull())
    matches = LC.point_matches(SP.distinct_points(pts), LC.zones_in_degrees(t, DEFAULT), DEFAULT)
    return RU.multi_matches(pts, matches)


MULTI_ZONE_MATCHES_SQL = "WITH " + ST.ZONES_CTE + "," + ST.EDGES_CTE + """,
u AS (SELECT lat, lon FROM address_geocodes
      WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
        AND geo_accuracy >= 0.85 AND NOT isnan(geo_accuracy)),""" + ST.pip_cte("SELECT DISTINCT lon AS px, lat AS py FROM u") + """,
inside AS (SELECT px, py FROM matches WHERE layer = 'county' AND interior),
layers AS (SELECT DISTINCT layer FROM zones),
k AS (SELECT m.px, m.py, m.layer, count(*) AS k FROM matches m
      JOIN inside i ON i.px = m.px AND i.py = m.py GROUP BY ALL),
r AS (SELECT u.lon AS px, u.lat AS py FROM u JOIN inside i ON i.px = u.lon AND i.py = u.lat),
per AS (SELECT k.layer, count(*) AS n_any, count(*) FILTER (WHERE k.k >= 2) AS n_multi
        FROM r JOIN k ON k.px = r.px AND k.py = r.py GROUP BY k.layer)
SELECT l.layer, (SELECT count(*) FROM r) AS n_points,
       (SELECT count(*) FROM r) - coalesce(per.n_any, 0) AS n_none, coalesce(per.n_multi, 0) AS n_multi
FROM layers l LEFT JOIN per ON per.layer = l.layer
"""


def zone_counts_by_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones per layer in the located join and in the profile."""
    t = load_tables(spark, tables_dir)
    joined = LY.normalize_boundary_layers(t.boundaries, DEFAULT).groupBy("layer").agg(
        F.count(F.lit(1)).alias("n_joined"))
    profiled = PF.profile_zones(t, DEFAULT).groupBy(F.col("layer").alias("profile_layer")).agg(
        F.count(F.lit(1)).alias("n_profiled"))
    pairs = spark.createDataFrame(list(PF.PROFILE_LAYER_OF.items()), "layer string, profile_layer string")
    return (pairs.join(joined, "layer", "left").join(profiled, "profile_layer", "left")
            .select("layer", F.coalesce("n_joined", F.lit(0)).cast("long").alias("n_joined"),
                    F.coalesce("n_profiled", F.lit(0)).cast("long").alias("n_profiled")))


# -- filings over time -------------------------------------------------------------

def eviction_outcomes_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How eviction cases end and how many days they take, per zip area and
    filing year.  A case counts in every zip area that one of its points lies in."""
    t = load_tables(spark, tables_dir)
    loc = LC.locate(t, DEFAULT)
    zips = loc.matches.filter("layer = 'zip' and id is not null").select("lon", "lat", "id").distinct()
    case_zips = (loc.rows.select("case_number", "lon", "lat").distinct().join(zips, ["lon", "lat"])
                 .select("case_number", "id").distinct())
    claims = FL.pseudonymize_ids(LC.extract_filings(t, DEFAULT), "id", "case_number")
    return HI.outcomes_by_zone(claims, case_zips).withColumnRenamed("id", "zip_id")


EVICTION_OUTCOMES_BY_ZIP_SQL = ST.LOCATED_CTE + """,
x AS (SELECT DISTINCT w.zip_id, e.id, CAST(year(e.date_filed) AS INTEGER) AS year, e.disposition,
             CASE WHEN e.date_closed >= e.date_filed THEN e.date_closed - e.date_filed END AS days
      FROM wide w JOIN extract e ON md5(e.id) = w.case_number WHERE w.zip_id IS NOT NULL),
t AS (SELECT zip_id, year, count(DISTINCT id) AS n FROM x GROUP BY ALL)
SELECT x.zip_id, x.year, x.disposition, count(DISTINCT x.id) AS n_cases,
       count(DISTINCT x.id) / any_value(t.n) AS share, CAST(median(x.days) AS DOUBLE) AS median_days
FROM x JOIN t ON t.zip_id = x.zip_id AND t.year = x.year GROUP BY x.zip_id, x.year, x.disposition
"""


def repeat_filings_by_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homes where eviction is filed again within a year, a sign of serial filing."""
    t = load_tables(spark, tables_dir)
    return HI.repeat_filings(LC.extract_filings(t, DEFAULT), FL.filter_geocodes(t.geocodes, DEFAULT.min_accuracy))


REPEAT_FILINGS_BY_HOME_SQL = "WITH " + ST.EXTRACT_CTE + """,
h AS (SELECT DISTINCT e.id, e.date_filed AS d,
             nullif(trim(regexp_replace(upper(g.address_line), ' +', ' ', 'g')), '') AS address,
             nullif(trim(regexp_replace(upper(g.unit), ' +', ' ', 'g')), '') AS unit
      FROM extract e JOIN address_geocodes g ON g.case_ref = e.id
      WHERE g.lat IS NOT NULL AND NOT isnan(g.lat) AND g.geo_accuracy >= 0.85 AND NOT isnan(g.geo_accuracy)),
r AS (SELECT h.*, EXISTS (SELECT 1 FROM h o WHERE o.address = h.address AND o.unit IS NOT DISTINCT FROM h.unit
                          AND o.id <> h.id AND h.d - o.d BETWEEN 1 AND 365) AS again
      FROM h WHERE address IS NOT NULL)
SELECT address, unit, count(*) AS n_cases, count(*) FILTER (WHERE again) AS n_repeats,
       min(d) AS first_date, max(d) AS last_date
FROM r GROUP BY address, unit HAVING bool_or(again)
"""


def recovered_filing_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points for eviction cases without a usable geocode, taken from other cases at
    the same address, so that they aren't lost from the counts."""
    t = load_tables(spark, tables_dir)
    found = HI.points_from_neighbours(LC.extract_filings(t, DEFAULT), t.geocodes, LC.screened(t.geocodes, DEFAULT))
    return FL.pseudonymize_ids(found, "id", "case_number").select(
        "case_number", "address", "lat", "lon", "n_cases", "n_agree")


RECOVERED_FILING_LOCATIONS_SQL = "WITH " + ST.EXTRACT_CTE + """,
g AS (SELECT case_ref, nullif(trim(regexp_replace(upper(address_line), ' +', ' ', 'g')), '') AS address, lat, lon,
             lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
             AND coalesce(geo_accuracy >= 0.85 AND NOT isnan(geo_accuracy), false) AS usable
      FROM address_geocodes),
p AS (SELECT address, lat, lon, count(DISTINCT case_ref) AS n_agree FROM g WHERE usable GROUP BY ALL),
a AS (SELECT address, count(DISTINCT case_ref) AS n_cases FROM g WHERE usable GROUP BY ALL),
lost AS (SELECT DISTINCT id FROM extract WHERE NOT EXISTS (SELECT 1 FROM g WHERE usable AND case_ref = id)),
r AS (SELECT id, address, lat, lon, n_cases, n_agree,
             row_number() OVER (PARTITION BY id ORDER BY n_cases DESC, address, n_agree DESC, lat, lon) AS place
      FROM lost JOIN (SELECT DISTINCT case_ref AS id, address FROM g) USING (id) JOIN a USING (address) JOIN p USING (address))
SELECT md5(id) AS case_number, address, lat, lon, n_cases, n_agree FROM r WHERE place = 1
"""


def anonymous_case_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single eviction cases with their status, each under an area and period that it
    shares with at least nine others, so that none points to a home."""
    return RE.release_cases(cut_lineage(LC.cases_by_area(load_tables(spark, tables_dir), DEFAULT)))


ANONYMOUS_CASE_RELEASE_SQL = ST.LOCATED_CTE + """,
g AS (SELECT e.id, e.date_filed, e.status, a.lon, a.lat,
             row_number() OVER (PARTITION BY e.id ORDER BY a.geo_accuracy DESC, a.geocoded_at DESC, a.lat, a.lon) AS place
      FROM (SELECT DISTINCT id, date_filed, status FROM extract) e JOIN address_geocodes a ON a.case_ref = e.id
      JOIN (SELECT DISTINCT px, py FROM inside) i ON i.px = a.lon AND i.py = a.lat
      WHERE a.geo_accuracy >= 0.85 AND NOT isnan(a.geo_accuracy)),
a AS (SELECT px, py, min(id) FILTER (layer = 'tract') AS tract, min(id) FILTER (layer = 'zip') AS zip FROM zm GROUP BY ALL),
c AS (SELECT g.id, status, strftime(date_filed, '%Y-%m') AS month, strftime(date_filed, '%Y') AS year, tract, zip
      FROM g JOIN a ON a.px = g.lon AND a.py = g.lat WHERE place = 1),
r1 AS (SELECT *, count(*) OVER (PARTITION BY tract, month) AS n FROM c WHERE tract IS NOT NULL QUALIFY n >= 10),
c2 AS (SELECT * FROM c WHERE id NOT IN (SELECT id FROM r1)),
r2 AS (SELECT *, count(*) OVER (PARTITION BY tract, year) AS n FROM c2 WHERE tract IS NOT NULL QUALIFY n >= 10),
c3 AS (SELECT * FROM c2 WHERE id NOT IN (SELECT id FROM r2)),
r3 AS (SELECT *, count(*) OVER (PARTITION BY zip, year) AS n FROM c3 WHERE zip IS NOT NULL QUALIFY n >= 10),
c4 AS (SELECT * FROM c3 WHERE id NOT IN (SELECT id FROM r3)),
r4 AS (SELECT *, count(*) OVER (PARTITION BY year) AS n FROM c4 QUALIFY n >= 10)
SELECT 'tract' AS area_type, tract AS area_id, month AS period, status, n AS group_size FROM r1
UNION ALL SELECT 'tract', tract, year, status, n FROM r2
UNION ALL SELECT 'zip', zip, year, status, n FROM r3
UNION ALL SELECT 'county', '91027', year, status, n FROM r4
"""


def tract_rate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracts where filing rates of the whole neighbourhood are high or low, beyond what chance would give, by year."""
    t = load_tables(spark, tables_dir)
    rates = cut_lineage(filing_rates_all_layers(spark, tables_dir).filter("layer = 'tract'").select("id", "year", "efr"))
    return CL.local_clusters(rates, PF.touching_tracts(t, DEFAULT))


def filings_known_by_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each month's filing count was at every monthly refresh, as
    claims and geocodes arrive late."""
    return _known_by_refresh(load_tables(spark, tables_dir), DEFAULT)


def _known_by_refresh(t: Tables, s: Settings) -> DataFrame:
    cases = FL.filter_cases(t.cases, s.district, s.case_type, s.start, s.as_of)
    rows = FL.usable_points(cases, t.issues, t.geocodes, s.min_accuracy)
    known = HI.first_refresh_after(F.greatest("loaded_at", "geocoded_at"), s.as_of.day)
    per_point = cut_lineage(rows.groupBy("lon", "lat", F.trunc("date_filed", "month").alias("month"), known.alias("known"))
                            .agg(F.count(F.lit(1)).alias("n")))
    inside = SP.points_within(per_point, LC.study_area(LC.zones_in_degrees(t, s)), s.cell_deg, s.broadcast_max_bytes)
    counts = inside.groupBy("month", "known").agg(F.sum("n").alias("n"))
    first = dt.date(s.start.year + s.start.month // 12, s.start.month % 12 + 1, s.as_of.day)
    return HI.known_by_refresh(counts, first, s.as_of)


FILINGS_KNOWN_BY_REFRESH_SQL = "WITH " + ST.SCREENED_CTE + ", zones AS (SELECT * FROM (WITH " + ST.ZONES_CTE + " SELECT * FROM zones) WHERE layer = 'county'), " + ST.EDGES_CTE + "," + ST.pip_cte("SELECT DISTINCT lon AS px, lat AS py FROM screened") + """,
r AS (SELECT date_trunc('month', c.date_filed)::DATE AS month, greatest(i.loaded_at, a.geocoded_at) AS known
      FROM court_cases c JOIN case_issues i ON i.case_id = c.case_id JOIN address_geocodes a ON a.case_ref = c.case_id
      JOIN matches m ON m.px = a.lon AND m.py = a.lat AND m.interior
      WHERE c.district = 'LARKSPUR' AND c.case_type = 'SC' AND c.date_filed BETWEEN DATE '2018-01-01' AND DATE '2024-06-30'
        AND regexp_matches(i.description, 'RENT|FORCI|EVICT|DETAIN')
        AND a.geo_accuracy >= 0.85 AND NOT isnan(a.geo_accuracy)),
f AS (SELECT CAST(unnest(generate_series(DATE '2018-02-15', DATE '2024-07-15', INTERVAL 1 MONTH)) AS DATE) AS refresh)
SELECT r.month, f.refresh, count(*) FILTER (WHERE r.known < f.refresh) AS n, count(*) AS total,
       count(*) FILTER (WHERE r.known < f.refresh) / count(*) AS share
FROM r JOIN f ON date_trunc('month', f.refresh) > r.month GROUP BY r.month, f.refresh
"""


def expected_monthly_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly counts of every layer as the last refresh knew them, and what they
    will come to once late claims and geocodes are in, judging by earlier months."""
    s = DEFAULT
    t = load_tables(spark, tables_dir)
    t = replace(t, issues=t.issues.filter(F.col("loaded_at") < F.lit(s.as_of)),
                geocodes=t.geocodes.filter(F.col("geocoded_at") < F.lit(s.as_of)))
    loc = LC.locate(t, s)
    counts = RU.monthly_counts_all_layers(loc.rows, loc.weights())
    age = (s.as_of.year - F.col("year")) * 12 + s.as_of.month - F.col("month")
    factor = F.coalesce("factor", F.lit(1.0))  # the oldest month has nothing to be judged by
    return (counts.withColumn("age", age).join(HI.growth_to_come(_known_by_refresh(t, s)), "age", "left")
            .select("NAME", "Geography", "year", "month", "tot_evic", factor.alias("factor"),
                    (F.col("tot_evic") * factor).alias("expected")))


EXPECTED_MONTHLY_FILINGS_SQL = """
WITH case_issues AS (SELECT * FROM main.case_issues WHERE loaded_at < TIMESTAMP '2024-07-15'),
address_geocodes AS (SELECT * FROM main.address_geocodes WHERE geocoded_at < TIMESTAMP '2024-07-15'),
""" + ST.LOCATED_CTE.removeprefix("WITH ") + ", d AS (" + ST.download_rows() + """),
c AS (SELECT NAME, Geography, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS tot_evic
      FROM d WHERE NAME IS NOT NULL GROUP BY ALL),
k AS (SELECT month, n, datediff('month', month, refresh) AS age FROM (""" + FILINGS_KNOWN_BY_REFRESH_SQL + """)),
g AS (SELECT a.age, CASE WHEN sum(a.n) = 0 THEN 1 ELSE sum(b.n) / sum(a.n) END AS growth
      FROM k a JOIN k b ON b.month = a.month AND b.age = a.age + 1 GROUP BY a.age),
m AS (SELECT DISTINCT year, month, datediff('month', make_date(year, month, 1), DATE '2024-07-01') AS age FROM c),
f AS (SELECT m.year, m.month, coalesce(product(g.growth), 1) AS factor FROM m LEFT JOIN g ON g.age >= m.age GROUP BY ALL)
SELECT NAME, Geography, year, month, tot_evic, factor, tot_evic * factor AS expected FROM c JOIN f USING (year, month)
"""


def statewide_monthly_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly located rows of every county of the state, each with its own
    court, precincts and schools, also written as CSV."""
    with Publication(spark, publish_dir(spark)) as run:
        return RF.write_statewide_download(load_tables(spark, tables_dir), DEFAULT, run.aside)


# -- outlines and publication -------------------------------------------------------

def zone_bubbles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A label point inside every profiled zone, with population and renter households."""
    return PF.zone_bubbles(load_tables(spark, tables_dir), DEFAULT)


def publish_zone_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace both published collections of every layer and list them with their feature counts."""
    with Publication(spark, publish_dir(spark)) as run:
        RF.publish_zone_files(load_tables(spark, tables_dir), DEFAULT, run.aside)
    zones = RF.published_zones(spark, run.folder)
    return cut_lineage(zones.groupBy("kind", "layer").agg(F.count(F.lit(1)).alias("features")))


def read_published_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the collections, then load them back as a zones table."""
    with Publication(spark, publish_dir(spark)) as run:
        RF.publish_zone_files(load_tables(spark, tables_dir), DEFAULT, run.aside)
    return cut_lineage(RF.published_zones(spark, run.folder).select(
        "layer", "kind", "id", "name", "geometry_type", "geometry", "lon", "lat"))


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all three stages and replace every published output; they are
    listed with their row counts as read back from storage."""
    return RF.refresh_all(spark, load_tables(spark, tables_dir), DEFAULT, publish_dir(spark))


def publish_web_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the web map's outlines and label points, and return what the new files hold."""
    with Publication(spark, publish_dir(spark)) as run:
        WM.publish_web_map(load_tables(spark, tables_dir), DEFAULT, run.aside)
    return cut_lineage(WM.read_web_map(spark, run.folder))


# -- streams and incremental refresh -------------------------------------------------

def streaming_eviction_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claims table read as a stream to completion into a fresh sink."""
    t = load_tables(spark, tables_dir)
    run = work_dir(spark, "stream-extract")
    return SC.stream_eviction_extract(spark, stream_path(tables_dir, "case_issues"), t, DEFAULT,
                                      f"{run}/sink", f"{run}/checkpoint")


def streaming_geocode_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocodes table read as a stream to completion; the report over
    everything that arrived."""
    t = load_tables(spark, tables_dir)
    run = work_dir(spark, "stream-quality")
    extract = cut_lineage(LC.extract_filings(t, DEFAULT))
    SC.stream_partials(spark, stream_path(tables_dir, "address_geocodes"), "address_geocodes",
                       SC.quality_partial(extract.select("id").distinct(), DEFAULT.min_accuracy),
                       f"{run}/state", f"{run}/checkpoint")
    return SC.current_quality(spark, extract, f"{run}/state")


def streaming_monthly_filings_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocodes table read as a stream to completion; the monthly
    counts of every layer over everything that arrived."""
    t = load_tables(spark, tables_dir)
    run = work_dir(spark, "stream-monthly")
    filings = cut_lineage(LC.extract_filings(t, DEFAULT))
    zones = LC.zones_in_degrees(t, DEFAULT)
    SC.stream_partials(spark, stream_path(tables_dir, "address_geocodes"), "address_geocodes",
                       SC.monthly_partial(filings, zones, DEFAULT),
                       f"{run}/state", f"{run}/checkpoint")
    return SC.current_monthly_counts(spark, f"{run}/state")


def incremental_refresh_located_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the located table as of the median case update time, then
    refresh it incrementally to the current tables."""
    t = load_tables(spark, tables_dir)
    store = work_dir(spark, "located-store")
    snapshot = t.cases.select(F.percentile_approx("updated_at", 0.5)).first()[0]
    IR.refresh(spark, t, DEFAULT, store, snapshot=snapshot)
    return IR.refresh(spark, t, DEFAULT, store)


# Streams and the incremental refresh end equal to the batch results.
STREAMING_EVICTION_EXTRACT_SQL = EXTRACT_EVICTION_FILINGS_SQL
STREAMING_GEOCODE_QUALITY_SQL = GEOCODE_QUALITY_REPORT_SQL
STREAMING_MONTHLY_FILINGS_ALL_LAYERS_SQL = MONTHLY_FILINGS_ALL_LAYERS_SQL
INCREMENTAL_REFRESH_LOCATED_FILINGS_SQL = ST.LOCATED_CTE + """
SELECT case_number, date, lat, lon, tract_id, zip_id, council_id FROM wide
"""


def tract_target_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intersection pieces of tracts with target zones, with both sides' names and the shared
    geometry."""
    return PF.tract_target_overlay(load_tables(spark, tables_dir), DEFAULT)


def dissolve_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's pieces unioned into one outline, clipped to the tracts' extent."""
    return PF.dissolved_targets(load_tables(spark, tables_dir), DEFAULT)


def zone_outline_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each interpolated zone shares with each tract, split into exact trapezoids in degrees."""
    return PF.outline_pieces(load_tables(spark, tables_dir), DEFAULT)


def simplify_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiled outlines with about a fifth of each layer's vertices, shared borders kept shared."""
    return PF.simplified_outlines(load_tables(spark, tables_dir), DEFAULT)


def repaired_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged zone repaired in degrees, with what was changed."""
    b = load_tables(spark, tables_dir).boundaries
    deg = b.select("layer", "vintage", LY.zone_id_any().alias("zone"),
                   G.to_degrees(F.col("geometry"), F.col("srid")).alias("geometry"))
    return SI.repair_report(deg, ["layer", "vintage", "zone"], DEFAULT.cell_deg)


def boundary_layer_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where zones of one layer overlap, and where they leave ground of the study county uncovered."""
    zones = LC.zones_in_degrees(load_tables(spark, tables_dir), DEFAULT).filter("id is not null").dropDuplicates(["layer", "id", "geometry"])
    whole = keep_small(SI.mended_zones(zones, ["zkey"], DEFAULT.cell_deg))
    return FT.layer_faults(whole, LC.study_area(whole), [spec.label for spec in LY.LOCATED_LAYERS], DEFAULT.cell_deg, DEFAULT.broadcast_max_bytes)
