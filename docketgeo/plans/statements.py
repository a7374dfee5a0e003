"""Shared fragments of the DuckDB statements that state what jobs return.

Each job module keeps the statement of its own result as a top-level
``*_SQL`` constant beside the job.  The statements are written independently
of the Spark plans: point-in-polygon by ray casting against every edge of a
zone, the wide located table built with one explicit join per layer, and no
grid index.  They read views named after the input tables.
"""

from __future__ import annotations

EXTRACT_CTE = """
extract AS (
  SELECT c.case_id AS id, c.district, c.date_filed, c.date_closed, c.status,
         i.issue_id, i.description, i.disposition
  FROM court_cases c JOIN case_issues i ON i.case_id = c.case_id
  WHERE c.district = 'LARKSPUR' AND c.case_type = 'SC'
    AND c.date_filed BETWEEN DATE '2018-01-01' AND DATE '2024-06-30'
    AND regexp_matches(i.description, 'RENT|FORCI|EVICT|DETAIN'))"""

JOINED_CTE = EXTRACT_CTE + """,
geo AS (
  SELECT case_ref,
         CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
         CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
         CASE WHEN isnan(geo_accuracy) THEN NULL ELSE geo_accuracy END AS geo_accuracy
  FROM address_geocodes),
joined AS (
  SELECT md5(x.id) AS case_number, x.date_filed AS date, x.issue_id, x.description,
         g.lat, g.lon, g.geo_accuracy
  FROM extract x LEFT JOIN geo g ON g.case_ref = x.id)"""

SCREENED_CTE = JOINED_CTE + """,
screened AS (
  SELECT * FROM joined
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND geo_accuracy >= 0.85)"""

# Title case of each space-separated word, small words lowered after the
# first, and the recurring misspelling fixed.
TRIBAL_NAME_SQL = """replace(array_to_string(list_transform(string_split(tribal_area, ' '),
    lambda w, i: CASE WHEN i > 1 AND lower(w) IN
      ('of', 'the', 'and', 'or', 'in', 'on', 'at', 'to', 'for', 'by', 'a', 'an')
    THEN lower(w) ELSE upper(w[1]) || lower(w[2:]) END), ' '), 'Indain', 'Indian')"""

ZONES_CTE = """
zones AS (
  SELECT 'county' AS layer, geoid AS id, namelsad AS name, NULL::VARCHAR AS md,
         NULL::VARCHAR AS tribal, geometry, srid
    FROM boundary_zones WHERE layer = 'county' AND geoid = '91027'
  UNION ALL SELECT 'precinct', geoid, namelsad, NULL, NULL, geometry, srid
    FROM boundary_zones WHERE layer = 'precinct' AND countyfp = '027'
  UNION ALL SELECT 'tract', geoid, namelsad, NULL, NULL, geometry, srid
    FROM boundary_zones WHERE layer = 'tract' AND vintage = 2020
  UNION ALL SELECT 'zip', geoid, NULL, NULL, NULL, geometry, srid
    FROM boundary_zones WHERE layer = 'zcta'
  UNION ALL SELECT 'city', geoid, name, nullif(regexp_extract(namelsad, 'city|town'), ''),
         NULL, geometry, srid
    FROM boundary_zones WHERE layer = 'place'
  UNION ALL SELECT 'council', district_code, 'City Council ' || name, NULL, NULL, geometry, srid
    FROM boundary_zones WHERE layer = 'council'
  UNION ALL SELECT 'school', district_code, name, NULL, NULL, geometry, srid
    FROM boundary_zones WHERE layer = 'school' AND countyfp = 'LARKSPUR'
  UNION ALL SELECT 'federal_house', geoid, namelsad, NULL, NULL, geometry, srid
    FROM boundary_zones WHERE layer = 'congress'
  UNION ALL SELECT 'state_house', geoid, namelsad, NULL, NULL, geometry, srid
    FROM boundary_zones WHERE layer = 'state_house'
  UNION ALL SELECT 'state_senate', geoid, namelsad, NULL, NULL, geometry, srid
    FROM boundary_zones WHERE layer = 'state_senate'
  UNION ALL SELECT 'judicial', district_code, 'Judicial District ' || district_code, NULL, NULL,
         geometry, srid
    FROM boundary_zones WHERE layer = 'judicial'
  UNION ALL SELECT 'tribal', CAST(CAST(tribal_utm AS BIGINT) AS VARCHAR), name, NULL,
         """ + TRIBAL_NAME_SQL + """, geometry, srid
    FROM boundary_zones WHERE layer = 'tribal' AND name IS NOT NULL)"""

# Every vertex in degrees (EPSG:3857 converted in closed form) and every
# edge, including the closing edge of a ring that does not end on its start.
def edges_cte(zones: str = "zones", tag: str = "") -> str:
    """CTEs ``parts``, ``rings``, ``verts`` and ``edges`` (each suffixed with
    ``tag``) over the zones CTE named ``zones``."""
    return f"""
parts{tag} AS (
  SELECT layer, id, zr, srid, unnest(geometry) AS part, generate_subscripts(geometry, 1) AS pn
  FROM (SELECT *, row_number() OVER (ORDER BY md5(CAST(z0 AS VARCHAR))) AS zr
        FROM {zones} z0)),
rings{tag} AS (
  SELECT layer, id, zr, srid, pn, unnest(part) AS ring, generate_subscripts(part, 1) AS rn
  FROM parts{tag}),
verts{tag} AS (
  SELECT layer, id, zr, pn, rn, vn, nv,
         CASE WHEN srid = 3857 THEN degrees(v.x / 6378137.0) ELSE v.x END AS x,
         CASE WHEN srid = 3857 THEN degrees(2 * atan(exp(v.y / 6378137.0)) - pi() / 2)
              ELSE v.y END AS y
  FROM (SELECT layer, id, zr, srid, pn, rn, unnest(ring) AS v,
               generate_subscripts(ring, 1) AS vn, len(ring) AS nv FROM rings{tag})),
edges{tag} AS (
  SELECT a.layer, a.id, a.zr, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM verts{tag} a JOIN verts{tag} b
    ON a.zr = b.zr AND a.pn = b.pn AND a.rn = b.rn
   AND (b.vn = a.vn + 1 OR (a.vn = a.nv AND b.vn = 1 AND (a.x <> b.x OR a.y <> b.y))))"""


# Every vertex in degrees (EPSG:3857 converted in closed form) and every
# edge, including the closing edge of a ring that does not end on its start.
# Features are numbered by a hash of the whole row, so repeated ids stay
# apart and only identical rows (which give identical results) tie.
EDGES_CTE = edges_cte()


def pip_cte(points_query: str) -> str:
    """``pts`` (px, py) from ``points_query`` and ``matches``: every zone
    whose interior holds the point or whose boundary passes through it, with
    an ``interior`` flag.  Brute force over all edges in the point's y band."""
    return f"""
pts AS ({points_query}),
hits AS (
  SELECT p.px, p.py, e.layer, e.id, e.zr,
         sum(CASE WHEN (e.y1 > p.py) <> (e.y2 > p.py)
                   AND p.px < e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                  THEN 1 ELSE 0 END) AS cr,
         bool_or((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1) = 0
                 AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS onb
  FROM pts p JOIN edges e ON p.py >= least(e.y1, e.y2) AND p.py <= greatest(e.y1, e.y2)
  GROUP BY ALL),
matches AS (
  SELECT px, py, layer, id, zr, (cr % 2 = 1) AND NOT onb AS interior
  FROM hits WHERE onb OR cr % 2 = 1)"""


# Located-table layer columns: (layer, name column, extra columns, id column).
LOCATED_COLUMNS = (
    ("county", "county", (), "county_id"),
    ("precinct", "precinct", (), "precinct_id"),
    ("tract", "tract", (), "tract_id"),
    ("zip", None, (), "zip_id"),
    ("city", "city", (("md", "municipal_designation"),), "city_id"),
    ("council", "council", (), "council_id"),
    ("school", "school", (), "school_id"),
    ("federal_house", "federal_house", (), "federal_house_id"),
    ("state_house", "state_house", (), "state_house_id"),
    ("state_senate", "state_senate", (), "state_senate_id"),
    ("judicial", "judicial", (), "judicial_id"),
    ("tribal", "tribal_nation", (("tribal", "tribal"),), "tribal_id"),
)

# Download key column and its Geography label, in download order.
DOWNLOAD_KEYS = (
    ("county_id", "County"), ("precinct_id", "Precinct"), ("tract_id", "Tract"),
    ("zip_id", "Zip"), ("city", "City"), ("council_id", "Council"), ("school_id", "School"),
    ("federal_house_id", "Federal House"), ("state_house_id", "State House"),
    ("state_senate_id", "State Senate"), ("judicial_id", "Judicial"), ("tribal_id", "Tribal"),
)


def _wide_select() -> str:
    cols = ["r.case_number", "r.date", "r.lat", "r.lon"]
    joins = []
    for i, (layer, name_col, extras, id_col) in enumerate(LOCATED_COLUMNS):
        a = f"m{i}"
        if name_col:
            cols.append(f"{a}.name AS {name_col}")
        cols.extend(f"{a}.{src} AS {dst}" for src, dst in extras)
        cols.append(f"{a}.id AS {id_col}")
        joins.append(f"LEFT JOIN zm {a} ON {a}.px = r.lon AND {a}.py = r.lat AND {a}.layer = '{layer}'")
    return "SELECT " + ", ".join(cols) + " FROM lrows r " + " ".join(joins)


# The located filings table: screened rows strictly inside the county, one
# row per combination of zone matches across the twelve layers.
LOCATED_CTE = ("WITH " + SCREENED_CTE + "," + ZONES_CTE + "," + EDGES_CTE + ","
               + pip_cte("SELECT DISTINCT lon AS px, lat AS py FROM screened") + """,
inside AS (SELECT px, py FROM matches WHERE layer = 'county' AND interior),
lrows AS (SELECT s.* FROM screened s JOIN inside i ON s.lon = i.px AND s.lat = i.py),
zr AS (SELECT *, row_number() OVER (ORDER BY md5(CAST(z0 AS VARCHAR))) AS zr
       FROM zones z0),
zm AS (SELECT m.px, m.py, m.layer, z.id, z.name, z.md, z.tribal
       FROM matches m JOIN zr z ON z.zr = m.zr
       JOIN inside i ON i.px = m.px AND i.py = m.py),
wide AS (""" + _wide_select() + ")")


def download_rows(extra_cols: str = "") -> str:
    """One row per located row and layer key: NAME, Geography and rank."""
    parts = [f"SELECT CAST({key} AS VARCHAR) AS NAME, '{label}' AS Geography, {rank} AS layer_rank, "
             f"date, case_number{extra_cols} FROM wide"
             for rank, (key, label) in enumerate(DOWNLOAD_KEYS)]
    return " UNION ALL ".join(parts)


ACS_CODES = (
    ("tot_pop", "B01003_001"), ("pop_u18", "B17006_001"), ("med_inc", "B19013_001"),
    ("med_rent", "B25031_001"), ("his_pop", "B03002_012"), ("wh_pop", "B03002_003"),
    ("bl_pop", "B03002_004"), ("as_pop", "B03002_006"), ("rohh", "B25106_024"),
    ("thh", "B25106_001"), ("pop_bp", "B17020_002"), ("bp_u18", "B17006_002"),
    ("med_val", "B25097_001"), ("rcb1", "B25106_028"), ("rcb2", "B25106_032"),
    ("rcb3", "B25106_036"), ("rcb4", "B25106_040"), ("rcb5", "B25106_044"),
)

ACS_WIDE_CTE = """
acs AS (
  SELECT geography, geoid, min(name) AS name, """ + ", ".join(
    f"max(CASE WHEN variable = '{code}' THEN estimate END) AS {alias}E"
    for alias, code in ACS_CODES) + """
  FROM (SELECT DISTINCT geography, geoid, name, variable, estimate FROM census_estimates
        WHERE year = 2019 AND survey = 'acs5')
  GROUP BY geography, geoid)"""

DIRECT_CTE = ACS_WIDE_CTE + """,
direct AS (
  SELECT geography, geoid AS id, name, tot_popE AS pop,
         pop_bpE / nullif(tot_popE, 0) AS pvr, bp_u18E / nullif(pop_u18E, 0) AS cpr,
         rohhE / nullif(thhE, 0) AS prh, rohhE AS rhh, med_rentE AS mgr, med_valE AS mpv,
         med_incE AS mhi, (rcb1E + rcb2E + rcb3E + rcb4E + rcb5E) / nullif(rohhE, 0) AS rb,
         as_popE / nullif(tot_popE, 0) AS pca, bl_popE / nullif(tot_popE, 0) AS pcb,
         wh_popE / nullif(tot_popE, 0) AS pcw, his_popE / nullif(tot_popE, 0) AS pch
  FROM acs)"""

# Place and zip zones sharing a point with the county: an edge of one meets
# an edge of the other, or a vertex of one lies in or on the other.
TOUCHING_CTE = """
tzones AS (
  SELECT layer, geoid AS id, namelsad AS name, geometry, srid FROM boundary_zones
  WHERE layer IN ('place', 'zcta') OR (layer = 'county' AND geoid = '91027')),""" + edges_cte("tzones", "_t") + """,
ze AS (SELECT * FROM edges_t WHERE layer <> 'county'),
ce AS (SELECT * FROM edges_t WHERE layer = 'county'),
orient AS (
  SELECT z.layer, z.id, z.zr,
    sign((z.x2 - z.x1) * (c.y1 - z.y1) - (z.y2 - z.y1) * (c.x1 - z.x1)) AS o1,
    sign((z.x2 - z.x1) * (c.y2 - z.y1) - (z.y2 - z.y1) * (c.x2 - z.x1)) AS o2,
    sign((c.x2 - c.x1) * (z.y1 - c.y1) - (c.y2 - c.y1) * (z.x1 - c.x1)) AS o3,
    sign((c.x2 - c.x1) * (z.y2 - c.y1) - (c.y2 - c.y1) * (z.x2 - c.x1)) AS o4,
    z.x1 AS ax1, z.y1 AS ay1, z.x2 AS ax2, z.y2 AS ay2,
    c.x1 AS bx1, c.y1 AS by1, c.x2 AS bx2, c.y2 AS by2
  FROM ze z JOIN ce c
    ON least(z.x1, z.x2) <= greatest(c.x1, c.x2) AND least(c.x1, c.x2) <= greatest(z.x1, z.x2)
   AND least(z.y1, z.y2) <= greatest(c.y1, c.y2) AND least(c.y1, c.y2) <= greatest(z.y1, z.y2)),
by_edges AS (
  SELECT DISTINCT layer, id, zr FROM orient
  WHERE (o1 * o2 <= 0 AND o3 * o4 <= 0 AND NOT (o1 = 0 AND o2 = 0))
     OR (o1 = 0 AND o2 = 0)),
first_v AS (SELECT layer, id, zr, x AS px, y AS py FROM verts_t WHERE rn = 1 AND vn = 1),
zone_in AS (
  SELECT DISTINCT f.layer, f.id, f.zr FROM first_v f JOIN ce e
    ON f.py >= least(e.y1, e.y2) AND f.py <= greatest(e.y1, e.y2)
  GROUP BY f.layer, f.id, f.zr, f.px, f.py
  HAVING sum(CASE WHEN (e.y1 > f.py) <> (e.y2 > f.py)
                   AND f.px < e.x1 + (f.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                  THEN 1 ELSE 0 END) % 2 = 1),
county_in AS (
  SELECT DISTINCT e.layer, e.id, e.zr FROM first_v f JOIN ze e
    ON f.layer = 'county' AND f.py >= least(e.y1, e.y2) AND f.py <= greatest(e.y1, e.y2)
  GROUP BY e.layer, e.id, e.zr, f.px, f.py
  HAVING sum(CASE WHEN (e.y1 > f.py) <> (e.y2 > f.py)
                   AND f.px < e.x1 + (f.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                  THEN 1 ELSE 0 END) % 2 = 1),
touching AS (SELECT * FROM by_edges UNION SELECT * FROM zone_in UNION SELECT * FROM county_in),
touching_zones AS (
  SELECT z.layer, z.id, z.name FROM touching t
  JOIN (SELECT *, row_number() OVER (ORDER BY md5(CAST(z0 AS VARCHAR))) AS zr
        FROM tzones z0) z ON z.zr = t.zr
  WHERE z.layer <> 'county')"""
