"""Distributed point-in-polygon joins on a grid-cell equi-key.

Spark has no spatial join, so one is built from an equi-join:

* every zone is indexed in each grid cell its bounding box covers;
* a cell through which no edge of the zone passes is either wholly inside
  the zone (kept, flagged ``full``, no edges attached) or wholly outside
  (dropped);
* a cell crossed by the boundary carries the edges that reach into its column;
  of those further along a ray towards +x it keeps only the latitudes at which
  the number of crossings turns from even to odd, however many edges there are;
* a point has exactly one cell, so the join on ``(cx, cy)`` yields each
  candidate zone once, and the exact test runs over a short edge list.

Cell membership of points, edges and zones uses one floor rule, so a point
on a cell line and the edges through it always meet in the same cell.  The
zone index is built from the boundary layers alone; it is broadcast when its
measured size allows and shuffled on the cell key otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketgeo.functions import geometry as G
from docketgeo.session import checked_broadcast


def zone_index(zones: DataFrame, cell: float) -> DataFrame:
    """Grid-cell index of zones whose geometry is in degrees and cleaned.

    Columns: layer, id, zkey, cx, cy, full, edges, turns.
    """
    edge_rows = (zones.select("layer", "zkey", F.explode(G.edges(F.col("geometry"))).alias("e"))
                 .filter(~((F.col("e.x1") == F.col("e.x2")) & (F.col("e.y1") == F.col("e.y2")))))
    banded = edge_rows.withColumn("cy", F.explode(F.sequence(
        G.cell_of(F.least("e.y1", "e.y2"), cell), G.cell_of(F.greatest("e.y1", "e.y2"), cell))))
    bands = banded.groupBy("layer", "zkey", "cy").agg(F.collect_list("e").alias("band"))
    cells = (zones.select("layer", "id", "zkey",
                          F.explode(F.sequence(G.cell_of(F.col("xmin"), cell),
                                               G.cell_of(F.col("xmax"), cell))).alias("cx"),
                          G.cell_of(F.col("ymin"), cell).alias("cy0"),
                          G.cell_of(F.col("ymax"), cell).alias("cy1"))
             .select("layer", "id", "zkey", "cx", F.explode(F.sequence("cy0", "cy1")).alias("cy")))
    cx = F.col("cx")
    touching = F.filter("band", lambda e: (G.cell_of(F.least(e["x1"], e["x2"]), cell) <= cx)
                        & (G.cell_of(F.greatest(e["x1"], e["x2"]), cell) >= cx))
    # An edge counts as near while a point of the cell can lie on it within the tolerance.
    starts = lambda e: G.cell_of(F.least(e["x1"], e["x2"]) - F.lit(G.ON_EDGE_EPS), cell)
    near = F.filter("band", lambda e: (starts(e) <= cx) & (G.cell_of(F.greatest(e["x1"], e["x2"]), cell) >= cx))
    turns = G.crossing_turns(F.filter("band", lambda e: starts(e) > cx), F.col("cy"), cell)
    centre_x = (cx.cast("double") + F.lit(0.5)) * F.lit(cell)
    centre_y = (F.col("cy").cast("double") + F.lit(0.5)) * F.lit(cell)
    indexed = (cells.join(bands, ["layer", "zkey", "cy"], "inner")
               .withColumn("n_touch", F.size(touching))
               .withColumn("full", (F.col("n_touch") == 0)
                           & G.inside_by_parity(centre_x, centre_y, F.col("band")))
               .filter((F.col("n_touch") > 0) | F.col("full"))
               .withColumn("edges", F.when(F.col("full"), F.array().cast(G.EDGES)).otherwise(near))
               .withColumn("turns", F.when(F.col("full"), F.array().cast("array<double>")).otherwise(turns)))
    return indexed.select("layer", "id", "zkey", "cx", "cy", "full", "edges", "turns")


def classify_points(points: DataFrame, index: DataFrame, cell: float,
                    max_broadcast_bytes: int) -> DataFrame:
    """Candidate zones of each point with the exact test applied.

    ``points`` needs ``lon`` and ``lat`` (deduplicate them first: the test
    then runs once per location, however many rows share it).  Returns one
    row per point and zone that contains it or has it on its boundary, with
    ``boundary`` and ``interior`` flags.
    """
    idx = checked_broadcast(index, max_broadcast_bytes, "edges")
    keyed = points.withColumns({"cx": G.cell_of(F.col("lon"), cell),
                                "cy": G.cell_of(F.col("lat"), cell)})
    px, py = F.col("lon"), F.col("lat")
    cand = keyed.join(idx, ["cx", "cy"], "inner")
    status = cand.withColumn("st", G.point_status(px, py, F.col("edges")))
    boundary = ~F.col("full") & F.col("st.on")
    beyond = F.size(F.filter("turns", lambda y: y > py)) % 2 == 1
    parity = F.col("full") | (F.col("st.odd") != beyond)
    return (status.withColumn("boundary", boundary)
            .withColumn("interior", ~F.col("boundary") & parity)
            .filter(F.col("boundary") | F.col("interior"))
            .drop("cx", "cy", "edges", "turns", "full", "st"))


def distinct_points(rows: DataFrame) -> DataFrame:
    """Distinct located coordinates; partial aggregation collapses hot points
    before the shuffle."""
    return (rows.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
            .select("lon", "lat").distinct())


def point_in_polygon_join(points: DataFrame, zones_deg: DataFrame, cell: float,
                          max_broadcast_bytes: int) -> DataFrame:
    """Left spatial join: every zone containing or touching the point, or a
    single row with a null zone.  Repeated point rows stay repeated."""
    index = zone_index(zones_deg, cell)
    located = classify_points(distinct_points(points), index, cell, max_broadcast_bytes)
    matches = located.select("lon", "lat", F.col("id").alias("zone_id"))
    return points.join(matches, ["lon", "lat"], "left")


def area_status(points: DataFrame, area_deg: DataFrame, cell: float,
                max_broadcast_bytes: int) -> DataFrame:
    """Distinct points with their relation to a study area: 'inside',
    'boundary' or 'outside'."""
    pts = distinct_points(points)
    index = zone_index(area_deg, cell)
    hits = (classify_points(pts, index, cell, max_broadcast_bytes)
            .groupBy("lon", "lat")
            .agg(F.max(F.col("interior").cast("int")).alias("any_in"),
                 F.max(F.col("boundary").cast("int")).alias("any_b")))
    return (pts.join(hits, ["lon", "lat"], "left")
            .select("lon", "lat",
                    F.when(F.col("any_b") == 1, F.lit("boundary"))
                    .when(F.col("any_in") == 1, F.lit("inside"))
                    .otherwise(F.lit("outside")).alias("status")))


def points_within(points: DataFrame, area_deg: DataFrame, cell: float,
                  max_broadcast_bytes: int) -> DataFrame:
    """Rows whose point lies strictly inside the area (a spatial semi-join)."""
    inside = (area_status(points, area_deg, cell, max_broadcast_bytes)
              .filter(F.col("status") == "inside").select("lon", "lat"))
    return points.join(inside, ["lon", "lat"], "left_semi")


def points_outside(points: DataFrame, area_deg: DataFrame, cell: float,
                   max_broadcast_bytes: int) -> DataFrame:
    """Rows whose point does not touch the area (a spatial anti-join)."""
    touching = (area_status(points, area_deg, cell, max_broadcast_bytes)
                .filter(F.col("status") != "outside").select("lon", "lat"))
    return points.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).join(
        touching, ["lon", "lat"], "left_anti")


def county_screen_counts(points: DataFrame, area_deg: DataFrame, cell: float,
                         max_broadcast_bytes: int) -> DataFrame:
    """Rows strictly inside, on the boundary of and outside the study area.

    The status is computed once per distinct point and joined back; the
    counts come from a partial aggregation over the rows.
    """
    status = area_status(points, area_deg, cell, max_broadcast_bytes)
    per_point = (points.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
                 .groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("n")))
    joined = per_point.join(status, ["lon", "lat"], "inner")
    s = lambda v: F.coalesce(F.sum(F.when(F.col("status") == v, F.col("n"))), F.lit(0)).cast("long")
    return joined.agg(s("inside").alias("n_inside"), s("boundary").alias("n_boundary"),
                      s("outside").alias("n_outside"))


def segments_intersect(a: Column, b: Column) -> Column:
    """Closed segments share a point (orientation test with collinear cases)."""
    def orient(p1x, p1y, p2x, p2y, qx, qy):
        return F.signum((p2x - p1x) * (qy - p1y) - (p2y - p1y) * (qx - p1x))

    def within(p1x, p1y, p2x, p2y, qx, qy):
        return ((qx >= F.least(p1x, p2x)) & (qx <= F.greatest(p1x, p2x))
                & (qy >= F.least(p1y, p2y)) & (qy <= F.greatest(p1y, p2y)))

    o1 = orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"])
    o2 = orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"])
    o3 = orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"])
    o4 = orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"])
    proper = (o1 * o2 <= 0) & (o3 * o4 <= 0) & ~((o1 == 0) & (o2 == 0))
    collinear = ((o1 == 0) & (o2 == 0) & (
        within(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"])
        | within(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"])
        | within(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"])
        | within(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"])))
    return proper | collinear


def zone_contacts(zones_deg: DataFrame, areas_deg: DataFrame, cell: float,
                  max_broadcast_bytes: int) -> DataFrame:
    """Pairs of a zone and an area that share at least one point, contact included.

    Two polygons meet when an edge of one meets an edge of the other, or when
    one lies wholly inside the other; the first is found by pairing edges in
    shared grid cells, the second by testing one vertex of every part of each
    side against the other with the point index.  Returns ``z_layer``,
    ``z_zkey``, ``a_layer`` and ``a_zkey``, each pair once.
    """
    pair = ["z_layer", "z_zkey", "a_layer", "a_zkey"]
    named = lambda tag: (F.col("layer").alias(f"{tag}_layer"), F.col("zkey").alias(f"{tag}_zkey"))

    def edge_cells(df: DataFrame, tag: str) -> DataFrame:
        e = df.select(*named(tag), F.explode(G.edges(F.col("geometry"))).alias(f"{tag}_e"))
        ex = F.col(f"{tag}_e")
        return (e.withColumn("cx", F.explode(F.sequence(G.cell_of(F.least(ex["x1"], ex["x2"]), cell),
                                                         G.cell_of(F.greatest(ex["x1"], ex["x2"]), cell))))
                .withColumn("cy", F.explode(F.sequence(G.cell_of(F.least(ex["y1"], ex["y2"]), cell),
                                                        G.cell_of(F.greatest(ex["y1"], ex["y2"]), cell)))))

    ze = edge_cells(zones_deg, "z")
    ae = checked_broadcast(edge_cells(areas_deg, "a"), max_broadcast_bytes)
    by_edges = (ze.join(ae, ["cx", "cy"], "inner")
                .filter(segments_intersect(F.col("z_e"), F.col("a_e"))).select(*pair))

    def held(inner: DataFrame, inner_tag: str, outer: DataFrame, outer_tag: str) -> DataFrame:
        """Pairs where a part of ``inner`` starts in ``outer``."""
        parts = inner.select(*named(inner_tag), F.explode("geometry").alias("part"))
        v = F.element_at(F.element_at(F.col("part"), 1), 1)
        starts = parts.select(f"{inner_tag}_layer", f"{inner_tag}_zkey", v["x"].alias("lon"), v["y"].alias("lat"))
        holders = classify_points(starts.select("lon", "lat").distinct(), zone_index(outer, cell), cell,
                                  max_broadcast_bytes).select("lon", "lat", *named(outer_tag))
        return starts.join(holders, ["lon", "lat"]).select(*pair)

    return (by_edges.unionByName(held(zones_deg, "z", areas_deg, "a"))
            .unionByName(held(areas_deg, "a", zones_deg, "z")).distinct())


def zones_intersecting(zones_deg: DataFrame, areas_deg: DataFrame, cell: float,
                       max_broadcast_bytes: int) -> DataFrame:
    """Zones that share at least one point with an area, contact included.  They come back whole."""
    hits = zone_contacts(zones_deg, areas_deg, cell, max_broadcast_bytes).select(
        F.col("z_layer").alias("layer"), F.col("z_zkey").alias("zkey"))
    return zones_deg.join(hits, ["layer", "zkey"], "left_semi")
