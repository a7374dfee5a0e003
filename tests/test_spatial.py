"""Point-in-polygon, area weights and overlay on hand-built shapes."""

import random

from pyspark.sql import functions as F
from docketgeo.operators import layers as LY
from docketgeo.operators import spatial as SP
from docketgeo.sources.tables import GEOMETRY

SQUARE = [[(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)],
          [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 1.0), (1.0, 1.0)]]   # hole, clockwise
ISLAND = [[(1.2, 1.2), (1.8, 1.2), (1.8, 1.8), (1.2, 1.8), (1.2, 1.2)]]    # inside the hole
EAST = [[(4.0, 0.0), (8.0, 0.0), (8.0, 4.0), (4.0, 4.0), (4.0, 0.0)]]


def zones_df(spark, rows):
    data = [(layer, zid, [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in geom], 4326)
            for layer, zid, geom in rows]
    df = spark.createDataFrame(data, f"layer string, id string, geometry {GEOMETRY.simpleString()}, srid int")
    return LY.in_degrees(df)


def test_point_in_polygon_cases(spark):
    zones = zones_df(spark, [("a", "sq", [SQUARE, ISLAND]), ("a", "east", [EAST])])
    pts = spark.createDataFrame([
        ("inside", 0.5, 0.5), ("in_hole", 1.5, 1.1), ("on_island", 1.5, 1.5),
        ("shared_edge", 4.0, 2.0), ("corner", 4.0, 4.0), ("outside", 9.0, 9.0),
        ("hole_edge", 1.0, 1.5), ("repeat", 0.5, 0.5)], "name string, lon double, lat double")
    got = SP.point_in_polygon_join(pts, zones, cell=0.7, max_broadcast_bytes=1 << 20)
    rows = sorted((r["name"], r["zone_id"]) for r in got.collect())
    assert rows == sorted([
        ("inside", "sq"), ("repeat", "sq"), ("in_hole", None), ("on_island", "sq"),
        ("shared_edge", "sq"), ("shared_edge", "east"), ("corner", "sq"), ("corner", "east"),
        ("outside", None), ("hole_edge", "sq")])


def test_results_do_not_depend_on_cell_size(spark):
    zones = zones_df(spark, [("a", "sq", [SQUARE, ISLAND]), ("a", "east", [EAST])])
    pts = spark.range(0, 400).select(
        (F.col("id") % 20 * 0.45 - 0.3).alias("lon"), (F.floor(F.col("id") / 20) * 0.23 - 0.2).alias("lat"))
    counts = []
    for cell in (0.05, 0.5, 3.0):
        got = SP.point_in_polygon_join(pts, zones, cell=cell, max_broadcast_bytes=0)
        counts.append(sorted((r["lon"], r["lat"], r["zone_id"] or "") for r in got.collect()))
    assert counts[0] == counts[1] == counts[2]


def test_cells_carry_only_their_own_edges(spark):
    """A comb whose 300 teeth end far east of its straight western side: western cells hold a few values, not every tooth."""
    teeth = [(x, y / 1000) for i in range(300) for x, y in ((0.9, 2 * i), (0.5 + i / 1000, 2 * i + 1))]
    ring = [(0.0, 0.0), *teeth, (0.9, 0.6), (0.0, 0.6), (0.0, 0.0)]
    index = SP.zone_index(zones_df(spark, [("a", "1", [[ring]])]), 0.1)
    west = index.filter("cx = 0").agg(F.max(F.size("edges") + F.size("turns"))).first()[0]
    assert west <= 6

    rng = random.Random(5)
    points = list({(rng.randrange(-100, 1000) / 1000, rng.randrange(-50, 650) / 1000 + d) for d in (0.0, 0.0003) for _ in range(1500)})
    inside = set()
    for px, py in points:
        odd = False
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            odd ^= (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1)
        if odd:
            inside.add((px, py))
    got = SP.classify_points(spark.createDataFrame(points, "lon double, lat double"), index, 0.1, 10**8).collect()
    border = {(r.lon, r.lat) for r in got if r.boundary}
    assert {(r.lon, r.lat) for r in got if r.interior} == inside - border and len(inside - border) > 500
