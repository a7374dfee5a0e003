"""Column expressions over polygon arrays.

A geometry is ``array<array<array<struct<x,y>>>>``: parts, rings, vertices.
Everything here is a built-in higher-order function (``transform``,
``filter``, ``aggregate``, ``exists``), so it runs inside the JVM on whole
columns; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketgeo.config import EARTH_RADIUS_M, MERCATOR_RADIUS_M

EDGE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x1", "y1", "x2", "y2")])
EDGES = T.ArrayType(EDGE)

# Distance below which a point counts as lying on an edge, in coordinate
# units; far below the 1e-7 resolution of the coordinates.
ON_EDGE_EPS = 1e-12


def vertex(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def map_vertices(geometry: Column, fn) -> Column:
    """Apply ``fn(vertex) -> vertex`` to every vertex, keeping the nesting."""
    return F.transform(geometry, lambda part: F.transform(
        part, lambda ring: F.transform(ring, fn)))


def mercator_to_degrees(v: Column) -> Column:
    """Spherical Mercator metres to longitude and latitude in degrees."""
    r = F.lit(MERCATOR_RADIUS_M)
    lon = F.degrees(v["x"] / r)
    lat = F.degrees(F.lit(2.0) * F.atan(F.exp(v["y"] / r)) - F.lit(math.pi / 2))
    return vertex(lon, lat)


def to_degrees(geometry: Column, srid: Column) -> Column:
    """Bring a geometry to geographic degrees.

    4269 and 4326 keep their vertices (the datum shift between them is below
    the coordinates' precision for this purpose); 3857 is converted in closed
    form; any other reference system is rejected.
    """
    return (F.when(srid.isin(4269, 4326), geometry)
            .when(srid == 3857, map_vertices(geometry, mercator_to_degrees))
            .otherwise(F.raise_error(F.concat(F.lit("unsupported srid "), srid.cast("string")))))


def from_degrees(geometry: Column, srid: int) -> Column:
    """Bring a geometry in geographic degrees to another reference system: 4269, 4326 or 3857."""
    if srid in (4269, 4326):
        return geometry
    if srid != 3857:
        raise ValueError(f"unsupported srid {srid}")
    r = F.lit(MERCATOR_RADIUS_M)
    return map_vertices(geometry, lambda v: vertex(
        r * F.radians(v["x"]), r * F.log(F.tan(F.lit(math.pi / 4) + F.radians(v["y"]) / 2))))


def dedupe_ring(ring: Column) -> Column:
    """Drop vertices equal to their predecessor."""
    return F.filter(ring, lambda v, i: (i == 0) | (v != F.element_at(ring, F.greatest(i, F.lit(1)))))


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the ring does not end on it."""
    return F.when((F.size(ring) > 0) & (F.element_at(ring, 1) != F.element_at(ring, -1)),
                  F.concat(ring, F.array(F.element_at(ring, 1)))).otherwise(ring)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a closed ring, positive when counter-clockwise.

    Vertices are shifted to the first one before multiplying, which keeps
    the products small and the sum exact to many more digits.
    """
    x0 = F.element_at(ring, 1)["x"]
    y0 = F.element_at(ring, 1)["y"]
    idx = F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(
        F.array().cast("array<int>"))
    term = lambda i: ((ring[i]["x"] - x0) * (ring[i + 1]["y"] - y0)
                      - (ring[i + 1]["x"] - x0) * (ring[i]["y"] - y0))
    return F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + term(i)) / F.lit(2.0)


def orient_ring(ring: Column, is_shell: Column) -> Column:
    """Shells counter-clockwise, holes clockwise."""
    a = ring_signed_area(ring)
    return F.when((is_shell & (a < 0)) | (~is_shell & (a > 0)), F.reverse(ring)).otherwise(ring)


def map_rings(geometry: Column, fn) -> Column:
    """Apply ``fn(ring, ring_index) -> ring`` to every ring."""
    return F.transform(geometry, lambda part: F.transform(part, fn))


def clean_geometry(geometry: Column) -> Column:
    """Drop repeated vertices, close every ring and orient the rings.

    Each step is its own pass with the ring bound to a lambda variable, so no
    intermediate expression is evaluated twice.
    """
    deduped = map_rings(geometry, lambda ring, ri: dedupe_ring(ring))
    closed = map_rings(deduped, lambda ring, ri: close_ring(ring))
    return map_rings(closed, lambda ring, ri: orient_ring(ring, ri == 0))


def all_vertices(geometry: Column) -> Column:
    return F.flatten(F.flatten(geometry))


def bbox(geometry: Column) -> dict[str, Column]:
    """Bounding box of all vertices."""
    vs = all_vertices(geometry)
    return {
        "xmin": F.array_min(F.transform(vs, lambda v: v["x"])),
        "ymin": F.array_min(F.transform(vs, lambda v: v["y"])),
        "xmax": F.array_max(F.transform(vs, lambda v: v["x"])),
        "ymax": F.array_max(F.transform(vs, lambda v: v["y"])),
    }


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a closed ring."""
    idx = F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.struct(
        ring[i]["x"].alias("x1"), ring[i]["y"].alias("y1"),
        ring[i + 1]["x"].alias("x2"), ring[i + 1]["y"].alias("y2")))


def edges(geometry: Column) -> Column:
    """All edges of all rings of all parts."""
    return F.flatten(F.flatten(F.transform(geometry, lambda part: F.transform(part, ring_edges))))


def crossings(px: Column, py: Column, es: Column) -> Column:
    """Edges crossed by the ray from the point towards +x (half-open rule)."""
    def crosses(e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        return F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))
    return F.aggregate(es, F.lit(0), lambda acc, e: acc + crosses(e))


def on_edge(px: Column, py: Column, e) -> Column:
    """The point lies on the segment, within ``ON_EDGE_EPS``."""
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    cross = dx * (py - e["y1"]) - dy * (px - e["x1"])
    length = F.sqrt(dx * dx + dy * dy)
    return ((py >= F.least(e["y1"], e["y2"]) - F.lit(ON_EDGE_EPS))  # the box first: it rules out most edges
            & (py <= F.greatest(e["y1"], e["y2"]) + F.lit(ON_EDGE_EPS))
            & (px >= F.least(e["x1"], e["x2"]) - F.lit(ON_EDGE_EPS))
            & (px <= F.greatest(e["x1"], e["x2"]) + F.lit(ON_EDGE_EPS))
            & (F.abs(cross) <= F.lit(ON_EDGE_EPS) * length))


def point_status(px: Column, py: Column, es: Column) -> Column:
    """One pass over the edges: struct of ``on`` (the point lies on an edge)
    and ``odd`` (the ray towards +x crosses an odd number of edges)."""
    def step(acc, e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        crosses = straddles & (px < x_at)
        return F.struct((acc["on"] | on_edge(px, py, e)).alias("on"),
                        (acc["odd"] != F.coalesce(crosses, F.lit(False))).alias("odd"))
    start = F.struct(F.lit(False).alias("on"), F.lit(False).alias("odd"))
    return F.aggregate(es, start, step)


def crossing_turns(es: Column, cy: Column, cell: float) -> Column:
    """Latitudes that tell how a ray towards +x crosses edges which all lie beyond its start.

    Such a ray at latitude ``py`` in the band ``cy`` crosses an odd number of
    ``es`` exactly if an odd number of the returned values is above ``py``.
    An edge is crossed if one of its ends is above and the other is not, so
    ends that two edges share cancel out and an outline leaves few.
    """
    def toggle(ys, y):
        band = cell_of(y, cell)
        y = F.when(band > cy, F.lit(math.inf)).otherwise(y)
        return (F.when(band < cy, ys).when(F.array_contains(ys, y), F.array_remove(ys, y))
                .otherwise(F.concat(ys, F.array(y))))
    return F.aggregate(F.flatten(F.transform(es, lambda e: F.array(e["y1"], e["y2"]))),
                       F.array().cast("array<double>"), toggle)


def inside_by_parity(px: Column, py: Column, es: Column) -> Column:
    """Even-odd rule over all rings, so holes and islands need no special case."""
    return (crossings(px, py, es) % 2) == 1


def equal_area(v: Column) -> Column:
    """Lambert cylindrical equal-area coordinates in metres on the sphere."""
    r = F.lit(EARTH_RADIUS_M)
    return vertex(r * F.radians(v["x"]), r * F.sin(F.radians(v["y"])))


def area_m2(geometry_deg: Column) -> Column:
    """Area on the sphere: shells minus holes, summed over parts.

    Rings are projected to an equal-area cylinder, where the planar shoelace
    formula gives spherical areas up to the straight-edge approximation.
    """
    projected = map_vertices(geometry_deg, equal_area)
    ring_areas = F.flatten(F.transform(projected, lambda part: F.transform(
        part, lambda ring, ri: F.when(ri == 0, F.abs(ring_signed_area(ring)))
        .otherwise(-F.abs(ring_signed_area(ring))))))
    return F.aggregate(ring_areas, F.lit(0.0), lambda acc, a: acc + a)


def outline_m(geometry_deg: Column) -> Column:
    """Length in metres of all rings, holes included."""
    north = lambda e: F.radians(e["y2"] - e["y1"])
    east = lambda e: F.radians(e["x2"] - e["x1"]) * F.cos(F.radians((e["y1"] + e["y2"]) / 2))
    return F.lit(EARTH_RADIUS_M) * F.aggregate(edges(geometry_deg), F.lit(0.0), lambda acc, e: acc + F.hypot(east(e), north(e)))


def cell_of(coord: Column, cell: float) -> Column:
    """Grid cell index of a coordinate; one rule for points, edges and zones."""
    return F.floor(coord / F.lit(cell)).cast("long")
