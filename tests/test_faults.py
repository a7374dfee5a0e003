"""Overlaps and gaps of boundary layers, on squares made up for the tests."""

from math import cos, pi, radians

import pytest
from pyspark.sql import functions as F

from docketgeo.config import EARTH_RADIUS_M
from docketgeo.functions import geometry as G
from docketgeo.operators import faults as FT
from docketgeo.sources.tables import GEOMETRY

UNIT = 0.01  # degrees; the squares lie on the equator
METRES = UNIT * pi / 180 * EARTH_RADIUS_M


def box(x0, y0, x1, y1, hole=None):
    ring = lambda a, b, c, d: [{"x": 10 + UNIT * x, "y": UNIT * y} for x, y in ((a, b), (c, b), (c, d), (a, d), (a, b))]
    return [ring(x0, y0, x1, y1), *([ring(*hole)[::-1]] if hole else [])]


def zones(spark, rows):
    made = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"zkey long, layer string, id string, geometry {GEOMETRY.simpleString()}")
    return made.withColumns(G.bbox(F.col("geometry")))


@pytest.fixture(scope="module")
def found(spark):
    rows = [("slivers", "b", [box(2 - 0.001, 0, 4, 3)]), ("slivers", "a", [box(0, 0, 2, 4)]), ("slivers", "c", [box(2.5, 3.25, 3, 3.5)]),
            ("corners", "d", [box(0, 0, 2, 2)]), ("corners", "e", [box(2, 2, 4, 4)]),
            ("whole", "f", [box(0, 0, 3, 4)]), ("whole", "f", [box(1, 0, 5, 9)]), ("whole", "g", [box(0, -1, 4, 0)]),
            ("ring", "h", [box(0, 0, 4, 4, hole=(1, 1, 3, 3))]), ("ring", "i", [box(1, 1, 3, 3)]), ("ring", "j", [box(0, 0, 1, 0.5), box(5, 5, 6, 6)]),
            ("outside", "k", [box(0, 0, 4, 4), box(7, 0, 9, 2)]), ("outside", "l", [box(8, 1, 10, 3)]), ("outside", "m", [box(8, 1, 9, 2)])]
    area = zones(spark, [("county", "s", [box(0, 0, 4, 4)])])
    out = FT.layer_faults(zones(spark, rows), area, ["slivers", "corners", "whole", "ring", "outside", "empty"], 0.02, 2 ** 20).collect()
    return {layer: sorted(((r["kind"], r["zone_a"], r["zone_b"], r["area_m2"] / METRES ** 2, r["width_m"] / METRES,
                            (r["x"] - 10) / UNIT, r["y"] / UNIT) for r in out if r["layer"] == layer), key=str)
            for layer in {r["layer"] for r in out}}


def test_every_fault_has_its_area_width_and_a_point_inside(found):
    near = lambda v: pytest.approx(v, rel=1e-4)
    assert set(found) == {"slivers", "corners", "ring", "outside", "empty"}
    gap, sliver = found["slivers"]
    assert gap[:5] == ("gap", None, None, near(2 - 0.125), near(2 * (2 - 0.125) / (6 + 1.5)))
    assert 2 < gap[5] < 4 and 3 < gap[6] < 4 and not (2.5 <= gap[5] <= 3 and 3.25 <= gap[6] <= 3.5)
    assert sliver[:5] == ("overlap", "a", "b", near(0.003), near(0.006 / 6.002)) and 1.999 < sliver[5] < 2 and 0 < sliver[6] < 3
    assert [f[0] for f in found["corners"]] == ["gap", "gap"] and all(f[3:5] == (near(4), near(1)) for f in found["corners"])
    assert {(f[5] > 2, f[6] > 2) for f in found["corners"]} == {(True, False), (False, True)}
    assert [f[:4] for f in found["ring"]] == [("overlap", "h", "j", near(0.5))]
    assert [f[:4] for f in found["outside"]] == [("overlap", "k", "l", near(1)), ("overlap", "k", "m", near(1)), ("overlap", "l", "m", near(1))]
    assert [f[:4] for f in found["empty"]] == [("gap", None, None, near(16))]


def test_outlines_are_measured_with_their_holes(spark):
    north = [[{"x": v["x"], "y": v["y"] + 60} for v in ring] for ring in box(0, 0, 4, 4, hole=(1, 1, 2, 2))]
    row = spark.createDataFrame([([north],)], f"geometry {GEOMETRY.simpleString()}").select(G.outline_m(F.col("geometry"))).first()
    assert row[0] == pytest.approx((8 + 2 + 10 * cos(radians(60))) * METRES, rel=1e-3)
