"""Faults of a boundary layer: ground that two zones share, and ground that none covers.

All outlines of a layer are cut where they meet.  Each piece then has the same
zones along its whole left side, and the same along its right, so one point
beside its middle tells which.  A fault on one side alone is bounded by the
piece, and these borders add up to the outline of the fault.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketgeo.functions import geometry as G
from docketgeo.functions.mend import polygons
from docketgeo.operators import outlines as OL
from docketgeo.operators import overlay as OV
from docketgeo.operators import spatial as SP
from docketgeo.session import keep_small, ship_package
from docketgeo.sources.tables import GEOMETRY

#: Degrees within which an end lies on an edge, and the distance of the points that look at its sides.
ON_EDGE, ASIDE = 2e-12, 1e-11
STUDY_AREA = "study area"
FAULT = ["layer", "kind", "zone_a", "zone_b"]


def _distinct_edges(outlines: DataFrame, tag: str) -> DataFrame:
    """Every edge of a layer once, whichever way zones run along it."""
    ends = outlines.select("layer", F.explode(G.edges(F.col("geometry"))).alias("e")).select("layer", "e.*")
    a, b = (F.struct(F.col(f"x{i}").alias("x"), F.col(f"y{i}").alias("y")) for i in (1, 2))
    e = ends.filter(a != b).select("layer", F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).alias(f"{tag}i")).distinct()
    return e.select("*", *(F.col(f"{tag}i.{end}.{c}").alias(f"{tag}{c}{i}") for i, end in ((1, "a"), (2, "b")) for c in "xy"))


def _cuts() -> Column:
    """Where along edge ``s`` (0 to 1) edge ``t`` crosses it or ends on it."""
    s, t = (lambda c: F.col(f"s{c}")), (lambda c: F.col(f"t{c}"))
    dx, dy = s("x2") - s("x1"), s("y2") - s("y1")
    along = lambda i: ((t(f"x{i}") - s("x1")) * dx + (t(f"y{i}") - s("y1")) * dy) / (dx * dx + dy * dy)
    beside = lambda i: ((t(f"x{i}") - s("x1")) * dy - (t(f"y{i}") - s("y1")) * dx) / F.hypot(dx, dy)
    crossed = F.when(beside(1) * beside(2) < 0, along(1) + (along(2) - along(1)) * F.try_divide(beside(1), beside(1) - beside(2)))
    ends = (F.when(F.abs(beside(i)) <= ON_EDGE, along(i)) for i in (1, 2))
    return F.filter(F.array(crossed, *ends), lambda p: (p > 0) & (p < 1))


def _sides(outlines: DataFrame, cell: float) -> DataFrame:
    """Both sides of every piece: a point beside its middle, and the piece with that side on its left."""
    s, t = _distinct_edges(outlines, "s"), _distinct_edges(outlines, "t")
    met = (OV.edge_cells(s, "s", cell).join(OV.edge_cells(t, "t", cell), ["layer", "cx", "cy"]).filter("si <> ti")
           .withColumn("p", _cuts()).filter(F.size("p") > 0).select("layer", "si", "p").distinct())
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    step = F.lit(ASIDE) / F.hypot(x2 - x1, y2 - y1)

    def side(sign: int) -> Column:
        ends = (x1, y1, x2, y2) if sign > 0 else (x2, y2, x1, y1)
        return F.struct(((x1 + x2) / 2 - sign * step * (y2 - y1)).alias("lon"), ((y1 + y2) / 2 + sign * step * (x2 - x1)).alias("lat"),
                        *(v.alias(c) for v, c in zip(ends, ("x1", "y1", "x2", "y2"))))

    return OV.cut_edges(s, met, ["layer"], "s").select("layer", F.inline(F.array(side(1), side(-1))))


def _outlined(borders: DataFrame) -> DataFrame:
    """One geometry per fault from its borders; a fault's group holds them alone."""
    schema = T.StructType([*(borders.schema[k] for k in FAULT), T.StructField("geometry", GEOMETRY)])

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        joined = set(OV.join_ends(list(pdf[["a1", "b1", "a2", "b2"]].itertuples(index=False, name=None))))
        parts = polygons([((a1 * OV.SNAP, b1 * OV.SNAP), (a2 * OV.SNAP, b2 * OV.SNAP)) for a1, b1, a2, b2 in sorted(joined)])
        found = pdf[FAULT].head(1 if parts else 0)
        return found.assign(geometry=[[[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in parts]] * len(found))

    ship_package(borders.sparkSession)
    return OV.cancel_shared(borders, FAULT).groupBy(*FAULT).applyInPandas(build, schema)


def layer_faults(zones_deg: DataFrame, area_deg: DataFrame, layers: Sequence[str], cell: float, max_broadcast_bytes: int,
                 min_area: float = 1.0) -> DataFrame:
    """Overlaps and gaps of at least ``min_area`` square metres in every one of ``layers``.

    ``zones_deg`` has ``layer, id, zkey``, bounds and a ``geometry`` without
    crossings; features under one id form one zone.  ``kind`` is 'overlap',
    one row per pair of zones that share ground, or 'gap', one row per
    connected piece of ``area_deg`` that no zone of the layer covers.
    ``width_m`` is twice the area by the length of the outline, so slivers
    have a small one, and ``x``, ``y`` is a point inside.
    """
    study = area_deg.withColumn("layer", F.lit(STUDY_AREA))
    everywhere = study.select(F.explode(F.array(*map(F.lit, layers))).alias("layer"), "geometry")
    sides = keep_small(_sides(zones_deg.select("layer", "geometry").unionByName(everywhere), cell))
    index = SP.zone_index(zones_deg.unionByName(study), cell)
    held = SP.classify_points(sides.select("lon", "lat").distinct(), index, cell, max_broadcast_bytes).filter("interior")
    zones = held.filter(F.col("layer") != STUDY_AREA).groupBy("lon", "lat", "layer").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    studied = held.filter(F.col("layer") == STUDY_AREA).select("lon", "lat", F.lit(True).alias("studied")).distinct()
    fault = lambda kind, a, b: F.struct(F.lit(kind).alias("kind"), a.cast("string").alias("zone_a"), b.cast("string").alias("zone_b"))
    pairs = F.flatten(F.transform("ids", lambda a, i: F.transform(F.slice("ids", i + 2, F.size("ids")), lambda b: fault("overlap", a, b))))
    faults = F.when(F.col("ids").isNotNull(), pairs).when(F.col("studied"), F.array(fault("gap", F.lit(None), F.lit(None))))
    borders = (sides.join(zones, ["lon", "lat", "layer"], "left").join(studied, ["lon", "lat"], "left")
               .select("layer", "x1", "y1", "x2", "y2", F.inline(faults)))
    apart = F.when(F.col("kind") == "gap", F.transform("geometry", lambda part: F.array(part))).otherwise(F.array("geometry"))
    found = _outlined(borders).select(*FAULT, F.explode(apart).alias("geometry"))
    measured = found.withColumn("area_m2", G.area_m2(F.col("geometry"))).filter(F.col("area_m2") >= min_area).withColumns({
        "width_m": 2 * F.col("area_m2") / G.outline_m(F.col("geometry")), "id": F.md5(F.to_json("geometry")), "name": F.lit("")})
    points = OL.generate_bubbles(measured, (*FAULT[1:], "area_m2", "width_m"))
    return points.select(*FAULT, "area_m2", "width_m", F.col("lon").alias("x"), F.col("lat").alias("y"))
