"""What two polygons share, as trapezoids with vertical sides.

Both shapes are cut at every vertex and crossing into vertical slabs.  Within
a slab no two edges cross, so the edges, ordered from south to north, bound
trapezoids that lie wholly inside or outside each shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketgeo.functions import geometry as G
from docketgeo.operators.interpolate import bbox_pairs
from docketgeo.session import ship_package

CORNERS = ("x0", "x1", "lo0", "lo1", "hi0", "hi1")
#: Degrees below which slabs and trapezoids are rounding noise (a ten-thousandth of a millimetre).
NOISE = 1e-12


def _at(edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Height of every edge at every ``x`` (rows: x)."""
    x1, y1, x2, y2 = edges[:4]
    return y1 + (x[:, None] - x1) * ((y2 - y1) / (x2 - x1))


def _crossings(edges: np.ndarray) -> np.ndarray:
    """Where two edges cross away from their ends."""
    x1, y1, x2, y2 = edges[:4]
    slope = (y2 - y1) / (x2 - x1)
    lo, hi = np.maximum.outer(x1, x1), np.minimum.outer(x2, x2)
    gap = lambda x: (y1 + (x - x1) * slope) - (y1 + (x.T - x1) * slope).T
    a, b = gap(lo), gap(hi)
    i, j = np.nonzero(np.triu((lo < hi) & (a * b < 0), 1))
    return lo[i, j] + (hi - lo)[i, j] * a[i, j] / (a - b)[i, j]


def shared_trapezoids(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Trapezoids (columns ``CORNERS``) that cover what shapes ``a`` and ``b`` share.

    A shape is an array with rows x1, y1, x2, y2 and feature, one column per
    edge; it covers every point that an odd number of one feature's edges lie
    below.
    """
    sides = []
    for side, e in enumerate((a, b)):
        e = e[:, e[0] != e[2]]
        west = e[0] < e[2]
        ends = np.where(west, e[:4], e[[2, 3, 0, 1]])
        sides.append(np.vstack([ends, e[4], np.full(len(west), side)]))
    if min(s.shape[1] for s in sides) == 0:
        return np.empty((0, 6))
    left, right = max(s[0].min() for s in sides), min(s[2].max() for s in sides)
    edges = np.hstack(sides)
    edges = edges[:, (edges[0] < right) & (edges[2] > left)]
    if right - left <= NOISE or edges.shape[1] == 0:
        return np.empty((0, 6))
    xs = np.unique(np.clip(np.concatenate([edges[0], edges[2], _crossings(edges), [left, right]]), left, right))
    xs = xs[np.concatenate([[True], np.diff(xs) > NOISE])]
    middle = (xs[1:] + xs[:-1]) / 2
    crossed = (edges[0] <= middle[:, None]) & (edges[2] >= middle[:, None])
    order = np.argsort(np.where(crossed, _at(edges, middle), np.inf), axis=1, kind="stable")
    crossed = np.take_along_axis(crossed, order, axis=1)
    inside = np.ones(order.shape, bool)  # just north of each edge
    for side in (0, 1):
        within = np.zeros(order.shape, bool)
        for f in np.unique(edges[4][edges[5] == side]):
            own = (edges[4] == f) & (edges[5] == side)
            within |= np.cumsum(crossed & own[order], axis=1) % 2 == 1
        inside &= within
    before = np.hstack([np.zeros((len(inside), 1), bool), inside[:, :-1]])
    slab, low = np.nonzero(inside & ~before)
    top = np.nonzero(before & ~inside)[1]
    low, top = order[slab, low], order[slab, top]
    x0, x1 = xs[slab], xs[slab + 1]
    height = lambda e, x: edges[1, e] + (x - edges[0, e]) * (edges[3, e] - edges[1, e]) / (edges[2, e] - edges[0, e])
    lo0, lo1 = height(low, x0), height(low, x1)
    hi0, hi1 = np.maximum(height(top, x0), lo0), np.maximum(height(top, x1), lo1)
    return np.column_stack([x0, x1, lo0, lo1, hi0, hi1])[np.maximum(hi0 - lo0, hi1 - lo1) > NOISE]


def _shapes(zones_deg: DataFrame, keys: list[str]) -> DataFrame:
    """One row per id with the edges of all its features, which are numbered by ``f``."""
    parts = zones_deg.dropDuplicates([*keys, "geometry"]).groupBy(*keys).agg(F.collect_list("geometry").alias("features"))
    edge = lambda i: lambda e: F.struct(e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"), e["y2"].alias("y2"),
                                        i.cast("double").alias("f"))
    return parts.select(*keys, F.flatten(F.transform("features", lambda g, i: F.transform(G.edges(g), edge(i)))).alias("edges"))


def outline_pieces(tracts_deg: DataFrame, targets_deg: DataFrame, cell: float, min_weight: float) -> DataFrame:
    """What each target zone shares with each tract, as trapezoids in degrees.

    Features under one id form one shape, and those without an id are left
    out.  Returns ``layer``, ``target_id``, ``tract_id``, ``area`` in square
    degrees and ``trapezoids``.  Pairs that share less than ``min_weight`` of
    the tract give no row.
    """
    ship_package(tracts_deg.sparkSession)
    tracts, targets = tracts_deg.filter("id is not null"), targets_deg.filter("id is not null")
    pairs = (bbox_pairs(tracts, targets, cell)
             .join(_shapes(tracts, ["id"]).select(F.col("id").alias("tract_id"), F.col("edges").alias("a")), "tract_id")
             .join(_shapes(targets, ["layer", "id"]).select("layer", F.col("id").alias("target_id"), F.col("edges").alias("b")),
                   ["layer", "target_id"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, areas, kept = [], [], []
            for i in range(batch.num_rows):
                a, b = (np.array([batch.column(c)[i].values.field(k).to_numpy() for k in ("x1", "y1", "x2", "y2", "f")])
                        for c in ("a", "b"))
                t = shared_trapezoids(a, b)
                area = float(((t[:, 1] - t[:, 0]) * (t[:, 4] - t[:, 2] + t[:, 5] - t[:, 3])).sum() / 2)
                if area > min_weight * abs(((a[2] - a[0]) * (a[1] + a[3])).sum() / 2):
                    found.append(t)
                    areas.append(area)
                    kept.append(i)
            corners = np.vstack([np.empty((0, 6)), *found])
            offsets = np.concatenate([[0], np.cumsum([len(t) for t in found])]).astype(np.int32)
            listed = pa.StructArray.from_arrays([pa.array(c) for c in corners.T], CORNERS)
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c).take(pa.array(kept, pa.int64())) for c in ("layer", "target_id", "tract_id")},
                "area": pa.array(areas, pa.float64()), "trapezoids": pa.ListArray.from_arrays(pa.array(offsets), listed)})

    corner = ", ".join(f"{c}: double" for c in CORNERS)
    return pairs.select("layer", "target_id", "tract_id", "a", "b").mapInArrow(
        run, f"layer string, target_id string, tract_id string, area double, trapezoids array<struct<{corner}>>")
