"""The published web map: valid outlines, labels inside them and borders that neighbours share."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketgeo.functions import geometry as G
from docketgeo.plans import jobs
import oracle


@pytest.fixture(scope="module")
def zones(spark):
    return jobs.publish_web_map(spark, oracle.data_dir("odd")).collect()


def rings(zone):
    return [np.array([(v["x"], v["y"]) for v in ring]) for part in zone["outline"] for ring in part]


def inside(zone, x, y):
    odd = 0
    for r in rings(zone):
        (x1, y1), (x2, y2) = r[:-1].T, r[1:].T
        met = (y1 > y) != (y2 > y)
        odd += np.count_nonzero(x < x1[met] + (y - y1[met]) * (x2 - x1)[met] / (y2 - y1)[met])
    return odd % 2 == 1


def area(ring):
    x, y = (ring[:-1] - ring[0]).T
    return (x @ np.roll(y, -1) - y @ np.roll(x, -1)) / 2


def test_zones_are_whole_and_labelled_inside(spark, zones):
    profile = jobs.PF.profile_zones(jobs.load_tables(spark, oracle.data_dir("odd")), jobs.DEFAULT)
    assert sorted((z["layer"], z["id"]) for z in zones) == sorted(map(tuple, profile.select("layer", "id").collect()))
    for z in zones:
        assert inside(z, z["x"], z["y"]), (z["layer"], z["id"])
        for part in z["outline"]:
            assert all(ring[0] == ring[-1] and len(ring) > 3 for ring in part)
        signs = [[np.sign(area(np.array([(v["x"], v["y"]) for v in ring]))) for ring in part] for part in z["outline"]]
        assert all(s[0] == 1 and set(s[1:]) <= {-1} for s in signs)


def test_neighbours_share_their_border(zones):
    """Beyond an edge that no neighbour has in the other direction, there is no zone of the layer."""
    for layer in ("council", "state_house", "judicial", "precinct", "tract"):
        mine = [z for z in zones if z["layer"] == layer]
        edges = Counter((*a, *b) for z in mine for r in rings(z) for a, b in zip(r[:-1].tolist(), r[1:].tolist()))
        alone = [e for e in edges if (*e[2:], *e[:2]) not in edges]
        shared = len(edges) - len(alone)
        covered = 0
        for x1, y1, x2, y2 in alone:
            length = np.hypot(x2 - x1, y2 - y1)
            x, y = (x1 + x2) / 2 + (y2 - y1) / length, (y1 + y2) / 2 - (x2 - x1) / length  # a metre to the right
            covered += length > 10 and any(inside(z, x, y) for z in mine)
        assert shared > 0 and covered == 0, (layer, shared, len(alone), covered)


def test_projection_goes_both_ways(spark):
    point = spark.sql("select array(array(array(named_struct('x', -96.5D, 'y', 36.25D)))) g")
    metres = G.from_degrees(F.col("g"), 3857)
    row = point.select(metres.alias("m"), G.to_degrees(metres, F.lit(3857)).alias("d")).first()
    assert tuple(row["m"][0][0][0]) == pytest.approx((-10742330.86, 4335075.74), abs=0.01)
    assert tuple(row["d"][0][0][0]) == pytest.approx((-96.5, 36.25), abs=1e-9)
