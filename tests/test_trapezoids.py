"""Shared trapezoids against known shapes, random points and the area weights."""

import numpy as np
import pytest

import oracle
from docketgeo.config import DEFAULT
from docketgeo.operators.trapezoids import shared_trapezoids
from docketgeo.plans import profile as PF
from docketgeo.sources.tables import load_tables


def shape(*features):
    """Edges of features, each a list of rings of (x, y)."""
    rows = [(*p, *q, f) for f, rings in enumerate(features) for ring in rings for p, q in zip(ring, ring[1:] + ring[:1])]
    return np.array(rows, float).T


def box(x, y, w):
    return [(x, y), (x + w, y), (x + w, y + w), (x, y + w)]


def area(t):
    return ((t[:, 1] - t[:, 0]) * (t[:, 4] - t[:, 2] + t[:, 5] - t[:, 3])).sum() / 2


@pytest.mark.parametrize("a, b, expected", [
    (shape([box(0, 0, 2)]), shape([box(1, 1, 2)]), 1),
    (shape([box(0, 0, 2)]), shape([box(2, 0, 2)]), 0),  # a shared side
    (shape([box(0, 0, 2)]), shape([box(2, 2, 2)]), 0),  # a shared corner
    (shape([box(0, 0, 4), box(1, 1, 2)]), shape([box(0, 0, 4)]), 12),  # a hole
    (shape([box(0, 0, 1), box(3, 3, 1)]), shape([box(0, 0, 9)]), 2),  # detached parts
    (shape([box(0, 0, 2)], [box(1, 0, 2)]), shape([box(0, 0, 9)]), 6),  # features that overlap
    (shape([[(0, 0), (2, 2), (2, 0), (0, 2)]]), shape([box(0, 0, 2)]), 2),  # a ring that crosses itself
])
def test_known_areas(a, b, expected):
    for t in (shared_trapezoids(a, b), shared_trapezoids(b, a)):
        assert area(t) == pytest.approx(expected, abs=1e-12)
        assert (t[:, 0] < t[:, 1]).all() and (t[:, 2] <= t[:, 4]).all() and (t[:, 3] <= t[:, 5]).all()


def test_random_points_lie_in_one_trapezoid_or_outside():
    rng = np.random.default_rng(5)
    for _ in range(30):
        rings = [[tuple(p) for p in rng.random((rng.integers(3, 12), 2))] for _ in range(3)]
        a, b = shape([rings[0]], [rings[1]]), shape([rings[2]])
        t = shared_trapezoids(a, b)
        for x, y in rng.random((200, 2)):
            def odd(e):
                x1, y1, x2, y2 = e[:4]
                under = (x1 > x) != (x2 > x)
                return (under & (y1 + (x - x1) * (y2 - y1) / np.where(under, x2 - x1, 1) < y)).sum() % 2 == 1
            inside = (odd(a[:, a[4] == 0]) or odd(a[:, a[4] == 1])) and odd(b)
            s = (x - t[:, 0]) / (t[:, 1] - t[:, 0])
            held = (s > 0) & (s < 1) & (t[:, 2] + s * (t[:, 3] - t[:, 2]) < y) & (y < t[:, 4] + s * (t[:, 5] - t[:, 4]))
            assert held.sum() == inside


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pieces_agree_with_area_weights(spark, scale):
    tables = load_tables(spark, oracle.data_dir(scale))
    pieces = {(r[0], r[1], r[2]): r for r in PF.outline_pieces(tables, DEFAULT).collect()}
    weights = {(r["layer"], r["target_id"], r["tract_id"]): r["weight"]
               for r in PF.area_weights(tables, DEFAULT).filter("target_id is not null and tract_id is not null").collect()}
    assert {k for k, w in weights.items() if w > 1e-9} <= set(pieces)
    assert all(weights.get(k, 0) > 0 for k, r in pieces.items() if r["area"] > 1e-12)
    # what a tract shares with a senate district around it is the whole tract
    whole = {k[2]: r["area"] for k, r in pieces.items() if k[0] == "state_senate" and weights[k] > 1 - 1e-9}
    for k, r in pieces.items():
        if k[2] in whole and weights.get(k, 0) > 1e-9:
            assert r["area"] / whole[k[2]] == pytest.approx(weights[k], abs=2e-3)
    assert len(whole) > 10
