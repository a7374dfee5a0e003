"""Merged transforms and embedding links, against brute force."""

import random
import tracemalloc
from collections import Counter

import numpy as np

from docketgeo.llm.bwt import repeated_windows
from docketgeo.llm.components import connected_components
from docketgeo.llm.vectors import similar_vectors, table_sizes


def test_merged_transforms_find_repeated_windows():
    rng = random.Random(1)
    for _ in range(150):
        length = rng.choice([1, 2, 5, 9, 20])
        texts = list({bytes(rng.choices(b"ab\x00\xff"[:rng.choice([1, 2, 4])], k=rng.randint(0, 60))) for _ in range(rng.randint(1, 8))})
        weights = np.array([rng.choice([1, 1, 2]) for _ in texts])
        seen = Counter()
        for t, w in zip(texts, weights):
            for i in range(len(t) - length + 1):
                seen[t[i:i + length]] += w
        got = repeated_windows(texts, weights, length, shard_bytes=rng.choice([10, 50, 10_000]))
        assert [g.tolist() for g in got] == [[seen[t[i:i + length]] > 1 for i in range(len(t) - length + 1)] for t in texts]


def test_merged_transforms_take_little_memory():
    texts = [np.random.default_rng(k).bytes(50_000) for k in range(40)]
    tracemalloc.start()
    try:
        repeated_windows(texts, np.ones(40, np.int64), 200)
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert most < 64 * sum(map(len, texts))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (300, 299), (299, 300)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 40)}, 299: 299, 300: 299}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    x = np.concatenate([base, base[:20] + 0.05 * rng.standard_normal((20, 16)), base[:5], 3 * base[5:8], base[9] + 0.03 * rng.standard_normal((30, 16))])
    data = [(i, [float(v) for v in row]) for i, row in enumerate(x.astype("f4"))]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (905, [1.0, 2.0])]
    frame = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>")
    unit = x.astype("f4").astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.array([group[row].min() for row in near])
    got = {r["vec_id"]: r for r in similar_vectors(frame, block=8).collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == group.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)
    assert similar_vectors(frame.limit(0)).count() == 0


def test_chains_stay_whole_when_inner_links_are_nobodys_smallest(spark):
    # vectors 15 degrees apart in planes of their own; each is linked to its neighbours only, and the ends have the smallest ids
    ids = [0, 2, 3, 1]
    data = []
    for plane in range(40):
        for step, i in enumerate(ids):
            x = [0.0] * 80
            x[2 * plane], x[2 * plane + 1] = float(np.cos(np.radians(15 * step))), float(np.sin(np.radians(15 * step)))
            data.append((10 * plane + i, x))
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    # few bits put a whole chain into one bucket
    for block in (2, 512):
        got = similar_vectors(frame, bits=1, tables=20, block=block).collect()
        assert {(r["vec_id"], r["component_id"]) for r in got} == {(i, i - i % 10) for i, _ in data}


def test_vectors_with_repeated_and_missing_ids(spark):
    east, north, up, west = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [-1.0, 0.0, 0.0]
    data = [(5, east), (5, north), (5, None), (None, east), (None, [1.0, 0.01, 0.0]), (3, north),
            (None, up), (None, up), (None, [0.0, 0.01, 1.0]), (None, None), (8, west), (8, west)]
    got = similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    assert Counter(map(tuple, got)) == Counter([
        (5, 2, 5, True), (None, 2, 5, False), (None, 2, 5, False), (5, 1, 3, False), (3, 1, 3, True), (5, 0, 5, True),
        (None, 2, None, True), (None, 2, None, False), (None, 2, None, False), (None, 0, None, True), (8, 1, 8, True), (8, 1, 8, True)])


def test_compared_pairs_hardly_grow_and_few_links_are_missed():
    per_vector = []
    for n in (50_000, 500_000, 50_000_000):
        bits, tables = table_sizes(n, 0.95, 0.0015)
        per_vector.append(n / 2 ** bits * tables)
        assert (1 - (1 - np.arccos(0.95) / np.pi) ** bits) ** tables <= 0.0015
    assert per_vector[1] < 2 * per_vector[0] and per_vector[2] < 6 * per_vector[0]


def test_recall_against_all_pairs_with_more_bits(spark):
    # 1,500 pairs at cosines just above the threshold, found with the tables of a hundred times as many vectors
    rng = np.random.default_rng(4)
    x = rng.standard_normal((1500, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.standard_normal(x.shape)
    side -= (side * x).sum(axis=1, keepdims=True) * x
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    data = np.concatenate([x, 0.951 * x + np.sqrt(1 - 0.951 ** 2) * side])
    bits, tables = table_sizes(300_000, 0.95, 0.0015)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = similar_vectors(frame, bits=bits, tables=tables).agg({"n_links": "sum"}).first()[0]
    true = (data @ data.T >= 0.95).sum() - len(data)
    assert bits > 12 and 0.99 * true <= found <= true
