"""Released cases and neighbourhoods of rates; all rows are made up for the tests."""

import random
from collections import Counter
from statistics import fmean, pstdev

import pytest

import oracle
from docketgeo.config import DEFAULT
from docketgeo.operators import clusters as CL
from docketgeo.operators import release as RE
from docketgeo.plans import profile as PF
from docketgeo.sources.tables import load_tables


def test_cases_go_on_until_enough_share_an_area(spark):
    draw = random.Random(0)
    cases = [(draw.choice(["OPEN", "CLOSED", None]), f"{y}-{draw.choice('1234')}", y, draw.choice(["t1", "t2", "t3", "t4", None]),
              draw.choice(["z1", "z2", None]), "c") for y in ("2020", "2021", "2022") for _ in range({"2020": 100, "2021": 40, "2022": 3}[y])]
    expected, left = Counter(), list(cases)
    for area, column, period in (("tract", 3, 1), ("tract", 3, 2), ("zip", 4, 2), ("county", 5, 2)):
        sizes = Counter((c[column], c[period]) for c in left)
        out = [c for c in left if c[column] and sizes[c[column], c[period]] >= 5]
        assert out
        expected.update((area, c[column], c[period], c[0], sizes[c[column], c[period]]) for c in out)
        left = [c for c in left if c not in out]
    rows = spark.createDataFrame(cases, "status string, month string, year string, tract string, zip string, county string")
    assert Counter(tuple(r) for r in RE.release_cases(rows, 5).collect()) == expected and left
    assert RE.release_cases(rows.limit(0)).count() == 0


def test_the_most_accurate_latest_geocode_places_a_case(spark):
    rows = [("a", 1.0, 2.0, .9, "2020-01-01"), ("a", 3.0, 2.0, .95, "2020-01-01"), ("a", 2.0, -4.0, .95, "2020-01-02"),
            ("a", 2.0, -5.0, .95, "2020-01-02"), ("a", 2.5, -9.0, .95, "2020-01-02")]
    geocodes = spark.createDataFrame(rows, "id string, lat double, lon double, geo_accuracy double, day string")
    found = RE.best_points(geocodes.selectExpr("*", "cast(day as timestamp_ntz) as geocoded_at")).collect()
    assert [tuple(r) for r in found] == [("a", 2.0, -5.0)]


def test_neighbourhoods_stand_out_against_draws_by_chance(spark):
    rates = {"a": 8.0, "b": 6.0, "c": 1.0, "d": 0.0, "e": None, "f": 3.0}
    touching = {"a": "ab", "b": "ace", "c": "b", "e": "bf", "f": "e", "d": "d"}
    year = lambda y, values: [(i, y, v) for i, v in values.items()]
    rows = year(2020, rates) + year(2021, dict.fromkeys(rates, 4.0)) + year(2022, {"a": 1.0, "b": 2.0})
    found = {(r["id"], r["year"]): r for r in CL.local_clusters(
        spark.createDataFrame(rows, "id string, year int, efr double"),
        spark.createDataFrame([(a, b) for a, bs in touching.items() for b in bs], "id string, other string")).collect()}
    assert len(found) == 5 + 6 + 2
    known = [v for v in rates.values() if v is not None]
    for i, near in {"a": "ab", "b": "abc", "c": "bc", "d": "d", "f": "f"}.items():
        r, n, k = found[i, 2020], len(known), len(near)
        mean = fmean(rates[j] for j in near)
        z = (mean - fmean(known)) / (pstdev(known) * ((n - k) / (k * (n - 1))) ** .5)
        assert (r["k"], r["local_mean"], r["z"]) == (k, pytest.approx(mean), pytest.approx(z))
    assert all(found[i, 2021]["z"] is None for i in rates)  # equal rates
    assert found["a", 2022]["z"] is None and found["a", 2022]["k"] == 2  # the neighbourhood is everything


def test_tracts_touch_where_they_share_a_vertex(spark):
    tables_dir = oracle.data_dir("sf0.001")
    pairs = {tuple(r) for r in PF.touching_tracts(load_tables(spark, tables_dir), DEFAULT).collect()}
    shared = oracle.run_sql(tables_dir, """
        WITH v AS (SELECT DISTINCT geoid, unnest(flatten(flatten(geometry))) AS p FROM boundary_zones WHERE layer = 'tract' AND vintage = 2020)
        SELECT DISTINCT a.geoid AS a, b.geoid AS b FROM v a JOIN v b ON a.p = b.p""")
    assert pairs >= set(shared.itertuples(index=False, name=None)) and {(b, a) for a, b in pairs} == pairs
