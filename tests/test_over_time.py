"""Filings over time and across counties; all rows are made up for the tests."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

import oracle
from docketgeo.config import DEFAULT
from docketgeo.operators import history as HI
from docketgeo.operators import layers as LY
from docketgeo.operators import rollups as RU
from docketgeo.plans import locate as LC
from docketgeo.plans import statewide as SW
from docketgeo.session import cut_lineage
from docketgeo.sources.tables import load_tables


def test_each_county_counts_as_in_a_run_of_its_own(spark):
    tables = load_tables(spark, oracle.data_dir("sf0.001"))
    # the other counties' cases get made-up points, spread over their county
    boxes = LY.in_degrees(LY.normalize_boundary_layers(tables.boundaries, DEFAULT, SW.STATE_SPECS)).filter("layer = 'county'").select(
        F.upper(F.regexp_replace("name", " County", "")).alias("district"), "xmin", "xmax", "ymin", "ymax")
    moved = tables.cases.filter("district <> 'LARKSPUR'").join(boxes, "district").drop("district")
    spread = lambda lo, hi, seed: F.col(lo) + (F.col(hi) - F.col(lo)) * F.pmod(F.hash("case_ref", F.lit(seed)), F.lit(997)) / 997
    points = tables.geocodes.join(moved, tables.geocodes.case_ref == moved.case_id, "left")
    tables = replace(tables, geocodes=cut_lineage(points.withColumns({
        "lon": F.coalesce(spread("xmin", "xmax", 1), "lon"),
        "lat": F.coalesce(spread("ymin", "ymax", 2), "lat")}).select(tables.geocodes.columns)))
    columns = ["NAME", "Geography", "year", "month", "tot_evic"]
    got = {}
    for r in SW.monthly_counts(tables, DEFAULT).collect():
        got.setdefault(r["county_id"], set()).add(tuple(r[c] for c in columns))
    for geoid, name in (("91027", "LARKSPUR"), ("91011", "BRANTLEY"), ("91045", "CORWIN")):
        own = replace(DEFAULT, district=name, school_county=name, county_geoid=geoid, county_fp=geoid[2:])
        loc = LC.locate(tables, own)
        rows = RU.monthly_counts_all_layers(loc.rows, loc.weights()).select(columns).collect()
        assert got.get(geoid, set()) == {tuple(r) for r in rows}
    assert len(got) == 3


def test_statewide_weights_are_made_per_place(spark, monkeypatch):
    tables, seen, weigh = load_tables(spark, oracle.data_dir("sf0.001")), [], RU.match_weights
    monkeypatch.setattr(RU, "match_weights", lambda matches, **scope: seen.append(matches) or weigh(matches, **scope))
    SW.monthly_counts(tables, DEFAULT)
    zones = F.array_sort(F.collect_list("zkey")).alias("zones")
    places = seen[0].groupBy("county_id", "lon", "lat").agg(zones)
    assert places.count() == places.select("county_id", "zones").distinct().count() > 0


def test_points_in_the_same_zones_are_one_place(spark):
    # points 1 and 2 lie in both zones, 3 lies on the border of one, 4 in one and 5 in two features of one id
    found = spark.createDataFrame([(1.0, "a", 7, True), (1.0, "b", 8, True), (2.0, "b", 8, True), (2.0, "a", 7, True), (3.0, "a", 7, False),
                                   (3.0, "b", 8, True), (4.0, "a", 7, True), (5.0, "a", 7, True), (5.0, "a", 9, True)],
                                  "lon double, id string, zkey long, interior boolean").withColumn("lat", F.lit(0.0))
    sites = {r["lon"]: r["zones"] for r in RU.sites(found).collect()}
    assert sites[1.0] == sites[2.0]
    assert len(set(sites.values())) == 4


def test_places_count_as_their_points_do(spark):
    day = dt.date(2020, 5, 1)
    rows = spark.createDataFrame([(1.0, day), (1.0, day), (2.0, day), (2.0, None), (3.0, day), (None, day)], "lon double, date date").withColumn("lat", F.lit(0.0))
    weights = spark.createDataFrame([(1.0, "tract", "t", 2), (1.0, "tract", "u", 2), (2.0, "tract", "t", 2), (2.0, "tract", "u", 2), (1.0, "zip", None, 1)],
                                    "lon double, layer string, key string, w long").withColumn("lat", F.lit(0.0))
    places = spark.createDataFrame([(1.0, 0.0, (1.0, 0.0)), (2.0, 0.0, (1.0, 0.0))], "lon double, lat double, place struct<lon: double, lat: double>")
    count = lambda **how: sorted(map(str, RU.monthly_counts_all_layers(rows, weights, **how).collect()))
    assert count() == count(places=places) and len(count()) == 4


def test_weights_share_a_point_among_its_zones(spark, capsys):
    # point 1 lies in two tracts, one of them without an id, two zips that share theirs, and one city; point 2 in one tract
    found = [(1.0, "tract", "t"), (1.0, "tract", None), (1.0, "zip", "z"), (1.0, "zip", "z"), (1.0, "city", "c"), (2.0, "tract", "t")]
    matches = (spark.createDataFrame(found, "lon double, layer string, id string")
               .withColumns({"lat": F.lit(0.0), "name": F.col("id"), "tribal": F.lit(None), "municipal_designation": F.lit(None)}))
    weights = RU.match_weights(matches)
    got = sorted((r["lon"], r["layer"], str(r["key"]), r["w"]) for r in weights.collect())
    assert got == [(1.0, "city", "c", 4), (1.0, "tract", "None", 2), (1.0, "tract", "t", 2), (1.0, "zip", "z", 2), (1.0, "zip", "z", 2), (2.0, "tract", "t", 1)]
    # no list of matches is held per point
    weights.explain()
    assert "collect_list" not in capsys.readouterr().out


def test_repeats_follow_an_earlier_date_within_a_year(spark):
    day = dt.date(2020, 1, 1)
    filed = {"a": 0, "b": 0, "c": 365, "d": 731, "e": 5}
    cases = spark.createDataFrame([(k, day + dt.timedelta(n)) for k, n in filed.items()], "id string, date_filed date")
    homes = [(k, " 1  Elm st", "" if k == "a" else None) for k in "abcd"] + [("a", "1 ELM ST ", " "), ("e", None, None), ("e", " ", "2")]
    found = HI.repeat_filings(cases, spark.createDataFrame(homes, "case_ref string, address_line string, unit string"))
    assert [tuple(r) for r in found.collect()] == [("1 ELM ST", None, 4, 1, day, day + dt.timedelta(731))]


def test_refreshes_see_rows_that_arrived_before_midnight(spark):
    moments = [(dt.datetime(2020, 1, 14, 23, 59),), (dt.datetime(2020, 1, 15),), (dt.datetime(2020, 12, 31),)]
    seen = spark.createDataFrame(moments, "t timestamp_ntz").select(HI.first_refresh_after(F.col("t"), 15)).collect()
    assert [r[0] for r in seen] == [dt.date(2020, 1, 15), dt.date(2020, 2, 15), dt.date(2021, 1, 15)]
    rows = [(dt.date(2020, 1, 1), dt.date(2020, 1, 15), 2), (dt.date(2020, 1, 1), dt.date(2020, 3, 15), 1),
            (dt.date(2020, 1, 1), dt.date(2029, 1, 15), 1), (dt.date(2020, 3, 1), dt.date(2029, 1, 15), 5)]
    counts = spark.createDataFrame(rows, "month date, known date, n long")
    found = HI.known_by_refresh(counts, dt.date(2019, 2, 15), dt.date(2020, 4, 15)).orderBy("month", "refresh").collect()
    assert [(r["month"].month, r["refresh"].month, r["n"], r["total"], r["share"]) for r in found] == [
        (1, 2, 2, 4, 0.5), (1, 3, 3, 4, 0.75), (1, 4, 3, 4, 0.75), (3, 4, 0, 5, 0.0)]


def test_growth_to_come_multiplies_from_each_age_on(spark):
    counts = {1: [0, 4, 6, 6], 2: [2, 6, 9], 3: [0, 2], 4: [5]}  # by month of filing, at each refresh
    rows = [(dt.date(2020, m, 1), dt.date(2020, m + 1 + i, 15), n) for m, ns in counts.items() for i, n in enumerate(ns)]
    found = HI.growth_to_come(spark.createDataFrame(rows, "month date, refresh date, n long")).collect()
    assert {r["age"]: r["factor"] for r in found} == {1: 6 * 1.5, 2: 1.5, 3: 1.0}  # 12/2, 15/10, 6/6


def test_cases_without_a_point_take_that_of_their_address(spark):
    usable = [("a", "1 elm ST", 2.0, 9.0), ("a", "1 elm ST", 2.0, 9.0), ("b", "1 Elm  St ", 1.0, 9.0), ("b", "1 Elm St", 2.0, 9.0),
              ("c", "1 ELM ST", 1.0, 9.0), ("d", "2 OAK ST", 5.0, 5.0), ("e", None, 7.0, 7.0), ("f", "3 ASH ST", 4.0, 4.0)]
    others = [("x", "1 ELM ST"), ("x", "2 OAK ST"), ("y", "2 oak st"), ("y", "3 ash st"), ("z", None), ("w", "9 FIR ST"), ("d", "1 ELM ST")]
    located = spark.createDataFrame(usable, "case_ref string, address_line string, lat double, lon double")
    every = located.select("case_ref", "address_line").union(spark.createDataFrame(others, "case_ref string, address_line string"))
    cases = spark.createDataFrame([(c,) for c in "xxyzwdv"], "id string")
    found = {r["id"]: tuple(r)[1:] for r in HI.points_from_neighbours(cases, every, located).collect()}
    assert found == {"x": ("1 ELM ST", 1.0, 9.0, 3, 2), "y": ("2 OAK ST", 5.0, 5.0, 1, 1)}
