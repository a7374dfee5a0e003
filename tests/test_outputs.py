"""Written files and interpolation, on small rows made up for the tests."""

import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docketgeo.config import APPORTIONED, DEFAULT
from docketgeo.operators import interpolate as IP
from docketgeo.operators import spatial as SP
from docketgeo.plans import jobs
from docketgeo.plans import locate as LC
from docketgeo.sources.tables import load_tables
import oracle


def published(spark, folder):
    numbers = spark.read.csv(f"{folder}/numbers", header=True).count()
    return numbers, sorted(os.path.relpath(f, folder) for f in glob.glob(f"{folder}/**/*.*", recursive=True) if os.path.getsize(f))


def test_refresh_lists_every_output(spark):
    rows = {r["output"]: r["rows"] for r in jobs.refresh_all(spark, oracle.data_dir("sf0.001")).collect()}
    assert set(rows) == {"extract", "geocode_quality", "outside_county", "located", "download", "demographics", "bubbles"}
    assert all(rows.values()) and rows["demographics"] == rows["bubbles"]


def test_weights_of_repeated_features(spark):
    w = jobs.area_weights(spark, oracle.data_dir("odd")).toPandas()
    assert not w.duplicated(["layer", "target_id", "tract_id"]).any()
    assert w.weight.max() <= 1 + 1e-9


def test_indicators_worked_by_hand(spark):
    # populations and rents of two made-up tracts
    tracts = {"T1": [100, 20, 40, 10, 20, 40, 10, 10, 20, 50, 20, 800, 100000, 40000],
              "T2": [200, 10, 50, 5, 40, 80, 10, 40, 20, 120, 20, 1000, None, 60000]}
    names = [f"{a}E" for a in APPORTIONED if a != "rcb"]
    rows = []
    for t, v in tracts.items():
        counts = dict(zip(APPORTIONED, v))
        rows.append((t, *(float(counts[a[:-1]]) for a in names), float(counts["rcb"]), 0.0, 0.0, 0.0, 0.0,
                     *(None if x is None else float(x) for x in v[11:])))
    wide = spark.createDataFrame(rows, ", ".join(["geoid string", *(f"{n} double" for n in [
        *names, *(f"rcb{i}E" for i in range(1, 6)), "med_rentE", "med_valE", "med_incE"])]))
    weights = spark.createDataFrame([("x", "A", "T1", 0.5), ("x", "B", "T1", 0.5), ("x", "B", "T2", 1.0)],
                                    "layer string, target_id string, tract_id string, weight double")
    columns = ["pop", "pvr", "cpr", "prh", "rhh", "mgr", "mpv", "mhi", "pcb", "pcw", "pch", "rb", "pca"]
    expected = {"A": [50, 0.2, 0.25, 0.5, 10, 800, 100000, 40000, 0.2, 0.5, 0.2, 0.5, 0.1],
                "B": [250, 0.08, 1 / 7, 0.5, 50, 900, 100000, 50000, 0.12, 0.58, 0.12, 0.3, 0.18]}
    compat = {"A": [0.05, 0.2], "B": [0.45, 0.2]}
    pieces = IP.apportion(weights, wide)
    for r in IP.interpolate(pieces).collect():
        assert all(oracle.close(float(r[c]), float(e), 1e-9, 1e-9) for c, e in zip(columns, expected[r["target_id"]])), r
    for r in IP.interpolate(pieces, compat=True).collect():
        assert all(oracle.close(float(r[c]), e, 1e-9, 1e-9) for c, e in zip(("rb", "pca"), compat[r["target_id"]])), r


def test_detached_part_inside_the_area_counts(spark):
    def square(x, y, size):
        return [[(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]]

    schema = "layer string, zkey string, geometry array<array<array<struct<x: double, y: double>>>>"
    area = spark.createDataFrame([("county", "c", [square(0.0, 0.0, 0.5)])], schema)
    zones = spark.createDataFrame([("place", "far", [square(3.0, 3.0, 0.1)]),
                                   ("place", "detached", [square(3.0, 3.0, 0.1), square(0.2, 0.2, 0.1)])], schema)
    box = [F.lit(v).alias(k) for k, v in (("xmin", 0.0), ("ymin", 0.0), ("xmax", 4.0), ("ymax", 4.0))]
    found = SP.zones_intersecting(zones.select("*", F.col("zkey").alias("id"), *box), area.select("*", F.col("zkey").alias("id"), *box),
                                  DEFAULT.cell_deg * 5, DEFAULT.broadcast_max_bytes)
    assert [r["zkey"] for r in found.collect()] == ["detached"]


def test_filings_are_located_by_place(spark):
    tables = load_tables(spark, oracle.data_dir("sf0.001"))
    rows = LC.screened(LC.filings_with_geocodes(tables, DEFAULT), DEFAULT)
    # made up: every filing again, a hair's breadth further north
    rows = rows.unionByName(rows.withColumn("lat", F.col("lat") + 1e-9)).localCheckpoint()
    zones = LC.zones_in_degrees(tables, DEFAULT)
    by_point, by_place = LC.locate_rows(rows, zones, DEFAULT), LC.locate_places(rows, zones, DEFAULT)
    assert Counter(by_place.wide().collect()) == Counter(by_point.wide().collect())
    points, places = (x.matches.select("lon", "lat").distinct().count() for x in (by_point, by_place))
    assert 0 < places <= points / 2
