"""Margins of error, worked by hand for two made-up tracts and two targets."""

from math import sqrt

import pytest

from docketgeo.config import ACS_VARIABLES, INDICATORS
from docketgeo.operators import interpolate as IP
from docketgeo.operators import margins as MG
from docketgeo.operators.census import acs_wide, direct_indicators
from docketgeo.plans import jobs
import oracle

# estimate and margin of every variable
T1 = {"tot_pop": (1000, 50), "pop_bp": (200, 40), "pop_u18": (200, 20), "bp_u18": (50, 2), "rohh": (150, 30), "thh": (300, 25),
      "as_pop": (100, 10), "bl_pop": (100, 3), "wh_pop": (600, 60), "his_pop": (200, 20), "med_rent": (800, 40), "med_val": (90000, 5000),
      "med_inc": (40000, 3000), **{f"rcb{i}": (10, i) for i in range(1, 6)}}
T2 = {**{k: (2 * v, 2 * m) for k, (v, m) in T1.items()}, "med_rent": (1000, 30), "med_val": (None, None), "med_inc": (60000, None)}


@pytest.fixture(scope="module")
def census(spark):
    rows = [("tract", geoid, "acs5", 2019, geoid, ACS_VARIABLES[a], *(None if x is None else float(x) for x in pair))
            for geoid, known in (("T1", T1), ("T2", T2)) for a, pair in known.items()]
    return spark.createDataFrame(rows + rows[:4], "geography string, geoid string, survey string, year int, name string, "
                                 "variable string, estimate double, moe double")


def share(part, part_m, total, total_m):
    p = part / total
    inside = part_m ** 2 - (p * total_m) ** 2
    return sqrt(inside if inside >= 0 else part_m ** 2 + (p * total_m) ** 2) / total


def close(found, expected):
    assert found == (None if expected is None else pytest.approx(expected, rel=1e-6)), (found, expected)


def test_single_estimates_and_ratios(census):
    known = MG.estimates_with_margins(census, 2019, "acs5").withColumnsRenamed({"geography": "layer", "geoid": "id"})
    profile = direct_indicators(acs_wide(census, 2019, "acs5")).withColumnRenamed("geography", "layer")
    moe = {(r["id"], r["indicator"]): r["moe"] for r in MG.indicator_margins(profile, known).collect()}
    assert len(moe) == 2 * len(INDICATORS)
    bands = sqrt(1 + 4 + 9 + 16 + 25)
    expected = {"pop": 50, "rhh": 30, "mgr": 40, "mpv": 5000, "mhi": 3000, "pvr": share(200, 40, 1000, 50), "cpr": share(50, 2, 200, 20),
                "prh": share(150, 30, 300, 25), "rb": share(50, bands, 150, 30), "pca": share(100, 10, 1000, 50),
                "pcb": share(100, 3, 1000, 50), "pcw": share(600, 60, 1000, 50), "pch": share(200, 20, 1000, 50)}
    for name, value in expected.items():
        close(moe["T1", name], value)
    assert moe["T2", "mpv"] is None and moe["T2", "mhi"] is None


def test_margins_of_interpolated_zones(spark, census):
    weights = spark.createDataFrame([("x", "A", "T1", 0.5), ("x", "B", "T1", 0.5), ("x", "B", "T2", 1.0)],
                                    "layer string, target_id string, tract_id string, weight double")
    carried = MG.interpolated_estimates(weights, MG.estimates_with_margins(census, 2019, "acs5")).withColumnRenamed("target_id", "id")
    profile = IP.interpolate(IP.apportion(weights, acs_wide(census, 2019, "acs5"))).withColumnRenamed("target_id", "id")
    moe = {(r["id"], r["indicator"]): r["moe"] for r in MG.indicator_margins(profile, carried).collect()}
    pop = sqrt(25 ** 2 + 100 ** 2)
    for key, value in {("A", "pop"): 25, ("B", "pop"): pop, ("A", "mgr"): 40, ("B", "mgr"): sqrt(40 ** 2 + 30 ** 2) / 2, ("B", "mpv"): 5000,
                       ("B", "mhi"): None, ("A", "mhi"): 3000, ("A", "pvr"): share(100, 20, 500, 25),
                       ("B", "pvr"): share(500, sqrt(20 ** 2 + 80 ** 2), 2500, pop), ("B", "pcb"): share(250, sqrt(1.5 ** 2 + 6 ** 2), 2500, pop)}.items():
        close(moe[key], value)


def test_every_profiled_zone_has_all_indicators(spark):
    found = jobs.profile_margins_of_error(spark, oracle.data_dir("odd")).toPandas()
    assert not found.duplicated(["layer", "id", "indicator"]).any() and found.layer.nunique() == 12
    assert (found.groupby(["layer", "id"]).size() == len(INDICATORS)).all()
    assert (found.moe.dropna() >= 0).all() and found.moe.notna().mean() > 0.8
