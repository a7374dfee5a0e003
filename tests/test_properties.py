"""Properties of the jobs over the small tables."""

import math

import pandas as pd
from pyspark.sql import functions as F
from docketgeo.plans import jobs
import oracle


def test_weights_never_exceed_one_and_covering_layers_sum_to_one(spark):
    w = jobs.area_weights(spark, oracle.data_dir("sf0.001")).toPandas()
    # Tribal areas may overlap one another; every other layer partitions its area.
    w = w[w.layer != "tribal"]
    sums = w.groupby(["layer", "tract_id"]).weight.sum()
    assert sums.max() < 1 + 1e-9
    per_layer = sums.groupby("layer").max()
    assert (per_layer > 1 - 1e-9).any()


def test_overlay_pieces_match_weights(spark):
    tables = oracle.data_dir("sf0.001")
    pieces = jobs.tract_target_overlay(spark, tables).toPandas()
    weights = jobs.area_weights(spark, tables).toPandas()
    areas = jobs.zone_areas(spark, tables).toPandas()
    tracts = areas[(areas.layer == "tract") & (areas.vintage == 2019)].rename(
        columns={"zone": "tract_id", "area_m2": "tract_area"})[["tract_id", "tract_area"]]
    m = pieces.merge(tracts, on="tract_id").merge(weights, on=["layer", "target_id", "tract_id"])
    assert len(m) == len(weights) == len(pieces)
    assert ((m.area_m2 / m.tract_area - m.weight).abs() < 1e-6).all()


def _inside(rings, x, y):
    inside = False
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            if (a["y"] > y) != (b["y"] > y) and x < a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]):
                inside = not inside
    return inside


def test_bubbles_lie_inside_their_zones(spark):
    from docketgeo.plans import profile as PF
    from docketgeo.sources.tables import load_tables
    from docketgeo.config import DEFAULT
    t = load_tables(spark, oracle.data_dir("odd"))
    bubbles = jobs.zone_bubbles(spark, oracle.data_dir("odd")).toPandas()
    outlines = {(r["layer"], r["id"]): r["geometry"] for r in PF.profile_outlines(t, DEFAULT).collect()}
    profile = jobs.profile_zones(spark, oracle.data_dir("odd")).count()
    assert len(bubbles) == profile
    for r in bubbles.itertuples():
        geom = outlines[(r.layer, r.id)]
        assert any(_inside(part, r.lon, r.lat) for part in geom), (r.layer, r.id)


def test_approximate_distinct_cases_within_bounds(spark):
    tables = oracle.data_dir("sf0.01")
    exact = jobs.monthly_distinct_cases_all_layers(spark, tables).toPandas()
    approx = jobs.approx_distinct_cases_by_zone_month(spark, tables).toPandas()
    m = exact.merge(approx, on=["NAME", "Geography", "year", "month"], how="outer")
    assert m.n_cases.notna().all() and m.approx_cases.notna().all()
    small = m[m.n_cases < 100]
    assert (small.n_cases == small.approx_cases).all()
    assert ((m.approx_cases - m.n_cases).abs() <= 0.05 * m.n_cases).all()


def test_approximate_quantiles_rank_error(spark):
    tables = oracle.data_dir("sf0.01")
    got = jobs.approx_accuracy_quantiles(spark, tables).toPandas()
    g = oracle.run_sql(tables, "SELECT geocoder, geo_accuracy AS x FROM address_geocodes "
                               "WHERE geo_accuracy IS NOT NULL AND NOT isnan(geo_accuracy)")
    for r in got.itertuples():
        xs = sorted(g[g.geocoder == r.geocoder].x)
        n = len(xs)
        assert r.n == n
        for q, v in ((0.05, r.q05), (0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.95, r.q95)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_choropleth_classes_against_pandas(spark):
    tables = oracle.data_dir("sf0.001")
    got = jobs.choropleth_classes(spark, tables).toPandas()
    for (layer, metric), g in got.groupby(["layer", "metric"]):
        v = g.value.astype(float)
        lo, hi = (v.min(), v.max()) if metric == "rb" else (v.quantile(0.01), v.quantile(0.99))
        assert math.isclose(g.lo.iloc[0], lo, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(g.hi.iloc[0], hi, rel_tol=1e-9, abs_tol=1e-12)
        if hi == lo:
            assert (g["class"] == 1).all()
        else:
            expect = (1 + ((v.clip(lo, hi) - lo) / (hi - lo) * 5).apply(math.floor)).clip(upper=5)
            assert (g["class"].values == expect.values).all()


def test_simplified_layers_keep_rings_and_shrink(spark):
    out = jobs.simplify_layer(spark, oracle.data_dir("sf0.001")).toPandas()
    share = out.groupby("layer").n_after.sum() / out.groupby("layer").n_before.sum()
    assert share.between(0.15, 0.27).all(), share
    for geom in out.geometry:
        for part in geom:
            for ring in part:
                assert len(ring) >= 4 and ring[0] == ring[-1]


def test_repair_finds_open_and_repeated_rings(spark):
    out = jobs.repaired_zones(spark, oracle.data_dir("sf0.001")).toPandas()
    assert out.was_open.sum() >= 1 and out.had_repeats.sum() >= 1
    for geom in out.geometry:
        for part in geom:
            for ring in part:
                assert ring[0] == ring[-1]


def test_interpolation_compat_differs_only_in_two_columns(spark):
    tables = oracle.data_dir("sf0.001")
    fixed = jobs.interpolate_demographics(spark, tables).toPandas()
    compat = jobs.interpolate_demographics_compat(spark, tables).toPandas()
    m = fixed.merge(compat, on=["layer", "target_id"], suffixes=("", "_c"))
    assert len(m) == len(fixed) == len(compat)
    assert ((m["pop"] - m["pop_c"]).abs().fillna(0) < 1e-9).all()
    coverage = jobs.interpolation_coverage(spark, tables).toPandas()
    assert (coverage.share.dropna() <= 1 + 1e-6).all()


def test_no_nested_loop_or_python_in_location(spark):
    df = jobs.monthly_filings_all_layers(spark, oracle.data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
