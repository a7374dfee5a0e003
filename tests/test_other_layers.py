"""Layers brought by a caller, and figures carried between two sets of tracts."""

import pytest
from pyspark.sql import functions as F

from docketgeo.config import DEFAULT
from docketgeo.operators import layers as LY
from docketgeo.plans import jobs
from docketgeo.plans import profile as PF
from docketgeo.sources.tables import load_tables
import oracle

DIR = "sf0.001"


def test_interpolated_places_come_near_published_ones(spark):
    found = jobs.interpolation_accuracy(spark, oracle.data_dir(DIR)).toPandas()
    assert set(found.layer) <= {"place", "zcta"} and len(found) and not found.duplicated(["layer", "id", "indicator"]).any()
    known = found.dropna(subset=["published", "interpolated"])
    known = known[known.published != 0]
    assert (known.ratio - known.interpolated / known.published).abs().max() < 1e-9


def test_renters_are_conserved_and_rates_follow(spark):
    tables_dir = oracle.data_dir(DIR)
    tables = load_tables(spark, tables_dir)
    rates = jobs.filing_rates_all_layers(spark, tables_dir).toPandas()
    assert not rates.duplicated(["layer", "id", "year"]).any() and rates.layer.nunique() == 12 and set(rates.year) == set(range(2018, 2025))
    filed = rates[rates.rhh > 0]
    assert (filed.efr - 1000 * filed.ef / filed.rhh).abs().max() < 1e-9
    yearly = oracle.run_sql(tables_dir, jobs.ST.LOCATED_CTE + "SELECT city_id AS id, year(date) AS year, count(*) AS n FROM wide WHERE city_id IS NOT NULL GROUP BY ALL")
    places = rates[rates.layer == "place"].merge(yearly, on=["id", "year"], how="left")
    assert (places.ef == places.n.fillna(0)).all() and places.ef.sum() > 0
    current = LY.in_degrees(LY.normalize_layer(tables.boundaries, next(s for s in LY.LOCATED_LAYERS if s.label == "tract"), DEFAULT))
    shares = PF._weights_onto(current, tables, DEFAULT, 1e-9).groupBy(F.col("tract_id").alias("geoid")).agg(F.sum("weight").alias("share"))
    covered = PF.tract_estimates(tables, DEFAULT).filter("rohhE is not null").join(shares, "geoid").select(F.sum(F.col("rohhE") * F.col("share"))).first()[0]
    tracts = rates[(rates.layer == "tract") & (rates.year == 2020)]
    assert tracts.rhh.isna().any() or tracts.rhh.sum() == pytest.approx(covered, rel=1e-6)
