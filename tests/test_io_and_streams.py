"""Round trips of the file formats, stream restarts and the incremental
refresh, on inputs the tests build from the smallest tables."""

import datetime as dt
import os
import shutil
import tempfile
from dataclasses import replace

from pyspark.sql import functions as F

from docketgeo.config import DEFAULT
from docketgeo.plans import jobs
from docketgeo.plans import locate as LC
from docketgeo.plans import refresh as RF
from docketgeo.sources.tables import SCHEMAS, Tables, load_tables, table_path
from docketgeo.streaming import continuous as SC
from docketgeo.streaming import incremental as IR
import oracle


def _same(a, b):
    return oracle.diff(a.toPandas(), b.toPandas()) is None


def test_geojson_round_trip(spark, scratch_dir):
    tables = load_tables(spark, oracle.data_dir("sf0.001"))
    folder = os.path.join(scratch_dir, "published")
    RF.publish_zone_files(tables, DEFAULT, folder)
    back = RF.published_zones(spark, folder)
    from docketgeo.plans import profile as PF
    simplified = PF.simplified_outlines(tables, DEFAULT).select("layer", "id", "geometry")
    demo = back.filter(F.col("kind") == "demographics").select("layer", "id", "geometry")
    assert demo.count() == jobs.profile_zones(spark, oracle.data_dir("sf0.001")).count()
    assert demo.join(simplified, ["layer", "id", "geometry"], "left_anti").count() == 0
    bubbles = back.filter(F.col("kind") == "bubble")
    assert bubbles.filter(F.col("lon").isNull()).count() == 0


def _split_table(spark, tables_dir, table, folder, parts):
    """Write a table as ``parts`` single-file folders, rows dealt by a hash
    of all columns; returns the path of each part's one data file."""
    df = spark.read.parquet(table_path(tables_dir, table))
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    files = []
    for i in range(parts):
        out = f"{folder}/part{i}"
        df.filter(bucket == i).coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        files.append(f"{out}/{name}")
    return files


def test_stream_restart_neither_loses_nor_repeats(spark):
    tables_dir = oracle.data_dir("odd")
    t = load_tables(spark, tables_dir)
    work = tempfile.mkdtemp(prefix="stream-test-")
    staging, source = f"{work}/staging", f"{work}/source"
    os.makedirs(source)
    parts = _split_table(spark, tables_dir, "address_geocodes", staging, 3)
    filings = LC.extract_filings(t, DEFAULT)
    zones = LC.zones_in_degrees(t, DEFAULT)
    partial = SC.monthly_partial(filings, zones, DEFAULT)
    # First run sees one file; the second, restarted on the same checkpoint,
    # sees the rest, including the file the first run already counted.
    shutil.copy(parts[0], f"{source}/geocodes0.parquet")
    SC.stream_partials(spark, source, "address_geocodes", partial, f"{work}/state",
                       f"{work}/checkpoint", files_per_trigger=1)
    for i in (1, 2):
        shutil.copy(parts[i], f"{source}/geocodes{i}.parquet")
    SC.stream_partials(spark, source, "address_geocodes", partial, f"{work}/state",
                       f"{work}/checkpoint", files_per_trigger=1)
    got = SC.current_monthly_counts(spark, f"{work}/state")
    assert _same(got, jobs.monthly_filings_all_layers(spark, tables_dir))


def test_extract_stream_restart(spark):
    tables_dir = oracle.data_dir("odd")
    t = load_tables(spark, tables_dir)
    work = tempfile.mkdtemp(prefix="stream-extract-")
    staging, source = f"{work}/staging", f"{work}/source"
    os.makedirs(source)
    parts = _split_table(spark, tables_dir, "case_issues", staging, 2)
    shutil.copy(parts[0], f"{source}/claims0.parquet")
    SC.stream_eviction_extract(spark, source, t, DEFAULT, f"{work}/sink", f"{work}/ckpt")
    shutil.copy(parts[1], f"{source}/claims1.parquet")
    got = SC.stream_eviction_extract(spark, source, t, DEFAULT, f"{work}/sink", f"{work}/ckpt")
    assert _same(got, LC.extract_filings(t, DEFAULT))


def test_streams_read_tables_of_one_file_and_of_many(spark, tmp_path):
    day, loaded = dt.date(2020, 3, 2), dt.datetime(2020, 3, 9)
    rows = {  # cases made up for the test
        "court_cases": [(f"c{i}", DEFAULT.district, DEFAULT.case_type, day, None, "OPEN", loaded) for i in range(6)],
        "case_issues": [(i, f"c{i}", 1, "RENT" if i else "DEBT", None, loaded) for i in range(6)],
        "address_geocodes": [(f"c{i}", "1 A ST", None, 34.0 + i, -98.0, 0.5 + i / 10, "x", loaded) for i in range(5)],
        "boundary_zones": [], "census_estimates": []}
    for name, parts, issues in (("file", 1, 6), ("folder", 3, 6), ("none", 1, 0)):
        tables = str(tmp_path / name)
        for table, found in rows.items():
            df = spark.createDataFrame(found[:issues] if table == "case_issues" else found, SCHEMAS[table])
            df.repartition(parts).write.parquet(table_path(tables, table))
        if name == "file":
            for table in ("case_issues", "address_geocodes"):
                (part,) = (tmp_path / name / f"{table}.parquet").glob("part-*.parquet")
                part.rename(tmp_path / name / "moved")
                (tmp_path / name / f"{table}.parquet").rename(tmp_path / name / f"{table}-written")
                (tmp_path / name / "moved").rename(tmp_path / name / f"{table}.parquet")
        extract = jobs.streaming_eviction_extract(spark, tables)
        assert extract.count() == max(issues - 1, 0)
        assert _same(extract, jobs.extract_eviction_filings(spark, tables))
        assert _same(jobs.streaming_geocode_quality(spark, tables), jobs.geocode_quality_report(spark, tables))


def test_incremental_refresh_equals_rebuild_and_survives_a_lost_commit(spark):
    tables_dir = oracle.data_dir("odd")
    t = load_tables(spark, tables_dir)
    store = tempfile.mkdtemp(prefix="store-")
    snapshot = t.cases.select(F.percentile_approx("updated_at", 0.3)).first()[0]
    IR.refresh(spark, t, DEFAULT, store, snapshot=snapshot)
    full = IR.located_rows(t, DEFAULT)
    # A refresh whose version was written but never committed is redone.
    (IR.located_rows(t, DEFAULT).limit(3).write.mode("overwrite").parquet(f"{store}/v=1"))
    got = IR.refresh(spark, t, DEFAULT, store)
    assert _same(got, full)
    again = IR.refresh(spark, t, DEFAULT, store)
    assert _same(again, full)


def test_incremental_refresh_finds_changed_cases_once(spark, monkeypatch):
    tables, seen, locate = load_tables(spark, oracle.data_dir("odd")), [], IR.located_rows
    monkeypatch.setattr(IR, "located_rows", lambda t, s, only=None: seen.append(only) or locate(t, s, only))
    store = tempfile.mkdtemp(prefix="store-")
    none = {name: getattr(tables, name).limit(0) for name in ("cases", "issues", "geocodes")}
    IR.refresh(spark, replace(tables, **none), DEFAULT, store)
    got = IR.refresh(spark, tables, DEFAULT, store)
    # the ids come from a table of their own, not from the court and geocode tables again
    assert len(seen[1].inputFiles()) > 0 and not any(name in f for f in seen[1].inputFiles() for name in SCHEMAS)
    # a version built before any row arrived has no mark, and all rows are new to it
    assert got.count() > 0 and _same(got, locate(tables, DEFAULT))


def test_changed_cases_are_those_with_a_newer_row(spark):
    # made-up rows: a null time is never newer, and a null id stays one case
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    rows = lambda key, time, *found: spark.createDataFrame(found, f"{key} string, {time} timestamp_ntz")
    tables = Tables(rows("case_id", "updated_at", ("a", early), ("b", late), ("c", None)),
                    rows("case_id", "loaded_at", ("a", late), ("a", late), ("d", early)),
                    rows("case_ref", "geocoded_at", (None, late), (None, late), ("b", early)), None, None)
    assert sorted(map(str, [r["id"] for r in IR.changed_cases(tables, early).collect()])) == ["None", "a", "b"]
    assert IR.changed_cases(tables, late).count() == 0
