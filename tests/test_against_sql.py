"""Every job that has a DuckDB statement of its result matches it, on the
smallest scale and on the table copy with nulls, repeats and odd keys."""

import pytest

from docketgeo.plans import jobs
import oracle

STATEMENTS = sorted(n for n in dir(jobs) if n.endswith("_SQL"))


def _job(const: str):
    return getattr(jobs, const[: -len("_SQL")].lower())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("const", STATEMENTS)
def test_job_matches_statement(spark, const, scale):
    tables = oracle.data_dir(scale)
    got = _job(const)(spark, tables).toPandas()
    expected = oracle.run_sql(tables, getattr(jobs, const))
    assert oracle.diff(got, expected) is None, oracle.diff(got, expected)
