"""Compare a Spark result with a DuckDB statement over the same tables.

Rows are compared as multisets: both sides are sorted on all columns after
rounding floats to a relative precision, then compared value by value with
a tolerance.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("court_cases", "case_issues", "address_geocodes", "boundary_zones", "census_estimates")


def data_dir(scale: str) -> str:
    """Folder of one scale below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.9g}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    sub = df[columns].astype(object).where(pd.notna(df[columns]), None)
    rows = [tuple(_norm(v) for v in r) for r in sub.itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9,
         abs_tol: float = 1e-9) -> str | None:
    """None when equal as multisets, else a short description."""
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing or len(cols) != len(duck_pdf.columns):
        return f"columns differ: spark {cols} oracle {list(duck_pdf.columns)}"
    if len(spark_pdf) != len(duck_pdf):
        return f"row counts differ: spark {len(spark_pdf)} oracle {len(duck_pdf)}"
    a = rows_of(spark_pdf, cols)
    b = rows_of(duck_pdf, cols)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, va, vb in zip(cols, ra, rb):
            if not close(va, vb, rel, abs_tol):
                return f"row {i} column {c}: spark {ra} oracle {rb}"
    return None
