"""Compare a Spark DataFrame with reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["step_results", "status_results", "scenarios", "queues", "constant_status",
          "forecast_sites", "status_forecasts", "public_holidays"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _split(row):
    exact = tuple((type(v).__name__, v) if not isinstance(v, float) else ("f", None)
                  for v in row)
    floats = [v for v in row if isinstance(v, float)]
    return exact, floats


def compare(spark_cols: list[str], spark_rows: list, sql_cols: list[str], sql_rows: list,
            rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two row sets, ignoring row order; empty when equal."""
    problems = []
    if [c.lower() for c in spark_cols] != [c.lower() for c in sql_cols]:
        problems.append(f"columns differ: {spark_cols} vs {sql_cols}")
        return problems
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for ra, rb in zip(a, b):
        ea, fa = _split(ra)
        eb, fb = _split(rb)
        if ea != eb or len(fa) != len(fb) or not all(
                math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) for x, y in zip(fa, fb)):
            problems.append(f"row differs: spark {ra} vs sql {rb}")
            if len(problems) > 5:
                break
    return problems


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float)
                                            else f"{v:.6e}") for v in row)
