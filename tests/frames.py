"""Comparing a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("billing_lines", "baseline_lines", "labeled_lines", "health_regions", "admissions",
          "hospital_baseline_lines", "orders", "customer", "nation", "events")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return ("nan",) if isinstance(v, float) else None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return v


def _same(a, b, rel=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] if len(str(a)) > 10 and len(str(b)) > 10 else str(a)[:10] == str(b)[:10]
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def mismatches(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row lists, compared as multisets ordered by value text."""
    out = []
    if len(spark_rows) != len(duck_rows):
        out.append(f"row count {len(spark_rows)} != {len(duck_rows)}")
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_same(x, y) for x, y in zip(ra, rb)):
            out.append(f"spark {ra} != duckdb {rb}")
            if len(out) >= limit:
                break
    return out


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Mismatches between a Spark DataFrame and a DuckDB statement (columns by name and order)."""
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    if columns != spark_df.columns:
        return [f"columns {spark_df.columns} != {columns}"]
    return mismatches([tuple(r) for r in spark_df.collect()], [tuple(r) for r in result.fetchall()])
