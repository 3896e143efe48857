"""Compare a Spark result with DuckDB running reference SQL over the same files."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("observations", "landed_lines", "geography", "watchlists", "stored_files")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((2, v.isoformat()))
        elif isinstance(v, (list, tuple)):
            out.append((3, repr(v)))
        else:
            out.append((4, v) if isinstance(v, (int, bool)) else (5, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)):
        return list(a) == list(b)
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False) -> None:
    """Rows equal as multisets (or as sequences when ``ordered``)."""
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} vs {len(b)}"
        assert all(_same(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
