"""DuckDB helpers for comparing jobs with the DuckDB statements of their results."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_rows(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def same_rows(a, b) -> bool:
    na = sorted((tuple(_norm(x) for x in r) for r in a), key=repr)
    nb = sorted((tuple(_norm(x) for x in r) for r in b), key=repr)
    return na == nb
