"""Compares a DataFrame with DuckDB SQL run over the same Parquet source tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return tuple(v) if isinstance(v, list) else v


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(f"{source_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, source_dir: str, sql: str) -> None:
    cols, rows = duck_rows(source_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
