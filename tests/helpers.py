"""Comparison helpers: Spark results against DuckDB SQL or Python brute force."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["model_keys", "native_keys", "structure_lines", "gdt_reports", "contact_text"]


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, other_rows):
    a, b = normalized(spark_rows), normalized(other_rows)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
