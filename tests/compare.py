"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb

TABLES = ["snapshot_files", "snapshot_rows", "printer_state", "printer_history"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    a2 = sorted((tuple(norm(v) for v in r) for r in a), key=key)
    b2 = sorted((tuple(norm(v) for v in r) for r in b), key=key)
    return a2 == b2


def first_difference(a: list[tuple], b: list[tuple]) -> str:
    a2 = sorted((tuple(norm(v) for v in r) for r in a), key=key)
    b2 = sorted((tuple(norm(v) for v in r) for r in b), key=key)
    only_a = [r for r in a2 if r not in b2][:3]
    only_b = [r for r in b2 if r not in a2][:3]
    return f"{len(a2)} vs {len(b2)} rows; only spark {only_a}; only duckdb {only_b}"
