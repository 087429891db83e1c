"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        return v.item()
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row: tuple):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_records(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False, rel: float = 1e-9) -> None:
    """Assert that Spark DataFrame ``df`` holds the same rows as ``sql`` run by DuckDB."""
    con = duck_connection(data_dir)
    rel_duck = con.sql(sql)
    want = _rows([tuple(r) for r in rel_duck.fetchall()])
    got = _rows(spark_records(df))
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel_duck.columns], (df.columns, rel_duck.columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"row differs:\n spark {g}\n sql   {w}"
