"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return [tuple(r) for r in rel.fetchall()], rel.columns


def canon(v):
    """A hashable, comparison-stable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def rows_of(df):
    return [tuple(canon(x) for x in r) for r in df.collect()]


def assert_same(spark_df, sql: str, folder: str):
    got = rows_of(spark_df)
    want_raw, cols = duck(sql, folder)
    want = [tuple(canon(x) for x in r) for r in want_raw]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    g, w = Counter(got), Counter(want)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}")
