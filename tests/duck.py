"""Compare a DataFrame with DuckDB SQL over Parquet tables of a folder."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(norm(v) for v in r) for r in cur.fetchall()]


def rows(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, ordered: bool = False):
    cols, expected = duck(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows(df)
    if ordered:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected), (len(got), len(expected))
