"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, int):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _json_norm(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except (TypeError, ValueError):
        return v


def compare(df, sql: str, data_dir: str, json_cols=()):
    """Assert the Spark DataFrame and the DuckDB query hold the same multiset of rows."""
    cols = df.columns
    rows = [tuple(r) for r in df.collect()]
    dcols, drows = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    jidx = {cols.index(c) for c in json_cols}

    def canon(r):
        return tuple(_json_norm(v) if i in jidx else _norm(v) for i, v in enumerate(r))
    a = Counter(canon(r) for r in rows)
    b = Counter(canon(r) for r in drows)
    missing = list((b - a).items())[:5]
    extra = list((a - b).items())[:5]
    assert a == b, f"rows differ: spark {len(rows)} duckdb {len(drows)}; only duckdb {missing}; only spark {extra}"
    return len(rows)
