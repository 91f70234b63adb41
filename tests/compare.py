"""Compare a Spark result with a DuckDB result as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return v
    if hasattr(v, "__float__") and not isinstance(v, (str, bytes)):
        return norm(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, show: int = 5) -> str:
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
