"""Compare a Spark query with its DuckDB statement over the same Parquet feeds."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, feed_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(feed_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def canon(rows):
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(df, sql: str, feed_dir: str) -> tuple[bool, str]:
    names, expected = duckdb_rows(sql, feed_dir)
    missing = [n for n in names if n not in df.columns]
    if missing or len(names) != len(df.columns):
        return False, f"columns differ: spark={df.columns} duckdb={names}"
    got = [tuple(r) for r in df.select(*names).collect()]
    a, b = canon(got), canon(expected)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:3]
    only_duck = [r for r in b if r not in sa][:3]
    return False, (f"spark {len(a)} rows, duckdb {len(b)} rows\n only spark: {only_spark}\n"
                   f" only duckdb: {only_duck}")
