"""Run reference SQL in DuckDB over a tables folder and compare results with Spark rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (dt.datetime,)):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows, ordered: bool = False) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def diff(spark_rows, duck_rows, ordered: bool = False, limit: int = 5) -> list[str]:
    a, b = normalize(spark_rows, ordered), normalize(duck_rows, ordered)
    if a == b:
        return []
    msgs = [f"rows: spark {len(a)} duckdb {len(b)}"]
    sa, sb = set(a), set(b)
    msgs += [f"spark only: {r}" for r in list(sa - sb)[:limit]]
    msgs += [f"duckdb only: {r}" for r in list(sb - sa)[:limit]]
    if ordered and sa == sb:
        msgs.append("same rows, different order")
    return msgs
