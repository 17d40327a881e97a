"""Row comparison between Spark results and the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb


def normalize(value):
    """Plain, comparable Python value for a Spark or DuckDB cell."""
    if hasattr(value, "asDict"):
        return {k: normalize(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: normalize(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [normalize(v) for v in value]
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def spark_rows(df) -> list[dict]:
    return [{k: normalize(v) for k, v in r.asDict().items()} for r in df.collect()]


def duck_rows(base: str, tables: list[str], sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [{c: normalize(v) for c, v in zip(cols, r)} for r in cur.fetchall()]
    con.close()
    return rows


def _key(row: dict) -> str:
    return json.dumps(row, sort_keys=True, default=str)


def same_rows(left: list[dict], right: list[dict], json_columns: tuple[str, ...] = ()) -> bool:
    def prep(rows):
        out = []
        for r in rows:
            r = dict(r)
            for c in json_columns:
                if r.get(c) is not None:
                    r[c] = json.loads(r[c])
            out.append(_key(r))
        return sorted(out)
    return prep(left) == prep(right)


def first_difference(left: list[dict], right: list[dict]) -> str:
    lk = sorted(_key(r) for r in left)
    rk = sorted(_key(r) for r in right)
    only_l = [k for k in lk if k not in set(rk)][:3]
    only_r = [k for k in rk if k not in set(lk)][:3]
    return f"{len(lk)} vs {len(rk)} rows; only spark: {only_l}; only sql: {only_r}"
