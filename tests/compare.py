"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["bucket_objects", "object_lines", "schema_registry", "stg_cd", "stg_ab", "stg_ef",
          "prod_cd", "prod_ab", "prod_ef", "prod_commits", "prod_versions", "quarantine"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x.asDict() if hasattr(x, "asDict") else x) for x in r))
    return out


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _order(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    """Empty when the two multisets of rows are equal, else a short description."""
    a, b = sorted(spark_rows, key=_order), sorted(duck_rows, key=_order)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
