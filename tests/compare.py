"""Row comparison helpers for Spark results against DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import pathlib

import duckdb
from pyspark.sql import Row

SQL_DIR = pathlib.Path(__file__).resolve().parents[1] / "carledger" / "plans"


def normalize(value):
    if isinstance(value, Row):
        return tuple(sorted((k, normalize(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        # DuckDB returns both structs and maps as dicts; Spark maps are dicts too.
        return tuple(sorted((str(k), normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    return value


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(normalize(v) for v in r) for r in df.collect())


def duck_rows(sql: str, source_dir: str, tables) -> tuple[collections.Counter, list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = pathlib.Path(source_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return collections.Counter(tuple(normalize(v) for v in r) for r in rel.fetchall()), cols


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()

