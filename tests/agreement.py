"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall())


def difference(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    only_spark = list((spark_counter - duck_counter).elements())[:limit]
    only_duck = list((duck_counter - spark_counter).elements())[:limit]
    return f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"
