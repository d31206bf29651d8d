"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

Both sides are turned into multisets of rows; doubles are compared after rounding,
timestamps as naive UTC values.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

DIGITS = 6


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, DIGITS) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def rows_of_spark(df: DataFrame) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert the DataFrame equals the SQL result as a multiset; returns the row count."""
    con = duck(data_dir)
    duck_cols, expected = rows_of_duck(con, sql)
    spark_cols, actual = rows_of_spark(df)
    assert spark_cols == duck_cols, (spark_cols, duck_cols)
    if actual != expected:
        missing = list((expected - actual).elements())[:5]
        extra = list((actual - expected).elements())[:5]
        raise AssertionError(
            f"{sum(actual.values())} rows vs {sum(expected.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
    return sum(actual.values())
