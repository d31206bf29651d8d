"""Scanning landed responses.

Payloads are read with their declared schema.  Resource, user and date filters are
applied on the scan, so a landing zone partitioned by ``resource`` and ``date`` is
pruned and a Parquet file skips row groups.  Parsing bodies is the expensive part of
a load, and a row group is parsed by one task: land files with row groups small enough
to keep all cores busy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe import schemas
from pulseframe.sources.tables import table_location


def scan_payloads(
    spark: SparkSession,
    location: str,
    *,
    resources: list[str] | None = None,
    users: list[int] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Landed payloads at ``location``, limited to resources, users and an inclusive date range.

    A location that does not exist raises an error."""
    df = spark.read.schema(schemas.PAYLOADS).parquet(location)
    if resources is not None:
        df = df.where(F.col("resource").isin(resources))
    if users is not None:
        df = df.where(F.col("user_id").isin(users))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end))
    return df


def read_payloads(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Payloads from a folder of tables (``<data_dir>/payloads.parquet``)."""
    return scan_payloads(spark, table_location(data_dir, "payloads"), **filters)
