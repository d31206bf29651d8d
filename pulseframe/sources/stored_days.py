"""The list of user-days that the daily tables hold, kept up to date by the loads.

A load looks here for the days it may skip, instead of reading the keys of every stored
sample.  The list starts with the days that the tables held before the first load; each
load then adds its own.  Rows are stored by month, so a load reads only the months it brings
data for.  A day is listed once however often a replayed load adds it: its rows are equal.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from pulseframe import schemas
from pulseframe.schemas import DAY_KEY
from pulseframe.sources.tables import PARTITION, DailyTable, committed, month_of, read_once, read_parquet, write_once

_STORED = StructType([*schemas.STORED_DAYS.fields, StructField(PARTITION, DateType())])


@dataclass(frozen=True)
class StoredDays:
    """The list under ``location``: one row per (table_name, user_id, date) with at least one stored row."""

    location: str

    @property
    def _given(self) -> str:
        return f"{self.location.rstrip('/')}/given"

    def _added(self, name: str) -> str:
        # Tables are loaded side by side, so each has a folder that no other load writes to.
        return f"{self.location.rstrip('/')}/added/{name}"

    def start(self, spark: SparkSession, tables: dict[str, DailyTable]) -> None:
        """List the days that ``tables`` hold now, unless the list has been started before."""
        if committed(spark, self._given):
            return
        listed = spark.createDataFrame([], _STORED)
        for name, table in tables.items():
            days = table.read(spark).groupBy(*DAY_KEY).agg(F.count("*").alias("rows"))
            listed = listed.unionByName(_entries(days.withColumn("payload_id", F.lit(None).cast("bigint")), name))
        # Files hold a range of months each, so readers skip the others by their statistics.
        write_once(listed.repartitionByRange(PARTITION, "user_id"), self._given)

    def add(self, name: str, days: DataFrame) -> None:
        """List days just added to table ``name``: (user_id, date, rows, payload_id)."""
        _entries(days, name).repartition(PARTITION).write.mode("append").partitionBy(PARTITION).parquet(self._added(name))

    def keys(self, spark: SparkSession, name: str, months: list[dt.date]) -> DataFrame:
        """(user_id, date) of the days listed for table ``name`` in some months (first days of months)."""
        given = read_once(spark, self._given, _STORED).where(F.col("table_name") == name)
        added = read_parquet(spark, [self._added(name)], _STORED)
        return given.unionByName(added).where(F.col(PARTITION).isin(months)).select(*DAY_KEY).distinct()

    def read(self, spark: SparkSession) -> DataFrame:
        """All listed days."""
        listed = read_once(spark, self._given, _STORED)
        for name in schemas.DAILY_TABLES:
            listed = listed.unionByName(read_parquet(spark, [self._added(name)], _STORED).distinct())
        return listed.drop(PARTITION)


def _entries(days: DataFrame, name: str) -> DataFrame:
    return days.select(
        F.lit(name).alias("table_name"), *DAY_KEY, "rows", "payload_id", month_of(F.col("date")).alias(PARTITION)
    )
