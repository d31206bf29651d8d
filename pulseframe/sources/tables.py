"""Reading and appending the stored tables.

Tables are Parquet locations read with declared schemas.  A daily table may span
several locations: earlier data that this job only reads (``base``) and the
location it appends to.  Appends never rewrite existing files: a rerun only adds
what is missing, so an interrupted load is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from pulseframe import schemas


# Where jobs find their input tables: a folder of ``<name>.parquet`` tables, or the
# tables themselves by name.
TableSource = str | Mapping[str, DataFrame]


def table_location(root: str, name: str) -> str:
    """Location of table ``name`` in a folder that holds one ``<name>.parquet`` per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, paths: list[str] | tuple[str, ...], schema: StructType) -> DataFrame:
    """Read Parquet paths with a declared schema; paths that do not exist are skipped.

    For tables that jobs of this library write: one that was never written to is
    empty.  Input tables are read with :func:`read_table`, which raises instead.
    """
    present = []
    for path in paths:
        try:
            spark.read.schema(schema).parquet(path).schema
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            continue
        present.append(path)
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*present)


# Table of the attempts that ended well, next to the attempts under each location.
_COMMITS = "committed"
_COMMIT_SCHEMA = StructType([StructField("attempt", StringType())])


def commits(spark: SparkSession, location: str) -> DataFrame:
    """Names of the committed attempts under ``location``, which may be a glob pattern."""
    return read_parquet(spark, [f"{location.rstrip('/')}/{_COMMITS}"], _COMMIT_SCHEMA)


def committed(spark: SparkSession, location: str) -> bool:
    """True when a write to ``location`` (see :func:`write_once`) has been committed."""
    return not commits(spark, location).isEmpty()


def write_once(df: DataFrame, location: str) -> None:
    """Write ``df`` as a new attempt under ``location``; nothing earlier is replaced.

    Files of an attempt that stops midway can be visible, so an attempt counts only
    once a record that names it has been written: one row in one file, which is there
    as a whole or not at all.
    """
    root, attempt = location.rstrip("/"), uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/attempt={attempt}")
    record = df.sparkSession.createDataFrame([(attempt,)], _COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{root}/{_COMMITS}")


def read_once(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The committed data written by :func:`write_once` under ``location``, which may be a glob pattern."""
    df = read_parquet(spark, [f"{location.rstrip('/')}/attempt=*"], schema)
    if not df.inputFiles():
        return df
    attempt = F.regexp_extract(F.col("_metadata.file_path"), "/attempt=([0-9a-f]+)/", 1)
    return df.withColumn("attempt", attempt).join(commits(spark, location), "attempt", "left_semi").select(*schema.fieldNames())


def read_table(spark: SparkSession, root: TableSource, name: str) -> DataFrame:
    """The table ``name``: read from the folder ``root`` with its declared schema, or
    taken from ``root`` when it maps table names to DataFrames (tables just loaded).

    A table that does not exist raises an error."""
    if isinstance(root, Mapping):
        return root[name]
    return spark.read.schema(schemas.TABLES[name]).parquet(table_location(root, name))


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for tables this library writes: the session's checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).
    Only a local session without one gets a private temporary folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    import tempfile

    local_dir = tempfile.mkdtemp(prefix="pulseframe-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the workspace for one run of a job."""
    return f"{workspace_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Rows that a task appends, about: it sorts them by month in memory.
ROWS_PER_TASK = 1 << 20
# A smaller load is spread over all cores, as long as each gets so many rows.
LEAST_ROWS_PER_TASK = 1 << 16

# Directory partition column of appended daily rows: the first day of the row's month.
PARTITION = "month"


def month_of(date: Column) -> Column:
    return F.trunc(date, "month")


def months_in(rows: DataFrame) -> list[dt.date]:
    """The months that the ``date`` column of ``rows`` falls in: a short list, to prune partitions with."""
    return [row[0] for row in rows.select(month_of(F.col("date"))).distinct().collect() if row[0]]


@dataclass(frozen=True)
class DailyTable:
    """A stored daily table: rows keyed by (user_id, date), appended a user-day at a time.

    ``location`` receives appends as Parquet partitioned by ``month`` (a month
    directory per month keeps a year to a dozen directories while date windows still
    prune them); ``base`` lists read-only locations whose rows also belong to the table.
    """

    name: str
    location: str
    base: tuple[str, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> StructType:
        return schemas.DAILY_TABLES[self.name]

    def read(self, spark: SparkSession, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        """All rows of the table; ``start`` and ``end`` (inclusive) prune appended months."""
        stored = StructType([*self.schema.fields, StructField(PARTITION, DateType())])
        appended = read_parquet(spark, [self.location], stored)
        if start is not None:
            appended = appended.where(F.col(PARTITION) >= F.lit(start.replace(day=1)))
        if end is not None:
            appended = appended.where(F.col(PARTITION) <= F.lit(end.replace(day=1)))
        out = appended.drop(PARTITION)
        for path in self.base:
            out = read_parquet(spark, [path], self.schema).unionByName(out)
        return out

    def append(
        self,
        rows: DataFrame,
        unpack: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        count: int | None = None,
    ) -> None:
        """Append rows so that every user-day lands in one file written by one task.

        Range partitioning on (date, user_id) never splits a key across tasks, keeps
        each task's files to a month or two, and spreads a heavy user over many tasks.
        ``rows`` can hold a day's many rows packed in one: ``unpack`` then makes the table's
        rows of them, once they are where they are written.  The size of packed rows says little about
        how many they are, so ``count``, the number of the table's rows, then decides on the number of tasks.
        """
        tasks = []
        if count is not None:
            cores = rows.sparkSession.sparkContext.defaultParallelism
            tasks = [max(1, count // ROWS_PER_TASK, min(cores, count // LEAST_ROWS_PER_TASK))]
        cols = [f.name for f in self.schema.fields]
        (
            unpack(rows.repartitionByRange(*tasks, "date", "user_id"))
            .select(*cols)
            .withColumn(PARTITION, month_of(F.col("date")))
            .write.mode("append")
            .partitionBy(PARTITION)
            .parquet(self.location)
        )


def daily_tables(location_root: str, base_root: str | None = None) -> dict[str, DailyTable]:
    """The five daily tables under ``location_root``, optionally on top of given tables in ``base_root``."""
    return {
        name: DailyTable(
            name,
            f"{location_root.rstrip('/')}/{name}",
            (table_location(base_root, name),) if base_root else (),
        )
        for name in schemas.DAILY_TABLES
    }
