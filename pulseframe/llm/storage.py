"""Intermediate tables of the corpus jobs, in the shared folder that the session names."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pulseframe.sources.tables import new_run_folder, table_location

#: Spark's setting to delete a query's shuffle files once the query has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of the tables that `stored` has written in this process.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to a new table and read back.

    This cuts the lineage: what was written survives lost executors, and the shuffle files
    that led to it are deleted at once instead of at some later garbage collection.
    """
    spark = df.sparkSession
    location = new_run_folder(spark, purpose)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(location)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(location)
    _written[table] = location
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `stored` has returned, once nothing will read them any more."""
    for table in tables:
        jvm = table.sparkSession.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        folder.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents in a folder of tables."""
    return spark.read.parquet(table_location(folder, "documents"))
