"""Continuous loading of newly landed payload files into the five daily tables.

Each micro-batch is one :func:`pulseframe.plans.loading.load_batch` run, staged
under the batch id: a batch replayed after a stop reuses its staged winners, so a
restart resumes without loss or repeats.  There is no watermark: a day is accepted
however late it lands, exactly as a rerun of the batch loader would accept it.  Which
days are still to load is looked up in the list of stored days, not in the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulseframe import schemas
from pulseframe.plans.loading import load_batch
from pulseframe.sources.stored_days import StoredDays
from pulseframe.sources.tables import DailyTable, read_once


def ingest_stream(
    spark: SparkSession,
    landing: str,
    tables: dict[str, DailyTable],
    *,
    checkpoint: str,
    work_folder: str,
    days: StoredDays,
    quarantine_location: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start loading files landed under ``landing``; processes what is there, then stops.

    Files are taken in arrival order, at most ``files_per_batch`` at a time if it is set.  Run it again
    with the same ``checkpoint`` to pick up files landed since.  ``days`` lists the days that the tables
    hold; it is started from the tables if it is new.
    """
    days.start(spark, tables)
    source = (
        spark.readStream.schema(schemas.PAYLOADS)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        load_batch(
            batch.sparkSession,
            batch,
            tables,
            f"{work_folder}/batch={batch_id}",
            quarantine_location=quarantine_location,
            days=days,
        )

    return (
        source.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingest_report(spark: SparkSession, work_folder: str) -> DataFrame:
    """Every (table_name, user_id, date) the stream added, with the winning payload."""
    report = None
    for name in schemas.DAILY_TABLES:
        staged = read_once(spark, f"{work_folder}/batch=*/{name}", schemas.STAGED_WINNERS)
        part = staged.selectExpr(f"'{name}' AS table_name", "user_id", "date", "payload_id", "rows_added")
        report = part if report is None else report.unionByName(part)
    return report
