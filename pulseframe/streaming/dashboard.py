"""A live table with one row per user and day, from the newest good download of each resource.

Each micro-batch appends what its newest payload of every user, resource and day says, by
month.  Readers take the newest of each, so the table depends neither on the order in
which payloads land nor on the batches, and rows appended again by a replay change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from pulseframe import schemas
from pulseframe.operators.flatten import TARGETS, as_bigint, parse_targets
from pulseframe.operators.labels import OK
from pulseframe.schemas import DAY_KEY
from pulseframe.sources.tables import PARTITION, month_of, read_parquet

# The daily tables whose rows give the values shown.
SHOWN = ["heartrate", "sleep", "water", "basicactivity"]

DOCUMENT_VALUES = StructType(
    [
        *[f for f in schemas.PAYLOADS.fields if f.name in ("payload_id", "user_id", "resource", "date", "fetched_at")],
        StructField("steps", LongType()),
        StructField("resting_hr", LongType()),
        StructField("water", DoubleType()),
        StructField("minutes_asleep", LongType()),
        StructField("mean_hr", DoubleType()),
        StructField(PARTITION, DateType()),
    ]
)


def _age() -> Column:
    """Order of downloads: by time, then by payload id."""
    return F.struct("fetched_at", "payload_id")


def _integers(table: str, field: str) -> Column:
    """The numbers that a document's rows hold under ``field``; a row without one is left out."""
    return F.filter(F.transform(F.col(table), lambda row: as_bigint(row[field])), lambda x: x.isNotNull())


def _total(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0).cast("bigint"), lambda total, x: total + x))


def document_values(payloads: DataFrame) -> DataFrame:
    """What the newest ok payload of each (user_id, resource, date) says, worked out within each row."""
    ok = parse_targets(payloads, [TARGETS[name] for name in SHOWN]).where(F.col("label") == OK)
    hr = _integers("heartrate", "value")
    summary = F.element_at("basicactivity", 1)
    values = ok.select(
        "payload_id", "user_id", "resource", "date", "fetched_at",
        as_bigint(summary["steps"]).alias("steps"),
        as_bigint(summary["restingHeartRate"]).alias("resting_hr"),
        F.element_at("water", 1)["water"].try_cast("double").alias("water"),
        _total(_integers("sleep", "minutesAsleep")).alias("minutes_asleep"),
        (_total(hr) / F.size(hr)).alias("mean_hr"),
    )
    fields = [name for name in values.columns if name not in ("user_id", "resource", "date")]
    newest = values.groupBy("user_id", "resource", "date").agg(F.max_by(F.struct(*fields), _age()).alias("newest"))
    return newest.select("user_id", "resource", "date", "newest.*")


def daily_dashboard(documents: DataFrame) -> DataFrame:
    """One row per user and day: the values of the newest document of each resource."""

    def newest(resource: str, value: str) -> Column:
        # max_by skips rows without an order, so only the resource's own documents count.
        return F.max_by(value, F.when(F.col("resource") == resource, _age())).alias(value)

    return documents.groupBy(*DAY_KEY).agg(
        newest("activities", "steps"),
        newest("activities", "resting_hr"),
        newest("foods_log_water", "water"),
        newest("sleep", "minutes_asleep"),
        newest("heart_intraday", "mean_hr"),
        F.max("fetched_at").alias("updated_at"),
    )


def live_dashboard(spark: SparkSession, location: str) -> DataFrame:
    """The dashboard kept by :func:`dashboard_stream`.

    To drop replaced documents, write the newest of each to a new location and go on with the stream there.
    """
    return daily_dashboard(read_parquet(spark, [location], DOCUMENT_VALUES))


def dashboard_stream(
    spark: SparkSession, landing: str, *, checkpoint: str, location: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start updating the dashboard from files landed under ``landing``; stops when caught up."""
    source = (
        spark.readStream.schema(schemas.PAYLOADS)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )

    def update(batch: DataFrame, _: int) -> None:
        values = document_values(batch).withColumn(PARTITION, month_of(F.col("date")))
        values.repartition(PARTITION).write.mode("append").partitionBy(PARTITION).parquet(location)

    return (
        source.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
