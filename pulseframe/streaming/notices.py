"""Change notices for subscribers as landed payloads show new data.

A notice key is (subscriber_id, subscription_id, user_id, resource, date).  Each
micro-batch matches its ok payloads to the subscriptions covering their resource,
takes each key's earliest matching ``fetched_at`` in the batch, and announces the
keys not announced within the last eight days of fetched_at.  The notices themselves,
stored by day, are the record of what was announced: a batch reads only the days within
its window, and one that is replayed finds its keys there and announces nothing again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from pulseframe import schemas
from pulseframe.operators.labels import OK, label
from pulseframe.sources.tables import read_parquet

# Subscription collection of each payload resource; a NULL collection covers all.
COLLECTION_OF = {
    "activities": "activities",
    "heart_intraday": "activities",
    "foods_log_water": "foods",
    "sleep": "sleep",
}
NOTICE_KEY = ["subscriber_id", "subscription_id", "user_id", "resource", "date"]
DEDUPE_DAYS = 8

NOTICES = StructType(
    [
        StructField("subscriber_id", StringType()),
        StructField("subscription_id", StringType()),
        *[f for f in schemas.PAYLOADS.fields if f.name in ("user_id", "resource", "date")],
        StructField("notice_at", TimestampType()),
        StructField("notice_day", DateType()),
    ]
)


def collection_of(resource: Column) -> Column:
    expr = None
    for res, coll in COLLECTION_OF.items():
        expr = F.when(resource == res, coll) if expr is None else expr.when(resource == res, coll)
    return expr


def matches(payloads: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """(notice key, fetched_at) for every ok payload and subscription covering it."""
    ok = payloads.select(
        "user_id", "resource", "date", "fetched_at",
        label(F.col("status"), F.col("resource"), F.col("body")).alias("label"),
    ).where(F.col("label") == OK)
    subs = subscriptions.dropDuplicates(["subscription_id"]).select(
        "subscriber_id", "subscription_id", F.col("user_id").alias("_sub_user"), "collection"
    )
    joined = ok.join(
        subs,
        (F.col("user_id") == F.col("_sub_user"))
        & (F.col("collection").isNull() | (F.col("collection") == collection_of(F.col("resource")))),
    )
    return joined.select(*NOTICE_KEY, "fetched_at")


def announce(spark: SparkSession, payloads: DataFrame, subscriptions: DataFrame, location: str) -> None:
    """Announce one batch's keys that were not announced within the window."""
    earliest = payloads.agg(F.min("fetched_at")).first()[0]
    if earliest is None:
        return
    window = F.expr(f"INTERVAL {DEDUPE_DAYS} DAYS")
    first = matches(payloads, subscriptions).groupBy(*NOTICE_KEY).agg(F.min("fetched_at").alias("notice_at"))
    recent = read_parquet(spark, [location], NOTICES).where(
        F.col("notice_day") >= F.lit(earliest.date() - dt.timedelta(days=DEDUPE_DAYS + 1))
    )
    last = recent.groupBy(*NOTICE_KEY).agg(F.max("notice_at").alias("last_notice_at"))
    fresh = first.join(last, NOTICE_KEY, "left").where(
        F.col("last_notice_at").isNull() | (F.col("notice_at") - window > F.col("last_notice_at"))
    )
    fresh.select(*NOTICE_KEY, "notice_at", F.to_date("notice_at").alias("notice_day")).write.mode("append").partitionBy(
        "notice_day"
    ).parquet(location)


def subscription_notices_stream(
    spark: SparkSession,
    landing: str,
    subscriptions: DataFrame,
    *,
    checkpoint: str,
    location: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start announcing notices for files landed under ``landing``; stops when caught up."""
    source = (
        spark.readStream.schema(schemas.PAYLOADS)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    return (
        source.writeStream.foreachBatch(
            lambda batch, _: announce(batch.sparkSession, batch, subscriptions, location)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def announced(spark: SparkSession, location: str) -> DataFrame:
    """Every key announced, once, with its first notice time."""
    notices = read_parquet(spark, [location], NOTICES)
    return notices.groupBy(*NOTICE_KEY).agg(F.min("notice_at").alias("first_notice_at"))
