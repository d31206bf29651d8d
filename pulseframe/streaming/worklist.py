"""A live table of rate-limited request keys, kept up to date as payloads land.

Each micro-batch appends its attempts to a log by month, then appends the new state of
every request key it touched, worked out from the key's logged attempts.  A state follows
from a key's attempts, whose number only grows, so the state with the most attempts is the
current one.  Attempts count by payload id: rows appended again by a replay change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from pulseframe import schemas
from pulseframe.operators.labels import request_states
from pulseframe.sources.tables import month_of, months_in, read_parquet

REQUEST_KEY = ["user_id", "resource", "date"]
ATTEMPT_COLUMNS = ["payload_id", "user_id", "resource", "date", "fetched_at", "status", "retry_after"]

ATTEMPTS = StructType(
    [f for f in schemas.PAYLOADS.fields if f.name in ATTEMPT_COLUMNS] + [StructField("month", DateType())]
)
WORKLIST = StructType(
    [
        *[f for f in schemas.PAYLOADS.fields if f.name in REQUEST_KEY],
        StructField("attempts", schemas.PAYLOADS["payload_id"].dataType),
        StructField("last_fetched_at", schemas.PAYLOADS["fetched_at"].dataType),
        StructField("retry_after", schemas.PAYLOADS["retry_after"].dataType),
        StructField("retry_at", schemas.PAYLOADS["fetched_at"].dataType),
    ]
)
STATES = StructType([*WORKLIST.fields, StructField("rate_limited", BooleanType())])


def live_worklist(spark: SparkSession, location: str) -> DataFrame:
    """The worklist kept by :func:`retry_worklist_stream`: keys whose latest attempt was rate-limited.

    To drop replaced states, write this, with ``rate_limited`` true, to a new location and go on
    with the stream there.
    """
    fields = [name for name in STATES.fieldNames() if name not in REQUEST_KEY]
    states = read_parquet(spark, [location], STATES)
    newest = states.groupBy(*REQUEST_KEY).agg(F.max_by(F.struct(*fields), "attempts").alias("state"))
    return newest.where("state.rate_limited").select(*REQUEST_KEY, "state.*").drop("rate_limited")


def update_worklist(spark: SparkSession, batch: DataFrame, attempts_location: str, location: str) -> None:
    """Apply one batch of landed payloads to the attempts log and the worklist."""
    attempts = batch.select(*ATTEMPT_COLUMNS, month_of(F.col("date")).alias("month"))
    attempts.repartition("month", "user_id").write.mode("append").partitionBy("month").parquet(attempts_location)

    # Only the months that the batch touches are read back.
    log = read_parquet(spark, [attempts_location], ATTEMPTS).where(F.col("month").isin(months_in(attempts)))
    history = log.join(attempts.select(*REQUEST_KEY).distinct(), REQUEST_KEY, "left_semi")
    request_states(history).select(*STATES.fieldNames()).write.mode("append").parquet(location)


def retry_worklist_stream(
    spark: SparkSession,
    landing: str,
    *,
    checkpoint: str,
    attempts_location: str,
    location: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start maintaining the worklist from files landed under ``landing``; stops when caught up."""
    source = (
        spark.readStream.schema(schemas.PAYLOADS)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .option("recursiveFileLookup", "true")
        .parquet(landing)
        .select(*ATTEMPT_COLUMNS)
    )
    return (
        source.writeStream.foreachBatch(
            lambda batch, _: update_worklist(batch.sparkSession, batch, attempts_location, location)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
