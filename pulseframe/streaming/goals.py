"""The current-goals table, maintained by merging each batch of goal updates.

Updates may arrive in any order and in batches of any size.  A batch appends the newest
value it holds of each field, and readers take each field's value with the greatest
``seq``.  So the table after all batches equals the current goals over all updates, and
rows that a replayed batch appends again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pulseframe import schemas
from pulseframe.operators.changes import current_goals, latest_values
from pulseframe.sources.tables import read_parquet

GOAL_VALUES = StructType(
    [
        StructField("user_id", LongType()),
        StructField("kind", StringType()),
        StructField("field", StringType()),
        StructField("value", StringType()),
        StructField("seq", LongType()),
    ]
)


def merged_goals(spark: SparkSession, location: str) -> DataFrame:
    """The current goals kept by :func:`merge_goals_stream`: the newest value of every field.

    To drop replaced values, write this to a new location and go on with the stream there.
    """
    return latest_values(read_parquet(spark, [location], GOAL_VALUES))


def merge_goals_stream(
    spark: SparkSession,
    landing: str,
    *,
    checkpoint: str,
    location: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start merging goal-update files landed under ``landing``; stops when caught up."""
    source = (
        spark.readStream.schema(schemas.GOAL_UPDATES)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )
    return (
        source.writeStream.foreachBatch(
            lambda batch, _: current_goals(batch).write.mode("append").parquet(location)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
