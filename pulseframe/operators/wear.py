"""Samples matched to the intervals they fall in, and samples split into continuous periods.

Neither groups or orders a user's samples as a whole: one user can hold a large part of
the largest table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulseframe.functions.temporal import moment

# The coarsest detail level of intraday samples: a longer gap ends a period.
LONGEST_GAP_MINUTES = 15


def timed_samples(samples: DataFrame) -> DataFrame:
    """(user_id, at, hr) of samples with a value and a readable clock time."""
    timed = samples.select("user_id", moment(F.col("date"), F.col("time")).alias("at"), "hr")
    return timed.where(F.col("at").isNotNull() & F.col("hr").isNotNull())


def samples_within(intervals: DataFrame, samples: DataFrame, start: str, end: str) -> DataFrame:
    """``intervals`` with the number, mean and minimum of their user's samples in [start, end).

    Each interval is cut into the hours it touches and meets only the samples of
    the same user and hour, so the join's keys stay small however many samples a user has. Repeated
    intervals are matched once and repeated in the result.
    """
    keys = intervals.columns
    distinct = intervals.groupBy(*keys).agg(F.count("*").alias("copies"))
    hour = F.expr("INTERVAL 1 HOUR")
    first, last = F.date_trunc("hour", F.col(start)).cast("timestamp_ntz"), F.col(end) - F.expr("INTERVAL 1 MICROSECOND")
    hours = distinct.where(F.col(start) < F.col(end)).withColumn("hour", F.explode(F.sequence(first, last, hour)))
    by_hour = timed_samples(samples).withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz"))
    found = (
        hours.join(by_hour, ["user_id", "hour"])
        .where((F.col("at") >= F.col(start)) & (F.col("at") < F.col(end)))
        .groupBy(*keys)
        .agg(F.count("*").alias("samples"), F.avg("hr").alias("mean_hr"), F.min("hr").alias("min_hr"))
    )
    same = [F.col(f"interval.{key}").eqNullSafe(F.col(f"found.{key}")) for key in keys]
    matched = distinct.alias("interval").join(found.alias("found"), same, "left").select(
        *[f"interval.{key}" for key in keys], "copies", F.coalesce("samples", F.lit(0)).alias("samples"), "mean_hr", "min_hr"
    )
    return matched.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies", "copy")


def _joined(parts: DataFrame, *chunk: Column) -> DataFrame:
    """Parts of one user and chunk that are no further apart than the longest gap, as one part."""
    names = [f"chunk{i}" for i in range(len(chunk))]
    rows = parts.select("*", *[column.alias(name) for name, column in zip(names, chunk)])
    order = Window.partitionBy("user_id", *names).orderBy("start_time", "end_time")
    gap = F.expr(f"INTERVAL {LONGEST_GAP_MINUTES} MINUTES")
    starts = F.coalesce(F.col("start_time") > F.lag("end_time").over(order) + gap, F.lit(True))
    number = F.sum(F.col("starts").cast("int")).over(order)
    return (
        rows.withColumn("starts", starts)
        .withColumn("number", number)
        .groupBy("user_id", *names, "number")
        .agg(F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("samples").alias("samples"))
        .select("user_id", "start_time", "end_time", "samples")
    )


def wear_periods(samples: DataFrame) -> DataFrame:
    """Continuous periods of samples: (user_id, start_time, end_time, samples), over any number of dates.

    Samples in the same quarter of an hour are never further apart than the longest gap, so they are
    summed up as one part before anything is moved. Parts are joined within each user-month first. Only
    periods that reach the edge of their month can go on in the next, so those alone are joined within each user.
    """
    # The longest gap divides an hour, so no such part runs over the end of an hour, a day or a month.
    timed = timed_samples(samples).select("user_id", "at", F.window("at", f"{LONGEST_GAP_MINUTES} minutes").start.alias("quarter"))
    second = (F.minute("at") * 60 + F.second("at")).cast("smallint")
    parts = timed.groupBy("user_id", "quarter").agg(
        F.min("at").alias("start_time"),
        F.max("at").alias("end_time"),
        # Unlike count_distinct, this doesn't move each sample to count it.
        F.size(F.collect_set(second)).cast("long").alias("samples"),
    )
    gap = F.expr(f"INTERVAL {LONGEST_GAP_MINUTES} MINUTES")
    start, end = F.col("start_time"), F.col("end_time")
    # A sample of the month before or after could be near enough.
    at_edge = (F.trunc(start - gap, "month") != F.trunc(start, "month")) | (F.trunc(end + gap, "month") != F.trunc(end, "month"))

    months = _joined(parts, F.trunc(start, "month"))
    return months.where(~at_edge).unionByName(_joined(months.where(at_edge)))
