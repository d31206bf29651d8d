"""Habits over many days: sleep at weekends, heart-rate zones by hour, and measures beside each other.

A day can be stored twice. Its value of a measure is the largest one among its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.temporal import hours_after, is_clock_time
from pulseframe.schemas import DAY_KEY


def weekend_shift(sleeps: DataFrame) -> DataFrame:
    """Per user: sleeps and their mean middle at weekends and on working days, and the difference in hours."""
    nights = sleeps.where("endTime >= startTime").select(*DAY_KEY, "startTime", "endTime").distinct()
    date = F.col("date")
    middle = (hours_after(F.col("startTime"), date) + hours_after(F.col("endTime"), date)) / 2
    weekend = F.dayofweek(date).isin(1, 7)
    return (
        nights.groupBy("user_id")
        .agg(
            F.count_if(weekend).alias("weekend_nights"),
            F.count_if(~weekend).alias("work_nights"),
            F.avg(F.when(weekend, middle)).alias("weekend_middle"),
            F.avg(F.when(~weekend, middle)).alias("work_middle"),
        )
        .withColumn("shift", F.col("weekend_middle") - F.col("work_middle"))
    )


def zone_minutes_by_hour(samples: DataFrame, zones: DataFrame) -> DataFrame:
    """Per user, zone and hour of the day: minutes with a sample in the zone, and days with such a minute.

    The minutes of an hour are the bits of one number, so repeated samples and zones count once
    and are merged before they are moved.
    """
    timed = samples.where(is_clock_time(F.col("time"))).select(
        *DAY_KEY,
        "hr",
        F.substring("time", 1, 2).cast("int").alias("hour"),
        F.substring("time", 4, 2).cast("int").alias("minute"),
    )
    bounds = zones.select(*DAY_KEY, "name", "min", "max")
    within = timed.join(bounds, DAY_KEY).where("min <= hr AND hr < max")
    hours = within.groupBy(*DAY_KEY, "name", "hour").agg(F.expr("bit_or(shiftleft(1L, minute))").alias("minutes"))
    return hours.groupBy("user_id", "name", "hour").agg(
        F.sum(F.bit_count("minutes")).alias("minutes"), F.count("*").alias("days")
    )


def month_means(rows: DataFrame, measures: list[str]) -> DataFrame:
    """(user_id, month, measure, value): the mean of the month's day values."""
    days = rows.groupBy(*DAY_KEY).agg(*[F.max(name).alias(name) for name in measures])
    long = days.unpivot(DAY_KEY, measures, "measure", "value").where("value IS NOT NULL")
    month = F.trunc("date", "month").alias("month")
    return long.groupBy("user_id", month, "measure").agg((F.sum("value") / F.count("value")).alias("value"))


def with_percentiles(means: DataFrame) -> DataFrame:
    """Add ``users`` and ``percentile``: the share of all users of a month and measure at or below the value.

    No task sorts all users. They are counted per distinct value; values are counted up within
    their whole number, and only whole numbers within the month.
    """
    group = ["month", "measure"]
    counts = means.groupBy(*group, "value").agg(F.count("*").alias("n")).withColumn("whole", F.floor("value"))
    within = F.sum("n").over(Window.partitionBy(*group, "whole").orderBy("value"))
    whole = counts.groupBy(*group, "whole").agg(F.sum("n").alias("n"))
    in_month = Window.partitionBy(*group)
    below = whole.select(
        *group,
        "whole",
        (F.sum("n").over(in_month.orderBy("whole")) - F.col("n")).alias("below"),
        F.sum("n").over(in_month).alias("users"),
    )
    places = counts.withColumn("within", within).join(below, [*group, "whole"])
    share = (100 * (F.col("below") + F.col("within")) / F.col("users")).alias("percentile")
    return means.join(places.select(*group, "value", "users", share), [*group, "value"]).select(
        "user_id", *group, "value", "users", "percentile"
    )


def measure_correlations(tables: dict[tuple[str, ...], DataFrame]) -> DataFrame:
    """Per user and pair of measures: days with both, and the correlation of their day values.

    ``tables`` maps the names of measures to the rows that hold them. The rows of all tables meet in
    one aggregation by day, and pairs are reduced per user before they are moved.
    """
    measures = sorted(name for names in tables for name in names)
    stacked = None
    for names, rows in tables.items():
        part = rows.select(*DAY_KEY, *[F.col(name).cast("double").alias(name) for name in names])
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    days = stacked.groupBy(*DAY_KEY).agg(*[F.max(name).alias(name) for name in measures])

    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in measures])
    present = days.select("user_id", F.filter(values, lambda x: x["value"].isNotNull()).alias("present"))
    first = present.select("user_id", "present", F.posexplode("present").alias("place", "a"))
    pairs = first.select("user_id", "a", F.explode(F.expr("slice(present, place + 2, size(present))")).alias("b"))
    a, b = F.col("a.value"), F.col("b.value")
    vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    # Not corr, which fails on values that don't vary.
    r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return pairs.groupBy("user_id", F.col("a.measure").alias("measure_a"), F.col("b.measure").alias("measure_b")).agg(
        F.count("*").alias("days"), F.when(vary, bounded).alias("r")
    )
