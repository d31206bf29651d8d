"""Date-range series, intraday slices and resampling over stored samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.functions.temporal import format_minute_of_day, minute_of_day
from pulseframe.schemas import DAY_KEY

# Intraday detail levels and their bucket widths in minutes (1sec keeps each sample).
DETAIL_LEVELS = {"1sec": None, "1min": 1, "15min": 15}


def between_dates(df: DataFrame, start: dt.date | None, end: dt.date | None, col: str = "date") -> DataFrame:
    """Rows whose date lies in the inclusive range; the literal bounds prune date partitions."""
    out = df
    if start is not None:
        out = out.where(F.col(col) >= F.lit(start))
    if end is not None:
        out = out.where(F.col(col) <= F.lit(end))
    return out


def daily_series(df: DataFrame, value: str, how: str = "sum") -> DataFrame:
    """One value per user and day (sum or mean of the non-NULL values); empty days omitted."""
    agg = F.sum(value) if how == "sum" else F.avg(value)
    return df.groupBy(*DAY_KEY).agg(agg.alias("value")).where(F.col("value").isNotNull())


def parse_clock(text: str | None) -> int | None:
    """``H:mm`` or ``HH:mm`` text to minute of day; ``''`` and None mean no bound."""
    if text is None or text == "":
        return None
    hour, minute = text.split(":")[:2]
    return int(hour) * 60 + int(minute)


def time_of_day_bounds(start_time: str | None, end_time: str | None) -> tuple[int, int] | None:
    """Inclusive minute-of-day bounds of a clock range; both bounds or neither.

    An end of ``00:00`` means the end of the day.
    """
    lo, hi = parse_clock(start_time), parse_clock(end_time)
    if (lo is None) != (hi is None):
        raise TypeError(f"a clock range needs two bounds, not {start_time!r} and {end_time!r}")
    if lo is None:
        return None
    if hi == 0:
        hi = 24 * 60 - 1
    return lo, hi


def slice_time_of_day(samples: DataFrame, start_time: str, end_time: str, time_col: str = "time") -> DataFrame:
    """Samples whose minute of day lies in the clock range (reversed ranges are empty)."""
    bounds = time_of_day_bounds(start_time, end_time)
    if bounds is None:
        return samples
    lo, hi = bounds
    return samples.where(minute_of_day(F.col(time_col)).between(lo, hi))


def resample(samples: DataFrame, detail_level: str, value: str = "hr", time_col: str = "time") -> DataFrame:
    """Left-closed buckets per user and day labelled ``HH:mm:00`` by their start, with the
    mean of the non-NULL values and their count; samples with no readable time and
    empty buckets are left out."""
    if detail_level not in DETAIL_LEVELS:
        raise ValueError(f"unknown detail level {detail_level!r}; known are {', '.join(DETAIL_LEVELS)}")
    width = DETAIL_LEVELS[detail_level]
    mod = minute_of_day(F.col(time_col))
    stat = [F.avg(value).alias(f"mean_{value}"), F.count(value).alias("samples")]
    if width is None:
        return samples.where(mod.isNotNull()).groupBy(*DAY_KEY, F.col(time_col).alias("bucket")).agg(*stat)
    # Group on the bucket's start minute; format the label once per bucket, not per sample.
    # Unreadable times are left out by their count, as a filter on them would read each time twice.
    start = (F.floor(mod / width) * width).cast("int")
    started = samples.select(*DAY_KEY, value, start.alias("_start"))
    buckets = started.groupBy(*DAY_KEY, "_start").agg(*stat, F.count("_start").alias("_timed")).where("_timed > 0")
    return buckets.select(*DAY_KEY, format_minute_of_day(F.col("_start")).alias("bucket"), f"mean_{value}", "samples")


def lifetime_stats(df: DataFrame, measures: list[str]) -> DataFrame:
    """Per user and measure: total, count, best value and the earliest date it was reached."""
    long = df.select(*DAY_KEY, *measures).unpivot(DAY_KEY, measures, "metric", "value")
    present = long.where(F.col("value").isNotNull())
    return present.groupBy("user_id", "metric").agg(
        F.sum("value").alias("total"),
        F.count("value").alias("n_values"),
        F.max("value").alias("best"),
        F.min_by("date", F.struct(-F.col("value"), F.col("date"))).alias("best_date"),
    )


def daily_sample_summary(samples: DataFrame, value: str = "hr", time_col: str = "time") -> DataFrame:
    """Per user and day: rows, non-NULL samples, min, max and mean, first and last time."""
    return samples.groupBy(*DAY_KEY).agg(
        F.count("*").alias("rows"),
        F.count(value).alias("samples"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
        F.avg(value).alias(f"mean_{value}"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
    )
