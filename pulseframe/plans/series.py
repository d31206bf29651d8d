"""Time-series jobs: date-range series, intraday slices, resampling and lifetime stats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.periods import body_log_bounds, request_bounds
from pulseframe.operators import series as S
from pulseframe.operators.flatten import ACTIVITY_MEASURES
from pulseframe.plans.logbook import LOG_SNAPSHOT_SQL, log_snapshot_entries
from pulseframe.schemas import DAY_KEY
from pulseframe.sources.tables import TableSource, read_table

# Base date and periods of the sample date-range requests.
BASE_DATE = dt.date(2025, 8, 31)
STEPS_PERIOD = "30d"
BODY_PERIOD = "1m"
# Date range of the range form of the body-log request.
RANGE_BASE = dt.date(2025, 6, 1)
RANGE_END = dt.date(2025, 8, 31)
# Morning clock range of the intraday slice.
MORNING = ("06:00", "09:30")
# Measures summarised by the lifetime statistics.
LIFETIME_MEASURES = ["steps", "caloriesOut", "activityCalories", "veryActiveMinutes"]
# Body-log resources and the measure each one records.
BODY_MEASURES = {"body_weight": "weight", "body_fat": "fat"}

# Series whose day value is a mean, not a sum.
AVERAGED_SERIES = ["restingHeartRate", *BODY_MEASURES.values()]


def daily_steps_series(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Daily step totals over the 30 days ending at the base date."""
    start, end = request_bounds(BASE_DATE, period=STEPS_PERIOD)
    activity = S.between_dates(read_table(spark, data_dir, "basicactivity"), start, end)
    return S.daily_series(activity, "steps").select(*DAY_KEY, "value")


def _body_entries(spark: SparkSession, data_dir: TableSource, bounds: tuple[dt.date | None, dt.date]) -> DataFrame:
    entries = log_snapshot_entries(spark, data_dir).where(F.col("resource").isin(list(BODY_MEASURES)))
    measure = F.when(F.col("resource") == "body_weight", "weight").otherwise("fat")
    return S.between_dates(entries, *bounds).select(
        "user_id", "log_id", "date", measure.alias("measure"), F.col("amount").alias("value")
    )


def body_log_slice(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Weight and body-fat entries over the month ending at the base date, in the user's units."""
    return _body_entries(spark, data_dir, body_log_bounds(BASE_DATE, period=BODY_PERIOD))


def body_log_range(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Weight and body-fat entries from the base date through an end date (the range form)."""
    return _body_entries(spark, data_dir, body_log_bounds(RANGE_BASE, end_date=RANGE_END))


def resource_time_series(
    spark: SparkSession,
    data_dir: TableSource,
    base_date: dt.date | str = RANGE_BASE,
    *,
    period: str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """Daily values of every activity, sleep, water and body measure, in one long table.

    The range runs from the base date to an end date, or is a period that ends at the base
    date. Rates and body measures are averaged over a day's values, all others are summed.
    """
    bounds = request_bounds(base_date, period, end_date if period or end_date else RANGE_END)

    def measures(table: str, names: list[str]) -> DataFrame:
        # The range is applied before the columns are turned into rows, so it reaches the scan.
        days = S.between_dates(read_table(spark, data_dir, table), *bounds)
        values = [F.col(name).cast("double").alias(name) for name in names]
        return days.select(*DAY_KEY, *values).unpivot(DAY_KEY, names, "series", "value")

    body = _body_entries(spark, data_dir, bounds).select(*DAY_KEY, F.col("measure").alias("series"), "value")
    values = (
        measures("basicactivity", ACTIVITY_MEASURES)
        .unionByName(measures("sleep", ["minutesAsleep"]))
        .unionByName(measures("water", ["water"]))
        .unionByName(body)
    )
    value = F.when(F.col("series").isin(AVERAGED_SERIES), F.avg("value")).otherwise(F.sum("value"))
    return values.where("value IS NOT NULL").groupBy("user_id", "series", "date").agg(value.alias("value"))


def heartrate_resample_1min(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Stored heart-rate samples averaged per minute (the one-minute detail level)."""
    return S.resample(read_table(spark, data_dir, "heartrate"), "1min").select(
        *DAY_KEY, "bucket", "mean_hr", "samples"
    )


def heartrate_time_window(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Stored heart-rate samples between 06:00 and 09:30 inclusive."""
    return S.slice_time_of_day(read_table(spark, data_dir, "heartrate"), *MORNING)


def heartrate_resample_15min(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Stored minute samples averaged into fifteen-minute buckets per user and day."""
    return S.resample(read_table(spark, data_dir, "heartrate"), "15min").select(
        *DAY_KEY, "bucket", "mean_hr", "samples"
    )


def lifetime_stats(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Per user and measure: lifetime total, count, best day value and its earliest date."""
    stats = S.lifetime_stats(read_table(spark, data_dir, "basicactivity"), LIFETIME_MEASURES)
    return stats.select("user_id", "metric", "total", "n_values", "best", "best_date")


def heartrate_daily_summary(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Daily coverage, range, mean and first and last sample time of stored heart rate."""
    return S.daily_sample_summary(read_table(spark, data_dir, "heartrate")).select(
        *DAY_KEY, "rows", "samples", "min_hr", "max_hr", "mean_hr", "first_time", "last_time"
    )



# DuckDB SQL stating what each job returns, over views named after the tables.

DAILY_STEPS_SERIES_SQL = """
SELECT user_id, date, CAST(sum(steps) AS BIGINT) AS value FROM basicactivity
WHERE date BETWEEN DATE '2025-08-02' AND DATE '2025-08-31'
GROUP BY user_id, date HAVING count(steps) > 0"""

_MINUTE_SQL = "(TRY_CAST(split_part(time, ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(time, ':', 2) AS INTEGER))"

HEARTRATE_TIME_WINDOW_SQL = f"""
SELECT user_id, date, time, hr FROM heartrate WHERE {_MINUTE_SQL} BETWEEN 360 AND 570"""

HEARTRATE_RESAMPLE_15MIN_SQL = f"""
WITH m AS (SELECT user_id, date, hr, {_MINUTE_SQL} AS mod FROM heartrate)
SELECT user_id, date,
       lpad(CAST((mod // 15 * 15) // 60 AS VARCHAR), 2, '0') || ':' ||
       lpad(CAST((mod // 15 * 15) % 60 AS VARCHAR), 2, '0') || ':00' AS bucket,
       avg(hr) AS mean_hr, count(hr) AS samples
FROM m WHERE mod IS NOT NULL GROUP BY ALL"""

LIFETIME_STATS_SQL = """
WITH l AS (
  SELECT user_id, date, 'steps' AS metric, steps AS value FROM basicactivity
  UNION ALL SELECT user_id, date, 'caloriesOut', caloriesOut FROM basicactivity
  UNION ALL SELECT user_id, date, 'activityCalories', activityCalories FROM basicactivity
  UNION ALL SELECT user_id, date, 'veryActiveMinutes', veryActiveMinutes FROM basicactivity
)
SELECT user_id, metric, CAST(sum(value) AS BIGINT) AS total, count(value) AS n_values, max(value) AS best,
       arg_min(date, (-value, date)) AS best_date
FROM l WHERE value IS NOT NULL GROUP BY ALL"""

HEARTRATE_DAILY_SUMMARY_SQL = """
SELECT user_id, date, count(*) AS rows, count(hr) AS samples, min(hr) AS min_hr, max(hr) AS max_hr,
       avg(hr) AS mean_hr, min(time) AS first_time, max(time) AS last_time
FROM heartrate GROUP BY ALL"""

BODY_LOG_SLICE_SQL = f"""
SELECT user_id, log_id, date, CASE resource WHEN 'body_weight' THEN 'weight' ELSE 'fat' END AS measure, amount AS value
FROM ({LOG_SNAPSHOT_SQL})
WHERE resource IN ('body_weight', 'body_fat') AND date BETWEEN DATE '2025-08-01' AND DATE '2025-08-31'"""

BODY_LOG_RANGE_SQL = f"""
SELECT user_id, log_id, date, CASE resource WHEN 'body_weight' THEN 'weight' ELSE 'fat' END AS measure, amount AS value
FROM ({LOG_SNAPSHOT_SQL})
WHERE resource IN ('body_weight', 'body_fat') AND date BETWEEN DATE '2025-06-01' AND DATE '2025-08-31'"""

HEARTRATE_RESAMPLE_1MIN_SQL = f"""
WITH m AS (SELECT user_id, date, hr, {_MINUTE_SQL} AS mod FROM heartrate)
SELECT user_id, date,
       lpad(CAST(mod // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(mod % 60 AS VARCHAR), 2, '0') || ':00' AS bucket,
       avg(hr) AS mean_hr, count(hr) AS samples
FROM m WHERE mod IS NOT NULL GROUP BY ALL"""

RESOURCE_TIME_SERIES_SQL = f"""
WITH v AS (
  """ + " UNION ALL ".join(
    f"SELECT user_id, date, '{m}' AS series, CAST({m} AS DOUBLE) AS value FROM {t}"
    for t, m in [*[("basicactivity", m) for m in ACTIVITY_MEASURES], ("sleep", "minutesAsleep"), ("water", "water")]
) + f"""
  UNION ALL
  SELECT user_id, date, CASE resource WHEN 'body_weight' THEN 'weight' ELSE 'fat' END, amount
  FROM ({LOG_SNAPSHOT_SQL}) WHERE resource IN ('body_weight', 'body_fat')
)
SELECT user_id, series, date, CASE WHEN series IN ('restingHeartRate', 'weight', 'fat') THEN avg(value) ELSE sum(value) END AS value
FROM v WHERE value IS NOT NULL AND date BETWEEN DATE '2025-06-01' AND DATE '2025-08-31' GROUP BY user_id, series, date"""
