"""Jobs on habits over many days, and on where users stand among each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators import habits as H
from pulseframe.operators.flatten import ACTIVITY_MEASURES, SLEEP_COUNTS
from pulseframe.sources.tables import TableSource, read_table

# Measures by which users are compared with each other.
COMPARED_ACTIVITY = ["steps", "veryActiveMinutes", "restingHeartRate"]
COMPARED_SLEEP = ["minutesAsleep"]
SLEEP_MEASURES = [name for name, _ in SLEEP_COUNTS]


def _main_sleeps(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    return read_table(spark, data_dir, "sleep").where("mainSleep")


def weekend_sleep_shift(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """How much later each user sleeps at weekends than on working days."""
    return H.weekend_shift(_main_sleeps(spark, data_dir))


def zone_minutes_by_hour(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """At which hours of the day each user reaches each heart-rate zone."""
    return H.zone_minutes_by_hour(read_table(spark, data_dir, "heartrate"), read_table(spark, data_dir, "hrzones"))


def peer_percentiles(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Where each user stands among all users in each month."""
    activity = H.month_means(read_table(spark, data_dir, "basicactivity"), COMPARED_ACTIVITY)
    return H.with_percentiles(activity.unionByName(H.month_means(_main_sleeps(spark, data_dir), COMPARED_SLEEP)))


def measure_correlations(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """How strongly each pair of a user's daily activity, water and sleep measures moves together."""
    return H.measure_correlations(
        {
            tuple(ACTIVITY_MEASURES): read_table(spark, data_dir, "basicactivity"),
            ("water",): read_table(spark, data_dir, "water").where(F.col("water") != 0),
            tuple(SLEEP_MEASURES): _main_sleeps(spark, data_dir),
        }
    )


# DuckDB SQL stating what each job returns, over views named after the tables.

WEEKEND_SLEEP_SHIFT_SQL = """
WITH s AS (SELECT DISTINCT user_id, date, startTime, endTime FROM sleep WHERE mainSleep AND endTime >= startTime),
m AS (SELECT user_id, isodow(date) > 5 AS weekend,
             ((epoch_us(startTime) + epoch_us(endTime)) / 2 - epoch_us(CAST(date AS TIMESTAMP))) / 3.6e9 AS middle FROM s)
SELECT user_id, count(*) FILTER (weekend) AS weekend_nights, count(*) FILTER (NOT weekend) AS work_nights,
       avg(middle) FILTER (weekend) AS weekend_middle, avg(middle) FILTER (NOT weekend) AS work_middle,
       avg(middle) FILTER (weekend) - avg(middle) FILTER (NOT weekend) AS shift
FROM m GROUP BY user_id"""

ZONE_MINUTES_BY_HOUR_SQL = """
SELECT h.user_id, z.name, CAST(substr(h.time, 1, 2) AS INTEGER) AS hour,
       count(DISTINCT CAST(h.date AS VARCHAR) || substr(h.time, 1, 5)) AS minutes, count(DISTINCT h.date) AS days
FROM heartrate h JOIN hrzones z ON h.user_id = z.user_id AND h.date = z.date AND z.min <= h.hr AND h.hr < z.max
WHERE regexp_full_match(h.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY ALL"""


def _day_values_sql(table: str, measures: list[str], keep: str = "true") -> str:
    values = ", ".join(f"CAST(max({name}) AS DOUBLE) AS {name}" for name in measures)
    days = f"SELECT user_id, date, {values} FROM {table} WHERE {keep} GROUP BY user_id, date"
    return f"SELECT * FROM (UNPIVOT ({days}) ON {', '.join(measures)} INTO NAME measure VALUE value)"


PEER_PERCENTILES_SQL = f"""
WITH d AS ({_day_values_sql("basicactivity", COMPARED_ACTIVITY)}
           UNION ALL {_day_values_sql("sleep", COMPARED_SLEEP, "mainSleep")}),
m AS (SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, measure, sum(value) / count(*) AS value FROM d GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY month, measure) AS users,
       100.0 * count(*) OVER (PARTITION BY month, measure ORDER BY value) / count(*) OVER (PARTITION BY month, measure) AS percentile
FROM m"""

MEASURE_CORRELATIONS_SQL = f"""
WITH d AS ({_day_values_sql("basicactivity", ACTIVITY_MEASURES)}
           UNION ALL {_day_values_sql("water", ["water"], "water != 0")}
           UNION ALL {_day_values_sql("sleep", SLEEP_MEASURES, "mainSleep")})
SELECT a.user_id, a.measure AS measure_a, b.measure AS measure_b, count(*) AS days,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
FROM d a JOIN d b ON a.user_id = b.user_id AND a.date = b.date AND a.measure < b.measure
GROUP BY ALL"""
