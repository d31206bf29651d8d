"""Jobs over stored minute samples: heart rate during sleep, and when the tracker was worn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators import wear as W
from pulseframe.sources.tables import TableSource, read_table


def sleeping_heart_rate(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Number, mean and minimum of the heart-rate samples during each main sleep, across midnight."""
    sleeps = read_table(spark, data_dir, "sleep").where("mainSleep").select("user_id", "date", "startTime", "endTime")
    return W.samples_within(sleeps, read_table(spark, data_dir, "heartrate"), "startTime", "endTime")


def wear_periods(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Periods in which each user wore the tracker: samples no more than fifteen minutes apart."""
    return W.wear_periods(read_table(spark, data_dir, "heartrate"))


# DuckDB SQL stating what each job returns, over views named after the tables.

_SAMPLES_SQL = """
SELECT user_id, date + TRY_CAST(time AS TIME) AS moment, hr FROM heartrate
WHERE hr IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"""

SLEEPING_HEART_RATE_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS n, user_id, date, startTime, endTime FROM sleep WHERE mainSleep)
SELECT any_value(s.user_id) AS user_id, any_value(s.date) AS date, any_value(s.startTime) AS startTime,
       any_value(s.endTime) AS endTime, count(h.hr) AS samples, avg(h.hr) AS mean_hr, min(h.hr) AS min_hr
FROM s LEFT JOIN ({_SAMPLES_SQL}) h ON h.user_id = s.user_id AND h.moment >= s.startTime AND h.moment < s.endTime
GROUP BY s.n"""

WEAR_PERIODS_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, moment FROM ({_SAMPLES_SQL})),
g AS (SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) > INTERVAL 15 MINUTE, true) AS starts FROM m),
p AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY moment) AS n FROM g)
SELECT user_id, min(moment) AS start_time, max(moment) AS end_time, count(*) AS samples FROM p GROUP BY user_id, n"""
