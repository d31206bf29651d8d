"""Report tables behind the sleep, activity and water charts.

Each report is a lazy plan over the stored daily tables; moving averages count
rows (not days) and run after the nap and zero filters, as the charts do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.temporal import clock_label, decimal_hour, wrapped_bedtime
from pulseframe.operators import activity as A
from pulseframe.operators.windows import centered_mean, share_of_day, stacked_bounds
from pulseframe.schemas import DAY_KEY
from pulseframe.sources.tables import TableSource, read_table

# Rows on either side of the current one in a centred moving average (seven in all).
HALF_WINDOW = 3
# Rows shown by the peek at the sleep report.
HEAD_ROWS = 6


def main_sleeps(sleep: DataFrame) -> DataFrame:
    """Main sleeps only: naps and a NULL flag are dropped."""
    return sleep.where(F.col("mainSleep"))


def sleep_timing(sleep: DataFrame) -> DataFrame:
    """Main sleeps with bedtime ``st`` (wrapped at 08:00), wake time ``et``, their centred
    seven-night averages ``mst`` and ``met``, and the ``year`` of the bedtime."""
    timed = main_sleeps(sleep).select(
        *DAY_KEY,
        "startTime",
        "endTime",
        wrapped_bedtime(F.col("startTime")).alias("st"),
        decimal_hour(F.col("endTime")).alias("et"),
    )
    averaged = centered_mean(
        timed,
        ["user_id"],
        "date",
        [F.col("startTime").asc_nulls_last(), F.col("endTime").asc_nulls_last()],
        {"mst": "st", "met": "et"},
        HALF_WINDOW,
    )
    return averaged.select(
        *DAY_KEY, "startTime", "endTime", "st", "et", "mst", "met", F.year("startTime").alias("year")
    )


def activity_mix_of(basicactivity: DataFrame) -> DataFrame:
    """Daily shares of fairly and very active minutes, with each user's level order."""
    long = A.unpivot_activity(basicactivity)
    shared = share_of_day(long, DAY_KEY, "value")
    order = A.median_level_order(long).select("user_id", "Activity", "level_rank")
    return (
        shared.where(F.col("Activity") != A.SEDENTARY)
        .join(order, ["user_id", "Activity"])
        .select(*DAY_KEY, "Activity", "value", "prop", "level_rank")
    )


def joined_daily(basicactivity: DataFrame, water: DataFrame, sleep: DataFrame) -> DataFrame:
    """Activity, then water, then sleep, left-joined on (user_id, date)."""
    return basicactivity.join(water, DAY_KEY, "left").join(sleep, DAY_KEY, "left")


def quality_nights(joined: DataFrame) -> DataFrame:
    """Nights with efficiency above 50, some water and a main sleep (NULL fails each)."""
    return joined.where((F.col("efficiency") > 50) & (F.col("water") > 0) & F.col("mainSleep"))


def _tables(spark: SparkSession, data_dir: TableSource, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def sleep_trend(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Bedtime and wake time per main sleep with centred seven-night averages."""
    (sleep,) = _tables(spark, data_dir, "sleep")
    return sleep_timing(sleep)


def activity_mix(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Shares of fairly and very active minutes in the sedentary-plus-active total."""
    (basicactivity,) = _tables(spark, data_dir, "basicactivity")
    return activity_mix_of(basicactivity)


def activity_trend(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Centred seven-row averages of fairly and very active minutes per user."""
    (basicactivity,) = _tables(spark, data_dir, "basicactivity")
    long = A.unpivot_activity(basicactivity)
    averaged = centered_mean(
        long, ["user_id", "Activity"], "date", [F.col("value").asc_nulls_last()], {"valuema": "value"}, HALF_WINDOW
    )
    return averaged.where(F.col("Activity") != A.SEDENTARY).select(*DAY_KEY, "Activity", "value", "valuema")


def water_trend(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Non-zero daily water with its centred seven-row average."""
    (water,) = _tables(spark, data_dir, "water")
    kept = water.where(F.col("water") != 0)
    averaged = centered_mean(kept, ["user_id"], "date", [F.col("water")], {"water_ma": "water"}, HALF_WINDOW)
    return averaged.select(*DAY_KEY, "water", "water_ma")


def calories_vs_water(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Activity calories against water on days with non-zero water."""
    basicactivity, water = _tables(spark, data_dir, "basicactivity", "water")
    kept = water.where(F.col("water") != 0)
    return basicactivity.join(kept, DAY_KEY, "inner").select(*DAY_KEY, "activityCalories", "water")


def daily_joined_metrics(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """One wide row per activity row, water row and sleep episode of the same day."""
    basicactivity, water, sleep = _tables(spark, data_dir, "basicactivity", "water", "sleep")
    return joined_daily(basicactivity, water, sleep).select(
        *DAY_KEY,
        "steps",
        "activityCalories",
        "sedentaryMinutes",
        "veryActiveMinutes",
        "restingHeartRate",
        "water",
        "mainSleep",
        "startTime",
        "endTime",
        "minutesAsleep",
        "restlessDuration",
        "efficiency",
    )


def _quality_pairs(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    basicactivity, water, sleep = _tables(spark, data_dir, "basicactivity", "water", "sleep")
    return quality_nights(joined_daily(basicactivity, water, sleep)).select(*DAY_KEY, "steps", "restlessDuration")


def steps_restlessness_fit(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Per-user least-squares coefficients of restless minutes on steps."""
    return A.linear_fit(_quality_pairs(spark, data_dir), ["user_id"], "restlessDuration", "steps").select(
        "user_id", "n", "slope", "intercept"
    )


def steps_vs_restlessness(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Steps against restless minutes on quality nights, with each user's fitted line."""
    pairs = _quality_pairs(spark, data_dir)
    fit = A.linear_fit(pairs, ["user_id"], "restlessDuration", "steps")
    fitted = F.col("intercept") + F.col("slope") * F.col("steps")
    return pairs.join(fit, "user_id", "left").select(*DAY_KEY, "steps", "restlessDuration", fitted.alias("fitted"))


def activity_level_order(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Each user's three activity levels ranked by median daily minutes."""
    (basicactivity,) = _tables(spark, data_dir, "basicactivity")
    return A.median_level_order(A.unpivot_activity(basicactivity)).select(
        "user_id", "Activity", "median_value", "level_rank"
    )


def stacked_activity_share(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Lower and upper stacking bounds of each day's active-level shares."""
    (basicactivity,) = _tables(spark, data_dir, "basicactivity")
    mix = activity_mix_of(basicactivity)
    return stacked_bounds(mix, DAY_KEY, "level_rank", "Activity").select(
        *DAY_KEY, "Activity", "prop", "lower", "upper"
    )


def sleep_head_rows(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """The first six rows of the sleep report in date order."""
    (sleep,) = _tables(spark, data_dir, "sleep")
    order = [
        F.col("date").asc_nulls_last(),
        "user_id",
        F.col("startTime").asc_nulls_last(),
        F.col("endTime").asc_nulls_last(),
    ]
    # Only the users of these rows need their averages.
    users = main_sleeps(sleep).orderBy(*order).limit(HEAD_ROWS).select("user_id").distinct()
    return sleep_timing(sleep.join(users, "user_id", "left_semi")).orderBy(*order).limit(HEAD_ROWS)


def bedtime_hour_counts(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Main sleeps per user and wrapped bedtime hour, with the clock label."""
    (sleep,) = _tables(spark, data_dir, "sleep")
    hour = F.floor(wrapped_bedtime(F.col("startTime"))).cast("int")
    timed = main_sleeps(sleep).select("user_id", hour.alias("hour"))
    return timed.groupBy("user_id", "hour").agg(F.count("*").alias("nights")).select(
        "user_id", "hour", clock_label(F.col("hour")).alias("label"), "nights"
    )


def sleep_duration_trend(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Minutes asleep and time in bed per main sleep with centred seven-night averages."""
    (sleep,) = _tables(spark, data_dir, "sleep")
    kept = main_sleeps(sleep).select(*DAY_KEY, "startTime", "endTime", "minutesAsleep", "timeInBed")
    averaged = centered_mean(
        kept,
        ["user_id"],
        "date",
        [
            F.col("startTime").asc_nulls_last(),
            F.col("endTime").asc_nulls_last(),
            F.col("minutesAsleep").asc_nulls_last(),
            F.col("timeInBed").asc_nulls_last(),
        ],
        {"asleep_ma": "minutesAsleep", "in_bed_ma": "timeInBed"},
        HALF_WINDOW,
    )
    return averaged.select(*DAY_KEY, "startTime", "minutesAsleep", "timeInBed", "asleep_ma", "in_bed_ma")


def resting_hr_trend(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Resting heart rate with a centred seven-row average per user."""
    (basicactivity,) = _tables(spark, data_dir, "basicactivity")
    kept = basicactivity.where(F.col("restingHeartRate").isNotNull()).select(*DAY_KEY, "restingHeartRate")
    averaged = centered_mean(
        kept, ["user_id"], "date", [F.col("restingHeartRate")], {"rhr_ma": "restingHeartRate"}, HALF_WINDOW
    )
    return averaged.select(*DAY_KEY, "restingHeartRate", "rhr_ma")


def hrzone_minutes_trend(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Minutes per heart-rate zone with a centred seven-row average within each zone."""
    (hrzones,) = _tables(spark, data_dir, "hrzones")
    averaged = centered_mean(
        hrzones.select(*DAY_KEY, "name", "minutes"),
        ["user_id", "name"],
        "date",
        [F.col("minutes").asc_nulls_last()],
        {"minutes_ma": "minutes"},
        HALF_WINDOW,
    )
    return averaged.select(*DAY_KEY, "name", "minutes", "minutes_ma")


# DuckDB SQL stating what each report returns, over views named after the tables.

def _ma(col: str, window: str) -> str:
    return f"CASE WHEN count({col}) OVER {window} = 7 THEN avg({col}) OVER {window} END"


SLEEP_TREND_SQL = f"""
WITH m AS (
  SELECT user_id, date, startTime, endTime,
         hour(startTime) + minute(startTime) / 60.0 + CASE WHEN hour(startTime) < 8 THEN 24 ELSE 0 END AS st,
         hour(endTime) + minute(endTime) / 60.0 AS et
  FROM sleep WHERE mainSleep
)
SELECT user_id, date, startTime, endTime, CAST(st AS DOUBLE) AS st, CAST(et AS DOUBLE) AS et,
       {_ma('st', 'w')} AS mst, {_ma('et', 'w')} AS met, CAST(year(startTime) AS INTEGER) AS year
FROM m
WINDOW w AS (PARTITION BY user_id ORDER BY date, startTime NULLS LAST, endTime NULLS LAST
             ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"""

_LONG_ACTIVITY_SQL = """
SELECT user_id, date, 'Sedentary' AS Activity, CAST(sedentaryMinutes AS DOUBLE) AS value FROM basicactivity
UNION ALL SELECT user_id, date, 'Fairly Active', CAST(fairlyActiveMinutes AS DOUBLE) FROM basicactivity
UNION ALL SELECT user_id, date, 'Very Active', CAST(veryActiveMinutes AS DOUBLE) FROM basicactivity"""

ACTIVITY_LEVEL_ORDER_SQL = f"""
WITH l AS ({_LONG_ACTIVITY_SQL}),
m AS (SELECT user_id, Activity, CAST(median(value) AS DOUBLE) AS median_value FROM l GROUP BY ALL)
SELECT user_id, Activity, median_value,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY median_value DESC NULLS LAST, Activity) AS INTEGER) AS level_rank
FROM m"""

ACTIVITY_MIX_SQL = f"""
WITH l AS ({_LONG_ACTIVITY_SQL}),
d AS (SELECT user_id, date, sum(value) AS total, count(value) AS present, count(*) AS n FROM l GROUP BY ALL),
r AS ({ACTIVITY_LEVEL_ORDER_SQL})
SELECT l.user_id, l.date, l.Activity, l.value,
       CASE WHEN d.present = d.n AND d.total <> 0 THEN l.value / d.total END AS prop, r.level_rank
FROM l JOIN d USING (user_id, date) JOIN r USING (user_id, Activity)
WHERE l.Activity <> 'Sedentary'"""

ACTIVITY_TREND_SQL = f"""
WITH l AS ({_LONG_ACTIVITY_SQL})
SELECT user_id, date, Activity, value, ma AS valuema FROM (
  SELECT *, {_ma('value', 'w')} AS ma FROM l
  WINDOW w AS (PARTITION BY user_id, Activity ORDER BY date, value NULLS LAST ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
) WHERE Activity <> 'Sedentary'"""

WATER_TREND_SQL = f"""
SELECT user_id, date, water, {_ma('water', 'w')} AS water_ma
FROM water WHERE water <> 0
WINDOW w AS (PARTITION BY user_id ORDER BY date, water ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"""

CALORIES_VS_WATER_SQL = """
SELECT a.user_id, a.date, a.activityCalories, w.water
FROM basicactivity a JOIN (SELECT * FROM water WHERE water <> 0) w USING (user_id, date)"""

_JOINED_SQL = """
SELECT a.user_id, a.date, a.steps, a.activityCalories, a.sedentaryMinutes, a.veryActiveMinutes, a.restingHeartRate,
       w.water, s.mainSleep, s.startTime, s.endTime, s.minutesAsleep, s.restlessDuration, s.efficiency
FROM basicactivity a LEFT JOIN water w USING (user_id, date) LEFT JOIN sleep s ON s.user_id = a.user_id AND s.date = a.date"""

DAILY_JOINED_METRICS_SQL = _JOINED_SQL

_PAIRS_SQL = f"""
SELECT user_id, date, steps, restlessDuration FROM ({_JOINED_SQL})
WHERE efficiency > 50 AND water > 0 AND mainSleep"""

STEPS_RESTLESSNESS_FIT_SQL = f"""
SELECT user_id, regr_count(restlessDuration, steps) AS n,
       regr_slope(restlessDuration, steps) AS slope, regr_intercept(restlessDuration, steps) AS intercept
FROM ({_PAIRS_SQL}) GROUP BY user_id HAVING regr_count(restlessDuration, steps) > 0"""

STEPS_VS_RESTLESSNESS_SQL = f"""
WITH p AS ({_PAIRS_SQL}), f AS ({STEPS_RESTLESSNESS_FIT_SQL})
SELECT p.user_id, p.date, p.steps, p.restlessDuration, f.intercept + f.slope * p.steps AS fitted
FROM p LEFT JOIN f USING (user_id)"""

STACKED_ACTIVITY_SHARE_SQL = f"""
WITH m AS ({ACTIVITY_MIX_SQL})
SELECT user_id, date, Activity, prop,
       CASE WHEN prop IS NOT NULL THEN coalesce(sum(prop) OVER w, 0) END AS lower,
       CASE WHEN prop IS NOT NULL THEN coalesce(sum(prop) OVER w, 0) + prop END AS upper
FROM m
WINDOW w AS (PARTITION BY user_id, date ORDER BY level_rank, prop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

SLEEP_HEAD_ROWS_SQL = f"""
SELECT * FROM ({SLEEP_TREND_SQL}) ORDER BY date, user_id, startTime NULLS LAST, endTime NULLS LAST LIMIT 6"""

BEDTIME_HOUR_COUNTS_SQL = f"""
SELECT user_id, CAST(floor(st) AS INTEGER) AS hour,
       CAST(CASE WHEN floor(st) > 23 THEN floor(st) - 24 ELSE floor(st) END AS BIGINT) || ':00' AS label,
       count(*) AS nights
FROM ({SLEEP_TREND_SQL}) GROUP BY ALL"""

SLEEP_DURATION_TREND_SQL = f"""
SELECT user_id, date, startTime, minutesAsleep, timeInBed,
       {_ma('minutesAsleep', 'w')} AS asleep_ma, {_ma('timeInBed', 'w')} AS in_bed_ma
FROM sleep WHERE mainSleep
WINDOW w AS (PARTITION BY user_id ORDER BY date, startTime NULLS LAST, endTime NULLS LAST,
             minutesAsleep NULLS LAST, timeInBed NULLS LAST ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"""

RESTING_HR_TREND_SQL = f"""
SELECT user_id, date, restingHeartRate, {_ma('restingHeartRate', 'w')} AS rhr_ma
FROM basicactivity WHERE restingHeartRate IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY date, restingHeartRate ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"""

HRZONE_MINUTES_TREND_SQL = f"""
SELECT user_id, date, name, minutes, {_ma('minutes', 'w')} AS minutes_ma
FROM hrzones
WINDOW w AS (PARTITION BY user_id, name ORDER BY date, minutes NULLS LAST ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"""
