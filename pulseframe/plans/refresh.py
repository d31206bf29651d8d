"""Whole jobs from landed payloads to report tables.

``nightly_refresh`` is the scheduled entry point: load what is missing, then rebuild
every report table from the loaded tables.  ``load_then_sleep_trend`` is the same
path for the sleep-timing report alone.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe import schemas
from pulseframe.functions.temporal import month_abbreviation
from pulseframe.plans import reports, series
from pulseframe.plans.loading import (
    AS_OF,
    BACKFILL_LOAD_SQL,
    BACKFILL_START,
    EXTRACT_ACTIVITY_SQL,
    EXTRACT_WATER_SQL,
    FLATTEN_SLEEP_SQL,
    QUARANTINE,
    backfill,
)
from pulseframe.sources.payloads import read_payloads
from pulseframe.sources.tables import DailyTable, TableSource, daily_tables, month_of, new_run_folder

# Report jobs submitted at once while rebuilding.
REPORT_WORKERS = 4

# Report tables rebuilt after every load, by name.
REPORTS: dict[str, Callable[[SparkSession, TableSource], DataFrame]] = {
    "sleep_trend": reports.sleep_trend,
    "sleep_duration_trend": reports.sleep_duration_trend,
    "bedtime_hour_counts": reports.bedtime_hour_counts,
    "activity_mix": reports.activity_mix,
    "activity_trend": reports.activity_trend,
    "activity_level_order": reports.activity_level_order,
    "stacked_activity_share": reports.stacked_activity_share,
    "water_trend": reports.water_trend,
    "calories_vs_water": reports.calories_vs_water,
    "daily_joined_metrics": reports.daily_joined_metrics,
    "steps_vs_restlessness": reports.steps_vs_restlessness,
    "steps_restlessness_fit": reports.steps_restlessness_fit,
    "resting_hr_trend": reports.resting_hr_trend,
    "hrzone_minutes_trend": reports.hrzone_minutes_trend,
    "heartrate_daily_summary": series.heartrate_daily_summary,
    "heartrate_resample_15min": series.heartrate_resample_15min,
}


def _load(spark: SparkSession, data_dir: str, names: list[str]) -> tuple[str, dict[str, DailyTable], DataFrame]:
    run = new_run_folder(spark, "refresh")
    tables = {n: t for n, t in daily_tables(f"{run}/tables", base_root=data_dir).items() if n in names}
    added = backfill(
        spark,
        read_payloads(spark, data_dir),
        tables,
        start=BACKFILL_START,
        as_of=AS_OF,
        run_folder=run,
        quarantine_location=f"{run}/{QUARANTINE}",
    )
    return run, tables, added


def load_then_sleep_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new sleep days from payloads, then the sleep-timing trend over all stored sleep."""
    _, tables, _ = _load(spark, data_dir, ["sleep"])
    return reports.sleep_trend(spark, {"sleep": tables["sleep"].read(spark)})


def monthly_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Means of each user's day values by calendar month, from basicactivity, water and sleep.

    Each table is first reduced to one value for each user and day, so a day stored twice
    counts once, and the tables are stacked, not joined, as their days differ.
    """
    names = ["steps", "resting_hr", "water", "minutes_asleep"]

    def day_values(table: str, **values: Column) -> DataFrame:
        columns = [F.max(values.get(name, F.lit(None).cast("double")).cast("double")).alias(name) for name in names]
        return tables[table].groupBy("user_id", "date").agg(*columns)

    days = (
        day_values("basicactivity", steps=F.col("steps"), resting_hr=F.col("restingHeartRate"))
        .unionByName(day_values("water", water=F.when(F.col("water") != 0, F.col("water"))))
        .unionByName(day_values("sleep", minutes_asleep=F.when(F.col("mainSleep"), F.col("minutesAsleep"))))
    )
    month = month_of(F.col("date"))
    return days.groupBy("user_id", month.alias("month")).agg(*[F.avg(name).alias(f"mean_{name}") for name in names]).select(
        "user_id", "month", month_abbreviation(F.col("month")).alias("label"), *[f"mean_{name}" for name in names]
    )


def load_then_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new activity, water and sleep days from payloads, then report each user's months."""
    _, tables, _ = _load(spark, data_dir, ["basicactivity", "water", "sleep"])
    return monthly_report({name: table.read(spark) for name, table in tables.items()})


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill, then rebuild every report table from the loaded tables.

    Returns one row per report written (and one per loaded table) with its row count.
    """
    run, tables, added = _load(spark, data_dir, list(schemas.DAILY_TABLES))
    loaded = {name: table.read(spark) for name, table in tables.items()}

    def rebuild(name: str) -> DataFrame:
        location = f"{run}/reports/{name}"
        report = REPORTS[name](spark, loaded)
        report.write.mode("errorifexists").parquet(location)
        written = spark.read.schema(report.schema).parquet(location)
        return written.groupBy().agg(F.count("*").alias("rows")).select(
            F.lit(f"report:{name}").alias("output"), "rows"
        )

    # Reports are independent: their jobs run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=REPORT_WORKERS) as pool:
        parts = list(pool.map(rebuild, REPORTS))
    summary = added.groupBy(F.concat(F.lit("load:"), F.col("table_name")).alias("output")).agg(
        F.sum("rows_added").alias("rows")
    )
    for part in parts:
        summary = summary.unionByName(part)
    return summary


# DuckDB SQL: the sleep-timing report over stored sleep plus the sleep days the load adds.
LOAD_THEN_SLEEP_TREND_SQL = reports.SLEEP_TREND_SQL.replace(
    "FROM sleep WHERE mainSleep",
    f"""FROM (
    SELECT * FROM sleep
    UNION ALL
    SELECT f.user_id, f.date, f.mainSleep, f.startTime, f.endTime, f.minutesAsleep, f.minutesAwake, f.awakenings,
           f.restlessCount, f.restlessDuration, f.timeInBed, f.efficiency
    FROM ({FLATTEN_SLEEP_SQL}) f
    JOIN (SELECT * FROM ({BACKFILL_LOAD_SQL}) WHERE table_name = 'sleep') w
      ON f.payload_id = w.payload_id AND f.date = w.date AND f.user_id = w.user_id
  ) WHERE mainSleep""",
)


def _loaded_sql(table: str, columns: str, rows: str) -> str:
    """Stored rows of a table and those that the load adds."""
    return f"""
SELECT user_id, date, {columns} FROM {table}
UNION ALL
SELECT user_id, date, {columns} FROM ({rows}) f
SEMI JOIN (SELECT * FROM ({BACKFILL_LOAD_SQL}) WHERE table_name = '{table}') w USING (payload_id, user_id, date)"""


LOAD_THEN_MONTHLY_REPORT_SQL = f"""
WITH d AS (
  SELECT user_id, date, max(steps) AS steps, max(restingHeartRate) AS hr, NULL AS water, NULL AS asleep
  FROM ({_loaded_sql("basicactivity", "steps, restingHeartRate", EXTRACT_ACTIVITY_SQL)}) GROUP BY user_id, date
  UNION ALL
  SELECT user_id, date, NULL, NULL, max(nullif(water, 0)), NULL
  FROM ({_loaded_sql("water", "water", EXTRACT_WATER_SQL)}) GROUP BY user_id, date
  UNION ALL
  SELECT user_id, date, NULL, NULL, NULL, max(CASE WHEN mainSleep THEN minutesAsleep END)
  FROM ({_loaded_sql("sleep", "mainSleep, minutesAsleep", FLATTEN_SLEEP_SQL)}) GROUP BY user_id, date
)
SELECT user_id, CAST(date_trunc('month', date) AS DATE) AS month, strftime(date_trunc('month', date), '%b') AS label,
       avg(steps) AS mean_steps, avg(hr) AS mean_resting_hr, avg(water) AS mean_water, avg(asleep) AS mean_minutes_asleep
FROM d GROUP BY user_id, date_trunc('month', date)"""
