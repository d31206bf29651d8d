"""Log jobs: the current set of log entries and the lists and totals built on it.

Snapshots are written to a new location under the session's checkpoint folder and
read back, never written over their input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.functions.temporal import parse_date_text
from pulseframe.functions.units import US_FACTOR_BY_RESOURCE, to_metric
from pulseframe.operators import catalog as C
from pulseframe.operators import changes as M
from pulseframe.plans.goals import CURRENT_GOALS_SQL, CURRENT_PROFILES_SQL, current_goals, current_profiles
from pulseframe.sources.tables import new_run_folder, read_table

# Day given to an entry that has neither a date nor a timestamp.
AS_OF = dt.date(2026, 1, 2)
# Sample text search of the food catalog.
FOOD_QUERY = "  Smoked   TOFU "

ENTRY_COLUMNS = ["user_id", "resource", "log_id", "date", "ts", "item_id", "amount"]


def write_snapshot(spark: SparkSession, snapshot: DataFrame, purpose: str) -> DataFrame:
    """Write a snapshot to a new folder and return it read back."""
    location = f"{new_run_folder(spark, purpose)}/snapshot"
    snapshot.select(*ENTRY_COLUMNS).write.mode("errorifexists").parquet(location)
    return spark.read.schema(snapshot.select(*ENTRY_COLUMNS).schema).parquet(location)


def log_snapshot_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first submission of every log entry (lazy, not written)."""
    return M.log_snapshot(read_table(spark, data_dir, "logs"), AS_OF).select(*ENTRY_COLUMNS)


def current_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log entries after delete requests (lazy, not written)."""
    deletes = read_table(spark, data_dir, "log_deletes")
    return M.apply_deletes(log_snapshot_entries(spark, data_dir), deletes).select(*ENTRY_COLUMNS)


def log_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current set of log entries, each id once with its effective date; written anew."""
    return write_snapshot(spark, log_snapshot_entries(spark, data_dir), "log-snapshot")


def log_snapshot_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log snapshot with delete requests applied; written anew."""
    snapshot = log_snapshot(spark, data_dir)
    deletes = read_table(spark, data_dir, "log_deletes")
    return write_snapshot(spark, M.apply_deletes(snapshot, deletes), "log-snapshot-deleted")


def logs_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current log entries with catalog item names and food unit names."""
    enriched = C.enrich_from_catalog(current_entries(spark, data_dir), read_table(spark, data_dir, "catalog"))
    return enriched.select("user_id", "resource", "log_id", "date", "item_id", "amount", "item_name", "unit_name")


def food_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foods whose name holds every word of the sample query, ignoring case."""
    return C.search_catalog(read_table(spark, data_dir, "catalog"), FOOD_QUERY).select("item_id", "name")


def recent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten most recently logged activities and foods."""
    return C.recent_items(current_entries(spark, data_dir))


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten most often logged activities and foods."""
    return C.frequent_items(current_entries(spark, data_dir))


def weight_goal_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user has come from their start weight towards their goal weight.

    0 is the start and 1 the goal, for losing and gaining weight alike; NULL without a
    weight log since the start date, or when both weights are equal.
    """
    goals = current_goals(spark, data_dir).where("kind = 'body_weight'")

    def field(name: str) -> Column:
        return F.max(F.when(F.col("field") == name, F.col("value")))

    def number(name: str) -> Column:
        value = field(name).try_cast("double")
        return F.when(F.abs(value) < float("inf"), value)

    wanted = (
        goals.groupBy("user_id")
        .agg(
            parse_date_text(field("startDate")).alias("start_date"),
            number("startWeight").alias("start_weight"),
            number("weight").alias("goal_weight"),
        )
        .dropna()
    )
    weights = current_entries(spark, data_dir).where("resource = 'body_weight' AND amount IS NOT NULL")
    latest = (
        weights.join(wanted.select("user_id", "start_date"), "user_id")
        .where(F.col("date") >= F.col("start_date"))
        .groupBy("user_id")
        .agg(F.max(F.struct("date", "ts", "log_id", "amount")).alias("latest"))
    )
    way, done = F.col("start_weight") - F.col("goal_weight"), F.col("start_weight") - F.col("latest.amount")
    return wanted.join(latest, "user_id", "left").select(
        "user_id", "start_date", "start_weight", "goal_weight",
        F.col("latest.date").alias("latest_date"), F.col("latest.amount").alias("latest_weight"),
        F.when(way != 0, done / way).alias("progress"),
    )


def daily_log_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and total amount per user, day and log resource."""
    return current_entries(spark, data_dir).groupBy("user_id", "date", "resource").agg(
        F.count("*").alias("entries"), F.sum("amount").alias("total_amount")
    )


def metric_body_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and water amounts converted to metric by each user's unit system."""
    entries = current_entries(spark, data_dir).where(F.col("resource").isin(list(US_FACTOR_BY_RESOURCE)))
    profiles = current_profiles(spark, data_dir).select("user_id", "unit_system")
    factor = F.when(F.col("resource") == "body_weight", F.lit(US_FACTOR_BY_RESOURCE["body_weight"])).otherwise(
        F.lit(US_FACTOR_BY_RESOURCE["foods_log_water"])
    )
    return entries.join(profiles, "user_id", "left").select(
        "user_id",
        "resource",
        "log_id",
        "amount",
        "unit_system",
        to_metric(F.col("amount"), F.col("unit_system"), factor).alias("amount_metric"),
    )


# DuckDB SQL stating what each job returns, over views named after the tables.

LOG_SNAPSHOT_SQL = """
SELECT user_id, resource, log_id, coalesce(date, CAST(ts AS DATE), DATE '2026-01-02') AS date, ts, item_id, amount
FROM logs
QUALIFY row_number() OVER (PARTITION BY user_id, resource, log_id
                           ORDER BY ts NULLS LAST, amount NULLS LAST, date NULLS LAST, item_id NULLS LAST) = 1"""

LOG_SNAPSHOT_AFTER_DELETES_SQL = f"""
SELECT s.* FROM ({LOG_SNAPSHOT_SQL}) s
ANTI JOIN (SELECT DISTINCT user_id, resource, log_id FROM log_deletes
           WHERE resource NOT IN ('body_weight', 'body_fat', 'glucose')) d USING (user_id, resource, log_id)"""

LOGS_WITH_NAMES_SQL = f"""
WITH e AS ({LOG_SNAPSHOT_AFTER_DELETES_SQL}),
c AS (SELECT * FROM catalog QUALIFY row_number() OVER (PARTITION BY resource, item_id) = 1)
SELECT e.user_id, e.resource, e.log_id, e.date, e.item_id, e.amount, i.name AS item_name, u.name AS unit_name
FROM e
LEFT JOIN c i ON i.item_id = e.item_id
   AND i.resource = CASE e.resource WHEN 'activities' THEN 'activities' WHEN 'foods_log' THEN 'foods' END
LEFT JOIN c u ON u.resource = 'food_units' AND u.item_id = CASE WHEN e.resource = 'foods_log' THEN i.unit_id END"""

FOOD_SEARCH_SQL = """
SELECT DISTINCT item_id, name FROM catalog
WHERE resource = 'foods' AND contains(lower(name), 'smoked') AND contains(lower(name), 'tofu')"""

RECENT_ITEMS_SQL = f"""
WITH e AS ({LOG_SNAPSHOT_AFTER_DELETES_SQL}),
i AS (SELECT user_id, resource, item_id, max(ts) AS last_ts FROM e
      WHERE resource IN ('activities', 'foods_log') AND item_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id, resource ORDER BY last_ts DESC, item_id) AS INTEGER) AS rank FROM i)
SELECT user_id, resource, rank, item_id, last_ts FROM r WHERE rank <= 10"""

FREQUENT_ITEMS_SQL = f"""
WITH e AS ({LOG_SNAPSHOT_AFTER_DELETES_SQL}),
i AS (SELECT user_id, resource, item_id, count(*) AS n FROM e
      WHERE resource IN ('activities', 'foods_log') AND item_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id, resource ORDER BY n DESC, item_id) AS INTEGER) AS rank FROM i)
SELECT user_id, resource, rank, item_id, n FROM r WHERE rank <= 10"""

DAILY_LOG_TOTALS_SQL = f"""
SELECT user_id, date, resource, count(*) AS entries, sum(amount) AS total_amount
FROM ({LOG_SNAPSHOT_AFTER_DELETES_SQL}) GROUP BY ALL"""

METRIC_BODY_LOGS_SQL = f"""
SELECT e.user_id, e.resource, e.log_id, e.amount, p.unit_system,
       CASE WHEN p.unit_system = 'us' THEN e.amount * CASE e.resource WHEN 'body_weight' THEN 0.45359237
                                                                      ELSE 29.5735295625 END
            WHEN p.unit_system = 'metric' THEN e.amount END AS amount_metric
FROM ({LOG_SNAPSHOT_AFTER_DELETES_SQL}) e LEFT JOIN ({CURRENT_PROFILES_SQL}) p USING (user_id)
WHERE e.resource IN ('body_weight', 'foods_log_water')"""

WEIGHT_GOAL_PROGRESS_SQL = f"""
WITH f AS (SELECT user_id, max(CASE field WHEN 'startDate' THEN value END) AS d,
                  TRY_CAST(max(CASE field WHEN 'startWeight' THEN value END) AS DOUBLE) AS start_weight,
                  TRY_CAST(max(CASE field WHEN 'weight' THEN value END) AS DOUBLE) AS goal_weight
           FROM ({CURRENT_GOALS_SQL}) WHERE kind = 'body_weight' GROUP BY user_id),
g AS (SELECT user_id, CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS start_date, start_weight, goal_weight FROM f
      WHERE regexp_full_match(d, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
        AND isfinite(start_weight) AND isfinite(goal_weight)),
l AS (SELECT g.user_id, e.date, e.amount FROM g JOIN ({LOG_SNAPSHOT_AFTER_DELETES_SQL}) e
      ON e.user_id = g.user_id AND e.resource = 'body_weight' AND e.amount IS NOT NULL AND e.date >= g.start_date
      QUALIFY row_number() OVER (PARTITION BY g.user_id ORDER BY e.date DESC, e.ts DESC NULLS LAST, e.log_id DESC) = 1)
SELECT g.*, l.date AS latest_date, l.amount AS latest_weight,
       CASE WHEN start_weight <> goal_weight THEN (start_weight - l.amount) / (start_weight - goal_weight) END AS progress
FROM g LEFT JOIN l USING (user_id)"""
