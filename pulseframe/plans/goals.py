"""Goal, profile, membership and friend jobs, and goal attainment reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulseframe.functions.temporal import week_start
from pulseframe.functions.units import normalize_unit_system
from pulseframe.operators import catalog as C
from pulseframe.operators import changes as M
from pulseframe.operators import social as SO
from pulseframe.functions.periods import period_bounds
from pulseframe.schemas import DAY_KEY
from pulseframe.sources.tables import read_table

# Profile fields and their output columns.
PROFILE_FIELDS = {"fullName": "full_name", "unit_system": "unit_system", "timezone": "timezone", "height": "height"}
# The leaderboard's period and base date.
LEADERBOARD_BASE = dt.date(2025, 8, 31)
LEADERBOARD_PERIOD = "7d"
# Periods a friends leaderboard covers.
LEADERBOARD_PERIODS = ["7d", "30d"]


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goal_updates")


def invalid_goal_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goal updates the service would refuse, with the reason."""
    return M.invalid_goal_updates(_updates(spark, data_dir))


def current_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current value of every goal and profile field."""
    return M.current_goals(_updates(spark, data_dir)).select("user_id", "kind", "field", "value", "seq")


def profiles_of(goals: DataFrame) -> DataFrame:
    """One row per user with profile fields: name, unit system (trimmed, lower-case), zone, height."""
    prof = goals.where(F.col("kind") == "profile")
    picks = {
        out: F.max(F.when(F.col("field") == field, F.col("value")))
        for field, out in PROFILE_FIELDS.items()
    }
    wide = prof.groupBy("user_id").agg(*[expr.alias(out) for out, expr in picks.items()])
    return wide.select(
        "user_id",
        "full_name",
        normalize_unit_system(F.col("unit_system")).alias("unit_system"),
        "timezone",
        F.col("height").try_cast("double").alias("height"),
    )


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current profile."""
    return profiles_of(M.current_goals(_updates(spark, data_dir)))


def _memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.current_memberships(read_table(spark, data_dir, "membership_changes"))


def current_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current favourites and accepted friendships from the history of actions."""
    return _memberships(spark, data_dir)


def favorite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current favourite activities and foods that exist in the catalog, with their names."""
    favourites = _memberships(spark, data_dir).where(F.col("resource").isin("activities", "foods"))
    cat = C.distinct_catalog(read_table(spark, data_dir, "catalog"))
    return favourites.join(cat.select("resource", "item_id", "name"), ["resource", "item_id"]).select(
        "user_id", "resource", "item_id", "name"
    )


def friend_list_of(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = SO.friend_edges(_memberships(spark, data_dir))
    names = current_profiles(spark, data_dir).select(
        F.col("user_id").alias("friend_id"), F.col("full_name").alias("friend_name")
    )
    return edges.join(names, "friend_id", "left").select("user_id", "friend_id", "friend_name")


def friend_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current friends in both directions, with the friend's name."""
    return friend_list_of(spark, data_dir)


def friends_leaderboard(spark: SparkSession, data_dir: str, period: str = LEADERBOARD_PERIOD) -> DataFrame:
    """Each user ranked with their friends by total steps over the period (7d or 30d) ending at the base date."""
    if period not in LEADERBOARD_PERIODS:
        raise ValueError(f"Period must be one of {LEADERBOARD_PERIODS}")
    start, end = period_bounds(LEADERBOARD_BASE, period)
    activity = read_table(spark, data_dir, "basicactivity").where(F.col("date").between(start, end))
    totals = activity.groupBy("user_id").agg(F.coalesce(F.sum("steps"), F.lit(0)).alias("steps"))
    edges = friend_list_of(spark, data_dir).select("user_id", "friend_id")
    return SO.leaderboard(edges, totals).select("viewer_id", "user_id", "steps", "rank")


def friends_leaderboard_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user ranked with their friends by total steps over the last thirty days."""
    return friends_leaderboard(spark, data_dir, "30d")


def goal_value(goals: DataFrame, kind: str, field: str, type_name: str) -> DataFrame:
    """(user_id, goal) of one current goal field read as ``type_name``; unreadable is absent."""
    return (
        goals.where((F.col("kind") == kind) & (F.col("field") == field))
        .select("user_id", F.col("value").try_cast(type_name).alias("goal"))
        .where(F.col("goal").isNotNull())
    )


def _met(value: str) -> F.Column:
    return F.when(F.col(value).isNotNull(), F.col(value) >= F.col("goal"))


def goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user met their current daily step goal on each stored day."""
    goal = goal_value(M.current_goals(_updates(spark, data_dir)), "activities_daily", "steps", "bigint")
    days = read_table(spark, data_dir, "basicactivity").groupBy(*DAY_KEY).agg(F.max("steps").alias("steps"))
    return days.join(goal, "user_id").select(*DAY_KEY, "steps", "goal", _met("steps").alias("met"))


def step_goal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of consecutive days on which a user met their step goal.

    Consecutive dates keep the same distance from their number among the user's met days,
    so that distance names the run.
    """
    met = goal_attainment(spark, data_dir).where("met").select(*DAY_KEY)
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("date"))
    return (
        met.withColumn("run", F.date_sub("date", number))
        .groupBy("user_id", "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"))
        .drop("run")
    )


def weekly_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user reached their current weekly step goal in each calendar week."""
    goal = goal_value(M.current_goals(_updates(spark, data_dir)), "activities_weekly", "steps", "bigint")
    days = read_table(spark, data_dir, "basicactivity").groupBy(*DAY_KEY).agg(F.max("steps").alias("steps"))
    weeks = days.groupBy("user_id", week_start(F.col("date")).alias("week_start")).agg(
        F.sum("steps").alias("steps"), F.count("steps").alias("days")
    )
    return weeks.join(goal, "user_id").select("user_id", "week_start", "steps", "days", "goal", _met("steps").alias("met"))


def water_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each user's daily water reached their current water target."""
    goal = goal_value(M.current_goals(_updates(spark, data_dir)), "water", "target", "double")
    days = read_table(spark, data_dir, "water").groupBy(*DAY_KEY).agg(F.max("water").alias("water"))
    return days.join(goal, "user_id").select(*DAY_KEY, "water", "goal", _met("water").alias("met"))


# DuckDB SQL stating what each job returns, over views named after the tables.

_UPDATES_SQL = "SELECT * FROM goal_updates QUALIFY row_number() OVER (PARTITION BY seq) = 1"

_PRESENT_SQL = "map_from_entries(list_filter(map_entries(fields), lambda e: e.value IS NOT NULL))"

_REASON_SQL = f"""
CASE WHEN kind = 'body_weight' AND cardinality({_PRESENT_SQL}) > 0
          AND NOT (list_contains(map_keys({_PRESENT_SQL}), 'startDate') AND list_contains(map_keys({_PRESENT_SQL}), 'startWeight'))
     THEN 'weight_needs_start'
     WHEN kind = 'food' AND cardinality({_PRESENT_SQL}) > 0
          AND NOT list_contains(map_keys({_PRESENT_SQL}), 'calories') AND NOT list_contains(map_keys({_PRESENT_SQL}), 'intensity')
     THEN 'food_needs_calories_or_intensity' END"""

INVALID_GOAL_UPDATES_SQL = f"""
SELECT seq, user_id, kind, reason FROM (SELECT *, {_REASON_SQL} AS reason FROM ({_UPDATES_SQL})) WHERE reason IS NOT NULL"""

CURRENT_GOALS_SQL = f"""
WITH v AS (SELECT * FROM ({_UPDATES_SQL}) WHERE {_REASON_SQL} IS NULL),
f AS (SELECT user_id, kind, seq, unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS value FROM v)
SELECT user_id, kind, field, arg_max(value, seq) AS value, max(seq) AS seq
FROM f WHERE value IS NOT NULL GROUP BY ALL"""

CURRENT_PROFILES_SQL = f"""
SELECT user_id,
       max(CASE WHEN field = 'fullName' THEN value END) AS full_name,
       lower(trim(max(CASE WHEN field = 'unit_system' THEN value END))) AS unit_system,
       max(CASE WHEN field = 'timezone' THEN value END) AS timezone,
       TRY_CAST(max(CASE WHEN field = 'height' THEN value END) AS DOUBLE) AS height
FROM ({CURRENT_GOALS_SQL}) WHERE kind = 'profile' GROUP BY user_id"""

CURRENT_MEMBERSHIPS_SQL = """
SELECT user_id, resource, item_id, max(seq) AS last_seq FROM membership_changes
GROUP BY ALL HAVING arg_max(action, seq) IN ('add', 'accept')"""

FAVORITE_ITEMS_SQL = f"""
SELECT m.user_id, m.resource, m.item_id, c.name
FROM ({CURRENT_MEMBERSHIPS_SQL}) m
JOIN (SELECT DISTINCT resource, item_id, name FROM catalog) c USING (resource, item_id)
WHERE m.resource IN ('activities', 'foods')"""

_EDGES_SQL = f"""
SELECT user_id, item_id AS friend_id FROM ({CURRENT_MEMBERSHIPS_SQL}) WHERE resource = 'friends' AND user_id <> item_id
UNION
SELECT item_id, user_id FROM ({CURRENT_MEMBERSHIPS_SQL}) WHERE resource = 'friends' AND user_id <> item_id"""

FRIEND_LIST_SQL = f"""
SELECT e.user_id, e.friend_id, p.full_name AS friend_name
FROM ({_EDGES_SQL}) e LEFT JOIN ({CURRENT_PROFILES_SQL}) p ON p.user_id = e.friend_id"""

FRIENDS_LEADERBOARD_SQL = f"""
WITH e AS ({_EDGES_SQL}),
b AS (SELECT user_id AS viewer_id, friend_id AS user_id FROM e
      UNION ALL SELECT DISTINCT user_id, user_id FROM e),
s AS (SELECT user_id, CAST(coalesce(sum(steps), 0) AS BIGINT) AS steps FROM basicactivity
      WHERE date BETWEEN DATE '2025-08-25' AND DATE '2025-08-31' GROUP BY user_id),
j AS (SELECT b.viewer_id, b.user_id, coalesce(s.steps, 0) AS steps FROM b LEFT JOIN s USING (user_id))
SELECT viewer_id, user_id, steps, CAST(rank() OVER (PARTITION BY viewer_id ORDER BY steps DESC) AS INTEGER) AS rank FROM j"""

GOAL_ATTAINMENT_SQL = f"""
WITH g AS (SELECT user_id, TRY_CAST(value AS BIGINT) AS goal FROM ({CURRENT_GOALS_SQL})
           WHERE kind = 'activities_daily' AND field = 'steps' AND TRY_CAST(value AS BIGINT) IS NOT NULL),
d AS (SELECT user_id, date, max(steps) AS steps FROM basicactivity GROUP BY ALL)
SELECT d.user_id, d.date, d.steps, g.goal, d.steps >= g.goal AS met FROM d JOIN g USING (user_id)"""

STEP_GOAL_STREAKS_SQL = f"""
WITH m AS (SELECT user_id, date FROM ({GOAL_ATTAINMENT_SQL}) WHERE met),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS run FROM m)
SELECT user_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days FROM r GROUP BY user_id, run"""

WEEKLY_GOAL_ATTAINMENT_SQL = f"""
WITH g AS (SELECT user_id, TRY_CAST(value AS BIGINT) AS goal FROM ({CURRENT_GOALS_SQL})
           WHERE kind = 'activities_weekly' AND field = 'steps' AND TRY_CAST(value AS BIGINT) IS NOT NULL),
d AS (SELECT user_id, date, max(steps) AS steps FROM basicactivity GROUP BY ALL),
w AS (SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(sum(steps) AS BIGINT) AS steps,
             count(steps) AS days FROM d GROUP BY ALL)
SELECT w.user_id, w.week_start, w.steps, w.days, g.goal, w.steps >= g.goal AS met FROM w JOIN g USING (user_id)"""

WATER_GOAL_ATTAINMENT_SQL = f"""
WITH g AS (SELECT user_id, TRY_CAST(value AS DOUBLE) AS goal FROM ({CURRENT_GOALS_SQL})
           WHERE kind = 'water' AND field = 'target' AND TRY_CAST(value AS DOUBLE) IS NOT NULL),
d AS (SELECT user_id, date, max(water) AS water FROM water GROUP BY ALL)
SELECT d.user_id, d.date, d.water, g.goal, d.water >= g.goal AS met FROM d JOIN g USING (user_id)"""

FRIENDS_LEADERBOARD_30D_SQL = FRIENDS_LEADERBOARD_SQL.replace("DATE '2025-08-25'", "DATE '2025-08-02'")
