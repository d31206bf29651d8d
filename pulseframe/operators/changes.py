"""Bulk application of submitted changes: logs, deletes, goals and memberships.

Each operator takes a table of changes and returns the resulting snapshot.  The
"latest wins" and "first wins" rules are ``max_by`` / ``min_by`` aggregations, so
a key changed many times is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log resources whose entries cannot be deleted.
UNDELETABLE = ["body_weight", "body_fat", "glucose"]

# Membership actions that keep a key current.
KEEP_ACTIONS = ["add", "accept"]

LOG_KEY = ["user_id", "resource", "log_id"]
GOAL_KEY = ["user_id", "kind", "field"]


def _nulls_last(col: Column) -> list[Column]:
    return [col.isNull(), col]


def effective_date(date: Column, ts: Column, as_of: dt.date) -> Column:
    """The entry's day: its date, else the day of its timestamp, else ``as_of``."""
    return F.coalesce(date, F.to_date(ts), F.lit(as_of))


def log_snapshot(logs: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per (user_id, resource, log_id): its first submission and effective date.

    The first submission has the earliest ``ts`` (NULL last), then the smallest
    amount (NULL last); later resubmissions of the id are skipped.
    """
    order = F.struct(
        *_nulls_last(F.col("ts")),
        *_nulls_last(F.col("amount")),
        *_nulls_last(F.col("date")),
        *_nulls_last(F.col("item_id")),
    )
    first = logs.groupBy(*LOG_KEY).agg(
        F.min_by(F.struct("date", "ts", "item_id", "amount"), order).alias("f")
    )
    return first.select(
        *LOG_KEY,
        effective_date(F.col("f.date"), F.col("f.ts"), as_of).alias("date"),
        F.col("f.ts").alias("ts"),
        F.col("f.item_id").alias("item_id"),
        F.col("f.amount").alias("amount"),
    )


def append_logs(snapshot: DataFrame, incoming: DataFrame, as_of: dt.date) -> DataFrame:
    """Add newly submitted entries to a snapshot; ids already present are skipped.

    Within the incoming batch each id's first submission counts, as in
    :func:`log_snapshot`; an entry without a date takes the day of its timestamp, else
    ``as_of``.
    """
    columns = [*LOG_KEY, "date", "ts", "item_id", "amount"]
    new = log_snapshot(incoming, as_of).join(snapshot.select(*LOG_KEY), LOG_KEY, "left_anti")
    return snapshot.select(*columns).unionByName(new.select(*columns))


def apply_deletes(snapshot: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove entries named by a delete request, except those that cannot be deleted.

    Unknown ids and a mismatched resource have no effect; repeated requests act once.
    """
    effective = deletes.where(~F.col("resource").isin(UNDELETABLE)).select(*LOG_KEY).distinct()
    return snapshot.join(effective, LOG_KEY, "left_anti")


def present_fields(fields: Column) -> Column:
    """Map entries whose value is not NULL."""
    return F.map_filter(fields, lambda k, v: v.isNotNull())


def has_field(fields: Column, name: str) -> Column:
    return F.coalesce(F.map_contains_key(present_fields(fields), name), F.lit(False))


def goal_update_problem(kind: Column, fields: Column) -> Column:
    """Why the service would refuse an update, or NULL when it is valid.

    A weight update needs a start date and start weight; a food update needs calories
    or intensity.  An update without present fields is a read and always valid.
    """
    any_field = F.size(present_fields(fields)) > 0
    return (
        F.when(
            (kind == "body_weight") & any_field & ~(has_field(fields, "startDate") & has_field(fields, "startWeight")),
            "weight_needs_start",
        )
        .when(
            (kind == "food") & any_field & ~has_field(fields, "calories") & ~has_field(fields, "intensity"),
            "food_needs_calories_or_intensity",
        )
    )


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per ``seq``: rows equal in seq are copies."""
    return updates.dropDuplicates(["seq"])


def invalid_goal_updates(updates: DataFrame) -> DataFrame:
    """Updates the service would refuse, with the reason."""
    reason = goal_update_problem(F.col("kind"), F.col("fields"))
    return distinct_updates(updates).select("seq", "user_id", "kind", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def goal_field_changes(updates: DataFrame) -> DataFrame:
    """(user_id, kind, field, value, seq) of every present field of every valid update."""
    valid = updates.where(goal_update_problem(F.col("kind"), F.col("fields")).isNull())
    return valid.select(
        "user_id", "kind", "seq", F.explode(present_fields(F.col("fields"))).alias("field", "value")
    ).select(*GOAL_KEY, "value", "seq")


def latest_values(changes: DataFrame) -> DataFrame:
    """Per (user_id, kind, field): the value with the greatest seq."""
    return changes.groupBy(*GOAL_KEY).agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    )


def current_goals(updates: DataFrame) -> DataFrame:
    """Each user's current value of every goal and profile field; NULL never overwrites."""
    return latest_values(goal_field_changes(updates))


def merge_latest(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert newer field values into a current-goals table; older or equal seqs lose."""
    return latest_values(current.select(*GOAL_KEY, "value", "seq").unionByName(changes))


def current_memberships(changes: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keys whose last action (greatest seq) is ``add`` or ``accept``, with that seq."""
    key = key or ["user_id", "resource", "item_id"]
    last = changes.groupBy(*key).agg(
        F.max_by("action", "seq").alias("action"), F.max("seq").alias("last_seq")
    )
    return last.where(F.col("action").isin(KEEP_ACTIONS)).select(*key, "last_seq")
