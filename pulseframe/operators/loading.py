"""Choosing what a load adds, and the bookkeeping around stored days.

A load never tops up a stored day.  For every target table and (user_id, date)
with no stored row, the winning payload is the offering one with the earliest
``fetched_at`` (then the smallest ``payload_id``), and all its rows for that key
are added.  Winners are found from the payloads' keys alone, with ``min_by``
aggregations; rows are moved only once it is known whose are needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulseframe.operators.flatten import TARGETS, Target, typed_rows, unpack_rows
from pulseframe.schemas import DAY_KEY

# The slot of a row within its day: a day holding two rows in one slot was written twice.
DAY_SLOTS = {
    "heartrate": "time",
    "sleep": "startTime",
    "hrzones": "name",
    "water": None,
    "basicactivity": None,
}


def in_window(payloads: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Payloads whose requested date lies in the inclusive window (open ends allowed)."""
    out = payloads
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end))
    return out


def offers(cand: DataFrame, target: Target) -> DataFrame:
    """What each ok payload offers a target: one row per (payload, user, date) with its rows.

    ``cand`` holds the payloads' raw rows (see :func:`pulseframe.operators.flatten.rows_for`), as arrays
    or packed; ``n`` is their number.
    Rows take the requested date, except sleep rows, which carry dateOfSleep; rows
    without a date are dropped, and a payload with no rows offers nothing.
    """
    if not target.dated_rows:
        n = F.col("rows.n") if _packed(cand) else F.size("rows")
        return cand.where(n > 0).select(*DAY_KEY, "payload_id", "fetched_at", n.cast("bigint").alias("n"), "rows")
    keys = ["payload_id", "user_id", "fetched_at"]
    episodes = typed_rows(cand, target, keys).where(F.col("date").isNotNull())
    fields = [c for c in episodes.columns if c not in keys]
    return episodes.groupBy(*keys, "date").agg(
        F.count("*").alias("n"), F.collect_list(F.struct(*fields)).alias("rows")
    )


def _packed(rows: DataFrame) -> bool:
    return isinstance(rows.schema["rows"].dataType, StructType)


def stored_days(stored: DataFrame, dates: tuple[dt.date | None, dt.date | None] | None = None) -> DataFrame:
    """Distinct (user_id, date) keys of a stored table, optionally limited to a date range."""
    keys = stored.select(*DAY_KEY)
    if dates is not None and dates != (None, None):
        keys = in_window(keys, *dates)
    return keys.distinct()


def winners(offered: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Per (user_id, date) not yet stored: the winning payload and the number of its rows."""
    best = offered.groupBy(*DAY_KEY).agg(
        F.min_by(F.struct("payload_id", "n"), F.struct("fetched_at", "payload_id")).alias("w")
    )
    return best.join(stored_keys, DAY_KEY, "left_anti").select(
        *DAY_KEY, F.col("w.payload_id").alias("payload_id"), F.col("w.n").alias("rows_added")
    )


def offers_of(offered: DataFrame, chosen: DataFrame) -> DataFrame:
    """The offers, with their rows, of chosen (user_id, date, payload_id).

    The chosen keys are hashed, so the much larger offers are never sorted.
    """
    keys = [*DAY_KEY, "payload_id"]
    wanted = chosen.select(*[F.col(key).alias(f"chosen_{key}") for key in keys]).hint("shuffle_hash")
    return offered.join(wanted, [F.col(key).eqNullSafe(F.col(f"chosen_{key}")) for key in keys], "left_semi")


def rows_of(added: DataFrame, target: Target) -> DataFrame:
    """The typed table rows of chosen offers (as returned by :func:`offers_of`)."""
    if target.dated_rows:
        # Sleep rows are typed already and carry their own date, equal to their key's.
        return added.select("user_id", F.inline("rows"))
    if _packed(added):
        # Every offer has rows, so the outer form adds none; the plain one would read a body once more to
        # look for rows, before it is moved.
        raw = added.select(*DAY_KEY, F.inline_outer(unpack_rows(F.col("rows"), target)))
        return raw.select(*DAY_KEY, *target.columns(F.col))
    return typed_rows(added, target, DAY_KEY)


def date_spine(start: Column, end: Column) -> Column:
    """Every date from start to end inclusive; empty (not backwards) when start is later."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def missing_days(
    spark: SparkSession,
    users: DataFrame,
    stored: dict[str, DataFrame],
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """(table_name, user_id, date) of the window with no stored row, for every user and table.

    The spine is generated per user with ``sequence`` and ``explode`` (no join), then
    stored keys are removed with an anti-join; both sides are keyed by table and day.
    """
    names = F.array(*[F.lit(n) for n in stored])
    spine = users.select("user_id").distinct().select(
        F.explode(names).alias("table_name"),
        "user_id",
        F.explode(date_spine(F.lit(start), F.lit(end))).alias("date"),
    )
    have = None
    for name, table in stored.items():
        keys = stored_days(table, (start, end)).select(F.lit(name).alias("table_name"), *DAY_KEY)
        have = keys if have is None else have.unionByName(keys)
    return spine.join(have, ["table_name", *DAY_KEY], "left_anti")


def loaded_days(stored: dict[str, DataFrame]) -> DataFrame:
    """Per table and user: distinct stored dates, first and last date, and row count."""
    parts = None
    for name, table in stored.items():
        keyed = table.select(F.lit(name).alias("table_name"), *DAY_KEY)
        parts = keyed if parts is None else parts.unionByName(keyed)
    return parts.groupBy("table_name", "user_id").agg(
        F.count_distinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("rows"),
    )


def repeated_days(stored: dict[str, DataFrame]) -> DataFrame:
    """Stored user-days where some slot holds more than one row (a day written twice).

    Two partial aggregations: rows per slot, then rows and slots per day.
    """
    parts = None
    for name, table in stored.items():
        slot_col = DAY_SLOTS[name]
        slot = F.col(slot_col).cast("string") if slot_col else F.lit("day")
        keyed = table.select(F.lit(name).alias("table_name"), *DAY_KEY, slot.alias("slot"))
        parts = keyed if parts is None else parts.unionByName(keyed)
    per_slot = parts.groupBy("table_name", *DAY_KEY, "slot").agg(F.count("*").alias("n"))
    per_day = per_slot.groupBy("table_name", *DAY_KEY).agg(
        F.sum("n").alias("rows"), F.count("*").alias("slots")
    )
    return per_day.where(F.col("rows") > F.col("slots")).select(
        "table_name", *DAY_KEY, "rows", (F.col("rows") - F.col("slots")).alias("extra_rows")
    )


__all__ = [
    "TARGETS",
    "date_spine",
    "in_window",
    "loaded_days",
    "missing_days",
    "offers",
    "offers_of",
    "repeated_days",
    "rows_of",
    "stored_days",
    "winners",
]
