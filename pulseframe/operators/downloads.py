"""What repeated downloads of a day show: whether its data still changed, and whether the day was over.

A day is one (user_id, resource, date), the date being the requested one. Only downloads that went
well count, each payload id once.
"""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.functions.temporal import start_of_day
from pulseframe.operators.flatten import TARGETS, Target, body_rows
from pulseframe.operators.labels import OK, labelled, parse_payloads

REQUEST_KEY = ["user_id", "resource", "date"]


def rows_digest(target: Target) -> Column:
    """Digest of the rows that a body gives for ``target``: equal for the same rows in any order."""
    rows = body_rows(F.col("body"), target)
    typed = F.transform(rows, lambda row: F.struct(*target.columns(lambda name: row[name])))
    return F.sha2(F.coalesce(F.to_json(F.sort_array(typed)), F.lit("[]")), 256)


def document_revisions(payloads: DataFrame) -> DataFrame:
    """Per day: its downloads, how often its rows differed from the download before, and when they last did.

    Bodies are reduced to digests of their rows where they are read; only those are moved.
    """
    digests = {t.table: (t.resource, lambda _, t=t: rows_digest(t)) for t in TARGETS.values()}
    good = parse_payloads(payloads, digests).where(F.col("label") == OK)
    documents = good.select(*REQUEST_KEY, "fetched_at", "payload_id", F.struct(*digests).alias("content"))
    before = F.lag("content").over(Window.partitionBy(*REQUEST_KEY).orderBy("fetched_at", "payload_id"))
    # The first download has none before it.
    revised = before.isNotNull() & ~before.eqNullSafe(F.col("content"))
    return documents.withColumn("revised", revised).groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("fetches"),
        F.count_if("revised").alias("revisions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.coalesce(F.max(F.when(F.col("revised"), F.col("fetched_at"))), F.min("fetched_at")).alias("settled_at"),
    )


def unfinished_days(payloads: DataFrame, zones: DataFrame) -> DataFrame:
    """Days first downloaded before they were over for the user, and the first download after that, if any.

    ``zones`` holds (user_id, timezone). Users whose zone is no known time zone name are left out.
    """
    named = zones.where(F.col("timezone").isin(sorted(available_timezones())))
    good = labelled(payloads).where(F.col("label") == OK).join(named.select("user_id", "timezone"), "user_id")
    ends = good.withColumn("day_end", start_of_day(F.date_add("date", 1), F.col("timezone"))).where("day_end IS NOT NULL")
    order = F.struct("fetched_at", "payload_id")
    days = ends.groupBy(*REQUEST_KEY, "day_end").agg(
        F.min(order).alias("first"),
        F.min(F.when(F.col("fetched_at") >= F.col("day_end"), order)).alias("complete"),
    )
    return days.where(F.col("first.fetched_at") < F.col("day_end")).select(
        *REQUEST_KEY,
        "first.payload_id",
        "first.fetched_at",
        "day_end",
        F.col("complete.payload_id").alias("complete_payload_id"),
    )
