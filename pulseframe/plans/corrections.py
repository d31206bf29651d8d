"""Replacing stored days that a newer download contradicts.

The loader keeps a day's first download, which can be from before the tracker had synced.
This job writes each daily table anew with such days replaced whole. The new copy counts only
once it is committed, so no reader ever sees a day half replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe import schemas
from pulseframe.operators import corrections as C
from pulseframe.operators import flatten as N
from pulseframe.operators import loading as LD
from pulseframe.plans.loading import AS_OF, BACKFILL_START, OK_PAYLOADS_SQL
from pulseframe.plans.loading import EXTRACT_ACTIVITY_SQL, EXTRACT_WATER_SQL, FLATTEN_HEARTRATE_SQL, FLATTEN_HRZONES_SQL, FLATTEN_SLEEP_SQL
from pulseframe.schemas import DAY_KEY
from pulseframe.sources.payloads import read_payloads
from pulseframe.sources.tables import new_run_folder, read_once, read_table, write_once


def correct_tables(
    spark: SparkSession,
    payloads: DataFrame,
    tables: dict[str, DataFrame],
    run_folder: str,
    *,
    start: dt.date,
    end: dt.date,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables with contradicted days replaced, and one row per replaced day.

    Each corrected table is one committed copy under ``run_folder`` that holds the unchanged days too. A
    replaced day's rows all come from the newest document; running it again on the result replaces nothing.
    """
    parsed = N.parse_targets(LD.in_window(payloads, start, end), [N.TARGETS[name] for name in tables])
    write_once(parsed, f"{run_folder}/parsed")
    parsed = read_once(spark, f"{run_folder}/parsed", parsed.schema)

    corrected, report = {}, spark.createDataFrame([], schemas.CORRECTIONS)
    for name, stored in tables.items():
        target = N.TARGETS[name]
        days = C.day_bags(LD.in_window(stored, start, end))
        write_once(days, f"{run_folder}/days/{name}")
        days = read_once(spark, f"{run_folder}/days/{name}", days.schema)
        # Only documents of stored days can contradict anything, so no others are moved.
        candidates = N.rows_for(parsed, target).join(LD.stored_days(days), DAY_KEY, "left_semi")
        newest = C.newest_documents(candidates, target)
        write_once(newest, f"{run_folder}/newest/{name}")
        newest = read_once(spark, f"{run_folder}/newest/{name}", newest.schema)
        offered = LD.rows_of(newest, target).select(*stored.columns)
        changed = C.contradicted_days(days, newest, offered)
        write_once(changed, f"{run_folder}/changed/{name}")
        changed = read_once(spark, f"{run_folder}/changed/{name}", changed.schema)

        keys = changed.select(*DAY_KEY)
        whole = stored.join(keys, DAY_KEY, "left_anti").unionByName(offered.join(keys, DAY_KEY, "left_semi"))
        write_once(whole.select(*stored.columns), f"{run_folder}/tables/{name}")
        corrected[name] = read_once(spark, f"{run_folder}/tables/{name}", stored.schema)
        report = report.unionByName(changed.select(F.lit(name).alias("table_name"), *DAY_KEY, "payload_id", "old_rows", "new_rows"))
    return corrected, report


def correct_stored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct all five daily tables from the year's payloads; one row per replaced day."""
    stored = {name: read_table(spark, data_dir, name) for name in schemas.DAILY_TABLES}
    run = new_run_folder(spark, "corrections")
    end = AS_OF - dt.timedelta(days=1)
    return correct_tables(spark, read_payloads(spark, data_dir), stored, run, start=BACKFILL_START, end=end)[1]


# DuckDB SQL: per table, the rows of the newest offering document against the stored rows of its day.

_DOCUMENT_ROWS_SQL = {
    "heartrate": FLATTEN_HEARTRATE_SQL,
    "sleep": f"SELECT * FROM ({FLATTEN_SLEEP_SQL}) WHERE date = requested_date",
    "water": EXTRACT_WATER_SQL,
    "basicactivity": EXTRACT_ACTIVITY_SQL,
    "hrzones": FLATTEN_HRZONES_SQL,
}


def _corrections_sql(table: str) -> str:
    columns = ", ".join(f'"{name}"' for name in schemas.DAILY_TABLES[table].fieldNames())
    return f"""
SELECT '{table}' AS table_name, o.user_id, o.date, n.payload_id, o.n AS old_rows, n.n AS new_rows
FROM (SELECT user_id, date, count(*) AS n, list_sort(list(CAST(({columns}) AS VARCHAR))) AS bag FROM {table} GROUP BY user_id, date) o
JOIN (SELECT r.user_id, r.date, r.payload_id, count(*) AS n, list_sort(list(CAST(({columns}) AS VARCHAR))) AS bag
      FROM ({_DOCUMENT_ROWS_SQL[table]}) r JOIN ok USING (payload_id, user_id)
      GROUP BY r.user_id, r.date, r.payload_id, ok.fetched_at
      QUALIFY row_number() OVER (PARTITION BY r.user_id, r.date ORDER BY ok.fetched_at DESC, r.payload_id DESC) = 1) n
USING (user_id, date)
WHERE o.bag <> n.bag"""


CORRECT_STORED_DAYS_SQL = f"""
WITH ok AS (SELECT payload_id, user_id, fetched_at FROM ({OK_PAYLOADS_SQL} AND date BETWEEN DATE '2025-01-01' AND DATE '2026-01-01'))
""" + " UNION ALL ".join(map(_corrections_sql, schemas.DAILY_TABLES))
