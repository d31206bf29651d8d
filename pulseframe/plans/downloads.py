"""Jobs that judge the loader's rule that the first download of a day wins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseframe import schemas
from pulseframe.operators import downloads as D
from pulseframe.plans.goals import CURRENT_PROFILES_SQL, current_profiles
from pulseframe.plans.loading import (
    EXTRACT_ACTIVITY_SQL,
    EXTRACT_WATER_SQL,
    FLATTEN_HEARTRATE_SQL,
    FLATTEN_HRZONES_SQL,
    FLATTEN_SLEEP_SQL,
    OK_PAYLOADS_SQL,
)
from pulseframe.sources.payloads import read_payloads


def document_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each day's data still changed after its first download, and when it settled."""
    return D.document_revisions(read_payloads(spark, data_dir))


def unfinished_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days first downloaded before they were over in the user's time zone, and what completes them."""
    return D.unfinished_days(read_payloads(spark, data_dir), current_profiles(spark, data_dir))


# DuckDB SQL stating what each job returns, over views named after the tables.


def _rows_sql(table: str, rows: str) -> str:
    columns = ", ".join(name for name in schemas.DAILY_TABLES[table].fieldNames() if name != "user_id")
    return f"SELECT payload_id, '{table}' || CAST(row({columns}) AS VARCHAR) AS content FROM ({rows})"


DOCUMENT_REVISIONS_SQL = f"""
WITH r AS (
  {_rows_sql("heartrate", FLATTEN_HEARTRATE_SQL)} UNION ALL {_rows_sql("sleep", FLATTEN_SLEEP_SQL)}
  UNION ALL {_rows_sql("water", EXTRACT_WATER_SQL)} UNION ALL {_rows_sql("basicactivity", EXTRACT_ACTIVITY_SQL)}
  UNION ALL {_rows_sql("hrzones", FLATTEN_HRZONES_SQL)}),
c AS (SELECT payload_id, string_agg(content, ';' ORDER BY content) AS content FROM r GROUP BY payload_id),
p AS (
  SELECT user_id, resource, date, fetched_at, coalesce(content, '') AS content,
         lag(coalesce(content, '')) OVER (PARTITION BY user_id, resource, date ORDER BY fetched_at, payload_id) AS before
  FROM ({OK_PAYLOADS_SQL}) LEFT JOIN c USING (payload_id))
SELECT user_id, resource, date, count(*) AS fetches, count(*) FILTER (content != before) AS revisions,
       min(fetched_at) AS first_fetched_at,
       coalesce(max(fetched_at) FILTER (content != before), min(fetched_at)) AS settled_at
FROM p GROUP BY user_id, resource, date"""

UNFINISHED_DAYS_SQL = f"""
WITH z AS (SELECT user_id, timezone AS zone FROM ({CURRENT_PROFILES_SQL}) WHERE timezone IN (SELECT name FROM pg_timezone_names())),
p AS (SELECT o.*, timezone(zone, CAST(date + 1 AS TIMESTAMP)) AS day_end FROM ({OK_PAYLOADS_SQL}) o JOIN z USING (user_id))
SELECT user_id, resource, date, first(payload_id ORDER BY fetched_at, payload_id) AS payload_id, min(fetched_at) AS fetched_at,
       day_end, first(payload_id ORDER BY fetched_at, payload_id) FILTER (fetched_at >= day_end) AS complete_payload_id
FROM p GROUP BY user_id, resource, date, day_end HAVING min(fetched_at) < day_end"""
