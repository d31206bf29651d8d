"""Loader jobs: label, quarantine, backfill and the bookkeeping reports around it.

Every job takes the folder holding the input tables (one ``<name>.parquet`` each).
Jobs that write use a fresh run folder under the session's checkpoint folder and
return what they wrote, read back, so the result does not change afterwards.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe import schemas
from pulseframe.functions.periods import as_date, default_load_window
from pulseframe.functions.temporal import utc_date
from pulseframe.operators import labels as L
from pulseframe.operators import flatten as N
from pulseframe.operators import loading as LD
from pulseframe.schemas import DAY_KEY
from pulseframe.sources.payloads import read_payloads
from pulseframe.sources.stored_days import StoredDays
from pulseframe.sources.tables import (
    DailyTable,
    committed,
    daily_tables,
    months_in,
    new_run_folder,
    read_once,
    read_parquet,
    read_table,
    write_once,
)

# The loader's clock: the day the load runs; it loads days up to the day before.
AS_OF = dt.date(2026, 1, 2)
# First requested date of a full backfill.
BACKFILL_START = dt.date(2025, 1, 1)
# A default run revisits the eight days ending yesterday.
DEFAULT_DAYS_BACK = 8

# Requested days of the sleep documents that are handed out.
DOCUMENTS_START, DOCUMENTS_END = dt.date(2025, 6, 1), dt.date(2025, 8, 31)

QUARANTINE = "quarantine"


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_payloads(spark, data_dir)


def write_failures(spark: SparkSession, failed: DataFrame, location: str) -> None:
    """Append quarantine rows to the quarantine table, skipping payload ids already there."""
    existing = read_parquet(spark, [location], failed.schema).select("payload_id")
    failed.join(existing, "payload_id", "left_anti").write.mode("append").parquet(location)


def write_quarantine(spark: SparkSession, payloads: DataFrame, location: str) -> None:
    """Append payloads not labelled ok, with their label, to the quarantine table.

    Payload ids already quarantined are skipped, so a rerun adds nothing.
    """
    write_failures(spark, L.quarantined(payloads), location)


def load_batch(
    spark: SparkSession,
    payloads: DataFrame,
    tables: dict[str, DailyTable],
    stage_folder: str,
    *,
    window: tuple[dt.date | None, dt.date | None] = (None, None),
    quarantine_location: str | None = None,
    days: StoredDays | None = None,
) -> DataFrame:
    """Load one batch of payloads into the target tables; safe to run again.

    Per table: offers of ok payloads, minus days already stored, give one winner per
    user-day.  The winners are staged under ``stage_folder`` (cutting the lineage, and
    giving the report), then their rows are taken from the parsed batch, which is staged
    too, and appended a user-day at a time.  A batch
    run again after a failure reuses its staged winners and appends only the days
    still missing, so every added day is reported and written exactly once.
    With ``days``, the list of stored days decides what is still to load, so that the
    tables themselves are not read, and the added days are listed there.
    Returns one row per added (table_name, user_id, date) with the winner and its
    row count.
    """
    # One parse of the batch serves the quarantine and all targets.
    parsed = N.parse_targets(payloads, [N.TARGETS[name] for name in tables], pack=True)
    if not committed(spark, f"{stage_folder}/parsed"):
        write_once(parsed, f"{stage_folder}/parsed")
    parsed = read_once(spark, f"{stage_folder}/parsed", parsed.schema)

    # Looked up once for all tables whose rows take the requested date.
    requested_months = [] if days is None else months_in(parsed)

    def load_table(name: str, table: DailyTable) -> DataFrame:
        target = N.TARGETS[name]
        # Rows other than sleep take the requested date, so only stored days in the window matter.
        limit = (None, None) if target.dated_rows else window
        offered = LD.offers(N.rows_for(parsed, target), target)
        if days is None:
            stored_keys = LD.stored_days(table.read(spark, *limit), limit)
        else:
            stored_keys = days.keys(spark, name, months_in(offered) if target.dated_rows else requested_months)
        added = LD.winners(offered, stored_keys)
        stage = f"{stage_folder}/{name}"
        rerun = committed(spark, stage)
        if not rerun:
            write_once(added, stage)
        staged = read_once(spark, stage, added.schema)
        pending = staged
        if rerun:
            if days is not None:
                limit = staged.agg(F.min("date"), F.max("date")).first()
            pending = staged.join(LD.stored_days(table.read(spark, *limit), tuple(limit)), DAY_KEY, "left_anti")
        count = pending.agg(F.sum("rows_added")).first()[0] or 0
        table.append(LD.offers_of(offered, pending), lambda days: LD.rows_of(days, target), count)
        if days is not None:
            days.add(name, staged.withColumnRenamed("rows_added", "rows"))
        return staged.select(F.lit(name).alias("table_name"), *DAY_KEY, "payload_id", "rows_added")

    if quarantine_location:
        write_failures(spark, L.failures_of(parsed), quarantine_location)
    # The tables are independent: their jobs run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        parts = list(pool.map(lambda item: load_table(*item), tables.items()))
    report = spark.createDataFrame([], schemas.LOAD_REPORT)
    for part in parts:
        report = report.unionByName(part)
    return report


def backfill(
    spark: SparkSession,
    payloads: DataFrame,
    tables: dict[str, DailyTable],
    *,
    start: dt.date | None,
    as_of: dt.date,
    run_folder: str,
    quarantine_location: str | None = None,
) -> DataFrame:
    """Load the target tables from payloads requested from ``start`` through ``as_of`` - 1."""
    end = as_of - dt.timedelta(days=1)
    return load_batch(
        spark,
        LD.in_window(payloads, start, end),
        tables,
        f"{run_folder}/staged",
        window=(start, end),
        quarantine_location=quarantine_location,
    )


def _run_backfill(spark: SparkSession, data_dir: str, start: dt.date, targets: list[str] | None = None) -> DataFrame:
    run = new_run_folder(spark, "backfill")
    tables = daily_tables(f"{run}/tables", base_root=data_dir)
    if targets is not None:
        tables = {name: tables[name] for name in targets}
    return backfill(
        spark,
        _payloads(spark, data_dir),
        tables,
        start=start,
        as_of=AS_OF,
        run_folder=run,
        quarantine_location=f"{run}/{QUARANTINE}",
    )


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five daily tables from every payload of the year, skipping stored days."""
    return _run_backfill(spark, data_dir, BACKFILL_START)


def default_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default run: payloads requested in the eight days ending yesterday."""
    start, _ = default_load_window(AS_OF, DEFAULT_DAYS_BACK)
    return _run_backfill(spark, data_dir, start)


def payload_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every landed payload; payloads not labelled ok go to a quarantine table.

    Bodies are parsed once: the labelled payloads are written to the run folder, and
    both the quarantine and the returned labels are read from there.
    """
    run = new_run_folder(spark, "labels")
    parsed = L.parse_payloads(_payloads(spark, data_dir))
    write_once(parsed, f"{run}/labelled")
    labelled = read_once(spark, f"{run}/labelled", parsed.schema)
    write_failures(spark, L.failures_of(labelled), f"{run}/{QUARANTINE}")
    return labelled.select("payload_id", "user_id", "resource", "date", "status", "label")


def sleep_documents(spark: SparkSession, data_dir: str, users: list[int] | None = None) -> DataFrame:
    """The newest good sleep response of every user and requested day of the summer, as it landed.

    The row of each document is chosen from narrow columns, its place in its file among
    them. Only then are the bodies of the chosen rows read, so no other body is moved.
    """
    payloads = read_payloads(spark, data_dir, resources=["sleep"], users=users, start=DOCUMENTS_START, end=DOCUMENTS_END)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    label = L.label(F.col("status"), F.col("resource"), F.col("body"))
    newest = (
        payloads.select(*DAY_KEY, "fetched_at", "payload_id", place.alias("place"), label.alias("label"))
        .where(F.col("label") == L.OK)
        .groupBy(*DAY_KEY)
        .agg(F.max(F.struct("fetched_at", "payload_id", "place")).alias("newest"))
        .select("newest.place")
    )
    return payloads.withColumn("place", place).join(newest, "place", "left_semi").select(
        *DAY_KEY, "payload_id", "fetched_at", "body"
    )


def error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error type, message and error count of every failed HTTP response."""
    return L.error_messages(_payloads(spark, data_dir))


def retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request keys whose latest attempt was rate-limited."""
    return L.retry_worklist(_payloads(spark, data_dir))


def flatten_heartrate(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.flatten_heartrate(_payloads(spark, data_dir))


def flatten_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.flatten_sleep(_payloads(spark, data_dir))


def extract_water(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.extract_water(_payloads(spark, data_dir))


def extract_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.extract_activity(_payloads(spark, data_dir))


def flatten_hrzones(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.flatten_hrzones(_payloads(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in schemas.DAILY_TABLES}


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of the full load window that each table still lacks, for every payload user."""
    end = AS_OF - dt.timedelta(days=1)
    return LD.missing_days(spark, _payloads(spark, data_dir), _stored(spark, data_dir), BACKFILL_START, end)


def loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily table and user: stored days, first and last date, rows."""
    return LD.loaded_days(_stored(spark, data_dir))


def repeated_stored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored user-days whose rows were written more than once."""
    return LD.repeated_days(_stored(spark, data_dir))


def late_payloads(spark: SparkSession, data_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Payloads fetched more than eight days after their requested date: a default run misses them."""
    labelled = L.labelled(_payloads(spark, data_dir))
    lag = F.datediff(utc_date(F.col("fetched_at")), F.col("date")).cast("int")
    window_days = (as_date(as_of) - default_load_window(as_of, DEFAULT_DAYS_BACK)[0]).days
    return labelled.select(
        "payload_id", "user_id", "resource", "date", "fetched_at", lag.alias("lag_days"), "label"
    ).where(F.col("lag_days") > window_days)


def load_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload counts per resource and outcome, with users, request keys and fetch span."""
    labelled = L.labelled(_payloads(spark, data_dir))
    return labelled.groupBy("resource", "label").agg(
        F.count("*").alias("payloads"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_id", "date").alias("request_keys"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


# DuckDB SQL stating what the loader's reports return, over views named after the tables.

DISTINCT_PAYLOADS_SQL = "SELECT * FROM payloads QUALIFY row_number() OVER (PARTITION BY payload_id) = 1"

_LABEL_CASE = """
    CASE WHEN status = 202 THEN 'accepted' WHEN status = 401 THEN 'unauthorized'
         WHEN status = 403 THEN 'forbidden' WHEN status = 404 THEN 'not_found'
         WHEN status = 409 THEN 'conflict' WHEN status = 429 THEN 'rate_limited'
         WHEN status >= 500 THEN 'server_error' WHEN status BETWEEN 400 AND 499 THEN 'bad_request'
         WHEN doc IS NULL THEN 'bad_response'
         WHEN resource = 'heart_intraday'
              AND coalesce(json_type(doc, '$."activities-heart-intraday".dataset') IN ('ARRAY', 'NULL'), false) THEN 'ok'
         WHEN resource = 'foods_log_water'
              AND coalesce(json_type(doc, '$.summary.water') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'NULL'), false) THEN 'ok'
         WHEN resource = 'activities'
              AND coalesce(json_type(doc, '$.summary') IN ('OBJECT', 'NULL'), false) THEN 'ok'
         WHEN resource = 'sleep' AND json_type(doc, '$.sleep') = 'NULL' THEN 'ok'
         WHEN resource = 'sleep' AND json_type(doc, '$.sleep') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
              json_extract(doc, '$.sleep[*]'), lambda e:
                coalesce(json_type(e, '$.dateOfSleep') IN ('VARCHAR', 'NULL'), false)
                AND coalesce(json_type(e, '$.isMainSleep') IN ('BOOLEAN', 'NULL'), false)
                AND coalesce(json_type(e, '$.startTime') IN ('VARCHAR', 'NULL'), false)
                AND coalesce(json_type(e, '$.endTime') IN ('VARCHAR', 'NULL'), false)
                AND coalesce(json_type(e, '$.minutesAsleep') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), false)
                AND coalesce(json_type(e, '$.minutesAwake') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), false)
                AND coalesce(json_type(e, '$.awakeCount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), false)
                AND coalesce(json_type(e, '$.restlessCount') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), false)
                AND coalesce(json_type(e, '$.restlessDuration') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), false)
                AND coalesce(json_type(e, '$.timeInBed') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), false)
                AND coalesce(json_type(e, '$.efficiency') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'), false)
              )), true) THEN 'ok'
         ELSE 'schema_violation' END"""

LABELLED_PAYLOADS_SQL = f"""
WITH p AS ({DISTINCT_PAYLOADS_SQL}),
j AS (
  SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^[ \\t\\r\\n]*[{{]')
                 THEN TRY_CAST(body AS JSON) END AS doc
  FROM p
)
SELECT payload_id, user_id, resource, date, fetched_at, status, retry_after, body, doc, {_LABEL_CASE} AS label
FROM j"""

PAYLOAD_STATUS_LABELS_SQL = f"""
SELECT payload_id, user_id, resource, date, status, label FROM ({LABELLED_PAYLOADS_SQL})"""

ERROR_MESSAGES_SQL = f"""
WITH l AS ({LABELLED_PAYLOADS_SQL}),
f AS (
  SELECT payload_id, status, body,
         CASE WHEN json_valid(body) THEN TRY_CAST(body AS JSON) END AS d
  FROM l WHERE label IN ('unauthorized', 'forbidden', 'not_found', 'conflict', 'rate_limited', 'server_error', 'bad_request')
),
e AS (
  SELECT *, CASE WHEN json_type(d, '$.errors') = 'ARRAY' THEN json_extract(d, '$.errors[*]') END AS errs FROM f
)
SELECT payload_id, status,
       json_extract_string(errs[1], '$.errorType') AS error_type,
       CASE WHEN errs IS NOT NULL
                 AND coalesce(list_bool_and(list_transform(errs, lambda x: coalesce(json_type(x, '$.message') = 'VARCHAR', false))), true)
            THEN array_to_string(list_transform(errs, lambda x: json_extract_string(x, '$.message')), chr(10))
            WHEN status = 401 THEN body END AS message,
       CAST(len(errs) AS INTEGER) AS n_errors
FROM e"""

RETRY_WORKLIST_SQL = f"""
WITH p AS ({DISTINCT_PAYLOADS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, resource, date ORDER BY fetched_at DESC, payload_id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, resource, date) AS attempts
  FROM p
)
SELECT user_id, resource, date, attempts, fetched_at AS last_fetched_at, retry_after,
       fetched_at + to_seconds(coalesce(retry_after, 60)) AS retry_at
FROM r WHERE rn = 1 AND status = 429"""

LATE_PAYLOADS_SQL = f"""
WITH l AS ({LABELLED_PAYLOADS_SQL})
SELECT payload_id, user_id, resource, date, fetched_at,
       CAST(date_diff('day', date, CAST(timezone('UTC', fetched_at) AS DATE)) AS INTEGER) AS lag_days, label
FROM l WHERE date_diff('day', date, CAST(timezone('UTC', fetched_at) AS DATE)) > 8"""

LOAD_HEALTH_REPORT_SQL = f"""
WITH l AS ({LABELLED_PAYLOADS_SQL})
SELECT resource, label, count(*) AS payloads, count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, date)) AS request_keys,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM l GROUP BY resource, label"""

OK_PAYLOADS_SQL = f"SELECT * FROM ({LABELLED_PAYLOADS_SQL}) WHERE label = 'ok'"

SLEEP_DOCUMENTS_SQL = f"""
SELECT user_id, date, payload_id, fetched_at, body
FROM ({OK_PAYLOADS_SQL} AND resource = 'sleep' AND date BETWEEN DATE '2025-06-01' AND DATE '2025-08-31')
QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY fetched_at DESC, payload_id DESC) = 1"""

FLATTEN_HEARTRATE_SQL = f"""
WITH g AS ({OK_PAYLOADS_SQL} AND resource = 'heart_intraday'),
e AS (SELECT payload_id, user_id, date, unnest(json_extract(doc, '$."activities-heart-intraday".dataset[*]')) AS el FROM g)
SELECT payload_id, user_id, date, json_extract_string(el, '$.time') AS time,
       TRY_CAST(json_extract(el, '$.value') AS BIGINT) AS hr
FROM e"""

FLATTEN_SLEEP_SQL = f"""
WITH g AS ({OK_PAYLOADS_SQL} AND resource = 'sleep'),
e AS (SELECT payload_id, user_id, date AS requested_date, unnest(json_extract(doc, '$.sleep[*]')) AS el FROM g)
SELECT payload_id, user_id, requested_date,
       CASE WHEN regexp_matches(json_extract_string(el, '$.dateOfSleep'), '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$')
            THEN TRY_CAST(strptime(json_extract_string(el, '$.dateOfSleep'), '%Y-%m-%d') AS DATE) END AS date,
       TRY_CAST(json_extract(el, '$.isMainSleep') AS BOOLEAN) AS mainSleep,
       TRY_CAST(json_extract_string(el, '$.startTime') AS TIMESTAMP) AS startTime,
       TRY_CAST(json_extract_string(el, '$.endTime') AS TIMESTAMP) AS endTime,
       TRY_CAST(json_extract(el, '$.minutesAsleep') AS BIGINT) AS minutesAsleep,
       TRY_CAST(json_extract(el, '$.minutesAwake') AS BIGINT) AS minutesAwake,
       TRY_CAST(json_extract(el, '$.awakeCount') AS BIGINT) AS awakenings,
       TRY_CAST(json_extract(el, '$.restlessCount') AS BIGINT) AS restlessCount,
       TRY_CAST(json_extract(el, '$.restlessDuration') AS BIGINT) AS restlessDuration,
       TRY_CAST(json_extract(el, '$.timeInBed') AS BIGINT) AS timeInBed,
       TRY_CAST(json_extract(el, '$.efficiency') AS BIGINT) AS efficiency
FROM e"""

EXTRACT_WATER_SQL = f"""
SELECT payload_id, user_id, date, TRY_CAST(json_extract(doc, '$.summary.water') AS DOUBLE) AS water
FROM ({OK_PAYLOADS_SQL} AND resource = 'foods_log_water')"""

EXTRACT_ACTIVITY_SQL = "SELECT payload_id, user_id, date, " + ", ".join(
    f"TRY_CAST(json_extract(doc, '$.summary.{m}') AS BIGINT) AS {m}" for m in N.ACTIVITY_MEASURES
) + f" FROM ({OK_PAYLOADS_SQL} AND resource = 'activities')"

FLATTEN_HRZONES_SQL = f"""
WITH g AS ({OK_PAYLOADS_SQL} AND resource = 'activities'),
e AS (SELECT payload_id, user_id, date, unnest(json_extract(doc, '$.summary.heartRateZones[*]')) AS el FROM g
      WHERE json_type(doc, '$.summary.heartRateZones') = 'ARRAY')
SELECT payload_id, user_id, date, json_extract_string(el, '$.name') AS name,
       TRY_CAST(json_extract(el, '$.min') AS BIGINT) AS min, TRY_CAST(json_extract(el, '$.max') AS BIGINT) AS max,
       TRY_CAST(json_extract(el, '$.minutes') AS BIGINT) AS minutes,
       TRY_CAST(json_extract(el, '$.caloriesOut') AS DOUBLE) AS caloriesOut
FROM e"""

_STORED_KEYS_SQL = """
SELECT 'heartrate' AS table_name, user_id, date FROM heartrate
UNION ALL SELECT 'sleep', user_id, date FROM sleep
UNION ALL SELECT 'water', user_id, date FROM water
UNION ALL SELECT 'basicactivity', user_id, date FROM basicactivity
UNION ALL SELECT 'hrzones', user_id, date FROM hrzones"""

STORED_DAY_COUNTS_SQL = f"""
SELECT table_name, user_id, date, count(*) AS rows FROM ({_STORED_KEYS_SQL}) GROUP BY ALL"""

MISSING_DAYS_SQL = f"""
WITH users AS (SELECT DISTINCT user_id FROM payloads),
t AS (SELECT unnest(['heartrate', 'sleep', 'water', 'basicactivity', 'hrzones']) AS table_name),
d AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) AS DATE) AS date),
spine AS (SELECT table_name, user_id, date FROM t, users, d)
SELECT * FROM spine
EXCEPT
SELECT * FROM ({_STORED_KEYS_SQL})"""

LOADED_DAYS_SQL = f"""
SELECT table_name, user_id, count(DISTINCT date) AS days, min(date) AS first_date, max(date) AS last_date,
       count(*) AS rows
FROM ({_STORED_KEYS_SQL}) GROUP BY table_name, user_id"""

REPEATED_STORED_DAYS_SQL = """
WITH s AS (
  SELECT 'heartrate' AS table_name, user_id, date, CAST(time AS VARCHAR) AS slot FROM heartrate
  UNION ALL SELECT 'sleep', user_id, date, CAST(startTime AS VARCHAR) FROM sleep
  UNION ALL SELECT 'hrzones', user_id, date, name FROM hrzones
  UNION ALL SELECT 'water', user_id, date, 'day' FROM water
  UNION ALL SELECT 'basicactivity', user_id, date, 'day' FROM basicactivity
),
per_slot AS (SELECT table_name, user_id, date, slot, count(*) AS n FROM s GROUP BY ALL),
per_day AS (SELECT table_name, user_id, date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS slots FROM per_slot GROUP BY ALL)
SELECT table_name, user_id, date, rows, rows - slots AS extra_rows FROM per_day WHERE rows > slots"""

# What a load adds: per target and user-day not stored, the earliest offering ok payload.
WINNERS_SQL_TEMPLATE = f"""
WITH ok AS ({OK_PAYLOADS_SQL} AND date BETWEEN DATE '@START@' AND DATE '@END@'),
offers AS (
  SELECT 'heartrate' AS table_name, user_id, date, payload_id, fetched_at,
         len(json_extract(doc, '$."activities-heart-intraday".dataset[*]')) AS n
  FROM ok WHERE resource = 'heart_intraday'
  UNION ALL
  SELECT 'water', user_id, date, payload_id, fetched_at, 1 FROM ok WHERE resource = 'foods_log_water'
  UNION ALL
  SELECT 'basicactivity', user_id, date, payload_id, fetched_at, 1 FROM ok WHERE resource = 'activities'
  UNION ALL
  SELECT 'hrzones', user_id, date, payload_id, fetched_at,
         CASE WHEN json_type(doc, '$.summary.heartRateZones') = 'ARRAY'
              THEN len(json_extract(doc, '$.summary.heartRateZones[*]')) ELSE 0 END
  FROM ok WHERE resource = 'activities'
  UNION ALL
  SELECT 'sleep', user_id, date, payload_id, fetched_at, count(*) FROM (
    SELECT user_id, payload_id, fetched_at, date FROM ({FLATTEN_SLEEP_SQL}) f
    JOIN (SELECT payload_id, fetched_at FROM ok) USING (payload_id)
  ) WHERE date IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, user_id, date ORDER BY fetched_at, payload_id) AS rn
  FROM offers WHERE n > 0
)
SELECT table_name, user_id, date, payload_id, CAST(n AS BIGINT) AS rows_added
FROM (SELECT * FROM ranked WHERE rn = 1) r
ANTI JOIN ({_STORED_KEYS_SQL}) s USING (table_name, user_id, date)"""

BACKFILL_LOAD_SQL = WINNERS_SQL_TEMPLATE.replace("@START@", "2025-01-01").replace("@END@", "2026-01-01")
DEFAULT_BACKFILL_SQL = WINNERS_SQL_TEMPLATE.replace("@START@", "2025-12-25").replace("@END@", "2026-01-01")
