"""Streams over small landed files: equal to the batch results, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pulseframe import schemas
from pulseframe.operators import labels as L
from pulseframe.operators import changes as M
from pulseframe.plans import loading
from pulseframe.plans.loading import backfill, load_batch
from pulseframe.sources.stored_days import StoredDays
from pulseframe.sources.tables import daily_tables, months_in
from pulseframe.streaming.dashboard import daily_dashboard, dashboard_stream, document_values, live_dashboard
from pulseframe.streaming.goals import merge_goals_stream, merged_goals
from pulseframe.streaming.ingest import ingest_report, ingest_stream
from pulseframe.streaming.notices import announce, announced, subscription_notices_stream
from pulseframe.streaming.worklist import WORKLIST, live_worklist, retry_worklist_stream, update_worklist

D = dt.date
T = dt.datetime


def water(amount):
    # Invented water responses, made up for these tests.
    return '{"summary": {"water": %s}}' % amount


def payload_rows():
    return [
        (1, 7, "foods_log_water", D(2025, 1, 1), T(2025, 1, 2, 1), 429, 30, "Too Many Requests"),
        (2, 7, "foods_log_water", D(2025, 1, 1), T(2025, 1, 2, 2), 200, None, water(500)),
        (3, 7, "foods_log_water", D(2025, 1, 2), T(2025, 1, 3, 1), 429, None, "Too Many Requests"),
        (4, 8, "foods_log_water", D(2025, 1, 1), T(2025, 1, 4, 1), 200, None, water(250)),
        (5, 7, "foods_log_water", D(2025, 1, 1), T(2025, 1, 20, 1), 200, None, water(999)),
        (6, 8, "foods_log_water", D(2025, 1, 3), T(2025, 1, 21, 1), 200, None, '{"summary": {}}'),
        (7, 8, "foods_log_water", D(2025, 1, 5), T(2025, 1, 22, 1), 429, 10, "Too Many Requests"),
    ]


def land_in_order(spark, rows, landing, groups):
    """Write ``groups`` of payload ids as one file each, in order."""
    df = spark.createDataFrame(rows, schemas.PAYLOADS)
    for i, ids in enumerate(groups):
        df.where(F.col("payload_id").isin(ids)).coalesce(1).write.parquet(f"{landing}/chunk={i:04d}")


def report_rows(df):
    return sorted((r.table_name, r.user_id, r.date, r.payload_id, r.rows_added) for r in df.collect())


def test_stream_equals_batch_across_restart(spark, tmp_path):
    rows = payload_rows()
    batch_tables = daily_tables(str(tmp_path / "batch"))
    batch = backfill(
        spark,
        spark.createDataFrame(rows, schemas.PAYLOADS),
        {"water": batch_tables["water"]},
        start=None,
        as_of=D(2025, 2, 1),
        run_folder=str(tmp_path / "batch-run"),
    )
    tables = {"water": daily_tables(str(tmp_path / "stream"))["water"]}
    landing = str(tmp_path / "landing")

    def run():
        q = ingest_stream(
            spark, landing, tables, checkpoint=str(tmp_path / "cp"), work_folder=str(tmp_path / "work"),
            days=StoredDays(str(tmp_path / "days")),
        )
        q.awaitTermination()
        return q

    land_in_order(spark, rows, landing, [[1, 2], [3, 4]])
    run()
    # More files land after a stop; the restarted stream picks them up from the checkpoint.
    df = spark.createDataFrame(rows, schemas.PAYLOADS)
    df.where(F.col("payload_id").isin(5, 6, 7)).coalesce(1).write.parquet(f"{landing}/chunk=0002")
    run()
    assert report_rows(ingest_report(spark, str(tmp_path / "work"))) == report_rows(batch)
    assert tables["water"].read(spark).count() == batch_tables["water"].read(spark).count() == 2


def test_replayed_batch_adds_nothing(spark, tmp_path):
    payloads = spark.createDataFrame(payload_rows(), schemas.PAYLOADS)
    tables = {"water": daily_tables(str(tmp_path / "t"))["water"]}
    first = report_rows(load_batch(spark, payloads, tables, str(tmp_path / "batch=0")))
    again = report_rows(load_batch(spark, payloads, tables, str(tmp_path / "batch=0")))
    assert first == again and len(first) == 2
    assert tables["water"].read(spark).count() == 2


def test_worklist_stream_tracks_latest_attempt(spark, tmp_path):
    rows = payload_rows()
    landing = str(tmp_path / "landing")
    runs = []
    for i, ids in enumerate([[1, 3], [2, 4, 5], [6, 7]]):
        spark.createDataFrame(rows, schemas.PAYLOADS).where(F.col("payload_id").isin(ids)).coalesce(1).write.parquet(
            f"{landing}/chunk={i:04d}"
        )
        q = retry_worklist_stream(
            spark, landing, checkpoint=str(tmp_path / "cp"), attempts_location=str(tmp_path / "att"),
            location=str(tmp_path / "wl"),
        )
        q.awaitTermination()
        runs.append(q)
    # A replayed batch changes nothing.
    update_worklist(spark, spark.createDataFrame(rows, schemas.PAYLOADS).where("payload_id < 4"), str(tmp_path / "att"), str(tmp_path / "wl"))
    got = live_worklist(spark, str(tmp_path / "wl"))
    expected = L.retry_worklist(spark.createDataFrame(rows, schemas.PAYLOADS))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*WORKLIST.fieldNames()).collect()))
    # The key first rate-limited and then loaded is gone; two keys remain.
    assert {(r.user_id, r.date) for r in got.collect()} == {(7, D(2025, 1, 2)), (8, D(2025, 1, 5))}


def test_notices_once_per_key_with_first_time(spark, tmp_path):
    rows = payload_rows()
    subs = spark.createDataFrame(
        [("board", "s1", 7, None), ("board", "s1", 7, None), ("coach", "s2", 8, "foods"), ("coach", "s3", 8, "sleep")],
        schemas.SUBSCRIPTIONS,
    )
    landing = str(tmp_path / "landing")
    land_in_order(spark, rows, landing, [[1, 2, 3], [4, 5, 6, 7]])
    q = subscription_notices_stream(
        spark, landing, subs, checkpoint=str(tmp_path / "cp"), location=str(tmp_path / "n"),
    )
    q.awaitTermination()
    sent = spark.read.parquet(str(tmp_path / "n")).count()
    # A replayed batch announces nothing again; a key seen after more than eight days is announced again.
    batch = spark.createDataFrame(rows, schemas.PAYLOADS)
    announce(spark, batch.where("payload_id <= 4"), subs, str(tmp_path / "n"))
    assert spark.read.parquet(str(tmp_path / "n")).count() == sent
    announce(spark, batch.where("payload_id = 5"), subs, str(tmp_path / "n"))
    assert spark.read.parquet(str(tmp_path / "n")).count() == 3
    got = {(r.subscription_id, r.user_id, r.date): r.first_notice_at for r in announced(spark, str(tmp_path / "n")).collect()}
    assert got == {
        ("s1", 7, D(2025, 1, 1)): T(2025, 1, 2, 2),
        ("s2", 8, D(2025, 1, 1)): T(2025, 1, 4, 1),
    }


def test_goal_merge_in_any_order(spark, tmp_path):
    rows = [
        (1, "activities_daily", 3, {"steps": "0", "floors": None}),
        (1, "activities_daily", 1, {"steps": "8000", "floors": "10"}),
        (2, "water", 5, {"target": "2000"}),
        (2, "water", 4, {"target": "1500"}),
        (2, "body_weight", 6, {"weight": "70"}),
    ]
    df = spark.createDataFrame(rows, schemas.GOAL_UPDATES)
    landing = str(tmp_path / "landing")
    runs = []
    for i, seqs in enumerate([[3, 5], [1, 6], [4]]):
        df.where(F.col("seq").isin(seqs)).coalesce(1).write.parquet(f"{landing}/chunk={i:04d}")
        q = merge_goals_stream(spark, landing, checkpoint=str(tmp_path / "cp"), location=str(tmp_path / "g"))
        q.awaitTermination()
        runs.append(q)
    got = merged_goals(spark, str(tmp_path / "g"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, M.current_goals(df).collect()))


def test_relanded_files_add_nothing(spark, tmp_path):
    rows = payload_rows()
    tables = {"water": daily_tables(str(tmp_path / "t"))["water"]}
    landing = str(tmp_path / "landing")

    def run():
        ingest_stream(
            spark, landing, tables, checkpoint=str(tmp_path / "cp"), work_folder=str(tmp_path / "work"),
            days=StoredDays(str(tmp_path / "days")), quarantine_location=str(tmp_path / "q"),
        ).awaitTermination()

    land_in_order(spark, rows, landing, [[1, 2, 3, 4, 5, 6, 7]])
    run()
    before = report_rows(ingest_report(spark, str(tmp_path / "work")))
    quarantined = spark.read.parquet(str(tmp_path / "q")).count()
    # The same payloads land again as a new file.
    spark.createDataFrame(rows, schemas.PAYLOADS).coalesce(1).write.parquet(f"{landing}/again")
    run()
    assert report_rows(ingest_report(spark, str(tmp_path / "work"))) == before
    assert tables["water"].read(spark).count() == 2
    assert spark.read.parquet(str(tmp_path / "q")).count() == quarantined


def test_loads_look_up_stored_days_in_the_list(spark, tmp_path):
    payloads = spark.createDataFrame(payload_rows(), schemas.PAYLOADS)
    tables = {"water": daily_tables(str(tmp_path / "t"))["water"]}
    stored = [(7, D(2025, 1, 1), 1.0), (7, D(2025, 1, 1), 2.0), (9, D(2024, 12, 31), 3.0)]
    tables["water"].append(spark.createDataFrame(stored, schemas.DAILY_TABLES["water"]))
    days = StoredDays(str(tmp_path / "days"))
    days.start(spark, tables)
    for _ in range(2):  # the second run is a replay
        load_batch(spark, payloads, tables, str(tmp_path / "batch=0"), days=days)
        days.start(spark, tables)
        assert sorted(map(tuple, days.read(spark).collect())) == [
            ("water", 7, D(2025, 1, 1), 2, None),
            ("water", 8, D(2025, 1, 1), 1, 4),
            ("water", 9, D(2024, 12, 31), 1, None),
        ]
        assert tables["water"].read(spark).count() == 4


def test_a_load_finds_its_requested_months_once_for_all_tables(spark, tmp_path, monkeypatch):
    # An invented sleep response, made up for this test: its night lies in another month than the requested day.
    counts = dict.fromkeys(("minutesAsleep", "minutesAwake", "awakeCount", "restlessCount", "restlessDuration", "timeInBed", "efficiency"), 1)
    times = {"dateOfSleep": "2025-02-28", "isMainSleep": True, "startTime": "2025-02-28T21:00:00", "endTime": "2025-02-28T23:00:00"}
    night = json.dumps({"sleep": [times | counts]})
    rows = [*payload_rows(), (8, 7, "sleep", D(2025, 3, 1), T(2025, 3, 2), 200, None, night)]
    tables = {name: table for name, table in daily_tables(str(tmp_path / "t")).items() if name != "heartrate"}
    tables["sleep"].append(spark.createDataFrame([(7, D(2025, 2, 28), *[None] * 10)], schemas.DAILY_TABLES["sleep"]))
    days = StoredDays(str(tmp_path / "days"))
    days.start(spark, tables)
    looked_up = []
    monkeypatch.setattr(loading, "months_in", lambda rows: looked_up.append(months_in(rows)) or looked_up[-1])
    report = load_batch(spark, spark.createDataFrame(rows, schemas.PAYLOADS), tables, str(tmp_path / "batch=0"), days=days)
    assert {row.table_name for row in report.collect()} == {"water"}
    assert sorted(map(sorted, looked_up)) == [[D(2025, 1, 1), D(2025, 3, 1)], [D(2025, 2, 1)]]


def test_load_completes_a_list_that_a_stop_left_behind(spark, tmp_path):
    payloads = spark.createDataFrame(payload_rows(), schemas.PAYLOADS)
    tables = {"water": daily_tables(str(tmp_path / "t"))["water"]}
    days = StoredDays(str(tmp_path / "days"))
    days.start(spark, tables)
    # The rows were written, but the job stopped before their days were listed.
    load_batch(spark, payloads, tables, str(tmp_path / "batch=0"))
    assert days.read(spark).count() == 0
    load_batch(spark, payloads, tables, str(tmp_path / "batch=0"), days=days)
    assert days.read(spark).count() == tables["water"].read(spark).count() == 2


def test_list_of_stored_days_reads_only_the_months_asked_for(spark, tmp_path):
    days = StoredDays(str(tmp_path / "days"))
    days.start(spark, {})
    added = [(1, D(2025, 1, 5), 1, 10), (1, D(2025, 2, 5), 1, 11), (1, D(2025, 3, 5), 1, 12)]
    days.add("water", spark.createDataFrame(added, "user_id bigint, date date, rows bigint, payload_id bigint"))
    for path in (tmp_path / "days" / "added" / "water").glob("month=2025-01-01/*.parquet"):
        path.write_bytes(b"unreadable")  # reading the month would fail
    assert list(map(tuple, days.keys(spark, "water", [D(2025, 2, 1)]).collect())) == [(1, D(2025, 2, 5))]


def test_dashboard_shows_the_newest_documents_in_any_order(spark, tmp_path):
    # Invented responses, made up for this test.
    steps = '{"summary": {"steps": %s}}'
    naps = '{"sleep": [%s]}' % ", ".join(
        '{"dateOfSleep": "2025-01-01", "isMainSleep": false, "startTime": "2025-01-01T13:00:00", "endTime": "2025-01-01T14:00:00",'
        ' "minutesAsleep": %s, "minutesAwake": 1, "awakeCount": 1, "restlessCount": 1, "restlessDuration": 1, "timeInBed": 60,'
        ' "efficiency": 90}' % minutes for minutes in (50, "null", 30)
    )
    rows = [
        *payload_rows(),
        (20, 7, "activities", D(2025, 1, 1), T(2025, 1, 2, 1), 200, None, steps % 4000),
        (21, 7, "activities", D(2025, 1, 1), T(2025, 1, 3, 1), 200, None, steps % "null"),
        (22, 7, "sleep", D(2025, 1, 1), T(2025, 1, 2, 1), 200, None, naps),
        (23, 7, "activities", D(2025, 1, 1), T(2025, 2, 3, 1), 500, None, "down"),
    ]
    landing = str(tmp_path / "landing")
    land_in_order(spark, rows, landing, [[21, 22, 5], [1, 2, 3, 4], [20, 23, 6, 7]])
    dashboard_stream(
        spark, landing, checkpoint=str(tmp_path / "cp"), location=str(tmp_path / "d"), files_per_batch=1
    ).awaitTermination()
    got = sorted(map(tuple, live_dashboard(spark, str(tmp_path / "d")).collect()))
    # The newest activity document holds no steps, and an older one does not fill in.
    assert got == [
        (7, D(2025, 1, 1), None, None, 999.0, 80, None, T(2025, 1, 20, 1)),
        (8, D(2025, 1, 1), None, None, 250.0, None, None, T(2025, 1, 4, 1)),
    ]
    whole = daily_dashboard(document_values(spark.createDataFrame(rows, schemas.PAYLOADS)))
    assert sorted(map(tuple, whole.collect())) == got
