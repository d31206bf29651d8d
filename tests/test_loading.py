"""Committed writes, strict bodies and missing tables, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.errors import AnalysisException

from pulseframe import schemas
from pulseframe.operators import corrections, flatten, labels, series
from pulseframe.plans import reports
from pulseframe.plans.loading import load_batch
from pulseframe.sources.tables import committed, daily_tables, read_once, write_once

DAY = dt.date(2025, 3, 4)
FETCHED = dt.datetime(2025, 3, 5, 1)


def payloads(spark, *rows):
    """Payloads of one user and day, from (id, resource, body)."""
    return spark.createDataFrame(
        [(i, 1, resource, DAY, FETCHED, 200, None, body) for i, resource, body in rows], schemas.PAYLOADS
    )


def heart(values: str) -> str:
    return '{"activities-heart-intraday": {"dataset": [%s]}}' % values


def test_only_committed_attempts_are_read(spark, tmp_path):
    at = str(tmp_path / "table")
    rows = spark.range(3).toDF("x")
    rows.write.parquet(f"{at}/attempt=0a")  # left by a writer that stopped before its commit
    assert not committed(spark, at) and read_once(spark, at, rows.schema).count() == 0
    write_once(rows, at)
    assert committed(spark, at) and read_once(spark, at, rows.schema).count() == 3


def test_replay_after_a_partial_write_adds_nothing_twice(spark, tmp_path):
    batch = payloads(spark, (1, "heart_intraday", heart('{"time": "08:00:00", "value": 61}, {"time": "08:01:00", "value": 62}')))
    tables = {"heartrate": daily_tables(str(tmp_path / "tables"))["heartrate"]}
    stage = tmp_path / "stage"
    assert load_batch(spark, batch, tables, str(stage)).count() == 1
    # The state after a stop: the winners' files are in place, but their commit record is not.
    shutil.rmtree(stage / "heartrate" / "committed")
    shutil.rmtree(tmp_path / "tables")
    assert load_batch(spark, batch, tables, str(stage)).count() == 1
    assert tables["heartrate"].read(spark).count() == 2
    assert load_batch(spark, batch, tables, str(stage)).count() == 1
    assert tables["heartrate"].read(spark).count() == 2


def test_numbers_and_odd_elements_keep_their_rows(spark):
    body = heart('{"time": "08:00:00", "value": 61.0}, 7, {"time": "08:01:00", "value": 6.3e1}')
    got = [(r.time, r.hr) for r in flatten.flatten_heartrate(payloads(spark, (1, "heart_intraday", body))).collect()]
    assert sorted(got, key=str) == [("08:00:00", 61), ("08:01:00", 63), (None, None)]
    steps = flatten.extract_activity(payloads(spark, (1, "activities", '{"summary": {"steps": 1200.0}}'))).first()
    assert steps.steps == 1200


@pytest.mark.parametrize("rest", [" x", "{}", "}", ",1", ", {}", "]"])
def test_text_behind_the_object_is_a_bad_response(spark, rest):
    body = '{"summary": {"water": 1}}'
    got = labels.payload_status_labels(payloads(spark, (1, "foods_log_water", body), (2, "foods_log_water", body + rest)))
    assert {r.payload_id: r.label for r in got.collect()} == {1: "ok", 2: "bad_response"}


def test_resources_without_required_keys_are_ok(spark):
    assert labels.payload_status_labels(payloads(spark, (1, "body", '{"weight": []}'))).first().label == "ok"


def test_missing_input_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        reports.sleep_trend(spark, str(tmp_path / "nowhere")).count()


def test_error_filter_reaches_the_scan(spark, sf_small, capsys):
    from pulseframe.plans.loading import error_messages

    error_messages(spark, sf_small).explain()
    assert "GreaterThanOrEqual(status,400)" in capsys.readouterr().out


def test_only_payloads_that_may_have_landed_twice_are_compared(spark):
    body = heart('{"time": "08:00:00", "value": 61}')
    landed = payloads(spark, *[(i, "heart_intraday", body) for i in (1, 2, 2, 3, None, None)])
    single, others = labels.split_by_copies(landed)
    assert sorted(row.payload_id for row in single.collect()) == [1, 3]
    assert sorted((row.payload_id for row in others.collect()), key=str) == [2, 2, None, None]
    got = [row.payload_id for row in flatten.flatten_heartrate(landed).collect()]
    assert sorted(got, key=str) == [1, 2, 3, None]


def test_winners_are_chosen_without_their_rows(spark, tmp_path):
    body = heart('{"time": "08:00:00", "value": 61}, {"time": "08:01:00", "value": 62}')
    batch = payloads(spark, (2, "heart_intraday", body), (1, "heart_intraday", heart('{"time": "09:00:00", "value": 70}')))
    tables = {"heartrate": daily_tables(str(tmp_path / "tables"))["heartrate"]}
    assert [row.payload_id for row in load_batch(spark, batch, tables, str(tmp_path / "stage")).collect()] == [1]
    assert spark.read.parquet(str(tmp_path / "stage/heartrate/attempt=*")).columns == ["user_id", "date", "payload_id", "rows_added"]
    assert [tuple(row) for row in tables["heartrate"].read(spark).collect()] == [(1, DAY, "09:00:00", 70)]


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_newest_documents_are_chosen_without_their_rows(spark):
    body = heart('{"time": "08:00:00", "value": 61}')
    target = flatten.TARGETS["heartrate"]
    landed = payloads(spark, (1, "heart_intraday", body), (2, "heart_intraday", body))
    newest = corrections.newest_documents(flatten.payload_rows(landed, target), target)
    assert [(row.payload_id, len(row.rows)) for row in newest.collect()] == [(2, 1)]
    assert not [line for line in plan_lines(newest) if "max_by(struct(" in line]


def test_resampling_reads_each_time_once(spark):
    samples = spark.createDataFrame([(1, DAY, "08:01:00", 60), (1, DAY, "08:14:00", 62), (1, DAY, "noon", 99)], schemas.HEARTRATE)
    buckets = series.resample(samples, "15min")
    assert [tuple(row) for row in buckets.collect()] == [(1, DAY, "08:00:00", 61.0, 2)]
    assert not [line for line in plan_lines(buckets) if "Filter" in line and "substring_index" in line]


def test_loads_keep_samples_in_their_text_until_they_are_written(spark, tmp_path):
    bodies = [
        heart('{"time": "08:00:00", "value": 61}, {"value": 62, "time": "08:01:00"}'),
        heart('{"time": "08:00:00", "value": 61.0}, 7, {"time": "08:01:00", "value": "63"}, {"time": "08:02:00"}, null'),
        heart(""),
        '{"activities-heart-intraday": {"dataset": null}}',
    ]
    rows = [(i, i, "heart_intraday", DAY, FETCHED, 200, None, body) for i, body in enumerate(bodies)]
    landed = spark.createDataFrame(rows, schemas.PAYLOADS)
    tables = {"heartrate": daily_tables(str(tmp_path / "tables"))["heartrate"]}
    report = load_batch(spark, landed, tables, str(tmp_path / "stage"))
    assert sorted((row.payload_id, row.rows_added) for row in report.collect()) == [(0, 2), (1, 5)]
    staged = spark.read.parquet(str(tmp_path / "stage/parsed/attempt=*"))
    assert staged.schema["heartrate"].dataType.names == ["n", "body"]
    stored = [(row.user_id, row.time, row.hr) for row in tables["heartrate"].read(spark).collect()]
    flat = [(row.user_id, row.time, row.hr) for row in flatten.flatten_heartrate(landed).collect()]
    assert sorted(stored, key=str) == sorted(flat, key=str)
    assert (1, "08:01:00", 63) in stored and stored.count((1, None, None)) == 2


def test_samples_are_counted_without_reading_their_text_again(spark):
    body = heart('{"time": "08:00:00", "value": 61}, 7, null, "x", [1], {}')
    landed = payloads(spark, (1, "heart_intraday", body), (2, "heart_intraday", heart("")))
    parsed = flatten.parse_targets(landed, [flatten.TARGETS["heartrate"]], pack=True)
    assert sorted((row.payload_id, row.heartrate.n) for row in parsed.collect()) == [(1, 6), (2, 0)]
    assert not [line for line in plan_lines(parsed) if "from_json" in line]


def test_a_body_is_read_once_for_all_fields_of_its_row(spark):
    body = '{"summary": {"steps": 1200, "caloriesOut": 2000}}'
    activity = flatten.payload_rows(payloads(spark, (1, "activities", body)), flatten.TARGETS["basicactivity"])
    row = activity.first().rows[0]
    assert (row.steps, row.caloriesOut, row.caloriesBMR) == ("1200", "2000", None)
    # One line of the plan for payloads that landed once, one for those that may have landed twice.
    assert [line.count("from_json") for line in plan_lines(activity) if "from_json" in line] == [1, 1]


def test_many_rows_packed_in_few_are_written_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pulseframe.sources.tables.ROWS_PER_TASK", 100)
    samples = ", ".join('{"time": "08:00:%02d", "value": 61}' % second for second in range(50))
    rows = [(i, i, "heart_intraday", DAY, FETCHED, 200, None, heart(samples)) for i in range(20)]
    table = daily_tables(str(tmp_path / "tables"))["heartrate"]
    load_batch(spark, spark.createDataFrame(rows, schemas.PAYLOADS), {"heartrate": table}, str(tmp_path / "stage"))
    assert table.read(spark).count() == 1000
    files = [spark.read.parquet(str(path)).count() for path in (tmp_path / "tables").rglob("*.parquet")]
    assert len(files) > 5 and max(files) <= 200
