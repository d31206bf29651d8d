"""Hand-worked cases of revisions, unfinished days, habits and the forecast, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pulseframe import schemas
from pulseframe.operators import downloads, forecast, habits
from pulseframe.plans import habits as jobs

D, T = dt.date, dt.datetime
DAY = D(2025, 7, 10)


def payloads(spark, resource, *downloads_of_day):
    # Invented responses, made up for these tests.
    rows = [(n, 1, resource, DAY, at, status, None, body) for n, at, status, body in downloads_of_day]
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def heart(*samples):
    dataset = ", ".join('{"time": "%s", "value": %s}' % sample for sample in samples)
    return '{"activities-heart-intraday": {"dataset": [%s]}}' % dataset


def test_only_changed_rows_count_as_revisions(spark):
    a, b = ("08:00:00", 60), ("08:01:00", "null")
    got = downloads.document_revisions(
        payloads(
            spark, "heart_intraday",
            (1, T(2025, 7, 11), 200, heart(a, b)),
            (1, T(2025, 7, 11), 200, heart(a, b)),  # landed twice
            (2, T(2025, 7, 12), 200, heart(b, a) + "  "),  # the same rows in another order
            (3, T(2025, 7, 13), 200, heart(a, b, b)),  # a repeated row
            (4, T(2025, 7, 14), 500, "down"),
            (5, T(2025, 7, 15), 200, heart(a, b)),  # changed back
            (6, T(2025, 7, 16), 200, heart(a, b)),
        )
    )
    assert list(map(tuple, got.collect())) == [(1, "heart_intraday", DAY, 5, 2, T(2025, 7, 11), T(2025, 7, 15))]


@pytest.mark.parametrize(
    "zone,expected",
    [
        ("America/Chicago", [(1, T(2025, 7, 11, 4, 59, 59), T(2025, 7, 11, 5), 2)]),
        ("Asia/Tokyo", []),
        ("america/chicago", []),
        ("+05:00", []),
        (None, []),
    ],
)
def test_days_end_in_the_users_time_zone(spark, zone, expected):
    body = '{"summary": {"water": 1}}'
    landed = payloads(
        spark, "foods_log_water",
        (3, T(2025, 7, 11, 5), 200, body), (2, T(2025, 7, 11, 5), 200, body), (1, T(2025, 7, 11, 4, 59, 59), 200, body),
    )
    got = downloads.unfinished_days(landed, spark.createDataFrame([(1, zone)], "user_id bigint, timezone string"))
    columns = ["payload_id", "fetched_at", "day_end", "complete_payload_id"]
    assert list(map(tuple, got.select(*columns).collect())) == expected


def test_day_ends_where_clocks_skip_midnight(spark):
    rows = [(1, 1, "foods_log_water", D(2025, 4, 24), T(2025, 4, 24, 12), 200, None, '{"summary": {"water": 1}}')]
    zones = spark.createDataFrame([(1, "Africa/Cairo")], "user_id bigint, timezone string")
    row = downloads.unfinished_days(spark.createDataFrame(rows, schemas.PAYLOADS), zones).first()
    assert (row.day_end, row.complete_payload_id) == (T(2025, 4, 24, 22), None)


def sleeps(spark, *rows):
    empty = {name: None for name in schemas.SLEEP.fieldNames()}
    return spark.createDataFrame([tuple({**empty, **row}.values()) for row in rows], schemas.SLEEP)


def night(date, start, end, **others):
    return {"user_id": 1, "date": date, "mainSleep": True, "startTime": start, "endTime": end, **others}


def test_middle_of_sleep_at_weekends(spark):
    friday, saturday = D(2025, 7, 11), D(2025, 7, 12)
    early = night(friday, T(2025, 7, 10, 20), T(2025, 7, 10, 23, 0, 30))
    late = night(saturday, T(2025, 7, 11, 23), T(2025, 7, 12, 7))
    never = night(saturday, T(2025, 7, 12, 7), T(2025, 7, 12, 6))
    got = habits.weekend_shift(sleeps(spark, early, late, late, never)).first()
    assert (got.weekend_nights, got.work_nights, got.weekend_middle) == (1, 1, 3.0)
    assert got.work_middle == pytest.approx(-2.5 + 15 / 3600) and got["shift"] == pytest.approx(5.5 - 15 / 3600)


def test_zone_edges_belong_to_the_upper_zone_and_minutes_count_once(spark):
    zones = [(1, DAY, "low", 30, 90, 5, 1.0), (1, DAY, "high", 90, 220, 5, 1.0), (1, DAY, "low", 30, 90, 5, 1.0), (1, DAY, "none", None, 220, 0, 0.0)]
    samples = [
        (1, DAY, "23:59:00", 90), (1, DAY, "23:59:30", 89), (1, DAY, "23:59:30", 89), (1, DAY, "23:00:00", 89),
        (1, DAY, "24:00:00", 89), (1, DAY, "23:01:00", None), (1, D(2025, 7, 11), "23:02:00", 89),
    ]
    got = habits.zone_minutes_by_hour(
        spark.createDataFrame(samples, schemas.HEARTRATE), spark.createDataFrame(zones, schemas.HRZONES)
    )
    assert sorted(map(tuple, got.collect())) == [(1, "high", 23, 1, 1), (1, "low", 23, 2, 1)]


def test_equal_values_share_a_percentile(spark):
    month = D(2025, 7, 1)
    values = [1.5, 1.5, 1.25, 7.0]
    rows = [(user, month, "steps", value) for user, value in enumerate(values)] + [(9, month, "sleep", 1.0)]
    got = habits.with_percentiles(spark.createDataFrame(rows, "user_id bigint, month date, measure string, value double"))
    assert {(row.user_id, row.users, row.percentile) for row in got.collect()} == {
        (0, 4, 75.0), (1, 4, 75.0), (2, 4, 25.0), (3, 4, 100.0), (9, 1, 100.0),
    }


def test_correlation_needs_values_that_vary(spark):
    days = [D(2025, 7, d) for d in range(1, 5)]
    schema = "user_id bigint, date date, {} double"
    a = spark.createDataFrame([(1, day, float(n)) for n, day in enumerate(days)], schema.format("a"))
    b = spark.createDataFrame([(1, day, -2.0 * n) for n, day in enumerate(days[:3])], schema.format("b"))
    c = spark.createDataFrame([(1, day, 0.1) for day in days] + [(1, days[0], None)], schema.format("c"))
    got = habits.measure_correlations({("c",): c, ("a",): a, ("b",): b}).collect()
    assert {(row.measure_a, row.measure_b): (row.days, row.r and round(row.r, 9)) for row in got} == {
        ("a", "b"): (3, -1.0), ("a", "c"): (4, None), ("b", "c"): (3, None),
    }


def test_jobs_on_empty_tables(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
    for job in (jobs.weekend_sleep_shift, jobs.zone_minutes_by_hour, jobs.peer_percentiles, jobs.measure_correlations):
        assert job(spark, tables).isEmpty()


def forecast_rows(spark, nights, steps, start):
    nights = spark.createDataFrame(nights, "user_id bigint, date date, actual bigint")
    steps = spark.createDataFrame(steps, "user_id bigint, date date, value bigint")
    return forecast.forecast(nights, {"steps": steps}, start)


def test_forecast_learns_from_the_day_before_and_never_looks_ahead(spark):
    start, first = D(2025, 5, 1), D(2025, 1, 1)
    chance = random.Random(1)
    steps = [(user, first + dt.timedelta(n), chance.randrange(2000, 12000)) for user in (1, 2) for n in range(150)]
    nights = [(user, day + dt.timedelta(1), 20 * user + count // 500) for user, day, count in steps]
    nights.append((3, D(2025, 5, 2), 30))  # a user without training nights
    got = forecast_rows(spark, nights, steps, start)
    errors = forecast.forecast_errors(got).first()
    assert errors.model_error < 0.4 * errors.plain_error
    before = {(row.user_id, row.date): row.predicted for row in got.collect()}
    assert len(before) == sum(day >= start for _, day, _ in nights) and None not in before.values()

    night = D(2025, 5, 10)
    changed = forecast_rows(
        spark,
        [(user, day, value + 500 * (day >= night)) for user, day, value in nights],
        [(user, day, value * (1 + 9 * (day >= night))) for user, day, value in steps],
        start,
    )
    after = {(row.user_id, row.date): row.predicted for row in changed.where("date <= '2025-05-10'").collect()}
    assert after == pytest.approx({key: value for key, value in before.items() if key[1] <= night})


def test_no_forecast_without_training_nights(spark):
    got = forecast_rows(spark, [(1, D(2025, 5, 2), 30)], [], D(2025, 5, 1))
    assert got.columns == ["user_id", "date", "actual", "predicted", "plain"] and got.isEmpty()
