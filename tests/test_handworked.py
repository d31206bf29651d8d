"""Hand-worked cases, brute-force comparisons and plan checks on small built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pulseframe.functions import periods, temporal, units
from pulseframe.operators import activity as A
from pulseframe.operators import changes as M
from pulseframe.operators import labels as L
from pulseframe.operators import flatten as N
from pulseframe.operators import loading as LD
from pulseframe.operators.windows import centered_mean, share_of_day, stacked_bounds
from pulseframe.plans import reports
from pulseframe import schemas

D = dt.date
T = dt.datetime


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


# Moving averages -----------------------------------------------------------------


def brute_centered(values, half=3):
    out = []
    for i in range(len(values)):
        lo, hi = i - half, i + half
        if lo < 0 or hi >= len(values) or any(v is None for v in values[lo : hi + 1]):
            out.append(None)
        else:
            out.append(sum(values[lo : hi + 1]) / (2 * half + 1))
    return out


@pytest.mark.parametrize(
    "values,expected",
    [
        (list(range(1, 10)), [None, None, None, 4.0, 5.0, 6.0, None, None, None]),
        ([None, *range(2, 10)], [None, None, None, None, 5.0, 6.0, None, None, None]),
        (list(range(1, 7)), [None] * 6),
    ],
)
def test_centered_mean_cases(spark, values, expected):
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "user_id bigint, date date, x double")
    got = centered_mean(df, ["user_id"], "date", [F.col("x")], {"ma": "x"}).orderBy("date").collect()
    assert [r.ma for r in got] == expected


@pytest.mark.parametrize("bucket_rows", [4, 7, 4096])
def test_centered_mean_matches_brute_force_with_hot_days(spark, bucket_rows):
    rng = random.Random(7)
    rows = []
    for user in (1, 2, 3):
        day = D(2024, 1, 1)
        for _ in range(40 if user == 1 else 8):
            # Some days hold many rows (a day appended again and again), some none.
            for _ in range(rng.choice([1, 1, 2, 5])):
                rows.append((user, day, None if rng.random() < 0.05 else float(rng.randint(0, 50))))
            day += dt.timedelta(days=rng.choice([1, 1, 2]))
    df = spark.createDataFrame(rows, "user_id bigint, date date, x double")
    got = centered_mean(
        df, ["user_id"], "date", [F.col("x").asc_nulls_last()], {"ma": "x"}, bucket_rows=bucket_rows
    ).collect()
    expected = []
    for user in (1, 2, 3):
        ordered = sorted((r for r in rows if r[0] == user), key=lambda r: (r[1], r[2] is None, r[2] or 0))
        for r, ma in zip(ordered, brute_centered([r[2] for r in ordered])):
            expected.append((r[0], r[1], r[2], None if ma is None else round(ma, 9)))
    actual = [(r.user_id, r.date, r.x, None if r.ma is None else round(r.ma, 9)) for r in got]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_sleep_trend_hand_worked(spark):
    # One user; 5 January is missing and a nap is added, neither may change the averages.
    nights = [
        (D(2024, 1, 1), T(2023, 12, 31, 22, 30, 30), T(2024, 1, 1, 6, 30)),
        (D(2024, 1, 2), T(2024, 1, 1, 23, 0), T(2024, 1, 2, 7, 0)),
        (D(2024, 1, 3), T(2024, 1, 3, 0, 0), T(2024, 1, 3, 7, 30)),
        (D(2024, 1, 4), T(2024, 1, 4, 1, 15), T(2024, 1, 4, 8, 15)),
        (D(2024, 1, 6), T(2024, 1, 6, 7, 59), T(2024, 1, 6, 12, 0)),
        (D(2024, 1, 7), T(2024, 1, 7, 8, 0), T(2024, 1, 7, 14, 0)),
        (D(2024, 1, 8), T(2024, 1, 7, 23, 45), T(2024, 1, 8, 6, 45)),
        (D(2024, 1, 9), T(2024, 1, 8, 22, 0), T(2024, 1, 9, 6, 0)),
        (D(2024, 1, 10), T(2024, 1, 10, 0, 30), T(2024, 1, 10, 8, 0)),
    ]
    rows = [(7, d, True, s, e, 1, 1, 1, 1, 1, 1, 90) for d, s, e in nights]
    rows.append((7, D(2024, 1, 6), False, T(2024, 1, 6, 14, 0), T(2024, 1, 6, 14, 30), 1, 1, 1, 1, 1, 1, 90))
    sleep = spark.createDataFrame(rows, schemas.SLEEP)
    got = reports.sleep_timing(sleep).orderBy("date").collect()
    expected = [
        (22.5, 6.5, None, None),
        (23.0, 7.0, None, None),
        (24.0, 7.5, None, None),
        (25.25, 8.25, 22.640476, 8.857143),
        (31.983333, 12.0, 22.569048, 8.785714),
        (8.0, 14.0, 22.783333, 8.928571),
        (23.75, 6.75, None, None),
        (22.0, 6.0, None, None),
        (24.5, 8.0, None, None),
    ]
    assert len(got) == 9
    for r, (st, et, mst, met) in zip(got, expected):
        assert approx(r.st, st) and approx(r.et, et) and approx(r.mst, mst) and approx(r.met, met)
    assert got[0].year == 2023


# Shares, stacking, order and fits ------------------------------------------------------


def test_share_of_day(spark):
    rows = [(1, D(2024, 1, 1), n, v) for n, v in [("S", 700.0), ("F", 60.0), ("V", 40.0)]]
    rows += [(1, D(2024, 1, 2), n, v) for n, v in [("S", 700.0), ("F", None), ("V", 40.0)]]
    rows += [(1, D(2024, 1, 3), n, v) for n, v in [("S", 0.0), ("F", 0.0), ("V", 0.0)]]
    df = spark.createDataFrame(rows, "user_id bigint, date date, name string, value double")
    got = {(r.date.day, r.name): r.prop for r in share_of_day(df, ["user_id", "date"], "value").collect()}
    assert approx(got[(1, "S")], 0.875) and approx(got[(1, "F")], 0.075) and approx(got[(1, "V")], 0.05)
    assert all(got[(d, n)] is None for d in (2, 3) for n in "SFV")


def test_stacked_bounds_match_running_sum_with_copies(spark):
    rows = [
        (1, D(2024, 1, 1), 1, "Very Active", 0.2),
        (1, D(2024, 1, 1), 2, "Fairly Active", 0.1),
        # A day appended three times, one copy with other values.
        *[(1, D(2024, 1, 2), 1, "Very Active", 0.3)] * 2,
        (1, D(2024, 1, 2), 1, "Very Active", 0.25),
        *[(1, D(2024, 1, 2), 2, "Fairly Active", 0.05)] * 3,
        (1, D(2024, 1, 3), 1, "Very Active", None),
        (1, D(2024, 1, 3), 2, "Fairly Active", None),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, date date, level_rank int, Activity string, prop double")
    got = sorted(
        (r.date.day, r.Activity, r.prop, None if r.lower is None else round(r.lower, 9),
         None if r.upper is None else round(r.upper, 9))
        for r in stacked_bounds(df, ["user_id", "date"], "level_rank", "Activity").collect()
    )
    expected = []
    for day in (1, 2, 3):
        ordered = sorted((r for r in rows if r[1].day == day), key=lambda r: (r[2], r[4] is None, r[4] or 0))
        acc = 0.0
        for r in ordered:
            if r[4] is None:
                expected.append((day, r[3], None, None, None))
            else:
                expected.append((day, r[3], r[4], round(acc, 9), round(acc + r[4], 9)))
                acc += r[4]
    assert got == sorted(expected)


def test_median_order_ties_and_empty_level(spark):
    rows = [(1, "Sedentary", 10.0), (1, "Sedentary", 20.0), (1, "Fairly Active", 15.0), (1, "Very Active", None)]
    df = spark.createDataFrame(rows, "user_id bigint, Activity string, value double")
    got = {r.Activity: (r.median_value, r.level_rank) for r in A.median_level_order(df).collect()}
    assert got == {"Fairly Active": (15.0, 1), "Sedentary": (15.0, 2), "Very Active": (None, 3)}


def test_linear_fit_example_and_constant_x(spark):
    rows = [(1, 1000, 10), (1, 2000, 14), (1, 3000, 15), (1, None, 3), (2, 500, 1), (2, 500, 4)]
    df = spark.createDataFrame(rows, "user_id bigint, steps bigint, restlessDuration bigint")
    got = {r.user_id: r for r in A.linear_fit(df, ["user_id"], "restlessDuration", "steps").collect()}
    assert got[1].n == 3 and approx(got[1].slope, 0.0025) and approx(got[1].intercept, 8.0)
    assert got[2].n == 2 and got[2].slope is None and got[2].intercept is None


def test_quality_nights_bounds(spark):
    rows = [(1, D(2024, 1, 1 + i), e, float(w), True) for i, (e, w) in enumerate([(50, 0), (50, 1), (51, 0), (51, 1)])]
    df = spark.createDataFrame(rows, "user_id bigint, date date, efficiency bigint, water double, mainSleep boolean")
    kept = [(r.efficiency, r.water) for r in reports.quality_nights(df).collect()]
    assert kept == [(51, 1.0)]


# Scalar functions ---------------------------------------------------------------------


def test_clock_labels_and_wrap(spark):
    df = spark.createDataFrame([(22.0,), (24.0,), (26.5,)], "h double")
    assert [r.l for r in df.select(temporal.clock_label(F.col("h")).alias("l")).collect()] == ["22:00", "0:00", "2:00"]
    ts = spark.createDataFrame([(T(2024, 1, 1, 7, 59, 59),), (T(2024, 1, 1, 8, 0),)], "t timestamp_ntz")
    got = [r.w for r in ts.select(temporal.wrapped_bedtime(F.col("t")).alias("w")).collect()]
    assert approx(got[0], 31.983333) and got[1] == 8.0


def test_date_text_parsing(spark):
    df = spark.createDataFrame([("2025-3-7",), ("2025-03-07",), ("2025",), ("garbage",), (None,)], "t string")
    got = [r.d for r in df.select(temporal.parse_date_text(F.col("t")).alias("d")).collect()]
    assert got == [D(2025, 3, 7), D(2025, 3, 7), None, None, None]


def test_period_bounds():
    assert periods.period_bounds("2024-02-29", "1d") == (D(2024, 2, 29), D(2024, 2, 29))
    assert periods.period_bounds("2024-03-02", "1w") == (D(2024, 2, 25), D(2024, 3, 2))
    # A month back from 31 May is 30 April, a year back from 29 February is 28 February.
    assert periods.period_bounds("2025-05-31", "1m") == (D(2025, 5, 1), D(2025, 5, 31))
    assert periods.period_bounds("2024-02-29", "1y") == (D(2023, 3, 1), D(2024, 2, 29))
    assert periods.period_bounds("2025-08-31", "30d") == (D(2025, 8, 2), D(2025, 8, 31))
    assert periods.period_bounds("2025-08-31", "max") == (None, D(2025, 8, 31))
    with pytest.raises(ValueError):
        periods.period_bounds("2025-05-31", "2q")
    with pytest.raises(TypeError):
        periods.request_bounds("2025-01-10", period="7d", end_date="2025-02-10")
    with pytest.raises(TypeError):
        periods.request_bounds("2025-01-10")
    assert periods.request_bounds("2025-01-10", end_date="2025-02-10") == (D(2025, 1, 10), D(2025, 2, 10))
    assert periods.request_bounds("2025-02-10", end_date="2025-01-10") == (D(2025, 2, 10), D(2025, 1, 10))
    assert periods.body_log_bounds("2024-01-05") == (D(2024, 1, 5), D(2024, 1, 5))
    assert periods.default_load_window("2024-01-31") == (D(2024, 1, 23), D(2024, 1, 30))


def test_time_of_day_bounds():
    from pulseframe.operators.series import time_of_day_bounds

    assert time_of_day_bounds("8:05", "21:30") == (485, 1290)
    assert time_of_day_bounds("22:00", "00:00") == (1320, 1439)
    assert time_of_day_bounds(None, None) is None and time_of_day_bounds("", "") is None
    with pytest.raises(TypeError):
        time_of_day_bounds("08:05", None)
    with pytest.raises(TypeError):
        time_of_day_bounds("", "21:30")


def test_unit_conversion(spark):
    df = spark.createDataFrame([(1.0, "us"), (1.0, "metric"), (1.0, "imperial"), (None, "us")], "a double, u string")
    got = [r.m for r in df.select(units.to_metric(F.col("a"), F.col("u"), F.lit(units.POUND_KG)).alias("m")).collect()]
    assert got == [0.45359237, 1.0, None, None]
    assert units.US_FLUID_OUNCE_ML == 29.5735295625 and units.MILE_KM == 1.609344


def test_date_spine(spark):
    df = spark.createDataFrame([(D(2024, 2, 28), D(2024, 3, 1)), (D(2024, 3, 1), D(2024, 2, 28))], "a date, b date")
    got = [r.s for r in df.select(LD.date_spine(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got == [[D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 1)], []]


# Changes ---------------------------------------------------------------------------


def test_current_goals_null_never_overwrites(spark):
    rows = [
        (1, "activities_daily", 1, {"steps": "8000", "floors": "10"}),
        (1, "activities_daily", 2, {"steps": "0", "floors": None}),
        (1, "body_weight", 3, {"weight": "80"}),  # refused: no start date or weight
        (1, "food", 4, {"personalized": "true"}),  # refused: neither calories nor intensity
        (1, "food", 5, {}),  # a read
    ]
    df = spark.createDataFrame(rows, schemas.GOAL_UPDATES)
    got = {(r.kind, r.field): (r.value, r.seq) for r in M.current_goals(df).collect()}
    assert got == {("activities_daily", "steps"): ("0", 2), ("activities_daily", "floors"): ("10", 1)}
    reasons = {r.seq: r.reason for r in M.invalid_goal_updates(df).collect()}
    assert reasons == {3: "weight_needs_start", 4: "food_needs_calories_or_intensity"}


def test_merge_latest_any_order_equals_whole(spark):
    rows = [(1, "water", s, {"target": str(s * 100)}) for s in range(1, 9)]
    df = spark.createDataFrame(rows, schemas.GOAL_UPDATES)
    whole = {tuple(r) for r in M.current_goals(df).collect()}
    current = spark.createDataFrame([], "user_id bigint, kind string, field string, value string, seq bigint")
    for batch in ([7, 2], [8, 1, 3], [5, 4, 6]):
        part = df.where(F.col("seq").isin(batch))
        current = M.merge_latest(current, M.goal_field_changes(part))
    assert {tuple(r) for r in current.collect()} == whole


def test_log_snapshot_first_submission_and_deletes(spark):
    rows = [
        (1, "activities", 10, D(2024, 1, 2), T(2024, 1, 2, 9), 5, 30.0),
        (1, "activities", 10, None, T(2024, 1, 1, 9), 5, 45.0),  # earlier resubmission wins
        (1, "body_weight", 11, None, None, None, 80.0),  # no date, no time: as_of
        (1, "foods_log", 12, None, T(2024, 1, 3, 23, 30), 7, 1.0),
    ]
    logs = spark.createDataFrame(rows, schemas.LOGS)
    snap = {r.log_id: r for r in M.log_snapshot(logs, D(2024, 1, 31)).collect()}
    assert snap[10].amount == 45.0 and snap[10].date == D(2024, 1, 1)
    assert snap[11].date == D(2024, 1, 31) and snap[12].date == D(2024, 1, 3)
    deletes = spark.createDataFrame(
        [(1, "body_weight", 11), (1, "foods_log", 12), (1, "foods_log", 12), (1, "activities", 99)],
        schemas.LOG_DELETES,
    )
    left = {r.log_id for r in M.apply_deletes(M.log_snapshot(logs, D(2024, 1, 31)), deletes).collect()}
    assert left == {10, 11}


def test_memberships_last_action_wins(spark):
    rows = [
        (1, "foods", 5, 1, "add"),
        (1, "foods", 5, 2, "remove"),
        (1, "foods", 6, 3, "add"),
        (1, "foods", 6, 3, "add"),
        (1, "friends", 2, 4, "accept"),
        (1, "friends", 3, 5, "accept"),
        (1, "friends", 3, 6, "reject"),
    ]
    df = spark.createDataFrame(rows, schemas.MEMBERSHIP_CHANGES)
    got = {(r.resource, r.item_id, r.last_seq) for r in M.current_memberships(df).collect()}
    assert got == {("foods", 6, 3), ("friends", 2, 4)}


# Payloads ----------------------------------------------------------------------------

# Invented response bodies, made up for these tests.
GOOD_SLEEP = (
    '{"sleep": [{"dateOfSleep": "2025-3-7", "isMainSleep": true, "startTime": "2025-03-06T23:00:30.000", '
    '"endTime": "2025-03-07T06:00:00.000", "minutesAsleep": 400, "minutesAwake": 20, "awakeCount": 2, '
    '"restlessCount": 5, "restlessDuration": 9, "timeInBed": 420, "efficiency": null, "logId": 1}]}'
)
PAYLOAD_CASES = [
    (1, "sleep", 200, GOOD_SLEEP, "ok"),
    (2, "sleep", 200, '{"sleep": []}', "ok"),
    (3, "sleep", 200, '{"sleep": [{"dateOfSleep": "2025-03-07"}]}', "schema_violation"),
    (4, "heart_intraday", 200, '{"activities-heart-intraday": {"dataset": "unavailable"}}', "schema_violation"),
    (5, "heart_intraday", 200, '{"activities-heart-intraday": {"dataset": [{"time": "00:00:00", "value": 61}, '
     '{"time": "00:01:00"}]}}', "ok"),
    (6, "heart_intraday", 200, '{"activities-heart-intraday": {"dataset": [{"time": "00:00:00"', "bad_response"),
    (7, "foods_log_water", 200, '{"summary": {"water": null}}', "ok"),
    (8, "foods_log_water", 200, '{"summary": {}}', "schema_violation"),
    (9, "activities", 200, '{"summary": {}}', "ok"),
    (10, "activities", 200, '{"activities": []}', "schema_violation"),
    (11, "activities", 200, "[1, 2]", "bad_response"),
    (12, "activities", 204, "", "bad_response"),
    (13, "activities", 202, None, "accepted"),
    (14, "activities", 429, "{'errors': [{'errorType': 'system', 'message': 'Too Many Requests'}]}", "rate_limited"),
    (15, "sleep", 401, '{"errors": [{"errorType": "expired_token", "message": "Zugriff verweigert"}, '
     '{"errorType": "system"}]}', "unauthorized"),
    (16, "sleep", 499, '{"success": false}', "bad_request"),
    (17, "sleep", 503, "<html>503</html>", "server_error"),
    (18, "foods_log_water", 200, "{'summary': {'water': 5}}", "bad_response"),
]


@pytest.fixture()
def payloads(spark):
    rows = [
        (pid, 100, res, D(2025, 3, 7), T(2025, 3, 8, 1, pid), status, None, body)
        for pid, res, status, body, _ in PAYLOAD_CASES
    ]
    # A file that landed twice: identical copy of payload 1.
    rows.append(rows[0])
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def test_payload_labels(payloads):
    got = {r.payload_id: r.label for r in L.payload_status_labels(payloads).collect()}
    assert got == {pid: lab for pid, _, _, _, lab in PAYLOAD_CASES}


def test_flatteners(payloads):
    sleep = N.flatten_sleep(payloads).collect()
    assert len(sleep) == 1 and sleep[0].date == D(2025, 3, 7) and sleep[0].efficiency is None
    assert sleep[0].startTime == T(2025, 3, 6, 23, 0, 30)
    heart = sorted((r.time, r.hr) for r in N.flatten_heartrate(payloads).collect())
    assert heart == [("00:00:00", 61), ("00:01:00", None)]
    assert [r.water for r in N.extract_water(payloads).collect()] == [None]
    activity = N.extract_activity(payloads).collect()
    assert len(activity) == 1 and all(activity[0][m] is None for m in N.ACTIVITY_MEASURES)
    assert N.flatten_hrzones(payloads).count() == 0


def test_error_messages(payloads):
    got = {r.payload_id: r for r in L.error_messages(payloads).collect()}
    # Payload 15 has an element without a message: a 401 falls back to the raw body.
    assert got[15].error_type == "expired_token" and got[15].n_errors == 2
    assert got[15].message.startswith('{"errors"')
    assert got[14].n_errors is None and got[14].message is None and got[16].message is None


# Loading ----------------------------------------------------------------------------


def test_backfill_rerun_adds_nothing_and_skips_stored_days(spark, tmp_path):
    from pulseframe.plans.loading import backfill
    from pulseframe.sources.tables import DailyTable

    # Invented sleep responses, made up for this test.
    def body(day, start_hour):
        return (
            '{"sleep": [{"dateOfSleep": "%s", "isMainSleep": true, "startTime": "%sT%02d:00:00.000", '
            '"endTime": "%sT07:00:00.000", "minutesAsleep": 1, "minutesAwake": 1, "awakeCount": 1, '
            '"restlessCount": 1, "restlessDuration": 1, "timeInBed": 1, "efficiency": 90}]}'
        ) % (day, day, start_hour, day)

    rows = [
        (1, 7, "sleep", D(2025, 1, 2), T(2025, 1, 3), 200, None, '{"sleep": []}'),  # empty: stays missing
        (2, 7, "sleep", D(2025, 1, 2), T(2025, 1, 4), 200, None, body("2025-01-02", 1)),  # loaded later
        (3, 7, "sleep", D(2025, 1, 2), T(2025, 1, 5), 200, None, body("2025-01-02", 2)),  # later: loses
        (4, 7, "sleep", D(2025, 1, 1), T(2025, 1, 2), 200, None, body("2025-01-01", 3)),  # day stored: skipped
        (5, 8, "sleep", D(2025, 1, 1), T(2025, 1, 2), 200, None, body("2025-01-01", 4)),  # other user: added
    ]
    payloads = spark.createDataFrame(rows, schemas.PAYLOADS)
    stored = spark.createDataFrame(
        [(7, D(2025, 1, 1), True, T(2024, 12, 31, 23), T(2025, 1, 1, 7), 1, 1, 1, 1, 1, 1, 90)], schemas.SLEEP
    )
    base = str(tmp_path / "base")
    stored.write.parquet(base)
    table = DailyTable("sleep", str(tmp_path / "sleep"), (base,))
    common = dict(start=D(2025, 1, 1), as_of=D(2025, 1, 10))
    first = backfill(spark, payloads, {"sleep": table}, run_folder=str(tmp_path / "run1"), **common).collect()
    assert sorted((r.user_id, r.date, r.payload_id, r.rows_added) for r in first) == [
        (7, D(2025, 1, 2), 2, 1),
        (8, D(2025, 1, 1), 5, 1),
    ]
    again = backfill(spark, payloads, {"sleep": table}, run_folder=str(tmp_path / "run2"), **common).collect()
    assert again == []
    assert table.read(spark).count() == 3
    # Every appended user-day sits in a single file.
    files = table.read(spark).select("user_id", "date", F.input_file_name().alias("f")).distinct()
    assert files.groupBy("user_id", "date").count().where("count > 1").count() == 0


# Plans -------------------------------------------------------------------------------


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_report_plans(spark, sf_small):
    from pulseframe.plans import goals, loading, logbook, series

    for job in (
        reports.sleep_trend,
        reports.activity_mix,
        reports.stacked_activity_share,
        series.heartrate_resample_15min,
        loading.flatten_heartrate,
        loading.retry_worklist,
        logbook.recent_items,
        goals.friends_leaderboard,
    ):
        plan = _plan(job(spark, sf_small))
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, (job.__name__, node)


def test_date_bounds_reach_the_scan(spark, sf_small):
    from pulseframe.plans import series

    plan = _plan(series.daily_steps_series(spark, sf_small))
    pushed = plan[plan.index("PushedFilters"):].split("]", 1)[0]
    assert "GreaterThanOrEqual(date,2025-08-02)" in pushed and "LessThanOrEqual(date,2025-08-31)" in pushed


def test_sleep_head_rows_order(spark, sf_small):
    rows = reports.sleep_head_rows(spark, sf_small).collect()
    keys = [(r.date, r.user_id, r.startTime) for r in rows]
    assert len(rows) == 6 and keys == sorted(keys)


def test_appended_table_prunes_months(spark, tmp_path):
    from pulseframe.sources.tables import DailyTable

    table = DailyTable("water", str(tmp_path / "water"))
    rows = [(1, D(2025, m, 15), float(m)) for m in range(1, 13)]
    table.append(spark.createDataFrame(rows, schemas.WATER))
    df = table.read(spark, D(2025, 6, 1), D(2025, 7, 31))
    plan = _plan(df)
    assert "PartitionFilters" in plan and "month" in plan[plan.index("PartitionFilters"):]
    assert sorted(r.water for r in df.collect()) == [6.0, 7.0]
    assert table.read(spark).count() == 12
