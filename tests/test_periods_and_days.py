"""Hand-worked cases of wear periods, sleeping heart rate, streaks, documents and corrections, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pulseframe import schemas
from pulseframe.functions.periods import request_bounds
from pulseframe.operators import wear
from pulseframe.operators.corrections import day_bags
from pulseframe.plans import corrections, goals, intraday, loading, logbook, series

D, T = dt.date, dt.datetime


def samples(spark, *rows):
    return spark.createDataFrame([(u, D.fromisoformat(d), t, hr) for u, d, t, hr in rows], schemas.HEARTRATE)


def test_periods_run_across_midnight_months_and_whole_days(spark):
    rows = [(1, "2025-01-30", "23:50:00", 60), (1, "2025-01-31", "00:05:00", 61)]
    # Worn all of 31 January and over the end of the month.
    rows += [(1, "2025-01-31", f"{h:02}:{m:02}:00", 60) for h in range(24) for m in (5, 20, 35, 50)]
    rows += [(1, "2025-02-01", "00:05:00", 60), (1, "2025-02-01", "00:20:01", 60), (1, "2025-02-01", "00:20:01", 99)]
    rows += [(1, "2025-02-01", "12:00:00", None), (1, "2025-02-01", "24:00:00", 60), (1, "2025-02-01", None, 60), (2, "2025-02-01", "00:00:00", 70)]
    got = sorted(map(tuple, wear.wear_periods(samples(spark, *rows)).collect()))
    assert got == [
        (1, T(2025, 1, 30, 23, 50), T(2025, 2, 1, 0, 5), 98),
        (1, T(2025, 2, 1, 0, 20, 1), T(2025, 2, 1, 0, 20, 1), 1),
        (2, T(2025, 2, 1), T(2025, 2, 1), 1),
    ]


def test_repeated_moments_count_once_whoever_wore_it(spark):
    rows = [(user, "2025-03-30", f"02:{m}", hr) for user in (1, None) for m in ("00:00", "00:59", "01:59", "14:59", "29:59", "45:00") for hr in (60, 60, 61)]
    got = {tuple(row) for row in wear.wear_periods(samples(spark, *rows).repartition(5)).collect()}
    assert got == {
        (user, *period)
        for user in (1, None)
        for period in [(T(2025, 3, 30, 2), T(2025, 3, 30, 2, 29, 59), 5), (T(2025, 3, 30, 2, 45), T(2025, 3, 30, 2, 45), 1)]
    }
    assert wear.wear_periods(samples(spark, (1, "2025-03-30", "2:00", 60), (1, "2025-03-30", "02:00:00", None))).isEmpty()


def test_samples_are_summed_up_before_they_are_moved(spark, sf_small):
    plan = intraday.wear_periods(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any(" at#" in line for line in moved)


def test_heart_rate_between_falling_asleep_and_waking(spark):
    def night(start, end, main=True):
        return (1, D(2025, 3, 2), main, start, end, *[None] * 7)

    sleep = [night(T(2025, 3, 1, 23, 10), T(2025, 3, 2, 1, 0))] * 2
    sleep += [night(T(2025, 3, 2, 0, 59), None), night(T(2025, 3, 2, 3), T(2025, 3, 2, 2)), night(T(2025, 3, 2, 0), T(2025, 3, 2, 9), False)]
    heart = samples(
        spark,
        (1, "2025-03-01", "23:09:59", 1), (1, "2025-03-01", "23:10:00", 50), (1, "2025-03-02", "00:30:00", 70),
        (1, "2025-03-02", "00:30:00", 70), (1, "2025-03-02", "01:00:00", 1), (1, "2025-03-02", "00:31:00", None), (2, "2025-03-02", "00:30:00", 1),
    )
    tables = {"sleep": spark.createDataFrame(sleep, schemas.SLEEP), "heartrate": heart}
    got = sorted(tuple(row)[4:] for row in intraday.sleeping_heart_rate(spark, tables).collect())
    assert got[2:] == [(3, 190 / 3, 50)] * 2 and got[:2] == [(0, None, None)] * 2


def test_samples_meet_sleeps_by_user_and_hour(spark, sf_small):
    plan = intraday.sleeping_heart_rate(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert joins and all("hour#" in line for line in joins)


def test_streaks(spark):
    steps = [("2024-12-30", 9), ("2024-12-31", 10), ("2025-01-01", 12), ("2025-01-01", None), ("2025-01-02", None), ("2025-01-03", 10), ("2025-01-05", 11)]
    activity = spark.createDataFrame([(1, D.fromisoformat(d), *[None] * 9, s) for d, s in steps], schemas.BASICACTIVITY)
    updates = spark.createDataFrame([(1, "activities_daily", 1, {"steps": "10"})], schemas.GOAL_UPDATES)
    got = goals.step_goal_streaks(spark, {"basicactivity": activity, "goal_updates": updates}).collect()
    assert sorted(map(tuple, got)) == [
        (1, D(2024, 12, 31), D(2025, 1, 1), 2), (1, D(2025, 1, 3), D(2025, 1, 3), 1), (1, D(2025, 1, 5), D(2025, 1, 5), 1),
    ]


def test_weight_progress(spark):
    def goal(user, seq, start, first, wanted):
        return (user, "body_weight", seq, {"startDate": start, "startWeight": first, "weight": wanted})

    updates = [goal(1, 1, "2025-3-7", "80", "70"), goal(2, 2, "2025-01-01", "60", "60"), goal(3, 3, "soon", "60", "50"), goal(4, 4, "2025-01-01", "NaN", "50"), goal(5, 5, "2025-01-01", "50", "60")]
    logs = [
        (1, "body_weight", 1, D(2025, 3, 6), None, None, 60.0), (1, "body_weight", 2, D(2025, 3, 9), None, None, 76.0),
        (1, "body_weight", 3, D(2025, 3, 9), T(2025, 3, 9, 8), None, 75.0), (1, "body_weight", 4, D(2025, 3, 10), None, None, None),
        (2, "body_weight", 5, D(2025, 3, 9), None, None, 59.0),
    ]
    tables = {
        "goal_updates": spark.createDataFrame(updates, schemas.GOAL_UPDATES),
        "logs": spark.createDataFrame(logs, schemas.LOGS),
        "log_deletes": spark.createDataFrame([], schemas.LOG_DELETES),
    }
    got = {row.user_id: (row.latest_weight, row.progress) for row in logbook.weight_goal_progress(spark, tables).collect()}
    assert got == {1: (75.0, 0.5), 2: (59.0, None), 5: (None, None)}


def test_documents_of_one_user_are_that_users_rows(spark, sf_mid, tmp_path):
    everyone = [tuple(row) for row in loading.sleep_documents(spark, sf_mid).collect()]
    user = everyone[0][0]
    only = [tuple(row) for row in loading.sleep_documents(spark, sf_mid, users=[user]).collect()]
    assert sorted(only) == sorted(row for row in everyone if row[0] == user) and len(only) < len(everyone)

    good, bad = '{"sleep": []}', '{"sleep": '
    rows = [(i, 1, "sleep", D(2025, 6, 1), T(2025, 6, day), 200, None, body) for i, day, body in [(1, 2, good), (3, 3, good), (2, 3, good), (4, 4, bad)]]
    spark.createDataFrame(rows + rows, schemas.PAYLOADS).write.parquet(f"{tmp_path}/payloads.parquet")
    (row,) = loading.sleep_documents(spark, str(tmp_path)).collect()
    assert (row.payload_id, row.body) == (3, good)


def test_series_of_a_period(spark, sf_small):
    start, end = request_bounds(D(2025, 8, 31), "7d")
    week = series.resource_time_series(spark, sf_small, D(2025, 8, 31), period="7d")
    whole = series.resource_time_series(spark, sf_small)
    assert sorted(map(tuple, week.collect())) == sorted(tuple(row) for row in whole.collect() if start <= row.date <= end)


def test_contradicted_days_are_replaced_whole_and_once(spark, tmp_path):
    def response(payload, day, fetched, *values):
        # Invented heart-rate responses, made up for this test.
        data = ", ".join(f'{{"time": "{time}", "value": {hr}}}' for time, hr in values)
        return (payload, 1, "heart_intraday", D(2025, 6, day), T(2025, 6, fetched), 200, None, f'{{"activities-heart-intraday": {{"dataset": [{data}]}}}}')

    a, b, none = ("08:00:00", 60), ("08:01:00", 61), ("08:02:00", "null")
    payloads = spark.createDataFrame(
        [
            response(1, 1, 2, a), response(2, 1, 3, a, b), response(3, 2, 3, b, none, a), response(4, 3, 4, a),
            response(5, 4, 5, a), response(6, 5, 6), response(7, 6, 7, a), response(8, 1, 1, none),
        ],
        schemas.PAYLOADS,
    )
    stored = samples(
        spark,
        (1, "2025-06-01", *a),  # more samples came later
        (1, "2025-06-02", *a), (1, "2025-06-02", *b), (1, "2025-06-02", "08:02:00", None),  # equal in another order
        (1, "2025-06-03", *a), (1, "2025-06-03", *a),  # stored twice
        (1, "2025-06-05", *a),  # the newer response is empty
        (1, "2025-06-06", "08:00:00", None), (2, "2025-06-01", *a),
    )
    window = {"start": D(2025, 1, 1), "end": D(2025, 12, 31)}
    tables, report = corrections.correct_tables(spark, payloads, {"heartrate": stored}, f"{tmp_path}/first", **window)
    assert sorted(tuple(row)[2:] for row in report.collect()) == [
        (D(2025, 6, 1), 2, 1, 2), (D(2025, 6, 3), 4, 2, 1), (D(2025, 6, 6), 7, 1, 1),
    ]
    days = sorted((row.user_id, row.date.day, row.time, row.hr or 0) for row in tables["heartrate"].collect())
    assert days == [
        (1, 1, *a), (1, 1, *b), (1, 2, *a), (1, 2, *b), (1, 2, "08:02:00", 0), (1, 3, *a), (1, 5, *a), (1, 6, *a), (2, 1, *a),
    ]
    assert corrections.correct_tables(spark, payloads, tables, f"{tmp_path}/second", **window)[1].isEmpty()


def test_days_compare_by_how_often_each_row_occurs(spark):
    a, b = ("08:00:00", 60), ("08:01:00", 61)
    days = [[a, a, b], [b, a, a], [a, b, b], [a, b], [("08:00:00", 61), ("08:01:00", 60), a], [("08:00:00", None), (None, 60), a], [(None, None), ("08:00:00", 60), a]]
    rows = [(None if day == 1 else 1, f"2025-06-0{day + 1}", *row) for day, held in enumerate(days) for row in held]
    table = spark.createDataFrame([(u, D.fromisoformat(d), t, hr) for u, d, t, hr in rows], schemas.HEARTRATE)
    bags = [(row.n, tuple(row.bag)) for row in day_bags(table.repartition(4)).orderBy("date").collect()]
    assert [n for n, _ in bags] == [3, 3, 3, 2, 3, 3, 3]
    assert bags[0] == bags[1] and len(set(bags)) == len(days) - 1


def test_a_stored_table_is_read_once_to_compare_and_once_to_write(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(1, D(2025, 6, day), "08:00:00", 60) for day in range(1, 11)]
    stored = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), schemas.HEARTRATE)
    # An invented heart-rate response, made up for this test.
    body = '{"activities-heart-intraday": {"dataset": [{"time": "08:00:00", "value": 61}]}}'
    payloads = spark.createDataFrame([(1, 1, "heart_intraday", D(2025, 6, 1), T(2025, 6, 2), 200, None, body)], schemas.PAYLOADS)
    window = {"start": D(2025, 1, 1), "end": D(2025, 12, 31)}
    _, report = corrections.correct_tables(spark, payloads, {"heartrate": stored}, str(tmp_path), **window)
    assert report.count() == 1 and read.value == 2 * len(rows)
