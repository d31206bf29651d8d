"""Declared schemas of every table the library reads or writes.

Schemas are never inferred: an all-null or empty first file would otherwise fix a
wrong type for the whole table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Column types by the names used below.
_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
    "map<string,string>": MapType(StringType(), StringType()),
}


def _columns(spec: str) -> StructType:
    """A schema from ``name type, name type, ...`` with the type names above."""
    fields = []
    for column in spec.split(", "):
        name, type_name = column.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


PAYLOADS = _columns(
    "payload_id bigint, user_id bigint, resource string, date date, fetched_at timestamp, "
    "status int, retry_after int, body string"
)

HEARTRATE = _columns("user_id bigint, date date, time string, hr bigint")

SLEEP = _columns(
    "user_id bigint, date date, mainSleep boolean, startTime timestamp_ntz, endTime timestamp_ntz, "
    "minutesAsleep bigint, minutesAwake bigint, awakenings bigint, restlessCount bigint, "
    "restlessDuration bigint, timeInBed bigint, efficiency bigint"
)

WATER = _columns("user_id bigint, date date, water double")

BASICACTIVITY = _columns(
    "user_id bigint, date date, activityCalories bigint, caloriesBMR bigint, caloriesOut bigint, "
    "marginalCalories bigint, sedentaryMinutes bigint, lightlyActiveMinutes bigint, "
    "fairlyActiveMinutes bigint, veryActiveMinutes bigint, restingHeartRate bigint, steps bigint"
)

HRZONES = _columns(
    "user_id bigint, date date, name string, min bigint, max bigint, minutes bigint, caloriesOut double"
)

LOGS = _columns(
    "user_id bigint, resource string, log_id bigint, date date, ts timestamp_ntz, item_id bigint, "
    "amount double"
)

LOG_DELETES = _columns("user_id bigint, resource string, log_id bigint")

CATALOG = _columns("resource string, item_id bigint, name string, unit_id bigint")

GOAL_UPDATES = _columns(
    "user_id bigint, kind string, seq bigint, fields map<string,string>"
)

MEMBERSHIP_CHANGES = _columns(
    "user_id bigint, resource string, item_id bigint, seq bigint, action string"
)

SUBSCRIPTIONS = _columns(
    "subscriber_id string, subscription_id string, user_id bigint, collection string"
)

# The five daily tables the loader fills, by table name.
DAILY_TABLES: dict[str, StructType] = {
    "heartrate": HEARTRATE,
    "sleep": SLEEP,
    "water": WATER,
    "basicactivity": BASICACTIVITY,
    "hrzones": HRZONES,
}

TABLES: dict[str, StructType] = {
    "payloads": PAYLOADS,
    **DAILY_TABLES,
    "logs": LOGS,
    "log_deletes": LOG_DELETES,
    "catalog": CATALOG,
    "goal_updates": GOAL_UPDATES,
    "membership_changes": MEMBERSHIP_CHANGES,
    "subscriptions": SUBSCRIPTIONS,
}

# Report of a load: one row per (table, user, day) that was added.
LOAD_REPORT = _columns(
    "table_name string, user_id bigint, date date, payload_id bigint, rows_added bigint"
)

# List of the days that each daily table holds; ``payload_id`` is NULL for days stored before the first load.
STORED_DAYS = _columns("table_name string, user_id bigint, date date, rows bigint, payload_id bigint")

# Report of a correction: one row per stored day that was replaced.
CORRECTIONS = _columns(
    "table_name string, user_id bigint, date date, payload_id bigint, old_rows bigint, new_rows bigint"
)

# Winners staged by a load, per table: what the load report reads back.
STAGED_WINNERS = _columns("user_id bigint, date date, payload_id bigint, rows_added bigint")

DAY_KEY = ["user_id", "date"]
