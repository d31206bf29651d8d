"""Flatten good responses into the rows of the five daily tables.

A response is labelled from its strictly parsed body (see
:mod:`pulseframe.operators.labels`); only a response labelled ok is then read with
``from_json`` against the resource's schema, whose leaves are all text.  Leaves are
cast to their column types after ``inline`` (an absent key or explicit null gives
NULL).  Repeated copies of a payload are dropped on those compact arrays, never on
the raw body.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType

from pulseframe.functions import json as J
from pulseframe.functions.temporal import parse_date_text, parse_wall_clock
from pulseframe.operators.labels import HEART_DATASET, parse_payloads

# Measures of the daily activity summary, in table order.
ACTIVITY_MEASURES = [
    "activityCalories",
    "caloriesBMR",
    "caloriesOut",
    "marginalCalories",
    "sedentaryMinutes",
    "lightlyActiveMinutes",
    "fairlyActiveMinutes",
    "veryActiveMinutes",
    "restingHeartRate",
    "steps",
]

# Integer fields of a sleep episode: (table column, JSON key).
SLEEP_COUNTS = [
    ("minutesAsleep", "minutesAsleep"),
    ("minutesAwake", "minutesAwake"),
    ("awakenings", "awakeCount"),
    ("restlessCount", "restlessCount"),
    ("restlessDuration", "restlessDuration"),
    ("timeInBed", "timeInBed"),
    ("efficiency", "efficiency"),
]

SLEEP_KEYS = ["dateOfSleep", "isMainSleep", "startTime", "endTime", *[key for _, key in SLEEP_COUNTS]]
ZONE_KEYS = ["name", "min", "max", "minutes", "caloriesOut"]


def _text_struct(keys: list[str]) -> StructType:
    return StructType([StructField(k, StringType()) for k in keys])


def as_bigint(text: Column) -> Column:
    """Text of a JSON number as an integer; 61.0 and 6.1e1 are 61."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("decimal(38,6)").try_cast("bigint"))


@dataclass(frozen=True)
class Target:
    """How one daily table is filled from one resource's responses.

    ``schema`` reads the body with text leaves; ``rows`` picks the array of raw row
    structs out of the parsed body; ``columns`` types the raw fields of a row, given
    how to reach them.  ``dated_rows`` is true when each row carries its own date (sleep),
    else rows take the requested date.  ``numbers`` names the integer fields of rows so many that
    a load keeps them in the body's text until it writes them (see :func:`pack_rows`);
    ``path`` is where the parsed body holds these rows.
    """

    table: str
    resource: str
    schema: StructType
    rows: Callable[[Column], Column]
    columns: Callable[[Callable[[str], Column]], list[Column]]
    dated_rows: bool = False
    numbers: tuple[str, ...] = ()
    path: str = ""


TARGETS: dict[str, Target] = {
    "heartrate": Target(
        "heartrate",
        "heart_intraday",
        StructType([
            StructField(
                "activities-heart-intraday",
                StructType([StructField("dataset", ArrayType(_text_struct(["time", "value"])))]),
            )
        ]),
        lambda body: body["activities-heart-intraday"]["dataset"],
        lambda field: [field("time"), as_bigint(field("value")).alias("hr")],
        numbers=("value",),
        path=HEART_DATASET,
    ),
    "sleep": Target(
        "sleep",
        "sleep",
        StructType([StructField("sleep", ArrayType(_text_struct(SLEEP_KEYS)))]),
        lambda body: body["sleep"],
        lambda field: [
            parse_date_text(field("dateOfSleep")).alias("date"),
            field("isMainSleep").try_cast("boolean").alias("mainSleep"),
            parse_wall_clock(field("startTime")).alias("startTime"),
            parse_wall_clock(field("endTime")).alias("endTime"),
            *[as_bigint(field(key)).alias(col) for col, key in SLEEP_COUNTS],
        ],
        dated_rows=True,
    ),
    "water": Target(
        "water",
        "foods_log_water",
        StructType([StructField("summary", _text_struct(["water"]))]),
        lambda body: F.array(F.struct(body["summary"]["water"].alias("water"))),
        lambda field: [field("water").try_cast("double").alias("water")],
    ),
    "basicactivity": Target(
        "basicactivity",
        "activities",
        StructType([StructField("summary", _text_struct(ACTIVITY_MEASURES))]),
        lambda body: F.array(F.struct(*[body["summary"][m].alias(m) for m in ACTIVITY_MEASURES])),
        lambda field: [as_bigint(field(m)).alias(m) for m in ACTIVITY_MEASURES],
    ),
    "hrzones": Target(
        "hrzones",
        "activities",
        StructType([
            StructField("summary", StructType([StructField("heartRateZones", ArrayType(_text_struct(ZONE_KEYS)))]))
        ]),
        lambda body: body["summary"]["heartRateZones"],
        lambda field: [
            field("name"),
            as_bigint(field("min")).alias("min"),
            as_bigint(field("max")).alias("max"),
            as_bigint(field("minutes")).alias("minutes"),
            field("caloriesOut").try_cast("double").alias("caloriesOut"),
        ],
    ),
}


def _with_elements(schema: StructType, element: DataType) -> StructType:
    """``schema`` with the elements of its arrays read as ``element``."""
    fields = []
    for field in schema.fields:
        kind = field.dataType
        if isinstance(kind, StructType):
            kind = _with_elements(kind, element)
        elif isinstance(kind, ArrayType):
            kind = ArrayType(element)
        fields.append(StructField(field.name, kind))
    return StructType(fields)


def _element(schema: StructType) -> StructType | None:
    """The element of the first array in ``schema``."""
    for field in schema.fields:
        if isinstance(field.dataType, ArrayType):
            return field.dataType.elementType
        if isinstance(field.dataType, StructType) and (found := _element(field.dataType)):
            return found
    return None


def body_rows(body: Column, target: Target) -> Column:
    """The target's raw rows in a body.

    The body is read once, however many of its fields a row takes.
    ``from_json`` gives up on an array with one element that is no object.  Only then
    are the elements read one by one, such an element giving a row of NULLs.
    """
    rows = F.element_at(F.transform(F.array(F.from_json(body, target.schema)), target.rows), 1)
    element = _element(target.schema)
    if element is None:
        return rows
    texts = target.rows(F.from_json(body, _with_elements(target.schema, StringType())))
    return F.coalesce(rows, F.transform(texts, lambda text: F.from_json(text, element)))


def pack_rows(doc: Column, body: Column, target: Target) -> Column:
    """The number ``n`` of the target's rows in a body, and the ``body`` that still holds them.

    Text is far cheaper to store and move than an array of as many rows.  They are counted in
    ``doc``, the strictly parsed body, so the text is not read once more.
    """
    return F.struct(J.array_length(doc, target.path).alias("n"), body.alias("body"))


def unpack_rows(packed: Column, target: Target) -> Column:
    """The raw rows that :func:`pack_rows` left in the body, their ``numbers`` as integers.

    Only where a number is missing or written in another way (61.0) are the rows read as texts.
    """
    body, element = packed["body"], _element(target.schema)
    kinds = StructType([StructField(f.name, LongType() if f.name in target.numbers else f.dataType) for f in element])

    def from_texts(row: Column) -> Column:
        return F.struct(*[(as_bigint(row[k]) if k in target.numbers else row[k]).alias(k) for k in element.names])

    def checked(rows: Column) -> Column:
        plain = F.forall(rows, lambda row: reduce(and_, [row[k].isNotNull() for k in target.numbers]))
        return F.when(plain, rows).otherwise(F.transform(body_rows(body, target), from_texts))

    rows = target.rows(F.from_json(body, _with_elements(target.schema, kinds)))
    return F.element_at(F.transform(F.array(rows), checked), 1)


def parse_targets(payloads: DataFrame, targets: list[Target], pack: bool = False) -> DataFrame:
    """Distinct labelled payloads with one raw ``rows`` array column per target table.

    Every body is parsed once for its label, and ok bodies once more with the
    target's ``from_json`` schema; see :func:`pulseframe.operators.labels.parse_payloads`.
    With ``pack``, rows of targets with ``numbers`` stay in their body (see :func:`pack_rows`).
    """
    body = F.col("body")

    def extract(target: Target) -> Callable[[Column], Column]:
        return lambda doc: pack_rows(doc, body, target) if pack and target.numbers else body_rows(body, target)

    return parse_payloads(payloads, {t.table: (t.resource, extract(t)) for t in targets})


def rows_for(parsed: DataFrame, target: Target) -> DataFrame:
    """Per ok payload of the target's resource (from :func:`parse_targets`): keys and ``rows``."""
    return parsed.where(F.col(target.table).isNotNull()).select(
        "payload_id", "user_id", "date", "fetched_at", F.col(target.table).alias("rows")
    )


def payload_rows(payloads: DataFrame, target: Target) -> DataFrame:
    """Per distinct ok payload of the target's resource: keys and the raw ``rows`` array."""
    scoped = payloads.where(F.col("resource") == target.resource)
    return rows_for(parse_targets(scoped, [target]), target)


def typed_rows(rows: DataFrame, target: Target, keys: list[str]) -> DataFrame:
    """``inline`` the raw rows and type their fields, keeping ``keys``."""
    return rows.select(*keys, F.inline("rows")).select(*keys, *target.columns(F.col))


def flatten_heartrate(payloads: DataFrame) -> DataFrame:
    """One row per intraday sample; user and date come from the payload, never the body."""
    target = TARGETS["heartrate"]
    return typed_rows(payload_rows(payloads, target), target, ["payload_id", "user_id", "date"])


def flatten_sleep(payloads: DataFrame) -> DataFrame:
    """One row per sleep episode; ``date`` is dateOfSleep, ``requested_date`` the payload's date."""
    target = TARGETS["sleep"]
    rows = payload_rows(payloads, target).withColumnRenamed("date", "requested_date")
    return typed_rows(rows, target, ["payload_id", "user_id", "requested_date"])


def extract_water(payloads: DataFrame) -> DataFrame:
    """One row per water payload with ``summary.water``; an explicit null gives NULL."""
    target = TARGETS["water"]
    return typed_rows(payload_rows(payloads, target), target, ["payload_id", "user_id", "date"])


def extract_activity(payloads: DataFrame) -> DataFrame:
    """One row per activities payload with the ten optional summary measures."""
    target = TARGETS["basicactivity"]
    return typed_rows(payload_rows(payloads, target), target, ["payload_id", "user_id", "date"])


def flatten_hrzones(payloads: DataFrame) -> DataFrame:
    """One row per heart-rate zone; none when the zones are absent or empty."""
    target = TARGETS["hrzones"]
    return typed_rows(payload_rows(payloads, target), target, ["payload_id", "user_id", "date"])
