"""Outcome labels of landed responses, error extraction and the retry worklist.

Every landed payload gets one label.  The HTTP status decides first; only
responses whose status is not an error have their body parsed, and those are
``ok`` only when the body is a strict JSON object holding the keys the loader needs.

A body is parsed once per row: :func:`parsed` binds the parse result to a lambda
variable, so the optimizer cannot copy the parse into every expression that uses
it.  Labels and typed rows are computed before any shuffle, and only those compact
results (never the raw body) are moved to drop repeated copies of a payload.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.functions import json as J

OK = "ok"

# Labels of statuses that decide the outcome without looking at the body.
STATUS_LABELS = {
    202: "accepted",
    401: "unauthorized",
    403: "forbidden",
    404: "not_found",
    409: "conflict",
    429: "rate_limited",
}

# Labels of failed HTTP responses, whose bodies may carry an ``errors`` array.
HTTP_ERROR_LABELS = [
    "unauthorized",
    "forbidden",
    "not_found",
    "conflict",
    "rate_limited",
    "server_error",
    "bad_request",
]

# JSON path of the intraday heart-rate sample array.
HEART_DATASET = J.ROOT + '["activities-heart-intraday"].dataset'

# Keys every sleep episode must carry, with their JSON kinds.
SLEEP_REQUIRED = {
    "dateOfSleep": "string",
    "isMainSleep": "boolean",
    "startTime": "string",
    "endTime": "string",
    "minutesAsleep": "number",
    "minutesAwake": "number",
    "awakeCount": "number",
    "restlessCount": "number",
    "restlessDuration": "number",
    "timeInBed": "number",
    "efficiency": "number",
}

# Slots that payload ids are dealt to when looking for repeated ones.
ID_SLOTS = 1 << 20

# Retry delay used when a rate-limited response names none, in seconds.
DEFAULT_RETRY_SECONDS = 60


def parsed_body(body: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn`` applied to the strictly parsed body, with the parse evaluated once."""
    return F.element_at(F.transform(F.array(J.parse_strict(body)), fn), 1)


def status_label(status: Column) -> Column:
    """Label decided by the status alone; NULL when the body has to decide."""
    expr = None
    for code, label in STATUS_LABELS.items():
        expr = F.when(status == code, label) if expr is None else expr.when(status == code, label)
    return expr.when(status >= 500, "server_error").when(status.between(400, 499), "bad_request")


def _all(checks: list[Column]) -> Column:
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def _sleep_ok(doc: Column) -> Column:
    sleep = J.get(doc, f"{J.ROOT}.sleep")

    def episode_ok(e: Column) -> Column:
        return _all([J.present_as(J.get(e, f"$.{key}"), k) for key, k in SLEEP_REQUIRED.items()])

    episodes_ok = F.coalesce(F.forall(J.elements(sleep), episode_ok), F.lit(False))
    return sleep.isNotNull() & (J.is_null(sleep) | episodes_ok)


def schema_ok(resource: Column, doc: Column) -> Column:
    """True when the parsed body holds the resource's required keys with the right kinds.

    Resources that no table is loaded from have none."""
    return (
        F.when(resource == "heart_intraday", J.holds_array(doc, HEART_DATASET))
        .when(resource == "sleep", _sleep_ok(doc))
        .when(resource == "foods_log_water", J.present_as(J.get(doc, f"{J.ROOT}.summary.water"), "number"))
        .when(resource == "activities", J.present_as(J.get(doc, f"{J.ROOT}.summary"), "object"))
        .otherwise(F.lit(True))
    )


def body_label(resource: Column, body: Column, doc: Column) -> Column:
    """Label of a response whose status is not an error, from its parsed body."""
    is_object = doc.isNotNull() & F.coalesce(J.starts_as_object(body), F.lit(False))
    return (
        F.when(~is_object, "bad_response")
        .when(~schema_ok(resource, doc), "schema_violation")
        .otherwise(OK)
    )


def label(status: Column, resource: Column, body: Column) -> Column:
    """Outcome label of one landed response."""
    by_status = status_label(status)
    return F.when(by_status.isNotNull(), by_status).otherwise(
        parsed_body(body, lambda doc: body_label(resource, body, doc))
    )


def parse_payloads(payloads: DataFrame, extracts: dict[str, tuple[str, Callable[[Column], Column]]] | None = None) -> DataFrame:
    """Distinct payloads with their ``label``, the body of failed ones, and extracted rows.

    ``extracts`` maps an output column to (resource, extraction); an extraction gets the
    strictly parsed body and runs only for ok responses of its resource.  The strict parse that decides the label is
    evaluated once per row: each row's results are generated, and no later filter can
    copy the parse below a generator.  Only payloads that may have landed twice are
    shuffled, with their failed bodies and extracted arrays, to drop repeated copies.
    """
    extracts = extracts or {}
    status, resource, body = F.col("status"), F.col("resource"), F.col("body")
    by_status = status_label(status)

    def from_doc(doc: Column) -> Column:
        def fields(found: Column) -> Column:
            failed = by_status.isNotNull() | (found != OK)
            return F.struct(
                found.alias("body_label"),
                F.when(failed, body).alias("failed_body"),
                *[
                    F.when(by_status.isNull() & (found == OK) & (resource == res), extract(doc)).alias(name)
                    for name, (res, extract) in extracts.items()
                ],
            )

        return F.element_at(F.transform(F.array(body_label(resource, body, doc)), fields), 1)

    def parsed(rows: DataFrame) -> DataFrame:
        doc = J.parse_strict(F.when(by_status.isNull(), body))
        return rows.select(*keys, F.inline(F.transform(F.array(doc), from_doc)))

    keys = ["payload_id", "user_id", "resource", "date", "fetched_at", "status", "retry_after"]
    single, others = split_by_copies(payloads)
    distinct = parsed(single).unionByName(distinct_payloads(parsed(others)))
    return distinct.select(
        *keys, F.coalesce(status_label(status), F.col("body_label")).alias("label"), "failed_body", *extracts
    )


def split_by_copies(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payloads that surely landed once, and all others, every copy of an id among them.

    Ids are counted without their bodies.  Those found twice mark one of ``ID_SLOTS`` slots each,
    so that what every task has to know stays small however many there are; an id that shares
    its slot with a repeated one is merely compared as well.
    """
    slot = F.pmod(F.xxhash64("payload_id"), F.lit(ID_SLOTS)).cast("int")
    repeated = payloads.groupBy("payload_id").agg(F.count("*").alias("copies")).where("copies > 1")
    marked = F.broadcast(repeated.select(slot.alias("slot")).distinct())
    slotted = payloads.withColumn("slot", slot)
    return tuple(slotted.join(marked, "slot", how).drop("slot") for how in ("left_anti", "left_semi"))


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload_id; files that landed twice hold identical copies."""
    return payloads.dropDuplicates(["payload_id"])


def labelled(payloads: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct payload ids with their key columns and ``label``; bodies are not shuffled."""
    cols = ["payload_id", "user_id", "resource", "date", "fetched_at", "status", "retry_after", *(extra or [])]
    with_label = payloads.select(*cols, label(F.col("status"), F.col("resource"), F.col("body")).alias("label"))
    return distinct_payloads(with_label)


def payload_status_labels(payloads: DataFrame) -> DataFrame:
    """One row per payload_id with its outcome label."""
    return labelled(payloads).select("payload_id", "user_id", "resource", "date", "status", "label")


def quarantined(payloads: DataFrame) -> DataFrame:
    """Payloads not labelled ``ok``, with their label and body: the quarantine table's rows.

    Only failed bodies are carried into the shuffle that drops repeated copies.
    """
    return failures_of(parse_payloads(payloads))


def failures_of(parsed: DataFrame) -> DataFrame:
    """The quarantine rows of payloads already parsed by :func:`parse_payloads`."""
    return parsed.where(F.col("label") != OK).select(
        "payload_id", "user_id", "resource", "date", "fetched_at", "status", "retry_after", "label",
        F.col("failed_body").alias("body"),
    )


def error_messages(payloads: DataFrame) -> DataFrame:
    """Error type and readable message of every failed HTTP response.

    ``message`` joins every element's string ``message`` with newlines when all
    elements have one; otherwise the raw body for a 401, else NULL.
    """
    # The plain comparison reaches the scan; every labelled error is a status of 400 or more.
    failing = payloads.where((F.col("status") >= 400) & status_label(F.col("status")).isin(HTTP_ERROR_LABELS))

    def details(doc: Column) -> Column:
        errors = J.elements(J.get(doc, f"{J.ROOT}.errors"))
        messages = F.transform(errors, lambda e: J.get_as(e, "$.message", "string"))
        all_strings = F.forall(
            errors, lambda e: F.coalesce(J.kind(J.get(e, "$.message")) == "STRING", F.lit(False))
        )
        return F.struct(
            J.get_as(F.try_element_at(errors, F.lit(1)), "$.errorType", "string").alias("error_type"),
            F.when(errors.isNotNull() & all_strings, F.array_join(messages, "\n")).alias("joined"),
            F.array_size(errors).alias("n_errors"),
        )

    extracted = failing.select(
        "payload_id", "status", "body", parsed_body(F.col("body"), details).alias("e")
    )
    return distinct_payloads(extracted).select(
        "payload_id",
        "status",
        F.col("e.error_type").alias("error_type"),
        F.coalesce(F.col("e.joined"), F.when(F.col("status") == 401, F.col("body"))).alias("message"),
        F.col("e.n_errors").alias("n_errors"),
    )


def request_states(payloads: DataFrame, default_retry_seconds: int = DEFAULT_RETRY_SECONDS) -> DataFrame:
    """Per request key: its attempts, the latest one, and whether that was ``rate_limited``.

    Pre-aggregates per key with ``max_by`` (partial aggregation), so a key retried
    many times costs one row per task before the shuffle.  Attempts count distinct
    payload ids, which partial aggregation also pre-reduces.
    """
    attempts = payloads.select("payload_id", "user_id", "resource", "date", "fetched_at", "status", "retry_after")
    order = F.struct("fetched_at", "payload_id")
    latest = attempts.groupBy("user_id", "resource", "date").agg(
        F.count_distinct("payload_id").alias("attempts"),
        F.max_by(F.struct("fetched_at", "status", "retry_after"), order).alias("last"),
    )
    return latest.select(
        "user_id",
        "resource",
        "date",
        "attempts",
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.retry_after").alias("retry_after"),
        F.timestamp_add(
            "SECOND", F.coalesce(F.col("last.retry_after"), F.lit(default_retry_seconds)), F.col("last.fetched_at")
        ).alias("retry_at"),
        F.col("last.status").eqNullSafe(429).alias("rate_limited"),
    )


def retry_worklist(payloads: DataFrame, default_retry_seconds: int = DEFAULT_RETRY_SECONDS) -> DataFrame:
    """Request keys whose latest attempt was rate-limited, with attempts and retry time."""
    return request_states(payloads, default_retry_seconds).where("rate_limited").drop("rate_limited")
