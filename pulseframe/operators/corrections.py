"""Finding stored days that a newer download contradicts.

A day's rows are compared as a bag: how often each distinct row occurs, in any order. Each task sums
up the rows it reads, so a day's many samples are never moved, and a day is compared by a few numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.operators.flatten import Target, typed_rows
from pulseframe.operators.loading import offers_of
from pulseframe.schemas import DAY_KEY


def newest_documents(candidates: DataFrame, target: Target) -> DataFrame:
    """Per (user_id, date): the newest payload that offers rows of its requested date, with these raw ``rows``.

    ``candidates`` holds the payloads' raw row arrays (see :func:`pulseframe.operators.flatten.rows_for`).
    """
    offering = candidates.where(F.size("rows") > 0)
    if target.dated_rows:
        # Which rows carry the requested date shows only once they are typed.
        keys = ["payload_id", "user_id", "fetched_at"]
        typed = typed_rows(offering.withColumnRenamed("date", "requested"), target, [*keys, "requested"])
        own = typed.where("date = requested").drop("requested")
        fields = [name for name in own.columns if name not in keys]
        offering = own.groupBy(*keys, "date").agg(F.collect_list(F.struct(*fields)).alias("rows"))
    newest = offering.groupBy(*DAY_KEY).agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
    return offers_of(offering, newest).select(*DAY_KEY, "payload_id", "rows")


def day_bags(rows: DataFrame) -> DataFrame:
    """(user_id, date, n, bag): the number of rows of each day, and a digest of them that does not depend on their order.

    The digest sums two independent 64-bit hashes of each row, so a repeated row counts as often as it
    occurs. Hashes skip NULLs, so each column's NULLness is hashed with it.
    """
    columns = [name for name in rows.columns if name not in DAY_KEY]
    parts = [part for name in columns for part in (F.col(name).isNull(), F.col(name))]
    hashes = [F.xxhash64(F.lit(salt), *parts).cast("decimal(38,0)") for salt in ("first", "second")]
    return rows.groupBy(*DAY_KEY).agg(
        F.count("*").alias("n"), F.struct(*[F.sum(value).alias(f"h{i}") for i, value in enumerate(hashes)]).alias("bag")
    )


def contradicted_days(stored: DataFrame, newest: DataFrame, offered: DataFrame) -> DataFrame:
    """Stored days whose rows differ from the newest document's: (user_id, date, payload_id, old_rows, new_rows).

    ``stored`` holds the stored days as :func:`day_bags` gives them, ``offered`` the typed rows of ``newest`` in
    the columns of the stored table. NULL equals NULL, and repeated rows count.
    """
    old = stored.withColumnsRenamed({"n": "old_rows", "bag": "old_bag"})
    new = day_bags(offered).withColumnsRenamed({"n": "new_rows", "bag": "new_bag"})
    differing = old.join(new, DAY_KEY).where("old_bag != new_bag")
    return differing.join(newest.select(*DAY_KEY, "payload_id"), DAY_KEY).select(*DAY_KEY, "payload_id", "old_rows", "new_rows")
