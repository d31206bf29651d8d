"""Row-counted moving averages, shares of a day and stacked shares.

A centred moving average over each user's rows must not put one heavy user in one
task.  :func:`centered_mean` therefore never partitions a window by user alone:

1. rows per user-day are counted (a partial aggregation), and the counts summed over
   each user's earlier days (a window over one row per day) give each day's offset;
2. rows are numbered within their user-day (a small window per day), so offset plus
   number is every row's position in the user's whole sequence;
3. positions are cut into fixed-size buckets, each bucket also receiving the
   ``half`` rows on either side of it, and the rows-between window runs per bucket.

Every window partition is then bounded by a day or a bucket, and the result equals
a window over the user's full sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket of a user's sequence in the final window step.
BUCKET_ROWS = 4096


def centered_mean(
    df: DataFrame,
    by: list[str],
    day: str,
    tiebreak: list[Column],
    values: dict[str, str],
    half: int = 3,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add, per ``values`` entry ``out: col``, the mean of ``col`` over 2 * half + 1 rows.

    Rows are ordered per ``by`` group by ``day`` then ``tiebreak``.  The mean is
    NULL unless all rows from ``half`` before to ``half`` after exist and are
    non-NULL: rows are counted, gaps between days are not filled.
    """
    width = 2 * half + 1
    keys = [*by, day]
    per_day = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*by).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
    )
    same_day = F.lit(True)
    for i, k in enumerate(keys):
        same_day = same_day & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    in_day = Window.partitionBy(*keys).orderBy(*tiebreak)
    positioned = (
        df.join(offsets, same_day)
        .drop(*[f"_key{i}" for i in range(len(keys))])
        .withColumn("_idx", F.col("_off") + F.row_number().over(in_day) - 1)
    )

    bucket = F.floor(F.col("_idx") / bucket_rows)
    pos = F.col("_idx") % bucket_rows
    homes = F.array(
        F.struct(bucket.alias("b"), F.lit(True).alias("own")),
        F.when((pos < half) & (bucket > 0), F.struct((bucket - 1).alias("b"), F.lit(False).alias("own"))),
        F.when(pos >= bucket_rows - half, F.struct((bucket + 1).alias("b"), F.lit(False).alias("own"))),
    )
    spread = (
        positioned.withColumn("_home", F.explode(F.filter(homes, lambda h: h.isNotNull())))
        .withColumn("_b", F.col("_home.b"))
        .withColumn("_own", F.col("_home.own"))
    )
    frame = Window.partitionBy(*by, "_b").orderBy("_idx").rowsBetween(-half, half)
    out = spread.select(
        "*",
        *[F.when(F.count(col).over(frame) == width, F.avg(col).over(frame)).alias(name) for name, col in values.items()],
    )
    return out.where(F.col("_own")).drop("_off", "_idx", "_home", "_b", "_own")


def share_of_day(df: DataFrame, key: list[str], value: str, out: str = "prop") -> DataFrame:
    """``value`` over the sum of its key group; NULL for the whole group when any value
    is NULL or the sum is 0.

    The group sums are a partial aggregation joined back on the key, so a group of
    many repeated copies is reduced before the shuffle.
    """
    totals = df.groupBy(*key).agg(
        F.sum(value).alias("_total"),
        F.count(value).alias("_present"),
        F.count("*").alias("_rows"),
    )
    joined = df.join(totals, key)
    share = F.when(
        (F.col("_present") == F.col("_rows")) & (F.col("_total") != 0),
        F.try_divide(F.col(value), F.col("_total")),
    )
    return joined.withColumn(out, share).drop("_total", "_present", "_rows")


def stacked_bounds(df: DataFrame, key: list[str], rank: str, label: str, prop: str = "prop") -> DataFrame:
    """Lower and upper stacking bounds of each row's share within its key group.

    Rows are stacked by ``rank`` then ``prop``; ``lower`` is the sum of the shares
    stacked before a row.  Identical rows are counted, not windowed: each distinct
    (rank, label, prop) of a group becomes ``n`` rows at consecutive offsets, so a
    group of many copies never lands whole in one window partition.
    """
    groups = df.groupBy(*key, rank, label, prop).agg(F.count("*").alias("_n"))
    order = Window.partitionBy(*key).orderBy(F.col(rank), F.col(prop).asc_nulls_last())
    preceding = order.rowsBetween(Window.unboundedPreceding, -1)
    base = groups.withColumn(
        "_base", F.coalesce(F.sum(F.col(prop) * F.col("_n")).over(preceding), F.lit(0.0))
    )
    copies = base.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    lower = F.when(F.col(prop).isNotNull(), F.col("_base") + F.col("_k") * F.col(prop))
    return copies.select(
        *key,
        label,
        prop,
        lower.alias("lower"),
        (lower + F.col(prop)).alias("upper"),
        rank,
    )
