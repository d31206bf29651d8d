"""Activity reshaping, category order and per-user least-squares fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.schemas import DAY_KEY

# Chart labels of the three activity-minute columns, in column order.
ACTIVITY_LABELS = {
    "sedentaryMinutes": "Sedentary",
    "fairlyActiveMinutes": "Fairly Active",
    "veryActiveMinutes": "Very Active",
}
SEDENTARY = "Sedentary"


def cast_columns(df: DataFrame, cols: list[str], type_name: str = "double") -> DataFrame:
    """Cast several columns at once; unreadable values become NULL."""
    return df.withColumns({c: F.col(c).try_cast(type_name) for c in cols})


def recode_activity(name: Column) -> Column:
    """Column name to chart label; anything else gives NULL."""
    expr = None
    for col, label in ACTIVITY_LABELS.items():
        expr = F.when(name == col, label) if expr is None else expr.when(name == col, label)
    return expr


def unpivot_activity(basicactivity: DataFrame) -> DataFrame:
    """Three long rows per activity row: (user_id, date, Activity, value as double), NULLs kept."""
    cols = list(ACTIVITY_LABELS)
    wide = cast_columns(basicactivity.select(*DAY_KEY, *cols), cols)
    long = wide.unpivot(DAY_KEY, cols, "name", "value")
    return long.select(*DAY_KEY, recode_activity(F.col("name")).alias("Activity"), "value")


def median_level_order(long: DataFrame, key: str = "user_id", label: str = "Activity") -> DataFrame:
    """Per user and label: median of the non-NULL values and the label's rank (1 = highest).

    Ties rank by label; a label without values ranks last.  The exact median keeps a
    count per distinct value, so a heavy user costs memory only per distinct minute
    value, and partial aggregation merges those counts before the shuffle.
    """
    medians = long.groupBy(key, label).agg(F.median("value").alias("median_value"))
    order = Window.partitionBy(key).orderBy(F.col("median_value").desc_nulls_last(), F.col(label))
    return medians.withColumn("level_rank", F.row_number().over(order))


def linear_fit(pairs: DataFrame, key: list[str], y: str, x: str) -> DataFrame:
    """Ordinary least squares of ``y`` on ``x`` per key over complete pairs.

    ``n`` counts the pairs; slope and intercept are NULL when x takes fewer than two
    distinct values.  Declarative aggregates, so partial aggregation applies.
    """
    return pairs.groupBy(*key).agg(
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
    ).where(F.col("n") > 0)
