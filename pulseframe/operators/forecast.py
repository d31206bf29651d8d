"""Forecasting each night's restless minutes from the days before.

The forecast is the user's mean over the training nights, corrected by a ridge regression
that all users share. Its features say how the days before departed from what is usual
for the user; without a record of those days they are 0 and leave the mean as it is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.schemas import DAY_KEY

# Nights before the one forecast whose mean is a feature.
RECENT_DAYS = 7
# Departures beyond this many standard deviations count as this many.
MOST_DEVIATIONS = 3.0
# Weight of the ridge penalty on standardised features.
PENALTY = 1.0


def features_before(nights: DataFrame, days: dict[str, DataFrame]) -> DataFrame:
    """(user_id, date, recent, <names of days>): what the days before each date say.

    ``nights`` holds ``actual``; ``days`` maps a feature to rows (user_id, date, value), of which the day
    before counts. Each row is carried forward to the dates it informs, so no user's days are sorted in one task.
    """
    ahead = F.explode(F.sequence(F.lit(1), F.lit(RECENT_DAYS))).alias("ahead")
    carried = nights.select("user_id", "date", F.col("actual").alias("recent"), ahead).select(
        "user_id", F.expr("date_add(date, ahead)").alias("date"), F.col("recent").cast("double").alias("recent")
    )
    for name, rows in days.items():
        # A day stored twice counts with its largest value.
        value = rows.groupBy(*DAY_KEY).agg(F.max("value").cast("double").alias(name))
        next_day = value.select("user_id", F.date_add("date", 1).alias("date"), name)
        carried = carried.unionByName(next_day, allowMissingColumns=True)
    return carried.groupBy(*DAY_KEY).agg(*[F.avg(name).alias(name) for name in ("recent", *days)])


def forecast(nights: DataFrame, days: dict[str, DataFrame], start: dt.date) -> DataFrame:
    """(user_id, date, actual, predicted, plain) of the nights from ``start`` on, learned from the nights before.

    ``plain`` is the guess without a model: the user's mean over the training nights, or that of all users.
    No rows without training nights.
    """
    names = ["recent", *days]
    known = nights.join(features_before(nights, days), DAY_KEY, "left")
    training = known.where(F.col("date") < F.lit(start))
    overall = training.agg(F.avg("actual").alias("mean"), *[F.stddev(name).alias(name) for name in names]).first()
    if overall["mean"] is None:
        return known.where("false").select(*DAY_KEY, "actual", *[F.lit(0.0).alias(n) for n in ("predicted", "plain")])

    usual = training.groupBy("user_id").agg(
        F.avg("actual").alias("usual"), *[F.avg(name).alias(f"usual_{name}") for name in names]
    )

    def departure(name: str) -> Column:
        spread = overall[name]
        if not spread:
            return F.lit(0.0).alias(name)
        deviations = (F.col(name) - F.col(f"usual_{name}")) / spread
        bounded = F.greatest(F.lit(-MOST_DEVIATIONS), F.least(F.lit(MOST_DEVIATIONS), deviations))
        return F.when(deviations.isNotNull(), bounded).otherwise(0.0).alias(name)

    plain = F.coalesce("usual", F.lit(overall["mean"])).alias("plain")
    cases = known.join(usual, "user_id", "left").select(*DAY_KEY, "actual", plain, *[departure(name) for name in names])

    fitted = VectorAssembler(inputCols=names, outputCol="features").transform(
        cases.where(F.col("date") < F.lit(start)).withColumn("label", F.col("actual") - F.col("plain"))
    )
    model = LinearRegression(regParam=PENALTY, solver="normal", fitIntercept=False).fit(fitted)
    correction = reduce(add, [F.col(name) * float(weight) for name, weight in zip(names, model.coefficients)])
    return cases.where(F.col("date") >= F.lit(start)).select(
        *DAY_KEY, "actual", (F.col("plain") + correction).alias("predicted"), "plain"
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the nights forecast, and the mean absolute errors of the model and of the plain guess."""
    return forecasts.agg(
        F.count("*").alias("nights"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_error"),
        F.avg(F.abs(F.col("plain") - F.col("actual"))).alias("plain_error"),
    )
