"""The forecast of restless minutes, from the stored tables to a model checked on held-out nights."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.operators import forecast as P
from pulseframe.schemas import DAY_KEY
from pulseframe.sources.tables import TableSource, read_table

# Nights before this date are learned from; those from it on are forecast.
HELD_OUT_FROM = dt.date(2025, 9, 1)

log = logging.getLogger(__name__)


def _forecasts(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    sleeps = read_table(spark, data_dir, "sleep").where("mainSleep AND restlessDuration IS NOT NULL")
    nights = sleeps.groupBy(*DAY_KEY).agg(F.max("restlessDuration").alias("actual"))
    activity = read_table(spark, data_dir, "basicactivity")
    days = {
        "steps": activity.select(*DAY_KEY, F.col("steps").alias("value")),
        "active": activity.select(*DAY_KEY, F.col("veryActiveMinutes").alias("value")),
        "water": read_table(spark, data_dir, "water").where("water > 0").select(*DAY_KEY, F.col("water").alias("value")),
    }
    return P.forecast(nights, days, HELD_OUT_FROM)


def restlessness_forecast(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """Forecast restless minutes of every held-out night; the errors go to the log."""
    forecasts = _forecasts(spark, data_dir)
    errors = P.forecast_errors(forecasts).first()
    log.info("%s nights, mean absolute error %s, by the plain guess %s", *errors)
    return forecasts.select(*DAY_KEY, "actual", "predicted")


def restlessness_forecast_errors(spark: SparkSession, data_dir: TableSource) -> DataFrame:
    """The forecast's mean absolute error beside that of each user's mean."""
    return P.forecast_errors(_forecasts(spark, data_dir))
