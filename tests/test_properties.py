"""Properties over whole test tables: users are independent, shares add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from oracle import rows_of_spark
from pulseframe.operators import activity as A
from pulseframe.operators.windows import share_of_day
from pulseframe.plans import reports
from pulseframe.schemas import DAY_KEY
from pulseframe.sources.tables import read_table

TABLES = ["sleep", "water", "basicactivity", "hrzones"]


def test_one_users_rows_do_not_change_other_users_reports(spark, sf_small):
    tables = {name: read_table(spark, sf_small, name) for name in TABLES}
    user = tables["sleep"].select(F.min("user_id")).first()[0]
    without = {name: df.where(F.col("user_id") != user) for name, df in tables.items()}
    for job in (reports.sleep_trend, reports.activity_mix, reports.water_trend, reports.hrzone_minutes_trend,
                reports.steps_vs_restlessness):
        everyone = job(spark, tables).where(F.col("user_id") != user)
        others = job(spark, without)
        assert rows_of_spark(everyone) == rows_of_spark(others), job.__name__


def test_day_shares_sum_to_one_or_are_all_null(spark, odd_dir):
    long = A.unpivot_activity(read_table(spark, odd_dir, "basicactivity"))
    shares = share_of_day(long, DAY_KEY, "value")
    days = shares.groupBy(*DAY_KEY).agg(
        F.sum("prop").alias("total"), F.count("prop").alias("known"), F.count("*").alias("rows")
    )
    bad = days.where(
        ~((F.col("known") == 0) | ((F.col("known") == F.col("rows")) & (F.abs(F.col("total") - 1) < 1e-9)))
    )
    assert bad.count() == 0
    assert days.where(F.col("known") == 0).count() > 0
