"""Mart checks and the dashboard table, read from a stored build."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from milemarts import jobs
from milemarts.plans import build, publish
from milemarts.sources import tables as io
from tests.conftest import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def store(spark, odd_dir):
    path = tempfile.mkdtemp(prefix="milemarts-publish-")
    build.build_marts(spark, jobs.landed_events(spark, odd_dir), path, dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc))
    return path


def test_dashboard_holds_every_mart_number(spark, odd_dir, store):
    publish.publish_dashboard(spark, store)
    board = publish.publish_dashboard(spark, store).cache()
    dau = board.where("panel = 'dau'").select("period_start", "country", "transaction_category", F.col("value").cast("long").alias("dau"))
    expected = jobs.active_users_daily(spark, odd_dir).select(F.col("event_date_utc").alias("period_start"), "country", "transaction_category", "dau")
    assert_same_rows(spark_rows(dau), spark_rows(expected))
    rates = board.where("panel = 'triangle_monthly' and measure = 'retention_rate'").select("period_start", "period_offset", "value")
    triangle = jobs.retention_triangle_monthly(spark, odd_dir).select(
        F.col("cohort_month").alias("period_start"), F.col("month_offset").alias("period_offset"), F.col("retention_rate").alias("value")
    )
    assert_same_rows(spark_rows(rates), spark_rows(triangle))
    churned = board.where("panel = 'growth_weekly' and measure = 'churned'").agg(F.sum("value")).first()[0]
    assert churned == jobs.growth_accounting_weekly(spark, odd_dir).agg(F.sum("churned_user_count")).first()[0]


def test_sound_marts_pass_and_a_changed_one_is_named(spark, store):
    outcome = publish.require_sound_marts(spark, store)
    periods = sum(io.read_table(spark, os.path.join(store, f"s_user_retention_{s}")).count() for s in "wm")
    assert outcome.count() == 4 * periods
    assert outcome.where("expected > 0").select("check", "grain").distinct().count() == 8
    # One user more in a cohort than the growth table counts as new.
    path = os.path.join(store, "s_user_retention_triangle_m")
    changed = io.read_table(spark, path).withColumn("cohort_size", F.col("cohort_size") + 1).toPandas()
    io.write_table(spark.createDataFrame(changed), path)
    with pytest.raises(publish.FailedChecks, match="^month cohort: [0-9]+ periods"):
        publish.require_sound_marts(spark, store)
