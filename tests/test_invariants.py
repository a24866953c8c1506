"""Accounting identities that must hold on any input, checked on the odd tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from milemarts import jobs
from milemarts.operators import growth as growth_ops
from milemarts.sources import tables as io

GRAINS = {
    "week": (jobs.growth_accounting_weekly, jobs.active_users_weekly, jobs.user_activity_weekly, "week_start", "week_start_date", "wau", 7),
    "month": (jobs.growth_accounting_monthly, jobs.active_users_monthly, jobs.user_activity_monthly, "month_start", "month_start_date", "mau", None),
}


def _shift_back(col, days):
    return F.date_sub(col, days) if days else F.add_months(col, -1)


@pytest.mark.parametrize("grain", sorted(GRAINS))
def test_growth_identities(spark, odd_dir, grain):
    growth_job, active_job, activity_job, period, start, count, days = GRAINS[grain]
    growth = growth_job(spark, odd_dir)
    totals = (
        active_job(spark, odd_dir)
        .where((F.col("country") == "all") & (F.col("transaction_category") == "all"))
        .select(F.col(start).alias(period), F.col(count).alias("active"))
    )
    j = growth.join(totals, period, "left")
    bad = j.where(
        (F.col("new_user_count") + F.col("retained_user_count") + F.col("resurrected_user_count"))
        != F.coalesce(F.col("active"), F.lit(0))
    )
    assert bad.count() == 0
    previous = totals.select(F.col(period).alias("_prev"), F.col("active").alias("active_before"))
    horizon = growth.where(F.col("new_user_count") + F.col("retained_user_count") + F.col("resurrected_user_count") > 0).agg(
        F.max(period)
    ).first()[0]
    k = growth.where(F.col(period) <= F.lit(horizon)).join(previous, _shift_back(F.col(period), days) == F.col("_prev"), "left")
    bad = k.where((F.col("retained_user_count") + F.col("churned_user_count")) != F.coalesce(F.col("active_before"), F.lit(0)))
    assert bad.count() == 0


@pytest.mark.parametrize("grain", ["week", "month"])
def test_cohort_sizes_equal_new_users_and_offset_zero_is_one(spark, odd_dir, grain):
    tri = jobs.retention_triangle_weekly(spark, odd_dir) if grain == "week" else jobs.retention_triangle_monthly(spark, odd_dir)
    growth = jobs.growth_accounting_weekly(spark, odd_dir) if grain == "week" else jobs.growth_accounting_monthly(spark, odd_dir)
    zero = tri.where(F.col(f"{grain}_offset") == 0)
    assert zero.where((F.col("retention_rate") != 1.0) | (F.col("retained_users") != F.col("cohort_size"))).count() == 0
    j = zero.join(growth, zero[f"cohort_{grain}"] == growth[f"{grain}_start"], "full_outer")
    mismatched = j.where(
        F.coalesce(F.col("cohort_size"), F.lit(0)) != F.coalesce(F.col("new_user_count"), F.lit(0))
    )
    assert mismatched.count() == 0


def test_segment_subtotals_lie_between_largest_segment_and_sum(spark, odd_dir):
    mart = jobs.active_users_monthly(spark, odd_dir)
    detail = mart.where((F.col("country") != "all") & (F.col("transaction_category") == "all"))
    total = mart.where((F.col("country") == "all") & (F.col("transaction_category") == "all")).select(
        "month_start_date", F.col("mau").alias("total")
    )
    per_month = detail.groupBy("month_start_date").agg(F.max("mau").alias("largest"), F.sum("mau").alias("summed"))
    j = per_month.join(total, "month_start_date")
    assert j.where((F.col("total") < F.col("largest")) | (F.col("total") > F.col("summed"))).count() == 0


def test_table_modes_replace_append_and_refresh_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="milemarts-io-"), "t")
    a = spark.createDataFrame([("20250101", 1), ("20250102", 2)], "dt string, v int")
    io.write_table(a, path, partition_by="dt")
    io.write_table(spark.createDataFrame([("20250102", 20)], "dt string, v int"), path, partition_by="dt", dynamic=True)
    got = sorted((r.dt, r.v) for r in io.read_table(spark, path).collect())
    assert got == [("20250101", 1), ("20250102", 20)]
    io.write_table(spark.createDataFrame([("20250103", 3)], "dt string, v int"), path, mode="append", partition_by="dt")
    assert io.read_table(spark, path).count() == 3
    io.write_table(a, path, partition_by="dt")
    assert sorted(r.v for r in io.read_table(spark, path).collect()) == [1, 2]
    assert io.read_if_exists(spark, path + "-missing") is None


@pytest.mark.parametrize(
    "grain,since",
    [("week", "2025-01-06"), ("week", "2025-06-30"), ("month", "2025-03-01"), ("month", "2024-12-01")],
)
def test_growth_since_a_period_equals_the_full_accounting(spark, odd_dir, grain, since):
    f = jobs.fct_events(spark, odd_dir)
    period = f"{grain}_start"
    full = growth_ops.growth_accounting(f, grain).where(F.col(period) >= F.lit(since).cast("date"))
    start = F.trunc("event_date_utc", grain)
    activity = f.where(F.col("event_date_utc").isNotNull()).select(start.alias("event_date_utc"), "user_id")
    firsts = f.where(F.col("event_date_utc").isNotNull()).groupBy("user_id").agg(
        F.trunc(F.min("event_date_utc"), grain).alias("first_period")
    )
    part = growth_ops.growth_accounting_since(activity, firsts, grain, dt.date.fromisoformat(since))
    got = sorted(tuple(r) for r in part.collect())
    assert got == sorted(tuple(r) for r in full.collect())
