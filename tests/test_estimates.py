"""Approximate results against brute force, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from milemarts import jobs

APPROX = {
    "day": (jobs.approx_active_users_daily, jobs.active_users_daily, "event_date_utc", "dau"),
    "week": (jobs.approx_active_users_weekly, jobs.active_users_weekly, "week_start_date", "wau"),
    "month": (jobs.approx_active_users_monthly, jobs.active_users_monthly, "month_start_date", "mau"),
}


@pytest.mark.parametrize("grain", sorted(APPROX))
def test_active_user_estimates_keep_rows_and_bound(spark, odd_dir, grain):
    approx_job, exact_job, period, count = APPROX[grain]
    keys = [period, "transaction_category", "country"]
    est = approx_job(spark, odd_dir)
    exact = exact_job(spark, odd_dir).select(*keys, count)
    j = exact.join(est, [exact[k].eqNullSafe(est[k]) for k in keys], "full_outer")
    rows = j.select(exact[count].alias("n"), est["active_users_estimate"].alias("e")).collect()
    assert all(r.n is not None and r.e is not None for r in rows), "row sets differ"
    for r in rows:
        allowed = 1 if r.n < 20 else 0.05 * r.n
        assert abs(r.e - r.n) <= allowed, (r.n, r.e)


def test_miles_quantiles_are_within_rank_tolerance(spark, odd_dir):
    got = {r.month_start_date: r for r in jobs.approx_user_miles_quantiles_monthly(spark, odd_dir).collect()}
    totals = (
        jobs.user_activity_monthly(spark, odd_dir)
        .where(F.col("total_miles_amount").isNotNull())
        .groupBy("month_start_date")
        .agg(F.sort_array(F.collect_list("total_miles_amount")).alias("v"))
        .collect()
    )
    assert set(got) == {r.month_start_date for r in totals}
    for r in totals:
        values, n = r.v, len(r.v)
        row = got[r.month_start_date]
        assert row.users == n
        for q, value in ((0.5, row.p50_miles), (0.9, row.p90_miles), (0.99, row.p99_miles)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (q, value)
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1, (q, n, value)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BATCH_JOBS = [
    "active_users_daily", "active_users_monthly", "user_lifetime", "dim_users", "first_last_event",
    "growth_accounting_weekly", "growth_accounting_monthly_reference", "retention_triangle_weekly",
    "retention_triangle_by_country_monthly", "stickiness_daily", "event_quality_report", "landing_file_audit",
    "member_lifetime", "mau_by_member_segment", "unregistered_event_users", "top_earners_monthly",
    "triangle_display_weekly", "approx_user_miles_quantiles_monthly", "late_arrivals",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_top_earners_limit_each_task_before_the_shuffle(spark, small_dir):
    df = jobs.top_earners_monthly(spark, small_dir)
    assert "WindowGroupLimit" in _plan(df)


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.user_lifetime(spark, small_dir)
    assert "ReadSchema: struct<event_time:string,user_id:string,miles_amount:string>" in _plan(df)
