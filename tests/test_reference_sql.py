"""Each job against its reference SQL, on the small tables and the odd ones.

The odd tables hold NULLs, repeated rows, repeated keys and malformed
values, so they exercise the cleaning rules as well as the metrics.
"""

from __future__ import annotations

import pytest

from milemarts import jobs
from milemarts.operators import (
    acquisition_sql,
    activity_sql,
    cohorts_sql,
    deliveries_sql,
    fact_sql,
    growth_sql,
    members_sql,
    quality_sql,
    reports_sql,
    sessions_sql,
)
from tests.conftest import assert_same_rows, duck_for, duck_rows, spark_rows

# job, its reference SQL, and whether row order is part of the result
CASES = {
    "load_raw_events": (jobs.load_raw_events, fact_sql.LOAD_RAW_EVENTS_SQL, False),
    "quarantine_bad_events": (jobs.quarantine_bad_events, fact_sql.QUARANTINE_BAD_EVENTS_SQL, False),
    "fct_events": (jobs.fct_events, fact_sql.FCT_EVENTS_SQL, False),
    "dedup_events": (jobs.dedup_events, deliveries_sql.DEDUP_EVENTS_SQL, False),
    "outstanding_miles_by_month": (jobs.outstanding_miles_by_month, deliveries_sql.OUTSTANDING_MILES_BY_MONTH_SQL, False),
    "redemption_funnel_monthly": (jobs.redemption_funnel_monthly, acquisition_sql.REDEMPTION_FUNNEL_MONTHLY_SQL, False),
    "channel_quality": (jobs.channel_quality, acquisition_sql.CHANNEL_QUALITY_SQL, False),
    "distinct_users": (jobs.distinct_users, fact_sql.DISTINCT_USERS_SQL, False),
    "dim_users": (jobs.dim_users, fact_sql.DIM_USERS_SQL, False),
    "first_last_event": (jobs.first_last_event, fact_sql.FIRST_LAST_EVENT_SQL, False),
    "active_users_daily": (jobs.active_users_daily, activity_sql.ACTIVE_USERS_DAILY_SQL, False),
    "active_users_weekly": (jobs.active_users_weekly, activity_sql.ACTIVE_USERS_WEEKLY_SQL, False),
    "active_users_monthly": (jobs.active_users_monthly, activity_sql.ACTIVE_USERS_MONTHLY_SQL, False),
    "active_users_by_platform_daily": (
        jobs.active_users_by_platform_daily,
        activity_sql.ACTIVE_USERS_BY_PLATFORM_DAILY_SQL,
        False,
    ),
    "active_users_any_range": (jobs.active_users_any_range, activity_sql.ACTIVE_USERS_ANY_RANGE_SQL, False),
    "user_lifetime": (jobs.user_lifetime, activity_sql.USER_LIFETIME_SQL, False),
    "user_activity_weekly": (jobs.user_activity_weekly, activity_sql.USER_ACTIVITY_WEEKLY_SQL, False),
    "user_activity_monthly": (jobs.user_activity_monthly, activity_sql.USER_ACTIVITY_MONTHLY_SQL, False),
    "stickiness_daily": (jobs.stickiness_daily, activity_sql.STICKINESS_DAILY_SQL, False),
    "session_activity_daily": (jobs.session_activity_daily, sessions_sql.SESSION_ACTIVITY_DAILY_SQL, False),
    "user_status_weekly": (jobs.user_status_weekly, growth_sql.USER_STATUS_WEEKLY_SQL, False),
    "user_status_monthly": (jobs.user_status_monthly, growth_sql.USER_STATUS_MONTHLY_SQL, False),
    "churned_users_weekly": (jobs.churned_users_weekly, growth_sql.CHURNED_USERS_WEEKLY_SQL, False),
    "churned_users_monthly": (jobs.churned_users_monthly, growth_sql.CHURNED_USERS_MONTHLY_SQL, False),
    "growth_accounting_weekly": (jobs.growth_accounting_weekly, growth_sql.GROWTH_ACCOUNTING_WEEKLY_SQL, False),
    "growth_accounting_monthly": (jobs.growth_accounting_monthly, growth_sql.GROWTH_ACCOUNTING_MONTHLY_SQL, False),
    "growth_accounting_weekly_reference": (
        jobs.growth_accounting_weekly_reference,
        growth_sql.GROWTH_ACCOUNTING_WEEKLY_REFERENCE_SQL,
        False,
    ),
    "growth_accounting_monthly_reference": (
        jobs.growth_accounting_monthly_reference,
        growth_sql.GROWTH_ACCOUNTING_MONTHLY_REFERENCE_SQL,
        False,
    ),
    "quick_ratio_weekly": (jobs.quick_ratio_weekly, growth_sql.QUICK_RATIO_WEEKLY_SQL, False),
    "quick_ratio_monthly": (jobs.quick_ratio_monthly, growth_sql.QUICK_RATIO_MONTHLY_SQL, False),
    "growth_report_weekly": (jobs.growth_report_weekly, growth_sql.GROWTH_REPORT_WEEKLY_SQL, True),
    "growth_report_monthly": (jobs.growth_report_monthly, growth_sql.GROWTH_REPORT_MONTHLY_SQL, True),
    "user_cohorts_weekly": (jobs.user_cohorts_weekly, cohorts_sql.USER_COHORTS_WEEKLY_SQL, False),
    "user_cohorts_monthly": (jobs.user_cohorts_monthly, cohorts_sql.USER_COHORTS_MONTHLY_SQL, False),
    "cohort_activity_weekly": (jobs.cohort_activity_weekly, cohorts_sql.COHORT_ACTIVITY_WEEKLY_SQL, False),
    "cohort_activity_monthly": (jobs.cohort_activity_monthly, cohorts_sql.COHORT_ACTIVITY_MONTHLY_SQL, False),
    "cohort_sizes_weekly": (jobs.cohort_sizes_weekly, cohorts_sql.COHORT_SIZES_WEEKLY_SQL, False),
    "cohort_sizes_monthly": (jobs.cohort_sizes_monthly, cohorts_sql.COHORT_SIZES_MONTHLY_SQL, False),
    "retention_triangle_weekly": (jobs.retention_triangle_weekly, cohorts_sql.RETENTION_TRIANGLE_WEEKLY_SQL, False),
    "retention_triangle_monthly": (jobs.retention_triangle_monthly, cohorts_sql.RETENTION_TRIANGLE_MONTHLY_SQL, False),
    "retention_triangle_weekly_reference": (
        jobs.retention_triangle_weekly_reference,
        cohorts_sql.RETENTION_TRIANGLE_WEEKLY_REFERENCE_SQL,
        False,
    ),
    "retention_triangle_monthly_reference": (
        jobs.retention_triangle_monthly_reference,
        cohorts_sql.RETENTION_TRIANGLE_MONTHLY_REFERENCE_SQL,
        False,
    ),
    "retention_triangle_by_country_monthly": (
        jobs.retention_triangle_by_country_monthly,
        cohorts_sql.RETENTION_TRIANGLE_BY_COUNTRY_MONTHLY_SQL,
        False,
    ),
    "triangle_report_weekly": (jobs.triangle_report_weekly, cohorts_sql.TRIANGLE_REPORT_WEEKLY_SQL, True),
    "triangle_report_monthly": (jobs.triangle_report_monthly, cohorts_sql.TRIANGLE_REPORT_MONTHLY_SQL, True),
    "triangle_pivot_weekly": (jobs.triangle_pivot_weekly, cohorts_sql.TRIANGLE_PIVOT_WEEKLY_SQL, True),
    "triangle_pivot_monthly": (jobs.triangle_pivot_monthly, cohorts_sql.TRIANGLE_PIVOT_MONTHLY_SQL, True),
    "triangle_display_weekly": (jobs.triangle_display_weekly, cohorts_sql.TRIANGLE_DISPLAY_WEEKLY_SQL, True),
    "triangle_display_monthly": (jobs.triangle_display_monthly, cohorts_sql.TRIANGLE_DISPLAY_MONTHLY_SQL, True),
    "segment_options": (jobs.segment_options, reports_sql.SEGMENT_OPTIONS_SQL, True),
    "dau_series": (jobs.dau_series, reports_sql.DAU_SERIES_SQL, True),
    "wau_series": (jobs.wau_series, reports_sql.WAU_SERIES_SQL, True),
    "mau_series": (jobs.mau_series, reports_sql.MAU_SERIES_SQL, True),
    "event_quality_report": (jobs.event_quality_report, quality_sql.EVENT_QUALITY_REPORT_SQL, False),
    "duplicate_records": (jobs.duplicate_records, quality_sql.DUPLICATE_RECORDS_SQL, False),
    "late_arrivals": (jobs.late_arrivals, quality_sql.LATE_ARRIVALS_SQL, False),
    "batch_partition_impact": (jobs.batch_partition_impact, quality_sql.BATCH_PARTITION_IMPACT_SQL, False),
    "landing_file_audit": (jobs.landing_file_audit, quality_sql.LANDING_FILE_AUDIT_SQL, False),
    "unregistered_event_users": (jobs.unregistered_event_users, members_sql.UNREGISTERED_EVENT_USERS_SQL, False),
    "member_lifetime": (jobs.member_lifetime, members_sql.MEMBER_LIFETIME_SQL, False),
    "member_activation_monthly": (jobs.member_activation_monthly, members_sql.MEMBER_ACTIVATION_MONTHLY_SQL, False),
    "mau_by_member_segment": (jobs.mau_by_member_segment, members_sql.MAU_BY_MEMBER_SEGMENT_SQL, False),
    "miles_by_category_monthly": (jobs.miles_by_category_monthly, members_sql.MILES_BY_CATEGORY_MONTHLY_SQL, False),
    "top_earners_monthly": (jobs.top_earners_monthly, members_sql.TOP_EARNERS_MONTHLY_SQL, False),
    "miles_balance_by_user": (jobs.miles_balance_by_user, members_sql.MILES_BALANCE_BY_USER_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(spark_rows(job(spark, small_dir)), duck_rows(duck_for(small_dir), sql), ordered)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql, ordered = CASES[name]
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(duck_for(odd_dir), sql), ordered)
