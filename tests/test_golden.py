"""Ten hand-made events with every metric worked out by hand.

The events are made up for the test. They cover repeat events, a user in
two categories, the Sunday-to-Monday boundary, a week spanning two months,
an anonymous event, all-NULL amounts, resurrection and churn-only periods.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from milemarts import schema as S
from milemarts.operators import activity, cohorts, fact, growth, load, reports

# event_time, user_id, event_type, transaction_category, miles_amount, platform, utm_source, country
EVENTS = [
    ("2025-03-03 09:00:00", "u1", "earn", "dining", "100", "ios", "search", "SG"),
    ("2025-03-03 18:30:00", "u1", "earn", "travel", "50", "ios", "search", "SG"),
    ("2025-03-03 23:59:59", "u2", "view", "", "", "android", "", "KR"),
    ("2025-03-09 12:00:00", "u3", "earn", "dining", "20", "web", "organic", "SG"),
    ("2025-03-10 00:00:00", "u1", "redeem", "travel", "-30", "ios", "search", "KR"),
    ("2025-03-17 08:00:00", "u2", "view", "", "", "android", "", "KR"),
    ("2025-03-31 10:00:00", "", "view", "", "", "web", "", ""),
    ("2025-04-01 10:00:00", "u1", "earn", "dining", "10", "ios", "search", "SG"),
    ("2025-05-05 10:00:00", "u2", "view", "", "", "android", "", "KR"),
    ("2025-06-02 10:00:00", "u4", "earn", "dining", "5", "web", "organic", "TH"),
]


@pytest.fixture(scope="module")
def golden_fact(spark):
    received = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    rows = [(*e, received, "landing/golden.csv", i + 2) for i, e in enumerate(EVENTS)]
    landed = spark.createDataFrame(rows, S.LANDED_EVENTS)
    return fact.clean_events(load.load_raw_events(landed)).cache()


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def test_daily_active_users_on_march_3(golden_fact):
    mart = activity.active_users(golden_fact, "day").where(F.col("event_date_utc") == "2025-03-03")
    got = {(r.country, r.transaction_category): r.dau for r in mart.collect()}
    assert got == {
        ("all", "all"): 2,
        ("SG", "all"): 1,
        ("KR", "all"): 1,
        ("all", "dining"): 1,
        ("all", "travel"): 1,
        ("all", "null"): 1,
        ("SG", "dining"): 1,
        ("SG", "travel"): 1,
        ("KR", "null"): 1,
    }


def test_lifetime(golden_fact):
    got = {r.user_id: tuple(r)[1:] for r in activity.user_lifetime(golden_fact).collect()}
    assert got == {
        "u1": (d("2025-03-03"), d("2025-04-01"), 4, 130.0),
        "u2": (d("2025-03-03"), d("2025-05-05"), 3, None),
        "u3": (d("2025-03-09"), d("2025-03-09"), 1, 20.0),
        "null": (d("2025-03-31"), d("2025-03-31"), 1, None),
        "u4": (d("2025-06-02"), d("2025-06-02"), 1, 5.0),
    }


def test_weekly_growth(golden_fact):
    got = {r.week_start.isoformat(): tuple(r)[1:5] for r in growth.growth_accounting(golden_fact, "week").collect()}
    assert got == {
        "2025-03-03": (3, 0, 0, 0),
        "2025-03-10": (0, 1, 0, 2),
        "2025-03-17": (0, 0, 1, 1),
        "2025-03-24": (0, 0, 0, 1),
        "2025-03-31": (1, 0, 1, 0),
        "2025-04-07": (0, 0, 0, 2),
        "2025-05-05": (0, 0, 1, 0),
        "2025-05-12": (0, 0, 0, 1),
        "2025-06-02": (1, 0, 0, 0),
    }


def test_monthly_growth(golden_fact):
    got = {r.month_start.isoformat(): tuple(r)[1:5] for r in growth.growth_accounting(golden_fact, "month").collect()}
    assert got == {
        "2025-03-01": (4, 0, 0, 0),
        "2025-04-01": (0, 1, 0, 3),
        "2025-05-01": (0, 0, 1, 1),
        "2025-06-01": (1, 0, 0, 1),
    }


def test_weekly_triangle_and_shifted_labels(golden_fact):
    tri = cohorts.retention_triangle(golden_fact, "week")
    got = {(r.cohort_week.isoformat(), r.week_offset): (r.retained_users, r.cohort_size, r.retention_rate) for r in tri.collect()}
    assert got == {
        ("2025-03-03", 0): (3, 3, 1.0),
        ("2025-03-03", 1): (1, 3, 0.3333),
        ("2025-03-03", 2): (1, 3, 0.3333),
        ("2025-03-03", 4): (1, 3, 0.3333),
        ("2025-03-03", 9): (1, 3, 0.3333),
        ("2025-03-31", 0): (1, 1, 1.0),
        ("2025-06-02", 0): (1, 1, 1.0),
    }
    shifted = cohorts.retention_triangle(golden_fact, "week", label_shift_months=1, label_as_text=True)
    assert {r.cohort_week for r in shifted.collect()} == {"2025-04-03", "2025-04-30", "2025-07-02"}


def test_monthly_triangle_and_display(golden_fact):
    tri = cohorts.retention_triangle(golden_fact, "month")
    got = {(r.cohort_month.isoformat(), r.month_offset): (r.retained_users, r.cohort_size, r.retention_rate) for r in tri.collect()}
    assert got == {
        ("2025-03-01", 0): (4, 4, 1.0),
        ("2025-03-01", 1): (1, 4, 0.25),
        ("2025-03-01", 2): (1, 4, 0.25),
        ("2025-06-01", 0): (1, 1, 1.0),
    }
    shown = {r.cohort_month.isoformat(): tuple(r)[1:] for r in reports.triangle_display(tri, "month", range(4)).collect()}
    assert shown == {
        "2025-03-01": ("100% (4)", "25% (1)", "25% (1)", "0% (0)"),
        "2025-06-01": ("100% (1)", "0% (0)", "0% (0)", "0% (0)"),
    }


def test_reference_settings_clip_to_2025_but_keep_first_dates(spark):
    # Made-up events: one user first seen in December 2024, back in January 2025.
    received = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("2024-12-15 10:00:00", "u9", "earn", "dining", "1", "ios", "", "SG", received, "f.csv", 2),
        ("2025-01-10 10:00:00", "u9", "earn", "dining", "1", "ios", "", "SG", received, "f.csv", 3),
    ]
    f = fact.clean_events(load.load_raw_events(spark.createDataFrame(rows, S.LANDED_EVENTS)))
    default = {r.month_start.isoformat(): tuple(r)[1:5] for r in growth.growth_accounting(f, "month").collect()}
    assert default == {"2024-12-01": (1, 0, 0, 0), "2025-01-01": (0, 1, 0, 0)}
    clipped = growth.growth_accounting(f, "month", "2025-06-01", ("2025-01-01", "2025-12-31"))
    got = {r.month_start.isoformat(): tuple(r)[1:5] for r in clipped.collect()}
    assert got == {"2025-01-01": (0, 0, 1, 0), "2025-02-01": (0, 0, 0, 1)}
    tri = cohorts.retention_triangle(f, "month", date_range=("2025-01-01", "2025-12-31"))
    assert [(r.cohort_month.isoformat(), r.month_offset, r.retained_users, r.cohort_size) for r in tri.collect()] == [
        ("2024-12-01", 1, 1, 1)
    ]
