"""Ready-to-run jobs: each takes a session and a folder of input tables.

The folder holds ``miles_events.parquet`` (landed event records) and, for
the jobs that need them, ``member_profiles.parquet`` and
``landing_files.parquet``. Every job reads the whole tables and returns a
lazy DataFrame; nothing is collected. Jobs that keep tables write them under
a fresh folder inside the session's checkpoint folder (shared storage on a
cluster) and return what they read back.

The load stamp ``etl_at_utc`` of a run is the latest ``received_at`` of its
input, taken as a scalar subquery, so a rerun on the same input writes the
same data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarts.operators import (
    acquisition,
    activity,
    churn,
    cohorts,
    deliveries,
    fact,
    growth,
    load,
    members,
    miles,
    quality,
    reports,
    segments,
    sessions,
)
from milemarts.plans import build, incremental, publish, resume, update, user_sets
from milemarts.streaming import streams
from milemarts.sources import tables as io

# Settings of the original report: a 2025-only calendar, fixed churn cutoffs
# (last week 2025-06-02, last month 2025-06-01) and cohort labels shifted one
# month forward.
REFERENCE_DATE_RANGE = ("2025-01-01", "2025-12-31")
REFERENCE_CHURN_THROUGH = {"week": "2025-06-02", "month": "2025-06-01"}
REFERENCE_LABEL_SHIFT_MONTHS = 1

#: When the regular update last ran before the one that ``daily_update`` shows.
LAST_RUN = _dt.datetime(2025, 6, 1, tzinfo=_dt.timezone.utc)

RELEASE_TIMES = [_dt.datetime(2025, month, 1, tzinfo=_dt.timezone.utc) for month in (3, 5, 7)]

WEEKLY_PIVOT_OFFSETS = tuple(range(31))
MONTHLY_PIVOT_OFFSETS = tuple(range(7))


# ---------------------------------------------------------------- inputs


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.read_landed_events(spark, io.table_path(data_dir, "miles_events"))


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.read_member_profiles(spark, io.table_path(data_dir, "member_profiles"))


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.read_landing_files(spark, io.table_path(data_dir, "landing_files"))


def run_stamp(landed: DataFrame) -> Column:
    """The run's as-of instant: the latest landing time of the input."""
    return landed.agg(F.max("received_at")).scalar()


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = landed_events(spark, data_dir)
    return load.load_raw_events(landed, as_of=run_stamp(landed))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.clean_events(_raw(spark, data_dir))


# ---------------------------------------------------------------- load, fact, dimensions


def load_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records as the typed raw table (invalid times excluded)."""
    return _raw(spark, data_dir)


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records whose event time is present but invalid."""
    return load.quarantine_bad_events(landed_events(spark, data_dir))


def fct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned event fact."""
    return _fact(spark, data_dir)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event fact with retries and twice-loaded files counted once."""
    return deliveries.dedup_events(_raw(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.distinct_users(_raw(spark, data_dir))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.user_dimension(_raw(spark, data_dir))


def first_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact.first_last_event(_fact(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar over the dated span of the events, one row per day."""
    return fact.date_dimension_for(_fact(spark, data_dir))


# ---------------------------------------------------------------- active users and activity


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.active_users(_fact(spark, data_dir), "day")


def active_users_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.active_users(_fact(spark, data_dir), "week")


def active_users_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.active_users(_fact(spark, data_dir), "month")


def active_users_by_platform_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users by platform, by country, by both and overall."""
    return activity.active_users(_fact(spark, data_dir), "day", dims=("platform", "country"))


def approx_active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.active_users(_fact(spark, data_dir), "day", approximate=True)


def approx_active_users_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.active_users(_fact(spark, data_dir), "week", approximate=True)


def approx_active_users_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.active_users(_fact(spark, data_dir), "month", approximate=True)


def user_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_lifetime(_fact(spark, data_dir))


def user_activity_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_activity(_fact(spark, data_dir), "week")


def user_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_activity(_fact(spark, data_dir), "month")


def stickiness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.stickiness(_fact(spark, data_dir))


# ---------------------------------------------------------------- growth accounting


def user_status_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.user_status(_fact(spark, data_dir), "week")


def user_status_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.user_status(_fact(spark, data_dir), "month")


def churned_users_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.churned_users(_fact(spark, data_dir), "week")


def churned_users_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.churned_users(_fact(spark, data_dir), "month")


def growth_accounting_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_accounting(_fact(spark, data_dir), "week")


def growth_accounting_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_accounting(_fact(spark, data_dir), "month")


def growth_accounting_weekly_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_accounting(
        _fact(spark, data_dir), "week", REFERENCE_CHURN_THROUGH["week"], REFERENCE_DATE_RANGE
    )


def growth_accounting_monthly_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_accounting(
        _fact(spark, data_dir), "month", REFERENCE_CHURN_THROUGH["month"], REFERENCE_DATE_RANGE
    )


def quick_ratio_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.quick_ratio(growth_accounting_weekly(spark, data_dir), "week")


def quick_ratio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.quick_ratio(growth_accounting_monthly(spark, data_dir), "month")


# ---------------------------------------------------------------- cohorts


def user_cohorts_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.user_cohorts(_fact(spark, data_dir), "week")


def user_cohorts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.user_cohorts(_fact(spark, data_dir), "month")


def cohort_activity_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activity(_fact(spark, data_dir), "week")


def cohort_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activity(_fact(spark, data_dir), "month")


def cohort_sizes_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(_fact(spark, data_dir), "week")


def cohort_sizes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(_fact(spark, data_dir), "month")


def retention_triangle_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_triangle(_fact(spark, data_dir), "week")


def retention_triangle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_triangle(_fact(spark, data_dir), "month")


def retention_triangle_weekly_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_triangle(
        _fact(spark, data_dir), "week", REFERENCE_LABEL_SHIFT_MONTHS, REFERENCE_DATE_RANGE, label_as_text=True
    )


def retention_triangle_monthly_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_triangle(
        _fact(spark, data_dir), "month", REFERENCE_LABEL_SHIFT_MONTHS, REFERENCE_DATE_RANGE, label_as_text=True
    )


def retention_triangle_by_country_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_triangle_by_country(_fact(spark, data_dir), "month")


# ---------------------------------------------------------------- reports


def segment_options(spark: SparkSession, data_dir: str) -> DataFrame:
    values = _fact(spark, data_dir).select("country", "transaction_category").distinct()
    subtotals = values.select(*[F.lit(activity.ALL_LABEL).alias(c) for c in values.columns])
    return reports.segment_options(values.unionByName(subtotals))


def dau_series(spark: SparkSession, data_dir: str, country: str = "all", transaction_category: str = "all") -> DataFrame:
    return reports.active_series(
        activity.segment_active_users(_fact(spark, data_dir), "day", country, transaction_category), "day", country, transaction_category
    )


def wau_series(spark: SparkSession, data_dir: str, country: str = "all", transaction_category: str = "all") -> DataFrame:
    return reports.active_series(
        activity.segment_active_users(_fact(spark, data_dir), "week", country, transaction_category), "week", country, transaction_category
    )


def mau_series(spark: SparkSession, data_dir: str, country: str = "all", transaction_category: str = "all") -> DataFrame:
    return reports.active_series(
        activity.segment_active_users(_fact(spark, data_dir), "month", country, transaction_category), "month", country, transaction_category
    )


def session_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per user and day."""
    return sessions.session_activity(_fact(spark, data_dir))


def growth_report_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.growth_report(growth_accounting_weekly(spark, data_dir), "week")


def growth_report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.growth_report(growth_accounting_monthly(spark, data_dir), "month")


def triangle_report_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.triangle_report(retention_triangle_weekly(spark, data_dir), "week")


def triangle_report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.triangle_report(retention_triangle_monthly(spark, data_dir), "month")


def triangle_pivot_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.triangle_pivot(retention_triangle_weekly(spark, data_dir), "week", WEEKLY_PIVOT_OFFSETS)


def triangle_pivot_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.triangle_pivot(retention_triangle_monthly(spark, data_dir), "month", MONTHLY_PIVOT_OFFSETS)


def triangle_display_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.triangle_display(retention_triangle_weekly(spark, data_dir), "week", WEEKLY_PIVOT_OFFSETS)


def triangle_display_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.triangle_display(retention_triangle_monthly(spark, data_dir), "month", MONTHLY_PIVOT_OFFSETS)


# ---------------------------------------------------------------- data quality


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_quality_report(landed_events(spark, data_dir), landing_files(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_records(landed_events(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(_raw(spark, data_dir))


def batch_partition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.batch_partition_impact(_raw(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landing_file_audit(landed_events(spark, data_dir), landing_files(spark, data_dir))


# ---------------------------------------------------------------- members and miles


def unregistered_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.unregistered_event_users(_fact(spark, data_dir), member_profiles(spark, data_dir))


def member_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.member_lifetime(user_lifetime(spark, data_dir), member_profiles(spark, data_dir))


def member_activation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.member_activation(member_lifetime(spark, data_dir))


def mau_by_member_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return members.mau_by_member_segment(_fact(spark, data_dir), member_profiles(spark, data_dir))


def miles_by_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return miles.miles_by_category(_fact(spark, data_dir))


def approx_user_miles_quantiles_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return miles.user_miles_quantiles(user_activity_monthly(spark, data_dir))


def miles_balance_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final, lowest and first-negative end-of-day miles balance per member."""
    return miles.miles_balance(_fact(spark, data_dir))


def top_earners_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return miles.top_earners(user_activity_monthly(spark, data_dir))


def outstanding_miles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles still owed to members, by the month they were earned."""
    return miles.outstanding_miles(dedup_events(spark, data_dir))


def redemption_funnel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.redemption_funnel(_fact(spark, data_dir))


def channel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.channel_quality(_fact(spark, data_dir))


# ---------------------------------------------------------------- stored tables


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch build into a fresh folder; rows written per table."""
    landed = landed_events(spark, data_dir)
    return build.build_marts(spark, landed, io.fresh_dir(spark, "build_marts"), as_of=run_stamp(landed))


def _built_marts(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of a fresh full build."""
    landed, store = landed_events(spark, data_dir), io.fresh_dir(spark, name)
    build.build_marts(spark, landed, store, as_of=run_stamp(landed))
    return store


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and test them against each other; an error names failed checks."""
    return publish.require_sound_marts(spark, _built_marts(spark, data_dir, "mart_checks"))


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and publish the dashboard's numbers from them as one table."""
    return publish.publish_dashboard(spark, _built_marts(spark, data_dir, "dashboard"))


def lifetime_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime snapshot of records received before 2025-06-01, merged with the rest."""
    store = io.fresh_dir(spark, "lifetime_snapshots")
    return incremental.lifetime_merge_run(spark, landed_events(spark, data_dir), store)


def lifetime_snapshot_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lifetime snapshot per landing day; users, events and changes per day."""
    store = io.fresh_dir(spark, "lifetime_chain")
    return incremental.build_snapshot_chain(spark, landed_events(spark, data_dir), store)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landing day to an incrementally maintained fact and marts.

    The backlog is applied in one run: each landing day owns its own
    sub-partitions, so the stored tables equal those of applying the days
    one by one in date order.
    """
    store = io.fresh_dir(spark, "incremental")
    return incremental.refresh(spark, store, landed_events(spark, data_dir))


def dim_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension maintained by upserting landing-day batches.

    The backlog of landing days is upserted as one batch; the merge rules
    are minima and maxima, so the result equals applying the days in order.
    """
    store = io.fresh_dir(spark, "dim_users")
    landed = landed_events(spark, data_dir)
    return incremental.apply_dimension_batch(spark, store, "backlog", landed)


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables from the records landed before 2025-06-01, then update them with the rest."""
    landed, store = landed_events(spark, data_dir), io.fresh_dir(spark, "daily_update")
    update.load_new(spark, landed, store, until=LAST_RUN)
    return update.update_tables(spark, landed, store)


def mart_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three releases of all tables, of which the second is put back at the end."""
    return update.publish_releases(spark, landed_events(spark, data_dir), io.fresh_dir(spark, "releases"), RELEASE_TIMES, restore=2)


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed files one by one with a commit log, stop halfway, restart, finish."""
    landed = landed_events(spark, data_dir)
    store = io.fresh_dir(spark, "resume_ingest")
    return resume.resume_ingest_run(spark, landed, landing_files(spark, data_dir), store, as_of=build.fixed_stamp(spark, run_stamp(landed)))


# ---------------------------------------------------------------- streaming


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.landed_stream(spark, io.table_path(data_dir, "miles_events"))


def stream_event_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact appended by a streaming query; returns the sink's content."""
    return streams.stream_event_fact(spark, _stream(spark, data_dir), io.fresh_dir(spark, "stream_event_fact"))


def stream_active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming daily active users with late records dropped and counted."""
    return streams.stream_active_users_daily(spark, _stream(spark, data_dir), io.fresh_dir(spark, "stream_dau"))


def stream_user_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user lifetime maintained from the stream with per-user state."""
    return streams.stream_user_lifetime(spark, _stream(spark, data_dir), io.fresh_dir(spark, "stream_lifetime"))


def stream_growth_accounting_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly growth accounting restated from the stream as events arrive."""
    return streams.stream_growth_accounting_weekly(spark, _stream(spark, data_dir), io.fresh_dir(spark, "stream_growth"))


# ---------------------------------------------------------------- stored sets and models


def active_users_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact active users of the last 7 and 28 days at every date, from stored sets of each day's users."""
    store = user_sets.add_events(spark, io.fresh_dir(spark, "user-sets"), _fact(spark, data_dir))
    return user_sets.active_in_windows(store.read("user_days"))


def churn_scores_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that users active in the last month but one stay away in the last, learned from earlier months."""
    path = io.fresh_dir(spark, "churn")
    events = _fact(spark, data_dir).select("user_id", "event_date_utc")
    churn.monthly_habits(events).write.parquet(f"{path}/habits")
    habits = spark.read.parquet(f"{path}/habits")
    latest = events.agg(F.max(F.trunc("event_date_utc", "month"))).first()[0]
    score_month = F.add_months(F.lit(latest).cast("date"), -1)
    model = churn.fit_churn(habits, score_month)
    if model is not None:
        model.write().save(f"{path}/model")
        model = PipelineModel.load(f"{path}/model")
    return churn.score_churn(habits, score_month, model)


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users in five segments by how recently, how often and for how many miles they are active."""
    path = io.fresh_dir(spark, "segments")
    segments.user_measures(activity.user_lifetime(_fact(spark, data_dir))).write.parquet(f"{path}/users")
    users = spark.read.parquet(f"{path}/users")
    model = segments.fit_segments(users)
    if model is None:
        return users.withColumn("segment", F.lit(None).cast("long"))
    model.write().save(f"{path}/model")
    segments.segment_order(users, model).write.parquet(f"{path}/order")
    return segments.place_users(users, PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/order"))
