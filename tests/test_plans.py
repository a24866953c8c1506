"""The stored-table jobs: full build, incremental refresh, merges and restartable ingest."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from milemarts import jobs
from milemarts.functions import calendar as cal
from milemarts.operators import fact, growth, load
from milemarts.plans import build, incremental, resume
from milemarts.sources import tables as io
from tests.conftest import assert_same_rows, spark_rows


def same(a, b, drop=()):
    a = a.drop(*drop)
    b = b.drop(*drop)
    assert_same_rows(spark_rows(a), spark_rows(b.select(*a.columns)))


def fresh():
    return tempfile.mkdtemp(prefix="milemarts-plan-")


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    return jobs.landed_events(spark, small_dir).cache()


@pytest.fixture(scope="module")
def landing_days(landed):
    return sorted(r.d for r in landed.select(cal.utc_date(F.col("received_at")).alias("d")).distinct().collect())


def chunks(landed, days, n=3):
    size = len(days) // n + 1
    out = []
    for i in range(n):
        part = days[i * size : (i + 1) * size]
        if part:
            out.append(landed.where(cal.utc_date(F.col("received_at")).between(part[0], part[-1])))
    return out


def test_build_marts_tables_equal_their_queries_and_reruns(spark, small_dir, landed):
    stamp = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    first, second = fresh(), fresh()
    counts = {r.table_name: r.row_count for r in build.build_marts(spark, landed, first, stamp).collect()}
    build.build_marts(spark, landed, second, stamp)
    pairs = {
        "fct_events_d": jobs.fct_events,
        "s_active_users_d": jobs.active_users_daily,
        "s_active_users_w": jobs.active_users_weekly,
        "s_user_activity_m": jobs.user_activity_monthly,
        "s_user_retention_w": jobs.growth_accounting_weekly,
        "s_user_retention_m": jobs.growth_accounting_monthly,
        "s_user_retention_triangle_w": jobs.retention_triangle_weekly,
        "s_user_retention_triangle_m": jobs.retention_triangle_monthly,
        "dim_users": jobs.dim_users,
    }
    for name, job in pairs.items():
        expected = job(spark, small_dir)
        stored = build.read_built(spark, first, name)
        same(expected, stored.select(*expected.columns))
        assert counts[name] == expected.count()
        same(build.read_built(spark, first, name), build.read_built(spark, second, name))
    assert build.read_built(spark, first, "raw_events_d").where(F.col("etl_at_utc") != F.lit(stamp)).count() == 0


def test_build_marts_on_empty_input_keeps_schemas(spark, landed):
    out = fresh()
    counts = build.build_marts(spark, landed.limit(0), out, dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc))
    assert all(r.row_count == 0 for r in counts.collect())
    assert "retention_rate" in build.read_built(spark, out, "s_user_retention_triangle_m").columns


def test_incremental_refresh_equals_full_build_and_replays_cleanly(spark, small_dir, landed, landing_days):
    store = fresh()
    parts = chunks(landed, landing_days)
    for part in parts:
        incremental.refresh(spark, store, part)
    incremental.refresh(spark, store, parts[1])
    same(jobs.fct_events(spark, small_dir), incremental.read_fact(spark, store).drop("batch_date"))
    checks = {
        "s_active_users_d": jobs.active_users_daily,
        "s_active_users_m": jobs.active_users_monthly,
        "s_user_activity_w": jobs.user_activity_weekly,
        "s_user_retention_w": jobs.growth_accounting_weekly,
        "s_user_retention_m": jobs.growth_accounting_monthly,
        "s_user_retention_triangle_m": jobs.retention_triangle_monthly,
        "s_user_total_activity_d": jobs.user_lifetime,
    }
    for name, job in checks.items():
        expected = job(spark, small_dir)
        stored = io.read_table(spark, os.path.join(store, name))
        same(expected, stored.select(*expected.columns))


@pytest.mark.parametrize("cutoff", [dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)])
def test_lifetime_merge_equals_rebuild_for_any_cutoff(spark, small_dir, landed, cutoff):
    store = fresh()
    merged = incremental.lifetime_merge_run(spark, landed, store, cutoff)
    same(jobs.user_lifetime(spark, small_dir), merged)
    before = spark_rows(merged)
    again = incremental.lifetime_merge_run(spark, landed, store, cutoff)
    assert_same_rows(before, spark_rows(again))


def test_snapshot_chain_matches_day_by_day_merging(spark, landed, landing_days):
    bulk, stepwise = fresh(), fresh()
    summary = {r.snapshot_date: r for r in incremental.build_snapshot_chain(spark, landed, bulk).collect()}
    assert sorted(summary) == landing_days
    days = landing_days[:4]
    for day in days:
        incremental.advance_snapshot(spark, stepwise, day, landed.where(cal.utc_date(F.col("received_at")) == F.lit(day)))
    incremental.advance_snapshot(spark, stepwise, days[1], landed.where(cal.utc_date(F.col("received_at")) == F.lit(days[1])))
    for day in days:
        same(incremental.read_snapshot(spark, bulk, day), incremental.read_snapshot(spark, stepwise, day))
    last = incremental.read_snapshot(spark, bulk, landing_days[-1])
    received = landed.where(cal.utc_date(F.col("received_at")) <= F.lit(landing_days[-1]))
    same(incremental.lifetime_of(received), last)


def test_dimension_upsert_equals_full_dimension(spark, small_dir, landed, landing_days):
    store = fresh()
    parts = chunks(landed, landing_days)
    for i, part in enumerate(parts):
        incremental.apply_dimension_batch(spark, store, f"v{i}", part)
    final = incremental.apply_dimension_batch(spark, store, f"v{len(parts)}", parts[1])
    same(jobs.dim_users(spark, small_dir), final)


def test_resume_after_a_stop_and_a_half_written_load(spark, small_dir, landed):
    store = fresh()
    manifest = jobs.landing_files(spark, small_dir)
    stamp = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    files = resume.work_list(landed, manifest).count()
    assert resume.ingest_files(spark, landed, manifest, store, stamp, stop_after=2) == 2
    first_two = {r.file_name for r in manifest.orderBy("landed_at", "file_name").limit(2).collect()}
    assert {r.source_file for r in resume.commit_log(spark, store).collect()} == first_two
    # An interrupted load: rows stored, its files not committed.
    load.load_raw_events(landed.limit(30), as_of=stamp).write.parquet(os.path.join(store, "raw", "load_id=interrupted"))
    resume.ingest_files(spark, landed, manifest, store, stamp)
    same(load.load_raw_events(landed, as_of=stamp), resume.loaded_raw(spark, store))
    same(load.quarantine_bad_events(landed), resume.loaded_quarantine(spark, store))
    assert resume.commit_log(spark, store).count() == files
    assert resume.ingest_files(spark, landed, manifest, store, stamp) == 0


def test_resume_stops_within_a_landing_day_and_takes_unlisted_files_last(spark, landed):
    store = fresh()
    manifest = spark.createDataFrame(
        [("b", dt.datetime(2025, 3, 1, 9)), ("c", dt.datetime(2025, 3, 1, 9)), ("empty", dt.datetime(2025, 3, 1, 10))],
        "file_name string, landed_at timestamp",
    )
    names = F.element_at(F.array(*[F.lit(n) for n in "abc"]), (F.col("line_no") % 3 + 1).cast("int"))
    records = landed.limit(60).withColumn("source_file", names).cache()
    stamp = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    loaded = []
    for _ in range(4):
        assert resume.ingest_files(spark, records, manifest, store, stamp, stop_after=1) == 1
        loaded.append({r.source_file for r in resume.commit_log(spark, store).collect()})
    assert loaded == [{"b"}, {"b", "c"}, {"b", "c", "empty"}, {"a", "b", "c", "empty"}]
    same(load.load_raw_events(records, as_of=stamp), resume.loaded_raw(spark, store))


def test_refresh_after_quiet_weeks_reports_the_churn_between(spark, landed):
    store = fresh()
    event_day = F.substring("event_time", 1, 10)
    received = cal.utc_date(F.col("received_at")).cast("string")
    parts = [
        landed.where(event_day.between("2025-03-03", "2025-03-09") & (received <= "2025-03-09")),
        landed.where(event_day.between("2025-03-24", "2025-03-30") & (received >= "2025-03-24")),
    ]
    first_report = spark_rows(incremental.refresh(spark, store, parts[0]))
    incremental.refresh(spark, store, parts[1])
    both = parts[0].unionByName(parts[1])
    expected = growth.growth_accounting(fact.clean_events(load.load_raw_events(both)), "week")
    built = fresh()
    build.build_marts(spark, both, built, both.agg(F.max("received_at")).scalar())
    for name, _ in build.TABLES:
        if name.startswith(("fct_", "s_")):
            full, kept = (io.read_table(spark, os.path.join(path, name)) for path in (built, store))
            same(full.drop("etl_at_utc"), kept)
            assert kept.where(F.col("etl_at_utc").isNull()).count() == 0
    assert expected.count() == 3  # the two active weeks, and the first one's churn in the week after it
    stored = io.read_table(spark, os.path.join(store, "s_user_retention_w"))
    same(expected, stored.select(*expected.columns))
    files = {os.path.join(folder, f) for folder, _, names in os.walk(store) for f in names}
    assert_same_rows(first_report, spark_rows(incremental.refresh(spark, store, parts[0])))
    assert files == {os.path.join(folder, f) for folder, _, names in os.walk(store) for f in names}  # stamps included
