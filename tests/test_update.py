"""The regular update of all stored tables, against full builds over the same records."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from milemarts import jobs
from milemarts.operators import load
from milemarts.plans import build, update
from milemarts.sources.versions import Change, Store, put_back
from tests.conftest import assert_same_rows, spark_rows


def fresh():
    return tempfile.mkdtemp(prefix="milemarts-update-")


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    """Records of two weeks and some days around them, invalid and missing times included."""
    day = F.substring("event_time", 1, 10)
    wanted = day.between("2025-03-01", "2025-03-12") | day.isin("2025-01-31", "2025-04-30", "2025-06-02") | ~F.coalesce(day, F.lit("")).like("202_-%")
    return jobs.landed_events(spark, small_dir).where(wanted).cache()


def built(spark, records):
    """Every table as a full build over the records has it, without what tells when it was written."""
    out = fresh()
    build.build_marts(spark, records, out, dt.datetime(2025, 9, 1))
    return {name: build.read_built(spark, out, name).drop(*update.WRITTEN) for name in update.TABLES}


def assert_holds(spark, path, tables):
    store = Store(spark, path)
    for name, want in tables.items():
        found = update.read_mart(store, name)
        assert_same_rows(spark_rows(found.select(*want.columns)), spark_rows(want))
        assert found.where(F.col("etl_at_utc").isNull()).count() == 0


def report(frame):
    return {r["table_name"]: (r["rows_before"], r["rows_after"], r["changed_rows"]) for r in frame.collect()}


def written(path):
    """Data files of a store, without the version lists."""
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet") and "_versions" not in folder}


def test_update_equals_full_builds_and_reports_changes(spark, landed):
    path, last_run = fresh(), dt.datetime(2025, 3, 6, 12)
    early = landed.where(F.col("received_at") < F.lit(last_run.replace(tzinfo=dt.timezone.utc)))
    before, after = built(spark, early), built(spark, landed)
    update.update_tables(spark, landed, path, until=last_run, user_parts=4)
    assert_holds(spark, path, before)
    found = report(update.update_tables(spark, landed, path))
    assert_holds(spark, path, after)
    for name, (rows_before, rows_after, changed) in found.items():
        old, new = before[name], after[name]
        assert (rows_before, rows_after, changed) == (old.count(), new.count(), new.select(*old.columns).exceptAll(old).count()), name
    files = written(path)
    assert report(update.update_tables(spark, landed, path)) == {name: (n, n, 0) for name, (_, n, _) in found.items()}
    assert written(path) == files
    again = put_back(Store(spark, path), 1)
    assert again.version == 3 and written(path) == files
    assert_holds(spark, path, {"s_user_retention_w": before["s_user_retention_w"], "fct_events_d": before["fct_events_d"]})


def test_events_weeks_apart_and_a_failed_run(spark, landed, monkeypatch):
    event_day = F.substring("event_time", 1, 10)
    old, quiet, late = event_day.between("2025-03-03", "2025-03-09"), event_day == "2025-06-02", event_day == "2025-01-31"
    parts = [landed.where(days).withColumn("received_at", F.lit(when).cast("timestamp")) for days, when in ((old, "2025-07-01 00:00:00"), (quiet, "2025-07-02 00:00:00"), (late, "2025-07-03 00:00:00"))]
    path, records = fresh(), None
    for i, part in enumerate(parts):
        records = part if records is None else records.unionByName(part)
        if i:
            # The run stops when everything is written but nothing is published.
            with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
                stopped.setattr(Change, "publish", lambda *_, **__: (_ for _ in ()).throw(KeyboardInterrupt()))
                update.update_tables(spark, records, path)
            assert Store(spark, path).version == i
        update.update_tables(spark, records, path)
    assert_holds(spark, path, built(spark, records))


def test_one_late_event_rewrites_only_its_own_parts(spark, landed):
    path = fresh()
    known = landed.where("user_id is not null")
    update.update_tables(spark, known, path, user_parts=8)
    store = Store(spark, path)
    late = known.orderBy("received_at", "source_file", "line_no").limit(1).withColumn("received_at", F.lit("2026-01-01 00:00:00").cast("timestamp"))
    late = late.withColumn("event_time", F.lit("2025-01-15 10:00:00")).cache()
    files = written(path)
    update.update_tables(spark, late, path)
    new = [os.path.relpath(f, path) for f in written(path) - files]
    parts = lambda table: {f.split("/")[2] for f in new if f.startswith(f"{table}/")}
    assert parts("fct_events_d") == {"dt=20250115"} and parts("s_user_activity_w") == {"dt=20250113"}
    assert len(parts("s_user_total_activity_d")) == len(parts("dim_users")) == 1
    assert_holds(spark, path, built(spark, known.unionByName(late)))
    assert Store(spark, path, store.version).read("fct_events_d").count() + 1 == Store(spark, path).read("fct_events_d").count()


def test_first_run_without_records(spark, landed):
    path = fresh()
    found = report(update.update_tables(spark, landed.limit(0), path))
    assert set(found.values()) == {(0, 0, 0)} and len(found) == 13
    update.update_tables(spark, landed.limit(50), path)
    assert_holds(spark, path, {"s_user_retention_triangle_m": built(spark, landed.limit(50))["s_user_retention_triangle_m"]})


def test_releases_stay_readable_and_the_first_is_put_back(spark, landed):
    path, times = fresh(), [dt.datetime(2020, 1, 1), dt.datetime(2025, 3, 6), dt.datetime(2025, 3, 6)]
    rows = update.publish_releases(spark, landed, path, times, restore=1).collect()
    received = landed.where(F.col("received_at") < F.lit(times[1].replace(tzinfo=dt.timezone.utc)))
    loaded = load.load_raw_events(received).count()
    assert [r["row_count"] for r in rows if r["table_name"] == "raw_events_d"] == [0, loaded, loaded]
    assert {r["release"] for r in rows if r["is_current"]} == {1} and len(rows) == 3 * len(update.TABLES)
    assert update.read_mart(Store(spark, path), "fct_events_d").count() == 0
