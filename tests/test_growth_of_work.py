"""What jobs hold in memory and how often they run follows the data as it should."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from milemarts import schema as S
from milemarts.operators import activity, deliveries, fact, load, quality, sessions
from milemarts.plans import build, incremental, resume, update
from milemarts.sources.versions import Change
from milemarts.streaming import streams


def plan_of(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def landed(spark):
    """Made-up records: three users on six landing days, a file a day."""
    rows = []
    for day in range(1, 7):
        received = dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc)
        for line, user in enumerate(("u1", "u2", "u3")[: 1 + day % 3]):
            rows.append((f"2025-03-0{day} 10:0{line}:00", user, "earn", "food", "5", "web", "x", "SG", received, f"f{day}.csv", line))
    return spark.createDataFrame(rows, S.LANDED_EVENTS)


@pytest.fixture(scope="module")
def events(landed):
    return fact.clean_events(load.load_raw_events(landed))


def test_ingest_loads_many_landing_days_together(spark, landed, tmp_path):
    manifest = landed.select(F.col("source_file").alias("file_name"), F.col("received_at").alias("landed_at")).distinct()
    stamp = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
    for most, loads in ((1000, 1), (4, 4)):
        store = str(tmp_path / str(most))
        assert resume.ingest_files(spark, landed, manifest, store, stamp, load_records=most) == 6
        assert resume.commit_log(spark, store).select("load_id").distinct().count() == loads
        loaded = resume.loaded_raw(spark, store)
        assert loaded.exceptAll(load.load_raw_events(landed, as_of=stamp)).isEmpty() and loaded.count() == landed.count()


def test_update_sums_new_events_up_once(spark, landed, tmp_path, monkeypatch):
    readers, write = set(), Change._write

    def noted(change, name, rows, part_column):
        if any("/fct_events_d/" in file for file in rows.inputFiles()):
            readers.add(name)
        return write(change, name, rows, part_column)

    monkeypatch.setattr(Change, "_write", noted)
    update.load_new(spark, landed, str(tmp_path))
    assert readers == {"_user_days"}


def test_releases_compare_no_versions(spark, landed, tmp_path, monkeypatch):
    def unwanted(*_):
        raise AssertionError("nobody reads what changed between releases")

    monkeypatch.setattr(update, "changed_rows", unwanted)
    found = update.publish_releases(spark, landed, str(tmp_path), [dt.datetime(2025, 3, 9)], restore=1)
    assert found.where("table_name = 'raw_events_d'").first()["row_count"] == landed.count()


def test_active_users_shuffle_one_row_per_user_and_period(events):
    mart = activity.active_users(events, "day")
    assert "Expand" not in plan_of(mart)
    assert {r.dau for r in mart.where("event_date_utc = '2025-03-05'").collect()} == {3}


def holds_input(df) -> bool:
    """Whether a task that reads the input collects rows of it before they are shuffled."""
    plan = plan_of(df)
    return "Aggregate" in plan[plan.rindex("Exchange") :]


def test_active_users_are_counted_after_the_shuffle(spark):
    rows = [("u1", "food", "SG"), ("u1", "food", "SG"), ("u1", "fuel", "SG"), ("u1", "food", "TH"), ("u2", "fuel", "SG"), (None, "food", "SG")]
    events = spark.createDataFrame(rows, "user_id string, transaction_category string, country string").withColumn("event_date_utc", F.lit("2025-03-01").cast("date"))
    mart = activity.active_users(events, "day")
    assert not holds_input(mart)
    assert {(r.transaction_category, r.country): r.dau for r in mart.collect()} == {
        ("food", "SG"): 1, ("fuel", "SG"): 2, ("food", "TH"): 1, ("food", "all"): 1, ("fuel", "all"): 2, ("all", "SG"): 2, ("all", "TH"): 1, ("all", "all"): 2
    }


def test_active_users_are_counted_in_small_tasks_with_two_sorts(spark, events):
    plan = plan_of(activity.active_users(events, "day", dims=("platform", "country")))
    (dealt,) = re.findall(r"hashpartitioning\(_p#\d+, user_id#\d+, (\d+)\)", plan)
    assert int(dealt) >= 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(re.findall(r"\bSort \[", plan)) == 2


def test_deliveries_are_counted_after_the_shuffle(landed):
    raw = load.load_raw_events(landed)
    found = deliveries.dedup_events(raw.unionByName(raw))
    assert not holds_input(found) and plan_of(found).count("Exchange") == 1
    assert {r.deliveries for r in found.collect()} == {2} and found.count() == landed.count()


def test_profiles_are_formed_after_the_shuffle(landed):
    profiles = fact.user_dimension(load.load_raw_events(landed))
    assert not holds_input(profiles) and plan_of(profiles).count("Exchange") == 1
    assert {r.user_id: str(r.first_event_time) for r in profiles.collect()} == {f"u{n}": f"2025-03-0{day} 10:0{n - 1}:00" for n, day in ((1, 1), (2, 1), (3, 2))}


def test_build_finds_active_days_after_the_shuffle(spark, landed, tmp_path, monkeypatch):
    stored, store = {}, build._store
    monkeypatch.setattr(build, "_store", lambda spark, df, out, name, *rest: store(spark, stored.setdefault(name, df), out, name, *rest))
    build.build_marts(spark, landed, str(tmp_path))
    assert not holds_input(stored["_user_day_segments"])


def test_streamed_days_are_not_scattered_over_tasks(spark, landed, tmp_path):
    for part in range(3):
        landed.coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
    found = streams.stream_event_fact(spark, streams.landed_stream(spark, str(tmp_path / "landed")), str(tmp_path / "out"))
    assert found.count() == 3 * landed.count()
    assert len(found.inputFiles()) == 6


def test_refresh_reports_from_the_stored_fact_alone(spark, landed, tmp_path):
    landed.write.parquet(str(tmp_path / "landed"))
    report = incremental.refresh(spark, str(tmp_path / "store"), spark.read.parquet(str(tmp_path / "landed")))
    assert all("/store/fct_events_d/" in name for name in report.inputFiles())
    assert report.count() == 6


def test_sessions_shuffle_the_events_once(events):
    found = sessions.session_activity(events)
    assert plan_of(found).count("Exchange hashpartitioning") == 2
    assert found.agg(F.sum("events")).first()[0] == events.count()


def test_sessions_across_midnight_and_equal_times(spark):
    times = ["2025-03-01 23:50:00", "2025-03-01 23:50:00", "2025-03-02 00:10:00", "2025-03-02 00:30:00", "2025-03-02 09:00:00", "2025-03-02 09:00:00"]
    rows = spark.createDataFrame([("u1", t) for t in times], "user_id string, t string").select(
        "user_id", F.col("t").cast("timestamp_ntz").alias("event_time_utc"), F.to_date("t").alias("event_date_utc")
    )
    found = {str(r.event_date_utc): (r.events, r.sessions, r.session_seconds) for r in sessions.session_activity(rows).collect()}
    assert found == {"2025-03-01": (2, 1, 2400.0), "2025-03-02": (4, 1, 0.0)}


def test_quality_flags_are_counted_by_file_not_by_record(landed):
    manifest = landed.select(F.col("source_file").alias("file_name")).distinct()
    report = quality.event_quality_report(landed.unionByName(landed.where("source_file = 'f1.csv'")), manifest)
    by_line = re.findall(r"keys=\[source_file#\d+, line_no#\d+L?\], functions=\[(.*?)\]", plan_of(report))
    assert by_line and not any(by_line)
    assert report.where("check = 'duplicate_record'").first()["records"] == landed.where("source_file = 'f1.csv'").count()
