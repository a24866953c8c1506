"""Streaming jobs: a stop and restart loses and repeats nothing.

The small tables' records are split into four Parquet files by landing
time. A first run sees two of them; the other two appear later and a second
run with the same checkpoints picks them up. The results must equal the
batch jobs over all records.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from milemarts import jobs
from milemarts.functions import calendar as cal
from milemarts.functions import cleaning as cl
from milemarts.streaming import streams
from tests.conftest import assert_same_rows, spark_rows


def same(a, b):
    assert_same_rows(spark_rows(a), spark_rows(b.select(*a.columns)))


@pytest.fixture(scope="module")
def source_parts(spark, small_dir):
    landed = jobs.landed_events(spark, small_dir)
    ranked = landed.withColumn("_q", F.ntile(4).over(Window.orderBy("received_at", "source_file", "line_no")))
    parts = []
    root = tempfile.mkdtemp(prefix="milemarts-stream-src-")
    for q in range(1, 5):
        path = os.path.join(root, f"part-{q}")
        ranked.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def run_twice(spark, parts, runner):
    src = tempfile.mkdtemp(prefix="milemarts-stream-in-")
    out = tempfile.mkdtemp(prefix="milemarts-stream-out-")

    def expose(path, i):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(src, f"{i}-{name}"))

    expose(parts[0], 0)
    expose(parts[1], 1)
    runner(spark, streams.landed_stream(spark, src, max_files_per_trigger=1), out)
    expose(parts[2], 2)
    expose(parts[3], 3)
    return runner(spark, streams.landed_stream(spark, src, max_files_per_trigger=1), out)


def test_stream_fact(spark, small_dir, source_parts):
    got = run_twice(spark, source_parts, streams.stream_event_fact)
    same(jobs.fct_events(spark, small_dir), got)


def test_stream_user_lifetime(spark, small_dir, source_parts):
    got = run_twice(spark, source_parts, streams.stream_user_lifetime)
    same(jobs.user_lifetime(spark, small_dir), got)


def test_stream_growth_weekly(spark, small_dir, source_parts):
    got = run_twice(spark, source_parts, streams.stream_growth_accounting_weekly)
    same(jobs.growth_accounting_weekly(spark, small_dir), got)


def test_stream_daily_active_users_with_lateness(spark, small_dir, source_parts):
    got = run_twice(spark, source_parts, streams.stream_active_users_daily)
    raw = jobs.load_raw_events(spark, small_dir).where(F.col("event_time").isNotNull())
    day = F.to_date("event_time")
    on_time = cal.instant_micros(F.col("received_at")) < cal.date_micros(F.date_add(day, 2))
    expected = raw.groupBy(day.alias("event_date")).agg(
        F.count_distinct(F.when(on_time, cl.label_null(F.col("user_id")))).alias("dau"),
        F.count_if(~on_time).alias("dropped_records"),
    )
    same(expected, got)


def test_a_day_closes_without_records_of_its_own(spark, small_dir):
    landed = jobs.landed_events(spark, small_dir).limit(1)
    src, out = tempfile.mkdtemp(prefix="milemarts-stream-in-"), tempfile.mkdtemp(prefix="milemarts-stream-out-")
    closed = []
    for day in ("2025-03-01", "2025-03-02", "2025-03-20"):
        landing = F.timestamp_micros(cal.date_micros(F.lit(day).cast("date")) + 3_600_000_000)
        landed.withColumn("event_time", F.lit(f"{day} 00:30:00")).withColumn("received_at", landing).write.mode("append").parquet(src)
        streams.stream_active_users_daily(spark, streams.landed_stream(spark, src), out)
        days = spark.read.parquet(os.path.join(out, "daily")).where("closed").select(F.col("event_date").cast("string"))
        closed.append(sorted(r[0] for r in days.collect()))
    assert closed == [[], [], ["2025-03-01", "2025-03-02"]]
