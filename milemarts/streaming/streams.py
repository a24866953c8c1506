"""Structured Streaming versions of the fact and the user-level marts.

Landed records are read as a file stream. Every query keeps its progress in
a checkpoint folder, so a stopped query restarts where it left off. Sinks
are exactly-once: file sinks through Spark's sink log, and ``foreachBatch``
sinks by writing each micro-batch's output under its batch id with
partition overwrite, so a replayed batch rewrites the same files instead of
adding to them. Results never depend on the order in which records arrive.

Runs use ``availableNow``: everything present is processed in micro-batches
and the query stops; run again later (same checkpoint) to pick up new files.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarts import schema as S
from milemarts.functions import calendar as cal
from milemarts.functions import cleaning as cl
from milemarts.operators import activity, fact, growth, load
from milemarts.sources import tables as io

LIFETIME_COLUMNS = ["user_id", "first_event_date", "last_event_date", "total_event_count", "total_miles_amount"]


def landed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed event records under ``source`` (a Parquet file or folder) as a stream.

    The file stream source lists a folder or a glob pattern; a single file
    is given as a pattern that matches exactly that file.
    """
    reader = spark.readStream.schema(S.LANDED_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _computed_once(per_batch: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``per_batch`` with each micro-batch kept while it runs, however often it reads the rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            per_batch(batch, batch_id)
        finally:
            batch.unpersist()

    return run


# ---------------------------------------------------------------- event fact


def stream_event_fact(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Append the cleaned fact (partitioned by dt) and the quarantine continuously.

    Returns the fact sink as a batch DataFrame once all available input has
    been processed.
    """
    fact_rows = fact.clean_events(load.load_raw_events(stream))
    bad_rows = load.quarantine_bad_events(stream)
    # As in the batch tables, a day's rows go to few tasks, and a task sorts no more than its part of the days.
    fact_q = (
        fact_rows.hint("rebalance", "dt")
        .writeStream.format("parquet")
        .partitionBy("dt")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "fact"))
        .trigger(availableNow=True)
        .start(os.path.join(out_dir, "fct_events"))
    )
    bad_q = (
        bad_rows.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "quarantine"))
        .trigger(availableNow=True)
        .start(os.path.join(out_dir, "quarantine_events"))
    )
    _run(fact_q)
    _run(bad_q)
    return spark.read.schema(S.FACT_EVENTS).parquet(os.path.join(out_dir, "fct_events")).select(*fact.FACT_COLUMNS)


# ---------------------------------------------------------------- daily active users with a lateness limit


def _on_time(event_date, received_at):
    """On time: landed before midnight UTC that starts the second day after the event date."""
    return cal.instant_micros(received_at) < cal.date_micros(F.date_add(event_date, 2))


def stream_active_users_daily(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Daily active users from on-time records; late records are dropped and counted.

    Each micro-batch stores its distinct on-time (day, user) pairs and its
    late-record counts partitioned by (event_date, batch_id), replacing only
    its own partitions, so a replayed batch rewrites the same files. Then
    only the days the batch touched or closed are recounted, reading just
    those days' partitions, and written to ``daily``. A day closes, with or
    without records of its own in the batch, once some record has landed at
    or after the end of the following day; a closed day's count is final.
    The returned table holds every day seen.
    """
    state = os.path.join(out_dir, "_state")
    daily = os.path.join(out_dir, "daily")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        raw = load.load_raw_events(batch).where(F.col("event_time").isNotNull())
        rows = raw.select(
            F.to_date("event_time").alias("event_date"),
            cl.label_null(F.col("user_id")).alias("user_id"),
            _on_time(F.to_date("event_time"), F.col("received_at")).alias("on_time"),
            "received_at",
        ).withColumn("batch_id", F.lit(batch_id))
        pairs = rows.where("on_time").select("event_date", "user_id", "batch_id").distinct()
        io.write_table(pairs, os.path.join(state, "pairs"), partition_by=["event_date", "batch_id"], dynamic=True)
        late = rows.groupBy("event_date", "batch_id").agg(
            F.count_if(~F.col("on_time")).alias("dropped"), F.max("received_at").alias("last_received")
        )
        io.write_table(late, os.path.join(state, "days"), partition_by=["event_date", "batch_id"], dynamic=True)
        stored_days = spark.read.parquet(os.path.join(state, "days"))
        seen_until = stored_days.agg(F.max("last_received")).scalar()
        seen_before = stored_days.where(F.col("batch_id") < batch_id).agg(F.max("last_received")).scalar()
        closing = _on_time(F.col("event_date"), seen_before) & ~_on_time(F.col("event_date"), seen_until)
        touched = F.broadcast(stored_days.where((F.col("batch_id") == batch_id) | closing).select("event_date").distinct())
        stored_pairs = spark.read.parquet(os.path.join(state, "pairs")).join(touched, "event_date", "left_semi")
        counts = _day_counts(stored_pairs, stored_days.join(touched, "event_date", "left_semi"))
        out = counts.withColumn("closed", ~_on_time(F.col("event_date"), seen_until))
        io.write_table(out, daily, partition_by="event_date", dynamic=True)

    q = (
        stream.writeStream.foreachBatch(_computed_once(per_batch))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "dau"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.schema("dau bigint, dropped_records bigint, closed boolean, event_date date").parquet(daily).select(
        "event_date", "dau", "dropped_records"
    )


def _day_counts(pairs: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct on-time users and late records per day, over all stored batches."""
    dau = pairs.groupBy("event_date").agg(F.count_distinct("user_id").alias("dau"))
    late = days.groupBy("event_date").agg(F.sum("dropped").cast("long").alias("dropped_records"))
    return late.join(dau, "event_date", "left").select(
        F.coalesce(F.col("dau"), F.lit(0)).cast("long").alias("dau"), "dropped_records", "event_date"
    )


# ---------------------------------------------------------------- user lifetime with per-user state


def stream_user_lifetime(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Per-user lifetime kept in Spark's streaming aggregation state.

    The aggregation runs in update mode, so each micro-batch emits exactly
    the users whose summary changed. They are upserted into ``lifetime``:
    the batch writes a new version (a partition named by its batch id)
    holding the previous version's rows with the changed users replaced, so
    a replayed batch rewrites the same version and readers see whole
    versions only.
    """
    f = fact.clean_events(load.load_raw_events(stream))
    summary = activity.user_lifetime(f)
    table = os.path.join(out_dir, "lifetime")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*LIFETIME_COLUMNS)
        stored = io.read_if_exists(spark, table)
        if stored is None:
            current = changed
        else:
            earlier = stored.where(F.col("version") < F.lit(batch_id))
            latest = earlier.agg(F.max("version")).scalar()
            previous = earlier.where(F.col("version") == latest).select(*LIFETIME_COLUMNS)
            current = previous.join(changed.select("user_id"), "user_id", "left_anti").unionByName(changed)
        io.write_table(current.withColumn("version", F.lit(batch_id)), table, partition_by="version", dynamic=True)

    q = (
        summary.writeStream.outputMode("update")
        .foreachBatch(_computed_once(upsert))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "lifetime"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return current_lifetime(spark, table)


def current_lifetime(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of the upserted lifetime table."""
    stored = spark.read.parquet(table)
    latest = stored.agg(F.max("version")).scalar()
    return stored.where(F.col("version") == latest).select(*LIFETIME_COLUMNS)


# ---------------------------------------------------------------- weekly growth accounting


def stream_growth_accounting_weekly(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Weekly growth accounting restated as events arrive.

    Streaming state keeps one row per (user, week) with activity; each
    micro-batch emits the pairs it created or updated, stores them under its
    batch id, and rewrites the growth rows of every week from the earliest
    changed week on (statuses depend on the previous week, churn on the
    next, and the default churn horizon moves with the latest week). The
    restatement windows only the weeks from the one before that on; each
    user's first week is a plain minimum over the stored pairs.
    """
    f = fact.clean_events(load.load_raw_events(stream)).where(F.col("event_date_utc").isNotNull())
    pairs = f.groupBy(F.trunc("event_date_utc", "week").alias("week_start"), "user_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    activity_path = os.path.join(out_dir, "user_weeks")
    growth_path = os.path.join(out_dir, "growth_weekly")

    def restate(batch: DataFrame, batch_id: int) -> None:
        io.write_table(batch.withColumn("batch_id", F.lit(batch_id)), activity_path, partition_by="batch_id", dynamic=True)
        weeks = spark.read.parquet(activity_path)
        previous_last = weeks.where(F.col("batch_id") < F.lit(batch_id)).agg(F.max("week_start")).scalar()
        changed_from = F.least(
            batch.agg(F.min("week_start")).scalar(), F.coalesce(previous_last, F.lit("9999-12-31").cast("date"))
        )
        firsts = weeks.groupBy("user_id").agg(F.min("week_start").alias("first_period"))
        users = weeks.select(F.col("week_start").alias("event_date_utc"), "user_id")
        restated = growth.growth_accounting_since(users, firsts, "week", changed_from)
        io.write_table(restated, growth_path, partition_by="dt", dynamic=True)

    q = (
        pairs.writeStream.outputMode("update")
        .foreachBatch(_computed_once(restate))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "growth"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    schema = (
        "week_start date, new_user_count bigint, retained_user_count bigint, "
        "resurrected_user_count bigint, churned_user_count bigint, dt string"
    )
    return spark.read.schema(schema).parquet(growth_path)


__all__ = [
    "current_lifetime",
    "landed_stream",
    "stream_active_users_daily",
    "stream_event_fact",
    "stream_growth_accounting_weekly",
    "stream_user_lifetime",
]
