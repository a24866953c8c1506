"""Incremental maintenance: refresh by landing day instead of full rebuilds.

A *batch* is the set of landed records received on one UTC date
(``batch_date``). The stored fact is partitioned by (``dt``, ``batch_date``):
a batch owns the sub-partitions of its own landing day, so applying it
overwrites exactly the ``dt`` partitions it touches, re-applying it rewrites
the same files with the same rows, and a backlog of days can be applied in
one run with the same result as applying them one by one, since days never
share a sub-partition. A per-user summary of each landing day is stored the
same way (partitioned by ``batch_date``), and the lifetime table is the
merge of those summaries, so no refresh rescans the fact for it.

Marts are refreshed only for the periods a run touches: daily marts for the
touched dates, weekly and monthly marts for whole touched weeks and months,
growth accounting for the touched periods and every later one (a status
depends on the previous period, churn on the next). Triangles are rebuilt
from the stored per-user activity, never from events, because a late event
can move a user's first date and so their cohort.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milemarts import schema as S
from milemarts.functions import calendar as cal
from milemarts.functions.calendar import grain_of
from milemarts.functions.numeric import exact_sum
from milemarts.operators import activity, cohorts, fact, growth, load
from milemarts.plans import build
from milemarts.sources import tables as io

LIFETIME_COLUMNS = ["user_id", "first_event_date", "last_event_date", "total_event_count", "total_miles_amount"]
DIMENSION_COLUMNS = ["user_id", "platform", "utm_source", "country", "first_event_time", "last_event_time"]


def dated_fact(landed: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The fact of a set of landed records, with each row's ``batch_date``."""
    raw = load.load_raw_events(landed, as_of=as_of).withColumn("batch_date", cal.utc_date(F.col("received_at")))
    return fact.clean_events(raw, keep=("batch_date",))


# ---------------------------------------------------------------- lifetime merge


def merge_lifetime(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold a per-user summary of new records into a previous lifetime table.

    The earlier first date and the later last date win; counts add, and
    amounts add with a NULL side counting as absent (NULL only when both
    are). Users on one side keep their row. Equal to the lifetime over both
    record sets, for any split.
    """
    return fold_lifetimes(previous.select(*LIFETIME_COLUMNS).unionByName(delta.select(*LIFETIME_COLUMNS)))


def fold_lifetimes(parts: DataFrame) -> DataFrame:
    """One lifetime row per user from any number of partial summaries."""
    return parts.groupBy("user_id").agg(
        F.min("first_event_date").alias("first_event_date"),
        F.max("last_event_date").alias("last_event_date"),
        F.sum("total_event_count").cast("long").alias("total_event_count"),
        exact_sum(F.col("total_miles_amount")).alias("total_miles_amount"),
    )


def lifetime_of(landed: DataFrame) -> DataFrame:
    """The lifetime table over a set of landed records."""
    return activity.user_lifetime(fact.clean_events(load.load_raw_events(landed)))


def _day(day: _dt.date | Column) -> Column:
    return day if isinstance(day, Column) else F.lit(day).cast("date")


def write_snapshot(spark: SparkSession, snapshot: DataFrame, store: str, day: _dt.date) -> DataFrame:
    """Write ``snapshot`` as the dated partition ``day`` of the snapshot table.

    Only that partition is replaced, so earlier snapshots are never touched
    and writing the same snapshot again changes nothing.
    """
    io.write_table(snapshot.withColumn("snapshot_date", _day(day)), store, partition_by="snapshot_date", dynamic=True)
    return read_snapshot(spark, store, day)


def read_snapshot(spark: SparkSession, store: str, day: _dt.date) -> DataFrame:
    return spark.read.parquet(store).where(F.col("snapshot_date") == _day(day)).select(*LIFETIME_COLUMNS)


def lifetime_merge_run(
    spark: SparkSession,
    landed: DataFrame,
    store: str,
    cutoff: _dt.datetime = _dt.datetime(2025, 6, 1, tzinfo=_dt.timezone.utc),
) -> DataFrame:
    """Snapshot the records received before ``cutoff``, then merge the rest.

    The previous snapshot is dated the day before the cutoff and the merged
    one the cutoff day; both are separate partitions of the snapshot table,
    and the merge reads the stored previous snapshot.
    """
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=_dt.timezone.utc)
    before = F.col("received_at") < F.lit(cutoff).cast("timestamp")
    cutoff_day = cutoff.astimezone(_dt.timezone.utc).date()
    previous = write_snapshot(spark, lifetime_of(landed.where(before)), store, cutoff_day - _dt.timedelta(days=1))
    delta = lifetime_of(landed.where(~before))
    return write_snapshot(spark, merge_lifetime(previous, delta), store, cutoff_day)


# ---------------------------------------------------------------- snapshot chain


def advance_snapshot(spark: SparkSession, store: str, day: _dt.date, day_records: DataFrame) -> DataFrame:
    """Snapshot ``day`` = the latest earlier snapshot merged with the day's records.

    A failed day is redone by calling this again: it reads only earlier
    snapshots and replaces only its own partition. Rows carry
    ``updated_on``, the last landing day that changed them.
    """
    delta = lifetime_of(day_records).withColumn("updated_on", _day(day))
    stored = io.read_if_exists(spark, store)
    if stored is not None:
        earlier = stored.where(F.col("snapshot_date") < _day(day))
        latest = earlier.agg(F.max("snapshot_date")).scalar()
        previous = earlier.where(F.col("snapshot_date") == latest).drop("snapshot_date")
    else:
        previous = delta.limit(0)
    merged = merge_lifetime(previous, delta)
    changed = delta.select("user_id", "updated_on")
    kept = previous.select("user_id", F.col("updated_on").alias("_prev_updated"))
    out = (
        merged.join(changed, "user_id", "left")
        .join(kept, "user_id", "left")
        .select(*LIFETIME_COLUMNS, F.coalesce("updated_on", "_prev_updated").alias("updated_on"))
    )
    io.write_table(out.withColumn("snapshot_date", _day(day)), store, partition_by="snapshot_date", dynamic=True)
    return read_snapshot(spark, store, day)


def build_snapshot_chain(spark: SparkSession, landed: DataFrame, store: str) -> DataFrame:
    """Every daily snapshot of the chain, written in one job; returns a summary.

    The records are summarised once per user and landing day; a running
    aggregate over each user's landing days (a window per user, at most one
    row per day) gives the user's lifetime row as of each day it changed,
    and that row is repeated for the landing days until the user's next
    change. Snapshot ``d`` thus holds every user seen by ``d`` as of ``d``,
    which is what merging each day into the previous snapshot gives.

    Output: one row per landing day with the snapshot's users, the sum of
    its event counts and the users whose row changed that day.
    """
    f = dated_fact(landed)
    user_days = f.groupBy("user_id", "batch_date").agg(
        F.min("event_date_utc").alias("first_event_date"),
        F.max("event_date_utc").alias("last_event_date"),
        F.count(F.lit(1)).alias("total_event_count"),
        exact_sum(F.col("miles_amount")).alias("total_miles_amount"),
    )
    landing_days = landed.select(cal.utc_date(F.col("received_at")).alias("snapshot_date")).distinct()
    last_day = landing_days.agg(F.max("snapshot_date")).scalar()
    by_day = Window.partitionBy("user_id").orderBy("batch_date")
    upto = by_day.rowsBetween(Window.unboundedPreceding, 0)
    running = user_days.select(
        "user_id",
        F.col("batch_date").alias("updated_on"),
        F.min("first_event_date").over(upto).alias("first_event_date"),
        F.max("last_event_date").over(upto).alias("last_event_date"),
        F.sum("total_event_count").over(upto).cast("long").alias("total_event_count"),
        exact_sum(F.col("total_miles_amount"), upto).alias("total_miles_amount"),
        F.lead("batch_date").over(by_day).alias("_next"),
    )
    until = F.coalesce(F.date_sub(F.col("_next"), 1), last_day)
    expanded = running.select(
        *LIFETIME_COLUMNS, "updated_on", F.explode(F.sequence(F.col("updated_on"), until)).alias("snapshot_date")
    )
    # Landing days form a calendar-bounded set (one row per day), so the
    # semi join broadcasts it.
    snapshots = expanded.join(F.broadcast(landing_days), "snapshot_date", "left_semi")
    io.write_table(snapshots, store, partition_by="snapshot_date", dynamic=True)
    return snapshot_summary(spark, store, landing_days)


def snapshot_summary(spark: SparkSession, store: str, landing_days: DataFrame) -> DataFrame:
    """Per landing day: the snapshot's users, total events and users changed that day.

    A day whose snapshot is empty (no loadable record received yet) reads 0.
    """
    per_snapshot = (
        spark.read.parquet(store)
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("total_event_count").cast("long").alias("total_events"),
            F.count_if(F.col("updated_on") == F.col("snapshot_date")).alias("users_changed"),
        )
    )
    return landing_days.join(per_snapshot, "snapshot_date", "left").select(
        "snapshot_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("users", "total_events", "users_changed")],
    )


# ---------------------------------------------------------------- user dimension upsert


def upsert_dimension(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge a batch's user profiles into the stored dimension.

    New users are inserted. For existing ones the first time becomes the
    earlier and the last time the later; attributes are replaced only when
    the batch holds an earlier first event, or an equal one with smaller
    (platform, utm_source, country). Every rule is a min or max, so applying
    a batch twice changes nothing and batch order does not matter.
    """
    return merge_profiles(current.select(*DIMENSION_COLUMNS).unionByName(delta.select(*DIMENSION_COLUMNS)))


def merge_profiles(both: DataFrame) -> DataFrame:
    """One profile per user from any number of partial ones."""
    first = F.min(
        F.when(
            F.col("first_event_time").isNotNull(),
            F.struct("first_event_time", "platform", "utm_source", "country"),
        )
    )
    merged = both.groupBy("user_id").agg(first.alias("_f"), F.max("last_event_time").alias("last_event_time"))
    return merged.select(
        "user_id",
        F.col("_f.platform").alias("platform"),
        F.col("_f.utm_source").alias("utm_source"),
        F.col("_f.country").alias("country"),
        F.col("_f.first_event_time").alias("first_event_time"),
        "last_event_time",
    )


def apply_dimension_batch(spark: SparkSession, store: str, version: str, batch_landed: DataFrame) -> DataFrame:
    """Upsert a batch of landed records into the stored dimension as ``version``.

    Versions are partitions of the store (for daily batches, the landing
    date as yyyyMMdd); each run reads the latest earlier version and writes
    only its own, so rerunning a batch replaces just what it wrote.
    """
    delta = fact.user_dimension(load.load_raw_events(batch_landed))
    stored = io.read_if_exists(spark, store)
    if stored is not None:
        earlier = stored.where(F.col("version") < F.lit(version))
        latest = earlier.agg(F.max("version")).scalar()
        current = earlier.where(F.col("version") == latest).drop("version")
    else:
        current = delta.limit(0)
    merged = upsert_dimension(current, delta).withColumn("version", F.lit(version))
    io.write_table(merged, store, partition_by="version", dynamic=True)
    return spark.read.parquet(store).where(F.col("version") == F.lit(version)).select(*DIMENSION_COLUMNS)


# ---------------------------------------------------------------- fact and mart refresh


def read_fact(spark: SparkSession, store: str) -> DataFrame:
    """The incrementally maintained fact, with each row's ``batch_date``."""
    schema = T.StructType([*S.FACT_EVENTS.fields, T.StructField("batch_date", T.DateType())])
    return spark.read.schema(schema).parquet(os.path.join(store, "fct_events_d"))


def apply_batches(spark: SparkSession, store: str, landed_batch: DataFrame, stamp: Column) -> DataFrame:
    """Write the fact and per-user summary sub-partitions of the given landing days.

    Returns the distinct (dt, batch_date) pairs written. Quarantined records
    touch no partition. Both writes replace only the batch's own landing
    days, so a replay rewrites the same rows.
    """
    rows = dated_fact(landed_batch)
    stamped = rows.withColumn("etl_at_utc", stamp)
    io.write_table(stamped, os.path.join(store, "fct_events_d"), partition_by=["dt", "batch_date"], dynamic=True)
    summary = rows.groupBy("batch_date", "user_id").agg(
        F.min("event_date_utc").alias("first_event_date"),
        F.max("event_date_utc").alias("last_event_date"),
        F.count(F.lit(1)).alias("total_event_count"),
        exact_sum(F.col("miles_amount")).alias("total_miles_amount"),
    )
    io.write_table(summary, os.path.join(store, "_user_day_summary"), partition_by="batch_date", dynamic=True)
    return rows.select("dt", "batch_date").distinct()


def _covering_days(days: list[_dt.date], grain: str) -> set[_dt.date]:
    """Every date of the weeks (Monday to Sunday) or months containing ``days``."""
    out: set[_dt.date] = set()
    for d in days:
        if grain == "week":
            start = d - _dt.timedelta(days=d.weekday())
            out.update(start + _dt.timedelta(days=i) for i in range(7))
        else:
            start = d.replace(day=1)
            nxt = (start + _dt.timedelta(days=32)).replace(day=1)
            out.update(start + _dt.timedelta(days=i) for i in range((nxt - start).days))
    return out


def _period_before(start: _dt.date, grain: str) -> _dt.date:
    """The start of the week or month before the one starting on ``start``."""
    if grain == "week":
        return start - _dt.timedelta(days=7)
    return (start.replace(day=1) - _dt.timedelta(days=1)).replace(day=1)


def _period_after(start: _dt.date, grain: str) -> _dt.date:
    """The start of the week or month after the one starting on ``start``."""
    return start + _dt.timedelta(days=7) if grain == "week" else (start + _dt.timedelta(days=32)).replace(day=1)


def _dt_filter(dts: set[str | None]) -> Column:
    """A ``dt`` predicate the Parquet scan prunes partitions with."""
    values = sorted(v for v in dts if v is not None)
    cond = F.col("dt").isin(values) if values else F.lit(False)
    return cond | F.col("dt").isNull() if None in dts else cond


def refresh_marts(spark: SparkSession, store: str, touched_dts: set[str | None], stamp: Column) -> None:
    """Recompute the marts for the periods of the touched ``dt`` values.

    The fact is read with a ``dt`` filter (the touched days for daily marts,
    every day of the touched weeks or months for the others), so the scan
    reads only those partitions. Growth is restated for the touched periods
    and all later ones from the stored per-user activity; triangles and
    lifetime are rebuilt from the stored per-user tables. Written rows carry
    the run's ``stamp``, and tables without periods its date as ``dt``, as in
    the full build.
    """
    run_date = cal.utc_date(stamp)
    f = read_fact(spark, store).drop("batch_date")
    io.write_table(
        activity.active_users(f.where(_dt_filter(touched_dts)), "day").withColumn("etl_at_utc", stamp),
        os.path.join(store, "s_active_users_d"),
        partition_by="dt",
        dynamic=True,
    )
    summaries = spark.read.parquet(os.path.join(store, "_user_day_summary"))
    lifetime_path = os.path.join(store, "s_user_total_activity_d")
    dated = fold_lifetimes(summaries).withColumn("dt", cal.iso_date(run_date))
    io.write_table(dated.withColumn("etl_at_utc", stamp), lifetime_path)
    lifetime = io.read_table(spark, lifetime_path)
    days = [_dt.datetime.strptime(v, "%Y%m%d").date() for v in touched_dts if v is not None]
    for grain, suffix in (("week", "w"), ("month", "m")):
        if not days:
            continue
        g = grain_of(grain)
        covering = {d.strftime("%Y%m%d") for d in _covering_days(days, grain)}
        scope = f.where(_dt_filter(covering))
        known = io.read_if_exists(spark, os.path.join(store, f"s_user_activity_{suffix}"))
        latest = known.agg(F.max(g.start_col)).first()[0] if known is not None else None
        for name, mart in (("active_users", activity.active_users(scope, grain)), ("user_activity", activity.user_activity(scope, grain))):
            path = os.path.join(store, f"s_{name}_{suffix}")
            io.write_table(mart.withColumn("etl_at_utc", stamp), path, partition_by="dt", dynamic=True)
        stored_activity = io.read_table(spark, os.path.join(store, f"s_user_activity_{suffix}"))
        users = stored_activity.select(F.col(g.start_col).alias("event_date_utc"), "user_id")
        # Users of the latest period known so far churn in the next one, even if
        # the new events lie further on.
        first_touched = min([*_covering_days(days, grain), *([_period_after(latest, grain)] if latest else [])])
        # Only periods from one before the first touched one are read (the
        # activity is partitioned by period start); first periods come from
        # the lifetime table.
        before = _period_before(first_touched, grain)
        recent = stored_activity.where(F.col("dt") >= F.lit(before.strftime("%Y%m%d"))).select(
            F.col(g.start_col).alias("event_date_utc"), "user_id"
        )
        firsts = lifetime.where(F.col("first_event_date").isNotNull()).select(
            "user_id", g.start(F.col("first_event_date")).alias("first_period")
        )
        restated = growth.growth_accounting_since(recent, firsts, grain, first_touched)
        retention = os.path.join(store, f"s_user_retention_{suffix}")
        io.write_table(restated.withColumn("etl_at_utc", stamp), retention, partition_by="dt", dynamic=True)
        triangle = cohorts.retention_triangle(users, grain).withColumn("dt", cal.yyyymmdd(run_date))
        io.write_table(triangle.withColumn("etl_at_utc", stamp), os.path.join(store, f"s_user_retention_triangle_{suffix}"))


def _landing_days(landed: DataFrame) -> DataFrame:
    """Per landing day of some records: their latest landing time, number, and a checksum that ignores their order."""
    row = F.xxhash64(*[F.col(f.name) for f in S.LANDED_EVENTS.fields]).cast("decimal(38,0)")
    day = cal.utc_date(F.col("received_at")).alias("batch_date")
    return landed.groupBy(day).agg(F.max("received_at").alias("latest"), F.count("*").alias("records"), F.sum(row).alias("checksum"))


def refresh(spark: SparkSession, store: str, landed_batch: DataFrame) -> DataFrame:
    """Apply the landing days in ``landed_batch`` and refresh the marts.

    The touched ``dt`` values (at most one per calendar date) are brought to
    the driver as a short list so that every later read prunes partitions
    statically. Returns one row per (batch_date, dt) of the batch with
    ``rows_after``: the fact rows with that ``dt`` among records received on
    or before ``batch_date``, counted from the stored fact.

    Days that were applied before with the same records are left out, so
    applying a batch again changes no stored table. A day is noted as applied
    at the end, so one whose run failed is applied again. The load stamp is
    the latest landing time applied so far and never goes back.
    """
    applied_path = os.path.join(store, "_applied_days")
    days = _landing_days(landed_batch)
    applied = io.read_if_exists(spark, applied_path)
    if applied is not None:
        days = days.join(applied, ["batch_date", "records", "checksum"], "left_anti")
    # One row per landing day.
    new_days = days.select("batch_date", "latest", "records", "checksum").collect()
    # One row per event date and landing day.
    pairs = dated_fact(landed_batch).select("dt", "batch_date").distinct().collect()
    touched = spark.createDataFrame(pairs, "dt string, batch_date date")
    if new_days:
        latest = max(r["latest"] for r in new_days)
        if applied is not None:
            latest = max(latest, applied.agg(F.max("latest")).first()[0])
        stamp = build.fixed_stamp(spark, F.lit(latest))
        batch = landed_batch.where(cal.utc_date(F.col("received_at")).isin([r["batch_date"] for r in new_days]))
        apply_batches(spark, store, batch, stamp)
        applied_now = {r["batch_date"] for r in new_days}
        refresh_marts(spark, store, {r["dt"] for r in pairs if r["batch_date"] in applied_now}, stamp)
        noted = spark.createDataFrame(new_days, "batch_date date, latest timestamp, records long, checksum decimal(38,0)")
        noted.coalesce(1).write.mode("append").parquet(applied_path)
    touched_dts = {r["dt"] for r in pairs}
    counts = (
        read_fact(spark, store)
        .where(_dt_filter(touched_dts))
        .groupBy("dt", "batch_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = F.sum("n").over(Window.partitionBy("dt").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0))
    after = counts.withColumn("rows_after", running.cast("long"))
    batch_days = F.broadcast(touched.select("batch_date").distinct())
    written = after.join(batch_days, "batch_date", "left_semi")
    return written.join(
        F.broadcast(touched), written["dt"].eqNullSafe(touched["dt"]) & (written["batch_date"] == touched["batch_date"]), "left_semi"
    ).select("batch_date", "dt", "rows_after")
