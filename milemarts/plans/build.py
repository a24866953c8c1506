"""The whole batch build: landed records to raw table, dimensions, fact and marts.

Each stage writes its table and the next stage reads the stored copy, so
lineage is cut at every table: a lost executor costs at most the stage that
was running, and later stages scan compact columnar data instead of
recomputing from the landed text.

The marts are built from the smallest stored table that holds what they
need:

* active users (day, week, month) from the distinct (day, user, country,
  category) rows, a table far smaller than the events;
* growth accounting and retention triangles from the stored per-user
  weekly and monthly activity, never from events.

Every written row carries the run's ``etl_at_utc``. Tables are replaced in
full; the raw table, the fact and the period marts are partitioned by ``dt``.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarts.functions import calendar as cal
from milemarts.operators import activity, cohorts, fact, growth, load
from milemarts.sources import tables as io

# Stored tables in build order, with whether each is partitioned by dt.
TABLES: tuple[tuple[str, bool], ...] = (
    ("raw_events_d", True),
    ("dim_users", False),
    ("dim_date", False),
    ("fct_events_d", True),
    ("s_active_users_d", True),
    ("s_active_users_w", True),
    ("s_active_users_m", True),
    ("s_user_total_activity_d", False),
    ("s_user_activity_w", True),
    ("s_user_activity_m", True),
    ("s_user_retention_w", True),
    ("s_user_retention_m", True),
    ("s_user_retention_triangle_w", False),
    ("s_user_retention_triangle_m", False),
)
QUARANTINE_TABLE = "quarantine_events"


def _store(spark: SparkSession, df: DataFrame, out_dir: str, name: str, dt: bool, stamp: Column | None) -> DataFrame:
    """Write ``df`` (stamped) as table ``name`` and return the stored copy."""
    if stamp is not None and "etl_at_utc" not in df.columns:
        df = df.withColumn("etl_at_utc", stamp)
    path = os.path.join(out_dir, name)
    io.write_table(df, path, partition_by="dt" if dt else None)
    stored = io.read_table(spark, path, df.schema)
    return stored.select(*df.columns)


def fixed_stamp(spark: SparkSession, as_of: _dt.datetime | Column | None) -> Column:
    """The run's load instant as a literal, evaluated once for all tables.

    An ``as_of`` given as a column (such as the latest landing time of the
    input) is evaluated here, a single value, so every table carries the
    same stamp and no table re-scans the input for it.
    """
    if isinstance(as_of, Column):
        micros = spark.range(1).select(F.unix_micros(as_of.cast("timestamp")).alias("m")).first()["m"]
        if micros is None:
            as_of = None
        else:
            as_of = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)
    return load.as_of_literal(as_of)


def as_fact(period_table: DataFrame, start_col: str) -> DataFrame:
    """A per-user period table in the shape the growth and cohort code reads."""
    return period_table.select(F.col(start_col).alias("event_date_utc"), "user_id")


def build_marts(
    spark: SparkSession,
    landed: DataFrame,
    out_dir: str,
    as_of: _dt.datetime | Column | None = None,
) -> DataFrame:
    """Build all fourteen tables under ``out_dir``; return (table_name, row_count).

    Invalid-time records are appended to ``quarantine_events`` (partitioned
    by landing day, replaced per day on reruns). Empty input yields
    empty tables that read back with their full schemas.
    """
    stamp = fixed_stamp(spark, as_of)
    written: dict[str, DataFrame] = {}

    # The quarantine is appended to by landing day: a run replaces only the
    # landing days it carries, so reruns never duplicate quarantined rows.
    quarantined = load.quarantine_bad_events(landed).withColumn("batch_date", cal.utc_date(F.col("received_at")))
    io.write_table(quarantined, os.path.join(out_dir, QUARANTINE_TABLE), partition_by="batch_date", dynamic=True)
    raw = _store(spark, load.load_raw_events(landed, as_of=stamp), out_dir, "raw_events_d", True, None)
    written["raw_events_d"] = raw
    written["dim_users"] = _store(spark, fact.user_dimension(raw), out_dir, "dim_users", False, stamp)

    fact_df = fact.clean_events(raw)
    stored_fact = _store(spark, fact_df, out_dir, "fct_events_d", True, stamp)
    written["fct_events_d"] = stored_fact
    fact_cols = stored_fact.select(*fact.FACT_COLUMNS)
    written["dim_date"] = _store(spark, fact.date_dimension_for(fact_cols), out_dir, "dim_date", False, stamp)

    # Working table shared by the three active-user marts; read in full, so
    # it is not partitioned.
    segments = _store(
        spark,
        activity.deal(fact_cols.select("event_date_utc", "user_id", "country", "transaction_category"), "event_date_utc", "user_id").distinct(),
        out_dir,
        "_user_day_segments",
        False,
        None,
    )
    for name, grain in (("s_active_users_d", "day"), ("s_active_users_w", "week"), ("s_active_users_m", "month")):
        written[name] = _store(spark, activity.active_users(segments, grain), out_dir, name, True, stamp)

    written["s_user_total_activity_d"] = _store(
        spark,
        activity.user_lifetime(fact_cols).withColumn("dt", F.date_format(cal.utc_date(stamp), "yyyy-MM-dd")),
        out_dir,
        "s_user_total_activity_d",
        False,
        stamp,
    )
    weekly = _store(spark, activity.user_activity(fact_cols, "week"), out_dir, "s_user_activity_w", True, stamp)
    monthly = _store(spark, activity.user_activity(fact_cols, "month"), out_dir, "s_user_activity_m", True, stamp)
    written["s_user_activity_w"], written["s_user_activity_m"] = weekly, monthly

    week_users = as_fact(weekly, "week_start_date")
    month_users = as_fact(monthly, "month_start_date")
    written["s_user_retention_w"] = _store(
        spark, growth.growth_accounting(week_users, "week"), out_dir, "s_user_retention_w", True, stamp
    )
    written["s_user_retention_m"] = _store(
        spark, growth.growth_accounting(month_users, "month"), out_dir, "s_user_retention_m", True, stamp
    )
    run_day = cal.yyyymmdd(cal.utc_date(stamp))
    written["s_user_retention_triangle_w"] = _store(
        spark,
        cohorts.retention_triangle(week_users, "week").withColumn("dt", run_day),
        out_dir,
        "s_user_retention_triangle_w",
        False,
        stamp,
    )
    written["s_user_retention_triangle_m"] = _store(
        spark,
        cohorts.retention_triangle(month_users, "month").withColumn("dt", run_day),
        out_dir,
        "s_user_retention_triangle_m",
        False,
        stamp,
    )

    counts = [(name, written[name].count()) for name, _ in TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def read_built(spark: SparkSession, out_dir: str, name: str, schema=None) -> DataFrame:
    """A table written by :func:`build_marts`."""
    return io.read_table(spark, os.path.join(out_dir, name), schema)


