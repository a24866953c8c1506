"""Restartable ingest: load landed files in order behind a commit log.

Files are loaded in (landed_at, file_name) order, then those that occur in
the records but not in the manifest, by name. A run first stages the records
of its files once, partitioned by load, and then makes one load after the other
from its own partition. A load takes whole landing days until it has
``LOAD_RECORDS`` records. It writes to new folders under its own ``load_id``;
only when all rows are stored are its files added to the commit log. Readers
take rows of committed loads only, so what an interrupted load left behind is
never seen, and the restarted run loads those files again.

The number of Spark jobs follows the records, not the files or days, and no
file name comes to the driver.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milemarts import schema as S
from milemarts.functions import calendar as cal
from milemarts.operators import load
from milemarts.sources import tables as io

LOAD_ID = T.StructField("load_id", T.StringType())
QUARANTINE = T.StructType([*S.LANDED_EVENTS.fields, T.StructField("reason", T.StringType())])
COMMITS = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("committed_run", T.TimestampType()), LOAD_ID])

#: Stands for the landing day of files that the manifest does not list; it sorts after all days.
UNLISTED = "unlisted"

#: Records after which a load is complete; an interrupted run repeats about so many at most.
LOAD_RECORDS = 5_000_000


def work_list(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every file once, with its number of records, its landing day and its place within that day."""
    listed = manifest.select(F.col("file_name").alias("source_file"), "landed_at", F.lit(0).cast("long").alias("records"))
    seen = landed.groupBy("source_file").agg(F.lit(None).cast("timestamp").alias("landed_at"), F.count(F.lit(1)).alias("records"))
    files = listed.unionByName(seen).groupBy("source_file").agg(F.min("landed_at").alias("landed_at"), F.sum("records").alias("records"))
    day = F.coalesce(cal.yyyymmdd(cal.utc_date(F.col("landed_at"))), F.lit(UNLISTED))
    in_day = Window.partitionBy("landing_day").orderBy("landed_at", "source_file")
    return files.withColumn("landing_day", day).withColumn("place", F.row_number().over(in_day)).drop("landed_at")


def _stored(spark: SparkSession, store: str, name: str, columns: T.StructType) -> DataFrame:
    """All loads of a stored table; empty before the first one."""
    path = os.path.join(store, name)
    if io.read_if_exists(spark, path) is None:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path)


def commit_log(spark: SparkSession, store: str) -> DataFrame:
    """The committed files: one row per file whose rows are all stored."""
    return _stored(spark, store, "commits", COMMITS)


def _first_days(days: list[Row], most: int) -> list[str]:
    """The first landing day of each load; a load ends before the day that would take it beyond ``most`` records."""
    first, held = [], 0
    for day in days:
        if not first or held + day["records"] > most:
            first.append(day["landing_day"])
            held = 0
        held += day["records"]
    return first


def _load(records: DataFrame, files: DataFrame, store: str, first_day: str, stamp: Column) -> None:
    """Store the rows of one load's files, then commit the files."""
    load_id = f"load_id={first_day}-{uuid.uuid4().hex}"
    load.load_raw_events(records, as_of=stamp).write.parquet(os.path.join(store, "raw", load_id))
    load.quarantine_bad_events(records).write.parquet(os.path.join(store, "quarantine", load_id))
    commits = files.select("source_file", stamp.alias("committed_run"))
    commits.write.parquet(os.path.join(store, "commits", load_id))


def ingest_files(
    spark: SparkSession,
    landed: DataFrame,
    manifest: DataFrame,
    store: str,
    as_of: _dt.datetime | Column | None = None,
    stop_after: int | None = None,
    load_records: int = LOAD_RECORDS,
) -> int:
    """Load the files that are not committed yet; return how many were committed.

    ``stop_after`` ends the run after that many files, as an interruption
    would, also in the middle of a landing day.
    """
    stamp = load.as_of_literal(as_of)
    staged = os.path.join(store, "_staged", uuid.uuid4().hex)
    pending = work_list(landed, manifest).join(commit_log(spark, store), "source_file", "left_anti")
    in_day = Window.partitionBy("landing_day").orderBy("place")
    io.write_table(pending.withColumn("place", F.row_number().over(in_day)), os.path.join(staged, "files"))
    files = io.read_table(spark, os.path.join(staged, "files"))
    totals = [F.count(F.lit(1)).alias("files"), F.sum("records").alias("records")]
    days = files.groupBy("landing_day").agg(*totals).orderBy("landing_day").collect()
    taken, committed = [], 0
    for day in days:
        count = day["files"] if stop_after is None else min(day["files"], stop_after - committed)
        if count <= 0:
            break
        taken.append(day)
        committed += count
        last = (F.col("landing_day") == day["landing_day"]) & (F.col("place") <= count)
    if not taken:
        return 0
    first_days = _first_days(taken, load_records)
    number = sum(((F.col("landing_day") >= day).cast("int") for day in first_days[1:]), F.lit(0))
    chosen = files.where((F.col("landing_day") < taken[-1]["landing_day"]) | last).withColumn("load", number)
    io.write_table(landed.join(chosen.select("source_file", "load"), "source_file"), os.path.join(staged, "records"), partition_by="load")
    columns = T.StructType([*S.LANDED_EVENTS.fields, T.StructField("load", T.IntegerType())])
    records = io.read_table(spark, os.path.join(staged, "records"), columns)
    for i, first_day in enumerate(first_days):
        _load(records.where(F.col("load") == i), chosen.where(F.col("load") == i), store, first_day, stamp)
    return committed


def _committed_rows(spark: SparkSession, store: str, name: str, columns: T.StructType) -> DataFrame:
    rows = _stored(spark, store, name, T.StructType([*columns.fields, LOAD_ID]))
    return rows.join(commit_log(spark, store), ["load_id", "source_file"], "left_semi").select(*columns.names)


def loaded_raw(spark: SparkSession, store: str) -> DataFrame:
    """The raw table assembled from every committed file."""
    return _committed_rows(spark, store, "raw", S.RAW_EVENTS)


def loaded_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The quarantined records of every committed file, as landed."""
    return _committed_rows(spark, store, "quarantine", QUARANTINE)


def resume_ingest_run(
    spark: SparkSession,
    landed: DataFrame,
    manifest: DataFrame,
    store: str,
    as_of: _dt.datetime | Column | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Run, stop after ``stop_after`` files (default half the list), restart, finish.

    Returns the raw table assembled from the committed files.
    """
    if stop_after is None:
        stop_after = work_list(landed, manifest).count() // 2
    ingest_files(spark, landed, manifest, store, as_of, stop_after=stop_after)
    ingest_files(spark, landed, manifest, store, as_of)
    return loaded_raw(spark, store)
