"""The regular update of every stored table from the records landed since the last run.

Every count in the marts is a sum over users: what one user adds to the active
users, growth counts and cohorts depends on that user's active days alone. So
only users with new events are looked at. What they added before is subtracted,
what they add now is added, however far apart old and new events lie. Active
users are restated only in weeks and months with new events.

New records are added to the raw table and the fact, whose stored partitions are
not touched. They are then summed up once per user, day and segment, and these
much fewer rows give all totals: those per user and period are added up for the
periods that have new events; lifetimes and profiles are merged in the parts of
the user tables that hold a changed user.

All tables of a run are published together (see ``sources.versions``), with the
landing time up to which records are loaded. A run that fails changes nothing
and can be repeated without counting a record twice. The first run on an empty
store builds all tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milemarts.functions import calendar as cal
from milemarts.functions import numeric as num
from milemarts.functions.calendar import Grain, grain_of
from milemarts.functions.cleaning import NULL_LABEL
from milemarts.functions.numeric import exact_sum
from milemarts.operators import activity, cohorts, fact, growth, load
from milemarts.plans import build, incremental
from milemarts.sources import tables as io
from milemarts.sources.versions import Change, Store, changed_rows, put_back

#: Parts of the tables with a row per user; set when a store is first filled.
USER_PARTS = 16
#: Columns that say when a row was written, and where; they are no part of its content.
WRITTEN = ("etl_at_utc", "dt", "user_part")
#: The tables that are kept: those of the full build but for the calendar.
TABLES = tuple(name for name, _ in build.TABLES if name != "dim_date")

_GRAINS = (("day", "d"), ("week", "w"), ("month", "m"))
_SEGMENT = ["event_date_utc", "user_id", "country", "transaction_category"]
_TOTALS = ["total_event_count", "total_miles_amount"]
_STATUSES = ["new_user_count", "retained_user_count", "resurrected_user_count", "churned_user_count"]
#: Marks subtotals until they are shown; a data value may read like their label.
_SUBTOTAL = "\x00"
_FOREVER = _dt.date(9999, 12, 31)


def read_mart(store: Store, name: str) -> DataFrame:
    """A kept table as the full build has it."""
    return store.read(name).drop("user_part")


def restate(stored: DataFrame | None, before: DataFrame | None, now: DataFrame, counts: list[str]) -> DataFrame:
    """Counts per key after some users changed: ``stored`` less what they added before, plus what they add now.

    Keys are all columns but ``counts``; those whose counts are all 0 are left out.
    """
    keys = [c for c in now.columns if c not in counts]
    rows = now
    if before is not None:
        rows = rows.unionByName(before.select(*keys, *[(-F.col(c)).alias(c) for c in counts]))
    if stored is not None:
        rows = rows.unionByName(stored.select(*keys, *counts))
    sums = rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    return sums.where(F.greatest(*[F.col(c) for c in counts], F.lit(0)) > 0)


def _user_part(parts: int) -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int").alias("user_part")


def _parts_of(rows: DataFrame, column: str) -> list[str | None]:
    """The partitions that some rows belong to: dates, or user parts, so a short list."""
    return [r[0] for r in rows.select(F.col(column).cast("string")).distinct().collect()]


def _merge_parts(change: Change, name: str, new: DataFrame, parts: list[str | None], part_column: str, merge, stamp: Column) -> None:
    """Merge ``new`` into ``parts``, the partitions of a table that it touches, and write only these."""
    stored = change.before.read(name, parts)
    merged = merge(new if stored is None else stored.select(*new.columns).unionByName(new))
    change.replace_parts(name, merged.withColumn("etl_at_utc", stamp), part_column)


def _day_totals(events: DataFrame) -> DataFrame:
    """Event count and miles per user, day and segment. Events without a date count as a day of their own."""
    dealt = activity.deal(events.select(*_SEGMENT, "miles_amount"), "event_date_utc", "user_id")
    return dealt.groupBy(*_SEGMENT).agg(F.count(F.lit(1)).alias("total_event_count"), exact_sum(F.col("miles_amount")).alias("total_miles_amount"))


def _period_totals(days: DataFrame, grain: Grain) -> DataFrame:
    """Dated day totals as rows of the table with a row per user and period, to be added up."""
    start = grain.start(F.col("event_date_utc"))
    dated = days.where(F.col("event_date_utc").isNotNull())
    return dated.select(start.alias(grain.start_col), grain.label(start).alias(grain.label_col), "user_id", *_TOTALS, cal.yyyymmdd(start).alias("dt"))


def _add_totals(grain: Grain):
    """Sum event counts and miles per user and period."""

    def merge(rows: DataFrame) -> DataFrame:
        totals = [F.sum("total_event_count").cast("long").alias("total_event_count"), exact_sum(F.col("total_miles_amount")).alias("total_miles_amount")]
        return rows.groupBy(grain.start_col, grain.label_col, "user_id", "dt").agg(*totals)

    return merge


def _near(days: DataFrame) -> Column:
    """Whether a date lies in the week or month of one of ``days``, or is missing. Other periods keep their active users."""
    date = F.col("event_date_utc")
    week, month = [F.unix_date(grain_of(grain).start(date)) for grain, _ in _GRAINS[1:]]
    # One number per week and month with new events.
    starts = [r[0] for r in days.where(date.isNotNull()).select(F.explode(F.array(week, month))).distinct().collect()]
    return date.isNull() | week.isin(starts) | month.isin(starts)


def _cohort_cells(days: DataFrame, grain: Grain) -> DataFrame:
    return cohorts.cohort_activity(days, grain).groupBy(grain.cohort_col, grain.offset_col).agg(F.count("*").alias("retained_users"))


def _triangle(cells: DataFrame, grain: Grain) -> DataFrame:
    """Cohort sizes and rates; every user is active in the first period of their cohort."""
    size = F.max(F.when(F.col(grain.offset_col) == 0, F.col("retained_users"))).over(Window.partitionBy(grain.cohort_col))
    sized = cells.withColumn("cohort_size", size)
    return sized.withColumn("retention_rate", num.rate(F.col("retained_users"), F.col("cohort_size")))


def _update_counts(change: Change, days: DataFrame, parts: list[str | None], stamp: Column, work: str) -> None:
    """Restate all counts of the users with new ``days``. These tables have a row per period and segment, whatever the number of users."""
    store, run_day = change.before, cal.yyyymmdd(cal.utc_date(stamp))
    stored = lambda df, name: (df.write.parquet(f"{work}/{name}"), store.spark.read.parquet(f"{work}/{name}"))[1]
    users = stored(days.select("user_id").distinct(), "users")
    of_users = lambda rows: None if rows is None else rows.join(users, "user_id", "left_semi")
    changes = lambda count, before, now: (None if before is None else count(before), count(now))

    now, before = days.select(*_SEGMENT), of_users(store.read("_user_days", parts))
    if before is not None:
        before = stored(before.where(_near(days)).select(*_SEGMENT), "before")
        now = before.unionByName(now)
    for grain, suffix in _GRAINS:
        count = lambda rows: activity.active_users(rows, grain, all_label=_SUBTOTAL)
        counted = change.replace(f"_active_{suffix}", restate(store.read(f"_active_{suffix}"), *changes(count, before, now), [f"{suffix}au"]))
        labels = {c: F.when(F.col(c) == _SUBTOTAL, activity.ALL_LABEL).otherwise(F.col(c)) for c in activity.DEFAULT_DIMS}
        change.replace(f"s_active_users_{suffix}", counted.withColumns(labels).withColumn("etl_at_utc", stamp))
    for grain, suffix in _GRAINS[1:]:
        g = grain_of(grain)
        # Periods with activity are all that growth and cohorts need of a user.
        before, now = [
            None if rows is None else build.as_fact(of_users(rows), g.start_col) for rows in (of.read(f"s_user_activity_{suffix}") for of in (store, change))
        ]
        # Churn is kept for every period, and shown up to the latest one with activity.
        count = lambda rows: growth.growth_accounting(rows, g, churn_through=_FOREVER)
        all_growth = change.replace(f"_growth_{suffix}", restate(store.read(f"_growth_{suffix}"), *changes(count, before, now), _STATUSES))
        latest = all_growth.where(F.greatest(*_STATUSES[:3]) > 0).agg(F.max(g.period_col)).scalar()
        change.replace(f"s_user_retention_{suffix}", all_growth.where(F.col(g.period_col) <= latest).withColumn("etl_at_utc", stamp))
        cells = restate(store.read(f"_cohorts_{suffix}"), *changes(lambda rows: _cohort_cells(rows, g), before, now), ["retained_users"])
        cells = change.replace(f"_cohorts_{suffix}", cells)
        change.replace(f"s_user_retention_triangle_{suffix}", _triangle(cells, g).withColumn("dt", run_day).withColumn("etl_at_utc", stamp))


def load_new(
    spark: SparkSession, landed: DataFrame, path: str, until: _dt.datetime | None = None, user_parts: int = USER_PARTS
) -> tuple[Store, Store]:
    """Bring the tables of the store at ``path`` up to date with the records that landed since its last run.

    ``until`` leaves records that landed at or after it to a later run. Written
    rows carry the latest landing time of the run's records as ``etl_at_utc``.
    Records with an invalid time are added to ``quarantine_events``.

    Returns the store before and after. Without new records nothing is written.
    """
    store = Store(spark, path)
    received = F.col("received_at")
    if "loaded_until" in store.properties:
        landed = landed.where(F.unix_micros(received) >= int(store.properties["loaded_until"]))
    if until is not None:
        until = until if until.tzinfo else until.replace(tzinfo=_dt.timezone.utc)
        landed = landed.where(received < F.lit(until).cast("timestamp"))
    latest = landed.agg(F.unix_micros(F.max("received_at"))).first()[0]
    if latest is None and store.version:
        return store, store

    stamp = F.timestamp_micros(F.lit(latest).cast("long"))
    parts = int(store.properties.get("user_parts", user_parts))
    change, work = store.change(), io.fresh_dir(spark, "update")
    change.add("quarantine_events", load.quarantine_bad_events(landed))
    raw = change.add("raw_events_d", load.load_raw_events(landed, as_of=stamp), "dt")
    new_fact = change.add("fct_events_d", fact.clean_events(raw).withColumn("etl_at_utc", stamp), "dt")

    split = lambda rows: rows.withColumn("user_part", _user_part(parts))
    days = change.add("_user_days", split(_day_totals(new_fact)), "user_part")
    for grain, suffix in _GRAINS[1:]:
        g = grain_of(grain)
        totals = _period_totals(days, g)
        _merge_parts(change, f"s_user_activity_{suffix}", totals, _parts_of(totals, "dt"), "dt", _add_totals(g), stamp)
    date, touched = F.col("event_date_utc"), _parts_of(days, "user_part")
    lives = days.select("user_id", date.alias("first_event_date"), date.alias("last_event_date"), *_TOTALS, "user_part")
    lifetimes = lambda rows: split(incremental.fold_lifetimes(rows)).withColumn("dt", cal.iso_date(cal.utc_date(stamp)))
    _merge_parts(change, "s_user_total_activity_d", lives, touched, "user_part", lifetimes, stamp)
    profiles = lambda rows: split(incremental.merge_profiles(rows))
    identified = _parts_of(days.where(F.col("user_id") != NULL_LABEL), "user_part")
    _merge_parts(change, "dim_users", split(fact.user_dimension(raw)), identified, "user_part", profiles, stamp)

    _update_counts(change, days, touched, stamp, work)
    loaded = {} if latest is None else {"loaded_until": str(latest + 1)}
    return store, change.publish(user_parts=str(parts), **loaded)


def update_tables(spark: SparkSession, landed: DataFrame, path: str, until: _dt.datetime | None = None, user_parts: int = USER_PARTS) -> DataFrame:
    """Load new records as :func:`load_new` does, and report what that changed.

    Returns a row per table: rows_before, rows_after, and changed_rows, the rows
    that were not there before (when they were written does not matter; repeated
    rows count by their number).
    """
    return _report(*load_new(spark, landed, path, until, user_parts))


def _report(before: Store, after: Store) -> DataFrame:
    size = lambda store, name: 0 if (rows := store.read(name)) is None else rows.count()
    rows = [(name, size(before, name), size(after, name), changed_rows(before, after, name, WRITTEN)) for name in TABLES]
    return after.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, changed_rows long")


def publish_releases(spark: SparkSession, landed: DataFrame, path: str, times: list[_dt.datetime], restore: int) -> DataFrame:
    """Release the tables as of each of ``times`` in turn, then make release number ``restore`` current again.

    A release has the records that landed before its time. Returns a row per
    release and table, read back at the end: release (from 1), table_name,
    row_count and is_current.
    """
    versions = []
    for time in times:
        versions.append(load_new(spark, landed, path, until=time)[1].version)
    current = put_back(Store(spark, path), versions[restore - 1])
    rows = []
    for release, version in enumerate(versions, 1):
        kept = Store(spark, path, version)
        rows += [(release, name, kept.read(name).count(), release == restore and kept.pieces[name] == current.pieces[name]) for name in TABLES]
    return spark.createDataFrame(rows, "release long, table_name string, row_count long, is_current boolean")
