"""Active users over any run of days, from stored sets of each day's users.

Distinct counts of days do not add up to those of weeks, but sets of users do.
Every user gets a number once, and each day's users in each country and
category are stored as bitmaps over these numbers. A week, a month or the last
28 days are then the union of their days' bitmaps: exact, and without reading
events or moving user ids again.

A bitmap covers 32,768 users and takes 4 KB before compression, so the sets
grow with days, segments and users, and not with events. A late event changes
the sets of its own day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milemarts.functions.calendar import grain_of
from milemarts.operators.activity import ALL_LABEL, DEFAULT_DIMS
from milemarts.sources.versions import Change, Store

#: Users are numbered in this many groups at the same time.
NUMBER_GROUPS = 1024
_SET = ["event_date_utc", *DEFAULT_DIMS, "bucket"]


def number_users(users: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """Numbers (user_id, user_number) for distinct users, none of whom is in ``numbered``.

    Users are dealt to groups by hash and counted on within each. The groups'
    numbers interleave, so together they leave few gaps.
    """
    group = F.pmod(F.xxhash64("user_id"), F.lit(NUMBER_GROUPS)).alias("number_group")
    place = F.row_number().over(Window.partitionBy("number_group").orderBy("user_id")).cast("long")
    new = users.select("user_id", group).withColumn("place", place)
    if numbered is not None:
        taken = numbered.groupBy(group).agg(F.count("*").alias("taken"))
        new = new.join(taken, "number_group", "left").withColumn("place", F.col("place") + F.coalesce("taken", F.lit(0)))
    return new.select("user_id", ((F.col("place") - 1) * NUMBER_GROUPS + F.col("number_group") + 1).alias("user_number"))


def _numbers(change: Change, users: DataFrame) -> DataFrame:
    """The numbers of all users, with those of new ones added to the store."""
    known = change.before.read("user_numbers")
    if known is not None:
        users = users.join(known, "user_id", "left_anti")
    added = change.add("user_numbers", number_users(users, known))
    return added if known is None else known.unionByName(added)


def _united(sets: DataFrame, *keys: str | Column) -> DataFrame:
    return sets.groupBy(*keys).agg(F.bitmap_or_agg("users").alias("users"))


def add_events(spark: SparkSession, path: str, fact: DataFrame) -> Store:
    """Add the users of dated events to the day sets in the store at ``path``, and publish them.

    Only months that have new events are rewritten, and in them only the sets
    of the events' own days change. Adding events again changes nothing.
    """
    store = Store(spark, path)
    change = store.change()
    dated = fact.where(F.col("event_date_utc").isNotNull()).select("event_date_utc", *DEFAULT_DIMS, "user_id").distinct()
    number = F.col("user_number")
    sets = (
        dated.join(_numbers(change, dated.select("user_id").distinct()), "user_id")
        .groupBy("event_date_utc", *DEFAULT_DIMS, F.bitmap_bucket_number(number).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("users"))
    )
    month = F.date_format("event_date_utc", "yyyy-MM").alias("month")
    months = [r[0] for r in dated.select(month).distinct().collect()]
    stored = store.read("user_days", months)
    if stored is not None:
        sets = _united(sets.unionByName(stored.drop("month")), *_SET)
    change.replace_parts("user_days", sets.select("*", month), "month")
    return change.publish()


def _counted(sets: DataFrame, period: str, all_label: str) -> DataFrame:
    """Users per period and segment, with subtotals over one segment column or both."""
    d1, d2 = DEFAULT_DIMS
    keys = [[period, "bucket", d2], [period, "bucket", d1], [period, "bucket", d1, d2], [period, "bucket"]]
    marks = [F.grouping(d).alias(f"all_{d}") for d in DEFAULT_DIMS]
    rolled = sets.groupingSets([[F.col(c) for c in k] for k in keys], period, "bucket", d1, d2).agg(F.bitmap_or_agg("users").alias("users"), *marks)
    # A value that happens to be the label stays apart from the subtotal.
    summed = rolled.groupBy(period, d1, d2, *[f"all_{d}" for d in DEFAULT_DIMS]).agg(F.sum(F.bitmap_count("users")).alias("active_users"))
    labels = [F.when(F.col(f"all_{d}") == 1, F.lit(all_label)).otherwise(F.col(d)).alias(d) for d in DEFAULT_DIMS]
    return summed.select(period, *labels, "active_users")


def active_in_periods(sets: DataFrame, grain: str, all_label: str = ALL_LABEL) -> DataFrame:
    """Exact active users per calendar week or month and segment, from the day sets."""
    g = grain_of(grain)
    periods = _united(sets, g.start(F.col("event_date_utc")).alias(g.start_col), *_SET[1:])
    return _counted(periods, g.start_col, all_label)


def _with_earlier(sets: DataFrame, days: int) -> DataFrame:
    """Each day's set united with the one of ``days`` days before."""
    later = F.explode(F.array(F.lit(0), F.lit(days))).alias("later")
    moved = sets.select("*", later).withColumn("event_date_utc", F.date_add("event_date_utc", F.col("later")))
    return _united(moved, *_SET)


def active_in_windows(sets: DataFrame, window_days: Sequence[int] = (7, 28), all_label: str = ALL_LABEL) -> DataFrame:
    """Exact active users in the days up to and including each date with events.

    One row per length in ``window_days``, date and segment with an event in the
    window. Windows are put together from ones of half their length, which may
    overlap: 28 days take five unions, not 28.
    """
    if not window_days or min(window_days) < 1:
        raise ValueError("window_days needs lengths of at least one day")
    dates = sets.select("event_date_utc").distinct()
    out = None
    for length in sorted(set(window_days)):
        window, covered = sets.select(*_SET, "users"), 1
        while covered < length:
            step = min(covered, length - covered)
            window, covered = _with_earlier(window, step), covered + step
        counted = _counted(window.join(dates, "event_date_utc", "left_semi"), "event_date_utc", all_label)
        rows = counted.select(F.lit(length).cast("long").alias("window_days"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out
