"""Cohort retention: cohorts, activity by offset, sizes and triangles.

A user's cohort is the period of their first dated event. Offsets come from
one window pass over the (user, period) activity rows: the user's cohort is
the minimum period over the user's rows, so no join to a lifetime table is
needed. The triangle is then an aggregation to (cohort, offset) cells, a
table whose size is bounded by the number of periods squared, whatever the
event volume; cohort sizes are read off the same cells.

A user counts at offset *n* when active in exactly that period, whatever
happened in between. Cohort size counts every user of the cohort, so it
stays right when activity is clipped to a date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarts.functions import calendar as cal
from milemarts.functions import numeric as num
from milemarts.functions.calendar import Grain, grain_of


def _in_range(date_range: tuple[str, str] | None) -> Column:
    if date_range is None:
        return F.lit(True)
    d = F.col("event_date_utc")
    return d.between(F.lit(date_range[0]).cast("date"), F.lit(date_range[1]).cast("date"))


def _cohort_periods(fact: DataFrame, g: Grain, date_range: tuple[str, str] | None = None) -> DataFrame:
    """(user, period) rows with cohort, offset and whether the row is in range."""
    d = F.col("event_date_utc")
    periods = (
        fact.where(d.isNotNull())
        .groupBy("user_id", g.start(d).alias("_p"))
        .agg(F.max(_in_range(date_range)).alias("_in"))
    )
    cohort = F.min("_p").over(Window.partitionBy("user_id"))
    return periods.withColumn("_cohort", cohort).withColumn("_off", g.offset(F.col("_cohort"), F.col("_p")))


def user_cohorts(fact: DataFrame, grain: str | Grain) -> DataFrame:
    """Each user with a dated event and the period of their first event."""
    g = grain_of(grain)
    firsts = fact.where(F.col("event_date_utc").isNotNull()).groupBy("user_id").agg(
        F.min("event_date_utc").alias("_first")
    )
    return firsts.select("user_id", g.start(F.col("_first")).alias(g.cohort_col))


def cohort_activity(fact: DataFrame, grain: str | Grain) -> DataFrame:
    """Each active user-period with the user's cohort and the offset from it."""
    g = grain_of(grain)
    return _cohort_periods(fact, g).select(
        "user_id",
        F.col("_cohort").alias(g.cohort_col),
        F.col("_p").alias(g.activity_col),
        F.col("_off").alias(g.offset_col),
    )


def cohort_sizes(fact: DataFrame, grain: str | Grain) -> DataFrame:
    """Number of users in each cohort."""
    g = grain_of(grain)
    return user_cohorts(fact, g).groupBy(g.cohort_col).agg(F.count(F.lit(1)).alias("cohort_size"))


def _triangle_cells(cp: DataFrame, keys: list[str]) -> DataFrame:
    """Retained users and cohort size per (keys, cohort, offset) cell."""
    cells = cp.groupBy(*keys, "_cohort", "_off").agg(
        F.count_if(F.col("_in")).alias("retained_users"), F.count(F.lit(1)).alias("_all")
    )
    size = F.sum(F.when(F.col("_off") == 0, F.col("_all"))).over(Window.partitionBy(*keys, "_cohort"))
    return cells.withColumn("cohort_size", F.coalesce(size, F.lit(0)).cast("long")).where(
        F.col("retained_users") > 0
    )


def retention_triangle(
    fact: DataFrame,
    grain: str | Grain,
    label_shift_months: int = 0,
    date_range: tuple[str, str] | None = None,
    label_as_text: bool = False,
) -> DataFrame:
    """Retained users, cohort size and rate per cohort and offset.

    ``label_shift_months`` moves only the cohort label forward by calendar
    months (end of month clamps), for both grains; offsets are measured from
    the true cohort start. ``date_range`` counts only activity dated inside
    it while cohorts and sizes still come from all dated events, so an early
    cohort can lack offset 0. ``label_as_text`` gives the label as
    YYYY-MM-DD text.
    """
    g = grain_of(grain)
    cells = _triangle_cells(_cohort_periods(fact, g, date_range), [])
    label = F.add_months(F.col("_cohort"), label_shift_months) if label_shift_months else F.col("_cohort")
    if label_as_text:
        label = cal.iso_date(label)
    return cells.select(
        label.alias(g.cohort_col),
        F.col("_off").alias(g.offset_col),
        F.col("retained_users").cast("long").alias("retained_users"),
        "cohort_size",
        num.rate(F.col("retained_users"), F.col("cohort_size")).alias("retention_rate"),
    )


def retention_triangle_by_country(fact: DataFrame, grain: str | Grain = "month") -> DataFrame:
    """The triangle split by the country of each identified user's first event.

    The country is taken from the earliest timed event, equal times broken
    by the smallest (platform, utm_source, country), as in the user
    dimension. It is found per (user, period) in the same aggregation that
    forms the activity rows and then per user over the window, so the split
    needs no join. The anonymous user 'null' is left out.
    """
    g = grain_of(grain)
    d = F.col("event_date_utc")
    earliest = F.min(
        F.struct(
            F.col("event_time_utc").alias("t"),
            F.col("platform").alias("pl"),
            F.col("utm_source").alias("u"),
            F.col("country").alias("c"),
        )
    )
    periods = (
        fact.where(d.isNotNull() & (F.col("user_id") != F.lit("null")))
        .groupBy("user_id", g.start(d).alias("_p"))
        .agg(earliest.alias("_e"))
    )
    user = Window.partitionBy("user_id")
    cp = (
        periods.withColumn("_cohort", F.min("_p").over(user))
        .withColumn("country", F.min("_e").over(user).getField("c"))
        .withColumn("_off", g.offset(F.col("_cohort"), F.col("_p")))
        .withColumn("_in", F.lit(True))
    )
    cells = _triangle_cells(cp, ["country"])
    return cells.select(
        "country",
        F.col("_cohort").alias(g.cohort_col),
        F.col("_off").alias(g.offset_col),
        F.col("retained_users").cast("long").alias("retained_users"),
        "cohort_size",
        num.rate(F.col("retained_users"), F.col("cohort_size")).alias("retention_rate"),
    )
