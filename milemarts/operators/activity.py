"""Active users and per-user activity summaries.

Active users are exact distinct counts per calendar period for four
segmentations: by country, by category, by both and overall. There is no total
across periods, and a rolled-up column is labelled by a flag rather than by its
value. Periods are calendar buckets, not trailing windows, so weekly counts
cannot be summed from daily ones and each grain is counted from the events.

Events are dealt to tasks by period and user as four narrow columns. Tasks that
read events hold none of them back, however large their share of the input is.
Each user then adds one to every count they belong to. What is shuffled for the
counts has no user ids: its size follows the calendar and the segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarts.functions import calendar as cal
from milemarts.functions.calendar import Grain, grain_of
from milemarts.functions.numeric import exact_sum

ALL_LABEL = "all"
DEFAULT_DIMS: tuple[str, str] = ("transaction_category", "country")

# Size of a distinct-count sketch: 2**13 registers, a standard error of about 1 %.
# Small groups keep their few hashes only.
SKETCH_LOG_K = 13

# Tasks that hold dealt rows, for each of the session's shuffle partitions.
TASKS_PER_PARTITION = 4


def _period_frame(fact: DataFrame, grain: str) -> tuple[DataFrame, list[Column]]:
    """The fact with a ``_p`` period key and the output period columns."""
    if grain == "day":
        df = fact.withColumn("_p", F.col("event_date_utc"))
        return df, [F.col("_p").alias("event_date_utc")]
    g = grain_of(grain)
    df = fact.where(F.col("event_date_utc").isNotNull()).withColumn("_p", g.start(F.col("event_date_utc")))
    return df, [F.col("_p").alias(g.start_col), g.label(F.col("_p")).alias(g.label_col)]


def _clip(fact: DataFrame, date_range: tuple[str, str] | None) -> DataFrame:
    if date_range is None:
        return fact
    lo, hi = date_range
    return fact.where(F.col("event_date_utc").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def active_users(
    fact: DataFrame,
    grain: str = "day",
    dims: Sequence[str] = DEFAULT_DIMS,
    date_range: tuple[str, str] | None = None,
    all_label: str = ALL_LABEL,
    approximate: bool = False,
) -> DataFrame:
    """Distinct active users per period and segment.

    ``grain`` is 'day', 'week' or 'month'. ``dims`` are the two segment
    columns; each is rolled up to ``all_label`` in the subtotal rows.
    ``date_range`` keeps only events dated inside it (both ends included).
    With ``approximate`` the count is a HyperLogLog estimate in a column named
    ``active_users_estimate``: events become one sketch per period and segment
    before the shuffle, and subtotals merge sketches, so no user id is shuffled.
    """
    d1, d2 = dims
    df, period_out = _period_frame(_clip(fact, date_range), grain)
    count_name = {"day": "dau", "week": "wau", "month": "mau"}[grain]
    if approximate:
        count_name = "active_users_estimate"
        reduced = df.groupBy("_p", d1, d2).agg(F.hll_sketch_agg("user_id", SKETCH_LOG_K).alias("_users"))
        sets = [[F.col("_p"), F.col(d2)], [F.col("_p"), F.col(d1)], [F.col("_p"), F.col(d1), F.col(d2)], [F.col("_p")]]
        measure = F.hll_sketch_estimate(F.hll_union_agg("_users")).alias(count_name)
        agg = reduced.groupingSets(sets, "_p", d1, d2).agg(measure, F.grouping(d1).alias("_g1"), F.grouping(d2).alias("_g2"))
    else:
        agg = _segment_counts(df.select("_p", "user_id", F.col(d1).alias("a"), F.col(d2).alias("b")))
        agg = agg.select("_p", "_g1", "_g2", F.col("a").alias(d1), F.col("b").alias(d2), F.col("n").alias(count_name))
    labelled = [
        F.when(F.col("_g1") == 1, F.lit(all_label)).otherwise(F.col(d1)).alias(d1),
        F.when(F.col("_g2") == 1, F.lit(all_label)).otherwise(F.col(d2)).alias(d2),
    ]
    if approximate:
        # Estimates are keyed by the period start alone, without label or dt.
        return agg.select(period_out[0], *labelled, F.col(count_name))
    return agg.select(*period_out, *labelled, F.col(count_name), cal.yyyymmdd(F.col("_p")).alias("dt"))


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in the same task, over several times the session's shuffle partitions.

    Narrow rows take many times their shuffled size once a task holds them. So
    partitions are finer than for other rows, and small ones are not merged.
    """
    return rows.repartition(TASKS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _segment_counts(rows: DataFrame) -> DataFrame:
    """Distinct users per period for each pair (a, b), each a, each b and in all; ``_g1`` and ``_g2`` mark what is rolled up."""
    active = deal(rows, "_p", "user_id").distinct()

    def firsts(x: str, y: str) -> tuple[Column, Column]:
        """Whether a row is the one that counts its user in all, and under its ``x``. Both take one sort."""
        rows = Window.partitionBy("_p", "user_id").orderBy(x, y)
        of_all = F.row_number().over(rows) == 1
        of_x = of_all | ~F.col(x).eqNullSafe(F.lag(x).over(rows))
        return of_all & F.col("user_id").isNotNull(), of_x & F.col("user_id").isNotNull()

    (of_all, of_a), (_, of_b) = firsts("a", "b"), firsts("b", "a")
    marked = active.select("_p", "a", "b", "user_id", of_a.alias("of_a"), of_b.alias("of_b"), of_all.alias("of_all"))
    counts = marked.groupBy("_p", "a", "b").agg(F.count("user_id").alias("n"), *[F.count_if(c).alias(c) for c in ("of_a", "of_b", "of_all")])

    def cell(a: Column, b: Column, g1: int, g2: int, n: str) -> Column:
        return F.struct(a.alias("a"), b.alias("b"), F.lit(g1).alias("_g1"), F.lit(g2).alias("_g2"), F.col(n).alias("n"))

    a, b, none = F.col("a"), F.col("b"), F.lit(None).cast("string")
    cells = F.array(cell(a, b, 0, 0, "n"), cell(a, none, 0, 1, "of_a"), cell(none, b, 1, 0, "of_b"), cell(none, none, 1, 1, "of_all"))
    return counts.select("_p", F.inline(cells)).groupBy("_p", "_g1", "_g2", "a", "b").agg(F.sum("n").alias("n"))


def segment_active_users(fact: DataFrame, grain: str, country: str = ALL_LABEL, transaction_category: str = ALL_LABEL) -> DataFrame:
    """The rows that ``active_users`` has for one segment, counted from that segment's events alone."""
    segment = {"transaction_category": transaction_category, "country": country}
    for name, value in segment.items():
        if value != ALL_LABEL:
            fact = fact.where(F.col(name) == F.lit(value))
    df, period_out = _period_frame(fact, grain)
    count_name = {"day": "dau", "week": "wau", "month": "mau"}[grain]
    counts = df.groupBy("_p").agg(F.count_distinct("user_id").cast("long").alias(count_name))
    labels = [F.lit(value).alias(name) for name, value in segment.items()]
    return counts.select(*period_out, *labels, count_name, cal.yyyymmdd(F.col("_p")).alias("dt"))


def user_lifetime(fact: DataFrame) -> DataFrame:
    """First and last active date, event count and miles per user.

    Every row counts, untimed and repeated ones included; the amount is NULL
    when all of the user's amounts are NULL.
    """
    return fact.groupBy("user_id").agg(
        F.min("event_date_utc").alias("first_event_date"),
        F.max("event_date_utc").alias("last_event_date"),
        F.count(F.lit(1)).alias("total_event_count"),
        exact_sum(F.col("miles_amount")).alias("total_miles_amount"),
    )


def user_activity(fact: DataFrame, grain: str | Grain, date_range: tuple[str, str] | None = None) -> DataFrame:
    """Event count and miles per user and calendar period (dated events only)."""
    g = grain_of(grain)
    p = g.start(F.col("event_date_utc"))
    agg = (
        _clip(fact, date_range)
        .where(F.col("event_date_utc").isNotNull())
        .groupBy(p.alias("_p"), "user_id")
        .agg(F.count(F.lit(1)).alias("total_event_count"), exact_sum(F.col("miles_amount")).alias("total_miles_amount"))
    )
    return agg.select(
        F.col("_p").alias(g.start_col),
        g.label(F.col("_p")).alias(g.label_col),
        "user_id",
        "total_event_count",
        "total_miles_amount",
        cal.yyyymmdd(F.col("_p")).alias("dt"),
    )


def stickiness(fact: DataFrame) -> DataFrame:
    """Each day's active users over the active users of its calendar month.

    One pass: every dated event yields a day key and a month key, one
    distinct count covers both (combining map-side, so the busiest user is
    one row per key and task), and each day then finds its month's count
    through a window over the aggregated rows, partitioned by month: about
    31 day rows and one month row per partition, a size set by the calendar.
    """
    d = F.col("event_date_utc")
    keys = F.array(
        F.struct(F.lit(False).alias("is_month"), d.alias("k")),
        F.struct(F.lit(True).alias("is_month"), F.trunc(d, "month").alias("k")),
    )
    keyed = fact.where(d.isNotNull()).select("user_id", F.explode(keys).alias("e")).select("user_id", "e.is_month", "e.k")
    counts = keyed.groupBy("is_month", "k").agg(F.count_distinct("user_id").alias("n"))
    month_total = F.max(F.when(F.col("is_month"), F.col("n"))).over(Window.partitionBy(F.trunc("k", "month")))
    days = counts.withColumn("mau", month_total).where(~F.col("is_month"))
    return days.select(
        F.col("k").alias("event_date_utc"),
        F.col("n").alias("dau"),
        "mau",
        (F.col("n") / F.col("mau")).alias("stickiness"),
    )
