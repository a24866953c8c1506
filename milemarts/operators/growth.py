"""Growth accounting: new, retained, resurrected and churned users.

Everything starts from the (user, period) activity rows, a table far smaller
than the events (one row per user and week or month). One window pass per
user, ordered by period, gives the user's first period and the previous and
next active periods together; ``lag``/``lead`` replace the self-joins a SQL
formulation needs, and the user's whole history is at most one row per
period, so even the busiest user is a short partition.

Status, first match wins: *new* in the period of the user's first event,
*retained* if active in the period just before, else *resurrected*. A user
active in *p* and not in *p*+1 churns once, dated *p*+1, and such rows are
kept up to ``churn_through`` (by default the latest period with activity).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarts.functions import calendar as cal
from milemarts.functions.calendar import Grain, grain_of

NEW, RETAINED, RESURRECTED, CHURNED = "new", "retained", "resurrected", "churned"


def _periods(fact: DataFrame, g: Grain, date_range: tuple[str, str] | None) -> DataFrame:
    """A row per user and period with events, and whether any of these is dated inside ``date_range``."""
    d = F.col("event_date_utc")
    return fact.where(d.isNotNull()).groupBy("user_id", g.start(d).alias("_p")).agg(F.max(_in_range(date_range)).alias("_in"))


def _classified(periods: DataFrame) -> DataFrame:
    """Active (user, period) rows with first, previous and next periods.

    Only events dated inside the range make a user active, but the first
    period still comes from all of the user's dated events.
    """
    w = Window.partitionBy("user_id").orderBy("_p")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        periods.withColumn("_first", F.min("_p").over(whole))
        .where("_in")
        .withColumn("_prev", F.lag("_p").over(w))
        .withColumn("_next", F.lead("_p").over(w))
    )


def _status(g: Grain) -> Column:
    p = F.col("_p")
    return (
        F.when(p == F.col("_first"), F.lit(NEW))
        .when(F.col("_prev") == g.shift(p, -1), F.lit(RETAINED))
        .otherwise(F.lit(RESURRECTED))
    )


def _churn_date(g: Grain) -> Column:
    """The next period when the user is not active in it, else NULL."""
    nxt = g.shift(F.col("_p"), 1)
    return F.when(F.col("_next").isNull() | (F.col("_next") != nxt), nxt)


def _in_range(date_range: tuple[str, str] | None) -> Column:
    d = F.col("event_date_utc")
    if date_range is None:
        return d.isNotNull()
    return d.between(F.lit(date_range[0]).cast("date"), F.lit(date_range[1]).cast("date"))


def _horizon(periods: DataFrame, churn_through: str | _dt.date | None) -> Column:
    """The last period churn may be dated to, as a column.

    The default, the latest active period, is a scalar subquery over the
    (user, period) rows. It shares their shuffle, so events are read once.
    """
    if churn_through is not None:
        return F.lit(str(churn_through)).cast("date")
    return periods.where("_in").agg(F.max("_p")).scalar()


def user_status(fact: DataFrame, grain: str | Grain, date_range: tuple[str, str] | None = None) -> DataFrame:
    """Each active user-period labelled new, retained or resurrected."""
    g = grain_of(grain)
    return _classified(_periods(fact, g, date_range)).select(
        F.col("_p").alias(g.period_col), "user_id", _status(g).alias("user_status")
    )


def churned_users(
    fact: DataFrame,
    grain: str | Grain,
    churn_through: str | _dt.date | None = None,
    date_range: tuple[str, str] | None = None,
) -> DataFrame:
    """Users active in one period and not the next, dated to the next."""
    g = grain_of(grain)
    periods = _periods(fact, g, date_range)
    churn = _churn_date(g)
    return _classified(periods).where(churn.isNotNull() & (churn <= _horizon(periods, churn_through))).select(
        churn.alias(g.period_col), "user_id", F.lit(CHURNED).alias("user_status")
    )


def growth_accounting(
    fact: DataFrame,
    grain: str | Grain,
    churn_through: str | _dt.date | None = None,
    date_range: tuple[str, str] | None = None,
) -> DataFrame:
    """The four status counts per period; a churn-only period has a row.

    Each classified row emits its own status and, when the user is absent
    next period, a churn row for that period; both come from one pass over
    the window output, then one aggregation by period. With the default
    horizon, periods after the latest active one are cut from the
    aggregated table (one row per period, bounded by the calendar), so the
    events are read once.
    """
    g = grain_of(grain)
    c = _classified(_periods(fact, g, date_range))
    churn = _churn_date(g)
    keep_churn = churn.isNotNull()
    if churn_through is not None:
        keep_churn = keep_churn & (churn <= F.lit(str(churn_through)).cast("date"))
    entries = F.array(
        F.struct(F.col("_p").alias("period"), _status(g).alias("status")),
        F.when(keep_churn, F.struct(churn.alias("period"), F.lit(CHURNED).alias("status"))),
    )
    rows = c.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull()).select("e.period", "e.status")
    counts = rows.groupBy("period").agg(
        *[
            F.count_if(F.col("status") == s).alias(f"{s}_user_count")
            for s in (NEW, RETAINED, RESURRECTED, CHURNED)
        ]
    )
    if churn_through is None:
        active = F.col("new_user_count") + F.col("retained_user_count") + F.col("resurrected_user_count")
        last_active = F.max(F.when(active > 0, F.col("period"))).over(Window.partitionBy())
        counts = counts.withColumn("_last", last_active).where(F.col("period") <= F.col("_last"))
    return counts.select(
        F.col("period").alias(g.period_col),
        "new_user_count",
        "retained_user_count",
        "resurrected_user_count",
        "churned_user_count",
        cal.yyyymmdd(F.col("period")).alias("dt"),
    )


def quick_ratio(growth: DataFrame, grain: str | Grain) -> DataFrame:
    """Users gained (new plus resurrected) per user lost to churn."""
    g = grain_of(grain)
    gained = F.col("new_user_count") + F.col("resurrected_user_count")
    lost = F.col("churned_user_count")
    return growth.select(
        g.period_col,
        gained.alias("gained"),
        lost.alias("lost"),
        F.try_divide(gained.cast("double"), lost.cast("double")).alias("quick_ratio"),
    )


def growth_accounting_since(
    activity: DataFrame, first_periods: DataFrame, grain: str | Grain, since: _dt.date | Column
) -> DataFrame:
    """The growth rows of periods from ``since`` on, from recent activity only.

    ``activity`` holds (user_id, period start as ``event_date_utc``) rows and
    may be limited to periods from one before ``since``; ``first_periods``
    gives each user's first period (``user_id``, ``first_period``), taken
    from a lifetime table instead of the user's whole history. The result
    equals the default :func:`growth_accounting` restricted to those
    periods, at a cost that follows recent activity rather than all of it.
    """
    g = grain_of(grain)
    since_col = since if isinstance(since, Column) else F.lit(since).cast("date")
    before = g.shift(since_col, -1)
    recent = (
        activity.select("user_id", F.col("event_date_utc").alias("_p"))
        .where(F.col("_p") >= before)
        .distinct()
        .join(first_periods.select("user_id", F.col("first_period").alias("_first")), "user_id")
    )
    w = Window.partitionBy("user_id").orderBy("_p")
    c = recent.withColumn("_prev", F.lag("_p").over(w)).withColumn("_next", F.lead("_p").over(w))
    churn = _churn_date(g)
    entries = F.array(
        F.when(F.col("_p") >= since_col, F.struct(F.col("_p").alias("period"), _status(g).alias("status"))),
        F.when(churn.isNotNull(), F.struct(churn.alias("period"), F.lit(CHURNED).alias("status"))),
    )
    rows = c.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull()).select("e.period", "e.status")
    counts = rows.groupBy("period").agg(
        *[F.count_if(F.col("status") == s).alias(f"{s}_user_count") for s in (NEW, RETAINED, RESURRECTED, CHURNED)]
    )
    active = F.col("new_user_count") + F.col("retained_user_count") + F.col("resurrected_user_count")
    last_active = F.max(F.when(active > 0, F.col("period"))).over(Window.partitionBy())
    counts = counts.withColumn("_last", last_active).where(F.col("period") <= F.col("_last"))
    return counts.select(
        F.col("period").alias(g.period_col),
        "new_user_count",
        "retained_user_count",
        "resurrected_user_count",
        "churned_user_count",
        cal.yyyymmdd(F.col("period")).alias("dt"),
    )
