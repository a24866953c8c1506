"""What happens to the stored marts before and while they are reported from.

Both jobs read the tables that the full build stored, never the events (the
checks count the fact's rows by period), and return small tables: their size
follows the calendar and the segments, not the users.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarts.functions.calendar import grain_of
from milemarts.operators.activity import ALL_LABEL
from milemarts.sources import tables as io

GRAINS = (("week", "w", "wau"), ("month", "m", "mau"))
DASHBOARD_TABLE = "dashboard"


class FailedChecks(Exception):
    """Stored marts contradict each other."""


def _checks_of_grain(spark: SparkSession, store: str, grain: str, suffix: str, count_name: str) -> DataFrame:
    g = grain_of(grain)

    def mart(name: str) -> DataFrame:
        return io.read_table(spark, os.path.join(store, name))

    growth = mart(f"s_user_retention_{suffix}").withColumnRenamed(g.period_col, "period_start").drop("dt", "etl_at_utc")
    # A segment whose own name is the subtotal's label is never larger than the subtotal.
    active = (
        mart(f"s_active_users_{suffix}")
        .where((F.col("country") == ALL_LABEL) & (F.col("transaction_category") == ALL_LABEL))
        .groupBy(F.col(g.start_col).alias("period_start"))
        .agg(F.max(count_name).alias("active"))
    )
    before = active.select(g.shift(F.col("period_start")).alias("period_start"), F.col("active").alias("active_before"))
    cohorts = mart(f"s_user_retention_triangle_{suffix}").groupBy(F.col(g.cohort_col).alias("period_start")).agg(F.max("cohort_size").alias("cohort_size"))
    fact = mart("fct_events_d").groupBy(g.start(F.col("event_date_utc")).alias("period_start")).agg(F.count(F.lit(1)).alias("fact_rows"))
    users = mart(f"s_user_activity_{suffix}").groupBy(F.col(g.start_col).alias("period_start")).agg(F.sum("total_event_count").alias("user_events"))
    periods = growth
    for table in (active, before, cohorts, fact, users):
        periods = periods.join(table, "period_start", "left")
    periods = periods.na.fill(0)

    def check(name: str, expected: str, actual: Column) -> Column:
        return F.struct(F.lit(name).alias("check"), F.col(expected).cast("long").alias("expected"), actual.cast("long").alias("actual"))

    new, retained = F.col("new_user_count"), F.col("retained_user_count")
    checks = F.inline(
        F.array(
            check("active", "active", new + retained + F.col("resurrected_user_count")),
            check("carried_over", "active_before", retained + F.col("churned_user_count")),
            check("cohort", "new_user_count", F.col("cohort_size")),
            check("events", "fact_rows", F.col("user_events")),
        )
    )
    return periods.select("period_start", checks).select(
        "check", F.lit(grain).alias("grain"), "period_start", "expected", "actual", (F.col("expected") == F.col("actual")).alias("passed")
    )


def mart_checks(spark: SparkSession, store: str) -> DataFrame:
    """Numbers that must agree between the marts in ``store``, per grain and period.

    ``active``: active users against new, retained and resurrected ones;
    ``carried_over``: the period before's active users against retained and
    churned ones; ``cohort``: new users against the cohort's size; ``events``:
    the fact's rows against the users' event counts.
    """
    weekly, monthly = (_checks_of_grain(spark, store, *grain) for grain in GRAINS)
    return weekly.unionByName(monthly)


def require_sound_marts(spark: SparkSession, store: str) -> DataFrame:
    """The stored outcome of the mart checks; raises ``FailedChecks`` naming those that failed."""
    path = os.path.join(store, "mart_checks")
    io.write_table(mart_checks(spark, store), path)
    outcome = io.read_table(spark, path)
    failed = outcome.where(~F.col("passed")).groupBy("grain", "check").agg(F.min("period_start").alias("first"), F.count(F.lit(1)).alias("n")).collect()
    if failed:
        raise FailedChecks("; ".join(sorted(f"{r.grain} {r.check}: {r.n} periods from {r.first}" for r in failed)))
    return outcome


def _panel(
    mart: DataFrame, panel: str, start: str, measures: dict[str, str], offset: str | None = None, filters: bool = False
) -> DataFrame:
    """One row per mart row and measure; ``measures`` maps their names to the mart's columns."""
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(c).cast("double").alias("value")) for name, c in measures.items()]))
    country, category = [F.col(c) if filters else F.lit(None).cast("string") for c in ("country", "transaction_category")]
    return mart.select(
        F.lit(panel).alias("panel"),
        country.alias("country"),
        category.alias("transaction_category"),
        F.col(start).alias("period_start"),
        (F.col(offset) if offset else F.lit(None)).cast("long").alias("period_offset"),
        values,
    )


def publish_dashboard(spark: SparkSession, store: str) -> DataFrame:
    """Store every number of the growth dashboard as one table, replacing the former one.

    Active users come for every choice of country and category; growth counts
    and retention triangles have no filters.
    """
    def mart(name: str) -> DataFrame:
        return io.read_table(spark, os.path.join(store, name))

    panels = [_panel(mart("s_active_users_d"), "dau", "event_date_utc", {"active_users": "dau"}, filters=True)]
    for grain, suffix, count_name in GRAINS:
        g = grain_of(grain)
        statuses = {s: f"{s}_user_count" for s in ("new", "retained", "resurrected", "churned")}
        cells = {"retained_users": "retained_users", "retention_rate": "retention_rate"}
        panels += [
            _panel(mart(f"s_active_users_{suffix}"), count_name, g.start_col, {"active_users": count_name}, filters=True),
            _panel(mart(f"s_user_retention_{suffix}"), f"growth_{grain}ly", g.period_col, statuses),
            _panel(mart(f"s_user_retention_triangle_{suffix}"), f"triangle_{grain}ly", g.cohort_col, cells, offset=g.offset_col),
        ]
    table = panels[0]
    for panel in panels[1:]:
        table = table.unionByName(panel)
    path = os.path.join(store, DASHBOARD_TABLE)
    io.write_table(table, path)
    return io.read_table(spark, path)
