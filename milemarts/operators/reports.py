"""Report queries over the marts: filter choices, series and matrices.

These read stored marts (small, one row per period and segment or per
cohort cell) and shape them for display. Segment values are compared as
literals, never pasted into SQL text, so quotes and other characters are
data. Matrices take their offset columns as a parameter, which bounds the
schema and saves the extra job that discovering pivot values would cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarts.functions import calendar as cal
from milemarts.functions import numeric as num
from milemarts.functions.calendar import Grain, grain_of

ABSENT_CELL = "0% (0)"


def segment_options(daily_mart: DataFrame, dims: Sequence[str] = ("country", "transaction_category")) -> DataFrame:
    """Distinct values of each segment column, 'all' included, sorted."""
    long = daily_mart.select(*dims).unpivot([], list(dims), "dimension", "value")
    return long.distinct().orderBy("dimension", "value")


def active_series(
    mart: DataFrame,
    grain: str,
    country: str = "all",
    transaction_category: str = "all",
) -> DataFrame:
    """Active users of one segment as an ordered period series.

    Day: (activity_date, dau), NULL date last. Week: (week_start_date,
    week_label like W10(2025-03-03), wau) in date order, not label order.
    Month: (month, mau) in month order.
    """
    seg = mart.where((F.col("country") == F.lit(country)) & (F.col("transaction_category") == F.lit(transaction_category)))
    if grain == "day":
        return seg.select(F.col("event_date_utc").alias("activity_date"), "dau").orderBy(
            F.col("activity_date").asc_nulls_last()
        )
    if grain == "week":
        label = F.concat(F.col("week"), F.lit("("), cal.iso_date(F.col("week_start_date")), F.lit(")"))
        return seg.orderBy("week_start_date").select("week_start_date", label.alias("week_label"), "wau")
    return seg.orderBy("month_start_date").select("month", "mau")


def growth_report(growth: DataFrame, grain: str | Grain) -> DataFrame:
    """The growth counts, newest period first."""
    g = grain_of(grain)
    return growth.select(
        g.period_col, "new_user_count", "retained_user_count", "resurrected_user_count", "churned_user_count"
    ).orderBy(F.col(g.period_col).desc())


def triangle_report(triangle: DataFrame, grain: str | Grain) -> DataFrame:
    """The triangle in long form, ordered by cohort and offset."""
    g = grain_of(grain)
    return triangle.select(g.cohort_col, g.offset_col, "retained_users", "retention_rate").orderBy(
        g.cohort_col, g.offset_col
    )


def _pivot(triangle: DataFrame, g: Grain, value, offsets: Sequence[int], fill) -> DataFrame:
    offsets = [int(o) for o in offsets]
    # Every cohort keeps its row; offsets outside the list get no column.
    wide = triangle.groupBy(g.cohort_col).pivot(g.offset_col, offsets).agg(F.first(value))
    cols = [F.coalesce(F.col(f"`{o}`"), fill).alias(str(o)) for o in offsets]
    return wide.select(g.cohort_col, *cols).orderBy(g.cohort_col)


def triangle_pivot(triangle: DataFrame, grain: str | Grain, offsets: Sequence[int] = tuple(range(31))) -> DataFrame:
    """Cohort-by-offset matrix of retention rates; absent cells read 0.0."""
    g = grain_of(grain)
    return _pivot(triangle, g, F.col("retention_rate"), offsets, F.lit(0.0))


def triangle_display(triangle: DataFrame, grain: str | Grain, offsets: Sequence[int] = tuple(range(31))) -> DataFrame:
    """The matrix as text cells like '33% (1)'; absent cells read '0% (0)'."""
    g = grain_of(grain)
    cell = num.percent_cell(F.col("retention_rate"), F.col("retained_users"))
    return _pivot(triangle, g, cell, offsets, F.lit(ABSENT_CELL))
