"""The cleaned event fact and the user and date dimensions.

The fact drops no row: repeated records stay repeated, and a missing id or
dimension becomes the string 'null', so anonymous events form one user in
every metric. Per-user results are single aggregations without a window over raw
events. Profiles are formed after the shuffle, because finding a user's first
event sorts the rows that a task holds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarts import schema as S
from milemarts.functions import calendar as cal
from milemarts.functions import cleaning as cl
from milemarts.operators.activity import deal

FACT_COLUMNS = [f.name for f in S.FACT_EVENTS.fields]


def clean_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The event fact: event date, and 'null' for missing ids and dimensions.

    Columns named in ``keep`` (such as a landing day) are carried along
    after the fact's own columns.
    """
    S.require_columns(raw, ["event_time", "miles_amount", *cl.DIMENSION_COLUMNS, *keep], "raw events")
    event_date = F.to_date("event_time")
    return raw.select(
        event_date.alias("event_date_utc"),
        F.col("event_time").alias("event_time_utc"),
        *[cl.label_null(F.col(c)).alias(c) for c in ("user_id", "event_type", "transaction_category")],
        F.col("miles_amount").cast("double").alias("miles_amount"),
        *[cl.label_null(F.col(c)).alias(c) for c in ("platform", "utm_source", "country")],
        cal.yyyymmdd(event_date).alias("dt"),
        *keep,
    )


def distinct_users(raw: DataFrame) -> DataFrame:
    """Distinct identified (non-NULL) user ids of the raw events."""
    return raw.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def user_dimension(raw: DataFrame) -> DataFrame:
    """One profile per identified user.

    Attributes come from the user's earliest timed event; equal times are
    broken by the smallest (platform, utm_source, country). Attribute values
    are the fact's, so a missing one reads 'null'. ``min`` of a struct whose
    first field is the time needs no window, so this is one shuffle by user.
    """
    attrs = ("platform", "utm_source", "country")
    timed_struct = F.when(
        F.col("event_time").isNotNull(),
        F.struct(
            F.col("event_time").alias("t"),
            *[cl.label_null(F.col(c)).alias(c) for c in attrs],
        ),
    )
    identified = raw.where(F.col("user_id").isNotNull()).select("user_id", "event_time", *attrs)
    agg = (
        deal(identified, "user_id")
        .groupBy("user_id")
        .agg(
            F.min(timed_struct).alias("_first"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return agg.select(
        "user_id",
        *[F.col(f"_first.{c}").alias(c) for c in attrs],
        "first_event_time",
        "last_event_time",
    )


def first_last_event(fact: DataFrame) -> DataFrame:
    """Each user's earliest and latest timed event, with its type and amount.

    Equal times are broken by the smallest (event_type, transaction_category,
    platform, utm_source, country), then the smallest amount with NULL last,
    for both ends. The latest event is the ``min`` over a key whose first
    field is the negated time, so both ends are plain mergeable aggregates.
    """
    ties = [F.col(c) for c in ("event_type", "transaction_category", "platform", "utm_source", "country")]
    amount_key = [F.col("miles_amount").isNull().alias("_amount_missing"), F.col("miles_amount").alias("_amount")]
    payload = [F.col("event_time_utc").alias("_time"), F.col("event_type").alias("_type"), F.col("miles_amount").alias("_miles")]
    micros = cal.ntz_micros(F.col("event_time_utc"))
    first_key = F.struct(micros.alias("_k"), *ties, *amount_key, *payload)
    last_key = F.struct((-micros).alias("_k"), *ties, *amount_key, *payload)
    agg = (
        fact.where(F.col("event_time_utc").isNotNull())
        .groupBy("user_id")
        .agg(F.min(first_key).alias("_first"), F.min(last_key).alias("_last"))
    )
    return agg.select(
        "user_id",
        F.col("_first._time").alias("first_event_time"),
        F.col("_first._type").alias("first_event_type"),
        F.col("_first._miles").alias("first_miles_amount"),
        F.col("_last._time").alias("last_event_time"),
        F.col("_last._type").alias("last_event_type"),
        F.col("_last._miles").alias("last_miles_amount"),
    )


def calendar_columns(days: DataFrame, day_col: str = "base_date") -> DataFrame:
    """Calendar attributes for each date in column ``day_col`` of ``days``.

    Weeks start on Monday; ``week`` is 'W' and the unpadded ISO week number
    (without a year, so key on ``week_start_date``), ``month`` is YYYY-MM and
    ``quarter`` Q1 to Q4.
    """
    d = F.col(day_col)
    week_start = F.trunc(d, "week")
    return days.select(
        d.alias("base_date"),
        F.date_format(d, "yyyyMMdd").alias("yyyymmdd"),
        F.date_format(d, "EEEE").alias("day_name"),
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        F.concat(F.lit("W"), F.weekofyear(d).cast("string")).alias("week"),
        F.trunc(d, "month").alias("month_start_date"),
        F.date_format(d, "yyyy-MM").alias("month"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.trunc(d, "year").alias("year_start"),
    )


def date_dimension(
    spark: SparkSession,
    start: str | _dt.date = "2025-01-01",
    end: str | _dt.date = "2025-12-31",
) -> DataFrame:
    """A calendar with one row per day from ``start`` to ``end``, both included."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("base_date")
    )
    return calendar_columns(days)


def date_dimension_for(fact: DataFrame) -> DataFrame:
    """A calendar over the fact's dated span, generated on the executors."""
    span = fact.agg(F.min("event_date_utc").alias("lo"), F.max("event_date_utc").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("base_date"))
    return calendar_columns(days)
