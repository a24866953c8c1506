"""Landed records to the typed raw event table, and the quarantine.

Missing-value tokens become NULL in every text column, the event time and
amount are parsed, and each row gets the run's load stamp ``etl_at_utc`` and
the partition value ``dt`` (event date as ``yyyyMMdd``). A record whose event
time is present but invalid cannot be placed on a date: it goes to the
quarantine instead, unchanged, so that every landed record ends up in exactly
one of the two tables. All of it is narrow (no shuffle).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarts import schema as S
from milemarts.functions import calendar as cal
from milemarts.functions import cleaning as cl

QUARANTINE_REASON = "invalid_event_time"


def as_of_literal(as_of: _dt.datetime | Column | None) -> Column:
    """The run's single load instant; a naive ``as_of`` is read as UTC.

    A column (such as a scalar subquery over the input) is used as given.
    """
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return F.lit(as_of).cast("timestamp")


def _loadable(landed: DataFrame, tokens: tuple[str, ...]) -> Column:
    return ~cl.is_invalid_event_time(F.col("event_time"), tokens)


def load_raw_events(
    landed: DataFrame,
    as_of: _dt.datetime | Column | None = None,
    missing_tokens: Iterable[str] = cl.MISSING_TOKENS,
) -> DataFrame:
    """The typed raw event table: one row per loadable landed record."""
    S.require_columns(landed, [f.name for f in S.LANDED_EVENTS.fields], "landed events")
    tokens = tuple(missing_tokens)
    cleaned = {c: cl.null_if_missing(F.col(c), tokens) for c in cl.EVENT_TEXT_COLUMNS}
    # After the filter a time is either missing or valid, so the pattern test
    # need not run a second time: the cast alone yields the value, and NULL
    # for the missing tokens, none of which reads as a timestamp.
    event_time = cleaned["event_time"].try_cast("timestamp_ntz")
    return landed.where(_loadable(landed, tokens)).select(
        event_time.alias("event_time"),
        *[cleaned[c].alias(c) for c in ("user_id", "event_type", "transaction_category")],
        cl.parse_amount(cleaned["miles_amount"]).alias("miles_amount"),
        *[cleaned[c].alias(c) for c in ("platform", "utm_source", "country")],
        "received_at",
        "source_file",
        "line_no",
        as_of_literal(as_of).alias("etl_at_utc"),
        cal.yyyymmdd(F.to_date(event_time)).alias("dt"),
    )


def quarantine_bad_events(
    landed: DataFrame, missing_tokens: Iterable[str] = cl.MISSING_TOKENS
) -> DataFrame:
    """Landed records whose event time is present but invalid, as landed."""
    S.require_columns(landed, [f.name for f in S.LANDED_EVENTS.fields], "landed events")
    tokens = tuple(missing_tokens)
    return landed.where(~_loadable(landed, tokens)).select(
        *[f.name for f in S.LANDED_EVENTS.fields],
        F.lit(QUARANTINE_REASON).alias("reason"),
    )
