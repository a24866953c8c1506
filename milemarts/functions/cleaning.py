"""Column expressions that turn landed text into typed values.

Landed records keep every field as the collector wrote it. These helpers
decide what counts as missing, which event times are valid, and how
amounts are read, so that every job applies one definition.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "missing": the default missing-value markers of the
# pandas CSV reader, matched exactly (case-sensitive, untrimmed).
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The text columns of a landed event record, in landing order.
EVENT_TEXT_COLUMNS: tuple[str, ...] = (
    "event_time",
    "user_id",
    "event_type",
    "transaction_category",
    "miles_amount",
    "platform",
    "utm_source",
    "country",
)

# The six id and dimension columns whose missing values read 'null' in the fact.
DIMENSION_COLUMNS: tuple[str, ...] = (
    "user_id",
    "event_type",
    "transaction_category",
    "platform",
    "utm_source",
    "country",
)

# The label the cleaned fact gives a missing id or dimension.
NULL_LABEL = "null"

# \z is the very end; $ would also accept a line feed after the value.
# An event time: date, a space or 'T', clock time, optionally 1-6 fraction digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# An optionally signed decimal number such as 123, 25.16 or -3400.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def is_missing(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the field is NULL or exactly one of the missing tokens."""
    return c.isNull() | c.isin(list(tokens))


def null_if_missing(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The field itself, or NULL when it is missing."""
    return F.when(~c.isin(list(tokens)), c)


def parse_event_time(text: Column) -> Column:
    """A valid event time as ``timestamp_ntz`` (read as UTC), otherwise NULL.

    The pattern gate keeps the accepted forms exact; ``try_cast`` then
    rejects impossible calendar instants such as February 30 or hour 24.
    """
    return F.when(
        text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz")
    )


def is_invalid_event_time(text: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the time is present but names no valid instant."""
    return ~is_missing(text, tokens) & parse_event_time(text).isNull()


def parse_amount(text: Column) -> Column:
    """Decimal text as a double, NULL when it is not a number."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.cast("double"))


def is_invalid_amount(text: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the amount is present but is not a decimal number."""
    return ~is_missing(text, tokens) & ~F.coalesce(text.rlike(AMOUNT_PATTERN), F.lit(False))


def label_null(c: Column) -> Column:
    """The value, or the string 'null' when it is NULL."""
    return F.coalesce(c, F.lit(NULL_LABEL))
