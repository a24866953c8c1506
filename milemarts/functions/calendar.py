"""Calendar buckets and UTC conversions.

Weeks run Monday to Sunday and are keyed by their Monday; months are keyed
by their first day. One ``Grain`` object carries every expression that
differs between weekly and monthly tables, so each mart is written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def instant_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zoned instant (``timestamp``)."""
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a zoned instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def date_micros(d: Column) -> Column:
    """Microseconds since the epoch of midnight UTC starting date ``d``."""
    return F.unix_date(d).cast("long") * F.lit(_MICROS_PER_DAY)


def ntz_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` read as UTC.

    Built from the wall-clock fields, because converting or diffing NTZ
    values passes through the session zone and shifts times that fall in a
    daylight-saving gap there.
    """
    return (
        date_micros(F.to_date(ts))
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    )


def yyyymmdd(d: Column) -> Column:
    """A date as ``yyyyMMdd`` text, the partition value ``dt``."""
    return F.date_format(d, "yyyyMMdd")


def iso_date(d: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(d, "yyyy-MM-dd")


@dataclass(frozen=True)
class Grain:
    """A calendar period: week (Monday start) or month (first day)."""

    name: str

    def __post_init__(self) -> None:
        if self.name not in ("week", "month"):
            raise ValueError(f"grain must be 'week' or 'month', not {self.name!r}")

    @property
    def is_week(self) -> bool:
        return self.name == "week"

    def start(self, d: Column) -> Column:
        """The start date of the period containing date ``d``."""
        return F.trunc(d, self.name)

    def shift(self, start: Column, n: int = 1) -> Column:
        """The start of the period ``n`` periods after ``start``."""
        return F.date_add(start, 7 * n) if self.is_week else F.add_months(start, n)

    def offset(self, cohort: Column, period: Column) -> Column:
        """Whole periods from ``cohort`` to ``period`` (both period starts)."""
        if self.is_week:
            return (F.datediff(period, cohort) / 7).cast("long")
        return F.months_between(period, cohort).cast("long")

    def label(self, start: Column) -> Column:
        """'W' plus the unpadded ISO week number, or the month as YYYY-MM."""
        if self.is_week:
            return F.concat(F.lit("W"), F.weekofyear(start).cast("string"))
        return F.date_format(start, "yyyy-MM")

    # Column names the marts use for this grain.
    @property
    def start_col(self) -> str:
        return f"{self.name}_start_date"

    @property
    def label_col(self) -> str:
        return self.name

    @property
    def period_col(self) -> str:
        return f"{self.name}_start"

    @property
    def cohort_col(self) -> str:
        return f"cohort_{self.name}"

    @property
    def activity_col(self) -> str:
        return f"activity_{self.name}"

    @property
    def offset_col(self) -> str:
        return f"{self.name}_offset"


WEEK = Grain("week")
MONTH = Grain("month")


def grain_of(name: str | Grain) -> Grain:
    """Accept a grain by name or as an object."""
    return name if isinstance(name, Grain) else Grain(name)
