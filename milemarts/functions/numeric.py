"""Exact rounding and report formatting.

Rates are rounded to four decimals half away from zero, judged on the exact
binary value of the double, so that 57/800 gives 0.0712 and 1/8 gives 0.125.
Spark's ``round`` converts through the shortest decimal text first and rounds
0.07125 up; scaling by 10000 in floating point errs the same way on a few
hundred of the million ratios below 1500. The product ``x * 10000`` is
therefore taken together with its exact rounding error (Dekker's two-product),
which keeps the whole computation inside JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Veltkamp splitter for doubles: 2**27 + 1.
_SPLITTER = 134217729.0


def round_half_away(x: Column, places: int = 4) -> Column:
    """``x >= 0`` rounded half away from zero on its exact binary value."""
    scale = float(10**places)
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    whole = F.floor(p)
    frac = p - whole
    up = (frac > 0.5) | ((frac == 0.5) & (err >= 0))
    return (whole + F.when(up, 1).otherwise(0)) / F.lit(scale)


def rate(numerator: Column, denominator: Column, places: int = 4) -> Column:
    """``numerator / denominator`` as a double rounded to ``places``; NULL for 0."""
    return round_half_away(F.try_divide(numerator.cast("double"), denominator.cast("double")), places)


def percent_cell(rate_col: Column, users: Column) -> Column:
    """A report cell like ``33% (1)``: the rate in percent, halves to even."""
    return F.format_string("%d%% (%d)", F.rint(rate_col * 100).cast("long"), users.cast("long"))


def exact_sum(amount: Column, window: WindowSpec | None = None) -> Column:
    """Sum of a double column that does not depend on the order of its rows.

    Amounts are added as decimals with twelve places, so 0.1 + 0.2 equals
    0.3, and what an amount has beyond these places is added apart with
    thirty. Amounts or totals of 26 digits and more are added as doubles.
    With a ``window`` the sum runs over its frame.
    """
    exact = amount.try_cast("decimal(38,12)")
    beyond = amount - exact.cast("double")
    parts = [
        F.count(amount), F.count(exact), F.try_sum(exact), F.sum(amount),
        F.try_sum(F.when(beyond != 0, beyond.try_cast("decimal(38,30)"))),
    ]
    given, fitting, total, rough, small = parts if window is None else [part.over(window) for part in parts]
    both = total.cast("double") + F.coalesce(small.cast("double"), F.lit(0.0))
    return F.coalesce(F.when(given == fitting, both), rough)
