"""Column expressions shared by the operators: cleaning, calendar, rounding."""

from milemarts.functions.calendar import MONTH, WEEK, Grain, grain_of
from milemarts.functions.cleaning import MISSING_TOKENS, NULL_LABEL

__all__ = ["MISSING_TOKENS", "MONTH", "NULL_LABEL", "WEEK", "Grain", "grain_of"]
