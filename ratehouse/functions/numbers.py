"""Arithmetic on doubles that may be NaN, infinite or zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, greatest, isnan, least, lit, shiftright, when


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def clip(value: Column | str, limit: float) -> Column:
    """Clamp a non-null value between ``-limit`` and ``limit``."""
    return greatest(lit(-limit), least(lit(limit), value))


def is_out_of_range(value: Column, low: float, high: float) -> Column:
    """Return whether a value is outside the inclusive range from ``low`` to ``high``."""
    return (value < low) | (value > high)


def min_or_nan(value: Column | str) -> Column:
    """Return the minimum, propagating NaN as the mean and maximum aggregates do."""
    return when(isnan(F.max(value)), math.nan).otherwise(F.min(value))


def median_of_sorted(values: Column | str) -> Column:
    """Return the median of a sorted array, averaging the two middle values for even lengths."""
    size = F.size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
