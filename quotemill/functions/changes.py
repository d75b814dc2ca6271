"""Expressions for the change between two values. A null operand or zero divisor yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HIKE, CUT, FLAT = "hike", "cut", "flat"


def simple_return(price: Column, earlier: Column) -> Column:
    """Compute the simple return. It rounds differently from ``pct_change``, affecting thresholds."""
    return F.try_divide(price - earlier, earlier)


def pct_change(value: Column, earlier: Column) -> Column:
    return F.try_divide(value, earlier) - 1


def rate_direction(difference: Column) -> Column:
    """Classify a rate change as hike, cut or flat, with no tolerance. Null counts as flat."""
    return F.when(difference > 0, HIKE).when(difference < 0, CUT).otherwise(FLAT)
