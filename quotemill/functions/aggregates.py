"""Aggregate expressions over time series rows. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A standard deviation below this is floating-point noise around a constant.
EPSILON = 1e-9


def earliest_value(column: str) -> Column:
    """Return the non-null value with the earliest ``date``."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("date")))


def latest_value(column: str) -> Column:
    """Return the non-null value with the latest ``date``."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("date")))


def value_of_series(series_id: str) -> Column:
    """Pivot one series out of long-format macro rows grouped by date, without a join."""
    return F.max(F.when(F.col("series_id") == series_id, F.col("value")))


def has_multiple_values(column: str) -> Column:
    """Check for more than one distinct value. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
