"""Date-ordered window specs and common window expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.dates import month_number


def date_window(*keys: str) -> WindowSpec:
    """Partition by ``keys`` and order by date. The input must be unique on ``keys`` and date."""
    return Window.partitionBy(*keys).orderBy("date")


def cumulative_window(*keys: str) -> WindowSpec:
    """Return a date-ordered window from the start of the partition through the current row."""
    return date_window(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(order_column: Column, *keys: str) -> WindowSpec:
    """Return a window over a partition's rows with a lower ``order_column`` than the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_column)
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def month_window(*keys: str) -> WindowSpec:
    """Like ``date_window``, for ``with_month`` output. Range bounds are in calendar months."""
    return Window.partitionBy(*keys).orderBy("month")


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_number("date"))


def value_at_month_offset(column: str, months: int, *keys: str) -> Column:
    """Return the value exactly ``months`` calendar months later, or earlier if negative.

    Unlike ``lag`` and ``lead``, this returns null if that month has no row.
    """
    return F.max(column).over(month_window(*keys).rangeBetween(months, months))


def forward_fill(column: str, limit: int, *keys: str) -> Column:
    """Fill nulls with the most recent non-null value from up to ``limit`` rows earlier."""
    return F.last(column, ignorenulls=True).over(
        date_window(*keys).rowsBetween(-limit, 0)
    )


def with_run_id(
    df: DataFrame, keys: Sequence[str], label_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column``, a 1-based ID per key for each run of equal ``label_column`` values."""
    is_run_start = ~F.col(label_column).eqNullSafe(
        F.lag(label_column).over(date_window(*keys))
    )
    return df.withColumn(
        output_column, F.sum(is_run_start.cast("int")).over(cumulative_window(*keys))
    )
