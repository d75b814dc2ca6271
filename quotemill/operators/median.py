"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.joins import lookup_join, with_size_stats


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    spread_by: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return each group's ``median`` of a non-null column, averaging the middle two if even-sized.

    Spark's built-in ``median`` holds all of a group's values in one task. This function first
    bounds the median with approximate percentiles. Values outside the bounds are only counted, and
    just the distinct values inside, a few per ``accuracy`` rows, are ranked. ``spread_by`` is used
    for salting and can be any column that varies within a group.
    """
    keys, value = list(keys), F.col(column)
    margin = 3 / accuracy
    # percentile_approx picks the lower of two middle values, so negate to get the upper bound.
    bounds = df.groupBy(keys).agg(
        F.percentile_approx(value, 0.5 - margin, accuracy).alias("low"),
        (-F.percentile_approx(-value, 0.5 - margin, accuracy)).alias("high"),
    )
    bucketed_value = (
        F.when(value < F.col("low"), float("-inf"))
        .when(value > F.col("high"), float("inf"))
        .otherwise(value)
    )
    with_bounds = lookup_join(df, with_size_stats(bounds), keys, spread_by)
    counts = with_bounds.groupBy(*keys, bucketed_value.alias("level")).count()
    window = Window.partitionBy(keys)
    ranked = counts.withColumns(
        {
            "rank": F.sum("count").over(window.orderBy("level")),
            "total": F.sum("count").over(window),
        }
    )

    def min_value_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("level")))

    lower = min_value_where(2 * F.col("rank") >= F.col("total"))
    upper = min_value_where(2 * F.col("rank") > F.col("total"))
    return ranked.groupBy(keys).agg(((lower + upper) / 2).alias("median"))
