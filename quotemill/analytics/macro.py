"""Yield curve analytics and period-over-period changes in macro series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.defaults import LONG_YIELD, SHORT_YIELD
from quotemill.functions.aggregates import value_of_series
from quotemill.functions.changes import pct_change
from quotemill.functions.dates import month_number
from quotemill.operators.windows import date_window, value_at_month_offset, with_month


def yield_spread(
    macro: DataFrame, long_id: str = LONG_YIELD, short_id: str = SHORT_YIELD
) -> DataFrame:
    """Compute the long minus short yield spread, sorted by date.

    Every date present in any series is included, so gaps appear as nulls.
    """
    spread = value_of_series(long_id) - value_of_series(short_id)
    return macro.groupBy("date").agg(spread.alias("spread_10_2")).orderBy("date")


def year_over_year(macro: DataFrame) -> DataFrame:
    """Compute each value's absolute and relative change over 1 and 12 calendar months."""
    value = F.col("value")
    lagged_values = {
        f"{n}m": value_at_month_offset("value", -n, "series_id") for n in (1, 12)
    }
    changes = (
        change
        for period in lagged_values
        for change in (
            (value - F.col(period)).alias(f"diff_{period}"),
            pct_change(value, F.col(period)).alias(f"pct_{period}"),
        )
    )
    return (
        with_month(macro)
        .withColumns(lagged_values)
        .select("series_id", "date", value, *changes)
    )


def inversion_episodes(curves: DataFrame) -> DataFrame:
    """Find runs of consecutive months where the long yield ``a`` is below the short yield ``b``.

    ``curves`` comes from ``operators.pairs``. An episode is ``ongoing`` if it includes the pair's
    latest non-null spread.
    """
    # Gaps and islands: month number minus row number is constant across consecutive months.
    episode_id = month_number("date") - F.row_number().over(date_window("pair_id"))
    return (
        curves.withColumn("spread", F.col("a") - F.col("b"))
        .dropna(subset=["spread"])
        .withColumn("last_known", F.max("date").over(Window.partitionBy("pair_id")))
        .filter(F.col("spread") < 0)
        .withColumn("episode", episode_id)
        .groupBy("pair_id", "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_months"),
            F.min("spread").alias("min_spread"),
            F.min(F.struct("spread", "date"))["date"].alias("deepest_date"),
            (F.max("date") == F.max("last_known")).alias("ongoing"),
        )
        .drop("episode")
    )
