"""Daily and annual returns of stored bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK, JUMP_THRESHOLD
from quotemill.functions.changes import simple_return
from quotemill.functions.dates import year_label
from quotemill.functions.parsing import is_non_empty
from quotemill.operators.windows import date_window

UNKNOWN_INDUSTRY = "unknown"


def filter_stocks(df: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    return df.filter(F.col("code") != benchmark)


def filter_benchmark(df: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    return df.filter(F.col("code") == benchmark)


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` and ``ret`` relative to the code's previous bar, regardless of date gaps.

    Bars with a null price are not skipped, so both that bar's return and the next one are null.
    """
    lagged_df = bars.withColumn(
        "prev_close", F.lag("adj_close").over(date_window("code"))
    )
    return lagged_df.withColumn(
        "ret", simple_return(F.col("adj_close"), F.col("prev_close"))
    )


def compute_stock_returns(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return ``code, date, ret`` for every stock bar with a non-null daily return."""
    returns = with_daily_return(filter_stocks(bars, benchmark))
    return returns.filter(F.col("ret").isNotNull()).select("code", "date", "ret")


def is_ordinary_return(threshold: float = JUMP_THRESHOLD) -> Column:
    """False for jumps, which in unadjusted prices are mostly splits and would distort a model."""
    return F.abs("ret") <= threshold


def compute_annual_returns(bars: DataFrame) -> DataFrame:
    """Compute the first-to-last-bar return per code and year; null if either price is null."""
    first_close = F.min_by("adj_close", "date")
    last_close = F.max_by("adj_close", "date")
    return (
        bars.groupBy("code", F.year("date").alias("year"))
        .agg(simple_return(last_close, first_close).alias("annual_return"))
        .withColumn("year", year_label(F.col("year")))
    )


def with_name(df: DataFrame, profiles: DataFrame) -> DataFrame:
    return df.join(profiles.select("code", "name"), "code", "left")


def select_known_industries(profiles: DataFrame) -> DataFrame:
    return profiles.filter(is_non_empty(F.col("industry"))).select("code", "industry")


def with_industry(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each code's industry unmodified, or 'unknown' if it is missing, null or empty."""
    joined_df = df.join(select_known_industries(profiles), "code", "left")
    return joined_df.withColumn(
        "industry", F.coalesce("industry", F.lit(UNKNOWN_INDUSTRY))
    )
