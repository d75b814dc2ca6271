"""Align bars to the trading calendar, defined as the dates on which the benchmark has a bar.

The calendar has at most 366 rows a year regardless of the stock count, so it is always broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK, FILL_LIMIT
from quotemill.functions.dates import week_number, year_label
from quotemill.operators.joins import asof_join
from quotemill.operators.returns import filter_benchmark, filter_stocks
from quotemill.operators.windows import date_window, forward_fill, cumulative_window


def get_trading_calendar(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    return filter_benchmark(bars, benchmark).select("date")


def with_missing_days(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a row of nulls for each trading day missing between two bars of the same code.

    ``has_bar`` is false for the added rows. Only the gaps are joined to the calendar, with the week
    as the join key, which avoids a cross join of codes and days and needs only one shuffle, by code.
    """
    value_cols = [c for c in bars.columns if c not in ("code", "date")]
    gap_start = F.date_add(F.lag("date").over(date_window("code")), 1)
    gap_end = F.date_sub("date", 1)
    # A null week is the sentinel for the original bar row.
    bar_sentinel = F.array(F.lit(None).cast("bigint"))
    weeks = F.when(
        F.col("gap_start") <= gap_end,
        F.concat(
            F.sequence(week_number("gap_start"), week_number(gap_end)), bar_sentinel
        ),
    ).otherwise(bar_sentinel)
    exploded = bars.withColumn("gap_start", gap_start).withColumn(
        "gap_week", F.explode(weeks)
    )

    trading_days = calendar.select(
        F.col("date").alias("day"), week_number("date").alias("week")
    )
    in_week = F.col("week") == F.col("gap_week")
    in_gap = in_week & F.col("day").between(F.col("gap_start"), gap_end)
    has_bar = F.col("gap_week").isNull()
    return (
        exploded.join(F.broadcast(trading_days), in_gap, "left")
        .filter(has_bar | F.col("day").isNotNull())
        .select(
            "code",
            F.coalesce("day", "date").alias("date"),
            *(F.when(has_bar, F.col(name)).alias(name) for name in value_cols),
            has_bar.alias("has_bar"),
        )
    )


def missing_days(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return ``code, date`` for each trading day missing between a stock's first and last bar."""
    stocks = filter_stocks(bars, benchmark).select("code", "date")
    days = with_missing_days(stocks, get_trading_calendar(bars, benchmark))
    return days.filter(~F.col("has_bar")).drop("has_bar")


def align_to_calendar(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return one row per stock and trading day from its first to its last bar, with ``has_bar``."""
    calendar = get_trading_calendar(bars, benchmark)
    days = with_missing_days(filter_stocks(bars, benchmark), calendar)
    return days.join(F.broadcast(calendar), "date", "left_semi").select(days.columns)


def align_prices_to_calendar(
    bars: DataFrame, benchmark: str = BENCHMARK, limit: int = FILL_LIMIT
) -> DataFrame:
    """Return each stock's price on every trading day, forward-filled for up to ``limit`` days."""
    days = align_to_calendar(bars.select("code", "date", "adj_close"), benchmark)
    status = (
        F.when(F.col("adj_close").isNotNull(), "observed")
        .when(F.col("carried").isNotNull(), "filled")
        .otherwise("missing")
    )
    return days.withColumn("carried", forward_fill("adj_close", limit, "code")).select(
        "code", "date", F.col("carried").alias("adj_close"), status.alias("status")
    )


def find_trading_halts(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return runs of consecutive trading days on which a stock has no bar or no volume."""
    has_volume = F.coalesce("volume", F.lit(0)) != 0
    calendar = get_trading_calendar(bars, benchmark)
    volumes = filter_stocks(bars, benchmark).select("code", "date", "volume")
    last_traded = F.max(F.when(has_volume, F.col("date"))).over(
        Window.partitionBy("code")
    )
    days = (
        with_missing_days(volumes, calendar)
        .withColumn("last_traded", last_traded)
        .join(F.broadcast(calendar), "date", "left_semi")
        .withColumn("spell", F.count_if(has_volume).over(cumulative_window("code")))
    )
    halts = (
        days.filter(~has_volume)
        .groupBy("code", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.count_if(~F.col("has_bar")).alias("missing_days"),
            (F.max("last_traded") > F.max("date")).eqNullSafe(True).alias("resumed"),
        )
    )
    return halts.drop("spell")


def compute_date_coverage(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return the date range, bar count, missing days and off-calendar bars per code and year."""
    calendar = get_trading_calendar(bars, benchmark)
    year = F.year("date").alias("year")
    date_ranges = (
        bars.join(
            F.broadcast(calendar.withColumn("is_open", F.lit(True))), "date", "left"
        )
        .groupBy("code", year)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_bars"),
            F.count("is_open").alias("covered"),
        )
    )
    # Element n is the number of trading days in the first n days of the year.
    cumulative_days = F.transform(
        F.sequence(F.lit(0), F.lit(366)),
        lambda n: F.size(F.filter("days", lambda day: day <= n)),
    )
    days_by_year = calendar.groupBy(year).agg(
        F.collect_list(F.dayofyear("date")).alias("days")
    )
    first_day = F.dayofyear("first_date")
    last_day = F.dayofyear("last_date")
    days_in_range = F.get("tally", last_day) - F.get("tally", first_day - 1)
    return (
        date_ranges.join(
            F.broadcast(days_by_year.select("year", cumulative_days.alias("tally"))),
            "year",
            "left",
        )
        .withColumn("expected_days", F.coalesce(days_in_range, F.lit(0)).cast("bigint"))
        .select(
            "code",
            year_label(F.col("year")).alias("year"),
            "first_date",
            "last_date",
            "n_bars",
            "expected_days",
            (F.col("expected_days") - F.col("covered")).alias("missing_days"),
            (F.col("n_bars") - F.col("covered")).alias("off_calendar_bars"),
        )
    )


def with_days_behind(df: DataFrame, calendar: DataFrame, since: str) -> DataFrame:
    """Add ``days_behind``, the number of trading days after the date in column ``since``."""
    numbered_days = calendar.withColumn(
        "days_so_far", F.row_number().over(date_window())
    )
    remaining_days = calendar.agg(F.count("*")).scalar() - F.coalesce(
        "days_so_far", F.lit(0)
    )
    return (
        asof_join(df, numbered_days, on=since)
        .withColumn("days_behind", F.when(F.col(since).isNotNull(), remaining_days))
        .drop("days_so_far")
    )
