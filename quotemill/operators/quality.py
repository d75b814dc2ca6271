"""Data quality checks on stock bars: price jumps, zero volume and missing trading days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK, JUMP_THRESHOLD
from quotemill.operators.calendar import get_trading_calendar, with_missing_days
from quotemill.operators.returns import filter_stocks, with_daily_return, with_name

# Check names and the detail message stored with each finding.
PRICE_ANOMALY = "price_anomaly"
ZERO_VOLUME = "zero_volume"
MISSING_DAY = "date_missing_against_hs300"
CHECK_DETAILS = {
    PRICE_ANOMALY: "Absolute daily return > {percent:g}% (excluding one-price bars)",
    ZERO_VOLUME: "Volume equals 0, likely suspension or data issue",
    MISSING_DAY: "Missing trading day compared with HS300 calendar",
}


def is_one_price_bar() -> Column:
    """True if all OHLC prices are equal (limit-locked); null if null prices make it unknown."""
    high, low = F.col("high"), F.col("low")
    return (F.col("open") == high) & (high == low) & (low == F.col("close"))


def is_price_anomaly(threshold: float = JUMP_THRESHOLD) -> Column:
    """True if the absolute return exceeds ``threshold`` and ``one_price`` is false (not null)."""
    return (F.abs("ret") > threshold) & ~F.col("one_price")


def is_zero_volume() -> Column:
    return F.coalesce("volume", F.lit(0)) == 0


def select_check_columns(bars: DataFrame) -> DataFrame:
    """Select the columns the checks need, reducing OHLC prices to one flag before the shuffle."""
    return bars.select(
        "code", "date", "adj_close", "volume", is_one_price_bar().alias("one_price")
    )


def price_anomalies(
    bars: DataFrame, benchmark: str = BENCHMARK, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Return ``code, date, ret`` for price jumps only. Needs no trading calendar."""
    stock_bars = with_daily_return(select_check_columns(filter_stocks(bars, benchmark)))
    return stock_bars.filter(is_price_anomaly(threshold)).select("code", "date", "ret")


def zero_volume_days(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return ``code, date, volume`` for stock bars with zero or null volume. Needs no shuffle."""
    return (
        filter_stocks(bars, benchmark)
        .filter(is_zero_volume())
        .select("code", "date", "volume")
    )


def find_inconsistent_bars(bars: DataFrame) -> DataFrame:
    """Return bars that violate OHLCV consistency rules, even if they pass the three checks.

    ``problems`` lists the violated rules, comma-separated. Null values do not violate any rule.
    """
    high, low = F.col("high"), F.col("low")
    rules = {
        "price_not_positive": F.least("open", "high", "low", "close") <= 0,
        "high_below_low": high < low,
        "open_outside_range": ~F.col("open").between(low, high),
        "close_outside_range": ~F.col("close").between(low, high),
        "negative_volume": F.col("volume") < 0,
    }
    problems = F.concat_ws(
        ",", *(F.when(violated, name) for name, violated in rules.items())
    )
    return bars.select("code", "date", problems.alias("problems")).filter(
        F.col("problems") != ""
    )


def build_findings(
    check_input: DataFrame, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Return a row per failed check, given ``select_check_columns`` plus ``ret`` and ``has_bar``."""
    has_bar = F.col("has_bar")
    checks = (
        (PRICE_ANOMALY, is_price_anomaly(threshold), F.col("ret")),
        (ZERO_VOLUME, has_bar & is_zero_volume(), F.col("volume")),
        (MISSING_DAY, ~has_bar, F.lit(None).cast("double")),
    )
    check_results = (
        F.struct(
            failed.alias("failed"),
            F.lit(name).alias("check_name"),
            value.alias("issue_value"),
            F.lit(CHECK_DETAILS[name].format(percent=threshold * 100)).alias("detail"),
        )
        for name, failed, value in checks
    )
    return (
        check_input.filter(F.greatest(*(failed for _, failed, _ in checks)))
        .select("code", "date", F.inline(F.array(*check_results)))
        .filter("failed")
        .select("check_name", "code", "date", "issue_value", "detail")
    )


def findings(
    bars: DataFrame, benchmark: str = BENCHMARK, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Run all three checks in a single pass over the stock bars and return the findings."""
    return build_findings(_prepare_check_input(bars, benchmark), threshold)


def count_findings_per_check(findings_df: DataFrame) -> DataFrame:
    """Count findings per check. Checks with no findings are omitted."""
    return findings_df.groupBy("check_name").agg(F.count("*").alias("cnt"))


def build_scorecard(
    bars: DataFrame,
    profiles: DataFrame,
    benchmark: str = BENCHMARK,
    threshold: float = JUMP_THRESHOLD,
) -> DataFrame:
    """Return each stock's finding counts by check and its findings per expected trading day."""
    has_bar = F.col("has_bar")
    counts = (
        _prepare_check_input(bars, benchmark)
        .groupBy("code")
        .agg(
            F.count_if(has_bar).alias("n_bars"),
            F.count_if(is_price_anomaly(threshold)).alias("price_anomalies"),
            F.count_if(has_bar & is_zero_volume()).alias("zero_volume_days"),
            F.count_if(~has_bar).alias("missing_days"),
        )
    )
    total_findings = (
        F.col("price_anomalies") + F.col("zero_volume_days") + F.col("missing_days")
    )
    finding_rate = total_findings / (F.col("n_bars") + F.col("missing_days"))
    return with_name(counts, profiles).select(
        "code", "name", *counts.columns[1:], finding_rate.alias("finding_rate")
    )


def _prepare_check_input(bars: DataFrame, benchmark: str) -> DataFrame:
    stock_bars = with_daily_return(select_check_columns(filter_stocks(bars, benchmark)))
    return with_missing_days(stock_bars, get_trading_calendar(bars, benchmark))
