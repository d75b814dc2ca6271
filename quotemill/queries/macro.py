"""Analytical queries over the stored macro series."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import macro, rate_cycles
from quotemill.operators.monthly import forward_fill_within_span
from quotemill.operators.pairs import CYCLE, SPREAD, align_pairs, filter_pairs_by_kind
from quotemill.queries.workspace import read_aligned_pairs, read_table, read_tables


def pair_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both series of each pair, aligned on their common dates for charting."""
    aligned = align_pairs(*read_tables(spark, data_dir, "macro_data", "series_pairs"))
    return (
        aligned.filter("both")
        .drop("both")
        .toDF("pair_id", "date", "value_a", "value_b")
    )


def forward_fill_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the first two months of each gap in the stored series."""
    return forward_fill_within_span(read_table(spark, data_dir, "macro_data"))


def yield_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly spread of the ten-year yield over the two-year yield."""
    return macro.yield_spread(read_table(spark, data_dir, "macro_data"))


def macro_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year changes per series (e.g. price inflation)."""
    return macro.year_over_year(read_table(spark, data_dir, "macro_data"))


def curve_inversion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each yield curve was inverted."""
    return macro.inversion_episodes(read_aligned_pairs(spark, data_dir, SPREAD))


def rate_cycle_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each month of each policy rate/FX pair as hike, cut or flat, and number the runs."""
    return rate_cycles.cycle_detail(read_aligned_pairs(spark, data_dir, CYCLE))


def rate_cycle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of rate hikes or cuts with its mean exchange rate change."""
    return rate_cycles.cycle_runs(rate_cycle_detail(spark, data_dir))


def rate_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean exchange rate change per pair in hiking and cutting cycles."""
    return rate_cycles.cycle_summary(rate_cycle_detail(spark, data_dir))


def rate_response_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress exchange rate changes on policy rate changes for each pair."""
    return rate_cycles.response_regression(read_aligned_pairs(spark, data_dir, CYCLE))


def rate_response_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate policy rate changes with exchange rate changes at each monthly lag."""
    pairs = filter_pairs_by_kind(read_table(spark, data_dir, "series_pairs"), CYCLE)
    return rate_cycles.lead_lag(read_aligned_pairs(spark, data_dir, CYCLE), pairs)
