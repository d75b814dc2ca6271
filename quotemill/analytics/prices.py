"""Price and volume aggregates by period, and price enrichment with macro series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import EXCHANGE_RATE, POLICY_RATE
from quotemill.functions.aggregates import earliest_value, latest_value, value_of_series
from quotemill.functions.dates import year_label
from quotemill.operators.joins import asof_join
from quotemill.operators.windows import cumulative_window


def annual_price_volume(bars: DataFrame) -> DataFrame:
    """Compute mean adjusted close and total volume, grouped and sorted by code and year."""
    return (
        bars.groupBy("code", F.year("date").alias("year"))
        .agg(
            F.avg("adj_close").alias("avg_close"), F.sum("volume").alias("total_volume")
        )
        .withColumn("year", year_label(F.col("year")))
        .orderBy("code", "year")
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Resample to monthly OHLCV bars per instrument, dated at month end like the macro series."""
    return bars.groupBy("code", F.last_day("date").alias("date")).agg(
        earliest_value("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        latest_value("close").alias("close"),
        F.sum("volume").alias("volume"),
        latest_value("adj_close").alias("adj_close"),
        F.count("*").alias("n_bars"),
    )


def enrich_bars_with_macro(
    bars: DataFrame,
    macro: DataFrame,
    policy_rate: str = POLICY_RATE,
    exchange_rate: str = EXCHANGE_RATE,
) -> DataFrame:
    """As-of join bars to the latest policy and exchange rates, and add the price in USD."""
    rate_series = macro.filter(F.col("series_id").isin(policy_rate, exchange_rate))
    rates = rate_series.groupBy("date").agg(
        value_of_series(policy_rate).alias("fedfunds"),
        value_of_series(exchange_rate).alias("dexchus"),
        F.when(value_of_series(exchange_rate).isNotNull(), F.col("date")).alias(
            "fx_date"
        ),
    )
    filled_rates = rates.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(cumulative_window())
            for name in rates.columns[1:]
        }
    )
    prices = asof_join(bars.select("code", "date", "adj_close"), filled_rates)
    return prices.withColumn("usd_close", F.try_divide("adj_close", "dexchus"))
