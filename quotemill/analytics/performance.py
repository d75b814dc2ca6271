"""Stock performance relative to the benchmark.

The benchmark side of every join here has one row per year or per day, so it is broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK
from quotemill.functions.aggregates import correlation, has_multiple_values
from quotemill.functions.dates import year_label
from quotemill.operators.returns import (
    compute_annual_returns,
    filter_benchmark,
    is_ordinary_return,
    filter_stocks,
    with_daily_return,
    with_name,
)


def excess_returns(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute the stock, benchmark and excess return per stock and year.

    The benchmark return covers the benchmark's full year, even if the stock traded for less.
    """
    market = compute_annual_returns(filter_benchmark(bars, benchmark)).select(
        "year", F.col("annual_return").alias("hs300_return")
    )
    return (
        compute_annual_returns(filter_stocks(bars, benchmark))
        .join(F.broadcast(market), "year", "left")
        .withColumn("excess_return", F.col("annual_return") - F.col("hs300_return"))
    )


def annual_excess_return(
    bars: DataFrame, profiles: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return ``excess_returns`` with stock names, sorted by code and year."""
    returns = with_name(excess_returns(bars, benchmark), profiles)
    columns = ("code", "name", "year", "annual_return", "hs300_return", "excess_return")
    return returns.select(*columns).orderBy("code", "year")


def top_excess_returns(
    bars: DataFrame, profiles: DataFrame, benchmark: str = BENCHMARK, top_n: int = 10
) -> DataFrame:
    """Return each year's best and worst stocks by excess return, breaking ties by ascending code.

    Spark applies the rank limit within each task before shuffling by year.
    """
    excess = F.col("excess_return")
    sort_key = F.when(F.col("side") == "best", -excess).otherwise(excess)
    rank_window = Window.partitionBy("year", "side").orderBy(sort_key, "code")
    ranked = (
        excess_returns(bars, benchmark)
        .filter(excess.isNotNull())
        .withColumn("side", F.explode(F.array(F.lit("best"), F.lit("worst"))))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return with_name(ranked, profiles).select(
        "year", "side", "place", "code", "name", excess
    )


def market_model(
    bars: DataFrame, benchmark: str = BENCHMARK, min_days: int = 20
) -> DataFrame:
    """Fit an OLS regression of daily stock returns on benchmark returns per stock and year."""
    returns = with_daily_return(bars).filter(is_ordinary_return())
    market = filter_benchmark(returns, benchmark).select(
        "date", F.col("ret").alias("market")
    )
    beta = F.try_divide(F.covar_pop("ret", "market"), F.var_pop("market"))
    fits = (
        filter_stocks(returns, benchmark)
        .join(F.broadcast(market), "date")
        .groupBy("code", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_days"),
            (F.avg("ret") - beta * F.avg("market")).alias("alpha"),
            beta.alias("beta"),
            F.when(has_multiple_values("ret"), correlation("ret", "market") ** 2).alias(
                "r_squared"
            ),
            has_multiple_values("market").alias("is_defined"),
        )
    )
    return (
        fits.filter(F.col("is_defined") & (F.col("n_days") >= min_days))
        .withColumn("year", year_label(F.col("year")))
        .drop("is_defined")
    )
