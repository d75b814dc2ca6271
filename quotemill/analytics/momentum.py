"""Backtest of momentum-sorted portfolios with monthly rebalancing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK
from quotemill.functions.changes import pct_change
from quotemill.functions.dates import month_label, month_number
from quotemill.operators.ranks import with_rank
from quotemill.operators.returns import filter_benchmark, filter_stocks
from quotemill.operators.windows import month_window, value_at_month_offset


def momentum_backtest(
    bars: DataFrame,
    benchmark: str = BENCHMARK,
    lookback_months: int = 6,
    num_portfolios: int = 5,
) -> DataFrame:
    """Compute size, turnover, return and cumulative wealth per month and momentum portfolio.

    Stocks are ranked by their return over the ``lookback_months`` up to the previous month end,
    which avoids look-ahead bias. Portfolio 1 has the lowest momentum. Holdings are equal-weighted,
    a stock that stops trading returns 0, and transaction costs are ignored. Only months with a
    benchmark return are traded.
    """
    market = F.broadcast(_compute_market_returns(filter_benchmark(bars, benchmark)))

    def price_at(month_offset: int) -> Column:
        return value_at_month_offset("price", month_offset, "code")

    candidates = _get_month_end_prices(filter_stocks(bars, benchmark)).select(
        "code",
        (F.col("month") + 1).alias("month"),
        (F.col("price") / price_at(-lookback_months)).alias("momentum"),
        F.coalesce(pct_change(price_at(1), F.col("price")), F.lit(0.0)).alias("ret"),
    )
    eligible = candidates.dropna(subset=["momentum"]).join(market, "month", "left_semi")
    ranked = with_rank(eligible, ["month"], ["momentum", "code"])
    portfolio = F.expr(f"({num_portfolios:d} * rank + size - 1) div size").cast("int")
    is_new_holding = ~value_at_month_offset("portfolio", -1, "code").eqNullSafe(
        F.col("portfolio")
    )
    holdings = ranked.withColumn("portfolio", portfolio).withColumn(
        "entered", is_new_holding
    )

    portfolio_stats = holdings.groupBy("month", "portfolio").agg(
        F.count("*").alias("n_stocks"),
        F.count_if("entered").alias("n_entered"),
        F.avg("ret").alias("portfolio_return"),
    )
    return portfolio_stats.join(market, "month").select(
        "ym",
        *portfolio_stats.columns[1:],
        (F.col("portfolio_return") - F.col("market_return")).alias("excess_return"),
        F.product(1 + F.col("portfolio_return"))
        .over(month_window("portfolio"))
        .alias("wealth"),
    )


def _get_month_end_prices(bars: DataFrame) -> DataFrame:
    """Return the latest positive price and its ``date`` per code and month."""
    grouped = bars.filter(F.col("adj_close") > 0).groupBy(
        "code", month_number("date").alias("month")
    )
    return grouped.agg(
        F.max_by("adj_close", "date").alias("price"), F.max("date").alias("date")
    )


def _compute_market_returns(index_bars: DataFrame) -> DataFrame:
    market_return = pct_change(
        F.col("price"), value_at_month_offset("price", -1, "code")
    ).alias("market_return")
    prices = _get_month_end_prices(index_bars)
    return prices.select(
        "month", month_label(F.col("date")).alias("ym"), market_return
    ).dropna()
