"""Volatility and drawdown metrics. Each requires a single shuffle of the bars by code."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK
from quotemill.functions.changes import pct_change
from quotemill.functions.dates import month_label
from quotemill.operators.returns import compute_stock_returns, with_daily_return
from quotemill.operators.windows import date_window, cumulative_window, preceding_window


def monthly_return_volatility(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute the mean and population standard deviation of daily returns per stock and month.

    The result is sorted by code and month. A month's first return is measured against the last bar
    of an earlier month. Range partitioning by code lets the return window, the aggregation and the
    final sort share one shuffle.
    """
    return (
        compute_stock_returns(bars.repartitionByRange("code"), benchmark)
        .groupBy("code", F.last_day("date").alias("ym"))
        .agg(
            F.avg("ret").alias("avg_daily_return"),
            F.stddev_pop("ret").alias("volatility"),
        )
        .withColumn("ym", month_label(F.col("ym")))
        .orderBy("code", "ym")
    )


def rolling_return_stats(bars: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute rolling volatility and mean price, volume and return over ``window_size`` bars."""
    rolling_window = date_window("code").rowsBetween(1 - window_size, 0)
    return with_daily_return(bars).select(
        "code",
        "date",
        F.avg("adj_close").over(rolling_window).alias("avg_close"),
        F.avg("volume").over(rolling_window).alias("avg_volume"),
        F.count("ret").over(rolling_window).alias("n_returns"),
        F.avg("ret").over(rolling_window).alias("avg_return"),
        F.stddev_pop("ret").over(rolling_window).alias("volatility"),
    )


def ewma_volatility(
    bars: DataFrame, benchmark: str = BENCHMARK, decay: float = 0.94
) -> DataFrame:
    """Compute EWMA volatility after each return, using ``v = decay * v + (1 - decay) * ret ** 2``.

    The recurrence is unrolled into a cumulative sum of squares scaled by ``decay ** -step``. That
    factor would overflow on a long history, so rows are split into blocks: ``step`` resets in each
    block, and the variance is carried over from the preceding blocks.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1.")
    block_length = max(1, int(100 / -math.log10(decay)))
    index = F.col("index")
    step = F.col("index") % block_length
    shock = F.when(index == 0, 1.0).otherwise(1 - decay) * F.col("ret") * F.col("ret")
    block_variance = F.pow(decay, step) * F.sum(shock * F.pow(decay, -step)).over(
        cumulative_window("code", "block")
    )

    prior_blocks = preceding_window(F.col("block"), "code")
    block_end_variances = F.collect_list(
        F.when(step == block_length - 1, F.col("own"))
    ).over(prior_blocks)
    carryover = F.aggregate(
        "block_ends", F.lit(0.0), lambda acc, x: acc * decay**block_length + x
    )
    variance = F.col("own") + carryover * F.pow(decay, step + 1)
    return (
        compute_stock_returns(bars, benchmark)
        .withColumn("index", F.row_number().over(date_window("code")) - 1)
        .withColumn("block", F.floor(index / block_length))
        .withColumn("own", block_variance)
        .withColumn("block_ends", block_end_variances)
        .select("code", "date", F.sqrt(variance).alias("ewma_volatility"))
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown, with its peak, trough and recovery dates.

    Every day at the running maximum starts a new drawdown episode, so an episode's recovery date is
    the start of the next one.
    """
    price = F.col("adj_close")
    date_if_peak = F.when(price == F.col("peak"), F.col("date"))
    drawdown = F.struct(pct_change(price, F.col("peak")).alias("depth"), "date")
    episodes = (
        bars.filter(price > 0)
        .withColumn("peak", F.max(price).over(cumulative_window("code")))
        .withColumn("peak_date", F.max(date_if_peak).over(cumulative_window("code")))
        .groupBy("code", "peak_date")
        .agg(F.min(drawdown).alias("trough"))
    )
    recovery_date = F.lead("peak_date").over(
        Window.partitionBy("code").orderBy("peak_date")
    )
    worst_episodes = (
        episodes.withColumn("recovery_date", recovery_date)
        .groupBy("code")
        .agg(F.min(F.struct("trough.*", "peak_date", "recovery_date")).alias("spell"))
    )
    drawdown_episode = F.when(F.col("spell.depth") < 0, F.col("spell"))
    return worst_episodes.select(
        "code",
        F.col("spell.depth").alias("max_drawdown"),
        drawdown_episode["peak_date"].alias("peak_date"),
        drawdown_episode["date"].alias("trough_date"),
        drawdown_episode["recovery_date"].alias("recovery_date"),
    )
