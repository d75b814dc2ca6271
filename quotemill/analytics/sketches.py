"""Approximate quantiles and distinct counts, using compact sketches that merge across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK
from quotemill.functions.dates import month_label, utc_day, year_label
from quotemill.functions.parsing import is_non_empty
from quotemill.operators.returns import (
    compute_stock_returns,
    filter_stocks,
    with_industry,
)

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def return_quantiles(
    bars: DataFrame,
    profiles: DataFrame,
    benchmark: str = BENCHMARK,
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate quantiles of daily returns per industry and year.

    The relative rank error is at most ``1 / accuracy``.
    """
    industry_stats = (
        with_industry(compute_stock_returns(bars, benchmark), profiles)
        .groupBy("industry", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_returns"),
            F.percentile_approx("ret", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
    )
    return industry_stats.select(
        "industry",
        year_label(F.col("year")).alias("year"),
        "n_returns",
        *(F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def liquidity_deciles(
    bars: DataFrame, benchmark: str = BENCHMARK, accuracy: int = 1_000
) -> DataFrame:
    """Assign each stock a monthly decile by mean traded value, where 1 is the least liquid.

    The nine cut points per month are approximated and broadcast to avoid sorting a month's stocks.
    """
    turnover = F.col("close") * F.col("volume")
    monthly_turnover = (
        filter_stocks(bars, benchmark)
        .dropna(subset=["date", "close", "volume"])
        .groupBy("code", F.last_day("date").alias("month_end"))
        .agg(F.avg(turnover).alias("avg_turnover"))
    )
    levels = [decile / 10 for decile in range(1, 10)]
    cut_points = monthly_turnover.groupBy("month_end").agg(
        F.percentile_approx("avg_turnover", levels, accuracy).alias("cuts")
    )
    above_cut_flags = (
        (F.col("avg_turnover") > F.col("cuts")[i]).cast("int")
        for i in range(len(levels))
    )
    return monthly_turnover.join(F.broadcast(cut_points), "month_end").select(
        "code",
        month_label(F.col("month_end")).alias("ym"),
        "avg_turnover",
        sum(above_cut_flags, F.lit(1)).alias("decile"),
    )


def feed_distinct_counts(raw_bars: DataFrame, precision: int = 14) -> DataFrame:
    """Count rows and approximate distinct codes and bars, per landing day and overall ('all').

    The overall counts merge the daily HyperLogLog sketches, so the raw feed is scanned once. The
    relative standard error is about ``1 / sqrt(2 ** precision)``.
    """
    code, bar_date = F.col("code"), F.col("date")
    code_hash = F.when(is_non_empty(code), F.xxhash64(code))
    bar_hash = F.when(
        is_non_empty(code) & is_non_empty(bar_date), F.xxhash64(code, bar_date)
    )
    daily = raw_bars.groupBy(utc_day("landed_at").alias("period")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(code_hash, precision).alias("codes"),
        F.hll_sketch_agg(bar_hash, precision).alias("bars"),
    )
    overall = daily.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_union_agg("codes").alias("codes"),
        F.hll_union_agg("bars").alias("bars"),
    )
    periods = daily.withColumn("period", F.col("period").cast("string")).unionByName(
        overall
    )
    return periods.select(
        "period",
        "n_rows",
        F.hll_sketch_estimate("codes").alias("approx_codes"),
        F.hll_sketch_estimate("bars").alias("approx_bars"),
    )
