"""Monthly mean return and volatility, updated incrementally from bars arriving in any order.

A late bar affects only the returns within its own month and the first return of the stock's next
month. Each month therefore stores the moments of its intramonth returns and its first and last
close. A micro-batch rereads only the affected partitions and updates the following months from
these summary statistics.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.defaults import BENCHMARK
from quotemill.functions.changes import simple_return
from quotemill.functions.dates import month_label
from quotemill.operators.returns import filter_stocks
from quotemill.operators.windows import date_window
from quotemill.runtime import materialize
from quotemill.schemas import BAR_KEY, DATE, DOUBLE, LONG, STRING, build_schema
from quotemill.storage.table import BatchId, TableSpec
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming.batches import start_foreach_batch

_MONTH_KEY = ["code", "month_end"]

SEEN_CLOSES = TableSpec(
    "seen_closes",
    build_schema(code=STRING, date=DATE, adj_close=DOUBLE),
    key=BAR_KEY,
    period="year(date)",
)
MONTHLY_RETURNS = TableSpec(
    "monthly_returns",
    build_schema(
        code=STRING,
        month_end=DATE,
        n_returns=LONG,
        avg_daily_return=DOUBLE,
        volatility=DOUBLE,
        first_close=DOUBLE,
        last_close=DOUBLE,
        inner_count=LONG,
        inner_mean=DOUBLE,
        inner_variance=DOUBLE,
    ),
    key=tuple(_MONTH_KEY),
    period="year(month_end)",
)


def track_monthly_volatility(
    bars: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    benchmark: str = BENCHMARK,
) -> StreamingQuery:
    """Maintain the monthly statistics read by ``get_current_monthly_volatility``.

    Each bar must arrive only once. Late bars are never dropped.
    """
    closes_table = warehouse.table(SEEN_CLOSES)
    monthly_table = warehouse.table(MONTHLY_RETURNS)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        stock_bars = filter_stocks(batch_df, benchmark)
        affected_keys = materialize(
            _with_month_end(stock_bars).select(_MONTH_KEY).distinct()
        )
        if affected_keys.isEmpty():
            return
        closes_table.append(stock_bars, batch)
        partition_closes = _with_month_end(
            closes_table.read_near(affected_keys.toDF(*BAR_KEY))
        )
        recomputed_df = _compute_intramonth_moments(
            partition_closes.join(affected_keys, _MONTH_KEY, "left_semi")
        )
        codes = affected_keys.select("code").distinct()
        existing_df = monthly_table.read_near(codes, any_period=True).join(
            codes, "code", "left_semi"
        )
        monthly_table.upsert(
            _compute_changed_months(
                recomputed_df, existing_df.join(affected_keys, _MONTH_KEY, "left_anti")
            )
        )

    return start_foreach_batch(
        bars, warehouse, "monthly_volatility", process_batch, every
    )


def get_current_monthly_volatility(warehouse: Warehouse) -> DataFrame:
    """Return the count, mean and standard deviation of daily returns per stock and month.

    Months with no returns yet are excluded.
    """
    monthly_df = warehouse.table(MONTHLY_RETURNS).read().filter(F.col("n_returns") > 0)
    year_month = month_label(F.col("month_end")).alias("ym")
    return monthly_df.select(
        "code", year_month, "n_returns", "avg_daily_return", "volatility"
    )


def _with_month_end(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month_end", F.last_day("date"))


def _compute_intramonth_moments(closes: DataFrame) -> DataFrame:
    daily_return = simple_return(
        F.col("adj_close"), F.lag("adj_close").over(date_window(*_MONTH_KEY))
    )
    return (
        closes.withColumn("ret", daily_return)
        .groupBy(_MONTH_KEY)
        .agg(
            F.min_by("adj_close", "date").alias("first_close"),
            F.max_by("adj_close", "date").alias("last_close"),
            F.count("ret").alias("inner_count"),
            F.coalesce(F.avg("ret"), F.lit(0.0)).alias("inner_mean"),
            F.coalesce(F.var_pop("ret"), F.lit(0.0)).alias("inner_variance"),
        )
    )


def _compute_changed_months(
    recomputed_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return statistics for each recomputed month and the next, including their first returns."""
    month_window = Window.partitionBy("code").orderBy("month_end")
    monthly_df = recomputed_df.withColumn("is_redone", F.lit(True)).unionByName(
        existing_df.select(recomputed_df.columns).withColumn("is_redone", F.lit(False))
    )
    first_return = simple_return(
        F.col("first_close"), F.lag("last_close").over(month_window)
    )
    is_changed = F.col("is_redone") | F.lag("is_redone").over(month_window)

    # Add the first return with one step of Welford's algorithm; delta is zero if it is null.
    intramonth_count = F.col("inner_count")
    n = F.col("n_returns")
    delta = F.coalesce(F.col("opening") - F.col("inner_mean"), F.lit(0.0))
    mean_shift = F.try_divide(delta, n)
    variance = (F.col("inner_variance") + delta * mean_shift) * F.try_divide(
        intramonth_count, n
    )
    return (
        monthly_df.withColumns({"opening": first_return, "is_changed": is_changed})
        .filter("is_changed")
        .withColumn(
            "n_returns", intramonth_count + F.col("opening").isNotNull().cast("int")
        )
        .withColumn("avg_daily_return", F.col("inner_mean") + mean_shift)
        .withColumn("volatility", F.sqrt(variance))
    )
