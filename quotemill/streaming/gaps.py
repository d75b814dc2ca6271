"""Streaming detection of missing trading days.

A missing day is reported as soon as both the stock's next bar and the benchmark's bar have arrived.
A gap between two bars of a stock stays open until the benchmark calendar covers it, since until
then any of its days could still turn out to be a trading day. The state therefore consists of each
stock's last bar, its open gaps, and the trading calendar.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.defaults import BENCHMARK
from quotemill.functions.dates import week_number
from quotemill.operators.calendar import get_trading_calendar
from quotemill.operators.quality import MISSING_DAY
from quotemill.operators.returns import filter_stocks
from quotemill.operators.windows import date_window
from quotemill.runtime import run_concurrently, materialize
from quotemill.schemas import BAR_KEY, DATE, STRING, build_schema
from quotemill.storage.table import BatchId, TableSpec
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming.batches import start_foreach_batch

LIVE_MISSING_DAYS = TableSpec(
    "live_missing_days",
    build_schema(
        check_name=STRING, code=STRING, date=DATE, prev_date=DATE, next_date=DATE
    ),
    key=BAR_KEY,
)
SEEN_CALENDAR = TableSpec("seen_calendar", build_schema(date=DATE), key=("date",))
# Each stock's last bar is stored as a gap with a null next_date.
OPEN_GAPS = TableSpec(
    "open_gaps",
    build_schema(code=STRING, prev_date=DATE, next_date=DATE),
    key=("code", "prev_date"),
)


def watch_missing_days(
    bars: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    benchmark: str = BENCHMARK,
) -> StreamingQuery:
    """Append each missing trading day to ``live_missing_days`` exactly once.

    Each code's bars must arrive in date order across micro-batches. Benchmark bars arrive in the
    same stream and may lead or lag those of any stock.
    """
    findings_table, calendar_table, open_gaps_table = map(
        warehouse.table, (LIVE_MISSING_DAYS, SEEN_CALENDAR, OPEN_GAPS)
    )
    is_last_bar = F.col("next_date").isNull()

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        # The open gaps table is written last, so any batch committed to it is fully processed.
        if open_gaps_table.has(batch):
            return
        state_df = open_gaps_table.read()
        new_days = get_trading_calendar(batch_df, benchmark)
        last_bars = state_df.filter(is_last_bar).select("code", "prev_date")
        stock_bars = filter_stocks(batch_df, benchmark).select(*BAR_KEY)
        new_gaps, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(_find_gaps(stock_bars.union(last_bars))),
            lambda: calendar_table.append(new_days, batch),
        )
        pending_gaps = state_df.filter(~is_last_bar)
        all_days = calendar_table.read()
        missing_days = _find_missing_days(new_gaps, all_days).unionByName(
            _find_missing_days(pending_gaps, new_days)
        )
        findings_table.append(missing_days, batch)

        is_closed = F.date_sub("next_date", 1) <= all_days.agg(F.max("date")).scalar()
        open_gaps_table.replace(
            new_gaps.unionByName(pending_gaps).filter(~is_closed.eqNullSafe(True)),
            batch,
        )

    return start_foreach_batch(bars, warehouse, "missing_days", process_batch, every)


def _find_gaps(bars: DataFrame) -> DataFrame:
    next_date = F.lead("date").over(date_window("code")).alias("next_date")
    date_pairs = bars.select("code", F.col("date").alias("prev_date"), next_date)
    return date_pairs.filter("next_date IS NULL OR datediff(next_date, prev_date) > 1")


def _find_missing_days(gaps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return a finding for each trading day strictly inside a gap, using week as the join key."""
    weeks = F.explode(F.sequence(week_number("prev_date"), week_number("next_date")))
    return (
        gaps.withColumn("week", weeks)
        .join(F.broadcast(calendar.withColumn("week", week_number("date"))), "week")
        .filter("prev_date < date AND date < next_date")
        .withColumn("check_name", F.lit(MISSING_DAY))
    )
