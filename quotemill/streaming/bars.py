"""Streaming ingestion of raw bar records into ``stock_price``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.dates import utc_day
from quotemill.operators.increments import select_new_records
from quotemill.operators.normalize import (
    records_to_bars,
    keyed_records,
    get_latest_records,
)
from quotemill.operators.windows import preceding_window
from quotemill.plans.loads import CACHED_BARS_NOTE
from quotemill.schemas import DATE, LONG, QUOTE_COLUMNS, STRING, build_schema
from quotemill.storage.table import BatchId, TableSpec
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming.batches import start_foreach_batch
from quotemill.streaming.daily import DailyLoader

OPEN_BAR_LOAD = TableSpec(
    "open_bar_load",
    build_schema(
        code=STRING,
        date=DATE,
        seq=LONG,
        **dict.fromkeys(QUOTE_COLUMNS, STRING),
        mark=DATE
    ),
    key=("code", "date"),
)


def load_new_bars(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Run one incremental load per UTC landing day, regardless of micro-batch boundaries."""
    table = warehouse.create_tables().stock_price
    loader = DailyLoader(
        warehouse, table, warehouse.table(OPEN_BAR_LOAD), CACHED_BARS_NOTE
    )

    def process_batch(records: DataFrame, batch: BatchId) -> None:
        landed_df = records.withColumn("landed_on", utc_day("landed_at"))
        loader.apply(
            batch,
            days=landed_df,
            entries=keyed_records(landed_df),
            admit=admitted_records,
            finish=lambda accepted_df: records_to_bars(accepted_df, "landed_on"),
        )

    return start_foreach_batch(raw, warehouse, "new_bars", process_batch, every)


def apply_corrections(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert bars of any age, keeping the record with the highest ``seq`` for each key.

    That ``seq`` is stored with the bar, so the stream itself is stateless.
    """
    table = warehouse.create_tables().stock_price

    def process_batch(records: DataFrame, _: BatchId) -> None:
        bars = records_to_bars(get_latest_records(keyed_records(records)), "seq")
        table.upsert_newest(bars.withColumnRenamed("seq", "source_seq"))

    return start_foreach_batch(raw, warehouse, "bar_corrections", process_batch, every)


def admitted_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the records that one incremental load per ``landed_on`` day would insert.

    The ``mark`` column holds the high-water mark each record was compared against. A load always
    leaves a code's high-water mark at the latest date seen so far, so a bar is accepted if it is
    later than both the stored mark and every bar of that code that landed on an earlier day.
    """
    candidates = select_new_records(records, stored, per=["landed_on"])
    prior_days_window = preceding_window(F.unix_date("landed_on"), "code")
    high_water_mark = F.greatest("latest_date", F.max("date").over(prior_days_window))
    return candidates.withColumn("mark", high_water_mark).filter(
        "mark IS NULL OR date > mark"
    )
