"""Daily incremental refresh of the warehouse."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BARS_START, BENCHMARK
from quotemill.operators.audits import FALLBACK_PREFIX, SKIP_PREFIX
from quotemill.plans.loads import (
    load_from_cache,
    load_from_payloads,
    load_from_provider,
)
from quotemill.runtime import run_concurrently, staging_scope
from quotemill.sources.inputs import Inputs
from quotemill.storage.marks import get_latest_dates
from quotemill.storage.warehouse import LogEntry, Warehouse

logger = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    macro_rows: int
    bar_rows: int
    used_cache: bool


@staging_scope()
def daily_refresh(
    inputs: Inputs,
    warehouse: Warehouse,
    today: date,
    lookback_months: int = 0,
    benchmark: str = BENCHMARK,
    bars_start: date = BARS_START,
) -> RefreshResult:
    """Load new macro months and new bars, refresh the profiles, and log each load.

    The macro step is logged as skipped if it has no source, and aborts the refresh if it fails.
    On any provider error, bars and profiles fall back to the cache, and an extra log row repeats
    the bar count with the reason. Data quality checks run as a separate job.

    Safe to retry after a failure at any point: every write is atomic, and rows that are already
    stored are not duplicated.
    """
    warehouse.create_tables()
    # Both bar sources need the high-water marks, so update them in parallel with the macro step.
    macro_rows, _ = run_concurrently(
        warehouse.spark,
        lambda: _run_macro_step(inputs, warehouse, lookback_months),
        lambda: get_latest_dates(warehouse.stock_price),
    )

    try:
        bar_rows = load_from_provider(inputs, warehouse, today, benchmark, bars_start)
        used_cache = False
    except Exception as error:
        logger.warning("The provider source failed, so the cache is used: %s", error)
        bar_rows, used_cache = load_from_cache(inputs, warehouse), True
        note = f"{FALLBACK_PREFIX} local cache ({type(error).__name__})"
        warehouse.log([LogEntry("stock_price", bar_rows, note)])

    logger.info("Update complete: %d macro rows and %d bars.", macro_rows, bar_rows)
    return RefreshResult(macro_rows, bar_rows, used_cache)


def _run_macro_step(inputs: Inputs, warehouse: Warehouse, lookback_months: int) -> int:
    if inputs.macro_payloads is not None:
        return load_from_payloads(inputs, warehouse, lookback_months)
    warehouse.log(
        [LogEntry("macro_data", 0, f"{SKIP_PREFIX} macro update: no source configured")]
    )
    return 0


def run_refresh_with_log(
    inputs: Inputs, warehouse: Warehouse, today: date
) -> DataFrame:
    """Run the daily refresh and return the log rows it appended, numbered by ``step``."""
    last_id = (
        warehouse.update_log.read().agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    )
    daily_refresh(inputs, warehouse, today)
    row_counts_df = warehouse.sizes().select(
        "table_name", F.col("n_rows").alias("table_rows")
    )
    return (
        warehouse.update_log.read()
        .filter(F.col("id") > last_id)
        .withColumn("step", (F.col("id") - last_id).cast("int"))
        .join(row_counts_df, "table_name")
        .select("step", "table_name", "inserted_rows", "table_rows", "note")
    )
