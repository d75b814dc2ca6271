"""End-to-end jobs that load a date range of the landed downloads into a warehouse."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BARS_START, BENCHMARK, MACRO_START
from quotemill.operators.monthly import build_macro_panel
from quotemill.plans.bootstrap import MACRO_CACHE_FILE, bootstrap_from_files
from quotemill.plans.caches import MARKET_CACHES, build_market_caches
from quotemill.plans.loads import parse_and_quarantine_payloads
from quotemill.plans.report import write_analysis_report
from quotemill.runtime import run_concurrently, staging_scope
from quotemill.sources.csv_files import read_csv_folder
from quotemill.sources.inputs import Inputs
from quotemill.sources.payloads import require_observations
from quotemill.sources.provider import ProviderFeed
from quotemill.storage.csv_folder import FixedCsvFolder
from quotemill.storage.warehouse import LogEntry, Warehouse


@dataclass(frozen=True)
class Period:
    """Inclusive date ranges. By default, bars end today and macro observations have no end date."""

    bars_start: date = BARS_START
    bars_end: date | None = None
    macro_start: date = MACRO_START
    macro_end: date | None = None


@staging_scope()
def first_run(
    inputs: Inputs,
    caches: FixedCsvFolder,
    warehouse: Warehouse,
    reports: FixedCsvFolder,
    today: date,
    period: Period = Period(),
    benchmark: str = BENCHMARK,
) -> dict[str, float | None]:
    """Cache the downloads as CSV, load the warehouse from those files, and publish the report.

    Returns the load counts and the report's summary metrics. If no run contains the benchmark, the
    job falls back to the existing market caches, and fails if there are none.
    """
    spark = warehouse.spark
    feed = ProviderFeed.from_inputs(spark, inputs, benchmark)
    run_concurrently(
        spark,
        lambda: build_market_caches(
            feed, caches, period.bars_end or today, period.bars_start
        ),
        lambda: caches.publish(
            {MACRO_CACHE_FILE: _build_panel(inputs, warehouse, period)}
        ),
    )

    is_market_cache = (F.col("folder") == "") & F.col("file_name").isin(
        *MARKET_CACHES.values()
    )
    files = read_csv_folder(spark, caches.location()).filter(is_market_cache)
    counts = bootstrap_from_files(
        files,
        feed.watchlist,
        warehouse,
        benchmark=benchmark,
        macro=caches.read(MACRO_CACHE_FILE),
    )
    tables = (
        t.read()
        for t in (warehouse.stock_price, warehouse.stock_info, warehouse.macro_data)
    )
    return counts | write_analysis_report(*tables, reports, today, benchmark)


@staging_scope()
def reload_period(
    inputs: Inputs,
    warehouse: Warehouse,
    today: date,
    period: Period = Period(),
    benchmark: str = BENCHMARK,
) -> dict[str, int]:
    """Upsert a period's provider bars and monthly macro values; return the submitted row counts.

    This backfills data that incremental loads skip. Stored rows absent from the downloads are left
    unchanged. Nothing is loaded unless a run contains the benchmark and the period has at least
    one observation.
    """
    feed = ProviderFeed.from_inputs(warehouse.spark, inputs, benchmark)
    feed.require_usable_run()
    bars_end = period.bars_end or today
    bars = feed.bars(bars_end, period.bars_start)
    macro_panel = _build_panel(inputs, warehouse, period)

    warehouse.create_tables()
    macro_count, bar_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.macro_data.upsert(macro_panel, unique=True),
        lambda: warehouse.stock_price.upsert(bars, unique=True),
    )
    macro_note = f"reload from {period.macro_start} to {period.macro_end or 'the end'}"
    bars_note = f"reload from {period.bars_start} to {bars_end}"
    macro_entry = LogEntry("macro_data", macro_count, macro_note)
    warehouse.log([macro_entry, LogEntry("stock_price", bar_count, bars_note)])
    return {"macro_rows": macro_count, "stock_price_rows": bar_count}


def _build_panel(inputs: Inputs, warehouse: Warehouse, period: Period) -> DataFrame:
    parsed_payloads = parse_and_quarantine_payloads(inputs, warehouse)
    observations = require_observations(
        parsed_payloads, period.macro_start, period.macro_end
    )
    return build_macro_panel(observations).drop("filled")
