"""Full loads. These upsert, so they can build a new warehouse or update an existing one."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK
from quotemill.operators.monthly import build_macro_panel
from quotemill.operators.normalize import (
    records_to_bars,
    keyed_records,
    get_latest_records,
    normalize_instruments,
)
from quotemill.plans.loads import (
    load_macro,
    read_market_cache,
    parse_and_quarantine_payloads,
)
from quotemill.plans.maintenance import refresh_quality
from quotemill.runtime import run_concurrently, materialize, staging_scope
from quotemill.sources.cache_bundles import (
    BUNDLE_QUARANTINE,
    decode_and_materialize,
    read_macro_caches,
    read_market_records,
)
from quotemill.sources.inputs import Inputs
from quotemill.sources.payloads import require_observations
from quotemill.storage.csv_folder import CsvFolder
from quotemill.storage.warehouse import LogEntry, Warehouse

logger = logging.getLogger(__name__)

# Notes written to the update log.
MACRO_NOTE = "initial load"
MARKET_NOTE = "initial load from cache"

# Stored in long format, unlike the small wide caches, because the number of series is unbounded.
MACRO_CACHE_FILE = "macro_monthly_filled.csv"


def macro_cache(warehouse: Warehouse) -> CsvFolder:
    return CsvFolder(warehouse.spark, f"{warehouse.root}/macro_cache")


@staging_scope()
def bootstrap(
    inputs: Inputs,
    warehouse: Warehouse,
    check_quality: bool = True,
    benchmark: str = BENCHMARK,
) -> dict[str, int]:
    """Load the cached market records and all macro series; return the row and finding counts.

    Macro values are read from the payloads and also saved as a CSV cache. If no payloads are
    configured, that cache is used instead; if it does not exist either, the macro load is skipped.
    All inputs are opened and validated before anything is written.
    """
    records, profiles = read_market_cache(inputs, warehouse)
    if inputs.macro_payloads is None:
        macro_step = _prepare_macro_step_from_cache(warehouse)
    else:
        macro_step = _prepare_macro_step_from_payloads(
            parse_and_quarantine_payloads(inputs, warehouse), warehouse
        )
    return _run_full_load(
        warehouse, macro_step, records, profiles, check_quality, benchmark
    )


@staging_scope()
def bootstrap_from_files(
    files: DataFrame,
    watchlist: DataFrame,
    warehouse: Warehouse,
    check_quality: bool = True,
    benchmark: str = BENCHMARK,
    macro: DataFrame | None = None,
) -> dict[str, int]:
    """Like ``bootstrap``, but offline: all data is read from bundles of CSV cache files.

    If ``macro`` is given, it is loaded instead of the bundles' wide macro caches.
    """
    decoded_files = decode_and_materialize(files)
    quarantine = warehouse.table(BUNDLE_QUARANTINE)
    market_records = read_market_records(decoded_files, quarantine)
    records = keyed_records(market_records.raw_bars())
    profiles = normalize_instruments(market_records.raw_profiles(), watchlist)

    def macro_step() -> int:
        macro_df = (
            read_macro_caches(decoded_files, quarantine) if macro is None else macro
        )
        return warehouse.macro_data.upsert(macro_df)

    return _run_full_load(
        warehouse, macro_step, records, profiles, check_quality, benchmark
    )


@staging_scope()
def reload(
    inputs: Inputs, warehouse: Warehouse, benchmark: str = BENCHMARK
) -> DataFrame:
    """Run a full load and a macro refresh; return each table's row count before and after.

    A failed refresh is logged and does not roll back the full load.
    """
    counts_before = warehouse.sizes().select(
        "table_name", F.col("n_rows").alias("rows_before")
    )
    records, profiles = read_market_cache(inputs, warehouse)
    parsed_payloads = parse_and_quarantine_payloads(inputs, warehouse)
    macro_step = _prepare_macro_step_from_payloads(parsed_payloads, warehouse)
    _run_full_load(
        warehouse,
        macro_step,
        records,
        profiles,
        check_quality=True,
        benchmark=benchmark,
    )
    try:
        load_macro(parsed_payloads, warehouse)
    except Exception:
        logger.exception("The macro refresh failed; the full load stands.")
    counts_after = warehouse.sizes().select(
        "table_name", F.col("n_rows").alias("rows_after")
    )
    return counts_before.join(counts_after, "table_name")


def _prepare_macro_step_from_payloads(
    parsed_payloads: DataFrame, warehouse: Warehouse
) -> Callable[[], int]:
    """Return a step that caches and upserts the panel. Fails fast if there are no observations."""
    panel = build_macro_panel(require_observations(parsed_payloads)).drop("filled")

    def macro_step() -> int:
        macro_df = materialize(panel)
        macro_cache(warehouse).publish({MACRO_CACHE_FILE: macro_df})
        return warehouse.macro_data.upsert(macro_df, unique=True)

    return macro_step


def _prepare_macro_step_from_cache(warehouse: Warehouse) -> Callable[[], int]:
    cache = macro_cache(warehouse)

    def macro_step() -> int:
        return (
            warehouse.macro_data.upsert(cache.read(MACRO_CACHE_FILE))
            if cache.exists()
            else 0
        )

    return macro_step


def _run_full_load(
    warehouse: Warehouse,
    macro_step: Callable[[], int],
    records: DataFrame,
    profiles: DataFrame,
    check_quality: bool,
    benchmark: str,
) -> dict[str, int]:
    """Upsert the three data tables concurrently, log the loads and optionally check bar quality."""
    warehouse.create_tables()
    macro_count, bar_count, profile_count = run_concurrently(
        warehouse.spark,
        macro_step,
        lambda: warehouse.stock_price.upsert(
            records_to_bars(get_latest_records(records)), unique=True
        ),
        lambda: warehouse.stock_info.upsert(profiles, unique=True),
    )
    log_entries = (
        [LogEntry("macro_data", macro_count, MACRO_NOTE)] if macro_count else []
    )
    log_entries.append(LogEntry("stock_price", bar_count, MARKET_NOTE))
    log_entries.append(LogEntry("stock_info", profile_count, MARKET_NOTE))
    _, finding_counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.log(log_entries),
        lambda: refresh_quality(warehouse, benchmark) if check_quality else {},
    )
    return {
        "macro_rows": macro_count,
        "stock_price_rows": bar_count,
        "stock_info_rows": profile_count,
    } | {f"dq_{check}": count for check, count in finding_counts.items()}
