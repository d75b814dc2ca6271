"""Incremental loads. Only rows past the high-water marks are appended, so reruns are idempotent."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from quotemill.defaults import BARS_START, BENCHMARK
from quotemill.operators.increments import new_bars, new_months, select_pending_payloads
from quotemill.operators.normalize import (
    keyed_records,
    normalize_instruments,
    cast_profiles,
)
from quotemill.runtime import run_concurrently
from quotemill.sources.cache_bundles import (
    BUNDLE_QUARANTINE,
    decode_and_materialize,
    read_market_records,
)
from quotemill.sources.csv_files import read_csv_folder
from quotemill.sources.inputs import Inputs
from quotemill.sources.payloads import (
    PAYLOAD_INDEX,
    PAYLOAD_QUARANTINE,
    build_payload_index,
    observations,
    validate_payloads,
)
from quotemill.sources.provider import ProviderFeed
from quotemill.storage.marks import get_latest_dates
from quotemill.storage.warehouse import LogEntry, Warehouse

# Notes written to the update log.
MACRO_NOTE = "incremental update"
CACHED_BARS_NOTE = "incremental load from local cache"
CACHED_PROFILES_NOTE = "refresh stock_info"
PROVIDER_BARS_NOTE = "incremental load via provider API"
PROVIDER_PROFILES_NOTE = "refresh stock_info via provider API"


def parse_and_quarantine_payloads(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Parse the macro payloads, writing rejected ones to the warehouse's quarantine table."""
    payloads = inputs.read(warehouse.spark, "macro_payloads")
    return validate_payloads(payloads, warehouse.table(PAYLOAD_QUARANTINE))


def load_macro(
    parsed_payloads: DataFrame, warehouse: Warehouse, lookback_months: int = 0
) -> int:
    """Load each series' new months, log the load even if it is empty, and return its row count.

    ``lookback_months`` reprocesses that many stored months to correct partial-month and
    forward-filled values.
    """
    table = warehouse.macro_data
    batch_id = warehouse.begin_load(table)
    monthly_df = new_months(
        observations(parsed_payloads, start=None),
        get_latest_dates(table),
        lookback_months,
    )
    write = table.upsert if lookback_months else table.append
    row_count = write(monthly_df, batch=batch_id)
    warehouse.log([LogEntry("macro_data", row_count, MACRO_NOTE)], batch_id)
    return row_count


def load_from_payloads(
    inputs: Inputs, warehouse: Warehouse, lookback_months: int = 0
) -> int:
    """Run ``load_macro`` on the landed payloads, parsing only those that are new or still pending.

    The payload index records each payload's date coverage, not whether it was loaded. It therefore
    remains valid after an interrupted run or any other write to ``macro_data``.
    """
    payloads = inputs.read(warehouse.spark, "macro_payloads")
    index = warehouse.table(PAYLOAD_INDEX)
    if index.exists():
        high_water_marks = get_latest_dates(warehouse.macro_data)
        payloads = select_pending_payloads(
            payloads, index.read(), high_water_marks, lookback_months
        )
    parsed_payloads = validate_payloads(payloads, warehouse.table(PAYLOAD_QUARANTINE))
    row_count, _ = run_concurrently(
        warehouse.spark,
        lambda: load_macro(parsed_payloads, warehouse, lookback_months),
        lambda: index.append(
            build_payload_index(parsed_payloads).join(
                index.read(), "payload_id", "left_anti"
            )
        ),
    )
    return row_count


def load_from_provider(
    inputs: Inputs,
    warehouse: Warehouse,
    today: date,
    benchmark: str = BENCHMARK,
    start: date = BARS_START,
) -> int:
    """Append the provider's new bars, upsert all profiles, and return the number of bars added."""
    feed = ProviderFeed.from_inputs(warehouse.spark, inputs, benchmark)
    feed.require_usable_run()
    get_new_bars = partial(feed.new_bars, end=today, start=start)
    profiles = cast_profiles(feed.profiles())
    return _load_market(
        warehouse, get_new_bars, profiles, PROVIDER_BARS_NOTE, PROVIDER_PROFILES_NOTE
    )


def load_from_cache(inputs: Inputs, warehouse: Warehouse) -> int:
    """Append the cache's new bars, upsert all profiles, and return the number of bars added."""
    records, profiles = read_market_cache(inputs, warehouse)
    get_new_bars = partial(new_bars, records)
    return _load_market(
        warehouse, get_new_bars, profiles, CACHED_BARS_NOTE, CACHED_PROFILES_NOTE
    )


def read_market_cache(
    inputs: Inputs, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Read keyed bar records and normalized profiles from the CSV folder if set, else Parquet."""
    spark = warehouse.spark
    if inputs.cache_folder:
        decoded_files = decode_and_materialize(
            read_csv_folder(spark, inputs.cache_folder)
        )
        market_records = read_market_records(
            decoded_files, warehouse.table(BUNDLE_QUARANTINE)
        )
        raw_bars = market_records.raw_bars()
        raw_profiles = market_records.raw_profiles()
    else:
        raw_bars = inputs.read(spark, "raw_bars")
        raw_profiles = inputs.read(spark, "raw_profiles")
    return keyed_records(raw_bars), normalize_instruments(
        raw_profiles, inputs.read(spark, "watchlist")
    )


def _load_market(
    warehouse: Warehouse,
    get_new_bars: Callable[[DataFrame], DataFrame],
    profiles: DataFrame,
    bars_note: str,
    profiles_note: str,
) -> int:
    table = warehouse.stock_price
    batch_id = warehouse.begin_load(table)
    bar_count, profile_count = run_concurrently(
        warehouse.spark,
        lambda: table.append(get_new_bars(get_latest_dates(table)), batch_id),
        lambda: warehouse.stock_info.upsert(profiles),
    )
    bars_entry = LogEntry("stock_price", bar_count, bars_note)
    warehouse.log(
        [bars_entry, LogEntry("stock_info", profile_count, profiles_note)], batch_id
    )
    return bar_count
