"""Queries that read and clean the landed inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.defaults import MACRO_START
from quotemill.operators import monthly, normalize
from quotemill.queries.workspace import (
    SNAPSHOT_DATE,
    create_empty_warehouse,
    read_parsed_payloads,
    read_provider_feed,
    read_table,
    read_tables,
)
from quotemill.sources import cache_bundles, payloads
from quotemill.sources.csv_files import decode_csv_chunks, explode_csv_records


def csv_multi_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the cached CSV files, with each file's detected encoding."""
    return explode_csv_records(
        decode_csv_chunks(read_table(spark, data_dir, "cache_files"))
    )


def cache_bundle_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cache bundle's validation result and the sizes of its four market files.

    Pass the result to ``cache_bundles.extract_market_records`` to get the valid bundles' records.
    """
    return cache_bundles.summarize_bundles(
        decode_csv_chunks(read_table(spark, data_dir, "cache_files"))
    )


def macro_cache_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide macro caches of all bundles into one long-format table."""
    files_df = read_table(spark, data_dir, "cache_files")
    macro_files_df = files_df.filter(files_df.file_name == cache_bundles.MACRO_FILE)
    quarantine = create_empty_warehouse(spark).table(cache_bundles.BUNDLE_QUARANTINE)
    return cache_bundles.read_macro_caches(
        cache_bundles.decode_and_materialize(macro_files_df), quarantine
    )


def observations_from_json(
    spark: SparkSession,
    data_dir: str,
    start: date = MACRO_START,
    end: date | None = None,
) -> DataFrame:
    """Deduplicate payloads by ``payload_id`` and return typed observations from the valid ones."""
    deduplicated_df = read_parsed_payloads(spark, data_dir).dropDuplicates(
        ["payload_id"]
    )
    return payloads.observations(deduplicated_df, start, end).drop("fetched_at")


def macro_payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of every payload and quarantine the invalid ones."""
    quarantine = create_empty_warehouse(spark).table(payloads.PAYLOAD_QUARANTINE)
    raw_payloads_df = read_table(spark, data_dir, "macro_payloads")
    return payloads.summarize_payloads(
        payloads.validate_payloads(raw_payloads_df, quarantine)
    )


def resample_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each macro series to month end, with nulls for months that have no value."""
    return monthly.resample_month_end(
        payloads.observations(read_parsed_payloads(spark, data_dir))
    )


def macro_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all macro series on one monthly grid, forward-filling up to two months."""
    return monthly.build_macro_panel(
        payloads.require_observations(read_parsed_payloads(spark, data_dir))
    )


def bars_from_resultsets(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return typed bar records from the provider responses for the benchmark and the watchlist."""
    feed = read_provider_feed(spark, data_dir)
    feed.require_usable_run()
    return feed.bar_records(end=today)


def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, attempt count and record count of each stock's bar request."""
    return read_provider_feed(spark, data_dir).download_log()


def instrument_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a raw profile per watchlist code from the provider's basic and industry lookups."""
    return read_provider_feed(spark, data_dir).profiles()


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cached index and stock records as typed bars, deduplicated by key."""
    return normalize.normalize_bars(read_table(spark, data_dir, "raw_bars"))


def normalize_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed profile for every watchlist code."""
    raw_profiles_df, watchlist_df = read_tables(
        spark, data_dir, "raw_profiles", "watchlist"
    )
    return normalize.normalize_instruments(raw_profiles_df, watchlist_df)
