"""Dry runs of the full and incremental warehouse loads."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.defaults import BANKING_INDUSTRY, BENCHMARK, POLICY_RATE
from quotemill.operators import increments
from quotemill.plans import bootstrap, downloads, profiles, refresh
from quotemill.plans.loads import load_from_cache, load_from_payloads
from quotemill.queries import ingest
from quotemill.queries.workspace import (
    SNAPSHOT_DATE,
    read_cached_records,
    create_empty_warehouse,
    metrics_to_df,
    read_provider_feed,
    read_table,
    read_tables,
    copy_warehouse,
)
from quotemill.runtime import new_scratch_path
from quotemill.sources.inputs import Inputs
from quotemill.storage.csv_folder import FixedCsvFolder
from quotemill.storage.table import Table

logger = logging.getLogger(__name__)

# Default backfill period for the ``reload_date_range`` dry run.
REPAIR_PERIOD = downloads.Period(
    bars_start=date(2024, 12, 2),
    bars_end=date(2024, 12, 31),
    macro_start=date(2020, 1, 1),
    macro_end=date(2024, 10, 31),
)


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the raw records and payloads; return row and finding counts."""
    counts = bootstrap.bootstrap(
        Inputs.in_folder(data_dir), create_empty_warehouse(spark)
    )
    return metrics_to_df(spark, counts, "n", "bigint")


def bootstrap_from_cache_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the CSV caches only and return its bars joined to profiles."""
    warehouse = create_empty_warehouse(spark)
    files_df, watchlist_df = read_tables(spark, data_dir, "cache_files", "watchlist")
    bootstrap.bootstrap_from_files(files_df, watchlist_df, warehouse)
    profiles_df = warehouse.stock_info.read().drop("market_cap")
    return warehouse.stock_price.read().join(profiles_df, "code", "left")


def reload_existing_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load over the stored tables and return their row counts before and after."""
    return bootstrap.reload(Inputs.in_folder(data_dir), copy_warehouse(spark, data_dir))


def download_load_analyze(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Build the CSV caches, a new warehouse and the report from downloads; return their metrics."""
    cache_folder, report_folder = (
        FixedCsvFolder(spark, new_scratch_path(spark, name))
        for name in ("csv", "report")
    )
    inputs = Inputs.in_folder(data_dir)
    warehouse = create_empty_warehouse(spark)
    metrics = downloads.first_run(inputs, cache_folder, warehouse, report_folder, today)
    return metrics_to_df(spark, metrics, "value", "double")


def reload_date_range(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DATE,
    period: downloads.Period = REPAIR_PERIOD,
) -> DataFrame:
    """Backfill one period from the downloads and return all adjusted closes and macro values."""
    warehouse = copy_warehouse(spark, data_dir)
    downloads.reload_period(Inputs.in_folder(data_dir), warehouse, today, period)
    closes_df, macro_values_df = (
        table.read().select(F.lit(table.spec.name), *table.spec.key, column)
        for table, column in (
            (warehouse.stock_price, "adj_close"),
            (warehouse.macro_data, "value"),
        )
    )
    return closes_df.union(macro_values_df).toDF("table_name", "item", "date", "value")


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each stock's name, industry and listing date, with its run range."""
    warehouse = copy_warehouse(spark, data_dir)
    profiles.extend_profile_history(read_provider_feed(spark, data_dir), warehouse)
    return warehouse.table(profiles.PROFILE_HISTORY).read()


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six freshness checks on the warehouse. Use ``increments.latest_date`` for custom ones."""
    bars_df, macro_df, profiles_df = read_tables(
        spark, data_dir, "stock_price", "macro_data", "stock_info"
    )
    is_benchmark_before_2024 = (F.col("code") == BENCHMARK) & (
        F.col("date") < date(2024, 1, 1)
    )
    freshness_checks = {
        "all_bars": (bars_df,),
        "benchmark_before_2024": (bars_df, is_benchmark_before_2024),
        "zero_close": (bars_df, F.col("close") == 0),
        "policy_rate": (macro_df, F.col("series_id") == POLICY_RATE),
        "unknown_series": (macro_df, F.col("series_id") == "NO_SUCH_SERIES"),
        "newest_bank": (
            profiles_df,
            F.col("industry").contains(BANKING_INDUSTRY),
            "list_date",
        ),
    }
    result_dfs = (
        increments.latest_date(*args).select(F.lit(name).alias("probe"), "latest_date")
        for name, args in freshness_checks.items()
    )
    return reduce(DataFrame.unionByName, result_dfs)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing tables and return the size and latest date of all five."""
    return copy_warehouse(spark, data_dir).create_tables().sizes()


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored date and the next date to download for every code and series."""
    tables = read_tables(
        spark, data_dir, "stock_price", "macro_data", "watchlist", "series_pairs"
    )
    return increments.build_download_plan(*tables)


def rows_after_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cached bars that the next incremental load would add."""
    stored_df = read_table(spark, data_dir, "stock_price")
    return increments.new_bars(read_cached_records(spark, data_dir), stored_df)


def incremental_macro(
    spark: SparkSession, data_dir: str, lookback_months: int = 0
) -> DataFrame:
    """Return ``macro_data`` after loading each series' new months."""
    warehouse = copy_warehouse(spark, data_dir)
    load_from_payloads(Inputs.in_folder(data_dir), warehouse, lookback_months)
    return warehouse.macro_data.read()


def incremental_macro_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``macro_data`` after an incremental load with a three-month lookback per series."""
    return incremental_macro(spark, data_dir, lookback_months=3)


def incremental_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``stock_price`` after loading new bars from the cache and refreshing the profiles."""
    warehouse = copy_warehouse(spark, data_dir)
    load_from_cache(Inputs.in_folder(data_dir), warehouse)
    return warehouse.stock_price.read()


def daily_refresh(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run one daily refresh and return its log rows, each with its table's final row count."""
    inputs = Inputs.in_folder(data_dir)
    return refresh.run_refresh_with_log(inputs, copy_warehouse(spark, data_dir), today)


def upsert_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``macro_data`` after upserting every month in the payloads, including revisions."""
    table = copy_warehouse(spark, data_dir).macro_data
    return _upsert_and_read(
        table, ingest.resample_month_end(spark, data_dir).drop("observed_on")
    )


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``stock_price`` after upserting all cached bars, including corrections and backfills."""
    table = copy_warehouse(spark, data_dir).stock_price
    return _upsert_and_read(table, ingest.normalize_bars(spark, data_dir))


def upsert_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``stock_info`` after upserting the cached watchlist profiles."""
    table = copy_warehouse(spark, data_dir).stock_info
    return _upsert_and_read(table, ingest.normalize_instruments(spark, data_dir))


def _upsert_and_read(table: Table, batch: DataFrame) -> DataFrame:
    submitted_count = table.upsert(batch, unique=True)
    logger.info("Submitted %d rows to %s.", submitted_count, table.spec.name)
    return table.read()
