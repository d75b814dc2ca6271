"""Data quality checks, audits and backfills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics.sketches import feed_distinct_counts
from quotemill.operators import audits, calendar, quality
from quotemill.plans import maintenance, rechecks
from quotemill.queries.ingest import normalize_bars
from quotemill.queries.workspace import (
    SNAPSHOT_DATE,
    read_cached_records,
    create_empty_warehouse,
    read_parsed_payloads,
    read_provider_feed,
    read_table,
    read_tables,
    copy_warehouse,
)
from quotemill.sources.payloads import observations


def quality_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three quality checks on the stored bars and return ``data_quality``."""
    warehouse = copy_warehouse(spark, data_dir)
    maintenance.refresh_quality(warehouse)
    return warehouse.data_quality.read().drop("id", "created_at")


def incremental_quality_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``data_quality`` after a full refresh, cached-bar upsert and incremental refresh."""
    warehouse = copy_warehouse(spark, data_dir)
    maintenance.refresh_quality(warehouse)
    warehouse.stock_price.upsert(normalize_bars(spark, data_dir))
    rechecks.update_quality(warehouse)
    return warehouse.data_quality.read().drop("id", "created_at")


def findings_per_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the findings per quality check without persisting them."""
    return quality.count_findings_per_check(
        quality.findings(read_table(spark, data_dir, "stock_price"))
    )


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's finding counts by check and its findings per day."""
    return quality.build_scorecard(
        *read_tables(spark, data_dir, "stock_price", "stock_info")
    )


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find absolute daily stock returns above 20%, excluding one-price bars."""
    return quality.price_anomalies(read_table(spark, data_dir, "stock_price"))


def zero_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock bars with zero or null volume."""
    return quality.zero_volume_days(read_table(spark, data_dir, "stock_price"))


def bar_consistency_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with invalid prices or volume, such as a close above the day's high."""
    return quality.find_inconsistent_bars(read_table(spark, data_dir, "stock_price"))


def expected_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all trading days from each stock's first to last bar, flagging those with a bar."""
    return calendar.align_to_calendar(
        read_table(spark, data_dir, "stock_price").select("code", "date")
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stock's missing trading days, whose bars need to be backfilled."""
    return calendar.missing_days(read_table(spark, data_dir, "stock_price"))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading calendar coverage per instrument and year."""
    return calendar.compute_date_coverage(read_table(spark, data_dir, "stock_price"))


def trading_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's runs of consecutive trading days with no bar or no volume."""
    return calendar.find_trading_halts(read_table(spark, data_dir, "stock_price"))


def backfill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing trading days from the cache and return missing counts before and after."""
    warehouse = copy_warehouse(spark, data_dir)
    return maintenance.backfill_missing_days(
        read_cached_records(spark, data_dir), warehouse
    )


def raw_bar_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw records that cleaning drops or partly nulls; return the reason for each."""
    raw_bars = read_table(spark, data_dir, "raw_bars")
    quarantined = maintenance.quarantine_bar_records(
        raw_bars, create_empty_warehouse(spark)
    )
    return quarantined.select("seq", "extract_id", "reason", "winner_seq")


def bar_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections and backfills in the cache that an incremental load would skip."""
    stored_bars = read_table(spark, data_dir, "stock_price")
    return audits.bar_corrections(normalize_bars(spark, data_dir), stored_bars)


def provider_cache_reconciliation(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find bars that differ between the provider and the daily update's fallback cache."""
    provider_bars = read_provider_feed(spark, data_dir).bars(end=today)
    return audits.find_source_mismatches(provider_bars, normalize_bars(spark, data_dir))


def macro_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored macro values that differ from the source payloads."""
    stored_series = read_table(spark, data_dir, "macro_data")
    return audits.macro_revisions(
        observations(read_parsed_payloads(spark, data_dir)), stored_series
    )


def universe_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the watchlist with stored profiles and bars, reporting lag in trading days."""
    tables = read_tables(spark, data_dir, "watchlist", "stock_info", "stock_price")
    return audits.reconcile_universe(*tables)


def update_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads, fallbacks, skips and loaded rows per day and table."""
    return audits.compute_daily_load_totals(read_table(spark, data_dir, "update_log"))


def approx_feed_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct code and bar counts in the raw feed, per landing date and overall."""
    return feed_distinct_counts(read_table(spark, data_dir, "raw_bars"))
