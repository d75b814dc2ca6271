"""Dry runs of the jobs that write CSV: caches, the report and the export."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.defaults import DEFAULT_MACRO_SERIES
from quotemill.plans import caches, export, report
from quotemill.queries.workspace import (
    SNAPSHOT_DATE,
    create_empty_csv_folder,
    metrics_to_df,
    read_provider_feed,
    read_table,
    read_tables,
)
from quotemill.schemas import BAR_KEY


def macro_cache_build(
    spark: SparkSession, data_dir: str, series_ids: Sequence[str] = DEFAULT_MACRO_SERIES
) -> DataFrame:
    """Write the raw and forward-filled wide panels for the given series, then read both back."""
    folder = create_empty_csv_folder(spark)
    caches.build_macro_caches(
        read_table(spark, data_dir, "macro_payloads"), folder, series_ids
    )
    raw_df, clean_df = (
        folder.read(file_name).select(F.lit(variant).alias("variant"), "*")
        for variant, file_name in caches.MACRO_CACHES.items()
    )
    return raw_df.unionByName(clean_df).toDF(*map(str.lower, raw_df.columns))


def market_cache_build(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Write the four market caches from provider responses; return row, column and code counts."""
    folder = create_empty_csv_folder(spark)
    caches.build_market_caches(read_provider_feed(spark, data_dir), folder, today)
    return caches.summarize_market_caches(folder)


def analysis_report(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Write the five standard analyses and the rate-cycle study, and return summary metrics."""
    tables = read_tables(spark, data_dir, "stock_price", "stock_info", "macro_data")
    metrics = report.write_analysis_report(
        *tables, create_empty_csv_folder(spark), today
    )
    return metrics_to_df(spark, metrics, "value", "double")


def sorted_bars_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all bars sorted by code and date, and return the exported records with row numbers."""
    folder = create_empty_csv_folder(spark)
    export.export_bars(read_table(spark, data_dir, "stock_price"), folder)
    return export.read_export_with_row_numbers(folder)


def head_tail_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five bars in export order."""
    return export.preview(read_table(spark, data_dir, "stock_price"), BAR_KEY)
