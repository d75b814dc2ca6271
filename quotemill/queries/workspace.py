"""Input readers and scratch storage helpers shared by the queries."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.normalize import keyed_records
from quotemill.operators.pairs import align_pairs, filter_pairs_by_kind
from quotemill.runtime import new_scratch_path
from quotemill.schemas import SCHEMAS_BY_NAME
from quotemill.sources.payloads import validate_payloads
from quotemill.sources.provider import ProviderFeed
from quotemill.storage.csv_folder import CsvFolder
from quotemill.storage.table import Table
from quotemill.storage.warehouse import TABLE_SPECS, Warehouse

# Default ``today`` for the queries, fixed so that results are reproducible.
SNAPSHOT_DATE = date(2025, 1, 10)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table from ``data_dir``, falling back to ``<name>.parquet``."""
    if (
        name in TABLE_SPECS
        and (table := Table(spark, f"{data_dir}/{name}", TABLE_SPECS[name])).exists()
    ):
        return table.read()
    return spark.read.schema(SCHEMAS_BY_NAME[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_cached_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_records(read_table(spark, data_dir, "raw_bars"))


def read_parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_payloads(read_table(spark, data_dir, "macro_payloads"))


def read_provider_feed(spark: SparkSession, data_dir: str) -> ProviderFeed:
    return ProviderFeed(
        *read_tables(spark, data_dir, "provider_responses", "watchlist")
    )


def read_aligned_pairs(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    series, pairs = read_tables(spark, data_dir, "macro_data", "series_pairs")
    return align_pairs(series, filter_pairs_by_kind(pairs, kind))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def copy_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return create_empty_warehouse(spark).adopt(data_dir)


def create_empty_csv_folder(spark: SparkSession) -> CsvFolder:
    return CsvFolder(spark, new_scratch_path(spark, "csv"))


def metrics_to_df(
    spark: SparkSession,
    metrics: Mapping[str, float | None],
    value_col: str,
    value_type: str,
) -> DataFrame:
    """Convert job metrics to rows of ``metric`` and ``value_col``, cast to ``value_type``."""
    rows = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(value).cast(value_type).alias(value_col),
        )
        for metric, value in metrics.items()
    )
    return spark.tvf.inline(F.array(*rows))
