"""Read cache bundles, which are folders of CSV files written by previous downloads.

Throughout this module, ``chunks`` is the output of ``csv_files.decode_csv_chunks``.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.errors import InputError
from quotemill.functions.parsing import parse_date, parse_number
from quotemill.operators.dedupe import keep_last
from quotemill.operators.joins import lookup_join
from quotemill.runtime import materialize
from quotemill.schemas import BAR_FIELDS, LONG, STRING, build_schema
from quotemill.sources.csv_files import decode_csv_chunks
from quotemill.sources.records import explode_records, cell, has_fields
from quotemill.storage.table import Table, TableSpec

logger = logging.getLogger(__name__)

# Bundle file names and their headers.
INDEX_FILE = "hs300_index_daily.csv"
STOCK_FILE = "stocks_daily_all.csv"
PROFILE_FILE = "stock_basic_info.csv"
LOG_FILE = "download_log.csv"
MACRO_FILE = "fred_macro_monthly_clean.csv"
RAW_MACRO_FILE = "fred_macro_monthly_raw.csv"
PROFILE_FIELDS = (
    "code",
    "code_name",
    "ipoDate",
    "industry",
    "latest_total_market_value",
)
LOG_FIELDS = ("code", "status", "attempts", "rows", "message")
MARKET_HEADERS = {
    INDEX_FILE: BAR_FIELDS,
    STOCK_FILE: BAR_FIELDS,
    PROFILE_FILE: PROFILE_FIELDS,
    LOG_FILE: LOG_FIELDS,
}

_REQUIRED_FIELDS = {
    INDEX_FILE: BAR_FIELDS,
    STOCK_FILE: BAR_FIELDS,
    PROFILE_FILE: ("code",),
    LOG_FILE: (),
}
_MAX_LOGGED_EXAMPLES = 10

INCOMPLETE = "a market file or column is missing"
UNDATED = "the macro cache has no date column"

# Lists all rejected bundles. ``folder`` is only populated for bundles read from disk.
BUNDLE_QUARANTINE = TableSpec(
    "bundle_quarantine",
    build_schema(bundle_id=LONG, folder=STRING, reason=STRING),
    key=("bundle_id", "folder", "reason"),
)


class MarketRecords(NamedTuple):
    """The four market datasets as string columns. ``seq`` is a struct that sorts in input order."""

    index_bars: DataFrame
    stock_bars: DataFrame
    profiles: DataFrame
    download_log: DataFrame

    def raw_bars(self) -> DataFrame:
        return self.index_bars.unionByName(self.stock_bars)

    def raw_profiles(self) -> DataFrame:
        return self.profiles.withColumnRenamed("ipoDate", "ipo_date")


def decode_and_materialize(files: DataFrame) -> DataFrame:
    """Decode files and materialize the chunks for reuse, rebalancing to distribute large files."""
    return materialize(decode_csv_chunks(files).hint("rebalance"))


def read_market_records(chunks: DataFrame, quarantine: Table) -> MarketRecords:
    """Return the records of complete bundles and quarantine the rest. Raise if none is complete."""
    summary = materialize(summarize_bundles(chunks))
    _quarantine_bundles(summary.filter(~F.col("accepted")), INCOMPLETE, quarantine)
    if summary.filter("accepted").isEmpty():
        raise InputError(
            "No cache bundle has all four market files with their columns."
        )
    return extract_market_records(chunks, summary)


def read_macro_caches(chunks: DataFrame, quarantine: Table) -> DataFrame:
    """Quarantine macro caches without a date column and return ``extract_macro_cache_values``."""
    lacks_date_column = (F.col("file_name") == MACRO_FILE) & ~has_fields(
        ["date"]
    ).eqNullSafe(True)
    _quarantine_bundles(chunks.filter(lacks_date_column), UNDATED, quarantine)
    return extract_macro_cache_values(chunks)


def summarize_bundles(chunks: DataFrame) -> DataFrame:
    """Return each bundle's record counts and whether its four market files pass validation."""

    def when_file(name: str, value: Column) -> Column:
        return F.when(
            (F.col("file_name") == name) & F.col("field_names").isNotNull(), value
        )

    header_checks = (
        F.bool_and(when_file(name, has_fields(fields)))
        for name, fields in _REQUIRED_FIELDS.items()
    )
    record_count = F.array_size("records")
    failed_count = F.array_size(
        F.filter("records", lambda record: cell(record, "status") == "failed")
    )
    return chunks.groupBy(
        [c for c in ("bundle_id", "folder") if c in chunks.columns]
    ).agg(
        F.coalesce(reduce(lambda a, b: a & b, header_checks), F.lit(False)).alias(
            "accepted"
        ),
        F.sum(when_file(INDEX_FILE, record_count)).alias("index_rows"),
        F.sum(when_file(STOCK_FILE, record_count)).alias("stock_rows"),
        F.sum(when_file(PROFILE_FILE, record_count)).alias("profile_rows"),
        F.sum(when_file(LOG_FILE, record_count)).alias("log_rows"),
        F.sum(when_file(LOG_FILE, failed_count)).alias("failed_downloads"),
    )


def extract_market_records(chunks: DataFrame, summary: DataFrame) -> MarketRecords:
    """Return the records of the bundles accepted in ``summary``, mapping columns by header name.

    Input order is by bundle, then by file (index before stock), then by record position.
    """
    accepted_ids = summary.filter("accepted").select("bundle_id")

    def extract_file_records(name: str, fields: Sequence[str]) -> DataFrame:
        sort_key = _chunk_sort_key(chunks, file_rank=list(_REQUIRED_FIELDS).index(name))
        file_chunks = chunks.filter(F.col("file_name") == name).select("*", sort_key)
        accepted_chunks = lookup_join(
            file_chunks, accepted_ids, ["bundle_id"], spread_by="piece", how="left_semi"
        )
        records = explode_records(
            accepted_chunks.select("piece", "field_names", "records"), fields
        )
        return records.select(F.struct("piece", "record_no").alias("seq"), *fields)

    return MarketRecords(
        *(extract_file_records(name, fields) for name, fields in MARKET_HEADERS.items())
    )


def extract_macro_cache_values(chunks: DataFrame) -> DataFrame:
    """Unpivot all wide macro caches into one long table of ``date, series_id, value``.

    Series ids come from the headers, so they need not be known in advance. Cells with an invalid
    date or value are dropped. The rest are deduplicated by series and date, keeping the last in
    input order.
    """
    records = chunks.filter(
        (F.col("file_name") == MACRO_FILE) & has_fields(["date"])
    ).select(
        _chunk_sort_key(chunks),
        "field_names",
        F.posexplode("records").alias("record_no", "record"),
    )
    cells = records.withColumn(
        "date", parse_date(cell(F.col("record"), "date"))
    ).select(
        "piece",
        "record_no",
        "date",
        F.posexplode(F.arrays_zip("field_names", "record")).alias("column_no", "cell"),
    )
    values = cells.select(
        "date",
        F.col("cell.field_names").alias("series_id"),
        parse_number(F.col("cell.record")).alias("value"),
        F.struct("piece", "record_no", "column_no").alias("seq"),
    )
    valid_values = values.dropna().filter(F.col("series_id") != "date")
    return keep_last(valid_values, ["series_id", "date"], "seq").drop("seq")


def _quarantine_bundles(rejected: DataFrame, reason: str, quarantine: Table) -> None:
    folder = F.col("folder") if "folder" in rejected.columns else F.lit("")
    bundles = rejected.select("bundle_id", folder.alias("folder")).distinct()
    if sample_ids := [
        row.bundle_id for row in bundles.orderBy("bundle_id").take(_MAX_LOGGED_EXAMPLES)
    ]:
        count = quarantine.upsert(bundles.withColumn("reason", F.lit(reason)))
        message = "In %d bundles %s, among them bundles %s. All are listed in %s."
        logger.warning(message, count, reason, sample_ids, quarantine.root)


def _chunk_sort_key(chunks: DataFrame, file_rank: int = 0) -> Column:
    path_columns = ["path"] if "path" in chunks.columns else []
    rank = F.lit(file_rank).alias("file_rank")
    return F.struct("bundle_id", rank, *path_columns, "records_before").alias("piece")
