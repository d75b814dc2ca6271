"""Normalize raw string records into typed, deduplicated rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.parsing import (
    prevent_pushdown,
    is_non_empty,
    parse_date,
    parse_number,
)
from quotemill.operators.dedupe import keep_first, keep_last
from quotemill.schemas import BAR_KEY, QUOTE_COLUMNS


def keyed_records(raw_df: DataFrame) -> DataFrame:
    """Parse ``date`` and keep the bar records with a non-empty code and a valid date.

    Codes are left as is, with no trimming or case normalization.
    """
    parsed_df = raw_df.withColumn("date", prevent_pushdown(parse_date(F.col("date"))))
    return parsed_df.filter(is_non_empty(F.col("code")) & F.col("date").isNotNull())


def cast_quotes(records: DataFrame) -> DataFrame:
    """Parse prices and volume as numbers. Invalid values become null and the record is kept."""
    return records.withColumns(
        {name: parse_number(F.col(name)) for name in QUOTE_COLUMNS}
    )


def records_to_bars(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert keyed records to the ``stock_price`` schema, followed by ``extra_columns``.

    Number parsing is the expensive part of cleaning, so call this after deduplication. Source
    prices are unadjusted, and ``adj_close`` is just a copy of ``close``.
    """
    adj_close = F.col("close").alias("adj_close")
    return cast_quotes(records).select(
        *BAR_KEY, *QUOTE_COLUMNS, adj_close, *extra_columns
    )


def get_latest_records(records: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the full record with the highest ``seq`` for each code, date and ``extra_keys``."""
    return keep_last(records, [*BAR_KEY, *extra_keys], "seq")


def normalize_bars(raw_df: DataFrame) -> DataFrame:
    """Convert raw index and stock records to ``stock_price`` rows, keeping the last per key."""
    return records_to_bars(get_latest_records(keyed_records(raw_df)))


def cast_profiles(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        "code",
        F.col("code_name").alias("name"),
        "industry",
        parse_date(F.col("ipo_date")).alias("list_date"),
        parse_number(F.col("latest_total_market_value")).alias("market_cap"),
    )


def normalize_instruments(raw_df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build a ``stock_info`` row per watchlist code from its first raw profile, or with nulls."""
    profiles = cast_profiles(keep_first(raw_df, ["code"], "seq"))
    return watchlist.select("code").distinct().join(profiles, "code", "left")
