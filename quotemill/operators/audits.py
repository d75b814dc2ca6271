"""Audits that explain which records the loads dropped, ignored or double-counted."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK
from quotemill.functions.dates import utc_day
from quotemill.functions.parsing import is_non_empty, parse_date, parse_number
from quotemill.operators.calendar import get_trading_calendar, with_days_behind
from quotemill.operators.dedupe import with_max_order
from quotemill.operators.increments import get_high_water_marks
from quotemill.operators.monthly import aggregate_monthly_values
from quotemill.operators.returns import filter_stocks
from quotemill.schemas import BAR_KEY, QUOTE_COLUMNS

# Note prefixes that mark update log rows that do not represent a separate load.
FALLBACK_PREFIX = "fallback:"
SKIP_PREFIX = "skip"


def find_rejected_bar_records(raw: DataFrame) -> DataFrame:
    """Return the original raw records that cleaning drops or partly nulls, with a ``reason``.

    For superseded records, ``winner_seq`` identifies the record that replaced them.
    """
    with_day = raw.withColumn("day", parse_date(F.col("date")))
    parse_failures = (
        is_non_empty(F.trim(name)) & parse_number(F.col(name)).isNull()
        for name in QUOTE_COLUMNS
    )
    reason = (
        F.when(~is_non_empty(F.col("code")), "no_code")
        .when(F.col("day").isNull(), "bad_date")
        .when(F.col("seq") < F.col("last_seq"), "superseded")
        .when(F.greatest(*parse_failures), "bad_number")
    )
    winner_seq = F.when(F.col("reason") == "superseded", F.col("last_seq"))
    return (
        with_max_order(with_day, ["code", "day"], "seq", "last_seq")
        .withColumn("reason", reason)
        .dropna(subset=["reason"])
        .select(*raw.columns, "reason", winner_seq.alias("winner_seq"))
    )


def bar_corrections(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return cleaned bars that differ from the store but are too old for an incremental load."""
    stored_quotes = stored.select(*BAR_KEY, F.struct(*QUOTE_COLUMNS).alias("held"))
    is_stored = F.col("held").isNotNull()
    return (
        incoming.join(stored_quotes, list(BAR_KEY), "left")
        .withColumn("changed", F.when(is_stored, _mismatched_quote_names("held")))
        .filter(~F.col("changed").eqNullSafe(""))
        .join(get_high_water_marks(stored, "code"), "code")
        .filter(F.col("date") <= F.col("latest_date"))
        .select(
            *BAR_KEY,
            F.when(is_stored, "correction").otherwise("backfill").alias("kind"),
            "changed",
            F.col("held.close").alias("stored_close"),
            F.col("close").alias("incoming_close"),
        )
    )


def find_source_mismatches(
    provider_bars: DataFrame, cached_bars: DataFrame
) -> DataFrame:
    """Return cleaned bars that exist in both the provider and the cache with different values.

    An incremental load keeps the first version it reads, so these bars are suspect after a fallback.
    """
    cached_quotes = cached_bars.select(
        *BAR_KEY, F.struct(*QUOTE_COLUMNS).alias("cached")
    )
    compared = provider_bars.join(cached_quotes, list(BAR_KEY)).select(
        *BAR_KEY,
        _mismatched_quote_names("cached").alias("changed"),
        F.col("close").alias("provider_close"),
        F.col("cached.close").alias("cached_close"),
    )
    return compared.filter(F.col("changed") != "")


def macro_revisions(observations: DataFrame, stored: DataFrame) -> DataFrame:
    """Return stored months that differ from the observations: revised, partial or stale fills."""
    current = aggregate_monthly_values(observations).select(
        "series_id", "date", F.col("value").alias("current_value")
    )
    stored_value = F.col("stored_value")
    current_value = F.col("current_value")
    return (
        stored.withColumnRenamed("value", "stored_value")
        .join(current, ["series_id", "date"])
        .filter(current_value.isNotNull() & ~stored_value.eqNullSafe(current_value))
        .withColumn("revision", current_value - stored_value)
    )


def reconcile_universe(
    watchlist: DataFrame,
    profiles: DataFrame,
    bars: DataFrame,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Report which sources contain each stock and how many trading days its bars lag behind."""
    sources = {
        "on_watchlist": watchlist.select("code"),
        "has_profile": profiles.select("code"),
        "has_bars": bars.select("code", "date"),
    }
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        (df.withColumn(flag, F.lit(True)) for flag, df in sources.items()),
    )
    stocks = (
        filter_stocks(combined, benchmark)
        .groupBy("code")
        .agg(
            *((F.count(flag) > 0).alias(flag) for flag in sources),
            F.max("date").alias("latest_date"),
        )
    )
    return with_days_behind(
        stocks, get_trading_calendar(bars, benchmark), since="latest_date"
    )


def compute_daily_load_totals(log: DataFrame) -> DataFrame:
    """Aggregate loads by UTC day and table. Fallbacks repeat an earlier count, so add no rows."""
    note = F.coalesce("note", F.lit(""))
    is_fallback = note.startswith(FALLBACK_PREFIX)
    is_skip = note.startswith(SKIP_PREFIX)
    is_load = ~is_fallback & ~is_skip
    return log.groupBy(utc_day("run_time").alias("run_date"), "table_name").agg(
        F.count_if(is_load).alias("n_loads"),
        F.count_if(is_fallback).alias("n_fallbacks"),
        F.count_if(is_skip).alias("n_skips"),
        F.sum(F.when(is_load, F.col("inserted_rows")).otherwise(0)).alias(
            "loaded_rows"
        ),
    )


def _mismatched_quote_names(struct_col: str) -> Column:
    """Return the comma-separated names of quote columns that differ from ``struct_col``."""
    names = (
        F.when(~F.col(name).eqNullSafe(F.col(struct_col)[name]), name)
        for name in QUOTE_COLUMNS
    )
    return F.concat_ws(",", *names)
