"""Select input for incremental loads using each key's high-water mark (latest stored date).

Progress is derived from the target table, so a repeated or restarted load picks up the remaining
work automatically. Only the key and ``date`` columns of ``stored`` are used, so passing each key's
latest row is enough.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BARS_START, FILL_LIMIT, MACRO_START
from quotemill.functions.dates import shift_month_end
from quotemill.operators.joins import fits_broadcast, lookup_join, with_size_stats
from quotemill.operators.monthly import (
    forward_fill_within_span,
    aggregate_monthly_values,
)
from quotemill.operators.normalize import records_to_bars, get_latest_records
from quotemill.runtime import materialize
from quotemill.schemas import BAR_KEY


def latest_date(
    stored: DataFrame, where: Column | None = None, column: str = "date"
) -> DataFrame:
    """Return a single row with the maximum date among matching rows, or null if none match."""
    matching = stored if where is None else stored.filter(where)
    return matching.agg(F.max(column).alias("latest_date"))


def get_high_water_marks(stored: DataFrame, key: str) -> DataFrame:
    return stored.groupBy(key).agg(F.max("date").alias("latest_date"))


def build_download_plan(
    bars: DataFrame,
    macro: DataFrame,
    watchlist: DataFrame,
    pairs: DataFrame,
    bars_start: date = BARS_START,
    macro_start: date = MACRO_START,
) -> DataFrame:
    """Return the latest date and next date to fetch for each stored or requested code and series."""

    def build_table_plan(
        table: str, stored: DataFrame, requested: DataFrame, start: date
    ) -> DataFrame:
        (key,) = requested.columns
        combined = stored.select(key, "date").unionByName(
            requested, allowMissingColumns=True
        )
        return get_high_water_marks(combined, key).select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("item"),
            "latest_date",
            F.coalesce(F.date_add("latest_date", 1), F.lit(start)).alias("next_start"),
        )

    paired_series = pairs.select(
        F.explode(F.array("series_a", "series_b")).alias("series_id")
    )
    return build_table_plan(
        "stock_price", bars, watchlist.select("code"), bars_start
    ).unionByName(build_table_plan("macro_data", macro, paired_series, macro_start))


def new_bars(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return bars from keyed ``records`` strictly after their high-water mark, or for new codes.

    Corrections and backfills are excluded; ``audits.bar_corrections`` lists them.
    """
    return records_to_bars(select_new_records(records, stored))


def select_new_records(
    records: DataFrame, stored: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the source records for ``new_bars``, each with its code's ``latest_date``.

    The ``per`` columns identify a load; records are deduplicated only within each load.
    """
    return _filter_and_deduplicate(
        records, past_marks, with_size_stats(get_high_water_marks(stored, "code")), per
    )


def past_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Return keyed ``records`` dated after their code's ``latest_date``, or whose code has none."""
    is_new = F.col("latest_date").isNull() | (F.col("date") > F.col("latest_date"))
    return records.join(marks, "code", "left").filter(is_new)


def select_bars_for_days(records: DataFrame, days: DataFrame) -> DataFrame:
    """Return bars from keyed ``records`` whose code and date are in ``days`` (must be distinct)."""
    return records_to_bars(
        _filter_and_deduplicate(
            records, lambda df, keys: df.join(keys, list(BAR_KEY)), days
        )
    )


def _filter_and_deduplicate(
    records: DataFrame,
    filter_fn: Callable[[DataFrame, DataFrame], DataFrame],
    lookup: DataFrame,
    per: Sequence[str] = (),
) -> DataFrame:
    """Filter records by joining to ``lookup`` with ``filter_fn``, keeping the latest per key.

    Downloads repeat full histories, so most records are filtered out. A small lookup is broadcast
    to drop them before any shuffle. A large one needs a shuffle join, so records are deduplicated
    first to avoid skew on hot codes.
    """
    if fits_broadcast(lookup):
        return get_latest_records(filter_fn(records, F.broadcast(lookup)), per)
    return filter_fn(get_latest_records(records, per), lookup)


def select_pending_payloads(
    payloads: DataFrame,
    index: DataFrame,
    stored: DataFrame,
    lookback_months: int = 0,
    start: date = MACRO_START,
) -> DataFrame:
    """Return the ``payloads`` that may contribute to ``new_months``, without parsing them.

    ``index`` holds ``last_seen``, the latest observation date, for previously parsed payloads.
    Those ending on or before their series' cutoff date are excluded. IDs increase over time, so the
    scan can skip files that contain only IDs below the oldest pending one.
    """
    marks = with_size_stats(get_high_water_marks(stored, "series_id"))
    index_with_marks = lookup_join(
        index, marks, ["series_id"], spread_by="payload_id", how="left"
    )
    after_cutoff = index_with_marks.filter(
        F.col("last_seen") > _load_cutoff_date(lookback_months, start)
    )
    unindexed_ids = (
        payloads.select("payload_id").distinct().join(index, "payload_id", "left_anti")
    )
    pending_ids = materialize(unindexed_ids.union(after_cutoff.select("payload_id")))
    (min_pending_id,) = pending_ids.agg(F.min("payload_id")).first()
    return payloads.filter(F.col("payload_id") >= min_pending_id).join(
        pending_ids, "payload_id", "left_semi"
    )


def _load_cutoff_date(lookback_months: int, start: date) -> Column:
    """Return the last date that a load must not modify, given a series' ``latest_date``."""
    cutoff = F.col("latest_date")
    if lookback_months:
        cutoff = shift_month_end(cutoff, -lookback_months)
    return F.coalesce(cutoff, F.lit(start - timedelta(days=1)))


def select_months_to_load(
    months: DataFrame,
    stored: DataFrame,
    lookback_months: int = 0,
    start: date = MACRO_START,
) -> DataFrame:
    """Restrict ``aggregate_monthly_values`` rows to observations after the high-water mark.

    ``lookback_months`` moves each series' mark back to reload its latest stored months. New series
    load from ``start``. The stored high-water mark is added as ``latest_date``.
    """
    cutoff = _load_cutoff_date(lookback_months, start)
    return (
        months.join(get_high_water_marks(stored, "series_id"), "series_id", "left")
        .filter(F.col("last_seen") > cutoff)
        .withColumn("value", F.when(F.col("observed_on") > cutoff, F.col("value")))
    )


def new_months(
    observations: DataFrame,
    stored: DataFrame,
    lookback_months: int = 0,
    start: date = MACRO_START,
    fill_limit: int = FILL_LIMIT,
) -> DataFrame:
    """Return the rows for an incremental macro load, forward-filling gaps from new values only.

    Stored rows are dated at month end, so without a lookback a month is never updated after its
    first write, even if it was incomplete or only forward-filled.
    """
    months = select_months_to_load(
        aggregate_monthly_values(observations), stored, lookback_months, start
    )
    return forward_fill_within_span(months, limit=fill_limit).select(
        "date", "series_id", "value"
    )
