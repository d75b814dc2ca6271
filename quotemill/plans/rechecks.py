"""Incremental data quality checks that update the findings without rescanning the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK, JUMP_THRESHOLD
from quotemill.operators.calendar import get_trading_calendar
from quotemill.operators.quality import findings
from quotemill.operators.returns import filter_benchmark, filter_stocks
from quotemill.plans.maintenance import (
    get_check_source_name,
    count_findings,
    refresh_quality,
)
from quotemill.runtime import materialize, staging_scope
from quotemill.storage.marks import CHECK_MARKS, get_latest_dates
from quotemill.storage.table import BatchId, Table
from quotemill.storage.warehouse import Warehouse

_FINDING_KEY = ["check_name", "code", "date"]


@staging_scope()
def update_quality(
    warehouse: Warehouse, benchmark: str = BENCHMARK, threshold: float = JUMP_THRESHOLD
) -> dict[str, int]:
    """Recheck data affected by bars written since the last check; return finding counts per check.

    The result matches a full check, and findings that still apply keep their id and timestamp.
    The checked version of the bars table is committed atomically with the findings, so an
    interrupted run loses nothing. Falls back to a full check if the previous check is missing,
    used different settings or is too old to diff against.
    """
    bars = warehouse.stock_price
    findings_table = warehouse.data_quality
    batch_id = BatchId(get_check_source_name(benchmark, threshold), bars.version())
    checked_version = (
        findings_table.last_batch(batch_id.source)[0]
        if findings_table.last_source() == batch_id.source
        else -1
    )
    written_keys_df = bars.keys_written(checked_version, batch_id.number)
    if written_keys_df is None:
        return refresh_quality(warehouse, benchmark, threshold)
    if checked_version < batch_id.number:
        scope = materialize(
            _get_recheck_scope(bars, checked_version, written_keys_df, benchmark)
        )
        current_df = findings(
            _read_bars_in_scope(scope, bars, benchmark), benchmark, threshold
        )
        _replace_findings(
            findings_table,
            _filter_findings_in_scope(current_df, scope),
            stale=_filter_findings_in_scope(findings_table.read(), scope),
            check=batch_id,
        )
    return count_findings(warehouse)


def _get_recheck_scope(
    bars: Table, checked_version: int, written_keys_df: DataFrame, benchmark: str
) -> DataFrame:
    """Return the stocks to recheck, each with an exclusive ``since`` date (null for full history).

    A stock with append-only changes is rechecked from its previous high-water mark. It is fully
    rechecked if one of its bars, or a new trading day, was written on or before that mark.
    """
    previous_calendar_df = get_trading_calendar(
        bars.read_version(checked_version), benchmark
    )
    new_days_df = get_trading_calendar(written_keys_df, benchmark).subtract(
        previous_calendar_df
    )
    first_new_day = F.lit(new_days_df.agg(F.min("date")).first()[0])

    first_written_df = written_keys_df.groupBy("code").agg(
        F.min("date").alias("first_written")
    )
    high_water_marks_df = get_latest_dates(
        bars, checked_version, CHECK_MARKS
    ).withColumnRenamed("date", "mark")
    stocks_df = filter_stocks(
        first_written_df.join(high_water_marks_df, "code", "full"), benchmark
    )
    is_append_only = F.least("first_written", F.date_add(first_new_day, 1)) > F.col(
        "mark"
    )
    affected_df = stocks_df.filter(F.col("first_written").isNotNull() | ~is_append_only)
    return affected_df.select(
        "code", F.when(is_append_only, F.col("mark")).alias("since")
    )


def _read_bars_in_scope(scope: DataFrame, bars: Table, benchmark: str) -> DataFrame:
    """Read the benchmark and in-scope bars. Older files are scanned only for full rechecks."""
    full_recheck_df = scope.filter("since IS NULL")
    min_since = scope.agg(F.min("since")).first()[0]
    full_history_df = bars.read_near(full_recheck_df, any_period=True).join(
        full_recheck_df, "code", "left_semi"
    )
    recent_df = (
        bars.read().filter(F.col("date") >= F.lit(min_since)).join(scope, "code")
    )
    incremental_df = recent_df.filter(F.col("date") >= F.col("since")).drop("since")
    return (
        filter_benchmark(bars.read(), benchmark)
        .unionByName(full_history_df)
        .unionByName(incremental_df)
    )


def _filter_findings_in_scope(findings_df: DataFrame, scope: DataFrame) -> DataFrame:
    return (
        findings_df.join(scope, "code")
        .filter("since IS NULL OR date > since")
        .drop("since")
    )


def _replace_findings(
    table: Table, current_df: DataFrame, stale: DataFrame, check: BatchId
) -> None:
    """Replace the ``stale`` findings with ``current_df``, or just append if none are stale."""
    stored_df = table.read()
    stale = materialize(stale.select(*_FINDING_KEY, "id", "created_at"))
    last_id = stored_df.agg(F.max("id")).first()[0] or 0
    audit_columns = {
        "id": F.coalesce("id", F.monotonically_increasing_id() + last_id + 1),
        "created_at": F.coalesce("created_at", F.current_timestamp()),
    }
    updated_df = current_df.join(stale, _FINDING_KEY, "left").withColumns(audit_columns)
    if stale.isEmpty():
        table.append(updated_df, check)
    else:
        table.replace(
            stored_df.join(stale, "id", "left_anti").unionByName(updated_df), check
        )
