"""Data quality, quarantine and backfill jobs for the stored bars."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.defaults import BENCHMARK, JUMP_THRESHOLD
from quotemill.operators.audits import find_rejected_bar_records
from quotemill.operators.calendar import missing_days
from quotemill.operators.increments import select_bars_for_days
from quotemill.operators.quality import findings, count_findings_per_check
from quotemill.runtime import materialize
from quotemill.schemas import LONG, RAW_BARS, STRING, build_schema
from quotemill.storage.table import BatchId, TableSpec
from quotemill.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

BAR_QUARANTINE = TableSpec(
    "bar_quarantine",
    StructType([*RAW_BARS, *build_schema(reason=STRING, winner_seq=LONG)]),
    key=("seq",),
)


def refresh_quality(
    warehouse: Warehouse, benchmark: str = BENCHMARK, threshold: float = JUMP_THRESHOLD
) -> dict[str, int]:
    """Overwrite ``data_quality`` with the current findings and return the count per check.

    Findings never fail the job. Their IDs are unique but not consecutive, which avoids a sort.
    """
    batch_id = BatchId(
        get_check_source_name(benchmark, threshold), warehouse.stock_price.version()
    )
    findings_df = findings(
        warehouse.stock_price.read_version(batch_id.number), benchmark, threshold
    )
    audit_columns = {
        "id": F.monotonically_increasing_id() + 1,
        "created_at": F.current_timestamp(),
    }
    warehouse.data_quality.replace(findings_df.withColumns(audit_columns), batch_id)
    return count_findings(warehouse)


def get_check_source_name(benchmark: str, threshold: float) -> str:
    """Return the source name under which ``data_quality`` tracks the checked version of the bars."""
    return f"checks against {benchmark} with jumps over {threshold}"


def count_findings(warehouse: Warehouse) -> dict[str, int]:
    counts = dict(
        sorted(count_findings_per_check(warehouse.data_quality.read()).collect())
    )
    logger.info("Quality findings: %s.", counts)
    return counts


def quarantine_bar_records(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine raw records that cleaning drops or partly nulls; return the quarantine table."""
    quarantine = warehouse.table(BAR_QUARANTINE)
    count = quarantine.replace(find_rejected_bar_records(raw_df))
    logger.info("%d raw bar records are in quarantine.", count)
    return quarantine.read()


def backfill_missing_days(
    records: DataFrame, warehouse: Warehouse, benchmark: str = BENCHMARK
) -> DataFrame:
    """Backfill each stock's missing trading days from the keyed ``records``.

    For each stock with a gap, returns the number of days missing before the backfill, the bars
    inserted, and the days still missing from the table. Existing bars are never modified.
    """
    table = warehouse.stock_price
    gaps = materialize(missing_days(table.read(), benchmark))
    backfill_bars = materialize(select_bars_for_days(records, gaps))
    table.append(backfill_bars)

    remaining_gaps = missing_days(table.read(), benchmark)
    days_by_state = {
        "missing_before": gaps,
        "repaired": backfill_bars,
        "missing_after": remaining_gaps,
    }
    labeled_dfs = (
        df.select("code", F.lit(state).alias("state"))
        for state, df in days_by_state.items()
    )
    grouped_by_code = reduce(DataFrame.unionByName, labeled_dfs).groupBy("code")
    return grouped_by_code.agg(
        *(F.count_if(F.col("state") == state).alias(state) for state in days_by_state)
    )
