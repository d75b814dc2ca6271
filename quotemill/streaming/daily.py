"""Run one incremental load per landing day from micro-batches that need not align with days.

A load filters all of its day's input against the high-water marks as of the start of that load. A
day is only known to be complete once the next day's data arrives, so the latest day stays open: its
accepted entries are persisted along with those marks. When more data arrives for the open day, its
load is recomputed, replacing its rows and its row count in the log. Late data for a closed day is
assigned to the open day.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.runtime import run_concurrently, materialize
from quotemill.storage.marks import get_latest_dates
from quotemill.storage.table import BatchId, Table
from quotemill.storage.warehouse import LogEntry, Warehouse

_OPEN_DAY = "open day"


@dataclass(frozen=True)
class DailyLoader:
    """Daily incremental loader for ``table``.

    ``open_load`` is the state table holding the open day's entries, each with its high-water mark
    in the ``mark`` column.
    """

    warehouse: Warehouse
    table: Table
    open_load: Table
    note: str

    def apply(
        self,
        batch: BatchId,
        days: DataFrame,
        entries: DataFrame,
        admit: Callable[[DataFrame, DataFrame], DataFrame],
        finish: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Load ``entries`` and log every day in ``days``, including days that added no rows.

        ``admit`` takes the entries and the latest date per key, and returns the accepted entries
        with the high-water ``mark`` they were compared against. ``finish`` converts those into rows
        of the target table. ``days``, ``entries`` and both results have a ``landed_on`` column.
        """
        # open_load is written last, so any batch committed to it has been fully processed.
        if self.open_load.has(batch):
            return
        open_day_ordinal, _ = self.open_load.last_batch(_OPEN_DAY)
        open_day = date.fromordinal(open_day_ordinal) if open_day_ordinal > 0 else None
        landed_on = F.greatest("landed_on", F.lit(open_day))
        landing_days = sorted(
            day for (day,) in days.select(landed_on).distinct().collect()
        )
        if not landing_days:
            return

        entries = entries.withColumn("landed_on", landed_on)
        high_water_marks = get_latest_dates(
            self.table, self.table.version(before=batch)
        )
        continues_open_day = landing_days[0] == open_day
        if continues_open_day:
            entries, high_water_marks = self._reopened(
                entries, high_water_marks, open_day
            )
        accepted_df = materialize(admit(entries, high_water_marks))
        output_df = finish(accepted_df)
        # More input never removes a key from a load, so an upsert overwrites all its earlier rows.
        write = self.table.upsert if continues_open_day else self.table.append
        _, row_counts = run_concurrently(
            self.warehouse.spark,
            lambda: write(output_df, batch=batch),
            lambda: dict(output_df.groupBy("landed_on").count().collect()),
        )

        table_name = self.table.spec.name
        log_entries = [
            LogEntry(table_name, row_counts.get(day, 0), f"{self.note} (landed {day})")
            for day in landing_days
        ]
        if continues_open_day:
            self.warehouse.amend_log(log_entries.pop(0))
        self.warehouse.log(log_entries, batch)
        open_day_df = accepted_df.filter(F.col("landed_on") == landing_days[-1])
        self.open_load.replace(
            open_day_df, batch, BatchId(_OPEN_DAY, landing_days[-1].toordinal())
        )

    def _reopened(
        self, entries: DataFrame, high_water_marks: DataFrame, open_day: date
    ) -> tuple[DataFrame, DataFrame]:
        """Return the new and saved entries combined, and the open day's initial high-water marks."""
        key = self.table.spec.key[0]
        state_df = self.open_load.read()
        saved_marks = state_df.select(key, F.col("mark").alias("date")).distinct()
        saved_entries = state_df.drop("mark").withColumn("landed_on", F.lit(open_day))
        return (
            entries.select(saved_entries.columns).unionByName(saved_entries),
            high_water_marks.join(saved_marks, key, "left_anti").unionByName(
                saved_marks
            ),
        )
