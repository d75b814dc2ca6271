"""Streaming ingestion of macro payloads into ``macro_data``. Invalid payloads are quarantined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.defaults import FILL_LIMIT
from quotemill.functions.dates import shift_month_end, utc_day
from quotemill.operators.increments import select_months_to_load
from quotemill.operators.monthly import (
    forward_fill_within_span,
    aggregate_monthly_values,
)
from quotemill.operators.windows import preceding_window
from quotemill.plans.loads import MACRO_NOTE
from quotemill.schemas import DATE, DOUBLE, INT, LONG, STRING, build_schema
from quotemill.sources.payloads import (
    PAYLOAD_QUARANTINE,
    observations,
    validate_payloads,
)
from quotemill.storage.table import BatchId, TableSpec
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming.batches import start_foreach_batch
from quotemill.streaming.daily import DailyLoader

_LOAD_KEY = ["series_id", "landed_on"]

OPEN_MACRO_LOAD = TableSpec(
    "open_macro_load",
    build_schema(
        series_id=STRING,
        date=DATE,
        value=DOUBLE,
        payload_id=LONG,
        entry_no=INT,
        mark=DATE,
    ),
    key=("series_id", "date"),
)


def load_new_months(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Run one incremental load per UTC landing day, regardless of micro-batch boundaries."""
    table = warehouse.create_tables().macro_data
    quarantine = warehouse.table(PAYLOAD_QUARANTINE)
    loader = DailyLoader(warehouse, table, warehouse.table(OPEN_MACRO_LOAD), MACRO_NOTE)
    landed_on = utc_day("fetched_at").alias("landed_on")

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        parsed_df = validate_payloads(batch_df, quarantine)
        entries = observations(parsed_df, start=None).select("*", landed_on)
        loader.apply(
            batch,
            parsed_df.select(landed_on),
            entries,
            admitted_observations,
            _build_monthly_values,
        )

    return start_foreach_batch(payloads, warehouse, "new_months", process_batch, every)


def apply_revisions(
    payloads: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert monthly values to reflect all payloads received so far, regardless of arrival order.

    Each value is stored with the provenance of its observation, so the stream itself is stateless.
    """
    table = warehouse.create_tables().macro_data
    quarantine = warehouse.table(PAYLOAD_QUARANTINE)

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        monthly_df = aggregate_monthly_values(
            observations(validate_payloads(batch_df, quarantine))
        )
        table.upsert_newest(monthly_df.dropna(subset=["value"]))

    return start_foreach_batch(
        payloads, warehouse, "macro_revisions", process_batch, every
    )


def admitted_observations(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the observations needed to run one incremental load per ``landed_on`` day.

    For each month after the high-water mark, keep the observation that supplies its value, plus its
    last observation if that is a later null. The ``mark`` column holds the high-water mark used.

    A load advances a series' high-water mark only if it has a value after the mark, in which case
    the mark moves to the last month it fills. Folding this rule over the preceding days gives the
    mark each load starts from.
    """
    load_window = Window.partitionBy(_LOAD_KEY)
    prior_days_window = preceding_window(F.unix_date("landed_on"), "series_id")
    last_value_date = F.max(F.when(F.col("value").isNotNull(), F.col("date"))).over(
        load_window
    )
    last_filled_date = F.least(
        shift_month_end("date", FILL_LIMIT), F.max("date").over(load_window)
    )
    fill_range = F.when(
        F.col("date") == last_value_date,
        F.struct("date", last_filled_date.alias("last_filled")),
    )

    def advance_high_water_mark(mark: Column, prior_range: Column) -> Column:
        return F.when(prior_range["date"] <= mark, mark).otherwise(
            prior_range["last_filled"]
        )

    monthly_df = (
        select_months_to_load(aggregate_monthly_values(entries, _LOAD_KEY), stored)
        .withColumn("reach", fill_range)
        .withColumn("reaches", F.collect_list("reach").over(prior_days_window))
        .withColumn(
            "mark",
            F.aggregate("reaches", F.col("latest_date"), advance_high_water_mark),
        )
        .filter(F.col("mark").isNull() | (F.col("date") > F.col("mark")))
    )
    observation_date = F.explode(
        F.array_distinct(F.array_compact(F.array("observed_on", "last_seen")))
    )
    value = F.when(F.col("date") == F.col("observed_on"), F.col("value"))
    observations_df = monthly_df.withColumn("date", observation_date).withColumn(
        "value", value
    )
    return observations_df.select(*OPEN_MACRO_LOAD.schema.names, "landed_on")


def _build_monthly_values(admitted: DataFrame) -> DataFrame:
    return forward_fill_within_span(
        aggregate_monthly_values(admitted, _LOAD_KEY), _LOAD_KEY
    )
