"""Streaming monitors for bar data quality and provider health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.defaults import BENCHMARK, JUMP_THRESHOLD
from quotemill.operators.dedupe import deduplicate_stream, keep_last
from quotemill.operators.quality import select_check_columns, build_findings
from quotemill.operators.returns import filter_stocks, with_daily_return
from quotemill.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from quotemill.sources.provider import record_count, succeeded
from quotemill.storage.table import BatchId, TableSpec
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming.batches import start_foreach_batch

LIVE_FINDINGS = TableSpec(
    "live_findings",
    build_schema(check_name=STRING, code=STRING, date=DATE, issue_value=DOUBLE),
    key=("code", "date", "check_name"),
)
LAST_CLOSES = TableSpec(
    "last_closes", build_schema(code=STRING, date=DATE, adj_close=DOUBLE), key=("code",)
)
PROVIDER_HEALTH = TableSpec(
    "provider_health",
    build_schema(
        window_start=TIMESTAMP,
        kind=STRING,
        n_attempts=LONG,
        n_failed=LONG,
        n_retries=LONG,
        n_records=LONG,
        failure_rate=DOUBLE,
    ),
    key=("window_start", "kind"),
)


def watch_bar_quality(
    bars: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    benchmark: str = BENCHMARK,
    threshold: float = JUMP_THRESHOLD,
) -> StreamingQuery:
    """Append price jump and zero volume findings to ``live_findings`` as bars arrive.

    Each code's bars must arrive in date order across micro-batches. The only state kept between
    batches is each code's last close.
    """
    findings_table = warehouse.table(LIVE_FINDINGS)
    last_closes_table = warehouse.table(LAST_CLOSES)

    def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
        new_bars = select_check_columns(filter_stocks(batch_df, benchmark)).withColumn(
            "has_bar", F.lit(True)
        )
        combined_df = new_bars.unionByName(
            last_closes_table.read(), allowMissingColumns=True
        )
        # Write findings first: a replay may read already updated closes, but skips this append
        # if it was committed.
        findings_table.append(
            build_findings(with_daily_return(combined_df).filter("has_bar"), threshold),
            batch,
        )
        last_closes_table.replace(
            keep_last(combined_df.select(*LAST_CLOSES.schema.names), ["code"], "date")
        )

    return start_foreach_batch(bars, warehouse, "bar_quality", process_batch, every)


def watch_provider_health(
    responses: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert metrics into ``provider_health`` as provider responses arrive.

    Late rows are never dropped, so Spark's state store retains the key of every attempt.
    """
    table = warehouse.table(PROVIDER_HEALTH)
    health_df = provider_health(responses)

    def process_batch(updates_df: DataFrame, _: BatchId) -> None:
        table.upsert(updates_df)

    return start_foreach_batch(
        health_df, warehouse, "provider_health", process_batch, every
    )


def provider_health(
    responses: DataFrame, window_duration: str = "15 minutes"
) -> DataFrame:
    """Count attempts, failures, retries and records per time window and request kind.

    Supports both streaming and batch DataFrames.
    """
    outcomes = responses.select(
        "run_id",
        "code",
        "kind",
        "attempt",
        "received_at",
        succeeded().alias("succeeded"),
        F.when(succeeded(), record_count()).otherwise(0).alias("n_records"),
    )
    attempts = deduplicate_stream(outcomes)
    metrics_df = attempts.groupBy(F.window("received_at", window_duration), "kind").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(~F.col("succeeded")).alias("n_failed"),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
        F.sum("n_records").alias("n_records"),
    )
    return metrics_df.select(
        F.col("window.start").alias("window_start"),
        *metrics_df.columns[1:],
        (F.col("n_failed") / F.col("n_attempts")).alias("failure_rate"),
    )
