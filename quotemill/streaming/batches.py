"""Shared ``foreachBatch`` setup for the streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.runtime import staging_scope
from quotemill.storage.table import BatchId
from quotemill.storage.warehouse import Warehouse


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, BatchId], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the query ``name``. ``every`` is a trigger interval such as '10 minutes'."""
    sc = warehouse.spark.sparkContext

    def process_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
        # A new checkpoint resets batch numbers but also gets a new query ID, so the pair is unique.
        batch = BatchId(sc.getLocalProperty("sql.streaming.queryId"), batch_number)
        with staging_scope():
            process_batch(batch_df, batch)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .foreachBatch(process_with_batch_id)
        .trigger(**trigger)
        .start()
    )
