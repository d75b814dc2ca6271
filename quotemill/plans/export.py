"""Export all bars as sorted CSV for tools that read them sequentially."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.runtime import run_concurrently
from quotemill.schemas import BAR_KEY
from quotemill.storage.csv_folder import CsvTarget

logger = logging.getLogger(__name__)

EXPORT_NAME = "stock_price"

# Part file numbers are padded to five digits, so beyond this limit the names sort out of order.
_MAX_PARTS = 100_000


def preview(rows: DataFrame, order: Sequence[str], size: int = 5) -> DataFrame:
    """Return the first and last ``size`` rows, labeled 'head' and 'tail', without a full sort."""
    head = rows.orderBy(*order).limit(size).select(F.lit("head").alias("part"), "*")
    tail = (
        rows.orderBy(*map(F.desc, order))
        .limit(size)
        .select(F.lit("tail").alias("part"), "*")
    )
    return head.unionByName(tail).orderBy("part", *order).limit(2 * size)


def export_bars(bars: DataFrame, folder: CsvTarget) -> int:
    """Overwrite the export, log a preview of it, and return its row count.

    Files are range-partitioned by code and date, and file name order matches the range order.
    """
    if int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions")) > _MAX_PARTS:
        sorted_bars = bars.repartitionByRange(
            _MAX_PARTS, *BAR_KEY
        ).sortWithinPartitions(*BAR_KEY)
    else:
        sorted_bars = bars.orderBy(*BAR_KEY)
    row_count, preview_rows = run_concurrently(
        folder.spark,
        lambda: folder.publish({EXPORT_NAME: sorted_bars})[EXPORT_NAME],
        preview(bars, BAR_KEY).collect,
    )
    preview_text = "\n".join(" ".join(map(str, row)) for row in preview_rows)
    logger.info(
        "Exported %d bars to %s:\n%s", row_count, folder.location(), preview_text
    )
    return row_count


def read_export_with_row_numbers(folder: CsvTarget) -> DataFrame:
    """Read the export and add ``row_no``, a 1-based row number across all files.

    Rows are numbered within each file, then offset by the row count of the preceding files. Only
    the per-file counts are summed in a single partition.
    """
    records = folder.read(EXPORT_NAME)
    indexed_df = records.withColumns(
        {
            "file": F.col("_metadata.file_name"),
            "read_order": F.monotonically_increasing_id(),
        }
    )
    offset = F.sum("count").over(Window.orderBy("file")) - F.col("count")
    offsets_df = (
        indexed_df.groupBy("file")
        .count()
        .select("file", offset.alias("records_before"))
    )
    file_row_number = F.row_number().over(
        Window.partitionBy("file").orderBy("read_order")
    )
    return (
        indexed_df.withColumn("place", file_row_number)
        .join(offsets_df, "file")
        .select(
            (F.col("records_before") + F.col("place")).alias("row_no"), *records.columns
        )
    )
