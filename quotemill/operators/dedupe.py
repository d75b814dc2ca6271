"""Deduplicate rows by key using an explicit sort order.

Spark applies a ``row_number`` limit within each task before the shuffle (``WindowGroupLimit`` in
the plan), so even a hot key with a third of all rows shuffles only one row per task. Filter the
result with an inner join, not a semi join: Spark would push a semi join, and its shuffle, below
the limit.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOT_KEY_ROW_THRESHOLD = 1_000
_MAX_HOT_KEYS = 100_000


def keep_first(df: DataFrame, keys: Sequence[str], *order: Column | str) -> DataFrame:
    """Return the first row per key by ``order``. Its nulls are not filled from later rows."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("copy_no", row_number)
        .filter(F.col("copy_no") == 1)
        .drop("copy_no")
    )


def keep_last(df: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the last row per key by ``order``. Nulls sort before all other values."""
    return keep_first(df, keys, *map(F.desc, order))


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a streaming DataFrame.

    Unlike in batch mode, a streaming ``distinct`` shuffles every duplicate of a row to one task, so
    each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).distinct()


def with_max_order(
    df: DataFrame, keys: Sequence[str], order: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the per-key maximum of the unique ``order`` column, keeping all rows.

    A plain window would send all rows of a key to one task. To avoid skew, hot keys get their
    maximum from a broadcast aggregate instead, and their rows are salted, as are rows with a null
    key. On a large table, no key left to the window holds more than 1/100,000 of the rows.
    """
    keys = list(keys)
    hot_keys = (
        df.groupBy(keys)
        .agg(F.count("*").alias("copies"), F.max(order).alias(output_col))
        .filter(F.col("copies") > _HOT_KEY_ROW_THRESHOLD)
        .orderBy(F.desc("copies"))
        .limit(_MAX_HOT_KEYS)
    )
    needs_salt = F.greatest(
        F.col(output_col).isNotNull(), *(F.col(key).isNull() for key in keys)
    )
    window_max = F.max(order).over(
        Window.partitionBy(*keys, F.when(needs_salt, F.col(order)))
    )
    joined = df.join(F.broadcast(hot_keys.drop("copies")), keys, "left")
    return joined.withColumn(output_col, F.coalesce(output_col, window_max))
