"""Exact ranks within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.runtime import materialize


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add a 1-based ``rank`` and the group ``size``. ``order`` must be unique within each group.

    Rows are range-partitioned evenly, numbered within each partition, and offset by the group's
    row count in earlier partitions. Only the per-partition counts are summed in a single task.
    """
    range_partitioned_df = df.repartitionByRange(*keys, *order)
    partitioned_df = materialize(
        range_partitioned_df.withColumn("slice", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    partition_keys = [*keys, "slice"]
    offset = F.sum("count").over(group_window.orderBy("slice")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy(partition_keys)
        .count()
        .select(
            *partition_keys,
            offset.alias("ahead"),
            F.sum("count").over(group_window).alias("size")
        )
    )
    local_rank = F.row_number().over(Window.partitionBy(partition_keys).orderBy(*order))
    ranked_df = partitioned_df.join(offsets_df, partition_keys).withColumn(
        "rank", F.col("ahead") + local_rank
    )
    return ranked_df.select(*df.columns, "rank", "size")
