"""Spark helpers shared by the corpus operators: document keys, partition sizing and staging."""

from collections.abc import Callable
from contextlib import ExitStack
from contextvars import copy_context
from functools import wraps
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.runtime import spread, materialize, staging_scope

KEY_TYPE = "struct<doc_id: long, text_hash: long>"

_SMALL_TABLE_BYTES_PER_CORE = 4 << 20
_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the text, with null as empty and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def document_key() -> Column:
    """Build the join key for results. Unlike the ID, it is never null and identifies one text."""
    return (
        F.struct(document_id(), F.xxhash64(document_text())).cast(KEY_TYPE).alias("key")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition across all cores if the input files are too small to yield enough splits."""
    return spread(docs, _SMALL_TABLE_BYTES_PER_CORE)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_shard_count(rows: DataFrame, weight: Column, weight_per_shard: int) -> int:
    """Return the shard count for ``weight_per_shard``, with at least one per shuffle partition."""
    total_weight = rows.agg(F.sum(weight)).first()[0] or 0
    return max(get_shuffle_partitions(rows), ceil(total_weight / weight_per_shard))


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage and immediately clean up upstream shuffle files.

    A multi-step pipeline then needs disk space only for its largest shuffle, not for all of them.
    """
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        for name, value in _STAGING_SETTINGS.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialize(rows)


def keeps_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to stage its result and release any intermediate tables it staged."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with staging_scope():
            return caller_context.run(stage, step(*args, **kwargs))

    return wrapper
