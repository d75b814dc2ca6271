"""Join helpers for cases that Spark does not support natively or where hot keys cause skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.windows import date_window
from quotemill.runtime import estimate_size_bytes, materialize

NUM_SALTS = 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the files behind ``rows`` put them within ``spark.sql.autoBroadcastJoinThreshold``.

    Nothing is computed, so a small aggregate of a large table counts as large until it is staged.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for accurate size statistics, unless it is already known to be small."""
    return df if fits_broadcast(df) else materialize(df)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` with one row per key.

    Uses a broadcast join if the lookup is known to be small, and a salted join otherwise. Adaptive
    query execution is not enough: it does not split a hot key when the other side is an aggregate.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Shuffle-join ``df`` to ``lookup``, salting the join key with the hash of ``spread_by``.

    Each lookup row is replicated only for the salts that occur with its key, so non-skewed keys add
    little overhead.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    salted_lookup = lookup.join(salted.select(*keys, "salt").distinct(), list(keys))
    return salted.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def asof_join(df: DataFrame, timeline: DataFrame, on: str = "date") -> DataFrame:
    """Join each row to the latest ``timeline`` row dated on or before its ``on`` column.

    The timeline must have one row per ``date``. It is expanded to one row per day, at most 366 a
    year, and broadcast, so the join is a hash lookup and ``df`` is not shuffled.
    """
    value_cols = [c for c in timeline.columns if c != "date"]
    valid_until = F.coalesce(
        F.date_sub(F.lead("date").over(date_window()), 1), F.col("date")
    )
    daily_timeline = timeline.withColumn("valid_until", valid_until).select(
        F.explode(F.sequence(F.unix_date("date"), F.unix_date("valid_until"))).alias(
            "day"
        ),
        *value_cols
    )
    clamped_date = F.least(F.col(on), timeline.agg(F.max("date")).scalar())
    with_join_key = df.withColumn(
        "day", F.when(F.col(on).isNotNull(), F.unix_date(clamped_date))
    )
    return with_join_key.join(F.broadcast(daily_timeline), "day", "left").drop("day")
