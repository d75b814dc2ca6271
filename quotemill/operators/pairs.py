"""Align any number of macro series pairs by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import lookup_join

# Pair kinds: a long- and a short-term yield, or a policy rate and a series that responds to it.
SPREAD, CYCLE = "spread", "cycle"


def filter_pairs_by_kind(pairs: DataFrame, kind: str) -> DataFrame:
    return pairs.filter(F.col("kind") == kind)


def align_pairs(macro: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``pair_id, date, a, b`` for each date in either series; ``both`` flags shared dates.

    The join key can be skewed: one series, such as a major policy rate, may appear in many pairs.
    Each series is therefore collected into a single row (its size is bounded by the calendar),
    attached to its pairs with a lookup join, and exploded only after repartitioning. The result is
    partitioned by pair, so per-pair windows and aggregations need no further shuffle.
    """
    legs = pairs.select(
        "pair_id",
        F.posexplode(F.array("series_a", "series_b")).alias("leg", "series_id"),
    )
    paired_series = macro.join(
        legs.select("series_id").distinct(), "series_id", "left_semi"
    )
    histories = paired_series.groupBy("series_id").agg(
        F.collect_list(F.struct("date", "value")).alias("history")
    )
    leg_histories = lookup_join(
        legs, histories, ["series_id"], spread_by="pair_id"
    ).repartition("pair_id")
    return _pivot_pair_legs(leg_histories.select("pair_id", "leg", F.inline("history")))


def align_single_pair(macro: DataFrame, series_a: str, series_b: str) -> DataFrame:
    """Like ``align_pairs`` for a single pair with ``pair_id`` 0. Scans only these two series."""
    leg_a, leg_b = (
        macro.filter(F.col("series_id") == series_id).withColumn("leg", F.lit(leg))
        for leg, series_id in enumerate((series_a, series_b))
    )
    return _pivot_pair_legs(
        leg_a.unionByName(leg_b).withColumn("pair_id", F.lit(0).cast("bigint"))
    )


def _pivot_pair_legs(leg_values: DataFrame) -> DataFrame:
    return leg_values.groupBy("pair_id", "date").agg(
        F.max(F.when(F.col("leg") == 0, F.col("value"))).alias("a"),
        F.max(F.when(F.col("leg") == 1, F.col("value"))).alias("b"),
        (F.count("*") == 2).alias("both"),
    )
