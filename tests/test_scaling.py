"""Tests for the physical plan properties that determine performance at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotemill.cli import QUERIES
from quotemill.operators.increments import select_bars_for_days
from quotemill.operators.joins import fits_broadcast, lookup_join
from quotemill.queries import ingest, loads, macro, market, models, quality
from quotemill.queries.loads_sql import NEW_PROVIDER_BARS
from quotemill.queries.workspace import (
    SNAPSHOT_DATE,
    read_cached_records,
    read_provider_feed,
    read_table,
)
from quotemill.runtime import new_scratch_path, materialize, staging_scope
from quotemill.storage.files import Files
from tests.helpers import NO_AUTOMATIC_BROADCAST, assert_matches_sql, session_settings

ANALYSIS_QUERIES = [
    n for n, q in QUERIES.items() if q.__module__ in (market.__name__, macro.__name__)
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        with session_settings(spark, NO_AUTOMATIC_BROADCAST):
            query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analysis_queries_avoid_python_udfs_and_nested_loop_joins(plan_of, name):
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", plan_of(QUERIES[name])
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.normalize_bars,
        market.calendar_aligned_prices,
        market.ewma_volatility,
        market.max_drawdown,
        market.monthly_bars,
        market.rolling_return_stats,
        market.split_adjusted_prices,
        quality.missing_trading_days,
        quality.trading_halts,
    ],
)
def test_query_uses_single_shuffle(plan_of, query):
    assert re.findall(r"\bExchange (\w+)", plan_of(query)) == ["hashpartitioning"]


def test_ordered_monthly_volatility_uses_single_shuffle(plan_of):
    plan = plan_of(market.monthly_return_volatility)
    assert re.findall(r"\bExchange (\w+)", plan) == ["rangepartitioning"]


def test_lookup_is_broadcast_only_within_size_threshold(spark, sample_dir):
    profiles_df = read_table(spark, sample_dir, "stock_info")
    for threshold, expected in {"1m": True, "1k": False, "-1": False}.items():
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert fits_broadcast(profiles_df) is expected


def test_old_records_are_filtered_before_shuffle_when_high_water_marks_are_broadcast(
    spark, sample_dir, capsys
):
    loads.rows_after_high_water(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_historical_bars_in_download_are_filtered_before_shuffle(
    spark, sample_dir, capsys
):
    feed = read_provider_feed(spark, sample_dir)
    stored_df = read_table(spark, sample_dir, "stock_price")
    feed.new_bars(stored_df, SNAPSHOT_DATE).explain()
    plan = capsys.readouterr().out
    filter_to_scan = re.search(r"Filter \(isnull\(latest_date(?s:.*?)FileScan.*", plan)
    assert "records" in filter_to_scan[0] and "Exchange" not in filter_to_scan[0]
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        assert_matches_sql(
            feed.new_bars(stored_df, SNAPSHOT_DATE), sample_dir, NEW_PROVIDER_BARS
        )


@pytest.mark.parametrize(
    "query", [ingest.bars_from_resultsets, market.industry_annual_performance]
)
def test_small_aggregate_of_large_table_is_broadcast(
    spark, large_sample_dir, capsys, query
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        query(spark, large_sample_dir).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_deduplicates_before_join_when_high_water_marks_are_not_broadcast(plan_of):
    plan = plan_of(loads.rows_after_high_water)
    assert "Broadcast" not in plan and plan.index("SortMergeJoin") < plan.index(
        "WindowGroupLimit"
    )


def test_as_of_join_does_not_shuffle_bars(plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)", plan_of(market.bars_with_macro_asof)
    )
    assert set(shuffle_keys) == {"date"}


@pytest.mark.parametrize(
    "query",
    [ingest.normalize_bars, ingest.normalize_instruments, market.top_excess_returns],
)
def test_partial_window_limit_reduces_hot_keys_before_shuffle(plan_of, query):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(query)
    )


def repairs(spark, data_dir):
    gaps_df = quality.missing_trading_days(spark, data_dir)
    return select_bars_for_days(read_cached_records(spark, data_dir), gaps_df)


@pytest.mark.parametrize(
    "query",
    [
        ingest.bars_from_resultsets,
        ingest.instrument_profile,
        loads.rows_after_high_water,
        quality.bar_corrections_audit,
        repairs,
    ],
)
def test_joins_do_not_shuffle_raw_feed_before_partial_deduplication(plan_of, query):
    limit_to_scan = re.search(
        r"WindowGroupLimit.*Partial(?s:.*?)FileScan", plan_of(query)
    )
    assert "Exchange" not in limit_to_scan[0]


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(market.annual_excess_return)
    assert "EqualTo(code,sh.000300)" in plan
    assert (
        "struct<code:string,date:date,adj_close:double>" in plan
        and "volume" not in plan
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(8_000).withColumn(
        "key", F.greatest(F.col("id") - 7_990, F.lit(0))
    )
    lookup_df = spark.range(5).toDF("key")
    settings = NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, settings):
        joined_df = lookup_join(
            skewed_df, lookup_df, ["key"], spread_by="id", how="left"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 1_500


def test_correlation_is_partitioned_by_industry_and_tile(plan_of):
    tile_plan = plan_of(models.return_correlation_peers).partition(
        "FlatMapGroupsInPandas"
    )[2]
    shuffle_keys = re.search(r"hashpartitioning\(([^)]*)", tile_plan)[1]
    assert re.findall(r"(\w+)#", shuffle_keys) == ["industry", "low", "high"]


def test_staged_files_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    shared_dir = new_scratch_path(spark, "any").rpartition("/")[0].removeprefix("file:")
    with staging_scope():
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
    unscoped_file = materialize(spark.range(3)).inputFiles()[0]
    assert shared_dir in scoped_file and shared_dir in unscoped_file
    assert [
        Files(spark, file).exists(file) for file in (scoped_file, unscoped_file)
    ] == [False, True]


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "any")
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///c/"}
    )
    assert new_scratch_path(configured_session, "any").startswith("hdfs:///c/any-")
