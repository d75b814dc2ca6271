"""Compare queries with their reference SQL on the sample and edge-case datasets."""

from importlib import import_module

import pytest

from quotemill.cli import QUERIES
from tests.helpers import NO_AUTOMATIC_BROADCAST, assert_matches_sql, session_settings

REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

# Queries whose execution plan depends on table size.
SIZE_DEPENDENT_QUERIES = [
    "backfill_missing_days",
    "bars_from_resultsets",
    "comovement_groups",
    "industry_annual_performance",
    "ingest_log",
    "instrument_profile",
    "pair_series",
    "rows_after_high_water",
]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_reference_sql_with_auto_broadcast_disabled(
    spark, awkward_dir, name
):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), awkward_dir, REFERENCE_SQL[name]
        )
