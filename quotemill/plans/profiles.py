"""SCD Type 2 history of stock profiles. ``stock_info`` keeps only the latest version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.parsing import parse_date
from quotemill.runtime import staging_scope
from quotemill.schemas import DATE, INT, LONG, STRING, build_schema
from quotemill.sources.provider import ProviderFeed
from quotemill.storage.table import TableSpec
from quotemill.storage.warehouse import Warehouse

PROFILE_HISTORY = TableSpec(
    "profile_history",
    build_schema(
        code=STRING,
        version=INT,
        name=STRING,
        industry=STRING,
        list_date=DATE,
        from_run=LONG,
        to_run=LONG,
    ),
    key=("code", "version"),
)

# Columns updated by each lookup kind. A struct of nulls overwrites them with nulls, while a null
# struct leaves them unchanged.
_COLUMNS_BY_LOOKUP_KIND = {"basic": ("name", "list_date"), "industry": ("industry",)}


@staging_scope()
def extend_profile_history(feed: ProviderFeed, warehouse: Warehouse) -> int:
    """Add a version for each download run that changed a profile and return the upserted row count.

    A stock with no history is seeded from its ``stock_info`` row, if it has one. Only runs after
    the one that created its current version are applied, so reprocessing a run is idempotent, but
    each run must have landed completely.
    """
    history_table = warehouse.table(PROFILE_HISTORY)
    current_df = (
        history_table.read()
        .filter(F.col("to_run").isNull())
        .withColumn("is_stored", F.lit(True))
    )
    seed_df = warehouse.stock_info.read().join(current_df, "code", "left_anti")
    baseline_df = current_df.unionByName(
        seed_df.withColumn("version", F.lit(1)), allowMissingColumns=True
    )
    lookup_structs = (
        F.struct(*columns).alias(kind)
        for kind, columns in _COLUMNS_BY_LOOKUP_KIND.items()
    )
    initial_events_df = baseline_df.select(
        "code", "from_run", "version", "is_stored", *lookup_structs
    )
    return history_table.upsert(
        _versions(
            initial_events_df.unionByName(
                _get_profile_updates_by_run(feed), allowMissingColumns=True
            )
        )
    )


def _get_profile_updates_by_run(feed: ProviderFeed) -> DataFrame:
    """Return one row per watchlist stock and run, with a struct of values for each lookup kind."""
    lookups_df = (
        feed.lookups()
        .filter(F.col("n_records") > 0)
        .withColumns(
            {"name": F.col("code_name"), "list_date": parse_date(F.col("ipoDate"))}
        )
    )
    lookup_structs = (
        F.max(F.when(F.col("kind") == kind, F.struct(*columns))).alias(kind)
        for kind, columns in _COLUMNS_BY_LOOKUP_KIND.items()
    )
    updates_df = lookups_df.groupBy("code", F.col("run_id").alias("from_run")).agg(
        *lookup_structs
    )
    return updates_df.join(feed.watchlist.select("code").distinct(), "code")


def _versions(events_df: DataFrame) -> DataFrame:
    """Return the new versions created by the events and the stored versions they expire."""
    run_window = Window.partitionBy("code").orderBy("from_run")

    def forward_fill(column: str) -> Column:
        return F.last(column, ignorenulls=True).over(run_window)

    state = F.struct(
        *(
            forward_fill(kind)[name].alias(name)
            for kind in _COLUMNS_BY_LOOKUP_KIND
            for name in _COLUMNS_BY_LOOKUP_KIND[kind]
        )
    )
    last_applied_run = F.max(F.when(F.col("is_stored"), F.col("from_run"))).over(
        Window.partitionBy("code")
    )
    version_number = (
        F.coalesce(forward_fill("version"), F.lit(1))
        + F.row_number().over(run_window)
        - 1
    )
    return (
        events_df.withColumn("applied", last_applied_run)
        .filter("is_stored OR applied IS NULL OR from_run > applied")
        .withColumn("state", state)
        .withColumn(
            "opens", ~F.col("state").eqNullSafe(F.lag("state").over(run_window))
        )
        .filter("opens")
        .withColumns(
            {"number": version_number, "to_run": F.lead("from_run").over(run_window)}
        )
        .filter("is_stored IS NULL OR to_run IS NOT NULL")
        .select(
            "code", "from_run", "to_run", F.col("number").alias("version"), "state.*"
        )
    )
