"""High-water marks: the latest stored date per code or series, so daily jobs avoid full scans.

Marks are derived from their source table. They record the table version they reflect and refresh
lazily on read, so writers need not maintain them and an interrupted job cannot corrupt them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.schemas import DATE, STRING, build_schema
from quotemill.storage.table import BatchId, Table, TableSpec

# Loads and quality checks read different table versions, so each has its own high-water marks.
LOAD_MARKS, CHECK_MARKS = "marks", "check_marks"


def get_marker_table(table: Table, name: str) -> Table:
    key = table.spec.key[0]
    spec = TableSpec(
        f"{table.spec.name}/{name}",
        build_schema(**{key: STRING}, date=DATE),
        key=(key,),
    )
    return Table(table.spark, f"{table.root}/{name}", spec)


def get_latest_dates(
    table: Table, version: int | None = None, name: str = LOAD_MARKS
) -> DataFrame:
    """Return the latest ``date`` per value of the first key column, now or as of ``version``."""
    marker_table = get_marker_table(table, name)
    source = table.spec.name
    synced_version, _ = marker_table.last_batch(source)
    target_version = table.version() if version is None else version
    if synced_version != target_version:
        added_df = table.keys_written(synced_version, target_version)
        dates_df = (
            table.read_version(target_version)
            if added_df is None
            else added_df.unionByName(marker_table.read())
        )
        latest_df = dates_df.groupBy(*marker_table.spec.key).agg(
            F.max("date").alias("date")
        )
        marker_table.replace(latest_df, BatchId(source, target_version))
    return marker_table.read()
