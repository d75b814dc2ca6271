"""Warehouse tables: three data tables, the update log and the latest data quality findings."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.dates import utc_day
from quotemill.schemas import DATE, INT, LONG, build_schema
from quotemill.storage.files import Files
from quotemill.storage.table import DEFAULT_BUCKETS, BatchId, Table, TableSpec

MACRO_DATA = TableSpec(
    "macro_data",
    schemas.MACRO_DATA,
    key=("series_id", "date"),
    period="year(date) div 10 * 10",
    provenance=build_schema(observed_on=DATE, payload_id=LONG, entry_no=INT),
)
STOCK_PRICE = TableSpec(
    "stock_price",
    schemas.STOCK_PRICE,
    key=schemas.BAR_KEY,
    period="year(date)",
    provenance=build_schema(source_seq=LONG),
)
STOCK_INFO = TableSpec("stock_info", schemas.STOCK_INFO, key=("code",))
UPDATE_LOG = TableSpec("update_log", schemas.UPDATE_LOG, key=("id",))
DATA_QUALITY = TableSpec("data_quality", schemas.DATA_QUALITY, key=("id",))

TABLE_SPECS = {
    spec.name: spec
    for spec in (MACRO_DATA, STOCK_PRICE, STOCK_INFO, UPDATE_LOG, DATA_QUALITY)
}

RECOVERED_LOAD_NOTE = "incremental load, logged after a stop"


class LogEntry(NamedTuple):
    """Log entry for one table load. ``inserted_rows`` counts submitted rows, including updates."""

    table_name: str
    inserted_rows: int
    note: str


class Warehouse:
    """A set of tables stored under one root directory.

    The constructor does no file I/O; call ``create_tables`` to initialize storage. ``buckets`` is
    the number of hash buckets per period for newly created tables.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.macro_data = self.table(MACRO_DATA)
        self.stock_price = self.table(STOCK_PRICE)
        self.stock_info = self.table(STOCK_INFO)
        self.update_log = self.table(UPDATE_LOG)
        self.data_quality = self.table(DATA_QUALITY)
        self.tables = (
            self.macro_data,
            self.stock_price,
            self.stock_info,
            self.update_log,
            self.data_quality,
        )

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to any table in this warehouse, such as a quarantine or stream sink."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec, self.buckets)

    def create_tables(self) -> Self:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        for table in self.tables:
            table.create()
        return self

    def adopt(self, source_dir: str) -> Self:
        """Initialize missing tables by copying them from ``source_dir``, where available.

        ``source_dir`` is another warehouse or a directory with one ``<name>.parquet`` per table.
        """
        fs = Files(self.spark, source_dir)
        for table in self.tables:
            for path in (
                f"{source_dir}/{table.spec.name}",
                f"{source_dir}/{table.spec.name}.parquet",
            ):
                if fs.exists(path):
                    table.create(start_from=path)
        return self

    def begin_load(self, table: Table) -> BatchId:
        """Return the batch ID for writing and logging the next incremental load of ``table``.

        If the previous load was interrupted between writing its data and logging it, backfill the
        missing log entry so that the log accounts for every stored row.
        """
        source = f"loads of {table.spec.name}"
        last_written, row_count = table.last_batch(source)
        last_logged, _ = self.update_log.last_batch(source)
        if row_count and last_logged < last_written:
            self.log(
                [LogEntry(table.spec.name, row_count, RECOVERED_LOAD_NOTE)],
                BatchId(source, last_written),
            )
        return BatchId(source, max(last_written, last_logged) + 1)

    def log(self, entries: Sequence[LogEntry], batch: BatchId | None = None) -> None:
        """Append log entries in order, with the current timestamp and auto-incremented IDs."""
        if not entries:
            return
        entry_structs = (F.struct(*map(F.lit, entry)) for entry in entries)
        log_df = (
            self.update_log.read()
            .agg(F.coalesce(F.max("id"), F.lit(0)).alias("last_id"))
            .select(
                "last_id",
                F.posexplode(F.array(*entry_structs)).alias("offset", "entry"),
            )
            .select(
                F.col("last_id") + F.col("offset") + 1, F.current_timestamp(), "entry.*"
            )
        )
        self.update_log.append(log_df.toDF(*UPDATE_LOG.schema.names), batch)

    def amend_log(self, entry: LogEntry) -> None:
        """Update the row count of the latest log row matching the entry's table name and note."""
        matches_entry = (F.col("table_name") == entry.table_name) & (
            F.col("note") == entry.note
        )
        latest_df = (
            self.update_log.read().filter(matches_entry).orderBy(F.desc("id")).limit(1)
        )
        self.update_log.upsert(
            latest_df.withColumn("inserted_rows", F.lit(entry.inserted_rows))
        )

    def create_views(self) -> Self:
        """Register each table's current snapshot as a temp view with the table's name."""
        for table in self.tables:
            table.read().createOrReplaceTempView(table.spec.name)
        return self

    def sizes(self) -> DataFrame:
        """Return the current row count, declared column count and latest date of each table."""
        date_columns = {
            "stock_info": F.col("list_date"),
            "update_log": utc_day("run_time"),
        }
        table_stats = (
            table.read().agg(
                F.lit(table.spec.name).alias("table_name"),
                F.count("*").alias("n_rows"),
                F.lit(len(table.spec.schema)).alias("n_columns"),
                F.max(date_columns.get(table.spec.name, "date")).alias("latest_date"),
            )
            for table in self.tables
        )
        return reduce(DataFrame.unionByName, table_stats)
