"""Append, upsert and replace operations for plain Parquet, which does not support MERGE.

Large tables are partitioned by period and by a hash bucket of the first key column, so partitions
stay small as either dimension grows. An append writes only the new rows. An upsert also rewrites
just the folders that contain a matching key; only bulk corrections are merged with entire
partitions. Every write commits atomically (see ``versions``), so a DataFrame from ``read`` is a
stable snapshot, even when it is itself the input to a write. A table supports only one writer at
a time.
"""

import re
from collections.abc import Container, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.errors import KeyViolationError
from quotemill.operators.joins import fits_broadcast
from quotemill.runtime import estimate_size_bytes, materialize, staging_scope
from quotemill.storage.versions import VersionLog

# Partition for files that may contain any key: those of an unpartitioned or newly imported table.
_UNPARTITIONED = "any"

# Enough for a market of a few thousand stocks. Aim for partitions of a few hundred megabytes.
DEFAULT_BUCKETS = 4

# For partitions up to this multiple of the batch size, a key lookup costs about as much as a merge.
_MERGE_RATIO = 4

PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class TableSpec:
    """The schema, primary key and partitioning of a table.

    ``period`` is a low-cardinality SQL expression over the key columns, such as the year. A table
    without one is unpartitioned.
    ``provenance`` lists optional columns that identify the input each row came from. They are
    stored alongside the schema columns and returned only on request.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    period: str | None = None
    provenance: StructType = field(default_factory=StructType)


class BatchId(NamedTuple):
    """Idempotency key for a batch of a stream or recurring load. Replays are not applied again."""

    source: str
    number: int


@dataclass
class _TableSnapshot:
    """Metadata for one table version.

    Tracks the folders of each partition and each source's last batch (number, version, row count).
    ``submitted`` lists the folders that contain the input rows of this version's write.
    """

    buckets: int = 1
    version: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    sources: dict[str, dict[str, int]] = field(default_factory=dict)
    replaced_in: int = 0
    submitted: list[str] | None = None

    def has(self, batch: BatchId | None) -> bool:
        last_batch = self.sources.get(batch.source) if batch else None
        return last_batch is not None and batch.number <= last_batch["batch"]


class Table:
    """A versioned Parquet table. ``buckets`` is ignored if the table already exists."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self._first_buckets = buckets
        self.spec = spec
        self._versions = VersionLog(spark, root)
        self.root = self._versions.root
        self._stored_schema = StructType(spec.schema.fields + spec.provenance.fields)

    def exists(self) -> bool:
        return self._versions.latest() > 0

    def create(self, start_from: str | None = None) -> None:
        """Create the table if it does not exist: empty, or cloned from a table or plain Parquet.

        The clone is shallow: it references the files at ``start_from`` and never modifies them.
        """
        if not self.exists():
            source = Table(
                self.spark, start_from or self.root, self.spec, self._first_buckets
            )
            source_folders = source._share() if start_from else {}
            self._publish(
                _TableSnapshot(source._state().buckets), source_folders, source_folders
            )

    def read(
        self, *, provenance: bool = False, before: BatchId | None = None
    ) -> DataFrame:
        """Read the current rows. With ``before``, a replayed batch sees its original snapshot."""
        return self._scan(
            _flatten_paths(self._state_before(before).folders), provenance
        )

    def read_version(self, version: int) -> DataFrame:
        return self._scan(
            _flatten_paths(self._state(version).folders), provenance=False
        )

    def read_near(
        self, keys_df: DataFrame, *, any_period: bool = False, provenance: bool = False
    ) -> DataFrame:
        """Read the partitions that may contain the keys, or their buckets with ``any_period``."""
        return self._scan(
            self._folders_near(keys_df, self._state(), any_period), provenance
        )

    def version(self, before: BatchId | None = None) -> int:
        """Return the version that ``read`` uses. Every write increments it by one."""
        return self._state_before(before).version

    def keys_written(self, from_version: int, to_version: int) -> DataFrame | None:
        """Return the keys submitted after ``from_version``, up to and including ``to_version``.

        Return None if they cannot be determined: ``from_version`` is not a valid earlier version,
        keys may have been deleted since, or a retention job has deleted files in use since then.
        """
        end_snapshot = self._state(to_version)
        if not end_snapshot.replaced_in <= from_version <= to_version:
            return None
        paths_per_version = [
            self._state(version).submitted
            for version in range(from_version + 1, to_version + 1)
        ]
        if None in paths_per_version:
            return None
        submitted = [path for paths in paths_per_version for path in paths]
        superseded = {
            *submitted,
            *_flatten_paths(self._state(from_version).folders),
        } - {*_flatten_paths(end_snapshot.folders)}
        if not all(
            self._versions.files.exists(self._versions.resolve(p)) for p in superseded
        ):
            return None
        return self._scan(submitted).select(*self.spec.key)

    def has(self, batch: BatchId) -> bool:
        return self._state().has(batch)

    def last_batch(self, source: str) -> tuple[int, int]:
        """Return the number and row count of the last batch from ``source``, or ``(-1, 0)``."""
        batch_info = self._state().sources.get(source)
        return (batch_info["batch"], batch_info["rows"]) if batch_info else (-1, 0)

    def last_source(self) -> str | None:
        """Return the source of the most recently committed batch."""
        sources = self._state().sources
        return max(sources, key=lambda source: sources[source]["version"], default=None)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> int:
        """Append rows and return their count. The caller must ensure that the keys are new."""
        snapshot = self._state()
        if snapshot.has(batch):
            return 0
        new_folders, row_count = self._write(df, snapshot)
        self._publish(
            snapshot,
            _merge_partition_folders([snapshot.folders, new_folders]),
            new_folders,
            row_count,
            [batch],
        )
        return row_count

    def replace(self, df: DataFrame, *batches: BatchId) -> int:
        """Overwrite the table and return the row count. ``batches`` are recorded, not checked."""
        snapshot = self._state()
        new_folders, row_count = self._write(df, snapshot)
        self._publish(
            replace(snapshot, replaced_in=snapshot.version + 1),
            new_folders,
            new_folders,
            row_count,
            batches,
        )
        return row_count

    def upsert(
        self,
        df: DataFrame,
        order: str | None = None,
        batch: BatchId | None = None,
        *,
        unique: bool = False,
    ) -> int:
        """Insert rows with new keys and overwrite every column of matching rows, even with nulls.

        ``df`` may contain duplicate keys only if ``order`` names an ordering column; the row with
        the highest value is kept. Set ``unique`` to skip deduplication if keys are known to be
        unique. Returns the number of rows submitted. Existing rows are not shuffled as long as the
        batch's keys are small enough for Spark to broadcast.
        """
        snapshot = self._state()
        key_cols = list(self.spec.key)
        if snapshot.has(batch):
            return 0
        if unique:
            new_folders, row_count = self._write(df, snapshot)
        else:
            deduped_df = self._last_per_key(df, order)
            new_folders, row_count = self._write(
                deduped_df, snapshot, "copies", may_repeat=order is not None
            )
        new_keys_df = self._scan(_flatten_paths(new_folders)).select(key_cols)
        candidate_paths = [
            path
            for part in {_UNPARTITIONED, *new_folders}
            for path in snapshot.folders.get(part, [])
        ]
        affected_paths = (
            self._folders_holding(new_keys_df, candidate_paths)
            if new_folders and candidate_paths
            else set()
        )
        retained_folders: PartitionFolders = {}
        if affected_paths:
            retained_df = self._scan(affected_paths).join(
                new_keys_df, key_cols, "left_anti"
            )
            has_unpartitioned = not affected_paths.isdisjoint(
                snapshot.folders.get(_UNPARTITIONED, [])
            )
            retained_folders, _ = self._write(
                retained_df, snapshot, gather=has_unpartitioned
            )
        folders = _merge_partition_folders(
            [snapshot.folders, retained_folders, new_folders], without=affected_paths
        )
        self._publish(snapshot, folders, new_folders, row_count, [batch])
        return row_count

    def upsert_newest(self, df: DataFrame) -> None:
        """Upsert rows that may arrive out of order, keeping the highest provenance per key.

        An existing row without provenance is replaced by any incoming row. Only key and provenance
        columns are read for the comparison, and a batch with no newer rows rewrites nothing. A
        batch that is too large to broadcast and not much smaller than its partitions is instead
        merged with them in full, as each join would reshuffle both it and the existing rows.
        """
        snapshot = self._state()
        key_cols = list(self.spec.key)
        provenance_cols = self.spec.provenance.names
        rank = F.struct(*provenance_cols)
        stored_rank = F.col("held")
        with staging_scope():
            incoming_df = materialize(df)
            candidate_paths = self._folders_near(incoming_df, snapshot)
            stored_df = self._scan(candidate_paths)
            is_bulk = estimate_size_bytes(
                stored_df
            ) <= _MERGE_RATIO * estimate_size_bytes(incoming_df)
            if self.spec.period and is_bulk and not fits_broadcast(incoming_df):
                retained_folders, new_folders = self._write_merged(
                    stored_df, incoming_df, snapshot
                )
                affected_paths = set(candidate_paths) if new_folders else set()
                folders = _merge_partition_folders(
                    [snapshot.folders, retained_folders, new_folders],
                    without=affected_paths,
                )
                self._publish(snapshot, folders, new_folders)
                return
            with_provenance_df = stored_df.dropna(subset=provenance_cols)
            matched_df = with_provenance_df.select(*key_cols, rank.alias("held")).join(
                incoming_df, key_cols, "left_semi"
            )
            self.upsert(
                incoming_df.join(matched_df, key_cols, "left").filter(
                    stored_rank.isNull() | (rank > stored_rank)
                )
            )

    def compact(self, buckets: int | None = None) -> None:
        """Compact small files into larger ones, optionally changing the number of ``buckets``."""
        snapshot = self._state()
        snapshot.buckets = buckets or snapshot.buckets
        partition_cols = [self._part(snapshot)] if self.spec.period else []
        df = self.read(provenance=True).repartitionByRange(
            *partition_cols, *self.spec.key
        )
        self._publish(
            snapshot, self._write(df, snapshot, gather=False)[0], submitted={}
        )

    def superseded_folders(self) -> list[str]:
        """Return the data folders that are no longer referenced, for a retention job to delete."""
        active_folders = {
            folder.partition("/part=")[0]
            for folder in _flatten_paths(self._state().folders)
        }
        return [
            self._versions.resolve(f)
            for f in self._versions.folders()
            if f not in active_folders
        ]

    def _share(self) -> PartitionFolders:
        """Return the absolute data paths of the table or plain Parquet dataset at this root."""
        if not self.exists():
            return {_UNPARTITIONED: [self._versions.root]}
        folders = self._state().folders
        return {
            part: [*map(self._versions.resolve, paths)]
            for part, paths in folders.items()
        }

    def _state(self, version: int | None = None) -> _TableSnapshot:
        version = self._versions.latest() if version is None else version
        if not version:
            return _TableSnapshot(self._first_buckets)
        manifest = self._versions.load(version)
        return _TableSnapshot(
            **{name: value for name, value in manifest.items() if name != "schema"}
        )

    def _state_before(self, batch: BatchId | None) -> _TableSnapshot:
        snapshot = self._state()
        if snapshot.has(batch):
            return self._state(snapshot.sources[batch.source]["version"] - 1)
        return snapshot

    def _publish(
        self,
        base_snapshot: _TableSnapshot,
        folders: PartitionFolders,
        submitted: PartitionFolders,
        row_count: int = 0,
        batches: Iterable[BatchId | None] = (),
    ) -> None:
        snapshot = replace(
            base_snapshot, version=base_snapshot.version + 1, folders=folders
        )
        snapshot.submitted = _flatten_paths(submitted)
        snapshot.sources = base_snapshot.sources | {
            batch.source: {
                "batch": batch.number,
                "version": snapshot.version,
                "rows": row_count,
            }
            for batch in filter(None, batches)
        }
        schema_string = self.spec.schema.simpleString()
        self._versions.publish(
            snapshot.version, {**asdict(snapshot), "schema": schema_string}
        )

    def _bucket(self, snapshot: _TableSnapshot) -> Column:
        return F.pmod(F.xxhash64(self.spec.key[0]), F.lit(snapshot.buckets))

    def _part(self, snapshot: _TableSnapshot) -> Column:
        """Return a row's partition name: its period, followed by its bucket if nonzero."""
        return F.concat_ws(
            "_", F.expr(self.spec.period), F.nullifzero(self._bucket(snapshot))
        )

    def _last_per_key(self, df: DataFrame, order: str | None) -> DataFrame:
        """Deduplicate by key, recording each key's input row count in ``copies``."""
        key_cols = self.spec.key
        value_cols = [
            c
            for c in self._stored_schema.names
            if c in df.columns and c not in key_cols
        ]
        return df.groupBy(*key_cols).agg(
            F.count("*").alias("copies"),
            *(
                (F.max_by(c, order) if order else F.first(c)).alias(c)
                for c in value_cols
            ),
        )

    def _folders_near(
        self, keys_df: DataFrame, snapshot: _TableSnapshot, any_period: bool = False
    ) -> list[str]:
        folders = snapshot.folders
        if folders.keys() - {_UNPARTITIONED}:
            pruning_col = self._bucket(snapshot) if any_period else self._part(snapshot)
            pruning_values = {
                _UNPARTITIONED,
                *(
                    str(name)
                    for (name,) in keys_df.select(pruning_col).distinct().collect()
                ),
            }
            folders = {
                part: paths
                for part, paths in folders.items()
                if (_get_partition_bucket(part) if any_period else part)
                in pruning_values
            }
        return _flatten_paths(folders)

    def _folders_holding(self, keys_df: DataFrame, folders: list[str]) -> set[str]:
        """Return the ``folders`` that contain any key in ``keys_df``. Only key columns are read."""
        directory = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias(
            "directory"
        )
        matched_df = (
            self._scan(folders)
            .select("*", directory)
            .join(keys_df, keys_df.columns, "left_semi")
        )
        directories = matched_df.select("directory").distinct().collect()
        matched_dirs = {
            _strip_scheme_and_host(unquote(name)) for (name,) in directories
        }
        enclosing_dirs = {
            parent for path in matched_dirs for parent in (path, *path.parents)
        }
        folder_paths = {
            folder: _strip_scheme_and_host(self._versions.resolve(folder))
            for folder in folders
        }
        # An imported Parquet path may be either a directory tree or a single file.
        return {
            folder
            for folder, path in folder_paths.items()
            if path in enclosing_dirs or path.parent in matched_dirs
        }

    def _scan(self, folders: Iterable[str], provenance: bool = True) -> DataFrame:
        schema = self._stored_schema if provenance else self.spec.schema
        paths = list(map(self._versions.resolve, folders))
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        # limit(0) tells the optimizer that the relation is empty, so it is pruned from the plan.
        return self.spark.createDataFrame([], schema).limit(0)

    def _require_columns(self, df: DataFrame) -> None:
        missing = [name for name in self.spec.schema.names if name not in df.columns]
        if missing:
            raise ValueError(
                f"The batch for {self.spec.name} lacks the columns {missing}."
            )

    def _write_merged(
        self, stored_df: DataFrame, incoming_df: DataFrame, snapshot: _TableSnapshot
    ) -> tuple[PartitionFolders, PartitionFolders]:
        """Merge stored and incoming rows, and return the folders of the retained and upserted rows.

        No folders are returned if no incoming row is upserted. A single range shuffle on partition
        and key co-locates rows with the same key, determines the file layout and spreads large
        partitions across many tasks.
        """
        self._require_columns(incoming_df)
        key_cols = self.spec.key
        provenance_cols = self.spec.provenance.names
        is_new = F.col("is_new")
        combined_df = (
            stored_df.withColumn("is_new", F.lit(False))
            .unionByName(
                incoming_df.to(self._stored_schema).withColumn("is_new", F.lit(True))
            )
            .withColumn("part", self._part(snapshot))
            .repartitionByRange("part", *key_cols)
        )
        lacks_provenance = ~is_new & F.expr(
            " OR ".join(f"{name} IS NULL" for name in provenance_cols)
        )
        priority_window = (
            Window.partitionBy("part", *key_cols)
            .orderBy(lacks_provenance, *map(F.desc, provenance_cols), is_new)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running_counts = {"copies": F.count_if(is_new), "place": F.row_number()}
        ranked_df = combined_df.withColumns(
            {name: expr.over(priority_window) for name, expr in running_counts.items()}
        )
        # Keep a row unless a row from the other side (stored or incoming) ranks ahead of it.
        merged_df = ranked_df.filter(
            F.col("copies") == F.when(is_new, F.col("place")).otherwise(0)
        )
        folders, _ = self._write(
            merged_df,
            snapshot,
            "copies",
            may_repeat=False,
            gather=False,
            apart_by=["is_new"],
        )
        return self._subfolders(folders, "is_new=false"), self._subfolders(
            folders, "is_new=true"
        )

    def _subfolders(self, folders: PartitionFolders, name: str) -> PartitionFolders:
        exists = self._versions.files.exists
        resolve = self._versions.resolve
        subfolders = {part: f"{path}/{name}" for part, (path,) in folders.items()}
        return {
            part: [path] for part, path in subfolders.items() if exists(resolve(path))
        }

    def _write(
        self,
        df: DataFrame,
        snapshot: _TableSnapshot,
        count_expr: str = "1",
        may_repeat: bool = True,
        gather: bool = True,
        apart_by: Sequence[str] = (),
    ) -> tuple[PartitionFolders, int]:
        """Write rows without committing them. Count them and validate their keys in the same pass.

        ``count_expr`` is a SQL expression for the number of input rows that each row represents.
        ``gather`` rebalances by partition first; otherwise each task writes a file per partition it
        holds. The ``apart_by`` columns split partitions into subfolders and are not stored as data.
        """
        spec, observation = self.spec, Observation()
        self._require_columns(df)
        violation_expr = " OR ".join(f"{name} IS NULL" for name in spec.key)
        if not may_repeat:
            violation_expr += f" OR {count_expr} > 1"
        if gather and spec.period:
            df = df.withColumn("part", self._part(snapshot)).hint("rebalance", "part")
        df = df.observe(
            observation, F.sum(F.expr(count_expr)), F.count_if(F.expr(violation_expr))
        )
        provenance_fields = [
            column for column in spec.provenance if column.name in df.columns
        ]
        output_fields = (
            spec.schema.fields
            + provenance_fields
            + [df.schema[name] for name in apart_by]
        )
        new_folders = self._write_sorted(
            df.to(StructType(output_fields)), snapshot, apart_by
        )
        row_count, violation_count = observation.get.values()
        if violation_count:
            raise KeyViolationError(
                f"The batch for {spec.name} has {violation_count} null or repeated keys."
            )
        return (new_folders, row_count) if row_count else ({}, 0)

    def _write_sorted(
        self, df: DataFrame, snapshot: _TableSnapshot, apart_by: Sequence[str]
    ) -> PartitionFolders:
        folder = self._versions.fresh_folder()
        path = self._versions.resolve(folder)
        if not self.spec.period:
            df.sortWithinPartitions(*self.spec.key).write.parquet(path)
            return {_UNPARTITIONED: [folder]}
        output_df = df.withColumn("part", self._part(snapshot))
        partition_cols = ["part", *apart_by]
        output_df.sortWithinPartitions(
            *partition_cols, *self.spec.key
        ).write.partitionBy(partition_cols).parquet(path)
        partition_dirs = [
            name
            for name in self._versions.files.names_in(path)
            if name.startswith("part=")
        ]
        return {
            name.removeprefix("part="): [f"{folder}/{name}"] for name in partition_dirs
        }


def _flatten_paths(folders: PartitionFolders) -> list[str]:
    return [path for paths in folders.values() for path in paths]


def _get_partition_bucket(part: str) -> str:
    return part if part == _UNPARTITIONED else part.partition("_")[2] or "0"


def _strip_scheme_and_host(location: str) -> PurePosixPath:
    """Strip the URI scheme and host, which Spark and Hadoop format differently."""
    return PurePosixPath(re.sub(r"^[\w+.-]+:(//[^/]*)?", "", location))


def _merge_partition_folders(
    folder_maps: Iterable[PartitionFolders], without: Container[str] = ()
) -> PartitionFolders:
    merged: PartitionFolders = {}
    for folders in folder_maps:
        for part, paths in folders.items():
            merged.setdefault(part, []).extend(
                path for path in paths if path not in without
            )
    return {part: paths for part, paths in merged.items() if paths}
