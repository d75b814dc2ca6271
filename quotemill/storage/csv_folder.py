"""CSV caches, reports and exports for consumers outside Spark."""

import json
import re
from collections.abc import Mapping
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.errors import InputError
from quotemill.runtime import run_concurrently
from quotemill.storage.files import Files, TemporaryFolder
from quotemill.storage.versions import VersionLog

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". The reader can distinguish them only
# if nullValue is a sentinel that never occurs in the data.
_CSV_READ_OPTIONS = {"multiLine": True, "nullValue": "\0null"}

_SCHEMA_FILE = "_schema.json"


class CsvFolder:
    """A versioned set of named CSV datasets that is replaced atomically.

    Readers see the previous version until every dataset in the new one is fully written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = VersionLog(spark, root)

    @classmethod
    def found_in(cls, spark: SparkSession, folder: str) -> list[Self]:
        """Find published CSV folders at ``folder`` and in its immediate subfolders."""
        fs = Files(spark, folder)
        log_dirs = fs.matching(f"{folder}/versions") + fs.matching(
            f"{folder}/*/versions"
        )
        return [cls(spark, log_dir.removesuffix("/versions")) for log_dir in log_dirs]

    def exists(self) -> bool:
        return self._versions.latest() > 0

    def publish(self, datasets: Mapping[str, DataFrame]) -> dict[str, int]:
        """Write each dataset as a folder of UTF-8 part files with headers; return the row counts.

        Reading the part files in file name order preserves the order of a sorted DataFrame.
        """
        version = self._versions.latest() + 1
        folder = self._versions.fresh_folder()
        row_counts = _write_datasets(
            self.spark, datasets, self._versions.resolve(folder)
        )
        schemas = {name: df.schema.jsonValue() for name, df in datasets.items()}
        self._versions.publish(version, {"folder": folder, "schemas": schemas})
        return row_counts

    def location(self) -> str:
        """Return the current version's folder, which has one subfolder per dataset."""
        return self._versions.resolve(self._current()["folder"])

    def superseded_folders(self) -> list[str]:
        """Return the folders left by earlier versions and incomplete writes."""
        current_folder = self._current()["folder"] if self.exists() else None
        return [
            self._versions.resolve(f)
            for f in self._versions.folders()
            if f != current_folder
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a dataset using the schema it was written with."""
        manifest = self._current()
        folder = self._versions.resolve(manifest["folder"])
        return _read_csv(self.spark, f"{folder}/{name}", manifest["schemas"][name])

    def _current(self) -> dict:
        version = self._versions.latest()
        if not version:
            raise InputError(f"Nothing has been published in {self._versions.root}.")
        return self._versions.load(version)


class FixedCsvFolder:
    """Named CSV datasets at ``<root>/<name>``, for consumers that need stable paths.

    All datasets are fully staged before any file is replaced, so a failed computation changes
    nothing. Files are then replaced one at a time, so a concurrent reader may see a mix of old and
    new data. No path is deleted: part files that a smaller dataset does not need are truncated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = Files(spark, root)
        self._root = self._files.absolute(root)

    def publish(self, datasets: Mapping[str, DataFrame]) -> dict[str, int]:
        """Publish like ``CsvFolder.publish``, but keep existing datasets with other names."""
        staging = TemporaryFolder(self.spark, self._root)
        try:
            row_counts = _write_datasets(self.spark, datasets, staging.location)
            for name, df in datasets.items():
                self._put_in_place(
                    f"{staging.location}/{name}", f"{self._root}/{name}", df.schema
                )
        finally:
            staging.remove()
        return row_counts

    def location(self) -> str:
        return self._root

    def read(self, name: str) -> DataFrame:
        folder = f"{self._root}/{name}"
        if not self._files.exists(f"{folder}/{_SCHEMA_FILE}"):
            raise InputError(f"Nothing has been published as {folder}.")
        schema = json.loads(self._files.read_text(f"{folder}/{_SCHEMA_FILE}"))
        return _read_csv(self.spark, folder, schema)

    def _put_in_place(
        self, staging_dir: str, target_dir: str, schema: StructType
    ) -> None:
        staged_parts = (
            name
            for name in self._files.names_in(staging_dir)
            if name.startswith("part-")
        )
        source_by_target = {
            f"part-{index:05d}.csv": name for index, name in enumerate(staged_parts)
        }
        existing_parts = filter(
            re.compile(r"part-\d+\.csv").fullmatch, self._files.names_in(target_dir)
        )
        file_contents = {
            name: "" for name in existing_parts if name not in source_by_target
        }
        file_contents[_SCHEMA_FILE] = schema.json()
        for name, text in file_contents.items():
            self._files.create_text(staging_dir, name, text)
            source_by_target[name] = name
        for name, source in source_by_target.items():
            self._files.replace_content(
                f"{target_dir}/{name}", f"{staging_dir}/{source}"
            )


CsvTarget = CsvFolder | FixedCsvFolder


def _read_csv(spark: SparkSession, folder: str, schema: dict) -> DataFrame:
    reader = spark.read.schema(StructType.fromJson(schema))
    return reader.options(**_CSV_OPTIONS, **_CSV_READ_OPTIONS).csv(folder)


def _write_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], root: str
) -> dict[str, int]:
    write_tasks = (
        partial(_write, df, f"{root}/{name}") for name, df in datasets.items()
    )
    return dict(zip(datasets, run_concurrently(spark, *write_tasks)))


def _write(rows: DataFrame, folder: str) -> int:
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.options(
        **_CSV_OPTIONS
    ).csv(folder)
    return observation.get["rows"]
