"""Atomic commits using a log of versioned manifests.

Overwriting a Parquet or CSV folder deletes the old data before the new data is durable. To avoid
that, Spark always writes to a new folder, and a small numbered JSON manifest then lists the active
folders. A job that fails before writing its manifest has no effect, and nothing is ever deleted.
"""

import json
import secrets
from bisect import bisect_left
from datetime import UTC, datetime
from string import ascii_lowercase
from typing import Any

from pyspark.sql import SparkSession

from quotemill.errors import ConcurrentWriteError
from quotemill.storage.files import Files


class VersionLog:
    """The commit log of the dataset under ``root``, with versions numbered from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.files = Files(spark, root)
        self.root = self.files.absolute(root)
        self._folder = f"{self.root}/versions"

    def fresh_folder(self) -> str:
        """Return a unique folder path, relative to the root so that the dataset can be moved.

        The write timestamp is the only part of the name that contains digits.
        """
        random_suffix = "".join(secrets.choice(ascii_lowercase) for _ in range(16))
        return f"data/{datetime.now(UTC):%Y%m%d-%H%M%S}-{random_suffix}"

    def folders(self) -> list[str]:
        """List all data folders, including uncommitted ones."""
        return [f"data/{name}" for name in self.files.names_in(f"{self.root}/data")]

    def resolve(self, folder: str) -> str:
        return f"{self.root}/{folder}" if folder.startswith("data/") else folder

    def latest(self) -> int:
        """Return the latest version, or 0 if there is none.

        Versions are contiguous, so a binary search finds it without listing the directory.
        """

        def is_missing(version: int) -> bool:
            return not self.files.exists(
                f"{self._folder}/{_version_file_name(version)}"
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def load(self, version: int) -> dict[str, Any]:
        return json.loads(
            self.files.read_text(f"{self._folder}/{_version_file_name(version)}")
        )

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        manifest_json = json.dumps(manifest, indent=1, sort_keys=True)
        if not self.files.create_text(
            self._folder, _version_file_name(version), manifest_json
        ):
            raise ConcurrentWriteError(
                f"Version {version} of {self.root} already exists."
            )


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"
