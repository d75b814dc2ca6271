"""Paths of the raw inputs, and their batch and streaming readers."""

from dataclasses import dataclass, fields
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotemill.errors import InputError
from quotemill.schemas import SCHEMAS_BY_NAME
from quotemill.storage.files import Files


@dataclass(frozen=True)
class Inputs:
    """The Parquet file or folder of each input, or ``None`` if it is not configured.

    ``cache_folder`` holds CSV cache bundles. If set, it replaces ``raw_bars`` and ``raw_profiles``.
    """

    watchlist: str | None = None
    raw_bars: str | None = None
    raw_profiles: str | None = None
    macro_payloads: str | None = None
    provider_responses: str | None = None
    cache_folder: str | None = None

    @classmethod
    def in_folder(cls, folder: str, **overrides: str | None) -> Self:
        """Set each Parquet input path to ``<folder>/<name>.parquet``, unless it is overridden."""
        names = (field.name for field in fields(cls) if field.name in SCHEMAS_BY_NAME)
        return cls(**{name: f"{folder}/{name}.parquet" for name in names} | overrides)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read an input, selecting columns by name. Fail fast if it or a column is missing."""
        path = getattr(self, name)
        if path is None:
            raise InputError(f"No location is configured for {name}.")
        if not Files(spark, path).matching(path):
            raise InputError(f"There is no {name} at {path}.")
        try:
            df = spark.read.parquet(path)
        except AnalysisException as error:
            raise InputError(f"Cannot read {name} at {path}.") from error
        missing = [
            column for column in SCHEMAS_BY_NAME[name].names if column not in df.columns
        ]
        if missing:
            raise InputError(f"{name} at {path} lacks the columns {missing}.")
        return df.select(*SCHEMAS_BY_NAME[name].names)


def read_landing_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS_BY_NAME[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
