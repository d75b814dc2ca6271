"""Helpers for record sets: rows with a ``field_names`` header and ``records`` of string values.

Provider responses and CSV file chunks both use this layout, and in both the field order can vary
from row to row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def field_index(name: str) -> Column:
    """Return the zero-based index of the first field with exactly this name, or -1 if absent."""
    return (F.array_position("field_names", name) - 1).cast("int")


def cell(record: Column, name: str) -> Column:
    """Return a field's value, or null if the field is missing or the record is too short."""
    return F.get(record, field_index(name))


def has_fields(names: Sequence[str]) -> Column:
    """Return whether all the given fields are present, or null if the row has no header."""
    required_fields = F.array(*map(F.lit, names)).cast("array<string>")
    return F.array_size(F.array_except(required_fields, "field_names")) == 0


def explode_records(record_sets_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode record sets into one row per record.

    The result has the passthrough columns, a one-based ``record_no`` and a string column per name.
    """
    other_cols = [
        c for c in record_sets_df.columns if c not in ("field_names", "records")
    ]
    indexed_df = record_sets_df.select(
        *other_cols, "records", *(field_index(n).alias(n) for n in names)
    )
    exploded_df = indexed_df.select(
        *other_cols, *names, F.posexplode("records").alias("offset", "record")
    )
    return exploded_df.select(
        *other_cols,
        (F.col("offset") + 1).alias("record_no"),
        *(F.get("record", F.col(name)).alias(name) for name in names),
    )
