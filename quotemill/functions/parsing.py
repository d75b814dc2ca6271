"""Lenient parsing of string columns: invalid dates and numbers become null.

A plain cast accepts values such as ``12.5d``, ``NaN`` or ``2024-01``, so the format is validated
first. Each value is parsed independently, so the result never depends on row order.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_DELIMITED_DATE_PATTERN = r"^(?!0000)\d{4}([-/])\d\d?\1\d\d?\z"
_COMPACT_DATE_PATTERN = r"^(?!0000)(\d{4})(\d\d)(\d\d)\z"


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(number) <= sys.float_info.max), number
    )


def parse_date(text: Column) -> Column:
    """Parse a date in yyyy-M-d, yyyy/M/d or yyyyMMdd format, ignoring surrounding spaces."""
    trimmed = F.trim(text)
    normalised = F.when(
        trimmed.rlike(_DELIMITED_DATE_PATTERN),
        F.replace(trimmed, F.lit("/"), F.lit("-")),
    ).when(
        trimmed.rlike(_COMPACT_DATE_PATTERN),
        F.regexp_replace(trimmed, _COMPACT_DATE_PATTERN, "$1-$2-$3"),
    )
    return normalised.try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def prevent_pushdown(expression: Column) -> Column:
    """Wrap an expensive expression so that later filters do not re-evaluate it.

    Select the result as its own column; the value is unchanged. Predicate pushdown inlines a
    column's expression into every filter on it, unless a generator produced the column.
    """
    return F.explode(F.array(expression))


def is_non_empty(text: Column) -> Column:
    """Check that a string is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")
