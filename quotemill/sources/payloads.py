"""Parse macro data service responses: ``{"observations": [{"date": .., "value": ..}]}``.

Each payload is accepted or rejected as a whole. An invalid date rejects it, because the rest of
the body cannot be trusted. An invalid value is only treated as a missing observation.
"""

import logging
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quotemill.defaults import MACRO_START
from quotemill.errors import InputError
from quotemill.functions.parsing import prevent_pushdown, parse_iso_date, parse_number
from quotemill.runtime import spread, materialize
from quotemill.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from quotemill.storage.table import Table, TableSpec

logger = logging.getLogger(__name__)

OK, EMPTY = "ok", "empty"
MALFORMED = "malformed"
NO_OBSERVATIONS = "no_observations"
BAD_DATE = "bad_date"
REJECTED_STATUSES = (MALFORMED, NO_OBSERVATIONS, BAD_DATE)

# Randomized so that it cannot collide with a field in any payload.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"

PAYLOAD_QUARANTINE = TableSpec(
    "payload_quarantine",
    build_schema(
        payload_id=LONG,
        series_id=STRING,
        fetched_at=TIMESTAMP,
        status=STRING,
        payload=STRING,
    ),
    key=("payload_id",),
)
PAYLOAD_INDEX = TableSpec(
    "payload_index",
    build_schema(payload_id=LONG, series_id=STRING, last_seen=DATE),
    key=("payload_id",),
)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's ``status`` and, unless it is rejected, its typed ``observations``.

    The raw body is retained only for rejected payloads. A valid body is parsed once; an invalid
    one may be parsed again to classify the error.
    """
    body = F.col("payload")
    parsed_body = _parse_observations(
        body, "array<struct<date: string, value: string>>"
    )
    typed_entries = F.transform(
        parsed_body["observations"],
        lambda entry: F.struct(
            parse_iso_date(entry["date"]).alias("date"),
            parse_number(entry["value"]).alias("value"),
        ),
    )
    parsed = payloads.withColumn("observations", prevent_pushdown(typed_entries))

    raw_entries = _parse_observations(body, "array<string>")["observations"]
    error_status = (
        F.when(_parse_observations(body, "string").isNull(), MALFORMED)
        .when(raw_entries.isNull(), NO_OBSERVATIONS)
        .otherwise(BAD_DATE)
    )
    status = (
        F.when(F.col("observations").isNull(), error_status)
        .when(F.array_size("observations") == 0, EMPTY)
        .when(F.exists("observations", lambda entry: entry["date"].isNull()), BAD_DATE)
        .otherwise(OK)
    )
    return parsed.withColumn("status", status).withColumns(
        {
            "payload": F.when(_is_rejected(), body),
            "observations": F.when(~_is_rejected(), F.col("observations")),
        }
    )


def validate_payloads(
    payloads: DataFrame, quarantine: Table | None = None
) -> DataFrame:
    """Parse and materialize payloads, and log an error if any are rejected.

    If a ``quarantine`` table is given, rejected payloads not already in it are appended with their
    body and status.
    """
    observer = Observation()
    status_counts = (
        F.count_if(F.col("status") == status).alias(status)
        for status in REJECTED_STATUSES
    )
    max_rejected_id = F.max(F.when(_is_rejected(), F.col("payload_id"))).alias("newest")
    parsed = materialize(
        parse_payloads(spread(payloads)).observe(
            observer, *status_counts, max_rejected_id
        )
    )
    metrics = observer.get
    if metrics["newest"] is not None:
        counts_by_status = {
            status: metrics[status] for status in REJECTED_STATUSES if metrics[status]
        }
        logger.error(
            "Skipped macro payloads: %s; the newest is %d.",
            counts_by_status,
            metrics["newest"],
        )
        if quarantine:
            rejected = parsed.filter(_is_rejected()).dropDuplicates(["payload_id"])
            quarantine.append(
                rejected.join(quarantine.read(), "payload_id", "left_anti")
            )
    return parsed


def summarize_payloads(parsed: DataFrame) -> DataFrame:
    """Return one row per payload with its status, observation count and missing value count."""
    missing_entries = F.filter("observations", lambda entry: entry["value"].isNull())
    return parsed.select(
        "payload_id",
        "series_id",
        "status",
        F.array_size("observations").cast("bigint").alias("n_observations"),
        F.array_size(missing_entries).cast("bigint").alias("n_missing"),
    ).distinct()


def build_payload_index(parsed: DataFrame) -> DataFrame:
    """Return one row per payload with its latest observation date (null if empty or rejected)."""
    last_seen = F.array_max("observations.date").alias("last_seen")
    return parsed.select("payload_id", "series_id", last_seen).distinct()


def observations(
    parsed: DataFrame, start: date | None = MACRO_START, end: date | None = None
) -> DataFrame:
    """Explode payloads into one row per observation dated from ``start`` to ``end``, inclusive.

    ``entry_no`` is the 1-based position within the payload. A payload delivered twice produces
    duplicate rows, which do not affect the monthly values.
    """
    entries = parsed.select(
        "*", F.posexplode("observations").alias("offset", "entry")
    ).select(
        "payload_id",
        (F.col("offset") + 1).alias("entry_no"),
        "series_id",
        "entry.*",
        "fetched_at",
    )
    if start:
        entries = entries.filter(F.col("date") >= start)
    if end:
        entries = entries.filter(F.col("date") <= end)
    return entries


def require_observations(
    parsed: DataFrame, start: date | None = MACRO_START, end: date | None = None
) -> DataFrame:
    """Return ``observations``, raising ``InputError`` if there are none.

    Intended for full builds, where an empty result indicates a failed download.
    """
    entries = observations(parsed, start, end)
    if entries.isEmpty():
        raise InputError("No macro series has any observation.")
    return entries


def _is_rejected() -> Column:
    return F.col("status").isin(*REJECTED_STATUSES)


def _parse_observations(text: Column, ddl_type: str) -> Column:
    """Parse ``text`` into a struct with an ``observations`` field of type ``ddl_type``.

    The result is null unless ``text`` is exactly one such JSON object. ``from_json`` ignores
    anything after the first value, so the text is wrapped in an array whose second and last element
    must be a sentinel. Trailing content either fails to parse or displaces the sentinel.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_FIELD}":['),
            text,
            F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
        ),
        f"{_SENTINEL_FIELD} array<struct<observations: {ddl_type}, {_SENTINEL_FIELD}: boolean>>, fault string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"},
    )

    def unwrap(parsed: Column) -> Column:
        elements = parsed[_SENTINEL_FIELD]
        is_valid = (
            parsed["fault"].isNull()
            & (F.array_size(elements) == 2)
            & F.get(elements, 1)[_SENTINEL_FIELD]
        )
        return F.when(is_valid, F.get(elements, 0))

    return F.transform(F.array(envelope), unwrap)[0]
