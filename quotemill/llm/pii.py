"""Detect and mask email addresses, IP addresses, card numbers and phone numbers.

Each text is searched in its original form, and again after ``deobfuscation`` has normalised
homoglyphs, spelled-out digits, "at" and "dot". Matches in the normalised text are mapped back, so
every span is a range of code points in the original text. This runs in one pass without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import document_id, document_text, repartition_if_small
from quotemill.llm.deobfuscation import normalise

PII_TYPES = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every numeric identifier lies within such a run, so the other patterns can skip prose.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().0-9+-]{6,}")

# Standard formats, which are recognised even when directly followed by another number.
_STRICT_CARD_PATTERN = re.compile(
    r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
)
_STRICT_PHONE_PATTERN = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}(?![0-9])")

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "plain": pa.bool_()}
)


class Span(NamedTuple):
    """A PII match. ``plain`` is true if it matches its type's base pattern in the original text."""

    kind: str
    start: int
    end: int
    plain: bool = True


def find_pii(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (see ``find_spans``). Null texts have no spans."""

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, plain: boolean>>")
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text.as_py()) for text in texts], pa.list_(_SPAN_TYPE)
        )

    texts_df = repartition_if_small(docs.select(document_id(), document_text()))
    return texts_df.select("doc_id", find_spans_udf("text").alias("spans"))


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a tag such as ``<EMAIL>``, keeping all rows.

    Null texts remain null.
    """

    @F.arrow_udf("string")
    def mask_udf(texts: pa.Array) -> pa.Array:
        texts_with_spans = (
            (text, find_spans(text)) for text in (text.as_py() for text in texts)
        )
        masked_texts = [
            mask(text, spans) if spans else None for text, spans in texts_with_spans
        ]
        return pa.array(masked_texts, pa.string())

    return docs.withColumn("text", F.coalesce(mask_udf(document_text()), "text"))


def find_spans(text: str) -> list[Span]:
    """Return all plain spans and any other distinct matches, sorted by start and then by type."""
    normalised = normalise(text)
    plain_spans = set(_find_matches(text))
    normalised_spans = set(_find_fallback_matches(normalised.text))
    if normalised.stages:
        normalised_spans.update(_find_matches(normalised.text))
    source_spans = {
        Span(span.kind, *normalised.source_span(span.start, span.end))
        for span in normalised_spans
    }
    spans = [
        *plain_spans,
        *(span._replace(plain=False) for span in source_spans - plain_spans),
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def mask(text: str, spans: Iterable[Span]) -> str:
    """Replace sorted spans with tags. Overlapping spans are merged under the first span's tag."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(n // 10 + n % 10 for n in doubled)
    ) % 10 == 0


def _find_matches(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type, skipping invalid ones."""
    yield from _find_emails(text)
    for run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern in (
            ("ip", _IP_PATTERN),
            ("card", _CARD_PATTERN),
            ("phone", _PHONE_PATTERN),
        ):
            matches = pattern.finditer(text, *run.span())
            yield from (
                Span(kind, *match.span())
                for match in matches
                if _is_valid(kind, match[0])
            )


def _find_fallback_matches(text: str) -> Iterator[Span]:
    """Find card and phone numbers inside matches invalidated by including an adjacent number."""
    patterns = (
        ("card", _CARD_PATTERN, _STRICT_CARD_PATTERN),
        ("phone", _PHONE_PATTERN, _STRICT_PHONE_PATTERN),
    )
    for run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, loose, strict in patterns:
            invalid = (
                m
                for m in loose.finditer(text, *run.span())
                if not _is_valid(kind, m[0])
            )
            matches = (
                match
                for outer in invalid
                for match in strict.finditer(text, *outer.span())
            )
            yield from (
                Span(kind, *match.span())
                for match in matches
                if _is_valid(kind, match[0])
            )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from each ``@``. A left-to-right scan is quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())
        min_start = domain.end() if has_local_part else domain.start() + 1


def _is_valid(kind: str, candidate: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") or "0" for octet in candidate.split("."))
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = re.sub("[^0-9]", "", candidate)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15
