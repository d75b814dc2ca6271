"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.pii import PII_TYPES, find_pii, find_spans, mask, mask_pii
from tests.llm.corpora import assert_same_rows, documents, make_edge_case_corpus

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = "a|b.c|@|@x.y|.|-| |+|+1|(|)|0|00|7|255|256|1.2.|4111|4111111111111111|é|\n|one| at |＠"


def is_valid(pii_type, candidate):
    digits = [int(c) for c in reversed(candidate) if c.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    if pii_type == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if pii_type == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def find_basic_pii_spans(text):
    matches = (
        (pii_type, match)
        for pii_type in PII_TYPES
        for match in re.finditer(PATTERNS[pii_type], text)
    )
    valid_spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS.split("|")), min_size=8, max_size=40).map(
        "".join
    )
)
def test_plain_spans_match_reference_regexes(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if span.plain] == find_basic_pii_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example [dot] org"),
        ("email", "jo(AT)example(.)org"),
        ("email", "jo dot doe at mail dot example dot org"),
        ("email", "jo.doe at example.org"),
        ("email", "jo @ example.org"),
        ("email", "jо​＠ехаmple．org"),
        ("ip", "one nine two dot 0 dot two dot one seven"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "four one one one " + "one " * 8 + "1111"),
        ("card", "４１１１ 𝟏𝟏𝟏𝟏 ١١١١–1111"),
        ("phone", "plus one (two zero two) five five five-zero, one, four, three"),
        ("phone", "+vier neun drei null eins zwei drei vier fünf sechs"),
    ],
)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguised):
    prefix = "😀 Ｓee­ two or three [dot] things: "
    text = f"{prefix}{disguised}; thanks"
    assert find_spans(text) == [(kind, len(prefix), len(prefix + disguised), False)]
    assert mask(text, find_spans(text)) == f"{prefix}<{kind.upper()}>; thanks"


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at noon. It is available at example.org, or at one of two shops.",
        "A polka dot dress, version 2.0, costs one plus 2 at most.",
        "Order 4111111111111112 went to 300.1.2.3 on 2024-01-05.",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(text) == []


def test_masks_adjacent_phone_and_card_numbers():
    text = "+1 (202) 555-0143 4111111111111111"
    assert mask(text, find_spans(text)) == "<PHONE> <CARD>"


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a@", "+1", " at a", "one "])
def test_adversarial_input_runs_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_find_and_mask_pii_preserve_rows_and_columns(spark):
    clean_rows = make_edge_case_corpus()
    docs_df = documents(
        spark, [*clean_rows, *[(None, "é jo@example.org, 192.0.2.1")] * 2]
    )
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    assert_same_rows(
        masked_df.select("doc_id", "text"),
        [*clean_rows, *[(None, "é <EMAIL>, <IP>")] * 2],
    )
    spans_per_doc = [list(map(tuple, row.spans)) for row in find_pii(docs_df).collect()]
    assert (
        sorted(spans_per_doc)
        == [[]] * len(clean_rows) + [[("email", 2, 16, True), ("ip", 18, 27, True)]] * 2
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert find_pii(docs_df).isEmpty() and mask_pii(docs_df).isEmpty()
