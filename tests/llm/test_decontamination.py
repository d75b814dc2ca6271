import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import decontamination
from quotemill.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from quotemill.llm.texts import fold_texts
from tests.helpers import make_df
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    make_edge_case_corpus,
    make_random_text,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", f" {text} ".lower())


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance from the pattern to any substring, using the full DP table."""
    text_chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[:-1] + (text_chars != char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def expected_leaks(texts, items, rule):
    leaks = {}
    for item_id, item in enumerate(normalize_text(item).strip() for item in items):
        size = min(len(item), rule.passage_length)
        starts = {*range(0, len(item) - size, rule.stride), len(item) - size}
        for row, text in enumerate(texts if size >= rule.min_length else []):
            edits = min(
                min_substring_edit_distance(
                    item[start : start + size], normalize_text(text)
                )
                for start in starts
            )
            if edits <= int(size * rule.error_rate + 1e-9):
                leaks[row, item_id] = edits
    return leaks


def mutate_text(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [50, 1 << 19])
@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(30, 7, 0.2, 12, q=3)])
def test_index_search_matches_brute_force_alignment(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(5)
    items = [make_random_text(rng, n) for n in (2, 9, 14, 22, 40)] + ["ab" * 30]
    texts = ["", "ab" * 100]
    for item in items * 8:
        leak = mutate_text(
            rng, item[rng.randrange(4) :], rng.randint(0, len(item) // 4)
        )
        texts.append(
            make_random_text(rng, rng.choice([0, 6]))
            + leak
            + make_random_text(rng, rng.choice([0, 6]))
        )

    index = PassageIndex(
        pa.record_batch({"item_id": range(len(items)), "text": items}), rule
    )
    actual_leaks = {}
    for batch in index.search(fold_texts(pa.array(texts))):
        for row, item_id, edits, _, _ in (
            match.values() for match in batch.to_pylist()
        ):
            actual_leaks[row, item_id] = min(
                edits, actual_leaks.get((row, item_id), edits)
            )
    assert actual_leaks == expected_leaks(texts, items, rule)
    assert 15 < len(actual_leaks) < len(texts) * 2


@pytest.mark.parametrize("index_chars", [200, 10_000])
def test_flags_and_drops_only_contaminated_rows_in_edge_case_corpus(spark, index_chars):
    rng = random.Random(9)
    first_item = make_random_text(rng, 45)
    second_item = make_random_text(rng, 50)
    contaminated_rows = [
        (9001, f"Héllo — «{first_item}» and more"),
        (9002, first_item.upper().replace("SS", "ß").replace(" ", ",\n  ")),
        (9003, f"{make_random_text(rng, 30_000)} {mutate_text(rng, second_item, 12)}"),
        (None, second_item[60:190]),
        *[(9004, f"{first_item} {second_item}")] * 2,
    ]
    clean_rows = [*make_edge_case_corpus(), (9001, first_item[:55])]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    items = [
        (1, first_item),
        (1, first_item),
        (None, second_item),
        (3, None),
        (4, ""),
        (5, "a"),
    ]
    leaks_df = find_leaks(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, items), index_chars=index_chars
    )

    flags_df = flag_contaminated(docs_df, leaks_df)
    assert flags_df.count() == len(clean_rows + contaminated_rows)
    assert_same_rows(
        flags_df.filter("contaminated").select("doc_id", "n_items"),
        [(9001, 1), (9002, 1), (9003, 1), (None, 1), (9004, 2), (9004, 2)],
    )
    exact_match = flags_df.filter("contaminated AND doc_id = 9001").first()
    assert (
        exact_match.edits,
        contaminated_rows[0][1][exact_match.start : exact_match.end],
    ) == (0, first_item)
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_empty_documents_or_benchmark_returns_no_leaks(spark):
    rows = [(1, make_random_text(random.Random(1), 40))]
    assert find_leaks(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, [])
    ).isEmpty()
    assert find_leaks(
        documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, rows)
    ).isEmpty()


def test_match_rule_rejects_error_rate_too_high_for_qgram_filter():
    with pytest.raises(ValueError, match="no q-gram"):
        MatchRule(error_rate=0.2)
