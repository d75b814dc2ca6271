import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.measurements import MEASUREMENTS, compute_text_metrics
from quotemill.llm.quality_ledger import (
    BASE_POLICY,
    CURRENT_POLICY,
    Policy,
    Rule,
    apply_policy,
    build_ledger,
    compare_policies,
    evaluate_rules,
    build_rule_mask,
    rule_ablation,
)
from tests.llm.corpora import (
    assert_same_rows,
    documents,
    make_edge_case_corpus,
    make_random_text,
    split_words,
)


def expected_measurements(text):
    text, words = text or "", tuple(split_words(text))
    window_counts = Counter(words[start : start + 8] for start in range(len(words) - 7))
    repeat_starts = [
        start
        for start in range(len(words))
        if window_counts[words[start : start + 8]] > 1
    ]
    lines = [line for line in text.split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_upper": len(re.findall("[A-Z]", text)),
        "n_lower": len(re.findall("[a-z]", text)),
        "n_letter_words": sum(
            bool(re.search(r"[A-Za-z]|[^\0-\x7f]", word)) for word in words
        ),
        "longest_word": max((len(word.encode()) for word in words), default=0),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(8)}
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(split_words(line)[0][0] in "-*•" for line in lines),
        "n_ellipsis_lines": sum(
            split_words(line)[-1].endswith(("...", "…")) for line in lines
        ),
        "n_ended_lines": sum(split_words(line)[-1][-1] in '.!?"”»。' for line in lines),
    }


fragments = st.sampled_from(
    ["a ", "B", "\n", "\r\n", " ", "7", "#", "é", "• ", "...", "a b c d "]
)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=5))
def test_text_metrics_match_reference_implementation(texts):
    metrics = pa.table(compute_text_metrics(pa.array(texts))).to_pylist()
    assert metrics == [expected_measurements(text) for text in texts]


def test_persisted_ledger_includes_all_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_corpus()
    build_ledger(documents(spark, rows), location=str(tmp_path / "ledger"))
    ledger_df = spark.read.parquet(str(tmp_path / "ledger"))
    expected = [
        (doc_id, *expected_measurements(text).values()) for doc_id, text in rows
    ]
    assert_same_rows(ledger_df.select("doc_id", *MEASUREMENTS), expected)
    blank_doc_failures_df = (
        ledger_df.filter("n_words = 0").select("failures").distinct()
    )
    assert_same_rows(blank_doc_failures_df, [(build_rule_mask(["too_few_words"]),)])


@pytest.fixture(scope="module")
def ledger(spark):
    text = make_random_text(random.Random(1), 50)
    texts = {
        1: f"{text}.",
        2: f"{text.upper()}.",
        3: "LOUD BUT RATHER BRIEF.",
        4: f"- {text}.",
        5: f"- {text}...",
    }
    return build_ledger(documents(spark, texts.items()))


def test_policies_keep_different_documents_from_same_ledger(ledger):
    for policy, expected_ids in ((BASE_POLICY, [1, 2, 4, 5]), (CURRENT_POLICY, [1, 4])):
        assert_same_rows(
            apply_policy(ledger, policy).filter("kept").select("doc_id"),
            zip(expected_ids),
        )
    newly_rejected_mask = build_rule_mask(["shouting", "bullet_list", "trailing_off"])
    comparison_df = compare_policies(ledger, BASE_POLICY, CURRENT_POLICY)
    changed_df = comparison_df.filter("kept_before != kept_after")
    assert_same_rows(changed_df, [(True, False, 2, 101, newly_rejected_mask)])


def test_ablation_reports_marginal_impact_of_each_rule(ledger):
    ablation_df = rule_ablation(ledger).filter("n_failing > 0")
    assert_same_rows(
        ablation_df,
        [
            ("too_few_words", 1, 0, 0, build_rule_mask(["too_few_words", "shouting"])),
            ("shouting", 2, 1, 50, build_rule_mask(["shouting"])),
            ("bullet_list", 2, 1, 51, build_rule_mask(["bullet_list"])),
            (
                "trailing_off",
                1,
                1,
                51,
                build_rule_mask(["bullet_list", "trailing_off"]),
            ),
        ],
    )


def test_new_rule_is_evaluated_from_stored_metrics(ledger):
    rescored_df = evaluate_rules(ledger, [Rule(40, "long", "n_words > 50")])
    accepted_df = apply_policy(rescored_df, Policy(3, fatal=1 << 40)).filter("kept")
    assert_same_rows(
        accepted_df.select("doc_id", "policy_version"), [(1, 3), (2, 3), (3, 3)]
    )
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_rules(ledger, [Rule(1, "a", "true"), Rule(1, "b", "true")])


def test_filter_decisions_agree_with_quality_labels(spark, large_sample_dir):
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    decisions_df = queries.quality_verdicts(spark, large_sample_dir).join(
        labels_df, "doc_id"
    )
    by_label = decisions_df.filter("NOT base_failed").groupBy("quality")
    keep_rate_by_label = dict(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_empty_input_returns_empty_ledger(spark):
    ledger_df = build_ledger(documents(spark, []))
    assert (
        ledger_df.isEmpty()
        and rule_ablation(ledger_df).filter("n_failing > 0").isEmpty()
    )
