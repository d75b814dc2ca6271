"""Rule-based quality filtering that computes text metrics once and reuses them across policies.

The ledger stores each document's metrics and a bitmask of the rules it fails. A policy is a pair of
masks over those bits. Changing the policy, comparing two versions or running a rule ablation reads
the stored bitmask without rescanning the text. Most rules follow Rae et al., "Scaling Language
Models" (2021).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import document_id, document_text, stage, repartition_if_small
from quotemill.llm.measurements import MEASUREMENTS, compute_text_metrics
from quotemill.llm.texts import slice_batches


class Rule(NamedTuple):
    """A quality rule, where ``fails_if`` is a SQL predicate over the metric columns.

    Ledgers are persisted, so never reuse a ``bit``.
    """

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(3, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(4, "few_real_words", "100 * n_letter_words < 80 * n_words"),
    Rule(5, "shouting", "n_upper > n_lower"),
    Rule(6, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(7, "many_digits", "100 * n_digits > 30 * word_chars"),
    Rule(8, "one_word_dominates", "100 * top_word_count > 30 * n_words"),
    Rule(9, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(10, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(11, "unfinished_lines", "100 * n_ended_lines < 12 * n_lines"),
    Rule(12, "overlong_word", "longest_word > 1000"),
    Rule(13, "too_many_words", "n_words > 100000"),
)


def build_rule_mask(rule_names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum(1 << bit_by_name[name] for name in set(rule_names))


@dataclass(frozen=True)
class Policy:
    """Reject documents that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        minor_count = F.bit_count(failures.bitwiseAND(self.minor))
        return (failures.bitwiseAND(self.fatal) == 0) & (minor_count <= self.tolerated)


BASE_POLICY = Policy(1, fatal=build_rule_mask(["too_few_words", "repeated_phrases"]))
_FATAL_MASK = BASE_POLICY.fatal | build_rule_mask(
    [
        "repeated_lines",
        "many_symbols",
        "few_real_words",
        "shouting",
        "one_word_dominates",
    ]
)
CURRENT_POLICY = Policy(
    2,
    _FATAL_MASK,
    minor=build_rule_mask(rule.name for rule in RULES) & ~_FATAL_MASK,
    tolerated=1,
)


def build_ledger(
    docs: DataFrame, rules: Sequence[Rule] = RULES, location: str | None = None
) -> DataFrame:
    """Compute and persist ``doc_id``, the text metrics and the ``failures`` bitmask for each row.

    The ledger is written to ``location``, which must not exist yet, or staged if none is given. A
    null or empty text has 0 for every metric and fails only the ``too_few_words`` rule.
    """

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **compute_text_metrics(batch["text"])}
            )

    texts_df = repartition_if_small(docs.select(document_id(), document_text()))
    schema = ", ".join(f"{name} long" for name in ("doc_id", *MEASUREMENTS))
    ledger_df = evaluate_rules(texts_df.mapInArrow(compute_metrics, schema), rules)
    if location is None:
        return stage(ledger_df)
    ledger_df.write.parquet(location)
    return docs.sparkSession.read.parquet(location)


def evaluate_rules(metrics_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute ``failures`` from the metrics. Run this on a stored ledger to test rule changes."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62.")
    flags = (
        F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return metrics_df.withColumn("failures", sum(flags, F.lit(0).cast("long")))


def apply_policy(ledger_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and its ``policy_version`` to each ledger row."""
    policy_cols = {
        "kept": policy.keeps(F.col("failures")),
        "policy_version": F.lit(policy.version),
    }
    return ledger_df.withColumns(policy_cols)


def rule_ablation(
    ledger_df: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """For each ``rule``, count failing documents and the extra documents and words kept without it."""
    failures = F.col("failures")

    def build_rule_stats(rule: Rule) -> Column:
        fails_rule = failures.bitwiseAND(1 << rule.bit) != 0
        is_regained = ~policy.keeps(failures) & policy.keeps(
            failures.bitwiseAND(~(1 << rule.bit))
        )
        return F.struct(
            F.lit(rule.name).alias("rule"),
            _sum_if("n_documents", fails_rule).alias("n_failing"),
            _sum_if("n_documents", is_regained).alias("n_regained"),
            _sum_if("n_words", is_regained).alias("words_regained"),
            F.bit_and(F.when(fails_rule, failures)).alias("always_failed_too"),
        )

    stats_df = _aggregate_by_failures(ledger_df).agg(
        F.array(*map(build_rule_stats, rules)).alias("effects")
    )
    return stats_df.select(F.inline("effects"))


def compare_policies(
    ledger_df: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Aggregate document counts, word counts and failures by ``kept_before`` and ``kept_after``."""
    failures = F.col("failures")
    group_cols = (
        old_policy.keeps(failures).alias("kept_before"),
        new_policy.keeps(failures).alias("kept_after"),
    )
    totals = (F.sum(name).alias(name) for name in ("n_documents", "n_words"))
    grouped = _aggregate_by_failures(ledger_df).groupBy(*group_cols)
    return grouped.agg(*totals, F.bit_or(failures).alias("failures"))


def _aggregate_by_failures(ledger_df: DataFrame) -> DataFrame:
    agg_exprs = (F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words"))
    return ledger_df.groupBy("failures").agg(*agg_exprs)


def _sum_if(column: str, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
