"""Entry points ``(spark, data_dir) -> DataFrame`` for each corpus operator, with default settings.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables, each stored
as ``<name>.parquet``. The results are compact reports with checksums in place of texts and token
ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import (
    decontamination,
    interpolation,
    packing,
    pii,
    quality_ledger,
    recompression,
    simhash,
    suffix_dedup,
    tokens,
    toxicity,
    warc,
)
from quotemill.runtime import new_temp_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model, holding out one third of the labels for evaluation."""
    return toxicity.train_model(docs, labels.filter(~_in_fold(1, of=3)))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into chunks that fit in a training sequence.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokens.tokenize_and_chunk(docs, path, packing.SEQUENCE_TOKENS, EOS_TOKEN_ID)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a trigram model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    scores_df = interpolation.score_documents(docs, train=~_in_fold(0, of=10))
    metric_cols = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores_df.select(
        "doc_id", (~F.col("trained")).alias("held_out"), *metric_cols
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report each one's closest match."""
    docs = read_table(spark, data_dir, "documents")
    leaks_df = decontamination.find_leaks(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, leaks_df)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_documents(docs, model).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def seen_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings that occur in an earlier document and summarise the remaining text."""
    return suffix_dedup.remove_seen_strings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks_df = tokenize_documents(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives in scratch space and read them back."""
    archive_dir = new_temp_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, with_payloads=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word sequences that repeat in the corpus and summarise the remaining text."""
    deduped_df = recompression.remove_repeated_windows(
        read_table(spark, data_dir, "documents")
    )
    normalised_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a checksum of each text's plain PII matches, along with all its spans."""
    pii_df = pii.find_pii(read_table(spark, data_dir, "documents"))
    plain_spans = F.filter("spans", lambda span: span["plain"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(plain_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return pii_df.select(
        "doc_id",
        *map(count_spans, pii.PII_TYPES),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and its results under the base and current policies."""
    ledger_df = quality_ledger.build_ledger(read_table(spark, data_dir, "documents"))
    return quality_ledger.apply_policy(ledger_df).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~quality_ledger.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of the id, so that other tools can reproduce the split.

    A null id belongs to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
