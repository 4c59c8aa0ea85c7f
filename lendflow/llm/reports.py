"""Reports that run each operator on a corpus folder and return a summary row per document or page.

Texts, token ids and spans are reduced to counts and digests, so that two runs are easy to compare.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm import personal_data, secret_scan
from lendflow.llm.boilerplate import remove_boilerplate
from lendflow.llm.bpe import decode_texts, encode_texts, load_tokenizer
from lendflow.llm.corpus import read_table
from lendflow.llm.decontamination import find_contaminated_documents
from lendflow.llm.divergence import compute_source_divergence
from lendflow.llm.katz import train_and_score
from lendflow.llm.near_duplicates import find_near_duplicates
from lendflow.llm.quality import evaluate_quality, learn_quality_rules
from lendflow.llm.repeats import remove_repeats
from lendflow.llm.resampling import rank_by_importance
from lendflow.llm.spans import describe, filter_spans_by_kind
from lendflow.llm.warc import build_archive_index, write_archives
from lendflow.scratch import create_scratch_folder

# Placeholder, because the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a Katz trigram model trained on an 80% split of the corpus."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model, scores = train_and_score(_read_texts(spark, folder), is_held_out)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.discounts.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    tokenizer = load_tokenizer(spark)
    encoded = encode_texts(_read_texts(spark, folder), tokenizer).drop("text")
    return decode_texts(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the highest coverage."""
    documents = _read_texts(spark, folder)
    contaminated = find_contaminated_documents(
        documents, read_table(spark, folder, "benchmark")
    )
    return (
        documents.select("doc_id")
        .join(contaminated, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            *contaminated.columns[1:],
        )
        .fillna(0, ["n_items", "coverage", "n_changed_slots"])
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect credentials in every document using fixed patterns and a tagger trained on a sample."""
    documents = _read_texts(spark, folder)
    findings = secret_scan.find_secrets(
        documents, secret_scan.train_secret_tagger(documents)
    )
    return _summarise_spans(findings, "secrets", secret_scan.BASE_KINDS)


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's text with the lines repeated within its source removed."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(documents)


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect personal data in every document using regexes and patterns learned from the corpus."""
    findings = personal_data.find_personal_data(_read_texts(spark, folder))
    return _summarise_spans(findings, "personal_data", personal_data.BASE_KINDS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 80% 5-word shingle similarity."""
    return find_near_duplicates(_read_texts(spark, folder))


def archived_pages(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the new folder ``out`` or a scratch folder, and return the index."""
    out = out or f"{create_scratch_folder(spark, 'archives')}/pages"
    write_archives(read_table(spark, folder, "pages"), out, UNKNOWN_CAPTURE_TIME)
    return build_archive_index(spark, out).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every document against the fixed rules and rules learned from labelled documents."""
    documents = _read_texts(spark, folder)
    rules = learn_quality_rules(documents, read_table(spark, folder, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_columns = "base_failed", "kept", "rejected_by"
    return evaluate_quality(documents, rules).select(
        "doc_id", *count_columns, *result_columns
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise every document after removing repeated substrings of at least 200 bytes."""
    n_removed = F.expr("aggregate(removed, 0L, (n, span) -> n + span.end - span.start)")
    return remove_repeats(_read_texts(spark, folder)).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from others in its language and its 200 most distinctive terms."""
    return compute_source_divergence(read_table(spark, folder, "documents"))


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's importance weight against the benchmark, and rank the sampled 25%."""
    target = read_table(spark, folder, "benchmark")
    return rank_by_importance(_read_texts(spark, folder), target).drop("checksum")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _summarise_spans(
    findings: DataFrame, spans_column: str, base_kinds: Sequence[str]
) -> DataFrame:
    counts = (
        F.size(filter_spans_by_kind(spans_column, [k])).cast("bigint").alias(f"n_{k}")
        for k in base_kinds
    )
    base_digest = F.sha2(
        describe(filter_spans_by_kind(spans_column, base_kinds)), 256
    ).alias("base_sha256")
    return findings.select(
        "doc_id", *counts, base_digest, describe(spans_column).alias("spans")
    )
