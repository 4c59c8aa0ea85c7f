"""Quality filtering with two fixed rules and a decision list learned from labelled documents."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lendflow.llm.arrays import row_change_mask, hash_windows
from lendflow.llm.batches import with_computed_columns
from lendflow.llm.corpus import (
    WHITE_SPACE,
    first_by_hash,
    restore_input_columns,
    sample_by_id,
    sanitize_text,
    alias_input_columns,
)
from lendflow.llm.decision_list import Rule, first_match, learn_rules
from lendflow.llm.words import CHUNK_BYTES, iter_word_chunks

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Byte values counted by each statistic. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
COUNTED_BYTES = {
    "word_chars": bytes({*range(0x80), *range(0xC0, 0x100)} - {*WHITE_SPACE.encode()}),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_punctuation": b".,;:!?",
}
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE))
_NON_BLANK_LINE_PATTERN = re.compile(rb"(?m)^[^\S\n]*+\S.*+")
STATISTIC_COLUMNS = [
    *COUNTED_BYTES,
    *(
        "n_words",
        "n_distinct_words",
        "n_top_word",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
    ),
]


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add ``STATISTIC_COLUMNS`` computed over the full ``text``. All are 0 for null or blank text.

    Lines are split on ``\\n`` and blank ones are ignored; ``n_dup_lines`` counts duplicates of an
    earlier line. ``n_top_word`` is the count of the most frequent word, and ``n_repeat_words`` is
    the number of words covered by a repeated 8-gram. Words and lines are compared case-sensitively
    by 64-bit hash. Long texts are tokenized in chunks, using about 24 bytes of memory per word.
    """
    result_ddl = ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS)
    return with_computed_columns(
        documents, sanitize_text(), _compute_batch_statistics, result_ddl
    )


def features() -> dict[str, Column]:
    """Return the features available to rules, by name, as expressions over ``STATISTIC_COLUMNS``."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "top_word_share": ratio("n_top_word", "n_words"),
        "punctuation_per_word": ratio("n_punctuation", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "word_count": F.col("n_words").cast("double"),
    }


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, sample_size: int = 50_000
) -> list[Rule]:
    """Learn rules that reject the documents whose ``quality`` in ``labels`` is 0.

    Uses at most ``sample_size`` labelled documents, sampled by a hash of ``doc_id``. Null labels,
    labels with no matching document and documents that already fail the fixed rules are ignored.
    Returns an empty list unless both classes are present.
    """
    labelled = (
        labels.filter(F.col("quality").isNotNull())
        .select("doc_id", (F.col("quality") == 0).alias("bad"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample = F.broadcast(sample_by_id(labelled, sample_size))
    sample_stats = with_statistics(
        documents.select("doc_id", "text").join(sample, "doc_id")
    )
    feature_columns = [column.alias(name) for name, column in features().items()]
    examples = sample_stats.filter(~_fails_fixed_rules()).select(
        "doc_id", "bad", *feature_columns
    )
    table = first_by_hash(examples, sample_size).toArrow()
    feature_values = {name: table[name].to_numpy() for name in features()}
    return learn_rules(feature_values, table["bad"].to_numpy().astype(bool))


def evaluate_quality(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``STATISTIC_COLUMNS``, ``base_failed``, ``rejected_by`` and ``kept`` to every row.

    ``base_failed`` is true for text with under 20 words (including null or empty text) or over 30%
    of its words in repeated 8-grams. ``rejected_by`` is the first matching learned rule, if any.
    ``kept`` is true if both checks pass. Rows, including duplicates, are evaluated independently
    with no shuffle. Existing columns of the same name are replaced; empty input returns no rows.
    """
    check_columns = {
        "base_failed": _fails_fixed_rules(),
        "rejected_by": first_match(rules, features()),
    }
    passes_checks = ~F.col("base_failed") & F.col("rejected_by").isNull()
    return (
        with_statistics(documents)
        .withColumns(check_columns)
        .withColumn("kept", passes_checks)
    )


def drop_low_quality(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return rows that pass ``evaluate_quality``, with only the input columns, even on name clashes."""
    aliased, original_names = alias_input_columns(documents, text=F.col("text"))
    text_alias = next(
        alias for alias, name in original_names.items() if name.lower() == "text"
    )
    filtered = evaluate_quality(aliased.drop(text_alias), rules).filter("kept")
    return restore_input_columns(
        filtered.withColumnRenamed("text", text_alias), original_names
    )


def _fails_fixed_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _compute_batch_statistics(texts: pa.Array) -> list[list[int]]:
    batch_stats = [_compute_text_statistics(text.as_buffer()) for text in texts]
    return [[stats[name] for stats in batch_stats] for name in STATISTIC_COLUMNS]


def _compute_text_statistics(text: pa.Buffer) -> dict[str, int]:
    byte_counts = sum(
        np.bincount(chunk, minlength=256)
        for chunk in _split_chunks(np.frombuffer(text, "u1"))
    )
    stats = {
        name: byte_counts[np.frombuffer(byte_values, "u1")].sum()
        for name, byte_values in COUNTED_BYTES.items()
    }

    view = memoryview(text)
    line_hashes = _hash_values(
        view[slice(*line.span())] for line in _NON_BLANK_LINE_PATTERN.finditer(view)
    )
    stats |= {
        "n_lines": len(line_hashes),
        "n_dup_lines": len(line_hashes) - row_change_mask(np.sort(line_hashes)).sum(),
    }

    word_hashes = np.concatenate(
        [*map(_hash_values, iter_word_chunks(text.to_pybytes(), _WHITESPACE_TO_SPACE))]
    )
    stats |= {"n_words": len(word_hashes), **_word_frequency_stats(word_hashes)}
    ngram_hashes = hash_windows(word_hashes, REPEAT_WINDOW)
    del word_hashes
    return stats | {"n_repeat_words": _count_repeated_words(ngram_hashes)}


def _split_chunks(values: np.ndarray) -> list[np.ndarray]:
    return [
        values[start : start + CHUNK_BYTES]
        for start in range(0, len(values) + 1, CHUNK_BYTES)
    ]


def _hash_values(parts: Iterable) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, parts), np.uint64)


def _word_frequency_stats(word_hashes: np.ndarray) -> dict[str, int]:
    bounds = np.flatnonzero(np.append(row_change_mask(np.sort(word_hashes)), True))
    return {
        "n_distinct_words": len(bounds) - 1,
        "n_top_word": np.diff(bounds).max(initial=0),
    }


def _count_repeated_words(ngram_hashes: np.ndarray) -> int:
    repeated = np.sort(ngram_hashes)
    repeated = repeated[~row_change_mask(repeated)]
    if not len(repeated):
        return 0
    repeat_masks = [
        repeated.take(repeated.searchsorted(chunk), mode="clip") == chunk
        for chunk in _split_chunks(ngram_hashes)
    ]
    return np.count_nonzero(
        np.convolve(np.concatenate(repeat_masks), np.ones(REPEAT_WINDOW, bool))
    )
