"""Tests for text statistics, quality rule learning and quality filtering."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql import functions as F

from lendflow.llm.corpus import read_table
from lendflow.llm.decision_list import Condition, Rule, first_match, learn_rules
from lendflow.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
    with_statistics,
)
from lendflow.llm.reports import quality_verdicts
from lendflow.sources.literals import literal_table
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    run_reference_sql,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def distinct_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_learns_short_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(1)
    x, y, z = features = rng.random((3, 6000))
    true_labels = (x > 0.6) & (y <= 0.3) | (z > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_rules(
        dict(zip("xyz", features[:, :4000], strict=True)), noisy_labels[:4000]
    )
    assert 2 <= len(rules) <= 5 and all(len(rule.conditions) <= 4 for rule in rules)

    holdout_df = literal_table(
        spark, features.T[4000:].tolist(), "x double, y double, z double"
    )
    matched_rule = first_match(rules, {name: F.col(name) for name in "xyz"})
    predicted = [
        row[0] is not None for row in holdout_df.select(matched_rule).collect()
    ]
    assert np.mean(predicted == true_labels[4000:]) > 0.98


def test_learns_no_rules_from_single_class_random_labels_or_constant_feature():
    rng = np.random.default_rng(2)
    features = {"x": rng.random(2000)}
    assert learn_rules(features, np.ones(2000, bool)) == []
    assert learn_rules(features, np.zeros(2000, bool)) == []
    assert learn_rules(features, rng.random(2000) < 0.1) == []
    assert learn_rules({"x": np.ones(10)}, np.arange(10) < 5) == []


def test_first_match_returns_first_matching_rule(spark):
    rules = [Rule((Condition("id", True, n),), 1, 1) for n in (1, 0)]
    result_df = spark.range(3).select("id", first_match(rules, {"id": F.col("id")}))
    assert rows(result_df) == [(0, None), (1, "id > 0"), (2, "id > 1")]


def test_statistics_match_hand_computed_values(spark):
    repeated_phrase = distinct_words(100, 109)
    texts = [
        "é😀 <b>\n\n \né😀 <b>\né😀 <b> \n\né😀 <b>",
        "a " * 9,
        "a " * 8,
        f"{repeated_phrase} {distinct_words(10, 52)} {repeated_phrase}",
        f"{repeated_phrase} {distinct_words(10, 51)} {repeated_phrase}",
        distinct_words(10, 30),
        distinct_words(10, 29),
        None,
    ]
    actual = collect_by_doc_id(
        evaluate_quality(create_documents_df(spark, texts, 1), [])
    )
    assert [
        tuple(actual[n][name] for name in METRIC_COLUMNS) for n in range(len(texts))
    ] == [
        (8, 20, 8, 2, 0, True),
        (9, 9, 0, 0, 9, True),
        (8, 8, 0, 0, 0, True),
        (60, 198, 0, 0, 18, False),
        (59, 195, 0, 0, 18, True),
        (20, 60, 0, 0, 0, False),
        (19, 57, 0, 0, 0, True),
        (0, 0, 0, 0, 0, True),
    ]


def test_chunked_statistics_match_python_reference(spark, monkeypatch):
    for module in ("words", "quality"):
        monkeypatch.setattr(f"lendflow.llm.{module}.CHUNK_BYTES", 50)
    rng, fragments = Random(4), ["a", "a ", "a ", "É\t", "\n", "#\n", " \n", "\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=900)) for _ in range(20)),
    ]

    def reference_statistics(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
        n_dup_lines = len(lines) - len(set(lines))
        return (
            len(words),
            len("".join(words)),
            len(set(words)),
            n_dup_lines,
            len(repeated_positions),
        )

    columns = (
        "n_words",
        "word_chars",
        "n_distinct_words",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = rows(
        with_statistics(create_documents_df(spark, texts)), "doc_id", *columns
    )
    assert actual == [
        (doc_id, *reference_statistics(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_case_rows_labels_and_column_name_collisions(spark):
    rng = Random(3)
    good_texts = [generate_text(rng, 50) for _ in range(30)]
    uppercase_texts = [generate_text(rng, 50).upper() for _ in range(15)]
    documents = [
        *enumerate([*good_texts, *uppercase_texts, *EDGE_CASE_TEXTS]),
        (0, good_texts[0]),
        (None, good_texts[1]),
    ]
    df = create_documents_df(spark, documents).withColumns(
        {"kept": F.lit("mine"), "n_words": F.lit(-1)}
    )
    label_rows = [
        *((n, int(n < 30)) for n in range(10, 40)),
        (1, None),
        (None, 0),
        (999, 0),
        (10, 1),
    ]
    labels_df = literal_table(spark, label_rows, "doc_id bigint, quality int")
    rules = learn_quality_rules(df, labels_df)
    assert list(map(str, rules)) == ["capital_share > 0.5"]
    assert rows(drop_low_quality(df, rules)) == rows(
        df.filter(F.col("text").isin(good_texts))
    )
    assert learn_quality_rules(df, labels_df.limit(0)) == []
    assert learn_quality_rules(df.limit(0), labels_df) == []
    assert evaluate_quality(df.limit(0), rules).collect() == []


def test_rules_generalize_to_held_out_documents(spark, sample):
    documents_df, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(documents_df, labels_df.filter("doc_id % 2 = 0"))
    evaluated_df = evaluate_quality(documents_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates_df = (
        evaluated_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    (_, bad_keep_rate), (_, good_keep_rate) = rows(keep_rates_df)
    assert bad_keep_rate < 0.3 and good_keep_rate > 0.98


def test_report_matches_reference_sql(spark, sample):
    actual = rows(quality_verdicts(spark, sample), "doc_id", *METRIC_COLUMNS, "kept")
    assert [row[:-1] for row in actual] == run_reference_sql(sample, "text_statistics")
    assert not any(base_failed and kept for *_, base_failed, kept in actual)
