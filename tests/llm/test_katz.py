"""Tests for the Katz backoff model against a dictionary-based reference implementation of the paper."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from lendflow.llm.katz import (
    KatzSettings,
    compute_good_turing_discounts,
    score_documents,
    train_and_score,
    train_katz,
)
from lendflow.llm.reports import language_model_scores
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    run_reference_sql,
    words_of,
)

START = "<start >"
END = "<end >"
UNKNOWN = "<never seen>"


class ReferenceKatz:
    """Unoptimized Katz backoff model that computes every sum explicitly."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for history, word in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.followers[history[start:]][word] += 1
        self.n = Counter(
            (len(h), c) for h, counts in self.followers.items() for c in counts.values()
        )

    def events(self, text):
        tokens = (START, *words_of(text), END)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def discounted(self, history_length, r):
        n = [self.n[history_length, count] for count in range(7)]
        if r > 5 or not n[r + 1] or 6 * n[6] >= n[1]:
            return r
        ratio = ((r + 1) * n[r + 1] / n[r] / r - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return r * ratio if 0 < ratio < 1 else r

    def probability(self, history, word):
        counts = self.followers.get(history)
        if not counts:
            return self.probability(history[1:], word)
        discounted_counts = {
            w: self.discounted(len(history), count) for w, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        if word in counts:
            return discounted_counts[word] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not history:
            return backoff_mass / len(counts)
        lower_order_unseen_mass = 1 - sum(
            self.probability(history[1:], w) for w in counts
        )
        return (
            backoff_mass / lower_order_unseen_mass * self.probability(history[1:], word)
        )

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def generate_corpus(seed, n_texts):
    rng = Random(seed)
    return [generate_text(rng, rng.randint(0, 30), 300) for _ in range(n_texts)]


def test_reference_probabilities_sum_to_one_for_any_history():
    reference = ReferenceKatz([*generate_corpus(1, 40), *["always this"] * 9], 3)
    vocabulary = [*reference.followers[()], *[UNKNOWN] * len(reference.followers[()])]
    for history in [
        (),
        (START,),
        ("lo",),
        ("lo", "lo"),
        ("always", "this"),
        (UNKNOWN, "mi"),
    ]:
        assert sum(
            reference.probability(history, w) for w in vocabulary
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(("order", "fan_out"), [(1, 100), (3, 3), (4, 100)])
def test_sharded_scores_match_reference_across_orders_and_fan_outs(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr("lendflow.llm.packed.FAN_OUT", fan_out)
    train_texts = [*generate_corpus(1, 150), *EDGE_CASE_TEXTS, *["always this"] * 9]
    eval_texts = [
        *train_texts[::3],
        *generate_corpus(2, 30),
        *EDGE_CASE_TEXTS,
        "always that",
        "always this too",
    ]
    eval_texts += ["lo mi nu", "qq zz xx"]
    model = train_katz(
        create_documents_df(spark, train_texts), KatzSettings(order, part_size=200)
    )
    assert model.vocabulary.n_shards > 1
    actual = collect_by_doc_id(
        score_documents(create_documents_df(spark, eval_texts), model)
    )
    reference = ReferenceKatz(train_texts, order)
    for doc_id, text in enumerate(eval_texts):
        assert actual[doc_id]["score"] == pytest.approx(reference.score(text), abs=1e-8)
        assert actual[doc_id]["n_tokens"] == len(words_of(text)) + 1
    assert actual[len(eval_texts) - 1]["score"] < actual[len(eval_texts) - 2]["score"]


def test_train_and_score_matches_reference_trained_without_held_out_texts(spark):
    train_texts = [*generate_corpus(1, 150), *EDGE_CASE_TEXTS, *["always this"] * 9]
    texts = [
        *train_texts,
        *generate_corpus(2, 30),
        *EDGE_CASE_TEXTS,
        "always that",
        "qq zz xx",
        "qq always this",
    ]
    is_held_out = F.col("doc_id") >= len(train_texts)
    _, scores_df = train_and_score(
        create_documents_df(spark, texts), is_held_out, KatzSettings(part_size=2000)
    )
    actual = collect_by_doc_id(scores_df)
    reference = ReferenceKatz(train_texts, 3)
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["score"] == pytest.approx(reference.score(text), abs=1e-8)


def test_multi_pass_scoring_preserves_duplicate_rows_and_null_ids(spark, monkeypatch):
    monkeypatch.setattr("lendflow.llm.katz.BLOCKS_PER_CORE", 1)
    train_texts = generate_corpus(3, 60)
    model = train_katz(
        create_documents_df(spark, train_texts), KatzSettings(2, part_size=20, passes=2)
    )
    n_repeats = spark.sparkContext.defaultParallelism
    eval_docs = [(None, "lo mi"), *enumerate(generate_corpus(4, 10))] * n_repeats
    actual = rows(
        score_documents(create_documents_df(spark, eval_docs), model), "doc_id", "score"
    )
    assert Counter(doc_id for doc_id, _ in actual) == Counter(
        doc_id for doc_id, _ in eval_docs
    )
    expected = {
        doc_id: ReferenceKatz(train_texts, 2).score(text)
        for doc_id, text in set(eval_docs)
    }
    assert all(score == pytest.approx(expected[doc_id]) for doc_id, score in actual)


def test_discounts_sum_to_good_turing_unseen_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 44}
    discounts = compute_good_turing_discounts(count_of_counts, 5)
    assert sum(
        discounts[count] * n for count, n in count_of_counts.items()
    ) == pytest.approx(count_of_counts[1])
    assert not compute_good_turing_discounts({1: 5, 9: 2}, 5).any()


def test_model_trained_on_empty_corpus_has_no_known_words(spark):
    model = train_katz(create_documents_df(spark, []), KatzSettings(2))
    scores_df = score_documents(create_documents_df(spark, ["two words"]), model)
    assert rows(scores_df) == [(0, 3, 0, 0.0, 0.0)]
    assert rows(score_documents(create_documents_df(spark, []), model)) == []


def test_report_matches_reference_sql_and_beats_unigrams_on_held_out_texts(
    spark, sample
):
    actual = sorted(map(tuple, language_model_scores(spark, sample).collect()))
    expected = run_reference_sql(sample, "unigram_scores")
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])
    held_out_rows = [row for row in actual if row[1]]
    assert sum(row[6] for row in held_out_rows) > sum(row[5] for row in held_out_rows)


def test_ignores_extra_columns_with_conflicting_names(spark):
    df = create_documents_df(spark, ["a b a", "b c", None])
    conflicting_df = df.withColumns(
        {name: F.lit("x") for name in ("score", "part", "entries")}
    )
    model = train_katz(conflicting_df)
    assert rows(score_documents(conflicting_df, model)) == rows(
        score_documents(df, model)
    )
