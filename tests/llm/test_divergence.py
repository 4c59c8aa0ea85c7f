"""Tests for the source divergence audit against Python and SQL reference implementations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from lendflow.llm import divergence, words
from lendflow.llm.divergence import compute_source_divergence
from lendflow.llm.reports import source_audit
from lendflow.sources.literals import literal_table
from tests.comparing import rows
from tests.llm.corpus import (
    LOWER_A_TO_Z,
    EDGE_CASE_TEXTS,
    generate_text,
    run_reference_sql,
)


def create_corpus_df(spark, triples):
    return literal_table(
        spark, triples, "lang string, source string, text string"
    ).coalesce(3)


def reference_audit(triples, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in triples:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER_A_TO_Z)
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_distribution(counter, vocabulary):
        total = sum(counter[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counter[term] + 1) // total for term in vocabulary}

    def chi_square_terms(p, q):
        return {term: (p[term] - q[term]) ** 2 // q[term] for term in p}

    def rank_descending(values):
        sorted_items = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [(item, values[item], rank) for rank, item in enumerate(sorted_items, 1)]

    results = []
    for lang, sources in term_counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= 3]
        q = smoothed_distribution(sum(sources.values(), Counter()), vocabulary)
        distributions = {
            source: smoothed_distribution(counter, vocabulary)
            for source, counter in sources.items()
        }
        for source, p in distributions.items():
            pairs = {
                s: sum(chi_square_terms(p, distributions[s]).values())
                for s in distributions
                if s != source
            }
            terms = {
                t: score
                for t, score in chi_square_terms(p, q).items()
                if sources[source][t] and p[t] > q[t]
            }
            results += [(lang, source, "pair", *row) for row in rank_descending(pairs)]
            results += [
                (lang, source, "term", *row)
                for row in rank_descending(terms)[:top_terms]
            ]
    return sorted(results)


@pytest.fixture(scope="module")
def triples():
    rng = Random(1)
    sources = [
        None,
        "",
        "é",
        "😀",
        "￮",
        *(f"site{n}" for n in range(6)),
        *["large"] * 6,
    ]
    random_texts = (
        generate_text(rng, rng.randrange(40), 300).title() for _ in range(300)
    )
    return [
        *(
            (rng.choice(["en", "de"]), rng.choice(sources), text)
            for text in random_texts
        ),
        *((None, source, text) for source in "abc" for text in EDGE_CASE_TEXTS),
        *[
            ("ties", "one", "😀 ￮ b a é A1a_b"),
            ("ties", "two", "c"),
            ("ties", "none", "42"),
        ]
        * 3,
        ("no terms", "one", "rare"),
        ("no terms", "two", None),
        *[("alone", "only", "word")] * 3,
    ]


@pytest.mark.parametrize("digest_bits", [63, 7, 1])
def test_audit_matches_reference_despite_hash_collisions(spark, triples, digest_bits):
    df = create_corpus_df(spark, triples).withColumns(
        {name: F.lit(1) for name in ("group", "term", "tile")}
    )
    result_df = compute_source_divergence(df, top_terms=4, digest_bits=digest_bits)
    assert rows(result_df) == reference_audit(triples, 4)
    assert result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]


def test_result_is_independent_of_tile_shard_and_chunk_sizes(
    spark, triples, monkeypatch, conf
):
    conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for name, value in {
        "TILE_SOURCES": 3,
        "SHARD_COUNTS": 60,
        "MOST_HELD_COUNTS": 99,
    }.items():
        monkeypatch.setattr(divergence, name, value)
    monkeypatch.setattr(words, "CHUNK_BYTES", 20)
    assert rows(
        compute_source_divergence(create_corpus_df(spark, triples))
    ) == reference_audit(triples, 200)


def test_shares_are_exact_for_large_counts(spark):
    pairs = [(10**13 + 7, 3 * 10**14 + 1), (10**15, 10**15), (1, 10**15)]
    df = literal_table(spark, pairs, "n bigint, total bigint")
    result_df = df.select(divergence._share(F.col("n"), "total"))
    assert rows(result_df) == sorted((1 + 10**9 * n // total,) for n, total in pairs)


def test_empty_input_returns_no_rows(spark):
    assert compute_source_divergence(create_corpus_df(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, sample):
    assert rows(source_audit(spark, sample)) == run_reference_sql(
        sample, "source_audit"
    )
