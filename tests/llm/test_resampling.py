"""Test importance resampling against a Python reference, and k-th smallest selection against sorting."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from lendflow.llm import selection, words
from lendflow.llm.corpus import read_table
from lendflow.llm.reports import benchmark_like_draw
from lendflow.llm.resampling import (
    HashedNgramFeatures,
    resample_documents,
    rank_by_importance,
)
from lendflow.llm.selection import kth_smallest, weighted_median
from lendflow.sources.literals import literal_table
from tests.comparing import rows
from tests.llm.corpus import (
    LOWER_A_TO_Z,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_A_TO_Z)
    )


def reference_hash_buckets(text, order=2):
    tokens = reference_tokenize(text)
    ngrams = (
        tokens[i : i + n]
        for n in range(1, order + 1)
        for i in range(len(tokens) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def reference_resample(documents, target_texts, percent=25):
    source_counts = Counter(
        bucket for _, text in documents for bucket in reference_hash_buckets(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in reference_hash_buckets(text)
    )
    n_source = source_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    scored = []
    for doc_id, text in documents:
        ratios = [
            (target_counts[bucket] + 1)
            * n_source
            / ((source_counts[bucket] + 1) * n_target)
            for bucket in reference_hash_buckets(text)
        ]
        weight = sum(math.floor(1000 * math.log(r)) for r in ratios) // max(
            len(ratios), 1
        )
        id_hash = int(
            hashlib.sha256(f"7:{doc_id}".removesuffix("None").encode()).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append([doc_id, len(ratios), weight, score, None])
    eligible = [
        row
        for row, doc in zip(scored, documents, strict=True)
        if len(reference_tokenize(doc[1])) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, scored))


@pytest.mark.parametrize("order", [1, 2, 4])
def test_ngram_features_span_chunk_boundaries(monkeypatch, order):
    monkeypatch.setattr(words, "CHUNK_BYTES", 7)
    for text in [
        *EDGE_CASE_TEXTS,
        generate_text(Random(1), 200),
        "A1 b_2 ............... c d",
    ]:
        chunks = list(HashedNgramFeatures(order).buckets(text and text.encode()))
        assert sum(n for n, _ in chunks) == len(reference_tokenize(text))
        assert sorted(b for _, buckets in chunks for b in buckets) == sorted(
            reference_hash_buckets(text, order)
        )


@pytest.mark.parametrize(
    ("k", "is_sorted"), [(1, False), (137, False), (300, True), (400, True)]
)
def test_kth_smallest_is_exact_and_prunes_at_least_a_quarter_per_pass(
    spark, monkeypatch, k, is_sorted
):
    rng, candidate_counts = Random(k), []
    keys = [
        (rng.randint(-3, 3), rng.choice([0, rng.getrandbits(62)])) for _ in range(400)
    ]

    def weighted_median_spy(medians):
        candidate_counts.append(sum(weight for _, weight in medians))
        return weighted_median(medians)

    monkeypatch.setattr(selection, "weighted_median", weighted_median_spy)
    keys = sorted(keys) if is_sorted else keys
    large_df, small_df = (
        literal_table(spark, subset, "a int, b bigint")
        for subset in (keys[9:], keys[:9])
    )
    assert (
        kth_smallest(large_df.coalesce(2).union(small_df.coalesce(3)), k)
        == sorted(keys)[k - 1]
    )
    assert all(4 * after <= 3 * before for before, after in pairwise(candidate_counts))


def test_kth_smallest_rejects_out_of_range_k(spark):
    with pytest.raises(ValueError, match="no key 4 among 3"):
        kth_smallest(spark.range(3), 4)


@pytest.mark.parametrize(("percent", "n_items"), [(25, 10), (100, 0), (0, 10)])
def test_ranking_matches_python_reference_on_edge_case_rows(spark, percent, n_items):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(17, 30)) for _ in range(60)),
    ]
    documents = [
        *enumerate(texts, -5),
        *[(None, generate_text(rng, 25)), (99, generate_text(rng, 25))] * 20,
    ]
    target_texts = [None, "", *(generate_text(rng, 30, 50) for _ in range(8))][:n_items]
    df = create_documents_df(spark, documents).withColumns(
        {"score": F.lit("x"), "weight": F.lit("y")}
    )
    ranked_df = rank_by_importance(
        df, create_documents_df(spark, target_texts), percent
    ).drop("checksum")
    assert Counter(rows(ranked_df)) == reference_resample(
        documents, target_texts, percent
    )


def test_resampling_favors_target_like_documents_and_preserves_columns(spark):
    rng = Random(3)

    def generate_target_text():
        return generate_text(rng, 400, 20).replace("o", "ø")

    df = create_documents_df(
        spark,
        [
            generate_target_text() if n % 4 == 0 else generate_text(rng, 400)
            for n in range(120)
        ],
    )
    df = df.withColumns({"rank": F.lit("old"), "key": F.lit("mine")})
    sampled_df = resample_documents(
        df, create_documents_df(spark, [generate_target_text() for _ in range(300)])
    )
    assert sampled_df.columns == df.columns
    assert rows(sampled_df, "rank", "key") == [(rank, "mine") for rank in range(1, 31)]
    assert sampled_df.filter("doc_id % 4 = 0").count() >= 24
    assert resample_documents(df.limit(0), df).count() == 0


def test_report_matches_python_reference_on_sample_data(spark, sample):
    documents = rows(read_table(spark, sample, "documents"), "doc_id", "text")
    target_texts = [
        text for (text,) in rows(read_table(spark, sample, "benchmark"), "text")
    ]
    report_df = benchmark_like_draw(spark, sample)
    assert Counter(rows(report_df)) == reference_resample(documents, target_texts)
    assert {dtype for _, dtype in report_df.dtypes} == {"bigint"}
