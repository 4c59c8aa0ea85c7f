"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendflow.llm import set_join
from lendflow.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from lendflow.llm.reports import near_duplicate_groups
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    run_reference_sql,
    words_of,
)

SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1)


def brute_force_clusters(texts, width, percent):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in permutations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    component_ids = list(range(len(texts)))
    while pending_edges := [
        (i, j) for i, j in edges if component_ids[j] < component_ids[i]
    ]:
        for i, j in pending_edges:
            component_ids[i] = min(component_ids[i], component_ids[j])
    n_links = np.bincount([i for i, _ in edges], minlength=len(texts))
    return [
        (i, len(shingle_sets[i]), component_ids[i], n_links[i])
        for i in range(len(texts))
    ]


def generate_near_duplicates(seed):
    """Generate texts by applying small edits to earlier ones, so that similar pairs form chains."""
    rng = Random(seed)
    texts = [generate_text(rng, n_words) for n_words in (3, 6, 20, 60, 60, 150)]
    for i in range(350):
        words = rng.choice(texts).split()
        position = rng.randint(0, len(words))
        words[position : position + rng.randint(0, 2)] = rng.choice(
            [[], ["LO"], [f"new{i}"]]
        )
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "tile_sets"), [(5, 80, 256), (5, 80, 2), (2, 55, 1)]
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, tile_sets
):
    monkeypatch.setattr(set_join, "TILE_SETS", tile_sets)
    monkeypatch.setattr(set_join, "SEGMENT_ENTRIES", 8 * tile_sets)
    monkeypatch.setattr("lendflow.llm.packed.FAN_OUT", 3 * tile_sets)
    boundary_texts = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "q r s t u v w",
        "q r s t u v w x",
    ]
    texts = [
        *generate_near_duplicates(tile_sets),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), width, percent, part_size=4000
    )
    assert rows(result_df) == brute_force_clusters(texts, width, percent)


def test_components_match_brute_force_without_link_counts(spark, monkeypatch):
    monkeypatch.setattr(set_join, "TILE_SETS", 2)
    texts = [*generate_near_duplicates(5), *EDGE_CASE_TEXTS]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), count_links=False
    )
    assert rows(result_df) == [row[:3] for row in brute_force_clusters(texts, 5, 80)]


def test_large_cluster_is_distributed_across_tasks_with_linear_comparisons(
    spark, monkeypatch
):
    monkeypatch.setattr(set_join, "TILE_SETS", 5)
    article = generate_text(Random(6), 300)
    original_links = set_join.links
    call_stats = []

    def spy_links(tiles, pairs, percent):
        links_df = original_links(tiles, pairs, percent)
        n_tasks = links_df.select(F.spark_partition_id()).distinct().count()
        call_stats.append((tiles.count(), pairs.count(), n_tasks))
        return links_df

    monkeypatch.setattr(set_join, "links", spy_links)
    texts = [f"a{n % 14} {article} z{n // 14}" for n in range(196)]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), count_links=False
    )
    assert rows(result_df.select("component_id").distinct()) == [(0,)]
    (n_tiles, n_first_pass_pairs, n_tasks), (_, n_second_pass_pairs, _) = call_stats
    assert (
        n_tiles > 30
        and n_first_pass_pairs + n_second_pass_pairs < 3 * n_tiles
        and n_tasks > 3
    )


@settings(deadline=None)
@given(SETS, SETS)
def test_overlap_counts_match_set_intersections(left_sets, right_sets):
    actual = set_join.count_overlaps(
        *([np.array(list(s)) for s in side] for side in (left_sets, right_sets))
    )
    assert actual.tolist() == [[len(a & b) for b in right_sets] for a in left_sets]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1), st.integers(20, 28), st.integers(0, 2), st.booleans()
        ),
        min_size=1,
    ).map(sorted)
)
def test_probe_index_returns_exactly_the_candidate_pairs(entries):
    def is_candidate(probe, entry):
        max_overlap = min(probe[1] - probe[2], entry[1] - entry[2])
        is_eligible = (
            probe[3] and not entry[3] and probe[0] == entry[0] and entry[1] <= probe[1]
        )
        return is_eligible and Fraction(
            max_overlap, probe[1] + entry[1] - max_overlap
        ) >= Fraction(4, 5)

    candidates = set_join.probe_index(*map(np.array, zip(*entries, strict=True)), 80)
    pairs = permutations(enumerate(entries), 2)
    expected = [(i, j) for (i, a), (j, b) in pairs if is_candidate(a, b)]
    assert sorted(zip(*candidates, strict=True)) == expected


def test_counts_links_in_large_cluster_without_enumerating_pairs(spark):
    passage = generate_text(Random(1), 60)
    n_rows = 60_000
    text = F.concat_ws(" ", F.lit(passage), F.expr("if(id % 2 = 0, string(id), null)"))
    df = spark.range(n_rows).select(F.col("id").alias("doc_id"), text.alias("text"))
    counts_df = find_near_duplicates(df).groupBy("component_id", "n_links").count()
    assert rows(counts_df) == [(0, n_rows - 1, n_rows)]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = [(None, "same"), (5, "same"), (5, "same"), (7, "SAME"), (8, None), (9, None)]
    df = create_documents_df(spark, docs).withColumns(
        {"component_id": F.lit(0), "size": F.lit(0)}
    )
    assert rows(find_near_duplicates(df), "doc_id", "component_id", "n_links") == [
        *[(doc_id, 5, 3) for doc_id in (None, 5, 5, 7)],
        *[(8, 8, 0), (9, 9, 0)],
    ]
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df, "doc_id") == [(None,), (5,), (8,), (9,)]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_and_blank_input(spark, texts):
    assert rows(
        find_near_duplicates(create_documents_df(spark, texts))
    ) == brute_force_clusters(texts, 5, 80)


def test_report_matches_reference_sql(spark, sample):
    actual = rows(near_duplicate_groups(spark, sample))
    assert actual == run_reference_sql(sample, "near_duplicate_groups")
