"""Tests that compare the generic operators with brute-force results on skewed input."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendflow.operators import cooccurrence, ranges
from lendflow.operators.centrality import bipartite_pagerank
from lendflow.operators.components import connected_components
from lendflow.operators.cooccurrence import top_cooccurring_items
from lendflow.operators.multisets import diff_row_counts
from lendflow.operators.ranking import join_by_position, with_group_position
from lendflow.operators.running import with_preceding_max
from lendflow.operators.similarity import find_similar_pairs
from lendflow.sources.literals import literal_table
from tests.comparing import rows


@pytest.fixture(autouse=True)
def many_partitions(conf):
    """Disable AQE partition coalescing, since running small inputs as one task would hide bugs."""
    conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_group_position_matches_row_number_when_groups_span_partitions(spark):
    df = spark.range(5000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 9, 3)) AS key",
        "nullif(id % 5, 2) AS value",
    )
    order_by = [F.desc_nulls_first("value"), F.asc("id")]
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*", F.row_number().over(window.orderBy(order_by)), F.count("*").over(window)
    )
    assert rows(with_group_position(df, ["key"], order_by)) == rows(expected_df)


def test_group_position_without_keys_numbers_rows_globally(spark):
    numbered_df = with_group_position(spark.range(100), [], [F.desc("id")])
    assert rows(numbered_df) == [(n, 100 - n, 100) for n in range(100)]


def test_join_by_position_drops_unmatched_rows_on_both_sides(spark):
    left_df = literal_table(
        spark, [(1, 30), (1, 10), (1, 20), (2, 5)], "key int, a int"
    )
    right_df = literal_table(spark, [(1, "y"), (1, "x"), (3, "z")], "key int, b string")
    assert rows(join_by_position(left_df, right_df, ["key"], ["a", "b"]), "a", "b") == [
        (10, "x"),
        (20, "y"),
    ]


def test_explode_range_returns_all_values_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranges, "VALUES_PER_BLOCK", 4)
    bounds = [(0, 25, 3), (5, 5, 1), (7, 6, 1), (1, 8, 1)]
    df = literal_table(spark, bounds, "a bigint, b bigint, step bigint")
    exploded_df = ranges.explode_range(df, "n", df.a, df.b, df.step)
    expected = [
        (start, n) for start, end, step in bounds for n in range(start, end + 1, step)
    ]
    assert rows(exploded_df, "a", "n") == sorted(expected)


def test_preceding_max_propagates_across_blocks_and_gaps(spark):
    rng = random.Random(0)
    values = {
        period: rng.randrange(1000) for period in rng.sample(range(-40_000, 40_000), 60)
    }
    expected = [
        (period, value, max((v for p, v in values.items() if p < period), default=None))
        for period, value in sorted(values.items())
    ]
    df = literal_table(spark, values.items(), "period bigint, value int")
    assert rows(with_preceding_max(df, "period", "value", "before")) == expected


def test_diff_counts_duplicates_and_distinguishes_null_from_empty_string(spark):
    left_df = literal_table(spark, [("a",), ("a",), (None,), ("same",)], "v string")
    right_df = literal_table(spark, [("a",), ("",), ("same",)], "v string")
    assert rows(diff_row_counts(left_df, right_df, "l", "r")) == [
        (None, 1, 0),
        ("", 0, 1),
        ("a", 2, 1),
    ]


def test_connected_components_handles_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(1)
    edges = list(pairwise(rng.sample(range(1500), 1500))) + list(
        pairwise(range(2000, 3000))
    )
    edges += [(2**62, leaf) for leaf in range(-1500, 0)] + [(7000, 7000)]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(500)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        larger |= smaller
        components.update(dict.fromkeys(smaller, larger))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )

    edges_df = literal_table(spark, edges, "a bigint, b bigint").repartition(16)
    assert rows(connected_components(edges_df)) == expected


@pytest.mark.parametrize("small_basket", [0, 6, 1000])
def test_top_cooccurring_items_is_exact_for_any_basket_size_threshold(
    spark, monkeypatch, small_basket
):
    monkeypatch.setattr(cooccurrence, "COHORTS_PER_TILE", 5)
    rng = random.Random(2)
    baskets = [rng.sample(range(60), rng.choice([1, 3, 5, 8])) for _ in range(70)]
    baskets += [range(150), range(0, 150, 2), range(40, 140)]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    top_by_item = defaultdict(list)
    for (item, partner), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if count >= 2 and len(top_by_item[item]) < 3:
            top_by_item[item].append((item, len(top_by_item[item]) + 1, partner, count))

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = literal_table(spark, basket_items, "basket bigint, item bigint")
    actual = rows(
        top_cooccurring_items(df, 3, 2, small_basket),
        "item",
        "position",
        "partner",
        "shared",
    )
    assert actual == sorted(
        row for top_rows in top_by_item.values() for row in top_rows
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similarity_join_finds_all_pairs_across_set_sizes(spark, threshold):
    rng = random.Random(3)
    token_sets = []
    for size in [1, 2, 3, 4, 5, 8, 9, 10, 18, 29, 31, 36, 290, 310, 370]:
        base_tokens = rng.sample(range(3 * size + 5), size)
        for _ in range(9):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 4))
            token_sets.append(
                {
                    *sampled_tokens,
                    *rng.sample(range(2000), rng.randint(0, 1 + size // 8)),
                }
            )
    token_sets += token_sets[30:40] * 2
    expected = [
        (i, j, float(f"{len(a & b) / len(a | b):.11g}"))
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    records = [
        (set_id, list(map(str, tokens))) for set_id, tokens in enumerate(token_sets)
    ]
    df = literal_table(spark, records, "id bigint, words array<string>")
    assert rows(find_similar_pairs(df, threshold)) == expected


def test_pagerank_matches_reference_implementation(spark):
    rng = random.Random(4)
    edges = {(rng.randrange(30), rng.randrange(12)) for _ in range(60)}
    edges |= {(0, dst) for dst in range(40)} | {(99, 99)}
    src_degree, dst_degree = (
        Counter(endpoints) for endpoints in zip(*edges, strict=True)
    )
    scores = dict.fromkeys(src_degree, 1 / len(src_degree))
    for _ in range(10):
        dst_scores = Counter()
        for src, dst in edges:
            dst_scores[dst] += scores[src] / src_degree[src]
        scores = dict.fromkeys(scores, 0.15 / len(scores))
        for src, dst in edges:
            scores[src] += 0.85 * dst_scores[dst] / dst_degree[dst]

    edges_df = literal_table(spark, edges, "a bigint, b bigint")
    actual = bipartite_pagerank(edges_df, "a", "b").collect()
    assert {row.a: row.degree for row in actual} == src_degree
    assert {row.a: row.score for row in actual} == pytest.approx(scores, rel=1e-12)
