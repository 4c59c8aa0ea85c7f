"""Exact top-k co-occurring items, ranked by number of shared baskets.

Pair counting is quadratic in basket size, so only small baskets are exploded into pairs. Large
baskets are neither dropped nor sampled. Instead, items in exactly the same large baskets form a
*cohort*. Large-basket overlap is counted once per pair of cohorts, and only the lowest few ids in
a cohort can win a tie. A basket containing a third of all items therefore costs one cohort rather
than a quadratic number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.operators.ranking import top_k
from lendflow.scratch import materialize

MAX_SMALL_BASKET_SIZE = 256
COHORTS_PER_TILE = 256


def top_cooccurring_items(
    basket_items: DataFrame,
    k: int,
    min_shared: int,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return each item's top ``k`` co-occurring items with at least ``min_shared`` shared baskets.

    ``basket_items`` holds distinct (``basket``, ``item``) pairs and is read several times. The
    result has ``item``, ``partner``, ``shared``, ``position`` and the item's ``n_baskets``. Ties go
    to the lower id. ``max_small_basket_size`` selects the counting strategy for each basket and
    does not affect the result.
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("n_baskets"))
    eligible = skew_safe_join(
        basket_items, item_counts.filter(F.col("n_baskets") >= min_shared), "item"
    )
    large_baskets = (
        eligible.groupBy("basket")
        .count()
        .filter(F.col("count") > max_small_basket_size)
    )
    large_baskets = materialize(large_baskets.select("basket"))

    if large_baskets.isEmpty():
        pairs = _count_small_basket_pairs(eligible)
    else:
        pairs = _add_large_basket_counts(
            _count_small_basket_pairs(
                skew_safe_join(eligible, large_baskets, "basket", "left_anti")
            ),
            skew_safe_join(eligible, large_baskets, "basket", "left_semi"),
            k,
            min_shared,
        )
    top_pairs = top_k(
        pairs.filter(F.col("shared") >= min_shared), ["item"], _partner_rank_order(), k
    )
    return top_pairs.join(item_counts, "item")


def _partner_rank_order() -> list[Column]:
    return [F.desc("shared"), F.asc("partner")]


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Count ``shared`` baskets once per unordered item pair, then emit both directions."""
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    symmetric_pairs = "inline(array(struct(a AS item, b AS partner), struct(b AS item, a AS partner)))"
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", F.posexplode("items").alias("index", "a"))
        .select("a", F.explode(later_items).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
        .selectExpr(symmetric_pairs, "shared")
    )


def _assign_cohorts(basket_items: DataFrame) -> DataFrame:
    """Assign each item a ``cohort``: the minimum item id with exactly the same set of baskets."""
    # Use a 128-bit digest of the basket set, since the set itself may be too large to collect.
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
    )
    item_digests = basket_items.groupBy("item").agg(digest.alias("digest"))
    cohort_ids = item_digests.groupBy("digest").agg(F.min("item").alias("cohort"))
    return skew_safe_join(item_digests, cohort_ids, "digest").select("item", "cohort")


def _count_cohort_overlaps(basket_cohorts: DataFrame) -> DataFrame:
    """Count the large baskets shared by each (``low``, ``high``) cohort pair, including self-pairs.

    A basket with many cohorts is split into tiles, and each pair of tiles is joined only once.
    """
    n_tiles = F.ceil(F.count("*") / COHORTS_PER_TILE).alias("n_tiles")
    tiled = skew_safe_join(
        basket_cohorts, basket_cohorts.groupBy("basket").agg(n_tiles), "basket"
    )
    tiled = tiled.selectExpr(
        "basket", "cohort", "pmod(xxhash64(cohort), n_tiles) AS tile"
    )
    tiles = tiled.groupBy("basket", "tile").agg(F.collect_list("cohort").alias("hosts"))
    replicated = tiled.selectExpr(
        "basket", "cohort", "tile home", "explode(sequence(0, tile)) tile"
    )
    n_partitions = int(
        basket_cohorts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        # The input is small but has a high fan-out, so stop AQE from coalescing partitions.
        replicated.repartition(n_partitions, "basket", "tile")
        .join(tiles, ["basket", "tile"])
        .withColumn("host", F.explode("hosts"))
        .filter("tile < home OR host <= cohort")
        .groupBy(
            F.least("cohort", "host").alias("low"),
            F.greatest("cohort", "host").alias("high"),
        )
        .agg(F.count("*").alias("in_large"))
    )


def _add_large_basket_counts(
    pairs: DataFrame, basket_items: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Add large-basket counts to ``pairs``, plus any pairs that could rank on those counts alone."""
    cohorts = materialize(_assign_cohorts(basket_items))
    # Keep k + 1, since an item may itself be among the top items of its own cohort.
    top_items = top_k(cohorts, ["cohort"], ["item"], k + 1)
    basket_cohorts = skew_safe_join(
        basket_items, cohorts.filter("item = cohort"), "item"
    ).select("basket", "cohort")
    overlaps = materialize(_count_cohort_overlaps(materialize(basket_cohorts)))

    symmetric_pairs = "struct(low cohort, high partner_cohort), struct(high cohort, low partner_cohort)"
    eligible_overlaps = overlaps.filter(F.col("in_large") >= min_shared)
    cohort_partners = skew_safe_join(
        eligible_overlaps.selectExpr(
            f"inline(array_distinct(array({symmetric_pairs})))", "in_large AS shared"
        ),
        top_items.selectExpr("cohort AS partner_cohort", "item AS partner"),
        "partner_cohort",
    )
    top_partners = top_k(
        cohort_partners, ["cohort"], _partner_rank_order(), k + 1
    ).select("cohort", "partner")
    large_basket_pairs = skew_safe_join(cohorts, top_partners, "cohort").filter(
        "item <> partner"
    )

    candidates = (
        union_by_name(
            [pairs, large_basket_pairs.selectExpr("item", "partner", "0L AS shared")]
        )
        .groupBy("item", "partner")
        .agg(F.sum("shared").alias("in_small"))
    )
    candidates = skew_safe_join(candidates, cohorts, "item", "left")
    candidates = skew_safe_join(
        candidates, cohorts.toDF("partner", "partner_cohort"), "partner", "left"
    )
    # Nulls sort first, so a pair in which either item has no cohort matches nothing.
    cohort_pair = F.sort_array(F.array("cohort", "partner_cohort"))
    candidates = materialize(
        candidates.withColumns({"low": cohort_pair[0], "high": cohort_pair[1]})
    )
    matched_overlaps = skew_safe_join(
        overlaps, candidates.select("low", "high").distinct(), ["low", "high"]
    )
    return skew_safe_join(
        candidates, matched_overlaps, ["low", "high"], "left"
    ).selectExpr("item", "partner", "in_small + coalesce(in_large, 0) AS shared")
