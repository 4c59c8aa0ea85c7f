"""Title recommendations for each patron, using collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.catalog.records import BIB_ID, PATRON_ID
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.operators.ranges import explode_range
from lendflow.operators.ranking import top_k, with_group_position
from lendflow.plans.discovery.interests import MIN_SHARED_PATRONS, get_patron_interests
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Source, Tables

N_RECOMMENDATIONS = 10
# Added to the cluster size in the vote denominator to down-weight very small clusters.
SHRINKAGE = 5


def top_titles_per_cluster(
    interactions: DataFrame, clusters_per_patron: int, titles_per_cluster: int
) -> DataFrame:
    """Return the most popular titles and their ``vote`` for each patron cluster, keyed by bib ID.

    Uses the MinHash clustering of Das et al., "Google News Personalization" (2007). Each patron is
    assigned to the clusters of their lowest-hashing titles, so the chance that two patrons share a
    cluster is proportional to their title overlap. All of a patron's titles count toward each of
    their clusters. The cost is linear in the size of ``interactions``.
    """
    members = top_k(
        interactions, [PATRON_ID], [F.xxhash64(BIB_ID), BIB_ID], clusters_per_patron
    )
    title_counts = (
        skew_safe_join(
            interactions.toDF(PATRON_ID, "title"),
            members.select(PATRON_ID, BIB_ID),
            PATRON_ID,
        )
        .groupBy(BIB_ID, "title")
        .agg(F.count("*").alias("shared"))
        .filter(
            (F.col("shared") >= MIN_SHARED_PATRONS) & (F.col("title") != F.col(BIB_ID))
        )
    )
    cluster_sizes = members.groupBy(BIB_ID).agg(F.count("*").alias("n_members"))
    # Decimal sums do not depend on row order, so tie-breaking is deterministic across reruns.
    vote = (F.col("shared") / (F.col("n_members") + SHRINKAGE)).cast("decimal(8,7)")
    top_titles = top_k(
        title_counts, [BIB_ID], [F.desc("shared"), "title"], titles_per_cluster
    )
    return top_titles.join(cluster_sizes, BIB_ID).select(
        BIB_ID, "title", vote.alias("vote")
    )


def recommend(
    interactions: DataFrame,
    k: int = N_RECOMMENDATIONS,
    clusters_per_patron: int = 12,
    titles_per_cluster: int = 20,
) -> DataFrame:
    """Return the top ``k`` unseen titles for each patron.

    ``interactions`` must be materialized and contain distinct (patron, bib) pairs. Each of a
    patron's titles contributes the votes of the cluster keyed by that title.
    ``clusters_per_patron`` and ``titles_per_cluster`` control the model size; every patron and
    title is included regardless of their values. Patrons with too few scored candidates fall back
    to the most popular titles overall.
    """
    interactions = interactions.select(PATRON_ID, BIB_ID)
    popularity = interactions.groupBy(BIB_ID).agg(F.count("*").alias("n_patrons"))
    ranked_titles = with_group_position(popularity, [], [F.desc("n_patrons"), BIB_ID])
    votes = skew_safe_join(
        interactions,
        top_titles_per_cluster(interactions, clusters_per_patron, titles_per_cluster),
        BIB_ID,
    )
    votes = votes.selectExpr(PATRON_ID, f"title AS {BIB_ID}", "vote")

    # For a patron with n titles, the n + k most popular titles include at least k unseen ones.
    rank_limits = interactions.groupBy(PATRON_ID).agg((F.count("*") + k).alias("depth"))
    positions = explode_range(rank_limits, "position", F.lit(1), F.col("depth"))
    fallbacks = skew_safe_join(positions, ranked_titles, "position").selectExpr(
        PATRON_ID, BIB_ID, "position AS chart_place"
    )

    candidates = (
        union_by_name([votes, fallbacks, interactions.withColumn("known", F.lit(True))])
        .groupBy(PATRON_ID, BIB_ID)
        .agg(
            F.sum("vote").alias("score"),
            F.min("chart_place").alias("chart_place"),
            F.max("known").alias("known"),
        )
        .filter("known IS NULL")
    )
    rank_order = [F.desc_nulls_last("score"), F.asc_nulls_last("chart_place"), BIB_ID]
    return top_k(candidates, [PATRON_ID], rank_order, k).select(
        PATRON_ID, "position", BIB_ID
    )


def title_recommendations(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    out: str | None = None,
) -> DataFrame:
    """Recommend ten titles to each patron, based on the loans and holds of similar patrons.

    Holds from the last week are excluded from training so that they can be used for evaluation.
    Overwrites the previously stored recommendations.
    """
    tables = Tables.of(spark, source)
    train_holds = tables["hold_request"].filter(
        F.col("placed_gmt") < F.lit(settings.recent_since)
    )
    interactions = materialize(
        get_patron_interests(tables.replace(hold_request=train_holds), settings)
    )
    return OutputFolder(spark, out).write_table(
        "recommendations", recommend(interactions)
    )
