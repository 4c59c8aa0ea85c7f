"""Title co-occurrence and centrality, based on loans and holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendflow.catalog import records
from lendflow.catalog.holds import get_patron_bib_pairs
from lendflow.catalog.records import BIB_ID, PATRON_ID
from lendflow.operators.centrality import bipartite_pagerank
from lendflow.operators.cooccurrence import top_cooccurring_items
from lendflow.operators.joins import skew_safe_join
from lendflow.scratch import materialize
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.tables import Source, Tables

N_RELATED_TITLES = 5
MIN_SHARED_PATRONS = 2


def get_patron_interests(tables: Tables, settings: Settings) -> DataFrame:
    """Return (patron, bib) pairs, excluding institutions because they order indiscriminately."""
    individuals = records.get_individual_patrons(tables, settings)
    return skew_safe_join(
        get_patron_bib_pairs(tables), individuals, PATRON_ID, "left_semi"
    )


def co_requested_titles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each title, find the five that are most often borrowed or reserved by the same patrons.

    A pair must share at least two patrons. ``similarity`` is the cosine similarity of the two
    titles' patron sets.
    """
    interests = get_patron_interests(Tables.of(spark, source), settings)
    interests = materialize(interests.select(PATRON_ID, BIB_ID).toDF("basket", "item"))
    related = top_cooccurring_items(interests, N_RELATED_TITLES, MIN_SHARED_PATRONS)
    basket_counts = interests.groupBy("item").count().toDF("partner", "partner_baskets")
    return skew_safe_join(related, basket_counts, "partner").selectExpr(
        f"item AS {BIB_ID}",
        "position",
        "partner AS other_bib_id",
        "shared AS shared_patrons",
        "shared / sqrt(double(n_baskets) * partner_baskets) AS similarity",
    )


def title_influence_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score titles by PageRank on the patron-title graph, to help choose titles for display."""
    scores = bipartite_pagerank(
        get_patron_bib_pairs(Tables.of(spark, source)), BIB_ID, PATRON_ID
    )
    return scores.selectExpr(BIB_ID, "degree AS n_patrons", "score")
