"""An exact self-join of word sets on their Jaccard similarity.

It uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008) with multi-word signatures (Wang et al., "Can We Beat the Prefix Filtering?", 2012).
Each set is sorted by ascending word frequency. If at most ``slack`` of a set's words can be absent
from a match, the first ``width`` shared words are among its first ``slack + width``. Two sets are
therefore compared only if they share a combination of rare words, never just common ones.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.scratch import materialize

# Maximum set sizes for three-word and two-word signatures. Larger sets would produce too many
# combinations, so they use single-word signatures.
THREE_WORD_SIGNATURE_SIZE = 30
TWO_WORD_SIGNATURE_SIZE = 300
MAX_SIGNATURE_WIDTH = 3


def find_similar_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs ``id < other_id`` whose Jaccard ``similarity`` meets the threshold.

    ``words`` must be a non-empty array of distinct words. Identical sets are deduplicated before
    comparison and expanded back to their ids in the result.
    """
    members_df = materialize(sets_df.select("id", F.sort_array("words").alias("words")))
    distinct_sets_df = materialize(
        members_df.groupBy("words").agg(
            F.min("id").alias("set_id"), F.count("*").alias("n_members")
        )
    )
    intersection_size = F.size(F.array_intersect("words", "other_words"))
    union_size = F.size("words") + F.size("other_words") - F.col("shared")

    set_words_df = distinct_sets_df.select("set_id", "words")
    candidates_df = skew_safe_join(
        _find_candidate_pairs(set_words_df, threshold), set_words_df, "set_id"
    )
    candidates_df = skew_safe_join(
        candidates_df, set_words_df.toDF("other_set_id", "other_words"), "other_set_id"
    )
    similar_df = (
        candidates_df.withColumn("shared", intersection_size)
        .filter(
            F.col("shared") * threshold.denominator >= union_size * threshold.numerator
        )
        .select(
            "words", "other_words", (F.col("shared") / union_size).alias("similarity")
        )
    )
    identical_df = distinct_sets_df.filter("n_members > 1").selectExpr(
        "words", "words AS other_words", "1D AS similarity"
    )

    # The first join concentrates a large group's rows in a few tasks, so repartition afterwards.
    pairs_df = skew_safe_join(
        members_df, union_by_name([similar_df, identical_df]), "words"
    ).repartition("id")
    return (
        skew_safe_join(
            pairs_df, members_df.toDF("other_id", "other_words"), "other_words"
        )
        .filter("similarity < 1 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            "similarity",
        )
    )


def _find_candidate_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a deduplicated superset of the similar pairs of distinct sets."""
    tokens_df = sets_df.select("set_id", F.explode("words").alias("word"))
    frequency_df = tokens_df.groupBy("word").agg(F.count("*").alias("frequency"))
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "word")))["word"]
    sorted_df = materialize(
        skew_safe_join(tokens_df, frequency_df, "word")
        .groupBy("set_id")
        .agg(rarest_first.alias("words"))
    ).withColumn("size", F.size("words"))
    size = F.col("size")

    # A pair uses the signature width of its smaller set, which needs the higher overlap ratio.
    # The larger set generates signatures for every width that a match of feasible size could use.
    smaller_df = _build_signatures(
        sorted_df.withColumn("width", _width(size)), 2 / (1 + 1 / threshold)
    )
    widths = F.sequence(_width(size), _width(_ceil_fraction(size, threshold)))
    larger_df = _build_signatures(
        sorted_df.withColumn("width", F.explode(widths)), threshold
    )
    return (
        skew_safe_join(
            larger_df,
            smaller_df.toDF("other_set_id", "other_size", "signature"),
            "signature",
        )
        .filter("size > other_size OR (size = other_size AND set_id > other_set_id)")
        .select("set_id", "other_set_id")
        .distinct()
    )


def _width(size: Column) -> Column:
    return (
        F.when(size <= THREE_WORD_SIGNATURE_SIZE, 3)
        .when(size <= TWO_WORD_SIGNATURE_SIZE, 2)
        .otherwise(1)
    )


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    return F.ceil(size * ratio.numerator / ratio.denominator).cast("int")


def _build_signatures(sets_df: DataFrame, min_overlap_ratio: Fraction) -> DataFrame:
    """Hash every combination of ``width`` words among a set's first ``slack + width``.

    Out-of-range positions act as padding, to cover sets that share fewer than ``width`` words.
    """
    combinations_df = sets_df.withColumn(
        "slack", F.col("size") - _ceil_fraction(F.col("size"), min_overlap_ratio)
    )
    prev_index, signature_words = F.lit(-1), []
    for step in range(MAX_SIGNATURE_WIDTH):
        next_indices = F.when(
            F.col("width") > step, F.sequence(prev_index + 1, F.col("slack") + step)
        )
        combinations_df = combinations_df.withColumn(
            f"choice{step}", F.explode_outer(next_indices)
        )
        prev_index = F.col(f"choice{step}")
        signature_words.append(F.get("words", prev_index))
    return combinations_df.select(
        "set_id", "size", F.xxhash64("width", *signature_words).alias("signature")
    )
