"""PageRank on a bipartite graph, without building its one-mode projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.operators.joins import skew_safe_join
from lendflow.scratch import materialize

# Iterations between checkpoints. Spark shuffles the edges once per side in each interval and reuses
# the output, so a longer interval shuffles less but recomputes more when an executor is lost.
STEPS_PER_CHECKPOINT = 5


def bipartite_pagerank(
    edges: DataFrame,
    node_col: str,
    via_col: str,
    n_iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each node's PageRank ``score`` and ``degree`` from distinct edges. Scores sum to 1.

    In each iteration, a node splits its score equally among its ``via_col`` neighbours, which split
    what they receive equally among theirs. Pairs of nodes sharing a neighbour are never generated.
    """
    edges = materialize(edges.select(node_col, via_col))
    degree = F.count("*").alias("degree")
    nodes = edges.groupBy(node_col).agg(degree)
    n_nodes = max(nodes.count(), 1)

    def propagate_scores(scores: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        contributions = scores.selectExpr(src_col, "score / degree AS share")
        total_score = F.sum("share").alias("score")
        return (
            skew_safe_join(edges, contributions, src_col)
            .groupBy(dst_col)
            .agg(degree, total_score)
        )

    damped_score = (1 - damping) / n_nodes + damping * F.col("score")
    scores = nodes.withColumn("score", F.lit(1 / n_nodes))
    for iteration in range(n_iterations):
        if iteration and iteration % STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        scores = propagate_scores(
            propagate_scores(scores, node_col, via_col), via_col, node_col
        ).withColumn("score", damped_score)
    return scores
