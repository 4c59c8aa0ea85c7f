"""Connected components for graphs of any size, diameter or skew.

Edges always point from a ``node`` to a smaller ``parent``. Two steps alternate, as in the
large-star/small-star method of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014): every edge is redirected to its parent's minimum parent, which halves path lengths, and
each task merges its local edges into stars. The iteration count is logarithmic in path length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendflow.operators.joins import skew_safe_join
from lendflow.operators.ranking import top_k
from lendflow.scratch import WorkingTable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of edges a task merges at a time, regardless of partition size.
EDGES_PER_MERGE = 4_000_000
EDGE_COLUMNS = ["node", "parent"]
# One salt per bit of a 64-bit mask.
N_SALTS = 64


def edges_from_shared_keys(df: DataFrame, node_col: str, keys: list[str]) -> DataFrame:
    """Link each node to the minimum node with the same ``keys``, instead of linking all pairs."""
    return with_min_node_per_key(df, node_col, keys).select(node_col, "parent")


def with_min_node_per_key(df: DataFrame, node_col: str, keys: list[str]) -> DataFrame:
    """Keep rows whose ``keys`` are shared by multiple nodes, adding the minimum as ``parent``."""
    # Rows with the same key compress too well for Spark to detect the skew, so salt the join.
    # Each key's minimum node is replicated only to the salts that occur with that key.
    salted = df.withColumn("salt", F.pmod(F.hash(node_col), N_SALTS))
    used_salts = F.expr(
        f"filter(sequence(0, {N_SALTS - 1}), salt -> getbit(salts, salt) = 1)"
    )
    min_nodes = (
        salted.groupBy(*keys)
        .agg(
            F.min(node_col).alias("parent"),
            F.max(node_col).alias("greatest"),
            F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"),
        )
        .filter("parent < greatest")
        .select(*keys, "parent", F.explode(used_salts).alias("salt"))
    )
    return skew_safe_join(salted, min_nodes, [*keys, "salt"]).drop("salt")


def edges_from_rare_keys(
    df: DataFrame, node_col: str, keys: list[str], max_rows: int
) -> DataFrame:
    """Like ``edges_from_shared_keys``, but ignore keys with more than ``max_rows`` rows."""
    # One row over the limit is enough to exclude a key, so its remaining rows are never shuffled.
    key_window = Window.partitionBy(*keys)
    return (
        top_k(df, keys, [node_col], max_rows + 1)
        .withColumns(
            {
                "parent": F.min(node_col).over(key_window),
                "n": F.count("*").over(key_window),
            }
        )
        .filter(F.col("n") <= max_rows)
        .select(node_col, "parent")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum id in its ``component``, given a two-column edge list.

    Root nodes are omitted from the result, since each is its own label.
    """
    endpoint_cols = edges.columns
    forest = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    # After the initial merge, a node has at most one edge per task, so shuffles by node do not skew.
    # Sorting makes the shuffle input deterministic when a task is retried.
    forest = _merge_within_partitions(
        forest.filter("node <> parent").sortWithinPartitions(*EDGE_COLUMNS)
    )
    working_table = WorkingTable(edges.sparkSession)
    while True:
        forest = working_table.replace(
            _merge_within_partitions(forest.hint("rebalance", "node"))
        )
        if _is_star_forest(forest):
            return forest.toDF("node", "component")
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        forest = skew_safe_join(forest, grandparents, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def with_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, prefix: str
) -> DataFrame:
    """Label distinct nodes with their component, as ``<prefix>_id`` and ``<prefix>_size``."""
    id_col = f"{prefix}_id"
    size_col = f"{prefix}_size"
    members = connected_components(edges).toDF(node_col, id_col)
    sizes = members.groupBy(id_col).agg((F.count("*") + 1).alias(size_col))
    labelled = nodes.join(members, node_col, "left").withColumn(
        id_col, F.coalesce(id_col, node_col)
    )
    return (
        skew_safe_join(labelled, sizes, id_col, "left")
        .fillna(1, [size_col])
        .select(node_col, id_col, size_col)
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node has a single parent and every parent is a root."""
    endpoints = F.expr(
        "inline(array(struct(node AS id, 1 AS up), struct(parent AS id, 0 AS up)))"
    )
    unconverged = (
        forest.select(endpoints)
        .groupBy("id")
        .agg(
            F.sum("up").alias("n_parents"),
            F.bool_or(F.col("up") == 0).alias("has_children"),
        )
        .filter("n_parents > 1 OR (n_parents = 1 AND has_children)")
    )
    return unconverged.isEmpty()


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_merge_batches, "node bigint, parent bigint")


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += batch.num_rows
        if n_buffered >= EDGES_PER_MERGE:
            yield to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield to_star_edges(np.hstack(buffer))


def to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x n edge array into edges from each node to the minimum node in its component."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids != ids[root]
    return pa.record_batch(
        [ids[is_non_root], ids[root[is_non_root]]], names=EDGE_COLUMNS
    )
