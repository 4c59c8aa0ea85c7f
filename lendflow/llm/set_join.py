"""Exact Jaccard similarity self-join that uses set relations to skip redundant work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Sets that are likely to be similar are grouped into *tiles* of bounded size.

- Index-level skipping generates candidate tile pairs. Each prefix token's posting list is split
  into blocks by set size, each sorted by position. A probe seeks to the blocks that pass the length
  filter and stops scanning a block at the first entry that fails the position filter.
- Answer-level skipping verifies a tile pair. A set's overlaps with the other tile are computed
  incrementally from those of the preceding similar set, reading only the tokens that differ.

Large tiles and posting lists are split, and matching set pairs (*links*) are never materialized
as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.arrays import as_bytes, row_change_mask, segment_ids, concat_ranges
from lendflow.llm.batches import map_batches, rebatch_by_key
from lendflow.llm.workspace import Store
from lendflow.operators.components import to_star_edges, connected_components
from lendflow.operators.joins import skew_safe_join

# Target number of sets per tile. A tile holds fewer if it would exceed the byte limit.
TILE_SETS, TILE_BYTES = 256, 2 << 20
# Target number of entries per posting list segment.
SEGMENT_ENTRIES = 256
# Number of salt buckets used to spread one tile's candidate pairs across tasks.
LANES = 8


class Tile(NamedTuple):
    """A group of sets, with each set's node ID, size, document count and shared tokens."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    tokens: list[np.ndarray]

    @classmethod
    def of(cls, sets: pa.ListScalar) -> Tile:
        """Build a tile from one value of the ``sets`` column."""
        sizes, nodes, copies, shared = sets.values.flatten()
        tokens = [np.frombuffer(data, np.int64) for data in shared.to_pylist()]
        return cls(nodes.to_numpy(), sizes.to_numpy(), copies.to_numpy(), tokens)


def min_required_overlap(size, other_size, percent: int):
    """Return the minimum overlap for two sets of these sizes to meet the Jaccard threshold."""
    return -(-percent * (size + other_size) // (100 + percent))


def build_tiles(sets: DataFrame) -> DataFrame:
    """Group sets by ``anchor`` into bounded tiles, returning ``tile`` and ``sets`` columns.

    Each input row has a ``node`` ID, a ``size``, a ``copies`` count, and its ``shared`` tokens as
    64-bit integers in a global order. Its remaining tokens are unique to the set and sort first.
    """
    tile_fraction = F.greatest(F.length("shared") / TILE_BYTES, F.lit(1 / TILE_SETS))
    tile_counts = sets.groupBy("anchor").agg(
        F.ceil(F.sum(tile_fraction)).alias("n_tiles")
    )
    tile_id = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "n_tiles"))
    members = F.sort_array(F.collect_list(F.struct("size", "node", "copies", "shared")))
    return (
        skew_safe_join(sets, tile_counts, "anchor")
        .groupBy(tile_id.alias("tile"))
        .agg(members.alias("sets"))
    )


def find_candidate_tile_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    """Return the (``tile``, ``other``) pairs of distinct tiles that may have matching sets."""
    entry_schema = "token bigint, size bigint, position bigint, tile bigint"
    entries = map_batches(tiles, partial(_prefix_entries, percent), entry_schema)
    token_stats = (
        entries.groupBy("token")
        .agg(
            F.ceil(F.count("*") / SEGMENT_ENTRIES).alias("n_segments"),
            (F.min("tile") < F.max("tile")).alias("crosses"),
        )
        .filter("crosses")
    )
    # Each (probe segment, index segment) pair of a posting list gets its own partition key.
    segment = F.pmod(F.xxhash64("tile", "size"), "n_segments")
    other_segment = F.col("visited")
    segment_pair = F.when(F.col("probes"), F.array(segment, other_segment)).otherwise(
        F.array(other_segment, segment)
    )
    # A set is only probed by sets at least as large, so a shorter index prefix is sufficient.
    size = F.col("size")
    is_indexed = (100 + percent) * (size - F.col("position")) >= 2 * percent * size
    return (
        skew_safe_join(entries, token_stats, "token")
        .withColumn("visited", F.explode(F.sequence(F.lit(0), F.col("n_segments") - 1)))
        .withColumn("probes", F.explode(F.lit([True, False])))
        .filter(F.col("probes") | is_indexed)
        .select(
            F.xxhash64("token", segment_pair).alias("list"),
            "size",
            "position",
            "tile",
            "probes",
        )
        .repartition("list")
        .sortWithinPartitions("list", "size", "position")
        .mapInArrow(partial(_probe_lists, percent), "tile bigint, other bigint")
        .distinct()
    )


def links(tiles: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Verify candidate tile pairs and return spanning edges and partial link counts.

    The (``node``, ``parent``) edges preserve the connectivity of the links. Sum ``n_links`` by node
    to get its link count. A candidate that pairs a tile with itself yields the links within it.
    """
    # Tiles are small but expensive to compare, so stop Spark from coalescing their partitions.
    n_partitions = max(
        4 * tiles.sparkSession.sparkContext.defaultParallelism, len(tiles.inputFiles())
    )
    salted_pairs = candidates.withColumn("lane", F.pmod("tile", LANES))
    join_keys = ["other", "lane"]
    lanes = salted_pairs.filter("tile <> other").select(*join_keys).distinct()
    other_tiles = skew_safe_join(
        lanes, tiles.toDF("other", "other_sets"), "other"
    ).repartition(n_partitions, *join_keys)
    joined = (
        skew_safe_join(salted_pairs, tiles, "tile")
        .repartition(n_partitions, *join_keys)
        .join(other_tiles, join_keys, "left")
    )
    joined = joined.selectExpr(
        "sets", "if(tile = other, NULL, other_sets) AS other_sets"
    )
    compare = partial(_compare_tiles, percent)
    return map_batches(joined, compare, "node bigint, parent bigint, n_links bigint")


def find_all_links(tiles: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Return the ``links`` within every tile and between all candidate pairs."""
    return links(tiles, candidates.union(tiles.select("tile", "tile")), percent)


def find_spanning_links(
    tiles: DataFrame, candidates: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return a subset of ``links`` that yields the same connected components as the full set.

    If candidates outnumber tiles, each tile is first compared only with its lowest-ID candidate.
    Pairs of tiles that then lie entirely in the same component are pruned, so a large cluster of
    near-duplicates takes roughly linear work.
    """
    if candidates.count() <= tiles.count():
        return store(find_all_links(tiles, candidates, percent))
    seed_pairs = store(candidates.groupBy("other").agg(F.min("tile").alias("tile")))
    seed_links = store(
        find_all_links(tiles, seed_pairs.select("tile", "other"), percent)
    )
    components = connected_components(seed_links.select("node", "parent"))
    component_id = F.coalesce("component", "node")
    tile_components = store(
        tiles.select("tile", F.explode("sets.node").alias("node"))
        .join(components, "node", "left")
        .groupBy("tile")
        .agg(
            F.when(
                F.min(component_id) == F.max(component_id), F.min(component_id)
            ).alias("within")
        )
    )
    remaining = skew_safe_join(
        candidates.join(seed_pairs, ["tile", "other"], "left_anti"),
        tile_components,
        "tile",
    )
    remaining = skew_safe_join(
        remaining, tile_components.toDF("other", "other_within"), "other"
    )
    remaining = store(
        remaining.filter("(within = other_within) IS NOT TRUE").select("tile", "other")
    )
    return seed_links.union(store(links(tiles, remaining, percent)))


def probe_index(
    list_ids: np.ndarray, sizes, positions, is_probe, percent: int
) -> tuple[np.ndarray, ...]:
    """Return row indices of the (probe, entry) pairs that pass the length and position filters.

    Rows must be sorted by list, size and position. Entries that fail a filter are never scanned.
    """
    stride = int(sizes.max()) + 1
    list_offsets = np.cumsum(row_change_mask(list_ids)) * stride
    probe_rows = np.flatnonzero(is_probe)
    index_rows = np.flatnonzero(~is_probe)
    is_block_start = row_change_mask(list_ids[index_rows], sizes[index_rows])
    block_starts = np.flatnonzero(is_block_start)
    block_keys = (list_offsets + sizes)[index_rows[block_starts]]
    entry_keys = (np.cumsum(is_block_start) - 1) * stride + positions[index_rows]

    size = sizes[probe_rows]
    remaining = (sizes - positions)[probe_rows]
    min_size = -(-percent * size // 100)
    max_size = np.minimum(size, (100 + percent) * remaining // percent - size)
    first_block = np.searchsorted(block_keys, list_offsets[probe_rows] + min_size)
    n_blocks = (
        np.searchsorted(block_keys, list_offsets[probe_rows] + max_size, "right")
        - first_block
    ).clip(0)
    probe_rows = np.repeat(probe_rows, n_blocks)
    blocks = concat_ranges(first_block, n_blocks)

    other_size = block_keys[blocks] % stride
    max_position = other_size - min_required_overlap(
        sizes[probe_rows], other_size, percent
    )
    n_entries = (
        np.searchsorted(entry_keys, blocks * stride + max_position, "right")
        - block_starts[blocks]
    )
    return (
        np.repeat(probe_rows, n_entries),
        index_rows[concat_ranges(block_starts[blocks], n_entries)],
    )


def count_overlaps(
    left_sets: list[np.ndarray], right_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the matrix of intersection sizes between ``left_sets`` and ``right_sets``."""
    tokens = np.concatenate(right_sets)
    order = np.argsort(tokens)
    tokens, set_ids = (
        tokens[order],
        segment_ids([len(right_set) for right_set in right_sets])[order],
    )

    def count_matches(query_tokens: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(tokens, query_tokens)
        entries = concat_ranges(
            starts, np.searchsorted(tokens, query_tokens, "right") - starts
        )
        return np.bincount(set_ids[entries], minlength=len(right_sets))

    overlaps = [count_matches(left_sets[0])]
    for previous, current in pairwise(left_sets):
        added = np.setdiff1d(current, previous, assume_unique=True)
        removed = np.setdiff1d(previous, current, assume_unique=True)
        if len(added) + len(removed) < len(current):
            overlaps.append(
                overlaps[-1] + count_matches(added) - count_matches(removed)
            )
        else:
            overlaps.append(count_matches(current))
    return np.array(overlaps)


def _prefix_entries(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum position of each prefix token per tile and set size."""
    for batch in batches:
        sets = batch["sets"].flatten()
        sizes, (data, offsets) = sets.field("size").to_numpy(), as_bytes(
            sets.field("shared")
        )
        n_shared = np.diff(offsets) // 8
        n_prefix = n_shared + 1 + (-percent * sizes // 100)
        tile_ids = np.repeat(batch["tile"].to_numpy(), batch["sets"].value_lengths())
        entries = {
            "token": data.view(np.int64)[concat_ranges(offsets[:-1] // 8, n_prefix)],
            "size": np.repeat(sizes, n_prefix),
            "position": concat_ranges(sizes - n_shared, n_prefix),
            "tile": np.repeat(tile_ids, n_prefix),
        }
        groups = pa.table(entries).group_by(
            ["token", "size", "tile"], use_threads=False
        )
        min_positions = groups.aggregate([("position", "min")]).rename_columns(
            {"position_min": "position"}
        )
        yield from min_positions.select(list(entries)).to_batches()


def _probe_lists(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "list"):
        list_ids, sizes, positions, tiles, is_probe = (
            c.to_numpy(False) for c in batch.columns
        )
        tile_ids, tile_indices = np.unique(tiles, return_inverse=True)
        left, right = (
            tile_indices[rows]
            for rows in probe_index(list_ids, sizes, positions, is_probe, percent)
        )
        pair_keys = np.minimum(left, right) * len(tile_ids) + np.maximum(left, right)
        left, right = np.divmod(np.unique(pair_keys[left != right]), len(tile_ids))
        yield pa.record_batch({"tile": tile_ids[left], "other": tile_ids[right]})


def _compare_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        link_arrays = [
            _tile_links(
                Tile.of(sets),
                Tile.of(other_sets) if other_sets.is_valid else None,
                percent,
            )
            for sets, other_sets in zip(*batch.columns, strict=True)
        ]
        yield pa.record_batch(
            list(np.hstack(link_arrays)), names=["node", "parent", "n_links"]
        )


def _tile_links(left: Tile, other: Tile | None, percent: int) -> np.ndarray:
    """Return the ``links`` between two tiles, or within ``left`` if ``other`` is None.

    The three rows of the result are ``node``, ``parent`` and ``n_links``.
    """
    right = other or left
    min_overlap = min_required_overlap(left.sizes[:, None], right.sizes, percent)
    is_linked = count_overlaps(left.tokens, right.tokens) >= min_overlap
    nodes = left.nodes
    n_links = is_linked @ right.copies
    if other is None:
        # The diagonal links a set's duplicates to each other. Exclude each document's self-match.
        n_links -= is_linked.diagonal()
    else:
        nodes = np.append(nodes, right.nodes)
        n_links = np.append(n_links, left.copies @ is_linked)
    rows, columns = np.nonzero(is_linked)
    child, parent = to_star_edges(
        np.stack([left.nodes[rows], right.nodes[columns]])
    ).columns
    counts = np.stack([nodes, nodes, n_links])[:, n_links > 0]
    return np.hstack(
        [counts, np.stack([child, parent, np.zeros(len(child), np.int64)])]
    )
