"""Near-duplicate detection using the exact Jaccard similarity of word n-gram (shingle) sets."""

from __future__ import annotations

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.arrays import (
    row_change_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    hash_windows,
)
from lendflow.llm.packed import (
    Columns,
    ShardedTable,
    sum_by_key,
    lookup_keys_in_passes,
    count_entries,
    map_parts_with_lookups,
)
from lendflow.llm.set_join import (
    find_all_links,
    find_candidate_tile_pairs,
    find_spanning_links,
    build_tiles,
)
from lendflow.llm.words import WordBlock, build_word_blocks
from lendflow.llm.workspace import Store, keep, workspace
from lendflow.operators.components import connected_components
from lendflow.operators.joins import skew_safe_join
from lendflow.scratch import materialize

PROFILE_SCHEMA = (
    "doc_id bigint, size bigint, shared binary, anchor bigint, signature binary"
)


def find_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    part_size: int = 1_000_000,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    A text's shingles are its distinct sequences of ``width`` words, with A-Z lowercased; a shorter
    text is one shingle. Two rows are linked if the Jaccard similarity of their shingle sets is at
    least ``percent`` percent. ``n_links`` is the number of rows a row is linked to, and
    ``component_id`` is the minimum ``doc_id`` in its connected component. Results are exact,
    barring a 64-bit hash collision between the shingles of a compared pair. If ``count_links`` is
    false, ``n_links`` is omitted and rows already known to be connected are not compared.

    A null or blank text has no shingles and no links. Duplicate rows are treated like any other
    copy, and a row with a null id is linked but never supplies the ``component_id``. Other columns
    are ignored, and empty input returns no rows. A task holds about ``part_size`` shingles at a
    time, or all the shingles of a single longer text.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the threshold is from 1 to 100 percent"
        )
    with workspace(documents.sparkSession) as store:
        profiles = _build_profiles(documents, width, percent, part_size, store)
        is_linkable = F.col("signature").isNotNull()
        # Rows with the same signature differ only in shingles unique to them, so they have the
        # same similarity to every other row and one representative is enough.
        representative_columns = (
            F.first(name).alias(name) for name in ("size", "shared", "anchor")
        )
        shingle_sets = store(
            profiles.filter(is_linkable)
            .groupBy("signature")
            .agg(
                F.min("row").alias("node"),
                F.min("doc_id").alias("least_id"),
                F.count("*").alias("copies"),
                *representative_columns,
            )
        )
        tiles = store(build_tiles(shingle_sets))
        candidates = store(find_candidate_tile_pairs(tiles, percent))
        if count_links:
            links = store(find_all_links(tiles, candidates, percent))
        else:
            links = find_spanning_links(tiles, candidates, percent, store)
        doc_signatures = profiles.select("doc_id", "size", "signature")
        labeled = skew_safe_join(
            doc_signatures.filter(is_linkable),
            _label_signatures(shingle_sets, links),
            "signature",
            "left",
        )
        components = keep(
            labeled.unionByName(
                doc_signatures.filter(~is_linkable), allowMissingColumns=True
            ).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component_id", "doc_id").alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
            )
        )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the lowest-id document in each ``find_near_duplicates`` component, with all columns.

    Rows with the same id and text are deduplicated to one. Rows with a null id are otherwise kept.
    """
    duplicate_ids = materialize(
        find_near_duplicates(documents, count_links=False, **options)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(doc_id > component_id) AS n_later"),
        )
        .filter("n_rows > 1 OR n_later > 0")
    )
    join_condition = documents["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    # Compare texts only for rows whose id occurs more than once.
    repeated_id_docs = documents.join(
        duplicate_ids.filter("n_later = 0"), join_condition, "left_semi"
    )
    unique_docs = documents.join(duplicate_ids, join_condition, "left_anti")
    if duplicate_ids.filter("n_later = 0").isEmpty():
        return unique_docs
    return unique_docs.union(repeated_id_docs.dropDuplicates(["doc_id", "text"]))


def _build_profiles(
    documents: DataFrame, width: int, percent: int, part_size: int, store: Store
) -> DataFrame:
    """Build a ``PROFILE_SCHEMA`` row with a row id per document from corpus-wide shingle counts."""

    def get_shingle_keys(columns: Columns) -> Columns:
        return [_hash_shingles(WordBlock(*columns), width)[0]]

    def drop_singletons(shard: int, columns: Columns) -> Columns:
        return [column[columns[1] > 1] for column in columns]

    with workspace(documents.sparkSession) as temp_store:
        blocks = temp_store(build_word_blocks(documents, part_size))
        n_shards = count_entries(blocks) // part_size + 1
        repeated_shingles = sum_by_key(
            blocks,
            lambda block: [*get_shingle_keys(block), None],
            1,
            n_shards,
            drop_singletons,
        )
        counts = lookup_keys_in_passes(
            blocks,
            get_shingle_keys,
            ShardedTable(temp_store(repeated_shingles), n_shards),
            1,
            temp_store,
        )
        profiles = map_parts_with_lookups(
            blocks, [counts], partial(_profile_block, width, percent), PROFILE_SCHEMA
        )
        return store(profiles.withColumn("row", F.monotonically_increasing_id()))


def _hash_shingles(block: WordBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle in a block, including duplicates."""
    padded_lengths = np.where(block.lengths > 0, np.maximum(block.lengths, width), 0)
    words = np.zeros(padded_lengths.sum(), np.int64)
    offsets = lengths_to_offsets(padded_lengths)[:-1]
    words[concat_ranges(offsets, block.lengths)] = block.words[block.places]
    n_shingles = np.maximum(padded_lengths - width + 1, 0)
    hashes = hash_windows(words, width)[concat_ranges(offsets, n_shingles)]
    return hashes.view(np.int64), segment_ids(n_shingles)


def _profile_block(
    width: int, percent: int, number: int, columns: Columns, found: Columns
) -> list:
    """Return each text's shingle count and, if there are enough for a link, its repeated shingles.

    Repeated shingles are sorted rarest first. ``anchor`` is a min-hash that near-duplicates usually
    share; it excludes the much more frequent shingles that come from boilerplate.
    """
    block = WordBlock(*columns)
    hashes, text_indices = _hash_shingles(block, width)
    counts = found[0] if found else np.zeros_like(hashes)
    n_texts = len(block.lengths)
    repeated_rows = np.flatnonzero(counts)
    offsets = lengths_to_offsets(
        np.bincount(text_indices[repeated_rows], minlength=n_texts)
    )
    sizes = np.bincount(text_indices[counts == 0], minlength=n_texts)
    shared, anchors, signatures = ([None] * n_texts for _ in range(3))
    for i in np.flatnonzero(np.diff(offsets)).tolist():
        rows = repeated_rows[offsets[i] : offsets[i + 1]]
        rows = rows[np.lexsort([hashes[rows], counts[rows]])]
        rows = rows[row_change_mask(hashes[rows])]
        sizes[i] += len(rows)
        if 100 * len(rows) >= percent * sizes[i]:
            non_boilerplate = rows[counts[rows] <= 2 * counts[rows[len(rows) // 2]]]
            shared[i], anchors[i] = (
                hashes[rows].tobytes(),
                hashes[non_boilerplate].min(),
            )
            signatures[i] = xxhash.xxh3_128_digest(shared[i], int(sizes[i]))
    return [block.ids(), sizes, shared, anchors, signatures]


def _label_signatures(shingle_sets: DataFrame, found: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``signature`` that has a link."""
    link_counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_sets = (
        shingle_sets.select("signature", "node", "least_id")
        .join(link_counts, "node")
        .join(connected_components(found.select("node", "parent")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = linked_sets.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return skew_safe_join(linked_sets, component_ids, "component").select(
        "signature", "component_id", "n_links"
    )
