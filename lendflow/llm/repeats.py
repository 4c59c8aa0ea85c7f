"""Exact substring deduplication: find and remove repeated strings of a minimum length in a corpus.

The corpus's suffix array is built in shards. Suffixes are partitioned by the anchor of their first
window (see ``passages``), so all occurrences of a repeat land in the same shard. Suffixes are
shuffled as part of their enclosing passage, and only if its anchor occurs more than once.
Identical passages are counted and indexed once. Each shard then scans its LCP interval tree for
maximal repeats (see ``suffix_array``).

Hashes are only used to select and partition candidates. Repeats are found by comparing bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendflow.llm.arrays import (
    as_bytes,
    row_change_mask,
    from_bytes,
    lengths_to_offsets,
    segment_ids,
    slice_by_weight,
    concat_ranges,
)
from lendflow.llm.batches import (
    BATCH_BYTES,
    arrow_schema,
    map_batches,
    rebatch_by_size,
    to_record_batch,
    rebatch_by_key,
)
from lendflow.llm.corpus import restore_input_columns, alias_input_columns
from lendflow.llm.passages import hash_byte_windows, split_passages
from lendflow.llm.suffix_array import (
    TEXT_START,
    SuffixArray,
    common_prefix,
    find_candidate_suffixes,
)
from lendflow.llm.workspace import Store, keep, workspace
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name

# The join key includes a checksum because ids may be duplicated or null.
TEXT_KEY = ["checksum", "doc_id"]
_POSITION_SCHEMA = "checksum bigint, doc_id bigint, start int"
_PASSAGE_SPAN_SCHEMA = f"{_POSITION_SCHEMA}, length int, anchor bigint, n_anchors int"
_PASSAGE_SCHEMA = f"{_POSITION_SCHEMA}, anchor bigint, before int, bytes binary"
_CONTENT_KEY = ["anchor", "digest"]
_EXTENT_SCHEMA = "anchor bigint, digest bigint, first int, end int"
_RESULT_SCHEMA = "kept binary, removed array<struct<start: int, end: int>>"

Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, shard_passages: int = 2000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Texts are compared as UTF-8 bytes, and matches never span documents. Returns every row and
    column, plus the merged ``removed`` byte spans and the ``kept`` bytes, which overwrite columns
    of those names. ``text`` is set to the kept bytes, with a replacement character wherever a
    multi-byte character was split.

    Null text stays null with empty ``kept``; empty or short text is unchanged. Duplicate rows count
    as repeats of each other, null ids are treated like any other id, and empty input returns no
    rows. Long texts are processed in sections and use a few times their size in memory.
    ``shard_passages`` caps the distinct passages per anchor in a task and does not affect results.
    """
    with workspace(documents.sparkSession) as store:
        extents = keep(
            _PassageShards(
                documents, min_bytes, shard_passages, store
            ).repeated_extents()
        )
    df, original_names = alias_input_columns(documents, **_text_columns())
    passthrough_columns = [
        alias for alias, name in original_names.items() if name.lower() != "text"
    ]
    df = _join_on_text_key(df, extents, "left").select(
        *passthrough_columns, "bytes", "extents"
    )
    schema = StructType([*df.schema.fields[:-2], *StructType.fromDDL(_RESULT_SCHEMA)])
    return restore_input_columns(
        map_batches(df, partial(_remove_extents, arrow_schema(_RESULT_SCHEMA)), schema),
        original_names,
        text=F.make_valid_utf8(F.col("kept").cast("string")),
        kept=F.coalesce("kept", F.lit(b"")),
        removed=F.col("removed"),
    )


def maximal_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    shard_passages: int = 2000,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the ``doc_id`` and byte ``start`` of every occurrence of every maximal repeat.

    Each repeat has a ``repeat_id`` (its SHA-256), a ``length`` of at least ``min_bytes`` and
    ``n_occurrences``. A repeat is maximal if extending it on either side would lose an occurrence.
    The occurrences cover exactly what ``remove_repeats`` removes, with the same edge case handling.

    Shards only match a repeat up to the end of its passage, which is sufficient for removal. This
    function extends each match to its full length. Maximal repeats can be nested, so the output
    can be far larger than the input: a run of n identical bytes has n * n / 2 occurrences.
    """
    with workspace(documents.sparkSession) as store:
        shards = _PassageShards(documents, min_bytes, shard_passages, store)
        starts = shards.repeat_starts().withColumnRenamed("extents", "starts")
        annotated_texts = _join_on_text_key(
            _join_on_text_key(shards.texts, starts), shards.repeated_extents()
        )
        suffixes = store(
            _map_partitions(annotated_texts, _extract_repeat_suffixes, _PASSAGE_SCHEMA)
        )
        return keep(
            union_by_name(
                _find_maximal_repeats(suffixes, min_bytes, block_bytes, store)
            )
        )


class _PassageShards:
    """Passages that may contain a repeat: all occurrences, and the distinct passages per anchor."""

    def __init__(
        self, documents: DataFrame, width: int, max_passages: int, store: Store
    ):
        if width < 1:
            raise ValueError("a repeat needs at least one byte")
        columns = {**_text_columns(), "start": F.lit(0), "before": F.lit(TEXT_START)}
        self.texts = documents.select(*columns.values()).toDF(*columns)
        self._width = width

        stride = max(width // 2, 1)
        occurrence_dfs = []
        distinct_dfs = []
        passages = self._shared_passages(stride, store)
        while True:
            passage_counts = store(
                passages.groupBy(*_CONTENT_KEY, "before", "bytes").count()
            )
            skewed_anchors = store(
                passage_counts.groupBy("anchor")
                .count()
                .filter(f"count > {max_passages}")
            )
            # At a stride of one, a passage is a single window and the anchor is its hash.
            if stride == 1 or skewed_anchors.isEmpty():
                break
            # A phrase that occurs in many contexts causes skew; longer anchors separate them.
            occurrence_dfs.append(
                skew_safe_join(passages, skewed_anchors, "anchor", "left_anti")
            )
            distinct_dfs.append(
                skew_safe_join(passage_counts, skewed_anchors, "anchor", "left_anti")
            )
            stride = max(stride // 4, 1)
            resplit = partial(_resplit_passages, width, stride)
            passages = store(
                _map_partitions(
                    skew_safe_join(passages, skewed_anchors, "anchor", "semi"),
                    resplit,
                    _PASSAGE_SCHEMA,
                )
            )
            passages = _with_digest(passages)
        self._placed = union_by_name([*occurrence_dfs, passages])
        self._distinct = union_by_name([*distinct_dfs, passage_counts])

    def repeated_extents(self) -> DataFrame:
        """Return, per text, possibly overlapping ``extents`` that cover all repeat occurrences."""
        return self._scan(_find_covered_extents)

    def repeat_starts(self) -> DataFrame:
        """Return, per text, ``extents`` that begin at the start of each maximal repeat."""
        return self._scan(_find_starting_extents)

    def _shared_passages(self, stride: int, store: Store) -> DataFrame:
        with workspace(self.texts.sparkSession) as temp_store:
            spans = temp_store(
                _map_partitions(
                    self.texts,
                    partial(_compute_passage_spans, self._width, stride),
                    _PASSAGE_SPAN_SCHEMA,
                )
            )
            shared_anchors = (
                spans.groupBy("anchor")
                .agg(F.sum("n_anchors").alias("n"))
                .filter("n > 1")
            )
            spans = skew_safe_join(spans, shared_anchors, "anchor", "left_semi")
            spans_per_text = store(
                _collect_per_text(spans, "cuts", "start", "length", "anchor")
            )
        return _with_digest(
            store(
                _map_partitions(
                    _join_on_text_key(self.texts, spans_per_text),
                    _extract_passages,
                    _PASSAGE_SCHEMA,
                )
            )
        )

    def _scan(self, find_extents: Callable[..., Batches]) -> DataFrame:
        by_anchor = self._distinct.repartition("anchor").sortWithinPartitions("anchor")
        extents = _map_partitions(
            by_anchor, partial(find_extents, self._width), _EXTENT_SCHEMA
        )
        occurrences = skew_safe_join(
            self._placed.select(*TEXT_KEY, "start", *_CONTENT_KEY),
            extents,
            _CONTENT_KEY,
        )
        absolute_bounds = {
            name: F.col("start") + F.col(name) for name in ("first", "end")
        }
        return _collect_per_text(
            occurrences.withColumns(absolute_bounds), "extents", *absolute_bounds
        )


def _find_maximal_repeats(
    suffixes: DataFrame, width: int, block_bytes: int, store: Store
) -> Iterator[DataFrame]:
    """Yield the maximal repeats among full suffixes, range-partitioned into suffix array blocks.

    Each block resolves the LCP intervals it fully contains. Suffixes in an interval that reaches a
    block boundary are truncated to that interval's prefix, which makes most of them identical, and
    are sorted again in the next iteration.
    """
    n_blocks = None
    ddl = "digest bigint, length int, n_occurrences bigint"
    while n_blocks != 1:
        suffixes = _with_digest(suffixes)
        suffix_counts = store(suffixes.groupBy("digest", "before", "bytes").count())
        n_blocks = (
            suffix_counts.agg(F.sum(F.length("bytes"))).first()[0] or 0
        ) // block_bytes + 1
        sorted_suffixes = suffix_counts.repartitionByRange(
            n_blocks, "bytes"
        ).sortWithinPartitions("bytes")
        scan = partial(
            _scan_suffix_blocks, width, block_bytes if n_blocks > 1 else None
        )
        matches = skew_safe_join(
            suffixes, store(_map_partitions(sorted_suffixes, scan, ddl)), "digest"
        )
        matches = matches.withColumn("bytes", F.substring("bytes", 1, "length"))
        yield matches.filter("n_occurrences > 0").select(
            F.sha2("bytes", 256).alias("repeat_id"),
            "length",
            "n_occurrences",
            "doc_id",
            "start",
        )
        suffixes = matches.filter("n_occurrences = 0").select(
            "doc_id", "start", "before", "bytes"
        )
        suffixes = store(suffixes)
        block_bytes = 2 * block_bytes


def _text_columns() -> dict[str, Column]:
    doc_id = F.col("doc_id").cast("bigint")
    content = F.col("text").cast("binary")
    return {"checksum": F.xxhash64(doc_id, content), "doc_id": doc_id, "bytes": content}


def _with_digest(passages: DataFrame) -> DataFrame:
    return passages.withColumn("digest", F.xxhash64("before", "bytes"))


def _collect_per_text(df: DataFrame, output_column: str, *fields: str) -> DataFrame:
    return df.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.collect_set(F.struct(*fields))).alias(output_column)
    )


def _join_on_text_key(
    texts: DataFrame, per_text: DataFrame, how: str = "inner"
) -> DataFrame:
    renamed = per_text.withColumnsRenamed({name: f"_{name}" for name in TEXT_KEY})
    join_condition = F.expr("checksum = _checksum AND doc_id <=> _doc_id")
    return texts.join(renamed, join_condition, how).drop("_checksum", "_doc_id")


def _map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterator[list]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield lists of columns matching ``ddl``."""
    schema = arrow_schema(ddl)
    return map_batches(
        df, lambda batches: (to_record_batch(c, schema) for c in func(batches)), ddl
    )


def _compute_passage_spans(width: int, stride: int, batches: Batches) -> Iterator[list]:
    for batch in rebatch_by_size(batches, "bytes", BATCH_BYTES):
        for text_indices, *span_columns in split_passages(
            *as_bytes(batch["bytes"]), width, stride
        ):
            yield [*batch.select(TEXT_KEY).take(text_indices).columns, *span_columns]


def _extract_passages(batches: Batches) -> Iterator[list]:
    for batch in batches:
        span_columns = (field.to_numpy() for field in batch["cuts"].flatten().flatten())
        yield from _slice_passages(
            batch, segment_ids(batch["cuts"].value_lengths().to_numpy()), *span_columns
        )


def _resplit_passages(width: int, stride: int, batches: Batches) -> Iterator[list]:
    for batch in rebatch_by_size(batches, "bytes", BATCH_BYTES):
        for spans in split_passages(*as_bytes(batch["bytes"]), width, stride):
            yield from _slice_passages(
                batch, spans.texts, spans.starts, spans.lengths, spans.anchors
            )


def _extract_repeat_suffixes(batches: Batches) -> Iterator[list]:
    """Yield the bytes from each repeat start to the end of its enclosing repeated span."""
    for batch in batches:
        for row in range(batch.num_rows):
            starts = batch["starts"][row].values.field("first").to_numpy()
            span_starts, span_ends = _merged(batch["extents"][row])
            lengths = (
                span_ends[np.searchsorted(span_starts, starts, "right") - 1] - starts
            )
            yield from _slice_passages(
                batch, np.full_like(starts, row), starts, lengths, 0 * starts
            )


def _slice_passages(
    batch: pa.RecordBatch, row_indices, starts, lengths, anchors
) -> Iterator[list]:
    """Slice byte ranges from a batch of texts or passages and yield them as passage columns."""
    data, offsets = as_bytes(batch["bytes"])
    for chunk in slice_by_weight(lengths, BATCH_BYTES):
        *key_columns, base_offsets, preceding_bytes = (
            batch.select([*TEXT_KEY, "start", "before"])
            .take(row_indices[chunk])
            .columns
        )
        positions = offsets[row_indices[chunk]] + starts[chunk]
        preceding_bytes = np.where(
            starts[chunk] > 0, data[positions - 1], preceding_bytes.to_numpy()
        )
        content = from_bytes(
            data[concat_ranges(positions, lengths[chunk])],
            lengths_to_offsets(lengths[chunk]),
        )
        yield [
            *key_columns,
            base_offsets.to_numpy() + starts[chunk],
            anchors[chunk],
            preceding_bytes,
            content,
        ]


def _find_repeat_occurrences(
    batch: pa.RecordBatch, width: int, preceding_bytes
) -> tuple[np.ndarray, ...]:
    """Return the passage index, start and end of the longest maximal repeat at each repeat start."""
    data, offsets = as_bytes(batch["bytes"])
    n_windows = np.diff(offsets) - width + 1
    positions = concat_ranges(offsets[:-1], n_windows)
    passage_indices = segment_ids(n_windows)
    left_context = data[positions - 1].astype(np.int16)
    left_context[lengths_to_offsets(n_windows)[:-1]] = preceding_bytes
    candidates = find_candidate_suffixes(
        hash_byte_windows(data, width)[positions], left_context
    )
    positions = positions[candidates]
    passage_indices = passage_indices[candidates]
    content = data.tobytes()

    bounds = zip(positions.tolist(), offsets[passage_indices + 1].tolist(), strict=True)
    suffixes = [content[start:end] for start, end in bounds]
    suffix_array = SuffixArray(
        suffixes, left_context[candidates], batch["count"].to_numpy()[passage_indices]
    )
    lengths = suffix_array.longest_repeats(width)
    is_repeat_start = row_change_mask(suffix_array.order) & (lengths > 0)
    suffix_indices = suffix_array.order[is_repeat_start]
    starts = positions[suffix_indices] - offsets[passage_indices[suffix_indices]]
    return passage_indices[suffix_indices], starts, starts + lengths[is_repeat_start]


def _find_covered_extents(width: int, batches: Batches) -> Iterator[list]:
    """Yield each passage's repeated extent, clipping repeats that start earlier so none is missed."""
    for batch in rebatch_by_key(
        rebatch_by_size(batches, "bytes", BATCH_BYTES), "anchor"
    ):
        passage_indices, starts, ends = _find_repeat_occurrences(
            batch, width, TEXT_START
        )
        # A passage has fewer windows than a window has bytes, so all its repeats overlap.
        min_start = np.full(batch.num_rows, width)
        max_end = np.zeros(batch.num_rows, np.int64)
        np.minimum.at(min_start, passage_indices, starts)
        np.maximum.at(max_end, passage_indices, ends)
        yield [
            *batch.select(_CONTENT_KEY).filter(max_end > 0).columns,
            min_start[max_end > 0],
            max_end[max_end > 0],
        ]


def _find_starting_extents(width: int, batches: Batches) -> Iterator[list]:
    for batch in rebatch_by_key(
        rebatch_by_size(batches, "bytes", BATCH_BYTES), "anchor"
    ):
        passage_indices, starts, ends = _find_repeat_occurrences(
            batch, width, batch["before"].to_numpy()
        )
        yield [*batch.select(_CONTENT_KEY).take(passage_indices).columns, starts, ends]


def _scan_suffix_blocks(
    width: int, block_bytes: int | None, batches: Batches
) -> Iterator[list]:
    """Yield each suffix's repeats, plus a zero-count row for a prefix other blocks may share."""
    for block in rebatch_by_size(batches, "bytes", block_bytes or sys.maxsize):
        suffixes, counts = block["bytes"].to_pylist(), block["count"].to_numpy()
        boundaries = [suffixes[0], suffixes[-1]] if block_bytes else [b""]
        boundary_lcp = np.array(
            [
                max(common_prefix(suffix, boundary) for boundary in boundaries)
                for suffix in suffixes
            ]
        )
        suffix_array = SuffixArray(suffixes, block["before"].to_numpy(), counts)
        repeats = np.array(list(suffix_array.maximal_repeats(width)), np.int64).reshape(
            -1, 3
        )
        lengths, starts, ends = repeats[
            repeats[:, 0] > boundary_lcp[suffix_array.order[repeats[:, 1]]]
        ].T
        is_first = row_change_mask(suffix_array.order)
        cumulative_counts = lengths_to_offsets(counts[suffix_array.order] * is_first)
        n_occurrences = cumulative_counts[ends] - cumulative_counts[starts]
        interval_sizes = ends - starts
        for chunk in slice_by_weight(interval_sizes, BATCH_BYTES):
            ranks = concat_ranges(starts[chunk], interval_sizes[chunk])
            repeat_indices = chunk.start + segment_ids(interval_sizes[chunk])
            ranks, repeat_indices = (
                ranks[is_first[ranks]],
                repeat_indices[is_first[ranks]],
            )
            yield [
                block["digest"].take(suffix_array.order[ranks]),
                lengths[repeat_indices],
                n_occurrences[repeat_indices],
            ]
        unresolved = np.flatnonzero(boundary_lcp >= width)
        yield [
            block["digest"].take(unresolved),
            boundary_lcp[unresolved],
            np.zeros_like(unresolved),
        ]


def _merged(extents: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted extents that overlap or touch, and return the resulting starts and ends."""
    starts, ends = (field.to_numpy() for field in extents.values.flatten())
    running_max_end = np.maximum.accumulate(ends)
    is_gap = starts[1:] > running_max_end[:-1]
    return starts[np.append(True, is_gap)], running_max_end[np.append(is_gap, True)]


def _remove_extents(added: pa.Schema, batches: Batches) -> Batches:
    for batch in batches:
        *passthrough_columns, texts, extents = batch.columns
        kept_bytes, removed_spans = texts.to_pylist(), [
            [] for _ in range(batch.num_rows)
        ]
        for row in np.flatnonzero(extents.is_valid()).tolist():
            starts, ends = (bounds.tolist() for bounds in _merged(extents[row]))
            gaps = zip([0, *ends], [*starts, None], strict=True)
            kept_bytes[row] = b"".join(
                [kept_bytes[row][start:end] for start, end in gaps]
            )
            removed_spans[row] = list(zip(starts, ends, strict=True))
        columns = [
            *passthrough_columns,
            *to_record_batch([kept_bytes, removed_spans], added).columns,
        ]
        yield pa.record_batch(columns, names=[*batch.schema.names[:-2], *added.names])
