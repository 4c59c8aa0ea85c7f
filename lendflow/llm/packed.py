"""Aggregations and lookups over keys too numerous to store as one Spark row each.

A corpus has about as many n-grams as words, so one row per n-gram would shuffle several times the
size of the corpus. Instead, each row is a *part*: about a million entries, stored as compressed
columns. A table is hash-partitioned into *shards* on the full key, and Spark shuffles one
*message* from each part to each shard. A part sends each key once, so hot keys cause no skew.

With very many shards, each message would shrink to a few entries, so the shuffle runs in multiple
hops. A message is addressed to a *span* of shards, which has one *relay* per shard. Each relay
merges about a part's worth of the span's messages and forwards them. At any corpus size, a task
therefore holds about one part, and a row holds about a thousand entries or more.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.llm.arrays import row_change_mask, hash_rows
from lendflow.llm.batches import arrow_schema, map_batches, to_record_batch
from lendflow.llm.grouping import Columns, BucketedGroups
from lendflow.llm.memory import reuse_freed_memory
from lendflow.llm.workspace import Store

PART_SCHEMA = "part bigint, n_entries bigint, entries array<binary>"
_MESSAGE_SCHEMA = "part bigint, sender bigint, entries array<binary>"
# A table shard or its reply to one part. Separate columns let each be read without the other.
_SHARD_OR_REPLY_SCHEMA = f"{PART_SCHEMA}, asker bigint, reply array<binary>"
# Maximum number of messages a part sends. Does not affect results.
FAN_OUT = 1024
_INTEGERS, _ASCENDING, _FLOATS = range(3)
# Repeated byte sequences in this data are coincidental, so only long matches are worth encoding.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "min_match": 7,
    "hash_log": 6,
}


class ShardedTable(NamedTuple):
    """One ``PART_SCHEMA`` row per non-empty shard, holding sorted key columns and then values."""

    parts: DataFrame
    n_shards: int


class LookupResults(NamedTuple):
    """Values looked up for each part's keys. ``map_parts_with_lookups`` joins them to the parts."""

    rows: DataFrame
    groups_of: Callable[[Columns], BucketedGroups]

    def stored(self, store: Store) -> LookupResults:
        """Return these results eagerly materialized in ``store``."""
        return self._replace(rows=store(self.rows))


def pack_columns(columns: Iterable[np.ndarray]) -> list[bytes]:
    """Compress columns of integers or floats."""
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    )
    return [_pack_column(column, compressor) for column in columns]


def unpack(entries: Iterable[bytes]) -> Columns:
    """Decompress the output of ``pack_columns`` into 64-bit integer and float columns."""
    decompressor = zstandard.ZstdDecompressor()
    return [_unpack_column(data, decompressor) for data in entries]


def to_part_row(part_id: int, columns: Columns) -> list[list]:
    """Build one ``PART_SCHEMA`` row in columnar form. ``n_entries`` is the last column's length."""
    return [[part_id], [len(columns[-1])], [pack_columns(columns)]]


def count_entries(parts: DataFrame) -> int:
    """Return the total number of entries in ``parts``."""
    return parts.agg(F.sum("n_entries")).first()[0] or 0


def select_first_columns(parts: DataFrame, n_columns: int) -> DataFrame:
    """Keep the first ``n_columns`` packed columns, so the rest are not shuffled or unpacked."""
    return parts.withColumn("entries", F.slice("entries", 1, n_columns))


def map_parts(
    parts: DataFrame, func: Callable[[int, Columns], Sequence], ddl: str
) -> DataFrame:
    """Apply ``func`` to each part's id and unpacked entries. It returns rows in columnar form."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_id, entries in zip(*batch.columns, strict=True):
                yield to_record_batch(
                    func(part_id.as_py(), unpack(entries.as_py())), schema
                )

    return map_batches(parts.select("part", "entries"), process_batches, ddl)


def combine_and_partition(
    sender: int, keys: Columns, values: Sequence, n_shards: int, span: int = 1
) -> list[list]:
    """Sum ``values`` by key into one message per span of shards. A None column counts as ones."""
    groups = _group_by_destination(keys, n_shards, span)
    destinations = groups.by_bucket()
    columns = [*groups.keys(), *map(groups.sums, values)]
    payloads = [
        pack_columns(column[rows] for column in columns)
        for rows in destinations.values()
    ]
    return [list(destinations), [sender] * len(payloads), payloads]


def sum_by_key(
    parts: DataFrame,
    entries_fn: Callable[..., Sequence],
    key_width: int,
    n_shards: int,
    finalize: Callable[[int, Columns], Columns] = lambda shard, columns: columns,
    given: Sequence[LookupResults] = (),
    onto: DataFrame | None = None,
    stopover: Store = lambda messages: messages,
) -> DataFrame:
    """Sum values by key into shards, where ``entries_fn`` returns a part's key and value columns.

    ``entries_fn`` also receives the part's results from the ``given`` lookups. A value column that
    is None counts as ones. If ``onto`` holds the parts of an identically sharded table, the sums
    are added to it, treating its missing values as zeros. If provided, ``stopover`` materializes
    the output of each relay hop, which frees the upstream shuffle files.
    """
    spans = _shard_spans_per_hop(n_shards)

    def build_messages(span: int, sender: int, entries: Sequence) -> list[list]:
        return combine_and_partition(
            sender, entries[:key_width], entries[key_width:], n_shards, span
        )

    def combine_part(
        part_id: int, columns: Columns, *lookup_values: Columns
    ) -> list[list]:
        return build_messages(spans[0], part_id, entries_fn(columns, *lookup_values))

    def forward_messages(span: int, relay_id: int, rows: pa.Table) -> list[list]:
        return build_messages(span, relay_id, _merge_messages(rows))

    def reduce_shard(shard: int, rows: pa.Table) -> list[list]:
        columns = _merge_messages(rows)
        groups = BucketedGroups(columns[:key_width])
        sums = map(groups.sums, columns[key_width:])
        return to_part_row(shard, finalize(shard, [*groups.keys(), *sums]))

    messages = map_parts_with_lookups(parts, given, combine_part, _MESSAGE_SCHEMA)
    for span, next_span in pairwise(spans):
        relayed = _apply_per_part(
            _route_to_relays(messages, span),
            partial(forward_messages, next_span),
            _MESSAGE_SCHEMA,
        )
        messages = stopover(relayed)
    return _apply_per_part(
        messages if onto is None else messages.union(_shards_as_messages(onto)),
        reduce_shard,
        PART_SCHEMA,
    )


def lookup_keys(
    parts: DataFrame,
    key_fn: Callable[[Columns], Columns],
    table: ShardedTable,
    n_values: int,
) -> LookupResults:
    """Look up the first ``n_values`` values for each part's keys. Missing keys get zeros."""

    def probe_shard(shard: int, rows: pa.Table) -> list[list]:
        request_rows, shard_rows = (
            rows.filter(predicate(rows["sender"]))
            for predicate in (pc.is_valid, pc.is_null)
        )
        if not request_rows:
            return [[], [], []]
        *keys, senders = _unpack_requests(request_rows)
        return _build_replies(
            shard, senders, lookup_in_shard(keys, _merge_messages(shard_rows), n_values)
        )

    def handle_requests(requests: DataFrame) -> DataFrame:
        return _apply_per_part(
            requests.union(_shards_as_messages(table.parts)),
            probe_shard,
            _MESSAGE_SCHEMA,
        )

    return _scatter_gather(parts, key_fn, None, table.n_shards, handle_requests)


def plan_lookup_passes(n_shards: int) -> list[Column]:
    """Return filters that split parts into passes, to reduce the peak disk usage of a lookup.

    Every hop leaves a copy of the keys on disk until a result is materialized. The lookup therefore
    uses as many passes as there are hops, and each pass's copies are freed before the next starts.
    """
    n_passes = len(_shard_spans_per_hop(n_shards))
    return [F.pmod(F.xxhash64("part"), n_passes) == i for i in range(n_passes)]


def lookup_keys_in_passes(
    parts: DataFrame,
    key_fn: Callable[[Columns], Columns],
    table: ShardedTable,
    n_values: int,
    store: Store,
) -> LookupResults:
    """Run ``lookup_keys`` per ``plan_lookup_passes`` filter, materializing results in ``store``."""
    batches = map(parts.where, plan_lookup_passes(table.n_shards))
    results = [
        lookup_keys(batch, key_fn, table, n_values).stored(store) for batch in batches
    ]
    return results[0]._replace(
        rows=reduce(DataFrame.union, (result.rows for result in results))
    )


def count_and_lookup(
    parts: DataFrame,
    key_fn: Callable[[Columns], Columns],
    count_fn: Callable[[int, Columns], np.ndarray | None],
    n_shards: int,
    store: Store,
    value_fn: Callable[[int, np.ndarray], Columns] = lambda shard, totals: [totals],
) -> tuple[ShardedTable, LookupResults]:
    """Combine ``sum_by_key`` and ``lookup_keys`` in a single round trip.

    Return the table of counts by key and the totals for every part's keys, both materialized in
    ``store``. ``count_fn`` receives a part's id and entries; a None result counts as ones. A part
    with zero counts only performs a lookup, as keys with a total of 0 are left out of the table.
    ``value_fn`` can map a shard's totals to other value columns; the first is the lookup result.
    """

    def count_shard(shard: int, rows: pa.Table) -> list[list]:
        *keys, counts, senders = _unpack_requests(rows)
        groups = BucketedGroups(keys)
        totals = groups.sums(counts)
        values = value_fn(shard, totals)
        has_count = totals > 0
        part_row = to_part_row(
            shard, [column.compress(has_count) for column in (*groups.keys(), *values)]
        )
        requesters, shard_ids, replies = _build_replies(
            shard, senders, [groups.spread(values[0])]
        )
        nulls = [None] * len(requesters)
        shard_row = [*part_row, [None], [None]]
        reply_rows = [shard_ids, nulls, nulls, requesters, replies]
        return [head + tail for head, tail in zip(shard_row, reply_rows, strict=True)]

    def handle_requests(requests: DataFrame) -> DataFrame:
        materialized.append(
            store(_apply_per_part(requests, count_shard, _SHARD_OR_REPLY_SCHEMA))
        )
        replies = (
            materialized[0].filter("asker IS NOT NULL").select("asker", "part", "reply")
        )
        return replies.toDF("part", "sender", "entries")

    materialized: list[DataFrame] = []
    totals = _scatter_gather(parts, key_fn, count_fn, n_shards, handle_requests)
    table = ShardedTable(
        materialized[0].filter("n_entries > 0").drop("asker", "reply"), n_shards
    )
    return table, (
        totals.stored(store) if len(_shard_spans_per_hop(n_shards)) > 1 else totals
    )


def map_parts_with_lookups(
    parts: DataFrame,
    lookups: Sequence[LookupResults],
    func: Callable[..., Sequence],
    ddl: str,
) -> DataFrame:
    """Like ``map_parts``, but ``func`` also receives each lookup's values, aligned with its keys.

    A part that requested no keys receives no columns for that lookup.
    """
    if not lookups:
        return map_parts(parts, func, ddl)
    group_fns = [lookup.groups_of for lookup in lookups]

    def join_lookups(part_id: int, rows: pa.Table) -> Sequence:
        payloads_by_source = [[] for _ in range(len(group_fns) + 1)]
        for row in sorted(rows.to_pylist(), key=lambda row: row["sender"]):
            payloads_by_source[row["lookup"]].append(row["entries"])
        columns = unpack(payloads_by_source.pop()[0])
        lookup_values = []
        for group_fn, replies in zip(group_fns, payloads_by_source, strict=True):
            groups, values = group_fn(columns), zip(*map(unpack, replies), strict=True)
            lookup_values.append(
                [groups.spread(np.concatenate(column)) for column in values]
            )
        return func(part_id, columns, *lookup_values)

    sources = [
        *(lookup.rows for lookup in lookups),
        parts.withColumn("sender", F.lit(0)),
    ]
    tagged = (
        rows.select("part", "sender", "entries", F.lit(i).alias("lookup"))
        for i, rows in enumerate(sources)
    )
    return _apply_per_part(reduce(DataFrame.union, tagged), join_lookups, ddl)


def lookup_in_shard(keys: Columns, shard_columns: Columns, n_values: int) -> Columns:
    """Return the shard's first ``n_values`` values for each key, or zeros if the key is missing."""
    if not shard_columns or not len(shard_columns[0]):
        return [np.zeros_like(keys[0])] * n_values
    groups = BucketedGroups(
        [
            np.concatenate(pair)
            for pair in zip(shard_columns[: len(keys)], keys, strict=True)
        ]
    )
    # The shard's rows come first, so a missing key indexes past them and clips to the appended 0.
    rows = groups.spread(groups.first_rows())[len(shard_columns[0]) :]
    return [
        np.append(column, 0).take(rows, mode="clip")
        for column in shard_columns[len(keys) :][:n_values]
    ]


def _scatter_gather(
    parts: DataFrame,
    key_fn: Callable[[Columns], Columns],
    count_fn: Callable[[int, Columns], np.ndarray | None] | None,
    n_shards: int,
    handle_requests: Callable[[DataFrame], DataFrame],
    hop: int = 0,
) -> LookupResults:
    """Send each part's keys and optional counts to the shards, and route the replies back."""
    span = _shard_spans_per_hop(n_shards)[hop]

    def build_requests(part_id: int, columns: Columns) -> list[list]:
        counts = [count_fn(part_id, columns)] if count_fn else []
        return combine_and_partition(part_id, key_fn(columns), counts, n_shards, span)

    def get_relay_keys(columns: Columns) -> Columns:
        return columns[: -2 if count_fn else -1]

    def forward_replies(
        relay_id: int, columns: Columns, lookup_values: Columns
    ) -> list[list]:
        return _build_replies(relay_id // span, columns[-1], lookup_values)

    requests = map_parts(parts, build_requests, _MESSAGE_SCHEMA)
    if span == 1:
        replies = handle_requests(requests)
    else:
        relays = _apply_per_part(
            _route_to_relays(requests, span),
            lambda relay_id, rows: to_part_row(relay_id, _unpack_requests(rows)),
            PART_SCHEMA,
        )
        relay_count_fn = count_fn and (lambda relay_id, columns: columns[-2])
        next_hop_results = _scatter_gather(
            relays, get_relay_keys, relay_count_fn, n_shards, handle_requests, hop + 1
        )
        replies = map_parts_with_lookups(
            relays, [next_hop_results], forward_replies, _MESSAGE_SCHEMA
        )
    # Replies omit the keys; sorting the keys again recovers the position of each key's value.
    return LookupResults(
        replies, lambda part: _group_by_destination(key_fn(part), n_shards, span)
    )


def _apply_per_part(
    rows: DataFrame, func: Callable[[int, pa.Table], Sequence], ddl: str
) -> DataFrame:
    schema = arrow_schema(ddl)

    def process_group(group: pa.Table) -> pa.Table:
        reuse_freed_memory()
        return pa.Table.from_batches(
            [to_record_batch(func(group["part"][0].as_py(), group), schema)]
        )

    return rows.groupBy("part").applyInArrow(process_group, ddl)


def _shard_spans_per_hop(n_shards: int) -> list[int]:
    """Return the number of shards a message is addressed to at each hop, ending with one."""
    n_hops = max(math.ceil(math.log(n_shards, FAN_OUT)), 1)
    return [
        math.ceil(n_shards ** (1 / n_hops)) ** hops_left
        for hops_left in reversed(range(n_hops))
    ]


def _route_to_relays(messages: DataFrame, span: int) -> DataFrame:
    return messages.withColumn(
        "part", F.col("part") * span + F.pmod(F.xxhash64("sender"), span)
    )


def _shards_as_messages(parts: DataFrame) -> DataFrame:
    """Convert a table's shards to messages with a null sender."""
    return parts.select("part", F.lit(None).cast("bigint").alias("sender"), "entries")


def _merge_messages(messages: pa.Table) -> Columns:
    """Concatenate message entries in sender order, so float sums are deterministic on retry."""
    return _concat_columns(
        [unpack(row.as_py()) for row in messages.sort_by("sender")["entries"]]
    )


def _concat_columns(chunks: list[Columns]) -> Columns:
    return [
        np.concatenate(
            [
                chunk[i] if i < len(chunk) else np.zeros_like(chunk[0])
                for chunk in chunks
            ]
        )
        for i in range(max(map(len, chunks), default=0))
    ]


def _unpack_requests(messages: pa.Table) -> Columns:
    """Unpack the requested keys in sender order, appending each key's sender as the last column."""
    chunks = []
    for row in messages.sort_by("sender").to_pylist():
        keys = unpack(row["entries"])
        chunks.append([*keys, np.full(len(keys[0]), row["sender"])])
    return _concat_columns(chunks)


def _build_replies(responder: int, senders: np.ndarray, values: Columns) -> list[list]:
    requester_slices = _slices_by_value(senders)
    payloads = [
        pack_columns(column[rows] for column in values)
        for rows in requester_slices.values()
    ]
    return [list(requester_slices), [responder] * len(payloads), payloads]


def _slices_by_value(values: np.ndarray) -> dict[int, slice]:
    bounds = pairwise([*np.flatnonzero(row_change_mask(values)).tolist(), len(values)])
    return {int(values[start]): slice(start, stop) for start, stop in bounds}


def _group_by_destination(keys: Columns, n_shards: int, span: int) -> BucketedGroups:
    """Group equal keys, with one bucket per span of shards."""

    def assign_buckets(key_columns: Columns) -> np.ndarray:
        return ((hash_rows(key_columns) >> 32) * n_shards >> 32) // span

    return BucketedGroups(keys, -(-n_shards // span), assign_buckets)


def _pack_column(column: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    if column.dtype == np.float64:
        return bytes([_FLOATS, 8]) + zstandard.compress(column.tobytes(), 1)
    # Integers compress best when delta-encoded, if ascending, and split into byte planes.
    encoding = _INTEGERS
    column = np.ascontiguousarray(column, "<i8")
    if (column.view("<u8")[1:] >= column.view("<u8")[:-1]).all():
        encoding = _ASCENDING
        column = np.diff(column, prepend=0)
    width = max((int(column.view("<u8").max(initial=0)).bit_length() + 7) // 8, 1)
    stream = compressor.compressobj(width * len(column))
    blocks = [bytes([encoding, width])]
    for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
        blocks += stream.compress(plane.copy()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*blocks, stream.flush()])


def _unpack_column(data: bytes, decompressor: zstandard.ZstdDecompressor) -> np.ndarray:
    encoding = data[0]
    width = data[1]
    content = decompressor.decompress(memoryview(data)[2:])
    if encoding == _FLOATS:
        return np.frombuffer(content, np.float64)
    column = np.zeros(len(content) // width, "<i8")
    for byte_index, plane in enumerate(
        np.frombuffer(content, np.uint8).reshape(width, len(column))
    ):
        column.view(np.uint8)[byte_index::8] = plane
    return np.cumsum(column) if encoding == _ASCENDING else column
