"""Helpers for applying Python functions to a DataFrame in Arrow batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendflow.llm.arrays import slice_by_weight
from lendflow.llm.corpus import restore_input_columns, alias_input_columns
from lendflow.llm.memory import reuse_freed_memory, configure_arrow_batch_size

# Intermediate arrays use a few dozen bytes of memory per byte of text.
BATCH_BYTES = 1 << 20


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with memory settings tuned for long texts."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        return func(batches)

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` of ``column`` per batch. Rows are never split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 16
        for row_slice in slice_by_weight(sizes, max(target_bytes // 8, 1)):
            buffer.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
            if buffered_bytes >= target_bytes:
                yield _concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate batches, skipping the copy for a single batch (the usual case for long texts)."""
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by ``key``."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        last_group_start = combined[key].index(combined[key][-1]).as_py()
        if last_group_start:
            yield combined[:last_group_start]
        remainder = [combined[last_group_start:]]
    yield from remainder


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    result_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the ``result_ddl`` columns by applying ``compute`` to batches of string or binary values.

    All rows and columns are preserved, except that a result replaces a column of the same name.
    """
    aliased_df, original_names = alias_input_columns(df, _source=source)
    result_schema = arrow_schema(result_ddl)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "_source", batch_bytes):
            *passthrough, values = batch.columns
            computed = to_record_batch(compute(values), result_schema).columns
            yield pa.record_batch(
                [*passthrough, *computed], names=[*original_names, *result_schema.names]
            )

    schema = StructType(
        [*aliased_df.schema.fields[:-1], *StructType.fromDDL(result_ddl)]
    )
    computed = {name: F.col(name) for name in result_schema.names}
    return restore_input_columns(
        map_batches(aliased_df, append_columns, schema), original_names, **computed
    )
