"""Tests for packed tables and batch helpers against dict- and list-based references."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendflow.llm.batches import rebatch_by_size, rebatch_by_key, with_computed_columns
from lendflow.llm.grouping import BucketedGroups
from lendflow.llm.packed import (
    combine_and_partition,
    pack_columns,
    unpack,
    lookup_in_shard,
)
from lendflow.llm.words import split_words, hash_words
from lendflow.llm.workspace import workspace
from lendflow.sinks.files import HadoopFileSystem
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, words_of

INTEGERS = st.lists(st.integers(-(2**63), 2**63 - 1))


@given(INTEGERS, st.lists(st.floats(allow_nan=False)))
def test_pack_unpack_round_trip(integers, floats):
    columns = [
        np.array(integers, np.int64),
        np.array(sorted(integers), np.int64),
        np.array(floats),
    ]
    assert [c.tolist() for c in unpack(pack_columns(columns))] == [
        integers,
        sorted(integers),
        floats,
    ]


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**40])] * 3)), st.integers(1, 5))
def test_combine_and_partition_emits_each_key_once_with_its_count(keys, n_shards):
    payloads = combine_and_partition(
        0, list(np.array(keys, np.int64).reshape(-1, 3).T), [None], n_shards
    )[2]
    entries = [
        entry for payload in payloads for entry in zip(*unpack(payload), strict=True)
    ]
    assert sorted(entries) == sorted((*key, n) for key, n in Counter(keys).items())


def test_splits_words_only_on_ascii_whitespace():
    texts = [(text or "").lower() for text in EDGE_CASE_TEXTS]
    words = split_words(pa.array(texts))
    assert words.distinct.take(words.places).to_pylist() == words_of(" ".join(texts))
    assert words.lengths.tolist() == [len(words_of(text)) for text in texts]


def test_word_hashes_match_spark_xxhash64(spark):
    spark_hashes = rows(
        create_documents_df(spark, ["", "école"]).select("doc_id", F.xxhash64("text"))
    )
    assert hash_words(pa.array(["", "école"])).tolist() == [
        value for _, value in spark_hashes
    ]


def test_rebatching_preserves_all_rows():
    batches = [pa.record_batch({"text": ["x" * 84] * n}) for n in (1, 1, 30, 2)]
    assert [len(batch) for batch in rebatch_by_size(batches, "text", 800)] == [
        8,
        8,
        8,
        8,
        2,
    ]
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3, 3])]
    actual = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert actual == [[1], [2, 2, 2], [3, 3]]


def test_computed_columns_overwrite_same_name_columns_and_preserve_special_names(spark):
    extra_columns = {
        "a.b": F.lit(1),
        "_source": F.lit(2),
        "_kept0": F.lit(3),
        "COPY": F.lit(4),
    }
    df = create_documents_df(spark, ["x"]).withColumns(extra_columns)
    result_df = with_computed_columns(
        df, F.col("text"), lambda texts: [texts], "copy string"
    )
    assert result_df.columns == ["doc_id", "text", "a.b", "_source", "_kept0", "copy"]
    assert [tuple(row) for row in result_df.collect()] == [(0, "x", 1, 2, 3, "x")]


def test_workspace_deletes_tables_on_exit(spark):
    with workspace(spark) as store:
        path = store(spark.range(3)).inputFiles()[0]
        assert HadoopFileSystem(spark, path).exists(path)
    assert not HadoopFileSystem(spark, path).exists(path)


KEYS = st.tuples(*[st.sampled_from([0, 1, 2, 5, 2**33])] * 3)


@given(st.dictionaries(KEYS, st.integers(1, 9), min_size=1), st.lists(KEYS, min_size=1))
def test_shard_lookup_returns_stored_value_or_zero(values_by_key, query_keys):
    shard_columns = list(
        np.array(sorted((*key, value) for key, value in values_by_key.items())).T
    )
    (actual,) = lookup_in_shard(list(np.array(query_keys).T), shard_columns, 1)
    assert actual.tolist() == [values_by_key.get(key, 0) for key in query_keys]


# Adjacent large values map to the same bucket, as do all keys whose first column is large.
CLOSE_KEYS = st.tuples(
    *[st.sampled_from([0, 1, 2, 2**62, 2**62 + 1, 2**64 - 2, 2**64 - 1])] * 2
)


@given(st.lists(CLOSE_KEYS))
def test_groups_are_exact_and_sorted_despite_bucket_collisions(keys):
    groups = BucketedGroups(list(np.array(keys, np.uint64).reshape(-1, 2).T))
    counts = Counter(keys)
    distinct_keys = sorted(set(keys))
    assert (
        list(zip(*(c.view(np.uint64).tolist() for c in groups.keys()), strict=True))
        == distinct_keys
    )
    assert groups.first_rows().tolist() == [keys.index(key) for key in distinct_keys]
    assert groups.spread(groups.sums(None)).tolist() == [counts[key] for key in keys]
    assert groups.sums(np.full(len(keys), 0.5)).tolist() == [
        counts[key] / 2 for key in distinct_keys
    ]
