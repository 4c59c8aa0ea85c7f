"""Tests for hash-based sampling of model training data."""

from __future__ import annotations

import pytest

from lendflow.llm import corpus
from lendflow.llm.corpus import first_by_hash, sample_by_id


@pytest.mark.parametrize(
    ("n_rows", "size"), [(0, 5), (40, 0), (40, 40), (40, 99), (3000, 100)]
)
def test_sample_selects_rows_with_lowest_id_hashes(spark, n_rows, size):
    doc_id_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id END AS doc_id"
    df = spark.range(n_rows, numPartitions=5).selectExpr(doc_id_expr, "id AS count")
    expected = first_by_hash(df.coalesce(1), size).collect()
    assert sample_by_id(df, size).collect() == expected
    assert len(expected) == min(n_rows, size)


def test_single_task_input_does_not_grow_with_partition_count(spark, monkeypatch):
    monkeypatch.setattr(corpus, "first_by_hash", lambda df, _size: df)
    candidates_df = sample_by_id(
        spark.range(200_000, numPartitions=50).toDF("doc_id"), 1000
    )
    assert 1000 <= candidates_df.count() <= 2200
