"""Select corpus documents that resemble a target dataset using importance resampling.

Bag-of-features models of the target and the corpus are built from hashed word n-grams. A document's
weight is the mean log ratio of the two models over its features. Adding Gumbel noise and taking the
top-k scores then samples without replacement in proportion to the ratio. See Xie, Santurkar, Ma and
Liang, "Data Selection for Language Models via Importance Resampling" (2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.llm.batches import arrow_schema, map_batches, to_record_batch
from lendflow.llm.corpus import restore_input_columns, alias_input_columns
from lendflow.llm.selection import ABOVE, kth_smallest, compare_to_pivot
from lendflow.llm.words import iter_word_chunks, build_translation_table
from lendflow.llm.workspace import keep, workspace
from lendflow.operators.multisets import union_by_name
from lendflow.operators.ranking import with_group_position

# Log ratios, weights and scores are natural logarithms stored as fixed-point integers (thousandths).
FIXED_POINT_SCALE = 1000
_ALPHANUMERIC_TABLE = build_translation_table(keep_digits=True)
_WEIGHTS_SCHEMA = (
    "doc_id bigint, checksum bigint, n_words bigint, n_features bigint, weight bigint"
)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length 1 to ``order``, bucketed by CRC-32 modulo ``n_buckets``.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    The words of an n-gram are joined by a single space.
    """

    order: int = 2
    n_buckets: int = 10_000

    def buckets(self, text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text chunk's word count and the buckets of the n-grams that end in it."""
        overlap: list[bytes] = []
        for chunk in iter_word_chunks(text or b"", _ALPHANUMERIC_TABLE):
            words = overlap + chunk
            ngram_hashes = [list(map(crc32, words))]
            for shift in range(1, self.order):
                ngram_hashes.append(
                    list(
                        map(
                            crc32,
                            words[shift:],
                            map(crc32, repeat(b" "), ngram_hashes[-1]),
                        )
                    )
                )
            new_hashes = (
                hashes[max(len(overlap) - shift, 0) :]
                for shift, hashes in enumerate(ngram_hashes)
            )
            yield len(chunk), np.fromiter(
                chain.from_iterable(new_hashes), np.int64
            ) % self.n_buckets
            overlap = words[max(len(words) - self.order + 1, 0) :]

    def counts(self, texts: DataFrame) -> list[int]:
        """Count the features in each bucket across all texts. Each task emits one histogram."""

        def build_histogram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.n_buckets, np.int64)
            for text in chain.from_iterable(
                batch["text"].to_pylist() for batch in batches
            ):
                for _, buckets in self.buckets(text):
                    np.add.at(counts, buckets, 1)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        partial_counts = map_batches(
            texts.select(_text_as_binary()), build_histogram, "bucket bigint, n bigint"
        )
        totals = dict(partial_counts.groupBy("bucket").sum("n").collect())
        return [totals.get(bucket, 0) for bucket in range(self.n_buckets)]


def compute_feature_log_ratios(
    documents: DataFrame, target: DataFrame, features: HashedNgramFeatures
) -> np.ndarray:
    """Return each bucket's floored log ratio of target to corpus frequency, with add-one smoothing."""
    target_counts = features.counts(target)
    corpus_counts = features.counts(documents)
    n_target, n_corpus = (
        float(sum(counts) + features.n_buckets)
        for counts in (target_counts, corpus_counts)
    )
    ratios = (
        (t + 1) * n_corpus / ((c + 1) * n_target)
        for t, c in zip(target_counts, corpus_counts, strict=True)
    )
    return np.array(
        [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    )


def rank_by_importance(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Score every document by importance and rank the sampled ones.

    Returns ``doc_id``, the text ``checksum``, ``n_features``, ``weight``, ``score`` and ``rank``.
    The weight is the floored mean of the feature log ratios, and the score adds noise that depends
    only on ``seed`` and the id. Of the rows with at least ``min_words`` words, ``percent`` percent
    are sampled, rounded down. They are ranked from 1 by descending score, with ties broken by id;
    all other rows have a null rank.

    A null or empty text has no features and weight 0. A null id gets the same noise as an empty id
    and sorts last in a tie. Duplicate rows are sampled and ranked individually, and other columns
    are ignored. An empty target is treated as uniform, and an empty corpus returns no rows. Long
    texts are scored in chunks. No text is shuffled, and only the sampled rows are sorted.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the share to draw is from 0 to 100 percent")
    weights = _compute_weights(
        documents, features, compute_feature_log_ratios(documents, target, features)
    )
    sort_columns = {
        "_lower": -F.col("score"),
        "_no_id": F.isnull("doc_id").cast("bigint"),
        "_id": F.coalesce("doc_id", F.lit(0)),
        "_text": F.col("checksum"),
        "_copy": F.monotonically_increasing_id(),
    }
    with workspace(documents.sparkSession) as materialize:
        scored = weights.withColumn("score", F.col("weight") + gumbel_noise(seed))
        scored = materialize(scored.withColumns(sort_columns))
        is_eligible = F.col("n_words") >= min_words
        keys = scored.filter(is_eligible).select(*sort_columns)
        is_sampled = F.lit(False)
        if n_sampled := percent * keys.count() // 100:
            is_sampled = is_eligible & (
                compare_to_pivot(keys.columns, kth_smallest(keys, n_sampled)) != ABOVE
            )
        sampled = with_group_position(scored.filter(is_sampled), [], keys.columns)
        ranked = union_by_name(
            [sampled.withColumnRenamed("position", "rank"), scored.filter(~is_sampled)]
        )
        return keep(
            ranked.select("doc_id", "checksum", "n_features", "weight", "score", "rank")
        )


def resample_documents(documents: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, with all input columns and a ``rank``.

    Any existing ``rank`` column is replaced. Rows with the same id and text are interchangeable.
    """
    ranks = rank_by_importance(documents, target, **options).filter("rank IS NOT NULL")
    ranks = ranks.select(F.struct("doc_id", "checksum").alias("key"), "rank")
    aliased, column_names = alias_input_columns(
        documents, key=F.struct(*_document_key_columns())
    )
    sampled = (
        aliased.join(ranks, "key", "left_semi")
        .dropDuplicates(["key"])
        .join(ranks, "key")
    )
    return restore_input_columns(sampled, column_names, rank=F.col("rank"))


def gumbel_noise(seed: int) -> Column:
    """Derive floored standard Gumbel noise from the first 32 bits of the SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


def _text_as_binary() -> Column:
    return F.col("text").cast("binary").alias("text")


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("checksum"),
    ]


def _compute_weights(
    documents: DataFrame, features: HashedNgramFeatures, log_ratios: np.ndarray
) -> DataFrame:
    """Compute document weights, looking up each feature's log ratio in an array in the task closure."""
    schema = arrow_schema(_WEIGHTS_SCHEMA)

    def compute_text_stats(text: bytes | None) -> tuple[int, int, int]:
        n_words = n_features = total = 0
        for n, buckets in features.buckets(text):
            n_words = n_words + n
            n_features = n_features + len(buckets)
            total += int(log_ratios[buckets].sum())
        return n_words, n_features, total // max(n_features, 1)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = zip(
                *map(compute_text_stats, batch["text"].to_pylist()), strict=True
            )
            yield to_record_batch([batch["doc_id"], batch["checksum"], *stats], schema)

    return map_batches(
        documents.select(*_document_key_columns(), _text_as_binary()),
        process_batches,
        _WEIGHTS_SCHEMA,
    )
