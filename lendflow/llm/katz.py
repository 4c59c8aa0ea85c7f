"""An n-gram language model with Katz backoff, for scoring how typical a document's wording is.

Based on Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a
Speech Recognizer" (1987). Writing ``h'`` for the history ``h`` without its first word::

    P(w | h) = c*(h, w) / total(h)       if ``h`` was seen followed by ``w``
             = backoff(h) * P(w | h')    otherwise

``c*`` is the Good-Turing discounted count. ``backoff(h)`` redistributes exactly the discounted
mass over the words not seen after ``h``, so every distribution sums to 1. ``total(h)`` is the
count of ``h``, plus a *padding* of 1 when no mass was discounted. The discounted unigram mass is
split among out-of-vocabulary words, which are assumed to be as numerous as the known words.

Only the highest-order n-grams are counted from the texts. Each lower order is aggregated from the
table above it, which also yields the suffix counts needed for the backoff weights. No n-gram is
pruned, and no table is collected or broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from lendflow.llm.packed import (
    PART_SCHEMA,
    LookupResults,
    Columns,
    ShardedTable,
    sum_by_key,
    to_part_row,
    lookup_keys,
    select_first_columns,
    map_parts,
    count_and_lookup,
    plan_lookup_passes,
    map_parts_with_lookups,
)
from lendflow.llm.words import WordBlock, build_word_blocks, hash_words
from lendflow.llm.workspace import Store, keep, workspace

SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
# Each pass scans the whole model, so it should process at least this many blocks per core.
BLOCKS_PER_CORE = 4
# Training blocks have even part numbers; held-out blocks have odd ones.
_IS_TRAINING = "part % 2 = 0"


class KatzSettings(NamedTuple):
    """Model settings: the n-gram ``order`` and the largest count to discount, ``max_discounted``.

    The other two do not affect results. A task holds about ``part_size`` n-grams at a time, and
    documents are looked up in at most ``passes`` batches to reduce peak scratch space.
    """

    order: int = 3
    max_discounted: int = 5
    part_size: int = 1_000_000
    passes: int = 3


TRIGRAM_SETTINGS = KatzSettings()


class Discounts(NamedTuple):
    """Discounts per order, indexed by count. The last entry, 0, applies to all larger counts."""

    cuts: dict[int, np.ndarray]
    n_tokens: int
    n_words: int
    freed_unigrams: float

    def cut(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the Good-Turing discount to subtract from each count."""
        return self.cuts[order].take(counts, mode="clip")

    @property
    def unigram_total(self) -> int:
        """The unigram denominator, i.e. ``total(h)`` for the empty history."""
        return self.n_tokens + (self.freed_unigrams == 0)


@dataclass(frozen=True)
class KatzModel:
    """The model's sharded tables, which persist for the lifetime of the Spark application.

    ``vocabulary`` maps a word's 64-bit hash to its 1-based id and count. ``ngrams[n]`` maps ``n``
    ids to their count and, below the highest order, to their padding and log10 backoff weight.
    Keys that start with id 0 represent the shorter n-grams at the start of a text.
    """

    vocabulary: ShardedTable
    ngrams: dict[int, ShardedTable]
    discounts: Discounts
    settings: KatzSettings


def train_katz(
    documents: DataFrame, settings: KatzSettings = TRIGRAM_SETTINGS
) -> KatzModel:
    """Train a model on the full ``text`` of every row.

    A text is tokenized into its words, with A-Z lowercased, followed by a boundary token that also
    serves as the first word's history. A null or empty text is therefore one token. Duplicate rows
    are each counted, and empty input produces an empty vocabulary.
    """
    with workspace(documents.sparkSession) as store:
        return _train_model(
            _build_hashed_blocks(documents, False, settings), settings, store
        )[0]


def train_and_score(
    documents: DataFrame, held_out: Column, settings: KatzSettings = TRIGRAM_SETTINGS
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows that are not ``held_out``, then score all rows.

    Equivalent to ``train_katz`` followed by ``score_documents``, but tokenizes the texts only
    once. A null ``held_out`` is treated as false.
    """
    is_held_out = held_out.eqNullSafe(True)
    training_blocks = _build_hashed_blocks(
        documents.filter(~is_held_out), False, settings
    )
    held_out_blocks = _build_hashed_blocks(
        documents.filter(is_held_out), True, settings
    )
    with workspace(documents.sparkSession) as store:
        model, blocks, top_order_counts = _train_model(
            training_blocks.union(held_out_blocks), settings, store
        )
        # Every n-gram of a training text is in the model, so no backoff weights are needed.
        training_scores = [
            _score_batch(
                blocks,
                F.expr(_IS_TRAINING) & pass_filter,
                model,
                top_order_counts,
                with_weights=False,
            )
            for pass_filter in plan_lookup_passes(
                model.ngrams[max(settings.order - 1, 1)].n_shards
            )
        ]
        held_out_scores = _score_blocks(
            blocks, ~F.expr(_IS_TRAINING), model, top_order_counts
        )
        return model, reduce(DataFrame.union, [*training_scores, held_out_scores])


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full ``text``.

    ``n_known`` is how many of its ``n_tokens`` were seen in training. ``base_score`` is a baseline:
    the log10 probability under a unigram model with add-0.5 smoothing over the vocabulary and one
    unknown word. Duplicate rows and null ids are scored normally, and other columns are ignored
    regardless of their names.
    """
    with workspace(documents.sparkSession) as store:
        with workspace(documents.sparkSession) as temp_store:
            hashed_blocks = temp_store(
                build_word_blocks(documents, model.settings.part_size)
            )
            word_ids = lookup_keys(
                _drop_positions(hashed_blocks), _vocabulary_keys, model.vocabulary, 1
            )
            blocks = store(_with_word_ids(hashed_blocks, word_ids))
        # The highest-order lookup returns only small counts and no weights, so needs no batching.
        order = model.settings.order
        top_order_counts = lookup_keys(
            blocks, partial(_ngram_keys, order), model.ngrams[order], 1
        ).stored(store)
        return _score_blocks(blocks, F.lit(True), model, top_order_counts)


def compute_good_turing_discounts(
    count_of_counts: dict[int, int], max_discounted: int
) -> np.ndarray:
    """Return the Katz discount to subtract from each count from 0 to ``max_discounted + 1``.

    A count is not discounted if sparse or irregular data put its discount ratio outside (0, 1).
    """
    discounts = np.zeros(max_discounted + 2)
    n = [count_of_counts.get(count, 0) for count in range(len(discounts))]
    correction = (max_discounted + 1) * n[-1] / n[1] if n[1] else 1
    for count in range(1, max_discounted + 1):
        if n[count] and n[count + 1] and correction < 1:
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
                1 - correction
            )
            discounts[count] = count * (1 - ratio) if 0 < ratio < 1 else 0
    return discounts


def _build_hashed_blocks(
    documents: DataFrame, is_held_out: bool, settings: KatzSettings
) -> DataFrame:
    blocks = build_word_blocks(documents, settings.part_size)
    return blocks.withColumn("part", F.col("part") * 2 + int(is_held_out))


def _train_model(
    hashed_blocks: DataFrame, settings: KatzSettings, store: Store
) -> tuple[KatzModel, DataFrame, LookupResults]:
    """Train a model on the training blocks.

    Return the model, all blocks encoded with its word ids, and their highest-order n-gram counts.
    The encoded blocks are materialized in ``store``.
    """
    spark = hashed_blocks.sparkSession
    order = settings.order
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    with workspace(spark) as temp_store:
        hashed_blocks = temp_store(hashed_blocks)
        sizes = (
            hashed_blocks.filter(_IS_TRAINING)
            .agg(F.sum("n_distinct"), F.sum("n_entries"))
            .first()
        )
        n_word_shards, n_ngram_shards = (
            (size or 0) // settings.part_size + 1 for size in sizes
        )
        vocabulary, word_ids = _build_vocabulary(
            hashed_blocks, n_word_shards, temp_store
        )
        blocks = store(_with_word_ids(hashed_blocks, word_ids))
    n_shards = dict.fromkeys(range(2, order + 1), n_ngram_shards) | {1: n_word_shards}
    tables, suffix_lookups = {}, {}
    key_fn = partial(_ngram_keys, order)
    count_fn = partial(_ngram_count_increments, order)
    tables[order], top_order_counts = count_and_lookup(
        blocks, key_fn, count_fn, n_shards[order], keep
    )
    with workspace(spark) as temp_store:
        for n in reversed(range(1, order)):
            tables[n], suffix_lookups[n] = _count_suffixes(
                tables[n + 1], n_shards[n], temp_store
            )
        discounts = _compute_discounts(tables, settings.max_discounted)
        for n in range(1, order):
            tables[n] = _with_backoff_weights(tables, n, suffix_lookups[n], discounts)
    return KatzModel(vocabulary, tables, discounts, settings), blocks, top_order_counts


def _vocabulary_keys(columns: Columns) -> Columns:
    """Return the hashes of the boundary token (the empty word) and a block's distinct words."""
    return [
        np.concatenate(
            [hash_words(pa.array([""])), columns[WordBlock._fields.index("words")]]
        )
    ]


def _add_boundary_tokens(columns: Columns) -> WordBlock:
    """Insert a boundary token before a block's first text and after every text."""
    block = WordBlock(*columns)
    return block._replace(
        words=_vocabulary_keys(columns)[0],
        places=np.insert(block.places + 1, lengths_to_offsets(block.lengths), 0),
        lengths=block.lengths + 1,
    )


def _build_vocabulary(
    hashed_blocks: DataFrame, n_shards: int, store: Store
) -> tuple[ShardedTable, LookupResults]:
    """Return the training vocabulary and every block's word ids, materialized in ``store``."""

    def count_occurrences(number: int, columns: Columns) -> np.ndarray:
        block = WordBlock(*columns)
        return np.append(len(block.lengths), np.bincount(block.places)) * (
            number % 2 == 0
        )

    def assign_word_ids(shard: int, counts: np.ndarray) -> Columns:
        # Interleave ids across shards so frequent words get small ids without a global sort.
        rank = np.argsort(np.argsort(-counts, kind="stable"))
        return [(rank * n_shards + shard + 1) * (counts > 0), counts]

    vocabulary, word_ids = count_and_lookup(
        hashed_blocks,
        _vocabulary_keys,
        count_occurrences,
        n_shards,
        store,
        assign_word_ids,
    )
    return ShardedTable(keep(vocabulary.parts), n_shards), word_ids


def _with_word_ids(hashed_blocks: DataFrame, word_ids: LookupResults) -> DataFrame:
    """Add boundary tokens and replace each word hash with its id, or 0 if out of vocabulary."""

    def encode_block(number: int, columns: Columns, found: Columns) -> list[list]:
        return to_part_row(
            number, _add_boundary_tokens(columns)._replace(words=found[0])
        )

    return map_parts_with_lookups(hashed_blocks, [word_ids], encode_block, PART_SCHEMA)


def _drop_positions(blocks: DataFrame) -> DataFrame:
    return select_first_columns(blocks, WordBlock._fields.index("places"))


def _tokens_with_short_history(n: int, block: WordBlock) -> np.ndarray:
    """Return the positions of tokens with a history shorter than ``n - 1``, boundary included."""
    return concat_ranges(
        lengths_to_offsets(block.lengths)[:-1], np.minimum(n - 2, block.lengths)
    )


def _ngram_keys(n: int, columns: Columns) -> Columns:
    """Return the ids of the n-gram ending at each token, or of the distinct words if ``n`` is 1.

    Positions that would cross into the previous text are padded with id 0.
    """
    if n == 1:
        return [columns[WordBlock._fields.index("words")]]
    block = WordBlock(*columns)
    token_ids = np.pad(block.words.take(block.places), (n - 2, 0))
    keys = [token_ids[start:][: len(block.places) - 1] for start in range(n)]
    for i in range(n - 2):
        keys[i] = keys[i].copy()
        keys[i][_tokens_with_short_history(n - i, block)] = 0
    return keys


def _ngram_count_increments(n: int, number: int, columns: Columns) -> np.ndarray | None:
    """Return the count increment for each of a block's ``_ngram_keys``; zeros if it is held out."""
    block = WordBlock(*columns)
    if number % 2:
        return np.zeros_like(block.words if n == 1 else block.places[1:])
    return np.bincount(block.places[1:]) if n == 1 else None


def _count_suffixes(
    higher_order: ShardedTable, n_shards: int, store: Store
) -> tuple[ShardedTable, LookupResults]:
    return count_and_lookup(
        higher_order.parts,
        lambda part: part[1:-1],
        lambda _, part: part[-1],
        n_shards,
        store,
    )


def _compute_discounts(
    tables: dict[int, ShardedTable], max_discounted: int
) -> Discounts:
    def build_histogram(number: int, columns: Columns) -> Columns:
        first_ids, counts = columns
        counts = counts[first_ids > 0]
        bins = np.minimum(counts, max_discounted + 2)
        bin_sizes = np.bincount(bins)
        return [
            np.arange(len(bin_sizes)),
            bin_sizes,
            np.bincount(bins, counts).astype(np.int64),
        ]

    first_id_and_count = F.array(
        F.element_at("entries", 1), F.element_at("entries", -1)
    )
    histograms = [
        map_parts(
            table.parts.withColumn("entries", first_id_and_count),
            build_histogram,
            "bin bigint, n_ngrams bigint, n_tokens bigint",
        ).withColumn("n", F.lit(n))
        for n, table in tables.items()
    ]
    bins = (
        reduce(DataFrame.union, histograms)
        .groupBy("n", "bin")
        .sum("n_ngrams", "n_tokens")
    )
    count_of_counts = {n: {} for n in tables}
    n_tokens = 0
    for n, count, n_ngrams, n_occurrences in bins.collect():
        count_of_counts[n][count] = n_ngrams
        n_tokens += n_occurrences if n == 1 else 0
    discounts = {
        n: compute_good_turing_discounts(count_of_counts[n], max_discounted)
        for n in tables
    }
    leftover_mass = math.fsum(
        discount * count_of_counts[1].get(count, 0)
        for count, discount in enumerate(discounts[1])
    )
    return Discounts(
        discounts, n_tokens, sum(count_of_counts[1].values()), leftover_mass
    )


def _with_backoff_weights(
    tables: dict[int, ShardedTable],
    n: int,
    suffix_lookup: LookupResults,
    discounts: Discounts,
) -> ShardedTable:
    """Add each n-gram's padding and backoff weight, as a history, to the order-``n`` table."""
    (histories, n_shards), higher_order_parts = tables[n], tables[n + 1].parts

    def compute_masses(columns: Columns, found: Columns) -> Columns:
        # Per history: the mass discounted from its continuations, and their mass one order lower.
        # Keys are sorted, so those starting with 0, which lack a full history, come first.
        full_history = slice(np.searchsorted(columns[0], 1), None)
        counts = columns[n + 1][full_history]
        suffix_counts = found[0][full_history]
        leftover_mass = discounts.cut(n + 1, counts)
        lower_mass = suffix_counts - discounts.cut(n, suffix_counts)
        return [
            *(ids[full_history] for ids in columns[:n]),
            np.zeros_like(counts),
            leftover_mass,
            lower_mass,
        ]

    def compute_weights(
        number: int, columns: Columns, lower_order: Columns | None = None
    ) -> list[list]:
        counts, leftover_mass, lower_mass = columns[n:]
        padding = leftover_mass == 0
        lower_total = sum(lower_order) if lower_order else discounts.unigram_total
        weight = (
            (leftover_mass + padding)
            / (counts + padding)
            * lower_total
            / (lower_total - lower_mass)
        )
        return to_part_row(number, [*columns[:n], counts, padding, np.log10(weight)])

    with workspace(higher_order_parts.sparkSession) as store:
        with workspace(higher_order_parts.sparkSession) as temp_store:
            sums = sum_by_key(
                higher_order_parts,
                compute_masses,
                n,
                n_shards,
                given=[suffix_lookup],
                onto=histories,
                stopover=temp_store,
            )
            history_masses = store(sums)
        if n == 1:
            return ShardedTable(
                keep(map_parts(history_masses, compute_weights, PART_SCHEMA)), n_shards
            )
        lower_totals = lookup_keys(
            select_first_columns(history_masses, n),
            lambda columns: columns[1:n],
            tables[n - 1],
            2,
        )
        return ShardedTable(
            keep(
                map_parts_with_lookups(
                    history_masses, [lower_totals], compute_weights, PART_SCHEMA
                )
            ),
            n_shards,
        )


def _score_blocks(
    blocks: DataFrame,
    condition: Column,
    model: KatzModel,
    top_order_counts: LookupResults,
) -> DataFrame:
    """Score the blocks matching ``condition``, in a proportional share of the configured passes."""
    n_selected, n_blocks = blocks.agg(F.count_if(condition), F.count("*")).first()
    min_blocks_per_pass = (
        BLOCKS_PER_CORE * blocks.sparkSession.sparkContext.defaultParallelism
    )
    max_passes = math.ceil(model.settings.passes * n_selected / max(n_blocks, 1))
    n_batches = max(1, min(max_passes, n_selected // min_blocks_per_pass))
    batch_filters = (
        condition & (F.pmod(F.xxhash64("part"), n_batches) == n)
        for n in range(n_batches)
    )
    return reduce(
        DataFrame.union,
        [
            _score_batch(blocks, batch_filter, model, top_order_counts)
            for batch_filter in batch_filters
        ],
    )


def _score_batch(
    blocks: DataFrame,
    condition: Column,
    model: KatzModel,
    top_order_counts: LookupResults,
    with_weights: bool = True,
) -> DataFrame:
    batch = blocks.filter(condition)
    n_values = 3 if with_weights else 2

    def lookup_ngrams(n: int) -> LookupResults:
        table = ShardedTable(
            select_first_columns(model.ngrams[n].parts, n + n_values),
            model.ngrams[n].n_shards,
        )
        query_blocks = _drop_positions(batch) if n == 1 else batch
        return lookup_keys(query_blocks, partial(_ngram_keys, n), table, n_values)

    lower_order_lookups = map(lookup_ngrams, range(1, model.settings.order))
    lookups = [
        *lower_order_lookups,
        top_order_counts._replace(rows=top_order_counts.rows.filter(condition)),
    ]
    return keep(
        map_parts_with_lookups(
            batch, lookups, partial(_score_block, model.discounts), SCORES_SCHEMA
        )
    )


def _score_block(
    discounts: Discounts, number: int, columns: Columns, *found: Columns
) -> list:
    block = WordBlock(*columns)
    word_indices = block.places[1:]

    def log_probability(n: int, positions: np.ndarray) -> np.ndarray:
        """Return each position's log10 probability, given at most ``n - 1`` preceding tokens."""
        if n == 1:
            counts = found[0][0].take(word_indices.take(positions))
            discounted = counts - discounts.cut(1, counts)
            discounted[counts == 0] = (discounts.freed_unigrams or 1) / max(
                discounts.n_words, 1
            )
            return np.log10(discounted / discounts.unigram_total)
        has_history = np.ones(len(word_indices), bool)
        has_history[_tokens_with_short_history(n, block)] = False
        counts = found[n - 1][0].take(positions) * has_history.take(positions)
        discounted = counts - discounts.cut(n, counts)
        unseen = np.flatnonzero(counts == 0)
        history_counts, padding, *weights = found[n - 2]
        history_indices = block.places.take(positions) if n == 2 else positions - 1
        discounted[unseen] = 1
        log_probs = np.log10(
            discounted / np.maximum((history_counts + padding).take(history_indices), 1)
        )
        backoff = (
            weights[0][history_indices[unseen]] * has_history[positions[unseen]]
            if weights
            else 0
        )
        log_probs[unseen] = backoff + log_probability(n - 1, positions[unseen])
        return log_probs

    counts = found[0][0]
    offsets = lengths_to_offsets(block.lengths)
    smoothed_probs = (counts + 0.5) / (
        discounts.n_tokens + 0.5 * (discounts.n_words + 1)
    )
    return [
        block.ids(),
        block.lengths,
        segment_sums((counts > 0).take(word_indices), offsets),
        np.add.reduceat(np.log10(smoothed_probs).take(word_indices), offsets[:-1]),
        np.add.reduceat(
            log_probability(len(found), np.arange(len(word_indices))), offsets[:-1]
        ),
    ]
