"""Audit how term distributions diverge between the sources of each language.

Term strings are materialised as late as possible: counts are shuffled, joined and ranked by
fixed-width hash digests. A dictionary tracks the min and max term per digest to detect hash
collisions. Colliding terms get new digests, so two terms are never merged. The text is joined
back only for terms that may appear in the report.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.llm.arrays import lengths_to_offsets, segment_sums
from lendflow.llm.batches import arrow_schema, map_batches, to_record_batch
from lendflow.llm.words import iter_word_chunks, build_translation_table
from lendflow.llm.workspace import Store, keep, workspace
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.multisets import union_by_name
from lendflow.operators.ranking import top_k, with_group_position

# Shares are integer parts per billion, computed three digits at a time to avoid overflow.
SCALE_STEPS = (1000, 1000, 1000)
# A task flushes once it buffers this many counts. This and the next two settings affect only
# performance, not results.
MOST_HELD_COUNTS = 1_000_000
# Number of sources per comparison tile, and approximate number of counts per shard.
TILE_SOURCES, SHARD_COUNTS = 32, 100_000

_LETTER_TABLE = build_translation_table(keep_digits=False)
_TERM_KEY = ["digest", "language"]
_TERM_COUNTS_SCHEMA = (
    "language int, term binary, n_docs bigint, in_language bigint, groups array<int>, "
    "counts array<bigint>"
)


def compute_source_divergence(
    documents: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    smoothing: int = 1,
    digest_bits: int = 63,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources and its own terms by divergence.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the V terms that occur in at least ``min_documents`` of its documents. For each
    source, and for the language overall, a term's share (smoothed relative frequency) is
    ``1 + 10**9 * (count + smoothing) // (N + smoothing * V)``, where N is the total count. The
    chi-squared distance of share p from share q is ``(p - q)**2 // q``.

    Where ``part`` is "pair", ``item`` is another source and ``value`` is the distance summed over
    the vocabulary. Where it is "term", the items are the source's ``top_terms`` most
    over-represented terms relative to the language. ``rank`` starts at 1 and is ordered by
    descending value, with ties broken by item.

    A null text, language or source is treated as an empty string, and sources with no terms still
    get pair rows. Documents are not deduplicated, and other columns are ignored. Empty input gives
    an empty result. Long texts are counted in chunks. ``digest_bits`` does not affect the result.
    """
    if not 1 <= digest_bits <= 63 or smoothing < 0:
        raise ValueError("a digest has 1 to 63 bits, and the smoothing is not negative")
    input_cols = ("lang", "source", "text")
    texts = documents.select(
        *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in input_cols)
    )
    with workspace(documents.sparkSession) as store:
        groups = store(_assign_group_ids(texts))
        texts_with_ids = skew_safe_join(texts, groups, ["lang", "source"])
        vocabulary, counts = _count_terms(
            texts_with_ids, min_documents, digest_bits, store
        )
        groups = store(_with_totals(groups, vocabulary, counts, smoothing))
        totals = groups.select("group", "tile", "total", "language_total")
        shares = skew_safe_join(counts, totals, "group").withColumns(
            {
                "p": _share(F.col("count") + smoothing, "total"),
                "q": _share(F.col("in_language") + smoothing, "language_total"),
            }
        )
        parts = {
            "pair": _compute_pair_divergences(shares, groups),
            "term": _select_top_terms(shares, vocabulary, top_terms, store),
        }
        report = union_by_name(
            df.select("group", F.lit(part).alias("part"), "item", "value", "rank")
            for part, df in parts.items()
        )
        return keep(
            skew_safe_join(report, groups, "group").select(
                "lang", "source", *report.columns[1:]
            )
        )


def _assign_group_ids(texts: DataFrame) -> DataFrame:
    """Assign a ``group`` id to each language and source pair.

    The ``language`` and ``tile`` ids are the lowest group id in that language or tile.
    """
    sources = texts.select("lang", "source").distinct()
    groups = with_group_position(sources, [], sources.columns)
    groups = groups.select(
        *sources.columns, F.col("position").cast("int").alias("group")
    )
    languages = groups.groupBy("lang").agg(F.min("group").alias("language"))
    tile = F.col("group") - (F.col("group") - F.col("language")) % TILE_SOURCES
    return skew_safe_join(groups, languages, "lang").withColumn("tile", tile)


def _count_terms(
    texts: DataFrame, min_documents: int, digest_bits: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary keyed by digest, and each group's ``count`` of the terms it uses."""
    texts = texts.select("language", "group", F.col("text").cast("binary"))
    with workspace(texts.sparkSession) as temp_store:
        partial_counts = temp_store(
            map_batches(
                texts,
                partial(_count_partition_terms, arrow_schema(_TERM_COUNTS_SCHEMA)),
                _TERM_COUNTS_SCHEMA,
            )
        )
        digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits)
        partial_counts, dictionary = _resolve_hash_collisions(
            partial_counts.withColumn("digest", digest), store
        )
        vocabulary = dictionary.filter(F.col("n_docs") >= min_documents)
        # Each task emits one row per term regardless of its frequency, and the aggregation reuses
        # the join's shuffle.
        counts = (
            partial_counts.select(*_TERM_KEY, "groups", "counts")
            .join(vocabulary.select(*_TERM_KEY, "in_language"), _TERM_KEY)
            .select("*", F.posexplode("groups").alias("place", "group"))
            .groupBy(*_TERM_KEY, "in_language", "group")
            .agg(F.sum(F.get("counts", "place")).alias("count"))
        )
        return vocabulary, store(counts)


def _resolve_hash_collisions(
    partial_counts: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Give each colliding term a unique negative digest, and return the counts and dictionary."""

    def build_dictionary(df: DataFrame) -> DataFrame:
        return df.groupBy(*_TERM_KEY).agg(
            F.min("term").alias("term"),
            (F.min("term") < F.max("term")).alias("collides"),
            *(F.sum(name).alias(name) for name in ("n_docs", "in_language")),
        )

    dictionary = store(build_dictionary(partial_counts))
    collisions = dictionary.filter("collides").select(*_TERM_KEY)
    if collisions.isEmpty():
        return partial_counts, dictionary
    collisions = store(collisions)
    colliding_counts = skew_safe_join(
        partial_counts, collisions, _TERM_KEY, "left_semi"
    ).drop("digest")
    colliding_terms = colliding_counts.select("language", "term").distinct()
    new_digests = store(
        colliding_terms.withColumn("digest", -1 - F.monotonically_increasing_id())
    )
    rekeyed_counts = store(colliding_counts.join(new_digests, colliding_terms.columns))
    return (
        union_by_name(
            [
                skew_safe_join(partial_counts, collisions, _TERM_KEY, "left_anti"),
                rekeyed_counts,
            ]
        ),
        union_by_name(
            [dictionary.filter("NOT collides"), build_dictionary(rekeyed_counts)]
        ),
    )


def _with_totals(
    groups: DataFrame, vocabulary: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    """Add smoothed group and language totals, and each group's share for a zero-count term."""
    language_totals = vocabulary.groupBy("language").agg(
        F.count("*").alias("n_terms"), F.sum("in_language").alias("language_total")
    )
    group_totals = counts.groupBy("group").agg(
        F.count("*").alias("n_used"), F.sum("count").alias("total")
    )
    smoothed_totals = {
        total_col: F.greatest(F.col(total_col) + smoothing * F.col("n_terms"), F.lit(1))
        for total_col in ("total", "language_total")
    }
    return (
        skew_safe_join(
            groups.join(group_totals, "group", "left"),
            language_totals,
            "language",
            "left",
        )
        .fillna(0)
        .withColumns(smoothed_totals)
        .withColumn("absent", _share(F.lit(smoothing).cast("bigint"), "total"))
    )


def _share(count: Column, total_col: str) -> Column:
    share, remainder = F.lit(0), count
    for step in SCALE_STEPS:
        share = share * step + F.call_function("div", remainder * step, total_col)
        remainder = remainder * step % F.col(total_col)
    return share + 1


def _select_top_terms(
    shares: DataFrame, vocabulary: DataFrame, k: int, store: Store
) -> DataFrame:
    """Return the ``k`` most over-represented terms per group.

    Ties are broken by term text, so the text is joined for every term at or above the k-th value.
    """
    value = F.expr("(p - q) * (p - q) div q").alias("value")
    overrepresented = shares.filter("p > q").select("group", *_TERM_KEY, value)
    top_values = top_k(
        overrepresented.select("group", "value"), ["group"], [F.desc("value")], k
    )
    cutoffs = store(top_values.groupBy("group").agg(F.min("value").alias("cutoff")))
    candidates = skew_safe_join(overrepresented, cutoffs, "group").filter(
        "value >= cutoff"
    )
    term_lookup = vocabulary.select(
        *_TERM_KEY, F.col("term").cast("string").alias("item")
    )
    return top_k(
        skew_safe_join(candidates, term_lookup, _TERM_KEY),
        ["group"],
        [F.desc("value"), "item"],
        k,
        "rank",
    )


def _compute_pair_divergences(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute and rank pairwise source divergences, sharding each pair of tiles by digest."""
    tiles = groups.groupBy("language", "tile").agg(F.sum("n_used").alias("n_used"))
    n_counts = F.expr("if(tile = partner, n_used, n_used + n_more)")
    tile_pairs = skew_safe_join(
        tiles, tiles.toDF("language", "partner", "n_more"), "language"
    ).select(
        "tile",
        F.least("tile", "partner").alias("low"),
        F.greatest("tile", "partner").alias("high"),
        (F.floor(n_counts / SHARD_COUNTS) + 1).cast("int").alias("n_shards"),
    )
    term_rows = skew_safe_join(
        shares.select("tile", "group", "digest", "p"), tile_pairs, "tile"
    )
    term_rows = term_rows.withColumn("shard", F.pmod("digest", "n_shards").cast("int"))
    group_rows = (
        skew_safe_join(
            groups.selectExpr("tile", "group", "n_terms", "absent AS p"),
            tile_pairs,
            "tile",
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)))
        .withColumn("n_terms", F.expr("if(shard = 0, n_terms, 0)"))
    )
    divergences = (
        union_by_name([term_rows, group_rows])
        .drop("tile", "n_shards")
        .groupBy("shard", "low", "high")
        .applyInArrow(_compare_sources, "group int, other int, value bigint")
        .groupBy("group", "other")
        .agg(F.sum("value").alias("value"))
    )
    named_pairs = skew_safe_join(
        divergences, groups.selectExpr("group AS other", "source AS item"), "other"
    )
    rank_window = Window.partitionBy("group").orderBy(F.desc("value"), "item")
    return named_pairs.withColumn("rank", F.row_number().over(rank_window))


def _compare_sources(shard: pa.Table) -> pa.Table:
    """Compute one shard's partial sum for each source pair, skipping terms neither source uses.

    The first shard adds a baseline that assumes every term is absent. Each term that a source does
    use then corrects the baseline, first with the source as q and then as p.
    """

    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    group_rows = shard.filter(pc.is_null(shard["digest"])).sort_by("group")
    groups, absent_shares, n_terms = (
        group_rows[name].to_numpy() for name in ("group", "p", "n_terms")
    )
    term_rows = shard.filter(pc.is_valid(shard["digest"]))
    digests, term_idx = np.unique(term_rows["digest"].to_numpy(), return_inverse=True)
    source_idx = np.searchsorted(groups, term_rows["group"].to_numpy())
    shares = term_rows["p"].to_numpy()
    share_matrix = np.tile(absent_shares, (len(digests), 1))
    share_matrix[term_idx, source_idx] = shares

    baseline = distance(absent_shares[:, None], absent_shares)
    sums = n_terms * baseline
    for source in range(len(groups)):
        source_shares = shares[source_idx == source]
        other_shares = share_matrix[term_idx[source_idx == source]]
        unique_shares, counts = np.unique(source_shares, return_counts=True)
        sums[:, source] += (
            distance(absent_shares[:, None], unique_shares) - baseline[:, [source]]
        ) @ counts
        sums[source] += (
            distance(source_shares[:, None], other_shares)
            - distance(absent_shares[source], other_shares)
        ).sum(0)

    in_high_tile = groups >= group_rows["high"].to_numpy()
    sides = groups if in_high_tile.all() else in_high_tile
    left, right = np.nonzero(sides[:, None] != sides)
    return pa.table(
        {"group": groups[left], "other": groups[right], "value": sums[left, right]}
    )


def _count_partition_terms(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count term frequencies per group and document frequencies per language in one partition."""
    doc_freqs = defaultdict(Counter)
    counts = defaultdict(lambda: defaultdict(Counter))
    n_buffered = 0

    def flush() -> Iterator[pa.RecordBatch]:
        while doc_freqs:
            language, language_doc_freqs = doc_freqs.popitem()
            yield to_record_batch(
                _build_term_columns(language, language_doc_freqs, counts.pop(language)),
                schema,
            )

    for batch in batches:
        for language, group, text in zip(*batch.to_pydict().values(), strict=True):
            seen, counter = set(), counts[language][group]
            n_buffered -= len(counter)
            for terms in iter_word_chunks(text, _LETTER_TABLE):
                counter.update(terms)
                seen.update(terms)
            doc_freqs[language].update(seen)
            n_buffered += len(counter)
            if n_buffered >= MOST_HELD_COUNTS:
                yield from flush()
                n_buffered = 0
    yield from flush()


def _build_term_columns(
    language: int, doc_freqs: Counter, group_counts: dict[int, Counter]
) -> list:
    terms = pa.array(doc_freqs.keys(), pa.binary())
    group_terms = pa.concat_arrays(
        [pa.array(c.keys(), pa.binary()) for c in group_counts.values()]
    )
    term_idx = pc.index_in(group_terms, terms).to_numpy()
    order = np.argsort(term_idx)
    offsets = lengths_to_offsets(np.bincount(term_idx, minlength=len(terms)))
    groups = np.repeat(list(group_counts), [len(c) for c in group_counts.values()])[
        order
    ]
    counts = np.concatenate(
        [np.fromiter(c.values(), np.int64) for c in group_counts.values()]
    )[order]
    list_columns = (
        pa.LargeListArray.from_arrays(offsets, values) for values in (groups, counts)
    )
    n_docs = np.fromiter(doc_freqs.values(), np.int64)
    return [
        np.full(len(terms), language),
        terms,
        n_docs,
        segment_sums(counts, offsets),
        *list_columns,
    ]
