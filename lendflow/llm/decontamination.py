"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Each item is normalised to a *template*: its lowercased tokens, with every number, name and unit
replaced by a typed placeholder, or *slot*. Name and unit slots act as wildcards that match any
document token, so matching does not rely on capitalisation or a unit list on the document side.
Sliding token windows from both sides are hashed and joined. A match counts only if its slots are
filled consistently, which is true of a re-parameterised question but rarely of two texts that
merely share a phrasing.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.operators.bloom import BloomFilter
from lendflow.operators.joins import skew_safe_join
from lendflow.scratch import materialize

# A run of letters, a number with any separators, or a currency, percent or degree sign.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[\p{Sc}%°]"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Single-word English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Units of money, proportion, length, mass, volume, time and speed. Other words are treated as
# units only when they follow a number.
UNIT_WORDS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen % percent ° degree degrees
    mm cm km meter meters metre metres centimeters centimetres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
""".split()
# Stop words that are never treated as names or units, even if capitalised or after a number.
FUNCTION_WORDS = """
    a an the this that these those each every all some no he she it we you they his her its our
    their there how what when where which who why if then so and but or after before as at by for
    from in of on to with is are was were do does did can will find given let suppose
""".split()

# Minimum number of non-slot tokens for a window to be distinctive enough to match on.
MIN_FIXED_TOKENS = 3
# Capacity of the broadcast lookup table of window shapes, in two-byte entries.
SHAPE_TABLE_BUDGET = 1 << 25


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = 8
) -> DataFrame:
    """Return each (``doc_id``, ``item_id``) pair that shares a window with consistent slots.

    ``n_matched`` is how many of the item's ``n_item_tokens`` fall in matching windows, and
    ``n_changed_slots`` is how many of those have a different value in the document.
    ``n_doc_tokens`` is the document length. An item shorter than ``window`` forms a single window.
    Case, punctuation and whitespace are ignored. Windows that align the item at the same document
    offset are validated together: each original value must always map to the same replacement, and
    distinct names must remain distinct.

    Rows with a null id or text never match, nor do items with fewer than three fixed tokens. The
    result is empty if either input is empty. Rows with the same id count as one document or item.
    Other columns are ignored. Long texts are processed whole, and windows are pre-filtered with a
    Bloom filter of the benchmark before the shuffle.
    """
    if not MIN_FIXED_TOKENS <= window < 16:
        raise ValueError(f"a window has {MIN_FIXED_TOKENS} to 15 tokens")
    item_windows = materialize(_build_item_windows(benchmark, window))
    doc_windows = _build_document_windows(documents, item_windows, window)
    excerpt_exprs = (
        "size(tokens) AS n_doc_tokens",
        f"slice(tokens, start + 1, {window}) AS found",
    )
    candidates = BloomFilter(item_windows.select("key")).sift(doc_windows, "key")
    candidates = candidates.selectExpr("doc_id", "key", "start", *excerpt_exprs)
    filled_slots = F.transform(
        "slots", lambda s: s.withField("found", F.get("found", s["offset"]))
    )
    alignments = (
        skew_safe_join(candidates, item_windows, "key")
        .withColumn(
            "slots", F.filter(filled_slots, lambda slot: slot["found"].isNotNull())
        )
        .groupBy(
            "doc_id", "item_id", "n_item_tokens", F.col("start") - F.col("item_start")
        )
        .agg(
            F.max("n_doc_tokens").alias("n_doc_tokens"),
            _union_arrays("places"),
            _union_arrays("slots"),
        )
        .filter(_has_consistent_slots(F.col("slots")))
        .withColumn(
            "changed", F.filter("slots", lambda s: s["original"] != s["found"])["place"]
        )
    )
    return alignments.groupBy("doc_id", "item_id").agg(
        *(F.max(name).alias(name) for name in ("n_doc_tokens", "n_item_tokens")),
        F.size(_union_arrays("places")).alias("n_matched"),
        F.size(_union_arrays("changed")).alias("n_changed_slots"),
    )


def find_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    min_tokens: int = 13,
) -> DataFrame:
    """Return each ``doc_id`` matching at least ``min_coverage`` or ``min_tokens`` of an item's tokens.

    If any slots changed, the match must also contain at least ``window`` unchanged tokens or cover
    at least half of the document. This avoids false positives: "What is the capital of Peru?" in a
    long page does not leak a question about France.

    Each row has the number of matched items, ``n_items``, plus the ``item_id``, ``coverage`` and
    ``n_changed_slots`` of the item with the highest coverage. Ties go to the lowest ``item_id``.
    See ``find_benchmark_matches``.
    """
    coverage = F.col("n_matched") / F.col("n_item_tokens")
    best_match = F.min(
        F.struct((-coverage).alias("rank"), "item_id", "n_changed_slots")
    )
    return (
        find_benchmark_matches(documents, benchmark, window)
        .filter((coverage >= min_coverage) | (F.col("n_matched") >= min_tokens))
        .filter(
            f"n_changed_slots = 0 OR n_matched - n_changed_slots >= {window}"
            " OR 2 * n_matched >= n_doc_tokens"
        )
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            best_match["item_id"].alias("item_id"),
            (-best_match["rank"]).alias("coverage"),
            best_match["n_changed_slots"].alias("n_changed_slots"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove the documents flagged by ``find_contaminated_documents``, preserving all columns."""
    contaminated_ids = materialize(
        find_contaminated_documents(documents, benchmark, **options).select("doc_id")
    )
    return documents.join(
        contaminated_ids, documents["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def to_template_token(token: Column, prev_token: Column) -> Column:
    """Replace an item's number, unit or name with its placeholder, and lowercase any other token."""
    lowercased = F.lower(token)
    first_char = F.left(token, F.lit(1))
    return (
        F.when(_is_number(lowercased), NUMBER)
        .when(lowercased.isin(FUNCTION_WORDS), lowercased)
        .when(lowercased.isin(UNIT_WORDS), UNIT)
        .when((first_char != F.lower(first_char)) & (F.length(token) > 1), NAME)
        .when(_is_number(F.lower(prev_token)), UNIT)
        .otherwise(lowercased)
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build each item's sliding windows, with a join ``key`` and a ``shape`` bitmask.

    ``shape`` has a bit set for each token that is not a name or unit. A name or unit at the edge of
    a window could match any adjacent word, so it is included in ``places`` and ``slots`` only if it
    is also at the edge of the whole item.
    """
    # An all-caps item would be parsed as all names, so also index a lowercased copy of each item.
    case_variants = benchmark.select(
        "item_id", F.explode(F.array("text", F.lower("text"))).alias("text")
    )
    template = F.transform(
        "tokens", lambda token, i: to_template_token(token, F.get("tokens", i - 1))
    )
    n_tokens, start = F.size("tokens"), F.col("start")
    width = F.least(n_tokens, F.lit(window))
    window_positions = F.sequence(start, start + width - 1)

    def filter_by_kind(positions: Column | str, *kinds: str) -> Column:
        return F.filter(
            positions, lambda position: F.get("template", position).isin(*kinds)
        )

    def build_slot(position: Column) -> Column:
        return F.struct(
            position.alias("place"),
            (position - start).alias("offset"),
            F.get("template", position).alias("kind"),
            F.lower(F.get("tokens", position)).alias("original"),
        )

    first_pos = F.when(start == 0, 0).otherwise(F.array_min("read"))
    last_pos = F.when(start + width == n_tokens, n_tokens - 1).otherwise(
        F.array_max("read")
    )
    return (
        case_variants.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0)
        )
        .filter(F.isnotnull("item_id") & (n_tokens >= MIN_FIXED_TOKENS))
        .withColumn("template", template)
        .withColumn(
            "hashes", F.transform("tokens", lambda token: _hash_token(F.lower(token)))
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), n_tokens - width)))
        .filter(
            width - F.size(filter_by_kind(window_positions, NUMBER, NAME, UNIT))
            >= MIN_FIXED_TOKENS
        )
        .withColumn(
            "read",
            F.array_except(
                window_positions, filter_by_kind(window_positions, NAME, UNIT)
            ),
        )
        .withColumn(
            "shape",
            F.expr("aggregate(read, 0, (bits, at) -> bits | (1 << (at - start)))"),
        )
        .filter("(shape & (shape >> 1)) > 0")
        .withColumn("places", F.sequence(first_pos, last_pos))
        .select(
            "item_id",
            n_tokens.alias("n_item_tokens"),
            start.alias("item_start"),
            F.col("shape").cast("smallint"),
            _shape_table_index(start + _first_pair_offset(), window),
            _window_key(window),
            "places",
            F.transform(filter_by_kind("places", NUMBER, NAME, UNIT), build_slot).alias(
                "slots"
            ),
        )
        .distinct()
    )


def _build_document_windows(
    documents: DataFrame, item_windows: DataFrame, window: int
) -> DataFrame:
    """Build a candidate window for each document bigram and each item shape indexed under it."""
    shape_lookup = F.broadcast(
        item_windows.groupBy("cell").agg(F.collect_set("shape").alias("shapes"))
    )
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)
    return (
        documents.filter(F.isnotnull("doc_id"))
        .select("doc_id", tokens.alias("tokens"))
        .withColumn("hashes", F.transform("tokens", _hash_token))
        # Use an outer explode: for a plain one, Spark infers a filter that computes each array twice.
        .select("*", F.posexplode_outer("hashes").alias("at", "hash"))
        .select("*", _shape_table_index(F.col("at"), window))
        .join(shape_lookup, "cell")
        .withColumn("shape", F.explode("shapes"))
        .withColumn("start", F.col("at") - _first_pair_offset())
        .filter("start >= 0")
        .select("doc_id", "tokens", "start", _window_key(window))
    )


def _is_number(token: Column) -> Column:
    return token.between("0", ":") | token.isin(NUMBER_WORDS)


def _hash_token(token: Column) -> Column:
    return F.xxhash64(F.when(_is_number(token), NUMBER).otherwise(token))


def _first_pair_offset() -> Column:
    """Return the window offset of the first two consecutive set bits in ``shape``."""
    pair_mask = F.expr("int(shape) & (int(shape) >> 1)")
    return F.bit_count(pair_mask.bitwiseAND(-pair_mask) - 1)


def _shape_table_index(position: Column, window: int) -> Column:
    """Hash the bigram at ``position`` to a shape table bucket. Each bucket can hold every shape."""
    bigram_hash = F.xxhash64(F.get("hashes", position), F.get("hashes", position + 1))
    return F.pmod(bigram_hash, SHAPE_TABLE_BUDGET >> window).alias("cell")


def _window_key(window: int) -> Column:
    """Hash the window at ``start`` into a join key, masking tokens whose ``shape`` bit is unset."""
    masked_hashes = (
        f"if(shape & {1 << i} = 0, 0, get(hashes, start + {i}))" for i in range(window)
    )
    return F.xxhash64(*map(F.expr, masked_hashes)).alias("key")


def _union_arrays(col_name: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(col_name))).alias(col_name)


def _has_consistent_slots(slots: Column) -> Column:
    def is_determinant(slot_array: Column, field: str) -> Column:
        pairs = F.transform(
            slot_array, lambda slot: F.concat_ws(" ", slot["original"], slot["found"])
        )
        return F.size(F.array_distinct(slot_array[field])) == F.size(
            F.array_distinct(pairs)
        )

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    return is_determinant(slots, "original") & is_determinant(name_slots, "found")
