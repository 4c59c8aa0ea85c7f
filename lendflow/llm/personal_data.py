"""Detect personal data (PII) with fixed regexes and bootstrapped context patterns.

Regex matches are the *seeds*. Lexical patterns are extracted from the surrounding words, then
patterns and identifiers are scored iteratively against each other over the whole corpus, as in
Agichtein and Gravano, "Snowball: Extracting Relations from Large Plain-Text Collections" (2000).
A pattern that mostly occurs with one kind of data can detect identifiers that the regexes miss.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.llm.batches import with_computed_columns
from lendflow.llm.corpus import sanitize_text
from lendflow.llm.spans import (
    SPANS_TYPE,
    Detector,
    Span,
    covered_lengths,
    find_spans,
    filter_spans_by_kind,
)
from lendflow.llm.workspace import Store, keep, workspace
from lendflow.operators.joins import skew_safe_join


def _extract_digits(match: regex.Match) -> str:
    return regex.sub(r"[^0-9]", "", match[0])


def _is_ip_address(match: regex.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: regex.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# A leftmost match begins at the start of a run or at the end of the previous match. Asserting this
# does not change the results, and keeps the search linear on long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9](\.[0-9]+){3}",
        _is_ip_address,
    ),
    Detector(
        "card", r"[0-9](?:[ -]?[0-9])++", r"[0-9]([ -]?[0-9]){12}", _is_card_number
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda m: 9 <= len(_extract_digits(m)) <= 15,
    ),
)
BASE_KINDS = [detector.kind for detector in DETECTORS]
# Candidate identifiers: a handle containing @, groups of digits with optional letters,
# or two or three capitalised words.
_HANDLE_PATTERN = r"[\w.%+-]*+@\w++(?:[.-]\w++)*+"
_CODE_GROUP_PATTERN = r"[A-Za-z]{0,8}+[0-9][A-Za-z0-9]*+"
_CODE_PATTERN = rf"(?:[+(]|[A-Z]{{1,8}}+-)?{_CODE_GROUP_PATTERN}(?:[ ()./-]{{1,2}}{_CODE_GROUP_PATTERN})*+"
_NAME_PATTERN = r"\p{Lu}\p{Ll}\p{L}*+(?: \p{Lu}\p{Ll}\p{L}*+){1,2}+"
CANDIDATE_DETECTOR = Detector(
    "candidate",
    rf"(?<![\w.%+-])(?:{_HANDLE_PATTERN}|({_CODE_PATTERN})|{_NAME_PATTERN})",
    r"@|[0-9]([A-Za-z ()./-]*[0-9]){2}|\p{Lu}\p{Ll}\p{L}* \p{Lu}\p{Ll}",
    # Skip short plain numbers, which are usually counts or years.
    lambda match: not match[1]
    or len(_extract_digits(match)) >= (5 if match[1].isdigit() else 3),
)
DISCOVERED_PREFIX = "likely_"
# Confidence penalty for an unknown value, relative to a known value of a different kind.
UNKNOWN_WEIGHT = 0.3
# Number of characters searched for context words on each side of a mention.
CONTEXT_WINDOW = 80
MENTION_SCHEMA = "struct<kind: string, start: bigint, end: bigint, value: string, patterns: array<string>>"


def find_personal_data(
    documents: DataFrame,
    rounds: int = 3,
    min_confidence: float = 0.7,
    min_support: int = 3,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``personal_data`` spans found in its ``text``.

    Regex matches come first, in the order ``email``, ``ip``, ``card``, ``phone``, each sorted by
    start. Discovered spans follow, sorted by start, with their kind prefixed by ``likely_``. Every
    occurrence of a discovered identifier is tagged. See ``score_patterns`` for the thresholds;
    scoring stops after ``rounds`` iterations, or once one finds nothing new. ``examples`` provides
    extra seeds as ``value`` and ``kind`` columns, such as known names or membership numbers.

    Null or empty text has no spans. Duplicate rows and null ids each produce an output row.
    Evidence counts distinct identifiers, so duplicate documents do not affect scores. Long texts
    are scanned in full, other columns are ignored, and empty input returns no rows.
    """
    with workspace(documents.sparkSession) as store:
        texts = documents.select("doc_id", "text")
        scanned = with_computed_columns(
            texts,
            sanitize_text(),
            _extract_mentions,
            f"mentions array<{MENTION_SCHEMA}>",
        )
        scanned = store(
            scanned.drop("text").withColumn("row", F.monotonically_increasing_id())
        )
        mentions = scanned.select("row", F.inline("mentions"))
        discovered = _bootstrap_identifiers(
            mentions, examples, rounds, min_confidence, min_support, store
        )

        candidates = mentions.filter(F.col("kind") == CANDIDATE_DETECTOR.kind).drop(
            "kind"
        )
        prefixed_kind = F.concat(F.lit(DISCOVERED_PREFIX), "kind").alias("kind")
        discovered_spans = (
            skew_safe_join(candidates, discovered, "value")
            .groupBy("row")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("start", "end", prefixed_kind))
                ).alias("added")
            )
        )
        spans = F.concat(
            _to_spans(filter_spans_by_kind("mentions", BASE_KINDS)),
            F.coalesce(_to_spans(F.col("added")), F.array().cast(SPANS_TYPE)),
        ).alias("personal_data")
        return keep(
            scanned.join(discovered_spans, "row", "left").select("doc_id", spans)
        )


def score_patterns(
    edges: DataFrame, known_values: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    """Return the patterns that meet both thresholds, each with a ``kind`` and ``confidence``.

    Confidence is the summed confidence of the matched identifiers of that kind, divided by one
    plus a weighted count of all ``n_values`` the pattern matches. Known values of any kind have
    weight 1. Unknown values have ``UNKNOWN_WEIGHT``, since patterns are meant to discover them.
    A pattern must match at least ``min_support`` known identifiers of that kind.
    """
    n_known = F.sum("support").over(Window.partitionBy("pattern"))
    n_unknown = F.greatest(F.col("n_values") - n_known, F.lit(0))
    confidence = F.col("evidence") / (n_known + UNKNOWN_WEIGHT * n_unknown + 1)
    return (
        skew_safe_join(edges, known_values, "value")
        .groupBy("pattern", "n_values", "kind")
        .agg(F.sum("confidence").alias("evidence"), F.count("*").alias("support"))
        .select(
            "pattern", "kind", F.round(confidence, 9).alias("confidence"), "support"
        )
        .filter(
            (F.col("confidence") >= min_confidence) & (F.col("support") >= min_support)
        )
    )


def score_values(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each ``value``'s most likely ``kind`` and its patterns' noisy-OR ``confidence``."""
    confidence = F.round(1 - F.product(1 - F.col("confidence")), 9)
    return (
        skew_safe_join(edges, patterns, "pattern")
        .groupBy("value", "kind")
        .agg(confidence.alias("confidence"))
        .groupBy("value")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("value", "best.kind", "best.confidence")
    )


def _bootstrap_identifiers(
    mentions: DataFrame,
    examples: DataFrame | None,
    rounds: int,
    min_confidence: float,
    min_support: int,
    store: Store,
) -> DataFrame:
    """Return the ``value``, ``kind`` and ``confidence`` of identifiers that the regexes miss."""
    seeds = mentions.filter(F.col("kind") != CANDIDATE_DETECTOR.kind).select(
        "value", "kind"
    )
    example_seeds = (
        (seeds.limit(0) if examples is None else examples)
        .select("value", "kind")
        .dropna()
    )
    example_seeds = example_seeds.groupBy("value").agg(F.max("kind").alias("kind"))
    seeds = store(
        seeds.union(example_seeds).distinct().withColumn("confidence", F.lit(1.0))
    )
    pairs = mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    pattern_counts = pairs.groupBy("pattern").agg(F.count("*").alias("n_values"))
    edges = store(
        skew_safe_join(
            pairs, pattern_counts.filter(F.col("n_values") >= min_support), "pattern"
        )
    )

    discovered, n_discovered = seeds.limit(0), 0
    for _ in range(rounds):
        patterns = score_patterns(
            edges, seeds.union(discovered), min_confidence, min_support
        )
        discovered = store(
            score_values(edges, patterns).join(seeds, "value", "left_anti")
        )
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return discovered.unionByName(example_seeds, allowMissingColumns=True)


def _to_spans(mentions: Column) -> Column:
    return F.transform(
        mentions, lambda m: F.struct(*(m[f].alias(f) for f in Span._fields))
    )


def _extract_mentions(texts: pa.Array) -> list[list]:
    detected_spans = find_spans(texts, DETECTORS), find_spans(
        texts, [CANDIDATE_DETECTOR]
    )
    mentions = []
    for text, spans, candidates in zip(texts, *detected_spans, strict=True):
        if candidates:
            overlaps = covered_lengths(candidates, spans)
            spans += [
                span for span, n in zip(candidates, overlaps, strict=True) if n == 0
            ]
        text = text.as_py() if spans else ""
        mentions.append(
            [
                (*s, text[s.start : s.end], _extract_context_patterns(text, s))
                for s in spans
            ]
        )
    return [mentions]


def _extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return the trigrams containing the masked mention, such as ``call on _`` or ``on _ today``."""
    before = regex.findall(
        r"\p{L}+", text[max(span.start - CONTEXT_WINDOW, 0) : span.start]
    )
    after = regex.findall(r"\p{L}+", text[span.end : span.end + CONTEXT_WINDOW])
    words = [*before[-2:], "_", *after[:2]]
    return [" ".join(words[i : i + 3]).lower() for i in range(len(words) - 2)]
