"""Classify titles into the categories defined in the ``category_rule`` table.

Each rule predicate is a boolean *feature* that a title has if any of its rows satisfies it, such as
a copy at a given location or a call number in a given range. Each row is encoded as a feature
bitmask, the masks are ORed per title before the shuffle, and rules are evaluated as bitwise
comparisons. The tables are therefore scanned once regardless of the number of rules, and skew is
harmless: a title with a million copies costs no more than a million titles.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.catalog import fields, records
from lendflow.catalog.records import BIB_ID, ITEM_ID
from lendflow.errors import LendflowError
from lendflow.operators.joins import skew_safe_join
from lendflow.sources.tables import Tables

# Rules are configuration and are inlined into the query plan, so their number is capped.
MAX_RULES_SETTING = "spark.lendflow.maxRules"
DEFAULT_MAX_RULES = "1000"
BITS_PER_MASK = 63
# Codegen emits a Java method per aggregate, and the JVM won't JIT-compile one over 8,000 bytes.
FEATURES_PER_AGGREGATE = 12
RULE_FIELDS = fields.CALL_NUMBER | fields.SERIAL_MARKER | fields.PUBLICATION_DATE
COMPILED_RULES_SCHEMA = (
    "array<struct<category: string, list_kind: string, feed_days: int, "
    "tested: array<bigint>, required: array<bigint>, exempting: array<bigint>>>"
)


@dataclass(frozen=True)
class TitleFeature:
    """A boolean title feature: true if any row of type ``shown_by`` meets the SQL ``condition``."""

    shown_by: str
    condition: str


def _sql_or(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"


def _sql_literal(text: str | None) -> str:
    """Render text as a SQL string expression, hex-encoded so that it never needs escaping."""
    return "string(NULL)" if text is None else f"string(X'{text.encode().hex()}')"


def _like_any_sql(column: str, patterns: Iterable[str | None]) -> str:
    escaped = (
        p.replace("\\", "\\\\").replace("_", "\\_") for p in patterns if p is not None
    )
    return _sql_or(f"{column} LIKE {_sql_literal(pattern)}" for pattern in escaped)


def matches_any_pattern(column: str, patterns: Iterable[str | None]) -> Column:
    """Return whether a location column matches any pattern, with ``%`` as the only wildcard."""
    return F.expr(_like_any_sql(column, patterns))


def _location_feature(patterns: Iterable[str | None]) -> TitleFeature:
    return TitleFeature("link", _like_any_sql("location_code", patterns))


def _call_number_feature(
    match_type: str | None, low: str | None, high: str | None
) -> TitleFeature:
    """Build a call number prefix or range feature. Call numbers are compared lexicographically."""
    low, high = _sql_literal(low), _sql_literal(high)
    conditions = {
        "prefix": f"startswith(content, {low})",
        "inside": f"content >= {low} AND content < {high}",
        "outside": f"content < {low} OR content > {high}",
    }
    return field_feature(fields.CALL_NUMBER, conditions.get(match_type, "false"))


def field_feature(field: fields.Field, condition: str = "true") -> TitleFeature:
    """Build a feature that is true if any occurrence of a subfield meets ``condition``."""
    return TitleFeature("subfield", f"({field.condition}) AND ({condition})")


HAS_ITEM_LINK = TitleFeature("link", "true")
IS_SERIAL = field_feature(fields.SERIAL_MARKER)
HAS_PUBLICATION_DATE = field_feature(fields.PUBLICATION_DATE, "content IS NOT NULL")


def publication_year_feature(years: Iterable[int]) -> TitleFeature:
    """Build a feature that is true if a publication date contains any year as a substring."""
    return field_feature(
        fields.PUBLICATION_DATE, _sql_or(f"contains(content, '{y:d}')" for y in years)
    )


@dataclass(frozen=True)
class CategoryRule:
    """The rule for one category. A title matches if it meets every criterion that is not None."""

    category: str
    list_kind: str | None = None
    feed_days: int | None = None
    feed_label: str | None = None
    location_like: Sequence[str | None] | None = None
    language_is: str | None = None
    format_is: str | None = None
    format_not: str | None = None
    call_test: str | None = None
    call_low: str | None = None
    call_high: str | None = None
    no_serials: bool = False
    exempt_like: str | None = None

    @property
    def required(self) -> list[TitleFeature]:
        """The features that a matching title must have."""
        criteria = [
            (self.location_like, _location_feature(self.location_like or ())),
            (
                self.language_is,
                TitleFeature(
                    "bib", f"language_code = {_sql_literal(self.language_is)}"
                ),
            ),
            (
                self.format_is,
                TitleFeature("bib", f"bcode2 = {_sql_literal(self.format_is)}"),
            ),
            (
                self.format_not,
                TitleFeature("bib", f"bcode2 <> {_sql_literal(self.format_not)}"),
            ),
            (
                self.call_test,
                _call_number_feature(self.call_test, self.call_low, self.call_high),
            ),
        ]
        return [feature for setting, feature in criteria if setting is not None]

    @property
    def forbidden(self) -> list[TitleFeature]:
        """The features that a matching title must not have."""
        return [IS_SERIAL] if self.no_serials else []

    @property
    def exempting(self) -> list[TitleFeature]:
        """The features that put a title in the category's feed regardless of other criteria."""
        return (
            [] if self.exempt_like is None else [_location_feature([self.exempt_like])]
        )


@lru_cache(maxsize=8)
def load_rules(tables: Tables) -> Sequence[CategoryRule]:
    """Load all rules, sorted by category name. The result is cached per ``Tables`` instance."""
    max_rules = int(tables.spark.conf.get(MAX_RULES_SETTING, DEFAULT_MAX_RULES))
    rows = tables["category_rule"].take(max_rules + 1)
    if len(rows) > max_rules:
        raise LendflowError(
            f"category_rule has more than {max_rules} rows; raise {MAX_RULES_SETTING}"
        )
    return sorted(
        (CategoryRule(**row.asDict()) for row in rows), key=lambda rule: rule.category
    )


def load_feed_rules(tables: Tables) -> list[CategoryRule]:
    """Load the rules of the categories that have a feed."""
    return [rule for rule in load_rules(tables) if rule.feed_days is not None]


class TitleClassifier:
    """Evaluates titles against a set of rules and any extra features that a job requests."""

    def __init__(self, rules: Sequence[CategoryRule], *extra_features: TitleFeature):
        self.rules = rules
        features = [IS_SERIAL, *extra_features]
        for rule in rules:
            features += rule.required + rule.exempting
        self._places = {
            feature: divmod(index, BITS_PER_MASK)
            for index, feature in enumerate(dict.fromkeys(features))
        }
        self._words = [
            f"traits{word}" for word in sorted({w for w, _ in self._places.values()})
        ]

    def evidence(self, tables: Tables) -> DataFrame:
        """Aggregate the copy and subfield features of each bib into bitmasks, with ``n_copies``."""
        items = records.items(tables).withColumn("n_copies", F.lit(1))
        links = skew_safe_join(records.primary_links(tables), items, ITEM_ID, "left")
        rule_field_rows = RULE_FIELDS.rows(tables)
        subfields = rule_field_rows.select(
            "record_id", F.lit(0), *self._bits("subfield")
        )
        return (
            links.select(BIB_ID, "n_copies", *self._bits("link"))
            .union(subfields)
            .toDF(BIB_ID, "n_copies", *self._words)
            .groupBy(BIB_ID)
            .agg(
                F.sum("n_copies").alias("n_copies"),
                *(F.bit_or(w).alias(w) for w in self._words),
            )
        )

    def profiles(self, tables: Tables, evidence: DataFrame | None = None) -> DataFrame:
        """Return every bib with all its features, or only the bibs in precomputed ``evidence``."""
        if evidence is None:
            joined = records.get_bibs(tables).join(
                self.evidence(tables), BIB_ID, "left"
            )
        else:
            joined = records.get_bibs(tables).join(evidence, BIB_ID)
        bib_masks = zip(self._words, self._bits("bib"), strict=True)
        return joined.fillna(0, ["n_copies", *self._words]).withColumns(
            {word: F.col(word).bitwiseOR(bits) for word, bits in bib_masks}
        )

    def profiles_with(
        self, tables: Tables, extra_fields: fields.Field, *aggregates: Column
    ) -> DataFrame:
        """Return every bib with its features and ``aggregates`` of ``extra_fields``, in one scan.

        Subfields are aggregated separately from copies, so a bucketed snapshot avoids shuffling them.
        """

        def aggregate_bits(terms: Sequence[str]) -> Column:
            starts = range(0, len(terms), FEATURES_PER_AGGREGATE)
            chunks = (
                " | ".join(terms[start:][:FEATURES_PER_AGGREGATE]) for start in starts
            )
            return F.expr(" | ".join(f"bit_or({chunk})" for chunk in chunks))

        def build_mask_aggs(row_type: str) -> list[Column]:
            word_terms = zip(self._words, self._terms(row_type), strict=True)
            return [
                aggregate_bits(terms).alias(f"{row_type}_{word}")
                for word, terms in word_terms
            ]

        links = tables.join(
            records.primary_links(tables), records.items(tables), ITEM_ID, "left"
        )
        subfields = (
            (RULE_FIELDS | extra_fields)
            .rows(tables)
            .withColumnRenamed("record_id", BIB_ID)
        )
        link_features = tables.aligned(
            links.groupBy(BIB_ID).agg(*build_mask_aggs("link")), BIB_ID
        )
        subfield_features = subfields.groupBy(BIB_ID).agg(
            *build_mask_aggs("subfield"), *aggregates
        )
        joined = (
            records.get_bibs(tables)
            .join(subfield_features, BIB_ID, "left")
            .join(link_features, BIB_ID, "left")
        )
        return joined.withColumns(
            {
                word: bits.bitwiseOR(
                    F.expr(f"nvl(link_{word}, 0) | nvl(subfield_{word}, 0)")
                )
                for word, bits in zip(self._words, self._bits("bib"), strict=True)
            }
        )

    def has(self, feature: TitleFeature) -> Column:
        """Return whether a profile has the given feature."""
        word, bit = self._places[feature]
        return F.getbit(self._words[word], F.lit(bit)) == 1

    def matches(self, rule: Column) -> Column:
        """Return whether a profile matches a rule struct from ``rules_where``."""
        return reduce(
            and_,
            (
                F.col(word).bitwiseAND(rule["tested"][index]) == rule["required"][index]
                for index, word in enumerate(self._words)
            ),
        )

    def is_exempt(self, rule: Column) -> Column:
        """Return whether a profile has a copy at the exempt location of a ``rules_where`` struct."""
        words = enumerate(map(F.col, self._words))
        return reduce(
            or_,
            (word.bitwiseAND(rule["exempting"][index]) != 0 for index, word in words),
        )

    def rules_where(self, condition: Callable[[Column], Column]) -> Column:
        """Return the rules for which ``condition`` holds on a profile, as an array of structs."""
        compiled = [
            {
                "category": rule.category,
                "list_kind": rule.list_kind,
                "feed_days": rule.feed_days,
                "tested": self._mask(rule.required + rule.forbidden),
                "required": self._mask(rule.required),
                "exempting": self._mask(rule.exempting),
            }
            for rule in self.rules
        ]
        return F.filter(
            F.from_json(F.lit(json.dumps(compiled)), COMPILED_RULES_SCHEMA), condition
        )

    def categorize(
        self, profiles: DataFrame, condition: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return one row per profile and matching ``category``; ``condition`` overrides the match."""
        matched_rule = F.explode(self.rules_where(condition or self.matches)).alias(
            "rule"
        )
        return profiles.select("*", matched_rule).select(
            *profiles.columns, "rule.category", "rule.list_kind"
        )

    def _mask(self, features: Iterable[TitleFeature]) -> list[int]:
        mask = [0] * len(self._words)
        for feature in features:
            word, bit = self._places[feature]
            mask[word] |= 1 << bit
        return mask

    def _bits(self, row_type: str) -> list[Column]:
        """Return the feature bitmask of a row of the given type, as one column per word."""
        return [F.expr(" | ".join(terms)) for terms in self._terms(row_type)]

    def _terms(self, row_type: str) -> list[list[str]]:
        """Return the SQL expressions for the individual bits of each bitmask word."""
        word_terms = [["0L"] for _ in self._words]
        for feature, (word, bit) in self._places.items():
            if feature.shown_by == row_type:
                word_terms[word].append(f"if({feature.condition}, {1 << bit}L, 0L)")
        return word_terms
