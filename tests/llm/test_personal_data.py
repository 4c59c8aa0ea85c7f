"""Tests for personal data (PII) detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendflow.llm.corpus import read_table
from lendflow.llm.personal_data import DETECTORS, find_personal_data
from lendflow.llm.reports import personal_data_findings
from lendflow.llm.spans import SPANS_TYPE, find_spans, redact
from lendflow.sources.literals import literal_table
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, create_documents_df

PIECES = [
    *"a_@.-+ (😀",
    "b.c",
    "1",
    "255.",
    "256",
    "0001.2.",
    "4111 1111 1111 1111",
    "555-0100",
]


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(extract_digits(text)[::-2])
        + sum(doubled[d] for d in extract_digits(text)[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda s: 13 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(extract_digits(s)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_personal_data(spark, texts, **options):
    rows_by_id = collect_by_doc_id(
        find_personal_data(create_documents_df(spark, texts), **options)
    )
    return {
        text: [
            (s["kind"], text[s["start"] : s["end"]])
            for s in rows_by_id[doc_id]["personal_data"]
        ]
        for doc_id, text in enumerate(texts)
    }


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(PIECES), max_size=25).map("".join) | st.just("a@b.c_d@e.f")
)
def test_detectors_match_reference_regexes(text):
    assert find_spans(pa.array([text]), DETECTORS) == [reference_spans(text)]


def test_bootstrap_learns_patterns_from_seeds_over_multiple_rounds(spark):
    local_numbers = [f"555-010{n}" for n in range(8)]
    texts = [
        *(f"please call me on +44 20 7946 00{n:02d} after six" for n in range(40)),
        *(f"Please call me on {number} after six" for number in local_numbers),
        *(f"the front desk {number} takes bookings" for number in local_numbers),
        "the front desk 0100/99887 takes bookings",
        "é unrelated mention of 555-0103",
        "order number 12345678 was shipped",
    ]
    detections = detect_personal_data(spark, texts)
    assert detections[texts[0]] == [("phone", "+44 20 7946 0000")]
    assert detections[texts[40]] == [("likely_phone", "555-0100")]
    assert detections[texts[-3]] == [("likely_phone", "0100/99887")]
    assert detections[texts[-2]] == [("likely_phone", "555-0103")]
    assert detections[texts[-1]] == []
    assert detect_personal_data(spark, texts, rounds=1)[texts[-3]] == []


def test_bootstrap_ignores_ambiguous_patterns_and_duplicate_seeds(spark):
    texts = [
        *(f"it is 192.0.2.{n} I think" for n in range(5)),
        *(f"it is 2020-01-0{n} I think" for n in range(1, 6)),
        *["write to ann@mail.example right now"] * 30,
        "write to @someone right now",
    ]
    kinds = {
        kind
        for spans in detect_personal_data(spark, texts).values()
        for kind, _ in spans
    }
    assert kinds == {"ip", "email"}


def test_bootstrap_accepts_high_yield_patterns_and_learns_new_kinds_from_examples(
    spark,
):
    names = [
        f"Ann {surname}"
        for surname in "Lee Diaz McKay Okoro Ito Berg Roy Núñez".split()
    ]
    member_ids = [f"LC-{n}7" for n in range(10, 18)]
    texts = [
        *(f"please call me on +44 20 7946 00{n:02d} after six" for n in range(40)),
        *(f"please call me on 555-01{n:02d} after six" for n in range(17)),
        *(f"lent to {name} last week" for name in names),
        *(f"holder of card {member_id} may borrow" for member_id in member_ids),
    ]
    seeds = [
        *((name, "name") for name in names[:6]),
        *((member_id, "member") for member_id in member_ids[:6]),
    ]
    detections = detect_personal_data(
        spark, texts, examples=literal_table(spark, seeds, "value string, kind string")
    )
    assert [span for text in texts[40:] for span in detections[text]] == [
        *(("likely_phone", f"555-01{n:02d}") for n in range(17)),
        *(("likely_name", name) for name in names),
        *(("likely_member", member_id) for member_id in member_ids),
    ]


def test_discovered_values_match_reference_bootstrap(spark):
    rng = Random(5)
    seeds = {f"192.0.2.{n}": "ip" for n in range(20)}
    seeds |= {f"u{n}@x.example": "email" for n in range(20)}
    values = [
        *list(seeds)[:20],
        *(f"5550{n:02d}" for n in range(20)),
        *list(seeds)[20:],
    ]
    values_by_context = {
        f"to {chr(97 + n)}": rng.sample(values[2 * n : 2 * n + 14], 10)
        for n in range(24)
    }
    known = seed_labels = {value: (1.0, kind) for value, kind in seeds.items()}
    for _ in range(3):
        error_probs = defaultdict(list)
        for candidates in values_by_context.values():
            total = 1 + sum(1 if value in known else 0.3 for value in candidates)
            for kind in ("ip", "email"):
                support = [
                    known[v][0]
                    for v in candidates
                    if v in known and known[v][1] == kind
                ]
                for value in (
                    candidates
                    if sum(support) / total >= 0.7 and len(support) >= 3
                    else []
                ):
                    error_probs[value, kind].append(1 - sum(support) / total)
        scored = sorted(
            (1 - math.prod(probs), kind, value)
            for (value, kind), probs in error_probs.items()
        )
        known = {
            value: (confidence, kind) for confidence, kind, value in scored
        } | seed_labels
    detections = detect_personal_data(
        spark,
        [
            f"{context} {value}"
            for context, candidates in values_by_context.items()
            for value in candidates
        ],
    )
    discovered = {
        span for spans in detections.values() for span in spans if span[1] not in seeds
    }
    expected = {
        (f"likely_{known[value][1]}", value) for value in known.keys() - seeds.keys()
    }
    assert discovered == expected != set()


def test_handles_edge_case_rows_long_tokens_and_empty_input(spark):
    long_text = f"{'a' * 300_000} {'1' * 50_000} 1.2.3.{'9' * 5000} ann@mail.example"
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (3, "192.0.2.1"),
        (3, "192.0.2.1"),
    ]
    df = create_documents_df(spark, docs).withColumns(
        {"mentions": F.lit(1), "row": F.lit(2)}
    )
    actual = find_personal_data(df).collect()
    spans = [(row.doc_id, *span) for row in actual for span in row.personal_data]
    assert len(actual) == len(docs)
    email_span = (None, "email", len(long_text) - 16, len(long_text))
    assert sorted(spans, key=str) == [(3, "ip", 0, 9), (3, "ip", 0, 9), email_span]
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_redacts_unsorted_and_overlapping_spans(spark):
    cases = [
        (
            "😀123456789",
            [("c", 7, 8), ("a", 1, 4), ("inner", 2, 3), ("b", 3, 6), ("d", 8, 10)],
        ),
        ("untouched", []),
        (None, []),
    ]
    df = literal_table(spark, cases, f"text string, spans {SPANS_TYPE}")
    redacted = rows(df.select(redact("text", "spans")))
    assert redacted == [(None,), ("untouched",), ("😀[a]6[c][d]",)]


def test_report_includes_every_rule_based_match(spark, sample):
    findings = collect_by_doc_id(personal_data_findings(spark, sample))
    for doc_id, text in rows(read_table(spark, sample, "documents"), "doc_id", "text"):
        spans, row = reference_spans(text), findings[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_RULES
        )
