"""Tests for secret scanning and its CRF tagger. All credentials here are fake test data."""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendflow.llm import crf
from lendflow.llm.corpus import read_table
from lendflow.llm.reports import secret_findings
from lendflow.llm.secret_examples import generate_secret_snippet
from lendflow.llm.secret_features import N_FEATURES
from lendflow.llm.secret_scan import (
    DETECTORS,
    find_secrets,
    predict_secret_spans,
    train_secret_tagger,
)
from lendflow.llm.spans import find_spans
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
PIECES = [
    "ToKen",
    "to\u212aen",
    "api_key",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "ABCDEFG",
    "01234abc",
    "😀",
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def path_score(model, features, tags):
    padded_tags = [crf.OUTSIDE, *tags, crf.OUTSIDE]
    emission_score = model.emissions(features)[np.arange(len(tags)), list(tags)].sum()
    return emission_score + sum(
        model.transitions[tag_pair] for tag_pair in itertools.pairwise(padded_tags)
    )


def score_all_paths(model, features):
    paths = itertools.product(crf.TAGS, repeat=features.shape[1])
    return {tags: path_score(model, features, tags) for tags in paths}


def random_model(seed):
    rng = np.random.default_rng(seed)
    return rng, crf.LinearChainCrf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    return train_secret_tagger(
        create_documents_df(spark, [generate_text(rng, 80) for _ in range(1100)])
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(PIECES), max_size=30).map("".join))
def test_detectors_match_reference_regexes(text):
    assert find_spans(pa.array([text]), DETECTORS) == [reference_spans(text)]


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_finds_highest_scoring_path_per_sequence(seed):
    rng, model = random_model(seed)
    sequences = [rng.integers(6, size=(2, n)) for n in rng.integers(1, 7, size=3)]
    scores = [score_all_paths(model, features) for features in sequences]
    start_offsets = np.cumsum([0, *(features.shape[1] for features in sequences[:-1])])
    expected = [
        tag for path_scores in scores for tag in max(path_scores, key=path_scores.get)
    ]
    assert model.decode(np.hstack(sequences), start_offsets).tolist() == expected


def test_log_likelihood_gradient_matches_finite_differences():
    rng, model = random_model(0)
    features = rng.integers(6, size=(2, 4))
    tags = (0, 1, 2, 1)

    def log_likelihood():
        scores = score_all_paths(model, features)
        return scores[tags] - np.logaddexp.reduce(list(scores.values()))

    gradients = crf.compute_gradient(model, features[:, None], np.array([tags]))
    for parameters, gradient in zip(model, gradients, strict=True):
        for index in np.ndindex(parameters.shape):
            baseline = log_likelihood()
            parameters[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_tagger_is_accurate_on_held_out_texts(tagger):
    rng, texts, expected = Random(2), [], set()
    for text_index in range(300):
        before, secret, after = generate_secret_snippet(rng)
        prefix = f"é😀 {generate_text(rng, 30)} {before}"
        texts.append(f"{prefix}{secret}{after} {generate_text(rng, 30)}")
        expected.add((text_index, len(prefix), len(prefix) + len(secret)))
    predictions = predict_secret_spans(pa.array(texts), tagger)
    actual = {
        (text_index, span.start, span.end)
        for text_index, spans in predictions
        for span in spans
    }
    assert len(actual & expected) >= 0.9 * max(len(expected), len(actual))


def test_tagger_detects_unknown_formats_without_false_positives(spark, tagger):
    secrets = ["zq_8fK2mXp9Lw4RtY7bN3cV6hJ1sD5gA0eU", "Vm9p3Kx7Qz1Tb8Nw2Ry6Lc4Hd0Fs5Gj"]
    texts = [
        f"ka lo export ACCESS={secrets[0]} mi nu",
        f"pe ra Authorization: Bearer {secrets[1]} si to",
        "version = 10.4.2 released 2021-03-04, see https://docs.example/setup or getUserName()",
        "the token is internationalization, and the password: ********",
    ]
    result_rows = find_secrets(create_documents_df(spark, texts), tagger).collect()
    detected = [
        [row.text[span.start : span.end] for span in row.secrets] for row in result_rows
    ]
    assert detected == [secrets[:1], secrets[1:], [], []]


def detect_learned_secrets(spark, tagger, texts):
    result_rows = find_secrets(create_documents_df(spark, texts), tagger).collect()
    return [
        [r.text[s.start : s.end] for s in r.secrets if s.kind == "learned"]
        for r in result_rows
    ]


def test_prose_trained_tagger_rarely_flags_code_and_ignores_request_ids(spark, tagger):
    source_texts = [
        file.read_text("utf-8") for file in Path(uuid.__file__).parent.glob("*.py")
    ]
    assert sum(
        map(bool, detect_learned_secrets(spark, tagger, source_texts))
    ) < 0.05 * len(source_texts)
    log_lines = [
        f"request {uuid.uuid5(uuid.NAMESPACE_URL, str(n))} took 9 ms"
        for n in range(100)
    ]
    assert not any(detect_learned_secrets(spark, tagger, log_lines))


def test_tagger_detects_out_of_distribution_passwords(spark, tagger):
    # These passwords and hosts are fake.
    parts = ["Sunshine", "dragon", "blueHorse", "letmein", "tr0ubador"], [
        "",
        "42",
        "2024",
        "_7",
    ]
    passwords = list(map("".join, itertools.product(*parts)))
    templates = (
        'pwd = "{}"',
        "DB_PASS='{}'",
        "postgresql://admin:{}@db.example:5432/app",
    )
    texts = [
        f"ka lo {template.format(password)} mi nu"
        for template in templates
        for password in passwords
    ]
    results = zip(
        detect_learned_secrets(spark, tagger, texts),
        passwords * len(templates),
        strict=True,
    )
    assert sum(detected == [password] for detected, password in results) >= 0.9 * len(
        texts
    )


def test_chunking_does_not_change_detected_secrets(spark, tagger, monkeypatch):
    rng = Random(3)
    keys = [hashlib.sha1(bytes([n])).hexdigest().upper() for n in range(200)]
    text = " ".join(f"{generate_text(rng, 9)} é bearer {key}" for key in keys)
    unchunked = detect_learned_secrets(spark, tagger, [text])
    monkeypatch.setattr("lendflow.llm.secret_scan.PIECE_CHARACTERS", 1000)
    assert detect_learned_secrets(spark, tagger, [text]) == unchunked == [keys]


def test_spans_do_not_cross_whitespace():
    always_positive_model = crf.LinearChainCrf(
        np.tile([0.0, 1.0, 2.0], (N_FEATURES, 1)), np.zeros((3, 3))
    )
    predictions = predict_secret_spans(pa.array(["a_b c", "d"]), always_positive_model)
    assert [[span[1:] for span in spans] for _, spans in predictions] == [
        [(0, 3), (4, 5)],
        [(0, 1)],
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    secret_text = "😀 " + "word " * 300_000 + "token=0123456789abcdef"
    documents = [*enumerate(EDGE_CASE_TEXTS), (None, secret_text), (3, "word")]
    df = create_documents_df(spark, documents).withColumn("secrets", F.lit(0))
    untrained_tagger = train_secret_tagger(create_documents_df(spark, []))
    actual = [
        list(map(tuple, row.secrets))
        for row in find_secrets(df, untrained_tagger).collect()
    ]
    expected_spans = [
        ("assign", len(secret_text) - 22, len(secret_text)),
        ("hex", len(secret_text) - 16, len(secret_text)),
    ]
    assert actual == [*[[]] * len(EDGE_CASE_TEXTS), expected_spans, []]
    assert find_secrets(df.limit(0), train_secret_tagger(df)).collect() == []


def test_report_includes_all_regex_matches_and_few_learned_spans(spark, sample):
    report_rows = collect_by_doc_id(secret_findings(spark, sample))
    n_learned = 0
    for doc_id, text in rows(read_table(spark, sample, "documents"), "doc_id", "text"):
        spans = sorted(reference_spans(text), key=lambda span: span[1])
        base_spans, row = [":".join(map(str, span)) for span in spans], report_rows[
            doc_id
        ]
        reported_spans = row["spans"].split(",") if row["spans"] else []
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span for span in reported_spans if not span.startswith("learned")
        ] == base_spans
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_RULES
        )
        n_learned += len(reported_spans) - len(base_spans)
    assert n_learned <= len(report_rows) / 100
