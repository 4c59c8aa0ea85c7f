"""Tests for parsing, caching and fetching provider responses."""

from __future__ import annotations

import time
from dataclasses import replace
from itertools import pairwise
from threading import Event
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from lendflow.concurrency import run_with_prefetch
from lendflow.definitions import expand_sql
from lendflow.plans.provider import responses
from lendflow.sources.tables import Tables
from tests.by_hand import expected_summaries, parse_xml
from tests.comparing import assert_matches_sql, connect, rows

REQUEST = {
    "resource": "summary",
    "id_kind": "isbn",
    "identifier": "1",
    "url": "https://x.example",
}


def test_summaries_match_reference_parser(spark, data):
    expected = sorted((*key, text) for key, text in expected_summaries(data).items())
    assert rows(responses.extract_provider_summaries(spark, data)) == expected


def test_documents_are_stored_unchanged_with_validation_status(spark, data, outputs):
    sql = "SELECT id, body FROM provider_response WHERE resource = 'summary' AND body IS NOT NULL"
    documents = sorted(set(connect(data).sql(sql).fetchall()))
    results = rows(responses.xml_document_validation(spark, data, outputs.root))
    assert [row[:2] for row in results] == [
        (doc_id, bool(parse_xml(body))) for doc_id, body in documents
    ]
    assert all(
        reason is None if is_valid else reason for _, is_valid, reason in results
    )
    stored_df = outputs.read_table(
        "provider_documents", "id bigint, body string, verdict string"
    )
    assert rows(stored_df) == [
        (doc_id, body, "well_formed" if parse_xml(body) else "quarantined")
        for doc_id, body in documents
    ]


def test_cache_upsert_is_independent_of_load_order(spark, awkward, outputs):
    responses_df = Tables(spark, awkward)["provider_response"]
    for load_id in (2, 0, 1, 2):
        cache_df = responses.upsert_response_cache(
            outputs, responses_df.filter(F.col("id") % 3 == load_id)
        )
    sql = """SELECT resource, id_kind, identifier, id AS fetch_id, fetched_gmt, n_bytes, body
             FROM {{current_responses}}"""
    assert_matches_sql(cache_df, awkward, expand_sql(sql))


def make_stub_provider(*outcomes):
    """Return a stub transport and the list in which it records its call times.

    Each call returns the next outcome, or raises HTTPError if that outcome is a status code.
    """
    call_times = []

    def transport(*_):
        outcome = outcomes[len(call_times)]
        call_times.append(time.monotonic())
        if isinstance(outcome, int):
            raise HTTPError(
                "https://notes.example", outcome, "made-up failure", {}, None
            )
        return outcome

    return transport, call_times


class OversleepingClock:
    """Fake clock that overshoots every sleep by 0.2 ms."""

    def __init__(self):
        self.now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds + 0.0002


def create_requests_df(spark, n_requests):
    positions_df = spark.range(1, n_requests + 1).toDF("position")
    return positions_df.withColumns(
        {name: F.lit(value) for name, value in REQUEST.items()}
    )


def test_prefetch_runs_only_one_task_ahead(spark):
    task_events = [Event() for _ in range(3)]
    results = run_with_prefetch(spark, (event.set for event in task_events))
    next(results)
    assert task_events[1].wait(30)
    assert not task_events[2].is_set()
    assert len(list(results)) == 2
