"""Tests for removing boilerplate lines that repeat across a site's pages."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from lendflow.llm.boilerplate import remove_boilerplate, extract_host
from lendflow.llm.reports import texts_without_boilerplate
from lendflow.sources.literals import literal_table
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, run_reference_sql


def create_pages_df(spark, pages):
    records = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    return literal_table(spark, records, "doc_id bigint, source string, text string")


def test_removes_only_lines_above_max_ratio_per_site(spark):
    pages = [
        ("above", "menu\nfirst\n\n menu\r"),
        ("above", "second\n\nmenu"),
        ("above", "menu"),
        ("above", "third\n\nthird\nthird"),
        *[("exactly", text) for text in ("menu\na", "menu\nb", "c", None)],
        ("too small", "menu"),
        *[(None, "menu")] * 3,
    ]
    actual = collect_by_doc_id(
        remove_boilerplate(create_pages_df(spark, pages), max_ratio=0.5, min_pages=2)
    )
    expected = ["first\n", "second\n", "", *(text for _, text in pages[3:])]
    assert [actual[n]["text"] for n in range(len(pages))] == expected
    assert [(actual[n]["n_lines"], actual[n]["n_lines_dropped"]) for n in (0, 7)] == [
        (4, 2),
        (0, 0),
    ]


@pytest.mark.parametrize("once", [False, True])
def test_random_sites_match_python_reference(spark, once):
    rng = Random(1)
    lines = ["", " menu", "menu ", *map(str, range(30))]
    pages = [(rng.choice("aab"), "\n".join(rng.choices(lines, k=4))) for _ in range(90)]
    pages += pages[:3] * 9

    def iter_expected_lines(host, text):
        site_pages = [page for h, page in (set(pages) if once else pages) if h == host]
        for line in text.split("\n"):
            doc_freq = sum(
                line.strip() in map(str.strip, page.split("\n")) for page in site_pages
            )
            if not (
                line.strip() and doc_freq >= 4 and doc_freq / len(site_pages) > 0.12
            ):
                yield line

    records = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    pages_df = literal_table(
        spark, records, "doc_id bigint, source string, text string"
    )
    actual_df = remove_boilerplate(pages_df, max_ratio=0.12, copies_count_once=once)
    assert rows(actual_df, "doc_id", "text") == [
        (n, "\n".join(iter_expected_lines(*p))) for n, *p in records
    ]


def test_groups_pages_by_host_extracted_from_url(spark):
    urls = [
        "http://Site.example/a",
        "https://site.example:8/b?c",
        "http://other.example",
        "no url",
    ]
    pages_df = create_pages_df(spark, [(url, "footer") for url in urls])
    actual_df = remove_boilerplate(pages_df, extract_host("source"), min_pages=2)
    assert rows(actual_df, "doc_id", "text") == [
        (0, ""),
        (1, ""),
        (2, "footer"),
        (3, "footer"),
    ]


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    body = "\n".join(map(str, range(100_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        body.replace("\n", "\nmenu\n"),
        "menu\nx",
        "y\nmenu",
        "y\nmenu",
    ]
    extra_columns = {
        "doc_id": F.lit(None).cast("bigint"),
        "lines": F.lit(1),
        "host": F.lit(2),
    }
    pages_df = create_pages_df(spark, [("site", text) for text in texts]).withColumns(
        extra_columns
    )
    actual_df = remove_boilerplate(pages_df, with_counts=False)
    assert actual_df.columns == pages_df.columns
    expected_df = create_pages_df(
        spark, [("site", text) for text in [*EDGE_CASE_TEXTS, body, "x", "y", "y"]]
    )
    assert rows(actual_df) == rows(expected_df.withColumns(extra_columns))
    assert remove_boilerplate(create_pages_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, sample):
    actual = rows(texts_without_boilerplate(spark, sample))
    assert actual == run_reference_sql(sample, "texts_without_boilerplate")
    assert any(row[-1] for row in actual)
