"""Tests for category rules, feeds and the documents generated from them."""

from __future__ import annotations

import json
import re

import pytest
from lendflow.errors import LendflowError
from lendflow.plans.feeds.categories import classify_titles
from tests.comparing import connect, rows


def test_call_number_ranges_compare_lexicographically(spark, library):
    for bib, call_number in enumerate(
        ["791.457", "791.4571", "791.4572 A", "791.4573", "791.4573 A"]
    ):
        library.bib(bib)
        library.subfield(bib, "092$a", call_number)
    library.rule(
        "series", call_test="inside", call_low="791.4572", call_high="791.4573"
    )
    library.rule(
        "other", call_test="outside", call_low="791.4571", call_high="791.4573"
    )
    actual = rows(classify_titles(spark, library.save()))
    assert actual == [("other", 0), ("other", 4), ("series", 2)]


def test_classification_handles_more_predicates_than_fit_in_one_bitmask_word(
    spark, library
):
    for n in range(150):
        library.rule(f"shelf {n:03d}", location_like=[f"s{n}"], format_is="ab"[n % 2])
        library.bib(n, bcode2="a")
        library.item(1000 + n, n, location=f"s{n}")
    expected = [(f"shelf {n:03d}", n) for n in range(0, 150, 2)]
    assert rows(classify_titles(spark, library.save())) == expected


def load_feed_labels(source):
    sql = "SELECT category, feed_label FROM category_rule WHERE feed_days NOTNULL"
    rules = connect(source).sql(sql)
    return dict(rules.fetchall())


def test_max_rules_setting_is_enforced(spark, library):
    library.rule("one")
    library.rule("two")
    session = spark.newSession()
    session.conf.set("spark.lendflow.maxRules", 1)
    with pytest.raises(LendflowError, match="more than 1 rows"):
        classify_titles(session, library.save())
