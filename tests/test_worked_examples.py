"""Test reports against a small library dataset with hand-calculated expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from lendflow.jobs import JOBS
from lendflow.settings import Settings
from tests.comparing import rows
from tests.library import Library, make_timestamp

ANN, BEN, CY, SCHOOL = 1, 2, 3, 4
DUNE, EMMA, FILM = 10, 11, 12


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    library = Library(tmp_path_factory.mktemp("town"))
    library.patron(ANN, "no address", "b@x.example", "a@x.example", owed="1.005")
    library.patron(BEN, owed="2")
    library.patron(CY)
    library.patron(SCHOOL, ptype=15)
    library.rule("novels", location_like=["main"])
    library.rule("films", list_kind="upc", format_is="g", feed_days=5)

    library.bib(DUNE, "Dune", isbn="2X")
    library.subfield(DUNE, "020$a", "1X", None)
    library.bib(EMMA, "Emma", year="1815")
    library.bib(FILM, "Film", bcode2="g", age=5)
    library.subfield(FILM, "024$a", "7", "8")

    library.item(20, DUNE, barcode="12345 67890")
    library.item(21, DUNE, barcode="1234567890", updated=-6)
    library.item(22, EMMA, status="!")
    library.item(23, FILM, location=" MAIN", status="m", barcode="short")
    library.item(24, location="attic")
    library.link(EMMA, 20, order=1)

    library.loan(20, ANN, due=make_timestamp(-7))
    library.loan(24, ANN, due=make_timestamp(-14))
    library.loan(23, BEN, due=make_timestamp(2))
    library.loan(99, BEN, due=make_timestamp(-7))

    library.hold(BEN, DUNE, placed=make_timestamp(-3))
    library.hold(CY, DUNE, placed=make_timestamp(-5), recorded=make_timestamp(-2))
    library.hold(SCHOOL, 20, placed=make_timestamp(-2))
    library.hold(ANN, 22, placed=make_timestamp(-1), status="b")
    library.hold(BEN, 22, placed=make_timestamp(-2))
    library.hold(BEN, FILM, placed=make_timestamp(-1))
    library.hold(ANN, EMMA, placed=make_timestamp(-1), ill=True)
    library.response("cover_medium", "isbn", "2X")
    return library.save()


def test_hold_limit_history_and_scenarios(spark, town):
    history = rows(JOBS["hold_limit_history"](spark, town, Settings(hold_limit=2)))
    assert [row[1:] for row in history] == [
        *[(0, None, 0)] * 27,
        (1, 0, 1),
        (1, 0, 0),
        (1, 1, 0),
    ]
    assert rows(JOBS["hold_limit_scenarios"](spark, town)) == [
        (1, 3, 2, 100, 2.3333333333),
        (2, 1, 1, 33.333333333, 1),
        (3, 1, 0, 33.333333333, 1),
        *((limit, 0, 0, 0, None) for limit in range(4, 51)),
    ]


def test_cube_counts_each_item_once_per_grouping_set(spark, town):
    cube = rows(JOBS["collection_use_cube"](spark, town))
    assert [sum(row[4] for row in cube if row[0] == level) for level in range(8)] == [
        5
    ] * 8
    by_format = [(row[2], *row[4:6]) for row in cube if row[0] == 5]
    assert by_format == [(None, 1, 1), ("a", 3, 1), ("g", 1, 1)]


def test_trending_titles_uses_seven_day_window_and_drops_late_holds(spark, town):
    trending = rows(JOBS["stream_trending_titles"](spark, town))
    assert trending[0] == (date(2014, 6, 27), 1, DUNE, 1)
    assert [(day.day, *rest) for day, *rest in trending if day > date(2014, 7, 3)] == [
        *[(4, 1, EMMA, 2), (4, 2, DUNE, 1), (4, 3, FILM, 1)],
        *[(5, 1, EMMA, 1), (5, 2, FILM, 1)],
    ]


def test_marc_field_reconciliation_and_profiling(spark, library):
    library.add("varfield", 1, "t", "245", "|aDune||aDune|bPart")
    library.subfield(1, "245$a", "Dune")
    library.subfield(1, "245$b", "Part")
    library.subfield(2, "245$a", " ", None)
    source = library.save()
    assert rows(JOBS["field_reconciliation"](spark, source)) == [
        (1, "245", "a", "Dune", 2, 1),
        *((2, "245", "a", content, 0, 1) for content in (None, " ")),
    ]
    assert rows(JOBS["marc_field_profile"](spark, source)) == [
        ("b", None, "245", "a", 3, 2, 1, 2, 2, 2, 4),
        ("b", None, "245", "b", 1, 1, 0, 1, 0, 1, 4),
    ]
