"""Tests for reports on returned loans and closed holds, using hand-computed expected rows."""

from __future__ import annotations

from datetime import date

import pytest

from lendflow.plans.circulation.history import (
    hold_outcome_report,
    monthly_circulation_report,
    passed_over_holds,
)
from lendflow.plans.circulation.returns import overdue_notice_yield, weeding_list
from lendflow.settings import Settings
from tests.comparing import rows
from tests.library import make_timestamp

MAY, JUNE = date(2014, 5, 1), date(2014, 6, 1)


def test_report_months_span_year_boundary():
    month_starts = Settings(as_of=date(2015, 1, 15), report_months=2).month_starts
    assert month_starts == [date(2014, 12, 1), date(2015, 1, 1), date(2015, 2, 1)]


def test_hold_outcome_counts_and_wait_percentiles(spark, library):
    for wait_days in range(1, 11):
        outcome = "expired" if wait_days > 8 else "collected"
        library.closed_hold(
            1, make_timestamp(-29), make_timestamp(wait_days - 29), outcome=outcome
        )
    library.closed_hold(1, make_timestamp(-29), make_timestamp(-30), outcome="lost")
    library.closed_hold(1, make_timestamp(-29, microseconds=-1), outcome="cancelled")
    library.hold(9, 1)
    library.hold(9, 1, placed=make_timestamp(1))
    library.hold(9, 1, ill=True)
    assert rows(hold_outcome_report(spark, library.save())) == [
        (MAY, "desk", 1, 0, 0, 0, 1, 0, None, None),
        (JUNE, "desk", 12, 1, 8, 2, 0, 1, 5, 9),
    ]


def test_utilization_does_not_double_count_overlapping_loans(spark, library):
    library.item(1)
    library.item(2)
    library.item(3, location=None)
    # Item 1 is on loan for the last three days of May and the first nine days of June.
    library.returned(1, 7, make_timestamp(-32), make_timestamp(-23))
    library.returned(1, 7, make_timestamp(-26), make_timestamp(-20))
    library.rows["loan_history"] *= 2
    library.returned(2, 8, make_timestamp(-9), make_timestamp(-9))
    library.loan(2, 7, out=make_timestamp(-5))
    report_df = monthly_circulation_report(
        spark, library.save(), Settings(report_months=2)
    )
    assert rows(report_df) == [
        (MAY, None, 1, 0, 0, 0, 0, 0.0),
        (MAY, "main", 2, 1, 0, 1, 1, pytest.approx(100 * 3 / 62)),
        (JUNE, None, 1, 0, 0, 0, 0, 0.0),
        (JUNE, "main", 2, 2, 2, 1, 1, 100 * (9 + 6) / 60),
    ]


def test_item_hold_is_passed_over_only_by_holds_filled_with_same_item(spark, library):
    library.bib(1)
    library.item(2, 1)
    library.item(3, 1)
    bib_hold_id, item_hold_id = (
        library.hold(9, record_id, placed=make_timestamp(-20, hours=1))
        for record_id in (1, 2)
    )
    library.hold(9, 1, placed=make_timestamp(-10))
    library.closed_hold(1, make_timestamp(-20, hours=1), make_timestamp(-1), item=2)
    library.closed_hold(1, make_timestamp(-20, hours=2), make_timestamp(-4), item=2)
    library.closed_hold(3, make_timestamp(-10), make_timestamp(-8), item=3)
    library.closed_hold(1, make_timestamp(-9), outcome="cancelled")
    assert rows(passed_over_holds(spark, library.save())) == [
        (
            1,
            bib_hold_id,
            9,
            make_timestamp(-20, hours=1),
            2,
            make_timestamp(-8),
            make_timestamp(-4),
        ),
        (
            1,
            item_hold_id,
            9,
            make_timestamp(-20, hours=1),
            1,
            make_timestamp(-4),
            make_timestamp(-4),
        ),
    ]


def test_copies_above_peak_concurrent_loans_are_surplus(spark, library):
    library.bib(1, "Old", age=400)
    library.bib(2, "Too new to judge")
    for item, status in enumerate("----w", start=10):
        library.item(item, 1, status=status)
        library.item(item + 10, 2)
    library.returned(10, 7, make_timestamp(-50), make_timestamp(-40))
    library.returned(10, 8, make_timestamp(-48), make_timestamp(-42))
    library.returned(14, 7, make_timestamp(-45), make_timestamp(-30))
    # This loan starts exactly when the first one ends.
    library.loan(11, 7, out=make_timestamp(-40))
    assert rows(weeding_list(spark, library.save())) == [(1, "Old", 4, 2, 2)]


def test_notice_yield_counts_loans_returned_within_one_week(spark, library):
    library.patron(7)
    for item, return_offset in enumerate([-43, -36, -35, -33]):
        library.returned(
            item,
            7,
            make_timestamp(-60),
            make_timestamp(return_offset),
            due=make_timestamp(-40),
        )
    library.rows["loan_history"] *= 2
    assert rows(overdue_notice_yield(spark, library.save())) == [
        (0, 1, 3, 1, 1, pytest.approx(1 / 3)),
        (1, 1, 1, 1, 1, 1.0),
    ]
