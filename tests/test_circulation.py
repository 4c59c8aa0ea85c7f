"""Tests for circulation report output files, and for forecasts and estimates with no exact SQL equivalent."""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from dataclasses import replace
from datetime import date
from itertools import pairwise

import pytest

from lendflow.plans.circulation import estimates
from lendflow.plans.circulation.forecast import OVERDUE_RETURN_DAYS, hold_wait_forecast
from lendflow.plans.circulation.hold_limits import (
    hold_limit_patrons,
    hold_limit_summary,
)
from lendflow.plans.circulation.utilization import location_utilization_report
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.tables import Tables
from tests.comparing import connect, rows
from tests.library import make_timestamp, read_data_files


def test_utilization_snapshot_is_sorted_and_overwritten(spark, library, outputs):
    for item_id, location in enumerate(["b", "b", "b", "b", "a", "idle", None]):
        library.item(item_id, location=location)
    for item_id in (0, 4, 6, 99):
        library.loan(item_id, 50)
    location_utilization_report(spark, library.save(), out=outputs.root)
    expected = "a,1,1,100.0\nb,1,4,25.0\n"
    assert "".join(read_data_files(outputs.current("location_utilization"))) == expected

    settings_with_idle = Settings(include_idle_locations=True)
    location_utilization_report(spark, library.save(), settings_with_idle, outputs.root)
    expected += "idle,0,1,0.0\n"
    assert "".join(read_data_files(outputs.current("location_utilization"))) == expected


def test_hold_limit_log_keeps_one_entry_per_day(spark, library, outputs):
    patrons = [(1, 1, 14, 1), (2, 1, 15, 0), (3, 15, 15, 0), (4, None, 15, 0)]
    for patron_id, ptype, n_local_holds, n_ill_holds in patrons:
        library.patron(patron_id, ptype=ptype)
        for n in range(n_local_holds + n_ill_holds):
            library.hold(
                patron_id, 9, placed=make_timestamp(-3 - n), ill=n >= n_local_holds
            )
    source = library.save()
    for day in (29, 30, 30):
        hold_limit_patrons(
            spark, source, replace(DEFAULTS, as_of=date(2014, 6, day)), outputs.root
        )
    log_paths = outputs.folder("hold_limit_patrons").listing().values()
    entries = ["".join(read_data_files(path)) for path in log_paths]
    assert entries == ["2014-06-29,2,2\n", "2014-06-30,2,3\n"]


def test_summary_is_logged_when_no_patron_is_at_the_limit(spark, empty, outputs):
    hold_limit_summary(spark, empty, out=outputs.root)
    log_path = outputs.folder("hold_limit_summary").current("2014-06-30")
    assert read_data_files(log_path) == ["2014-06-30,0,\n"]


def test_forecast_matches_sequential_queue_simulation(spark, library):
    library.bib(1)
    library.bib(2)
    library.item(10, 1, location="quick")
    library.item(11, 1, location="quick")
    library.item(12, 1, location="slow")
    library.item(13, 1, location="slow", status="!")
    library.item(14, 2, status="m")
    library.loan(11, 50, out=make_timestamp(-2), due=make_timestamp(5))
    library.loan(12, 50, out=make_timestamp(-40), due=make_timestamp(-12))
    title_holds = [
        library.hold(60, 1, placed=make_timestamp(-100 + n)) for n in range(40)
    ]
    item_holds = [library.hold(61, 10, placed=make_timestamp(-2 + n)) for n in range(2)]
    unfillable_hold = library.hold(62, 2)

    expected = {
        item_holds[0]: (10, 0),
        item_holds[1]: (10, 7),
        unfillable_hold: (None, None),
    }
    availability_heap = sorted(
        [(14, 10, 7), (5, 11, 7), (OVERDUE_RETURN_DAYS, 12, 28), (28, 13, 28)]
    )
    for hold_id in title_holds:
        wait_days, item_id, loan_days = availability_heap[0]
        expected[hold_id] = (item_id, wait_days)
        heapq.heapreplace(
            availability_heap, (wait_days + loan_days, item_id, loan_days)
        )

    actual = hold_wait_forecast(spark, library.save()).collect()
    assert {
        row.hold_id: (row.item_record_id, row.wait_days) for row in actual
    } == expected
    assert all(
        r.ready_day == make_timestamp(r.wait_days).date()
        for r in actual
        if r.hold_id != unfillable_hold
    )


def test_shared_item_serves_every_linked_title_with_holds(spark, library):
    library.item(10)
    for bib_id in (1, 2, 3):
        library.bib(bib_id)
        library.link(bib_id, 10)
    for bib_id in (2, 2, 3):
        library.hold(60, bib_id)
    actual = rows(hold_wait_forecast(spark, library.save()), "record_id", "wait_days")
    assert actual == [(2, 0), (2, 42), (3, 21)]


def test_forecast_covers_every_waiting_hold_in_queue_order(spark, data):
    actual = rows(
        hold_wait_forecast(spark, data), "record_id", "position", "wait_days", "hold_id"
    )
    waiting_holds = connect(data).sql(
        "SELECT id FROM hold_request WHERE status = '0' AND NOT is_ill"
    )
    assert sorted(row[3:] for row in actual) == sorted(waiting_holds.fetchall())
    for previous, current in pairwise(actual):
        if previous[0] == current[0]:
            assert previous[2] is current[2] is None or 0 <= previous[2] <= current[2]


def close_count(true):
    return pytest.approx(true, rel=0.05, abs=2) if true else 0


def test_approx_borrower_counts_are_within_tolerance(spark, data):
    exact = connect(data).sql("""
        SELECT if(grouping(location_code) = 1, 'all', 'location'), location_code, count(*),
               count(DISTINCT patron_record_id)
        FROM checkout JOIN item_record ON id = item_record_id
        GROUP BY ROLLUP (location_code) ORDER BY 1, 2 NULLS FIRST
    """)
    expected = [(*row[:3], close_count(row[3])) for row in exact.fetchall()]
    assert rows(estimates.approx_borrowers_by_location(spark, data)) == expected


def test_approx_rolling_patron_counts_are_within_tolerance(spark, data, outputs):
    exact = connect(data).sql("""
        SELECT as_of, count(*) FILTER (day = as_of), count(DISTINCT patron) FILTER (day = as_of),
               count(DISTINCT patron) FILTER (day > as_of - 7), count(DISTINCT patron)
        FROM (SELECT DATE '2014-06-01' + n::INT AS as_of FROM range(30) t(n))
        LEFT JOIN (SELECT patron_record_id AS patron, placed_gmt::DATE AS day FROM hold_request
                   WHERE NOT is_ill AND patron IS NOT NULL) ON day BETWEEN as_of - 29 AND as_of
        GROUP BY as_of ORDER BY as_of
    """)
    expected = [(*row[:2], *map(close_count, row[2:])) for row in exact.fetchall()]
    tables = Tables(spark, data)
    estimates.write_daily_sketches(tables, outputs, date(2014, 1, 1), date(2014, 6, 28))
    assert (
        rows(estimates.approx_rolling_hold_patrons(spark, data, out=outputs.root))
        == expected
    )


def test_approx_wait_quantiles_are_within_rank_error_bound(spark, data):
    exact = connect(data).sql("""
        SELECT pickup_location_code,
               list_sort(list(floor(epoch(TIMESTAMPTZ '2014-07-01 00:00:00+00' - placed_gmt))))
        FROM hold_request WHERE status = '0' AND NOT is_ill AND placed_gmt IS NOT NULL GROUP BY 1
    """)
    waits = dict(exact.fetchall())
    actual = rows(estimates.approx_hold_wait_quantiles(spark, data))
    assert {row[0]: row[1] for row in actual} == {
        location: len(values) for location, values in waits.items()
    }
    for location, n, *quantiles in actual:
        for probability, wait in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(waits[location], wait) + 1,
                bisect_right(waits[location], wait) + 1,
            )
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.005 * n + 1


def test_finds_frequent_subjects_when_cardinality_exceeds_sketch_capacity(spark):
    n = 400_000
    subject_expr = """CASE WHEN id % 3 = 0 THEN 'Hot.' WHEN id % 600 IN (1, 2, 4) THEN ' At the line /'
                      WHEN id % 300 = 5 THEN 'Below' ELSE string(id) END"""
    subfields_df = spark.range(n).selectExpr(
        "'650' marc_tag", "'a' tag", f"{subject_expr} AS content"
    )
    blank_subjects_df = spark.sql("VALUES ('650', 'a', ' . '), ('650', 'a', NULL)")
    tables = Tables(spark, subfield=subfields_df.union(blank_subjects_df))
    result_df = estimates.approx_frequent_subjects(spark, tables)
    assert rows(result_df) == [
        ("At the line", pytest.approx(n / 200, abs=n / 1000), n),
        ("Hot", pytest.approx(n / 3, abs=n / 1000), n),
    ]
