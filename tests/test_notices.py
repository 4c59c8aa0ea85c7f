"""Tests for notices and confirmations: counts, output files, archiving, failures and restarts."""

from __future__ import annotations

import csv
import io
from datetime import date

import pytest
from pyspark.sql import functions as F

from lendflow.plans.notices import loans, pickup
from lendflow.plans.notices.confirmations import hold_confirmation_digests
from lendflow.plans.notices.daily_run import (
    IncompleteNoticesError,
    notice_run,
    summarize_stored_notices,
)
from lendflow.plans.notices.polling import HoldPoller, incremental_hold_confirmations
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.delimited import DelimitedFormat
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Tables
from tests.comparing import rows
from tests.library import make_timestamp, read_data_files

LOAN_HEADER = (
    "patron_no|item_barcode|title|due_date|item_no|money_owed|loan_rule|item_holds|bib_holds|"
    "renewals|bib_no"
)


@pytest.fixture
def lending(library):
    library.patron(1, "one@x.example", owed="2.675")
    library.bib(2, "Dune /")
    library.item(3, 2, status="!", barcode="12 34", updated=-1)
    library.loan(3, 1, due=make_timestamp(-7))
    return library


def test_hold_counts_fan_out_unless_true_hold_counts_is_enabled(
    spark, lending, outputs
):
    for record_id in (3, 3, 2, 2, 2):
        lending.hold(9, record_id)
    source = lending.save()
    loans.overdue_notices(spark, source, out=outputs.root)
    (text,) = read_data_files(outputs.folder("Overdue").current("overdue063014_1"))
    assert text.splitlines() == [
        LOAN_HEADER,
        "p1a|1234|Dune |06-23-2014|i3a|2.68|1|6|6|0|b2a",
    ]

    corrected_df = loans.overdue_notices(spark, source, Settings(true_hold_counts=True))
    assert rows(corrected_df, "item_holds", "bib_holds") == [(2, 3)]


def test_pickup_notice_file_contents(spark, lending, outputs):
    lending.hold(1, 3, status="t", ill=True)
    lending.hold(1, 2)
    pickup.pickup_notices(spark, lending.save(), out=outputs.root)
    (text,) = read_data_files(outputs.folder("Holds").current("holds063014"))
    assert text.splitlines() == [
        "title|last_update|item_no|patron_no|pickup_location",
        "Dune |06-29-2014|i3a|p1a|desk",
    ]


def test_renewal_notices_include_only_loans_due_in_exactly_two_days(
    spark, lending, outputs
):
    for item_id, due in {
        4: make_timestamp(2, microseconds=-1),
        5: make_timestamp(3, microseconds=-1),
        6: make_timestamp(3),
    }.items():
        lending.item(item_id, 2, barcode="9 9")
        lending.loan(item_id, 1, due=due)
    loans.renewal_notices(spark, lending.save(), out=outputs.root)
    (text,) = read_data_files(outputs.folder("Renew").current("renew063014"))
    assert text.splitlines() == [
        LOAN_HEADER,
        "p1a|99|Dune |07-02-2014|i5a|2.68|1|||0|b2a",
    ]


def test_patron_with_placeholder_email_is_unreachable(spark, lending):
    for patron_id in range(10, 21):
        lending.patron(patron_id, "none@x.example")
    lending.loan(4, 10, due=make_timestamp(-14))
    assert rows(loans.unreachable_patrons(spark, lending.save())) == [(10, 1, 14, 0)]


def test_each_overdue_week_is_sorted_by_patron_across_part_files(
    spark, sample, outputs, conf
):
    conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected_rows = rows(
        loans.overdue_notices(spark, sample, out=outputs.root), "week", "patron_no"
    )
    written_rows = [
        (int(name[-1]), record["patron_no"])
        for name, path in outputs.folder("Overdue").listing().items()
        for text in read_data_files(path)
        for record in csv.DictReader(io.StringIO(text, newline=""), delimiter="|")
    ]
    assert written_rows == expected_rows


def test_old_notices_are_archived_then_retired(spark, lending, outputs):
    for name in ("holds053014", "holds053114"):
        outputs.folder("Holds").write_record(name, {})
    notice_run(spark, lending.save(), out=outputs.root, days=1)
    assert list(outputs.folder("archive").listing()) == ["holds053114"]
    assert list(outputs.folder("Holds").listing()) == ["holds063014"]


def test_failed_output_is_reported_without_blocking_other_outputs(
    spark, lending, outputs, monkeypatch
):
    tables = Tables(spark, lending.save())
    with monkeypatch.context() as patch:
        failing_df = spark.range(1).selectExpr(
            "string(raise_error('made-up failure')) AS title"
        )
        patch.setattr(pickup, "pickup_rows", lambda _tables: failing_df)
        with pytest.raises(IncompleteNoticesError) as exc_info:
            notice_run(spark, tables, out=outputs.root, days=1)
    assert exc_info.value.failed == ["holds063014"]
    assert summarize_stored_notices(outputs).count() == 8

    notice_run(spark, tables, out=outputs.root, days=1)
    summaries = rows(summarize_stored_notices(outputs))
    assert len(summaries) == 9
    non_empty_outputs = [row for row in summaries if row[3]]
    assert non_empty_outputs == [
        (date(2014, 6, 30), "overdue063014_1", "Overdue", 1, 1)
    ]


def test_confirmation_digests_are_grouped_by_email(spark, lending, outputs):
    lending.patron(4, "one@x.example")
    lending.bib(5, "Emma.")
    lending.hold(1, 2, placed=make_timestamp(hours=2))
    lending.hold(1, 3, placed=make_timestamp(hours=2))
    lending.hold(4, 5, placed=make_timestamp(hours=1))
    lending.hold(4, 2, placed=DEFAULTS.confirm_since)
    for _ in range(2):
        hold_confirmation_digests(spark, lending.save(), out=outputs.root)
    assert rows(outputs.read_table("confirmation_outbox", "body string")) == [
        (
            "Example Library has received your hold request.\n\n"
            "\tEmma: https://catalog.example/record/b5\n"
            "\tDune: https://catalog.example/record/b2\n",
        )
    ]


def test_poll_retry_is_idempotent_after_failure_to_save_watermark(
    spark, lending, outputs, monkeypatch
):
    lending.bib(5, None)
    lending.hold(1, 2, placed=make_timestamp(-300))
    lending.hold(1, 2, placed=make_timestamp(-1))
    lending.hold(1, 5, placed=make_timestamp(microseconds=1))
    tables = Tables(spark, lending.save())

    def raise_interrupted(*_):
        raise InterruptedError

    poller = HoldPoller(outputs)
    monkeypatch.setattr(poller.marks, "write_record", raise_interrupted)
    with pytest.raises(InterruptedError):
        poller.poll(tables, make_timestamp(-2))

    poller = HoldPoller(outputs)
    poller.poll(tables, make_timestamp(1))
    poller.poll(tables, make_timestamp(2))
    assert rows(poller.outbox.read_tables("email string, n_holds bigint")) == [
        ("one@x.example", 2)
    ]
    assert poller.saved_mark() == (2, make_timestamp(microseconds=1))


def test_resume_after_failed_second_poll_matches_uninterrupted_run(
    spark, lending, outputs, monkeypatch
):
    for day in (-2, -1, 0):
        lending.hold(1, 2, placed=make_timestamp(day, hours=1))
    source = lending.save()
    original_write_record = OutputFolder.write_record

    def fail_on_second_run(folder, name, record):
        if record["run"] == 2:
            raise InterruptedError
        original_write_record(folder, name, record)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputFolder, "write_record", fail_on_second_run)
        incremental_hold_confirmations(spark, source, out=outputs.root)
    resumed_df = incremental_hold_confirmations(spark, source, out=outputs.root)
    assert rows(resumed_df, "run", "placed_gmt") == [
        (run, make_timestamp(run - 3, hours=1)) for run in (1, 2, 3)
    ]
    assert rows(HoldPoller(outputs).outbox.read_tables("n_holds bigint")) == [(1,)] * 3


def test_failure_in_one_overdue_week_does_not_block_other_outputs(
    spark, lending, outputs, monkeypatch
):
    lending.item(4, 2)
    lending.loan(4, 1, due=make_timestamp(-21))
    original_writer = DelimitedFormat._writer
    failing_col = F.expr("if(item_no = 'i4a', raise_error('made-up failure'), item_no)")
    monkeypatch.setattr(
        DelimitedFormat,
        "_writer",
        lambda self, df: original_writer(self, df.withColumn("item_no", failing_col)),
    )
    with pytest.raises(IncompleteNoticesError) as exc_info:
        notice_run(spark, lending.save(), out=outputs.root, days=1)
    assert exc_info.value.failed == ["overdue063014_3"]
    assert summarize_stored_notices(outputs).count() == 8
