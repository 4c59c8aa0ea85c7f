"""Tests for partner exports: file format, retention, repair and reload."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendflow.definitions import load_definition
from lendflow.errors import LendflowError
from lendflow.plans.exports import checkouts, collection
from lendflow.settings import DEFAULTS, Settings
from lendflow.sources.tables import Tables
from tests.comparing import assert_matches_sql, rows
from tests.library import make_timestamp, read_data_files

CHECKOUT_HEADER = (
    '"RECORD #(PATRON)","OUT DATE","LOCATION","MAT TYPE","OUT LOC","RECORD #(ITEM)",'
    '"CALL #(BIBLIO)","OCLC #","RECORD #(BIBLIO)","LCCN","LANG"\n'
)


@pytest.fixture
def stocked(library):
    library.patron(1)
    library.bib(2, isbn="111")
    library.subfield(2, "092$a", ' A, "B"\nC ')
    for item in (3, 4, 5):
        library.item(item, 2)
    return library


def test_checkout_export_format_and_retention(spark, stocked, outputs):
    stocked.loan(3, 1, out=make_timestamp(hours=15, minutes=4))
    exports = outputs.folder(checkouts.FOLDER)
    for name in ("checkouts_20140430", "checkouts_20140501", "other_20100101"):
        exports.write_record(name, {})
    checkouts.daily_checkout_export(spark, stocked.save(), out=outputs.root)

    assert list(exports.listing()) == [
        "checkouts_20140501",
        "checkouts_20140630",
        "other_20100101",
    ]
    line = '"p1a","06-30-2014 03:04","main","a","1","i3a"," A, ""B""\nC ","","b2a","","eng"\n'
    assert read_data_files(exports.current("checkouts_20140630")) == [
        CHECKOUT_HEADER + line
    ]


def test_backfill_rewrites_only_days_with_late_arriving_loans(spark, stocked, outputs):
    stocked.loan(3, 1, out=make_timestamp(-2))
    stocked.loan(4, 1, out=make_timestamp(-1))
    stocked.loan(5, 1, out=make_timestamp(microseconds=-1), recorded=make_timestamp())
    settings = Settings(history_days=3)
    report_df = checkouts.checkout_export_backfill(
        spark, stocked.save(), settings, outputs.root
    )
    counts = [row[1:] for row in rows(report_df)]
    assert counts == [(1, 0, False, 1), (1, 1, True, 2), (0, 0, False, 0)]
    versions = [
        Path(path).name for path in outputs.folder(checkouts.FOLDER).listing().values()
    ]
    assert versions == ["v000001", "v000002", "v000001"]


def test_repair_adds_late_arriving_loan_to_daily_export(spark, stocked, outputs):
    stocked.loan(3, 1)
    checkouts.daily_checkout_export(spark, stocked.save(), out=outputs.root)
    stocked.loan(4, 1, recorded=make_timestamp(2))
    report_df = checkouts.repair_checkout_exports(
        spark, stocked.save(), out=outputs.root
    )
    assert rows(report_df) == [(date(2014, 6, 30), 1)]
    export_df = checkouts.read_export_days(
        outputs.folder(checkouts.FOLDER), [date(2014, 6, 30)]
    )
    assert rows(export_df, "item_record_num") == [("i3a",), ("i4a",)]


def test_export_reload_round_trip_preserves_text(spark, stocked, outputs):
    stocked.loan(3, 1)
    checkouts.daily_checkout_export(spark, stocked.save(), out=outputs.root)
    for _ in range(2):
        history_df = checkouts.reload_exports(outputs.folder(checkouts.FOLDER), outputs)
    assert rows(history_df) == [
        (date(2014, 6, 30), 1, 3, 2, 1, "main", "a", ' A, "B"\nC ', "eng")
    ]


def create_archive(outputs, csv_text):
    archive = outputs.folder("archive")
    with archive.publish("checkouts_20140601") as path:
        archive.files.write_text(f"{path}/loans.csv", csv_text)
    return archive


def test_reload_quarantines_malformed_records(spark, outputs):
    # All but the first of these synthetic records are deliberately malformed.
    records = [
        "p1a,,,,,i2a,,,,,",
        "p1a,too,few",
        "p1a,,,,,i2a,,,,,,extra",
        "oops,,,,,i2a,,,,,",
    ]
    records += ["p1a,,,,,i2a,,,b?a,,", "p1a,,,,desk,i2a,,,,,"]
    archive = create_archive(outputs, CHECKOUT_HEADER + "\n".join(records))
    history_df = checkouts.reload_exports(archive, outputs)
    assert rows(history_df, "patron_num", "item_num", "bib_num") == [(1, 2, None)]
    quarantine_df = outputs.folder("checkout_quarantine").read_tables(
        "reason string, file_name string"
    )
    assert [(reason, Path(name).name) for reason, name in rows(quarantine_df)] == [
        ("unreadable bib label", "loans.csv"),
        ("unreadable desk", "loans.csv"),
        ("unreadable patron label", "loans.csv"),
        ("wrong field count", "loans.csv"),
        ("wrong field count", "loans.csv"),
    ]


def test_reload_rejects_file_with_mismatched_header(spark, outputs):
    archive = create_archive(
        outputs, CHECKOUT_HEADER.replace("LANG", "TONGUE") + "p1a,,,,,i2a,,,,,"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        checkouts.reload_exports(archive, outputs)
    assert outputs.folder("checkout_history").listing() == {}


def test_collection_export_cross_joins_repeated_fields_and_writes_status(
    spark, library, outputs
):
    library.bib(1, "T")
    library.subfield(1, "020$a", "i1", "i2")
    library.subfield(1, "024$a", "u1", "u2")
    library.item(2, 1, barcode="1234 67890")
    library.item(3, 1, barcode="123456789")
    exports = outputs.folder(collection.FOLDER)
    for name in ("collection_20140321", "collection_20140322"):
        exports.write_record(name, {})
    collection.collection_export(spark, library.save(), out=outputs.root)

    header, *lines = "".join(
        read_data_files(exports.current("collection_20140630"))
    ).splitlines()
    assert header == "itemid\tisbn\tbibrecordcallno\tbibrecordid\ttitle"
    assert sorted(lines) == [
        f"1234 67890\t{isbn}\t\tb1a\tT" for isbn in ("i1", "i1", "i2", "i2")
    ]
    assert exports.read_record("status_20140630")["completed"] is True
    assert exports.current("collection_20140321") is None
    assert exports.current("collection_20140322")


def test_failed_collection_export_writes_incomplete_status(spark, tmp_path, outputs):
    with pytest.raises(LendflowError, match="table bib_record was not given"):
        collection.collection_export(spark, tmp_path / "nothing", out=outputs.root)
    status = outputs.folder(collection.FOLDER).read_record("status_20140630")
    assert (status["output"], status["completed"]) == ("collection_20140630", False)


def test_changes_between_two_collection_exports(spark, library, outputs):
    start_date = date(2014, 6, 1)
    end_date = date(2014, 6, 2)
    library.bib(1, "T", isbn="i1")
    library.item(2, 1, barcode="gone-000000")
    collection.collection_export(
        spark, library.save(), Settings(as_of=start_date), outputs.root
    )
    exports = outputs.folder(collection.FOLDER)
    with pytest.raises(LendflowError, match="no collection export of 2014-06-02"):
        collection.export_changes(exports, start_date, end_date)

    library.rows["item_record"].clear()
    library.item(3, 1, barcode="new-0000000")
    library.item(4, 1, barcode="new-0000000")
    collection.collection_export(
        spark, library.save(), Settings(as_of=end_date), outputs.root
    )
    changes_df = collection.export_changes(exports, start_date, end_date)
    expected = [("gone-000000", "removed", 1), ("new-0000000", "added", 2)]
    assert rows(changes_df, "barcode", "change", "n_rows") == expected
    assert read_data_files(exports.current("changes_20140602"))[0].startswith(
        "itemid\t"
    )


def test_collection_export_spreads_skewed_bib_across_partitions(spark, stocked):
    stocked.subfield(2, "020$a", *map(str, range(30)), None, "7")
    stocked.subfield(2, "024$a", *map(str, range(20)), "7")
    stocked.subfield(2, "092$a", *["same"] * 4)
    stocked.bib(6, isbn="222")
    stocked.item(7, 6)
    source = stocked.save()
    export_df = collection.collection_rows(Tables(spark, source), DEFAULTS)
    n_rows = assert_matches_sql(export_df, source, load_definition("collection_export"))
    assert n_rows == 3 * 33 * 21 * 5 + 1
    assert max(rows(export_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        n_rows / 4,
    )
