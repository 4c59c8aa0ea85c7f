"""Tests for snapshot loads, database extracts and the item master."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from lendflow.plans.loads.item_master import (
    get_item_changes,
    upsert_item_changes,
    refresh_item_master,
)
from lendflow.plans.loads.snapshot import snapshot_load
from lendflow.plans.quality.integrity import reference_integrity_audit
from lendflow.sources.schemas import SchemaMismatchError
from lendflow.sources.tables import Tables
from tests.comparing import rows
from tests.library import make_timestamp

BUSINESS_DATE = date(2014, 6, 30)


def test_snapshot_is_readable_as_input_and_quarantines_invalid_rows(
    spark, library, outputs
):
    library.loan(1, 5)
    library.add("checkout", 2, None, make_timestamp(), None, 9, 0, make_timestamp())
    snapshot_load(spark, library.save(), out=outputs.root)
    snapshot_path = outputs.folder("snapshots").current("2014-06-30")
    assert rows(Tables(spark, snapshot_path)["checkout"], "item_record_id") == [(1,)]
    assert rows(spark.read.parquet(f"{snapshot_path}/quarantine/checkout.parquet")) == [
        (
            2,
            None,
            make_timestamp(),
            None,
            9,
            0,
            make_timestamp(),
            "no patron_record_id, no due_gmt",
        )
    ]


def test_schema_mismatch_aborts_load_and_reports_columns(spark, empty, outputs):
    tables = Tables(spark, empty)
    invalid_df = (
        tables["patron_record"].withColumn("ptype_code", F.lit("1")).drop("owed_amt")
    )
    message = (
        "patron_record.ptype_code should be int but is string; .*owed_amt .* is missing"
    )
    with pytest.raises(SchemaMismatchError, match=message):
        snapshot_load(spark, tables.replace(patron_record=invalid_df), out=outputs.root)
    assert not outputs.files.exists(outputs.root)


def test_snapshot_is_not_published_if_any_table_fails(spark, awkward, outputs):
    tables = Tables(spark, awkward)
    failing_df = tables["checkout"].withColumn(
        "renewal_count", F.raise_error("made up").cast("int")
    )
    with pytest.raises(Exception, match="made up"):
        snapshot_load(spark, tables.replace(checkout=failing_df), out=outputs.root)
    assert outputs.folder("snapshots").listing() == {}


def test_item_master_applies_inserts_updates_and_deletes(spark, library, outputs):
    for item in (1, 2, 3):
        library.item(item, location="old")
    initial_source = library.save()
    refresh_item_master(spark, initial_source, out=outputs.root)

    for table in ("item_record", "record_metadata"):
        del library.rows[table][1:]
    library.item(2, location=None, updated=-1)
    library.add("record_metadata", 3, "i", 3, make_timestamp(-1))
    library.item(4, location="new", updated=-50)
    expected = [(1, "old", "inserted"), (2, None, "updated"), (4, "new", "inserted")]
    for _ in range(2):
        master_df = refresh_item_master(spark, library.save(), out=outputs.root)
        assert rows(master_df, "id", "location_code", "last_action") == expected

    stale_changes_df = get_item_changes(Tables(spark, initial_source), None).filter(
        "id = 2"
    )
    master_df = upsert_item_changes(outputs, stale_changes_df)
    assert rows(master_df, "id", "location_code", "last_action") == expected


def test_integrity_audit_writes_missing_ids(spark, library, outputs):
    library.patron(1)
    for record_id in (77, 77, None):
        library.hold(1, record_id)
    reference_integrity_audit(spark, library.save(), outputs.root)
    schema = "check_name string, missing_id bigint, n_rows bigint"
    assert rows(outputs.read_table("integrity_findings", schema)) == [
        ("hold_target", 77, 2)
    ]


@pytest.fixture
def holds(spark, library):
    in_dst_overlap = datetime(2013, 11, 3, 6, 30, 0, 123456, UTC)
    library.add(
        "hold_request", -(2**63) + 1, None, None, None, None, None, None, in_dst_overlap
    )
    library.add(
        "hold_request",
        2**63 - 1,
        1,
        2,
        make_timestamp(microseconds=1),
        True,
        "0",
        "desk ",
        make_timestamp(),
    )
    for i in range(20):
        library.add(
            "hold_request",
            i * 2**58,
            1,
            2,
            make_timestamp(),
            False,
            "00",
            "",
            make_timestamp(),
        )
    return Tables(spark, library.save())["hold_request"]
