"""Tests for reporting outputs that are past their retention period."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from lendflow.cli import main
from lendflow.plans.retention import find_expired_outputs

EXPIRED_PATHS = [
    "collection_exports/collection_20140321",
    "collection_exports/rows_20140321",
    "checkout_exports/checkouts_20140430",
    "Holds/holds053014",
    "archive/overdue053014_7",
]
RETAINED_PATHS = [
    "collection_exports/collection_20140322",
    "checkout_exports/checkouts_20140501",
    "checkout_exports/notes_20100101",
    "archive/overdue053114_7",
    "results/holds053014",
]


def test_reports_expired_outputs_by_date_stamp_without_deleting_files(outputs, capsys):
    for name in EXPIRED_PATHS + RETAINED_PATHS:
        outputs.write_record(name, {})
    outputs.retire(EXPIRED_PATHS[0])
    Path(outputs.root, "archive/holds010110").write_text(
        "someone's file, not an output"
    )
    paths_before = set(Path(outputs.root).rglob("*"))
    assert main(["expired", "--day", "2014-06-30", "--output", outputs.root]) == 0
    assert capsys.readouterr().out.split() == [
        f"{outputs.root}/{name}" for name in EXPIRED_PATHS
    ]
    assert set(Path(outputs.root).rglob("*")) == paths_before
    assert find_expired_outputs(outputs, date(2014, 6, 29)) == []
