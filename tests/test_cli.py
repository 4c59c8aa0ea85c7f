"""Tests for the CLI and the nightly job runner."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from lendflow.cli import main
from lendflow.errors import LendflowError
from lendflow.jobs import JOBS
from lendflow.plans import nightly
from lendflow.plans.notices.polling import HoldPoller
from lendflow.settings import Settings
from lendflow.streaming.loans import LocationUtilization
from tests.comparing import rows
from tests.library import make_timestamp


@pytest.fixture
def command(outputs, awkward):
    def run(*args, source=awkward):
        return main(
            [*args, "--input", source, "--output", outputs.root, "--day", "2014-06-30"]
        )

    return run


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_applies_settings_file_and_writes_result(command, outputs, tmp_path):
    settings_path = tmp_path / "library.toml"
    settings_path.write_text("hold_limit = 100000\npublication_years = [2020]\n")
    assert command("run", "hold_limit_summary", "--settings", str(settings_path)) == 0
    result_df = outputs.folder("results").read_table(
        "hold_limit_summary", "patrons bigint"
    )
    assert rows(result_df) == [(0,)]


def test_unknown_setting_is_rejected(tmp_path):
    settings_path = tmp_path / "library.toml"
    settings_path.write_text("hold_limt = 3\n")
    with pytest.raises(LendflowError, match="unknown settings .* hold_limt"):
        Settings.from_file(settings_path)


def test_nightly_reports_and_retries_only_failed_jobs(
    command, outputs, monkeypatch, capsys
):
    def failing_job(*_):
        raise OSError("made-up failure")

    job_args = ["--jobs", "hold_limit_patrons", "hold_limit_summary"]
    with monkeypatch.context() as patch:
        patch.setitem(nightly.DAILY_JOBS, "hold_limit_patrons", failing_job)
        assert command("nightly", *job_args) == 1
    assert "failed jobs: hold_limit_patrons\n" in capsys.readouterr().err
    summary_listing = outputs.folder("hold_limit_summary").listing()

    assert command("nightly", *job_args) == 0
    ledger_df = outputs.folder("ledger/2014-06-30/jobs").read_records(
        nightly.LEDGER_SCHEMA
    )
    assert rows(ledger_df, "job", "attempt") == [
        ("hold_limit_patrons", 2),
        ("hold_limit_summary", 1),
    ]
    assert outputs.folder("hold_limit_summary").listing() == summary_listing


def test_nightly_validates_all_schemas_before_running_jobs(
    command, library, outputs, capsys
):
    source = library.save()
    shutil.copy(f"{source}/checkout.parquet", f"{source}/varfield.parquet")
    assert command("nightly", "--jobs", "hold_limit_summary", source=source) == 1
    assert "varfield.field_content" in capsys.readouterr().err
    assert not Path(outputs.root).exists()


def test_poll_confirms_each_hold_once(library, outputs):
    library.patron(1, "one@x.example")
    library.bib(2)
    library.hold(1, 2, placed=make_timestamp(-9))
    for hours in (1, 2):
        library.hold(1, 2, placed=make_timestamp(hours=hours))
        path_args = ["--input", library.save(), "--output", outputs.root]
        assert main(["poll", "--start", "2014-06-30", *path_args]) == 0
    confirmed = rows(HoldPoller(outputs).history(), "run", "placed_gmt")
    assert confirmed == [(1, make_timestamp(hours=1)), (2, make_timestamp(hours=2))]


def test_stream_processes_available_files_and_resumes(library, outputs, tmp_path):
    for item in (1, 2):
        library.item(item)
    static_source = library.save()
    for item in (1, 2):
        library.rows["checkout"].clear()
        library.loan(item, 9)
        batch_dir = tmp_path / f"inbox/checkout/load{item}"
        batch_dir.mkdir(parents=True)
        shutil.copy(f"{library.save()}/checkout.parquet", batch_dir)
        path_args = [
            "--input",
            static_source,
            "--inbox",
            str(tmp_path / "inbox"),
            "--output",
            outputs.root,
        ]
        assert main(["stream", "location_utilization", "--once", *path_args]) == 0
        utilization_df = LocationUtilization(
            outputs.folder("location_utilization")
        ).result()
        assert rows(utilization_df, "checked_out") == [(item,)]


def test_export_maintenance_commands(command, outputs, capsys):
    for job in ("daily_checkout_export", "collection_export", "collection_export"):
        assert command("run", job) == 0
    n_loans = capsys.readouterr().out.split()[0]
    output_args = ["--output", outputs.root]
    day = "2014-06-30"
    assert (
        main(["reload", "--archive", f"{outputs.root}/checkout_exports", *output_args])
        == 0
    )
    assert main(["changes", "--since", day, "--day", day, *output_args]) == 0
    assert main(["obsolete", *output_args]) == 0
    reload_line, changes_line, *obsolete_paths = capsys.readouterr().out.splitlines()
    assert (reload_line.split()[0], changes_line) == (n_loans, "0 changes")
    assert (
        f"{outputs.root}/collection_exports/collection_20140630/v000001"
        in obsolete_paths
    )
    assert not any(
        "checkout" in path.removeprefix(outputs.root) for path in obsolete_paths
    )
