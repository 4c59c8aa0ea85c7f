"""Find exports and notices that are past their retention period.

They contain patron data and should be deleted. Deletion is left to the storage system's own tools,
so that a wrong date or directory can never cause data loss.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from lendflow.plans.exports import checkouts, collection
from lendflow.plans.notices import daily_run
from lendflow.plans.notices.kinds import KINDS
from lendflow.sinks.outputs import OutputFolder

# Job name -> (output directories, date stamp patterns of its outputs, retention period).
RETENTION_POLICIES = {
    "daily_checkout_export": (
        [checkouts.FOLDER],
        [checkouts.EXPORT_STAMP],
        checkouts.RETENTION,
    ),
    "collection_export": ([collection.FOLDER], collection.STAMPS, collection.RETENTION),
    "notice_run": (
        [daily_run.ARCHIVE_FOLDER, *(kind.folder for kind in KINDS)],
        [kind.stamp for kind in KINDS],
        daily_run.RETENTION,
    ),
}


class ExpiredOutput(NamedTuple):
    """An expired output, with the path of the directory that contains all its versions."""

    job: str
    stamp_day: date
    path: str


def find_expired_outputs(outputs: OutputFolder, as_of: date) -> list[ExpiredOutput]:
    """List the outputs past retention on ``as_of``, whether current, retired or uncommitted.

    Expiry is based on the date stamp in the name, not on file age. Other files are never listed.
    """
    return sorted(
        ExpiredOutput(job, stamp_day, f"{outputs.root}/{folder}/{name}")
        for job, (folders, stamps, retention) in RETENTION_POLICIES.items()
        for folder in folders
        for name in outputs.folder(folder).names()
        for stamp in stamps
        if (stamp_day := stamp.day(name)) and stamp_day < as_of - retention
    )
