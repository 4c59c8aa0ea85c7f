"""Stage a day's exports and notices for upload. This module does not upload anything.

Partners expect a single named file, but writing it from one task would be a bottleneck. Each file
is therefore stored as part files to be concatenated in order, listed in a manifest for the
uploader.
"""

from __future__ import annotations

import csv
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.concurrency import run_named_tasks
from lendflow.errors import LendflowError
from lendflow.operators.multisets import union_by_name
from lendflow.plans.exports import checkouts, collection
from lendflow.plans.notices.daily_run import DueNotices
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.delimited import (
    PIPE_SEPARATED,
    QUOTED_CSV,
    TAB_SEPARATED,
    DelimitedFormat,
    list_ordered_parts,
)
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.tables import Tables

MANIFEST_ENTRY_FILE = "_entry.json"


class IncompleteDeliveryError(LendflowError):
    """Some files could not be written. The manifest lists their previous versions, if any."""

    def __init__(self, failed: list[str]):
        super().__init__(f"files not written: {', '.join(failed)}")
        self.failed = failed


class PartnerFile(NamedTuple):
    """A file to upload. ``rows`` builds its content; ``text_label`` names its main text column."""

    name: str
    destination: str
    layout: DelimitedFormat
    rows: Callable[[], DataFrame]
    text_label: str = "title"


def partner_files(tables: Tables, settings: Settings = DEFAULTS) -> list[PartnerFile]:
    """Return the day's checkout export, collection export and nine notice files."""
    day = settings.as_of
    partner_code = settings.partner_code

    def build_checkout_export() -> DataFrame:
        rows = checkouts.checkout_rows(tables, [day], settings)
        return rows.select(*checkouts.HEADER).withColumnsRenamed(checkouts.HEADER)

    def build_collection_export() -> DataFrame:
        return collection.collection_rows(tables, settings).withColumnsRenamed(
            collection.HEADER
        )

    checkout_file_name = f"{partner_code.lower()}_checkouts_{day:%Y%m%d}.csv"
    return [
        PartnerFile(
            checkout_file_name,
            "mail",
            QUOTED_CSV,
            build_checkout_export,
            checkouts.HEADER["call_number"],
        ),
        PartnerFile(
            f"{partner_code}-{day:%Y%m%d}-ISBNs.txt",
            f"/{partner_code.lower()}/",
            TAB_SEPARATED,
            build_collection_export,
        ),
        *(
            PartnerFile(f"{name}.txt", f"/{kind.folder}/", PIPE_SEPARATED, build_rows)
            for kind, name, build_rows in DueNotices(tables, settings).outputs(day)
        ),
    ]


class Delivery:
    """One day's staged partner files and their manifest."""

    def __init__(self, outputs: OutputFolder, day: date):
        self._folder = outputs.folder(f"deliveries/{day}")
        self._stored = self._folder.folder("files")

    def attempt(self, files: Sequence[PartnerFile]) -> None:
        """Write a new version of each file, and publish a manifest of the latest complete versions.

        A failed file does not stop the others; ``IncompleteDeliveryError`` reports it at the end.
        """
        attempts = self._folder.folder("attempts")
        fs = self._folder.files
        attempt = len(attempts.listing()) + 1
        attempts.write_record(
            f"attempt{attempt:04d}", {"files": [file.name for file in files]}
        )
        writes = {file.name: partial(self._write, file, attempt) for file in files}
        try:
            run_named_tasks(self._folder.spark, writes, IncompleteDeliveryError)
        finally:
            paths = self._stored.listing().values()
            entries = [
                json.loads(fs.read_text(f"{path}/{MANIFEST_ENTRY_FILE}"))
                for path in paths
            ]
            self._folder.write_record("manifest", {"files": entries})

    def manifest(self) -> list[dict]:
        """Return the manifest entries.

        Each has a ``file_name``, ``destination``, ``attempt``, ``layout`` and ordered ``parts``.
        """
        entries = (self._folder.read_record("manifest") or {}).get("files")
        if not entries:
            raise LendflowError(f"no file is ready in {self._folder.root}")
        return entries

    def describe(self) -> DataFrame:
        """Parse each file in the manifest and return its header, row count and total text length."""
        return union_by_name(map(self._describe_file, self.manifest()))

    def _write(self, file: PartnerFile, attempt: int) -> None:
        with self._stored.publish(file.name) as path:
            file.layout.write_parts(path, file.rows())
            entry = {
                "file_name": file.name,
                "destination": file.destination,
                "attempt": attempt,
                "layout": asdict(file.layout),
                "text_label": file.text_label,
                "parts": list_ordered_parts(self._stored.files, path),
            }
            self._stored.files.write_text(
                f"{path}/{MANIFEST_ENTRY_FILE}", json.dumps(entry)
            )

    def _describe_file(self, entry: dict) -> DataFrame:
        header_path, *data_paths = entry["parts"]
        layout = DelimitedFormat(**{**entry["layout"], "header": False})
        (labels,) = csv.reader(
            [self._folder.files.read_text(header_path)], delimiter=layout.separator
        )
        return layout.read(self._folder.spark, data_paths, labels).agg(
            *(
                F.lit(entry[key]).alias(key)
                for key in ("file_name", "destination", "attempt")
            ),
            F.lit(",".join(labels)).alias("header"),
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum(F.length(entry["text_label"])), F.lit(0)).alias(
                "text_chars"
            ),
        )
