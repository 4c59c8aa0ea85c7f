"""Tests for the stable entry points used by readers and uploaders, across reruns and failures."""

from __future__ import annotations

import csv
import io
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendflow.cli import main
from lendflow.plans.exports.delivery import (
    Delivery,
    IncompleteDeliveryError,
    PartnerFile,
    partner_files,
)
from lendflow.settings import DEFAULTS
from lendflow.sinks.delimited import PIPE_SEPARATED
from lendflow.sources.tables import Tables
from tests.comparing import rows
from tests.library import make_timestamp


def read_concatenated_parts(entry):
    return b"".join(Path(part).read_bytes() for part in entry["parts"]).decode()


def test_manifest_keeps_last_complete_version_after_failed_write(spark, outputs, conf):
    conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def make_partner_file(name, title):
        df = spark.range(100).sort(F.desc("id")).withColumn("title", title)
        return PartnerFile(name, "/up/", PIPE_SEPARATED, lambda: df)

    delivery = Delivery(outputs, DEFAULTS.as_of)
    delivery.attempt(
        [make_partner_file(name, F.lit('a|"\nb')) for name in ("one.txt", "two.txt")]
    )
    failing_expr = F.expr("if(id = 50, raise_error('made-up failure'), 'half')")
    with pytest.raises(IncompleteDeliveryError, match="one.txt"):
        delivery.attempt(
            [
                make_partner_file("one.txt", failing_expr),
                make_partner_file("two.txt", F.lit("new")),
            ]
        )

    for entry, title in zip(delivery.manifest(), ['a|"\nb', "new"], strict=True):
        parsed = list(
            csv.reader(
                io.StringIO(read_concatenated_parts(entry), newline=""), delimiter="|"
            )
        )
        assert parsed == [
            ["id", "title"],
            *([str(n), title] for n in reversed(range(100))),
        ]
        assert len(entry["parts"]) > 2
    assert rows(delivery.describe()) == [
        ("one.txt", "/up/", 1, "id,title", 100, 500),
        ("two.txt", "/up/", 2, "id,title", 100, 300),
    ]


def test_manifest_lists_all_partner_files(spark, library, outputs, capsys):
    library.patron(1)
    library.bib(2, isbn="111")
    library.item(3, 2)
    library.loan(3, 1, due=make_timestamp(-14))
    Delivery(outputs, DEFAULTS.as_of).attempt(
        partner_files(Tables(spark, library.save()))
    )
    assert main(["manifest", "--day", "2014-06-30", "--output", outputs.root]) == 0
    entries = json.loads(capsys.readouterr().out)
    assert {
        (e["destination"], e["file_name"]): read_concatenated_parts(e).count("\n")
        for e in entries
    } == {
        ("mail", "example_checkouts_20140630.csv"): 2,
        ("/example/", "Example-20140630-ISBNs.txt"): 2,
        ("/Holds/", "holds063014.txt"): 1,
        ("/Renew/", "renew063014.txt"): 1,
        **{
            ("/Overdue/", f"overdue063014_{week}.txt"): 1 + (week == 2)
            for week in range(1, 8)
        },
    }
