"""Tests that outputs are published atomically and without data loss."""

from __future__ import annotations

import csv
import io
import json
import re
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from lendflow.errors import LendflowError
from lendflow.scratch import WorkingTable, materialize, get_shared_folder
from lendflow.sinks.delimited import PIPE_SEPARATED, QUOTED_CSV, TAB_SEPARATED
from lendflow.sinks.stamps import DateStamp
from lendflow.sources.literals import literal_table
from tests.awkward import TEXTS
from tests.comparing import rows
from tests.library import read_data_files


def test_interrupted_write_preserves_previous_output(spark, outputs):
    outputs.write_table("t", spark.range(2))
    with pytest.raises(InterruptedError), outputs.publish("t") as path:
        spark.range(5).write.parquet(path)
        raise InterruptedError
    assert outputs.read_table("t", "id bigint").count() == 2
    outputs.write_table("t", spark.range(3))
    assert outputs.read_table("t", "id bigint").count() == 3


def test_replaced_and_retired_outputs_are_reported_obsolete_but_not_deleted(
    spark, outputs
):
    subfolder = outputs.folder("a/b")
    subfolder.write_table("replaced", spark.range(1))
    subfolder.write_table("retired", spark.range(1))
    old_paths = list(subfolder.listing().values())
    subfolder.write_table("replaced", spark.range(2))
    subfolder.retire("retired")
    assert list(subfolder.listing()) == ["replaced"]
    assert subfolder.current("retired") is None
    assert outputs.obsolete() == old_paths
    assert all(Path(path).is_dir() for path in old_paths)


def test_write_tables_overwrites_only_named_partitions_including_empty_ones(
    spark, outputs
):
    def write_partitions(names, data):
        outputs.write_tables(
            names, literal_table(spark, data, "part string, n int"), F.col("part")
        )

    write_partitions("abc", [("a", 1), ("b", 1), ("c", 1)])
    write_partitions("ab", [("a", 2)])
    assert rows(outputs.read_tables("part string, n int")) == [("a", 2), ("c", 1)]


def test_move_overwrites_target_and_leaves_no_version_listed_in_source(outputs):
    source = outputs.folder("here")
    target = outputs.folder("there")
    for folder, n in ((target, 1), (source, 2), (source, 3)):
        folder.write_record("r", {"n": n})
    source.move("r", target)
    assert source.listing() == {}
    assert target.read_record("r") == {"n": 3}


@pytest.mark.parametrize("layout", [QUOTED_CSV, TAB_SEPARATED, PIPE_SEPARATED])
def test_delimited_text_round_trips_through_spark_and_csv_reader(
    spark, outputs, layout
):
    data = [
        (text, "x", text) for text in [*TEXTS, '"', '""', '"a', "\\", "a\r", "\n", None]
    ]
    layout.write(
        outputs, "t", literal_table(spark, data, "a string, b string, c string")
    )

    parsed_rows = []
    for text in read_data_files(outputs.current("t")):
        header, *records = csv.reader(
            io.StringIO(text, newline=""), delimiter=layout.separator
        )
        assert header == ["a", "b", "c"]
        parsed_rows += records
    assert sorted(parsed_rows) == sorted([value or "" for value in row] for row in data)

    reloaded_df = layout.read(spark, [outputs.current("t")], "abc").fillna("")
    assert [list(row) for row in rows(reloaded_df, "a", "b", "c")] == sorted(
        parsed_rows
    )


@pytest.mark.parametrize(
    ("layout", "header", "line"),
    [
        (QUOTED_CSV, '"a","b","c"\n', '"1","",""\n'),
        (PIPE_SEPARATED, "a|b|c\n", "1||\n"),
    ],
)
def test_nulls_are_written_as_empty_fields_and_empty_outputs_have_headers(
    spark, outputs, layout, header, line
):
    df = literal_table(spark, [(1, None, "")], "a int, b string, c string")
    layout.write_each(outputs, ["full", "void"], df, F.lit("full"), df.columns)
    assert read_data_files(outputs.current("full")) == [header + line]
    assert read_data_files(outputs.current("void")) == [header]


def test_date_stamp_parses_only_names_matching_its_prefix_and_format():
    stamp = DateStamp("overdue", "%m%d%y")
    assert stamp.name(date(2014, 6, 30)) == "overdue063014"
    assert stamp.day("overdue063014_7") == date(2014, 6, 30)
    assert [
        stamp.day(name) for name in ("renew063014", "overdue133114", "overdue")
    ] == [None] * 3


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_working_table_cleanup_deletes_only_its_previous_version(
    spark, outputs, tmp_path
):
    table = WorkingTable(spark)
    initial_df = table.replace(spark.range(3))
    path = initial_df.inputFiles()[0]
    assert table.replace(initial_df.filter("id > 0")).count() == 2
    assert not outputs.files.exists(path)
    outputs.files.remove_temporary(str(tmp_path))
    assert tmp_path.exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(LendflowError, match="set spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
