"""Tests for the scans and shuffles of attribute joins on plain tables and bucketed snapshots."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendflow.catalog import fields, records
from lendflow.definitions import load_definition
from lendflow.jobs import JOBS
from lendflow.operators import combinations
from lendflow.operators.bloom import WORDS_SETTING, BloomFilter
from lendflow.plans.exports.collection import collection_rows
from lendflow.plans.loads.snapshot import snapshot_load
from lendflow.plans.notices.loans import loan_notice_rows
from lendflow.plans.notices.pickup import pickup_rows
from lendflow.scratch import materialize_apart
from lendflow.settings import DEFAULTS, Settings
from lendflow.sinks.outputs import OutputFolder
from lendflow.sources.buckets import LAYOUT_FILE
from lendflow.sources.tables import SIFT_SETTING, Tables
from tests.comparing import assert_matches_sql, rows


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Set the size threshold to zero so the small test tables are Bloom-filtered too."""
    spark.conf.set(SIFT_SETTING, 0)
    yield
    spark.conf.unset(SIFT_SETTING)


@pytest.fixture
def plans(conf, capsys, monkeypatch):
    """Disable auto-broadcast joins and return a function that collects a job's physical plans.

    The list holds one plan per intermediate materialization, followed by the result's plan.
    """
    conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )
    captured_plans = []

    def capture_plan(df):
        df.explain()
        captured_plans.append(capsys.readouterr().out)
        return df

    def capture_and_materialize(df, is_rare):
        return materialize_apart(capture_plan(df), is_rare)

    monkeypatch.setattr(combinations, "materialize_apart", capture_and_materialize)
    return lambda result_df: capture_plan(result_df) and captured_plans


@pytest.fixture(scope="module")
def snapshot(spark, awkward, tmp_path_factory):
    """Return a bucketed snapshot, copied to a path this Spark session has never accessed."""
    output_dir = tmp_path_factory.mktemp("snapshots")
    snapshot_load(spark, awkward, Settings(snapshot_buckets=5), str(output_dir))
    snapshot_path = OutputFolder(spark, output_dir / "snapshots").current("2014-06-30")
    return str(shutil.copytree(snapshot_path, output_dir / "someone's copy"))


def shuffle_keys(plan):
    """Return the first partitioning key of each hash exchange, excluding Bloom filter builds."""
    return sorted(
        re.findall(r"Exchange hashpartitioning\((?!_groupingexpression)(\w+)", plan)
    )


@pytest.mark.parametrize(
    ("n_words", "most_others"), [(2_000_000, 10), (200, 2000), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, n_words, most_others
):
    session = spark.newSession()
    session.conf.set(WORDS_SETTING, n_words)
    bloom_filter = BloomFilter(session.range(0, 100_000, 100).toDF("key"))
    matched_ids = [n for (n,) in rows(bloom_filter.sift(session.range(100_000), "id"))]
    assert [n for n in matched_ids if n % 100 == 0] == list(range(0, 100_000, 100))
    assert len(matched_ids) - 1000 <= most_others
    assert BloomFilter(session.range(0)).sift(session.range(9), "id").count() == 0


def test_pickup_prefilters_titles_to_items_awaiting_pickup(spark, library, monkeypatch):
    library.patron(1)
    for bib in range(100, 2100):
        library.bib(bib, f"Title {bib}")
        library.item(bib + 5000, bib, status="!" if bib == 777 else "-")
    library.hold(1, 5777)
    captured_values = []

    def spy_with_combinations(notices_df, values_df, *args):
        captured_values.extend(rows(values_df, "value"))
        return combinations.with_combinations(notices_df, values_df, *args)

    monkeypatch.setattr(fields, "with_combinations", spy_with_combinations)
    assert (
        rows(pickup_rows(Tables(spark, library.save())), "title")
        == captured_values
        == [("Title 777",)]
    )


def test_pickup_prefilters_holds_record_numbers_and_links_before_joining(
    spark, library, monkeypatch
):
    library.patron(1)
    for bib in range(100, 600):
        library.bib(bib, f"Title {bib}")
        library.item(bib + 5000, bib, status="!" if bib == 333 else "-")
        library.hold(1, bib + 5000)
    tables = Tables(spark, library.save())
    join_input_counts = []
    dataframe_cls = type(tables["item_record"])
    original_join = dataframe_cls.join

    def spy_join(left, right, on, how="inner"):
        if "_word" not in right.columns:
            join_input_counts.extend(df.count() for df in (left, right))
        return original_join(left, right, on, how)

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    assert rows(pickup_rows(tables), "title") == [("Title 333",)]
    assert join_input_counts == [1] * 12


@pytest.mark.parametrize(
    "job",
    [
        "pickup_notices",
        "overdue_notices",
        "renewal_notices",
        "daily_checkout_export",
    ],
)
def test_prefiltering_does_not_change_results(spark, data, job):
    assert assert_matches_sql(JOBS[job](spark, data), data, load_definition(job)) > 0


def test_stored_table_is_prefiltered_only_above_size_threshold(spark, sample):
    size_bytes = Path(sample, "item_record.parquet").stat().st_size
    tables = Tables(spark, sample)
    empty_filter = BloomFilter(spark.range(0))

    def count_after_prefilter(tables, threshold):
        spark.conf.set(SIFT_SETTING, threshold)
        return tables.sifted(empty_filter, item_record="id")["item_record"].count()

    assert (
        count_after_prefilter(tables, size_bytes) == tables["item_record"].count() > 0
    )
    assert count_after_prefilter(tables, size_bytes - 1) == 0
    assert (
        count_after_prefilter(
            tables.replace(item_record=tables["item_record"]), size_bytes
        )
        == 0
    )


def test_titles_are_prefiltered_even_if_link_table_is_below_threshold(spark, library):
    for bib in range(100, 150):
        library.bib(bib, f"Title {bib}")
        library.item(bib + 5000, bib)
    spark.conf.unset(SIFT_SETTING)
    tables = Tables(spark, library.save())
    item_ids_df = spark.range(5123, 5124).toDF(records.ITEM_ID)
    item_tables, bib_tables = records.prefilter_by_items(
        tables.replace(subfield=tables["subfield"]), item_ids_df
    )
    assert records.get_bib_item_links(item_tables).count() == 50
    assert rows(fields.TITLE.values(bib_tables, "title")) == [(123, "Title 123")]


def test_loan_notices_prefilter_all_item_and_bib_tables(spark, sample, monkeypatch):
    original_sift, pass_rates = BloomFilter.sift, []

    def spy_sift(bloom_filter, df, key):
        filtered_df = original_sift(bloom_filter, df, key)
        pass_rates.append(filtered_df.count() / df.count())
        return filtered_df

    monkeypatch.setattr(BloomFilter, "sift", spy_sift)
    loan_notice_rows(Tables(spark, sample), [7], DEFAULTS)
    assert len(pass_rates) == 10
    assert max(pass_rates) < 0.25


def test_attribute_joins_scan_each_field_table_once(spark, sample, plans):
    plan_text = "".join(plans(pickup_rows(Tables(spark, sample))))
    assert sorted(re.findall(r"FileScan.*/(\w+field)\.parquet", plan_text)) == [
        "subfield",
        "varfield",
    ]
    assert re.search(r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan_text)


@pytest.mark.parametrize(
    "n_titles", [combinations.MANY_VALUES - 1, combinations.MANY_VALUES, 900]
)
def test_all_values_are_preserved_below_and_above_skew_threshold(
    spark, library, n_titles
):
    library.patron(1)
    for bib in (2, 3):
        library.bib(bib)
        library.item(bib + 10, bib, status="!")
        library.hold(1, bib + 10)
    library.subfield(2, "245$a", *(str(n // 2) for n in range(n_titles)))
    source = library.save()
    notices_df = pickup_rows(Tables(spark, source))
    assert (
        assert_matches_sql(notices_df, source, load_definition("pickup_notices"))
        == n_titles + 2
    )


def test_export_from_bucketed_snapshot_shuffles_only_for_item_bib_join(
    spark, snapshot, plans
):
    bib_plan, item_plan = plans(collection_rows(Tables(spark, snapshot), DEFAULTS))
    assert shuffle_keys(bib_plan) == []
    assert shuffle_keys(item_plan) == ["bib_record_id"] * 2


@pytest.mark.parametrize("job", [collection_rows])
def test_bucketing_does_not_change_results(
    spark, snapshot, awkward, tmp_path, conf, job
):
    conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unbucketed_dir = shutil.copytree(
        snapshot, tmp_path / "plain", ignore=shutil.ignore_patterns(LAYOUT_FILE)
    )
    bucketed_df = job(Tables(spark, snapshot, awkward), DEFAULTS)
    assert (
        rows(bucketed_df)
        == rows(job(Tables(spark, str(unbucketed_dir), awkward), DEFAULTS))
        != []
    )


def test_point_lookup_prunes_to_one_bucket(spark, snapshot, plans):
    record_df = Tables(spark, snapshot)["subfield"].filter(F.col("record_id") == 40)
    assert (
        "SelectedBucketsCount: 1 out of 5"
        in plans(record_df.groupBy("record_id").count())[0]
    )
