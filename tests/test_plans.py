"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest
from lendflow.operators.joins import skew_safe_join
from lendflow.operators.ranking import top_k
from lendflow.plans.feeds.categories import classify_titles
from lendflow.plans.notices.loans import loan_notice_rows, notice_days
from lendflow.settings import DEFAULTS
from lendflow.sources.tables import Tables
from tests.comparing import rows


@pytest.fixture
def plan(capsys, conf):
    """Disable auto-broadcast joins and provide a function that returns a physical plan as text."""
    conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("kind", ["bigint", "string"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_safe_join_splits_hot_key_unlike_plain_join(spark, conf, plan, how, kind):
    conf(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        f"{kind}(if(id % 3 = 0, 0, id % 5000)) AS key", "md5(string(id)) AS payload"
    )
    counts_df = (
        spark.range(8000).selectExpr(f"{kind}(id % 4000) AS key").groupBy("key").count()
    )
    plain_df = facts_df.join(counts_df, "key", how)
    skew_safe_df = skew_safe_join(facts_df, counts_df, "key", how)
    assert sorted(skew_safe_df.collect()) == sorted(plain_df.collect())
    assert "skew=true" in plan(skew_safe_df)
    assert "skew=true" not in plan(plain_df)


def test_top_k_applies_partial_limit_before_shuffle(spark, plan):
    top_df = top_k(
        spark.range(99).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 3
    )
    assert re.search(
        r"Exchange.*WindowGroupLimit[^\n]*Partial", plan(top_df), re.DOTALL
    )


def test_classify_titles_scans_each_table_once(spark, sample, plan):
    scanned_tables = re.findall(
        r"FileScan.*?/(\w+)\.parquet", plan(classify_titles(spark, sample))
    )
    assert len(scanned_tables) == len(set(scanned_tables)) == 4


def test_loan_notices_scan_checkouts_once_with_filter_pushdown(spark, sample, plan):
    plan_text = plan(
        loan_notice_rows(Tables(spark, sample), notice_days(DEFAULTS), DEFAULTS)
    )
    (checkout_scan,) = re.findall(r"FileScan.*/checkout\.parquet.*", plan_text)
    assert "GreaterThanOrEqual(due_gmt" in checkout_scan
    assert "checkout_gmt" not in checkout_scan
    (subfield_scan,) = re.findall(r"FileScan.*/subfield\.parquet.*", plan_text)
    assert "EqualTo(marc_tag,245)" in subfield_scan
