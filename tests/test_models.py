"""Tests for model accuracy on held-out data, data leakage and edge-case input."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendflow.definitions import expand_sql
from lendflow.plans.models.call_class import call_class_model
from lendflow.plans.models.hold_demand import hold_demand_model
from lendflow.plans.models.overdue_risk import overdue_risk_model
from lendflow.plans.models.recommendations import title_recommendations
from lendflow.plans.models.segments import patron_segments
from lendflow.sources.tables import Tables
from tests.comparing import assert_matches_sql, connect, rows
from tests.library import make_timestamp


def test_overdue_risk_meets_auc_threshold_without_leakage(spark, sample, outputs):
    scored_pdf = (
        overdue_risk_model(spark, sample, out=outputs.root)
        .drop("patron_record_id")
        .toPandas()
    )
    test_pdf = scored_pdf[scored_pdf.held_out]
    overdue_scores, on_time_scores = (
        test_pdf.risk[test_pdf.is_overdue == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(overdue_scores[:, None] - on_time_scores).mean() + 1) / 2
    assert auc >= 0.62
    assert outputs.folder("models").current("overdue_risk")

    tables = Tables(spark, sample)
    shifted_due = F.when(
        F.col("patron_record_id") % 5 == 0, F.expr("due_gmt - INTERVAL 99 DAYS")
    )
    modified_df = tables["checkout"].withColumn(
        "due_gmt", shifted_due.otherwise(F.col("due_gmt"))
    )
    rescored_df = overdue_risk_model(spark, tables.replace(checkout=modified_df))
    expected_risks = dict(zip(scored_pdf.item_record_id, scored_pdf.risk, strict=True))
    assert dict(rows(rescored_df, "item_record_id", "risk")) == pytest.approx(
        expected_risks, abs=1e-6
    )


def test_overdue_risk_scores_every_loan_in_edge_case_data(spark, awkward):
    sql = """
        SELECT item_record_id, patron_record_id, id % 5 = 0 AS held_out,
               due_gmt < DATE '2014-06-30' AS is_overdue, true AS risk
        FROM checkout JOIN patron_record ON id = patron_record_id WHERE due_gmt IS NOT NULL
    """
    scored_df = overdue_risk_model(spark, awkward)
    assert_matches_sql(
        scored_df.withColumn("risk", F.col("risk").between(0, 1)), awkward, sql
    )


@pytest.mark.parametrize(
    ("due", "risk"), [(make_timestamp(5), 0), (make_timestamp(-5), 1)]
)
def test_overdue_risk_handles_single_class_training_data(spark, library, due, risk):
    library.patron(1)
    library.loan(2, 1, due=due)
    assert rows(overdue_risk_model(spark, library.save()), "risk") == [(risk,)]


def test_call_class_meets_accuracy_threshold_on_held_out_titles(spark, sample):
    test_pdf = call_class_model(spark, sample).where("held_out").toPandas()
    assert len(test_pdf) >= 80
    assert (test_pdf.actual_class == test_pdf.predicted_class).mean() >= 0.6


def test_call_class_predicts_only_classes_seen_in_training(spark, library):
    titles = {1: "stars", 2: "soups", 3: "soups", 4: "Stars!", 5: "stars", 6: None}
    for bib_id, title in titles.items():
        library.bib(bib_id, title)
    call_numbers_by_bib = {
        1: ["999", "520.1"],
        2: ["641"],
        3: ["641"],
        4: ["12 A"],
        5: ["100"],
    }
    for bib_id, call_numbers in call_numbers_by_bib.items():
        library.subfield(bib_id, "092$a", *call_numbers)
    assert rows(call_class_model(spark, library.save())) == [
        (1, False, 5, 5),
        (2, False, 6, 6),
        (3, False, 6, 6),
        (4, False, None, 5),
        (5, True, 1, 5),
        (6, False, None, 6),
    ]


def test_hold_demand_beats_mean_baseline_without_leakage(spark, sample):
    scored_pdf = hold_demand_model(spark, sample).toPandas()
    actual = np.log1p(scored_pdf.n_holds)
    test_mask = scored_pdf.held_out
    error = np.linalg.norm((np.log1p(scored_pdf.predicted_holds) - actual)[test_mask])
    assert error <= 0.85 * np.linalg.norm(actual[test_mask] - actual[~test_mask].mean())

    tables = Tables(spark, sample)
    held_out_ids = scored_pdf.bib_record_id[test_mask].tolist()
    remaining_holds_df = tables["hold_request"].where(
        ~F.col("record_id").isin(held_out_ids)
    )
    rescored_df = hold_demand_model(
        spark, tables.replace(hold_request=remaining_holds_df)
    )
    predictions = dict(
        zip(scored_pdf.bib_record_id, scored_pdf.predicted_holds, strict=True)
    )
    assert dict(rows(rescored_df, "bib_record_id", "predicted_holds")) == pytest.approx(
        predictions
    )


def test_hold_demand_scores_every_title_in_edge_case_data(spark, awkward):
    sql = """
        SELECT b.record_id AS bib_record_id, b.record_id % 5 = 0 AS held_out,
               count(h.id) AS n_holds, true AS predicted_holds
        FROM bib_record b
        LEFT JOIN {{title_holds}} h ON h.bib_record_id = b.record_id AND NOT h.is_ill
        GROUP BY b.record_id
    """
    is_in_range = F.col("predicted_holds").between(0, 1e6)
    scored_df = hold_demand_model(spark, awkward).withColumn(
        "predicted_holds", is_in_range
    )
    assert_matches_sql(scored_df, awkward, expand_sql(sql))


def known_and_later_titles(data_dir):
    sql = """
        SELECT * FROM (
            SELECT patron_record_id, bib_record_id, placed_gmt >= DATE '2014-06-24' AS later
            FROM {{title_holds}} WHERE placed_gmt IS NOT NULL
            UNION
            SELECT patron_record_id, bib_record_id, false
            FROM checkout JOIN {{copies}} USING (item_record_id)
        ) JOIN {{individual_patrons}} USING (patron_record_id)
    """
    train_titles = defaultdict(set)
    test_titles = defaultdict(set)
    for patron_id, bib_id, is_test in connect(data_dir).sql(expand_sql(sql)).fetchall():
        (test_titles if is_test else train_titles)[patron_id].add(bib_id)
    return train_titles, test_titles


def recommended_titles(spark, data_dir, train_titles):
    """Return recommendations by patron.

    Assert that each list is as long as possible (up to 10) and excludes the patron's seen titles.
    """
    recommendations = defaultdict(list)
    all_titles = set().union(*train_titles.values())
    for patron_id, position, bib_id in rows(title_recommendations(spark, data_dir)):
        recommendations[patron_id].append(bib_id)
        assert position == len(recommendations[patron_id])
    assert recommendations.keys() <= train_titles.keys()
    for patron_id, seen in train_titles.items():
        assert len(set(recommendations[patron_id]) & (all_titles - seen)) == len(
            recommendations[patron_id]
        )
        assert len(recommendations[patron_id]) == min(10, len(all_titles - seen))
    return recommendations


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_titles, test_titles = known_and_later_titles(sample)
    recommendations = recommended_titles(spark, sample, train_titles)
    popularity = Counter(
        bib_id for bib_ids in train_titles.values() for bib_id in bib_ids
    )
    ranked_titles = sorted(popularity, key=lambda bib_id: (-popularity[bib_id], bib_id))
    baseline = {
        patron_id: [b for b in ranked_titles if b not in seen][:10]
        for patron_id, seen in train_titles.items()
    }

    def count_hits(predictions):
        return sum(
            len(test_titles[patron_id] & set(bib_ids))
            for patron_id, bib_ids in predictions.items()
        )

    assert count_hits(recommendations) >= 1.25 * count_hits(baseline) > 0


def test_recommendations_handle_patrons_with_few_unseen_titles(spark, library):
    for bib_id in range(100, 130):
        library.bib(bib_id)
    for patron_id, bib_ids in {
        1: range(100, 130),
        2: range(100, 127),
        3: [100],
        4: [],
    }.items():
        library.patron(patron_id)
        for bib_id in bib_ids:
            library.hold(patron_id, bib_id, placed=make_timestamp(-10))
    data_dir = library.save()
    recommendations = recommended_titles(
        spark, data_dir, known_and_later_titles(data_dir)[0]
    )
    assert (recommendations[1], recommendations[2]) == ([], [127, 128, 129])


def test_segments_meet_explained_variance_threshold(spark, sample, outputs):
    patrons_pdf = patron_segments(spark, sample, out=outputs.root).toPandas()
    shares = np.stack(patrons_pdf.shares)
    schema = "segment int, n_patrons bigint, mean_shares array<double>"
    profiles = rows(outputs.read_table("patron_segments", schema))
    assert [row[:2] for row in profiles] == sorted(Counter(patrons_pdf.segment).items())
    assert [row[0] for row in profiles] == list(range(6))
    centroids = np.array([row[2] for row in profiles])[patrons_pdf.segment]
    assert ((shares - centroids) ** 2).sum() <= 0.65 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_segments_count_unknown_formats_and_cluster_identical_patrons_together(
    spark, library
):
    library.bib(10, bcode2="n")
    library.bib(11, bcode2="s")
    for patron_id, ptype, n_loans in [(1, 1, 4), (2, 1, 4), (3, 15, 4), (4, 1, 2)]:
        library.patron(patron_id, ptype=ptype)
        for i, bib_id in enumerate([10, 11, None, 99][:n_loans]):
            library.item(100 * patron_id + i, bib_id)
            library.loan(100 * patron_id + i, patron_id)
    shares = (0, 0.25, *[0] * 8, 0.75)
    assert rows(patron_segments(spark, library.save())) == [
        (1, 4, shares, 0),
        (2, 4, shares, 0),
    ]
