"""Tests for bib deduplication, household grouping and title ranking."""

from __future__ import annotations

import pytest

from lendflow.catalog import fields
from lendflow.definitions import expand_sql
from lendflow.plans.discovery.duplicates import merge_duplicate_bibs
from lendflow.plans.discovery.groups import patron_households
from lendflow.plans.discovery.interests import title_influence_rank
from lendflow.plans.exports.collection import collection_export_exclusions
from lendflow.sources.tables import Tables
from tests.comparing import connect, rows


def test_merge_moves_items_and_holds_of_transitive_duplicates_to_survivor(
    spark, library, outputs
):
    library.bib(1, isbn="1111111111")
    library.bib(2, isbn="1111111111 (pbk.)")
    library.bib(3, None)
    library.bib(4, isbn="2222222222")
    library.subfield(2, "010$a", "n7")
    library.subfield(3, "010$a", " n7 ")
    library.subfield(3, "520$a", "The only summary")
    for item, bib in {10: 1, 11: 2, 12: 3, 13: 3, 14: 3, 15: 4}.items():
        library.item(item, bib)
    library.link(2, 10, order=1)
    for record_id in (1, 3, 4, 12, None):
        library.hold(50, record_id)

    merge_plan_df = merge_duplicate_bibs(spark, library.save(), outputs.root)
    assert rows(merge_plan_df) == [
        (1, 2, False, 3, 1, 1),
        (2, 2, True, 3, 2, 0),
        (3, 2, False, 3, 3, 1),
    ]
    merged = Tables(spark, outputs.current("merged_catalog"))
    assert rows(merged["bib_record"], "record_id") == [(2,), (4,)]
    assert rows(merged["hold_request"], "record_id") == [
        (None,),
        (2,),
        (2,),
        (4,),
        (12,),
    ]
    expected_links = [(2, item, 0) for item in range(10, 15)] + [(4, 15, 0)]
    assert rows(merged["bib_record_item_record_link"]) == expected_links
    assert rows(
        merged["subfield"].filter("record_id < 4"), "record_id", "marc_tag", "content"
    ) == [
        *[(2, "010", " n7 "), (2, "010", "n7")],
        *[(2, "020", "1111111111"), (2, "020", "1111111111 (pbk.)")],
        *[(2, "245", "Title"), (2, "260", "c2014."), (2, "520", "The only summary")],
    ]


def test_merge_preserves_identifiers_and_adds_no_export_exclusions(
    spark, sample, outputs
):
    merge_plan_df = merge_duplicate_bibs(spark, sample, outputs.root)
    before = Tables(spark, sample)
    after = Tables(spark, outputs.current("merged_catalog"), sample)
    removed_bibs = set(rows(merge_plan_df.filter("NOT survives"), "bib_record_id"))

    def get_identifiers(tables):
        identifiers_df = (fields.ISBN | fields.UPC | fields.LCCN).rows(tables)
        return set(
            rows(
                identifiers_df.join(tables["bib_record"], "record_id"),
                "marc_tag",
                "content",
            )
        )

    def get_excluded_items(tables):
        return set(rows(collection_export_exclusions(spark, tables), "item_record_id"))

    assert removed_bibs and get_identifiers(after) == get_identifiers(before)
    assert get_excluded_items(after) <= get_excluded_items(before)
    assert all(
        removed_bibs.isdisjoint(rows(after[name], "record_id"))
        for name in ("subfield", "varfield")
    )
    after.check()


def test_merge_preserves_items_and_holds_on_edge_case_data(spark, awkward, outputs):
    merge_plan_df = merge_duplicate_bibs(spark, awkward, outputs.root)
    removed_bibs = {
        bib for (bib,) in rows(merge_plan_df.filter("NOT survives"), "bib_record_id")
    }
    before = Tables(spark, awkward)
    after = Tables(spark, outputs.current("merged_catalog"))
    assert removed_bibs
    for table, id_col, foreign_key_col in [
        ("hold_request", "id", "record_id"),
        ("bib_record_item_record_link", "item_record_id", "bib_record_id"),
    ]:
        assert set(rows(after[table], id_col)) == set(rows(before[table], id_col))
        assert removed_bibs.isdisjoint(
            key for (key,) in rows(after[table], foreign_key_col)
        )


def test_households_ignore_contacts_shared_by_more_than_ten_patrons(spark, library):
    for patron in range(21):
        library.patron(patron, "family@x.example" if patron < 10 else "none@x.example")
    sizes = rows(
        patron_households(spark, library.save()), "patron_record_id", "household_size"
    )
    assert sizes == [(patron, 10 if patron < 10 else 1) for patron in range(21)]


def test_influence_rank_covers_all_titles_with_patron_interest_and_sums_to_one(
    spark, awkward
):
    sql = (
        "SELECT bib_record_id, count(*) FROM {{patron_interests}} GROUP BY 1 ORDER BY 1"
    )
    ranked = rows(title_influence_rank(spark, awkward))
    assert [row[:2] for row in ranked] == connect(awkward).sql(
        expand_sql(sql)
    ).fetchall()
    assert sum(row[2] for row in ranked) == pytest.approx(1)
