"""Declared schemas of the input tables, and schema validation."""

from __future__ import annotations

from pyspark.sql.types import StructType

from lendflow.errors import LendflowError

SCHEMAS = {
    "record_metadata": (
        "id bigint, record_type_code string, record_num bigint, record_last_updated_gmt timestamp"
    ),
    "patron_record": "id bigint, ptype_code int, owed_amt decimal(30,6)",
    "bib_record": (
        "record_id bigint, language_code string, bcode2 string, cataloging_date_gmt timestamp"
    ),
    "bib_record_property": (
        "bib_record_id bigint, best_title string, best_author string, material_code string"
    ),
    "item_record": (
        "id bigint, record_id bigint, location_code string, item_status_code string, "
        "checkout_statistic_group_code_num int"
    ),
    "bib_record_item_record_link": (
        "bib_record_id bigint, item_record_id bigint, bibs_display_order int"
    ),
    "checkout": (
        "item_record_id bigint, patron_record_id bigint, checkout_gmt timestamp, "
        "due_gmt timestamp, loanrule_code_num int, renewal_count int, recorded_gmt timestamp"
    ),
    "hold_request": (
        "id bigint, patron_record_id bigint, record_id bigint, placed_gmt timestamp, "
        "is_ill boolean, status string, pickup_location_code string, recorded_gmt timestamp"
    ),
    "varfield": (
        "record_id bigint, varfield_type_code string, marc_tag string, field_content string"
    ),
    "subfield": (
        "record_id bigint, record_type_code string, field_type_code string, marc_tag string, "
        "tag string, content string"
    ),
    "provider_response": (
        "id bigint, resource string, id_kind string, identifier string, fetched_gmt timestamp, "
        "n_bytes int, body string"
    ),
    "category_rule": (
        "category string, list_kind string, feed_days int, feed_label string, "
        "location_like array<string>, language_is string, format_is string, format_not string, "
        "call_test string, call_low string, call_high string, no_serials boolean, "
        "exempt_like string"
    ),
    "loan_history": (
        "id bigint, item_record_id bigint, patron_record_id bigint, checkout_gmt timestamp, "
        "due_gmt timestamp, returned_gmt timestamp, loanrule_code_num int, renewal_count int"
    ),
    "hold_history": (
        "id bigint, patron_record_id bigint, record_id bigint, placed_gmt timestamp, "
        "is_ill boolean, pickup_location_code string, item_record_id bigint, ready_gmt timestamp, "
        "closed_gmt timestamp, outcome string"
    ),
}
# The history tables are only required by jobs that analyze returned loans and closed holds.
DAILY_TABLES = tuple(name for name in SCHEMAS if not name.endswith("_history"))


class SchemaMismatchError(LendflowError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def get_declared_schema(table: str) -> StructType:
    """Return the expected schema of an input table."""
    return StructType.fromDDL(SCHEMAS[table])


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` listing every declared column that is missing or mistyped.

    Extra columns are allowed, since no job reads them.
    """
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in get_declared_schema(table)
    }
    mismatches = [
        f"{table}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
