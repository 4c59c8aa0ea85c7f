"""Parsing, formatting and validation of record labels, ISBNs and UPCs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Checksum weights for each identifier format, from the first digit to the check digit.
ISBN10_WEIGHTS = (10, 9, 8, 7, 6, 5, 4, 3, 2, 1)
ISBN13_WEIGHTS = (1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1)
UPC_WEIGHTS = (3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 1)


def format_record_label(type_code: str, number: Column | str) -> Column:
    """Format a record's public label, such as ``p1101a``. Return null if ``number`` is null."""
    return F.concat(F.lit(type_code), number, F.lit("a"))


def parse_record_number(type_code: str, label: Column | str) -> Column:
    """Extract the record number from a label, or null if it is not a valid label of that type."""
    return F.regexp_extract(label, rf"\A{type_code}(-?[0-9]+)a\z", 1).try_cast("bigint")


def search_token(identifier: Column | str) -> Column:
    """Extract the possibly empty prefix of digits and uppercase X: ``'978-1'`` gives ``'978'``."""
    return F.regexp_extract(identifier, "^[0-9X]*", 0)


def cleaned_identifier(identifier: Column | str) -> Column:
    """Remove hyphens and extract the first digit sequence, with any trailing check character X."""
    unhyphenated = F.replace(identifier, F.lit("-"), F.lit(""))
    return F.upper(F.regexp_substr(unhyphenated, F.lit("[0-9]+[xX]?")))


def _weighted_sum(digits: Column, weights: Sequence[int]) -> Column:
    """Compute the weighted sum of the digits, treating X as 10."""

    def apply_weight(weight: Column, index: Column) -> Column:
        return weight * (
            F.instr(F.lit("0123456789X"), F.substring(digits, index + 1, 1)) - 1
        )

    products = F.transform(F.lit(list(weights)), apply_weight)
    return F.aggregate(products, F.lit(0), lambda acc, x: acc + x)


def is_valid_upc(cleaned: Column) -> Column:
    """Check that a cleaned identifier has 12 digits and a valid UPC check digit."""
    return cleaned.rlike("^[0-9]{12}$") & (
        _weighted_sum(cleaned, UPC_WEIGHTS) % 10 == 0
    )


def to_isbn13(cleaned: Column) -> Column:
    """Normalize a cleaned ISBN to ISBN-13, or return null if it is invalid."""
    is_isbn13 = cleaned.rlike("^97[89][0-9]{10}$") & (
        _weighted_sum(cleaned, ISBN13_WEIGHTS) % 10 == 0
    )
    is_isbn10 = cleaned.rlike("^[0-9]{9}[0-9X]$") & (
        _weighted_sum(cleaned, ISBN10_WEIGHTS) % 11 == 0
    )
    payload = F.concat(F.lit("978"), F.substring(cleaned, 1, 9))
    check_digit = F.pmod(-_weighted_sum(payload, ISBN13_WEIGHTS[:-1]), 10)
    return F.when(is_isbn13, cleaned).when(is_isbn10, F.concat(payload, check_digit))
