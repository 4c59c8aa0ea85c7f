"""Cleaning, formatting and truncation of text shown to patrons and partners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation that catalogers use to separate the parts of a field.
CATALOG_PUNCTUATION = " :/."
# A word is a sequence of Unicode letters, marks and numbers.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def render(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, treating nulls as empty strings."""
    return F.concat_ws("", *(F.lit(part) for part in parts))


def remove_spaces(text: Column | str) -> Column:
    """Remove all spaces, to match the format of scanned barcodes."""
    return F.replace(text, F.lit(" "), F.lit(""))


def without_trailing_slashes(text: Column | str) -> Column:
    """Strip trailing slashes from a title for notices: ``'Dune /'`` becomes ``'Dune '``."""
    return F.rtrim(text, F.lit("/"))


def without_edge_punctuation(text: Column | str) -> Column:
    """Strip leading and trailing catalog punctuation."""
    return F.btrim(text, F.lit(CATALOG_PUNCTUATION))


def round_to_cents(amount: Column | str, precision: int = 30) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2).cast(f"decimal({precision},2)")


def format_display_title(title: Column, author: Column) -> Column:
    """Return ``title / author``, or just the title if the author is null or empty."""
    return F.concat_ws(" / ", null_to_empty(title), empty_to_null(author))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates."""
    # Tokenize first, because the lowercase form of a final sigma depends on adjacent characters.
    tokens = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return F.array_remove(F.split(F.lower(F.array_join(tokens, " ")), " "), "")


def _last_space_index(text: Column) -> Column:
    """Return the zero-based index of the last space, or -1 if there is none."""
    return F.length(text) - F.length(F.substring_index(text, " ", -1)) - 1


def truncate_at_word(text: Column, limit: int) -> Column:
    """Truncate text to at most ``limit`` characters, at a word boundary where possible."""
    prefix = F.substring(text, 1, limit)
    space_index = _last_space_index(prefix)
    truncate_at_space = (F.length(text) > limit) & (space_index >= 0)
    return F.when(truncate_at_space, F.substring(prefix, 1, space_index)).otherwise(
        prefix
    )


def drop_last_word(text: Column, limit: int) -> Column:
    """Truncate text at its last space, if that space is at index ``limit`` or later."""
    space_index = _last_space_index(text)
    return F.when(space_index >= limit, F.substring(text, 1, space_index)).otherwise(
        text
    )


def format_teaser(text: Column, url: Column, limit: int, cap: bool = False) -> Column:
    """Format a feed summary, appending a link to the full text if it was truncated.

    By default, only the last word of a long summary is dropped. ``cap`` truncates to ``limit``.
    """
    excerpt = truncate_at_word(text, limit) if cap else drop_last_word(text, limit)
    return F.when(
        excerpt != text, render(excerpt, "... <a href='", url, "'>read more</a>")
    ).otherwise(text)
