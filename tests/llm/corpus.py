"""Helpers for building small test corpora. All text here is synthetic."""

from __future__ import annotations

import re
import string
import zlib
from random import Random

import duckdb

from lendflow.definitions import load_definition
from lendflow.sources.literals import literal_table

LOWER_A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "word",
    "Word",
    "  two\twords\n",
    "ÉCOLE école no\u00a0break\u2003wide \x1c\x85 \x00 😀 漢字",
    "again and again " * 40,
    "x" * 70_000,
]


def words_of(text):
    """Lowercase A-Z and split on ASCII whitespace, as a pure-Python reference tokenizer."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_A_TO_Z))


def generate_text(rng: Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic words with a skewed distribution: a few are common and most are rare."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    syllables = "ka lo mi nu pe ra si to vu ye".split()
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def create_documents_df(spark, texts, n_partitions=3):
    """Create a DataFrame from texts, with IDs starting at 0, or from ``(doc_id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return literal_table(spark, pairs, "doc_id bigint, text string").coalesce(
        n_partitions
    )


def collect_by_doc_id(df):
    """Collect a DataFrame's rows as dictionaries, keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def run_reference_sql(folder, query_name):
    """Run the named SQL query on a corpus folder in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        doc_ids = [
            str(row[0])
            for row in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        checksums = {doc_id: zlib.crc32(doc_id.encode()) for doc_id in doc_ids}
        connection.execute(f"CREATE MACRO crc32(text) AS (MAP {checksums})[text]")
        return sorted(connection.sql(load_definition(query_name)).fetchall())
