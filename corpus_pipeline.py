"""Pipeline that turns a folder of raw documents into the token ids of a clean training corpus.

Each stage consumes the full output of the previous one. Results are checkpointed to Parquet, so a
lost executor only recomputes a few tasks of one stage. All stages but the last preserve their input
columns. Every stage processes long texts without truncation and returns empty output for empty input.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm.boilerplate import remove_boilerplate
from lendflow.llm.bpe import encode_texts, load_tokenizer
from lendflow.llm.corpus import read_table
from lendflow.llm.decontamination import drop_contaminated
from lendflow.llm.near_duplicates import drop_near_duplicates
from lendflow.llm.quality import drop_low_quality, learn_quality_rules
from lendflow.llm.workspace import Store, keep, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from ``labels``.

    Null and blank texts fail. Duplicate rows and null ids are evaluated like any other row.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across different texts of the same source, and update ``n_chars``.

    Exact copies and duplicate rows count once and are left for the next stage to deduplicate.
    Documents without a source are unchanged. Documents that are or become blank are dropped.
    """
    cleaned = remove_boilerplate(docs, with_counts=False, copies_count_once=True)
    cleaned = cleaned.withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned.filter(F.col("text").rlike(r"\S"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact or near duplicates.

    Null and blank texts never match other documents. Rows with the same id and text collapse to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``, as it is or re-parameterised.

    Rows with a null id or text stay. Rows with the same id stay or go together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its packed ``token_ids`` and a ``round_trips`` flag.

    All rows are kept, and a null or empty text has no tokens. New columns overwrite existing
    columns of the same name.
    """
    return encode_texts(docs, load_tokenizer(spark), verify=True).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table, and warn if any text fails to round-trip."""

    def run_stages(n_stages: int, store: Store) -> DataFrame:
        if n_stages == 0:
            return read_table(spark, sf_dir, "documents")
        # A stage's input is deleted once its output is stored, so at most two tables exist at once.
        with workspace(spark) as temp_store:
            _, stage = STAGES[n_stages - 1]
            return store(stage(spark, run_stages(n_stages - 1, temp_store), sf_dir))

    encoded = run_stages(len(STAGES), keep)
    if n_mismatched := encoded.filter("NOT round_trips").count():
        warnings.warn(
            f"the tokens of {n_mismatched} documents decode to another text",
            stacklevel=2,
        )
    return encoded
