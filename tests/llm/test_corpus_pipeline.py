"""Tests for the corpus pipeline, using a synthetic corpus with one case for each stage."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendflow.llm.bpe import decode_texts, load_tokenizer
from lendflow.llm.workspace import keep
from lendflow.sources.literals import literal_table
from tests.comparing import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    words_of,
)

CONFLICTING_COLUMNS = ("kept", "n_lines", "component_id", "tokens", "page")


def save_corpus(spark, directory, texts, labels=(), items=()):
    columns = {"lang": F.lit(None).cast("string"), "source": F.lit("site")}
    columns |= {"n_chars": F.length("text").cast("bigint")} | {
        name: F.lit(name) for name in CONFLICTING_COLUMNS
    }
    tables = {
        "documents": create_documents_df(spark, texts).withColumns(columns),
        "labels": literal_table(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_documents_df(spark, items).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")
    return tables["documents"]


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(1)
    clean_texts = [generate_text(rng, 80) for _ in range(20)]
    footer = generate_text(rng, 60)
    benchmark_item = generate_text(rng, 25)
    texts = [
        *(f"{text}\n{footer}" for text in clean_texts[:10]),
        *clean_texts[10:],
        *(generate_text(rng, 80).replace(" ", " ### ") for _ in range(8)),
        # Duplicates the first document only after that document's footer is stripped.
        clean_texts[0],
        f"{clean_texts[15]} more",
        f"{generate_text(rng, 40)} {benchmark_item}",
        *EDGE_CASE_TEXTS,
    ]
    labels = [(n, int(n < 20)) for n in range(5, 26)]
    save_corpus(
        spark,
        tmp_path,
        [*enumerate(texts), (12, clean_texts[12])],
        labels,
        [benchmark_item],
    )
    result_df = decode_texts(
        corpus_pipeline.run(spark, str(tmp_path)), load_tokenizer(spark)
    )
    expected = [
        (n, text, len(text), True, *CONFLICTING_COLUMNS)
        for n, text in enumerate(clean_texts)
    ]
    assert (
        rows(
            result_df,
            "doc_id",
            "decoded",
            "n_chars",
            "round_trips",
            *CONFLICTING_COLUMNS,
        )
        == expected
    )


def test_keeps_one_intact_copy_of_duplicated_article(spark, tmp_path):
    rng = Random(2)
    article, footer = (
        "\n".join(generate_text(rng, 25) for _ in range(n)) for n in (8, 1)
    )
    pages = [generate_text(rng, 40) for _ in range(100)]
    texts = [*(f"{page}\n{footer}" for page in pages), *[article] * 4, footer]
    df = save_corpus(spark, tmp_path, texts)
    stripped_df = corpus_pipeline.strip_boilerplate(spark, df, str(tmp_path))
    deduplicated_df = corpus_pipeline.deduplicate(
        spark, keep(stripped_df), str(tmp_path)
    )
    assert rows(deduplicated_df, "doc_id", "text") == list(enumerate([*pages, article]))


def test_warns_on_failed_round_trip(spark, tmp_path, monkeypatch):
    def fake_encode(spark, docs, folder):
        return docs.withColumn("round_trips", F.col("doc_id") > 0)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("bpe_encoding", fake_encode)])
    save_corpus(spark, tmp_path, ["a", "b", "c"])
    with pytest.warns(UserWarning, match="of 1 documents"):
        corpus_pipeline.run(spark, str(tmp_path))


@pytest.mark.parametrize(
    "texts", [[], [*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None)]]
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, texts):
    df = save_corpus(spark, tmp_path, texts)
    input_rows = rows(df)
    rows_with_words = [row for row in input_rows if words_of(row[1])]
    distinct_rows = [row for row in input_rows[1:] if row[1] != "Word"]
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages, [[], rows_with_words, distinct_rows, input_rows], strict=True
    ):
        result_df = stage(spark, df, str(tmp_path))
        assert (result_df.dtypes, rows(result_df)) == (df.dtypes, expected)
    conflicting_df = df.withColumns(
        {"n_tokens": F.lit("old"), "round_trips": F.lit("old")}
    )
    encoded_df = encode(spark, conflicting_df, str(tmp_path)).withColumn(
        "any", F.col("n_tokens") > 0
    )
    expected = [(doc_id, bool(text), True) for doc_id, text, *_ in input_rows]
    assert rows(encoded_df, "doc_id", "any", "round_trips") == expected
