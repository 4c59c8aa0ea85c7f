"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import hashlib
import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendflow.llm.arrays import as_bytes
from lendflow.llm.bpe import decode_texts, encode_texts, load_tokenizer
from lendflow.llm.corpus import read_table
from lendflow.llm.reports import token_round_trips
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

TRICKY_PIECES = [
    *"a s t 1 ' ! é 漢 😀 ² ǅ".split(),
    *["'ll", "'re", "'S", " the", "<|endoftext|>", "<|endof"],
    *" \n\t\v\x00\x1c\x85\u00a0\u2003\u0301",
]


@pytest.fixture(scope="module")
def ours(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="module")
def theirs():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def packed(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def assert_same_encoding(tokenizer, reference_tokenizer, texts):
    ids, _ = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [packed(reference_tokenizer, text) for text in texts]
    assert tokenizer.decode(ids) == texts


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(st.text() | st.lists(st.sampled_from(TRICKY_PIECES)).map("".join))
)
def test_encode_matches_reference_for_arbitrary_text(ours, theirs, texts):
    assert_same_encoding(ours, theirs, texts)


def test_encodes_long_fragments_and_recent_unicode_characters(ours, theirs):
    rng = Random(1)
    long_texts = [
        "a" * 5001,
        " " * 999 + "x",
        "=" * 65,
        "".join(rng.choices("etaoin", k=9000)),
    ]
    unicode_text = "".join(
        f"x{chr(code)}'s 1{chr(code)}" for code in range(0x10000, 0x34000, 97)
    )
    assert_same_encoding(
        ours, theirs, [*long_texts, unicode_text, "x\u0558's \u088f's"]
    )


def test_splits_words_at_byte_pairs_absent_from_vocabulary(ours, theirs):
    assert not any("qj" in token for token in theirs.get_vocab())
    assert np.flatnonzero(
        ours.boundaries(*as_bytes(pa.array(["iraqjoin"])))
    ).tolist() == [0, 4, 8]


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_for_arbitrary_ids(ours, theirs, ids):
    actual = ours.decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert actual == [theirs.decode(ids, skip_special_tokens=False)]


def test_round_trip_preserves_columns_of_edge_case_and_duplicate_rows(
    spark, ours, theirs
):
    pairs = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "word")]
    documents_df = create_documents_df(spark, pairs).withColumn(
        "n_tokens", F.lit("stale")
    )
    actual = decode_texts(encode_texts(documents_df, ours), ours).collect()
    assert [(row.doc_id, row.text) for row in actual] == pairs
    for row in actual:
        assert row.token_ids == packed(theirs, row.text)
        assert (row.n_tokens * 4, row.decoded) == (len(row.token_ids), row.text or "")
    assert encode_texts(create_documents_df(spark, []), ours).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_report_matches_reference_tokenizer(spark, sample, theirs):
    expected = []
    for doc_id, text in rows(read_table(spark, sample, "documents"), "doc_id", "text"):
        ids = packed(theirs, text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    assert rows(token_round_trips(spark, sample)) == expected
