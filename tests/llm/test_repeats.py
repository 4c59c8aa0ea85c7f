"""Test repeated substring removal and maximal repeats against brute-force references."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendflow.llm import passages, repeats
from lendflow.llm.arrays import lengths_to_offsets
from lendflow.llm.corpus import read_table
from lendflow.llm.repeats import maximal_repeats, remove_repeats
from lendflow.llm.reports import repeated_strings
from lendflow.llm.suffix_array import TEXT_START, SuffixArray
from lendflow.llm.workspace import workspace
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

byte_string_lists = st.lists(st.text("abé", max_size=30).map(str.encode), max_size=5)


def reference_remove_repeats(texts, width):
    """Return each text's retained bytes and removed spans by counting every sliding window."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    results = []
    for text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                mask[i : i + width] = b"x" * width
        retained = bytes(
            byte for byte, masked in zip(text, mask, strict=True) if not masked
        )
        results.append((retained, [match.span() for match in re.finditer(b"x+", mask)]))
    return results


def reference_maximal_repeats(texts, width):
    """Map each maximal repeat of at least `width` bytes to its occurrences.

    A repeat is maximal if it has at least two distinct left contexts and two distinct right contexts.
    """
    occurrences = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + width, len(text) + 1):
                occurrences[text[start:end]].append((text_index, start))

    def has_distinct_contexts(positions, offset):
        neighbors = [(text_index, start + offset) for text_index, start in positions]
        return (
            len({texts[n][i] if 0 <= i < len(texts[n]) else (n,) for n, i in neighbors})
            > 1
        )

    return {
        repeat: positions
        for repeat, positions in occurrences.items()
        if has_distinct_contexts(positions, -1)
        and has_distinct_contexts(positions, len(repeat))
    }


def remove_repeats_with_spark(df, *args):
    result_rows = remove_repeats(df, *args).sort("doc_id").collect()
    return [
        (bytes(row.kept), [tuple(span) for span in row.removed]) for row in result_rows
    ]


def generate_repetitive_texts(seed):
    """Generate exact duplicates, near duplicates, a phrase in many contexts, and periodic strings."""
    rng = Random(seed)
    article = generate_text(rng, 25)
    phrase = generate_text(rng, 6)
    edit_positions = (rng.randrange(len(article)) for _ in range(12))
    return [
        *[article] * 3,
        *(f"{article[:i]}é{article[i + 1 :]}" for i in edit_positions),
        *(
            f"{generate_text(rng, 3)} {phrase} {generate_text(rng, 3)}"
            for _ in range(30)
        ),
        *("".join(rng.choices("ab", k=60)) for _ in range(5)),
        *(
            generate_text(rng, 2) + period * 40 + generate_text(rng, 2)
            for period in ("-", "-", "=+", "漢")
        ),
    ]


@given(byte_string_lists, st.integers(1, 5))
def test_suffix_array_maximal_repeats_match_brute_force(texts, width):
    positions = [
        (text_index, i)
        for text_index, text in enumerate(texts)
        for i in range(len(text))
    ]
    suffixes = [texts[text_index][i:] for text_index, i in positions]
    preceding_bytes = np.array(
        [texts[text_index][i - 1] if i else TEXT_START for text_index, i in positions]
    )
    suffix_array = SuffixArray(suffixes, preceding_bytes, np.ones(len(positions), int))
    actual = {
        suffixes[suffix_array.order[start]][:length]: sorted(
            positions[n] for n in suffix_array.order[start:end]
        )
        for length, start, end in suffix_array.maximal_repeats(width)
    }
    assert actual == reference_maximal_repeats(texts, width)


@given(byte_string_lists, st.integers(1, 20))
def test_passages_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, width
):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    positions = []
    anchors_by_window = defaultdict(list)
    anchor_counts = Counter()
    for batch in passages.split_passages(data, offsets, width, max(width // 2, 1)):
        for text_index, start, length, anchor, n_anchors in zip(*batch, strict=True):
            assert length < 2 * width
            anchor_counts[anchor] += n_anchors
            for i in range(start, start + length - width + 1):
                positions.append((text_index, i))
                anchors_by_window[texts[text_index][i : i + width]].append(anchor)
    assert positions == [
        (n, i) for n, t in enumerate(texts) for i in range(len(t) - width + 1)
    ]
    assert all(
        len(set(anchors)) == 1 and anchor_counts[anchors[0]] >= len(anchors)
        for anchors in anchors_by_window.values()
    )


@pytest.mark.parametrize(("width", "shard_passages"), [(1, 2000), (12, 2000), (32, 3)])
def test_remove_repeats_matches_brute_force(spark, monkeypatch, width, shard_passages):
    monkeypatch.setattr(passages, "SECTION", 50)
    texts = generate_repetitive_texts(width)
    actual = remove_repeats_with_spark(
        create_documents_df(spark, texts), width, shard_passages
    )
    assert actual == reference_remove_repeats(texts, width)


def test_default_200_byte_threshold_and_edge_case_texts(spark):
    rng = Random(2)
    shared_text = generate_text(rng, 60)
    other_text = generate_text(rng, 80)
    long_text = generate_text(rng, 60_000)
    texts = [
        *(
            f"<{shared_text[:200]}>",
            f"[{shared_text[:200]}]",
            f"<{other_text[:199]}>",
            f"[{other_text[:199]}]",
        ),
        *("z" * 200, "y" * 201, shared_text[:100], shared_text[100:200]),
        f"{long_text} {long_text[70_000:210_000]}",
        *EDGE_CASE_TEXTS,
    ]
    actual = remove_repeats_with_spark(create_documents_df(spark, texts))
    assert [spans for _, spans in actual[:8]] == [
        *[[(1, 201)]] * 2,
        [],
        [],
        [],
        [(0, 201)],
        [],
        [],
    ]
    assert actual == reference_remove_repeats(texts, 200)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    documents = [
        (1, "same"),
        (1, "same"),
        (1, "abcdé"),
        (None, "abcdè!"),
        (None, None),
        (2, ""),
    ]
    colliding_columns = {
        name: F.lit(name) for name in ("kept", "bytes", "checksum", "extents", "start")
    }
    df = create_documents_df(spark, documents).withColumns(colliding_columns)
    result_df = remove_repeats(df, 4)
    assert result_df.columns == [*df.columns, "removed"]
    assert rows(result_df, "doc_id", "text", "kept", "bytes") == [
        (None, None, b"", "bytes"),
        (None, "�!", b"\xa8!", "bytes"),
        *[(1, "", b"", "bytes")] * 2,
        (1, "�", b"\xa9", "bytes"),
        (2, "", b"", "bytes"),
    ]
    assert (
        remove_repeats(df.limit(0)).count() == maximal_repeats(df.limit(0)).count() == 0
    )


def test_frequent_phrase_is_split_across_anchors_to_limit_skew(spark):
    rng = Random(3)
    phrase = generate_text(rng, 30)
    texts = [
        f"{generate_text(rng, 30)} {phrase} {generate_text(rng, 30)}"
        for _ in range(200)
    ]
    df = create_documents_df(spark, texts)
    with workspace(spark) as store:
        anchor_counts_df = (
            repeats._PassageShards(df, 200, 20, store)
            ._distinct.groupBy("anchor")
            .count()
        )
        assert anchor_counts_df.agg(F.max("count")).first()[0] <= 20


@pytest.mark.parametrize("block_bytes", [3000, 16 << 20])
def test_maximal_repeats_returns_every_occurrence(spark, block_bytes):
    texts = generate_repetitive_texts(4)
    expected = [
        (hashlib.sha256(repeat).hexdigest(), len(repeat), len(positions), *position)
        for repeat, positions in reference_maximal_repeats(
            [t.encode() for t in texts], 16
        ).items()
        for position in positions
    ]
    result_df = maximal_repeats(
        create_documents_df(spark, texts), 16, block_bytes=block_bytes
    )
    assert rows(result_df) == sorted(expected)


def test_report_matches_brute_force_on_sample_data(spark, sample):
    data_dir = sample.replace("sf0.01", "sf0.001")
    doc_ids, texts = zip(
        *rows(read_table(spark, data_dir, "documents"), "doc_id", "text"), strict=True
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, text, (retained, spans) in zip(
            doc_ids, texts, reference_remove_repeats(texts, 200), strict=True
        )
        for size in [len(text.encode())]
    ]
    assert rows(repeated_strings(spark, data_dir)) == expected
    assert any(row[2] for row in expected)
