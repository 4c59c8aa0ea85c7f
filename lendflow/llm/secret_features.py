"""Tokenization and feature extraction for the secret tagger.

A token is a sequence of letters and digits, a newline, or any other single non-whitespace character.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendflow.llm.arrays import (
    as_bytes,
    row_change_mask,
    from_bytes,
    lengths_to_offsets,
    segment_ids,
    hash_rows,
    segment_sums,
)
from lendflow.llm.words import hash_words

LOWER, UPPER, DIGIT, NON_ASCII, NON_HEX, N_SHAPES = (1 << bit for bit in range(6))
# Non-alphanumeric characters that appear in keys and their encodings.
KEY_PUNCTUATION = b"+/_.=-"
QUOTES = b"'\""
CONTEXT_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
TEMPLATE_SIZE = 1 << 16
N_TEMPLATES = len(CONTEXT_OFFSETS) + 13
N_FEATURES = N_TEMPLATES * TEMPLATE_SIZE


class TokenFeatures(NamedTuple):
    """Each token's ``text`` index, byte range, adjacency to the previous token (``touches``) and features."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    touches: np.ndarray
    features: np.ndarray


def extract_token_features(texts: pa.Array) -> TokenFeatures:
    """Tokenize a batch of texts and extract shape, context and document features for each token.

    Shape features cover the character classes present, the length and the number of class
    transitions. They are computed for the token and for the contiguous run of key characters that
    contains it. Run features also include the enclosing delimiters, the preceding word (its name)
    and how the run splits into tokens. Document features are the token count and the density of
    assignments and digits.
    """
    data, offsets = as_bytes(texts)
    in_word = _build_byte_class_table().take(data) > 0
    is_visible = ~_byte_mask(data, b" \t\v\f\r")
    boundaries = np.ones(len(data) + 1, bool)
    boundaries[1:-1] = ~(in_word[1:] & in_word[:-1])
    boundaries[offsets] = True
    starts = np.flatnonzero(boundaries[:-1] & is_visible)
    ends = np.flatnonzero(boundaries[1:] & is_visible) + 1
    text_offsets = np.searchsorted(starts, offsets)
    n_tokens = np.diff(text_offsets)
    lengths = ends - starts
    first_byte = data[starts]
    text_ids = segment_ids(n_tokens)
    encoded = from_bytes(
        data[is_visible], lengths_to_offsets(lengths)
    ).dictionary_encode()
    vocab_indices = encoded.indices.to_numpy()
    word_ids, classes, transitions = (
        values.take(vocab_indices) for values in _word_features(encoded.dictionary)
    )

    is_adjacent = (starts == np.roll(ends, 1)) & ~row_change_mask(text_ids)
    # "=" is padding only at the end of a key. Directly before a word or quote, it is an assignment.
    is_assign = (first_byte == ord("=")) & np.roll(
        is_adjacent & ((classes > 0) | _byte_mask(first_byte, QUOTES)), -1
    )
    in_key = (classes > 0) | (_byte_mask(first_byte, KEY_PUNCTUATION) & ~is_assign)
    is_run_start = ~(is_adjacent & in_key & np.roll(in_key, 1))
    run_offsets = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    run_ids = np.cumsum(is_run_start) - 1
    run_classes = np.bitwise_or.reduceat(classes, run_offsets[:-1])

    def compute_density(mask: np.ndarray) -> np.ndarray:
        return _log_bucket(
            1000 * segment_sums(mask, text_offsets) // np.maximum(n_tokens, 1)
        )[text_ids]

    run_first = run_offsets[:-1]
    run_last = run_offsets[1:] - 1
    punct = np.where(classes > 0, 0, first_byte).astype(np.int64)
    left_delim = (np.roll(punct, 1) * is_adjacent)[run_first]
    right_delim = np.roll(punct * is_adjacent, -1)[run_last]
    last_word_index = np.maximum.accumulate(
        np.where(classes > 0, np.arange(len(word_ids)), 0)
    )
    name_ids = np.where(
        run_first > text_offsets[text_ids[run_first]],
        word_ids[last_word_index[run_first - 1]],
        0,
    )
    run_lengths = segment_sums(lengths, run_offsets)
    run_transitions = segment_sums(transitions, run_offsets)
    max_length_bucket = _log_bucket(np.maximum.reduceat(lengths, run_first))

    def hash_run_features(*columns: np.ndarray) -> np.ndarray:
        return (
            hash_rows([c.astype(np.int64) for c in columns]) % TEMPLATE_SIZE
        ).astype("i4")[run_ids]

    templates = [
        hash_run_features(left_delim, right_delim),
        hash_run_features(name_ids, _byte_mask(left_delim, QUOTES), run_lengths > 3),
        hash_run_features(name_ids, max_length_bucket > 8),
        hash_run_features(
            np.minimum(run_last - run_first, 12), max_length_bucket, run_classes
        ),
        hash_run_features(
            10 * run_transitions // run_lengths, max_length_bucket, run_classes
        ),
        _log_bucket(lengths) * N_SHAPES + classes,
        _log_bucket(transitions) * N_SHAPES + classes,
        (_log_bucket(run_lengths) * N_SHAPES + run_classes)[run_ids] * 2 + is_run_start,
        (_log_bucket(run_transitions) * N_SHAPES + run_classes)[run_ids] * 2
        + is_run_start,
        punct * 4 + is_run_start * 2 + np.roll(is_run_start, -1),
        *(_shift_words(word_ids, text_ids, shift) for shift in CONTEXT_OFFSETS),
        _log_bucket(n_tokens // 64)[text_ids],
        compute_density(_byte_mask(first_byte, b"=:")),
        compute_density(classes & DIGIT > 0),
    ]
    features = np.array(templates, np.int32)
    features += np.arange(0, N_FEATURES, TEMPLATE_SIZE, np.int32)[:, None]
    return TokenFeatures(
        text_ids,
        starts - offsets[text_ids],
        ends - offsets[text_ids],
        is_adjacent,
        features,
    )


def byte_to_char_offsets(text: str) -> np.ndarray:
    """Map each UTF-8 byte offset in ``text``, including the end offset, to a code point offset."""
    return lengths_to_offsets(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)


def _build_byte_class_table() -> np.ndarray:
    classes = np.full(256, NON_ASCII, np.uint8)
    for byte in range(128):
        char = chr(byte)
        classes[byte] = (
            LOWER * char.islower() + UPPER * char.isupper() + DIGIT * char.isdigit()
        )
        classes[byte] += NON_HEX * (char.isalpha() and char.lower() > "f")
    return classes


def _byte_mask(data: np.ndarray, charset: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(charset)).take(data)


def _word_features(words: pa.Array) -> list[np.ndarray]:
    """Return each word's 1-based id, character class bitmask and number of class transitions.

    The id is a hash of the lowercased word. Punctuation has reserved ids, so words cannot collide
    with it.
    """
    data, offsets = as_bytes(words)
    classes = _build_byte_class_table().take(data)
    transitions = row_change_mask(classes % NON_HEX)
    transitions[offsets[:-1]] = False
    hashes = (
        hash_words(pc.ascii_lower(words.cast(pa.string()))) % (TEMPLATE_SIZE - 129)
        + 128
    )
    word_ids = np.where(classes[offsets[:-1]] > 0, hashes, data[offsets[:-1]]) + 1
    features = (
        word_ids,
        np.bitwise_or.reduceat(classes, offsets[:-1]),
        segment_sums(transitions, offsets),
    )
    return [values.astype(np.int32) for values in features]


def _log_bucket(values: np.ndarray) -> np.ndarray:
    """Bucket counts on a log scale, with two buckets per doubling. Counts are clipped at 64."""
    return (2 * np.log2(np.arange(1, 66))).astype(np.int32).take(values, mode="clip")


def _shift_words(word_ids: np.ndarray, text_ids: np.ndarray, shift: int) -> np.ndarray:
    """Return the word id at offset ``shift`` from each token, or 0 if that falls outside its text."""
    pad_width = abs(shift)
    shifted = slice(pad_width + shift, pad_width + shift + len(word_ids))
    return np.pad(word_ids, pad_width)[shifted] * (
        np.pad(text_ids, pad_width)[shifted] == text_ids
    )
