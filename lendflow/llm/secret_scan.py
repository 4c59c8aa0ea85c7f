"""Detect credentials in text using regex detectors and a conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm import crf
from lendflow.llm.arrays import as_bytes, row_change_mask
from lendflow.llm.batches import with_computed_columns
from lendflow.llm.corpus import first_by_hash, sample_by_id, sanitize_text
from lendflow.llm.secret_examples import (
    NON_SECRET_NAMES,
    generate_non_secret_snippet,
    generate_secret_snippet,
)
from lendflow.llm.secret_features import (
    N_FEATURES,
    N_TEMPLATES,
    byte_to_char_offsets,
    extract_token_features,
)
from lendflow.llm.spans import SPANS_TYPE, Detector, Span, covered_lengths, find_spans

DETECTORS = (
    Detector(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        r"(?i)passw|secret|token|api_?key",
        lambda match: len(match[2]) >= 12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}", r"AKIA"),
    Detector("hex", r"[0-9a-f]{16,}", r"[0-9a-f]{16}"),
)
BASE_KINDS = [detector.kind for detector in DETECTORS]
LEARNED_KIND = "learned"
# Minimum number of alphanumeric characters in a predicted span.
MIN_SECRET_CHARACTERS = 6
# Tokens per training window, and synthetic snippets injected per text chunk.
WINDOW_TOKENS, N_PLANTED = 24, 12
# Secrets are heavily oversampled in the training windows, so their odds are divided by this factor.
OVERSAMPLING = 20
# Long texts are tagged in chunks of this many characters, with a context margin on both sides.
PIECE_CHARACTERS, MARGIN = 1 << 18, 1 << 12


def train_secret_tagger(
    documents: DataFrame, sample_size: int = 1000, windows_per_document: int = 24
) -> crf.LinearChainCrf:
    """Fit a tagger on at most ``sample_size`` documents, sampled by a hash of ``doc_id``.

    Values matched by the regex detectors and injected synthetic credentials are labeled as secrets.
    Injected hard negatives, injected code and all other tokens are labeled ``OUTSIDE``. Each example
    gets a token window, and at most ``windows_per_document`` windows are sampled from across each
    text. A tagger trained on no documents detects nothing.
    """
    sampled_ids = F.broadcast(
        sample_by_id(documents.select("doc_id").dropna(), sample_size)
    )
    texts = documents.join(sampled_ids, "doc_id", "left_semi").select("doc_id", "text")
    sample_windows = partial(_sample_training_windows, windows_per_document)
    examples = with_computed_columns(
        texts, sanitize_text(), sample_windows, "windows binary"
    )
    table = first_by_hash(examples.select("doc_id", "windows"), sample_size).toArrow()
    return _fit_tagger(as_bytes(table["windows"].combine_chunks())[0])


def find_secrets(documents: DataFrame, tagger: crf.LinearChainCrf) -> DataFrame:
    """Add a ``secrets`` column of spans found in the full ``text``, sorted by start and then kind.

    The regex kinds are ``assign`` (a keyword with a value of 12 or more characters), ``access``
    (a cloud access key id) and ``hex`` (16 or more lowercase hex digits). Their spans cover the full
    match and may overlap. Predicted spans that they do not fully cover are added as ``learned``.

    A null or empty text has no spans. All rows and columns are preserved, except that an existing
    ``secrets`` column is replaced. No shuffle is needed, and an empty input returns no rows. Long
    texts are tagged in overlapping chunks to bound the tagger's memory usage.
    """
    return with_computed_columns(
        documents, sanitize_text(), partial(_scan, tagger), f"secrets {SPANS_TYPE}"
    )


def predict_secret_spans(
    texts: pa.Array, tagger: crf.LinearChainCrf
) -> Iterator[tuple[int, list[Span]]]:
    """Yield ``(text index, spans)`` for each text in which the tagger predicts secrets."""
    tokens = extract_token_features(texts)
    tags = tagger.decode(
        tokens.features, np.flatnonzero(row_change_mask(tokens.text)), ~tokens.touches
    )
    is_secret = tags != crf.OUTSIDE
    is_continuation = (tags == crf.INSIDE) & np.roll(is_secret, 1)
    is_start = is_secret & ~is_continuation
    is_end = is_secret & ~np.roll(is_continuation, -1)
    byte_spans = zip(
        tokens.text[is_start], tokens.starts[is_start], tokens.ends[is_end], strict=True
    )
    for index, spans in groupby(byte_spans, lambda span: span[0]):
        offsets = byte_to_char_offsets(texts[index].as_py())
        yield index, [
            Span(LEARNED_KIND, *offsets[[start, end]].tolist())
            for _, start, end in spans
        ]


def _fit_tagger(data: np.ndarray) -> crf.LinearChainCrf:
    windows = (
        data.view(np.int32)
        .reshape(-1, WINDOW_TOKENS, 1 + N_TEMPLATES)
        .transpose(2, 0, 1)
    )
    tagger = crf.fit(windows[1:], windows[0], N_FEATURES)
    tagger.transitions[crf.OUTSIDE, crf.BEGIN] -= np.log(OVERSAMPLING)
    tagger.transitions[crf.OUTSIDE, crf.INSIDE] = -np.inf
    return tagger


def _scan(tagger: crf.LinearChainCrf, texts: pa.Array) -> list[list]:
    spans = find_spans(texts, DETECTORS)
    is_long = pc.greater(pc.binary_length(texts), PIECE_CHARACTERS)
    predictions = dict(predict_secret_spans(pc.if_else(is_long, "", texts), tagger))
    for index in {*predictions, *np.flatnonzero(is_long).tolist()}:
        text = texts[index].as_py()
        predicted = predictions.get(index) or _tag_in_chunks(text, tagger)
        predicted = [
            s for s in predicted if _has_enough_alnum_chars(text[s.start : s.end])
        ]
        overlaps = covered_lengths(predicted, spans[index])
        spans[index] += [
            s for s, n in zip(predicted, overlaps, strict=True) if n < s.end - s.start
        ]
    return [[sorted(text_spans, key=lambda span: span.start) for text_spans in spans]]


def _has_enough_alnum_chars(value: str) -> bool:
    return sum(map(str.isalnum, value)) >= MIN_SECRET_CHARACTERS


def _tag_in_chunks(text: str, tagger: crf.LinearChainCrf) -> list[Span]:
    """Tag a text in chunks, clipping spans to their chunk and merging those that meet at a boundary."""
    merged: list[Span] = []
    for start in range(0, len(text), PIECE_CHARACTERS):
        context_start = max(start - MARGIN, 0)
        end = start + PIECE_CHARACTERS
        for _, spans in predict_secret_spans(
            pa.array([text[context_start : end + MARGIN]]), tagger
        ):
            for span in spans:
                span_start = max(context_start + span.start, start)
                span_end = min(context_start + span.end, end)
                if (
                    span_start == start < span_end
                    and merged
                    and merged[-1].end == start
                ):
                    span_start = merged.pop().start
                if span_start < span_end:
                    merged.append(Span(LEARNED_KIND, span_start, span_end))
    return merged


def _sample_training_windows(most: int, texts: pa.Array) -> list[list[bytes]]:
    def sample_windows(text: str) -> bytes:
        rng = Random(text)
        starts = range(0, len(text) + 1, PIECE_CHARACTERS)
        chunks = (
            text[start : start + PIECE_CHARACTERS]
            for start in _sample_up_to(most, starts, rng)
        )
        windows = np.concatenate(
            [_build_labeled_windows(chunk, rng) for chunk in chunks]
        )
        return windows[_sample_up_to(most, range(len(windows)), rng)].tobytes()

    return [[sample_windows(text.as_py()) for text in texts]]


def _sample_up_to(count: int, population: range, rng: Random) -> list[int]:
    return rng.sample(population, min(count, len(population)))


def _build_labeled_windows(original_text: str, rng: Random) -> np.ndarray:
    """Inject synthetic examples and return token windows, each token as its tag followed by features."""
    text, secrets, negatives = _inject_synthetic_secrets(original_text, rng)
    batch = pa.array([text])
    for detector in DETECTORS:
        value_spans = (
            match.span(match.lastindex or 0) for _, match in detector.matches(batch)
        )
        # Long decimal numbers match the hex pattern but should not be labeled as secrets.
        detected = [
            Span(LEARNED_KIND, *span)
            for span in value_spans
            if not text[slice(*span)].isdigit()
        ]
        overlaps = covered_lengths(detected, secrets + negatives)
        secrets += [span for span, n in zip(detected, overlaps, strict=True) if n == 0]

    tokens = extract_token_features(batch)
    starts = byte_to_char_offsets(text)[tokens.starts]
    tags = np.full(len(starts), crf.OUTSIDE, np.int32)
    for first, stop in np.searchsorted(
        starts, [(span.start, span.end) for span in secrets]
    ):
        tags[first:stop] = crf.INSIDE
        tags[first:stop][:1] = crf.BEGIN
    # The longest non-secret token is the most likely false positive.
    hardest_negative = ((tokens.ends - tokens.starts) * (tags == crf.OUTSIDE)).argmax()
    anchors = np.searchsorted(
        starts, [span.start for span in negatives + secrets]
    ).tolist()
    anchors = [hardest_negative, rng.randrange(len(tags)), *anchors]
    token_indices = (
        np.array(anchors)[:, None] - WINDOW_TOKENS // 3 + np.arange(WINDOW_TOKENS)
    )
    windows = np.vstack([tags, tokens.features]).T.take(
        token_indices, axis=0, mode="wrap"
    )
    return windows[windows[:, 0, 0] != crf.INSIDE]


def _inject_synthetic_secrets(
    text: str, rng: Random
) -> tuple[str, list[Span], list[Span]]:
    """Insert synthetic credentials and twice as many hard negatives between the words of a text.

    Returns the augmented text, the secret spans and the negative spans.
    """
    words = text.split(" ")
    vocabulary = [
        word for word in words if word.isalpha() and len(word) <= 12
    ] or NON_SECRET_NAMES
    insert_positions = sorted(rng.randint(0, len(words)) for _ in range(N_PLANTED))
    augmented, secrets, negatives = "", [], []
    for index, (start, stop) in enumerate(
        zip([0, *insert_positions], insert_positions, strict=False)
    ):
        augmented += " ".join([*words[start:stop], ""])
        if is_secret := index % 3 == 1:
            prefix, value, suffix = generate_secret_snippet(rng)
        else:
            prefix = ""
            value = generate_non_secret_snippet(rng, vocabulary)
            suffix = ""
        offset = len(augmented) + len(prefix)
        (secrets if is_secret else negatives).append(
            Span(LEARNED_KIND, offset, offset + len(value))
        )
        augmented += prefix + value + suffix + rng.choice(" \n")
    return augmented + " ".join(words[insert_positions[-1] :]), secrets, negatives
