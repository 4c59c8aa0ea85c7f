"""Detect, format and redact text spans. Offsets are in code points and ends are exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class Span(NamedTuple):
    """A character range in a text, labeled with the kind of match."""

    kind: str
    start: int
    end: int


class Detector(NamedTuple):
    """Detects spans as the leftmost non-overlapping matches of ``pattern`` that pass ``valid``.

    ``clue`` is an RE2 prefilter that must match every text containing such a span. It lets most
    texts skip the slower regex search.
    """

    kind: str
    pattern: str
    clue: str
    valid: Callable[[regex.Match], bool] = lambda match: True

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, regex.Match]]:
        """Yield ``(text index, match)`` for each valid match in ``texts``."""
        candidate_indices = np.flatnonzero(
            pc.match_substring_regex(texts, self.clue).to_numpy(False)
        )
        for index in candidate_indices.tolist():
            raw_matches = regex.finditer(self.pattern, texts[index].as_py())
            yield from ((index, match) for match in raw_matches if self.valid(match))


def find_spans(texts: pa.Array, detectors: Iterable[Detector]) -> list[list[Span]]:
    """Return the spans of each text, ordered by detector and then by start offset."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for detector in detectors:
        for index, match in detector.matches(texts):
            spans[index].append(Span(detector.kind, *match.span()))
    return spans


def covered_lengths(spans: Sequence[Span], covering_spans: Sequence[Span]) -> list[int]:
    """Count the characters of each span that fall within ``covering_spans``."""
    is_covered = np.zeros(max((span.end for span in covering_spans), default=0), bool)
    for span in covering_spans:
        is_covered[span.start : span.end] = True
    return [int(is_covered[span.start : span.end].sum()) for span in spans]


def filter_spans_by_kind(spans: Column | str, kinds: Sequence[str]) -> Column:
    """Keep only the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def describe(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[f] for f in Span._fields))
    )
    return F.array_join(formatted, ",")


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with ``[kind]``, merging overlapping spans under the first one's kind."""
    fields = ("start", "end", "kind")
    sorted_spans = F.sort_array(
        F.transform(spans, lambda s: F.struct([s[f].alias(f) for f in fields]))
    )

    def make_accumulator(masked: Column, end: Column) -> Column:
        return F.struct(masked.alias("masked"), end.cast("bigint").alias("end"))

    def mask_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        gap_and_label = F.concat(gap, F.lit("["), span["kind"], F.lit("]"))
        chunk = F.when(span["start"] >= acc["end"], gap_and_label).otherwise("")
        return make_accumulator(
            F.concat(acc["masked"], chunk), F.greatest(acc["end"], span["end"])
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["masked"], F.substr(text, acc["end"] + 1))

    return F.aggregate(
        sorted_spans, make_accumulator(F.lit(""), F.lit(0)), mask_span, append_remainder
    )
