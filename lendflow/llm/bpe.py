"""Byte-level BPE encoding and decoding by forced-boundary splitting.

If a pair of adjacent bytes occurs in no vocabulary token, no token can span it, so the text can be
split there without changing its encoding. Combined with the pre-tokenizer's boundaries, this
produces short fragments, most of them duplicates. Each distinct fragment in a batch is encoded
once, independently, and the results are concatenated. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from lendflow.llm.arrays import (
    as_bytes,
    row_change_mask,
    from_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from lendflow.llm.batches import with_computed_columns
from lendflow.llm.corpus import sanitize_text
from lendflow.sinks.files import HadoopFileSystem

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
# The byte-level pre-tokenizer regex, adapted to the output of ``_mask_non_ascii``.
PRETOKENIZE_PATTERN = re.compile(
    rb"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?![\S\v])|\s+"
)
# One placeholder per class (letter, digit, whitespace, other). None is special in the pattern.
ASCII_PLACEHOLDERS = "x0\t!"
# Fragments up to this many bytes use vectorized merging; longer ones are merged singly with a heap.
SHORT_FRAGMENT_LENGTH = 64
# Larger batches benefit more from fragment deduplication.
BATCH_BYTES = 2 << 20


class ByteBpe:
    """A byte-level BPE tokenizer built from the JSON config saved by the ``tokenizers`` library."""

    def __init__(self, description: dict):
        _validate_tokenizer_config(description)
        vocab = description["model"]["vocab"]
        byte_decoder = _byte_alphabet()
        tokens = {
            token_id: bytes(byte_decoder[char] for char in text)
            for text, token_id in vocab.items()
        }
        self.byte_ids = np.array(
            [vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)]
        )

        data, offsets = as_bytes(pa.array(tokens.values(), pa.binary()))
        non_initial = np.flatnonzero(~row_change_mask(segment_ids(np.diff(offsets))))
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[data[non_initial - 1], data[non_initial]] = True

        self.special = {
            t["content"].encode(): t["id"] for t in description["added_tokens"]
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        tokens |= {token_id: content for content, token_id in self.special.items()}
        self.size = max(tokens) + 1
        self.tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(self.size + 1)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m
            for m in description["model"]["merges"]
        ]
        self.ranks = {
            vocab[a] * self.size + vocab[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.no_merge = len(merges)
        pair_ranks = [*sorted(self.ranks.items()), (self.size**2, self.no_merge)]
        self.sorted_pairs, self.sorted_ranks = np.array(pair_ranks).T.copy()

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the packed token ids and token count of each text."""
        data, offsets = as_bytes(texts)
        fragment_offsets = np.flatnonzero(self.boundaries(data, offsets))
        fragments = from_bytes(data, fragment_offsets).dictionary_encode()
        ids, id_offsets = as_bytes(
            self._encode_fragments(fragments.dictionary).take(fragments.indices)
        )
        id_offsets = id_offsets[np.searchsorted(fragment_offsets, offsets)]
        return (
            from_bytes(ids, id_offsets),
            np.diff(id_offsets) // TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, packed: pa.Array) -> list[str]:
        """Decode each sequence of packed token ids to text."""
        data, offsets = as_bytes(packed)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("packed token ids must be a multiple of four bytes long")
        text, token_offsets = as_bytes(
            self.tokens.take(np.minimum(data.view(TOKEN_ID_DTYPE), self.size))
        )
        texts = from_bytes(text, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize])
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of forced token boundaries, with one entry per byte and one for the end."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        raw = data.tobytes()
        masked = _mask_non_ascii(data)
        lengths = []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            for special in self.special_pattern.finditer(raw, start, end):
                lengths += map(
                    len, PRETOKENIZE_PATTERN.findall(masked, start, special.start())
                )
                lengths.append(len(special[0]))
                start = special.end()
                is_boundary[special.start() + 1 : start] = False
            lengths += map(len, PRETOKENIZE_PATTERN.findall(masked, start, end))
        is_boundary[
            lengths_to_offsets(np.fromiter(lengths, np.int64, len(lengths)))
        ] = True
        return is_boundary

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        data, offsets = as_bytes(fragments)
        lengths = np.diff(offsets)
        is_long_or_special = lengths > SHORT_FRAGMENT_LENGTH
        for content in self.special:
            if (index := fragments.index(content).as_py()) >= 0:
                is_long_or_special[index] = True
        lengths[is_long_or_special] = 0
        ids = self.byte_ids[data[concat_ranges(offsets[:-1], lengths)]]
        encoded = self._merge_side_by_side(ids, segment_ids(lengths))
        for index in np.flatnonzero(is_long_or_special):
            ids = self._merge_alone(fragments[index].as_py())
            encoded.append(np.stack([np.full(len(ids), index), ids]))
        fragment_ids, ids = np.hstack(encoded)
        id_offsets = (
            lengths_to_offsets(np.bincount(fragment_ids, minlength=len(fragments)))
            * TOKEN_ID_DTYPE.itemsize
        )
        return from_bytes(
            ids[np.argsort(fragment_ids, kind="stable")].astype(TOKEN_ID_DTYPE),
            id_offsets,
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, fragment_ids: np.ndarray
    ) -> list[np.ndarray]:
        """Repeatedly apply each fragment's lowest-rank merge, vectorized across fragments.

        Returns arrays with two rows: fragment ids and token ids.
        """
        encoded = [np.empty((2, 0), np.int64)]
        rank = self._rank_after(ids, fragment_ids, np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(row_change_mask(fragment_ids))
            best = np.minimum.reduceat(rank * len(ids) + np.arange(len(ids)), starts)
            best_rank, positions = np.divmod(best, len(ids))
            can_merge = best_rank < self.no_merge
            active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            encoded.append(np.stack([fragment_ids[~active], ids[~active]]))
            positions = positions[can_merge]
            ids[positions], rank[positions], active[positions + 1] = (
                self.merged[best_rank[can_merge]],
                -1,
                False,
            )
            active = np.flatnonzero(active)
            ids = ids[active]
            fragment_ids = fragment_ids[active]
            rank = rank[active]
            positions = np.flatnonzero(rank < 0)
            stale = np.concatenate([positions, positions[positions > 0] - 1])
            rank[stale] = self._rank_after(ids, fragment_ids, stale)
        return encoded

    def _rank_after(
        self, ids: np.ndarray, fragment_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each token at ``positions`` and the next one in its fragment."""
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        pairs = ids[positions] * self.size + ids[next_positions]
        indices = np.searchsorted(self.sorted_pairs, pairs)
        can_merge = (
            (self.sorted_pairs[indices] == pairs)
            & (fragment_ids[positions] == fragment_ids[next_positions])
            & (positions < next_positions)
        )
        return np.where(can_merge, self.sorted_ranks[indices], self.no_merge)

    def _merge_alone(self, fragment: bytes) -> list[int]:
        """Encode one fragment of any length in O(n log n), using a heap and a linked list."""
        if fragment in self.special:
            return [self.special[fragment]]
        ids = [*self.byte_ids[np.frombuffer(fragment, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            if ids[pos] is None or ids[next_pos[pos]] is None:
                return None
            return self.ranks.get(ids[pos] * self.size + ids[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self.merged[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for pair_start in (prev_pos[pos], pos):
                if (rank := get_rank(pair_start)) is not None:
                    heapq.heappush(heap, (rank, pair_start))
        return [token_id for token_id in ids if token_id is not None]


def load_tokenizer(spark: SparkSession, path: str | None = None) -> ByteBpe:
    """Read a local file or a URI; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    return ByteBpe(json.loads(HadoopFileSystem(spark, uri).read_text(uri)))


def encode_texts(
    documents: DataFrame, tokenizer: ByteBpe, verify: bool = False
) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` and ``n_tokens``, matching the ``tokenizers`` library.

    The ids are packed as little-endian unsigned 32-bit integers, the format that training data
    loaders memory-map; read them with ``numpy.frombuffer(token_ids, "<u4")``. No special tokens are
    added, but a special token's string in the text is encoded as that token. Null or empty text has
    no tokens, and long texts are not truncated. All rows, including duplicates, and all other
    columns are preserved. The new columns replace any of the same name, and empty input produces
    empty output. ``verify`` also decodes the ids in the same pass and adds a ``round_trips`` flag.
    """

    def encode_and_verify(texts: pa.Array) -> list:
        ids, n_tokens = tokenizer.encode(texts)
        return [
            ids,
            n_tokens,
            pc.equal(texts, pa.array(tokenizer.decode(ids), texts.type)),
        ]

    compute = encode_and_verify if verify else tokenizer.encode
    result_ddl = "token_ids binary, n_tokens bigint" + (
        ", round_trips boolean" if verify else ""
    )
    return with_computed_columns(
        documents, sanitize_text(), compute, result_ddl, BATCH_BYTES
    )


def decode_texts(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's packed ``token_ids`` into a ``decoded`` column, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids = F.col("token_ids")
    return with_computed_columns(
        encoded, ids, lambda batch: [tokenizer.decode(batch)], "decoded string"
    )


def _mask_non_ascii(data: np.ndarray) -> bytes:
    """Replace each byte of a non-ASCII character with an ASCII placeholder of the same class.

    Character classes vary by Unicode version, so they are taken from ``tokenizers``, whose output
    must be matched: a character is in a placeholder's class if the two form a single pre-token.
    The vertical tab is reserved for the continuation bytes of multi-byte whitespace, so that a
    pre-token never ends in the middle of a character.
    """
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes = [
        next(
            ord(placeholder)
            for placeholder in ASCII_PLACEHOLDERS
            if len(pre_tokenize(placeholder + chr(code))) == 1
        )
        for code in distinct.tolist()
    ]
    masked = np.where(data == ord("\v"), ord("\t"), data)
    is_lead_byte = data[non_ascii] >= 0xC0
    masked[non_ascii] = np.array(classes, np.uint8)[inverse][
        np.cumsum(is_lead_byte) - 1
    ]
    masked[non_ascii[~is_lead_byte & (masked[non_ascii] == ord("\t"))]] = ord("\v")
    return masked.tobytes()


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 as is, the rest from U+0100 upward."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _validate_tokenizer_config(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or description.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token.get(option)
            for token in description["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalisation or affixes is supported"
        )
