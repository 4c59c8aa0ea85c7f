"""Word tokenization, dictionary encoding and hashing for batches of text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.arrays import lengths_to_offsets, segment_sums
from lendflow.llm.batches import (
    arrow_schema,
    map_batches,
    rebatch_by_size,
    to_record_batch,
)
from lendflow.llm.corpus import sanitize_text
from lendflow.llm.packed import PART_SCHEMA, to_part_row

# Typical word size, including the trailing space.
BYTES_PER_WORD = 6
# Long texts are tokenized in chunks of roughly this many bytes.
CHUNK_BYTES = 1 << 18


class EncodedWords(NamedTuple):
    """A ``distinct`` word dictionary, indices into it (``places``) and each text's word count."""

    distinct: pa.Array
    places: np.ndarray
    lengths: np.ndarray


class WordBlock(NamedTuple):
    """A packed part of whole documents: distinct ``words`` and indices into them (``places``)."""

    doc_ids: np.ndarray
    has_id: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    places: np.ndarray

    def ids(self) -> pa.Array:
        """Return the document ids, including nulls."""
        return pa.array(self.doc_ids, mask=self.has_id == 0)


def build_translation_table(keep_digits: bool) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII delimiters to spaces."""
    is_word_char = bytes.isalnum if keep_digits else bytes.isalpha
    return bytes(
        n if n > 127 or is_word_char(bytes([n])) else ord(" ") for n in range(256)
    ).lower()


def iter_word_chunks(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """Yield a text's words in bounded chunks, using a table from ``build_translation_table``."""
    text, start = text.translate(table), 0
    while (end := text.find(b" ", start + CHUNK_BYTES)) > 0:
        yield text[start:end].split()
        start = end
    yield text[start:].split()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Texts must not be null."""
    word_lists = pc.ascii_split_whitespace(texts)
    return dictionary_encode_lists(
        word_lists, pc.binary_length(word_lists.flatten()).to_numpy() > 0
    )


def dictionary_encode_lists(lists: pa.ListArray, mask: np.ndarray) -> EncodedWords:
    """Dictionary-encode the elements of the string lists that are selected by ``mask``."""
    encoded = lists.flatten().filter(mask).dictionary_encode()
    lengths = segment_sums(mask, lengths_to_offsets(lists.value_lengths().to_numpy()))
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), lengths
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, matching Spark's ``xxhash64``."""
    hashes = map(
        xxhash.xxh64_intdigest, words.cast(pa.binary()).to_numpy(False), repeat(42)
    )
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


def build_word_blocks(documents: DataFrame, words_per_block: int) -> DataFrame:
    """Encode documents as ``WordBlock`` parts of about ``words_per_block`` hashed words each.

    A-Z is lowercased before hashing. ``n_distinct`` is a block's distinct word count. Materialize
    the result before reusing it, since part ids are nondeterministic until then.
    """
    ddl = f"{PART_SCHEMA}, n_distinct bigint"
    schema = arrow_schema(ddl)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", words_per_block * BYTES_PER_WORD):
            block = _encode_block(*batch.columns)
            yield to_record_batch([*to_part_row(0, block), [len(block.words)]], schema)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_batches(texts, encode_batches, ddl).withColumn(
        "part", F.monotonically_increasing_id()
    )


def _encode_block(doc_ids: pa.Array, texts: pa.Array) -> WordBlock:
    words = split_words(pc.ascii_lower(texts))
    # Give frequent words the smallest indices, which compress best.
    frequency_order = np.argsort(-np.bincount(words.places), kind="stable")
    return WordBlock(
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(False),
        words.lengths,
        hash_words(words.distinct)[frequency_order],
        np.argsort(frequency_order)[words.places],
    )
