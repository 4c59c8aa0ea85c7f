"""Bloom filter for pruning a large table at scan time, ahead of a join."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words per filter. At five keys per word, the false positive rate is 1%.
WORDS_SETTING = "spark.lendflow.bloomWords"
DEFAULT_WORDS = "2000000"


class BloomFilter:
    """A Bloom filter over a single-column DataFrame, with three bits per key in a table of words.

    The word table is safe to broadcast because its size is bounded regardless of the key count.
    There are no false negatives, but false positives increase as the filter fills, so an exact join
    must follow. Spark's built-in runtime filters require keys that come directly from a scan.
    """

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df
        self._n_words = int(keys_df.sparkSession.conf.get(WORDS_SETTING, DEFAULT_WORDS))

    def sift(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter, without shuffling them."""
        word_index, bitmask = self._place(key)
        return df.join(
            self._words,
            F.expr(f"_word = {word_index} AND ~_bits & ({bitmask}) = 0"),
            "semi",
        )

    @cached_property
    def _words(self) -> DataFrame:
        word_index, bitmask = self._place(*self._keys.columns)
        by_word = self._keys.groupBy(F.expr(f"{word_index} AS _word"))
        return F.broadcast(by_word.agg(F.expr(f"bit_or({bitmask}) AS _bits")))

    def _place(self, key: str) -> tuple[str, str]:
        bits = (
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {n}) & 63))"
            for n in (46, 52, 58)
        )
        return f"pmod(xxhash64({key}), {self._n_words})", " | ".join(bits)
