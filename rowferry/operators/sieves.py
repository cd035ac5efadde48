"""Bloom filter prefiltering, which keeps rows that cannot match out of a join's shuffle.

A ``Sieve`` is a Bloom filter of one side's join keys that is small enough to broadcast. It has a few false positives
but no false negatives, so the exact join must follow. It affects only which rows are shuffled, never the result.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowferry.operators.sketches import BloomShape
from rowferry.session import HIGH_COMPRESSION_CODEC, stage_as_table

# Below this row count, shuffling is faster than running the extra jobs that would avoid it.
MANY_ROWS = 100_000
# The filter is capped at 8 MB, so its false positive rate rises beyond six million keys.
MAX_WORDS = 2**20

_KEYS_PER_WORD, _PROBES = 6, 3
# At this load the false positive rate is nearly 50%.
_SATURATED_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter. ``words`` is staged, so ``passing`` and ``stopped`` stay complementary even if the keys change."""

    words: DataFrame
    shape: BloomShape

    @classmethod
    def of(cls, keys: DataFrame, key: str) -> "Sieve | None":
        """Build a filter from a string column, treating null as a key. Return ``None`` if there are too many keys."""
        (num_keys,) = keys.agg(F.approx_count_distinct(key)).first()
        if num_keys > MAX_WORDS * _SATURATED_KEYS_PER_WORD:
            return None
        shape = BloomShape(
            min(math.ceil(num_keys / _KEYS_PER_WORD) + 1, MAX_WORDS), _PROBES
        )
        words_df = keys.groupBy(shape.word(key).alias("_sieve_word")).agg(
            F.bit_or(shape.bits(key)).alias("_sieve_bits")
        )
        return cls(stage_as_table(words_df, HIGH_COMPRESSION_CODEC), shape)

    def passing(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows that may have a match."""
        return self._joined(rows, key, "left_semi")

    def stopped(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows that definitely have no match."""
        return self._joined(rows, key, "left_anti")

    def _joined(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        mask = self.shape.bits(key)
        might_contain = (self.shape.word(key) == F.col("_sieve_word")) & (
            F.col("_sieve_bits").bitwiseAND(mask) == mask
        )
        return rows.join(F.broadcast(self.words), might_contain, how)


def exceeds_row_threshold(rows: DataFrame) -> bool:
    """Return whether there are enough rows to justify an extra job. Runs a count, so they should be cheap to read."""
    return not rows.isStreaming and rows.count() >= MANY_ROWS


def sieve_for(
    rows: DataFrame, key: str, other_df: DataFrame, other_key: str
) -> Sieve | None:
    """Build a Bloom filter for the join if worthwhile. Only plain strings are sure to hash equally when they match."""
    both_strings = (
        rows.schema[key].dataType == other_df.schema[other_key].dataType == StringType()
    )
    return (
        Sieve.of(other_df, other_key)
        if both_strings and not other_df.isStreaming and exceeds_row_threshold(rows)
        else None
    )


def prefilter_by_keys(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Drop most of the ``rows`` whose ``key`` is not in ``other_df``, if a Bloom filter is worthwhile."""
    bloom_filter = sieve_for(rows, key, other_df, key)
    return bloom_filter.passing(rows, key) if bloom_filter else rows
