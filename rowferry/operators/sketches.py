"""Probabilistic summaries of large key sets: theta sketches, Bloom filters and frequent values."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, stack_rows

# Theta sketches keep 2**14 hashes, for a standard error of 0.8%. Smaller sets are counted exactly.
THETA_BITS = 14

_WORD_BITS = 64
# A 64-bit hash has room for ten bit positions of six bits each.
_MAX_PROBES = 10


def build_key_sketches(df: DataFrame, group_cols: Sequence[str], key: str) -> DataFrame:
    """Build a theta ``sketch`` of each group's non-null keys. It can be merged with sketches of later keys."""
    sketch = F.theta_sketch_agg(F.xxhash64(key), THETA_BITS)
    return df.where(F.isnotnull(key)).groupBy(*group_cols).agg(sketch.alias("sketch"))


def estimate_overlap(sketches_df: DataFrame, group_col: str) -> DataFrame:
    """Estimate the distinct keys per ``side`` ('source' or 'target') and the number missing from the target."""

    def merge_sketches(side: str) -> Column:
        return F.theta_union_agg(
            F.when(F.col("side") == side, F.col("sketch")), THETA_BITS
        ).alias(side)

    estimates = alias_columns(
        source_keys=F.theta_sketch_estimate("source"),
        target_keys=F.theta_sketch_estimate("target"),
        missing_keys=F.theta_sketch_estimate(F.theta_difference("source", "target")),
    )
    return (
        sketches_df.groupBy(group_col)
        .agg(merge_sketches("source"), merge_sketches("target"))
        .select(group_col, *estimates)
    )


@dataclass(frozen=True)
class BloomShape:
    """Dimensions of a blocked Bloom filter: each key sets ``probes`` bits in one of ``words`` 64-bit words."""

    words: int
    probes: int

    @classmethod
    def sized_for(cls, num_keys: int, max_false_positive_rate: float) -> "BloomShape":
        """Return the smallest filter whose expected false positive rate is at most ``max_false_positive_rate``."""
        keys_per_word = 16.0
        while True:
            rate, probes = min(
                (_false_positive_rate(keys_per_word, k), k)
                for k in range(1, _MAX_PROBES + 1)
            )
            if rate <= max_false_positive_rate:
                return cls(math.ceil(num_keys / keys_per_word) + 1, probes)
            keys_per_word *= 0.9

    def word(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.words))

    def bits(self, key: str) -> Column:
        """Return the key's bitmask. Each six-bit slice of a second hash selects one bit of the word."""
        positions = (
            f"int(shiftrightunsigned(xxhash64(1, `{key}`), {6 * probe}) & 63)"
            for probe in range(self.probes)
        )
        return F.expr(
            " | ".join(f"shiftleft(1L, {position})" for position in positions)
        )


def build_bloom_filter(
    df: DataFrame, key: str, max_false_positive_rate: float
) -> DataFrame:
    """Build a blocked Bloom filter (Putze, Sanders and Singler, 2007) of the non-null keys, with one row per word.

    The filter is a DataFrame, so it can be saved and can exceed both a single machine's memory and the broadcast limit.
    """
    if not 0 < max_false_positive_rate < 1:
        raise ValueError("the share of false positives must lie between 0 and 1")
    df = df.where(F.isnotnull(key))
    shape = BloomShape.sized_for(df.count(), max_false_positive_rate)
    words_df = df.groupBy(shape.word(key).alias("word")).agg(
        F.bit_or(shape.bits(key)).alias("bits")
    )
    return words_df.withColumns(
        {"words": F.lit(shape.words).cast("bigint"), "probes": F.lit(shape.probes)}
    )


def filter_definitely_absent(
    df: DataFrame, key: str, bloom_filter_df: DataFrame
) -> DataFrame:
    """Return the rows whose key is definitely not in the Bloom filter. False positives hide a few absent keys."""
    shape_row = bloom_filter_df.select("words", "probes").first()
    if shape_row is None:
        return df
    shape = BloomShape(*shape_row)
    words_df = bloom_filter_df.select(
        *alias_columns(_stored_word="word", _stored_bits="bits")
    )
    probe_df = df.withColumns({"_word": shape.word(key), "_bits": shape.bits(key)})
    might_contain = F.expr("_word = _stored_word AND (_stored_bits & _bits) = _bits")
    return probe_df.join(words_df, might_contain, "left_anti").drop("_word", "_bits")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find the non-null values that occur in about ``min_fraction`` of the rows or more, in one fixed-memory scan.

    No value at or above ``min_fraction`` is missed, and none below half of it is reported. The estimation error is
    at most a few percent of ``min_fraction``.
    """
    k = math.ceil(2 / min_fraction)
    top_k_aggs = [
        F.expr(f"approx_top_k(string(`{name}`), {k}, {50 * k})").alias(name)
        for name in columns
    ]
    return (
        df.agg(F.count("*").alias("_rows"), *top_k_aggs)
        .select(
            "_rows",
            stack_rows("column_name", {name: {"leaders": name} for name in columns}),
        )
        .select(
            "_rows",
            "column_name",
            F.inline("leaders").alias("key_value", "estimated_rows"),
        )
        .where(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") >= F.col("_rows") * (0.75 * min_fraction))
        )
        .drop("_rows")
    )


def _false_positive_rate(keys_per_word: float, probes: int) -> float:
    """Return the probability that all probed bits are set, averaged over the Poisson-distributed load of a word."""
    return sum(
        math.exp(load * math.log(keys_per_word) - keys_per_word - math.lgamma(load + 1))
        * (1 - (1 - 1 / _WORD_BITS) ** (probes * load)) ** probes
        for load in range(1, _WORD_BITS)
    )
