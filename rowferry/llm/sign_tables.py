"""Random hyperplane LSH tables, in which the collision probability of two vectors depends only on their angle.

A random hyperplane separates two vectors with probability ``angle / pi`` (Charikar, 2002). Each table's key is the sign
bits of a few coordinates of a randomly rotated vector. More bits give smaller buckets, and more tables recover the
similar pairs lost as a result. Recall is therefore independent of vector length and distribution; only the cost varies.
"""

import math
from dataclasses import dataclass

import numpy as np

from rowferry.llm.binary_codes import rotate

# Shuffling one entry costs about as much as checking this many candidate pairs.
_ENTRY_COST = 400
_MAX_BITS = 32


@dataclass(frozen=True)
class SignTables:
    """``count`` LSH tables with ``bits``-bit keys. A single table with zero bits puts all vectors in one bucket."""

    bits: int
    count: int
    seed: int

    @classmethod
    def cheapest(
        cls,
        threshold: float,
        miss_rate: float,
        num_vectors: int,
        sample_cosines: np.ndarray,
        seed: int,
    ) -> "SignTables":
        """Choose the cheapest tables for ``num_vectors`` that miss at most ``miss_rate`` of the pairs at the threshold.

        ``sample_cosines`` are the cosine similarities of randomly sampled pairs. They are only used to estimate bucket
        sizes, so they cannot compromise the recall target.
        """
        bit_match_prob = 1 - math.acos(threshold) / math.pi
        sample_match_probs = 1 - np.arccos(np.clip(sample_cosines, -1, 1)) / np.pi

        def build_tables(bits: int) -> "SignTables":
            table_miss_prob = 1 - bit_match_prob**bits
            return cls(
                bits,
                (
                    math.ceil(math.log(miss_rate) / math.log(table_miss_prob))
                    if table_miss_prob
                    else 1
                ),
                seed,
            )

        def estimate_cost(tables: "SignTables") -> float:
            # A sample misses the rare pairs that fill small buckets, so use the uniform collision rate as a floor.
            collision_prob = max(
                (sample_match_probs**tables.bits).sum()
                / max(len(sample_match_probs), 1),
                2**-tables.bits,
            )
            return tables.count * (_ENTRY_COST + num_vectors * collision_prob)

        return min(
            map(build_tables, range(_MAX_BITS + 1 if miss_rate else 1)),
            key=estimate_cost,
        )

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys, with one row per vector and one column per table."""
        signs = np.zeros((len(vectors), 0), bool)
        while signs.shape[1] < self.bits * self.count:
            signs = np.hstack(
                [signs, rotate(vectors, self.seed + 1 + signs.shape[1]) > 0]
            )
        signs = signs[:, : self.bits * self.count].reshape(
            len(vectors), self.count, self.bits
        )
        return (signs @ (1 << np.arange(self.bits))).astype(self.key_type)
