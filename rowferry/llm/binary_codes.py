"""Binary quantisation of randomly rotated vectors, with unbiased inner product estimates and error bounds.

Implements RaBitQ (Gao and Long, 2024). A unit vector is stored as the sign bits of its rotated coordinates plus a
correction factor: its inner product with the unit vector reconstructed from those bits. The query vector is
quantised to four bits per coordinate with stochastic rounding. The inner product of the two codes, divided by the
factor, is an unbiased estimate of the true inner product, and the factor also bounds the estimation error.
"""

from typing import NamedTuple

import numpy as np

MIN_BITS = 64
_MAX_QUANTISATION_LEVEL = 15


class SignCodes(NamedTuple):
    """The packed sign ``bits`` and correction ``factor`` of each vector."""

    bits: np.ndarray
    factor: np.ndarray


class ScalarQuantisedCodes(NamedTuple):
    """The packed 4-bit ``levels`` of each vector. A coordinate equals ``low + level * step`` in expectation."""

    levels: np.ndarray
    low: np.ndarray
    step: np.ndarray


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Zero-pad to a power of two and apply three randomised Hadamard transforms, avoiding a rotation matrix."""
    num_vectors = len(vectors)
    padded_dim = max(MIN_BITS, 1 << (vectors.shape[1] - 1).bit_length())
    columns = np.zeros((padded_dim, num_vectors))
    columns[: vectors.shape[1]] = vectors.T
    for signs in np.random.default_rng([seed, 0]).choice([-1, 1], (3, padded_dim, 1)):
        columns *= signs / np.sqrt(padded_dim)
        for level in range(padded_dim.bit_length() - 1):
            halves = columns.reshape(padded_dim >> level + 1, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return np.ascontiguousarray(columns.T)


def encode_sign_codes(unit_vectors: np.ndarray) -> SignCodes:
    """Encode each vector as sign bits and a correction factor. A zero vector gets a factor of 1."""
    factor = np.abs(unit_vectors).sum(axis=1) / np.sqrt(unit_vectors.shape[1])
    return SignCodes(
        np.packbits(unit_vectors > 0, axis=1),
        np.where(factor > 0, np.minimum(factor, 1), 1),
    )


def scalar_quantise(unit_vectors: np.ndarray, seed: int) -> ScalarQuantisedCodes:
    low = unit_vectors.min(axis=1)
    step = np.maximum(np.ptp(unit_vectors, axis=1) / _MAX_QUANTISATION_LEVEL, 1e-12)
    dither = np.random.default_rng([seed, 1]).random(unit_vectors.shape[1])
    levels = np.minimum(
        (unit_vectors - low[:, None]) / step[:, None] + dither, _MAX_QUANTISATION_LEVEL
    ).astype(np.uint8)
    return ScalarQuantisedCodes(levels[:, ::2] << 4 | levels[:, 1::2], low, step)


def estimate_inner_products(
    queries: ScalarQuantisedCodes, candidates: SignCodes
) -> np.ndarray:
    """Return an unbiased estimate of the inner product of each (query, candidate) pair of unit vectors."""
    signs = np.unpackbits(candidates.bits, axis=1).astype(np.float32) * 2 - 1
    levels = np.stack(
        [queries.levels >> 4, queries.levels & _MAX_QUANTISATION_LEVEL], axis=2
    ).reshape(len(queries.levels), -1)
    dequantised = queries.low[:, None] + levels * queries.step[:, None]
    return dequantised @ (signs.T / (candidates.factor * signs.shape[1] ** 0.5))


def error_std_bounds(
    queries: ScalarQuantisedCodes, candidates: SignCodes, min_products: np.ndarray
) -> np.ndarray:
    """Bound the standard deviation of each pair's estimate, given a true inner product of at least ``min_products``.

    Sign error affects only the query component orthogonal to the candidate. Rounding contributes at most half a step.
    """
    variance_per_dim = (1 - candidates.factor**2) / (8 * candidates.bits.shape[1] - 1)
    variance = (1 - np.clip(min_products, 0, 1) ** 2) * variance_per_dim + (
        queries.step[:, None] / 2
    ) ** 2
    return np.sqrt(variance) / candidates.factor
