"""Vectorized word shingle hashing, with a Bloom filter to prefilter shingles against a set held in Spark."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import segment_offsets
from rowferry.llm.tasks import to_utf8_bytes

_SPACE = ord(" ")
# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_FOLDING_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_HASH_MULTIPLIERS = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F], np.uint64)
_WORD_BATCH_SIZE = 2**16

# The Bloom filter has 2**10 to 2**21 cells of 64 bits (at most 16 MB). Each shingle sets four bits in one cell.
_FEWEST_CELL_BITS, _MOST_CELL_BITS = 10, 21
_BIT_SHIFTS = (0, 6, 12, 18)


class TokenizedTexts:
    """A batch of texts split into words: runs of letters, digits and non-ASCII characters, with A-Z lowercased.

    Words are indexed consecutively across all texts. Text ``t`` has ``counts[t]`` words, starting at ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        encoded_texts = to_utf8_bytes(texts)
        self._data = b" ".join([b"", *encoded_texts, b" " * 8]).translate(
            _FOLDING_TABLE
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self._data, np.uint8) != _SPACE)
        )
        boundaries += 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.firsts = np.searchsorted(
            self._starts,
            segment_offsets(np.array([len(text) + 1 for text in encoded_texts])),
        )
        self.counts = np.diff(self.firsts, append=len(self._starts))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def shingles(
        self, sizes: Sequence[int], bloom_filter: "Sieve | None" = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of first-word indices and hashes for the shingles of the given ``sizes``.

        If ``bloom_filter`` is given, only shingles that pass it are included. Hashes can collide, so callers must
        verify any match.
        """
        for batch_start in range(0, len(self._starts), _WORD_BATCH_SIZE):
            word_hashes = self._hashes(
                slice(
                    batch_start,
                    batch_start + _WORD_BATCH_SIZE + max(sizes, default=1) - 1,
                )
            )
            hashes = word_hashes
            for size in range(1, max(sizes, default=0) + 1):
                if size > 1:
                    hashes = _mix_bits(
                        hashes[:-1] * _HASH_MULTIPLIERS[1] + word_hashes[size - 1 :]
                    )
                if size in sizes:
                    batch_hashes = hashes[:_WORD_BATCH_SIZE]
                    indices = (
                        bloom_filter.passing(batch_hashes)
                        if bloom_filter
                        else np.arange(len(batch_hashes))
                    )
                    indices = indices[
                        self.text_of(batch_start + indices)
                        == self.text_of(batch_start + indices + size - 1)
                    ]
                    yield batch_start + indices, batch_hashes[indices].view(np.int64)

    def excerpts(self, first_words: np.ndarray, last_words: np.ndarray) -> pa.Array:
        """Return the normalized text of each inclusive word range, with words separated by one or more spaces."""
        bounds = zip(
            self._starts[first_words].tolist(), self._ends[last_words].tolist()
        )
        return pa.array(
            [self._data[start:end] for start, end in bounds], pa.binary()
        ).cast(pa.string())

    def _hashes(self, word_slice: slice) -> np.ndarray:
        """Hash each word from its length and its first and last eight bytes."""
        byte_windows = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        starts = self._starts[word_slice]
        ends = self._ends[word_slice]
        lengths = (ends - starts).view(np.uint64)
        excess_bits = (8 - np.minimum(lengths, 8)) * 8
        head = byte_windows[starts] << excess_bits
        tail = byte_windows[np.maximum(ends - 8, starts)] << excess_bits
        return _mix_bits(
            _mix_bits((head >> excess_bits) + lengths * _HASH_MULTIPLIERS[1]) + tail
        )


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter of bounded size. It has no false negatives; false positives increase with the set size."""

    cells: np.ndarray

    @classmethod
    def of(cls, shingles: DataFrame) -> "Sieve":
        """Build a filter from the hashes in the ``shingle`` column. Only the cells are collected to the driver."""
        (distinct_count,) = shingles.agg(F.approx_count_distinct("shingle")).first()
        cell_bits = min(
            max((2 * distinct_count).bit_length(), _FEWEST_CELL_BITS), _MOST_CELL_BITS
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        cell_index = F.shiftrightunsigned("shingle", 64 - cell_bits).alias("cell")
        populated_cells = (
            shingles.groupBy(cell_index)
            .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(2**cell_bits, np.int64)
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        hashes = hashes.view(np.uint64)
        cells = self.cells[(hashes >> 65 - len(self.cells).bit_length()).view(np.int64)]
        indices = np.flatnonzero(cells >> (hashes & 63) & 1 != 0)
        for shift in _BIT_SHIFTS[1:]:
            indices = indices[
                cells[indices] >> (hashes[indices] >> shift & 63) & 1 != 0
            ]
        return indices


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIERS[0]
    return values ^ values >> 32
