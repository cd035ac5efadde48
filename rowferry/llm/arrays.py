"""NumPy indexing helpers shared by several operators."""

from collections.abc import Iterator

import numpy as np


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges, e.g. ``concat_ranges([2, 7], [3, 1])`` is ``[2, 3, 4, 7]``."""
    return np.repeat(starts - segment_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive segments of the given ``lengths``. Segments may be empty."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return prefix_sums[ends] - prefix_sums[ends - lengths]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous one. The first element is always true."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def window_coverage_mask(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions covered by a window of ``width`` starting wherever ``start_mask`` is true."""
    window_counts = np.cumsum(start_mask)
    window_counts[width:] -= window_counts[:-width].copy()
    return window_counts > 0


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
            start + 1,
        )
        yield slice(start, stop)
        start = stop
