"""A suffix array over the concatenated token streams of several pages."""

import numpy as np

from rowferry.llm.arrays import run_start_mask


class SuffixArray:
    """A suffix array sorted on the first ``depth`` tokens of each suffix, built by prefix doubling.

    A repeated substring of ``depth`` or more tokens is the union of its repeated substrings of exactly ``depth``
    tokens, so sorting any deeper would find no additional repeats. As in Larsson and Sadakane's algorithm, the first
    round packs several tokens into one key, and later rounds sort only the suffixes that are still tied.

    Adjacent suffixes that share their first ``depth`` tokens form an *interval*, which represents that substring.

    Attributes:
        order: The start positions of the suffixes, in sorted order.
        examples: For each interval with an occurrence that fits within a page, the position of one such occurrence.
    """

    def __init__(
        self, tokens: np.ndarray, page_lengths: np.ndarray, depth: int
    ) -> None:
        self.order, intervals = _sort_suffixes(tokens, depth)
        fits_in_page = within_page_mask(page_lengths, depth)[self.order]
        self._positions = self.order[fits_in_page]
        self._pages = np.repeat(
            np.arange(len(page_lengths), dtype=np.int32), page_lengths
        )[self._positions]
        is_start = run_start_mask(intervals[fits_in_page])
        self._intervals = np.cumsum(is_start) - 1
        self._is_shared = _is_tied(is_start)
        self.examples = self._positions[is_start]

    def pages_by_interval(self, page_mask: np.ndarray) -> np.ndarray:
        """Count the distinct pages that contain each interval's substring, among those selected by ``page_mask``."""
        is_selected = page_mask[self._pages]
        shared_indices = np.flatnonzero(is_selected & self._is_shared)
        interval_page_keys = np.sort(
            self._intervals[shared_indices] << 32 | self._pages[shared_indices]
        )
        page_counts = np.bincount(
            interval_page_keys[run_start_mask(interval_page_keys)] >> 32,
            minlength=len(self.examples),
        )
        page_counts[self._intervals[is_selected & ~self._is_shared]] = 1
        return page_counts

    def by_position(self, interval_values: np.ndarray) -> np.ndarray:
        """Map each position to its interval's value, or to zero if the substring extends past the end of the page."""
        values = np.zeros(len(self.order), interval_values.dtype)
        values[self._positions] = interval_values[self._intervals]
        return values


def within_page_mask(page_lengths: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the start positions at which a substring of ``depth`` tokens fits within its page."""
    valid_counts = np.maximum(page_lengths - (depth - 1), 0)
    run_lengths = np.column_stack([valid_counts, page_lengths - valid_counts]).ravel()
    return np.repeat(np.tile([True, False], len(page_lengths)), run_lengths)


def _sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions in sorted order and the 1-based interval id of each."""
    num_tokens = len(tokens)
    token_bits = (int(tokens.max(initial=0)) + 1).bit_length()
    rank = np.zeros(num_tokens + depth, np.int32)
    keys = np.zeros(num_tokens, np.int64)
    rank[:num_tokens], sorted_depth = tokens + 1, min(depth, 63 // token_bits)
    for offset in range(sorted_depth):
        keys <<= token_bits
        keys |= rank[offset : offset + num_tokens]
    order = np.argsort(keys)
    is_start = run_start_mask(keys[order])
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        tied = np.flatnonzero(_is_tied(is_start))
        rank[order], positions = np.cumsum(is_start, dtype=np.int32), order[tied]
        keys = rank[positions].astype(np.int64) << 32 | rank[positions + step]
        key_order = np.argsort(keys)
        order[tied], is_start[tied] = positions[key_order], run_start_mask(
            keys[key_order]
        )
        sorted_depth += step
    return order, np.cumsum(is_start, dtype=np.int32)


def _is_tied(is_start: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that share their interval with another, given a mask of interval starts."""
    return ~(is_start & np.roll(is_start, -1))
