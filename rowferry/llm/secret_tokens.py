"""Vectorized tokenization and feature extraction for the secret tagger."""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache, cached_property
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.arrays import segment_offsets

# File extensions grouped by typical content: config and keys, source code, checksums.
FILE_TYPES = (
    {
        "cfg",
        "conf",
        "env",
        "ini",
        "json",
        "key",
        "pem",
        "properties",
        "tfvars",
        "toml",
        "xml",
        "yaml",
        "yml",
    },
    {
        "c",
        "cpp",
        "cs",
        "go",
        "java",
        "js",
        "php",
        "py",
        "rb",
        "rs",
        "scala",
        "sh",
        "sql",
        "ts",
    },
    {"lock", "md5", "sha256", "sum"},
)
# Context windows for the word and shape features, as offsets from the current token.
WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
SHAPE_OFFSETS = (-1, 0, 1)

# Files are separated by enough NULs that no context window reaches into another file.
_FILE_SEPARATOR = "\0" * -min(WORD_OFFSETS)
# Matches a character that cannot be part of a value, plus the following token.
_VALUE_BOUNDARY_PATTERN = re.compile(r"[^\w+./-]\s*+(?:[^\W_]++|\S)?")
_OTHER_LETTER = 128
_OTHER_SYMBOL = 129
_SPACE = ord(" ")
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NOT_HEX = 8
_FOREIGN = 16
# Words are identified by their suffix, so "dbPassword" matches "password".
_SUFFIX_LENGTH = 5
_LENGTH_BUCKETS = np.digitize(np.arange(65), [2, 4, 6, 9, 13, 18, 24, 32, 48])
_SWITCH_COUNT_BUCKETS = np.digitize(np.arange(65), [1, 2, 4, 7, 12])
_LENGTHS = _LENGTH_BUCKETS[-1] + 1
_SWITCHES = _SWITCH_COUNT_BUCKETS[-1] + 1
_DENSITY_EDGES = [0.03, 0.1, 0.25]


def _table(values: dict[str, int]) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for characters, value in values.items():
        table[list(map(ord, characters))] = value
    return table


_CHAR_FLAGS = _table(
    {
        "abcdef": _LOWER,
        "ghijklmnopqrstuvwxyz": _LOWER | _NOT_HEX,
        "ABCDEF": _UPPER,
        "GHIJKLMNOPQRSTUVWXYZ": _UPPER | _NOT_HEX,
        "0123456789": _DIGIT,
        chr(_OTHER_LETTER): _LOWER | _NOT_HEX | _FOREIGN,
    }
)
_IS_VALUE_CONNECTOR = _table({"+-./_": 1}).astype(bool)
_IS_SYNTAX = _table({"\"':;={}": 1}).astype(bool)


class Tokens:
    """A batch of files tokenized into alphanumeric runs and single symbols. Offsets are in code points.

    Attributes:
        starts, ends: Offsets of each token in the concatenated text.
        file_starts: Start offset of each file in the concatenated text.
        is_break: Mask of the separator tokens, which no span may include.

    Args:
        file_counts: The sums of ``marks`` over the whole file, for use when the text is only one chunk of it.
    """

    def __init__(
        self,
        texts: Sequence[str],
        paths: Sequence[str | None],
        file_counts: np.ndarray | None = None,
    ) -> None:
        self._file_counts = file_counts
        joined = _FILE_SEPARATOR.join([_FILE_SEPARATOR * 2, *texts, _FILE_SEPARATOR])
        self.file_starts = segment_offsets(
            np.array([len(text) + len(_FILE_SEPARATOR) for text in texts])
        ) + 3 * len(_FILE_SEPARATOR)
        self._file_types = np.array([_detect_file_type(path) for path in paths])
        self._chars = _build_ascii_folding_table().take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        self._flags = _CHAR_FLAGS.take(self._chars)

        self._continues = (self._flags[1:] != 0) & (self._flags[:-1] != 0)
        is_non_space = self._chars != _SPACE
        self.starts = (
            np.flatnonzero(is_non_space[1:] & ~self._continues)[
                2 * len(_FILE_SEPARATOR) - 1 : -1
            ]
            + 1
        )
        self.ends = (
            np.flatnonzero(is_non_space[:-1] & ~self._continues)[
                2 * len(_FILE_SEPARATOR) :
            ]
            + 1
        )
        self.is_break = self._chars[self.starts] == 0

    def endings(self) -> np.ndarray:
        """Return each token's lowercased suffix, packed into an integer."""
        lowercased = self._chars | (self._flags & _UPPER) << 4
        last_eight_bytes = np.ndarray(
            len(lowercased) - 7, "<u8", lowercased, strides=(1,)
        )[self.ends - 8]
        return last_eight_bytes >> (
            64 - 8 * np.minimum(self.ends - self.starts, _SUFFIX_LENGTH)
        ).astype(np.uint64)

    def marks(self) -> np.ndarray:
        """Return the three token masks summed for file-level features: non-separator, syntax and random-looking."""
        return np.stack(
            [~self.is_break, _IS_SYNTAX[self._chars[self.starts]], self._switches > 3]
        )

    def features(self, suffix_vocab: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per feature template, each token's index into a table of ``feature_count(suffix_vocab)`` weights."""
        offset = 0
        for values, cardinality in self._templates(suffix_vocab):
            yield values + offset
            offset += int(cardinality)

    def feature_count(self, suffix_vocab: np.ndarray) -> int:
        return int(sum(cardinality for _, cardinality in self._templates(suffix_vocab)))

    @cached_property
    def _switches(self) -> np.ndarray:
        """Number of transitions between lowercase, uppercase and digits in each token.

        Random strings have far more transitions than words do.
        """
        char_class = self._flags & (_LOWER | _UPPER | _DIGIT)
        return np.add.reduceat(
            self._continues & (char_class[1:] != char_class[:-1]),
            self.starts,
            dtype=np.int32,
        )

    def _templates(self, suffix_vocab: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield each feature template's per-token values and its cardinality."""
        word_ids = pc.index_in(
            pa.array(self.endings()), pa.array(suffix_vocab)
        ).fill_null(len(suffix_vocab))
        word_ids = word_ids.to_numpy().astype(np.intp)
        for offset in WORD_OFFSETS:
            yield np.roll(word_ids, -offset), len(suffix_vocab) + 1

        first_char = self._chars[self.starts]
        flags = np.bitwise_or.reduceat(self._flags, self.starts)
        length_bucket = _LENGTH_BUCKETS.take(self.ends - self.starts, mode="clip")
        shape = length_bucket * (2 * _FOREIGN) + flags
        for offset in SHAPE_OFFSETS:
            yield np.roll(shape, -offset), _LENGTHS * 2 * _FOREIGN

        switch_counts = self._switches
        yield _SWITCH_COUNT_BUCKETS.take(
            switch_counts, mode="clip"
        ) * _LENGTHS + length_bucket, _SWITCHES * _LENGTHS

        # A value is a run of tokens separated only by connector symbols, such as Base64 or "prefix_random".
        adjoins_previous = self.starts == np.roll(self.ends, 1)
        in_value = (flags != 0) | _IS_VALUE_CONNECTOR[first_char]
        is_value_start = ~(adjoins_previous & in_value & np.roll(in_value, 1))
        is_value_end = np.roll(is_value_start, -1)
        value_ids = np.cumsum(is_value_start) - 1
        value_starts = np.flatnonzero(is_value_start)
        value_length_bucket = _LENGTH_BUCKETS.take(
            self.ends[is_value_end] - self.starts[value_starts], mode="clip"
        )
        value_shape = (
            _SWITCH_COUNT_BUCKETS.take(
                np.add.reduceat(switch_counts, value_starts), mode="clip"
            )
            * _LENGTHS
            + value_length_bucket
        )
        yield value_shape[value_ids] * 2 + is_value_start, 2 * _SWITCHES * _LENGTHS
        masks = (
            is_value_start,
            is_value_end,
            adjoins_previous,
            np.roll(adjoins_previous, -1),
            flags != 0,
        )
        yield sum(mask.view(np.uint8) << bit for bit, mask in enumerate(masks)).astype(
            np.intp
        ), 2 ** len(masks)

        file_first_tokens = np.searchsorted(
            self.starts, self.file_starts - len(_FILE_SEPARATOR)
        )
        tokens_per_file = np.diff(file_first_tokens, append=len(self.starts))
        if (counts := self._file_counts) is None:
            counts = np.add.reduceat(
                self.marks(), file_first_tokens, axis=1, dtype=np.int64
            )
        for mask_counts in counts[1:]:
            density_bucket = np.digitize(
                mask_counts / np.maximum(counts[0], 1), _DENSITY_EDGES
            )
            num_buckets = len(_DENSITY_EDGES) + 1
            yield np.repeat(
                self._file_types * num_buckets + density_bucket, tokens_per_file
            ), (len(FILE_TYPES) + 1) * num_buckets


def tokenize_in_chunks(
    text: str, path: str | None, chunk_size: int, file_counts: np.ndarray | None = None
) -> Iterator[tuple[Tokens, slice, int]]:
    """Tokenize a long file in chunks of about ``chunk_size`` characters.

    Yields the tokens including surrounding context, the slice that selects the chunk's own tokens, and the offset that
    converts token positions to file positions. Chunks end on value boundaries and include their context tokens, so the
    features match those computed over the whole file.
    """
    start = context_start = 0
    while start < len(text):
        boundary = _VALUE_BOUNDARY_PATTERN.search(text, start + chunk_size)
        end, context_end = boundary.span() if boundary else (len(text), len(text))
        tokens = Tokens([text[context_start:context_end]], [path], file_counts)
        offset = context_start - int(tokens.file_starts[0])
        start_token, end_token = np.searchsorted(
            tokens.starts, [start - offset, end - offset]
        )
        yield tokens, slice(start_token, end_token), offset
        start = end
        context_start = max(
            int(tokens.starts[max(end_token + min(WORD_OFFSETS), 0)]) + offset,
            context_start,
        )


def _detect_file_type(path: str | None) -> int:
    extension = PurePosixPath(path).name.rpartition(".")[2].lower() if path else None
    return next(
        (
            index
            for index, extensions in enumerate(FILE_TYPES, 1)
            if extension in extensions
        ),
        0,
    )


@cache
def _build_ascii_folding_table() -> np.ndarray:
    """Map each code point to a byte: whitespace to a space, other ASCII to itself, the rest to a letter or symbol."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table = np.where(
        code_points < 128,
        code_points,
        np.where(
            np.strings.isalnum(code_points.view("U1")), _OTHER_LETTER, _OTHER_SYMBOL
        ),
    )
    return np.where(np.strings.isspace(code_points.view("U1")), _SPACE, table).astype(
        np.uint8
    )
