"""Spelling variant detection: map each word to a much more frequent form at edit distance 1.

Each word is represented as a vector of letter counts. An insertion or deletion changes that vector by a squared
distance of 1 and a substitution by 2, so the Gram matrix of a block of words yields the few candidate pairs that can
be one edit apart. Only those candidates are compared character by character.

Blocking pairs words of one length with words of the same length or one character longer. A single edit leaves either
the first or the second half of the shorter word unchanged, so using each half as a blocking key splits every pair of
lengths into many small blocks without missing a match. Oversized blocks are split into tiles of bounded size. Pairs
are aggregated in the task that finds them and are never shuffled.

Lengths and edits are measured in code points, and words and texts are never truncated. Null or empty texts produce
no words, null words are ignored, and duplicate rows are counted separately. Empty input returns an empty result.
Extra columns are ignored, regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.llm.arrays import bounded_slices, concat_ranges, segment_offsets
from rowferry.llm.corpus import select_id_and_text
from rowferry.llm.tasks import Columns, map_slices, map_small_groups, get_column_type
from rowferry.llm.tiles import TILE_COLUMNS, assign_tiles
from rowferry.operators.salting import salted_join
from rowferry.session import Scratch, stage_as_table

# Matches Latin-1 letters.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# Squared distance between the letter-count vectors of two words that differ by one substitution.
_MAX_LETTER_COUNT_DISTANCE = 2
# Larger alphabets share columns. Collisions can only reduce distances, so no match is missed.
_LETTER_COLUMNS = 64
# Small blocks are batched into one matrix multiplication, this many words at a time.
_WORDS_PER_MATMUL = 384
_WORD_BATCH_SIZE = 2**14
_LETTER_BATCH_SIZE = 2**19
_CHARS_PER_PART = 2**16


def extract_words(
    docs: DataFrame,
    letter_pattern: str = LETTER_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into one row per word, with the document id and the ``word``.

    A word is a maximal run of the character class ``letter_pattern``, matched after lowercasing A-Z. Long texts are
    first split into chunks at word boundaries, so that no task holds all of a text's words at once.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    schema = f"id {get_column_type(texts, 'id')}, text string"
    # Arrow lowercases bytes in place, which is many times faster than the per-character lookup in Spark's ``translate``.
    lowercased = map_slices(
        texts,
        lambda batch: {"id": batch["id"], "text": pc.ascii_lower(batch["text"])},
        schema,
    )
    chunks = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_CHARS_PER_PART}}}+{letter_pattern}*+"), 0
    )
    is_long = F.octet_length("text") > _CHARS_PER_PART
    parts = lowercased.select(
        "id",
        F.explode(F.when(is_long, chunks).otherwise(F.array("text"))).alias("part"),
    )
    return parts.select(
        "id", F.explode(F.regexp_extract_all("part", F.lit(f"{letter_pattern}+"), 0))
    ).toDF(id_column, "word")


def group_variants(
    words: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    word_column: str = "word",
    tile_side: int = 1024,
) -> DataFrame:
    """Return one row per distinct word with at least ``min_length`` characters and ``min_count`` rows in ``words``.

    The output columns are ``word``, ``form``, ``root``, ``n`` (word count), ``n_near`` (number of neighbours at edit
    distance 1) and ``form_n`` (count of the form). ``form`` is the most frequent neighbour, with ties broken by
    code-point order, or null unless that neighbour is at least ``min_ratio`` times as frequent as the word. ``root``
    is the last word in the chain of forms, or the word itself if it has no form.
    """
    if min_ratio <= 1:
        raise ValueError(
            "the ratio must exceed 1, or two words could be each other's form"
        )
    with Scratch(words.sparkSession) as scratch:
        tokens = words.select(F.col(word_column).cast("string").alias("word"))
        word_counts = (
            tokens.where(F.length("word") >= max(min_length, 1))
            .groupBy("word")
            .agg(F.count("*").alias("n"))
        )
        vocabulary = stage_as_table(word_counts.where(F.col("n") >= min_count))

        with_neighbours = vocabulary.join(
            find_similar_words(vocabulary, tile_side), "word", "left"
        ).fillna({"n_near": 0})
        meets_ratio = F.col("best_n") >= min_ratio * F.col("n")
        form_columns = alias_columns(
            form=F.when(meets_ratio, F.col("best")),
            form_n=F.when(meets_ratio, F.col("best_n")),
        )
        with_forms = stage_as_table(
            with_neighbours.select("word", "n", "n_near", *form_columns)
        )

        with_roots = with_forms.join(
            _resolve_roots(with_forms), "word", "left"
        ).withColumn("root", F.coalesce("root", "word"))
        return scratch.keep(
            with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )


def find_similar_words(vocabulary: DataFrame, tile_side: int = 1024) -> DataFrame:
    """Return one row per ``word`` that has neighbours at edit distance 1.

    ``n_near`` is the number of neighbours, ``best`` the most frequent one and ``best_n`` its count. ``vocabulary``
    must have one row per non-empty ``word`` with its count ``n``, and is scanned twice.
    """
    length = F.length("word")
    roles = [(length, False), (length, True), (length - 1, True)]
    block_entries = [
        _place(shorter, by_end, is_probe)
        for shorter, is_probe in roles
        for by_end in (False, True)
    ]
    entries = vocabulary.select(
        F.col("word").alias("node"), "n", F.inline(F.array(*block_entries))
    ).where("shorter > 0")
    tiles = assign_tiles(entries, tile_side).select(
        F.xxhash64(*TILE_COLUMNS).alias("tile"), "node", "n", "by_end", "is_probe"
    )

    tile_stats = map_small_groups(
        tiles,
        "tile",
        _aggregate_neighbours,
        "word string, n_near bigint, best string, best_n bigint",
    )
    best = F.min(F.struct(-F.col("best_n"), "best"))["best"]
    return tile_stats.groupBy("word").agg(
        *alias_columns(n_near=F.sum("n_near"), best=best, best_n=F.max("best_n"))
    )


def _place(shorter: Column, by_end: bool, is_probe: bool) -> Column:
    """Build a word's entry for the block whose members have length ``shorter`` and share its prefix or suffix half."""
    prefix_length = F.shiftright(shorter, 1)
    half = (
        F.right("word", shorter - prefix_length)
        if by_end
        else F.left("word", prefix_length)
    )
    bucket = F.xxhash64(shorter, F.lit(by_end), half)
    return F.struct(
        *alias_columns(
            bucket=bucket,
            shorter=shorter,
            by_end=F.lit(by_end),
            is_probe=F.lit(is_probe),
        )
    )


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form by pointer jumping, doubling the hops on every iteration."""
    edges = with_forms.where(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hops = salted_join(
            edges, edges.toDF("root", "further"), ["root"], "left", spread_by="word"
        )
        next_hops = stage_as_table(next_hops)
        edges = next_hops.select("word", F.coalesce("further", "root").alias("root"))
        if next_hops.where(F.isnotnull("further")).isEmpty():
            return edges


@dataclass(frozen=True)
class _Spellings:
    """A batch of words stored as a flat array of code points, with per-word offsets and lengths."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.ChunkedArray) -> "_Spellings":
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        return cls(
            np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.int32),
            segment_offsets(lengths),
            lengths,
        )

    def letter_counts(self) -> np.ndarray:
        """Return one letter-count vector per word. float64 keeps products exact even for millions of letters."""
        ranks = np.cumsum(np.bincount(self.codes) > 0) - 1
        num_words = len(self.lengths)
        width = min(int(ranks[-1]) + 1, _LETTER_COLUMNS)
        flat_indices = (
            np.repeat(np.arange(num_words) * width, self.lengths)
            + ranks[self.codes] % width
        )
        return (
            np.bincount(flat_indices, minlength=num_words * width)
            .reshape(num_words, width)
            .astype(np.float64)
        )

    def shared_ends(
        self, short: np.ndarray, long: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the common prefix length and common suffix length of each pair of words."""
        sizes = self.lengths[short]
        offsets = concat_ranges(np.zeros_like(sizes), sizes)
        pair_starts = segment_offsets(sizes)
        short_idx, long_idx = (
            np.repeat(self.starts[side], sizes) + offsets for side in (short, long)
        )
        size = np.repeat(sizes, sizes)
        length_diff = np.repeat(self.lengths[long] - sizes, sizes)
        prefix_bounds = np.where(
            self.codes[short_idx] == self.codes[long_idx], size, offsets
        )
        suffix_bounds = np.where(
            self.codes[short_idx] == self.codes[long_idx + length_diff],
            size,
            size - 1 - offsets,
        )
        return np.minimum.reduceat(prefix_bounds, pair_starts), np.minimum.reduceat(
            suffix_bounds, pair_starts
        )


def _aggregate_neighbours(entries: pa.Table) -> Columns:
    """Return the neighbour count and most frequent neighbour of each entry that has any. Requires complete tiles."""
    tile_sizes = np.unique(entries["tile"].to_numpy(), return_counts=True)[1]
    tile_starts = segment_offsets(tile_sizes)
    edges = [np.empty((2, 0), np.int64)]
    for tile_slice in bounded_slices(tile_sizes, _WORD_BATCH_SIZE):
        offset, sizes = tile_starts[tile_slice.start], tile_sizes[tile_slice]
        edges += [
            offset + pairs
            for pairs in _find_similar_pairs(entries.slice(offset, sizes.sum()), sizes)
        ]
    words, neighbours = np.concatenate(edges, axis=1)

    order = pc.sort_indices(
        entries.take(neighbours), [("n", "descending"), ("node", "ascending")]
    ).to_numpy()
    matched_words, first_indices, counts = np.unique(
        words[order], return_index=True, return_counts=True
    )
    best = entries.take(neighbours[order][first_indices])
    columns = {
        "word": entries["node"].take(matched_words),
        "best": best["node"],
        "best_n": best["n"],
    }
    return {"n_near": counts} | {
        name: column.combine_chunks() for name, column in columns.items()
    }


def _find_similar_pairs(
    entries: pa.Table, tile_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays of (word, neighbour) row indices. Each ordered pair occurs exactly once across all tiles."""
    spellings = _Spellings.of(entries["node"])
    by_end = entries["by_end"].to_numpy()
    candidates = _find_candidate_pairs(
        spellings.letter_counts(), entries["is_probe"].to_numpy(), tile_sizes
    )
    for members, probes in candidates:
        for chunk in bounded_slices(spellings.lengths[members], _LETTER_BATCH_SIZE):
            short, long = members[chunk], probes[chunk]
            prefix_length, suffix_length = spellings.shared_ends(short, long)
            size = spellings.lengths[short]
            is_longer = spellings.lengths[long] > size
            is_match = np.where(
                is_longer,
                prefix_length + suffix_length >= size,
                prefix_length + suffix_length == size - 1,
            )
            # Deduplicate: a pair that shares both halves is counted only in the prefix block.
            is_match &= by_end[short] == (prefix_length < size // 2)
            yield np.stack([long[is_match], short[is_match]])
            # Equal-length words are both probes, so only pairs of different lengths need the reverse pair added.
            yield np.stack([short[is_match & is_longer], long[is_match & is_longer]])


def _find_candidate_pairs(
    letter_counts: np.ndarray, is_probe: np.ndarray, tile_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield 2 x N batches of (member, probe) row indices that share a tile and have letter counts within one edit."""
    squared_norms = np.einsum("ij,ij->i", letter_counts, letter_counts)
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    tile_starts = segment_offsets(tile_sizes)
    buffer = []
    num_buffered = 0
    for tile_slice in bounded_slices(tile_sizes, _WORDS_PER_MATMUL):
        rows = tile_starts[tile_slice.start] + np.arange(tile_sizes[tile_slice].sum())
        members = rows[~is_probe[rows]]
        probes = rows[is_probe[rows]]
        distances = (
            squared_norms[members, None]
            + squared_norms[probes]
            - 2 * letter_counts[members] @ letter_counts[probes].T
        )
        left, right = np.nonzero(distances <= _MAX_LETTER_COUNT_DISTANCE)
        pairs = np.stack([members[left], probes[right]])
        buffer.append(pairs[:, tile_ids[pairs[0]] == tile_ids[pairs[1]]])
        num_buffered += len(left)
        if num_buffered >= _WORD_BATCH_SIZE or tile_slice.stop == len(tile_sizes):
            yield np.concatenate(buffer, axis=1)
            buffer, num_buffered = [], 0
