"""Exact substring deduplication: remove every passage that occurs more than once in the corpus.

A word is removed if it falls in a window of consecutive words that also occurs elsewhere, in the same document or
another. Duplicates are detected against the original input, so every occurrence is removed, including the first.

Documents are shuffled once, into blocks of bounded size in which each word has a position, and read three times.
Each block and each sketch shard is processed by its own task, so task size does not grow with the corpus.

1. Each block builds a sketch of its window hashes. The merged count-min sketch can only overestimate, so the
   *candidates* it flags include every duplicate window.
2. Candidates are verified by grouping on their actual words. To avoid shuffling one copy of the text per word in a
   window, they are shuffled as runs of overlapping windows that share an *anchor* (a minimizer): the short phrase
   with the smallest hash in the window. Equal windows have equal anchors, so each group is complete within one task.
   Phrases that are common in a sample have the lowest priority as anchors, and a window that contains only common
   phrases falls back to a phrase of half its length. This prevents skew from many distinct windows sharing an anchor.
3. False positives are discarded, and the words covered by the remaining candidates are removed. The occurrences of a
   duplicate window are never joined against, so their number does not matter.

Null or blank texts have no words, and texts shorter than a window keep all their words. Texts are never truncated.
Each input row is treated as a separate document and produces one output row, even if its id is null or it duplicates
another row. Empty input returns an empty result. Extra columns are ignored, regardless of their names.
"""

import math
from collections import Counter
from functools import cached_property, partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.llm.arrays import (
    window_coverage_mask,
    concat_ranges,
    segment_offsets,
    segment_sums,
)
from rowferry.llm.corpus import select_id_and_text
from rowferry.llm.count_min import (
    SketchSlice,
    find_repeated_positions,
    pack,
    sketch_partition,
    unpack_positions,
)
from rowferry.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    get_column_type,
    to_utf8_bytes,
)
from rowferry.operators.frames import union_by_name

_ANCHOR_WORDS = 5
_MAX_COMMON_PHRASES = 2**15
# Longer runs are split, so a word repeated a million times produces many identical runs instead of one huge run.
_MAX_RUN_WINDOWS = 64
# Added to each document's text size, so that empty documents also count towards the block size.
_ROW_OVERHEAD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    block_bytes: int = 8 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by single spaces.

    ``block_bytes`` controls memory usage: a task needs about twenty times this value. It does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_id_and_text(docs, id_column, text_column)
    (total_bytes,) = texts.agg(
        F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)
    ).first()
    num_blocks = max(math.ceil((total_bytes or 0) / block_bytes), 1)

    def repartition_by_id(rows: DataFrame, partition_column: str) -> DataFrame:
        return rows.repartitionById(num_blocks, partition_column)

    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), F.lit(num_blocks)).cast("int")
    )
    first_block = blocks.where("block = 0")
    blocks = repartition_by_id(blocks, "block")

    # The sketch has as many shards as there are blocks, so each shard counts about one block's worth of windows.
    schema = "shard int, block int, once binary, positions binary, often binary, repeated binary"
    slices = map_groups(
        blocks,
        ["block"],
        partial(_sketch_block, window=window, shards=num_blocks),
        schema,
    )
    candidates = map_groups(
        repartition_by_id(slices, "shard"),
        ["shard"],
        _merge_sketches,
        "block int, suspected binary",
    )
    candidates = repartition_by_id(candidates, "block")

    sampled_phrases = map_groups(
        first_block,
        ["block"],
        partial(_find_common_phrases, window=window),
        "phrase bigint",
    )
    common_phrases = np.sort(sampled_phrases.toArrow()["phrase"].to_numpy())
    schema = "anchor bigint, run string, times bigint, address bigint"
    runs = map_cogroups(
        blocks,
        candidates,
        "block",
        partial(_find_candidate_runs, window=window, common=common_phrases),
        schema,
    )

    verdicts = repartition_by_id(
        union_by_name(
            [
                candidates,
                _find_unique_windows(runs.repartition(num_blocks, "anchor"), window),
            ]
        ),
        "block",
    )
    schema = f"id {get_column_type(texts, 'id')}, n_words bigint, n_removed bigint, text string"
    deduplicated = map_cogroups(
        blocks,
        verdicts,
        "block",
        partial(_remove_duplicate_windows, window=window),
        schema,
    )
    return deduplicated.withColumnRenamed("id", id_column)


def _find_unique_windows(runs: DataFrame, window: int) -> DataFrame:
    """Return the ``block`` and position (``cleared``) of candidates that occur once, given runs partitioned by anchor."""
    aggregations = alias_columns(times=F.sum("times"), address=F.min("address"))
    distinct_runs = runs.groupBy("anchor", "run").agg(*aggregations)
    distinct_runs = distinct_runs.withColumn("words", F.split("run", " "))
    windows = distinct_runs.withColumn(
        "skip", F.explode(F.sequence(F.lit(0), F.size("words") - window))
    )
    window_text = F.array_join(F.slice("words", F.col("skip") + 1, window), " ")
    windows = windows.select(
        "anchor",
        "times",
        *alias_columns(words=window_text, address=F.col("address") + F.col("skip")),
    )
    unique_windows = (
        windows.groupBy("anchor", "words").agg(*aggregations).where("times = 1")
    )
    block = F.shiftright("address", 32).cast("int")
    position = F.col("address").bitwiseAND(2**32 - 1)
    return unique_windows.select(*alias_columns(block=block, cleared=position))


class _Block:
    """A block's documents in deterministic order, so that word positions are stable across passes and task retries."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.texts = to_utf8_bytes(self.rows["text"])

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.array([len(text.split()) for text in self.texts])

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and position of every n-gram of ``length`` words that lies within a single document."""
        word_hashes = [_hash_words(text.split()) for text in self.texts]
        counts = np.array([len(hashes) for hashes in word_hashes])
        positions = concat_ranges(
            segment_offsets(counts), np.maximum(counts - length + 1, 0)
        )
        return (
            _sliding_reduce(_combine_hashes, np.concatenate(word_hashes), length)[
                positions
            ],
            positions,
        )

    def marked(self, packed_positions: pa.ChunkedArray) -> np.ndarray:
        mask = np.zeros(self.word_counts.sum(), bool)
        for positions in packed_positions.drop_null().to_pylist():
            mask[unpack_positions(positions)] = True
        return mask

    def by_document(self, values: np.ndarray) -> list[np.ndarray]:
        return np.split(values, segment_offsets(self.word_counts)[1:])


def _sketch_block(rows: pa.Table, window: int, shards: int) -> Columns:
    block = _Block(rows)
    slices, repeated = sketch_partition(*block.phrases(window), shards)
    # Windows that repeat within the block are already candidates. Attach them to one of the block's slices.
    slices.setdefault(block.number, SketchSlice(b"", b"", b""))
    return {
        "shard": list(slices),
        "block": [block.number] * len(slices),
        **dict(zip(SketchSlice._fields, zip(*slices.values()))),
        "repeated": [
            pack(repeated) if shard == block.number else None for shard in slices
        ],
    }


def _merge_sketches(shard: pa.Table) -> Columns:
    slices = [
        SketchSlice(*fields)
        for fields in zip(*(shard[name].to_pylist() for name in SketchSlice._fields))
    ]
    candidates = [
        *map(pack, find_repeated_positions(slices)),
        *shard["repeated"].to_pylist(),
    ]
    return {
        "block": list(compress(2 * shard["block"].to_pylist(), candidates)),
        "suspected": list(filter(None, candidates)),
    }


def _find_common_phrases(rows: pa.Table, window: int) -> Columns:
    hashes, _ = _Block(rows).phrases(min(window, _ANCHOR_WORDS))
    phrases, counts = np.unique(hashes.view(np.int64), return_counts=True)
    return {
        "phrase": phrases[
            np.argsort(-counts, kind="stable")[
                : min(_MAX_COMMON_PHRASES, (counts > 2).sum())
            ]
        ]
    }


def _find_candidate_runs(
    rows: pa.Table, suspects: pa.Table, window: int, common: np.ndarray
) -> Columns:
    """Return the block's distinct candidate runs, each with its count (``times``) and one occurrence's ``address``."""
    block = _Block(rows)
    is_candidate = block.marked(suspects["suspected"])
    is_covered = window_coverage_mask(is_candidate, window)
    texts_with_masks = zip(block.texts, block.by_document(is_covered))
    words = list(
        chain.from_iterable(
            compress(text.split(), mask.tolist())
            for text, mask in texts_with_masks
            if mask.any()
        )
    )
    positions = np.flatnonzero(is_candidate)
    offsets = np.flatnonzero(is_candidate[is_covered])

    phrase_length = min(window, _ANCHOR_WORDS)
    word_hashes = _hash_words(words)
    phrase_hashes = _sliding_reduce(_combine_hashes, word_hashes, phrase_length)
    priorities = (phrase_hashes >> 2).view(np.int64) | np.isin(
        phrase_hashes.view(np.int64), common
    ).astype(np.int64) << 62
    anchors = _sliding_reduce(np.minimum, priorities, window - phrase_length + 1)[
        offsets
    ]
    if (skewed_indices := np.flatnonzero(anchors >> 62)).size:
        fallback_length = max(window // 2, phrase_length)
        fallback_hashes = (
            _sliding_reduce(_combine_hashes, word_hashes, fallback_length) >> 1
        ).view(np.int64)
        anchors[skewed_indices] = _sliding_reduce(
            np.minimum, fallback_hashes, window - fallback_length + 1
        )[offsets[skewed_indices]]

    boundaries = np.flatnonzero(
        (np.diff(positions, prepend=-2) != 1) | (np.diff(anchors, prepend=-1) != 0)
    )
    index_in_run = concat_ranges(
        np.zeros_like(boundaries), np.diff(boundaries, append=len(positions))
    )
    run_starts = np.flatnonzero(index_in_run % _MAX_RUN_WINDOWS == 0)
    end_offsets = (
        offsets[run_starts] + np.diff(run_starts, append=len(positions)) + window - 1
    )
    runs = [
        b" ".join(words[start:end])
        for start, end in zip(offsets[run_starts].tolist(), end_offsets.tolist())
    ]

    run_counts = Counter(runs)
    distinct_starts = np.fromiter(
        dict(zip(runs, run_starts.tolist())).values(), np.intp
    )
    address = block.number << 32 | positions[distinct_starts]
    return {
        "anchor": anchors[distinct_starts],
        "run": list(run_counts),
        "times": list(run_counts.values()),
        "address": address,
    }


def _remove_duplicate_windows(
    rows: pa.Table, verdicts: pa.Table, window: int
) -> Columns:
    block = _Block(rows)
    is_duplicate = block.marked(verdicts["suspected"])
    is_duplicate[verdicts["cleared"].drop_null().to_numpy()] = False
    is_removed = window_coverage_mask(is_duplicate, window)
    n_removed = segment_sums(is_removed, block.word_counts)
    cleaned_texts = [
        b" ".join(
            compress(text.split(), mask.tolist()) if removed_count else text.split()
        )
        for text, mask, removed_count in zip(
            block.texts, block.by_document(~is_removed), n_removed
        )
    ]
    return {
        "id": block.rows["id"],
        "n_words": block.word_counts,
        "n_removed": n_removed,
        "text": cleaned_texts,
    }


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ left >> 29) * _HASH_MULTIPLIER + right
    return (mixed ^ mixed >> 32) * _HASH_MULTIPLIER


def _sliding_reduce(combine: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by doubling. The last step may combine overlapping ranges."""
    span = 1
    while span < length:
        step = min(span, length - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
