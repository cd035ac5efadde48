"""A sharded count-min sketch that scales with its input and is never materialized in one place.

The upper half of a 64-bit hash selects a shard, and the lower half, the *key*, selects one counter in each of that
shard's rows. An input partition touches only a small fraction of the counters, so its sketch is shuffled in sparse form:
one *slice* per shard, listing its keys. Each shard merges the slices from all partitions and reports to each partition
which of its items may be duplicates. Counters saturate at two and never underestimate the true count below that cap.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Four rows with eight counters per key give a false positive rate of about 1 in 2,000 unique items.
COUNTERS_PER_KEY = 8
_ROW_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)


class SketchSlice(NamedTuple):
    """One partition's keys for one shard: unique keys (``once``), their ``positions``, and duplicate keys (``often``)."""

    once: bytes
    positions: bytes
    often: bytes


def sketch_partition(
    hashes: np.ndarray, positions: np.ndarray, shards: int
) -> tuple[dict[int, SketchSlice], np.ndarray]:
    """Return a partition's slices by shard, and the ascending ``positions`` of the items duplicated within it.

    Local duplicates need no estimate and are listed only once each, so a hot key does not skew its shard.
    """
    order = np.argsort(hashes)
    equals_previous = hashes[order[1:]] == hashes[order[:-1]]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[1:][equals_previous]] = is_duplicate[
        order[:-1][equals_previous]
    ] = True

    unique_hashes = hashes[~is_duplicate]
    unique_positions = positions[~is_duplicate]
    duplicate_hashes = np.unique(hashes[is_duplicate])
    unique_by_shard = _group_indices_by_shard(unique_hashes, shards)
    duplicates_by_shard = _group_indices_by_shard(duplicate_hashes, shards)
    empty = np.zeros(0, np.intp)
    slices = {}
    for shard in unique_by_shard.keys() | duplicates_by_shard.keys():
        indices = unique_by_shard.get(shard, empty)
        shard_duplicates = duplicate_hashes[duplicates_by_shard.get(shard, empty)]
        slices[shard] = SketchSlice(
            _serialize_keys(unique_hashes[indices]),
            pack(unique_positions[indices]),
            _serialize_keys(shard_duplicates),
        )
    return slices, positions[is_duplicate]


def find_repeated_positions(slices: Sequence[SketchSlice]) -> list[np.ndarray]:
    """Merge one shard's slices and return, per slice, the positions of items with an estimated count of two or more."""
    width = (
        COUNTERS_PER_KEY * sum(len(part.once) + len(part.often) for part in slices) // 4
        + 1
    )
    counters = np.zeros(len(_ROW_MULTIPLIERS) * width, np.uint8)

    def get_counter_indices(keys: bytes) -> np.ndarray:
        row_hashes = np.frombuffer(keys, "<u4") * _ROW_MULTIPLIERS
        return (row_hashes.astype(np.int64) * width >> 32) + np.arange(
            0, len(counters), width
        )[:, None]

    for part in slices:
        indices = get_counter_indices(part.once)
        counters[indices] = np.minimum(counters[indices] + 1, 2)
        counters[get_counter_indices(part.often)] = 2
    return [
        unpack_positions(part.positions)[
            counters[get_counter_indices(part.once)].min(axis=0) > 1
        ]
        for part in slices
    ]


def pack(positions: np.ndarray) -> bytes:
    """Delta-encode ascending positions into byte planes, which shuffle compression reduces to about one byte each."""
    return (
        np.diff(positions, prepend=0)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )


def unpack_positions(packed: bytes) -> np.ndarray:
    return np.cumsum(
        np.frombuffer(
            np.frombuffer(packed, np.uint8).reshape(4, -1).T.tobytes(), "<u4"
        ),
        dtype=np.int64,
    )


def _serialize_keys(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u4").tobytes()


def _group_indices_by_shard(hashes: np.ndarray, shards: int) -> dict[int, np.ndarray]:
    """Map each shard to the ascending indices of its hashes."""
    shard_ids = ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    group_starts = np.flatnonzero(
        np.diff(shard_ids[order].astype(np.int64), prepend=-1)
    )
    return dict(
        zip(shard_ids[order[group_starts]].tolist(), np.split(order, group_starts[1:]))
    )
