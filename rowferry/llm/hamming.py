"""Link all 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, summing to ``distance - m + 1``. Any two
fingerprints within ``distance`` are then within the threshold on at least one partition (Qin et al., "GPH:
Similarity Search in Hamming Space", 2018). This holds for any such allocation, so each fingerprint uses its cheapest
one: it skips partitions where its value is common and probes a larger radius where it is rare.
Candidate estimates affect only the cost; no link can be missed.
"""

import math
from collections.abc import Sequence
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import bounded_slices, concat_ranges
from rowferry.llm.components import UnionFind
from rowferry.llm.tasks import Columns, map_slices, map_small_groups, sum_counts
from rowferry.llm.tiles import TILE_COLUMNS, assign_tiles

FINGERPRINT_BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100

# Histograms are exact for fields of up to 16 bits. Wider partitions are split into fields assumed to be independent.
_FIELD_BITS = 16
_PAIR_BATCH_SIZE = 2**19


def link_fingerprints(
    nodes: DataFrame,
    distance: int,
    tile_side: int = 2048,
    partitions: int | None = None,
) -> DataFrame:
    """Return ``high`` to ``low`` edges that transitively connect exactly the ``node`` values within ``distance``.

    ``nodes`` must be distinct and is scanned several times. By default, ``partitions`` is derived from the node
    count: more nodes need wider partitions to keep the buckets small.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    count = nodes.count()
    cooccurrence = sum_counts(
        nodes, _count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    layout = group_correlated_bits(
        cooccurrence, count, partitions or choose_partition_count(count, distance)
    )
    estimator = nodes.sparkSession.sparkContext.broadcast(
        CandidateEstimator(nodes, count, layout, distance)
    )

    entries = map_slices(
        nodes,
        lambda batch: _build_members_and_probes(
            _fingerprints_as_uint64(batch), estimator.value
        ),
        "bucket bigint, node bigint, is_probe boolean",
        slice_bytes=2**15,
    )
    tiles = assign_tiles(entries, tile_side).select(
        F.xxhash64(*TILE_COLUMNS).alias("tile"), "node", "is_probe"
    )
    return map_small_groups(
        tiles,
        "tile",
        lambda table: _verify_candidates(table, distance),
        "high bigint, low bigint",
    )


def choose_partition_count(num_nodes: int, distance: int) -> int:
    """Return the cheapest number of partitions, assuming uniform bits and evenly allocated thresholds."""

    def estimate_cost(partitions: int) -> float:
        allocation = zip(
            _split_evenly(FINGERPRINT_BITS, partitions),
            _split_evenly(distance + 1, partitions),
        )
        return sum(
            _hamming_ball_size(width, units - 1) * (PROBE_COST + num_nodes / 2**width)
            for width, units in allocation
        )

    return min(range(2, max(distance + 2, 3)), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, num_nodes: int, partitions: int
) -> list[list[int]]:
    """Partition the bit positions by correlation. ``cooccurrence`` counts the nodes with each pair of bits set.

    Each partition is built greedily from the most correlated unassigned bit. This confines skew to a few
    partitions, which threshold allocation can then avoid, and keeps the others selective.
    """
    joint_probs = cooccurrence / max(num_nodes, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    is_constant = covariance.diagonal() == 0
    correlation = np.abs(covariance) / np.maximum(std_products, 1e-12) + np.outer(
        is_constant, is_constant
    )

    unassigned = list(range(FINGERPRINT_BITS))
    layout = []
    for width in _split_evenly(FINGERPRINT_BITS, partitions):
        selected = []
        while len(selected) < width:
            scores = correlation[np.ix_(unassigned, selected or unassigned)].sum(axis=1)
            selected.append(unassigned.pop(int(scores.argmax())))
        layout.append(selected)
    return layout


class CandidateEstimator:
    """Estimates a fingerprint's candidate count for each partition and threshold, using fixed-size histograms."""

    def __init__(
        self, nodes: DataFrame, count: int, layout: list[list[int]], distance: int
    ) -> None:
        self.count = count
        self.layout = layout
        self.distance = distance
        fields = [field for bits in layout for field in _fields(bits)]
        num_bins = 2**_FIELD_BITS

        def count_values(batch: pa.RecordBatch) -> np.ndarray:
            return np.concatenate(
                [
                    np.bincount(
                        _extract_bits(_fingerprints_as_uint64(batch), field),
                        minlength=num_bins,
                    )
                    for field in fields
                ]
            )

        histograms = sum_counts(nodes, count_values, num_bins * len(fields)).reshape(
            -1, num_bins
        ) / max(count, 1)
        self._shares = {
            field: _distance_distribution(histogram[: 2 ** len(field)], distance)
            for field, histogram in zip(fields, histograms)
        }

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the probe and verification costs, indexed by partition, threshold (from -1) and fingerprint."""
        costs = np.zeros((len(self.layout), self.distance + 2, len(fingerprints)))
        for bits, cost in zip(self.layout, costs):
            field_distributions = (
                self._shares[field][:, _extract_bits(fingerprints, field)]
                for field in _fields(bits)
            )
            distribution = reduce(_convolve, field_distributions)
            probe_counts = np.array(
                [
                    [_hamming_ball_size(len(bits), threshold)]
                    for threshold in range(self.distance + 1)
                ]
            )
            cost[1:] = PROBE_COST * probe_counts + self.count * distribution.cumsum(
                axis=0
            )
        return costs


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming, indexed by partition and fingerprint.

    A threshold of t uses t + 1 of the ``distance + 1`` units that must be allocated.
    """
    partitions, num_choices, count = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[units::-1] + cost[: units + 1] for units in range(num_choices)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])

    units = np.full((partitions, count), num_choices - 1)
    for partition in range(partitions - 1, 0, -1):
        units[partition] = backpointers[partition - 1][units[0], np.arange(count)]
        units[0] -= units[partition]
    return units - 1


def _build_members_and_probes(
    fingerprints: np.ndarray, estimator: CandidateEstimator
) -> Columns:
    """For each fingerprint, emit one member row per partition and one probe row per bucket within its thresholds."""
    nodes, entries = fingerprints.view(np.int64), []
    allocation = allocate_thresholds(estimator.costs(fingerprints))
    for partition, (bits, thresholds) in enumerate(zip(estimator.layout, allocation)):
        buckets = _extract_bits(fingerprints, bits) | partition << FINGERPRINT_BITS // 2
        entries.append((buckets, nodes, np.zeros(len(nodes), bool)))
        for flipped in range(thresholds.max() + 1):
            should_probe = thresholds >= flipped
            masks = _flip_masks(len(bits), flipped)
            probe_buckets = (buckets[should_probe, None] ^ masks).ravel()
            entries.append(
                (
                    probe_buckets,
                    np.repeat(nodes[should_probe], len(masks)),
                    np.ones(len(probe_buckets), bool),
                )
            )
    return dict(zip(("bucket", "node", "is_probe"), map(np.concatenate, zip(*entries))))


def _verify_candidates(tiles: pa.Table, distance: int) -> Columns:
    """Compare each probe with the members of its tile and return a spanning forest of the matches."""
    tile_ids = tiles["tile"].to_numpy()
    is_probe = tiles["is_probe"].to_numpy()
    nodes, node_indices = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    members = node_indices[~is_probe]
    probes = node_indices[is_probe]
    fingerprints = nodes.view(np.uint64)
    starts = np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe], "left")
    candidate_counts = (
        np.searchsorted(tile_ids[~is_probe], tile_ids[is_probe], "right") - starts
    )

    union_find = UnionFind(len(nodes))
    for chunk in bounded_slices(candidate_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probes[chunk], candidate_counts[chunk])
        right = members[concat_ranges(starts[chunk], candidate_counts[chunk])]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= distance
        )
        union_find.link(left[is_match], right[is_match])
    roots = nodes[union_find.roots]
    return {"high": nodes[nodes != roots], "low": roots[nodes != roots]}


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["node"].to_numpy().view(np.uint64)


def _count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
    bits = (
        _fingerprints_as_uint64(batch)[:, None]
        >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)
        & 1
    ).astype(np.float64)
    return (bits.T @ bits).astype(np.int64).ravel()


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the given bits of each fingerprint into an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    ).astype(np.int64)


def _fields(bits: list[int]) -> list[tuple[int, ...]]:
    return [
        tuple(field.tolist())
        for field in np.array_split(bits, math.ceil(len(bits) / _FIELD_BITS))
    ]


def _distance_distribution(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return the histogram mass at each exact Hamming distance from each value, indexed by distance and value."""
    distribution = np.zeros((distance + 1, len(histogram)), np.float32)
    values = np.arange(len(histogram))
    distribution[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        distribution[1:] += distribution[:-1, values ^ 1 << bit]
    return distribution


def _convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            (left[: total + 1] * right[total::-1]).sum(axis=0)
            for total in range(len(left))
        ]
    )


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [total // num_parts + (i < total % num_parts) for i in range(num_parts)]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, flipped) for flipped in range(radius + 1))


@cache
def _flip_masks(width: int, flipped: int) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(width), flipped)],
        np.int64,
    )
