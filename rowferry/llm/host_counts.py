"""Aggregate per-shard hash counts across all shards of a host.

A host's hashes are range-partitioned into lanes. Each shard sends one packed row to every lane it has hashes in,
and receives their totals across all shards. No task therefore holds more than one lane of a host.
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowferry.llm.tasks import Columns, map_groups

PARTIAL_COUNTS_SCHEMA = "host string, lane bigint, shard string, tally binary"
EMPTY_PARTIAL_COUNTS = dict.fromkeys(["host", "lane", "shard", "tally"], ())
HASH_BITS = 64


def tally(
    shard: pa.Table,
    hashes: np.ndarray,
    counts: np.ndarray,
    mask: np.ndarray,
    bits: int = HASH_BITS,
) -> Columns:
    """Encode a shard's ``counts`` for the sorted ``hashes`` selected by ``mask``, as one row per non-empty lane.

    ``shard`` must have the columns ``host``, ``shard`` and ``lanes`` (the host's lane count, at least two).
    Hashes are truncated to their leading ``bits``, so fewer bits save space and collisions can only overcount.
    """
    indices = np.flatnonzero(mask)
    keys = hashes[indices] >> HASH_BITS - bits
    lane_width = (2**bits - 1) // shard["lanes"][0].as_py() + 1
    lanes, starts = np.unique(keys // lane_width, return_index=True)
    parts = np.split(
        np.stack([keys, indices, counts[indices]], dtype=np.uint64, casting="unsafe"),
        starts,
        axis=1,
    )[1:]
    shard_columns = {
        name: pa.repeat(shard[name][0], len(lanes)) for name in ("host", "shard")
    }
    return shard_columns | {
        "lane": lanes.astype(np.int64),
        "tally": [_delta_encode(part) for part in parts],
    }


def aggregate_host_counts(partial_counts: DataFrame, least: int) -> DataFrame:
    """Return each input row's ``shard`` and an ``answer`` that encodes its host totals of ``least`` or more."""
    return map_groups(
        partial_counts,
        ["host", "lane"],
        partial(_aggregate_lane, least=least),
        "shard string, answer binary",
    )


def decode_host_counts(encoded_totals: pa.Table, num_hashes: int) -> np.ndarray:
    """Return the host total for each of a shard's hashes, or 0 where ``encoded_totals`` has no entry."""
    totals = np.zeros(num_hashes, np.int64)
    for payload in encoded_totals["answer"].to_pylist():
        indices, lane_totals = _delta_decode(payload, 2)
        totals[indices] = lane_totals
    return totals


def _aggregate_lane(lane: pa.Table, least: int) -> Columns:
    parts = [_delta_decode(payload, 3) for payload in lane["tally"].to_pylist()]
    keys, indices, counts = np.concatenate(parts, axis=1)
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(unique_keys), np.uint64)
    np.add.at(totals, key_indices, counts)
    ends = np.cumsum([part.shape[1] for part in parts])
    shard_results = np.split(
        np.stack([indices, totals[key_indices]]), ends[:-1], axis=1
    )
    return {
        "shard": lane["shard"],
        "answer": [
            _delta_encode(result[:, result[1] >= least]) for result in shard_results
        ],
    }


def _delta_encode(rows: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress the rows. Deltas are small, so their high bytes compress well."""
    deltas = np.ascontiguousarray(np.diff(rows, prepend=np.uint64(0)), "<u8")
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return (
        compressor.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes())
        + compressor.flush()
    )


def _delta_decode(payload: bytes, num_rows: int) -> np.ndarray:
    deltas = (
        np.frombuffer(zlib.decompress(payload), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
    )
    return deltas.reshape(num_rows, -1).cumsum(axis=1)
