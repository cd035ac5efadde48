"""Find near-duplicate embeddings by linking vectors whose cosine similarity meets a threshold.

Identical vectors are deduplicated before the search. Each vector is assigned to one bucket in each of several sign-bit
LSH tables, so that similar vectors collide with high probability while most other pairs are never compared.

Only a quantised code of each vector's residual from the mean is shuffled to the buckets. A pair is pruned if the upper
confidence bound of its estimated similarity is below the threshold. Full vectors are fetched only for the remaining
pairs, and their cosine is computed in double precision, so no pair below the threshold is ever linked. A pair is
counted only in the first table where it collides. Large buckets are split into tiles, and each tile emits one row per
vector rather than one per pair.

Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
different dimensions. Every input row is treated as a separate vector and produces one output row, including duplicate
rows and rows with a null id; non-null ids always take precedence over null ones. Empty input produces an empty result,
and extra columns of any name are ignored.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, zero_if_null
from rowferry.llm import binary_codes
from rowferry.llm.components import UnionFind, min_value_per_component
from rowferry.llm.corpus import deterministic_uniform
from rowferry.llm.sign_tables import SignTables
from rowferry.llm.tasks import Columns, map_groups, map_small_groups, stream_slices
from rowferry.llm.tiles import assign_triangular_tiles
from rowferry.operators.joins import attach
from rowferry.operators.salting import broadcast_or_salted_join
from rowferry.session import stage_as_table

# Per vector: LSH keys, residual norm, the residual's sign bits and factor, and its quantisation levels and scale.
_CODE_SCHEMA = "keys binary, radius float, bits binary, factor float, levels binary, low float, step float"
_NUM_SAMPLED_PAIRS = 2**16
# Exceeds the single-precision rounding error of a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SearchConfig:
    """Recall and cost settings. With ``miss=0`` and an infinite ``confidence`` the search is exhaustive.

    Attributes:
        miss: Probability that a pair exactly at the threshold collides in no table. It is lower for more similar pairs.
        confidence: Number of standard deviations by which a pair's estimate must miss the threshold to be pruned.
        max_sample_values: Limit on the total vector elements sampled to estimate the mean and tune the LSH tables.
        tile_side: Number of members, and of probes, that one task compares at a time.
    """

    miss: float = 1e-4
    confidence: float = 5.0
    max_sample_values: int = 2**20
    tile_side: int = 512
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    search: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links`` to other rows, and ``component_id`` (its connected component's minimum id)."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_valid = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "vector").alias(half) for half in ("upper", "lower"))
    )
    rows = vectors.select(
        *alias_columns(id=id_column, vector=vector_column)
    ).withColumn("digest", F.when(is_valid, digest))
    nodes = rows.where(F.isnotnull("digest")).groupBy("digest")
    nodes = nodes.agg(
        *alias_columns(
            vector=F.any_value("vector"), copies=F.count("*"), first=F.min("id")
        )
    )
    nodes = stage_as_table(nodes.withColumn("node", F.monotonically_increasing_id()))

    matches = stage_as_table(_search(nodes, threshold, search))
    edges = matches.where("node != root").select(
        *alias_columns(high="node", low="root")
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = link_counts.join(
        min_value_per_component(nodes, edges, "first"), "node"
    )
    stat_columns = alias_columns(
        n_links=zero_if_null("links") + F.col("copies") - 1,
        least=F.coalesce("least", "first"),
    )
    duplicate_stats = stage_as_table(
        nodes.join(linked_nodes, "node", "left")
        .select("digest", *stat_columns)
        .where("n_links > 0")
    )

    result = broadcast_or_salted_join(
        rows.select("id", "digest"), duplicate_stats, ["digest"], "left"
    )
    output_columns = alias_columns(
        n_links=zero_if_null("n_links"), component_id=F.coalesce("least", "id")
    )
    return result.select(F.col("id").alias(id_column), *output_columns)


def _search(nodes: DataFrame, threshold: float, search: SearchConfig) -> DataFrame:
    """Return, per tile and linked ``node``, its number of row ``links`` and its lowest connected node as ``root``."""
    tiles, tables = build_candidate_tiles(nodes, threshold, search)
    max_distance = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
    prune_pairs = partial(
        _screen,
        key_type=tables.key_type,
        reach=max_distance,
        confidence=search.confidence,
    )
    candidates = map_small_groups(
        tiles,
        "tile",
        prune_pairs,
        "tile bigint, node bigint, is_member boolean, partners binary",
    )
    candidate_vectors = attach(
        candidates, nodes.select("node", "vector", "copies"), "node", "inner"
    )
    verify_pairs = partial(_verify_exact_cosines, threshold=threshold)
    return map_groups(
        candidate_vectors,
        ["tile"],
        verify_pairs,
        "node bigint, links bigint, root bigint",
    )


def build_candidate_tiles(
    nodes: DataFrame, threshold: float, search: SearchConfig
) -> tuple[DataFrame, SignTables]:
    """Return the encoded ``vector`` of each ``node``, once per ``tile`` it is compared in, and the LSH tables."""
    means, tables = _fit_sign_tables(nodes, threshold, search)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for dim, rows, vectors in _group_by_dimension(batch["vector"]):
                node_columns = {
                    "node": batch["node"].take(rows),
                    "length": np.full(len(rows), dim),
                }
                yield node_columns | _encode_vectors(
                    _l2_normalise(vectors), means.get(dim, 0), tables
                )

    codes = stream_slices(
        nodes.select("node", "vector"),
        encode_partition,
        f"node bigint, length int, {_CODE_SCHEMA}",
    )
    entries = stage_as_table(codes).withColumn(
        "table", F.explode(F.sequence(F.lit(0), F.lit(tables.count - 1)))
    )
    lsh_key = F.substring(
        "keys", F.col("table") * tables.key_type.itemsize + 1, tables.key_type.itemsize
    )
    entries = entries.withColumn("bucket", F.xxhash64("length", "table", lsh_key))
    return (
        assign_triangular_tiles(entries, search.tile_side).drop("length", "bucket"),
        tables,
    )


def _fit_sign_tables(
    nodes: DataFrame, threshold: float, search: SearchConfig
) -> tuple[dict[int, np.ndarray], SignTables]:
    """Use a bounded sample to estimate the mean unit vector for each vector length and pick the cheapest LSH tables."""
    num_vectors, num_values = nodes.agg(
        F.count("*"), zero_if_null(F.sum(F.size("vector")))
    ).first()
    with_random = nodes.select(
        "vector", deterministic_uniform(search.seed, "vector").alias("draw")
    )
    sample = (
        with_random.where(F.col("draw") < search.max_sample_values / (num_values + 1))
        .toArrow()
        .sort_by("draw")
    )

    # Pairs with different dimensions keep a cosine of -1 because, like opposite vectors, they never collide.
    means = {}
    cosines = np.full(_NUM_SAMPLED_PAIRS if len(sample) > 1 else 0, -1.0)
    rng = np.random.default_rng(0)
    left = rng.integers(max(len(sample), 1), size=len(cosines))
    right = (left + rng.integers(1, max(len(sample), 2), size=len(cosines))) % max(
        len(sample), 1
    )
    for dim, rows, vectors in _group_by_dimension(sample["vector"].combine_chunks()):
        unit_vectors, pairs = _l2_normalise(vectors), np.flatnonzero(
            np.isin(left, rows) & np.isin(right, rows)
        )
        means[dim] = unit_vectors.mean(axis=0)
        for chunk in np.array_split(
            pairs, len(pairs) * dim // search.max_sample_values + 1
        ):
            left_vectors, right_vectors = (
                unit_vectors[np.searchsorted(rows, side[chunk])]
                for side in (left, right)
            )
            cosines[chunk] = np.einsum("ij,ij->i", left_vectors, right_vectors)
    return means, SignTables.cheapest(
        threshold, search.miss, num_vectors, cosines, search.seed
    )


def _encode_vectors(
    vectors: np.ndarray, mean: np.ndarray, tables: SignTables
) -> Columns:
    residuals = binary_codes.rotate(vectors - mean, tables.seed)
    norms = np.linalg.norm(residuals, axis=1)
    unit_residuals = residuals / np.maximum(norms, 1e-30)[:, None]
    sign_codes = binary_codes.encode_sign_codes(unit_residuals)
    scalar_codes = binary_codes.scalar_quantise(unit_residuals, tables.seed)
    fields = {
        "keys": tables.keys(vectors),
        "radius": norms,
        **sign_codes._asdict(),
        **scalar_codes._asdict(),
    }
    return {
        name: [row.tobytes() for row in field] if field.ndim > 1 else field
        for name, field in fields.items()
    }


def _screen(
    entries: pa.Table, key_type: np.dtype, reach: float, confidence: float
) -> Columns:
    """Prune pairs using their codes and return the vectors still in a candidate pair. Expects complete tiles.

    A probe's ``partners`` is a bitmask over the members emitted for its tile, ordered by node.
    """
    entries = entries.sort_by([("tile", "ascending"), ("node", "ascending")])
    columns = {
        name: entries[name].to_numpy()
        for name in entries.column_names
        if name != "is_probe"
    }
    columns["is_probe"] = entries["is_probe"].fill_null(True).to_numpy()
    columns["is_member"] = ~entries["is_probe"].fill_null(False).to_numpy()
    tile_starts = np.unique(columns["tile"], return_index=True)[1]
    rows = []
    for start, end in pairwise([*tile_starts, len(entries)]):
        tile = {name: column[start:end] for name, column in columns.items()}
        probes, members = _find_candidate_pairs(tile, key_type, reach, confidence)
        is_candidate_probe, is_candidate_member = (
            np.bincount(side, minlength=end - start) > 0 for side in (probes, members)
        )
        pair_mask = np.zeros((end - start, is_candidate_member.sum()), bool)
        pair_mask[probes, (np.cumsum(is_candidate_member) - 1)[members]] = True
        for row in np.flatnonzero(is_candidate_probe | is_candidate_member).tolist():
            bitmask = (
                np.packbits(pair_mask[row]).tobytes()
                if is_candidate_probe[row]
                else None
            )
            rows.append(
                (tile["tile"][0], tile["node"][row], is_candidate_member[row], bitmask)
            )
    return {
        name: [row[i] for row in rows]
        for i, name in enumerate(["tile", "node", "is_member", "partners"])
    }


def _find_candidate_pairs(
    tile: dict[str, np.ndarray], key_type: np.dtype, reach: float, confidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and member row indices of candidate pairs, skipping pairs that collided in an earlier table."""
    probes = np.flatnonzero(tile["is_probe"])
    members = np.flatnonzero(tile["is_member"])
    if len(tile["node"]) < 2 or not len(probes) or not len(members):
        return probes[:0], members[:0]
    probe_codes = binary_codes.ScalarQuantisedCodes(
        _bytes_to_matrix(tile["levels"][probes]),
        tile["low"][probes],
        tile["step"][probes],
    )
    member_codes = binary_codes.SignCodes(
        _bytes_to_matrix(tile["bits"][members]), tile["factor"][members]
    )
    probe_norms = tile["radius"][probes, None]
    member_norms = tile["radius"][members]
    # By the law of cosines, two vectors are linked if their unit residuals have at least this inner product.
    min_inner_product = (
        probe_norms**2 + (member_norms**2 - reach**2)
    ) / np.maximum(2 * probe_norms * member_norms, 1e-12)
    upper_bound = binary_codes.estimate_inner_products(probe_codes, member_codes)
    upper_bound += confidence * binary_codes.error_std_bounds(
        probe_codes, member_codes, min_inner_product
    )
    left, right = np.nonzero(
        (min_inner_product <= 1) & (min_inner_product <= upper_bound)
    )
    probes, members = probes[left], members[right]

    keys = _bytes_to_matrix(tile["keys"]).view(key_type)
    is_canonical_pair = (probes < members) | ~tile["is_member"][probes]
    probes = probes[is_canonical_pair]
    members = members[is_canonical_pair]
    for earlier_keys in keys.T[: tile["table"][0] if len(probes) else 0]:
        keys_differ = earlier_keys[probes] != earlier_keys[members]
        probes = probes[keys_differ]
        members = members[keys_differ]
    return probes, members


def _verify_exact_cosines(tile: pa.Table, threshold: float) -> Columns:
    """Verify candidate pairs by exact cosine similarity and return each linked node's link count and component root."""
    tile = tile.sort_by("node")
    ((_, _, vectors),) = _group_by_dimension(tile["vector"].combine_chunks())
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    probes, members = (
        np.flatnonzero(mask.to_numpy())
        for mask in (tile["partners"].is_valid(), tile["is_member"])
    )
    cosines = (
        vectors[probes] @ vectors[members].T / np.outer(norms[probes], norms[members])
    )
    candidate_mask = np.unpackbits(
        _bytes_to_matrix(tile["partners"].drop_null().to_pylist()),
        axis=1,
        count=len(members),
    )
    left, right = np.nonzero(candidate_mask.astype(bool) & (cosines >= threshold))
    probes, members = probes[left], members[right]

    link_counts = np.bincount(probes, copies[members], len(nodes)) + np.bincount(
        members, copies[probes], len(nodes)
    )
    union_find = UnionFind(len(nodes))
    union_find.link(probes, members)
    is_linked = link_counts > 0
    return {
        "node": nodes[is_linked],
        "links": link_counts[is_linked].astype(np.int64),
        "root": nodes[union_find.roots][is_linked],
    }


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (dimension, row indices, matrix) groups, scaling each row by a power of two so squaring cannot overflow."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        yield dim, rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _bytes_to_matrix(rows: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)
