import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowferry.llm import binary_codes, jobs
from rowferry.llm.embedding_dedup import (
    SearchConfig,
    build_candidate_tiles,
    find_near_duplicate_vectors,
)
from rowferry.llm.sign_tables import SignTables
from tests.llm.support import (
    index_by_id,
    label_connected_components,
    read_rows,
    with_conflicting_columns,
)
from tests.support import add_parquet_file, to_multiset

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def brute_force(vectors: np.ndarray) -> tuple[np.ndarray, list[int]]:
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    return adjacency.sum(axis=1) - 1, label_connected_components(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )


def test_job_matches_brute_force_on_duplicates_clusters_and_chains(
    spark, sample_data, tmp_path
):
    rng = np.random.default_rng(0)
    originals = unit(
        np.array([row["embedding"] for row in read_rows(sample_data, "embeddings")])
    )
    chain = [originals[:1]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], np.array([0.96]), rng))
    cluster = make_vectors_at_cosine(
        originals[[1] * 300], rng.uniform(0.96, 1, 300), rng
    )
    vectors = np.concatenate(
        [originals, *chain, cluster, originals[[2] * 400], 2 * originals[:5]]
    ).astype(np.float32)
    add_parquet_file(
        tmp_path / "embeddings.parquet",
        VECTOR_SCHEMA.replace("double", "float"),
        list(enumerate(vectors.tolist())),
    )

    link_counts, group_ids = brute_force(vectors.astype(np.float64))

    expected = [
        (n, link_counts[n], group_ids[n], n == group_ids[n])
        for n in range(len(vectors))
    ]
    assert to_multiset(jobs.embedding_groups(spark, str(tmp_path))) == to_multiset(
        expected
    )


@pytest.mark.parametrize(("length", "lean"), [(64, 0), (200, 2), (5, 0)])
def test_high_recall_and_no_false_positives_near_threshold(
    frame, many_partitions, length, lean
):
    rng = np.random.default_rng(length)
    originals = unit(rng.normal(lean, 1, size=(1200, length)))
    vectors = np.concatenate(
        [
            originals,
            make_vectors_at_cosine(
                originals, rng.uniform(0.949, 0.952, len(originals)), rng
            ),
        ]
    )

    vectors_df = frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    results = index_by_id(
        find_near_duplicate_vectors(vectors_df, search=SearchConfig(tile_side=150))
    )

    link_counts = np.array([results[n]["n_links"] for n in range(len(vectors))])
    expected = brute_force(vectors)[0]
    assert (link_counts <= expected).all()
    assert link_counts.sum() >= 0.995 * expected.sum() > 0


def test_finds_all_links_for_low_rank_high_dimensional_vectors(frame):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(800, 6)) @ np.linalg.qr(rng.normal(size=(768, 6))).Q.T

    result_df = find_near_duplicate_vectors(
        frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    )

    link_counts, group_ids = brute_force(vectors)
    assert link_counts.sum() > 0
    assert to_multiset(result_df) == to_multiset(
        [(n, link_counts[n], group_ids[n]) for n in range(len(vectors))]
    )


def test_candidate_tiles_prune_most_high_dimensional_pairs(spark, tmp_path):
    n_vectors, n_dims = 20_000, 768
    values = np.random.default_rng(2).standard_normal(n_vectors * n_dims, np.float32)
    vectors = pa.ListArray.from_arrays(np.arange(n_vectors + 1) * n_dims, values)
    pq.write_table(
        pa.table({"node": np.arange(n_vectors), "vector": vectors}),
        tmp_path / "nodes.parquet",
        2500,
    )

    tiles_df, _ = build_candidate_tiles(
        spark.read.parquet(str(tmp_path)), 0.95, SearchConfig()
    )

    n_candidate_pairs = sum(
        size * (size - 1) for size in to_multiset(tiles_df.select("tile")).values()
    )
    assert n_candidate_pairs < 0.2 * n_vectors * (n_vectors - 1)


@pytest.mark.parametrize("typical_cosine", [0, 0.5])
def test_candidate_pairs_per_vector_grow_sublinearly(typical_cosine):
    def estimate_pairs_per_vector(n_vectors: int) -> float:
        tables = SignTables.cheapest(
            0.95, 1e-4, n_vectors, np.array([typical_cosine]), seed=0
        )
        return (
            tables.count
            * n_vectors
            * (1 - math.acos(typical_cosine) / math.pi) ** tables.bits
        )

    assert estimate_pairs_per_vector(
        10**8
    ) < 1000**0.35 * estimate_pairs_per_vector(10**5)
    assert SignTables.cheapest(0.95, 0, 10**8, np.zeros(1), seed=0) == SignTables(
        bits=0, count=1, seed=0
    )


@pytest.mark.parametrize(("length", "rank"), [(64, 64), (768, 768), (768, 6)])
def test_pairs_at_threshold_share_an_lsh_bucket_in_large_corpus(length, rank):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(length, rank))).Q.T
    originals = unit(rng.normal(size=(2000, rank)))
    tables = SignTables.cheapest(0.95, SearchConfig().miss, 10**8, np.zeros(1), seed=0)

    keys = [
        tables.keys(vectors @ basis)
        for vectors in (
            originals,
            make_vectors_at_cosine(originals, np.full(2000, 0.95), rng),
        )
    ]

    assert tables.bits > 16 and (keys[0] == keys[1]).any(axis=1).mean() > 0.998


def test_inner_product_estimates_are_unbiased_and_within_error_bounds():
    base_vector = np.eye(1, 100)
    pair = np.concatenate(
        [
            base_vector,
            make_vectors_at_cosine(
                base_vector, np.array([0.6]), np.random.default_rng(0)
            ),
        ]
    )
    errors, std_bounds = [], []
    for seed in range(1000):
        rotated = binary_codes.rotate(pair, seed)
        codes = binary_codes.scalar_quantise(
            rotated[1:], seed
        ), binary_codes.encode_sign_codes(rotated[:1])
        errors.append(binary_codes.estimate_inner_products(*codes).item() - 0.6)
        std_bounds.append(
            binary_codes.error_std_bounds(*codes, np.array([[0.6]])).item()
        )

    assert rotated @ rotated.T == pytest.approx(pair @ pair.T)
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(len(errors))
    assert 0.8 < np.std(np.divide(errors, std_bounds)) < 1.05


def test_edge_case_rows_are_preserved(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, 100))
    rows += [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (2, [1e-300, 2e-300]),
        (3, [1.0, 2.0, 0.0]),
    ]
    rows += [(4, [-1.0, -2.0]), (5, [1.0] * 20_000), (6, [1.0] * 19_999 + [0.0])]

    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(frame(VECTOR_SCHEMA, rows))
    )

    expected_valid = [
        (1, 3, 1),
        (1, 3, 1),
        (None, 3, 1),
        (2, 3, 1),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (6, 1, 5),
    ]
    assert to_multiset(result_df) == to_multiset(
        [(n, 0, n) for n in range(100, 112)] + expected_valid
    )
