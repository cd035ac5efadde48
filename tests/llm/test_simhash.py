import re
from itertools import product

import numpy as np
import pytest
import xxhash

from rowferry.llm import hamming, jobs
from rowferry.llm.simhash import drop_near_duplicates, fingerprint, find_near_duplicates
from tests.llm.support import (
    TEXT_SCHEMA,
    label_connected_components,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(fingerprints: np.ndarray, max_distance: int) -> list[int]:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return label_connected_components(
        len(fingerprints), np.argwhere(np.triu(adjacency, 1)).tolist()
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "ONE two",
        "a b c d",
        "É é\xa0x \x1c y\x0bz \U0001f600",
        "x " * 9,
        generate_text(1, 70_000),
    ],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 3) % 2**64 == reference_fingerprint(text)


def test_job_matches_brute_force(spark, sample_data):
    docs = sorted(read_rows(sample_data, "documents"), key=lambda doc: doc["doc_id"])
    fingerprints = np.array(
        [reference_fingerprint(doc["text"]) for doc in docs], np.uint64
    )
    components = reference_components(fingerprints, 3)

    doc_ids = [doc["doc_id"] for doc in docs]
    expected = [
        (doc_id, f"{bits:016x}", doc_ids[component])
        for doc_id, bits, component in zip(doc_ids, fingerprints, components)
    ]
    assert to_multiset(jobs.simhash_groups(spark, sample_data)) == to_multiset(expected)


@pytest.mark.parametrize(("distance", "partitions"), [(3, 4), (3, 2), (5, 3)])
def test_skewed_fingerprints_with_small_tiles_match_reference_components(
    frame, many_partitions, distance, partitions
):
    rng = np.random.default_rng(distance)
    random_walk = [int(rng.integers(2**63)) * 2]
    for _ in range(700):
        flipped_bits = rng.choice(
            64, rng.integers(distance, distance + 2), replace=False
        )
        random_walk.append(
            random_walk[-1] ^ sum(1 << bit for bit in flipped_bits.tolist())
        )
    skewed_values = rng.integers(2**40, size=2500).tolist()
    near_duplicates = [value ^ 0b111 << 39 for value in skewed_values[:50]]
    nodes = np.unique(
        np.array(random_walk + skewed_values + near_duplicates, np.uint64).view(
            np.int64
        )
    )

    nodes_df = frame("node bigint", nodes.tolist())
    edges_df = hamming.link_fingerprints(
        nodes_df, distance, tile_side=40, partitions=partitions
    )

    components = label_connected_components(
        len(nodes), np.searchsorted(nodes, list(to_multiset(edges_df))).tolist()
    )
    assert components == reference_components(nodes.view(np.uint64), distance)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((4, 5, 50)).cumsum(axis=1) ** 3
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=4)
        if sum(allocation) == 3 - 4 + 1
    ]

    for query, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: costs[range(4), np.add(allocation, 1), query].sum(),
        )


def test_skips_skewed_partition_and_raises_another_threshold(frame):
    fingerprints = np.random.default_rng(0).integers(2**47, size=5000) << 16
    layout = np.arange(64).reshape(4, 16).tolist()
    estimator = hamming.CandidateEstimator(
        frame("node bigint", fingerprints.tolist()), len(fingerprints), layout, 3
    )

    thresholds = hamming.allocate_thresholds(
        estimator.costs(fingerprints.view(np.uint64))
    )

    assert (thresholds[0] == -1).all() and (thresholds.max(axis=0) == 1).all()


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, [5, 20, 41, 63]] = bits[:, [0]]

    layout = hamming.group_correlated_bits(bits.T @ bits, len(bits), 4)

    assert sorted(bit for partition in layout for bit in partition) == list(range(64))
    assert {0, 5, 20, 41, 63} <= set(layout[0])


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        hamming.choose_partition_count(node_count, 3)
        for node_count in (10**5, 10**8, 10**11)
    ] == [4, 3, 2]


def test_groups_edge_case_rows_and_keeps_one_full_row_per_group(frame):
    long_text = generate_text(1, 5000)
    duplicate_text = generate_text(2, 40)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, long_text + " more"),
        (5, long_text.upper()),
        (6, duplicate_text),
        (6, duplicate_text),
        (None, duplicate_text),
    ]
    docs_df = with_conflicting_columns(frame(TEXT_SCHEMA, [*rows, (None, "all alone")]))

    expected_groups = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 4),
        (6, 6),
        (6, 6),
        (None, 6),
        (None, None),
    ]
    assert to_multiset(
        find_near_duplicates(docs_df).drop("fingerprint")
    ) == to_multiset(expected_groups)
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        docs_df.where("doc_id IN (1, 4, 6) OR text = 'all alone'").distinct()
    )
