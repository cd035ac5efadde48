from collections import Counter, defaultdict

import pytest

from rowferry.llm import jobs
from rowferry.llm.mixing import Mixture, allocate_by_water_filling
from tests.llm.support import index_by_id, read_rows, with_conflicting_columns
from tests.support import to_multiset

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while unallocated := [source for source in sizes if source not in targets]:
        water_level = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source: 3 * sizes[source]
            for source in unallocated
            if water_level * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: water_level * weights[source] for source in unallocated
        }
    return targets


def assert_mix(docs: list[dict], allocations: dict) -> None:
    word_counts = Counter()
    rows_by_source = defaultdict(list)
    for doc in docs:
        word_counts[doc["source"]] += (
            size := len((doc["text"] or "").encode().split())
        )
        rows_by_source[doc["source"]].append(allocations[doc["doc_id"]])
        assert allocations[doc["doc_id"]]["size"] == size
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    targets = reference_targets(
        word_counts,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)},
    )

    for source, rows in rows_by_source.items():
        assert all(row["source_size"] == word_counts[source] for row in rows)
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert all(
            row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
            for row in rows
        )
        assert (
            abs(sum(row["taken"] for row in rows) - targets[source])
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )


def test_job_meets_every_target_within_half_a_document(spark, sample_data):
    assert_mix(
        read_rows(sample_data, "documents"),
        index_by_id(jobs.source_mix(spark, sample_data)),
    )


def test_mixes_edge_case_sources_and_sample_matches_allocation_after_repartition(frame):
    rows = [(n, "w " * (n % 7 + 1), "hot") for n in range(100, 3000)]
    rows += [(1, None, "B"), (2, " ", "B"), (3, "a b", None), (4, "c", "")]
    rows += [(5, "w " * 30_000, chr(0x1F600)), (6, "d", chr(0xFFFF))]
    docs_df = with_conflicting_columns(frame(SOURCE_DOCUMENT_SCHEMA, rows))

    allocations = index_by_id(jobs.DEFAULT_MIXTURE.allocation(docs_df))
    sample_df = jobs.DEFAULT_MIXTURE.sample(docs_df.repartition(5))

    assert_mix(
        [dict(zip(("doc_id", "text", "source"), row)) for row in rows], allocations
    )
    assert sample_df.columns == docs_df.columns
    assert to_multiset(sample_df.select("doc_id")) == +Counter(
        {doc_id: row["copies"] for doc_id, row in allocations.items()}
    )


def test_named_weights_exclude_unlisted_sources_and_duplicate_rows_get_equal_allocations(
    frame,
):
    docs_df = frame(
        SOURCE_DOCUMENT_SCHEMA,
        [(1, "a b", None), (1, "a b", None), (None, "c d", "x"), (3, "e " * 6, "y")],
    )

    allocation_df = (
        Mixture({None: 2, "x": 1}).allocation(docs_df).select("doc_id", "taken")
    )

    assert to_multiset(allocation_df) == to_multiset(
        [(1, 4), (1, 4), (None, 4), (3, 0)]
    )


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(1, [3, 90, 207, 0]), (5, [3, 90, 777, 0]), (0, [0, 0, 0, 0])],
)
def test_redistributes_excess_until_no_source_exceeds_its_cap(frame, budget, targets):
    sources_df = frame(
        "source_size bigint, weight double",
        [(1, 10.0), (30, 1.0), (259, 1.0), (10, 0.0)],
    )
    assert [
        row.target for row in allocate_by_water_filling(sources_df, budget, 3).collect()
    ] == pytest.approx(targets)


@pytest.mark.parametrize("weights", [[], [0], {"a": -1, "b": 1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture(weights)
