from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rowferry.catalogue import get_job_sql
from rowferry.llm import jobs, substring_dedup
from rowferry.llm.count_min import find_repeated_positions, pack, sketch_partition
from rowferry.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import TEXT_SCHEMA, generate_text, with_conflicting_columns
from tests.support import assert_same_table, to_multiset, get_physical_plan, run_sql


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        words[start : start + window]
        for words in tokenized_docs
        for start in range(len(words) - window + 1)
    )
    expected = []
    for (doc_id, _), words in zip(rows, tokenized_docs):
        duplicate_starts = [
            start
            for start in range(len(words) - window + 1)
            if ngram_counts[words[start : start + window]] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduped_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected.append(
            (doc_id, len(words), len(removed_positions), deduped_text.decode())
        )
    return expected


def test_job_matches_reference_sql(spark, sample_data):
    deduped_df = jobs.repeated_passages(spark, sample_data)
    assert_same_table(
        deduped_df.toArrow(), run_sql(sample_data, get_job_sql(jobs.repeated_passages))
    )


@pytest.mark.parametrize("window", [1, 3, 11])
def test_many_small_blocks_match_brute_force(frame, many_partitions, window):
    rng = Random(window)
    vocabulary = [str(word) for word in range(round(9000 ** (1 / window)))]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for n in range(200)
    ]

    assert to_multiset(
        remove_repeated_passages(frame(TEXT_SCHEMA, rows), window, block_bytes=3000)
    ) == to_multiset(brute_force(rows, window))


def test_edge_case_rows_match_brute_force_with_single_text_shuffle(frame):
    passage = generate_text(1, 35)
    duplicate_text = generate_text(2, 36)
    rows = [
        (1, None),
        (2, ""),
        (3, "a\t\u00a0b\n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, "x " * 5000),
        (None, passage.upper()),
    ]
    rows += [
        (5, f"{generate_text(3, 60_000)} {passage}"),
        (6, passage.rpartition(" ")[0]),
    ]
    rows += [(7, f"{generate_text(4, 40)} ; {generate_text(4, 37)}")]
    rows += [
        (n, f"{generate_text(n, n % 3)} {passage}\n{generate_text(n + 1000, 5)}")
        for n in range(100, 400)
    ]

    deduped_df = remove_repeated_passages(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows)), block_bytes=100_000
    )

    assert to_multiset(deduped_df) == to_multiset(brute_force(rows, 35))
    assert get_physical_plan(deduped_df).count("ReusedExchange") == 3


def test_windows_with_only_common_phrases_do_not_skew_anchors():
    block = pa.table(
        {"id": [1], "block": [0], "text": [" ".join(Random(0).choices("01", k=20_000))]}
    )
    common_phrases = np.sort(substring_dedup._find_common_phrases(block, 35)["phrase"])

    runs = substring_dedup._find_candidate_runs(
        block, pa.table({"suspected": [pack(np.arange(19_966))]}), 35, common_phrases
    )

    assert (
        len(common_phrases) == 32
        and max(Counter(runs["anchor"]).values()) < len(runs["anchor"]) / 100
    )


def test_sketch_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(2**64, size=(300, 1000), dtype=np.uint64)
    hashes[:, 0], hashes[1, 1:100], hashes[2, 500:600] = (
        7,
        hashes[0, 1:100],
        hashes[2, 400:500],
    )
    sketches = [
        sketch_partition(partition, np.arange(1000), shards=3) for partition in hashes
    ]

    is_candidate = np.zeros(hashes.shape, bool)
    for shard in range(3):
        positions_by_partition = find_repeated_positions(
            [slices[shard] for slices, _ in sketches]
        )
        for partition_mask, (_, local_duplicates), positions in zip(
            is_candidate, sketches, positions_by_partition
        ):
            partition_mask[local_duplicates] = partition_mask[positions] = True

    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    assert is_candidate[counts[inverse] > 1].all()
    assert 0 < is_candidate[counts[inverse] == 1].mean() < 0.001
