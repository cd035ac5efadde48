import math
import re
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rowferry.catalogue import get_job_sql
from rowferry.llm import decontamination, jobs
from rowferry.llm.decontamination import (
    ALPHANUMERIC_WORD_PATTERN,
    Benchmark,
    OverlapConfig,
)
from rowferry.llm.shingles import Sieve, TokenizedTexts
from tests.llm.support import TEXT_SCHEMA, generate_text, with_conflicting_columns
from tests.support import assert_same_table, to_multiset, run_sql

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(ALPHANUMERIC_WORD_PATTERN, (text or "").encode().lower().decode())


def is_contained(
    probe: list[str], doc_window: list[str], config: OverlapConfig
) -> bool:
    if (config.containment, config.slack) == (1, 0):
        return probe == doc_window
    width = min(config.shingle_words, len(probe))
    offsets = range(len(probe) - width + 1)
    shingles = [doc_window[offset : offset + width] for offset in offsets]
    nearby = [
        shingles[max(offset - config.slack, 0) : offset + config.slack + 1]
        for offset in offsets
    ]
    matches = [probe[offset : offset + width] in nearby[offset] for offset in offsets]
    return sum(matches) >= math.ceil(Fraction(str(config.containment)) * len(offsets))


def brute_force(
    docs: list[tuple], items: list[tuple], config: OverlapConfig
) -> list[tuple]:
    probes = [
        (item_id, words[start : start + config.window])
        for item_id, text in items
        if (words := tokenize_words(text))
        for start in range(max(len(words) - config.window + 1, 1))
    ]
    expected = []
    for doc_id, text in docs:
        words, hit_positions, item_ids = tokenize_words(text), set(), set()
        for item_id, probe in probes:
            for start in range(len(words) - len(probe) + 1):
                if is_contained(probe, words[start : start + len(probe)], config):
                    hit_positions.update(range(start, start + len(probe)))
                    item_ids.add(item_id)
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                tuple(sorted(hit_positions)),
                tuple(sorted(item_ids - {None})),
            )
        )
    return expected


def findings(
    frame, docs: list[tuple], items: list[tuple], config: OverlapConfig
) -> list[tuple]:
    benchmark = Benchmark(with_conflicting_columns(frame(ITEM_SCHEMA, items)), config)
    hits_df = benchmark.find_in(with_conflicting_columns(frame(TEXT_SCHEMA, docs)))
    return [
        (
            doc_id,
            n_words,
            n_hit,
            tuple(position for span in spans for position in range(*span)),
            tuple(item_ids),
        )
        for doc_id, n_words, n_hit, spans, item_ids in hits_df.collect()
    ]


def test_job_matches_reference_sql(spark, sample_data):
    hits = jobs.benchmark_hits(spark, sample_data).toArrow()

    assert_same_table(hits, run_sql(sample_data, get_job_sql(jobs.benchmark_hits)))
    assert set(hits["contaminated"].to_pylist()) == {False, True}


def test_merges_matches_into_spans_and_drops_contaminated_documents(frame):
    benchmark = Benchmark(
        frame(ITEM_SCHEMA, [(10, "One two three four"), (9, "six"), (8, "four three")]),
        OverlapConfig(window=3),
    )
    rows = [
        (1, "zero ONE, two-three four; five six. Six"),
        (2, "one two"),
        (2, "six"),
        (3, "three ... Four"),
    ]
    docs_df = with_conflicting_columns(frame(TEXT_SCHEMA, rows))

    first_doc = benchmark.find_in(docs_df).where("doc_id = 1").first()
    clean_df = benchmark.drop_from(docs_df)

    assert (
        first_doc.n_words,
        first_doc.n_hit,
        first_doc.spans,
        first_doc.item_ids,
    ) == (8, 6, [(1, 5), (6, 8)], [9, 10])
    assert clean_df.columns == docs_df.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset([rows[1], rows[3]])


def test_exposure_counts_matched_windows_and_documents_per_item(frame):
    items = [
        (1, "a b c d e"),
        (2, "b c d"),
        (2, "x"),
        (3, "never seen"),
        (4, None),
        (None, "x"),
    ]
    docs = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "b c d, b c d"),
        (None, "X"),
        (3, None),
        (4, "c d"),
    ]
    benchmark = Benchmark(
        with_conflicting_columns(frame(ITEM_SCHEMA, items)), OverlapConfig(window=3)
    )

    exposure_df = benchmark.exposure_to(
        with_conflicting_columns(frame(TEXT_SCHEMA, docs))
    )

    assert exposure_df.columns == ["item_id", "n_windows", "n_seen", "n_docs"]
    assert to_multiset(exposure_df) == to_multiset(
        [(1, 3, 2, 2), (2, 2, 2, 3), (3, 1, 0, 0), (4, 0, 0, 0), (None, 1, 1, 1)]
    )


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(window=5),
        OverlapConfig(8, containment=0.7, slack=1, shingle_words=2),
    ],
    ids=str,
)
def test_small_vocabulary_texts_match_brute_force(
    frame, many_partitions, monkeypatch, overlap
):
    monkeypatch.setattr("rowferry.operators.salting.BROADCAST_BYTES", -1)
    rng = Random(1)

    def random_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B", "é", "É", "d1"], k=n_words))

    items = [
        (item_id, random_text(size))
        for item_id, size in enumerate([2, 4, 5, 9, 12, 12])
    ]
    docs = [(doc_id, random_text(rng.randrange(60))) for doc_id in range(80)]
    docs += [(doc_id, f"{random_text(3)} {items[-1][1]}") for doc_id in range(80, 120)]

    assert to_multiset(findings(frame, docs, items, overlap)) == to_multiset(
        brute_force(docs, items, overlap)
    )


def test_edge_case_rows_match_brute_force(frame):
    item = generate_text(1, 12)
    similar_word_template = "abcdefgh{}abcdefgh"
    items = [
        (1, item),
        (1, item),
        (2, item.upper()),
        (None, "nameless"),
        (3, None),
        (4, " ,"),
        (5, similar_word_template.format(1)),
    ]
    # Long texts are hashed in chunks; the item starts a few words before a chunk boundary.
    docs = [
        (1, f"{generate_text(2, 2**16 - 6)} {item} {generate_text(3, 9000)}"),
        (2, None),
        (3, ""),
        (4, similar_word_template.format(2)),
    ]
    docs += [
        (5, item),
        (5, item),
        (5, "other"),
        (None, item),
        (None, "nameless"),
        (6, similar_word_template.format(1)),
    ]
    docs += [(7, " ".join(item.split()[:6])), (8, " ".join(item.split()[6:]))]

    assert to_multiset(findings(frame, docs, items, OverlapConfig())) == to_multiset(
        brute_force(docs, items, OverlapConfig())
    )


def test_empty_benchmark_has_no_hits(frame):
    assert findings(frame, [(1, "some words")], [], OverlapConfig()) == [
        (1, 2, 0, (), ())
    ]


def test_prefix_filter_selects_rarest_shingles_per_probe(frame):
    shingles_df = frame(
        "probe string, shingle bigint, width int, offset int, size int",
        [
            (probe, first_shingle + offset, 1, offset, 4)
            for probe, first_shingle in [("seen", 0), ("unseen", 1)]
            for offset in range(4)
        ],
    )
    frequencies_df = frame(
        "shingle bigint, frequency bigint", [(0, 50), (1, 3), (2, 900), (3, 7)]
    )

    def collect_prefixes(containment: float) -> set:
        prefixes_df = decontamination._select_prefix_shingles(
            shingles_df, frequencies_df, OverlapConfig(containment=containment)
        )
        return set(to_multiset(prefixes_df.select("probe", "shingle")))

    assert collect_prefixes(1.0) == {("seen", 1)}
    assert collect_prefixes(0.75) == {("seen", 1), ("seen", 3), ("unseen", 1)}


def test_sieve_has_no_false_negatives_and_few_false_positives(frame):
    def generate_shingle_hashes(seed: int, n_words: int) -> np.ndarray:
        return np.concatenate(
            [
                hashes
                for _, hashes in TokenizedTexts(
                    pa.array([generate_text(seed, n_words)])
                ).shingles([3])
            ]
        )

    members = generate_shingle_hashes(1, 5000)
    non_members = generate_shingle_hashes(2, 100_000)
    sieve = Sieve.of(frame("shingle bigint", members.tolist()))

    assert len(sieve.passing(members)) == len(members) == 4998
    assert len(sieve.passing(non_members)) < 100
