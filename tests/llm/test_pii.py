"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import numpy as np

from rowferry.llm import jobs
from rowferry.llm.pii import detect_pii
from rowferry.llm.weak_supervision import ABSTAIN, AGAINST, FOR, estimate_reliabilities
from tests.llm.support import (
    TEXT_SCHEMA,
    index_by_id,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_matches_reference_spans_without_python_udfs(spark, sample_data):
    report_df = jobs.personal_data_spans(spark, sample_data)
    results = index_by_id(report_df)

    for doc in read_rows(sample_data, "documents"):
        spans, row = reference_spans(doc["text"] or ""), results[doc["doc_id"]]
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialised,
            hashlib.sha256(serialised.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )
    assert "Python" not in get_physical_plan(
        report_df
    ) and "Arrow" not in get_physical_plan(report_df)


def test_base_spans_match_reference_patterns_on_fuzzed_text(frame):
    fragments = [*"a@.- +(01é\n\U0001f600", "b.c", "x@y.z", "00", "255", "256", "1.2"]
    fragments += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+49 30 5550",
        "0000007.",
        "٣",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]

    results = index_by_id(detect_pii(frame(TEXT_SCHEMA, list(enumerate(texts)))))

    for doc_id, text in enumerate(texts):
        assert [
            (s["kind"], s["start"], s["end"])
            for s in results[doc_id]["spans"]
            if s["base"]
        ] == reference_spans(text)


def test_classifier_detects_pii_missed_by_base_patterns(frame):
    positives = [
        ("We thank Dr. ", "name", "Sarah Thompson", " for it."),
        ("then ", "name", "Pedro Torres", " said no"),
        ("Dear Mrs. ", "name", "Okonkwo", ", welcome"),
        ("she lives at ", "address", "48 Larkspur Lane", ", Apt 2"),
        ("call me on ", "localphone", "(415) 555-0132", " today"),
        ("SSN: ", "ssn", "219-09-9999", ""),
        ("pay to ", "iban", "DE89 3704 0044 0532 0130 00", " soon"),
        ("from ", "longip", "2001:db8::8a2e:370:7334", " at noon"),
        ("write ", "spelledemail", "kim [at] example [dot] com", ""),
        ("he was born on ", "birthdate", "12 March 1984", " in town"),
    ]
    negatives = [
        "The Apache License applies to Open Source Software.",
        "We met at Victoria Station on 2021-03-04 at 12:30:45, see version 10 200 300.",
        "Order 415-555-0132 is late, and 4111111111111112 is no card. John Doe is a placeholder.",
        *(
            f"{generate_text(n, 8)} {generate_text(n + 1, 2).title()} {generate_text(n + 2, 8)}"
            for n in range(200)
        ),
    ]
    texts = (
        [prefix + value + suffix for prefix, _, value, suffix in positives]
        + negatives
        + ["phone +1 (415) 555-0132"]
    )

    results = index_by_id(detect_pii(frame(TEXT_SCHEMA, list(enumerate(texts)))))

    spans = [
        [(s["kind"], text[s["start"] : s["end"]]) for s in results[n]["spans"]]
        for n, text in enumerate(texts)
    ]
    assert spans[: len(positives)] == [
        [(kind, value)] for _, kind, value, _ in positives
    ]
    assert not any(spans[len(positives) : -1])
    assert spans[-1] == [("phone", "+1 (415) 555-0132")]


def test_estimates_reliabilities_without_ground_truth_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.4
    accuracies = np.array([0.97, 0.9, 0.85, 0.55])
    votes = np.where(
        (rng.random((len(true_labels), 4)) < accuracies) == true_labels[:, None],
        FOR,
        AGAINST,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )

    vote_probs, posterior = estimate_reliabilities(patterns, counts, [0.8] * 4)

    estimated_accuracies = vote_probs[:, 1, FOR] / (
        vote_probs[:, 1, FOR] + vote_probs[:, 1, AGAINST]
    )
    assert np.abs(estimated_accuracies - accuracies).max() < 0.06
    assert ((posterior[pattern_indices] > 0.5) == true_labels).mean() > (
        ((votes - ABSTAIN).sum(axis=1) > 0) == true_labels
    ).mean()


def test_edge_case_rows_are_preserved_and_long_repetitions_do_not_overflow_stack(frame):
    long_text = " ".join(
        [
            "7" * 100_000,
            "x",
            "1-" * 50_000,
            "a" * 100_000,
            "a@" + "b." * 50_000,
            "Aa " * 30_000,
        ]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (None, "1.2.3.4"),
        (4, long_text),
        (5, "a@b.c " * 5000),
    ]

    result_df = detect_pii(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows))
    ).selectExpr("doc_id", "size(spans)")

    assert to_multiset(result_df) == to_multiset(
        [(1, 0), (2, 0), (3, 1), (3, 1), (None, 1), (4, 1), (5, 5000)]
    )
