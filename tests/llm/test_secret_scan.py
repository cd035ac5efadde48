"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import re
import tracemalloc
from itertools import pairwise, product
from random import Random
from string import ascii_letters, digits

import numpy as np
import pytest

from rowferry.llm import crf, jobs
from rowferry.llm.secret_scan import (
    find_base_matches,
    find_secrets,
    train_secret_tagger,
)
from tests.llm.support import (
    TEXT_SCHEMA,
    index_by_id,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(
    model: crf.ChainCrf,
    emissions: np.ndarray,
    tags: tuple[int, ...],
    end_tags: tuple[int, ...],
) -> float:
    transition_score = sum(
        model.transitions[transition]
        for transition in pairwise((crf.OUTSIDE, *tags, *end_tags))
    )
    return transition_score + sum(
        emissions[position, tag - 1] for position, tag in enumerate(tags) if tag
    )


@pytest.fixture(scope="module")
def tagger(spark, tiny_data):
    return train_secret_tagger(jobs.read_documents(spark, tiny_data))


def test_job_returns_base_spans_without_false_positives(spark, sample_data):
    results_by_id = index_by_id(jobs.secret_spans(spark, sample_data))

    for doc in read_rows(sample_data, "documents"):
        spans, row = reference_spans(doc["text"] or ""), results_by_id[doc["doc_id"]]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )


def test_base_spans_match_reference_regexes_on_random_text():
    fragments = [
        *'=" xé\U0001f600',
        "TOKEN",
        "api_key",
        "ſecret",
        ": ",
        "AKIA",
        "ABCDEFG0",
        "0123456789ab",
    ]
    for seed in range(2000):
        text = "".join(Random(seed).choices(fragments, k=25))
        spans = [(kind, *match.span()) for kind, match in find_base_matches(text)]
        assert sorted(spans, key=lambda span: span[1]) == reference_spans(text)


@pytest.mark.parametrize("size", [1, 37, 5000])
def test_chunked_tagging_matches_full_text_tagging(tagger, size):
    rng = Random(size)
    secrets = [
        "".join(rng.choices(ascii_letters + digits + "+/_", k=30)) for _ in range(12)
    ]
    fragments = [
        *secrets,
        "Bearer ",
        "DB_PWD=",
        '"key": "',
        "\0",
        "é",
        " \n",
        ";",
        *(generate_text(n, 3) + " " for n in range(9)),
    ]
    text = "".join(rng.choices(fragments, k=250))

    expected_spans, _ = tagger.tag([text, ""], ["a.env", None])

    assert (
        tagger.tag_in_parts(text, "a.env", size) == expected_spans
        and len(expected_spans) > 5
    )


def test_chunked_tagging_peak_memory_is_below_text_length(tagger):
    text = f"{generate_text(1, 2000)} " * 100
    tagger.tag(["warm"], [None])

    tracemalloc.start()
    tagger.tag_in_parts(text, None, size=10_000)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    assert peak_bytes < len(text)


def test_tags_unseen_secrets_missed_by_regexes(tagger):
    templates = [
        "use ghp_@ to push",
        "Authorization: Bearer @",
        "DB_PWD=@",
        "redis://app:@@cache.example/0",
    ]
    templates += ["signing_key: @"]
    cases = []
    for seed, template in product(range(40), templates):
        prefix, _, suffix = (
            f"{generate_text(seed, 9)} {template}\n{generate_text(seed + 1, 9)}".partition(
                "@"
            )
        )
        secret = "".join(Random(seed).choices(ascii_letters + digits, k=32))
        cases.append(
            (
                prefix + secret + suffix,
                (len(prefix.removesuffix("ghp_")), len(prefix + secret)),
            )
        )

    predicted_spans = tagger.tag([text for text, _ in cases], [None] * len(cases))

    assert (
        np.mean([spans == [span] for spans, (_, span) in zip(predicted_spans, cases)])
        > 0.95
    )


def test_hard_negatives_are_not_tagged(tagger):
    texts = [
        "Your password is never stored, and the token expires. Donaudampfschifffahrtsgesellschaft is a word.",
        "id = 3f2b8c1e-9d4a-4b7e-8c21-5a6f7e8d9c0b\nversion: 1.12.3\npassword: ${VALUE}",
        "mail kim.7@mail3.example.com or call +1 (415) 555-0132 about card 4111111111111111",
        "return abstractSingletonProxyFactoryBean.getObject(); 世界は広い",
    ]
    assert tagger.tag(texts, [None, "app.yaml", None, "Main.java"]) == [[]] * len(texts)


def test_batch_tagging_matches_single_text_tagging(tagger):
    texts = ["pwd =", "q7Lm2Xv9Rt4Kp8Zs", "", "é pwd = q7Lm2Xv9Rt4Kp8Zs", "\0", "x"]
    assert tagger.tag(texts, [None] * 6) == [
        tagger.tag([text], [None])[0] for text in texts
    ]
    assert tagger.tag(texts, [None] * 6)[3] == [(8, 24)]


def test_decode_returns_highest_scoring_path():
    rng = np.random.default_rng(0)
    for _ in range(60):
        model, emissions = crf.ChainCrf(None, rng.normal(0, 2, (3, 3))), rng.normal(
            -3, 5, (6, 2)
        )
        best_path = max(
            product(crf.TAGS, repeat=6),
            key=lambda tags: path_score(model, emissions, tags, (crf.OUTSIDE,)),
        )
        assert tuple(model.decode(emissions)) == best_path


def test_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = crf.ChainCrf(rng.normal(size=(4, 2)), rng.normal(size=(3, 3)))
    features = rng.integers(4, size=(2, 4))
    tags = (0, 1, 2, 0)

    def log_likelihood() -> float:
        scores = {
            path: path_score(model, model.emissions(features), path, ())
            for path in product(crf.TAGS, repeat=4)
        }
        return scores[tags] - np.logaddexp.reduce(list(scores.values()))

    gradients = crf.likelihood_gradient(
        model, features[:, None], np.array([tags]), np.array([crf.OUTSIDE])
    )
    for params, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(params.shape):
            baseline = log_likelihood()
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_preserves_edge_case_rows_and_scans_long_text_without_truncation(frame, tagger):
    secret = "passwd=k3j4h5g6"
    rows = [
        (1, None),
        (2, ""),
        (3, secret),
        (3, secret),
        (None, " "),
        (4, f"{generate_text(1, 200_000)} {secret}"),
    ]

    span_counts_df = find_secrets(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows)), tagger
    ).selectExpr("doc_id", "size(spans)")

    assert to_multiset(span_counts_df) == to_multiset(
        [(1, 0), (2, 0), (3, 1), (3, 1), (None, 0), (4, 1)]
    )
