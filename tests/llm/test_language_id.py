import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowferry.llm import jobs, language_id
from rowferry.llm.language_id import (
    TrainingConfig,
    drop_rejected,
    fit,
    identify_languages,
    hash_subwords,
    train_language_model,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    TEXT_SCHEMA,
    index_by_id,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

ALPHABETS = {"one": "aeinrstlm", "two": "aeinrsduk", "three": "aeiéàrstlv"}


@pytest.fixture(scope="module")
def model():
    return fit(
        [
            (label, generate_text(n, 60, letters))
            for label, letters in ALPHABETS.items()
            for n in range(300)
        ],
        TrainingConfig(),
    )


def reference_ngram_buckets(text: str, bits: int) -> list[int]:
    """Return the hash buckets of all character 1- to 4-grams, with each word zero-padded on both sides."""
    normalised = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text
    )
    buckets = []
    for word in normalised.split(" "):
        code_points = [0, *map(ord, word), 0]
        for ngram in (
            code_points[start : start + size]
            for size in range(1, 5)
            for start in range(len(code_points) - size + 1)
        ):
            hash_value = (ngram[0] + 1) * 0x9E3779B1 % 2**32
            for code_point in ngram[1:]:
                hash_value = (
                    (hash_value ^ hash_value >> 15 ^ code_point) * 0x9E3779B1 % 2**32
                )
            buckets += [hash_value >> 32 - bits] if any(ngram) else []
    return buckets


@pytest.mark.parametrize(
    "text",
    ["a", "İt's 12 ÉTE\u0301s,  世界\U0001f600x", generate_text(1, 13_000, "aeinrs")],
    ids=len,
)
def test_hashing_and_scoring_match_reference_implementation(model, text):
    bits = TrainingConfig().bucket_bits
    buckets = reference_ngram_buckets(text, bits)
    mean_embedding = sum(
        model.embeddings[bucket].astype(float) * count
        for bucket, count in to_multiset(buckets).items()
    ) / len(buckets)
    logits = (
        mean_embedding[:-1]
        @ model.output
        * model.sharpness
        * min(len(buckets), model.longest) ** model.length_power
    )

    language, score, _ = model.predict(text, min_score=0.5)

    assert to_multiset(
        np.concatenate([*hash_subwords(text, bits)]).tolist()
    ) == to_multiset(buckets)
    assert language == model.languages[logits.argmax()]
    assert score == pytest.approx(1 / np.exp(logits - logits.max()).sum(), rel=1e-4)


def test_job_is_accurate_on_held_out_documents(spark, sample_data):
    results = index_by_id(jobs.document_languages(spark, sample_data))
    docs = read_rows(sample_data, "documents")

    assert all(
        results[doc["doc_id"]]["held_out"]
        == (zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0)
        for doc in docs
    )
    held_out = [doc for doc in docs if results[doc["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [results[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.97
    )
    assert np.mean([row["rejected"] for row in results.values()]) < 0.01
    assert all(0 <= row["score"] <= 1 for row in results.values())


def test_training_is_independent_of_held_out_labels_source_and_partitioning(
    spark, tiny_data
):
    docs_df = jobs.read_documents(spark, tiny_data)
    masked_lang = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, "xx"
    ).otherwise(F.col("lang"))

    baseline, retrained = map(
        jobs.language_model,
        (
            docs_df,
            docs_df.withColumn("lang", masked_lang).drop("source").repartition(3),
        ),
    )

    assert baseline.languages == retrained.languages and np.array_equal(
        baseline.embeddings, retrained.embeddings
    )


def test_scores_are_calibrated(model):
    cases = [
        (label, generate_text(5000 + n, 1 + n % 3, letters))
        for label, letters in ALPHABETS.items()
        for n in range(700)
    ]
    predictions = [model.predict(text, 0.8) for _, text in cases]
    correct = np.array(
        [language == label for (language, _, _), (label, _) in zip(predictions, cases)]
    )
    scores, rejected = (
        np.array([prediction[index] for prediction in predictions]) for index in (1, 2)
    )

    assert abs(scores.mean() - correct.mean()) < 0.05
    assert correct[~rejected].mean() > 0.9 > correct[rejected].mean()


def test_unknown_script_is_rejected_but_still_gets_a_prediction(model):
    language, _, rejected = model.predict(generate_text(0, 200, "абвгдежзик"), 0.5)
    assert rejected and language in ALPHABETS


def test_subwords_respect_word_boundaries_regardless_of_chunk_size(monkeypatch):
    def get_buckets(text: str) -> list[int]:
        return sorted(np.concatenate([*hash_subwords(text, 18)]))

    unchunked = get_buckets("Ab, cde 7 f")
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", 3)

    assert len(get_buckets("ab")) == len(
        ["a", "b", "<a", "ab", "b>", "<ab", "ab>", "<ab>"]
    )
    assert (
        get_buckets("Ab, cde 7 f")
        == unchunked
        == sorted(get_buckets("f") + get_buckets("cde") + get_buckets("ab"))
    )


def test_edge_case_rows_are_preserved_and_long_text_is_not_truncated(frame, model):
    short_text = generate_text(1, 30, ALPHABETS["one"])
    long_text = generate_text(1, 20_000, ALPHABETS["one"]) + generate_text(
        1, 80_000, ALPHABETS["two"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² !"),
        (4, short_text),
        (4, short_text),
        (None, long_text),
    ]
    docs_df = with_conflicting_columns(frame(TEXT_SCHEMA, rows))

    result_df = identify_languages(docs_df, model).selectExpr(
        "doc_id", "lang_pred", "score > 0", "rejected"
    )

    undetermined = [(doc_id, "und", False, True) for doc_id in (1, 2, 3)]
    identified = [
        (4, "one", True, False),
        (4, "one", True, False),
        (None, "two", True, False),
    ]
    assert to_multiset(result_df) == to_multiset(undetermined + identified)
    assert to_multiset(drop_rejected(docs_df, model)) == to_multiset(
        docs_df.where("length(text) > 9")
    )


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0.0, False)), ("xx", ("xx", 1.0, False))]
)
def test_model_with_at_most_one_language_accepts_text_with_letters(
    frame, label, expected
):
    docs_df = frame(DOCUMENT_SCHEMA, [(1, "some words", label, None)])
    assert to_multiset(
        identify_languages(docs_df, train_language_model(docs_df)).drop("doc_id")
    ) == to_multiset([expected])
