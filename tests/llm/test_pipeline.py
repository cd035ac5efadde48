import hashlib
import os
from collections import Counter
from itertools import cycle
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from rowferry.llm import jobs
from rowferry.llm.bpe import Vocabulary
from rowferry.session import stage_as_table
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    TURN_SCHEMA,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.llm.test_bpe import build_tiktoken_encoding, pack_token_ids
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.support import add_parquet_file, to_multiset, list_staged_tables

# Expected leading columns of each job's output schema.
RESULT_SCHEMAS = {
    jobs.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.exact_duplicate_groups: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    jobs.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    jobs.personal_data_spans: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    jobs.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    jobs.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.secret_spans: (
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    ),
    jobs.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    jobs.embedding_groups: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    jobs.benchmark_hits: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    jobs.spelling_variants: "word string, form string, root string, n bigint, n_near bigint, form_n bigint",
    jobs.shared_openings: (
        "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string"
    ),
    corpus_pipeline.run: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, token_ids binary",
}


@pytest.mark.parametrize("job", RESULT_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, tmp_path, job):
    add_parquet_file(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, [])
    add_parquet_file(
        tmp_path / "pages.parquet", "page_id bigint, url string, html string", []
    )
    add_parquet_file(
        tmp_path / "embeddings.parquet", "vec_id bigint, embedding array<float>", []
    )
    add_parquet_file(tmp_path / "benchmark.parquet", "item_id bigint, text string", [])
    add_parquet_file(tmp_path / "conversations.parquet", TURN_SCHEMA, [])

    result_df = job(spark, str(tmp_path))

    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(RESULT_SCHEMAS[job])
    assert result_df.collect() == []


def test_each_stage_processes_previous_stage_output(spark, frame):
    long_text = generate_text(1, 3000)
    duplicate_text = generate_text(2, 50)
    rows = [(n, generate_text(n, 50), "xx", "large") for n in range(100, 400)]
    rows += [(1, None, None, None), (2, "12 34", "xx", "large")]
    rows += [
        (3, long_text.upper(), "xx", "large"),
        (4, long_text, "xx", "large"),
        (5, long_text + " end", None, "large"),
    ]
    rows += [
        (6, duplicate_text, "xx", None),
        (6, duplicate_text, "xx", None),
        (None, generate_text(3, 50), "xx", None),
    ]
    stage_dfs = [with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows))]

    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage_as_table(stage(spark, stage_dfs[-1], "unused")))

    input_ids, lang_filtered, exact_deduped, near_deduped, mixed, encoded = (
        to_multiset(df.select("doc_id")) for df in stage_dfs
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert (
        input_ids - lang_filtered,
        lang_filtered - exact_deduped,
        exact_deduped - near_deduped,
    ) == (to_multiset([1, 2]), to_multiset([3, 6]), to_multiset([5]))
    assert mixed[6] == mixed[None] == 3 and set(mixed) <= set(near_deduped)
    assert encoded == mixed


def reference_targets(source_sizes: Counter) -> dict:
    """Return each source's target size using cyclic weights 5, 2, 1, capped at three epochs with the excess redistributed."""
    weights, capped = (
        dict(
            zip(
                sorted(source_sizes, key=lambda source: (source is None, source)),
                cycle([5, 2, 1]),
            )
        ),
        {},
    )
    while True:
        size_per_weight = (source_sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in weights.keys() - capped
        )
        targets = {
            source: weight * size_per_weight for source, weight in weights.items()
        } | capped
        if not (
            newly_capped := {
                source: 3 * size
                for source, size in source_sizes.items()
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= newly_capped


def test_pipeline_matches_brute_force_and_cleans_up_intermediate_tables(
    spark, tiny_data, tmp_path
):
    input_rows = [
        (doc["doc_id"], doc["text"], doc["lang"], doc["source"])
        for doc in read_rows(tiny_data, "documents")
    ]
    whitespace_variants = [
        (10**6 + doc_id, text.replace(" ", "  "), *labels)
        for doc_id, text, *labels in input_rows[:20]
    ]
    add_parquet_file(
        tmp_path / "documents.parquet",
        DOCUMENT_SCHEMA,
        [*input_rows, *whitespace_variants, (-1, "12 34", None, None)],
    )
    model = jobs.language_model(jobs.read_documents(spark, str(tmp_path)))
    docs = sorted(read_rows(str(tmp_path), "documents"), key=lambda doc: doc["doc_id"])
    lang_filtered = [
        doc for doc in docs if not model.predict(doc["text"], min_score=0.5)[2]
    ]
    exact_deduped = sorted(
        {doc["text"].encode().lower(): doc for doc in lang_filtered}.values(),
        key=lambda doc: doc["doc_id"],
    )
    components = reference_components(
        np.array(
            [reference_fingerprint(doc["text"]) for doc in exact_deduped], np.uint64
        ),
        3,
    )
    near_deduped = {
        exact_deduped[min_index]["doc_id"]: exact_deduped[min_index]
        for min_index in components
    }
    reference_encoding = build_tiktoken_encoding(
        Vocabulary.from_rank_file(Path(os.environ["TOKENIZER_DIR"]) / jobs.RANK_FILE)
    )
    tables_before = list_staged_tables(spark)

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert len(list_staged_tables(spark) - tables_before) == 1 and len(
        near_deduped
    ) < len(exact_deduped) < len(lang_filtered) < len(docs)
    for doc_id, *encoded in rows:
        text = near_deduped[doc_id]["text"]
        packed_ids = pack_token_ids(reference_encoding.encode_ordinary(text))
        assert encoded == [
            len(packed_ids) // 4,
            *(
                hashlib.sha256(payload).hexdigest()
                for payload in (packed_ids, text.encode())
            ),
            packed_ids,
        ]
    copy_counts = Counter(row.doc_id for row in rows)
    doc_sizes = {
        doc_id: len(doc["text"].encode().split())
        for doc_id, doc in near_deduped.items()
    }
    source_sizes = sum(
        (
            Counter({doc["source"]: doc_sizes[doc_id]})
            for doc_id, doc in near_deduped.items()
        ),
        Counter(),
    )
    for source, target in reference_targets(source_sizes).items():
        source_doc_ids, epochs = [
            doc_id
            for doc_id in near_deduped
            if near_deduped[doc_id]["source"] == source
        ], target // source_sizes[source]
        assert {copy_counts[doc_id] for doc_id in source_doc_ids} <= {
            epochs,
            epochs + 1,
        }
        assert (
            abs(
                sum(
                    copy_counts[doc_id] * doc_sizes[doc_id] for doc_id in source_doc_ids
                )
                - target
            )
            <= max(map(doc_sizes.get, source_doc_ids)) / 2
        )
