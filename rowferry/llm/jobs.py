"""Jobs that run each operator with its production settings on a full table in a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
Jobs return narrow rows, with digests in place of large outputs. Where a result is deterministic and expressible in
SQL, ``sql/<job>.sql`` contains the equivalent query.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.errors import SetupError
from rowferry.functions.columns import alias_columns
from rowferry.llm.bpe import ID_BYTES, Vocabulary
from rowferry.llm.decontamination import Benchmark, OverlapConfig
from rowferry.llm.embedding_dedup import find_near_duplicate_vectors
from rowferry.llm.exact_dedup import ExactDedup
from rowferry.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from rowferry.llm.main_text import extract_main_text
from rowferry.llm.mixing import Mixture
from rowferry.llm.pii import detect_pii
from rowferry.llm.pii_kinds import PII_KINDS
from rowferry.llm.prefix_trie import PrefixTrie, build_trie
from rowferry.llm.secret_scan import BASE_RULES, find_secrets, train_secret_tagger
from rowferry.llm.simhash import find_near_duplicates
from rowferry.llm.spelling import group_variants, extract_words
from rowferry.llm.substring_dedup import remove_repeated_passages
from rowferry.llm.tokenizing import round_trip
from rowferry.session import new_run_folder
from rowferry.sources.stores import ParquetStore

SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
SPELLING_PARAMS = {"min_length": 5, "min_count": 3, "min_ratio": 2}
DEFAULT_MIXTURE = Mixture(weights=(5, 2, 1), budget=1.0, max_epochs=3)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near duplicates."""
    grouped = find_near_duplicates(read_documents(spark, data_dir), **SIMHASH_PARAMS)
    return grouped.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Map each document to the copy retained by exact deduplication. With ``state_dir``, reruns read only new files."""
    table_path = ParquetStore(spark, data_dir).location("documents").path
    return (
        ExactDedup(spark, table_path, state_dir or new_run_folder(spark))
        .catch_up()
        .verdicts()
        .drop("locator")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 5, 2, 1 and at most 3 epochs."""
    return DEFAULT_MIXTURE.allocation(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the PII spans in each document."""
    return _build_span_report(
        detect_pii(read_documents(spark, data_dir)),
        [kind.name for kind in PII_KINDS if kind.base],
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(ParquetStore(spark, data_dir).read("pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "template_words",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with 20% of the documents held out."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, language_model(docs))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    return tokenize(read_documents(spark, data_dir), tokenizer_dir).drop("token_ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the passwords, keys and tokens in each document."""
    docs = read_documents(spark, data_dir)
    return _build_span_report(
        find_secrets(docs, train_secret_tagger(docs)), list(BASE_RULES)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 35 words, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir), window=35)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with a cosine similarity of at least 0.95, and flag the first of each component as kept."""
    grouped = find_near_duplicate_vectors(
        ParquetStore(spark, data_dir).read("embeddings"), threshold=0.95
    )
    return grouped.withColumn("kept", F.equal_null("vec_id", "component_id"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarise the matching items."""
    benchmark = Benchmark(
        ParquetStore(spark, data_dir).read("benchmark"), OverlapConfig(window=10)
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    metrics = alias_columns(
        n_items=F.size(item_ids).cast("bigint"),
        items_sha256=F.sha2(F.array_join(item_ids, ","), 256),
        contaminated=F.col("n_hit") > 0,
    )
    return benchmark.find_in(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_hit", *metrics
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the documents to the more frequent spelling, at edit distance 1, that it is a variant of."""
    return group_variants(
        extract_words(read_documents(spark, data_dir)), **SPELLING_PARAMS
    )


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, the number of conversations sharing it, and the words saved."""
    return build_trie_report(
        build_trie(ParquetStore(spark, data_dir).read("conversations"))
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return one row per trie node, identified by its depth and minimum member."""
    return trie.with_end_digests().drop("node", "parent")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetStore(spark, data_dir).read("documents")


def language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the documents that are not held out."""
    return train_language_model(docs.where(~_is_held_out()))


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``n_tokens``, both digests and packed ``token_ids`` per row. The directory defaults to $TOKENIZER_DIR."""
    if not (vocab_dir := tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise SetupError(
            f"name the folder that holds {RANK_FILE}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    digests = alias_columns(
        n_tokens=(F.length("token_ids") / ID_BYTES).cast("bigint"),
        ids_sha256=F.sha2("token_ids", 256),
        decoded_sha256=F.sha2("decoded", 256),
    )
    return round_trip(
        docs, Vocabulary.from_rank_file(Path(vocab_dir) / RANK_FILE)
    ).select("doc_id", *digests, "token_ids")


def _is_held_out() -> Column:
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0))


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    span_columns = alias_columns(
        base_sha256=F.sha2(serialize_spans(base_spans), 256),
        spans=serialize_spans(F.col("spans")),
    )
    return detections.select("doc_id", *map(count_spans, base_kinds), *span_columns)
