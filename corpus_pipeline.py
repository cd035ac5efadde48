"""Pipeline that turns raw documents into the token IDs of a training mixture.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
return full rows and pass extra columns through unchanged. Null text is treated as empty, text is never truncated,
and empty input produces empty output. Each stage documents how it handles duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from rowferry.llm import jobs
from rowferry.llm.exact_dedup import drop_exact_duplicates
from rowferry.llm.language_id import drop_rejected
from rowferry.llm.simhash import drop_near_duplicates
from rowferry.session import Scratch, stage_as_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no identifiable language. Identical texts get the same result."""
    return drop_rejected(docs, jobs.language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row with the highest ID, even if rows are duplicated."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per connected component of SimHash matches, even if rows are duplicated."""
    return drop_near_duplicates(docs, **jobs.SIMHASH_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, keeping its ID. Duplicates are sampled equally."""
    return jobs.DEFAULT_MIXTURE.sample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token IDs, token count, and hashes of the IDs and decoded text per row, including duplicates."""
    return jobs.tokenize(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory.

    A stage's input and temporary tables are deleted once its output is written, so only the final output remains.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return jobs.read_documents(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        with Scratch(spark) as scratch:
            return scratch.keep(
                stage_as_table(stage(spark, run_stages(upstream_stages), sf_dir))
            )

    return run_stages(STAGES)
