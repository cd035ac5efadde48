"""Shared test data and helpers for the LLM operator tests."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_NAMES = """
    id row key node leads leader content locator digest first size draw epochs target weight copies kind spans block
    host shard label score rejected token_ids vector n_links component_id kept _metadata _lane
    word words n item probe shingle depth length band parent
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_NAMES))


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows as dictionaries, keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        min_label, max_label = sorted((labels[left], labels[right]))
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels
