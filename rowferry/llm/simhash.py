"""Near-duplicate detection with SimHash: documents are linked if their fingerprints have a small Hamming distance.

Texts are lowercased (A-Z only) and split into word shingles. A text shorter than one shingle forms a single shingle.
A null or blank text has fingerprint zero and is linked like any other. Texts are never truncated.
Rows with a null or duplicate id are treated as ordinary documents; a non-null id always takes precedence over a null.
An empty input yields an empty result. Extra columns are supported, regardless of their names.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.llm.components import min_value_per_component
from rowferry.llm.corpus import text_or_empty
from rowferry.llm.hamming import FINGERPRINT_BITS, link_fingerprints
from rowferry.llm.tasks import Columns, map_slices, get_column_type, to_utf8_bytes
from rowferry.operators.grouping import first_per_key
from rowferry.operators.salting import broadcast_or_salted_join
from rowferry.session import stage_as_table

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: a bit is set if it is set in more than half of the shingles' XXH64s, counting duplicates."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, bigint ``fingerprint`` and ``component_id``, the minimum id in its connected component."""
    clustered = _group(docs, shingle_words, max_distance, id_column, text_column)
    return clustered.select(
        F.col("key.id").alias(id_column),
        *alias_columns(fingerprint="node", component_id="leader.id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the minimum id from each cluster of near duplicates, breaking ties by content."""
    clustered = _group(docs, shingle_words, max_distance, id_column, text_column)
    is_leader = F.bool_or(F.col("key") == F.col("leader"))
    duplicate_keys = (
        clustered.groupBy("key")
        .agg(*alias_columns(leads=is_leader, rows=F.count("*")))
        .where("rows > 1 OR NOT leads")
    )
    duplicate_keys = stage_as_table(duplicate_keys.select("key", "leads"))

    keyed_rows = docs.select(F.struct("*").alias("row"), _key(id_column, text_column))
    flagged = broadcast_or_salted_join(
        keyed_rows, duplicate_keys, ["key"], "left", spread_by="key"
    )
    deduplicated = flagged.where(F.isnull("leads")).select("row")
    if not duplicate_keys.where("leads").isEmpty():
        tied_leaders = flagged.where("leads").withColumn("content", F.to_json("row"))
        deduplicated = deduplicated.union(
            first_per_key(tied_leaders, ["key"], ["content"]).select("row")
        )
    return deduplicated.select("row.*")


def _key(id_column: str, text_column: str) -> Column:
    """Build a document key that distinguishes different texts sharing an id and sorts null ids last."""
    key_fields = alias_columns(
        unnamed=F.isnull(id_column),
        id=id_column,
        content=F.xxhash64(text_or_empty(text_column)),
    )
    return F.struct(*key_fields).alias("key")


def _group(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's ``key``, its fingerprint as ``node``, and the minimum key in its cluster as ``leader``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_texts(batch: pa.RecordBatch) -> Columns:
        return {
            "key": batch["key"],
            "node": [
                fingerprint(text, shingle_words)
                for text in to_utf8_bytes(batch["text"])
            ],
        }

    texts = docs.select(
        _key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    hashed = stage_as_table(
        map_slices(
            texts, hash_texts, f"key {get_column_type(texts, 'key')}, node bigint"
        )
    )
    # Deduplicate fingerprints so each is searched only once, however many documents share it.
    nodes = stage_as_table(
        hashed.groupBy("node").agg(
            *alias_columns(first=F.min("key"), rows=F.count("*"))
        )
    )
    component_min_keys = min_value_per_component(
        nodes, link_fingerprints(nodes.select("node"), max_distance), "first"
    )

    duplicate_nodes = nodes.join(component_min_keys, "node", "left").where(
        "rows > 1 OR least IS NOT NULL"
    )
    leaders = stage_as_table(
        duplicate_nodes.select("node", F.coalesce("least", "first").alias("leader"))
    )
    with_leaders = broadcast_or_salted_join(
        hashed, leaders, ["node"], "left", spread_by="key"
    )
    return with_leaders.withColumn("leader", F.coalesce("leader", "key"))
