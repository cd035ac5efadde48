"""Encode documents into token ids and decode them back to text, without a shuffle.

Token ids are either an ``array<int>`` or *packed*: a single binary value of little-endian unsigned 32-bit integers,
the format that training jobs read. Null text is treated as empty and produces no ids, and null ids decode to an
empty string. Text is never truncated. Every input row produces one output row, including duplicates and rows with a
null id. Empty input produces an empty result, and extra columns are ignored regardless of their names.

Each Python worker caches its transducer across tasks, up to a fixed size limit, and releases it when the worker
switches to a different workload.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowferry.functions.columns import alias_columns
from rowferry.llm.bpe import Encoder, StreamDecoder, Vocabulary
from rowferry.llm.corpus import select_id_and_text
from rowferry.llm.tasks import Columns, map_slices, get_column_type, get_worker_resource

_DECODE_BATCH_SIZE = 4096


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and return its id and ``token_ids``."""

    def encode(batch: pa.RecordBatch) -> Columns:
        encoded = get_worker_resource(Encoder, vocabulary).encode_all(
            batch["text"].to_pylist()
        )
        return {
            "id": batch["id"],
            "token_ids": [
                ids if packed else np.frombuffer(ids, "<i4") for ids in encoded
            ],
        }

    texts_df = select_id_and_text(docs, id_column, text_column)
    schema = f"id {get_column_type(texts_df, 'id')}, token_ids {'binary' if packed else 'array<int>'}"
    return map_slices(texts_df, encode, schema).toDF(id_column, "token_ids")


def decode_ids(
    df: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Return each row's id and ``decoded`` text. Accepts packed or unpacked token ids."""

    def decode(batch: pa.RecordBatch) -> Columns:
        decoder = get_worker_resource(StreamDecoder, vocabulary)
        return {
            "id": batch["id"],
            "decoded": [
                _decode(decoder, ids or []) for ids in batch["ids"].to_pylist()
            ],
        }

    encoded_df = df.select(*alias_columns(id=id_column, ids=ids_column))
    return map_slices(
        encoded_df, decode, f"id {get_column_type(encoded_df, 'id')}, decoded string"
    ).toDF(id_column, "decoded")


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode each document in one pass, returning its id, packed ``token_ids`` and ``decoded`` text."""

    def encode_and_decode(batch: pa.RecordBatch) -> Columns:
        encoded = get_worker_resource(Encoder, vocabulary).encode_all(
            batch["text"].to_pylist()
        )
        decoder = get_worker_resource(StreamDecoder, vocabulary)
        return {
            "id": batch["id"],
            "token_ids": encoded,
            "decoded": [_decode(decoder, ids) for ids in encoded],
        }

    texts_df = select_id_and_text(docs, id_column, text_column)
    schema = f"id {get_column_type(texts_df, 'id')}, token_ids binary, decoded string"
    return map_slices(texts_df, encode_and_decode, schema).toDF(
        id_column, "token_ids", "decoded"
    )


def _decode(decoder: StreamDecoder, ids: bytes | list[int]) -> str:
    ids = np.frombuffer(ids, "<u4") if isinstance(ids, bytes) else np.array(ids, object)
    parts = [
        decoder.feed(ids[start : start + _DECODE_BATCH_SIZE].tolist())
        for start in range(0, len(ids), _DECODE_BATCH_SIZE)
    ]
    return "".join([*parts, decoder.finish()])
