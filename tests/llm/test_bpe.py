import codecs
import hashlib
import os
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import jobs
from rowferry.llm.bpe import Encoder, StreamDecoder, Transducer, Vocabulary
from rowferry.llm.pieces import PreTokenizer
from rowferry.llm.tokenizing import decode_ids, encode_texts, round_trip
from tests.llm.support import (
    TEXT_SCHEMA,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

BYTE_TOKENS = tuple(bytes([byte]) for byte in range(256))
CHARACTERS = "aethn é世界ไทยЖ0٣.!-\t\n\x00\x1c\x85\xa0\U0001f600"
examples = settings(max_examples=200, deadline=None, derandomize=True, database=None)


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(
        Path(os.environ[jobs.TOKENIZER_DIR_ENV_VAR]) / jobs.RANK_FILE
    )


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return Encoder(vocabulary), build_tiktoken_encoding(vocabulary)


def test_token_digests_job_matches_tiktoken(spark, tiny_data, encoders):
    def build_expected_row(doc: dict) -> tuple:
        ids = encoders[1].encode_ordinary(doc["text"])
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(ids), doc["text"].encode())
        ]
        return doc["doc_id"], len(ids), *digests

    assert to_multiset(jobs.token_digests(spark, tiny_data)) == to_multiset(
        list(map(build_expected_row, read_rows(tiny_data, "documents")))
    )


@examples
@given(
    st.lists(st.sampled_from([*CHARACTERS, "  ", "'s", "'ll", "ing", "<|endoftext|>"]))
)
def test_encode_matches_tiktoken_for_arbitrary_text(encoders, parts):
    encoder, reference = encoders
    assert encoder.encode("".join(parts)) == pack_token_ids(
        reference.encode_ordinary("".join(parts))
    )


@examples
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("abc", max_size=60),
)
def test_transducer_matches_tiktoken_for_arbitrary_ranks_with_cache_eviction(
    tokens, piece
):
    vocabulary = Vocabulary(BYTE_TOKENS + tuple(token.encode() for token in tokens))
    encoded = Transducer(vocabulary, max_transitions=5).encode(piece.encode())
    assert encoded == pack_token_ids(
        build_tiktoken_encoding(vocabulary).encode_ordinary(piece)
    )


@examples
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=25),
    st.integers(0, 2**32 - 1),
    st.sampled_from([5, 10_000]),
)
def test_transducer_batch_encoding_matches_tiktoken_for_arbitrary_ranks(
    tokens, seed, max_transitions
):
    vocabulary = Vocabulary(BYTE_TOKENS + tuple(token.encode() for token in tokens))
    rng = np.random.default_rng(seed)
    pieces = [
        "".join(rng.choice(list("abc"), size)) for size in rng.integers(0, 20, 80)
    ]
    expected = list(map(build_tiktoken_encoding(vocabulary).encode_ordinary, pieces))

    ids, counts = Transducer(vocabulary, max_transitions).encode_all(
        pa.array(pieces, pa.large_binary())
    )

    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [""],
        [
            "",
            generate_text(1, 300),
            "",
            " ".join(CHARACTERS),
            generate_text(1, 300),
            "",
        ],
    ],
    ids=len,
)
def test_encode_all_preserves_text_boundaries(encoders, texts):
    encoder, reference = encoders
    assert encoder.encode_all(texts) == [
        pack_token_ids(reference.encode_ordinary(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "piece",
    ["a" * 20_000, "ha" * 9000, generate_text(1, 2000).replace(" ", "")],
    ids=len,
)
def test_lookahead_is_bounded_for_very_long_words(vocabulary, encoders, piece):
    transducer = Transducer(vocabulary)
    state = b""
    max_lookahead = 0
    for byte in piece.encode():
        _, state = transducer.step(state, byte)
        max_lookahead = max(max_lookahead, len(state))

    assert max_lookahead < 64
    assert transducer.encode(piece.encode()) == pack_token_ids(
        encoders[1].encode_ordinary(piece)
    )


@examples
@given(
    st.lists(
        st.sampled_from(
            [
                *map(str.encode, "aé世\U0001f600"),
                b"\xe4\xb8",
                b"\xf0",
                b"\x80",
                b"\xe0\x80",
            ]
        )
    )
)
def test_stream_decoder_matches_incremental_utf8_decoder(parts):
    decoder = StreamDecoder(Vocabulary(BYTE_TOKENS))
    reference = codecs.getincrementaldecoder("utf-8")("replace")
    for byte in b"".join(parts):
        assert decoder.feed([byte]) == reference.decode(bytes([byte]))
    assert decoder.finish() == reference.decode(b"", final=True)


@pytest.mark.parametrize("is_packed", [False, True])
def test_encode_then_decode_preserves_edge_case_rows(frame, vocabulary, is_packed):
    rows = [
        (1, None),
        (2, ""),
        (3, "twin"),
        (3, "twin"),
        (None, " \x00\r\n"),
        (4, "\U0001f600世 " * 40_000),
    ]

    encoded_df = encode_texts(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows)).coalesce(1),
        vocabulary,
        packed=is_packed,
    )

    assert to_multiset(decode_ids(encoded_df, vocabulary)) == to_multiset(
        [(doc_id, text or "") for doc_id, text in rows]
    )


def test_round_trip_returns_ids_and_text_for_edge_case_rows(
    frame, vocabulary, encoders
):
    rows = [
        (1, None),
        (2, ""),
        (3, "twin"),
        (3, "twin"),
        (None, " \x00\r\n"),
        (4, "\U0001f600世 " * 50_000),
    ]

    result_df = round_trip(
        with_conflicting_columns(frame(TEXT_SCHEMA, rows)).coalesce(1), vocabulary
    )

    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    assert to_multiset(result_df) == to_multiset(
        [
            (doc_id, pack_token_ids(encoders[1].encode_ordinary(text)), text)
            for doc_id, text in filled_rows
        ]
    )


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\p{M}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    reference = build_tiktoken_encoding(Vocabulary(BYTE_TOKENS, pattern))

    matched_chars = "".join(
        piece for pieces in PreTokenizer(pattern).pieces(all_chars) for piece in pieces
    )

    assert (
        set(matched_chars) ^ set(reference.decode(reference.encode_ordinary(all_chars)))
        == set()
    )


def test_encode_matches_tiktoken_for_letters_from_newer_unicode_versions(encoders):
    encoder, reference = encoders
    text = "".join(
        f" the{letter}'s {letter}1 .{letter}."
        for letter in "\u088f\u0c5c\ua7ce\U00011de0\U000323b0"
    )
    assert encoder.encode(text) == pack_token_ids(reference.encode_ordinary(text))


def test_encoding_long_text_has_low_memory_overhead(encoders, monkeypatch):
    for module in ("bpe", "pieces"):
        monkeypatch.setattr(f"rowferry.llm.{module}.PIECES_AT_ONCE", 1000)
    (encoder, reference), text = encoders, "one more  line,\n" * 40_000

    tracemalloc.start()
    ids = encoder.encode(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    assert ids == pack_token_ids(
        reference.encode_ordinary(text)
    ) and peak_bytes < 2.5 * len(ids)


def test_decodes_null_array_to_empty_string_and_invalid_ids_to_replacement_char(frame):
    df = frame(
        "doc_id bigint, token_ids array<int>", [(1, None), (2, [97, 999, None, -1])]
    )
    assert to_multiset(decode_ids(df, Vocabulary(BYTE_TOKENS))) == to_multiset(
        [(1, ""), (2, "a" + "\ufffd" * 3)]
    )
