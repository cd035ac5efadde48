import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rowferry.llm import spelling
from rowferry.llm.spelling import group_variants, extract_words
from tests.llm.support import TEXT_SCHEMA, with_conflicting_columns
from tests.support import to_multiset


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force(
    words: list[str | None], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    forms = {
        word: other
        for word, other in top_neighbour.items()
        if other and counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def test_variants_resolve_to_most_frequent_spelling(frame):
    counts = {
        "colour": 24,
        "color": 12,
        "colon": 6,
        "colons": 3,
        "dolor": 7,
        "coloar": 2,
        "colo": 99,
        "apart": 3,
    }

    variants_df = group_variants(frame("word string", list(Counter(counts).elements())))

    assert to_multiset(variants_df) == to_multiset(
        [
            ("colour", None, "colour", 24, 1, None),
            ("color", "colour", "colour", 12, 3, 24),
            ("colon", "color", "colour", 6, 2, 12),
            ("colons", "colon", "colour", 3, 1, 6),
            ("dolor", None, "dolor", 7, 1, None),
            ("apart", None, "apart", 3, 0, None),
        ]
    )


@pytest.mark.parametrize("tile_side", [3, 1024])
def test_dense_vocabulary_matches_brute_force_regardless_of_tile_size(
    frame, many_partitions, tile_side
):
    rng = Random(tile_side)
    spellings = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("a￮\U0001f600", repeat=length)
    ]
    words = [
        word
        for word in rng.sample(spellings, 500)
        for _ in range(2 ** rng.randrange(6))
    ]

    variants_df = group_variants(
        frame("word string", words), min_length=0, min_count=1, tile_side=tile_side
    )

    assert to_multiset(variants_df) == to_multiset(brute_force(words, 1, 1))


def test_handles_edge_case_words(frame):
    long_word = "ab" * 3000
    cjk_word = "".join(map(chr, range(0x4E00, 0x4F00)))
    counts = {
        None: 9,
        "": 9,
        long_word: 6,
        long_word[:-1]: 3,
        "ba" + long_word[2:]: 3,
        cjk_word: 3,
        cjk_word[:99] + "x" + cjk_word[100:]: 6,
    }
    counts |= {"tiedb": 6, "tieda": 6, "tiedé": 3, "listen": 3, "silent": 9}
    counts |= {"chain" + "s" * step: 3 * 2**step for step in range(7)}
    words = list(Counter(counts).elements())

    variants_df = group_variants(
        with_conflicting_columns(frame("term string", words)), word_column="term"
    )

    assert to_multiset(variants_df) == to_multiset(brute_force(words))
    assert {
        ("tiedé", "tieda", "tieda", 3, 2, 6),
        ("chain", "chains", "chainssssss", 3, 1, 6),
    } <= set(to_multiset(variants_df))


def test_extract_words_splits_on_non_letters_and_lowercases_ascii_only(frame):
    rows = [
        (1, "École, ÉCOLE;x2y"),
        (None, "Twice"),
        (None, "Twice"),
        (2, None),
        (3, ""),
    ]

    words_df = extract_words(with_conflicting_columns(frame(TEXT_SCHEMA, rows)))

    assert to_multiset(words_df) == to_multiset(
        [
            (1, "École"),
            (1, "École"),
            (1, "x"),
            (1, "y"),
            (None, "twice"),
            (None, "twice"),
        ]
    )


@pytest.mark.parametrize(("chars_per_part", "length"), [(3, 500), (2**16, 300_000)])
def test_chunking_long_text_preserves_word_boundaries(
    frame, monkeypatch, chars_per_part, length
):
    monkeypatch.setattr(spelling, "_CHARS_PER_PART", chars_per_part)
    text = "".join(Random(0).choices("abé \n\U0001f600", k=length)) + "c" * (
        2 * chars_per_part + 1
    )

    assert to_multiset(
        extract_words(frame(TEXT_SCHEMA, [(1, text)])).select("word")
    ) == to_multiset(re.findall("[abcé]+", text))


def test_gram_matrix_filter_keeps_only_pairs_within_squared_distance_two():
    words = ["stone", "stone", "stones", "stane", "notes", "stand", "stoness"]
    letter_counts = spelling._Spellings.of(pa.chunked_array([words])).letter_counts()

    ((members, probes),) = spelling._find_candidate_pairs(
        letter_counts, np.arange(len(words)) > 0, np.array([len(words)])
    )

    assert (set(members), [words[probe] for probe in probes]) == (
        {0},
        ["stone", "stones", "stane", "notes"],
    )


def test_rejects_min_ratio_that_allows_cycles(frame):
    with pytest.raises(ValueError, match="ratio"):
        group_variants(frame("word string", []), min_ratio=1)
