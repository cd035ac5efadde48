"""Pre-tokenization for byte-level BPE: split text into separately encoded pieces, exactly as tiktoken does."""

import re
from collections.abc import Iterator
from itertools import islice

import regex

PIECES_AT_ONCE = 2**17

# Letters, numbers and marks added after Unicode 16.0, the version that tiktoken supports.
NEWER_CODE_POINTS = """
    558 58B-58C 5C8-5C9 88F B53-B54 C5C CDC 1ACF-1AF0 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ECB-10ECF 10ED9-10EEE 10EF0-10EFB 11B0A 11B60-11B67 11DB0-11DDB 11DE0-11DE9
    11DF0-11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D127-1D128 1D250-1D252 1D25B-1D25C 1D25F 1D280-1D281 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6F5 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-33479 3D000-3FC3F
"""
# A permanent Unicode noncharacter, so it matches the same character classes as an unassigned code point.
_UNASSIGNED_CHAR = chr(0xFFFF)


def _build_char_class(code_points: list[str]) -> str:
    return "".join(
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in code_points
    )


_NEWER_RANGES = NEWER_CODE_POINTS.split()
# The regex engine checks non-BMP ranges one by one, so prefilter with a single range covering all supplementary planes.
_BMP_RANGES = [span for span in _NEWER_RANGES if len(span.partition("-")[0]) <= 4]
_NEWER_CHAR_PATTERN = re.compile(
    f"[{_build_char_class([*_BMP_RANGES, '10000-10FFFF'])}](?<=[{_build_char_class(_NEWER_RANGES)}])"
)


class PreTokenizer:
    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)

    def pieces(self, text: str) -> Iterator[list[str]]:
        """Yield the pattern's matches in order, in batches of bounded size."""
        masked_text = (
            _NEWER_CHAR_PATTERN.sub(_UNASSIGNED_CHAR, text)
            if not text.isascii() and _NEWER_CHAR_PATTERN.search(text)
            else text
        )
        if masked_text is text and len(text) <= PIECES_AT_ONCE:
            yield self._pattern.findall(text, concurrent=False)
            return
        matches = self._pattern.finditer(masked_text, concurrent=False)
        while pieces := [
            text[match.start() : match.end()]
            for match in islice(matches, PIECES_AT_ONCE)
        ]:
            yield pieces
