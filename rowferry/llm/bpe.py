"""Byte-level byte-pair encoding (BPE) as a finite-state transducer, with a streaming decoder."""

import base64
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.arrays import concat_ranges, segment_offsets
from rowferry.llm.pieces import PIECES_AT_ONCE, PreTokenizer

# Pre-tokenizes text into independently encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Token ids are packed as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

# Well-formed UTF-8 (Unicode, table 3-7): lead byte range, number of continuation bytes, second byte range.
_UTF8_SEQUENCES = (
    (0xC2, 0xDF, 1, 0x80, 0xBF),
    (0xE0, 0xE0, 2, 0xA0, 0xBF),
    (0xE1, 0xEC, 2, 0x80, 0xBF),
    (0xED, 0xED, 2, 0x80, 0x9F),
    (0xEE, 0xEF, 2, 0x80, 0xBF),
    (0xF0, 0xF0, 3, 0x90, 0xBF),
    (0xF1, 0xF3, 3, 0x80, 0xBF),
    (0xF4, 0xF4, 3, 0x80, 0x8F),
)
_UTF8_STATE_BY_LEAD_BYTE = {
    lead: tuple(state)
    for first, last, *state in _UTF8_SEQUENCES
    for lead in range(first, last + 1)
}
_UTF8_BOUNDARY_STATE = (0, 0, 0)
_NO_MERGE = 2 ** (8 * ID_BYTES)

# The transducer's input alphabet is the 256 byte values plus this end-of-piece sentinel.
_END_SENTINEL = 256
_PAGE_SIZE = 16
_PAGES_PER_STATE = _END_SENTINEL // _PAGE_SIZE + 1
# Below this many pieces, a vectorized step is slower than stepping each piece individually.
_MIN_VECTORIZED_PIECES = 24
_MERGE_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """BPE ``tokens`` indexed by id, with ``None`` for unused ids. Lower ids have higher merge priority."""

    tokens: tuple[bytes | None, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if not {bytes([byte]) for byte in range(256)} <= set(self.tokens):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a vocabulary from a local file with one base64-encoded token and its rank per line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            tuple(map(tokens_by_rank.get, range(max(tokens_by_rank) + 1))), pattern
        )


class _TransitionTable:
    """A transducer's compiled transitions, stored in flat arrays for vectorized lookup.

    A symbol's high bits select one of the state's pages, and its low bits a transition on that page. Pages are
    allocated lazily, so a state takes far less memory than a dense row. Page 0 and transition 0 mean "not compiled yet".
    """

    def __init__(self) -> None:
        self.pending: list[bytes] = []
        self._states: dict[bytes, int] = {}
        self._pages = array("i")
        self._moves = array("i", [0] * _PAGE_SIZE)
        self._targets = array("i", [0])
        self._output_ends = array("i", [0])
        self._outputs = array("i")

    def __len__(self) -> int:
        return len(self._targets) - 1

    def state(self, pending: bytes) -> int:
        """Return the id of the state for these pending bytes, creating the state if needed."""
        if (state := self._states.setdefault(pending, len(self.pending))) == len(
            self.pending
        ):
            self.pending.append(pending)
            self._pages.fromlist([0] * _PAGES_PER_STATE)
        return state

    def add(
        self, state: int, symbol: int, output: Sequence[int], pending: bytes
    ) -> int:
        """Add a transition that emits ``output`` and leads to the state for ``pending``, and return its id."""
        slot = state * _PAGES_PER_STATE + symbol // _PAGE_SIZE
        if not self._pages[slot]:
            self._pages[slot] = len(self._moves)
            self._moves.fromlist([0] * _PAGE_SIZE)
        self._moves[self._pages[slot] + symbol % _PAGE_SIZE] = transition = len(
            self._targets
        )
        self._targets.append(self.state(pending))
        self._outputs.extend(output)
        self._output_ends.append(len(self._outputs))
        return transition

    def find(self, state: int, symbol: int) -> int:
        return self._moves[
            self._pages[state * _PAGES_PER_STATE + symbol // _PAGE_SIZE]
            + symbol % _PAGE_SIZE
        ]

    def find_all(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        pages = np.asarray(self._pages)[
            states * _PAGES_PER_STATE + symbols // _PAGE_SIZE
        ]
        return np.asarray(self._moves)[pages + symbols % _PAGE_SIZE]

    def take(self, transition: int) -> tuple[Sequence[int], bytes]:
        """Return the token ids a transition emits and the bytes it leaves pending."""
        return (
            self._outputs[
                self._output_ends[transition - 1] : self._output_ends[transition]
            ],
            self.pending[self._targets[transition]],
        )

    def take_all(
        self, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token ids the transitions emit, the count per transition, and the target states."""
        ends = np.asarray(self._output_ends)
        starts = ends[transitions - 1]
        counts = ends[transitions] - starts
        return (
            np.asarray(self._outputs)[concat_ranges(starts, counts)],
            counts,
            np.asarray(self._targets)[transitions],
        )


class Transducer:
    """Reads a piece byte by byte and emits each token as soon as no later byte can change it.

    The nondeterministic automaton tracks candidate start offsets for the token containing the latest byte. A candidate
    is viable while the bytes from that offset are a prefix of some token. It also determines the encoding of all earlier
    bytes, because merges never cross a final token boundary. A deterministic state represents all viable candidates
    and is keyed by the pending bytes. A transition emits the tokens common to all candidates, so the lookahead depends
    on the vocabulary and not on the length of the piece.

    Transitions are compiled lazily on first use. The table is reset once it reaches ``max_transitions``.
    """

    def __init__(self, vocabulary: Vocabulary, max_transitions: int = 750_000) -> None:
        self._ranks = {
            token: rank for rank, token in enumerate(vocabulary.tokens) if token
        }
        self._tokens = pa.array(
            [token or None for token in vocabulary.tokens], pa.large_binary()
        )
        self._beginnings = {
            token[:end] for token in self._ranks for end in range(1, len(token) + 1)
        }
        self._lengths = [len(token or b"") for token in vocabulary.tokens]
        self._max_transitions = max_transitions
        self._table = _TransitionTable()
        self._merged = lru_cache(_MERGE_CACHE_SIZE)(partial(_bpe_merge, self._ranks))

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece as packed token ids."""
        return self.encode_all(pa.array([piece], pa.large_binary()))[0].tobytes()

    def encode_all(self, pieces: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the token count of each piece.

        Pieces advance in lockstep, one byte per vectorized step, until only a few long ones remain. A piece that
        exactly matches a token is encoded as that token, even if no sequence of merges would produce it.
        """
        sizes = pc.binary_length(pieces).to_numpy()
        ends = np.cumsum(sizes + 1)
        starts = segment_offsets(sizes + 1)
        symbols = np.insert(
            _concat_piece_bytes(pieces).astype(np.int16),
            np.cumsum(sizes),
            _END_SENTINEL,
        )
        # A piece never has more tokens than bytes, so its ids can be written at the same offsets as its symbols.
        ids = np.empty(len(symbols), "<u4")
        exact_match_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts], write_offsets = exact_match_ids, starts + (exact_match_ids >= 0)

        active = np.flatnonzero(exact_match_ids < 0)
        positions, states = starts[active], np.full(len(active), self._table.state(b""))
        while len(active) >= _MIN_VECTORIZED_PIECES:
            output, counts, states = self._step_all(states, symbols[positions])
            ids[concat_ranges(write_offsets[active], counts)] = output
            write_offsets[active] += counts
            has_more = symbols[positions] != _END_SENTINEL
            active, positions, states = (
                active[has_more],
                positions[has_more] + 1,
                states[has_more],
            )
        for piece_idx, position, pending in zip(
            active, positions, [self._table.pending[state] for state in states]
        ):
            output = self._run(pending, memoryview(symbols[position : ends[piece_idx]]))
            ids[write_offsets[piece_idx] : write_offsets[piece_idx] + len(output)] = (
                output
            )
            write_offsets[piece_idx] += len(output)
        return (
            ids[concat_ranges(starts, write_offsets - starts)],
            write_offsets - starts,
        )

    def step(self, pending: bytes, symbol: int) -> tuple[Sequence[int], bytes]:
        """Consume one symbol and return the emitted token ids and the bytes still pending."""
        if len(self._table) >= self._max_transitions:
            self._table = _TransitionTable()
        state = self._table.state(pending)
        return self._table.take(
            self._table.find(state, symbol) or self._compile(state, symbol)
        )

    def _run(self, pending: bytes, symbols: Sequence[int]) -> array:
        ids = array("i")
        for symbol in symbols:
            output, pending = self.step(pending, symbol)
            ids += output
        return ids

    def _step_all(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self._table) >= self._max_transitions:
            pending, self._table = self._table.pending, _TransitionTable()
            states = np.array(
                [self._table.state(pending[state]) for state in states.tolist()]
            )
        transitions = self._table.find_all(states, symbols)
        if (uncompiled := np.flatnonzero(transitions == 0)).size:
            for state, symbol in set(
                zip(states[uncompiled].tolist(), symbols[uncompiled].tolist())
            ):
                self._compile(state, symbol)
            transitions[uncompiled] = self._table.find_all(
                states[uncompiled], symbols[uncompiled]
            )
        return self._table.take_all(transitions)

    def _compile(self, state: int, symbol: int) -> int:
        pending = self._table.pending[state]
        if symbol == _END_SENTINEL:
            return self._table.add(state, symbol, self._merged(pending), b"")
        pending += symbol.to_bytes()
        viable_starts = [
            start
            for start in range(len(pending))
            if pending[start:] in self._beginnings
        ]
        common_ids = (
            ()
            if viable_starts[0] == 0
            else commonprefix(
                [self._merged(pending[:start]) for start in viable_starts]
            )
        )
        return self._table.add(
            state,
            symbol,
            common_ids,
            pending[sum(map(self._lengths.__getitem__, common_ids)) :],
        )


def _bpe_merge(token_ranks: dict[bytes, int], pending: bytes) -> tuple[int, ...]:
    """Encode a short byte string as complete input, merging the leftmost lowest-ranked pair first."""
    parts = [pending[position : position + 1] for position in range(len(pending))]
    get_rank = token_ranks.get
    ranks = [get_rank(left + right, _NO_MERGE) for left, right in pairwise(parts)]
    while ranks and (min_rank := min(ranks)) != _NO_MERGE:
        idx = ranks.index(min_rank)
        parts[idx] += parts.pop(idx + 1)
        del ranks[idx]
        if idx:
            ranks[idx - 1] = get_rank(parts[idx - 1] + parts[idx], _NO_MERGE)
        if idx < len(ranks):
            ranks[idx] = get_rank(parts[idx] + parts[idx + 1], _NO_MERGE)
    return tuple(map(get_rank, parts))


class Encoder:
    """Encodes whole texts in bounded batches of pieces. Special tokens are treated as ordinary text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._transducer = Transducer(vocabulary)
        self._splitter = PreTokenizer(vocabulary.pattern)

    def encode(self, text: str) -> bytes:
        """Encode one text as packed token ids."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text as packed token ids."""
        encoded = [[] for _ in texts]
        batch = []
        piece_count = 0
        for text, output in zip(texts, encoded):
            for pieces in self._splitter.pieces(text):
                batch.append((pieces, output))
                if (piece_count := piece_count + len(pieces)) >= PIECES_AT_ONCE:
                    self._encode_into(batch)
                    batch, piece_count = [], 0
        self._encode_into(batch)
        return [b"".join(output) for output in encoded]

    def _encode_into(self, batch: Sequence[tuple[list[str], list[bytes]]]) -> None:
        """Append the token ids of each chunk of pieces to its output list, encoding each distinct piece only once."""
        pieces, piece_offsets = [], [0]
        for chunk, _ in batch:
            pieces += chunk
            piece_offsets.append(len(pieces))
        dict_encoded = pa.array(pieces, pa.large_binary()).dictionary_encode()
        distinct_ids, counts = self._transducer.encode_all(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        ids = distinct_ids[
            concat_ranges(segment_offsets(counts)[indices], counts[indices])
        ]
        id_offsets = np.append(0, np.cumsum(counts[indices]))[piece_offsets]
        for (_, output), (start, end) in zip(batch, pairwise(id_offsets.tolist())):
            output.append(ids[start:end].tobytes())


class StreamDecoder:
    """Decodes token ids incrementally, buffering a character that spans several tokens until it is complete.

    Invalid UTF-8 and out-of-vocabulary ids are decoded as U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokens = _TokenBytes(
            (rank, token)
            for rank, token in enumerate(vocabulary.tokens)
            if token is not None
        )
        self._held = b""

    def feed(self, ids: Sequence[int]) -> str:
        data = self._held + b"".join(map(self._tokens.__getitem__, ids))
        complete_len = len(data) - count_incomplete_utf8_bytes(data)
        self._held = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for a new stream."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


def count_incomplete_utf8_bytes(data: bytes) -> int:
    """Count the trailing bytes that form an incomplete UTF-8 sequence.

    The state is the number of continuation bytes still expected and the valid range of the next one. Every lead byte
    resets it, so only the last three bytes need to be checked.
    """
    (remaining, low, high), sequence_len = _UTF8_BOUNDARY_STATE, 0
    for byte in data[-3:]:
        if remaining and low <= byte <= high:
            (remaining, low, high), sequence_len = (
                remaining - 1,
                0x80,
                0xBF,
            ), sequence_len + 1
        else:
            (remaining, low, high), sequence_len = (
                _UTF8_STATE_BY_LEAD_BYTE.get(byte, _UTF8_BOUNDARY_STATE),
                1,
            )
    return sequence_len if remaining else 0


def _concat_piece_bytes(pieces: pa.LargeBinaryArray) -> np.ndarray:
    """Concatenate all pieces into one byte array."""
    list_array = pa.LargeListArray.from_arrays([0, len(pieces)], pieces)
    return np.frombuffer(
        pc.binary_join(list_array, pa.scalar(b"", pieces.type))[0].as_py(), np.uint8
    )


class _TokenBytes(dict):
    def __missing__(self, token_id: int | None) -> bytes:
        return "\ufffd".encode()
