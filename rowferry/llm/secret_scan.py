"""Detect passwords, keys and tokens with a conditional random field (CRF).

Three regexes produce the *base* spans, which are always reported. They also label a bounded sample of the corpus. That
sample, plus synthetic examples of formats no regex covers, is used to train a linear-chain CRF. The CRF assigns every
token a BIO tag (begin, inside or outside a secret) based on its shape, its neighbours and the file type. A predicted
span that the base spans do not fully cover is reported as ``tagged``.

A null or empty text has no spans. Texts are never truncated; long ones are processed in chunks. Every input row yields
one output row, including duplicate rows and rows with a null id. An empty input yields an empty result and a CRF
trained only on the synthetic examples. Extra columns are ignored, regardless of their names.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.llm.corpus import deterministic_uniform, text_or_empty
from rowferry.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf, tags_to_spans, train_crf
from rowferry.llm.secret_examples import TrainingExample, generate_synthetic_examples
from rowferry.llm.secret_tokens import Tokens, tokenize_in_chunks
from rowferry.llm.tasks import Columns, map_slices, get_column_type

# Maps kind to (regex, minimum secret length). The last group captures the secret; the span covers the whole match.
BASE_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f][0-9a-f]{23,})", 24),
}
TAGGED_KIND = "tagged"

_KIND_ORDER = {kind: index for index, kind in enumerate([*BASE_RULES, TAGGED_KIND])}
_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in BASE_RULES.items()
}
# Every base match contains one of its kind's substrings, which are much cheaper to check for than the regex.
_PREFILTER_SUBSTRINGS = {"assign": (":", "="), "access": ("AKIA",), "hex": ("",)}
_FORBIDDEN_SCORE = -1e4
_CHARS_AT_ONCE = 2**18


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF and its vocabulary of word suffixes. The model size is independent of the corpus size."""

    field: ChainCrf
    known_endings: np.ndarray

    def tag(
        self, texts: Sequence[str], paths: Sequence[str | None]
    ) -> list[list[tuple[int, int]]]:
        """Return the start and end offsets of the tagged spans in each text."""
        if len(texts) == 1:
            return [self.tag_in_parts(texts[0], paths[0])]
        tokens = Tokens(texts, paths)
        first_tokens, last_tokens = tags_to_spans(
            self.field.decode(self._emissions(tokens))
        )
        file_indices = (
            np.searchsorted(tokens.file_starts, tokens.starts[first_tokens], "right")
            - 1
        )
        starts = tokens.starts[first_tokens] - tokens.file_starts[file_indices]
        ends = tokens.ends[last_tokens] - tokens.file_starts[file_indices]
        spans = [[] for _ in texts]
        for file_index, start, end in zip(file_indices, starts.tolist(), ends.tolist()):
            spans[file_index].append((start, end))
        return spans

    def tag_in_parts(
        self, text: str, path: str | None, size: int = _CHARS_AT_ONCE
    ) -> list[tuple[int, int]]:
        """Tag one text of any length in chunks of about ``size`` characters, returning the same spans as ``tag``."""
        file_counts = None
        if len(text) > size:
            file_counts = sum(
                tokens.marks()[:, chunk_slice].sum(axis=1)
                for tokens, chunk_slice, _ in tokenize_in_chunks(text, path, size)
            )[:, None]
        spans = []
        emissions = np.zeros((0, 2), np.float32)
        bounds = np.zeros((0, 2), np.int64)
        for chunk in chain(tokenize_in_chunks(text, path, size, file_counts), [None]):
            if chunk:
                tokens, chunk_slice, offset = chunk
                emissions = np.concatenate(
                    [emissions, self._emissions(tokens)[chunk_slice]]
                )
                bounds = np.concatenate(
                    [
                        bounds,
                        np.column_stack(
                            [tokens.starts[chunk_slice], tokens.ends[chunk_slice]]
                        )
                        + offset,
                    ]
                )
            num_finalized = self.field.settled(emissions) if chunk else len(emissions)
            first_tokens, last_tokens = tags_to_spans(
                self.field.decode(emissions[:num_finalized])
            )
            spans += zip(
                bounds[first_tokens, 0].tolist(), bounds[last_tokens, 1].tolist()
            )
            emissions = emissions[num_finalized:]
            bounds = bounds[num_finalized:]
        return spans

    def _emissions(self, tokens: Tokens) -> np.ndarray:
        emissions = self.field.emissions(tokens.features(self.known_endings))
        emissions[tokens.is_break] = _FORBIDDEN_SCORE
        return emissions


def train_secret_tagger(
    docs: DataFrame,
    max_excerpts: int = 2000,
    excerpt_chars: int = 400,
    num_synthetic: int = 4000,
    seed: int = 0,
    text_column: str = "text",
) -> SecretTagger:
    """Train a tagger on up to ``max_excerpts`` regex-labelled corpus excerpts and ``num_synthetic`` synthetic examples.

    Texts with a base match are rare, so they are oversampled by a factor of 20.
    """
    sample_rate = max_excerpts / 2 / max(docs.count(), 1)
    sampled_docs = docs.select(text_or_empty(text_column).alias("text")).withColumn(
        "draw", deterministic_uniform(seed, "text")
    )
    match_position = F.regexp_instr(
        "text", F.lit("|".join(pattern for pattern, _ in BASE_RULES.values()))
    )
    sampled_docs = sampled_docs.where(
        (F.col("draw") < sample_rate)
        | (F.col("draw") < 20 * sample_rate) & (match_position > 0)
    )
    anchor = F.coalesce(
        F.nullif(match_position, F.lit(0)),
        (deterministic_uniform(seed + 1, "text") * F.length("text")).cast("int"),
    )
    excerpt = F.substr(
        "text", F.greatest(anchor - excerpt_chars // 3, F.lit(1)), F.lit(excerpt_chars)
    )
    excerpts = sampled_docs.select("draw", excerpt.alias("text")).distinct()
    sample = excerpts.orderBy("draw", "text").limit(max_excerpts).collect()

    examples = [
        TrainingExample(text, [match.span(1) for _, match in find_base_matches(text)])
        for _, text in sample
    ]
    examples += generate_synthetic_examples(
        [example.text for example in examples if not example.spans], num_synthetic, seed
    )
    return fit_tagger(examples, seed)


def fit_tagger(
    examples: Sequence[TrainingExample], seed: int = 0, max_suffixes: int = 1500
) -> SecretTagger:
    """Fit a tagger on labelled examples."""
    tokens = Tokens(
        [example.text for example in examples], [example.path for example in examples]
    )
    suffixes, counts = np.unique(tokens.endings(), return_counts=True)
    suffix_vocab = suffixes[
        np.argsort(-counts, kind="stable")[: min(max_suffixes, (counts > 4).sum())]
    ]

    tags = np.full(len(tokens.starts), OUTSIDE)
    for example, offset in zip(examples, tokens.file_starts):
        for start, end in sorted(example.spans, reverse=True):
            first_token = np.searchsorted(tokens.ends, offset + start, "right")
            tags[first_token : np.searchsorted(tokens.starts, offset + end)] = INSIDE
            tags[first_token] = BEGIN
    features = np.stack(
        [indices.astype(np.int32) for indices in tokens.features(suffix_vocab)]
    )
    return SecretTagger(
        train_crf(features, tags, tokens.feature_count(suffix_vocab), seed),
        suffix_vocab,
    )


def find_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Return each row's id and its secret ``spans``, ordered by start offset and then by kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``base`` flag. If the texts are
    files, pass ``path_column`` so the tagger can use the file type as a feature.
    """
    path = F.col(path_column) if path_column else F.lit(None)
    files = docs.select(
        *alias_columns(
            id=id_column, text=text_or_empty(text_column), path=path.cast("string")
        )
    )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        return {
            "id": batch["id"],
            "spans": list(
                map(_combine_spans, texts, tagger.tag(texts, batch["path"].to_pylist()))
            ),
        }

    schema = f"id {get_column_type(files, 'id')}, spans array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"
    return map_slices(files, scan_batch, schema, slice_bytes=_CHARS_AT_ONCE).toDF(
        id_column, "spans"
    )


def find_base_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    """Yield the leftmost, non-overlapping matches of each kind whose secret meets the minimum length."""
    for kind, (_, min_length) in BASE_RULES.items():
        if any(substring in text for substring in _PREFILTER_SUBSTRINGS[kind]):
            yield from (
                (kind, match)
                for match in _PATTERNS[kind].finditer(text)
                if len(match[1]) >= min_length
            )


def _combine_spans(
    text: str, tagged: list[tuple[int, int]]
) -> list[tuple[str, int, int, bool]]:
    spans = [(kind, *match.span(), True) for kind, match in find_base_matches(text)]
    if tagged:
        is_covered = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            is_covered[start:end] = True
        spans += [
            (TAGGED_KIND, start, end, False)
            for start, end in tagged
            if not is_covered[start:end].all()
        ]
    return sorted(spans, key=lambda span: (span[1], _KIND_ORDER[span[0]]))
