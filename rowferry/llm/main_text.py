"""Extract the main text of web pages by removing boilerplate shared across the pages of a host.

Pages are tokenized into tags and words and shuffled by host. A suffix array over the concatenated token streams finds
long substrings that occur on many distinct pages. Blocks covered by those substrings are treated as the host's
template and removed; unique text is kept.

To avoid skew, a large host is split into shards of bounded size. Each shard builds its own suffix array, and the
intervals of all shards are merged on a 64-bit hash of their substring. All thresholds apply to host-level totals, so
the shard size affects how the work is distributed but not the extracted text.

Three cases need more than repetition counts:

- A duplicated page repeats its article. Only pages with some unique text ("evidence pages") are counted.
- Articles quote the same passages. Inside a marked article, a substring must occur on nearly every page to be removed.
- Ads and user comments differ between pages, and a host may have only one page. Unique text is therefore also removed
  if the markup places it outside the article. Repetition takes precedence, though: a form, or an element that only has
  a boilerplate-like name, is kept if it wraps a story and most of the text left after template removal.

A null or empty page produces an empty text. Pages without a usable URL are grouped as one host. Pages are never
truncated. Every input row produces one output row, including duplicates and rows with a null id. An empty input
produces an empty result, and extra columns are ignored regardless of their names.
"""

import json
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.llm.arrays import (
    window_coverage_mask,
    run_start_mask,
    segment_offsets,
    segment_sums,
)
from rowferry.llm.corpus import text_or_empty
from rowferry.llm.host_counts import (
    EMPTY_PARTIAL_COUNTS,
    PARTIAL_COUNTS_SCHEMA,
    aggregate_host_counts,
    decode_host_counts,
    tally,
)
from rowferry.llm.html_blocks import Zone, parse_html
from rowferry.llm.suffix_array import SuffixArray, within_page_mask
from rowferry.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_slices,
    get_column_type,
)
from rowferry.operators.salting import broadcast_or_salted_join
from rowferry.session import stage_as_table

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+:(?=//))?/*+(?:[^/?#@]*+@)?([^/?#:]*+)"
# Added to each page's HTML size so that empty pages also count toward the shard size.
_PAGE_OVERHEAD_BYTES = 200
# Bits added to the bit length of the host's byte count when sizing a short hash, to keep collisions rare.
_SPARE_BITS = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Lower Zstandard levels increase the shuffle size; higher levels only add compression time.
_STREAM_COMPRESSION_LEVEL = 5


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying repeated text as a host's template.

    Attributes:
        min_tokens: Minimum length of a repeated substring, in tokens (tags and words).
        page_share: Minimum fraction of pages that must contain the substring. At least two pages are required.
        article_page_share, article_pages: Minimum fraction and number of pages for text inside a marked article.
        block_share: Minimum fraction of a block's words that must be covered for the block to be removed.
        own_share: Fraction of a page's prose that must be unique for it to count as an evidence page.
        wrapper_share: Fraction of a page's unique prose above which a suspected boilerplate wrapper around it is kept.
    """

    min_tokens: int = 8
    page_share: float = 0.25
    article_page_share: float = 0.8
    article_pages: int = 8
    block_share: float = 0.6
    own_share: float = 0.1
    wrapper_share: float = 0.5


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    shard_bytes: int = 4 * 2**20,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, URL, main ``text`` and the number of ``template_words`` removed as repeated text."""
    host = F.lower(F.regexp_extract(text_or_empty(url_column), _HOST_PATTERN, 1))
    url = F.col(url_column).cast("string")
    pages_df = pages.select(
        *alias_columns(
            id=id_column, url=url, html=text_or_empty(html_column), host=host
        )
    )
    host_bytes = F.sum(F.octet_length("html") + _PAGE_OVERHEAD_BYTES)
    num_shards = F.ceil(host_bytes / shard_bytes)
    host_stats_df = pages_df.groupBy("host").agg(
        *alias_columns(
            host_bytes=host_bytes,
            shards=num_shards,
            lanes=F.least(num_shards, F.count("*")),
        )
    )
    pages_df = broadcast_or_salted_join(
        pages_df,
        stage_as_table(host_stats_df.where("lanes > 1")),
        ["host"],
        "left",
        spread_by="html",
    )
    shard_index = F.pmod(
        F.xxhash64("id", "url", "html"), F.coalesce("shards", F.lit(1))
    )
    pages_df = pages_df.withColumn("shard", F.concat_ws("/", "host", shard_index))

    page_fields = f"id {get_column_type(pages_df, 'id')}, url string"
    stream_schema = f"{page_fields}, host string, host_bytes bigint, lanes bigint, shard string, stream binary, size int"
    text_schema = f"{page_fields}, text string, template_words bigint"
    # All passes over the shards belong to one query plan, so they reuse this shuffle and each page is parsed once.
    sharded_df = map_slices(pages_df, _tokenize, stream_schema).repartition("shard")

    short_hash_counts_df = aggregate_host_counts(
        map_groups(
            sharded_df,
            ["shard"],
            partial(_count_short_hashes, rule=rule),
            PARTIAL_COUNTS_SCHEMA,
        ),
        least=2,
    )
    page_counts_df = aggregate_host_counts(
        map_cogroups(
            sharded_df,
            short_hash_counts_df,
            "shard",
            partial(_count_pages, rule=rule),
            PARTIAL_COUNTS_SCHEMA,
        ),
        least=2,
    )
    evidence_counts_df = aggregate_host_counts(
        map_cogroups(
            sharded_df,
            page_counts_df,
            "shard",
            partial(_count_evidence_pages, rule=rule),
            PARTIAL_COUNTS_SCHEMA,
        ),
        least=1,
    )
    texts_df = map_cogroups(
        sharded_df,
        evidence_counts_df,
        "shard",
        partial(_extract_shard_texts, rule=rule),
        text_schema,
    )
    return texts_df.toDF(id_column, url_column, "text", "template_words")


def _tokenize(batch: pa.RecordBatch) -> Columns:
    streams = list(map(_serialize_page, batch["html"].to_pylist()))
    codec = pa.Codec("zstd", _STREAM_COMPRESSION_LEVEL)
    compressed = [codec.compress(stream, asbytes=True) for stream in streams]
    return dict(
        zip(batch.schema.names, batch.columns),
        stream=compressed,
        size=list(map(len, streams)),
    )


def _serialize_page(html: str) -> bytes:
    """Serialize a page as lines: block metadata (three digits each), wrappers, then each block's markup and text."""
    blocks, wrappers = parse_html(html)
    block_metadata = "".join(
        f"{block.zone:d}{block.unhinted_zone:d}{block.linked:d}" for block in blocks
    )
    parts = [part for block in blocks for part in (block.markup, block.text)]
    return "\n".join([block_metadata, json.dumps(wrappers), *parts]).encode()


def _count_short_hashes(rows: pa.Table, rule: TemplateRule) -> Columns:
    """Count short hashes to rule out substrings found in only one shard (most are) far more cheaply than full hashes."""
    if _is_single_shard_host(rows):
        return EMPTY_PARTIAL_COUNTS
    hashes = _Shard(rows, rule).distinct_hashes()
    ones = np.ones(len(hashes), bool)
    return tally(
        rows,
        hashes,
        ones,
        ones,
        bits=rows["host_bytes"][0].as_py().bit_length() + _SPARE_BITS,
    )


def _count_pages(rows: pa.Table, answers: pa.Table, rule: TemplateRule) -> Columns:
    """Count the pages containing each substring that may also occur in another shard."""
    if _is_single_shard_host(rows):
        return EMPTY_PARTIAL_COUNTS
    shard = _Shard(rows, rule)
    distinct_indices = np.cumsum(run_start_mask(shard.hashes)) - 1
    is_candidate = (decode_host_counts(answers, len(shard.hashes)) > 1)[
        distinct_indices
    ]
    return tally(
        rows, shard.hashes, shard.pages_by_hash(np.ones(len(rows), bool)), is_candidate
    )


def _count_evidence_pages(
    rows: pa.Table, answers: pa.Table, rule: TemplateRule
) -> Columns:
    """Count the evidence pages containing each substring that may be frequent enough in the host to be removed."""
    if _is_single_shard_host(rows):
        return EMPTY_PARTIAL_COUNTS
    shard = _Shard(rows, rule)
    is_repeated, evidence_counts = shard.evidence_by_hash(answers)
    return tally(
        rows, shard.hashes, evidence_counts, is_repeated | (rule.article_pages < 2)
    )


def _extract_shard_texts(
    rows: pa.Table, answers: pa.Table, rule: TemplateRule
) -> Columns:
    shard = _Shard(rows, rule)
    evidence_counts = (
        shard.evidence_by_hash(answers)[1]
        if _is_single_shard_host(rows)
        else decode_host_counts(answers, len(shard.hashes))
    )
    return shard.main_texts(shard.by_position(evidence_counts), evidence_counts[0])


def _is_single_shard_host(rows: pa.Table) -> bool:
    """Return whether this is the host's only shard, in which case its local counts are already the host totals."""
    return not rows["lanes"][0].is_valid


class _Shard:
    """Pages of one host as a single token stream. Each position denotes the ``min_tokens`` tokens starting there."""

    def __init__(self, rows: pa.Table, rule: TemplateRule) -> None:
        self._rows, self._rule = rows, rule
        codec = pa.Codec("zstd")
        streams = zip(rows["stream"].to_pylist(), rows["size"].to_pylist())
        pages = [
            codec.decompress(stream, size, asbytes=True).split(b"\n")
            for stream, size in streams
        ]
        block_metadata = np.frombuffer(
            b"".join(page[0] for page in pages), np.uint8
        ).reshape(-1, 3).T - ord("0")
        self._zone = block_metadata[0]
        self._unhinted_zone = block_metadata[1]
        self._is_unlinked = block_metadata[2] == 0
        self._sizes = np.array([len(page) // 2 - 1 for page in pages])
        self._wrapper_lists = [page[1] for page in pages]

        self._parts = pa.array(
            [part for page in pages for part in page[2:]], pa.large_binary()
        )
        token_lists = pc.split_pattern(self._parts, " ")
        self._tokens = token_lists.flatten().dictionary_encode()
        self._lengths = token_lists.value_lengths().to_numpy()
        self._words = self._lengths[1::2]
        self._page_lengths = segment_sums(self._lengths, 2 * self._sizes)

    def distinct_hashes(self) -> np.ndarray:
        """Return the deduplicated ``hashes``. No counts are needed, so this skips building the suffix array."""
        hashes = np.sort(
            self._hashes_at(within_page_mask(self._page_lengths, self._rule.min_tokens))
        )
        return np.append(np.uint64(0), hashes[run_start_mask(hashes)])

    @property
    def hashes(self) -> np.ndarray:
        """The sorted hashes of the suffix array intervals. The first entry represents the empty substring."""
        return self._by_hash[0]

    def pages_by_hash(self, page_mask: np.ndarray) -> np.ndarray:
        """For each hash, count the pages selected by ``page_mask`` that contain its substring."""
        return np.append(
            page_mask.sum(),
            self._suffixes.pages_by_interval(page_mask)[self._by_hash[1]],
        )

    def by_position(self, values_by_hash: np.ndarray) -> np.ndarray:
        values_by_interval = np.empty_like(values_by_hash[1:])
        values_by_interval[self._by_hash[1]] = values_by_hash[1:]
        return self._suffixes.by_position(values_by_interval)

    def evidence_by_hash(
        self, host_page_counts: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each hash, return whether it occurs on multiple pages of the host and its local evidence page count."""
        is_repeated = self.pages_by_hash(np.ones(len(self._sizes), bool)) > 1
        is_repeated |= decode_host_counts(host_page_counts, len(is_repeated)) > 1
        prose_words = self._words * (
            self._is_unlinked & (self._zones(self._words) != Zone.FURNITURE)
        )
        unique_words = segment_sums(
            prose_words * ~self._blocks_covered(self.by_position(is_repeated)),
            self._sizes,
        )
        is_evidence = unique_words > self._rule.own_share * segment_sums(
            prose_words, self._sizes
        )
        return is_repeated, self.pages_by_hash(is_evidence)

    def main_texts(
        self, evidence_counts: np.ndarray, num_evidence_pages: int
    ) -> Columns:
        """Build the output columns from the host's evidence page count at each position and in total."""
        rule, block_counts = self._rule, self._sizes
        is_common = self._blocks_covered(
            evidence_counts >= max(2, rule.page_share * num_evidence_pages)
        )
        is_sitewide = self._blocks_covered(
            evidence_counts
            >= max(rule.article_pages, rule.article_page_share * num_evidence_pages)
        )
        zone = self._zones(
            self._words
            * ~np.where(self._unhinted_zone == Zone.ARTICLE, is_sitewide, is_common)
        )
        is_template = np.where(zone == Zone.ARTICLE, is_sitewide, is_common)
        is_prose = self._is_unlinked & (zone != Zone.FURNITURE)

        page_indices = np.repeat(np.arange(len(block_counts)), block_counts)
        best_zone = np.full(len(block_counts), Zone.FURNITURE)
        np.minimum.at(
            best_zone,
            page_indices[is_prose & ~is_template],
            zone[is_prose & ~is_template],
        )
        best_zone[best_zone == Zone.FURNITURE] = Zone.ARTICLE
        is_main_text = (
            ~is_template
            & (zone == best_zone[page_indices])
            & (is_prose | (zone == Zone.ARTICLE))
        )

        offsets = np.append(0, np.cumsum(segment_sums(is_main_text, block_counts)))
        blocks_by_page = pa.LargeListArray.from_arrays(
            offsets, self._parts.take(2 * np.flatnonzero(is_main_text) + 1)
        )
        texts = pc.binary_join(blocks_by_page, pa.scalar(b" ", pa.large_binary())).cast(
            pa.string()
        )
        template_words = segment_sums(self._words * is_template, block_counts)
        return {
            "id": self._rows["id"],
            "url": self._rows["url"],
            "text": texts,
            "template_words": template_words,
        }

    def _zones(self, words: np.ndarray) -> np.ndarray:
        """Return each block's zone, ignoring hints from story wrappers that hold most of a page's counted ``words``."""
        wrappers_by_page = list(map(json.loads, self._wrapper_lists))
        page_starts = segment_offsets(self._sizes)
        page_indices = np.repeat(
            np.arange(len(wrappers_by_page)), list(map(len, wrappers_by_page))
        )
        start, end, is_story = (
            np.array(
                [wrapper for wrappers in wrappers_by_page for wrapper in wrappers],
                np.int64,
            )
            .reshape(-1, 3)
            .T
        )
        start, end = start + page_starts[page_indices], end + page_starts[page_indices]

        prose_words = words * (
            self._is_unlinked & (self._unhinted_zone != Zone.FURNITURE)
        )
        prefix_sums = np.append(0, np.cumsum(prose_words))
        has_most_prose = (
            prefix_sums[end] - prefix_sums[start]
            > self._rule.wrapper_share
            * segment_sums(prose_words, self._sizes)[page_indices]
        )
        hint_applies = ~(has_most_prose & (is_story == 1))
        open_counts, close_counts = (
            np.bincount(boundary[hint_applies], minlength=len(prefix_sums))[:-1]
            for boundary in (start, end)
        )
        return np.where(
            np.cumsum(open_counts - close_counts) > 0, self._zone, self._unhinted_zone
        )

    def _blocks_covered(self, is_repeated: np.ndarray) -> np.ndarray:
        covered_words = segment_sums(
            window_coverage_mask(is_repeated, self._rule.min_tokens), self._lengths
        )[1::2]
        return covered_words >= self._rule.block_share * self._words

    @cached_property
    def _suffixes(self) -> SuffixArray:
        return SuffixArray(
            self._tokens.indices.to_numpy(), self._page_lengths, self._rule.min_tokens
        )

    @cached_property
    def _by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted ``hashes`` and the interval index of every hash after the first."""
        hashes = self._hashes_at(self._suffixes.examples)
        intervals = np.argsort(hashes)
        return np.append(np.uint64(0), hashes[intervals]), intervals

    def _hashes_at(self, positions: np.ndarray) -> np.ndarray:
        """Return nonzero hashes of the substrings at ``positions``, doubling the hashed window on each iteration."""
        vocabulary = self._tokens.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self._tokens.indices.to_numpy()
        ]
        width = 1
        while width < self._rule.min_tokens:
            step = min(width, self._rule.min_tokens - width)
            mixed = hashes >> 32
            mixed ^= hashes
            mixed *= _HASH_MULTIPLIER
            mixed[:-step] += hashes[step:]
            hashes, width = mixed, width + step
        return np.maximum(hashes[positions], 1)
