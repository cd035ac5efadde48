"""Detect benchmark contamination in training documents with a prefix-filtered set similarity join.

Each sliding window of a benchmark item is a *probe*: a set of word shingles, ordered by ascending corpus frequency.
A document window that contains ``needed`` of a probe's ``n`` shingles must contain one of its ``n - needed + 1``
rarest, so only that prefix is joined with the corpus. Candidates then pass a length filter (the document is at least
as long as the probe) and a position filter (a window of the probe's size fits around the shingle's position).
The remaining candidates are verified against the actual words, so shingle hash collisions cannot cause false matches.

The corpus is scanned twice and never shuffled. A bounded-size membership filter drops shingles that are in no probe,
and the rest enter the join with only their surrounding words. The benchmark can be of any size.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Texts are never truncated, and a
null document or item text has no words. Every document row produces one result row, including duplicate rows and rows
with a null id. Items that share an id count as one, and an item with a null id still matches but is not listed. An
empty corpus produces no rows, and an empty benchmark produces no hits. Extra columns of any name are unaffected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.functions.text import ascii_lower
from rowferry.llm.corpus import text_or_empty
from rowferry.llm.shingles import Sieve, TokenizedTexts
from rowferry.llm.tasks import Columns, lent, stream_slices, get_column_type
from rowferry.operators.frames import union_by_name
from rowferry.operators.salting import broadcast_or_salted_join, salted_join
from rowferry.session import Scratch, stage_as_table

ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_COUNT_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching benchmark text. The defaults require an exact match of 10 consecutive words.

    Attributes:
        window: Sliding window size in words. Each window of an item is a probe; a shorter item is a single probe.
        containment: Minimum fraction of a probe's shingles that a document window of the same size must contain.
        slack: Maximum distance, in words, between a shingle's expected and actual position in that window.
        shingle_words: Number of words per shingle. A shorter probe is a single shingle.
    """

    window: int = 10
    containment: float = 1.0
    slack: int = 0
    shingle_words: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.window, self.shingle_words) < 1
            or self.slack < 0
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "sizes must be positive, the slack not negative, and the containment above 0 up to 1"
            )


@dataclass(frozen=True)
class Benchmark:
    """A set of benchmark ``items`` that must not appear in training data."""

    items: DataFrame
    overlap: OverlapConfig = OverlapConfig()
    id_column: str = "item_id"
    text_column: str = "text"

    def find_in(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_words``, matched word count ``n_hit``, matched ``spans`` and ``item_ids``.

        Spans are maximal runs of matched words, as zero-based ``[start, end)`` ranges. Both arrays are sorted ascending.
        """
        with Scratch(docs.sparkSession) as scratch:
            doc_lengths, hits, item_probes = self._search(docs, id_column, text_column)
            item_hits = salted_join(
                hits.select("key", "probe").distinct(),
                item_probes,
                ["probe"],
                "inner",
                "key",
            )
            items_per_doc = item_hits.groupBy("key").agg(
                F.sort_array(F.collect_set("item")).alias("item_ids")
            )
            matches = stage_as_table(_merge_hit_spans(hits).join(items_per_doc, "key"))

            joined = broadcast_or_salted_join(
                doc_lengths, matches, ["key"], "left", spread_by="row"
            )
            array_columns = {
                name: F.coalesce(name, F.array().cast(get_column_type(joined, name)))
                for name in ("spans", "item_ids")
            }
            output_columns = alias_columns(
                n_words="n_words", n_hit=F.coalesce("n_hit", F.lit(0)), **array_columns
            )
            return scratch.keep(
                joined.select(F.col("id").alias(id_column), *output_columns)
            )

    def drop_from(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the rows of ``docs`` that contain no benchmark text, with all columns preserved."""
        with Scratch(docs.sparkSession) as scratch:
            _, hits, _ = self._search(docs, id_column, text_column)
            contaminated_keys = stage_as_table(hits.select("key").distinct())
            keyed_docs = docs.select(
                *alias_columns(
                    key=_document_key(id_column, text_column), row=F.struct("*")
                )
            )
            return scratch.keep(
                broadcast_or_salted_join(
                    keyed_docs, contaminated_keys, ["key"], "left_anti"
                ).select("row.*")
            )

    def exposure_to(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Report how much of each benchmark item has leaked into the training documents ``docs``.

        Returns, per item id, the number of distinct windows (``n_windows``), matched windows (``n_seen``) and matching
        documents (``n_docs``). Duplicate document rows count once, and items with a null id are grouped into one row.
        """
        with Scratch(docs.sparkSession) as scratch:
            _, hits, item_probes = self._search(docs, id_column, text_column)
            item_hits = salted_join(
                hits.select("key", "probe").distinct(),
                item_probes,
                ["probe"],
                "inner",
                "key",
            )
            items = self.items.select(self.id_column).toDF("item")
            windows = item_probes.withColumnRenamed("probe", "window")
            hit_counts = alias_columns(
                n_seen=F.count_distinct("probe"), n_docs=F.count_distinct("key")
            )
            counts = (
                union_by_name([items, windows, item_hits])
                .groupBy("item")
                .agg(F.count("window").alias("n_windows"), *hit_counts)
            )
            return scratch.keep(counts.withColumnRenamed("item", self.id_column))

    def _search(
        self, docs: DataFrame, id_column: str, text_column: str
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the document lengths, the hits (``probe``, ``start``, ``end``) and the item-to-probe mapping."""
        item_probes = stage_as_table(self._probes())
        shingles = stage_as_table(
            _build_probe_shingles(item_probes.select("probe").distinct(), self.overlap)
        )
        widths = [width for (width,) in shingles.select("width").distinct().collect()]

        doc_columns = alias_columns(
            key=_document_key(id_column, text_column),
            id=id_column,
            text=text_or_empty(text_column),
        )
        texts = docs.select(*doc_columns)
        prefixes = stage_as_table(
            _select_prefix_shingles(
                shingles,
                _count_shingle_frequencies(texts, shingles, widths),
                self.overlap,
            )
        )
        scanned = _scan_for_prefixes(texts, prefixes, widths, self.overlap.window)

        prefix_matches = scanned.where(F.isnotnull("shingle")).drop("id")
        candidates = broadcast_or_salted_join(
            prefix_matches, prefixes, ["shingle"], "inner", spread_by="row"
        )
        hits = stage_as_table(
            _verify_candidates(
                _add_candidate_starts(candidates, self.overlap.slack),
                self.overlap.slack,
            )
        )
        return (
            scanned.where(F.isnull("shingle")).select("key", "row", "id", "n_words"),
            hits,
            item_probes,
        )

    def _probes(self) -> DataFrame:
        """Return distinct (``item``, ``probe``) pairs, where a probe is a sliding window of space-separated words."""
        words = F.regexp_extract_all(
            ascii_lower(text_or_empty(self.text_column)),
            F.lit(ALPHANUMERIC_WORD_PATTERN),
            0,
        )
        items = self.items.select(*alias_columns(item=self.id_column, words=words))
        window_size = self.overlap.window
        starts = F.sequence(
            F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
        )
        windows = F.transform(
            starts,
            lambda start: F.array_join(F.slice("words", start, window_size), " "),
        )
        return (
            items.select("item", F.explode(windows).alias("probe"))
            .where("probe != ''")
            .distinct()
        )


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and a text hash. Duplicate rows can share a key, as their results are identical."""
    text_hash = F.xxhash64(text_or_empty(text_column))
    return F.struct(*alias_columns(id=id_column, content=text_hash))


def _build_probe_shingles(probes: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Split each ``probe`` of ``size`` words into one row per ``shingle``, with its ``width`` and word ``offset``."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens = TokenizedTexts(batch["probe"])
            widths = np.minimum(tokens.counts, overlap.shingle_words)
            for width in np.unique(widths).tolist():
                for starts, hashes in tokens.shingles([width]):
                    matches_width = widths[tokens.text_of(starts)] == width
                    rows = tokens.text_of(starts[matches_width])
                    position_columns = {
                        "offset": starts[matches_width] - tokens.firsts[rows],
                        "size": tokens.counts[rows],
                    }
                    yield {
                        "probe": batch["probe"].take(rows),
                        "shingle": hashes[matches_width],
                        "width": widths[rows],
                        **position_columns,
                    }

    return stream_slices(
        probes,
        extract_shingles,
        "probe string, shingle bigint, width int, offset int, size int",
    )


def _count_shingle_frequencies(
    texts: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count the ``frequency`` of the ``shingles`` that occur in ``texts``. May include a few filter false positives."""

    def count_hashes(hash_arrays: list[np.ndarray]) -> Columns:
        return dict(
            zip(
                ["shingle", "frequency"],
                np.unique(np.concatenate(hash_arrays), return_counts=True),
            )
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for _, hashes in TokenizedTexts(batch["text"]).shingles(
                widths, shingle_filter.value
            ):
                buffer.append(hashes)
                if (buffer_size := buffer_size + len(hashes) + 1) >= _COUNT_BATCH_SIZE:
                    yield count_hashes(buffer)
                    buffer, buffer_size = [], 0
        if buffer:
            yield count_hashes(buffer)

    with lent(texts.sparkSession, Sieve.of(shingles)) as shingle_filter:
        partial_counts = stream_slices(
            texts.select("text"), count_partition, "shingle bigint, frequency bigint"
        )
        return stage_as_table(
            partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
        )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Select each probe's prefix (its rarest shingles, one of which is in every match) and minimum overlap ``needed``.

    Shingles absent from the corpus count towards the prefix length, but are dropped because they cannot match.
    """
    num_shingles = F.col("size") - F.col("width") + 1
    min_overlap = F.ceil(
        num_shingles * F.lit(str(overlap.containment)).cast("decimal(19,18)")
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("probe").orderBy(F.asc_nulls_first("frequency"), "offset")
    )
    with_frequency = salted_join(
        shingles, frequencies, ["shingle"], "left", spread_by="probe"
    )
    prefixes = with_frequency.withColumns(
        {"needed": min_overlap, "rarity": rarity_rank}
    ).where(F.col("rarity") <= num_shingles - min_overlap + 1)
    return prefixes.where(F.isnotnull("frequency")).drop("rarity", "frequency")


def _scan_for_prefixes(
    texts: DataFrame, prefixes: DataFrame, widths: Sequence[int], window: int
) -> DataFrame:
    """Emit one row per text, plus one per prefix ``shingle`` match with its ``position`` and context from ``origin``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tokens = TokenizedTexts(batch["text"])
            yield {"key": batch["key"], "id": batch["id"], "n_words": tokens.counts}
            for starts, hashes in tokens.shingles(widths, prefix_filter.value):
                rows = tokens.text_of(starts)
                doc_start = tokens.firsts[rows]
                doc_length = tokens.counts[rows]
                context_start = np.maximum(starts - window + 1, doc_start)
                context_end = np.minimum(starts + window, doc_start + doc_length) - 1
                context_columns = {
                    "position": starts - doc_start,
                    "origin": context_start - doc_start,
                    "around": tokens.excerpts(context_start, context_end),
                }
                yield {
                    "key": batch["key"].take(rows),
                    "n_words": doc_length,
                    "shingle": hashes,
                    **context_columns,
                }

    doc_schema = f"key {get_column_type(texts, 'key')}, id {get_column_type(texts, 'id')}, n_words bigint"
    with lent(texts.sparkSession, Sieve.of(prefixes)) as prefix_filter:
        scanned = stream_slices(
            texts,
            scan_partition,
            f"{doc_schema}, shingle bigint, position int, origin int, around string",
        )
        return stage_as_table(
            scanned.withColumn("row", F.monotonically_increasing_id())
        )


def _add_candidate_starts(candidates: DataFrame, slack: int) -> DataFrame:
    """Emit each window ``start`` that fits in the document and puts the shingle within ``slack`` of its offset."""
    position, size = F.col("position"), F.col("size")
    aligned_start = position - F.col("offset")
    min_start = F.greatest(
        aligned_start - slack, position + F.col("width") - size, F.lit(0)
    )
    max_start = F.least(
        aligned_start + slack, position, F.col("n_words").cast("int") - size
    )
    in_bounds = candidates.where((F.col("n_words") >= size) & (min_start <= max_start))
    return in_bounds.withColumn("start", F.explode(F.sequence(min_start, max_start)))


def _verify_candidates(candidates: DataFrame, slack: int) -> DataFrame:
    """Keep the candidate windows that contain enough of their probe's shingles, comparing words rather than hashes."""
    window_words = F.slice(
        F.split("around", " +"), F.col("start") - F.col("origin") + 1, F.col("size")
    )
    tokenized = candidates.withColumns(
        {"stretch": window_words, "words": F.split("probe", " ")}
    )
    width = F.col("width")
    num_shingles = F.col("size") - F.col("width") + 1

    def has_shingle_match(probe_pos: Column) -> Column:
        nearby_positions = F.sequence(
            F.greatest(probe_pos - slack, F.lit(1)),
            F.least(probe_pos + slack, num_shingles),
        )
        return F.exists(
            nearby_positions,
            lambda window_pos: F.slice("stretch", window_pos, width)
            == F.slice("words", probe_pos, width),
        )

    num_matched = F.size(
        F.filter(F.sequence(F.lit(1), num_shingles), has_shingle_match)
    )
    is_match = (F.col("stretch") == F.col("words")) | (num_matched >= F.col("needed"))
    # Use explode instead of a filter: predicate pushdown would inline the word splits and repeat them for every shingle.
    ends = F.explode(F.when(is_match, F.array(F.col("start") + F.col("size"))))
    return tokenized.select("key", "probe", "start", ends.alias("end"))


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge hits into ``spans`` and count their ``n_hit`` words per ``key``. Each group is bounded by document length."""
    longest_hits = hits.groupBy("key", "start").agg(F.max("end").alias("end"))
    window_spec = Window.partitionBy("key").orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    labelled_hits = longest_hits.withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    )
    labelled_hits = labelled_hits.withColumn(
        "span", F.count_if("opens").over(window_spec)
    )
    spans = labelled_hits.groupBy("key", "span").agg(
        *alias_columns(start=F.min("start"), end=F.max("end"))
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return spans.groupBy("key").agg(
        *alias_columns(n_hit=F.sum(F.col("end") - F.col("start")), spans=sorted_spans)
    )
