"""Mix data sources to target weights using capped water-filling.

The word budget is allocated to sources by weight. A source that would be repeated more than ``max_epochs`` times is
capped, and its excess is redistributed to the others by weight until no source exceeds its cap. Each document is then
emitted once per full epoch of its source, and a seeded sample is emitted once more for the fractional epoch. The
sample takes documents in random order until the target is reached, so a source misses its target by at most half a
document.

A null source is treated like any other source. Null or blank texts have no words and are never sampled. A source with
no words or zero weight gets no allocation. Rows with the same id and text get the same number of copies. Results are
deterministic regardless of partitioning. Texts are always counted and sampled in full, never truncated.
An empty input produces an empty result, and extra columns are allowed regardless of their names.
"""

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.llm.corpus import WORD_PATTERN, text_or_empty
from rowferry.operators.frames import create_literal_df
from rowferry.operators.numbering import add_row_numbers
from rowferry.operators.salting import broadcast_or_salted_join
from rowferry.session import stage_as_table

# Each document gets a random 62-bit draw. A source's cutoff is found by radix selection: on the top ten bits, then the
# next ten, then within the remaining millionth of the source. This avoids sorting an entire source.
_UNDECIDED_BITS = (62, 52, 42, 0)


@dataclass(frozen=True)
class Mixture:
    """Configuration for a weighted mix of sources.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get 0; or a list of weights assigned
            round-robin to the sources in code point order, nulls last.
        budget: Number of words to sample, as a multiple of the total word count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    _: KW_ONLY
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(*weights, self.budget, self.max_epochs) < 0 or not any(weights):
            raise ValueError(
                "a mixture needs a positive weight, and no negative weight, budget or cap"
            )

    def allocation(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, source ``target``, words ``taken`` and ``copies``."""
        doc_sizes_df = self._measure(docs)
        planned_df = broadcast_or_salted_join(
            doc_sizes_df, self._plan(doc_sizes_df), ["source"], "inner", "draw"
        )
        num_copies = _copies(F.col("size") > 0)
        allocation_columns = alias_columns(
            taken=num_copies * F.col("size"), copies=num_copies
        )
        return planned_df.select(
            F.col("id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            *allocation_columns
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with each input row, including its id, repeated once per allocated copy."""
        rows_df = docs.select(F.struct("*").alias("row"), *self._source_and_draw())
        planned_df = broadcast_or_salted_join(
            rows_df, self._plan(self._measure(docs)), ["source"], "inner", "draw"
        )
        num_copies = _copies(F.col("row")[self.text_column].rlike(WORD_PATTERN))
        return planned_df.select(
            "row", F.explode(F.array_repeat(F.lit(0), num_copies.cast("int")))
        ).select("row.*")

    def _source_and_draw(self) -> list[Column]:
        random_bits = F.xxhash64(
            F.lit(self.seed), self.id_column, text_or_empty(self.text_column)
        )
        return alias_columns(
            source=F.struct(F.col(self.source_column).cast("string").alias("name")),
            draw=F.shiftrightunsigned(random_bits, 64 - _UNDECIDED_BITS[0]),
        )

    def _measure(self, docs: DataFrame) -> DataFrame:
        word_count = F.regexp_count(
            text_or_empty(self.text_column), F.lit(WORD_PATTERN)
        ).cast("bigint")
        return stage_as_table(
            docs.select(
                *alias_columns(id=self.id_column, size=word_count),
                *self._source_and_draw()
            )
        )

    def _plan(self, doc_sizes_df: DataFrame) -> DataFrame:
        """Return each source's ``source_size``, ``target``, full ``epochs`` and ``last_draw`` (extra-copy cutoff)."""
        sources_df = stage_as_table(
            doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources_df = allocate_by_water_filling(
            stage_as_table(self._weigh(sources_df)), self.budget, self.max_epochs
        )
        sources_df = sources_df.withColumn(
            "epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
        )
        remainders_df = sources_df.select(
            "source", F.expr("target - epochs * source_size").alias("wanted")
        )
        return stage_as_table(
            sources_df.join(
                _compute_sampling_cutoffs(
                    doc_sizes_df, remainders_df.where("wanted > 0")
                ),
                "source",
                "left",
            )
        )

    def _weigh(self, sources_df: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            records = [
                {"source": {"name": name}, "weight": weight}
                for name, weight in self.weights.items()
            ]
            weights_df = create_literal_df(
                sources_df.sparkSession,
                records,
                "source struct<name: string>, weight double",
            )
            return sources_df.join(weights_df, "source", "left").fillna({"weight": 0.0})
        numbered_df = add_row_numbers(sources_df, ["source.name"], "place")
        weight_index = F.pmod(F.col("place") - 1, len(self.weights)).cast("int")
        weight = F.get(F.lit(list(map(float, self.weights))), weight_index)
        return numbered_df.withColumn("weight", weight).drop("place")


def allocate_by_water_filling(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to rows that have a ``source_size`` and a ``weight``.

    The level is the number of words per unit of weight. Each iteration caps the sources that have reached their limit
    and raises the level to distribute the remaining budget, using one aggregation regardless of the number of sources.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        (next_level,) = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources_df.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _compute_sampling_cutoffs(
    doc_sizes_df: DataFrame, remainders_df: DataFrame
) -> DataFrame:
    """For each source, find the draw at which the cumulative word count is closest to ``wanted``."""
    cutoff_buckets_df = remainders_df.withColumn("prefix", F.lit(0).cast("bigint"))
    cumulative_window = Window.partitionBy("source").orderBy("prefix")
    for coarse_shift, fine_shift in pairwise(_UNDECIDED_BITS):
        candidates_df = doc_sizes_df.withColumn(
            "prefix", F.shiftright("draw", coarse_shift)
        )
        candidates_df = broadcast_or_salted_join(
            candidates_df,
            cutoff_buckets_df.drop("words"),
            ["source", "prefix"],
            "inner",
            "draw",
        )
        buckets = candidates_df.groupBy(
            "source", "wanted", F.shiftright("draw", fine_shift).alias("prefix")
        )
        buckets = buckets.agg(F.sum("size").alias("words"))
        buckets = buckets.withColumn(
            "wanted",
            F.col("wanted") - (F.sum("words").over(cumulative_window) - F.col("words")),
        )
        cutoff_buckets_df = stage_as_table(
            buckets.where("wanted >= 0 AND wanted < words")
        )
    return cutoff_buckets_df.select(
        "source",
        F.expr("if(2 * wanted >= words, prefix, prefix - 1)").alias("last_draw"),
    )


def _copies(has_words: Column) -> Column:
    extra_copy = F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    return F.when(has_words, F.col("epochs") + extra_copy).otherwise(0)
