"""Build a prefix trie over conversations to find shared prefixes and the tokens saved by deduplicating them.

Each distinct prefix of turns is a node, keyed by its depth and a 128-bit hash of those turns and their positions.
Texts are reduced to a hash and a word count on read and are never shuffled. The trie is split into shards wherever a
path leaves the hot nodes (those shared by many conversations) and at fixed depth intervals, so neither a common prefix
nor a very long conversation causes shard skew. ``time_forward`` then aggregates over the subtrees.

Turns are ordered by turn number (nulls first), then by role, then by a hash of the text. A null role or text is
treated as empty, texts are never truncated, and a duplicate row counts as an additional turn. Rows with a null id form
one conversation. An input with no conversations produces no nodes, not even a root. Extra columns are ignored.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, zero_if_null
from rowferry.llm.corpus import WORD_PATTERN, text_or_empty
from rowferry.llm.tasks import Columns, stream_slices, get_column_type
from rowferry.llm.time_forward import DEFAULT_QUEUE_CAPACITY, compute_subtree_totals
from rowferry.operators.frames import union_by_name
from rowferry.operators.numbering import add_row_numbers
from rowferry.operators.observing import stage_with_counts
from rowferry.operators.salting import broadcast_or_salted_join, salted_join
from rowferry.session import Scratch, get_shuffle_partitions, stage_as_table

# Conversations with more turns than this are ranked across multiple tasks instead of in a single window.
_TURNS_PER_WINDOW = 2**14
_SHARDS_PER_PARTITION = 4
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as two DataFrames.

    Attributes:
        nodes: One row per ``node``, with its ``parent``, ``depth``, minimum ``conv_id``, ``parent_conv_id``,
            conversation count ``n_convs`` and ``n_children``. Also holds two subtree totals: the leaf count
            ``n_leaves`` and ``saved_tokens``, the number of words saved by storing each shared turn only once.
        ends: One row per ``conv_id``, with the ``node`` at which the conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated integer ids that end at each.

        The ids are collected in parallel, in blocks of bounded size. Only hashing a node's blocks is sequential.
        """
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        ends_with_block = self.ends.where(F.isnotnull("conv_id")).withColumn(
            "block", F.shiftright("conv_id", 12)
        )
        blocks = ends_with_block.groupBy("node", "block").agg(
            joined_ids.cast("binary").alias("ids")
        )
        is_last = F.isnull(
            F.lead("block").over(Window.partitionBy("node").orderBy("block"))
        )
        sorted_blocks = blocks.withColumn("is_last", is_last).sortWithinPartitions(
            "node", "block"
        )
        digests = stream_slices(
            sorted_blocks,
            _hash_blocks,
            f"node {get_column_type(blocks, 'node')}, ends_sha256 string",
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_trie(
    turns: DataFrame,
    all_ids: DataFrame | None = None,
    columns: Sequence[str] = ("conv_id", "turn", "role", "text"),
    smallest_shard: int = 64,
    queue_entries: int = DEFAULT_QUEUE_CAPACITY,
) -> PrefixTrie:
    """Build the prefix trie of the conversations in ``turns``.

    Args:
        all_ids: Single-column DataFrame of additional conversation ids. Conversations with no turns end at the root.
        columns: Names of the id, turn number, role and text columns, in that order.
        smallest_shard: Lower bound on the sharding thresholds, in conversations or levels. Never affects the result.
        queue_entries: Maximum number of totals a task buffers in memory while propagating them to parent nodes.
    """
    with Scratch(turns.sparkSession) as scratch:
        steps = _build_steps(turns, all_ids, columns)
        num_steps, num_conversations = steps.agg(
            F.count("*"), F.count_if(F.col("depth") == 0)
        ).first()
        num_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(turns.sparkSession)
        levels_per_band, hot_node_threshold = (
            max(count // num_shards, smallest_shard)
            for count in (num_steps, num_conversations)
        )

        paths = stage_as_table(_build_paths(steps, levels_per_band))
        totals = compute_subtree_totals(
            _build_nodes(paths, hot_node_threshold),
            ["n_leaves", "saved_tokens"],
            queue_entries,
        )
        stat_columns = [
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
        ]
        nodes = totals.select(
            "node",
            "parent",
            "conv_id",
            (-F.col("node.minus_depth")).alias("depth"),
            *stat_columns,
        )
        ends = paths.where("is_end").select(
            F.col("conversation.id").alias("conv_id"), "node"
        )
        return PrefixTrie(scratch.keep(nodes), scratch.keep(ends))


def number_turns(
    turns: DataFrame, id_column: str, turn_column: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add each turn's 1-based ``depth`` and its conversation's ``length``.

    Turns are ordered by turn number (nulls first), then by the ``tiebreakers`` columns, which must not contain nulls.
    Very long conversations are range-partitioned, so they spread across tasks even if all their turns share a number or
    are duplicates of one row. ``turns`` is scanned more than once.
    """
    conversation_key = F.struct(id_column).alias("_conversation")
    sort_columns = ["_numbered", turn_column, *tiebreakers]
    lengths = (
        turns.groupBy(id_column)
        .agg(F.count("*").alias("length"))
        .select(conversation_key, "length")
    )
    long_conversations, counts = stage_with_counts(
        lengths, {"long": F.lit(True)}, kept=F.col("length") > _TURNS_PER_WINDOW
    )

    df = turns.withColumn("_numbered", F.isnotnull(turn_column))
    ranked_long_dfs = []
    if counts["long"]:
        keyed = df.select("*", conversation_key, F.hash(*sort_columns).alias("_spread"))
        df = broadcast_or_salted_join(
            keyed, long_conversations, ["_conversation"], "left", "_spread"
        ).drop("_conversation", "_spread")
        long_turns = stage_as_table(
            df.where(F.isnotnull("length")).withColumn(
                "_row", F.monotonically_increasing_id()
            )
        )
        ranked_long_dfs = [
            add_row_numbers(
                long_turns, [*sort_columns, "_row"], "depth", within=[id_column]
            ).drop("_row")
        ]
        df = df.where(F.isnull("length"))

    turn_window = Window.partitionBy(id_column).orderBy(turn_column, *tiebreakers)
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_columns = {
        "depth": F.row_number().over(turn_window).cast("bigint"),
        "length": F.count("*").over(full_window),
    }
    return union_by_name([df.withColumns(position_columns), *ranked_long_dfs]).drop(
        "_numbered"
    )


def _build_steps(
    turns: DataFrame, all_ids: DataFrame | None, columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``conversation`` and ``depth``, where depth 0 is the root.

    Each row holds the conversation's ``length`` and the turn's hash and word count (``words``).
    """
    id_column, turn_column, role_column, text_column = columns
    role = text_or_empty(role_column)
    text = text_or_empty(text_column)
    digest = F.unhex(
        F.left(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), F.lit(32))
    )
    projection = alias_columns(
        id=id_column,
        turn=turn_column,
        role=role,
        digest=digest,
        words=F.regexp_count(text, F.lit(WORD_PATTERN)),
    )
    numbered = number_turns(
        stage_as_table(turns.select(*projection)), "id", "turn", ["role", "digest"]
    )
    hash_halves = {
        name: F.xxhash64("depth", F.substring("digest", start, 8))
        for name, start in zip(_HASH_HALVES, (1, 9))
    }
    hashed_turns = stage_as_table(
        numbered.select("id", "depth", "length", "words", *alias_columns(**hash_halves))
    )

    root_sources = [
        hashed_turns.where("depth = 1").select("id", "length"),
        *([] if all_ids is None else [all_ids.toDF("id")]),
    ]
    roots = stage_as_table(
        union_by_name(root_sources).groupBy("id").agg(F.max("length").alias("length"))
    )
    steps = union_by_name([hashed_turns, roots]).fillna(
        0, ["depth", "length", "words", *_HASH_HALVES]
    )
    return steps.withColumn("conversation", F.struct("id")).drop("id")


def _build_paths(steps: DataFrame, levels: int) -> DataFrame:
    """Compute each step's ``node`` and ``parent`` keys and its ``band``, a depth range spanning ``levels`` levels.

    A node's hash is the XOR of the step hashes on its path, so the bands of a conversation are computed in parallel
    and each is then combined with the cumulative XOR of the preceding bands.
    """
    steps = steps.withColumn("band", F.expr(f"depth div {levels}"))
    band_hashes = steps.where(F.col("length") >= levels).groupBy("conversation", "band")
    band_hashes = band_hashes.agg(
        *(F.bit_xor(half).alias(half) for half in _HASH_HALVES)
    )
    cumulative_window = Window.partitionBy("conversation").orderBy("band")
    carry = F.struct(
        *(F.bit_xor(half).over(cumulative_window).alias(half) for half in _HASH_HALVES)
    )
    band_carries = band_hashes.select(
        "conversation", *alias_columns(band=F.col("band") + 1, carry=carry)
    )

    band_window = (
        Window.partitionBy("conversation", "band")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    path_hashes = {
        f"path_{half}": F.bit_xor(half)
        .over(band_window)
        .bitwiseXOR(zero_if_null(f"carry.{half}"))
        for half in _HASH_HALVES
    }
    steps = steps.join(
        band_carries.hint("merge"), ["conversation", "band"], "left"
    ).withColumns(path_hashes)
    depth = F.col("depth")
    node = _node_key(depth, {half: F.col(f"path_{half}") for half in _HASH_HALVES})
    parent = _node_key(
        depth - 1,
        {half: F.col(f"path_{half}").bitwiseXOR(F.col(half)) for half in _HASH_HALVES},
    )
    node_columns = alias_columns(
        node=node, parent=F.when(depth > 0, parent), is_end=depth == F.col("length")
    )
    return steps.select("conversation", "band", "words", *node_columns)


def _node_key(depth: Column, hash_halves: dict[str, Column]) -> Column:
    """Build a node key that sorts in reverse level order (deepest nodes first)."""
    return F.struct(*alias_columns(minus_depth=-depth, **hash_halves))


def _build_nodes(paths: DataFrame, crowd: int) -> DataFrame:
    """Return one row per node, with its shard and its own contribution to the subtree totals.

    A node is hot if more than ``crowd`` conversations share it. A new shard starts at each band and at the first
    non-hot node on a path, so only bands and hot nodes have child shards, and there are few of either.
    """
    hot_nodes = (
        paths.groupBy("node")
        .count()
        .where(F.col("count") > crowd)
        .select("node", F.lit(True).alias("crowded"))
    )
    flagged = broadcast_or_salted_join(
        paths, stage_as_table(hot_nodes), ["node"], "left", spread_by="conversation"
    )
    sharded = flagged.withColumn(
        "shard",
        F.max("node").over(Window.partitionBy("conversation", "band", "crowded")),
    )
    aggregations = alias_columns(
        conv_id=F.min("conversation.id"),
        n_convs=F.count("*"),
        n_leaves=F.every("is_end").cast("bigint"),
    )
    saved_tokens = (F.count("*") - 1) * F.max("words")
    nodes = stage_as_table(
        sharded.groupBy("node", "parent", "shard").agg(
            *aggregations, saved_tokens.alias("saved_tokens")
        )
    )

    parent_columns = alias_columns(
        parent="node", parent_conv_id="conv_id", parent_shard="shard"
    )
    return salted_join(
        nodes,
        nodes.where("n_leaves = 0").select(*parent_columns),
        ["parent"],
        "left",
        spread_by="node",
    )


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    hasher = hashlib.sha256()
    for batch in batches:
        digests = []
        for ids, is_last in zip(batch["ids"].to_pylist(), batch["is_last"].to_pylist()):
            hasher.update(ids if is_last else ids + b",")
            if is_last:
                digests.append(hasher.hexdigest())
                hasher = hashlib.sha256()
        yield {"node": batch["node"].filter(batch["is_last"]), "ends_sha256": digests}
