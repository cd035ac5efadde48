"""Compute subtree sums over a large tree using time-forward processing (Chiang et al., 1995).

Spark sorts the nodes of each shard into reverse level order, spilling to disk as needed. A single pass then forwards
each node's total to its parent through a priority queue that also spills to disk. The same pass over the tree of
shard roots computes the totals of each shard's descendant shards, and only shards that have descendant shards are
processed again to add those totals. The number of Spark jobs does not depend on the depth of the tree.
"""

import heapq
import pickle
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from operator import add

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.files import Location
from rowferry.functions.columns import alias_columns, sum_columns, zero_if_null
from rowferry.llm.tasks import Columns, stream_slices
from rowferry.operators.frames import union_by_name
from rowferry.operators.salting import broadcast_or_salted_join
from rowferry.session import stage_as_table, new_scratch_folder

DEFAULT_QUEUE_CAPACITY = 100_000

_ENTRIES_PER_BLOCK = 1024
_RUNS_PER_MERGE = 16


def compute_subtree_totals(
    nodes: DataFrame,
    value_columns: Sequence[str],
    queue_capacity: int = DEFAULT_QUEUE_CAPACITY,
) -> DataFrame:
    """Replace each of the bigint ``value_columns`` with its sum over the node's subtree, and add ``n_children``.

    ``node``, ``parent``, ``shard`` and ``parent_shard`` are structs of integers that sort children before parents.
    A shard is a connected part of the tree, identified by its root node. The root of the whole tree has a null parent.
    All non-leaf shards are processed in a single task, one row each, so the caller must partition the tree so that
    there are few of them.
    """
    local_totals = stage_as_table(
        _compute_shard_totals(nodes, value_columns, queue_capacity)
    )
    shard_roots = local_totals.where("node = shard")
    totals_by_parent = shard_roots.where(F.isnotnull("parent")).groupBy(
        "parent", "parent_shard"
    )
    totals_by_parent = stage_as_table(
        totals_by_parent.agg(
            F.count("*").alias("branches"), *sum_columns(*value_columns)
        )
    )

    child_shard_totals = stage_as_table(
        totals_by_parent.groupBy(F.col("parent_shard").alias("node")).agg(
            *sum_columns(*value_columns)
        )
    )
    shard_tree = shard_roots.select(
        "node", *alias_columns(entry="parent", parent="parent_shard")
    ).join(child_shard_totals, "node")
    single_shard_columns = {
        "shard": F.lit(0),
        "parent_shard": F.when(F.isnotnull("parent"), 0),
    }
    descendant_totals = _compute_shard_totals(
        shard_tree.withColumns(single_shard_columns), value_columns, queue_capacity
    )
    contributions = [
        totals_by_parent.withColumnRenamed("parent", "entry"),
        descendant_totals.select("entry", *value_columns),
    ]
    incoming_totals = stage_as_table(
        union_by_name(contributions)
        .groupBy(F.col("entry").alias("node"))
        .agg(*sum_columns("branches", *value_columns))
    )

    edges = local_totals.select("node", "parent", "shard", "parent_shard")
    non_leaf_shards = child_shard_totals.select("node").toDF("shard")
    edges = broadcast_or_salted_join(
        edges, non_leaf_shards, ["shard"], "left_semi", spread_by="node"
    )
    cross_shard_totals = _compute_shard_totals(
        edges.join(incoming_totals, "node", "left").fillna(0, list(value_columns)),
        value_columns,
        queue_capacity,
    )
    increments = cross_shard_totals.select(
        "node",
        F.struct(F.col("branches").alias("n_children"), *value_columns).alias("_gain"),
    )
    total_columns = {
        name: F.col(name) + zero_if_null(F.col("_gain")[name])
        for name in ("n_children", *value_columns)
    }
    return (
        local_totals.join(stage_as_table(increments), "node", "left")
        .withColumns(total_columns)
        .drop("_gain")
    )


def _compute_shard_totals(
    nodes: DataFrame, value_columns: Sequence[str], queue_capacity: int
) -> DataFrame:
    """Like ``compute_subtree_totals``, but includes only descendants in the node's own shard."""
    spill_folder = Location(
        nodes.sparkSession, new_scratch_folder(nodes.sparkSession)
    ).qualified()

    def accumulate_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        queue = SpillingQueue(spill_folder, queue_capacity)
        for batch in batches:
            node_values = zip(*(batch[name].to_pylist() for name in value_columns))
            sort_keys = (_structs_to_tuples(batch[name]) for name in ("node", "parent"))
            results = []
            for node, parent, parent_in_shard, total in zip(
                *sort_keys, batch["_inside"].to_pylist(), node_values
            ):
                n_children = 0
                for child_total in queue.pop_due(node):
                    total = tuple(map(add, total, child_total))
                    n_children = n_children + 1
                if parent_in_shard:
                    queue.push(parent, total)
                results.append((n_children, *total))
            yield dict(zip(batch.schema.names, batch.columns)) | dict(
                zip(("n_children", *value_columns), zip(*results))
            )

    schema = ", ".join(map(" ".join, [*nodes.dtypes, ("n_children", "bigint")]))
    sorted_nodes = nodes.repartition("shard").sortWithinPartitions("shard", "node")
    return stream_slices(
        sorted_nodes.withColumn("_inside", F.equal_null("shard", "parent_shard")),
        accumulate_totals,
        schema,
    )


def _structs_to_tuples(structs: pa.StructArray) -> Iterator[tuple]:
    return zip(*(field.fill_null(0).to_numpy().tolist() for field in structs.flatten()))


class SpillingQueue:
    """An external-memory priority queue of messages ordered by time, with an in-memory heap of size ``capacity``.

    A full heap is spilled to a new file in ``folder`` as a sorted run, which is read back one block at a time and
    deleted once consumed. Runs of the same size are merged, so the number of open runs grows only logarithmically.
    """

    def __init__(self, folder: str, capacity: int) -> None:
        self._folder, self._capacity = folder, capacity
        self._heap: list[tuple] = []
        # One tuple per spilled run: (next entry, tie-breaker, merge level, remaining entries).
        self._runs: list[tuple[tuple, int, int, Iterator[tuple]]] = []
        self.spills = 0

    def push(self, time: tuple, message: tuple) -> None:
        heapq.heappush(self._heap, (time, message))
        if len(self._heap) > self._capacity:
            entries, self._heap = sorted(self._heap), []
            self._spill(entries, level=0)

    def pop_due(self, now: tuple) -> Iterator[tuple]:
        """Remove and yield the messages whose time is ``now`` or earlier."""
        while self._heap and self._heap[0][0] <= now:
            yield heapq.heappop(self._heap)[1]
        while self._runs and self._runs[0][0][0] <= now:
            (_, message), *run = heapq.heappop(self._runs)
            if next_entry := next(run[-1], None):
                heapq.heappush(self._runs, (next_entry, *run))
            yield message

    def _spill(self, entries: Iterable[tuple], level: int) -> None:
        run = self._through_file(iter(entries))
        heapq.heappush(self._runs, (next(run), self.spills, level, run))
        self.spills += 1
        same_level_runs = [run for run in self._runs if run[2] == level]
        if len(same_level_runs) == _RUNS_PER_MERGE:
            self._runs = sorted(run for run in self._runs if run[2] != level)
            self._spill(
                heapq.merge(
                    sorted(run[0] for run in same_level_runs),
                    *(run[3] for run in same_level_runs),
                ),
                level + 1,
            )

    def _through_file(self, entries: Iterator[tuple]) -> Iterator[tuple]:
        fs, folder = _resolve_file_system(self._folder)
        fs.create_dir(folder)
        path = f"{folder}/{uuid.uuid4().hex}"
        with fs.open_output_stream(path) as file:
            while block := list(islice(entries, _ENTRIES_PER_BLOCK)):
                pickle.dump(block, file)
            pickle.dump([], file)
        with fs.open_input_stream(path) as file:
            while block := pickle.load(file):
                yield from block
        fs.delete_file(path)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith(("/", "file:")):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
