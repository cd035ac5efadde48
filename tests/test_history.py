"""Tests that compacting stored stream data preserves results and limits the reads per micro-batch."""

import pytest
from pyspark.sql import functions as F

from rowferry.files import Location
from rowferry.streaming.history import BatchHistory
from rowferry.streaming.pairing import IncrementalJoin
from rowferry.streaming.replay import run_available_now
from rowferry.streaming.tables import MergeOnReadTable
from tests.support import add_parquet_file, to_multiset, list_staged_tables


def get_input_folders(df) -> set[str]:
    return {path.split("/")[-2] for path in df.inputFiles()}


def test_old_commits_are_compacted_in_tiers_and_replays_are_idempotent(
    spark, frame, tmp_path
):
    history = BatchHistory(
        Location(spark, str(tmp_path / "ids")), "id bigint", fan_in=2
    )
    assert history.read().isEmpty()

    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6):
        history.compact(batch_id, "id")
        history.append(
            frame("id bigint", [] if batch_id == 1 else [batch_id]), batch_id
        )

    assert get_input_folders(history.read()) == {"0-3", "4-5", "commit_id=6"}
    assert to_multiset(history.versions()) == to_multiset(
        [(batch_id, batch_id) for batch_id in (0, 2, 3, 4, 5, 6)]
    )
    assert to_multiset(history.read(before=3)) == to_multiset([0, 2])


def test_read_includes_uncompacted_commits(spark, frame, tmp_path):
    history = BatchHistory(
        Location(spark, str(tmp_path / "ids")), "id bigint", fan_in=2
    )
    for batch_id in (0, 1, 3):
        history.append(frame("id bigint", [batch_id]), batch_id)

    assert to_multiset(history.read()) == to_multiset([0, 1, 3])


def test_rejects_fan_in_of_one(spark, tmp_path):
    with pytest.raises(ValueError, match="at least two"):
        BatchHistory(Location(spark, str(tmp_path)), "id bigint", fan_in=1)


def test_compaction_keeps_only_latest_version_per_key(spark, tmp_path):
    for _ in range(3):
        add_parquet_file(tmp_path / "arrivals", "id bigint", [1, None])
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/arrivals")
    )
    table = MergeOnReadTable(
        "id bigint, count bigint", ["id"], Location(spark, str(tmp_path)), fan_in=2
    )

    run_available_now(table.following(stream_df.groupBy("id").count()))

    assert to_multiset(table.read()) == to_multiset([(1, 3), (None, 3)])
    assert to_multiset(table.changes.read().select("count")) == {2: 2, 3: 2}


def test_running_totals_do_not_leak_staged_tables(spark, tmp_path):
    staged_before = list_staged_tables(spark)
    for _ in range(2):
        add_parquet_file(tmp_path / "arrivals", "id bigint", [1, 1, 2])
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/arrivals")
    )
    table = MergeOnReadTable(
        "id bigint, count bigint", ["id"], Location(spark, str(tmp_path))
    )

    merge_exprs = [F.sum("count").alias("count")]
    run_available_now(
        table.accumulating(
            stream_df,
            lambda batch_df: batch_df.groupBy("id").count(),
            merge_exprs,
            dated_by="id",
        )
    )

    assert to_multiset(table.read()) == to_multiset([(1, 4), (2, 2)])
    assert list_staged_tables(spark) <= staged_before


def test_incremental_join_emits_matched_children_and_buffers_unmatched(spark, tmp_path):
    def process_batch(children: list[str], parents: list[str]) -> IncrementalJoin:
        keys_by_side = {"children": children, "parents": parents}
        for side, keys in keys_by_side.items():
            add_parquet_file(tmp_path / side, "id string", keys)
        streams = [
            spark.readStream.schema("id string").parquet(str(tmp_path / side))
            for side in keys_by_side
        ]
        join = IncrementalJoin(
            *streams,
            ["id"],
            [F.col("id")],
            Location(spark, str(tmp_path / "state")),
            fan_in=2,
        )
        run_available_now(join.writer())
        return join

    staged_before = list_staged_tables(spark)
    process_batch(["a", "a", "b", "never"], ["x"])
    process_batch(["x"], ["a"])
    join = process_batch(["a"], ["b"])

    assert to_multiset(join.read()) == to_multiset(["a", "a", "a", "b", "x"])
    assert to_multiset(join.early.read()) == to_multiset(["b", "never"])
    assert list_staged_tables(spark) <= staged_before
