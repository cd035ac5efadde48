"""Tests that persisted indexes give the same results as unindexed reads without shuffling the target."""

import re
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowferry import (
    Charset,
    IndexedStore,
    OverlayStore,
    Recipe,
    Serial,
    TableLookup,
    TableSpec,
    Translate,
    load,
)
from rowferry.catalogue import get_job_sql
from rowferry.files import Location
from rowferry.jobs.syncs import missing_rows, sync_table
from rowferry.operators.joins import anti_join
from rowferry.operators.lookups import translate
from rowferry.sources import indexes
from rowferry.sources.keys import KeyNormalizer, StoredKeys
from tests.support import assert_same_table, to_multiset, get_physical_plan, run_sql

BATCH_SCHEMA = "id int, members string"
MEMBER_BATCH_LOOKUP = TableLookup("t", "members", "id", separator=",")


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def indexed(tmp_path):
    """Reopen a migration with an indexed target, as a new process would, reusing any existing indexes."""
    return lambda migration: replace(
        migration,
        target=IndexedStore(migration.target, str(tmp_path / "indexes"), buckets=4),
    )


def list_index_versions(tmp_path) -> list[str]:
    return sorted(path.name for path in tmp_path.rglob("edition-*"))


def get_join_right_side(plan: str) -> str:
    """Return the right input of the topmost join in the plan."""
    return re.search(r"Join .*\n(?: *:.*\n)+((?:.*\n?)*)", plan)[1]


def test_missing_rows_does_not_shuffle_indexed_target(spark, rough_data, tmp_path):
    missing_df = missing_rows(spark, rough_data, output_dir=str(tmp_path))

    assert_same_table(
        missing_df.toArrow(), run_sql(rough_data, get_job_sql(missing_rows))
    )
    assert "Bucketed: true" in get_join_right_side(
        get_physical_plan(missing_df)
    ) and "Exchange" not in get_join_right_side(get_physical_plan(missing_df))


def test_indexed_sync_matches_reference_sql_and_is_idempotent(
    spark, rough_data, tmp_path
):
    first, second = (
        sync_table(spark, rough_data, output_dir=str(tmp_path)).toArrow()
        for _ in range(2)
    )

    assert_same_table(first, run_sql(rough_data, get_job_sql(sync_table)))
    assert (second.num_rows, list_index_versions(tmp_path)) == (0, ["edition-1"] * 2)


def test_compaction_writes_one_file_per_bucket_without_rereading_table(
    frame, migration_of, tmp_path, monkeypatch
):
    overlay_store = OverlayStore(
        migration_of({}, {"t": (BATCH_SCHEMA, [(9, "a,b")])}).target,
        str(tmp_path / "commits"),
    )
    target = IndexedStore(overlay_store, str(tmp_path / "indexes"), buckets=2)
    target.lookup(MEMBER_BATCH_LOOKUP)
    monkeypatch.setattr(indexes, "MAX_EXTENSIONS", 3)
    monkeypatch.setattr(
        overlay_store, "read", lambda table: pytest.fail("the table was read again")
    )

    for number in range(3):
        target.append("t", frame(BATCH_SCHEMA, [(number + 1, f"b,c,d,e,f,{number}")]))
        entries_df = target.lookup(MEMBER_BATCH_LOOKUP).entries

    expected = {"a": 9, **dict.fromkeys("bcdef0", 1), "1": 2, "2": 3}
    assert to_multiset(entries_df) == to_multiset(
        [(f":{member}", batch) for member, batch in expected.items()]
    )
    assert (len(entries_df.inputFiles()), list_index_versions(tmp_path)) == (
        2,
        ["edition-1", "edition-2"],
    )


def test_bucket_files_are_merged_without_shuffle(spark, frame, tmp_path):
    index = indexes.BucketedIndex(Location(spark, str(tmp_path)), "default")
    entries_df = frame("code string", ["a", "b", "a"]).withColumn(
        "part", F.create_map("code", F.lit(1))
    )
    index.build(entries_df, ("stamp", 0), buckets=4)
    index.extend(entries_df, ("stamp", 1))

    merged_df = index.distinct_entries()

    assert merged_df.toArrow().num_rows == 2 and "Exchange" not in get_physical_plan(
        merged_df
    )


def test_stale_version_from_concurrent_writer_does_not_lose_entries(
    spark, frame, tmp_path
):
    def open_index() -> indexes.BucketedIndex:
        return indexes.BucketedIndex(Location(spark, str(tmp_path)), "default")

    open_index().build(frame("code string", ["1", "2"]), ("stamp", 2), buckets=2)
    fast_writer = open_index()
    open_index().build(frame("code string", ["1"]), ("stamp", 1), buckets=2)

    fast_writer.extend(frame("code string", ["3"]), ("stamp", 3))

    assert (fast_writer.state(), to_multiset(fast_writer.read())) == (
        ("stamp", 3),
        to_multiset(["1", "2", "3"]),
    )
    assert (open_index().state(), to_multiset(open_index().read())) == (
        ("stamp", 1),
        to_multiset(["1"]),
    )


@pytest.mark.parametrize("has_index", [False, True])
def test_range_pruned_lookup_reads_only_input_key_range_and_finds_same_matches(
    frame, migration_of, indexed, has_index
):
    migration = migration_of(
        {}, {"t": (BATCH_SCHEMA, [(1, "a,b"), (2, "c\x01,d"), (3, "e,f")])}
    )
    lookup = (indexed(migration) if has_index else migration).lookup(
        MEMBER_BATCH_LOOKUP, Charset.UNICODE
    )
    input_df = frame("member string", ["\x02d", "c\x01", "cc", "", None])

    result_df = translate(
        input_df,
        {"batch": Translate("member", MEMBER_BATCH_LOOKUP)},
        lambda lookup_spec: lookup,
        narrow=True,
    )

    assert to_multiset(result_df) == to_multiset(
        [("\x02d", 2), ("c\x01", 2), ("cc", None), ("", None), (None, None)]
    )
    assert to_multiset(
        lookup.near(input_df, F.col("member")).entries.select("code")
    ) == to_multiset([":c", ":d"])
    assert lookup.near(input_df.where("member = ''"), F.col("member")).entries.isEmpty()
    assert ("GreaterThanOrEqual(code,:c)" in get_physical_plan(result_df)) == has_index


@pytest.mark.parametrize("has_versions", [False, True])
def test_serial_ids_continue_from_index_that_tracks_table_changes(
    migration_of, indexed, tmp_path, has_versions
):
    target_schema = "id string, number string"
    migration = migration_of(
        {"t": ("id string", ["a"])},
        {"t": (target_schema, [("x", "007"), ("y", "junk")])},
    )
    if has_versions:
        migration = replace(
            migration, target=OverlayStore(migration.target, str(tmp_path / "commits"))
        )
    columns = {"id": "id", "number": Serial(width=3)}
    recipe = Recipe(
        TableSpec("t", key=["id"]), lambda m, date_range: m.source.read("t"), columns
    )

    first_appended = to_multiset(load(indexed(migration), recipe).appended)
    candidates = recipe.offer(indexed(migration), recipe.ranged_by())
    assert (first_appended, candidates.last_serials()) == (
        to_multiset([("a", "008")]),
        {"number": 8},
    )
    assert (
        "stored" not in vars(candidates)
        and list_index_versions(tmp_path) == ["edition-1"] * 2
    )

    migration_of(
        {"t": ("id string", ["b"])}, {"t": (target_schema, [("typed in", "40")])}
    )
    assert to_multiset(load(indexed(migration), recipe).appended) == to_multiset(
        [("b", "041")]
    )


@pytest.mark.parametrize("has_index", [False, True])
def test_recipe_matches_both_raw_and_cleaned_keys(migration_of, indexed, has_index):
    source_keys = ["a\x01", "b\x01", "c\x02", "d", "long1", ""]
    target_keys = ["a", "b\x01", "c\x01", "long", None]
    migration = migration_of(
        {"t": ("id string", source_keys)}, {"t": ("id string", target_keys)}
    )
    migration = indexed(migration) if has_index else migration
    spec = TableSpec("t", key=["id"], lengths={"id": 4})
    recipe = Recipe(
        spec, lambda m, date_range: m.source.read("t"), {"id": "id"}, key_is_unique=True
    )

    assert [to_multiset(load(migration, recipe).appended) for _ in range(2)] == [
        to_multiset(["c", "d"]),
        to_multiset([]),
    ]


def test_indexed_key_matching_is_equivalent_to_anti_join(frame, migration_of, indexed):
    target_rows = [(1, "a", Decimal(1)), (None, "", None), (2, None, Decimal("2.5"))]
    target = indexed(
        migration_of({}, {"t": ("n int, s string, d decimal(4,2)", target_rows)})
    ).target
    source_rows = [
        ("1", "a", 1.0),
        ("01", "a", 2.5),
        (None, "", 3.0),
        (None, None, None),
    ]
    source_df = frame("n string, s string, d double", source_rows)

    for key, nulls_match in [(["n", "s"], True), (["n", "s"], False), (["d"], True)]:
        missing_df = StoredKeys(target, "t", KeyNormalizer(key)).missing(
            source_df, key, nulls_match, like=source_df
        )
        assert to_multiset(missing_df) == to_multiset(
            anti_join(source_df, target.read("t"), key, nulls_match)
        )


def test_hot_keys_do_not_skew_partitions(spark, migration_of, indexed):
    target = indexed(migration_of({}, {"t": ("key string", ["stored", "5"])})).target
    source_df = spark.range(30_000).selectExpr(
        "elt(int(id % 3 + 1), 'stored', 'new', string(id)) AS key", "id"
    )

    missing_df = StoredKeys(target, "t", KeyNormalizer(["key"])).missing(
        source_df, ["key"], like=source_df
    )

    partition_sizes = to_multiset(
        missing_df.withColumn("task", F.spark_partition_id()).toArrow().select(["task"])
    )
    assert partition_sizes.total() == 19_999 and max(partition_sizes.values()) < 5500
