"""Check that a load evaluates its source once, counts rows in that pass, and drops staged data it no longer needs."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowferry import Recipe, Scratch, Serial, TableSpec, load
from rowferry.files import Location
from rowferry.hospital.dataset import DEFAULT_PERIOD, open_hospital
from rowferry.hospital.recipes import CHARGES, RECIPES
from rowferry.operators.observing import RowCounter
from rowferry.session import run_concurrently, stage, stage_as_table
from rowferry.streaming.loads import build_streaming_load
from rowferry.streaming.replay import run_available_now
from tests.support import add_parquet_file, to_multiset, list_staged_tables

NUMBERED_RECIPE = Recipe(
    TableSpec("t", key=["id"]),
    lambda migration, date_range: migration.source.read("t"),
    {"id": "id", "number": Serial()},
)


@pytest.fixture
def recounts(monkeypatch) -> list[int]:
    """Record the result of every fallback count that re-evaluates a source."""
    fallback_counts = []
    original_result = RowCounter.result

    def spy_result(counter: RowCounter, recount) -> int:
        return original_result(
            counter, lambda: fallback_counts.append(recount()) or fallback_counts[-1]
        )

    monkeypatch.setattr(RowCounter, "result", spy_result)
    return fallback_counts


def test_charges_are_linked_once_and_counted_exactly_even_with_no_missing_rows(
    spark, rough_data, recounts, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hospital = open_hospital(spark, rough_data)
    link_calls = []
    recipe = replace(
        CHARGES, link=lambda *args: link_calls.append(1) or CHARGES.link(*args)
    )
    expected = load(hospital, CHARGES, DEFAULT_PERIOD, dry_run=True).report

    first, second = (load(hospital, recipe, DEFAULT_PERIOD).report for _ in range(2))

    assert (first.source_rows, first.missing_rows) == (
        expected.source_rows,
        expected.missing_rows,
    )
    assert (second.source_rows, second.missing_rows) == (expected.source_rows, 0)
    assert (len(link_calls), recounts) == (2, [])


@pytest.mark.parametrize("table", ["oapp", "opdscreen_cc_list"])
def test_rows_staged_for_enrichment_are_counted_in_same_pass(
    spark, tiny_data, recounts, table
):
    hospital = open_hospital(spark, tiny_data)

    report = load(hospital, RECIPES[table], DEFAULT_PERIOD).report

    assert (
        report.source_rows
        == RECIPES[table].source(hospital, DEFAULT_PERIOD).count()
        > report.inserted
        > 0
    )
    assert recounts == []


def test_unreliable_count_falls_back_to_recount(spark):
    def count_rows(transform) -> int:
        counter = RowCounter()
        df = transform(counter.watch(spark.range(1000, numPartitions=4)))
        counter.start()
        df.write.format("noop").mode("overwrite").save()
        return counter.result(lambda: -1)

    assert count_rows(lambda df: df.repartition(2)) == 1000
    # Sorting samples its input first, so every task runs twice, as it does when an executor is lost.
    assert count_rows(lambda df: df.orderBy(F.desc("id"))) == -1
    assert count_rows(lambda df: df if df.head() else df) == -1


def test_scratch_drops_staged_tables_unless_kept(spark):
    tables_before = list_staged_tables(spark)
    df = spark.range(3)
    with Scratch(spark) as outer:
        with Scratch(spark) as inner:
            table_df, checkpoint_df, _ = run_concurrently(
                spark, [lambda: stage_as_table(df), *[lambda: stage(df)] * 2]
            )
            combined_df = inner.keep(
                table_df.where(F.col("id") < checkpoint_df.agg(F.max("id")).scalar())
            )
            inner.keep(stage_as_table(df))
        tables_after_inner = list_staged_tables(spark) - tables_before
        outer.keep(combined_df)

    assert (
        len(tables_after_inner),
        len(list_staged_tables(spark) - tables_before),
        to_multiset(combined_df),
    ) == (3, 2, to_multiset([0, 1]))


def test_micro_batches_do_not_leak_staged_tables(spark, migration_of, tmp_path):
    migration = migration_of({}, {"t": ("id string, number bigint", [])})
    tables_before = list_staged_tables(spark)
    for batch in range(10):
        add_parquet_file(tmp_path / "arrivals", "id string", [str(batch), "again"])
    stream_df = (
        spark.readStream.schema("id string")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "arrivals"))
    )

    run_available_now(
        build_streaming_load(
            migration,
            NUMBERED_RECIPE,
            "t",
            stream_df,
            Location(spark, str(tmp_path / "checkpoint")),
        )
    )

    assert to_multiset(migration.target.read("t").select("number")) == to_multiset(
        range(1, 12)
    )
    assert list_staged_tables(spark) <= tables_before


@pytest.mark.parametrize("verbatim", [[], ["id"]])
def test_stream_reads_files_once_and_unpersists_batches(
    spark, migration_of, tmp_path, verbatim
):
    migration = migration_of({}, {"t": ("id string, number bigint", [("stored", 1)])})
    for ids in (["a", "a", None, "stored"], [], ["", "a", "b"]):
        add_parquet_file(tmp_path / "arrivals", "id string", ids)
    stream_df = (
        spark.readStream.schema("id string")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "arrivals"))
    )
    recipe = NUMBERED_RECIPE.with_target(verbatim=verbatim)
    initial_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()

    writer = build_streaming_load(
        migration, recipe, "t", stream_df, Location(spark, str(tmp_path / "checkpoint"))
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()

    assert sum(progress.numInputRows for progress in query.recentProgress) == 7
    assert to_multiset(migration.target.read("t").select("id")) == to_multiset(
        ["stored", "a", "b"]
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_rdd_count
