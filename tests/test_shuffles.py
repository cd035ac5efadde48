"""Test that large loads filter out non-matching rows before shuffling without changing the result."""

import io
import re
from contextlib import redirect_stdout
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rowferry.catalogue import get_job_sql
from rowferry.files import Location
from rowferry.hospital import orders
from rowferry.hospital.dataset import DEFAULT_PERIOD, open_hospital
from rowferry.hospital.recipes import CHARGES, LAB_RESULTS
from rowferry.jobs import migrations, streams
from rowferry.operators import lookups, sieves
from rowferry.operators.observing import RowCounter
from rowferry.operators.sieves import Sieve, sieve_for
from rowferry.sources.commits import CommitTable
from rowferry.streaming.pairing import IncrementalJoin
from rowferry.streaming.replay import run_available_now
from tests.support import (
    add_parquet_file,
    assert_same_table,
    to_multiset,
    code_lists,
    write_hospital_tables,
    run_sql,
)

LINE_COUNT = 2000
NOON = datetime(2024, 5, 1, 12)


@pytest.fixture(autouse=True)
def large_tables(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sieves, "MANY_ROWS", 100)


@pytest.fixture
def hospital(spark, tmp_path):
    """Build a dataset with ten order lines per visit.

    Visit 0 is an inpatient visit, visit 1 is missing, line 0 is already loaded and line 5 has a lab result.
    """
    defaults = {"f_order_status_id": "1", "order_date_time": NOON}
    drugs = [{"order_drug_active": "1", "b_item_drug_instruction_id": "oral"}]
    visits = [
        {"t_visit_id": f"v{n}", "f_visit_type_id": "0" if n else "1"}
        for n in range(LINE_COUNT // 10)
        if n != 1
    ]
    tables = {
        "t_order": [
            {
                "t_order_id": f"o{n}",
                "t_visit_id": f"v{n // 10}",
                "drugs": drugs,
                **defaults,
            }
            for n in range(LINE_COUNT)
        ],
        "t_visit": visits,
        "t_result_lab": [{"t_order_id": "o5", "t_visit_id": "v0"}],
        "target_row": [
            {"target_table": "opitemrece", "key1": "o0"},
            {"target_table": "ipt_order_no", "key1": "o1, o2, o25", "order_no": 7},
            {"target_table": "drugusage", "key1": "oral", "row_code": "0000003"},
        ],
    }
    return open_hospital(spark, write_hospital_tables(tmp_path, **tables))


def measure_shuffle_sizes(df) -> list[int]:
    """Execute the query and return the row count of each shuffle stage, to three significant digits."""
    df.toArrow()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    plan = stdout.getvalue().split("== Initial Plan ==")[0]
    return [
        int(float(size))
        for size in re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)
    ]


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(sieves.MAX_WORDS, 500), (16, 1200)]
)
def test_bloom_filter_splits_rows_without_false_negatives(
    frame, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(sieves, "MAX_WORDS", max_words)
    keys = [None, "", *map(str, range(300))]
    absent_keys = list(map(str, range(300, 3000)))
    df = frame("id string", keys + absent_keys)
    bloom_filter = Sieve.of(frame("key string", keys), "key")

    passed = to_multiset(bloom_filter.passing(df, "id"))
    rejected = to_multiset(bloom_filter.stopped(df, "id"))

    assert (
        passed + rejected == to_multiset(df)
        and to_multiset(keys) <= passed
        and passed.total() < most_passing
    )
    assert bloom_filter.words.count() <= max_words


def test_bloom_filter_is_skipped_for_small_input_type_mismatch_or_too_many_keys(
    frame, monkeypatch
):
    string_df = frame("id string", list(map(str, range(200))))
    int_df = frame("id int", range(200))
    assert sieve_for(string_df.limit(5), "id", string_df, "id") is None
    assert sieve_for(string_df, "id", int_df, "id") is None
    monkeypatch.setattr(sieves, "MAX_WORDS", 1)
    assert sieve_for(string_df, "id", string_df, "id") is None


def test_definitely_new_order_lines_are_shuffled_only_for_visit_join(hospital):
    missing_df = CHARGES.only().offer(hospital, DEFAULT_PERIOD, RowCounter()).missing
    assert [
        size for size in measure_shuffle_sizes(missing_df) if size > LINE_COUNT / 2
    ] == [LINE_COUNT]


@pytest.mark.parametrize(
    ("small_bytes", "large_shuffles"), [(lookups.SMALL_TABLE_BYTES, 0), (0, 1)]
)
def test_charges_are_shuffled_only_for_large_lookup_tables(
    hospital, monkeypatch, small_bytes, large_shuffles
):
    monkeypatch.setattr(lookups, "SMALL_TABLE_BYTES", small_bytes)
    missing_df = CHARGES.offer(hospital, DEFAULT_PERIOD, RowCounter()).missing
    charges_df = missing_df.where("_is_missing").select("idr", "order_no", "drugusage")

    assert (
        sum(size > LINE_COUNT / 2 for size in measure_shuffle_sizes(charges_df))
        == large_shuffles
    )
    assert to_multiset(charges_df) == to_multiset(
        [
            (f"o{n}", 7 if n < 3 else None, "0000003")
            for n in range(1, LINE_COUNT)
            if n // 10 != 1
        ]
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            lambda hospital: orders.read_inpatient_orders(
                hospital.source, DEFAULT_PERIOD
            ),
            range(10),
        ),
        (
            lambda hospital: orders.read_drug_orders(hospital.source, DEFAULT_PERIOD),
            [*range(10), *range(20, LINE_COUNT)],
        ),
        (lambda hospital: LAB_RESULTS.source(hospital, DEFAULT_PERIOD), [5]),
    ],
    ids=["inpatients", "drugs", "results"],
)
def test_orders_are_filtered_without_full_shuffle(hospital, query, expected):
    order_ids_df = query(hospital).select("t_order_id")
    assert max(measure_shuffle_sizes(order_ids_df)) < LINE_COUNT / 4
    assert to_multiset(order_ids_df) == to_multiset([f"o{n}" for n in expected])


@pytest.mark.parametrize("indexed", [False, True])
def test_lab_result_deduplication_and_target_check_share_one_shuffle(
    spark, tmp_path, indexed
):
    order_refs = [{"t_order_id": f"o{n}", "t_visit_id": "v"} for n in range(10)]
    item_ids = list(map(str, range(LINE_COUNT // 10)))
    loaded_keys = [("o0", "0"), ("o0", None)]
    data_dir = write_hospital_tables(
        tmp_path,
        t_visit=[{"t_visit_id": "v"}],
        t_order=[
            {**ref, "f_order_status_id": "1", "order_date_time": NOON}
            for ref in order_refs
        ],
        t_result_lab=[
            {**ref, "b_item_id": item_id}
            for ref in order_refs
            for item_id in (*item_ids, "1", "unlisted", None)
        ],
        code_map=code_lists(lab_items=dict(zip(item_ids, item_ids))),
        target_row=[
            {"target_table": "lab_order", "key1": order_id, "key2": code}
            for order_id, code in loaded_keys
        ],
    )

    missing_df = LAB_RESULTS.offer_keys(
        open_hospital(spark, data_dir, indexed=indexed), DEFAULT_PERIOD
    ).missing

    # The other large shuffle comes from joining the results to their orders.
    assert sum(size > LINE_COUNT / 2 for size in measure_shuffle_sizes(missing_df)) == 2
    keys = [
        (ref["t_order_id"], code)
        for ref in order_refs
        for code in (*item_ids, None, None)
    ]
    assert to_multiset(missing_df.select("hos_guid", "lab_items_code")) == to_multiset(
        [key for key in keys if key not in loaded_keys]
    )


def test_batch_shuffles_only_candidate_visits(hospital, monkeypatch):
    # In a batch this small, every visit would be treated as a hot key and replicated across salt buckets.
    monkeypatch.setattr(
        "rowferry.operators.salting.hot_values", lambda df, column: None
    )
    batch_df = hospital.source.read("t_order").where("t_visit_id IN ('v0', 'v1')")
    batch_hospital = replace(
        hospital.with_source_table("t_order", batch_df), in_batches=True
    )
    lines_df = CHARGES.source(batch_hospital, DEFAULT_PERIOD)

    joined_df = CHARGES.link(lines_df, batch_hospital, lines_df)

    assert max(measure_shuffle_sizes(joined_df)) == batch_df.count() == 20
    assert to_multiset(joined_df.select("t_order_id")) == to_multiset(
        [f"o{n}" for n in range(10)]
    )


def test_stream_with_large_batches_matches_reference_sql(spark, hospital):
    data_dir = hospital.source.folder.path
    job = streams.stream_migrate_charges
    assert_same_table(
        job(spark, data_dir).toArrow(), run_sql(data_dir, get_job_sql(job))
    )


@pytest.mark.parametrize(
    "job", [migrations.migrate_charges, migrations.migrate_drug_usages]
)
def test_large_load_of_dirty_data_matches_reference_sql(spark, rough_data, job):
    assert_same_table(
        job(spark, rough_data).toArrow(), run_sql(rough_data, get_job_sql(job))
    )


@pytest.fixture
def pair(spark, tmp_path):
    """Return a function that ingests one batch of (id, visit) child and parent rows and returns the IncrementalJoin."""

    def ingest_batch(children: list[tuple], parents: list[tuple]) -> IncrementalJoin:
        schema = "id string, visit string"
        sides = {"children": children, "parents": parents}
        for side, rows in sides.items():
            add_parquet_file(tmp_path / side, schema, rows)
        input_streams = [
            spark.readStream.schema(schema).parquet(str(tmp_path / side))
            for side in sides
        ]
        join = IncrementalJoin(
            *input_streams,
            ["id", "visit"],
            [F.col("id")],
            Location(spark, str(tmp_path / "state")),
        )
        run_available_now(join.writer())
        return join

    return ingest_batch


def test_incremental_join_shuffles_only_candidate_state_rows(pair, monkeypatch):
    parents, early_children = (
        [(f"{n:04}{suffix}", "v") for n in range(LINE_COUNT)] for suffix in "pe"
    )
    pair(early_children, parents)
    shuffle_sizes = []
    original_append = CommitTable.append

    def measure_and_append(table, rows, name):
        shuffle_sizes.extend(measure_shuffle_sizes(rows))
        return original_append(table, rows, name)

    monkeypatch.setattr(CommitTable, "append", measure_and_append)
    join = pair([parents[0], parents[-1]], [early_children[0], early_children[-1]])

    assert max(shuffle_sizes) < LINE_COUNT / 10
    assert to_multiset(join.read()) == to_multiset(["0000p", "1999p", "0000e", "1999e"])


def test_incremental_join_matches_duplicates_and_skips_null_keys_in_large_batches(pair):
    parents, early_children = (
        [(f"{n}{suffix}", "v") for n in range(200)] for suffix in "pe"
    )
    edge_cases = [(None, "v"), ("1p", None), ("", "v")]
    pair(
        [*early_children, early_children[0], *edge_cases],
        [*parents, parents[0], *edge_cases[:2]],
    )
    pair([], [])
    join = pair(
        [parents[0], ("2p", "other"), *edge_cases],
        [*early_children[:150], early_children[1], *edge_cases],
    )

    assert to_multiset(join.read()) == to_multiset(
        [*(id_ for id_, _ in early_children[:150]), "0e", "1e", "0p", "0p", "", ""]
    )
