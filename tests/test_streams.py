"""Test the streaming jobs with incremental input, restarts and replayed micro-batches."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from rowferry.files import Location
from rowferry.functions.columns import sum_columns
from rowferry.hospital.dataset import open_hospital
from rowferry.jobs import streams
from rowferry.jobs.migrations import migrate_charges
from rowferry.operators.joins import within_range_of
from rowferry.sources.commits import CommitTable
from rowferry.streaming import tables
from rowferry.streaming.replay import run_available_now
from tests.support import (
    add_parquet_file,
    to_multiset,
    code_lists,
    write_hospital_tables,
    get_physical_plan,
    run_sql,
)

NOON = datetime(2024, 6, 1, 12)
INPATIENT_VISIT = {
    "t_visit_id": "v",
    "f_visit_type_id": "1",
    "visit_vn": "167000123",
    "visit_begin_visit_time": NOON,
}

UNLOADED_DIAGNOSES_SQL = """
    SELECT strftime(visit_begin_visit_time, '%y') || lpad(visit_vn, 10, '0') AS vn,
        replace(diag_icd10_number, '.', '') AS icd10, t_diag_icd10_id
    FROM t_diag_icd10 JOIN t_visit ON t_visit_id = diag_icd10_vn
    WHERE vn IS NOT NULL AND NOT EXISTS (
        FROM target_row WHERE target_table = 'ovstdiag' AND key1 = vn AND key2 IS NOT DISTINCT FROM icd10
    )
"""
UNLOADED_RESULTS_SQL = """
    SELECT t_order_id, code, result_lab_value, record_date_time
    FROM t_result_lab LEFT JOIN (
        SELECT match_value AS b_item_id, min(ret_value) AS code FROM code_map
        WHERE list_name = 'lab_items' AND match_value <> '' GROUP BY ALL
    ) USING (b_item_id)
    WHERE NOT EXISTS (
        FROM target_row
        WHERE target_table = 'lab_order' AND key1 = t_order_id AND key2 = code AND '' NOT IN (key1, key2)
    )
"""


def order(id_: str, ordered_at: datetime | None = NOON, **fields: object) -> dict:
    amounts = {"order_qty": Decimal(2), "order_price": Decimal(5)}
    return {
        "t_order_id": id_,
        "t_visit_id": "v",
        "f_order_status_id": "1",
        "order_date_time": ordered_at,
        **amounts,
        **fields,
    }


@pytest.fixture
def after_a_crash(spark, monkeypatch, tmp_path):
    """Return a runner that fails a job after its first commit, before Spark checkpoints the batch, then reruns it."""

    def run(job, data_dir: str):
        original_append = CommitTable.append

        def append_and_fail(table, rows, name=None):
            original_append(table, rows, name)
            raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(CommitTable, "append", append_and_fail)
            job(spark, data_dir, output_dir=str(tmp_path))
        return job(spark, data_dir, output_dir=str(tmp_path))

    return run


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a runner that appends rows to the data directory and runs a job to ingest them."""

    def run(job, **tables):
        return job(
            spark,
            write_hospital_tables(tmp_path / "data", **tables),
            output_dir=str(tmp_path / "output"),
        )

    return run


def test_ids_are_gapless_across_batches_and_replay(
    spark, after_a_crash, rough_data, tmp_path
):
    candidates = to_multiset(run_sql(rough_data, UNLOADED_DIAGNOSES_SQL))
    (max_id,) = to_multiset(
        run_sql(
            rough_data,
            "SELECT max(row_id) FROM target_row WHERE target_table = 'ovstdiag'",
        )
    )

    rows = after_a_crash(streams.stream_assign_ids, rough_data).collect()

    assert to_multiset([(row.vn, row.icd10) for row in rows]) == to_multiset(
        {candidate[:2] for candidate in candidates}
    )
    assert all((row.vn, row.icd10, row.hos_guid) in candidates for row in rows)
    assert sorted(row.ovst_diag_id for row in rows) == list(
        range(max_id + 1, max_id + 1 + len(rows))
    )
    assert (
        open_hospital(spark, rough_data, str(tmp_path)).journal.history().count()
        == streams.NUM_BATCHES
    )


def test_sync_loads_keys_and_quarantines_keyless_rows_exactly_once(
    spark, after_a_crash, rough_data, tmp_path
):
    unloaded_rows = list(
        to_multiset(run_sql(rough_data, UNLOADED_RESULTS_SQL)).elements()
    )
    keyed_rows = [row for row in unloaded_rows if row[0] and row[1]]

    rows = after_a_crash(streams.stream_sync_table, rough_data).collect()

    assert to_multiset([row[:2] for row in rows]) == to_multiset(
        {row[:2] for row in keyed_rows}
    )
    assert set(rows) <= set(keyed_rows)
    quarantine = open_hospital(spark, rough_data, str(tmp_path)).journal.quarantine(
        "lab_order"
    )
    assert quarantine.read().count() == len(unloaded_rows) - len(keyed_rows)


@pytest.mark.parametrize("job", [streams.stream_sync_table, streams.stream_assign_ids])
def test_empty_stream_returns_empty_table(spark, empty_data, job):
    assert job(spark, empty_data).count() == 0


def test_sync_does_not_overwrite_first_ingested_result(arrive):
    def make_result(order_id: str, value: str, recorded_at: datetime | None) -> dict:
        return {
            "t_order_id": order_id,
            "b_item_id": "i",
            "result_lab_value": value,
            "record_date_time": recorded_at,
        }

    codes = code_lists(lab_items={"i": "1"})
    arrive(
        streams.stream_sync_table,
        t_result_lab=[make_result("a", "first", NOON)],
        code_map=codes,
    )
    late_results = [
        make_result("a", "older", datetime(2020, 1, 1)),
        make_result("b", "undated", None),
    ]

    assert to_multiset(
        arrive(streams.stream_sync_table, t_result_lab=late_results)
    ) == to_multiset([("a", "1", "first", NOON), ("b", "1", "undated", None)])


def test_later_diagnoses_get_higher_ids_and_duplicates_are_skipped(arrive):
    def make_diagnoses(**codes: str | None) -> list[dict]:
        return [
            {
                "t_diag_icd10_id": id_,
                "diag_icd10_vn": "v",
                "diag_icd10_number": codes[id_],
            }
            for id_ in codes
        ]

    arrive(
        streams.stream_assign_ids,
        t_visit=[INPATIENT_VISIT],
        t_diag_icd10=make_diagnoses(d5="Z1.0", d6=None),
    )
    result_df = arrive(
        streams.stream_assign_ids,
        t_diag_icd10=make_diagnoses(d1="Z10", d2=None, d3="A1"),
    )

    assert to_multiset(result_df.drop("vn")) == to_multiset(
        [("Z10", 1, "d5"), (None, 2, "d6"), ("A1", 3, "d3")]
    )


def test_charges_are_appended_once_regardless_of_event_time(arrive):
    arrive(
        streams.stream_migrate_charges,
        t_visit=[INPATIENT_VISIT],
        t_order=[order("a", datetime(2567, 6, 1))],
    )
    result_df = arrive(
        streams.stream_migrate_charges,
        t_order=[order("b", None), order("c", f_order_status_id="3")],
    )

    expected = [("a", date(2024, 6, 1), "670000123"), ("b", None, "670000123")]
    assert to_multiset(result_df.select("idr", "rxdate", "an")) == to_multiset(expected)


def test_late_order_line_updates_its_order_batch(arrive):
    initial_orders = [
        order("a", order_staff_order="s2"),
        order("far", datetime(2567, 6, 1)),
    ]
    arrive(
        streams.stream_order_batches, t_visit=[INPATIENT_VISIT], t_order=initial_orders
    )

    result_df = arrive(
        streams.stream_order_batches, t_order=[order("b", order_staff_order="s1")]
    )

    assert to_multiset(result_df) == to_multiset(
        [("v", None, NOON, 2, Decimal(20), "s1")]
    )


def test_results_join_orders_regardless_of_arrival_order(arrive):
    def make_results(*order_ids: str) -> list[dict]:
        return [{"t_order_id": id_, "t_visit_id": "v"} for id_ in order_ids]

    assert arrive(
        streams.stream_lab_results,
        t_order=[order("a")],
        t_result_lab=make_results("b", "b", "never"),
    ).isEmpty()
    result_df = arrive(
        streams.stream_lab_results,
        t_order=[order("b")],
        t_result_lab=make_results("a", "b"),
    )

    assert to_multiset(result_df.select("t_order_id")) == to_multiset(
        ["a", "b", "b", "b"]
    )


def test_failure_counts_ignore_late_duplicate_log_entries(arrive):
    entry = {"run_id": "r", "target_table": "oapp", "logged_at": NOON}
    arrive(
        streams.stream_failure_counts,
        load_error=[entry, {**entry, "logged_at": datetime(2030, 1, 1)}],
    )

    result_df = arrive(
        streams.stream_failure_counts, load_error=[entry, {**entry, "row_key": "k"}]
    )

    assert to_multiset(result_df.select("log_date", "failures")) == to_multiset(
        [(NOON.date(), 2), (date(2030, 1, 1), 1)]
    )


def test_streamed_charges_are_complete_and_skipped_by_batch_load(
    spark, arrive, tmp_path
):
    arrive(
        streams.stream_migrate_charges, t_visit=[INPATIENT_VISIT], t_order=[order("a")]
    )

    assert to_multiset(
        arrive(migrate_charges, t_order=[order("b")]).select("idr")
    ) == to_multiset(["b"])
    hospital = open_hospital(spark, str(tmp_path / "data"), str(tmp_path / "output"))
    assert to_multiset(
        hospital.ledger("opitemrece").select("key1", "amount")
    ) == to_multiset([("a", 10), ("b", 10)])


def test_history_rows_read_per_batch_stay_bounded(spark, tmp_path, monkeypatch):
    history_row_counts = []

    def spy_within_range_of(*args):
        history_df = within_range_of(*args)
        history_row_counts.append(history_df.count())
        assert (
            "GreaterThanOrEqual(id," in get_physical_plan(history_df)
            or not history_df.inputFiles()
        )
        return history_df

    monkeypatch.setattr(tables, "within_range_of", spy_within_range_of)
    for batch in range(10):
        add_parquet_file(
            tmp_path / "arrivals",
            "id bigint",
            list(range(100 * batch - 5, 100 * batch + 100)),
        )
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/arrivals")
    )
    table = tables.MergeOnReadTable(
        "id bigint, count bigint", ["id"], Location(spark, str(tmp_path))
    )

    run_available_now(
        table.accumulating(
            stream_df,
            lambda df: df.groupBy("id").count(),
            sum_columns("count"),
            dated_by="id",
        )
    )

    assert max(history_row_counts) <= 10
    assert to_multiset(table.read().select("count")) == {1: 960, 2: 45}
