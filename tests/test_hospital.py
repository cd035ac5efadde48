"""End-to-end tests for the hospital loads, covering their output and their behavior on reruns."""

import re
from datetime import date, datetime
from itertools import count

import pytest

from rowferry import DateRange, load
from rowferry.hospital.dataset import open_hospital
from rowferry.hospital.recipes import RECIPES
from rowferry.jobs import reconciliation, recovery, runs, syncs, target_audits
from tests.support import to_multiset, write_hospital_tables, run_sql

COLUMN_COUNTS = {
    "patient": 30,
    "ovst": 24,
    "visit_pttype": 9,
    "ovstdiag": 10,
    "opdscreen": 20,
    "opdscreen_cc_list": 8,
    "patient_history_hpi": 7,
    "oapp": 17,
    "ipt": 32,
    "ipt_pttype": 11,
    "iptdiag": 8,
    "ipt_order_no": 14,
    "drugusage": 12,
    "rcpt_print": 17,
    "rcpt_debt": 14,
    "opitemrece": 24,
    "lab_head": 28,
    "lab_order": 20,
    "lab_order_service": 11,
}


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("migrated"))


@pytest.fixture(scope="module")
def summaries(spark, tiny_data, output) -> list[dict]:
    """Return the summaries, keyed by table, of a run stopped after five tables and of the run that resumes it."""
    table_counter = count()
    stopped = runs.migrate_all_tables(
        spark,
        tiny_data,
        output_dir=output,
        should_stop=lambda: next(table_counter) >= 5,
    )
    resumed = runs.migrate_all_tables(spark, tiny_data, output_dir=output)
    return [
        {row.table_name: row for row in summary.collect()}
        for summary in (stopped, resumed)
    ]


def test_rerun_completes_stopped_migration(spark, tiny_data, output, summaries):
    stopped, resumed = summaries
    target = open_hospital(spark, tiny_data, output).target

    assert to_multiset([stopped[table].status for table in RECIPES]) == {
        "ok": 5,
        "cancelled": 14,
    }
    assert resumed["TOTAL"].errors == 0
    for table, column_count in COLUMN_COUNTS.items():
        written_df = target.additions(table).read()
        assert len(written_df.columns) == column_count
        assert (
            written_df.count()
            == (stopped[table].inserted or resumed[table].inserted)
            > 0
        )


def test_only_rejected_rows_are_missing_after_migration(
    spark, tiny_data, output, summaries
):
    rerun_summary = runs.migrate_all_tables(
        spark, tiny_data, output_dir=output
    ).collect()
    assert all(
        row.inserted == 0 and row.missing_rows == row.failed for row in rerun_summary
    )


@pytest.mark.parametrize(
    "audit", [target_audits.sequence_gap_report, reconciliation.target_only_rows]
)
def test_migration_adds_no_audit_findings(spark, tiny_data, output, summaries, audit):
    assert to_multiset(audit(spark, tiny_data, output)) == to_multiset(
        audit(spark, tiny_data)
    )


def test_reconciliation_includes_appended_rows(spark, tiny_data, output, summaries):
    def count_missing_ranges(output_dir):
        ranges_df = reconciliation.missing_date_ranges(spark, tiny_data, output_dir)
        return ranges_df.where(
            "date_to >= '2024-01-01' AND date_from <= '2024-12-31'"
        ).count()

    assert count_missing_ranges(None) > 0 == count_missing_ranges(output)


def test_new_charges_reference_new_batches_and_usages(
    spark, tiny_data, output, summaries
):
    get_additions = open_hospital(spark, tiny_data, output).target.additions
    batches = dict(
        get_additions("ipt_order_no").read().select("order_no", "oldcode").collect()
    )
    usages = dict(
        get_additions("drugusage").read().select("drugusage", "hos_guid").collect()
    )
    charges = get_additions("opitemrece").read().collect()

    assert {
        row.idr in batches[row.order_no].split(",")
        for row in charges
        if row.order_no in batches
    } == {True}
    assert {
        row.sp_use == usages[row.drugusage]
        for row in charges
        if row.drugusage in usages
    } == {True}
    assert not [row for row in charges if row.vn and row.an]


@pytest.mark.parametrize(
    "job",
    [
        syncs.sync_table,
        syncs.run_recipe,
        runs.migrate_inpatient_chain,
        runs.migrate_drug_chain,
        recovery.backfill_by_month,
        recovery.catch_up_late_rows,
    ],
)
def test_job_is_idempotent(spark, tiny_data, tmp_path, job):
    first, second = (
        job(spark, tiny_data, output_dir=str(tmp_path)).count() for _ in range(2)
    )
    assert first > 0 == second


def test_backfill_matches_sequential_monthly_loads(spark, sample_data, tmp_path):
    months = [
        DateRange(date(2024, 10, 1), date(2024, 10, 31)),
        DateRange(date(2024, 11, 1), date(2024, 11, 30)),
    ]
    baseline = open_hospital(spark, sample_data)
    reports = {
        month.first: load(baseline, RECIPES["rcpt_print"], month).report
        for month in months
    }

    full_range = DateRange(months[0].first, months[1].last)
    recovery.backfill_by_month(spark, sample_data, full_range, output_dir=str(tmp_path))

    written_df = (
        open_hospital(spark, sample_data, str(tmp_path))
        .target.additions("rcpt_print")
        .read()
    )
    assert to_multiset(written_df) == to_multiset(
        baseline.target.additions("rcpt_print").read()
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/journal/backfill_months/*")
    ) == to_multiset(
        [
            (month, report.source_rows, report.missing_rows, report.inserted)
            for month, report in reports.items()
        ]
    )


def test_multi_table_dry_run_appends_nothing(spark, tiny_data, tmp_path):
    summary_df = runs.sync_summary(
        spark, tiny_data, dry_run=True, output_dir=str(tmp_path)
    )

    assert to_multiset(summary_df.select("status")) == {
        "dry-run": 4,
        "error": 1,
        None: 1,
    }
    assert not (tmp_path / "target").exists()


def test_insert_if_absent_is_idempotent(spark, tiny_data, tmp_path):
    first, second = (
        to_multiset(
            syncs.insert_if_absent(spark, tiny_data, str(tmp_path)).select("outcome")
        )
        for _ in range(2)
    )

    assert (second["inserted"], second["present"]) == (
        0,
        first["present"] + first["inserted"],
    )
    before, after = (
        to_multiset(run_sql(folder, "FROM target_appointment"))
        for folder in (tiny_data, f"{tmp_path}/target")
    )
    assert before <= after
    assert (after - before).total() == first["inserted"]


def test_resume_stopped_load_records_cancelled_run_and_loads_remaining_rows(
    spark, tiny_data, tmp_path
):
    first, second = (
        to_multiset(recovery.resume_stopped_load(spark, tiny_data, str(tmp_path)))
        for _ in range(2)
    )

    history_df = (
        open_hospital(spark, tiny_data, str(tmp_path))
        .journal.history()
        .orderBy("finished_at")
    )
    half = first.total() // 2
    remaining = (first.total() + 1) // 2
    assert history_df.select("status", "inserted").take(3) == [
        ("cancelled", half),
        ("ok", remaining),
        ("ok", 0),
    ]
    assert first == second


def test_every_order_is_accepted_or_quarantined_unchanged(spark, rough_data, tmp_path):
    syncs.quarantine_rejects(spark, rough_data, output_dir=str(tmp_path))

    hospital = open_hospital(spark, rough_data, str(tmp_path))
    orders_df = hospital.source.read("t_order")
    accepted_df = spark.read.parquet(f"{tmp_path}/validated/t_order").select(
        *orders_df.columns
    )
    combined_df = accepted_df.union(
        hospital.journal.quarantine("t_order").read().drop("violations")
    )
    assert (
        combined_df.exceptAll(orders_df)
        .union(orders_df.exceptAll(combined_df))
        .isEmpty()
    )


def test_retry_keys_are_partitioned_by_target_table(spark, sample_data, tmp_path):
    states_df = recovery.retry_failed_rows(spark, sample_data, str(tmp_path))

    saved_df = spark.read.parquet(f"{tmp_path}/journal/retry_keys/*/target_table=oapp")
    assert to_multiset(saved_df) == to_multiset(
        states_df.where("state = 'retry' AND target_table = 'oapp'").select("row_key")
    )


def test_guids_are_well_formed_unique_and_stable(spark, tmp_path):
    def add_orders_and_get_guids(*ids: str):
        data_dir = write_hospital_tables(
            tmp_path / "data", t_order=[{"t_order_id": id_} for id_ in ids]
        )
        return to_multiset(
            syncs.generate_guid(spark, data_dir, str(tmp_path / "output"))
        )

    first = add_orders_and_get_guids("", "a", "a ")
    second = add_orders_and_get_guids("b")

    assert first < second
    assert to_multiset([row[0] for row in second]) == to_multiset(["", "a", "a ", "b"])
    dashed = "-".join(f"[0-9A-F]{{{size}}}" for size in (8, 4, 4, 4, 12))
    assert all(
        re.fullmatch(f"[0-9A-F]{{32}} {dashed} [{{]{dashed}[}}]", " ".join(row[1:]))
        for row in second
    )
    assert len({re.sub("[-{}]", "", guid) for row in second for guid in row[1:]}) == 12


def test_checksums_match_if_and_only_if_contents_match(spark, tmp_path):
    def make_appointments(doctors_by_clinic: dict) -> list[dict]:
        return [
            {
                "t_patient_appointment_id": f"{clinic}{index}",
                "t_patient_id": "p",
                "patient_appointment_date": date(2024, 7, 1),
                "record_date_time": clinic and datetime(2024, 6, 1, index),
                "patient_appointment_clinic": clinic,
                "patient_appointment_doctor": doctor,
            }
            for clinic, doctors in doctors_by_clinic.items()
            for index, doctor in enumerate(doctors)
        ]

    source = {
        "same": ["a", None, "b"],
        None: ["a"],
        "swapped": ["a", "b"],
        "emptied": [None],
        "unloaded": ["a"],
    }
    target = {
        "same": ["a", None, "b"],
        None: ["a"],
        "swapped": ["b", "a"],
        "emptied": [""],
        "extra": ["a"],
    }
    data_dir = write_hospital_tables(
        tmp_path,
        t_patient_appointment=make_appointments(source),
        target_appointment=make_appointments(target)[::-1],
    )

    buckets = reconciliation.reconcile_by_checksum(spark, data_dir).collect()

    assert to_multiset([bucket.clinic for bucket in buckets]) == to_multiset(
        source.keys() | target.keys()
    )
    for bucket in buckets:
        source_values = source.get(bucket.clinic, [])
        target_values = target.get(bucket.clinic, [])
        assert (bucket.source_rows, bucket.target_rows, bucket.in_sync) == (
            len(source_values),
            len(target_values),
            source_values == target_values,
        )
        assert (bucket.source_digest == bucket.target_digest) == bucket.in_sync
        assert (bucket.source_digest is None, bucket.target_digest is None) == (
            not source_values,
            not target_values,
        )
