"""Tests for keys that are changed by cleaning, empty, padded or contain commas. The corrupted IDs are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from rowferry.hospital.dataset import open_hospital
from rowferry.jobs import migrations, recovery, runs, syncs
from tests.support import to_multiset, code_lists, write_hospital_tables

NOON = datetime(2024, 6, 1, 12)
VISIT = {
    "t_visit_id": "v",
    "visit_vn": "167000123",
    "visit_hn": "7",
    "f_visit_type_id": "1",
    "f_visit_status_id": "1",
    "visit_begin_visit_time": NOON,
}
UNUSED_LISTS = dict.fromkeys(
    ["icode", "depcode", "doctor", "officer"], {"unused": None}
)
CODES = code_lists(item_group={"lab": "2", "xray": "3"}, **UNUSED_LISTS)


def make_orders(*ids: str, **fields: object) -> list[dict]:
    defaults = {
        "t_visit_id": "v",
        "f_order_status_id": "1",
        "order_date_time": NOON,
        "b_item_id": "i",
    }
    return [
        {"t_order_id": id_, "order_price": Decimal(len(id_)), **defaults, **fields}
        for id_ in ids
    ]


def drug(instruction_id: str) -> list[dict]:
    return [{"order_drug_active": "1", "b_item_drug_instruction_id": instruction_id}]


def loaded(table: str, *keys: str, **fields: object) -> list[dict]:
    return [{"target_table": table, "key1": key, **fields} for key in keys]


@pytest.fixture
def run(spark, tmp_path):
    """Add rows to a dataset seeded with one inpatient visit and run a job, reusing the same output directory."""
    data_dir = write_hospital_tables(tmp_path / "data", t_visit=[VISIT], code_map=CODES)

    def run_job(job, **tables):
        return job(
            spark,
            write_hospital_tables(tmp_path / "data", **tables),
            output_dir=str(tmp_path / "output"),
        )

    run_job.hospital = open_hospital(spark, data_dir, str(tmp_path / "output"))
    return run_job


@pytest.mark.parametrize(
    ("job", "table", "group"),
    [
        (migrations.migrate_charges, "opitemrece", None),
        (migrations.migrate_lab_headers, "lab_head", "lab"),
        (syncs.run_recipe, "xray_head", "xray"),
    ],
)
def test_deduplicates_cleaned_keys_and_skips_existing_raw_keys(run, job, table, group):
    ids = ("o1", "o1\x01", "raw\x01", "raw", "clean\x02", "new\x01", "")

    appended_df = run(
        job,
        t_order=make_orders(*ids, b_item_subgroup_id=group),
        target_row=loaded(table, "raw\x01", "clean"),
    )

    assert to_multiset(appended_df.select(appended_df.columns[0])) == to_multiset(
        ["o1", "raw", "new"]
    )
    assert to_multiset(
        run.hospital.journal.history().select("missing_rows", "inserted", "skipped")
    ) == to_multiset([(4, 3, 1)])
    assert run(job).isEmpty()


def test_visit_number_matches_target_in_raw_or_cleaned_form(run):
    visit_numbers = {
        "raw": "000000001\x01",
        "clean": "000000002\x01",
        "a": "000000003\x01",
        "b": "\x02000000003",
    }
    visits = [
        {**VISIT, "t_visit_id": id_, "visit_vn": number}
        for id_, number in visit_numbers.items()
    ]
    target_rows = loaded("ovst", "24000000001\x01", "24000000002", "240167000123")

    appended_df = run(migrations.migrate_visits, t_visit=visits, target_row=target_rows)

    assert to_multiset(appended_df.select("vn", "oldcode")) == to_multiset(
        [("24000000003", "a")]
    )


def test_foreign_key_lookup_prefers_raw_key_and_falls_back_to_cleaned_key(run):
    usages = loaded("drugusage", "a", "b", row_code="1") + loaded(
        "drugusage", "b\x01", "c\x01", row_code="2"
    )
    orders = [
        *make_orders("1", drugs=drug("a\x01")),
        *make_orders("2", drugs=drug("b\x01")),
        *make_orders("3", drugs=drug("c")),
    ]

    charges_df = run(migrations.migrate_charges, t_order=orders, target_row=usages)

    assert to_multiset(charges_df.select("idr", "drugusage")) == to_multiset(
        [("1", "1"), ("2", "2"), ("3", None)]
    )


def test_drug_chain_preserves_raw_keys_and_writes_complete_rows(run):
    charges_df = run(
        runs.migrate_drug_chain,
        t_order=make_orders("1", drugs=drug("i"))
        + make_orders("2", drugs=drug("i\x01")),
    )

    assert to_multiset(charges_df) == to_multiset(
        [("1", "i", "0000001", True), ("2", "i\x01", "0000002", True)]
    )
    assert to_multiset(
        run.hospital.target.additions("opitemrece").read().select("hn")
    ) == {"7": 2}


def test_lab_chain_creates_one_header_per_order(run):
    headers_df = run(
        runs.migrate_lab_chain,
        t_order=make_orders("o1", "o1\x01", b_item_subgroup_id="lab"),
    )
    assert to_multiset(headers_df) == to_multiset(
        [("o1", 1, True, 0), ("o1\x01", 2, True, 0)]
    )


def test_padded_or_comma_containing_order_id_has_no_batch_number(run):
    charges_df = run(
        runs.migrate_inpatient_chain, t_order=make_orders("o1 ", "a,b", "o2\x01", "")
    )
    assert to_multiset(charges_df.drop("ward")) == to_multiset(
        [("o1 ", None, False), ("a,b", None, False), ("o2\x01", 1, True)]
    )


def test_dry_run_counts_uncleaned_keys(run):
    diagnoses = [
        {"t_diag_icd10_id": c, "diag_icd10_vn": "v", "diag_icd10_number": c}
        for c in ("A1", "A1\x01", "A.1")
    ]
    counts_df = run(runs.dry_run_recipes, t_diag_icd10=diagnoses)
    assert to_multiset(counts_df.where("table_name = 'ovstdiag'")) == to_multiset(
        [("ovstdiag", 3, 0, 2)]
    )


@pytest.mark.parametrize(
    ("job", "kind", "table", "full_load", "columns"),
    [
        (
            recovery.backfill_by_month,
            "receipt",
            "rcpt_print",
            migrations.migrate_receipts,
            17,
        ),
        (
            recovery.resume_stopped_load,
            "invoice",
            "rcpt_debt",
            migrations.migrate_invoices,
            14,
        ),
    ],
)
def test_recovery_preserves_all_keys_and_writes_complete_rows(
    run, job, kind, table, full_load, columns
):
    common_fields = {
        "billing_kind": kind,
        "t_visit_id": "v",
        "billing_amount": Decimal(1),
        "record_date_time": NOON,
    }

    run(
        job,
        t_billing=[{"t_billing_id": id_, **common_fields} for id_ in ("b", "b\x01")],
    )

    assert run(full_load).isEmpty()
    written_df = run.hospital.target.additions(table).read()
    assert len(written_df.columns) == columns
    assert to_multiset(written_df.select("hos_guid", "hn")) == to_multiset(
        [("b", "7"), ("b\x01", "7")]
    )
