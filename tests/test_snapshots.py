"""Test source snapshots and period extracts built from the normalised tables."""

from collections import defaultdict
from datetime import datetime

from rowferry import ParquetStore, load
from rowferry.hospital.databases import (
    CHILD_TABLES,
    NestedSource,
    get_entry_field_types,
)
from rowferry.hospital.dataset import open_hospital
from rowferry.hospital.recipes import CHARGES
from rowferry.hospital.schema import SOURCE_TABLES
from rowferry.jobs.snapshots import extract_source_period, snapshot_source
from tests.support import to_multiset, run_sql

QUARTER_SNAPSHOT_SQL = """
    CREATE MACRO inside(moment, y) AS year(moment) = y AND month(moment) BETWEEN 4 AND 6;
    CREATE TABLE o AS FROM t_order WHERE inside(order_date_time, 2024) OR inside(order_date_time, 2567);
    CREATE TABLE a AS FROM t_patient_appointment WHERE inside(record_date_time, 2024);
    CREATE TABLE b AS FROM t_billing WHERE inside(record_date_time, 2024);
    CREATE TABLE v AS FROM t_visit
    WHERE inside(visit_begin_visit_time, 2024) OR inside(visit_begin_admit_date_time, 2024) OR t_visit_id IN (
        SELECT t_visit_id FROM o UNION SELECT t_visit_id FROM b
        UNION SELECT if(length(visit_id_make_appointment) >= 18, visit_id_make_appointment, (
            SELECT t_visit_id FROM t_visit e
            WHERE e.t_patient_id = a.t_patient_id AND e.visit_begin_visit_time < a.record_date_time::DATE
            ORDER BY e.visit_begin_visit_time DESC, e.t_visit_id DESC LIMIT 1
        )) FROM a
    );
    CREATE TABLE p AS FROM t_visit_payment
    WHERE t_visit_id IN (SELECT t_visit_id FROM v) OR t_visit_payment_id IN (SELECT t_payment_id FROM b);
    FROM VALUES ('t_order', (SELECT count(*) FROM o)), ('t_patient_appointment', (SELECT count(*) FROM a)),
        ('t_billing', (SELECT count(*) FROM b)), ('t_visit', (SELECT count(*) FROM v)),
        ('t_visit_payment', (SELECT count(*) FROM p)),
        ('t_diag_icd10', (SELECT count(*) FROM t_diag_icd10 JOIN v ON diag_icd10_vn = t_visit_id)),
        ('t_result_lab', (SELECT count(*) FROM t_result_lab JOIN o USING (t_order_id)))
    UNION ALL SELECT origin_table, count(*) FROM normalised_row WHERE CASE
        WHEN origin_table IN ('t_order_drug', 't_lis_order') THEN ref_id IN (SELECT t_order_id FROM o)
        WHEN origin_table = 't_patient_appointment_order' THEN ref_id IN (SELECT t_patient_appointment_id FROM a)
        WHEN origin_table = 't_visit_govoffical_plan' THEN ref_id IN (SELECT t_visit_payment_id FROM p)
        WHEN origin_table IN (
            't_visit_service', 't_visit_queue_map', 't_visit_vital_sign', 't_visit_primary_symptom',
            't_visit_physical_exam', 't_diag_tdrg'
        ) THEN ref_id IN (SELECT t_visit_id FROM v)
    END GROUP BY ALL
"""


def printed(value: object) -> str:
    if isinstance(value, datetime):
        return value.isoformat(" ", "microseconds")
    return "NULL" if value is None else str(value)


def test_snapshot_nests_all_children_in_entry_order_and_is_loadable(
    spark, sample_data, tmp_path
):
    children = defaultdict(list)
    for row in run_sql(
        sample_data, "FROM normalised_row ORDER BY entry_id"
    ).to_pylist():
        children[row["origin_table"], row["ref_id"]].append(row)

    def get_children(table: str, ref_id: str | None) -> list[dict]:
        return [] if ref_id is None else children[table, ref_id]

    def resolve_address(row: dict) -> dict:
        if row["origin_table"] != "t_person_address":
            return row
        return [*get_children("t_address", row["t_address_id"]), {}][0] | {
            "t_address_id": row["t_address_id"]
        }

    expected = []
    for spec in SOURCE_TABLES:
        for name, data_type in spec.writable_types().items():
            if child := CHILD_TABLES.get(name):
                for key, join_key in to_multiset(
                    run_sql(
                        sample_data,
                        f"SELECT {spec.key[0]}, {child.link} FROM {spec.name}",
                    )
                ):
                    rows, fields = map(
                        resolve_address, get_children(child.name, join_key)
                    ), get_entry_field_types(child, data_type.elementType)
                    lines = [
                        "|".join(printed(row.get(field)) for field in fields)
                        for row in rows
                    ]
                    expected.append(
                        (
                            spec.name,
                            name,
                            key,
                            len(lines),
                            "\n".join(lines) if lines else None,
                        )
                    )
    for (table, code), rows in children.items():
        if table == "kskdepartment":
            values = sorted(
                (row["value2"] for row in rows),
                key=lambda value: (value is None, value),
            )
            expected.append(
                (
                    "code_map",
                    "spclty",
                    code,
                    len(values),
                    "\n".join(map(printed, values)),
                )
            )

    report_df = snapshot_source(spark, sample_data, output_dir=str(tmp_path))

    assert to_multiset(
        report_df.where("table_name <> 'code_map' OR list_name = 'spclty'")
    ) == to_multiset(expected)
    code_lists_sql = "SELECT DISTINCT list_name, side, origin FROM code_map"
    assert to_multiset(run_sql(f"{tmp_path}/snapshot", code_lists_sql)) == to_multiset(
        run_sql(sample_data, code_lists_sql)
    )
    assert (
        load(
            open_hospital(spark, f"{tmp_path}/snapshot"), CHARGES, dry_run=True
        ).report.missing_rows
        > 0
    )


def test_extract_keeps_period_rows_with_their_parents_and_only_their_children(
    spark, sample_data, tmp_path
):
    report_df = extract_source_period(spark, sample_data, output_dir=str(tmp_path))
    counts = {row.table_name: row for row in report_df.collect()}

    assert to_multiset(
        [(name, row.kept_rows) for name, row in counts.items()]
    ) == to_multiset(run_sql(sample_data, QUARTER_SNAPSHOT_SQL))
    assert (
        counts["t_order"].source_rows == run_sql(sample_data, "FROM t_order").num_rows
    )
    (extract_dir,) = tmp_path.glob("extract-*")
    orders_df = NestedSource(ParquetStore(spark, str(extract_dir))).read("t_order")
    assert (
        orders_df.selectExpr("explode(drugs)").count()
        == counts["t_order_drug"].kept_rows
    )
