"""Tests for reading directly from normalized database tables, rebuilt here from a data directory."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowferry import FrameStore, Journal, OverlayStore, SetupError, load
from rowferry.hospital.code_lists import SOURCE_LOOKUPS, TARGET_LOOKUPS
from rowferry.hospital.databases import (
    BILL_AMOUNT_COLUMNS,
    CHILD_TABLES,
    NestedSource,
    between_databases,
    write_snapshot,
)
from rowferry.hospital.dataset import DEFAULT_PERIOD, open_hospital
from rowferry.hospital.ledger import LEDGER_COLUMNS
from rowferry.hospital.recipes import ADMISSIONS, VISITS
from rowferry.hospital.schema import SOURCE_TABLES
from tests.support import to_multiset, get_physical_plan


@pytest.fixture(scope="module")
def hospital(spark, tiny_data):
    return open_hospital(spark, tiny_data)


def build_code_tables(hospital, lookups: dict) -> dict:
    tables = {}
    for name, lookup in lookups.items():
        codes_df = hospital.codes.table.where(F.col("list_name") == name)
        column_mapping = {lookup.returns: "ret_value", lookup.match: "match_value"}
        lookup_df = codes_df.select(
            *(
                F.col(source_column).alias(alias)
                for alias, source_column in column_mapping.items()
            )
        )
        tables[lookup.table] = (
            lookup_df.unionByName(tables[lookup.table], True)
            if lookup.table in tables
            else lookup_df
        )
    return tables


@pytest.fixture(scope="module")
def source_tables(hospital) -> dict:
    tables = build_code_tables(hospital, SOURCE_LOOKUPS)
    for spec in SOURCE_TABLES:
        df = hospital.source.read(spec.name)
        tables[spec.name] = df.drop(*CHILD_TABLES)
        for name, child in CHILD_TABLES.items():
            if name in df.columns:
                exploded_col = (
                    F.explode(name).alias(child.column)
                    if child.column
                    else F.inline(name)
                )
                tables[child.name] = df.select(child.link, exploded_col)
    patient_columns = ("t_patient_id", "patient_hn")
    tables["t_patient"] = (
        tables["t_person"]
        .select("t_person_id", *patient_columns)
        .dropna(subset="t_patient_id")
    )
    tables["t_person"] = tables["t_person"].drop(*patient_columns)
    tables["t_address"] = tables["t_person_address"].drop("t_person_id")
    bills_df = tables.pop("t_billing")
    for kind, amount_column in BILL_AMOUNT_COLUMNS.items():
        renames = {
            "t_billing_id": f"t_billing_{kind}_id",
            "billing_active": f"billing_{kind}_active",
        }
        kind_df = bills_df.where(F.col("billing_kind") == kind).drop("billing_kind")
        tables[f"t_billing_{kind}"] = kind_df.withColumnsRenamed(
            {**renames, "billing_amount": amount_column}
        )
    return tables


@pytest.fixture(scope="module")
def target_tables(hospital) -> dict:
    return build_code_tables(hospital, TARGET_LOOKUPS) | {
        table: hospital.target.read(table) for table in LEDGER_COLUMNS
    }


@pytest.fixture
def direct(spark, source_tables, target_tables, tmp_path):
    return between_databases(
        FrameStore(source_tables),
        FrameStore(target_tables),
        Journal(spark, str(tmp_path)),
    )


def test_snapshot_round_trips_data_directory(spark, hospital, direct, tmp_path):
    def collect_canonical_rows(df):
        """Collect rows with arrays sorted and empty arrays set to null.

        Normalized tables preserve neither array order nor the distinction between null and empty arrays.
        """
        array_columns = {
            name: F.when(F.size(name) > 0, F.sort_array(name))
            for name in CHILD_TABLES
            if name in df.columns
        }
        return to_multiset(
            [repr(row) for row in df.withColumns(array_columns).collect()]
        )

    write_snapshot(direct, str(tmp_path / "snapshot"))

    snapshot = open_hospital(spark, str(tmp_path / "snapshot"))
    for table in [*(spec.name for spec in SOURCE_TABLES), "target_row"]:
        assert collect_canonical_rows(
            snapshot.source.read(table)
        ) == collect_canonical_rows(hospital.source.read(table))
    assert to_multiset(snapshot.codes.table.dropna()) == to_multiset(
        hospital.codes.table.dropna()
    )


def test_load_from_databases_matches_load_from_data_directory(
    hospital, direct, tmp_path
):
    writable_migration = replace(
        direct, target=OverlayStore(hospital.target.base, str(tmp_path / "target"))
    )
    # The department columns depend on the order of entries with tied timestamps, and ovst_key is random.
    nondeterministic_columns = ("main_dep", "spclty", "cur_dep", "ovst_key")

    actual_df, expected_df = (
        load(migration, VISITS, DEFAULT_PERIOD).appended.drop(*nondeterministic_columns)
        for migration in (writable_migration, hospital)
    )

    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_missing_lookup_table_fails_only_dependent_recipes(
    spark, source_tables, target_tables, tmp_path
):
    target_without_ward = FrameStore(
        {name: df for name, df in target_tables.items() if name != "ward"}
    )
    migration = between_databases(
        FrameStore(source_tables), target_without_ward, Journal(spark, str(tmp_path))
    )

    assert load(migration, VISITS, dry_run=True).report.missing_rows > 0
    with pytest.raises(SetupError, match="no such code lists: ward"):
        load(migration, ADMISSIONS, dry_run=True)


def test_unused_child_table_joins_are_pruned(source_tables):
    visits_df = NestedSource(FrameStore(source_tables)).read("t_visit")
    assert get_physical_plan(visits_df.select("t_visit_id", "exams")).count("Join") == 1


def test_keeps_multiple_patient_records_per_person(frame, source_tables):
    person_id = source_tables["t_person"].first().t_person_id
    schema = "t_person_id string, t_patient_id string, patient_hn string"
    patients_df = frame(schema, [(person_id, "a", "1"), (person_id, "b", "2")])

    persons_df = NestedSource(
        FrameStore({**source_tables, "t_patient": patients_df})
    ).read("t_person")

    assert to_multiset(
        persons_df.select("t_person_id", "patient_hn").dropna()
    ) == to_multiset([(person_id, "1"), (f"{person_id}/b", "2")])
