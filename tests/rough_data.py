"""Generate dirty or empty copies of a hospital dataset for tests. All corruption is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rowferry.hospital.normalised import STACKED_TABLE
from rowferry.hospital.schema import TABLES

# Non-key columns that are always populated in the source data.
NON_NULL_COLUMNS = {
    "t_billing": {"billing_kind"},
    "code_map": {"list_name", "side", "origin"},
    "target_row": {"target_table"},
    "target_appointment": {"t_patient_id", "patient_appointment_date", "confirmed"},
    "target_patient_account": {"login_name"},
    "load_error": {"run_id", "target_table", "logged_at"},
}
JUNK_VALUES = (
    "",
    " ",
    "\N{NO-BREAK SPACE}",
    "0",
    "007",
    "1",
    "-1.5",
    "1e999",
    "9" * 25,
    "n/a",
    "a,b",
    "2024-02-30",
    "é😀ก",
)
CORRUPTION_RATE = 0.15


def write_dirty_copy(source_dir: Path, target_dir: Path, seed: int) -> None:
    """Write a copy with null, junk or duplicate values in about 15% of nullable cells, and duplicate rows in keyless tables."""
    rng = random.Random(seed)
    for name, spec in TABLES.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        protected_columns = {*spec.key, *NON_NULL_COLUMNS.get(name, ())}
        columns = {
            column: (
                values
                if column in protected_columns
                else _corrupt_values(values, table.schema.field(column).type, rng)
            )
            for column, values in table.to_pydict().items()
        }
        dirty_table = pa.table(columns, schema=table.schema)
        if not spec.key:
            dirty_table = pa.concat_tables(
                [
                    dirty_table,
                    dirty_table.take(
                        rng.choices(range(len(dirty_table)), k=len(dirty_table) // 5)
                    ),
                ]
            )
        pq.write_table(dirty_table, target_dir / f"{name}.parquet")
    codes = _read_code_tables(source_dir)
    corrupted_columns = {
        name: _corrupt_values(codes[name].to_pylist(), pa.string(), rng)
        for name in codes.column_names[1:]
    }
    pq.write_table(
        pa.table({"origin_table": codes["origin_table"], **corrupted_columns}),
        target_dir / f"{STACKED_TABLE}.parquet",
    )


def write_empty_copy(source_dir: Path, target_dir: Path) -> None:
    """Write a copy in which every table is empty except the code lookup tables."""
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            table if name == "code_map" else table.slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    pq.write_table(
        _read_code_tables(source_dir), target_dir / f"{STACKED_TABLE}.parquet"
    )


def _read_code_tables(source_dir: Path) -> pa.Table:
    return pq.read_table(
        source_dir / f"{STACKED_TABLE}.parquet",
        columns=["origin_table", "ref_id", "value1", "value2"],
    )


def _corrupt_values(values: list, data_type: pa.DataType, rng: random.Random) -> list:
    if pa.types.is_list(data_type):
        elements = iter(
            _corrupt_values(
                [element for value in values for element in value or ()],
                data_type.value_type,
                rng,
            )
        )
        values = [value and [next(elements) for _ in value] for value in values]
    elif pa.types.is_struct(data_type):
        fields = {
            f.name: _corrupt_values(
                [value and value[f.name] for value in values], f.type, rng
            )
            for f in data_type
        }
        values = [
            dict(zip(fields, field_values)) for field_values in zip(*fields.values())
        ]
    duplicate_values = rng.choices(values, k=2) if values else []

    def corrupt_value(value: object) -> object:
        replacements = [None, *duplicate_values]
        if isinstance(value, str):
            replacements += [rng.choice(JUNK_VALUES), f" {value}"]
        return rng.choice(replacements)

    return [
        corrupt_value(value) if rng.random() < CORRUPTION_RATE else value
        for value in values
    ]
