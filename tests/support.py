"""Helpers for building small inputs and comparing results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry import Report
from rowferry.hospital.schema import TABLES
from rowferry.session import get_shared_folder


def make_arrow_table(schema: str, rows: Sequence) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows given as tuples, scalars or dicts (missing keys become null)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record(row: object) -> dict:
        if isinstance(row, dict):
            assert set(row) <= set(arrow_schema.names)
            return row
        return dict(
            zip(
                arrow_schema.names,
                row if isinstance(row, tuple) else (row,),
                strict=True,
            )
        )

    return pa.Table.from_pylist([to_record(row) for row in rows], arrow_schema)


def add_parquet_file(table_dir: Path, schema: str, rows: Sequence) -> None:
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows), table_dir / f"{uuid.uuid4()}.parquet"
    )


def write_hospital_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append rows to a hospital dataset. Missing tables are created, empty if no rows are given."""
    assert set(tables) <= set(TABLES)
    for name, spec in TABLES.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            add_parquet_file(table_dir, spec.schema, tables.get(name, []))
    return str(folder)


def code_lists(**mappings: dict[str, str | None]) -> list[dict]:
    """Build ``code_map`` rows from code-to-value mappings keyed by list name."""
    return [
        {
            "list_name": name,
            "match_value": code,
            "ret_value": value,
            "side": "target",
            "origin": name,
        }
        for name, mapping in mappings.items()
        for code, value in mapping.items()
    ]


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table | Sequence) -> Counter:
    """Count rows for order-independent comparison. Keys are tuples, or scalars for a single-column table."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        columns = [column.to_pylist() for column in rows.columns]
        rows = columns[0] if len(columns) == 1 else list(zip(*columns))
    return Counter(rows)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(actual) == to_multiset(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df`` itself, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def counts(report: Report) -> dict[str, int | None]:
    return {
        name: getattr(report, name)
        for name in ("source_rows", "missing_rows", "inserted", "skipped", "failed")
    }


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started inside the ``with`` block."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex

    def get_job_count() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))

    sc.addJobTag(tag)
    try:
        yield get_job_count
    finally:
        sc.removeJobTag(tag)


def list_staged_tables(spark: SparkSession) -> set[str]:
    """Return the names of the staged tables and checkpoints in the session's shared directory."""
    folders = [
        Path(urlparse(folder).path)
        for folder in (get_shared_folder(spark), spark.sparkContext.getCheckpointDir())
    ]
    return {
        path.name
        for folder in folders
        for pattern in ("run-*/", "rdd-*/")
        for path in folder.glob(pattern)
    }
