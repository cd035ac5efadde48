"""Tests for day-partitioned tables: a date range lists only its own partitions, in the Gregorian or Buddhist calendar."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from fnmatch import fnmatch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DateType

from rowferry import DateRange, load
from rowferry.config import MigrationFile
from rowferry.hospital.databases import write_tables
from rowferry.hospital.dataset import open_hospital_store, open_hospital
from rowferry.hospital.recipes import CHARGES
from rowferry.hospital.schema import TABLES
from rowferry.sources.days import build_day_partition_glob
from rowferry.sources.stores import ParquetStore
from tests.support import add_parquet_file, to_multiset, counts, run_sql

NOTE_SCHEMA = "id int, written timestamp_ntz"
MARCH_ROWS = [(day, datetime(2024, 3, day, 23, 59)) for day in range(1, 32)]


def single_day_range(day: int) -> DateRange:
    return DateRange(date(2024, 3, day), date(2024, 3, day))


def get_days_read(df) -> set[str]:
    return {
        path.rpartition("=")[2].partition("/")[0]
        for path in df.inputFiles()
        if "/day_of_" in path
    }


@contextmanager
def counting_listed_files(spark) -> Iterator[list[int]]:
    counter = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    file_count = [-counter.getCount()]
    yield file_count
    file_count[0] += counter.getCount()


@pytest.fixture
def filed(spark, tmp_path):
    return lambda name: ParquetStore(
        spark, str(tmp_path / name), by_day={"note": "written"}
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.dates(date(2022, 1, 1), date(2025, 1, 1)),
    st.integers(0, 900),
    st.integers(-40, 940),
)
def test_partition_glob_matches_exactly_the_days_in_range(start_date, num_days, offset):
    partition_glob = build_day_partition_glob(
        "at",
        DateType(),
        DateRange(start_date, start_date + timedelta(num_days)),
        either_calendar=False,
    )

    patterns = partition_glob.removeprefix("day_of_at=").strip("{}").split(",")
    assert sum(
        fnmatch(str(start_date + timedelta(offset)), pattern) for pattern in patterns
    ) == (0 <= offset <= num_days)
    assert len(patterns) < 90


def test_partition_pruning_handles_leap_days_in_both_calendars(frame, filed):
    boundary_dates = [
        date(year, 3, 1) - timedelta(days_back)
        for year in (2024, 2025, 2567, 2568)
        for days_back in range(4)
    ]
    df = frame(
        NOTE_SCHEMA,
        [
            (0, None),
            *(
                (n, datetime.combine(day, datetime.min.time()))
                for n, day in enumerate(boundary_dates)
            ),
        ],
    )
    store = filed("source")
    store.append("note", df)

    for day in boundary_dates[:8]:
        day_df = store.read_dated(
            "note", "written", DateRange(day, day), either_calendar=True
        )
        assert to_multiset(day_df) == to_multiset(
            df.where(DateRange(day, day).covers_either_calendar("written"))
        )
    assert get_days_read(
        store.read_dated("note", "written", single_day_range(1), True)
    ) == {"2024-03-01", "2567-03-01"}
    assert store.read_dated("note", "written", single_day_range(9)).count() == 0
    assert to_multiset(store.read("note")) == to_multiset(df)


def test_partition_pruning_respects_session_time_zone(frame, filed, settings):
    store = filed("source")
    store.append(
        "note",
        frame("id int, written timestamp", [(1, datetime(2024, 3, 1, 23, tzinfo=UTC))]),
    )
    settings({"spark.sql.session.timeZone": "Asia/Bangkok"})

    assert [
        store.read_dated("note", "written", single_day_range(day)).count()
        for day in (1, 2)
    ] == [0, 1]


def test_config_enables_day_partitioning_and_indexes(spark, tmp_path):
    add_parquet_file(tmp_path / "old" / "note.parquet", NOTE_SCHEMA, MARCH_ROWS[:2])
    add_parquet_file(tmp_path / "new" / "note.parquet", NOTE_SCHEMA, [])
    (tmp_path / "migration.toml").write_text(f"""
        journal = "{tmp_path}/journal"
        indexes = "{tmp_path}/indexes"
        source.folder = "{tmp_path}/old"
        target.folder = "{tmp_path}/new"
        tables.note = {{ key = ["id"], date_column = "written", by_day = true }}
    """)
    config = MigrationFile(tmp_path / "migration.toml")

    load(config.open(spark), *config.plans())

    target_df = config.open(spark).target.read("note")
    assert (to_multiset(target_df), get_days_read(target_df)) == (
        to_multiset(MARCH_ROWS[:2]),
        {"2024-03-01", "2024-03-02"},
    )
    assert (tmp_path / "indexes" / "note").is_dir()


def test_single_day_of_charges_reads_only_gregorian_and_buddhist_partitions(
    spark, tiny_data, tmp_path
):
    input_store = open_hospital_store(spark, tiny_data)
    latest_date_sql = "SELECT max(order_date_time)::DATE FROM t_order WHERE year(order_date_time) = 2567"
    (buddhist_date,) = to_multiset(run_sql(tiny_data, latest_date_sql))
    day = buddhist_date.replace(year=2024)
    tables = {
        table: input_store.read(table)
        for table in ("t_order", "t_visit", "t_visit_payment", "code_map", "target_row")
    }
    tables["t_order"] = tables["t_order"].where(f"month(order_date_time) = {day.month}")
    write_tables(
        {"t_order": tables["t_order"]},
        ParquetStore(spark, str(tmp_path), TABLES),
        by_day=True,
    )
    write_tables(tables, ParquetStore(spark, str(tmp_path), TABLES), by_day=False)

    hospitals = [
        open_hospital(spark, data_dir) for data_dir in (str(tmp_path), tiny_data)
    ]
    partitioned_df, unpartitioned_df = (
        CHARGES.offer(hospital, DateRange(day, day)).missing for hospital in hospitals
    )

    assert str(buddhist_date) in get_days_read(partitioned_df) and get_days_read(
        partitioned_df
    ) <= {str(day), str(buddhist_date)}
    assert to_multiset(
        partitioned_df.select("idr", "rxdate", "sum_price")
    ) == to_multiset(unpartitioned_df.select("idr", "rxdate", "sum_price"))
