import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from rowferry import CodeBook, Journal, Migration, ParquetStore, open_session
from rowferry.hospital.schema import CODE_MAP
from tests.rough_data import write_empty_copy, write_dirty_copy
from tests.support import add_parquet_file, make_arrow_table, code_lists


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    # The tests run thousands of tiny queries, too short to benefit from the JVM's optimising JIT compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    return open_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.stream.error.file={scratch_dir}/derby.log",
            "spark.log.level": "ERROR",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_data(sample_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(sample_data), data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tiny_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_copy(Path(tiny_data), data_dir)
    return str(data_dir)


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[str, Sequence], DataFrame]:
    """``frame("id int, name string", [(1, "a")])``; rows of one column need no tuple."""
    return lambda schema, rows: spark.createDataFrame(
        make_arrow_table(schema, rows), schema
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings: Callable[[dict[str, str]], None]) -> None:
    """Prevent AQE from coalescing a test's small shuffles into a single partition."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def migration_of(spark: SparkSession, tmp_path: Path) -> Callable[..., Migration]:
    """Return a factory for migrations between two new Parquet stores, each given as ``{table: (schema, rows)}``."""

    def build_migration(source: dict, target: dict, **code_mappings: dict) -> Migration:
        for side, tables in (("source", source), ("target", target)):
            for name, (schema, rows) in tables.items():
                add_parquet_file(tmp_path / side / f"{name}.parquet", schema, rows)
        return Migration(
            ParquetStore(spark, str(tmp_path / "source")),
            ParquetStore(spark, str(tmp_path / "target")),
            Journal(spark, str(tmp_path / "journal")),
            CodeBook(
                spark.createDataFrame(
                    make_arrow_table(CODE_MAP.schema, code_lists(**code_mappings))
                )
            ),
        )

    return build_migration
