"""Helpers for Spark session setup, staging in the shared directory, and running actions concurrently."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import SetupError
from rowferry.files import Location

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Used for files written by loads. Their ID and GUID strings use a small alphabet, which Snappy compresses poorly.
HIGH_COMPRESSION_CODEC = "zstd"

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("rowferry")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started inside the block retain the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise SetupError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowferry-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory. Nothing is created until the first write."""
    return f"{get_shared_folder(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for intermediate results, registered for cleanup by the enclosing ``Scratch`` block."""
    folder = new_run_folder(spark)
    Scratch.adopt(folder)
    return folder


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and return the checkpointed DataFrame.

    The checkpoint survives executor loss and truncates lineage. Random IDs and sampled ranges therefore stay
    stable, and the result does not change when it is appended to a table it was compared against.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    staged_df = df.checkpoint()
    Scratch.adopt(*_get_input_folders(staged_df))
    return staged_df


def stage_as_table(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back. Use this instead of ``stage`` in iterative algorithms.

    A checkpoint retains its plan's size estimate, which every self-join squares. After twenty iterations Spark
    would spend its time multiplying numbers with millions of digits. A written table uses its actual size instead.
    """
    folder = new_scratch_folder(df.sparkSession)
    df.write.parquet(folder, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Scratch:
    """Context manager that deletes the tables staged inside it on exit, except those retained with ``keep``.

    Retained tables are handed over to the enclosing block. Tables staged outside any block are not deleted.
    """

    _innermost: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()
        self._kept: set[str] = set()

    def __enter__(self) -> "Scratch":
        self._token = self._innermost.set(self)
        return self

    def __exit__(self, *error: object) -> None:
        self._innermost.reset(self._token)
        retained_folders = {
            folder for folder in self._made if folder.rpartition("/")[2] in self._kept
        }
        self.adopt(*retained_folders)
        for folder in self._made - retained_folders:
            fs, path = Location(self._spark, folder).resolve()
            fs.delete(path, True)

    @classmethod
    def adopt(cls, *folders: str) -> None:
        """Register newly staged directories for cleanup by the innermost block, if there is one."""
        if scope := cls._innermost.get():
            scope._made.update(folders)

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude the staged tables that ``df`` reads from cleanup, so it remains usable after the block exits."""
        # Spark formats the same path in several ways, so match on the table's name, which is unique per session.
        self._kept.update(
            name
            for folder in _get_input_folders(df)
            for name in re.findall(r"[\w-]+", folder)
        )
        return df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_input_folders(df: DataFrame) -> list[str]:
    """Return the checkpoint and file table root paths in the leaf nodes of a DataFrame's plan and its subqueries."""
    plan = df._jdf.queryExecution().analyzed()
    folders = []
    for subplan in (plan, *_scala_seq_to_list(plan.subqueriesAll())):
        for leaf in _scala_seq_to_list(subplan.collectLeaves()):
            if (node_name := leaf.nodeName()) == "LogicalRDD":
                folders += _scala_seq_to_list(leaf.rdd().getCheckpointFile().toList())
            elif (
                node_name == "LogicalRelation"
                and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
            ):
                folders += [
                    root.toString()
                    for root in _scala_seq_to_list(
                        leaf.relation().location().rootPaths()
                    )
                ]
            elif node_name == "DataSourceV2Relation":
                folders.append(leaf.table().name())
    return folders


def _scala_seq_to_list(sequence) -> list:
    """Convert a Scala sequence to a Python list."""
    return [sequence.apply(index) for index in range(sequence.size())]
