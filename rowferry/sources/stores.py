"""Source and target stores for a migration: collections of named tables that support reads and appends."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.errors import SetupError
from rowferry.files import Location
from rowferry.functions.columns import Order
from rowferry.functions.text import Charset
from rowferry.operators.filters import DateRange
from rowferry.operators.frames import create_empty_df, union_by_name
from rowferry.operators.lookups import Lookup, TableLookup
from rowferry.sources.commits import VersionedTable, write_once
from rowferry.sources.days import (
    DAY_PARTITION_PREFIX,
    build_day_partition_glob,
    create_partitioned_writer,
)
from rowferry.sources.spec import TableSpec

# Per-row insert status: inserted, skipped because of a unique key conflict, or rejected by the target.
OUTCOME = "_outcome"
INSERTED = "inserted"
SKIPPED = "skipped"
FAILED = "failed"

# Builds index entries from table rows. The first column of the result is the string lookup key.
EntryBuilder = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Insertion:
    """A request to insert rows into a table, which may reject some of them.

    Attributes:
        columns: The columns of ``rows`` to write.
        key, order: Rows with the same key are attempted in this order.
        after: The table ``version`` that the rows were checked against. If the table has a newer version, nothing is
            written and ``Overtaken`` is raised.
        trial: Dry run. Write nothing, and only report the rows that would be rejected even if inserted individually.
    """

    table: str
    rows: DataFrame
    columns: Sequence[str]
    _: KW_ONLY
    key: Sequence[str] = ()
    order: Order = ()
    after: int | None = None
    trial: bool = False


class Store(ABC):
    """An append-only table store. Subclasses must implement ``exists`` and ``read``; other overrides are optional."""

    spark: SparkSession
    # Whether the store fills in default values for columns omitted from an append.
    fills_defaults = False
    # Whether a DataFrame read from the store may return different rows each time it is evaluated.
    is_live = False

    @abstractmethod
    def exists(self, table: str) -> bool: ...

    @abstractmethod
    def read(self, table: str) -> DataFrame: ...

    def read_dated(
        self,
        table: str,
        column: str | None,
        date_range: DateRange,
        either_calendar: bool = False,
    ) -> DataFrame:
        """Read rows whose ``column`` is in the date range. ``either_calendar`` also matches Buddhist Era dates."""
        return filter_by_date_range(
            self.read(table), column, date_range, either_calendar
        )

    def schema(self, table: str) -> StructType:
        return self.read(table).schema

    def describe(self, table: str) -> TableSpec:
        """Return the table metadata available from the store."""
        return TableSpec(table, schema=self.schema(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append all rows, or raise an error."""
        raise SetupError(
            f"{table} is read-only; put an OverlayStore in front of its store"
        )

    def insert(self, insertion: Insertion) -> DataFrame | None:
        """Insert the rows that the table accepts, regardless of how many it rejects.

        A store that enforces its own constraints returns every row with its ``OUTCOME`` and, for failed rows, the
        reason in ``violations``. ``None`` means that all rows were accepted.
        """
        if not insertion.trial:
            self.append(insertion.table, insertion.rows.select(*insertion.columns))
        return None

    def version(self, table: str) -> int | None:
        """Return the table version, if any. Each append increments it. Versioned tables allow concurrent loads."""
        return None

    def added_since(self, table: str, version: int) -> DataFrame:
        raise SetupError(f"{table} keeps no versions")

    def stamp(self, table: str) -> str:
        """Return a fingerprint that changes whenever rows are added without incrementing ``version``."""
        return str(self.read(table).count())

    def indexed(
        self, table: str, name: str, build_entries: EntryBuilder
    ) -> DataFrame | None:
        """Return the entries for all rows from the persisted index ``name``, if the store supports indexes."""
        return None

    def lookup(
        self, table_lookup: TableLookup, charset: Charset | None = None
    ) -> Lookup:
        return table_lookup.on(self.read(table_lookup.table), charset)


class StoreWrapper(Store):
    """Base class for store decorators. Delegates to the wrapped store by default."""

    def __init__(self, base: Store) -> None:
        self.base = base
        self.spark = base.spark
        self.fills_defaults = base.fills_defaults
        self.is_live = base.is_live

    def __getattr__(self, name: str) -> object:
        return getattr(vars(self).get("base"), name)

    def exists(self, table: str) -> bool:
        return self.base.exists(table)

    def read(self, table: str) -> DataFrame:
        return self.base.read(table)

    def read_dated(
        self,
        table: str,
        column: str | None,
        date_range: DateRange,
        either_calendar: bool = False,
    ) -> DataFrame:
        return self.base.read_dated(table, column, date_range, either_calendar)

    def schema(self, table: str) -> StructType:
        return self.base.schema(table)

    def describe(self, table: str) -> TableSpec:
        return self.base.describe(table)

    def append(self, table: str, df: DataFrame) -> None:
        self.base.append(table, df)

    def insert(self, insertion: Insertion) -> DataFrame | None:
        return self.base.insert(insertion)

    def version(self, table: str) -> int | None:
        return self.base.version(table)

    def added_since(self, table: str, version: int) -> DataFrame:
        return self.base.added_since(table, version)

    def stamp(self, table: str) -> str:
        return self.base.stamp(table)

    def indexed(
        self, table: str, name: str, build_entries: EntryBuilder
    ) -> DataFrame | None:
        return self.base.indexed(table, name, build_entries)

    def lookup(
        self, table_lookup: TableLookup, charset: Charset | None = None
    ) -> Lookup:
        return self.base.lookup(table_lookup, charset)


class ParquetStore(Store):
    """Stores each table as a file or directory named ``<table>.parquet``. Supports one writer per table at a time.

    Args:
        specs: Metadata that cannot be inferred from the files, such as keys. Declaring a schema also avoids reading
            Parquet footers.
        by_day: Maps each table to the column used for daily partitioning. Applies only to new or empty tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs: Mapping[str, TableSpec] | None = None,
        by_day: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self.specs = specs or {}
        self.by_day = by_day or {}

    def location(self, table: str) -> Location:
        return self.folder / f"{table}.parquet"

    def exists(self, table: str) -> bool:
        return self.location(table).exists()

    def read(self, table: str) -> DataFrame:
        return self._read(table)

    def read_dated(
        self,
        table: str,
        column: str | None,
        date_range: DateRange,
        either_calendar: bool = False,
    ) -> DataFrame:
        """Read a date range, pruning partitions if the table is partitioned by day on ``column``."""
        if not date_range.is_bounded or not self.location(table).count_children(
            f"{DAY_PARTITION_PREFIX}{column}=*"
        ):
            return super().read_dated(table, column, date_range, either_calendar)
        schema = self.schema(table)
        partition_glob = build_day_partition_glob(
            column, schema[column].dataType, date_range, either_calendar
        )
        if not self.location(table).count_children(partition_glob):
            return create_empty_df(self.spark, schema)
        return filter_by_date_range(
            self._read(table, partition_glob), column, date_range, either_calendar
        )

    def schema(self, table: str) -> StructType:
        return self._read(
            table, self.location(table).first_child(f"{DAY_PARTITION_PREFIX}*=*")
        ).schema

    def append(self, table: str, df: DataFrame) -> None:
        """Append files to the table directory, preserving its existing partitioning."""
        location = self.location(table)
        if location.exists() and not location.is_folder():
            raise SetupError(
                f"{location.path} is a single file; only a folder can be appended to"
            )
        partition_cols = _partition_columns(location)
        if (
            not partition_cols
            and table in self.by_day
            and not (location.count_children("[^_.]*") and self.read(table).head())
        ):
            partition_cols = [DAY_PARTITION_PREFIX + self.by_day[table]]
        create_partitioned_writer(df, partition_cols).mode("append").parquet(
            location.path
        )

    def describe(self, table: str) -> TableSpec:
        declared_spec = self._declared(table)
        return (
            declared_spec
            if declared_spec.schema
            else declared_spec.completed_by(super().describe(table))
        )

    def stamp(self, table: str) -> str:
        """Fingerprint the table's root directory, which every Spark append modifies regardless of partitioning."""
        location = self.location(table)
        modified_times = [
            path.modified_at()
            for path in (location, location / "_SUCCESS")
            if path.exists()
        ]
        return "-".join(map(str, [*modified_times, location.count_children("*")]))

    def _read(self, table: str, partition_glob: str | None = None) -> DataFrame:
        reader = self.spark.read
        location = self.location(table)
        if schema := self._declared(table).schema:
            reader = reader.schema(schema)
        if partition_glob:
            reader = reader.option("basePath", location.path)
            location = location / partition_glob
        df = reader.parquet(location.path)
        for derived_col in {
            DAY_PARTITION_PREFIX + name for name in df.columns
        }.intersection(df.columns):
            df = (
                df.drop(derived_col)
                if self.location(table).count_children(f"{derived_col}=*")
                else df
            )
        return df

    def _declared(self, table: str) -> TableSpec:
        return self.specs.get(table, TableSpec(table))


class FiledStore(StoreWrapper):
    """Serves date range reads from copies in ``folder``, partitioned by day on each table's ``by_day`` column.

    A copy is created on first use and rebuilt when the table changes. This suits a static source that is loaded a few
    days at a time.
    """

    def __init__(self, base: Store, folder: str, by_day: Mapping[str, str]) -> None:
        super().__init__(base)
        self._copies = Location(base.spark, folder)
        self._filed_by = by_day

    def read_dated(
        self,
        table: str,
        column: str | None,
        date_range: DateRange,
        either_calendar: bool = False,
    ) -> DataFrame:
        if not date_range.is_bounded or self._filed_by.get(table) != column:
            return super().read_dated(table, column, date_range, either_calendar)
        snapshot_dir = self._copies / f"{self.stamp(table)}-{self.version(table) or 0}"
        snapshot_store = ParquetStore(
            self.spark,
            snapshot_dir.path,
            {table: TableSpec(table, schema=self.schema(table))},
        )
        if not snapshot_store.exists(table):
            write_once(
                create_partitioned_writer(
                    self.read(table), [DAY_PARTITION_PREFIX + column]
                ),
                snapshot_store.location(table),
            )
        return snapshot_store.read_dated(table, column, date_range, either_calendar)


class CatalogStore(Store):
    """A store backed by one database in the Spark catalog. Tables may use any format."""

    fills_defaults = True

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.spark = spark
        self.database = database

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    def append(self, table: str, df: DataFrame) -> None:
        statement = "INSERT INTO IDENTIFIER(:name) BY NAME SELECT * FROM {rows}"
        df.sparkSession.sql(
            statement, args={"name": f"{self.database}.{table}"}, rows=df
        )


class FrameStore(Store):
    """A read-only store backed by DataFrames, which shadow tables of the same name in the fallback store ``behind``."""

    def __init__(
        self, frames: Mapping[str, DataFrame], behind: Store | None = None
    ) -> None:
        self.spark = next(iter(frames.values())).sparkSession
        self.frames = frames
        self.behind = behind

    def exists(self, table: str) -> bool:
        return table in self.frames or self._is_behind(table)

    def read(self, table: str) -> DataFrame:
        if table in self.frames:
            return self.frames[table]
        if self.behind is None:
            raise SetupError(f"no table {table}")
        return self.behind.read(table)

    def read_dated(
        self,
        table: str,
        column: str | None,
        date_range: DateRange,
        either_calendar: bool = False,
    ) -> DataFrame:
        store = super() if table in self.frames or self.behind is None else self.behind
        return store.read_dated(table, column, date_range, either_calendar)

    def describe(self, table: str) -> TableSpec:
        return (
            self.behind.describe(table)
            if self._is_behind(table)
            else super().describe(table)
        )

    def _is_behind(self, table: str) -> bool:
        return self.behind is not None and self.behind.exists(table)


class OverlayStore(Store):
    """Combines the tables of ``base`` with appended rows, which are stored in ``folder`` as numbered commits.

    ``base`` is never modified or copied, so this also supports dry runs against a live target. Any number of loads
    may write to a table concurrently. ``by_day`` maps tables that have no commits yet to the column used for daily
    partitioning of all their commits. Older small commits are compacted, so reads open only a few directories even if
    a table is loaded every night or every minute.
    """

    def __init__(
        self, base: Store, folder: str, by_day: Mapping[str, str] | None = None
    ) -> None:
        self.spark = base.spark
        self.base = base
        self.folder = Location(base.spark, folder)
        self.by_day = by_day or {}
        # Cache the schemas of appended rows, because inferring them opens every file.
        self._schemas: dict[str, StructType] = {}

    def additions(
        self, table: str, schema: StructType | str | None = None
    ) -> VersionedTable:
        return VersionedTable(self.folder / table, schema)

    def exists(self, table: str) -> bool:
        return self.base.exists(table)

    def read(self, table: str) -> DataFrame:
        base_df = self.base.read(table)
        additions = self.additions(table, self._schemas.get(table))
        if not additions.exists():
            return base_df
        added_df = additions.read()
        self._schemas[table] = added_df.schema
        return union_by_name([base_df, added_df])

    def read_dated(
        self,
        table: str,
        column: str | None,
        date_range: DateRange,
        either_calendar: bool = False,
    ) -> DataFrame:
        if not date_range.is_bounded or column not in self.base.schema(table).names:
            return super().read_dated(table, column, date_range, either_calendar)
        base_df = self.base.read_dated(table, column, date_range, either_calendar)
        if (schema := self._added_schema(table)) is None:
            return base_df
        additions = self.additions(table, schema)
        if self._day_column(table) == column:
            added_df = additions.read_folders(
                build_day_partition_glob(
                    column, schema[column].dataType, date_range, either_calendar
                )
            )
        else:
            added_df = additions.read()
        return filter_by_date_range(
            union_by_name([base_df, added_df]), column, date_range, either_calendar
        )

    def schema(self, table: str) -> StructType:
        schemas = [
            schema
            for schema in (self.base.schema(table), self._added_schema(table))
            if schema
        ]
        return (
            union_by_name(
                create_empty_df(self.spark, schema) for schema in schemas
            ).schema
            if schemas[1:]
            else schemas[0]
        )

    def append(self, table: str, df: DataFrame, after: int | None = None) -> None:
        date_col = (
            self._day_column(table)
            if self.additions(table).exists()
            else self.by_day.get(table)
        )
        if date_col and df.isEmpty():
            return
        partition_cols = [DAY_PARTITION_PREFIX + date_col] if date_col else []
        self.additions(table).compact(partition_cols)
        self.additions(table).append(df, after=after, split_by=partition_cols)
        if table in self._schemas and not set(df.columns) <= set(
            self._schemas[table].names
        ):
            del self._schemas[table]

    def insert(self, insertion: Insertion) -> None:
        if not insertion.trial:
            self.append(
                insertion.table,
                insertion.rows.select(*insertion.columns),
                insertion.after,
            )

    def describe(self, table: str) -> TableSpec:
        return self.base.describe(table)

    def version(self, table: str) -> int:
        return self.additions(table).version()

    def added_since(self, table: str, version: int) -> DataFrame:
        added_dfs = (
            [self.additions(table).read_since(version)]
            if version < self.version(table)
            else []
        )
        return union_by_name(
            [create_empty_df(self.spark, self.base.schema(table)), *added_dfs]
        )

    def stamp(self, table: str) -> str:
        return f"{self.base.stamp(table)}-{self.base.version(table) or 0}"

    def _added_schema(self, table: str) -> StructType | None:
        """Return the schema of the appended rows. If they are partitioned by day, infer it from one partition."""
        if table not in self._schemas and (additions := self.additions(table)).exists():
            if partition_dir := additions.first_folder():
                return additions.read_folders(partition_dir).schema
            self._schemas[table] = additions.read().schema
        return self._schemas.get(table)

    def _day_column(self, table: str) -> str | None:
        """Return the column used for daily partitioning, if any. The first commit determines it for all commits."""
        partition_dir = self.additions(table).first_folder()
        return partition_dir and partition_dir.partition("=")[0].removeprefix(
            DAY_PARTITION_PREFIX
        )


def filter_by_date_range(
    df: DataFrame, column: str | None, date_range: DateRange, either_calendar: bool
) -> DataFrame:
    return df.where(
        date_range.covers_either_calendar(column)
        if either_calendar
        else date_range.covers(column)
    )


def filter_inserted(outcomes_df: DataFrame) -> DataFrame:
    """Filter the result of ``Store.insert`` to the successfully inserted rows."""
    return outcomes_df.where(F.col(OUTCOME) == INSERTED)


def _partition_columns(location: Location) -> list[str]:
    """Infer a table's partition columns from its directory names, outermost first."""
    partition_dir = location.first_child("*=*")
    return (
        [partition_dir.partition("=")[0], *_partition_columns(location / partition_dir)]
        if partition_dir
        else []
    )
