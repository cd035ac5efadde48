"""The migration context, the plan interface and the candidate rows that a plan passes to a load."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from rowferry.errors import SetupError
from rowferry.functions.columns import Order
from rowferry.functions.text import Charset
from rowferry.operators.filters import DateRange, NumberRange, ValueRange
from rowferry.operators.lookups import CodeBook, LookupStep, Lookup, TableLookup
from rowferry.operators.numbering import get_high_water_marks, get_max_ids
from rowferry.operators.observing import RowCounter
from rowferry.operators.uniqueness import UniqueKey
from rowferry.plans.fitting import SchemaAligner
from rowferry.plans.journal import Journal
from rowferry.session import stage_as_table
from rowferry.sources.keys import KeyNormalizer, StoredKeys
from rowferry.sources.spec import TableSpec
from rowferry.sources.stores import FrameStore, Store

IS_MISSING = "_is_missing"


@dataclass(frozen=True)
class Migration:
    """The source and target stores, the load journal and the code lists that recipes use.

    Set ``in_batches`` when each load is a small increment, such as a streaming micro-batch or a nightly run. Plans
    then read only the target keys and lookup table codes that fall within the batch's range.
    """

    source: Store
    target: Store
    journal: Journal
    codes: CodeBook | None = None
    in_batches: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def lookup(self, step: LookupStep, charset: Charset | None = None) -> Lookup:
        """Return the lookup for ``step``. With a ``charset``, target lookups also match keys cleaned during loading."""
        return (
            self.target.lookup(step, charset)
            if isinstance(step, TableLookup)
            else self.codes.lookup(step)
        )

    def measured_lookup(
        self, step: LookupStep, charset: Charset | None = None
    ) -> Lookup:
        """Like ``lookup``, but check the size of a lookup on a non-delimited target column and broadcast it if small."""
        lookup = self.lookup(step, charset)
        is_plain_column = isinstance(step, TableLookup) and step.separator is None
        return (
            lookup.broadcast()
            if is_plain_column and step.is_small_in(self.target.read(step.table))
            else lookup
        )

    def pinned(self, df: DataFrame) -> DataFrame:
        """Return a stable snapshot of source rows. A live source is read once, with filters applied, and staged."""
        return stage_as_table(df) if self.source.is_live else df

    def with_source_table(self, table: str, df: DataFrame) -> Self:
        """Return a copy with a source table replaced by ``df``, such as a stream or a micro-batch."""
        return replace(self, source=FrameStore({table: df}, behind=self.source))

    def describe_target(self, table: str) -> TableSpec:
        if not self.target.exists(table):
            raise SetupError(f"the target has no table {table}")
        return self.target.describe(table)


@dataclass(frozen=True)
class LoadCandidates:
    """The rows that a plan would insert into one table.

    Attributes:
        fit: Aligns the rows' columns with the target schema.
        read_source: Returns the source rows in the range.
        key_form: How keys are derived from the rows of the ``target``.
        missing: The rows whose key is not in the target, cleaned but not yet validated, cast or numbered. When source
            rows are counted, a few extra rows may be included, with ``IS_MISSING`` set to false.
        order: The sort order for assigning sequential IDs and resolving unique key conflicts.
        serials: The sequential ID columns to generate, each mapped to its padded width, or ``None`` if numeric.
        key_may_repeat: Whether ``missing`` may still contain duplicate keys.
        nulls_match: Whether keys are compared with null-safe equality.
        either_calendar: Whether the target's dates may also be in the Buddhist era.
        random_columns: Non-deterministic columns, which get a new value on every run.
        missing_like: Rows that are cheap to read and have a value distribution similar to ``missing``.
    """

    fit: SchemaAligner
    span: ValueRange
    read_source: Callable[[], DataFrame]
    target: Store
    key_form: KeyNormalizer
    missing: DataFrame
    order: Order
    serials: Mapping[str, int | None] = field(default_factory=dict)
    key_may_repeat: bool = False
    nulls_match: bool = True
    either_calendar: bool = False
    random_columns: Sequence[str] = ()
    warnings: Sequence[str] = ()
    missing_like: DataFrame | None = None

    @property
    def spec(self) -> TableSpec:
        return self.fit.spec

    @cached_property
    def source(self) -> DataFrame:
        return self.read_source()

    @cached_property
    def stored(self) -> DataFrame:
        """All rows of the target table. File listing is deferred until first access."""
        return self.target.read(self.spec.name)

    def stored_keys(self) -> DataFrame:
        """Return the target's key columns, using its index if it has one."""
        return StoredKeys(self.target, self.spec.name, self.key_form).rows

    def last_serials(self) -> dict[str, int]:
        """Return the high-water mark of each sequential ID column.

        An indexed store keeps one entry per append, so only new rows are scanned. A live store is always queried
        directly, since an index would miss an ID that was updated in place.
        """
        serial_columns = list(self.serials)
        if not serial_columns:
            return {}

        def build_index_entries(df: DataFrame) -> DataFrame:
            return get_max_ids(df, serial_columns).selectExpr("'' AS _code", "*")

        index_df = (
            None
            if self.target.is_live
            else self.target.indexed(
                self.spec.name, f"largest {serial_columns}", build_index_entries
            )
        )
        return get_high_water_marks(
            self.stored if index_df is None else index_df, serial_columns
        )

    @property
    def own_key(self) -> UniqueKey:
        """The key used to check whether a row already exists in the target."""
        return UniqueKey(self.spec.key, nulls_match=self.nulls_match)

    @property
    def unique_keys(self) -> list[UniqueKey]:
        """The keys on which missing rows can conflict with each other."""
        primary_keys = (
            [UniqueKey(self.spec.key, nulls_match=True)] if self.key_may_repeat else []
        )
        return primary_keys + self.keys_within(self.missing.columns)

    @property
    def stored_unique_keys(self) -> list[UniqueKey]:
        """The keys on which missing rows can conflict with existing target rows."""
        return (
            self.keys_within(self.target.schema(self.spec.name).names)
            if self.spec.unique
            else []
        )

    def keys_within(self, columns: Collection[str]) -> list[UniqueKey]:
        """Return the secondary unique keys within ``columns``. Generated IDs and unpopulated columns never conflict."""
        populated_columns = (set(self.fit.columns) - set(self.serials)) & set(columns)
        return [
            UniqueKey(key, caseless=self.spec.caseless)
            for key in self.spec.unique
            if populated_columns >= set(key)
        ]

    def stored_in_span(self) -> DataFrame | None:
        """Return the target rows in the range, or ``None`` if the range cannot be applied to the target."""
        table = self.spec.name
        date_column = self.spec.date_column
        if not isinstance(self.span, DateRange):
            return None
        if self.span.is_bounded and (
            date_column is None or date_column not in self.target.schema(table).names
        ):
            return None
        return self.target.read_dated(
            table, date_column, self.span, self.either_calendar
        )


class Plan(ABC):
    """A declarative definition of how to populate one target table."""

    target: TableSpec
    ranged_by: type[ValueRange] = DateRange

    @abstractmethod
    def offer(
        self, migration: Migration, span: ValueRange, counter: RowCounter | None = None
    ) -> LoadCandidates:
        """Check that the plan can run, and work out the rows that the target lacks.

        A load passes a ``counter``, which is to see the source rows while the missing ones are computed.
        """

    def span_from(self, date_range: DateRange, number_range: NumberRange) -> ValueRange:
        """Return whichever of the run's two ranges this plan filters by."""
        return date_range if self.ranged_by is DateRange else number_range

    def offer_keys(self, migration: Migration, span: ValueRange) -> LoadCandidates:
        """Like ``offer``, with the same validation, but the missing rows only need to include their key columns."""
        return self.offer(migration, span)

    def depends_on(self) -> set[str]:
        """Return the other target tables that this plan reads."""
        return set()
