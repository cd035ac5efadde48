"""Entry points for opening a hospital data directory as a migration."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.files import Location
from rowferry.hospital.code_lists import SOURCE_LOOKUPS, TARGET_LOOKUPS
from rowferry.hospital.ledger import LEDGER_COLUMNS, LedgerStore, to_ledger_rows
from rowferry.hospital.schema import CODE_MAP, LEDGER, TABLES
from rowferry.operators.filters import DateRange, NumberRange
from rowferry.operators.frames import union_by_name
from rowferry.operators.joins import flag_missing
from rowferry.operators.lookups import CodeBook
from rowferry.plans.journal import Journal
from rowferry.plans.migration import Migration
from rowferry.session import new_run_folder
from rowferry.sources.indexes import IndexedStore
from rowferry.sources.stores import OverlayStore, ParquetStore, Store

# Default ranges for the built-in jobs.
DEFAULT_PERIOD = DateRange.year(2024)
SAMPLE_QUARTER = DateRange(date(2024, 4, 1), date(2024, 6, 30))
DEFAULT_PATIENT_NUMBERS = NumberRange(1, 999_999_999)


@dataclass(frozen=True, kw_only=True)
class Hospital(Migration):
    """A migration whose source tables, code lists and ledger of loaded rows are stored in one data directory."""

    output: Location
    keeps_indexes: bool = False

    def indexed(self, store: Store, name: str) -> Store:
        """Wrap ``store`` with indexes persisted under ``name`` in the output directory, if indexing is enabled."""
        return (
            IndexedStore(store, (self.output / "indexes" / name).path)
            if self.keeps_indexes
            else store
        )

    def ledger(self, *tables: str) -> DataFrame:
        """Return the ledger for the given target tables (all by default), including rows appended under ``output``."""
        dfs = [self.source.read(LEDGER.name)]
        if self.output.exists():
            additions = {
                table: self.target.additions(table)
                for table in tables or LEDGER_COLUMNS
            }
            dfs += [
                to_ledger_rows(table, added.read())
                for table, added in additions.items()
                if added.exists()
            ]
        return (
            union_by_name(dfs).where(F.col("target_table").isin(*tables))
            if tables
            else union_by_name(dfs)
        )

    def flag_unloaded(self, df: DataFrame, id_column: str, table: str) -> DataFrame:
        """Add a ``missing`` flag, true where the unique ``id_column`` has no matching key in the target ``table``."""
        return flag_missing(
            df, self.ledger(table), {id_column: "key1"}, nulls_match=False
        )


def open_hospital_store(spark: SparkSession, data_dir: str) -> ParquetStore:
    return ParquetStore(spark, data_dir, TABLES)


def open_hospital(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    indexed: bool = False,
) -> Hospital:
    """Open ``data_dir`` as a migration. The directory is treated as read-only.

    Appended rows are written to ``<output_dir>/target`` and the journal to ``<output_dir>/journal``. Reuse an
    ``output_dir`` to resume an earlier run; the default is a new directory under the shared output directory.
    Target indexes only pay off from the second load onwards, so they are maintained only if ``output_dir``
    is given or ``indexed`` is true.
    """
    output = Location(spark, output_dir or new_run_folder(spark))
    store = open_hospital_store(spark, data_dir)
    lookup_names = [*SOURCE_LOOKUPS, *TARGET_LOOKUPS]
    hospital = Hospital(
        source=store,
        target=OverlayStore(LedgerStore(store), (output / "target").path),
        journal=Journal(spark, (output / "journal").path),
        codes=CodeBook(
            store.read(CODE_MAP.name),
            lookup_names,
            stored_bytes=store.location(CODE_MAP.name).size(),
        ),
        output=output,
        keeps_indexes=indexed or output_dir is not None,
    )
    return replace(hospital, target=hospital.indexed(hospital.target, "target"))
