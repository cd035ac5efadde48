"""Insert-only table sync, cross-schema migration and reconciliation on PySpark."""

from rowferry.errors import Overtaken, RowsRefused, SetupError
from rowferry.functions.columns import Desc
from rowferry.functions.keys import GuidStyle
from rowferry.functions.text import Charset
from rowferry.operators.constraints import Check, ForeignKey, Required
from rowferry.operators.filters import DateRange, NumberRange
from rowferry.operators.lookups import CodeBook, TableLookup, Translate
from rowferry.operators.uniqueness import UniqueKey
from rowferry.plans.compare import compare
from rowferry.plans.diagnose import diagnose, diagnose_each
from rowferry.plans.journal import Journal, Report, Status
from rowferry.plans.load import LoadResult, Pacing, PreparedLoad, load
from rowferry.plans.migration import Migration
from rowferry.plans.recipe import Recipe, sql_source
from rowferry.plans.rules import Constant, Derive, Guid, Serial
from rowferry.plans.runs import load_tables, summarize
from rowferry.session import Scratch, open_session
from rowferry.sources.enforcing import EnforcingStore, TableRules
from rowferry.sources.indexes import IndexedStore
from rowferry.sources.spec import TableSpec
from rowferry.sources.stores import (
    CatalogStore,
    FiledStore,
    FrameStore,
    Insertion,
    OverlayStore,
    ParquetStore,
    Store,
)

__all__ = [
    "CatalogStore",
    "Charset",
    "Check",
    "CodeBook",
    "Constant",
    "DateRange",
    "Derive",
    "Desc",
    "EnforcingStore",
    "FiledStore",
    "ForeignKey",
    "FrameStore",
    "Guid",
    "GuidStyle",
    "IndexedStore",
    "Insertion",
    "Journal",
    "LoadResult",
    "Migration",
    "NumberRange",
    "OverlayStore",
    "Overtaken",
    "Pacing",
    "ParquetStore",
    "PreparedLoad",
    "Recipe",
    "Report",
    "Required",
    "RowsRefused",
    "Scratch",
    "Serial",
    "SetupError",
    "Status",
    "Store",
    "TableLookup",
    "TableRules",
    "TableSpec",
    "Translate",
    "UniqueKey",
    "compare",
    "diagnose",
    "diagnose_each",
    "load",
    "load_tables",
    "open_session",
    "sql_source",
    "summarize",
]
