"""Table specifications: schema, keys and constraints."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.types import DataType, StructType

from rowferry.functions.text import Charset
from rowferry.operators.constraints import Constraint


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and constraints. Declare whatever the store cannot infer; Parquet only records types.

    Attributes:
        schema: A ``StructType`` or DDL string. If omitted, the table accepts any schema.
        key: Key columns used to detect rows that are already loaded.
        unique: Additional unique keys. A row that conflicts on any of them is skipped.
        caseless: Key columns that are compared case-insensitively (A-Z only).
        required: Non-nullable columns.
        constraints: Check and foreign key constraints. A row that violates one is rejected.
        lengths: Maximum lengths in characters. Longer strings are truncated.
        defaults: Default values for columns that a load does not populate.
        generated: Columns computed by the table itself, which are never written.
        parsers: Parsers for columns that are stricter than their data type. A null result means the value is invalid.
        charset: Allowed character set. Other characters are removed; ``None`` stores strings unchanged.
        verbatim: Columns that are stored unchanged regardless of ``charset``.
        refuses_nul: Whether to reject a row if an unsanitized string, such as its key, contains U+0000.
        date_column: The column used to filter the table by date range.
    """

    name: str
    _: KW_ONLY
    schema: StructType | str | None = None
    key: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    caseless: Sequence[str] = ()
    required: Sequence[str] = ()
    constraints: Sequence[Constraint] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    generated: Sequence[str] = ()
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    charset: Charset | None = Charset.UNICODE
    verbatim: Sequence[str] = ()
    refuses_nul: bool = False
    date_column: str | None = None

    def writable_types(self) -> dict[str, DataType]:
        """Return the data type of each non-generated column, in schema order."""
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return {
            column.name: column.dataType
            for column in schema or ()
            if column.name not in self.generated
        }

    def completed_by(self, inferred: "TableSpec") -> "TableSpec":
        """Merge this spec with the one ``inferred`` from the store. Declared values take precedence."""
        key = self.key or inferred.key
        unique_keys = {
            frozenset(cols): cols
            for cols in (*self.unique, inferred.key, *inferred.unique)
            if cols
        }
        return replace(
            self,
            schema=self.schema or inferred.schema,
            key=key,
            unique=[
                cols for col_set, cols in unique_keys.items() if col_set != set(key)
            ],
            caseless=[*self.caseless, *inferred.caseless],
            required=list(dict.fromkeys([*self.required, *inferred.required])),
            constraints=[*self.constraints, *inferred.constraints],
            lengths={**inferred.lengths, **self.lengths},
            defaults={**inferred.defaults, **self.defaults},
            generated=[*self.generated, *inferred.generated],
            parsers={**inferred.parsers, **self.parsers},
            charset=(
                inferred.charset if self.charset is Charset.UNICODE else self.charset
            ),
            refuses_nul=self.refuses_nul or inferred.refuses_nul,
            date_column=self.date_column or inferred.date_column,
        )
