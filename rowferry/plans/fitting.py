"""Align rows with a target table's columns, character set, length limits and data types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowferry.errors import SetupError
from rowferry.functions.conversion import convert
from rowferry.functions.keys import to_comparable_string
from rowferry.functions.text import truncate_text
from rowferry.operators.cleaning import strip_unsupported_chars
from rowferry.operators.constraints import (
    VIOLATIONS_COLUMN,
    Constraint,
    Convertible,
    ForeignKey,
    MaxLength,
    Required,
    NoNulChar,
)
from rowferry.sources.spec import TableSpec

# ``SchemaAligner.clean`` flags each truncated value in a column named "_cut:<column>".
TRUNCATED_PREFIX = "_cut:"
# Column in which a recipe preserves the original value of any key changed by cleaning or truncation.
ORIGINAL_KEY = "_altered:key"


class SchemaAligner:
    """Maps the columns that a plan provides to the target schema by exact name."""

    def __init__(self, spec: TableSpec, source_cols: Sequence[str]) -> None:
        self.spec = spec
        self.types = spec.writable_types()
        self.columns = [
            name for name in source_cols if name in self.types or spec.schema is None
        ]
        self.dropped = [name for name in source_cols if name not in self.columns]
        self.unfilled = [name for name in self.types if name not in source_cols]
        if invalid_names := [
            name
            for name in self.types or self.columns
            if "." in name or "`" in name or name == VIOLATIONS_COLUMN
        ]:
            raise SetupError(
                f"columns of {spec.name} that cannot be loaded under their name: {', '.join(invalid_names)}"
            )

    def warnings(self) -> list[str]:
        cols_by_message = {
            "columns that the target does not take are dropped": self.dropped,
            "columns that only the target has get their default": self.unfilled,
        }
        return [
            f"{message}: {', '.join(names)}"
            for message, names in cols_by_message.items()
            if names
        ]

    def clean(
        self, df: DataFrame, columns: Sequence[str], prefix: str = ""
    ) -> DataFrame:
        """Strip characters the target cannot store, then truncate. Each column is named ``prefix + column`` in ``df``."""
        string_cols = {
            name: prefix + name
            for name in columns
            if isinstance(df.schema[prefix + name].dataType, StringType)
        }
        if self.spec.charset:
            cols_to_strip = [
                name
                for column, name in string_cols.items()
                if column not in self.spec.verbatim
            ]
            df = strip_unsupported_chars(df, cols_to_strip, self.spec.charset)
        truncation_exprs = {}
        for column, name in string_cols.items():
            if max_length := self.spec.lengths.get(column):
                truncation_exprs |= {
                    name: truncate_text(name, max_length),
                    TRUNCATED_PREFIX
                    + column: F.when(F.length(name) > max_length, "cut"),
                }
        return df.withColumns(truncation_exprs)

    def may_alter(self, column: str) -> bool:
        """Return whether ``clean`` can modify string values in this column."""
        return bool(
            self.spec.charset
            and column not in self.spec.verbatim
            or self.spec.lengths.get(column)
        )

    def stored_key(self, column: str, field: StructField) -> Column:
        """Return a key column as the target would store it. Unconvertible values keep their text and never match."""
        converted = self._converted(column, field)
        if converted is None:
            return F.col(field.name)
        target_type = self.types.get(column, field.dataType)
        return F.coalesce(
            to_comparable_string(converted, target_type),
            to_comparable_string(field.name, field.dataType),
        )

    def constraints(self, schema: StructType) -> list[Constraint]:
        """Return the constraints for cleaned rows with this ``schema``, in the order that violations take precedence."""
        string_keys = [
            name
            for name in self.spec.key
            if isinstance(schema[name].dataType, StringType)
        ]
        string_cols = [
            field.name
            for field in schema
            if field.name in self.columns and field.dataType == StringType()
        ]
        return [
            *(
                Required(name)
                for name in self.spec.required
                if name in self.columns and name in schema.names
            ),
            *(
                Convertible(name, expr)
                for name, expr in self.conversions(schema).items()
            ),
            *(
                MaxLength(name, self.spec.lengths[name])
                for name in string_keys
                if name in self.spec.lengths
            ),
            *(NoNulChar(name) for name in string_cols if self.spec.refuses_nul),
            *(
                rule
                for rule in self.spec.constraints
                if not self._is_left_to_target(rule, schema)
            ),
        ]

    def conversions(self, schema: StructType) -> dict[str, Column]:
        """Return an expression that converts to the target type for each column that needs one."""
        exprs = {
            field.name: self._converted(field.name, field)
            for field in schema
            if field.name in self.columns
        }
        return {name: expr for name, expr in exprs.items() if expr is not None}

    def convert(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.conversions(df.schema))

    def require_values(self, leave_unfilled: bool = False) -> list[str]:
        """Return the target-only columns that ``complete`` adds. Raises ``SetupError`` if a required one has no default."""
        cols_to_fill = [
            name
            for name in self.unfilled
            if name in self.spec.defaults or not leave_unfilled
        ]
        if missing_defaults := [
            name
            for name in cols_to_fill
            if name in self.spec.required and name not in self.spec.defaults
        ]:
            raise SetupError(
                f"required columns of {self.spec.name} with no value or default: {', '.join(missing_defaults)}"
            )
        return cols_to_fill

    def complete(
        self, df: DataFrame, ids: Mapping[str, Column], leave_unfilled: bool = False
    ) -> DataFrame:
        """Add the sequential ``ids`` and default values. With ``leave_unfilled``, omit columns with no declared default."""
        defaults = {
            name: F.lit(self.spec.defaults.get(name))
            for name in self.require_values(leave_unfilled)
        }
        new_cols = {**ids, **defaults}
        if self.types:
            new_cols = {
                name: expr.cast(self.types[name]) for name, expr in new_cols.items()
            }
        return df.withColumns(new_cols)

    def written(self, completed_df: DataFrame) -> list[str]:
        """Return the columns to write, in target schema order."""
        return [
            name for name in self.types or self.columns if name in completed_df.columns
        ]

    def _is_left_to_target(self, rule: Constraint, schema: StructType) -> bool:
        """Return whether ``rule`` is a foreign key on a default, generated or sequential ID column, which cannot be prevalidated."""
        id_cols = set(self.columns) - set(schema.names)
        deferred_cols = {*self.unfilled, *self.spec.generated, *id_cols}
        return isinstance(rule, ForeignKey) and not deferred_cols.isdisjoint(rule.parts)

    def _converted(self, column: str, field: StructField) -> Column | None:
        """Return the column's conversion expression, or ``None`` if no conversion is needed."""
        if column in self.spec.parsers:
            return self.spec.parsers[column](F.col(field.name))
        target_type = self.types.get(column, field.dataType)
        if target_type.simpleString() == field.dataType.simpleString():
            return None
        return convert(field.name, field.dataType, target_type)
