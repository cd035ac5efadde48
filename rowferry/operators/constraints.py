"""Declarative constraints, validated for all rows in a single pass instead of by trial inserts."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.columns import ColumnOrName, alias_columns, all_not_null
from rowferry.functions.conversion import convert
from rowferry.functions.keys import to_comparable_string
from rowferry.functions.text import null_if_empty
from rowferry.operators.salting import salted_join

VIOLATIONS_COLUMN = "violations"


@dataclass(frozen=True)
class Constraint(ABC):
    """A validation rule for one ``field``. Violations are labelled with ``name``, defaulting to 'reason:field'."""

    reason: ClassVar[str]
    field: str
    _: KW_ONLY
    name: str | None = None

    @property
    def label(self) -> str:
        return self.name or f"{self.reason}:{self.field}"

    def prepare(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Join any helper columns that ``broken`` requires.

        If ``df`` is expensive to compute, pass a cheaper DataFrame with similar rows as ``like`` to sample instead.
        """
        return df

    def value(self) -> Column:
        """Return the value being validated."""
        return F.col(self.field)

    @abstractmethod
    def broken(self) -> Column:
        """Return true for rows that violate the constraint. As in SQL, a null result counts as a pass."""


@dataclass(frozen=True)
class Required(Constraint):
    """The value must not be null."""

    reason = "required"

    def broken(self) -> Column:
        return F.isnull(self.field)


@dataclass(frozen=True)
class Convertible(Constraint):
    """A non-null value must remain non-null in ``converted``, its conversion to the target type."""

    reason = "type"
    converted: Column

    def broken(self) -> Column:
        return F.isnotnull(self.field) & F.isnull(self.converted)


@dataclass(frozen=True)
class MaxLength(Constraint):
    """The string must have at most ``length`` characters."""

    reason = "too_long"
    length: int

    def broken(self) -> Column:
        return F.length(self.field) > self.length


@dataclass(frozen=True)
class NoNulChar(Constraint):
    """The string must not contain the NUL character (U+0000)."""

    reason = "nul_character"

    def broken(self) -> Column:
        return F.col(self.field).contains("\0")


@dataclass(frozen=True)
class Check(Constraint):
    """The row must satisfy the SQL ``condition``."""

    reason = "check"
    condition: str

    def broken(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """A non-null value, converted to the parent key's type, must exist in the single-column DataFrame ``parents``.

    For a composite key, ``field`` lists all columns, as in 'visit, patient', and ``parents`` has one column for each.
    A composite key passes if any of its columns is null.
    """

    reason = "foreign_key"
    parents: DataFrame

    def prepare(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        join_key = f"_wanted:{self.label}"
        key_schema = self.parents.schema

        def with_join_key(child_df: DataFrame) -> DataFrame:
            values = [
                convert(name, child_df.schema[name].dataType, key.dataType)
                for name, key in zip(self.parts, key_schema)
            ]
            return child_df.withColumn(
                join_key, _encode_composite_key(values, key_schema)
            )

        parent_keys_df = self.parents.select(
            _encode_composite_key(key_schema.names, key_schema).alias(join_key)
        ).distinct()
        is_compatible = like is not None and set(df.select(*self.parts).dtypes) <= set(
            like.dtypes
        )
        proxy_df = with_join_key(like) if is_compatible else None
        return salted_join(
            with_join_key(df),
            parent_keys_df.withColumn(self._found, F.lit(True)),
            [join_key],
            "left",
            like=proxy_df,
        )

    def broken(self) -> Column:
        return all_not_null(self.parts) & F.isnull(self._found)

    def value(self) -> Column:
        return F.concat_ws(", ", *(F.col(name).cast("string") for name in self.parts))

    @property
    def parts(self) -> list[str]:
        return self.field.split(", ", len(self.parents.columns) - 1)

    @property
    def _found(self) -> str:
        return f"_found:{self.label}"


def tag_violations(
    df: DataFrame, constraints: Sequence[Constraint], like: DataFrame | None = None
) -> DataFrame:
    """Add ``violations``: the comma-separated labels of all violated constraints, or null for a valid row."""
    labels = F.concat_ws(
        ",", *(F.when(rule.broken(), rule.label) for rule in constraints)
    )
    return _with_validation_result(
        df, constraints, VIOLATIONS_COLUMN, null_if_empty(labels), like
    )


def tag_first_fault(
    df: DataFrame, constraints: Sequence[Constraint], output_column: str
) -> DataFrame:
    """Add the ``build_fault`` struct for the first violated constraint, or null for a valid row."""
    faults = [
        F.when(rule.broken(), build_fault(rule.reason, rule.field, rule.value()))
        for rule in constraints
    ]
    null_fault = F.lit(None).cast("struct<reason string, field string, value string>")
    return _with_validation_result(
        df, constraints, output_column, F.coalesce(*faults, null_fault)
    )


def build_fault(
    reason: str, field: str | None = None, value: Column | None = None
) -> Column:
    """Build a struct of ``reason``, ``field`` and ``value`` that describes why a row was rejected."""
    parts = {"reason": reason, "field": field, "value": value}
    return F.struct(
        *alias_columns(
            **{name: F.lit(part).cast("string") for name, part in parts.items()}
        )
    )


def _encode_composite_key(
    parts: Sequence[ColumnOrName], key_schema: StructType
) -> Column:
    """Concatenate the key parts, length-prefixing all but the last. Return null if any part is null."""
    *leading, last = (
        to_comparable_string(part, field.dataType)
        for part, field in zip(parts, key_schema)
    )
    return F.concat(
        *(
            F.concat(F.length(text).cast("string"), F.lit(":"), text)
            for text in leading
        ),
        last,
    )


def _with_validation_result(
    df: DataFrame,
    constraints: Sequence[Constraint],
    output_column: str,
    result: Column,
    like: DataFrame | None = None,
) -> DataFrame:
    num_input_columns = len(df.columns)
    for rule in constraints:
        df = rule.prepare(df, like)
    return df.withColumn(output_column, result).drop(*df.columns[num_input_columns:])
