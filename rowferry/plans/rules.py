"""Mapping rules that define how a recipe populates a target column. A plain field name copies that field."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.keys import GuidStyle, new_guid
from rowferry.operators.lookups import LookupStep, Lookup, Translate, translate


class Derive:
    """Compute the value with ``function(*arguments)``, such as ``Derive(time_of, "recorded_at")``.

    The call is deferred until the recipe runs, so recipes can be declared without a SparkSession.
    """

    def __init__(self, function: Callable[..., Column], *arguments: object) -> None:
        self.function = function
        self.arguments = arguments

    def column(self) -> Column:
        return self.function(*self.arguments)


@dataclass(frozen=True)
class Constant:
    """A literal value for every row. ``None`` produces a null of string type."""

    value: object

    def column(self) -> Column:
        return F.lit(None).cast("string") if self.value is None else F.lit(self.value)


@dataclass(frozen=True)
class Guid:
    """A new GUID for every row."""

    style: GuidStyle = GuidStyle.BRACED

    def column(self) -> Column:
        return new_guid(self.style)


@dataclass(frozen=True)
class Serial:
    """A sequential ID that continues from the column's maximum, as a string padded to ``width`` digits if given."""

    width: int | None = None


Rule = str | Derive | Constant | Guid | Serial | Translate


def apply_rules(
    df: DataFrame,
    rules: Mapping[str, Rule],
    get_lookup: Callable[[LookupStep], Lookup],
    narrow: bool = False,
    sparse: bool = False,
) -> DataFrame:
    """Add one column per rule and track unmatched codes. Sequential IDs are assigned by the load, not here."""
    lookup_rules = {
        name: rule for name, rule in rules.items() if isinstance(rule, Translate)
    }
    if lookup_rules:
        df = translate(
            df, lookup_rules, get_lookup, track=True, narrow=narrow, sparse=sparse
        )
    expression_rules = {
        name: rule for name, rule in rules.items() if name not in lookup_rules
    }
    return df.withColumns(
        {
            name: F.col(r) if isinstance(r, str) else r.column()
            for name, r in expression_rules.items()
        }
    )
