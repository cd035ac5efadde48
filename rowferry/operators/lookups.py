"""Code translation through lookup tables. A lookup never adds or drops a row."""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import KW_ONLY, dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.errors import SetupError
from rowferry.functions.columns import alias_columns
from rowferry.functions.text import (
    Charset,
    default_if_blank,
    split_distinct,
    null_if_empty,
    restrict_to_charset,
)
from rowferry.operators.frames import union_by_name
from rowferry.operators.joins import null_key_salt, within_range_of

# ``translate`` stores each unmatched input in a column named "_unmatched:<lookup>:<field>".
UNMATCHED_PREFIX = "_unmatched:"
SMALL_LOOKUP_TABLE_BYTES = 4 * 2**20
# Broadcast threshold for target table lookups, and the estimated per-entry overhead on top of the string data.
SMALL_TABLE_BYTES, _ENTRY_BYTES = 16 * 2**20, 64


@dataclass(frozen=True)
class Lookup:
    """A DataFrame of ``code`` and ``value`` with one row per code. Each stored code starts with ``prefix``.

    With a ``charset``, codes are normalized. Each value is then a struct of ``clean``, the entry for the normalized
    spelling if there is one, and ``other``, a map from the remaining spellings to their entries.
    """

    entries: DataFrame
    prefix: str = ":"
    charset: Charset | None = None
    is_broadcast: bool = False

    @classmethod
    def of(cls, items: DataFrame, charset: Charset | None = None) -> "Lookup":
        """Build a lookup from ``TableLookup.items``. No shuffle is needed if the items are bucketed by code."""
        if charset is None:
            return cls(items.groupBy("code").agg(F.min("value").alias("value")))

        def build_map_entry(spelling: Column) -> Column:
            values = F.filter("other", lambda item: item["spelling"] == spelling)[
                "value"
            ]
            return F.struct(spelling, F.struct(F.array_min(values).alias("value")))

        is_clean = F.isnull("spelling")
        clean_entry = F.when(
            F.some(is_clean),
            F.struct(F.min(F.when(is_clean, F.col("value"))).alias("value")),
        )
        other_entries = F.collect_set(F.when(~is_clean, F.struct("spelling", "value")))
        grouped_df = items.groupBy("code").agg(
            *alias_columns(clean=clean_entry, other=other_entries)
        )
        by_spelling = F.map_from_entries(
            F.transform(F.array_distinct("other.spelling"), build_map_entry)
        ).alias("other")
        return cls(
            grouped_df.select("code", F.struct("clean", by_spelling).alias("value")),
            charset=charset,
        )

    def code_of(self, value: Column) -> Column:
        """Return the lookup key for a value, or null if the value is null or empty."""
        raw_code = F.concat(F.lit(self.prefix), null_if_empty(value.cast("string")))
        return restrict_to_charset(raw_code, self.charset) if self.charset else raw_code

    def near(self, rows: DataFrame, value: Column) -> "Lookup":
        """Restrict the lookup to the range of codes in ``rows``. An index is sorted by code and skips the rest."""
        codes_df = rows.select(self.code_of(value).alias("code"))
        return replace(self, entries=within_range_of(self.entries, "code", codes_df))

    def broadcast(self) -> "Lookup":
        return replace(self, entries=F.broadcast(self.entries), is_broadcast=True)


@dataclass(frozen=True)
class TableLookup:
    """Defines a lookup against a target table, which an earlier load in the same run may have populated.

    It matches on a column cast to string or, given a ``separator``, on each trimmed item of a delimited column.
    """

    table: str
    match: str
    returns: str
    separator: str | None = None

    def __str__(self) -> str:
        return f"{self.table}({self.returns})"

    def items(self, table: DataFrame, charset: Charset | None = None) -> DataFrame:
        """Return each ``code`` with its ``value``, plus its original ``spelling`` if ``charset`` changes the code."""
        match_value = F.col(self.match).cast("string")
        if self.separator is not None:
            match_value = F.explode(split_distinct(match_value, self.separator))
        raw_code = F.concat(F.lit(Lookup.prefix), "listed")
        items_df = table.select(
            *alias_columns(listed=match_value, value=self.returns)
        ).where(F.isnotnull("listed"))
        keyed_df = items_df.withColumn(
            "code", restrict_to_charset(raw_code, charset) if charset else raw_code
        )
        return keyed_df.select(
            "code",
            F.when(raw_code != F.col("code"), raw_code).alias("spelling"),
            "value",
        )

    def on(self, table: DataFrame, charset: Charset | None = None) -> Lookup:
        """Build the lookup. With a ``charset``, a code with no exact match falls back to the form a load would store."""
        lookup = Lookup.of(self.items(table, charset), charset)
        # A derived join key forces a separate shuffle for the join, which lets Spark split skewed keys.
        return replace(
            lookup,
            entries=lookup.entries.withColumn("code", F.concat("code", F.lit(""))),
        )

    def is_small_in(self, table: DataFrame) -> bool:
        """Return whether a lookup without a ``separator`` can be broadcast. Scans its two columns once."""
        entry_text = F.concat_ws(
            "", F.col(self.match).cast("string"), F.col(self.returns).cast("string")
        )
        (size_bytes,) = table.agg(
            F.sum(F.octet_length(entry_text) + _ENTRY_BYTES)
        ).first()
        return (size_bytes or 0) <= SMALL_TABLE_BYTES


# The name of a code list in the ``CodeBook``, or a lookup against a target table.
LookupStep = str | TableLookup


@dataclass(frozen=True)
class Translate:
    """Translate ``field`` through one lookup or a chain of lookups.

    Null, empty and unmatched input yield null, unless ``keep_unlisted`` passes non-empty input through or
    a ``default`` is set. A code that matches an entry with a null value stays null even then; ``if_blank``
    replaces any blank result.
    """

    field: str
    via: LookupStep | tuple[LookupStep, ...]
    _: KW_ONLY
    keep_unlisted: bool = False
    default: str | None = None
    if_blank: str | None = None

    @property
    def hops(self) -> tuple[LookupStep, ...]:
        return self.via if isinstance(self.via, tuple) else (self.via,)

    @property
    def has_fallback(self) -> bool:
        return self.keep_unlisted or self.default is not None


@dataclass(frozen=True)
class _LookupResult:
    """The input code, match flag and output value of one lookup step."""

    code: Column
    listed: Column
    value: Column


def translate(
    rows: DataFrame,
    rules: Mapping[str, Translate],
    get_lookup: Callable[[LookupStep], Lookup],
    track: bool = False,
    narrow: bool = False,
    sparse: bool = False,
) -> DataFrame:
    """Add one column per rule. Rules that start with the same field and lookup steps share those joins.

    With ``track``, unmatched input is recorded in extra columns. In a chain, a null result counts as unmatched and
    is attributed only to the failing step; rules with a fallback lose no data and are not tracked.
    With ``narrow``, a first step against a target table reads only the range of codes in ``rows``, which takes an extra
    scan to compute. With ``sparse``, only rows that have a code are shuffled for such a step, and the rest are
    read separately. For either option, ``rows`` should be staged.
    """
    input_df = rows
    null_salt = null_key_salt(rows).cast("string")
    results: dict[tuple, _LookupResult] = {}
    new_columns: dict[str, Column] = {}
    # Join these steps first; otherwise the other joins would be planned once for each branch of the union.
    for field, step in dict.fromkeys(
        (rule.field, rule.hops[0]) for rule in rules.values()
    ):
        if isinstance(step, TableLookup) and (narrow or sparse):
            lookup = (
                get_lookup(step).near(input_df, F.col(field))
                if narrow
                else get_lookup(step)
            )
            split_nulls = sparse and not lookup.is_broadcast
            rows, results[field, step] = _join_lookup(
                rows,
                F.col(field),
                lookup,
                f"_answer{len(results)}",
                null_salt,
                split_nulls,
            )
    for name, rule in rules.items():
        value = F.col(rule.field)
        for depth, step in enumerate(rule.hops, 1):
            path = (rule.field, *rule.hops[:depth])
            if path not in results:
                rows, results[path] = _join_lookup(
                    rows, value, get_lookup(step), f"_answer{len(results)}", null_salt
                )
            result = results[path]
            value = result.value
            if track and not rule.has_fallback:
                unmatched_col = f"{UNMATCHED_PREFIX}{step}:{rule.field}"
                if len(rule.hops) > 1:
                    new_columns[unmatched_col] = F.when(F.isnull(value), result.code)
                else:
                    new_columns.setdefault(
                        unmatched_col, F.when(~result.listed, result.code)
                    )
        new_columns[name] = _resolve_lookup_value(rule, result)
    return rows.withColumns(new_columns).drop(*rows.columns[len(input_df.columns) :])


def _entries(code_lists_df: DataFrame) -> DataFrame:
    """Return one row per code, keyed as 'list:code', with its minimum non-null value.

    The key is concatenated after the aggregation, so a join to a lookup that is too large to broadcast gets
    its own shuffle, which lets Spark split skewed keys.
    """
    deduplicated_df = code_lists_df.groupBy("list_name", "match_value").agg(
        F.min("ret_value").alias("value")
    )
    return deduplicated_df.selectExpr(
        "concat(list_name, ':', match_value) AS code", "value"
    )


def _join_lookup(
    rows: DataFrame,
    value: Column,
    lookup: Lookup,
    name: str,
    null_salt: Column,
    apart: bool = False,
) -> tuple[DataFrame, _LookupResult]:
    """Left join a lookup. Null codes skip the join if ``apart``, or use ``null_salt`` (no colon, so never a match)."""
    code = null_if_empty(value.cast("string"))
    matched_code = F.col(f"{name}_code")
    join_key = F.coalesce(lookup.code_of(value), null_salt)
    left_df = rows.where(F.isnotnull(code)) if apart else rows
    joined_df = left_df.join(
        lookup.entries.toDF(f"{name}_code", name), join_key == matched_code, "left"
    )
    if apart:
        joined_df = union_by_name([joined_df, rows.where(F.isnull(code))])
    if lookup.charset is None:
        return joined_df, _LookupResult(code, F.isnotnull(matched_code), F.col(name))
    entry = F.coalesce(
        F.try_element_at(f"{name}.other", F.concat(F.lit(lookup.prefix), code)),
        f"{name}.clean",
    )
    return joined_df, _LookupResult(code, F.isnotnull(entry), entry["value"])


def _resolve_lookup_value(rule: Translate, answer: _LookupResult) -> Column:
    result = answer.value
    if rule.has_fallback:
        fallback = F.lit(rule.default)
        if rule.keep_unlisted:
            fallback = F.coalesce(
                null_if_empty(F.col(rule.field).cast("string")), fallback
            )
        result = F.when(answer.listed, result.cast("string")).otherwise(fallback)
    return (
        result
        if rule.if_blank is None
        else default_if_blank(result.cast("string"), rule.if_blank)
    )


@dataclass(frozen=True)
class CodeBook:
    """Named code lists, stored in one ``table`` of ``list_name``, ``match_value`` and ``ret_value``.

    All lists share one lookup table, so a query that uses several of them reads and broadcasts it only once.

    Attributes:
        declared: Lists that exist even if they have no rows.
        stored_bytes: The table's size, if known. A small table is always broadcast; otherwise Spark decides.
    """

    table: DataFrame
    declared: Collection[str] = ()
    stored_bytes: int | None = None

    @cached_property
    def _all_entries(self) -> DataFrame:
        return self._hinted(_entries(self.table))

    @cached_property
    def _filled_lists(self) -> set[str]:
        return {name for (name,) in self.table.select("list_name").distinct().collect()}

    def lookup(self, name: str) -> Lookup:
        return Lookup(self._all_entries, prefix=f"{name}:")

    def listed(self, name: str) -> DataFrame:
        """Return the codes of one list as stored."""
        return self._hinted(
            self.table.where(F.col("list_name") == name).select("match_value")
        )

    def translate(self, rows: DataFrame, **rules: Translate) -> DataFrame:
        return translate(rows, rules, self.lookup)

    def require(self, names: Iterable[str]) -> None:
        """Raise ``SetupError`` if a list is missing, before a load writes nulls that it could never correct."""
        undeclared = set(names) - set(self.declared)
        if undeclared and (missing := undeclared - self._filled_lists):
            raise SetupError(f"no such code lists: {', '.join(sorted(missing))}")

    def _hinted(self, df: DataFrame) -> DataFrame:
        is_small = (
            self.stored_bytes is not None
            and self.stored_bytes <= SMALL_LOOKUP_TABLE_BYTES
        )
        return F.broadcast(df) if is_small else df
