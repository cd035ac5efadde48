"""Recipes: declarative loads that map one schema to another."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowferry.errors import SetupError
from rowferry.functions.columns import Order
from rowferry.operators.filters import DateRange, ValueRange, has_content
from rowferry.operators.frames import union_by_name
from rowferry.operators.grouping import get_tiebreak_columns, first_per_key
from rowferry.operators.lookups import LookupStep, TableLookup, Translate
from rowferry.operators.observing import RowCounter, is_first_in_partition
from rowferry.operators.sieves import exceeds_row_threshold
from rowferry.plans.fitting import ORIGINAL_KEY, SchemaAligner
from rowferry.plans.migration import IS_MISSING, Migration, LoadCandidates, Plan
from rowferry.plans.rules import Guid, Rule, Serial, apply_rules
from rowferry.session import (
    HIGH_COMPRESSION_CODEC,
    get_shuffle_partitions,
    stage_as_table,
)
from rowferry.sources.keys import KeyNormalizer, StoredKeys
from rowferry.sources.spec import TableSpec

SourceQuery = Callable[[Migration, ValueRange], DataFrame]

# Temporary prefix for mapped columns, so that a target column never shadows a source field with the same name.
_MAPPED_PREFIX = "_mapped:"
_USABLE = "_usable"


@dataclass(frozen=True)
class Recipe(Plan):
    """Populate ``target`` from a ``source`` query, using one mapping rule for each of its ``columns``.

    The key is mapped first. It already exists if the target contains it either unchanged or in its cleaned and
    truncated form. All other columns, including lookups, are computed for the missing rows only. Rows whose first
    key field is null or empty are dropped, and duplicate keys are never written.

    Attributes:
        rank: Adds fields that depend on all rows in the range, such as a queue position.
        link: Joins the parent records that a row must have to be included. It runs after the key comparison and
            also receives the source rows, which are cheaper to sample for skewed keys.
        link_fields: The fields that ``link`` needs. All other fields are nulled out in rows that are only counted.
        enrich: Adds fields that only the missing rows need. It must not drop or duplicate rows.
        enrich_rereads: Whether ``enrich`` reads its input more than once, for example to sample for skewed keys. If
            so, the input is staged so that the source is still evaluated and counted in a single pass.
        sparse_lookups: Whether most rows have no code to look up in other target tables. If so, a large load stages
            its rows and shuffles only those with a code, or none if the lookup table is small enough to broadcast.
        needing_text: Required text fields. Rows with a blank value in any of them are dropped.
        key_is_unique: Declares that source keys are unique, which avoids a sort. Keys that become duplicates only
            after cleaning are then counted as skipped.
        prefer: The sort order that selects one row per duplicate key. It should have no ties; defaults to all fields.
        apart_by: Additional deduplication fields. Rows that share a key are kept if they differ in these fields.
        number_by: The target columns or source fields that order the sequential IDs. The key breaks ties.
        ranged_by: The range type that ``source`` accepts.
    """

    target: TableSpec
    source: SourceQuery
    columns: Mapping[str, Rule]
    _: KW_ONLY
    rank: Callable[[DataFrame], DataFrame] | None = None
    link: Callable[[DataFrame, Migration, DataFrame], DataFrame] | None = None
    link_fields: Sequence[str] = ()
    enrich: Callable[[DataFrame, Migration], DataFrame] | None = None
    enrich_rereads: bool = False
    sparse_lookups: bool = False
    needing_text: Sequence[str] = ()
    key_is_unique: bool = False
    prefer: Order = ()
    apart_by: Sequence[str] = ()
    number_by: Order = ()
    ranged_by: type[ValueRange] = DateRange

    def only(self, *columns: str) -> "Recipe":
        """Return a copy limited to the key and ``columns``, which must not depend on ranking or enrichment.

        Intended for counts and diagnostics. Loaded rows are never backfilled, so a load should write all columns.
        """
        selected_rules = {
            name: rule
            for name, rule in self.columns.items()
            if name in (*self.target.key, *columns)
        }
        return replace(self, columns=selected_rules, rank=None, enrich=None)

    def with_target(self, **overrides: object) -> "Recipe":
        """Return a copy with target spec fields overridden, such as ``required=["hn"]``."""
        return replace(self, target=replace(self.target, **overrides))

    def uncleaned(self, *columns: str) -> "Recipe":
        """Return a copy that compares and stores the key and ``columns`` verbatim, without cleaning."""
        return self.with_target(verbatim=[*self.target.key, *columns])

    def depends_on(self) -> set[str]:
        return {
            step.table for step in self._hops() if isinstance(step, TableLookup)
        } - {self.target.name}

    def offer(
        self, migration: Migration, span: ValueRange, counter: RowCounter | None = None
    ) -> LoadCandidates:
        fit = self._check(migration)
        key = fit.spec.key
        serials = {
            name: rule.width
            for name in fit.columns
            if isinstance(rule := self.columns[name], Serial)
        }
        source_df = (
            migration.pinned(self.source(migration, span))
            if counter
            else self.source(migration, span)
        )

        def join_parents(rows: DataFrame) -> DataFrame:
            return self.link(rows, migration, source_df) if self.link else rows

        rows, normalizer = self._missing(
            self.rank(source_df) if self.rank else source_df,
            join_parents,
            fit,
            migration,
            counter,
        )
        if self.enrich:
            rows = rows.where(IS_MISSING) if IS_MISSING in rows.columns else rows
            rows = self.enrich(
                _stage_and_count_source(rows, counter) if self.enrich_rereads else rows,
                migration,
            )
        narrow = migration.in_batches and bool(self.depends_on())
        sparse = bool(
            counter and self.sparse_lookups and self.depends_on()
        ) and exceeds_row_threshold(source_df)
        if narrow or sparse:
            rows = _stage_and_count_source(rows, counter)
        value_columns = [name for name in fit.columns if name not in (*key, *serials)]
        rows = fit.clean(
            self._map(rows, value_columns, fit, migration, narrow, sparse),
            value_columns,
            _MAPPED_PREFIX,
        ).drop(*fit.columns)
        return LoadCandidates(
            fit,
            span,
            partial(join_parents, source_df),
            migration.target,
            normalizer,
            missing=rows.toDF(
                *(name.removeprefix(_MAPPED_PREFIX) for name in rows.columns)
            ),
            order=[*self.number_by, *key],
            serials=serials,
            random_columns=[
                name for name, rule in self.columns.items() if isinstance(rule, Guid)
            ],
            warnings=fit.warnings(),
        )

    def offer_keys(self, migration: Migration, span: ValueRange) -> LoadCandidates:
        warnings = self._check(migration).warnings()
        return replace(self.only().offer(migration, span), warnings=warnings)

    def _hops(self) -> set[LookupStep]:
        return {
            step
            for rule in self.columns.values()
            if isinstance(rule, Translate)
            for step in rule.hops
        }

    def _check(self, migration: Migration) -> SchemaAligner:
        """Fail fast if the target table, a key column or a lookup is missing."""
        key = self.target.key
        if not key or any(
            isinstance(self.columns.get(name), Serial | Guid | None) for name in key
        ):
            raise SetupError(
                f"{self.target.name} needs a key whose columns are mapped from source fields"
            )
        spec = self.target.completed_by(migration.describe_target(self.target.name))
        if isinstance(self.columns[key[0]], Translate) and key[0] not in spec.required:
            # Rows whose first key column translates to null would be indistinguishable in the target.
            spec = replace(spec, required=[key[0], *spec.required])
        fit = SchemaAligner(spec, list(self.columns))
        if missing := [name for name in key if name not in fit.columns]:
            raise SetupError(
                f"key columns that {spec.name} lacks: {', '.join(missing)}"
            )
        if missing := [
            table
            for table in sorted(self.depends_on())
            if not migration.target.exists(table)
        ]:
            raise SetupError(
                f"lookup tables that the target lacks: {', '.join(missing)}"
            )
        if code_lists := [step for step in self._hops() if isinstance(step, str)]:
            if migration.codes is None:
                raise SetupError(
                    f"{spec.name} translates codes, but the migration has no code book"
                )
            migration.codes.require(code_lists)
        return fit

    def _map(
        self,
        rows: DataFrame,
        names: Sequence[str],
        fit: SchemaAligner,
        migration: Migration,
        narrow: bool = False,
        sparse: bool = False,
    ) -> DataFrame:
        rules = {_MAPPED_PREFIX + name: self.columns[name] for name in names}
        get_lookup = partial(
            migration.measured_lookup if sparse else migration.lookup,
            charset=fit.spec.charset,
        )
        return apply_rules(rows, rules, get_lookup, narrow, sparse)

    def _missing(
        self,
        source_df: DataFrame,
        join_parents: Callable[[DataFrame], DataFrame],
        fit: SchemaAligner,
        migration: Migration,
        counter: RowCounter | None,
    ) -> tuple[DataFrame, KeyNormalizer]:
        """One linked row for each usable key that the target lacks, with that key mapped and cleaned."""
        join_keys = {f"_key:{name}": name for name in fit.spec.key}
        rows, normalizer, target_keys = self._with_key(
            source_df, join_keys, fit, migration
        )
        rules = {join_key: self.columns[name] for join_key, name in join_keys.items()}
        lookup_fields = {
            join_key: rule.field
            for join_key, rule in rules.items()
            if isinstance(rule, Translate)
        }
        if counter and self.link and self.key_is_unique:
            return (
                self._linked_once(
                    rows, join_parents, target_keys, list(join_keys), counter
                ),
                normalizer,
            )

        rows = (
            (counter.watch(rows) if counter and not self.link else rows)
            .where(_USABLE)
            .drop(_USABLE)
        )
        if not (self.key_is_unique or self.apart_by):
            rows = target_keys.candidates(
                rows,
                list(join_keys),
                lookup_fields,
                self.prefer or get_tiebreak_columns(rows),
            )
        elif not self.key_is_unique:
            # Distinct codes that both translate to null are not duplicates.
            untranslated = [
                F.when(F.isnull(join_key), F.col(field))
                for join_key, field in lookup_fields.items()
            ]
            rows = first_per_key(
                rows,
                [*join_keys, *untranslated, *self.apart_by],
                self.prefer or get_tiebreak_columns(rows),
            )
        elif not target_keys.is_indexed:
            # A large target needs this shuffle anyway. With a small one, it rebalances partitions after a skewed join.
            rows = rows.repartition(*join_keys)
        if counter and not (self.link or self.enrich or self.apart_by or lookup_fields):
            flagged_df = target_keys.flag_missing(
                rows, list(join_keys), IS_MISSING, len(join_keys) > 1
            )
            return _filter_missing_or_first(flagged_df).drop(*join_keys), normalizer
        return (
            join_parents(
                target_keys.missing(rows, list(join_keys), len(join_keys) > 1).drop(
                    *join_keys
                )
            ),
            normalizer,
        )

    def _with_key(
        self,
        source_df: DataFrame,
        join_keys: Mapping[str, str],
        fit: SchemaAligner,
        migration: Migration,
    ) -> tuple[DataFrame, KeyNormalizer, StoredKeys]:
        """Add the cleaned key, ``join_keys`` and a usable flag. Also return the key normalizer and the target's keys."""
        key = fit.spec.key
        first_rule = self.columns[fit.spec.key[0]]
        rows = self._map(source_df, key, fit, migration)
        first_field = (
            first_rule.field
            if isinstance(first_rule, Translate)
            else _MAPPED_PREFIX + key[0]
        )
        rows = uncleaned_df = rows.withColumn(
            _USABLE, has_content(first_field, self.needing_text)
        )

        normalizer = KeyNormalizer(key)
        string_columns = [
            name
            for name in key
            if isinstance(rows.schema[_MAPPED_PREFIX + name].dataType, StringType)
        ]
        if columns_to_clean := [name for name in string_columns if fit.may_alter(name)]:
            rows = _normalize_key(rows, columns_to_clean, fit, _MAPPED_PREFIX)
            cleaning_config = [
                (name, name in fit.spec.verbatim, fit.spec.lengths.get(name))
                for name in columns_to_clean
            ]
            normalize = partial(_normalize_key, names=columns_to_clean, fit=fit)
            normalizer = KeyNormalizer(
                key, normalize, f"{fit.spec.charset} {cleaning_config}", ORIGINAL_KEY
            )
        normalizer = replace(normalizer, needs_first=True)

        key_variants = (
            [uncleaned_df, rows] if key[0] in columns_to_clean else [uncleaned_df]
        )
        batch_keys_df = (
            union_by_name(df.select(_MAPPED_PREFIX + key[0]) for df in key_variants)
            if migration.in_batches
            else None
        )
        key_exprs = {
            join_key: fit.stored_key(name, rows.schema[_MAPPED_PREFIX + name])
            for join_key, name in join_keys.items()
        }
        return (
            rows.withColumns(key_exprs),
            normalizer,
            StoredKeys(migration.target, fit.spec.name, normalizer, batch_keys_df),
        )

    def _linked_once(
        self,
        rows: DataFrame,
        join_parents: Callable[[DataFrame], DataFrame],
        target_keys: StoredKeys,
        join_keys: Sequence[str],
        counter: RowCounter,
    ) -> DataFrame:
        """Return the missing rows from one parent join that also counts the rest, which carry only ``link_fields``.

        For a large source, only rows that may exist in the target are shuffled for the key comparison.
        """
        prefilter = target_keys.sieve_for(rows, join_keys[0])
        probe_df = prefilter.passing(rows, join_keys[0]) if prefilter else rows
        if not target_keys.is_indexed:
            # A large target needs this shuffle anyway. With a small one, it parallelizes a single-file source.
            probe_df = probe_df.repartition(
                get_shuffle_partitions(rows.sparkSession), *join_keys
            )
        flagged_df = target_keys.flag_missing(
            probe_df, join_keys, IS_MISSING, len(join_keys) > 1
        )
        if prefilter:
            flagged_df = union_by_name(
                [
                    flagged_df,
                    prefilter.stopped(rows, join_keys[0]).withColumn(
                        IS_MISSING, F.lit(True)
                    ),
                ]
            )
        rows = flagged_df.withColumn(
            IS_MISSING, F.col(IS_MISSING) & F.col(_USABLE)
        ).drop(_USABLE, *join_keys)
        payload_columns = (
            set(rows.columns) - {IS_MISSING, *self.link_fields}
            if self.link_fields
            else ()
        )
        rows = rows.withColumns(
            {
                name: F.when(F.col(IS_MISSING), F.col(name))
                for name in sorted(payload_columns)
            }
        )
        return _filter_missing_or_first(counter.watch(join_parents(rows)))


def _stage_and_count_source(
    missing_df: DataFrame, counter: RowCounter | None
) -> DataFrame:
    """Stage rows that are read more than once, counting the source in the same pass."""
    if counter:
        counter.start()
    return stage_as_table(missing_df, HIGH_COMPRESSION_CODEC)


def _filter_missing_or_first(flagged_df: DataFrame) -> DataFrame:
    """Keep missing rows and each partition's first row, since Spark would prune an empty stage and lose its count."""
    return (
        flagged_df.withColumn("_first", is_first_in_partition())
        .where(F.col(IS_MISSING) | F.col("_first"))
        .drop("_first")
    )


def _normalize_key(
    rows: DataFrame, names: Sequence[str], fit: SchemaAligner, prefix: str = ""
) -> DataFrame:
    """Clean and truncate the given key columns. If the key changes, record its original value in ``ORIGINAL_KEY``."""
    key_parts = F.array(*(F.col(prefix + name).cast("string") for name in names))
    cleaned_df = fit.clean(rows.withColumn(ORIGINAL_KEY, key_parts), names, prefix)
    original_hex = F.concat_ws(
        " ",
        *(
            F.coalesce(F.hex(F.col(ORIGINAL_KEY)[i]), F.lit("-"))
            for i in range(len(names))
        ),
    )
    return cleaned_df.withColumn(
        ORIGINAL_KEY, F.when(F.col(ORIGINAL_KEY) != key_parts, original_hex)
    )


def sql_source(query: str, *tables: str) -> SourceQuery:
    """Build a recipe source from SQL that references ``tables`` in braces and the range as ``:first`` and ``:last``."""

    def run_query(migration: Migration, span: ValueRange) -> DataFrame:
        source_dfs = {table: migration.source.read(table) for table in tables}
        return migration.spark.sql(
            query, args={"first": span.first, "last": span.last}, **source_dfs
        )

    return run_query
