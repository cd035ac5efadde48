"""Find rows missing from a stored table, using its key index if available and its key columns otherwise."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from rowferry.functions.columns import Order, all_not_null
from rowferry.functions.keys import encode_key
from rowferry.operators.grouping import get_tiebreak_columns, first_per_key
from rowferry.operators.joins import target_keys, within_range_of
from rowferry.operators.salting import hot_values
from rowferry.operators.sieves import Sieve, exceeds_row_threshold, sieve_for
from rowferry.operators.uniqueness import UniqueKey, drop_stored_conflicts
from rowferry.sources.stores import Store

_CODE, _PROBE = "_code", "_probe"
# Column holding the string-encoded composite key on rows that are already partitioned by it.
_SHUFFLE_KEY = "_shuffled_by"


@dataclass(frozen=True)
class KeyNormalizer:
    """Defines how the key of stored rows is normalized for comparison.

    Attributes:
        derive: Transforms ``columns`` into the form in which they are compared.
        name: Distinguishes this normalization from others on the same columns.
        variant: See ``anti_join``.
        needs_first: Whether a row whose first key column is null is treated as having no key.
    """

    columns: Sequence[str]
    derive: Callable[[DataFrame], DataFrame] = lambda df: df
    name: str = ""
    variant: str | None = None
    needs_first: bool = False

    def __str__(self) -> str:
        return f"key {list(self.columns)} {self.name} {self.needs_first}"

    def shown(self, df: DataFrame) -> DataFrame:
        return self.derive(
            df.where(F.isnotnull(self.columns[0])) if self.needs_first else df
        )

    def entries(self, df: DataFrame) -> DataFrame:
        variants = [self.variant] if self.variant else []
        keys = self.shown(df).select(*self.columns, *variants)
        return keys.select(
            encode_key(keys.schema, self.columns).alias(_CODE), "*"
        ).dropDuplicates([_CODE, *variants])


class StoredKeys:
    """The keys of a table, optionally pruned on the first key column to the range of single-column ``range_df``."""

    def __init__(
        self,
        store: Store,
        table: str,
        form: KeyNormalizer,
        range_df: DataFrame | None = None,
    ) -> None:
        index_df = store.indexed(table, str(form), form.entries)
        df = store.read(table) if index_df is None else index_df
        if range_df is not None:
            df = within_range_of(df, form.columns[0], range_df)
        self.is_indexed = index_df is not None
        self.rows = df if self.is_indexed else form.shown(df)
        self._form = form

    def missing(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        nulls_match: bool = True,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Return the rows whose ``key_cols`` match no stored key.

        If keys can repeat, pass a DataFrame with a similar key distribution as ``like`` to detect hot keys.
        """
        if like is not None and self._is_bucketed_for(df, key_cols):
            return self._missing_despite_hot_keys(
                df, like, _code(df, key_cols, nulls_match)
            )
        probe_df, keys_df, condition = self._match(df, key_cols, nulls_match)
        return probe_df.join(keys_df, condition, "left_anti").drop(_PROBE, _SHUFFLE_KEY)

    def flag_missing(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        flag_col: str,
        nulls_match: bool = True,
    ) -> DataFrame:
        """Add a boolean ``flag_col`` that is true for rows with no stored key. The keys should not be skewed."""
        probe_df, keys_df, condition = self._match(df, key_cols, nulls_match)
        # Without the alias, an outer column reference could resolve to one of the table's unselected columns.
        is_stored = keys_df.alias("stored").where(condition.outer()).exists()
        return probe_df.withColumn(flag_col, ~is_stored).drop(_PROBE, _SHUFFLE_KEY)

    def candidates(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        inputs: Mapping[str, str],
        order: Order,
    ) -> DataFrame:
        """Return the first row per key, partitioned so that ``missing`` and ``flag_missing`` avoid another shuffle.

        Rows with a null key column are distinguished by that column's source field in ``inputs``. They are then no
        longer co-partitioned with their stored key, so if few stored keys contain nulls, those keys are broadcast
        and the matching rows are dropped here.
        """
        fallbacks = {
            f"_input:{column}": F.when(F.isnull(column), F.col(field))
            for column, field in inputs.items()
        }
        keyed_df, null_keys_df = df.withColumns(fallbacks), self.rows.where(
            ~all_not_null(self._form.columns)
        )
        all_strings = all(
            keyed_df.schema[name].dataType == StringType() for name in fallbacks
        )
        if (
            len(key_cols) == 1
            or not (all_strings and self._match_as_text(df, key_cols))
            or inputs
            and exceeds_row_threshold(null_keys_df)
        ):
            return first_per_key(df, [*key_cols, *fallbacks.values()], order)
        encoded_key = encode_key(keyed_df.schema, key_cols)
        if not inputs:
            return first_per_key(
                df.withColumn(_SHUFFLE_KEY, encoded_key), [_SHUFFLE_KEY], order
            )
        extended_key = encode_key(keyed_df.schema, [*key_cols, *fallbacks])
        keyed_df = keyed_df.withColumn(
            _SHUFFLE_KEY,
            F.when(F.isnull(F.coalesce(*fallbacks)), encoded_key).otherwise(
                extended_key
            ),
        )
        deduped_df = first_per_key(keyed_df.drop(*fallbacks), [_SHUFFLE_KEY], order)
        on = dict(zip(key_cols, self._form.columns))
        keys_df, condition = target_keys(
            deduped_df, null_keys_df, on, nulls_match=True, variant=self._form.variant
        )
        return deduped_df.join(F.broadcast(keys_df), condition, "left_anti")

    def sieve_for(self, df: DataFrame, key_col: str) -> Sieve | None:
        """Return a pre-filter on the first key column, ``key_col``, if worthwhile. It rejects only missing rows."""
        return sieve_for(df, key_col, self.rows, self._form.columns[0])

    def _match(
        self, df: DataFrame, key_cols: Sequence[str], nulls_match: bool
    ) -> tuple[DataFrame, DataFrame, Column]:
        if _SHUFFLE_KEY in df.columns:
            if self.is_indexed:
                return df, *self._by(df, {_SHUFFLE_KEY: _CODE}, nulls_match=False)
            encoded_df = self.rows.withColumn(
                _CODE, encode_key(self.rows.schema, self._form.columns)
            )
            keys_df, condition = target_keys(
                df, encoded_df, {_SHUFFLE_KEY: _CODE}, False, self._form.variant
            )
            return df, keys_df.distinct(), condition
        if self._is_bucketed_for(df, key_cols):
            probe_df = df.withColumn(_PROBE, _code(df, key_cols, nulls_match))
            return probe_df, *self._by(probe_df, {_PROBE: _CODE}, nulls_match=False)
        keys_df, condition = self._by(
            df, dict(zip(key_cols, self._form.columns)), nulls_match
        )
        return df, keys_df.distinct(), condition

    def _missing_despite_hot_keys(
        self, df: DataFrame, like: DataFrame, encoded_key: Column
    ) -> DataFrame:
        """Anti-join with hot keys looked up separately and their rows salted, since a bucket cannot be split."""
        hot_keys = list(hot_values(like.select(encoded_key.alias(_PROBE)), _PROBE))
        stored_keys = (
            self.rows.where(F.col(_CODE).isin(hot_keys))
            .select(_CODE)
            .distinct()
            .collect()
            if hot_keys
            else []
        )
        df = df.where(
            F.isnull(encoded_key) | ~encoded_key.isin([key for (key,) in stored_keys])
        )
        salt = F.hash(F.lit(0), *get_tiebreak_columns(df)).cast("string")
        probe_df = df.withColumn(
            _PROBE, F.coalesce(F.when(~encoded_key.isin(hot_keys), encoded_key), salt)
        )
        return probe_df.join(
            *self._by(probe_df, {_PROBE: _CODE}, nulls_match=False), "left_anti"
        ).drop(_PROBE)

    def _by(
        self, df: DataFrame, on: Mapping[str, str], nulls_match: bool
    ) -> tuple[DataFrame, Column]:
        return target_keys(df, self.rows, on, nulls_match, self._form.variant)

    def _is_bucketed_for(self, df: DataFrame, key_cols: Sequence[str]) -> bool:
        return self.is_indexed and self._match_as_text(df, key_cols)

    def _match_as_text(self, df: DataFrame, key_cols: Sequence[str]) -> bool:
        return all(
            _can_compare_as_text(
                df.schema[key_col].dataType, self.rows.schema[stored_col].dataType
            )
            for key_col, stored_col in zip(key_cols, self._form.columns)
        )


def drop_table_conflicts(
    store: Store, table: str, df: DataFrame, keys: Sequence[UniqueKey]
) -> DataFrame:
    """Drop rows that conflict with a row of the table on any of the unique keys. ``df`` must be staged."""
    new_df = df
    for key in keys:
        stored_keys = StoredKeys(
            store, table, KeyNormalizer(key.compared, key.comparable)
        )
        if stored_keys.is_indexed:
            new_df = stored_keys.missing(
                key.comparable(new_df),
                key.compared,
                key.nulls_match,
                like=key.comparable(df),
            )
            new_df = new_df.drop(*new_df.columns[len(df.columns) :])
        else:
            new_df = drop_stored_conflicts(new_df, stored_keys.rows, [key])
    return new_df


def _code(df: DataFrame, key_cols: Sequence[str], nulls_match: bool) -> Column:
    encoded_key = encode_key(df.schema, key_cols)
    return encoded_key if nulls_match else F.when(all_not_null(key_cols), encoded_key)


def _can_compare_as_text(left: DataType, right: DataType) -> bool:
    """Return whether comparing these types as strings is equivalent to comparing their values, in any session."""
    simple_types = (IntegralType, DateType, TimestampNTZType)
    both_simple = all(
        data_type == StringType() or isinstance(data_type, simple_types)
        for data_type in (left, right)
    )
    return both_simple or left == right and isinstance(left, DecimalType)
