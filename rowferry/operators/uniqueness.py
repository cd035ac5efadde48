"""Insert-if-absent semantics: determine which rows can be inserted into a table with unique keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.columns import ColumnOrName, Order, alias_columns, all_not_null
from rowferry.functions.keys import encode_key
from rowferry.functions.text import ascii_lower
from rowferry.operators.frames import union_by_name
from rowferry.operators.graphs import contract_to_stars
from rowferry.operators.grouping import first_per_key, top_n_per_group
from rowferry.operators.joins import attach, flag_missing, anti_join
from rowferry.operators.numbering import add_row_numbers, with_group_aggregate
from rowferry.session import stage_as_table

# Conflict chains left after _PARALLEL_PASSES passes are resolved sequentially, _ROWS_PER_CHAIN rows per chain per pass.
_PARALLEL_PASSES, _ROWS_PER_CHAIN = 6, 1000


@dataclass(frozen=True)
class UniqueKey:
    """A unique constraint. As in SQL, a key containing a null never conflicts, unless ``nulls_match`` is set.

    Columns listed in ``caseless`` are compared case-insensitively (ASCII letters only).
    """

    columns: Sequence[str]
    nulls_match: bool = False
    caseless: Sequence[str] = ()

    @property
    def compared(self) -> list[str]:
        """The column names to compare on in a DataFrame returned by ``comparable``."""
        return [
            f"_lower:{name}" if name in self.caseless else name for name in self.columns
        ]

    def comparable(self, df: DataFrame) -> DataFrame:
        name_pairs = zip(self.compared, self.columns)
        return df.withColumns(
            {
                lower_name: ascii_lower(name)
                for lower_name, name in name_pairs
                if lower_name != name
            }
        )

    def applies(self) -> Column:
        return F.lit(True) if self.nulls_match else all_not_null(self.columns)


def drop_stored_conflicts(
    df: DataFrame, target_df: DataFrame, keys: Sequence[UniqueKey]
) -> DataFrame:
    """Drop rows that conflict with a row of ``target_df`` on any of the keys."""
    for key in keys:
        unmatched_df = anti_join(
            key.comparable(df),
            key.comparable(target_df.where(key.applies())),
            key.compared,
        )
        df = unmatched_df.drop(*unmatched_df.columns[len(df.columns) :])
    return df


def with_conflicting_id(
    df: DataFrame,
    existing_df: DataFrame,
    key: UniqueKey,
    id_col: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the minimum ``id_col`` of the ``existing_df`` rows that have the same key."""
    min_ids_df = (
        key.comparable(existing_df)
        .groupBy(*key.compared)
        .agg(F.min(id_col).alias(output_col))
    )
    return attach(key.comparable(df), min_ids_df, key.compared).drop(
        *set(key.compared) - set(key.columns)
    )


def deduplicate_in_order(
    df: DataFrame, keys: Sequence[UniqueKey], order: Order
) -> DataFrame:
    """Return the rows that would be accepted if they were inserted one at a time in ``order``."""
    if not keys:
        return df
    if len(keys) > 1:
        return _deduplicate_on_multiple_keys(df, keys, order)
    (key,) = keys
    deduped_df = first_per_key(
        key.comparable(df.where(key.applies())), key.compared, order
    )
    return deduped_df.drop(*deduped_df.columns[len(df.columns) :]).union(
        df.where(~key.applies())
    )


def with_sequential_conflicts(
    df: DataFrame,
    target_df: DataFrame,
    id_col: str,
    keys: Mapping[str, UniqueKey],
    sound: Column,
) -> DataFrame:
    """Add a column named after each key with the lowest ID that the row conflicts with at insert time.

    Simulates inserting rows in order of ``id_col``, which must be unique. A row is inserted, and can then conflict
    with later rows, if it satisfies the ``sound`` condition and has no conflict on any key.
    """
    candidates_df = drop_stored_conflicts(
        df.where(sound), target_df, list(keys.values())
    )
    inserted_df = stage_as_table(
        deduplicate_in_order(candidates_df, list(keys.values()), [id_col])
    )
    for name, key in keys.items():
        df = with_conflicting_id(
            with_conflicting_id(df, target_df, key, id_col, name),
            inserted_df,
            key,
            id_col,
            "_new_holder",
        )
        earlier_id = F.when(F.col("_new_holder") < F.col(id_col), F.col("_new_holder"))
        df = df.withColumn(name, F.coalesce(name, earlier_id)).drop("_new_holder")
    return df


def with_insert_outcomes(
    incoming_df: DataFrame,
    target_df: DataFrame,
    id_col: str,
    unique_keys: Sequence[Sequence[str]],
    required_cols: Sequence[str],
) -> DataFrame:
    """Add the outcome of inserting each incoming row in order of ``id_col``, which must be unique.

    ``outcome`` is 'present', 'failed' (a required value is null), 'clash_target', 'clash_batch' or 'inserted'.
    For the two conflict outcomes, ``clashes_with`` is the lowest ID that conflicts on any of the ``unique_keys``.
    """
    df = _with_conflicting_id_on_any_key(
        flag_missing(incoming_df, target_df, id_col, "_new"),
        target_df,
        unique_keys,
        id_col,
        "_stored",
    )
    reject_reason = (
        F.when(~F.col("_new"), "present")
        .when(~all_not_null([id_col, *required_cols]), "failed")
        .when(F.isnotnull("_stored"), "clash_target")
    )
    inserted_df = deduplicate_in_order(
        df.where(F.isnull(reject_reason)),
        [UniqueKey(key) for key in unique_keys],
        [id_col],
    )
    df = _with_conflicting_id_on_any_key(
        df, inserted_df, unique_keys, id_col, "_earlier"
    )
    outcome = F.coalesce(
        reject_reason,
        F.when(F.col("_earlier") < F.col(id_col), "clash_batch"),
        F.lit("inserted"),
    )
    conflicting_id = F.when(outcome == "clash_target", F.col("_stored")).when(
        outcome == "clash_batch", F.col("_earlier")
    )
    return df.select(
        *incoming_df.columns,
        outcome.alias("outcome"),
        conflicting_id.alias("clashes_with"),
    )


def _with_conflicting_id_on_any_key(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[Sequence[str]],
    id_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the minimum ``id_col`` of the ``existing_df`` rows that match on any of the keys."""
    df = df.withColumn(
        output_col, F.lit(None).cast(existing_df.schema[id_col].dataType)
    )
    for key in keys:
        df = with_conflicting_id(df, existing_df, UniqueKey(key), id_col, "_holder")
        df = df.withColumn(output_col, F.least(output_col, "_holder")).drop("_holder")
    return df


def _deduplicate_on_multiple_keys(
    df: DataFrame, keys: Sequence[UniqueKey], order: Order
) -> DataFrame:
    """Deduplicate on all keys together, because a row rejected on one key must not block other rows on another.

    Each pass accepts the rows that rank first on all their keys and drops the rows that conflict with them. That only
    resolves two rows per chain of overlapping conflicts, so the few long chains fall back to sequential resolution.
    """
    df = add_row_numbers(df, order, "_turn")
    normalized_df = reduce(lambda acc, key: key.comparable(acc), keys, df)
    encoded_keys = [
        F.when(
            key.applies(),
            F.concat(
                F.lit(f"{index}:"), encode_key(normalized_df.schema, key.compared)
            ),
        )
        for index, key in enumerate(keys)
    ]
    row_keys_df = normalized_df.select(
        "_turn", F.explode(F.array(*encoded_keys)).alias("claim")
    ).where(F.isnotnull("claim"))
    rejected_dfs, chains_df = [], None
    while True:
        row_keys_df = with_group_aggregate(
            row_keys_df, ["claim"], F.min("_turn"), "first"
        )
        if len(rejected_dfs) == _PARALLEL_PASSES:
            edges_df = row_keys_df.where("_turn > first").select(
                *alias_columns(high="_turn", low="first")
            )
            chains_df = contract_to_stars(stage_as_table(edges_df.distinct())).toDF(
                "_turn", "chain"
            )
        if chains_df is None:
            row_keys_df = with_group_aggregate(
                row_keys_df, ["_turn"], F.every(F.expr("first = _turn")), "wins"
            )
        else:
            row_keys_df = row_keys_df.join(
                _resolve_conflict_chains(row_keys_df, chains_df), "_turn", "left"
            ).fillna({"wins": False})
        row_keys_df = with_group_aggregate(
            stage_as_table(row_keys_df), ["claim"], F.some("wins"), "taken"
        )
        row_keys_df = stage_as_table(
            with_group_aggregate(
                row_keys_df.where("NOT wins"), ["_turn"], F.some("taken"), "blocked"
            )
        )
        rejected_dfs.append(row_keys_df.where("blocked").select("_turn"))
        row_keys_df = row_keys_df.where("NOT blocked").select("_turn", "claim")
        if row_keys_df.isEmpty():
            return df.join(union_by_name(rejected_dfs), "_turn", "left_anti").drop(
                "_turn"
            )


def _resolve_conflict_chains(row_keys_df: DataFrame, chains_df: DataFrame) -> DataFrame:
    """Return the row numbers that are accepted when the earliest rows of each chain are inserted one at a time."""

    def try_insert(acc: Column, row: Column) -> Column:
        updated_fields = alias_columns(
            held=F.concat(acc["held"], row["wants"]),
            won=F.array_append(acc["won"], row["_turn"]),
        )
        return F.when(F.arrays_overlap(acc["held"], row["wants"]), acc).otherwise(
            F.struct(*updated_fields)
        )

    pending_df = (
        row_keys_df.groupBy("_turn")
        .agg(F.collect_list("claim").alias("wants"))
        .join(chains_df, "_turn", "left")
    )
    pending_df = pending_df.withColumn("chain", F.coalesce("chain", "_turn"))
    earliest_df = top_n_per_group(
        pending_df, ["chain"], ["_turn"], _ROWS_PER_CHAIN, "_place"
    )
    queues_df = earliest_df.groupBy("chain").agg(
        F.sort_array(F.collect_list(F.struct("_turn", "wants"))).alias("queue")
    )
    initial_acc = F.struct(
        *alias_columns(
            held=F.array().cast("array<string>"), won=F.array().cast("array<bigint>")
        )
    )
    return queues_df.select(
        *alias_columns(
            _turn=F.explode(F.aggregate("queue", initial_acc, try_insert)["won"]),
            wins=F.lit(True),
        )
    )
