"""Jobs that load portal accounts into a table with multiple constraints. Conflicts are resolved in id order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.hospital.dataset import Hospital, open_hospital
from rowferry.hospital.schema import ACCOUNT_COPY, ACCOUNTS, TABLES
from rowferry.operators.constraints import (
    VIOLATIONS_COLUMN,
    Check,
    ForeignKey,
    Required,
    tag_violations,
)
from rowferry.operators.frames import create_empty_df, union_by_name
from rowferry.operators.joins import flag_missing, anti_join
from rowferry.operators.numbering import get_high_water_marks
from rowferry.operators.uniqueness import UniqueKey, with_sequential_conflicts
from rowferry.plans.journal import Report, Status
from rowferry.session import Scratch, stage_as_table
from rowferry.sources.commits import write_once
from rowferry.sources.enforcing import EnforcingStore, TableRules
from rowferry.sources.stores import (
    FAILED,
    INSERTED,
    OUTCOME,
    SKIPPED,
    Insertion,
    ParquetStore,
    Store,
)

ACCOUNT_ID = "account_id"
ACCOUNT_UNIQUE_KEYS = {
    "clash_patient": UniqueKey(["t_patient_id"]),
    "clash_phone": UniqueKey(["phone_number"]),
}
LOGIN_UNIQUE = "login_unique"
VISIT_OF_PATIENT = "visit_of_patient"


def insert_on_two_unique_keys(
    spark: SparkSession,
    data_dir: str,
    keys: dict[str, UniqueKey] = ACCOUNT_UNIQUE_KEYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert accounts into a table with unique keys on patient and phone number, and return each row's outcome.

    A row rejected on one of the ``keys`` does not block other rows on another. Conflicts are reported by key name.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    target = _open_working_copy(hospital)
    accounts = hospital.source.read(ACCOUNTS.name)
    existing = target.read(ACCOUNT_COPY.name)
    flagged = with_sequential_conflicts(
        flag_missing(accounts, existing, ACCOUNT_ID),
        existing,
        ACCOUNT_ID,
        keys,
        sound=F.col("missing"),
    )

    conflict_labels = [F.when(F.isnotnull(name), name) for name in keys]
    outcome = F.coalesce(
        F.when(~F.col("missing"), "present"), *conflict_labels, F.lit("inserted")
    )
    outcome_columns = alias_columns(
        outcome=outcome, clashes_with=F.when(F.col("missing"), F.coalesce(*keys))
    )
    outcomes = stage_as_table(flagged.select(*accounts.columns, *outcome_columns))
    target.append(
        ACCOUNT_COPY.name,
        outcomes.where("outcome = 'inserted'").select(*accounts.columns),
    )
    return outcomes.select(ACCOUNT_ID, "outcome", "clashes_with")


def sync_constrained_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: Store | None = None,
) -> DataFrame:
    """Sync accounts, preserving their source ids, and report the first constraint violated by each rejected row.

    Constraints are evaluated in database order: required columns, checks, unique keys, then foreign keys. A row with
    a duplicate login is only skipped. Any other violation quarantines it, as does a rejection by ``target``, which
    defaults to the store from ``open_account_store``. A row that is not inserted does not reserve its login.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    target = target or open_account_store(hospital)
    table = ACCOUNT_COPY.name
    accounts = hospital.source.read(ACCOUNTS.name)
    with Scratch(spark) as scratch:
        outcomes = scratch.keep(
            _insert_by_priority(
                target, _with_violations(hospital, accounts, target.read(table))
            )
        )

    counts = dict.fromkeys([INSERTED, SKIPPED, FAILED], 0) | dict(
        outcomes.groupBy("outcome").count().collect()
    )
    if counts[FAILED]:
        failed = (
            outcomes.where(F.col("outcome") == FAILED)
            .drop("outcome")
            .withColumnRenamed("broken_rule", VIOLATIONS_COLUMN)
        )
        hospital.journal.set_aside(table, failed, accounts.columns)
    status = Status.PARTIAL if counts[FAILED] else Status.OK
    target_accounts = target.read(table)
    next_ids = {
        ACCOUNT_ID: get_high_water_marks(target_accounts, [ACCOUNT_ID])[ACCOUNT_ID] + 1
    }
    hospital.journal.record(
        Report(
            table,
            status,
            missing_rows=sum(counts.values()),
            next_ids=next_ids,
            **counts,
        )
    )

    logins = target_accounts.select(
        ACCOUNT_ID, F.col("login_name").alias("stored_login")
    )
    return outcomes.select(ACCOUNT_ID, "outcome", "broken_rule").join(
        logins, ACCOUNT_ID, "left"
    )


def open_account_store(hospital: Hospital) -> EnforcingStore:
    """Open the accounts working copy with an identity column whose sequence continues after the copied ids."""
    rules = {ACCOUNT_COPY.name: TableRules(identity=ACCOUNT_ID)}
    return EnforcingStore(
        _open_working_copy(hospital), rules, (hospital.output / "sequences").path
    )


def _with_violations(
    hospital: Hospital, accounts: DataFrame, existing: DataFrame
) -> DataFrame:
    """Stage the accounts missing from the target, tagged with their row-level constraint violations."""
    visits = hospital.source.read("t_visit").select("t_visit_id", "t_patient_id")
    constraints = [
        Required("login_name", name="login_required"),
        Check("valid_to", "valid_to >= valid_from", name="period_check"),
        ForeignKey("t_visit_id, t_patient_id", visits, name=VISIT_OF_PATIENT),
    ]
    return stage_as_table(
        tag_violations(
            anti_join(accounts, existing, ACCOUNT_ID), constraints, like=accounts
        )
    )


def _insert_by_priority(target: Store, candidates: DataFrame) -> DataFrame:
    """Insert the first valid row by id for each unused login. Return all rows with ``outcome`` and ``broken_rule``.

    If the target rejects any rows, login conflicts are resolved again, excluding those rows and any skipped rows
    that fail a dry-run insert. Rows already inserted keep their logins.
    """
    table = ACCOUNT_COPY.name
    columns = candidates.drop(VIOLATIONS_COLUMN).columns
    existing = stage_as_table(target.read(table).select(ACCOUNT_ID, "login_name"))
    # Per-row outcomes returned by the target, accumulated across attempts.
    known_results = create_empty_df(
        candidates.sparkSession, f"{ACCOUNT_ID} bigint, {OUTCOME} string, reason string"
    )

    def insert_pending(df: DataFrame, dry_run: bool = False) -> DataFrame:
        df = df.where(F.isnull(OUTCOME)).select(*columns)
        results = target.insert(
            Insertion(
                table, df, columns, key=[ACCOUNT_ID], order=[ACCOUNT_ID], trial=dry_run
            )
        )
        if results is None:
            return df.select(ACCOUNT_ID, F.lit(INSERTED).alias(OUTCOME))
        return results.select(
            ACCOUNT_ID, OUTCOME, F.col(VIOLATIONS_COLUMN).alias("reason")
        )

    while True:
        outcomes = stage_as_table(
            _with_outcome(candidates.join(known_results, ACCOUNT_ID, "left"), existing)
        )
        insert_results = insert_pending(outcomes.where(F.col("outcome") == INSERTED))
        is_rejected = F.col(OUTCOME) != INSERTED
        if insert_results.where(is_rejected).isEmpty():
            return outcomes.select(*columns, "outcome", "broken_rule")
        dry_run_results = insert_pending(
            outcomes.where(F.isnull(VIOLATIONS_COLUMN) & (F.col("outcome") == SKIPPED)),
            dry_run=True,
        )
        known_results = stage_as_table(
            union_by_name(
                [known_results, insert_results, dry_run_results.where(is_rejected)]
            )
        )


def _with_outcome(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    login_key = UniqueKey(["login_name"], caseless=["login_name"])
    target_outcome = F.coalesce(OUTCOME, F.lit(INSERTED))
    flagged = with_sequential_conflicts(
        candidates,
        existing,
        ACCOUNT_ID,
        {"holder": login_key},
        F.isnull(VIOLATIONS_COLUMN) & (target_outcome == INSERTED),
    )

    first_violation = F.substring_index(VIOLATIONS_COLUMN, ",", 1)
    violated_constraint = F.coalesce(
        F.nullif(first_violation, F.lit(VISIT_OF_PATIENT)),
        F.when(F.isnotnull("holder"), LOGIN_UNIQUE),
        first_violation,
    )
    outcome = (
        F.when(violated_constraint == LOGIN_UNIQUE, SKIPPED)
        .when(F.isnotnull(violated_constraint), FAILED)
        .otherwise(target_outcome)
    )
    return flagged.withColumns(
        {"outcome": outcome, "broken_rule": F.coalesce(violated_constraint, "reason")}
    )


def _open_working_copy(hospital: Hospital) -> ParquetStore:
    """Open the Parquet store holding a working copy of the target table, creating the copy on first use."""
    target = ParquetStore(hospital.spark, (hospital.output / "target").path, TABLES)
    write_once(
        hospital.source.read(ACCOUNT_COPY.name).write,
        target.location(ACCOUNT_COPY.name),
    )
    return target
