"""Audit trail for loads: a report for each load, plus its quarantined rows."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from rowferry.files import Location
from rowferry.operators.constraints import VIOLATIONS_COLUMN
from rowferry.operators.frames import create_literal_df
from rowferry.operators.joins import anti_join
from rowferry.session import stage
from rowferry.sources.commits import CommitTable
from rowferry.sources.sequences import IdRangeAllocator

log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    table_name string, status string, source_rows bigint, target_rows bigint, missing_rows bigint,
    loadable bigint, inserted bigint, skipped bigint, failed bigint, unmatched_codes map<string, bigint>,
    cut_values map<string, bigint>, next_ids map<string, decimal(38,0)>, warnings array<string>,
    error string, seconds double, finished_at timestamp
"""


class Status(StrEnum):
    OK = "ok"
    DRY_RUN = "dry-run"
    PARTIAL = "partial"
    CANCELLED = "cancelled"
    ERROR = "error"


@dataclass(frozen=True)
class Report:
    """The result of loading one table. Each missing row is counted as loadable, skipped or failed.

    Attributes:
        source_rows: Source rows in the date range, before blank and duplicate rows are dropped.
        target_rows: Target rows in the date range before the load; ``None`` if the table has no date column.
        missing_rows: Rows whose key was not in the target, regardless of date.
        loadable: Missing rows that pass every check. A completed load inserts all of them.
        skipped: Rows that conflicted on a unique key, or that a concurrent load inserted first.
        failed: Rows quarantined because they violated a constraint or were rejected by the target.
        unmatched_codes: Number of distinct input values with no match, per lookup.
        cut_values: Number of truncated values per column.
        next_ids: Next available value for each sequential ID column.
        target_version: Table version after the load, if the table is versioned and there was no concurrent write.
    """

    table_name: str
    status: Status
    source_rows: int | None = None
    target_rows: int | None = None
    missing_rows: int | None = None
    loadable: int | None = None
    inserted: int | None = None
    skipped: int | None = None
    failed: int | None = None
    unmatched_codes: Mapping[str, int] = field(default_factory=dict)
    cut_values: Mapping[str, int] = field(default_factory=dict)
    next_ids: Mapping[str, int] = field(default_factory=dict)
    target_version: int | None = None
    warnings: Sequence[str] = ()
    error: str | None = None
    seconds: float | None = None
    finished_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def reports_to_dataframe(spark: SparkSession, reports: Sequence[Report]) -> DataFrame:
    return create_literal_df(
        spark, [asdict(report) for report in reports], REPORT_SCHEMA
    )


class Journal:
    """Stores reports, quarantined rows, ID reservations and saved results in a folder separate from the target."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = Location(spark, folder)

    def record(self, report: Report) -> None:
        for warning in report.warnings:
            log.warning("%s: %s", report.table_name, warning)
        if report.error:
            log.error("%s: %s", report.table_name, report.error)
        self.note("reports", asdict(report))

    def note(self, topic: str, metrics: Mapping[str, object]) -> None:
        """Log ``metrics`` and write them to a JSON file in the ``topic`` subfolder."""
        payload = json.dumps(metrics, default=str, ensure_ascii=False)
        log.info("%s: %s", topic, payload)
        (self.folder / topic / f"{uuid.uuid4()}.json").write_new(payload + "\n")

    def history(self) -> DataFrame:
        """Return all reports recorded so far."""
        spark = self.folder.spark
        reports_dir = self.folder / "reports"
        return (
            spark.read.json(reports_dir.path, REPORT_SCHEMA)
            if reports_dir.exists()
            else reports_to_dataframe(spark, [])
        )

    def id_ranges(self, table: str) -> IdRangeAllocator:
        """Return the allocator that tracks the sequential ID ranges reserved for ``table``."""
        return IdRangeAllocator(self.folder / "ids" / table)

    def quarantine(self, table: str) -> CommitTable:
        """Return the quarantine table for ``table``, which holds the full rejected rows and their ``violations``."""
        return CommitTable(self.folder / "quarantine" / table)

    def set_aside(
        self,
        table: str,
        df: DataFrame,
        dedup_cols: Sequence[str],
        idempotency_key: str | None = None,
    ) -> None:
        """Quarantine rows, skipping any that match an already quarantined row on ``dedup_cols`` and violations.

        With an ``idempotency_key``, all rows are appended, but only on the first attempt with that key.
        """
        quarantine = self.quarantine(table)
        if idempotency_key is None and quarantine.exists():
            existing_df = quarantine.read()
            df = stage(
                anti_join(
                    df,
                    existing_df,
                    [
                        name
                        for name in (*dedup_cols, VIOLATIONS_COLUMN)
                        if name in existing_df.columns
                    ],
                )
            )
            if df.isEmpty():
                return
        quarantine.append(df, idempotency_key)

    def save(self, name: str, df: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as Parquet to ``<name>/<timestamp>``, keeping earlier snapshots, and read it back."""
        snapshot_dir = (
            self.folder / name / datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")
        )
        df.write.partitionBy(*split_by).parquet(snapshot_dir.path)
        return (
            self.folder.spark.read.schema(df.schema)
            .parquet(snapshot_dir.path)
            .select(*df.columns)
        )
