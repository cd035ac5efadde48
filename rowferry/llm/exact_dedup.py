"""Exact text deduplication with a stateful streaming query, using only built-in Spark functions.

The query reads an append-only Parquet table. Its state is stored in RocksDB and never expires. For each digest, the
state holds the id and locator (file path and row index) of the first document seen. A later document with the same
digest is a candidate duplicate: both texts are fetched by locator and compared in full, so a hash collision can never
merge two different texts. Only the texts of candidates are shuffled.

Texts are equal if they are identical after lower-casing A-Z. Null is treated as empty, and texts are never truncated.
Every row is a separate document, including duplicate rows and rows with a null id. Files must not be modified after
they have been read.
Empty input produces an empty result, and extra columns of any name do not affect deduplication.
"""

import re
from dataclasses import KW_ONLY, dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowferry.files import Location
from rowferry.functions.columns import alias_columns
from rowferry.llm.corpus import text_or_empty
from rowferry.operators.frames import union_by_name
from rowferry.operators.salting import broadcast_or_salted_join, salted_join
from rowferry.session import (
    ROCKSDB_STATE_SETTINGS,
    Scratch,
    overridden,
    stage_as_table,
    new_scratch_folder,
)
from rowferry.sources.commits import CommitTable

_STATE_STORE_CONFIG = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    # Otherwise every state partition preallocates megabytes of local disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Above this many files, fetch texts with a full table scan to avoid collecting all the file paths on the driver.
_MOST_NAMED_FILES = 10_000


@dataclass(frozen=True)
class ExactDedup:
    """Incrementally deduplicate the Parquet file or directory ``table``. Reuse the same ``state_dir`` to resume.

    Attributes:
        state_dir: Shared directory for the streaming checkpoint and the deduplication results.
        batch_bytes: Maximum input bytes per micro-batch.
        digest_bytes: Number of SHA-256 bytes stored in the state. It affects the state size, never the result.
    """

    spark: SparkSession
    table: str
    state_dir: str
    _: KW_ONLY
    id_column: str = "doc_id"
    text_column: str = "text"
    batch_bytes: int = 256 * 2**30
    digest_bytes: int = 16

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the streaming query with a trigger such as ``processingTime="10 minutes"``."""
        # The streaming file source can read a single file only if its path is a glob pattern.
        file_glob = re.sub(r"([^/]+)/*$", r"{\1}", _escape_glob(self.table))
        source_path = (
            _escape_glob(self.table)
            if Location(self.spark, self.table).is_folder()
            else file_glob
        )
        docs = (
            self.spark.readStream.schema(self._schema)
            .option("maxBytesPerTrigger", self.batch_bytes)
            .parquet(source_path)
        )

        sha256 = F.sha2(_normalise_text(self.text_column), 256)
        hashed_docs = docs.select(
            *alias_columns(id=self.id_column, locator=_row_locator(docs), sha256=sha256)
        )
        # Both branches of the union below reuse this shuffle, so each text is hashed only once.
        hashed_docs = hashed_docs.repartition("locator")
        hashed_docs = hashed_docs.withColumn(
            "digest", F.unhex(F.left("sha256", F.lit(2 * self.digest_bytes)))
        )
        first_seen = F.min(F.struct("arrived", "locator", "id"))
        state = hashed_docs.withColumn("arrived", F.current_timestamp()).groupBy(
            "digest"
        )
        state = state.agg(*alias_columns(first=first_seen, seen=F.count("*")))

        writer = (
            union_by_name([hashed_docs, state.where("seen > 1")])
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
        )
        # With availableNow, unload the state stores on commit so they do not stay loaded during subsequent jobs.
        unload_config = (
            {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
            if trigger.get("availableNow")
            else {}
        )
        with overridden(self.spark, _STATE_STORE_CONFIG | unload_config):
            return (
                writer.option("checkpointLocation", f"{self.state_dir}/stream")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> "ExactDedup":
        """Process the files that have arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def verdicts(self) -> DataFrame:
        """Return each processed row's id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``locator``.

        Exactly one row is kept per distinct text: the one with the largest id, with ties going to the largest locator.
        """
        # The first row's locator identifies each group; differing_text separates hash collisions from true duplicates.
        results = self._findings.read().withColumn(
            "text_group", F.struct("first", "differing_text")
        )
        aggregates = alias_columns(
            keeper=F.max(F.struct("id", "locator")), size=F.count("*")
        )
        groups = results.groupBy("text_group").agg(*aggregates)
        joined = broadcast_or_salted_join(
            results,
            stage_as_table(groups.where("size > 1")),
            ["text_group"],
            "left",
            "locator",
        )
        canonical_row = F.coalesce("keeper", F.struct("id", "locator"))
        return joined.select(
            F.col("id").alias(self.id_column),
            *alias_columns(
                keep_id=canonical_row["id"],
                group_size=F.coalesce("size", F.lit(1)),
                kept=canonical_row["locator"] == F.col("locator"),
                text_sha256="sha256",
                locator="locator",
            ),
        )

    def survivors(self) -> DataFrame:
        """Return the table without the duplicates found so far, with all columns preserved."""
        docs = self._read(self.table)
        duplicate_locators = stage_as_table(
            self.verdicts().where("NOT kept").select("locator")
        )
        keyed_docs = docs.select(
            *alias_columns(row=F.struct("*"), locator=_row_locator(docs))
        )
        return broadcast_or_salted_join(
            keyed_docs, duplicate_locators, ["locator"], "left_anti", "locator"
        ).select("row.*")

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(_escape_glob(self.table)).schema

    @cached_property
    def _findings(self) -> CommitTable:
        id_type = (
            self._read(self.table)
            .select(self.id_column)
            .schema[0]
            .dataType.simpleString()
        )
        locator_type = "struct<file: string, row: bigint>"
        schema = f"id {id_type}, locator {locator_type}, sha256 string, first {locator_type}, differing_text string"
        return CommitTable(Location(self.spark, self.state_dir) / "findings", schema)

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently commit each row's duplicate match. A micro-batch holds new rows and their matching state entries."""
        with Scratch(self.spark):
            batch_df = stage_as_table(batch_df)
            state_entries = batch_df.where(F.isnotnull("first")).select(
                "digest", F.col("first.locator").alias("first")
            )
            new_rows = batch_df.where(F.isnull("first")).select(
                "id", "locator", "sha256", "digest"
            )
            rows = broadcast_or_salted_join(
                new_rows, state_entries, ["digest"], "left", "locator"
            )
            rows = stage_as_table(
                rows.select(
                    "id",
                    "locator",
                    "sha256",
                    F.coalesce("first", "locator").alias("first"),
                )
            )

            candidates = rows.where("first != locator").select("locator", "first")
            texts = stage_as_table(
                self._fetch(
                    candidates.select(
                        F.explode(F.array("locator", "first")).alias("locator")
                    )
                )
            )
            original_texts = texts.toDF("first", "original")
            text_pairs = salted_join(
                candidates, original_texts, ["first"], "left", "locator"
            ).join(texts, "locator")
            collisions = text_pairs.where("text IS DISTINCT FROM original")
            collisions = collisions.select(
                "locator", F.col("text").alias("differing_text")
            )
            self._findings.append(rows.join(collisions, "locator", "left"), batch_id)

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalised ``text`` at each ``locator``, reading only the referenced files unless there are too many."""
        files = [
            unquote(file)
            for (file,) in locators.select("locator.file")
            .distinct()
            .head(_MOST_NAMED_FILES + 1)
        ]
        paths = files if len(files) <= _MOST_NAMED_FILES else [self.table]
        docs = (
            self._read(*paths) if paths else self._read(self.table).where(F.lit(False))
        )
        texts = docs.select(
            *alias_columns(locator=_row_locator(docs), text=self.text_column)
        )
        matched_texts = broadcast_or_salted_join(
            texts, locators.distinct(), ["locator"], "left_semi", "locator"
        )
        return matched_texts.withColumn("text", _normalise_text("text"))

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(*map(_escape_glob, paths))


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep the full row with the largest id for each text. Input that is not a plain Parquet scan is written out first."""
    spark = docs.sparkSession
    scratch_dir = new_scratch_folder(docs.sparkSession)
    if (table_path := _find_parquet_source(docs)) is None:
        docs.write.parquet(table_path := f"{scratch_dir}/documents")
    return (
        ExactDedup(
            spark, table_path, scratch_dir, id_column=id_column, text_column=text_column
        )
        .catch_up()
        .survivors()
    )


def _find_parquet_source(docs: DataFrame) -> str | None:
    """Return the source directory if ``docs`` is a full, untransformed scan of one Parquet directory, otherwise None."""
    files = [unquote(file) for file in docs.inputFiles()]
    directories = {file.rpartition("/")[0] for file in files}
    if len(directories) != 1 or not all(
        re.search(r"/part-[^/]*\.parquet$", file) for file in files
    ):
        return None
    (directory,) = directories
    reader = docs.sparkSession.read.schema(docs.schema)
    path_variants = dict.fromkeys(
        [
            directory,
            re.sub("^file:/+", "file:/", directory),
            re.sub("^file:/+", "/", directory),
        ]
    )
    return (
        directory
        if any(
            reader.parquet(_escape_glob(path)).sameSemantics(docs)
            for path in path_variants
        )
        else None
    )


def _normalise_text(text_column: str) -> Column:
    text = text_or_empty(text_column)
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _row_locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return F.struct(
        *alias_columns(file=metadata["file_path"], row=metadata["row_index"])
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
