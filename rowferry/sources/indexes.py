"""Persistent indexes that let a load avoid shuffling the target's keys or exploding its list columns.

An index is a bucketed Parquet table in the session catalog, so joining with it shuffles only the other side. It is
built on first use and then updated incrementally with appended rows. Each bucket's files are compacted periodically,
without scanning the source table or shuffling. An index records the table state it reflects and is rebuilt only if
the table has changed in some other way, for example through a writer that is unaware of the index or a load that
failed before updating it.
"""

import hashlib
import json
import uuid
from dataclasses import asdict
from threading import RLock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.files import Location
from rowferry.functions.text import Charset
from rowferry.operators.lookups import Lookup, TableLookup
from rowferry.session import HIGH_COMPRESSION_CODEC, get_shuffle_partitions
from rowferry.sources.stores import (
    EntryBuilder,
    Insertion,
    Store,
    StoreWrapper,
    filter_inserted,
)

# Each incremental update adds a file to every bucket, so the index is compacted after this many updates.
MAX_EXTENSIONS = 64

_LAYOUT = "_layout.json"
_LOOKUP = "lookup.json"
_EDITION = "edition-"
_STATE = "_state+"


class IndexedStore(StoreWrapper):
    """Maintains indexes in ``folder`` on the keys and list columns of another store's tables.

    Args:
        buckets: Number of buckets per index, which sets read parallelism. Defaults to the shuffle partition count.
        database: Catalog database in which the indexes are registered.
    """

    def __init__(
        self,
        base: Store,
        folder: str,
        buckets: int | None = None,
        database: str = "default",
    ) -> None:
        super().__init__(base)
        self._indexes = Location(base.spark, folder)
        self._buckets, self._database = buckets, database
        self._entries: dict[tuple[str, str], EntryBuilder] = {}
        self._locks: dict[str, RLock] = {}

    def indexed(self, table: str, name: str, entries: EntryBuilder) -> DataFrame:
        self._entries[table, name] = entries
        index = self._index(table, name)
        with self._locks.setdefault(table, RLock()):
            (stamp, version), state = index.state(), self._state(table)
            is_behind = stamp == state[0] and version < state[1]
            if (stamp, version) != state:
                if not (
                    is_behind
                    and index.extend(
                        entries(self.base.added_since(table, version)), state
                    )
                ):
                    index.build(
                        entries(self.base.read(table)),
                        state,
                        self._buckets or get_shuffle_partitions(self.spark),
                    )
            return index.read()

    def lookup(self, hop: TableLookup, charset: Charset | None = None) -> Lookup:
        """Return a lookup, backed by an index only for list columns.

        Scalar codes can be heavily skewed (one code may cover a third of all rows), and a bucket cannot be split.
        """
        if hop.separator is None:
            return self.base.lookup(hop, charset)
        name = json.dumps({"hop": asdict(hop), "charset": charset and charset.name})
        items_df = self.indexed(hop.table, name, _make_item_entry_builder(name))
        folder = self._index(hop.table, name).folder
        if not (folder / _LOOKUP).exists():
            with folder.pending_child() as staging_dir:
                (staging_dir / _LOOKUP).write_new(name)
                (staging_dir / _LOOKUP).move_to(folder / _LOOKUP)
        return Lookup.of(items_df, charset)

    def insert(self, insertion: Insertion) -> DataFrame | None:
        """Insert rows and update the table's indexes. The rows must be staged because they are read again.

        Indexes on versioned tables are updated lazily instead, since those tables support incremental reads.
        """
        table = insertion.table
        if insertion.trial or self.base.version(table) is not None:
            return self.base.insert(insertion)
        with self._locks.setdefault(table, RLock()):
            old_state = self._state(table)
            outcomes_df = self.base.insert(insertion)
            new_state = self._state(table)
            added_df = (
                insertion.rows if outcomes_df is None else filter_inserted(outcomes_df)
            ).select(*insertion.columns)
            for name, build_entries in self._known(table).items():
                if (index := self._index(table, name)).state() == old_state:
                    try:
                        index.extend(build_entries(added_df), new_state)
                    except AnalysisException:
                        # An indexed column is populated by the table itself, so the index must be rebuilt from it.
                        continue
            return outcomes_df

    def _known(self, table: str) -> dict[str, EntryBuilder]:
        """Return entry builders for the indexes this load uses and for the list indexes other loads will use."""
        folder = self._indexes / table
        lookup_files = [folder / index / _LOOKUP for index in folder.children("*")]
        builders = {
            name: _make_item_entry_builder(name)
            for name in [f.read_text() for f in lookup_files if f.exists()]
        }
        return builders | {
            name: builder
            for (owner, name), builder in list(self._entries.items())
            if owner == table
        }

    def _state(self, table: str) -> tuple[str, int]:
        return self.base.stamp(table), self.base.version(table) or 0

    def _index(self, table: str, name: str) -> "BucketedIndex":
        return BucketedIndex(
            self._indexes / table / hashlib.sha256(name.encode()).hexdigest()[:16],
            self._database,
        )


class BucketedIndex:
    """Index entries bucketed and sorted by their first column. May contain duplicates.

    Each build or compaction creates a new snapshot (edition) in ``folder``. An incremental update moves its files in
    before writing the state marker, so a snapshot's state is never ahead of its data. An instance is pinned to the
    snapshot that was latest when it was opened, or that it has since published, because a later snapshot from a
    slower process may contain less data.
    """

    def __init__(self, folder: Location, database: str) -> None:
        self.folder = folder
        self._spark = folder.spark
        self._database = database
        self._edition = self._last_edition()

    def state(self) -> tuple[str | None, int]:
        """Return the stamp and version of the source table that the index reflects."""
        markers = [
            name.split("+")[1:4] for name in self._edition.children(f"{_STATE}*")
        ]
        _, stamp, version = max(
            markers, key=lambda marker: int(marker[0]), default=(0, None, 0)
        )
        return stamp, int(version)

    def build(self, entries: DataFrame, state: tuple[str, int], buckets: int) -> None:
        self._publish(_repartition_into_buckets(entries, buckets), state, buckets)

    def extend(self, entries: DataFrame, state: tuple[str, int]) -> bool:
        """Append entries if their schema matches the index. Return whether they were appended."""
        snapshot = self._edition
        layout = json.loads((snapshot / _LAYOUT).read_text())
        if list(map(tuple, layout["columns"])) != entries.dtypes:
            return False
        with self.folder.pending_child() as staging_dir:
            self._write(
                _repartition_into_buckets(entries, layout["buckets"]),
                layout["buckets"],
                staging_dir,
            )
            for file in list(staging_dir.children("part-*")):
                (staging_dir / file).move_to(snapshot / file)
        _write_state_marker(snapshot, state)
        if snapshot.count_children(f"{_STATE}*") > MAX_EXTENSIONS:
            self._publish(self.distinct_entries(), state, layout["buckets"])
        return True

    def distinct_entries(self) -> DataFrame:
        """Return deduplicated entries, one partition per bucket. Unlike ``distinct``, ``groupBy`` supports maps."""
        entries = self.read()
        return (
            entries.groupBy(*entries.columns)
            .agg(F.count("*").alias("_copies"))
            .drop("_copies")
        )

    def read(self) -> DataFrame:
        snapshot = self._edition
        layout = json.loads((snapshot / _LAYOUT).read_text())
        name = f"{self._database}.{layout['name']}"
        bucket_col = layout["columns"][0][0]
        columns = ", ".join(
            f"`{column}` {data_type}" for column, data_type in layout["columns"]
        )
        path = snapshot.qualified()
        bucket_spec = f"CLUSTERED BY (`{bucket_col}`) SORTED BY (`{bucket_col}`) INTO {layout['buckets']} BUCKETS"
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {bucket_spec} LOCATION {path!r}"
        )
        self._spark.catalog.refreshTable(name)
        return self._spark.table(name)

    def _publish(
        self, entries: DataFrame, state: tuple[str, int], buckets: int
    ) -> None:
        """Publish a new snapshot. ``entries`` must already have one partition per bucket."""
        layout = {
            "name": f"rowferry_index_{uuid.uuid4().hex}",
            "columns": entries.dtypes,
            "buckets": buckets,
        }
        with self.folder.pending_child() as staging_dir:
            self._write(entries, buckets, staging_dir)
            (staging_dir / _LAYOUT).write_new(json.dumps(layout))
            _write_state_marker(staging_dir, state)
            while not staging_dir.move_to(snapshot := self._last_edition(ahead=1)):
                continue
        self._edition = snapshot

    def _write(self, entries: DataFrame, buckets: int, folder: Location) -> None:
        """Write bucketed files through a temporary catalog table, since Spark only buckets table writes."""
        name = f"{self._database}.rowferry_pending_{uuid.uuid4().hex}"
        bucket_col = entries.columns[0]
        writer = entries.write.option("compression", HIGH_COMPRESSION_CODEC)
        writer.bucketBy(buckets, bucket_col).sortBy(bucket_col).saveAsTable(
            name, "parquet", path=folder.qualified()
        )
        self._spark.sql(f"DROP TABLE {name}")

    def _last_edition(self, ahead: int = 0) -> Location:
        return (
            self.folder
            / f"{_EDITION}{self.folder.count_numbered(_EDITION, first=1) + ahead}"
        )


def _repartition_into_buckets(entries: DataFrame, buckets: int) -> DataFrame:
    return entries.repartition(buckets, entries.columns[0])


def _write_state_marker(snapshot: Location, state: tuple[str, int]) -> None:
    parts = [snapshot.count_children(f"{_STATE}*"), *state, uuid.uuid4().hex]
    (snapshot / (_STATE + "+".join(map(str, parts)))).write_new("")


def _make_item_entry_builder(name: str) -> EntryBuilder:
    definition = json.loads(name)
    lookup = TableLookup(**definition["hop"])
    charset = definition["charset"] and Charset[definition["charset"]]
    return (
        lambda df: lookup.items(df, charset)
        .groupBy("code", "spelling")
        .agg(F.min("value").alias("value"))
    )
