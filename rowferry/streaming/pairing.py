"""Join child and parent streams whose rows may arrive in either order and with unbounded delay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rowferry.files import Location
from rowferry.functions.columns import all_not_null
from rowferry.operators.frames import union_by_name, union_with_label
from rowferry.operators.joins import attach, anti_join, within_range_of
from rowferry.operators.sieves import sieve_for, prefilter_by_keys
from rowferry.session import stage, stage_as_table
from rowferry.sources.commits import FAN_IN, CommitTable
from rowferry.streaming.batches import for_each_batch
from rowferry.streaming.history import BatchHistory


class IncrementalJoin:
    """Inner-joins children to parents on ``join_keys`` and writes ``columns`` as soon as both rows have arrived.

    Without a watermark, Spark's stream-stream join would keep both sides in executor state indefinitely, with all
    children of a parent in one partition. This class uses batch joins instead, which can split skewed keys. It stores
    all parents, which must be unique, and only the children that arrived before their parent. Both are sorted by key,
    and each batch reads only its own key range. Even with a long history, a batch shuffles little more than the
    matching rows. Both histories are compacted every ``fan_in`` batches, which evicts pending children whose parent
    has since arrived.
    """

    def __init__(
        self,
        children: DataFrame,
        parents: DataFrame,
        join_keys: Sequence[str],
        columns: Sequence[Column],
        folder: Location,
        fan_in: int = FAN_IN,
    ) -> None:
        streams = {"child": children, "parent": parents}
        struct_dfs = {
            side: df.where(all_not_null(join_keys)).select(F.struct("*").alias(side))
            for side, df in streams.items()
        }
        self.arrivals = union_with_label("side", struct_dfs)
        self.on = join_keys
        self.columns = columns
        self.checkpoint = (folder / "checkpoint").path
        self.parents = BatchHistory(folder / "parents", parents.schema, fan_in)
        self.early = BatchHistory(folder / "early", children.schema, fan_in)
        self.pairs = CommitTable(
            folder / "pairs", self._paired(children, parents).schema
        )

    def writer(self) -> DataStreamWriter:
        return for_each_batch(self.arrivals, self._pair_batch, self.checkpoint)

    def read(self) -> DataFrame:
        return self.pairs.read()

    def _pair_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, sort_key = stage(batch_df), self.on[0]
        self.parents.compact(batch_id, sort_key)
        self.early.compact(
            batch_id,
            sort_key,
            keep=lambda pending_df: self._unpaired(pending_df, before=batch_id),
        )

        children, parents = (
            batch_df.where(F.col("side") == side).select(f"{side}.*")
            for side in ("child", "parent")
        )
        self.parents.append(parents.sortWithinPartitions(sort_key), batch_id)
        candidate_parents = self._met_by(
            children, self.parents.read(before=batch_id + 1)
        )
        self.early.append(
            anti_join(children, candidate_parents, self.on).sortWithinPartitions(
                sort_key
            ),
            batch_id,
        )

        pending_children = self._met_by(parents, self.early.read(before=batch_id))
        late_parents = (
            prefilter_by_keys(parents, pending_children, sort_key)
            if batch_id
            else parents
        )
        self.pairs.append(
            union_by_name(
                [
                    self._paired(children, candidate_parents),
                    self._paired(pending_children, late_parents),
                ]
            ),
            batch_id,
        )

    def _met_by(self, incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Return stored rows that may match ``incoming_df``. Range pruning alone is ineffective for unordered keys."""
        sort_key = self.on[0]
        in_range_df = within_range_of(
            history_df, sort_key, incoming_df.select(sort_key)
        )
        key_filter = sieve_for(in_range_df, sort_key, incoming_df, sort_key)
        return (
            stage_as_table(key_filter.passing(in_range_df, sort_key))
            if key_filter
            else in_range_df
        )

    def _unpaired(self, children: DataFrame, before: int) -> DataFrame:
        candidate_parents = within_range_of(
            self.parents.read(before), self.on[0], children.select(self.on[0])
        )
        return anti_join(children, candidate_parents, self.on)

    def _paired(self, children: DataFrame, parents: DataFrame) -> DataFrame:
        return attach(children, parents, self.on, "inner").select(*self.columns)
