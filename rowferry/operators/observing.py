"""Row counts collected as observed metrics during an existing action, avoiding a separate job."""

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.operators.numbering import ROW_BITS
from rowferry.session import HIGH_COMPRESSION_CODEC, stage_as_table

# Spark reports observations through a queue that drops events when full, so waiting for them needs a timeout.
_OBSERVATION_TIMEOUT_SECONDS = 10


def stage_with_counts(
    df: DataFrame, conditions: Mapping[str, Column], kept: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Stage the rows that match the ``kept`` filter and count how many of them meet each of the ``conditions``.

    The counts come from the write tasks, each of which reports only once even if it is retried.
    """
    counts = alias_columns(
        **{name: F.count_if(kept & condition) for name, condition in conditions.items()}
    )
    observation = Observation()
    staged_df = stage_as_table(
        df.observe(observation, *counts).where(kept), HIGH_COMPRESSION_CODEC
    )
    return (
        staged_df,
        _await_metrics(observation) or staged_df.agg(*counts).first().asDict(),
    )


def is_first_in_partition() -> Column:
    """Return a condition that is true for the first row of each partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1) == 0


class RowCounter:
    """Counts the rows at an intermediate point of a query plan, during the action that runs that plan.

    The observed count can be wrong: a task recomputed after losing its output counts twice, and adaptive execution
    drops the metrics of stages upstream of an empty one. Both cases are detected and fall back to a regular count.
    """

    def __init__(self) -> None:
        self._observation: Observation | None = None
        self._has_started = False

    def watch(self, df: DataFrame) -> DataFrame:
        self._observation = Observation()
        marked_df = df.withColumn(
            "_opened", F.when(is_first_in_partition(), F.spark_partition_id())
        )
        metrics = alias_columns(rows=F.count("*"), partitions=F.collect_list("_opened"))
        return marked_df.observe(self._observation, *metrics).drop("_opened")

    def start(self) -> None:
        """Call just before each action that reads all rows. Metrics from before the first call may be partial."""
        if (
            not self._has_started
            and self._observation
            and _is_completed(self._observation)
        ):
            self._observation = None
        self._has_started = True

    def result(self, recount: Callable[[], int]) -> int:
        metrics = _await_metrics(self._observation) if self._observation else None
        is_exact = (
            metrics
            and metrics["rows"]
            and len(set(metrics["partitions"])) == len(metrics["partitions"])
        )
        return metrics["rows"] if is_exact else recount()


def _await_metrics(observation: Observation) -> dict | None:
    """Wait for the metrics of a completed action. Return ``None`` if Spark dropped them."""
    deadline = time.monotonic() + _OBSERVATION_TIMEOUT_SECONDS
    while not _is_completed(observation):
        if time.monotonic() > deadline:
            return None
        time.sleep(0.002)
    return observation.get if observation._jo.getRow().length() else None


def _is_completed(observation: Observation) -> bool:
    return observation._jo.future().isCompleted()
