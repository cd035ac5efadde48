from rowferry.llm import tasks
from rowferry.llm.tasks import map_slices, get_worker_resource
from tests.support import to_multiset


def test_map_slices_limits_batch_size_for_large_rows(spark):
    df = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id), 50000) AS text"
    )

    batch_sizes_df = map_slices(
        df, lambda batch: {"size": [batch.get_total_buffer_size()]}, "size bigint"
    )

    assert max(to_multiset(batch_sizes_df)) < 6 * tasks.SLICE_BYTES


def test_worker_resource_is_cached_across_tasks_and_evicted_when_unused():
    def run_task(*arguments: tuple) -> list:
        return list(
            tasks._run_with_cleanup(
                lambda _: (
                    get_worker_resource(list, argument) for argument in arguments
                ),
                iter([]),
            )
        )

    (first,), (cached, other) = run_task((1,)), run_task(tuple([1]), (2,))
    run_task()

    assert first is cached and other == [2] and run_task((2,))[0] is not other
