"""Test that every deterministic job returns exactly the same result as its DuckDB reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from rowferry.catalogue import discover_jobs, get_job_sql
from tests.support import assert_same_table, get_physical_plan, run_sql

JOBS_WITH_SQL = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}
CASES = [
    (data, name)
    for data in ("sample_data", "rough_data", "empty_data")
    for name in JOBS_WITH_SQL
]

# Jobs that have no single correct result or cannot be expressed in SQL. Each has dedicated tests.
TESTED_ELSEWHERE = {
    "approx_hot_keys",
    "approx_key_overlap",
    "approx_missing_rows",
    "approx_text_lengths",
    "concurrent_loads",
    "duplicate_patient_clusters",
    "extract_source_period",
    "family_load_order",
    "generate_guid",
    "impute_lab_flags",
    "insert_on_two_unique_keys",
    "migrate_all_tables",
    "reconcile_by_checksum",
    "similar_patient_pairs",
    "snapshot_source",
    "stream_assign_ids",
    "stream_sync_table",
    "suggest_income_groups",
    "sync_constrained_table",
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module")
def outcomes(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected cases to a thread pool up front, since each is too small to saturate Spark on its own."""

    def run_job(name: str, data_dir: str):
        result_df = JOBS_WITH_SQL[name](spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["data"], case["name"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_job_matches_reference_sql(outcomes, request, data, name):
    plan, actual = outcomes[data, name].result()

    assert_same_table(
        actual, run_sql(request.getfixturevalue(data), get_job_sql(JOBS_WITH_SQL[name]))
    )
    assert actual.num_rows > 0 or data == "empty_data"
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
