from collections import defaultdict

from rowferry.catalogue import get_job_sql
from rowferry.llm import jobs
from rowferry.llm.exact_dedup import ExactDedup, drop_exact_duplicates
from tests.llm.support import TEXT_SCHEMA, generate_text, with_conflicting_columns
from tests.support import (
    add_parquet_file,
    assert_same_table,
    to_multiset,
    get_physical_plan,
    run_sql,
)


def expected_verdicts(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    ]


def test_job_matches_reference_sql_without_python_udfs(spark, sample_data):
    result_df = jobs.exact_duplicate_groups(spark, sample_data)

    assert_same_table(
        result_df.toArrow(),
        run_sql(sample_data, get_job_sql(jobs.exact_duplicate_groups)),
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_state_survives_restart_and_hash_collisions_do_not_merge_texts(spark, tmp_path):
    table_path = tmp_path / "odd [name]"
    long_text = generate_text(1, 50_000)
    first_batch = [(n, f"text {n % 300}") for n in range(500, 900)] + [
        (1, None),
        (2, "Ä"),
        (3, long_text + "a"),
    ]
    second_batch = [(n, f"TEXT {n % 400}") for n in range(100, 500)] + [
        (4, ""),
        (5, "ä"),
        (6, long_text + "b"),
        (7, long_text + "A"),
    ]
    dedup = ExactDedup(spark, str(table_path), str(tmp_path / "state"), digest_bytes=1)

    add_parquet_file(table_path, TEXT_SCHEMA, first_batch)
    dedup.catch_up()
    add_parquet_file(table_path, TEXT_SCHEMA, second_batch)
    query = dedup.start(availableNow=True)
    query.awaitTermination()

    assert to_multiset(dedup.verdicts().drop("text_sha256", "locator")) == to_multiset(
        expected_verdicts(first_batch + second_batch)
    )
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsTotal <= 256
        and "rocksdbSstFileSize" in state_operator.customMetrics
    )


def test_compares_full_text_when_hash_matches_exceed_file_list_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rowferry.llm.exact_dedup._MOST_NAMED_FILES", 1)
    rows = [(n, f"text {n % 301}") for n in range(600)]
    for file_index in range(3):
        add_parquet_file(tmp_path / "docs", TEXT_SCHEMA, rows[file_index::3])

    dedup = ExactDedup(
        spark, str(tmp_path / "docs"), str(tmp_path / "state"), digest_bytes=1
    ).catch_up()

    assert to_multiset(dedup.verdicts().drop("text_sha256", "locator")) == to_multiset(
        expected_verdicts(rows)
    )


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path):
    rows = [(1, "a"), (2, "A"), (3, "b")]
    add_parquet_file(tmp_path / "docs", TEXT_SCHEMA, rows)
    dedup = ExactDedup(
        spark, str(tmp_path / "docs"), str(tmp_path / "state")
    ).catch_up()

    for commit_file in (tmp_path / "state" / "stream" / "commits").iterdir():
        commit_file.unlink()

    assert to_multiset(
        dedup.catch_up().verdicts().drop("text_sha256", "locator")
    ) == to_multiset(expected_verdicts(rows))


def test_keeps_one_full_row_per_text_for_edge_case_rows(frame):
    rows = [
        (1, None),
        (2, ""),
        (3, "twin"),
        (3, "twin"),
        (None, "TWIN"),
        (None, "alone"),
        (4, "a  b"),
        (5, "a b"),
    ]
    docs_df = with_conflicting_columns(frame(TEXT_SCHEMA, rows))

    assert to_multiset(drop_exact_duplicates(docs_df)) == to_multiset(
        docs_df.where("doc_id > 1 OR text = 'alone'").distinct()
    )


def test_streams_table_in_place_unless_filtered(spark, frame, tmp_path):
    frame(TEXT_SCHEMA, [(1, "a"), (2, "a"), (3, "a")]).write.parquet(
        str(tmp_path / "docs")
    )
    docs_df = spark.read.parquet(str(tmp_path / "docs"))

    unfiltered_df = drop_exact_duplicates(docs_df)
    filtered_df = drop_exact_duplicates(docs_df.where("doc_id < 3"))

    assert set(docs_df.inputFiles()) <= set(unfiltered_df.inputFiles())
    assert (to_multiset(unfiltered_df), to_multiset(filtered_df)) == (
        to_multiset([(3, "a")]),
        to_multiset([(2, "a")]),
    )
