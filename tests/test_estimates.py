"""Tests that compare the approximate jobs against exact counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowferry.hospital.dataset import open_hospital_store
from rowferry.hospital.free_text import TEXT_LIMITS, read_free_text_values
from rowferry.jobs import estimates
from rowferry.operators import sketches
from tests.support import to_multiset, write_hospital_tables, run_sql

SOURCE_ID_QUERIES = {
    "opitemrece": "SELECT t_order_id FROM t_order",
    "visit_pttype": "SELECT t_visit_payment_id FROM t_visit_payment",
    "oapp": "SELECT t_patient_appointment_id FROM t_patient_appointment",
    "rcpt_debt": "SELECT t_billing_id FROM t_billing WHERE billing_kind = 'invoice'",
}


@pytest.fixture(params=["built", "rough_data", "empty_data", "large"])
def data(spark, request, data_root, tmp_path) -> str:
    if request.param == "large":
        return str(data_root / "sf0.1")
    if request.param != "built":
        return request.getfixturevalue(request.param)
    status_by_order_id = {"": "1", "a": "1", "a ": "1", "b": "3", "c": None, "d": "1"}
    return write_hospital_tables(
        tmp_path,
        t_order=[
            {"t_order_id": id_, "f_order_status_id": status, "b_item_id": ""}
            for id_, status in status_by_order_id.items()
        ],
        t_visit=[{"t_visit_id": "v", "visit_dx": "😀😀", "symptoms": [None]}],
        target_row=[
            {"target_table": "opitemrece", "key1": key}
            for key in ("a", "a", None, "unknown")
        ],
    )


def test_key_overlap_is_within_five_percent(spark, data):
    rows = estimates.approx_key_overlap(spark, data).collect()

    assert to_multiset([row.target_table for row in rows]) == to_multiset(
        list(SOURCE_ID_QUERIES)
    )
    for table, source_estimate, target_estimate, missing_estimate in rows:
        source_keys = set(to_multiset(run_sql(data, SOURCE_ID_QUERIES[table])))
        target_keys = set(
            to_multiset(
                run_sql(
                    data, f"SELECT key1 FROM target_row WHERE target_table = '{table}'"
                )
            )
        ) - {None}
        assert source_estimate == pytest.approx(len(source_keys), rel=0.05)
        assert target_estimate == pytest.approx(len(target_keys), rel=0.05)
        assert missing_estimate == pytest.approx(
            len(source_keys - target_keys), abs=0.05 * len(source_keys | target_keys)
        )


def test_key_sketches_merge_incrementally(frame):
    def build_sketch(side: str, keys: range):
        df = frame(
            "name string, side string, key int", [("t", side, key) for key in keys]
        )
        return sketches.build_key_sketches(df, ["name", "side"], "key")

    initial_df = build_sketch("source", range(100)).union(
        build_sketch("target", range(30))
    )
    extended_df = initial_df.union(build_sketch("target", range(20, 60)))

    assert to_multiset(sketches.estimate_overlap(extended_df, "name")) == to_multiset(
        [("t", 100, 60, 40)]
    )


def test_bloom_filter_finds_missing_orders_with_full_precision_and_high_recall(
    spark, data
):
    missing_orders_sql = """
        SELECT t_order_id, t_visit_id, b_item_id FROM t_order WHERE f_order_status_id <> '3'
        AND NOT EXISTS (FROM target_row WHERE target_table = 'opitemrece' AND key1 = t_order_id)
    """
    missing_rows = to_multiset(run_sql(data, missing_orders_sql))

    detected_rows = to_multiset(estimates.approx_missing_rows(spark, data))

    assert detected_rows <= missing_rows
    assert (missing_rows - detected_rows).total() <= 0.02 * missing_rows.total()


@pytest.mark.parametrize("share", [0.1, 0.001])
def test_bloom_filter_is_sized_for_requested_false_positive_rate(spark, share):
    bloom_filter = sketches.build_bloom_filter(spark.range(20_000), "id", share)

    absent_df = sketches.filter_definitely_absent(
        spark.range(220_000), "id", bloom_filter
    )

    absent_count, min_id = absent_df.agg(F.count("*"), F.min("id")).first()
    assert min_id >= 20_000
    assert 0.3 * share < 1 - absent_count / 200_000 < 1.5 * share


def test_length_percentiles_are_observed_values_within_rank_tolerance(spark, data):
    text_records = (
        read_free_text_values(open_hospital_store(spark, data)).toArrow().to_pylist()
    )

    rows = estimates.approx_text_lengths(spark, data).collect()

    assert to_multiset([row.column_name for row in rows]) == to_multiset(
        list(TEXT_LIMITS)
    )
    for row in rows:
        lengths = [
            len(record["text"])
            for record in text_records
            if record["column_name"] == row.column_name
        ]
        assert (row.value_count, row.max_length) == (
            len(lengths),
            max(lengths, default=None),
        )
        for name, quantile in estimates.PERCENTILES.items():
            assert row[name] in (lengths or [None])
            assert (
                sum(length < row[name] for length in lengths)
                <= (quantile + 0.002) * len(lengths) + 1
            )
            assert (
                sum(length <= row[name] for length in lengths)
                >= (quantile - 0.002) * len(lengths) - 1
            )


def test_hot_keys_include_frequent_values_and_exclude_rare_values(spark, data):
    orders = run_sql(data, "FROM t_order")
    join_keys = [
        (column, value)
        for column in estimates.JOIN_COLUMNS
        for value in orders[column].drop_null().to_pylist()
    ]
    exact_counts = Counter(join_keys)

    rows = estimates.approx_hot_keys(spark, data).collect()

    estimated_counts = {(column, value): estimate for column, value, estimate in rows}
    assert len(estimated_counts) == len(rows)
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(orders)
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.005 * len(orders)
        assert estimate == pytest.approx(exact_counts[key], abs=0.005 * len(orders))
