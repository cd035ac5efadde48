"""Test scalability on large tables: predicate pushdown, column pruning and data skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rowferry import CodeBook, SetupError, Translate
from rowferry.hospital.dataset import DEFAULT_PERIOD, open_hospital
from rowferry.hospital.recipes import CHARGES, RECIPES
from rowferry.operators.grouping import first_per_key
from rowferry.operators.joins import (
    attach,
    repartition_by_key,
    flag_missing,
    anti_join,
    left_join_children,
)
from rowferry.operators.numbering import add_row_numbers, with_group_aggregate
from rowferry.operators.observing import RowCounter
from rowferry.operators.salting import salted_join, hot_values
from rowferry.session import get_shared_folder, stage_as_table
from tests.support import to_multiset, write_hospital_tables, get_physical_plan

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame where a third of the rows share one key, with auto-broadcast and AQE coalescing disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    rows = spark.range(ROW_COUNT, numPartitions=8)
    return rows.selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key", "sha(string(id)) AS v"
    )


def max_partition_size(rows) -> int:
    return max(
        to_multiset(
            rows.withColumn("partition", F.spark_partition_id())
            .toArrow()
            .select(["partition"])
        ).values()
    )


def min_id_per_key(rows):
    return rows.groupBy("key").agg(F.min("id").alias("first"))


def translated(rows):
    code_book = CodeBook(
        rows.selectExpr("'list' AS list_name", "key AS match_value", "key AS ret_value")
    )
    return code_book.translate(
        rows, a=Translate("key", "list"), b=Translate("key", "other")
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda rows: attach(rows, min_id_per_key(rows), "key"),
        lambda rows: attach(rows, min_id_per_key(rows), "key", "inner")
        .groupBy("key")
        .agg(F.max("v")),
        lambda rows: anti_join(rows, rows, "key"),
        lambda rows: flag_missing(rows, rows, "key"),
        lambda rows: left_join_children(min_id_per_key(rows), rows, "key"),
        lambda rows: with_group_aggregate(rows, ["key"], F.count("*"), "size"),
        translated,
    ],
    ids=[
        "attach",
        "attach and group",
        "missing",
        "flag",
        "children",
        "group value",
        "translate",
    ],
)
def test_hot_key_triggers_skew_join(skewed, join):
    joined_df = join(skewed)
    joined_df.toArrow()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "join", [lambda rows: attach(rows, min_id_per_key(rows), "key"), translated]
)
def test_null_keys_are_spread_across_partitions_without_aqe(skewed, settings, join):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert max_partition_size(join(skewed.replace("0", None, "key"))) < ROW_COUNT / 10


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_spreads_hot_key_and_matches_plain_join(skewed, settings, how):
    settings({"spark.sql.adaptive.enabled": "false"})
    rows = skewed
    lookup_df = min_id_per_key(rows.where("id < 999"))

    salted_df = salted_join(rows, lookup_df, ["key"], how)

    assert list(hot_values(rows, "key")) == ["0"]
    assert max_partition_size(salted_df) < ROW_COUNT / 10
    assert to_multiset(salted_df) == to_multiset(
        rows.join(lookup_df, "key", how).select(*salted_df.columns)
    )


@pytest.mark.parametrize("table", ["oapp", "opdscreen_cc_list"])
def test_skewed_appointments_and_complaints_are_spread_across_partitions(
    spark, skewed, settings, tmp_path, table
):
    settings({"spark.sql.adaptive.enabled": "false"})
    visits, appointments = {}, []
    for i in range(3000):
        visit_id = f"{i if i % 3 else 0:018}"
        complaint = {
            "t_visit_primary_symptom_id": str(i),
            "visit_primary_symptom_main_symptom": "made up",
        }
        visits.setdefault(visit_id, {"t_visit_id": visit_id, "symptoms": []})[
            "symptoms"
        ].append(complaint)
        appointments.append(
            {"t_patient_appointment_id": str(i), "visit_id_make_appointment": visit_id}
        )
    data_dir = write_hospital_tables(
        tmp_path, t_visit=list(visits.values()), t_patient_appointment=appointments
    )

    missing_df = (
        RECIPES[table]
        .offer(open_hospital(spark, data_dir), RECIPES[table].ranged_by())
        .missing
    )

    partition_sizes = to_multiset(
        missing_df.withColumn("task", F.spark_partition_id()).toArrow().select(["task"])
    )
    assert partition_sizes.total() == 3000 and max(partition_sizes.values()) < 300


def test_first_per_key_applies_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(first_per_key(skewed, ["key"], ["id"]))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_row_numbering_spreads_large_group_across_partitions(skewed):
    assert (
        max_partition_size(add_row_numbers(skewed, ["key", "id"], "n")) < ROW_COUNT / 10
    )


def test_dry_run_pushes_down_filters_and_reads_only_key_columns(
    spark, tiny_data, settings
):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    candidates = CHARGES.offer_keys(open_hospital(spark, tiny_data), DEFAULT_PERIOD)

    plan = get_physical_plan(candidates.missing.groupBy().count())

    assert "GreaterThanOrEqual(order_date_time,2567-01-01T00:00)" in plan
    assert "EqualTo(target_table,opitemrece)" in plan
    assert "struct<target_table:string,key1:string>" in plan
    assert "order_price" not in plan


@pytest.mark.parametrize("table", RECIPES)
def test_recipes_avoid_nested_loop_joins_and_python_udfs(spark, tiny_data, table):
    recipe = RECIPES[table]
    plan = get_physical_plan(
        recipe.offer(open_hospital(spark, tiny_data), recipe.ranged_by()).missing
    )
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


def test_charges_anti_join_target_once_before_other_joins(spark, tiny_data, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    plan = get_physical_plan(
        CHARGES.offer(open_hospital(spark, tiny_data), DEFAULT_PERIOD).missing
    )

    plan_above_order_scan = plan[: plan.index("FileScan")]
    assert (
        plan.count("LeftAnti") == 1
        and "LeftAnti" in re.findall(".*Join.*", plan_above_order_scan)[-1]
    )
    assert "_lane" in plan_above_order_scan


@pytest.mark.parametrize("is_counted", [False, True])
def test_charges_keep_parallelism_with_broadcast_joins(spark, sample_data, is_counted):
    counter = RowCounter() if is_counted else None
    missing_df = CHARGES.offer(
        open_hospital(spark, sample_data), DEFAULT_PERIOD, counter
    ).missing
    assert max_partition_size(missing_df) < missing_df.count() / 2


def test_repartition_by_key_adds_no_shuffle_to_large_join(skewed):
    baseline_plan = get_physical_plan(
        skewed.join(min_id_per_key(skewed), "key", "left")
    )
    repartitioned_plan = get_physical_plan(
        repartition_by_key(skewed, "key").join(min_id_per_key(skewed), "key", "left")
    )
    assert repartitioned_plan.count("Exchange") == baseline_plan.count("Exchange")


def test_staging_keeps_size_estimate_bounded_across_iterations(spark):
    rows = spark.range(10)
    for _ in range(5):
        rows = stage_as_table(rows.join(rows, "id"))
    assert rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(master: str, settings: dict) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(
            make_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn", {}))
