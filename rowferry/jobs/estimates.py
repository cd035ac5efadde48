"""Jobs that use approximate algorithms to trade a little accuracy for much lower cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns
from rowferry.hospital.dataset import open_hospital_store, open_hospital
from rowferry.hospital.free_text import TEXT_LIMITS, read_free_text_values
from rowferry.hospital.orders import read_uncancelled_orders
from rowferry.hospital.source_keys import read_source_ids
from rowferry.operators import sketches
from rowferry.operators.frames import fill_missing_labels, union_with_label

JOIN_COLUMNS = ("t_visit_id", "b_item_id", "order_staff_order", "order_service_point")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The Bloom filter is sized for this fraction of the allowed miss rate, leaving headroom for random variation.
BLOOM_MARGIN = 0.25


def approx_key_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each target table's missing key count from saved source and target sketches, without joining keys."""
    hospital = open_hospital(spark, data_dir, output_dir)
    source_ids = read_source_ids(hospital.source)
    keys_by_side = {
        "source": union_with_label("target_table", source_ids),
        "target": hospital.ledger(*source_ids).select(
            "target_table", F.col("key1").alias("row_key")
        ),
    }
    key_sketches = sketches.build_key_sketches(
        union_with_label("side", keys_by_side), ["target_table", "side"], "row_key"
    )
    overlap = sketches.estimate_overlap(
        hospital.journal.save("key_sketches", key_sketches), "target_table"
    )
    return fill_missing_labels(
        overlap,
        "target_table",
        source_ids,
        zeros=["source_keys", "target_keys", "missing_keys"],
    )


def approx_missing_rows(
    spark: SparkSession,
    data_dir: str,
    max_miss_rate: float = 0.02,
    output_dir: str | None = None,
) -> DataFrame:
    """List order lines not yet loaded, using a saved Bloom filter that may miss a few but never returns a loaded one."""
    hospital = open_hospital(spark, data_dir, output_dir)
    bloom_filter = sketches.build_bloom_filter(
        hospital.ledger("opitemrece"), "key1", max_miss_rate * BLOOM_MARGIN
    )
    lines = read_uncancelled_orders(hospital.source).select(
        "t_order_id", "t_visit_id", "b_item_id"
    )
    return sketches.filter_definitely_absent(
        lines, "t_order_id", hospital.journal.save("charge_key_filter", bloom_filter)
    )


def approx_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length percentiles of the free-text columns, to help size the target columns."""
    lengths = read_free_text_values(open_hospital_store(spark, data_dir)).withColumn(
        "length", F.length("text")
    )
    percentiles = F.percentile_approx("length", list(PERCENTILES.values()))
    aggs = alias_columns(
        value_count=F.count("*"),
        max_length=F.max("length"),
        **{name: percentiles[index] for index, name in enumerate(PERCENTILES)},
    )
    return fill_missing_labels(
        lengths.groupBy("column_name").agg(*aggs),
        "column_name",
        TEXT_LIMITS,
        ["value_count"],
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Find hot join keys: the visit ids and codes that occur in at least a ``min_support`` fraction of order lines."""
    return sketches.find_frequent_values(
        open_hospital_store(spark, data_dir).read("t_order"), JOIN_COLUMNS, min_support
    )
