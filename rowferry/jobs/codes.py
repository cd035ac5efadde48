"""Jobs that report how well the target's lookup tables cover the order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.columns import alias_columns, stack_rows
from rowferry.functions.numbers import exact_sum
from rowferry.functions.text import null_if_empty
from rowferry.hospital import orders
from rowferry.hospital.code_lists import TARGET_LOOKUPS
from rowferry.hospital.dataset import open_hospital
from rowferry.hospital.normalised import code_lists
from rowferry.hospital.recipes import CHARGES
from rowferry.operators.frames import fill_missing_labels, union_by_name
from rowferry.operators.grouping import join_sorted
from rowferry.operators.joins import anti_join
from rowferry.operators.lookups import CodeBook
from rowferry.operators.profiling import weighted_mode, weighted_count
from rowferry.session import stage_as_table

CODED_CHARGE_COLUMNS = ("icode", "income", "dep_code", "doctor", "staff")
# Maps each lookup to the order line column that it translates.
LOOKUP_INPUT_COLUMNS = {
    "icode": "b_item_id",
    "income": "b_item_id",
    "depcode": "order_service_point",
    "doctor": "order_staff_order",
}

_CODE_MAP_KEY = ["list_name", "match_value"]


def translate_charge_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the charge lookups to every order line, listing the columns where a non-empty input maps to null."""
    hospital = open_hospital(spark, data_dir)
    rules = {name: CHARGES.columns[name] for name in CODED_CHARGE_COLUMNS}
    unmapped_columns = [
        F.when(F.isnull(name) & (F.col(rule.field) != ""), name)
        for name, rule in rules.items()
    ]
    translated = hospital.codes.translate(hospital.source.read("t_order"), **rules)
    return translated.select(
        "t_order_id",
        *rules,
        null_if_empty(F.concat_ws(",", *unmapped_columns)).alias("lost_columns"),
    )


def stale_translations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the codes of loaded charges that the target's current lookup tables would translate differently.

    The code map holds the lookups used at load time. Loads are insert-only, so a rerun does not fix stale codes.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    rules = {name: CHARGES.columns[name] for name in CODED_CHARGE_COLUMNS}
    current_lookups = stage_as_table(
        code_lists(hospital.source, "target", TARGET_LOOKUPS)
    )
    loaded_keys = (
        hospital.target.read(CHARGES.target.name)
        .select("idr")
        .where(F.col("idr") != "")
        .distinct()
    )
    lines = (
        hospital.source.read("t_order")
        .withColumnRenamed("t_order_id", "idr")
        .join(loaded_keys, "idr", "left_semi")
    )
    for version, code_book in {
        "old": hospital.codes,
        "new": CodeBook(current_lookups),
    }.items():
        lines = code_book.translate(
            lines, **{f"{version}_{name}": rule for name, rule in rules.items()}
        )

    column_pairs = {
        name: {"old_value": f"old_{name}", "new_value": f"new_{name}"} for name in rules
    }
    changes = lines.select("idr", stack_rows("column_name", column_pairs)).where(
        "old_value IS DISTINCT FROM new_value"
    )
    change_kind = (
        F.when(F.isnull("old_value"), "gained")
        .when(F.isnull("new_value"), "lost")
        .otherwise("changed")
    )
    return changes.withColumn("change_kind", change_kind)


def unmatched_lookup_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count, per lookup, the order lines not yet loaded and the codes that would fail to match.

    'doctor' and 'officer' are chained to resolve a login, so for these a code that maps to null is also unmatched.
    """
    hospital = open_hospital(spark, data_dir, output_dir)
    active_orders = orders.read_uncancelled_orders(hospital.source)
    loaded_keys = hospital.ledger("opitemrece")
    lines = anti_join(
        active_orders, loaded_keys, {"t_order_id": "key1"}, nulls_match=False
    )
    lookups = ["income", "depcode", "doctor"]
    code_counts = _with_mapped_values(
        _unpivot_used_codes(lines, lookups).groupBy(*_CODE_MAP_KEY).count(),
        hospital.codes,
    )
    doctors = code_counts.where("list_name = 'doctor'").withColumns(
        {"list_name": F.lit("officer"), "match_value": F.array_min("values")}
    )
    officer_counts = (
        doctors.where(F.col("match_value") != "")
        .groupBy(*_CODE_MAP_KEY)
        .agg(F.sum("count").alias("count"))
    )
    code_counts = union_by_name(
        [code_counts, _with_mapped_values(officer_counts, hospital.codes)]
    )

    is_unmatched = F.isnull("values") | (
        F.col("list_name").isin("doctor", "officer") & (F.size("values") == 0)
    )
    counts = {
        "input_rows": F.sum("count"),
        "unmatched_rows": weighted_count(is_unmatched),
        "unmatched_values": F.count_if(is_unmatched),
    }
    top_value = weighted_mode(F.when(is_unmatched, F.col("match_value")))
    report = code_counts.groupBy(F.col("list_name").alias("lookup_name")).agg(
        *alias_columns(**counts, top_value=top_value)
    )
    return fill_missing_labels(
        report, "lookup_name", [*lookups, "officer"], zeros=list(counts)
    )


def lookup_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes in use with a missing, null or ambiguous mapping, with the affected line count and amount."""
    hospital = open_hospital(spark, data_dir)
    lines = orders.read_uncancelled_orders(hospital.source).withColumn(
        "amount", orders.line_amount()
    )
    usage_aggs = alias_columns(
        order_rows=F.count("*"), order_amount=exact_sum("amount", scale=4)
    )
    used_codes = _with_mapped_values(
        _unpivot_used_codes(lines, list(LOOKUP_INPUT_COLUMNS), "amount")
        .groupBy(*_CODE_MAP_KEY)
        .agg(*usage_aggs),
        hospital.codes,
    )
    value_count = F.array_size("values")
    problem = (
        F.when(F.isnull(value_count), "unlisted")
        .when(value_count == 0, "null_result")
        .when(value_count > 1, "ambiguous")
    )
    audit_columns = alias_columns(
        problem=problem, candidates=join_sorted(F.col("values"))
    )
    return used_codes.select(
        *_CODE_MAP_KEY, *audit_columns, "order_rows", "order_amount"
    ).where(F.isnotnull("problem"))


def _unpivot_used_codes(
    lines: DataFrame, lookup_names: list[str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot to one row per order line and lookup, dropping null and empty codes."""
    stacked_codes = stack_rows(
        "list_name",
        {name: {"match_value": LOOKUP_INPUT_COLUMNS[name]} for name in lookup_names},
    )
    return lines.select(*passthrough_columns, stacked_codes).where(
        F.col("match_value") != ""
    )


def _with_mapped_values(df: DataFrame, code_book: CodeBook) -> DataFrame:
    """Add the distinct ``values`` that each code maps to, or null if the code is not in the lookup table."""
    return df.join(
        code_book.table.groupBy(*_CODE_MAP_KEY).agg(
            F.collect_set("ret_value").alias("values")
        ),
        _CODE_MAP_KEY,
        "left",
    )
