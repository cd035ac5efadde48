"""Jobs that build snapshots and extracts from the normalised source and target tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampNTZType

from rowferry.functions.columns import alias_columns
from rowferry.hospital.code_lists import SOURCE_LOOKUPS, TARGET_LOOKUPS
from rowferry.hospital.databases import CHILD_TABLES, NestedSource, write_tables
from rowferry.hospital.dataset import SAMPLE_QUARTER, open_hospital_store
from rowferry.hospital.normalised import code_lists, open_normalised_store
from rowferry.hospital.periods import write_period_extract
from rowferry.hospital.schema import CODE_MAP, LEDGER, SOURCE_TABLES
from rowferry.operators.filters import DateRange
from rowferry.operators.frames import (
    fill_missing_labels,
    union_by_name,
    union_with_label,
)
from rowferry.session import new_run_folder


def snapshot_source(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    output_dir: str | None = None,
    by_day: bool = False,
) -> DataFrame:
    """Rebuild the nested source tables and code lists, and write them to ``<output_dir>/snapshot``.

    The target's code tables and ledger are read from ``target_dir`` if they are stored separately from the source.
    Returns a summary of every list written: one row per parent or code, with its entries as lines of text. With
    ``by_day``, the large tables are partitioned by day.
    """
    source = open_hospital_store(spark, data_dir)
    target = open_hospital_store(spark, target_dir or data_dir)
    database = open_normalised_store(source)
    tables = {
        spec.name: NestedSource(database).read(spec.name)
        for spec in SOURCE_TABLES
        if database.exists(spec.name)
    }
    code_maps = [
        code_lists(source, "source", SOURCE_LOOKUPS),
        code_lists(target, "target", TARGET_LOOKUPS),
    ]
    auxiliary_tables = {CODE_MAP.name: union_by_name(code_maps)} | {
        name: target.read(name) for name in [LEDGER.name] if target.exists(name)
    }

    snapshot = open_hospital_store(
        spark, f"{output_dir or new_run_folder(spark)}/snapshot"
    )
    write_tables(tables | auxiliary_tables, snapshot, by_day)

    nested_table_names = [
        name for name, df in tables.items() if CHILD_TABLES.keys() & df.columns
    ]
    summaries = {
        name: _summarise_child_lists(snapshot.read(name)) for name in nested_table_names
    }
    return union_with_label(
        "table_name",
        {
            **summaries,
            CODE_MAP.name: _summarise_code_lists(snapshot.read(CODE_MAP.name)),
        },
    )


def extract_source_period(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = SAMPLE_QUARTER,
    output_dir: str | None = None,
) -> DataFrame:
    """Write only the source rows needed to load a period, and return source and extracted row counts per table."""
    database = open_normalised_store(open_hospital_store(spark, data_dir))
    folder = (
        f"{output_dir or new_run_folder(spark)}/extract-{period.first}-{period.last}"
    )
    extracted_tables = write_period_extract(database, period, folder)

    def select_kept_flag(df: DataFrame, is_kept: bool) -> DataFrame:
        return df.select(F.lit(is_kept).alias("is_kept"))

    flags_by_table = {
        name: select_kept_flag(database.read(name), False).union(
            select_kept_flag(df, True)
        )
        for name, df in extracted_tables.items()
    }
    counts = {
        "source_rows": F.count_if(~F.col("is_kept")),
        "kept_rows": F.count_if("is_kept"),
    }
    report = (
        union_with_label("table_name", flags_by_table)
        .groupBy("table_name")
        .agg(*alias_columns(**counts))
    )
    return fill_missing_labels(
        report, "table_name", extracted_tables, zeros=list(counts)
    )


def _summarise_child_lists(parents: DataFrame) -> DataFrame:
    child_fields = [field for field in parents.schema if field.name in CHILD_TABLES]
    summaries = [
        F.struct(
            *_list_summary_columns(
                F.lit(field.name),
                F.col(parents.columns[0]),
                F.col(field.name),
                field.dataType.elementType,
            )
        )
        for field in child_fields
    ]
    return parents.select(F.inline(F.array(*summaries)))


def _summarise_code_lists(code_map: DataFrame) -> DataFrame:
    values = F.array_sort(F.collect_list(F.struct("ret_value"))["ret_value"])
    codes = code_map.groupBy("list_name", "match_value").agg(values.alias("values"))
    return codes.select(
        *_list_summary_columns(
            F.col("list_name"), F.col("match_value"), F.col("values"), StringType()
        )
    )


def _list_summary_columns(
    name: Column, key: Column, entries: Column, entry_type: DataType
) -> list[Column]:
    count = F.coalesce(F.array_size(entries), F.lit(0)).cast("bigint")
    content = F.array_join(
        F.transform(entries, lambda entry: _format_value(entry, entry_type)), "\n"
    )
    return alias_columns(
        list_name=name, row_key=key, entry_count=count, content=content
    )


def _format_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.concat_ws(
            "|",
            *(_format_value(value[field.name], field.dataType) for field in data_type),
        )
    text, dot = value.cast("string"), F.lit(".")
    if isinstance(data_type, TimestampNTZType):
        text = F.concat(
            F.split_part(text, dot, F.lit(1)),
            dot,
            F.rpad(F.split_part(text, dot, F.lit(2)), 6, "0"),
        )
    return F.coalesce(text, F.lit("NULL"))
