"""Read the normalised tables from a data folder, where their rows are unioned into a single stacked table."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.hospital.databases import (
    CHILD_TABLES,
    ENTRY_ID_COLUMN,
    get_entry_field_types,
)
from rowferry.hospital.schema import SOURCE_TABLES
from rowferry.operators.frames import create_literal_df
from rowferry.operators.lookups import TableLookup
from rowferry.sources.stores import FrameStore, Store

STACKED_TABLE = "normalised_row"


def open_normalised_store(folder: Store) -> Store:
    """Open the folder as a normalised source database, replacing nested array columns with separate child tables."""
    stacked_df = folder.read(STACKED_TABLE)

    def extract_table(name: str, ref_column: str, *columns: str) -> DataFrame:
        return stacked_df.where(F.col("origin_table") == name).select(
            ENTRY_ID_COLUMN, F.col("ref_id").alias(ref_column), *columns
        )

    tables = {}
    for spec in SOURCE_TABLES:
        if folder.exists(spec.name):
            tables[spec.name] = folder.read(spec.name).drop(*CHILD_TABLES)
        for name, dtype in spec.writable_types().items():
            if child := CHILD_TABLES.get(name):
                fields = list(get_entry_field_types(child, dtype.elementType))
                tables[child.name] = extract_table(child.name, child.link, *fields)
                if name == "addresses":
                    tables["t_address"] = extract_table("t_address", *fields)
    return FrameStore(tables)


def code_lists(
    folder: Store, side: str, lookups: Mapping[str, TableLookup]
) -> DataFrame:
    """Return the code tables for ``side`` as code map rows. Each table's value columns follow the order of its ``lookups``."""
    table_counts, records = Counter(), []
    for name, lookup in lookups.items():
        table_counts[lookup.table] += 1
        origin = f"{lookup.table}.{lookup.returns}"
        records.append(
            {
                "origin_table": lookup.table,
                "list_name": name,
                "place": table_counts[lookup.table],
                "origin": origin,
            }
        )
    metadata_df = create_literal_df(
        folder.spark,
        records,
        "origin_table string, list_name string, place int, origin string",
    )
    codes_df = (
        folder.read(STACKED_TABLE)
        .where(F.col("origin_table").isin(*table_counts))
        .join(F.broadcast(metadata_df), "origin_table")
    )
    value = F.elt("place", "value1", "value2").alias("ret_value")
    return codes_df.select(
        "list_name",
        F.col("ref_id").alias("match_value"),
        value,
        F.lit(side).alias("side"),
        "origin",
    )
