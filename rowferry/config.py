"""TOML migration files that define a source, a target and the tables to migrate. See the README for an example."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from rowferry.errors import SetupError
from rowferry.functions.text import Charset
from rowferry.hospital.databases import between_databases
from rowferry.hospital.recipes import RECIPES
from rowferry.operators.constraints import Check
from rowferry.plans.journal import Journal
from rowferry.plans.migration import Migration, Plan
from rowferry.plans.sync import TableSync
from rowferry.sources.connections import PythonDriver
from rowferry.sources.indexes import IndexedStore
from rowferry.sources.jdbc import JdbcStore
from rowferry.sources.spec import TableSpec
from rowferry.sources.stores import CatalogStore, OverlayStore, ParquetStore, Store

CHARSETS = {
    "unicode": Charset.UNICODE,
    "windows-874": Charset.WINDOWS_874,
    "verbatim": None,
}

_REQUIRED_SETTINGS = {"journal": str, "source": dict, "target": dict}
_SETTINGS = {
    **_REQUIRED_SETTINGS,
    "hospital": bool,
    "charset": str,
    "rehearse_in": str,
    "indexes": str,
    "tables": dict,
}
_DATABASE_SETTINGS = {
    "url": str,
    "user": str,
    "password_variable": str,
    "schema": str,
    "connections": int,
    "options": dict,
    "python_driver": str,
    "python_arguments": dict,
}
_TABLE_SETTINGS = {
    "key": list,
    "date_column": str,
    "by_day": bool,
    "unique": list,
    "caseless": list,
    "required": list,
    "checks": dict,
    "lengths": dict,
    "defaults": dict,
    "generated": list,
    "charset": str,
}


class MigrationFile:
    """A parsed migration file. Unknown settings raise an error so that a typo cannot silently disable a constraint."""

    def __init__(self, path: Path) -> None:
        try:
            self.settings = tomllib.loads(path.read_text("utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SetupError(f"cannot read {path}: {error}") from error
        _validate_settings(self.settings, _SETTINGS, str(path))
        if missing_keys := _REQUIRED_SETTINGS.keys() - self.settings.keys():
            raise SetupError(f"{path} does not set {', '.join(sorted(missing_keys))}")
        self.is_hospital = self.settings.get("hospital", False)

    def journal(self, spark: SparkSession) -> Journal:
        return Journal(spark, self.settings["journal"])

    def open(self, spark: SparkSession) -> Migration:
        partitioned_tables = [
            table
            for table, table_settings in self.settings.get("tables", {}).items()
            if table_settings.get("by_day")
        ]
        partition_columns = (
            {
                plan.target.name: plan.target.date_column
                for plan in self.plans(partitioned_tables)
            }
            if partitioned_tables
            else {}
        )
        if tables_without_date := [
            table for table, column in partition_columns.items() if column is None
        ]:
            raise SetupError(
                f"tables that need a date_column to be filed by day: {', '.join(tables_without_date)}"
            )
        source, target = (
            _build_store(spark, self.settings[section], section, partition_columns)
            for section in ("source", "target")
        )
        if directory := self.settings.get("rehearse_in"):
            target = OverlayStore(target, directory, partition_columns)
        elif directory := self.settings.get("indexes"):
            target = IndexedStore(target, directory)
        return (between_databases if self.is_hospital else Migration)(
            source, target, self.journal(spark)
        )

    def plans(self, tables: Sequence[str] = ()) -> list[Plan]:
        """Return the plans for ``tables``, defaulting to every table that is configured or has a recipe."""
        recipes = RECIPES if self.is_hospital else {}
        tables = tables or list({**recipes, **self.settings.get("tables", {})})
        if not tables:
            raise SetupError("no tables are listed")
        return [
            (
                recipes[table].with_target(**self._declarations(table))
                if table in recipes
                else TableSync(TableSpec(table, **self._declarations(table)))
            )
            for table in tables
        ]

    def _declarations(self, table: str) -> dict[str, object]:
        table_settings = self.settings.get("tables", {}).get(table, {})
        spec_options = {
            "charset": self.settings.get("charset", "unicode"),
            **table_settings,
        }
        _validate_settings(spec_options, _TABLE_SETTINGS, f"tables.{table}")
        if spec_options["charset"] not in CHARSETS:
            raise SetupError(f"the charset must be one of {', '.join(CHARSETS)}")
        spec_options.pop("by_day", None)
        checks = [
            Check(column, condition)
            for column, condition in spec_options.pop("checks", {}).items()
        ]
        return {
            **spec_options,
            "charset": CHARSETS[spec_options["charset"]],
            "constraints": checks,
        }


def _build_store(
    spark: SparkSession,
    settings: Mapping,
    section: str,
    partition_columns: Mapping[str, str],
) -> Store:
    if settings.keys() == {"folder"}:
        return ParquetStore(spark, settings["folder"], by_day=partition_columns)
    if settings.keys() == {"catalog_database"}:
        return CatalogStore(spark, settings["catalog_database"])
    if "url" not in settings:
        raise SetupError(
            f"the {section} takes either a folder, a catalog_database, or a url with its settings"
        )
    _validate_settings(settings, _DATABASE_SETTINGS, section)
    properties = {
        name: str(value) for name, value in settings.get("options", {}).items()
    }
    if "user" in settings:
        properties["user"] = settings["user"]
    if env_var := settings.get("password_variable"):
        if env_var not in os.environ:
            raise SetupError(f"the environment variable {env_var} is not set")
        properties["password"] = os.environ[env_var]
    store_kwargs = {
        name: settings[name] for name in ("schema", "connections") if name in settings
    }
    if driver_module := settings.get("python_driver"):
        credentials = {
            name: properties[name]
            for name in ("user", "password")
            if name in properties
        }
        store_kwargs["python_driver"] = PythonDriver(
            driver_module, credentials | settings.get("python_arguments", {})
        )
    return JdbcStore(spark, settings["url"], properties, **store_kwargs)


def _validate_settings(
    settings: Mapping, expected_types: Mapping[str, type], location: str
) -> None:
    if unknown_keys := settings.keys() - expected_types.keys():
        raise SetupError(
            f"unknown settings in {location}: {', '.join(sorted(unknown_keys))}"
        )
    for name, value in settings.items():
        if not isinstance(value, expected_types[name]):
            raise SetupError(
                f"{location}: {name} must be a {expected_types[name].__name__}"
            )
