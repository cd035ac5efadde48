"""Discovery of the built-in jobs and extracts, and of the DuckDB queries that define their expected output.

A job's query is stored in ``sql/<function name>.sql`` next to its module. It references the data directory's
tables by name and may use the common table expressions in ``hospital/sql/common_tables.sql``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from rowferry import extracts, jobs

Job = Callable[..., DataFrame]

_COMMON_TABLES_SQL_PATH = (
    Path(__file__).parent / "hospital" / "sql" / "common_tables.sql"
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``jobs`` and ``extracts`` that take ``spark`` and ``data_dir``, keyed by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (jobs, extracts)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_job_sql(job: Job) -> str | None:
    """Return a self-contained query for the job's default output, or ``None`` if that output is nondeterministic."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    return f"{_COMMON_TABLES_SQL_PATH.read_text('utf-8')}SELECT * FROM (\n{path.read_text('utf-8')})"
