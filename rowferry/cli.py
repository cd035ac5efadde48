"""Insert-only table sync, cross-schema migration and reconciliation."""

import argparse
import inspect
import logging
import signal
import sys
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from rowferry.catalogue import discover_jobs
from rowferry.config import MigrationFile
from rowferry.errors import SetupError
from rowferry.hospital.databases import write_snapshot
from rowferry.hospital.periods import write_period_extract
from rowferry.operators.filters import DateRange, NumberRange, ValueRange
from rowferry.operators.frames import union_by_name, union_with_label
from rowferry.plans.compare import compare
from rowferry.plans.diagnose import diagnose, diagnose_each
from rowferry.plans.journal import Status
from rowferry.plans.migration import Migration, Plan
from rowferry.plans.runs import load_tables, summarize
from rowferry.session import open_session

DONE, UNFINISHED, MISUSED = 0, 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if a table load failed or was cancelled, 2 on a setup error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowferry").setLevel(logging.INFO)
    try:
        return args.run(args) or DONE
    except SetupError as error:
        print(f"rowferry: {error}", file=sys.stderr)
        return MISUSED


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to print"
    )
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    range_parser = argparse.ArgumentParser(add_help=False)
    range_kwargs = {"nargs": 2, "metavar": ("FIRST", "LAST"), "default": ()}
    range_parser.add_argument(
        "--dates",
        type=date.fromisoformat,
        help="whole days, as YYYY-MM-DD",
        **range_kwargs,
    )
    range_parser.add_argument(
        "--numbers", type=int, help="patient numbers", **range_kwargs
    )
    file_parser = argparse.ArgumentParser(add_help=False)
    file_parser.add_argument("file", type=Path, help="the migration file")
    tables_parser = argparse.ArgumentParser(
        add_help=False, parents=[file_parser, range_parser, output_parser]
    )
    tables_parser.add_argument(
        "--tables",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="by default, all in the file",
    )

    parser = argparse.ArgumentParser(prog="rowferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("load", _load, tables_parser).add_argument(
        "--dry-run", action="store_true", help="only count"
    )
    add_command("compare", _compare, tables_parser)
    add_command("diagnose", _diagnose, tables_parser)
    add_command(
        "explain", _explain, file_parser, range_parser, output_parser
    ).add_argument("table", help="the one table to explain")
    add_command("history", _history, file_parser, output_parser)
    snapshot_parser = add_command("snapshot", _snapshot, file_parser)
    snapshot_parser.add_argument("data_dir", help="the folder to write")
    snapshot_parser.add_argument(
        "--by-day",
        action="store_true",
        help="file the large tables by day, for loads of few days",
    )
    add_command("extract", _extract, file_parser, range_parser).add_argument(
        "folder", help="the folder to write"
    )
    add_command("jobs", _list_jobs)
    job_parser = add_command("job", _run_job, range_parser, output_parser)
    job_parser.add_argument("name", help="one of those that 'jobs' lists")
    job_parser.add_argument("data_dir", help="a hospital data folder")
    job_parser.add_argument(
        "--output-dir", help="where appended rows and the journal are kept"
    )
    return parser


def _load(args: argparse.Namespace) -> int:
    """Append the rows that the target lacks."""
    config = MigrationFile(args.file)
    plans = config.plans(args.tables)
    dates = DateRange(*args.dates)
    numbers = NumberRange(*args.numbers)
    migration = config.open(open_session())
    with _graceful_shutdown() as stop_event:
        reports = load_tables(
            migration,
            plans,
            dates,
            numbers,
            dry_run=args.dry_run,
            should_stop=stop_event.is_set,
        )
    _output_result(summarize(migration, reports), args)
    return (
        UNFINISHED
        if any(report.status in (Status.ERROR, Status.CANCELLED) for report in reports)
        else DONE
    )


def _compare(args: argparse.Namespace) -> None:
    """Count the source, target and missing rows, and show a sample of missing keys."""
    config = MigrationFile(args.file)
    plans = config.plans(args.tables)
    migration = config.open(open_session())
    _output_result(
        union_by_name(
            compare(migration, plan, _resolve_load_range(plan, args)) for plan in plans
        ),
        args,
    )


def _diagnose(args: argparse.Namespace) -> None:
    """Summarize why the missing rows fail to load."""
    config = MigrationFile(args.file)
    plans = config.plans(args.tables)
    migration = config.open(open_session())
    causes = {
        plan.target.name: diagnose(migration, plan, _resolve_load_range(plan, args))
        for plan in plans
    }
    _output_result(
        union_with_label("table_name", causes).orderBy(
            "table_name", "row_count", ascending=[True, False]
        ),
        args,
    )


def _explain(args: argparse.Namespace) -> None:
    """Show the column and value that prevent each missing row of a table from loading."""
    config = MigrationFile(args.file)
    (plan,) = config.plans([args.table])
    _output_result(
        diagnose_each(
            config.open(open_session()), plan, _resolve_load_range(plan, args)
        ),
        args,
    )


def _history(args: argparse.Namespace) -> None:
    """Show the reports of previous loads, latest first."""
    _output_result(
        MigrationFile(args.file)
        .journal(open_session())
        .history()
        .orderBy("finished_at", ascending=False),
        args,
    )


def _snapshot(args: argparse.Namespace) -> None:
    """Export a hospital's source and target databases to a data directory."""
    write_snapshot(
        _open_hospital_migration(args, "a snapshot"), args.data_dir, args.by_day
    )


def _extract(args: argparse.Namespace) -> None:
    """Export the subset of a hospital's source database needed to load a date range."""
    write_period_extract(
        _open_hospital_migration(args, "an extract").source.database,
        DateRange(*args.dates),
        args.folder,
    )


def _open_hospital_migration(args: argparse.Namespace, operation: str) -> Migration:
    config = MigrationFile(args.file)
    if not config.is_hospital:
        raise SetupError(f"{operation} needs a migration file with 'hospital = true'")
    return config.open(open_session())


def _list_jobs(args: argparse.Namespace) -> None:
    """List the jobs that run on a hospital data directory."""
    print(
        "\n".join(
            f"{name:30}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in discover_jobs().items()
        )
    )


def _run_job(args: argparse.Namespace) -> None:
    """Run a job by name."""
    job = discover_jobs().get(args.name)
    if job is None:
        raise SetupError(f"there is no job {args.name}; 'rowferry jobs' lists them")
    cli_options = {
        "period": args.dates and DateRange(*args.dates),
        "numbers": args.numbers and NumberRange(*args.numbers),
        "output_dir": args.output_dir,
    }
    job_kwargs = {name: value for name, value in cli_options.items() if value}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SetupError(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    _output_result(job(open_session(), args.data_dir, **job_kwargs), args)


def _resolve_load_range(plan: Plan, args: argparse.Namespace) -> ValueRange:
    return plan.span_from(DateRange(*args.dates), NumberRange(*args.numbers))


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


@contextmanager
def _graceful_shutdown() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGTERM, so running table loads can finish without new ones starting."""
    stop_event = threading.Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    try:
        yield stop_event
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
