"""Command-line interface with one subcommand per job. Options are generated from the job's keyword parameters."""

import argparse
import dataclasses
import inspect
import json
import os
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clinicmart import models, plans, streaming
from clinicmart.plans.ledgers.ingest import ingest_journal_files
from clinicmart.plans.refresh.erasure import (
    IncompleteErasureError,
    erase_closed_accounts,
)
from clinicmart.plans.refresh.full import EXTRACTS
from clinicmart.session import build_session
from clinicmart.sources.base import Catalog, Folder, Source, SourceError
from clinicmart.sources.jdbc import Database
from clinicmart.sources.ledgers import union_ledgers
from clinicmart.sources.warehouse import Warehouse

JOBS = {
    name: getattr(package, name)
    for package in (plans, models)
    for name in package.__all__
}

SALES_STREAMS = {
    "stream_sales_enriched": streaming.EnrichedSalesStream,
    "stream_daily_clinic_revenue": streaming.DailyRevenueStream,
    "stream_follow_up_consults": streaming.FollowUpStream,
    "stream_dental_after_consult": streaming.DentalAfterConsultStream,
    "stream_active_customers": streaming.ActiveCustomersStream,
    "stream_lapse_watch": streaming.LapseWatchStream,
}

_SOURCE_HELP = "a folder of Parquet tables, catalog:DATABASE, or a JDBC URL"

# ``Database`` settings exposed as CLI options, mapped to their type and help text.
_DATABASE_OPTIONS = {
    "fetch_size": (int, "rows fetched at a time"),
    "connections": (
        int,
        "how many tasks read a table or a split query at the same time",
    ),
    "query_split_column": (
        str,
        "a numeric column by whose ranges a query's result is read in parallel",
    ),
    "split_columns": (
        json.loads,
        'such a column per table, like \'{"f_sales": "visit_id"}\'',
    ),
}


def open_source(location: str, role: str) -> Source:
    """Return the source for a location. JDBC credentials come from the environment to keep them off the command line."""
    if location.startswith("catalog:"):
        return Catalog(location.removeprefix("catalog:"))
    if not location.startswith("jdbc:"):
        return Folder(location)
    env_vars = [f"CLINICMART_{role}_USER", f"CLINICMART_{role}_PASSWORD"]
    if missing := [name for name in env_vars if name not in os.environ]:
        raise argparse.ArgumentTypeError(
            f"a database needs the environment variables {', '.join(missing)}"
        )
    return Database(location, *(os.environ[name] for name in env_vars))


def _load_extract_definitions(path: str) -> dict:
    try:
        return {**EXTRACTS, **json.loads(Path(path).read_text(encoding="utf-8"))}
    except (OSError, ValueError, TypeError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read the extract definitions: {error}"
        ) from error


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Return the ``add_argument`` keyword arguments for a job parameter."""
    if parameter.name == "as_of":
        return {"default": None, "help": "default: today"}
    if parameter.name == "ledger_source":
        return {
            "type": lambda location: open_source(location, "LEDGER"),
            "help": _SOURCE_HELP,
        }
    if parameter.name == "extracts":
        return {
            "type": _load_extract_definitions,
            "help": "a JSON file that gives the SQL text of some extracts",
        }
    if isinstance(parameter.default, bool):
        return {"action": "store_true"}
    if isinstance(parameter.default, tuple):
        return {"nargs": "*", "help": f"default: {' '.join(parameter.default)}"}
    arg_type = {int: int, int | None: int, float: float}.get(parameter.annotation, str)
    return {"type": arg_type, "help": f"default: {parameter.default}"}


def _add_command(
    subparsers, name: str, job: Callable, runner: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
        argument_default=argparse.SUPPRESS,
    )
    command.set_defaults(job=job, run=runner)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is not parameter.empty:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )
    command.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder instead of showing it",
    )
    return command


def _add_warehouse_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "source",
        type=lambda location: open_source(location, "WAREHOUSE"),
        help=_SOURCE_HELP,
    )
    jdbc_group = command.add_argument_group("for a JDBC source")
    for name, (arg_type, help_text) in _DATABASE_OPTIONS.items():
        jdbc_group.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, help=help_text
        )


def parse_options(argv: Sequence[str] | None) -> dict:
    """Parse the command line into a dict keyed by parameter name, applying JDBC options to database sources."""
    options = vars(build_parser().parse_args(argv))
    jdbc_options = {
        name: options.pop(name) for name in _DATABASE_OPTIONS if name in options
    }
    databases = {
        name: value for name, value in options.items() if isinstance(value, Database)
    }
    return options | {
        name: dataclasses.replace(database, **jdbc_options)
        for name, database in databases.items()
    }


def _add_ledger_folders_argument(command: argparse.ArgumentParser) -> None:
    def ledger_folder(text: str) -> tuple[str, str]:
        name, folder = text.split("=", 1)
        return name, folder

    command.add_argument(
        "folders", nargs="+", type=ledger_folder, metavar="LEDGER=FOLDER"
    )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output",
        required=True,
        help="where the stream keeps its tables and checkpoint",
    )
    command.add_argument(
        "--every",
        default=None,
        help="keep running and look for files this often, like '5 minutes'",
    )


def _run_batch(
    job: Callable, spark: SparkSession, source: Source, **options
) -> DataFrame:
    return job(spark, source, **options)


def _run_ingest(
    job: Callable, spark: SparkSession, folders: list, **options
) -> DataFrame:
    return job(spark, dict(folders), **options)


def _run_sales_stream(
    job: type,
    spark: SparkSession,
    source: Source,
    arrivals: str,
    output: str,
    every: str | None,
    **options,
) -> DataFrame:
    return _run_stream(
        job(Warehouse(spark, source), output, **options),
        streaming.arriving_files(spark, arrivals),
        every,
    )


def _run_ledger_stream(
    job: type, spark: SparkSession, folders: list, output: str, every: str | None
) -> DataFrame:
    streams = {
        name: streaming.arriving_files(spark, path, spark.read.parquet(path).schema)
        for name, path in folders
    }
    return _run_stream(job(spark, output), union_ledgers(streams), every)


def _run_stream(
    job: streaming.StreamingJob, stream_df: DataFrame, every: str | None
) -> DataFrame:
    if every is None:
        return job.catch_up(stream_df)
    job.start(stream_df, every).awaitTermination()
    return job.result()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clinicmart",
        description="Spark jobs on a clinic group's sales and ledgers.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_warehouse_options(_add_command(subparsers, name, job, _run_batch))
    _add_ledger_folders_argument(
        _add_command(
            subparsers, "journal_file_ingest", ingest_journal_files, _run_ingest
        )
    )
    command = _add_command(
        subparsers, "customer_erasure", erase_closed_accounts, _run_batch
    )
    _add_warehouse_options(command)
    command.add_argument(
        "--output", required=True, help="the folder that full_refresh publishes to"
    )
    for name, job in SALES_STREAMS.items():
        command = _add_command(subparsers, name, job, _run_sales_stream)
        _add_warehouse_options(command)
        command.add_argument(
            "arrivals", help="the folder in which Parquet files of sale lines arrive"
        )
        _add_stream_options(command)
    command = _add_command(
        subparsers,
        "stream_journal_balances",
        streaming.JournalBalancesStream,
        _run_ledger_stream,
    )
    _add_ledger_folders_argument(command)
    _add_stream_options(command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job named on the command line and return the exit code."""
    try:
        options = parse_options(argv)
        job = options.pop("job")
        runner = options.pop("run")
        save_path = options.pop("save", None)
        result_df = runner(job, spark or build_session(), **options)
    except (
        SourceError,
        IncompleteErasureError,
        FileNotFoundError,
        ValueError,
    ) as error:
        print(f"clinicmart: {error}", file=sys.stderr)
        return 1
    if save_path is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(save_path)
    return 0
