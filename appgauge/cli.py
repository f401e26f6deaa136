"""CLI for running scheduled and individual jobs by name, with a given run time, input and output."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from appgauge.catalog import JOBS, JOBS_BY_DOMAIN
from appgauge.clock import as_utc
from appgauge.folders import Folder
from appgauge.plans.schedule import SCHEDULED_JOBS, run_scheduled_jobs
from appgauge.session import build_session
from appgauge.sinks.tables import store
from appgauge.sources.checks import validate_table_schemas
from appgauge.sources.logs import input_database
from appgauge.sources.schemas import TABLE_SCHEMAS, SchemaError
from appgauge.workspace import scratch_space

Job = Callable[..., DataFrame]

_OPTION_PARSERS: dict[type, Callable[[str], Any]] = {
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    timedelta: lambda text: timedelta(minutes=float(text)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments and input schemas, then run the requested jobs, scheduled jobs first."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    clock = as_utc(args.clock or datetime.now(timezone.utc))
    jobs = [JOBS[name] for name in args.names if name in JOBS]
    try:
        options = resolve_job_options(jobs, clock, dict(args.set))
    except ValueError as error:
        parser.error(str(error))

    spark = build_session()
    scheduled_job_names = [name for name in args.names if name in SCHEDULED_JOBS]
    try:
        _validate_input(spark, args.input)
        if scheduled_job_names:
            run_scheduled_jobs(
                spark, args.input, args.output, clock, scheduled_job_names
            )
        for job in jobs:
            run_job(spark, job, args.input, args.output, options[job])
    except SchemaError as error:
        parser.exit(1, f"{error}\n")


def run_job(
    spark: SparkSession, job: Job, source: str, output: str, options: Mapping[str, Any]
) -> None:
    """Run a job and write its result to `<output>/<job name>`, unless the job manages its own output tables."""
    manages_output = len(inspect.signature(job).parameters) - len(_options_of(job)) > 2
    with scratch_space(spark):
        if manages_output:
            job(spark, source, output, **options)
        else:
            store(job(spark, source, **options), f"{output}/{job.__name__}")


def resolve_job_options(
    jobs: Sequence[Job], clock: datetime, settings: Mapping[str, str]
) -> dict[Job, dict[str, Any]]:
    """Return the `clock`, `run_date` and `--set` options each job accepts, parsed to their declared types."""
    unknown = set(settings).difference(*map(_options_of, jobs))
    if unknown:
        raise ValueError(f"none of the named jobs takes {', '.join(sorted(unknown))}")
    raw_options = {
        "clock": clock.isoformat(),
        "run_date": clock.date().isoformat(),
        **settings,
    }
    return {
        job: {
            name: _read(raw_options[name], kind)
            for name, kind in _options_of(job).items()
            if name in raw_options
        }
        for job in jobs
    }


def _options_of(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.annotation
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _read(text: str, kind: Any) -> Any:
    if get_origin(kind) is UnionType:
        return _read(text, get_args(kind)[0]) if text else None
    if get_origin(kind) is Sequence:
        return [_read(part, get_args(kind)[0]) for part in text.split(",")]
    if get_origin(kind) is Mapping:
        return json.loads(text)
    try:
        return _OPTION_PARSERS.get(kind, kind)(text)
    except (KeyError, ValueError):
        raise ValueError(f"{text!r} is not a valid {kind.__name__}") from None


def _validate_input(spark: SparkSession, source: str) -> None:
    if database := input_database(source):
        validate_table_schemas(
            spark,
            source,
            [
                table
                for table in TABLE_SCHEMAS
                if spark.catalog.tableExists(f"{database}.{table}")
            ],
        )
    elif not source.startswith("jdbc:"):
        folder = Folder(spark, source)
        validate_table_schemas(
            spark,
            source,
            [table for table in TABLE_SCHEMAS if folder.has(f"{table}.parquet")],
        )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    help_sections = [
        f"Routines, which run side by side:\n  {', '.join(SCHEDULED_JOBS)}"
    ]
    for domain, jobs in JOBS_BY_DOMAIN.items():
        lines = (
            f"  {job.__name__} {' '.join(f'[{name}]' for name in _options_of(job))}".rstrip()
            for job in jobs
        )
        help_sections.append("\n".join([f"{domain}:", *lines]))
    parser = argparse.ArgumentParser(
        "appgauge",
        description="Product analytics for a feed and a messenger.",
        epilog="\n\n".join(help_sections),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "names",
        nargs="+",
        choices=[*SCHEDULED_JOBS, *JOBS],
        metavar="NAME",
        help="a routine or a job",
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of the input tables, or catalog:DATABASE",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for tables, checkpoints and the outbox",
    )
    parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="the time of the run, in UTC (default: now)",
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the named jobs; lists are comma-separated, mappings are JSON and durations are minutes",
    )
    return parser
