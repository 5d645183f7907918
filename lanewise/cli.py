"""Command-line interface. See `python -m lanewise --help` for usage."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise.jobs import JOBS, Job
from lanewise.period import Period
from lanewise.plans.nightly import NIGHTLY_REFRESHES, run_refreshes
from lanewise.plans.views import register_views
from lanewise.session import build_session
from lanewise.sources.environment import (
    Environment,
    resolve_environment,
    load_environment,
)
from lanewise.sources.formats import DELIMITED, PARQUET
from lanewise.sources.reporting import ReportingArea
from lanewise.streaming.runner import Pace

_FORMATS = {"parquet": PARQUET, "csv": DELIMITED}
_REFRESHES = {refresh.name: refresh for refresh in NIGHTLY_REFRESHES}

# Parsers for `--set` values, keyed by the job parameter's type annotation.
_VALUE_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "bool": {"true": True, "false": False}.__getitem__,
    "datetime": datetime.fromisoformat,
    "Sequence[str] | None": lambda text: text.split(",") if text else None,
    "Pace": lambda interval: Pace(interval=interval),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result or write it to files."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        site = _site(args)
        period = Period(args.as_of or datetime.now(), args.lookback_years)
        if args.command == "run":
            args.arguments = _build_job_arguments(JOBS[args.job], period, args.set)
    except (OSError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result_df = _execute_command(build_session(), site, period, args)
    if args.output:
        _FORMATS[args.format].write(result_df, args.output)
    else:
        result_df.show(args.show, truncate=False)


def _execute_command(
    spark: SparkSession, site: Environment, period: Period, args: argparse.Namespace
) -> DataFrame:
    match args.command:
        case "refresh":
            refreshes = [_REFRESHES[name] for name in args.only or _REFRESHES]
            return run_refreshes(spark, site, period, refreshes).orderBy(
                "id", ascending=False
            )
        case "log":
            return (
                ReportingArea(spark, site)
                .run_log()
                .read()
                .orderBy("id", ascending=False)
            )
        case "sql":
            register_views(spark, site, period)
            return spark.sql(args.statement)
        case _:
            return JOBS[args.job](spark, site, **args.arguments)


def _site(args: argparse.Namespace) -> Environment:
    if args.data:
        site = resolve_environment(args.data)
    else:
        site = load_environment(args.settings, args.env)
    return replace(site, reporting=args.reporting or site.reporting)


def _build_job_arguments(
    job: Job, period: Period, settings: Sequence[str]
) -> dict[str, object]:
    parameters = inspect.signature(job).parameters
    parsers = {
        name: _VALUE_PARSERS[parameter.annotation]
        for name, parameter in parameters.items()
        if parameter.annotation in _VALUE_PARSERS
    }
    job_kwargs = {"period": period} if "period" in parameters else {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in parsers:
            valid_names = ", ".join(parsers) or "none"
            raise ValueError(
                f"{job.__name__} has no setting '{name}'; its settings: {valid_names}"
            )
        try:
            job_kwargs[name] = parsers[name](raw_value)
        except (KeyError, ValueError):
            raise ValueError(f"'{raw_value}' is not a valid value for {name}") from None
    return job_kwargs


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    source_group = common.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--env", help="an environment of the settings file")
    source_group.add_argument(
        "--data", metavar="FOLDER", help="a folder that holds all source tables"
    )
    common.add_argument(
        "--settings", default="environments.toml", help="default: %(default)s"
    )
    common.add_argument(
        "--reporting", metavar="FOLDER", help="use this reporting area instead"
    )
    common.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the reporting moment; default: now",
    )
    common.add_argument(
        "--lookback-years", type=int, default=2, help="default: %(default)s"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print; default: %(default)s"
    )
    common.add_argument(
        "--output", metavar="FOLDER", help="write all rows to this new folder"
    )
    common.add_argument(
        "--format", choices=_FORMATS, default="parquet", help="format of --output"
    )

    parser = argparse.ArgumentParser(
        prog="lanewise", description="Sample tracking and lane billing reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")
    refresh = subparsers.add_parser(
        "refresh", parents=[common], help="rebuild the stored reports"
    )
    refresh.add_argument(
        "--only", action="append", choices=_REFRESHES, help="default: all"
    )
    run = subparsers.add_parser("run", parents=[common], help="run one job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job",
    )
    sql = subparsers.add_parser(
        "sql", parents=[common], help="query the sources and the reports"
    )
    sql.add_argument("statement")
    subparsers.add_parser(
        "log", parents=[common], help="show the log of refresh attempts"
    )
    return parser
