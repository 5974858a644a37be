"""Command-line interface: ``python -m obsync JOB --data-dir DIR --out-dir DIR``.

Options are generated from each job's signature, so ``python -m obsync JOB --help`` always matches the function.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from obsync import audits, models, plans, streaming
from obsync.runs import DayRange, Run
from obsync.session import build_session
from obsync.sinks.workspace import Workspace
from obsync.sources.database import Database
from obsync.sources.service import HttpTransport, Service
from obsync.specs import SOURCES
from obsync.streaming.runner import Pace

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function in a job package that takes ``spark`` first."""
    modules = [
        import_module(module_info.name)
        for package in (plans, audits, models, streaming)
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in _get_parameters(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, save its result under ``results`` in the output directory, and show the first rows."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("obsync").setLevel(logging.INFO)
    job_kwargs = job_arguments(options)
    spark = build_session(options.master)
    result = options.job(spark, **job_kwargs)
    Workspace(spark, options.out_dir).table("results", options.job.__name__).replace(
        result
    ).show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="obsync", description="Keep station observations in step with a service."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--out-dir", required=True, help="the folder to write to"
        )
        subparser.add_argument(
            "--master", help="the Spark master; leave out under spark-submit"
        )
        for parameter in _get_parameters(job).values():
            if parameter.name not in ("spark", "out_dir"):
                _add_options(subparser, parameter)
    return parser


def job_arguments(options: argparse.Namespace) -> dict[str, object]:
    """Build the keyword arguments for the selected job, excluding ``spark``."""
    return {
        name: _resolve_argument(name, options)
        for name in _get_parameters(options.job)
        if name != "spark"
    }


def _add_options(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    range_kwargs = {"type": _day_or_moment, "metavar": "YYYY-MM-DD[THH:MM:SS]"}
    flag = f"--{parameter.name.replace('_', '-')}"
    match parameter.name:
        case "data_dir":
            parser.add_argument(
                flag, required=True, help="the folder of the input tables"
            )
        case "run":
            parser.add_argument(
                "--run-date", **date_kwargs, default=date.today(), help="default: today"
            )
            parser.add_argument(
                "-s",
                "--start",
                **range_kwargs,
                help="default: 31 days before the run date",
            )
            parser.add_argument(
                "-e", "--end", **range_kwargs, help="default: the run date"
            )
        case "days":
            parser.add_argument("-s", "--start", **range_kwargs)
            parser.add_argument("-e", "--end", **range_kwargs)
        case "cut_off" | "first_mark":
            datetime_kwargs = {
                "type": datetime.fromisoformat,
                "metavar": "YYYY-MM-DDTHH:MM:SS",
            }
            parser.add_argument(
                flag, **datetime_kwargs, required=parameter.default is not None
            )
        case "run_date":
            parser.add_argument(
                flag, **date_kwargs, default=date.today(), help="default: today"
            )
        case "first_date":
            parser.add_argument(flag, **date_kwargs, required=True)
        case "stations":
            parser.add_argument(flag, nargs="+", metavar="ID", help="default: all")
        case "source":
            parser.add_argument(
                flag, required=True, choices=[source.name for source in SOURCES]
            )
        case "pace":
            parser.add_argument(
                "--files-per-batch", type=int, help="default: all waiting files"
            )
            parser.add_argument(
                "--poll-seconds",
                type=float,
                help="keep running; default: stop when no file waits",
            )
        case "database" | "service":
            parser.add_argument(
                flag,
                required=True,
                type=Path,
                metavar="FILE",
                help="its settings, as JSON",
            )
        case _ if parameter.default is parameter.empty:
            parser.add_argument(flag, required=True)
        case _ if isinstance(parameter.default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        case _:
            value_type = str if parameter.default is None else type(parameter.default)
            parser.add_argument(
                flag,
                type=value_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _resolve_argument(name: str, options: argparse.Namespace) -> object:
    match name:
        case "run":
            return Run(options.run_date, options.start, options.end)
        case "days":
            return DayRange.between(options.start, options.end)
        case "source":
            return next(source for source in SOURCES if source.name == options.source)
        case "pace":
            return Pace(options.files_per_batch, options.poll_seconds)
        case "database":
            return Database(**json.loads(options.database.read_text()))
        case "service":
            settings = json.loads(options.service.read_text())
            return Service(HttpTransport(**settings.pop("http")), **settings)
        case _:
            return getattr(options, name)


def _day_or_moment(text: str) -> date | datetime:
    return (
        date.fromisoformat(text)
        if len(text) <= len("YYYY-MM-DD")
        else datetime.fromisoformat(text)
    )


def _get_parameters(job: Job) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(job).parameters)
