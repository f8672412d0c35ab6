"""Command-line interface with one subcommand per job and options derived from its parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction
from pkgutil import resolve_name
from types import ModuleType

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tallyhouse.adhoc.console import summarize_error
from tallyhouse.adhoc.questions import LanguageModel
from tallyhouse.jobs import (
    adhoc,
    analysis,
    audits,
    drilldown,
    estimates,
    load,
    predictions,
    reports,
    streams,
    transfer,
    updates,
    upkeep,
    versions,
)
from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import JdbcDatabase

Job = Callable[..., DataFrame]

JOB_MODULES = (
    load,
    reports,
    adhoc,
    transfer,
    versions,
    audits,
    updates,
    upkeep,
    analysis,
    estimates,
    streams,
    predictions,
    drilldown,
)

# argparse options for each job parameter type. Unlisted types are parsed as strings.
_OPTIONS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    Fraction: {"type": Fraction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    JdbcDatabase: {"type": JdbcDatabase.from_file, "metavar": "SETTINGS_JSON"},
    LanguageModel | None: {"type": resolve_name, "metavar": "MODULE:FUNCTION"},
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build the CLI parser. Required job parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description="Run one data job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet files"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job specified in ``argv`` and save or print its result."""
    parser = build_parser(modules)
    try:
        _run_job(**vars(parser.parse_args(argv)))
    except (OSError, ValueError, PySparkException) as error:
        parser.exit(1, f"{parser.prog}: {summarize_error(error)}\n")


def _run_job(job: Job, save: str | None, show: int, **parameters: object) -> None:
    result = job(build_session(), **parameters)
    if save:
        result.write.parquet(save)
    elif show:
        result.show(show, truncate=80)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _OPTIONS_BY_TYPE.get(parameter.annotation, {})
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    elif parameter.name == "target":
        # The default target is a temporary directory that would be deleted on exit.
        parser.add_argument("--target", required=True, help="the folder to write to")
    elif parameter.name == "name":
        parser.add_argument("--name", required=True, help="the customer's full name")
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )
