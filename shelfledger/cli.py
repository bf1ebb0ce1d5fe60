"""Run a job from the command line: ``python -m shelfledger JOB DATA_DIR [options]``."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.plans.check import inspect_history
from shelfledger.plans.curate import curate_sheet_files
from shelfledger.plans.load import load_database, load_history
from shelfledger.plans.merge import merge_year_folders
from shelfledger.sources.database import DatabaseTable
from shelfledger.sources.parquet import write_parquet

JOB_PACKAGES = ("plans", "audits", "reports", "streaming", "models")

# Jobs that read the output of upstream jobs instead of the input tables.
OUTPUT_JOBS = (merge_year_folders, inspect_history, load_history)

# Jobs that read a directory of files instead of the input tables.
FILE_JOBS = (curate_sheet_files,)

# Jobs that require the database; for other jobs it is opt-in.
DATABASE_JOBS = (load_database, load_history)

# Database settings come from the environment, to keep the password off the command line.
DATABASE_VARIABLE_PREFIX = "SHELFLEDGER_DB_"


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public ``(spark, data_dir, ...)`` functions, keyed by name."""
    jobs = {}
    for package in (
        importlib.import_module(f"shelfledger.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                parameters = list(inspect.signature(function).parameters)
                if is_public and parameters[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job, using its docstring as help and its parameters as options."""
    parser = argparse.ArgumentParser(
        prog="shelfledger", description="Daily stock history jobs."
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for job in (*find_jobs().values(), *FILE_JOBS, *OUTPUT_JOBS):
        doc = inspect.getdoc(job).replace("`", "")
        command = commands.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name == "settings" and job in DATABASE_JOBS:
                command.set_defaults(settings=database_settings())
            else:
                _add_option(command, parameter)
        command.add_argument(
            "--save", metavar="PATH", help="store the result in a new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfledger").setLevel(logging.INFO)

    builder = SparkSession.builder.appName(f"shelfledger {job.__name__}")
    result = job(builder.config("spark.ui.enabled", "false").getOrCreate(), **arguments)
    if not isinstance(result, DataFrame):
        return
    if output_path:
        write_parquet(result, output_path, mode="error")
    else:
        result.show(truncate=False)


def database_settings() -> dict[str, str | None]:
    """Read ``SHELFLEDGER_DB_URL``, ``_USER``, ``_PASSWORD``, etc. from the environment."""
    names = [field.name for field in fields(DatabaseTable)]
    return {
        name: os.environ.get(DATABASE_VARIABLE_PREFIX + name.upper()) for name in names
    }


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    default = parameter.default
    param_type = parameter.annotation
    if name == "settings":
        command.add_argument(
            "--database",
            dest=name,
            action="store_const",
            const=database_settings(),
            help=f"load into the database named by the {DATABASE_VARIABLE_PREFIX}* variables",
        )
    elif default is inspect.Parameter.empty:
        command.add_argument(name)
    else:
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif typing.get_origin(param_type) is Sequence:
            kwargs = {"type": typing.get_args(param_type)[0], "nargs": "+"}
        else:
            kwargs = {"type": date.fromisoformat if param_type is date else param_type}
        flag = f"--{name.replace('_', '-')}"
        command.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )
