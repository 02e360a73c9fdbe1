"""Command-line interface that exposes each job as a subcommand, with arguments derived from its signature."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from riskloom.plans import (
    applications,
    baselines,
    cohorts,
    ensembles,
    evaluation,
    exploration,
    generated,
    history,
    ingest,
    lasso,
    matrix,
    rollups,
    screening,
    tuning,
)
from riskloom.session import build_session, local_session
from riskloom.sources.store import Store
from riskloom.streaming import jobs as incremental

_PREPARATION_MODULES = (
    ingest,
    applications,
    history,
    rollups,
    generated,
    matrix,
    cohorts,
    exploration,
    screening,
)
_MODELLING_MODULES = (evaluation, baselines, lasso, ensembles, tuning)
_LENDING_MODULES = (*_PREPARATION_MODULES, *_MODELLING_MODULES, incremental)


def find_jobs(
    modules: Sequence[types.ModuleType] = _LENDING_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions, other than ``read_*``, that take ``spark`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and "spark" in function.__annotations__
        and function.__annotations__["return"] is DataFrame
    }


def build_parser(
    modules: Sequence[types.ModuleType] = _LENDING_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk features and models on Apache Spark."
    )
    parser.add_argument(
        "--local",
        metavar="MEMORY",
        help="run on all cores of this machine with so much memory, as 8g",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = inspect.signature(job).parameters
        for parameter in list(parameters.values())[1:]:
            _add_argument(subparser, parameter)
        if "out_dir" not in parameters:
            subparser.add_argument("--out-dir")
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    default = parameter.default
    if isinstance(arg_type, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
        return
    if arg_type is bool:
        options = {"action": argparse.BooleanOptionalAction}
    elif is_dataclass(arg_type):
        options = {"type": partial(_changed_settings, default), "metavar": "JSON"}
    elif typing.get_origin(arg_type) is tuple:
        options = {"type": typing.get_args(arg_type)[0], "nargs": "+"}
    else:
        options = {"type": arg_type}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **options)


def _changed_settings(default, text: str):
    overrides = json.loads(text).items()
    return replace(
        default,
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides
        }
    )


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[types.ModuleType] = _LENDING_MODULES,
) -> None:
    """Run a job and show its first rows. If ``out_dir`` is set, write a batch job's full output to ``result`` there."""
    options = vars(build_parser(modules).parse_args(argv))
    job = find_jobs(modules)[options.pop("job")]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    spark = (
        local_session(memory=options["local"]) if options["local"] else build_session()
    )
    result_df = job(
        spark,
        **{
            name: value
            for name, value in options.items()
            if name in job.__annotations__
        }
    )
    if options["out_dir"] and job.__module__ != incremental.__name__:
        result_df = Store(spark, options["out_dir"]).write("result", result_df)
    result_df.show()
