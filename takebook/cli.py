"""Command-line interface: `python -m takebook JOB DATA_DIR [options]`. Options are derived from job parameters."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from takebook.registry import Job, all_jobs
from takebook.session import build_session
from takebook.sources.storage import release_scratch


def _parameters(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield the parameters exposed as CLI options, unwrapping `T | None` annotations to `T`."""
    for parameter in inspect.signature(function, eval_str=True).parameters.values():
        if parameter.name not in ("spark", "data_dir"):
            hint = parameter.annotation
            yield parameter.replace(
                annotation=get_args(hint)[0] if isinstance(hint, UnionType) else hint
            )


def _argparse_kwargs(hint: type) -> dict:
    """Return the `add_argument` keyword arguments for a type hint."""
    base_type = get_origin(hint) or hint
    if base_type is Sequence:
        return {"nargs": "+", "type": get_args(hint)[0]}
    kwargs_by_type = {
        bool: {"action": "store_true"},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        Mapping: {
            "nargs": "+",
            "type": lambda pair: pair.split("=", 1),
            "metavar": "OLD=NEW",
        },
    }
    return kwargs_by_type.get(base_type, {"type": hint})


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _parameters(function):
        if dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
            continue
        optional_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else optional_kwargs
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **kwargs,
            **_argparse_kwargs(parameter.annotation),
        )


def get_job_kwargs(function: Callable, args: argparse.Namespace) -> dict:
    """Build the keyword arguments for a job or settings dataclass from the parsed `args`."""

    def resolve_arg(name: str, hint: type) -> object:
        if dataclasses.is_dataclass(hint):
            return hint(**get_job_kwargs(hint, args))
        value = getattr(args, name)
        return dict(value or ()) if get_origin(hint) is Mapping else value

    return {
        parameter.name: resolve_arg(parameter.name, parameter.annotation)
        for parameter in _parameters(function)
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. `jobs` defaults to all registered jobs."""
    parser = argparse.ArgumentParser(
        prog="takebook", description="Run one job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument(
            "--save",
            metavar="NEW_FOLDER",
            help="write the result as Parquet instead of showing it",
        )
        command.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show (default: %(default)s)",
        )
        _add_options(command, job)
        command.set_defaults(job=job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by `args`, and save or show its result."""
    result_df: DataFrame = args.job(
        spark, args.data_dir, **get_job_kwargs(args.job, args)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=60)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job in its own Spark session and clean up its scratch tables."""
    args = build_parser(jobs).parse_args(argv)
    with build_session() as spark:
        try:
            run(spark, args)
        finally:
            release_scratch(spark)
