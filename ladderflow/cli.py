"""CLI that exposes each public function of a module (default: :mod:`ladderflow.commands`) as a subcommand."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from importlib import import_module
from types import ModuleType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import SparkSession

import ladderflow
from ladderflow import commands
from ladderflow.session import build_session


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    module: ModuleType = commands,
) -> None:
    """Run a command and show or save the DataFrame it returns, if any."""
    arguments = vars(build_parser(module).parse_args(argv))
    command, master, num_rows, save_path = (
        arguments.pop(name) for name in ("command", "master", "rows", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(ladderflow.__name__).setLevel(logging.INFO)

    result_df = command(spark or build_session(master), **arguments)
    if result_df is not None and save_path:
        result_df.write.parquet(save_path)
    elif result_df is not None:
        result_df.show(num_rows, truncate=False)


def build_parser(module: ModuleType = commands) -> argparse.ArgumentParser:
    """Build a parser that maps positional parameters to arguments and keyword-only parameters to options."""
    package = import_module(module.__package__)
    parser = argparse.ArgumentParser(
        prog=package.__name__, description=package.__doc__.splitlines()[0]
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder instead"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in vars(module).items():
        if (
            inspect.isfunction(command)
            and command.__module__ == module.__name__
            and not name.startswith("_")
        ):
            doc = inspect.getdoc(command)
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=doc.splitlines()[0], description=doc
            )
            subparser.set_defaults(command=command)
            _, *parameters = inspect.signature(command).parameters.values()
            for parameter in parameters:
                is_option = parameter.kind is parameter.KEYWORD_ONLY
                arg_name = (
                    f"--{parameter.name.replace('_', '-')}"
                    if is_option
                    else parameter.name
                )
                subparser.add_argument(arg_name, **_argument_settings(parameter))
    return parser


def _argument_settings(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    settings: dict[str, Any] = (
        {"type": annotation} if annotation in (int, float) else {}
    )
    if get_origin(annotation) is Literal:
        settings["choices"] = get_args(annotation)
    if get_origin(annotation) is Sequence:
        settings["nargs"] = "+"
    if parameter.default is not parameter.empty:
        settings |= {
            "default": parameter.default,
            "help": "default: %(default)s" if parameter.default else None,
        }
    return settings
