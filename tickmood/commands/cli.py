"""Command-line interface generated from the signatures and docstrings of the command functions."""

from __future__ import annotations

import argparse
import inspect
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickmood.commands import loads, reports, streams, training
from tickmood.session import build_session


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_PARSERS = {date: (date.fromisoformat, "YYYY-MM-DD"), timedelta: (_seconds, "SECONDS")}


def get_commands() -> dict[str, Callable]:
    """Return the command functions, keyed by subcommand name."""
    return {
        name.replace("_", "-"): function
        for module in (loads, training, reports, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_option_kwargs(hint: object, default: object) -> dict:
    kwargs = (
        {"required": True}
        if default is inspect.Parameter.empty
        else {"default": default}
    )
    if hint is bool:
        return {"action": "store_true"}
    if typing.get_origin(hint) is Sequence:
        kwargs["nargs"] = "+"
    value_type = next(iter(typing.get_args(hint)), hint)
    converter, metavar = _PARSERS.get(value_type, (value_type, None))
    help_text = f"default: {default}" if kwargs.get("default") else None
    return {**kwargs, "type": converter, "metavar": metavar, "help": help_text}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="tickmood", description="Market prices, forecasts and news sentiment."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in get_commands().items():
        description = inspect.getdoc(function)
        hints = typing.get_type_hints(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(
                flag, **_build_option_kwargs(hints[parameter.name], parameter.default)
            )
        if hints["return"] is DataFrame:
            subparser.add_argument(
                "--save-to",
                help="a new folder for all rows as JSON lines; else some are shown",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command to completion and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = get_commands()[options.pop("command")]
    save_to = options.pop("save_to", None)
    try:
        result = command(spark or build_session(), **options)
    except (ValueError, LookupError, FileNotFoundError, FileExistsError) as error:
        print(f"tickmood: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and save_to:
        result.write.json(save_to, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
    return 0
