"""Helpers for building CLI subcommands from a function's name, docstring and arguments."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from typing import Any

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from cabtally.paths import exists
from cabtally.periods import Period
from cabtally.session import build_session

Argument = tuple[str, dict[str, Any]]


class NewFolder(str):
    """A path argument that must not already exist. Validated before the command runs."""


def argument(name: str, purpose: str, **kwargs: Any) -> Argument:
    help_text = f"{purpose} (default: %(default)s)" if "default" in kwargs else purpose
    return name, {"help": help_text, **kwargs}


def period_option(
    default: str | None, name: str = "--period", purpose: str = "pickups to use"
) -> Argument:
    kwargs = {} if default is None else {"default": default}
    return argument(
        name,
        f"{purpose}: YYYY, YYYY-MM or YYYY-MM-DD..YYYY-MM-DD",
        type=_period,
        **kwargs,
    )


def _period(text: str) -> Period:
    try:
        return Period.parse(text)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


TRIP_FILES_ARG = argument("files", "a file, folder or glob of raw trip files")
TRIP_TABLE_ARG = argument("trips", "typed trips, as a Parquet table or a stored table")
OUTPUT_ARG = argument("output", "the folder to replace with the result")
NEW_OUTPUT_ARG = argument(
    "output", "a new folder for the result, a Parquet table", type=NewFolder
)
REJECTED_ARG = argument(
    "--rejected", "set unreadable lines aside in this folder instead of failing on them"
)


class Commands:
    """A group of subcommands. Each handler is called with a SparkSession and its parsed arguments."""

    def __init__(self) -> None:
        self._declared: list[tuple[Callable[..., None], tuple[Argument, ...]]] = []

    def add(self, *arguments: Argument) -> Callable:
        def register(handler: Callable[..., None]) -> Callable[..., None]:
            self._declared.append((handler, arguments))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        for handler, arguments in self._declared:
            parser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=handler.__doc__,
                description=handler.__doc__,
            )
            for name, kwargs in arguments:
                parser.add_argument(name, **kwargs)
            parser.set_defaults(run=handler)


def run_command(
    program: str, purpose: str, groups: Sequence[Commands], argv: Sequence[str] | None
) -> int:
    """Parse `argv` and run the selected command. The exit code is 2 for invalid arguments and 1 for a failed job."""
    parser = argparse.ArgumentParser(prog=program, description=purpose)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for group in groups:
        group.add_to(subparsers)
    options = vars(parser.parse_args(argv))
    handler = options.pop("run")
    try:
        spark = build_session()
        for value in options.values():
            if isinstance(value, NewFolder) and exists(spark, value):
                raise FileExistsError(f"{value} exists already")
        handler(spark, **options)
    except (ValueError, OSError, PySparkException, Py4JError) as exc:
        print(f"{program}: {exc}", file=sys.stderr)
        return 1
    return 0
