"""Helpers for registering CLI subcommands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

type Command = Callable[[SparkSession, Namespace], DataFrame | None]


class CommandRegistry:
    """Registry of subcommands for an argument parser."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(metavar="command", required=True)

    def add(self, name: str, run: Command, **path_options: str) -> ArgumentParser:
        """Add a subcommand with ``run``'s docstring as help and a required path per keyword."""
        subparser = self._parsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return subparser


def parquet_table_locations(*table_names: str) -> dict[str, str]:
    """Build :meth:`CommandRegistry.add` path options for the given typed Parquet tables."""
    return {name: f"the {name} table, as Parquet" for name in table_names}


def positive(text: str) -> int:
    """Parse a positive integer argument, such as a count or size."""
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)
