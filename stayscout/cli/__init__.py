"""Command-line interface: ``python -m stayscout <command> --help``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stayscout.cli import lodging, release, sentiment, streams, study
from stayscout.cli.commands import CommandRegistry
from stayscout.plans import find_queries
from stayscout.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and save or show its result, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayscout").setLevel(logging.INFO)
    result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result_df is None:
        return
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stayscout", description="Local-market analytics on Spark."
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows of the result to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    registry = CommandRegistry(parser)
    query_parser = registry.add("query", _run_query, data="the folder of tables")
    query_parser.add_argument(
        "name", choices=find_queries(), metavar="name", help="one of %(choices)s"
    )
    for module in (release, lodging, study, sentiment, streams):
        module.register(registry)
    return parser


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    return find_queries()[args.name](spark, args.data)
