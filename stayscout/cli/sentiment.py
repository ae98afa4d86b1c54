"""Batch sentiment scoring commands, and input helpers shared with the streaming commands."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from stayscout.cli.commands import CommandRegistry, parquet_table_locations
from stayscout.cli.lodging import DOWNLOADS
from stayscout.functions.tokens import Lexicon
from stayscout.jobs import lodging_months
from stayscout.operators import estimates, pulse, sentiment
from stayscout.sources.downloads import read_downloads
from stayscout.sources.filesystem import FileStore
from stayscout.sources.reports import write_report
from stayscout.sources.tables import read_as_table
from stayscout.sources.word_lists import read_word_list

_RULES = {
    "plain": sentiment.score,
    "emphasis": sentiment.score_with_emphasis,
    "all": sentiment.score_with_all_rules,
}


def register(registry: CommandRegistry) -> None:
    """Register the sentiment subcommands."""
    score_parser = registry.add("score", _run_score, texts="any Parquet table")
    add_lexicon_arguments(score_parser)
    score_parser.add_argument("--column", default="text", help="the column to score")
    score_parser.add_argument(
        "--rules", choices=_RULES, default="plain", help="which rules to apply"
    )
    review_options = parquet_table_locations("reviews")
    backfill_parser = registry.add(
        "backfill", _run_backfill, **review_options, output="the report to replace"
    )
    add_lexicon_arguments(backfill_parser)
    add_lodging_arguments(backfill_parser)


def add_lexicon_arguments(parser: ArgumentParser) -> None:
    """Add the options used by :func:`read_lexicon`."""
    help_text = "the lexicon table as Parquet, or a text file of words and weights"
    parser.add_argument("--lexicon", required=True, metavar="PATH", help=help_text)
    parser.add_argument(
        "--delimiter", default="\t", help="of that text file; by default a tab"
    )


def add_lodging_arguments(parser: ArgumentParser) -> None:
    """Add the options used by :func:`read_lodging`."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--downloads", metavar="PATH", help=DOWNLOADS)
    source_group.add_argument(
        "--lodging", nargs=2, metavar=("REVIEWS", "LISTINGS"), help="as Parquet"
    )
    parser.add_argument(
        "--sample", type=float, help="score only this share of lodging reviews"
    )


def read_lodging(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    """Read lodging reviews (optionally sampled) and listings from downloads or Parquet."""
    if args.downloads:
        reviews_df, listings_df = lodging_months.parse_downloaded_tables(
            read_downloads(spark, args.downloads)
        )
    else:
        reviews_df, listings_df = (spark.read.parquet(path) for path in args.lodging)
    if args.sample:
        reviews_df = reviews_df.sample(args.sample, estimates.SAMPLE_SEED)
    return reviews_df, listings_df


def read_lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    """Load the lexicon. A single file is read as text unless it has a ``.parquet`` extension."""
    is_file = FileStore(spark, args.lexicon).is_file(args.lexicon)
    if is_file and not args.lexicon.endswith(".parquet"):
        return sentiment.load_lexicon(
            read_word_list(spark, args.lexicon, args.delimiter)
        )
    return sentiment.load_lexicon(read_as_table(spark, args.lexicon, "lexicon"))


def _run_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a sentiment score between -1 and 1 to every row of a table."""
    texts_df = spark.read.parquet(args.texts)
    return _RULES[args.rules](texts_df, read_lexicon(spark, args), args.column)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the full tourism pulse history from stored reviews in a single batch."""
    lexicon = read_lexicon(spark, args)
    monthly_df = lodging_months.build_monthly_table(*read_lodging(spark, args), lexicon)
    scored_df = pulse.score_venue_reviews(
        read_as_table(spark, args.reviews, "reviews"), lexicon
    )
    write_report(
        pulse.compute_overall_pulse(scored_df, monthly_df), args.output, "window_start"
    )
