"""Build the monthly lodging sentiment table that pulse jobs compare against."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stayscout.functions.tokens import Lexicon
from stayscout.operators import pulse
from stayscout.operators.cities import get_listing_markets
from stayscout.sources import downloads
from stayscout.sources.tables import create_small_df

log = logging.getLogger(__name__)


def build_monthly_table(
    reviews: DataFrame, listings: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Eagerly compute monthly lodging sentiment and log the number of reviews with invalid dates.

    The result has one row per calendar month and is materialized, so a stream can join it in every
    micro-batch without rereading the source data.
    """
    scored = pulse.score_lodging_reviews(reviews, lexicon)
    monthly_rows = pulse.aggregate_lodging_by_month(
        scored, pulse.get_distinct_listing_ids(listings)
    ).collect()
    invalid_date_count = sum(
        row.lodging_review_count for row in monthly_rows if row.year_month is None
    )
    log.info("%d lodging reviews were left out for an invalid date", invalid_date_count)
    valid_rows = [row for row in monthly_rows if row.year_month is not None]
    return create_small_df(reviews.sparkSession, valid_rows, pulse.MONTHLY_SCHEMA)


def build_monthly_table_by_market(
    reviews: DataFrame, listings: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Build the monthly table per market. It grows with the market count, so it isn't collected."""
    scored = pulse.score_lodging_reviews(reviews, lexicon)
    return pulse.aggregate_lodging_by_month(scored, get_listing_markets(listings))


def parse_downloaded_tables(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse lodging reviews and listings from downloaded files for :func:`build_monthly_table`.

    Each archive is decompressed by a single task, so the reviews are rebalanced before scoring.
    """
    reviews = downloads.parse_lodging_reviews(files).withColumnRenamed(
        "review_date", "date"
    )
    return reviews.hint("rebalance"), downloads.parse_listings(files)


def build_monthly_table_or_empty(
    spark: SparkSession, build_table: Callable[[], DataFrame]
) -> DataFrame:
    """Return ``build_table()``, or an empty table on a Spark error, as pulse jobs only need venues."""
    try:
        return build_table()
    except (PySparkException, Py4JJavaError) as error:
        log.error("Could not load the lodging data; running on without it: %s", error)
        return create_small_df(spark, [], pulse.MONTHLY_SCHEMA)
