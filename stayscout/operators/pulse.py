"""The tourism pulse: venue sentiment compared with lodging sentiment, over time or by location.

Scored reviews are pre-aggregated to *totals*, the ``points`` and ``reviews`` of a group. Only
totals are joined to locations or exploded into windows. This limits skew, as a business with a
third of all reviews is one row per day, and avoids copying each review into its 30 windows.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    first,
    lit,
    sequence,
    unix_date,
)

from stayscout.functions.dates import start_of_day, to_utc_date, valid_day, year_month
from stayscout.functions.labels import tourism_status
from stayscout.functions.tokens import Lexicon
from stayscout.operators.cities import MARKET_COLUMNS
from stayscout.operators.sentiment import (
    mean_sentiment_from_totals,
    merge_total_aggs,
    score,
    sentiment_total_aggs,
)

log = logging.getLogger(__name__)

WINDOW_DAYS = 30

PULSE_SCHEMA = (
    "window_start timestamp, year_month string, venue_avg_sentiment double, "
    "lodging_avg_sentiment double, venue_review_count bigint, lodging_review_count bigint, "
    "sentiment_gap double, tourism_status string"
)
MONTHLY_SCHEMA = (
    "year_month string, lodging_avg_sentiment double, lodging_review_count bigint"
)


def score_venue_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``sentiment`` and ``day`` to venue reviews. ``day`` is null if the date is invalid."""
    return score(reviews, lexicon).withColumn("day", valid_day(col("date")))


def score_lodging_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``sentiment`` and ``day`` to lodging reviews. ``day`` is null if the date is invalid.

    Summary exports have no ``comments`` column, so their reviews score 0.
    """
    if "comments" not in reviews.columns:
        log.warning("The lodging reviews have no comments column; all of them score 0")
        reviews = reviews.withColumn("comments", lit(""))
    day = valid_day(col("date").cast("string"))
    return score(reviews, lexicon, "comments").withColumn("day", day)


def aggregate_sentiment_by_location(
    scored_reviews: DataFrame, locations: DataFrame, join_key: str, **periods: Column
) -> DataFrame:
    """Aggregate sentiment totals per location and period.

    ``locations`` has one row per ``join_key``; its other columns identify the location.
    """
    period_cols = [period.alias(name) for name, period in periods.items()]
    location_cols = [column for column in locations.columns if column != join_key]
    return (
        scored_reviews.groupBy(join_key, *period_cols)
        .agg(*sentiment_total_aggs())
        .join(locations, join_key)
        .groupBy(*location_cols, *periods)
        .agg(*merge_total_aggs())
    )


def aggregate_lodging_by_month(
    scored_reviews: DataFrame, listing_locations: DataFrame
) -> DataFrame:
    """Compute mean lodging sentiment per month, grouping invalid dates under a null month.

    ``listing_locations`` has one row per known ``listing_id``. Any other columns are grouping keys.
    """
    month = year_month(col("day"))
    totals = aggregate_sentiment_by_location(
        scored_reviews, listing_locations, "listing_id", year_month=month
    )
    return to_side_metrics(totals, "lodging")


def get_distinct_listing_ids(listings: DataFrame) -> DataFrame:
    """Return the distinct ``listing_id`` values.

    Pass the result to :func:`aggregate_lodging_by_month` to aggregate across all markets.
    """
    return listings.select(col("id").alias("listing_id")).distinct()


def aggregate_sliding_windows(
    daily_totals: DataFrame,
    agg_exprs: Sequence[Column],
    group_cols: Sequence[str] = (),
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Aggregate daily rows into sliding windows that start at every UTC midnight.

    Rows with a null ``day`` are dropped.
    """
    start_days = explode(
        sequence(unix_date("day") - (window_days - 1), unix_date("day"))
    )
    window_start = start_of_day(date_from_unix_date("first_day")).alias("window_start")
    return (
        daily_totals.withColumn("first_day", start_days)
        .groupBy(*group_cols, window_start)
        .agg(*agg_exprs)
    )


def to_side_metrics(totals: DataFrame, side: str) -> DataFrame:
    """Convert totals to ``<side>_avg_sentiment`` and ``<side>_review_count``."""
    metrics = {
        f"{side}_avg_sentiment": mean_sentiment_from_totals(),
        f"{side}_review_count": col("reviews"),
    }
    return totals.withColumns(metrics).drop("points", "reviews")


def window_month() -> Column:
    """Return the month a window is assigned to: the UTC month of ``window_start``."""
    return year_month(to_utc_date(col("window_start")))


def label_windows(
    window_totals: DataFrame,
    monthly_lodging: DataFrame,
    group_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Label each window by comparing its venue sentiment with its month's lodging sentiment.

    The columns in ``keep`` are appended to the output.
    """
    return (
        to_side_metrics(window_totals, "venue")
        .withColumn("year_month", window_month())
        .join(monthly_lodging, [*group_cols, "year_month"], "left")
        .select(
            *group_cols, "window_start", "year_month", *_comparison_columns(), *keep
        )
    )


def compute_overall_pulse(
    scored_reviews: DataFrame, monthly_lodging: DataFrame
) -> DataFrame:
    """Compute the pulse across all scored venue reviews."""
    daily_totals = (
        _filter_valid_dates(scored_reviews).groupBy("day").agg(*sentiment_total_aggs())
    )
    return label_windows(
        aggregate_sliding_windows(daily_totals, merge_total_aggs()), monthly_lodging
    )


def market_pulse(
    scored_reviews: DataFrame, business_markets: DataFrame, monthly_lodging: DataFrame
) -> DataFrame:
    """Compute the pulse per market, using each market's own monthly lodging sentiment."""
    daily_totals = aggregate_sentiment_by_location(
        _filter_valid_dates(scored_reviews),
        business_markets,
        "business_id",
        day=col("day"),
    )
    return label_windows(
        aggregate_sliding_windows(daily_totals, merge_total_aggs(), MARKET_COLUMNS),
        monthly_lodging,
        MARKET_COLUMNS,
    )


def find_status_runs(
    pulse: DataFrame, group_cols: Sequence[str] = MARKET_COLUMNS
) -> DataFrame:
    """Find the maximal runs of windows that start on consecutive days and share a status.

    Uses gaps and islands: within a run, a window's day minus its row number is constant. Expects
    one row per group and day.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols, "tourism_status").orderBy("day")
    )
    return (
        pulse.withColumn("day", to_utc_date(col("window_start")))
        .withColumn("spell", date_sub("day", row_number))
        .groupBy(*group_cols, "tourism_status", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("window_count"),
        )
        .select(*group_cols, "first_day", "last_day", "tourism_status", "window_count")
    )


def compute_seasonality(
    scored_reviews: DataFrame, markets: DataFrame, join_key: str, side: str
) -> DataFrame:
    """Compute one side's volume and sentiment per market and calendar month, across all years."""
    totals = aggregate_sentiment_by_location(
        _filter_valid_dates(scored_reviews),
        markets,
        join_key,
        month_of_year=F.month("day"),
    )
    market_review_count = F.sum("reviews").over(Window.partitionBy(*MARKET_COLUMNS))
    return totals.select(
        *MARKET_COLUMNS,
        lit(side).alias("side"),
        "month_of_year",
        col("reviews").alias("review_count"),
        (col("reviews") / market_review_count).alias("review_share"),
        mean_sentiment_from_totals().alias("avg_sentiment"),
    )


def compute_visitor_origins(scored_reviews: DataFrame) -> DataFrame:
    """Aggregate each market's reviewers by origin, the market in which they review most.

    ``scored_reviews`` needs a ``user_id`` and the market columns. Ties go to the market that sorts
    first. Both windows run on totals, with at most one row per market in a window partition.
    """
    origin_window = Window.partitionBy("user_id").orderBy(
        desc("reviews"), *MARKET_COLUMNS
    )
    origin_cols = {
        f"origin_{name}": first(name).over(origin_window) for name in MARKET_COLUMNS
    }
    origin_totals = (
        scored_reviews.groupBy("user_id", *MARKET_COLUMNS)
        .agg(*sentiment_total_aggs())
        .withColumns(origin_cols)
        .groupBy(*MARKET_COLUMNS, *origin_cols)
        .agg(count("*").alias("reviewer_count"), *merge_total_aggs())
    )
    market_review_count = F.sum("reviews").over(Window.partitionBy(*MARKET_COLUMNS))
    return origin_totals.select(
        *MARKET_COLUMNS,
        *origin_cols,
        (array(*MARKET_COLUMNS) == array(*origin_cols)).alias("is_local"),
        "reviewer_count",
        col("reviews").alias("review_count"),
        (col("reviews") / market_review_count).alias("review_share"),
        mean_sentiment_from_totals().alias("avg_sentiment"),
    )


def compare_venue_lodging_sentiment(
    venue_totals: DataFrame, lodging_totals: DataFrame, join_key: str
) -> DataFrame:
    """Compare venue and lodging sentiment for every ``join_key`` with reviews on either side."""
    return (
        to_side_metrics(venue_totals, "venue")
        .join(to_side_metrics(lodging_totals, "lodging"), join_key, "full")
        .fillna(0, ["venue_review_count", "lodging_review_count"])
        .select(join_key, *_comparison_columns())
    )


def _filter_valid_dates(scored_reviews: DataFrame) -> DataFrame:
    """Return the reviews with a valid date. Spark pushes this filter down ahead of scoring."""
    return scored_reviews.filter(col("day").isNotNull())


def _comparison_columns() -> list[Column]:
    """Return the venue and lodging metrics, the sentiment gap and the tourism status.

    The gap is negative when lodging sentiment is lower than venue sentiment.
    """
    venue = col("venue_avg_sentiment")
    lodging = col("lodging_avg_sentiment")
    return [
        venue,
        lodging,
        col("venue_review_count"),
        col("lodging_review_count"),
        (lodging - venue).alias("sentiment_gap"),
        tourism_status(venue, lodging).alias("tourism_status"),
    ]
