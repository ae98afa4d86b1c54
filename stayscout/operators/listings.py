"""Data quality checks for the two inputs to the revenue estimate: price and review rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    trim,
    when,
)

from stayscout.functions.dates import valid_day
from stayscout.functions.numbers import dollar_amount
from stayscout.operators.cities import MARKET_COLUMNS

DAYS_PER_MONTH = 30


def compute_revenue_coverage(listings: DataFrame) -> DataFrame:
    """Count listing rows per market with complete, missing or invalid revenue estimate inputs.

    Each row is counted once, under the first check it fails. Rows without a review rate are still
    included in the estimate with revenue 0, so many of them will understate a market's revenue.
    """
    price = col("price")
    status_conditions = {
        "unlocated": col("latitude").isNull() | col("longitude").isNull(),
        "unpriced": price.isNull() | (trim(price) == ""),
        "unreadable_price": dollar_amount(price).isNull(),
        "no_pace": col("reviews_per_month").isNull(),
        "complete": lit(True),
    }
    status = coalesce(
        *[when(condition, name) for name, condition in status_conditions.items()]
    )
    count_aggs = [
        count_if(col("fate") == name).alias(f"{name}_count")
        for name in status_conditions
    ]
    return (
        listings.withColumn("fate", status)
        .groupBy(*MARKET_COLUMNS)
        .agg(count("*").alias("row_count"), *count_aggs)
        .withColumn("complete_share", col("complete_count") / col("row_count"))
    )


def compare_review_rates(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each listing's stated reviews per month with the rate observed in its dated reviews.

    The observation period runs from the listing's first review to the latest review of any listing,
    with a minimum of one month. Duplicate reviews count once. If a listing has several stated
    rates, the highest is used.
    """
    dated_reviews = reviews.select(
        "listing_id", "id", valid_day(col("date")).alias("day")
    ).dropna()
    review_stats = dated_reviews.groupBy("listing_id").agg(
        count_distinct("id").alias("review_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    stated_rates = listings.groupBy(col("id").alias("listing_id")).agg(
        F.max("reviews_per_month").alias("stated_pace")
    )
    observed_days = datediff(dated_reviews.agg(F.max("day")).scalar(), "first_day") + 1
    observed_months = greatest(observed_days / DAYS_PER_MONTH, lit(1.0))
    return (
        stated_rates.join(review_stats, "listing_id", "left")
        .fillna({"review_count": 0})
        .withColumn("observed_pace", col("review_count") / observed_months)
    )
