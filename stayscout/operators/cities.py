"""City-level operators: market assignment, city sizes and review activity per market."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    map_from_entries,
    row_number,
    struct,
    when,
)

from stayscout.functions.places import (
    city_or_unknown,
    first_state,
    sanitize_path_segment,
    non_null_location_columns,
    region,
)
from stayscout.operators.joins import join_lookup

MARKET_COLUMNS = ("city", "state")
LARGE_CITY_MIN_BUSINESSES = 100


def resolve_market_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum ``(city, state)`` pair for each key, comparing by city first."""
    return (
        df.groupBy(key)
        .agg(F.min(struct(*MARKET_COLUMNS)).alias("home"))
        .select(key, "home.*")
    )


def get_business_markets(businesses: DataFrame) -> DataFrame:
    """Return one market per ``business_id``, so joining to the result never duplicates rows."""
    return resolve_market_per_key(
        businesses.withColumns(non_null_location_columns()), "business_id"
    )


def get_listing_markets(listings: DataFrame) -> DataFrame:
    """Return one market per ``listing_id``."""
    return resolve_market_per_key(
        listings.withColumnRenamed("id", "listing_id"), "listing_id"
    )


def get_business_markets_with_conflicts(businesses: DataFrame) -> DataFrame:
    """Like :func:`get_business_markets`, plus ``place_count``, which exceeds 1 if markets conflict."""
    locations = (
        businesses.withColumns(non_null_location_columns())
        .select("business_id", *MARKET_COLUMNS)
        .distinct()
    )
    return (
        locations.groupBy("business_id")
        .agg(
            F.min(struct(*MARKET_COLUMNS)).alias("home"),
            count("*").alias("place_count"),
        )
        .select("business_id", "home.*", "place_count")
    )


def profile_cities(
    businesses: DataFrame, large_city_threshold: int = LARGE_CITY_MIN_BUSINESSES
) -> DataFrame:
    """Return the region and size of each market. A business listed in two markets counts in both."""
    return (
        businesses.withColumns(non_null_location_columns())
        .groupBy(*MARKET_COLUMNS)
        .agg(count("*").alias("row_count"), _business_count())
        .select(
            *MARKET_COLUMNS,
            region(col("state")).alias("region"),
            "row_count",
            "business_count",
            (col("business_count") >= large_city_threshold).alias("is_large"),
        )
    )


def get_largest_cities(businesses: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top city names by business count, ranked from 1 with ties broken by name."""
    sort_order = (desc("business_count"), asc("city"))
    top_cities = _count_businesses_by_city(businesses).orderBy(*sort_order).limit(top_n)
    return top_cities.select(
        row_number().over(Window.orderBy(*sort_order)).alias("city_rank"), "*"
    )


def check_folder_collisions(businesses: DataFrame) -> DataFrame:
    """Return each city's sanitized folder name and the number of city names that map to it."""
    return (
        _count_businesses_by_city(businesses)
        .select(
            "city", sanitize_path_segment(col("city")).alias("folder"), "business_count"
        )
        .withColumn("cities_in_folder", count("*").over(Window.partitionBy("folder")))
    )


def check_regions(businesses: DataFrame) -> DataFrame:
    """Derive each city name's region from its first business and count rows in other regions."""
    row_region = region(col("state"))
    rows_by_region = map_from_entries(
        array(
            [
                struct(lit(name), count_if(row_region == name))
                for name in ("Canada", "US", "Other")
            ]
        )
    )
    cities = businesses.groupBy(_normalized_city()).agg(
        first_state(col("business_id"), col("state")).alias("first_state"),
        count("*").alias("row_count"),
        rows_by_region.alias("rows_by_region"),
    )
    misplaced_count = col("row_count") - col("rows_by_region")[col("region")]
    return cities.withColumn("region", region(col("first_state"))).select(
        "city",
        "first_state",
        "region",
        "row_count",
        misplaced_count.alias("misplaced_count"),
    )


def assign_review_markets(
    reviews: DataFrame, businesses: DataFrame, city_names: Sequence[str] = ()
) -> DataFrame:
    """Inner-join reviews to their business's market, filtering to ``city_names`` if given."""
    business_markets = get_business_markets(businesses)
    if city_names:
        business_markets = business_markets.filter(col("city").isin(*city_names))
    return join_lookup(reviews, business_markets, "business_id").select(
        *MARKET_COLUMNS, *reviews.columns
    )


def count_reviews(market_reviews: DataFrame) -> DataFrame:
    """Count reviews, distinct reviewers and distinct reviewed businesses per market.

    The distinct counts run separately: in one aggregation, Spark would expand every review into
    three rows.
    """

    def count_distinct_per_market(key: str, output_col: str) -> DataFrame:
        grouped_counts = (
            market_reviews.groupBy(*MARKET_COLUMNS, key)
            .count()
            .groupBy(*MARKET_COLUMNS)
        )
        return grouped_counts.agg(
            F.sum("count").alias("review_count"), count(key).alias(output_col)
        )

    business_counts = count_distinct_per_market("business_id", "business_count").drop(
        "review_count"
    )
    return count_distinct_per_market("user_id", "reviewer_count").join(
        business_counts, list(MARKET_COLUMNS)
    )


def assign_user_markets(market_reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user in ``users`` once for every market in which they wrote a review."""
    review_counts = market_reviews.groupBy(*MARKET_COLUMNS, "user_id").agg(
        count("*").alias("reviews_in_city")
    )
    user_names = users.select("user_id", "name").distinct()
    return review_counts.join(user_names, "user_id").select(
        *MARKET_COLUMNS, "user_id", "name", "reviews_in_city"
    )


def count_matches(
    businesses: DataFrame,
    reviews: DataFrame,
    checkins: DataFrame,
    users: DataFrame,
    states: Sequence[str],
) -> DataFrame:
    """Count the matched, filtered and unmatched rows per entity for a split on ``states``."""
    flagged_businesses = businesses.groupBy("business_id").agg(
        (count_if(col("state").isin(*states)) > 0).alias("selected"),
        count("*").alias("count"),
    )
    business_flags = flagged_businesses.drop("count")
    flagged_reviews = join_lookup(reviews, business_flags, "business_id", "left")
    user_flags = flagged_reviews.groupBy("user_id").agg(
        bool_or("selected").alias("selected")
    )
    flagged_by_entity = {
        "business": flagged_businesses,
        "review": flagged_reviews.withColumn("count", lit(1)),
        "checkin": checkins.groupBy("business_id")
        .count()
        .join(business_flags, "business_id", "left"),
        "user": users.groupBy("user_id").count().join(user_flags, "user_id", "left"),
    }
    return reduce(
        DataFrame.unionByName,
        (_count_match_outcomes(*item) for item in flagged_by_entity.items()),
    )


def _count_match_outcomes(entity: str, flagged_rows: DataFrame) -> DataFrame:
    """Return one row of counts, even for empty input. ``selected`` is null for unknown businesses."""
    selected = col("selected")
    conditions = {
        "processed_count": lit(True),
        "matched_count": selected,
        "filtered_count": ~selected,
        "unmatched_count": selected.isNull(),
    }
    count_aggs = [
        coalesce(F.sum(when(condition, col("count"))), lit(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return flagged_rows.agg(lit(entity).alias("entity"), *count_aggs)


def _count_businesses_by_city(businesses: DataFrame) -> DataFrame:
    return businesses.groupBy(_normalized_city()).agg(_business_count())


def _normalized_city() -> Column:
    return city_or_unknown(col("city")).alias("city")


def _business_count() -> Column:
    return count_distinct("business_id").alias("business_count")
