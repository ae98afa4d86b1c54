"""City-level queries on businesses, reviews and reviewers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit, octet_length

from stayscout.functions.places import CANADIAN_PROVINCES
from stayscout.jobs.stored_tables import store_reviews_by_market
from stayscout.operators import cities, estimates
from stayscout.scratch import create_scratch_dir
from stayscout.sources.tables import Tables

STUDY_CITIES = ("Marrowgate", "Sainte-Orvélie", "Fairlume")


def business_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each business to one city and state, and count its distinct locations."""
    return cities.get_business_markets_with_conflicts(
        Tables(spark, data_dir)["businesses"]
    )


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's region, business count and whether it is large enough to analyse."""
    return cities.profile_cities(Tables(spark, data_dir)["businesses"])


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten city names by business count."""
    return cities.get_largest_cities(Tables(spark, data_dir)["businesses"])


def city_folder_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's path-safe folder name and the number of cities that collide on it."""
    return cities.check_folder_collisions(Tables(spark, data_dir)["businesses"])


def city_region_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each city's region from its first business and count the rows this misclassifies."""
    return cities.check_regions(Tables(spark, data_dir)["businesses"])


def city_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, distinct reviewers and reviewed businesses per city."""
    return cities.count_reviews(_load_reviews_with_market(spark, data_dir))


def approx_city_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and approximate distinct reviewers per city, to size per-city user tables."""
    return estimates.estimate_market_reviewers(
        _load_reviews_with_market(spark, data_dir)
    )


def reviewers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and city in which they reviewed a business."""
    users = Tables(spark, data_dir)["reviewers"]
    return cities.assign_user_markets(_load_reviews_with_market(spark, data_dir), users)


def named_city_reviews(
    spark: SparkSession, data_dir: str, city_names: Sequence[str] = STUDY_CITIES
) -> DataFrame:
    """Return reviews for ``city_names`` in any state, or for all cities if it is empty."""
    return _load_reviews_with_market(spark, data_dir, city_names).drop(
        "useful", "funny", "cool"
    )


def split_match_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed, matched, filtered and unmatched rows per entity for the Canadian split."""
    tables = Tables(spark, data_dir)
    return cities.count_matches(
        tables["businesses"],
        tables["reviews"],
        tables["checkins"],
        tables["reviewers"],
        CANADIAN_PROVINCES,
    )


def write_reviews_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reviews partitioned by state, city and year, then read back per-partition statistics."""
    tables = Tables(spark, data_dir)
    output_path = f"{create_scratch_dir(spark)}/reviews"
    stored_reviews = store_reviews_by_market(
        tables["reviews"], tables["businesses"], output_path
    )
    return stored_reviews.groupBy("city", "state", "year").agg(
        count("*").alias("row_count"),
        count_distinct("review_id").alias("review_count"),
        F.sum(coalesce(octet_length("text"), lit(0))).alias("text_bytes"),
    )


def _load_reviews_with_market(
    spark: SparkSession, data_dir: str, city_names: Sequence[str] = ()
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return cities.assign_review_markets(
        tables["reviews"], tables["businesses"], city_names
    )
