"""Queries over a raw release: profile it, split it by city, convert it and merge it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from stayscout.functions.places import CANADIAN_PROVINCES, US_STATES
from stayscout.jobs import stored_tables
from stayscout.jobs.city_conversion import ConversionResult, convert_cities
from stayscout.jobs.city_split import (
    CANADIAN_CITIES,
    LARGE_US_CITIES,
    CityFilter,
    split_lines,
)
from stayscout.operators import release
from stayscout.scratch import create_scratch_dir, temporary_folder
from stayscout.sources.city_folders import CITY_FOLDER
from stayscout.sources.tables import Tables


def dump_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each release file with its entity and its line, malformed line and byte counts."""
    return release.summarise_files(_lines(spark, data_dir))


def infer_dump_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each entity's fields, reporting inferred types and non-null counts."""
    return release.profile_fields(_lines(spark, data_dir))


def quarantine_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that cannot be routed to a city and return them with rejection reasons."""
    return stored_tables.quarantine(
        _lines(spark, data_dir), f"{create_scratch_dir(spark)}/quarantine"
    )


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the release's reviews into typed columns, including the partition year."""
    return release.parse_reviews(_lines(spark, data_dir))


def parse_business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full business records partitioned by state and return their main columns."""
    table_path = f"{create_scratch_dir(spark)}/businesses"
    return stored_tables.store_business_lines(
        _lines(spark, data_dir), table_path
    ).select(
        "line_id",
        "business_id",
        "name",
        "city",
        "state",
        "latitude",
        "longitude",
        "stars",
        "review_count",
        "monday_hours",
        "parking_lot",
    )


def split_dump_canada(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the release by Canadian city and return line and byte counts per entity and city."""
    return split_lines(
        _lines(spark, data_dir), f"{create_scratch_dir(spark)}/cities", CANADIAN_CITIES
    )


def split_dump_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the release by US city (at least 100 businesses) and return the split report."""
    return split_lines(
        _lines(spark, data_dir), f"{create_scratch_dir(spark)}/cities", LARGE_US_CITIES
    )


def convert_city_folders_canada(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the Canadian cities, convert them to Parquet and report each table's status."""
    return _split_and_convert(
        spark, data_dir, CANADIAN_PROVINCES, declared_reviews=False
    ).outcomes()


def convert_city_folders_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the US cities, convert them to Parquet and list the partitions written."""
    return _split_and_convert(
        spark, data_dir, US_STATES, declared_reviews=True
    ).partitions()


def business_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new and changed businesses against the stored table before loading the release."""
    return release.detect_business_changes(
        _lines(spark, data_dir), Tables(spark, data_dir)["businesses"]
    )


def refresh_city_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write businesses by city, refresh the Canadian cities from the release and return counts."""
    table_path = f"{create_scratch_dir(spark)}/businesses"
    stored_tables.store_businesses(Tables(spark, data_dir)["businesses"], table_path)
    refreshed_df = stored_tables.refresh_cities(
        _lines(spark, data_dir), table_path, CANADIAN_CITIES
    )
    return refreshed_df.groupBy(col(CITY_FOLDER).alias("city"), "origin").agg(
        count("*").alias("row_count"),
        count_distinct("business_id").alias("business_count"),
    )


def merge_review_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reviews partitioned by year, upsert the release and return each row with its origin."""
    table_path = f"{create_scratch_dir(spark)}/reviews"
    stored_tables.store_reviews(Tables(spark, data_dir)["reviews"], table_path)
    return stored_tables.merge_reviews(_lines(spark, data_dir), table_path).drop("year")


def _split_and_convert(
    spark: SparkSession, data_dir: str, states: Sequence[str], declared_reviews: bool
) -> ConversionResult:
    with temporary_folder(spark) as cities_dir:
        split_lines(
            _lines(spark, data_dir), cities_dir, CityFilter(first_states=states)
        )
        return convert_cities(
            spark, cities_dir, create_scratch_dir(spark), states, declared_reviews
        )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["dump_lines"]
