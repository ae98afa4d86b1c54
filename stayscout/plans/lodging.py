"""Queries that ingest lodging data: catalog pages, downloaded files and their listings."""

from pyspark.sql import DataFrame, SparkSession

from stayscout.jobs.stored_tables import store_listings
from stayscout.operators import catalog, estimates, listings
from stayscout.operators.markets import estimate_listing_revenue
from stayscout.scratch import create_scratch_dir
from stayscout.sources import downloads
from stayscout.sources.tables import Tables


def catalog_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV files that the saved pages offer for places in the United States and Canada."""
    return catalog.extract_download_links(
        Tables(spark, data_dir)["catalog_pages"]
    ).drop("position")


def catalog_download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each catalog file with its first link and download status, so downloads can resume."""
    tables = Tables(spark, data_dir)
    links = catalog.extract_download_links(tables["catalog_pages"])
    return catalog.build_download_plan(links, tables["lodging_files"])


def load_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded listing files into a single typed Parquet table."""
    files = Tables(spark, data_dir)["lodging_files"]
    return store_listings(files, f"{create_scratch_dir(spark)}/listings")


def load_lodging_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse downloaded review files into typed records; corrupt files are reported and skipped."""
    return downloads.parse_lodging_reviews(Tables(spark, data_dir)["lodging_files"])


def lodging_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts, missing columns and corruption to identify files to re-download."""
    return downloads.audit_files(Tables(spark, data_dir)["lodging_files"])


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that have coordinates, with a numeric price and estimated monthly revenue."""
    return estimate_listing_revenue(Tables(spark, data_dir)["listings"]).select(
        "id",
        "latitude",
        "longitude",
        "price_clean",
        "reviews_per_month",
        "est_monthly_revenue",
    )


def listing_revenue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per market with complete revenue inputs, and the rest by missing input."""
    return listings.compute_revenue_coverage(Tables(spark, data_dir)["listings"])


def listing_review_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's reported reviews per month, a revenue input, with the observed rate."""
    tables = Tables(spark, data_dir)
    return listings.compare_review_rates(tables["listings"], tables["lodging_reviews"])


def sample_lodging_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of lodging reviews for quick experiments."""
    return estimates.hash_sample(Tables(spark, data_dir)["lodging_reviews"], ["id"])
