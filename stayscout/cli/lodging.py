"""Commands for planning lodging downloads and loading them into tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from stayscout.cli.commands import CommandRegistry
from stayscout.jobs import stored_tables
from stayscout.operators import catalog
from stayscout.sources import downloads

DOWNLOADS = "the downloaded lodging files, as <market>/<batch>/<file>"


def register(registry: CommandRegistry) -> None:
    """Register the lodging subcommands."""
    catalog_parser = registry.add(
        "catalog", _run_catalog, pages="a folder of saved download pages"
    )
    catalog_parser.add_argument(
        "--countries", nargs="+", default=catalog.COUNTRIES, help="as in headings"
    )
    catalog_parser.add_argument(
        "--downloads", metavar="PATH", help=f"compare with {DOWNLOADS}"
    )
    registry.add("audit-downloads", _run_audit, downloads=DOWNLOADS)
    path_options = {"downloads": DOWNLOADS, "table": "the table to replace"}
    registry.add("store-listings", _store_listings, **path_options)
    registry.add("store-lodging-reviews", _store_reviews, **path_options)


def _run_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files linked from download pages, or show which still need downloading."""
    links_df = catalog.extract_download_links(
        downloads.read_pages(spark, args.pages), args.countries
    )
    if not args.downloads:
        return links_df.drop("position")
    return catalog.build_download_plan(
        links_df, downloads.list_downloads(spark, args.downloads)
    )


def _run_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the record count and any corruption or missing columns for each downloaded file."""
    return downloads.audit_files(downloads.read_downloads(spark, args.downloads))


def _store_listings(spark: SparkSession, args: Namespace) -> None:
    """Load downloaded listing files into a single Parquet table."""
    stored_tables.store_listings(
        downloads.read_downloads(spark, args.downloads), args.table
    )


def _store_reviews(spark: SparkSession, args: Namespace) -> None:
    """Load downloaded lodging review files into a single Parquet table."""
    stored_tables.store_lodging_reviews(
        downloads.read_downloads(spark, args.downloads), args.table
    )
