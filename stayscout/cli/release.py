"""Commands for splitting a raw release by city and loading it into tables."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from stayscout.cli.commands import CommandRegistry, parquet_table_locations, positive
from stayscout.functions.places import CANADIAN_PROVINCES, US_STATES
from stayscout.jobs import city_conversion, city_split, stored_tables
from stayscout.operators import release
from stayscout.sources.release import read_numbered_release, read_release
from stayscout.sources.tables import read_as_table

_REGIONS = {"canada": CANADIAN_PROVINCES, "us": US_STATES}
_RELEASE = "the unpacked release: a folder tree of JSON-lines files"


def register(registry: CommandRegistry) -> None:
    """Register the release subcommands."""
    inspect_parser = registry.add("inspect", _run_inspect, release=_RELEASE)
    inspect_parser.add_argument(
        "--fields", action="store_true", help="list fields instead of files"
    )
    registry.add(
        "quarantine",
        _run_quarantine,
        release=_RELEASE,
        output="where rejected lines go",
    )
    _add_city_filter_arguments(
        registry.add("split", _run_split, release=_RELEASE, output="where cities go")
    )

    cities_help = (
        "a split's output, or plain folders with business.json, review.json and so on"
    )
    convert_parser = registry.add(
        "convert", _run_convert, cities=cities_help, output="where tables go"
    )
    convert_parser.add_argument(
        "--declared-reviews", action="store_true", help="keep only known fields"
    )
    _add_states_argument(convert_parser)

    overwrite_help = "the table to replace"
    update_help = "the stored table to update"
    business_options = parquet_table_locations("businesses")
    registry.add("changes", _detect_changes, release=_RELEASE, **business_options)
    registry.add(
        "store-businesses", _store_businesses, **business_options, table=overwrite_help
    )
    _add_city_filter_arguments(
        registry.add(
            "refresh-cities", _refresh_cities, release=_RELEASE, table=update_help
        )
    )
    registry.add(
        "store-reviews",
        _store_reviews,
        **parquet_table_locations("reviews"),
        table=overwrite_help
    )
    registry.add("merge-reviews", _merge_reviews, release=_RELEASE, table=update_help)
    input_options = parquet_table_locations("reviews", "businesses")
    registry.add(
        "partition-reviews", _partition_reviews, **input_options, table=overwrite_help
    )


def _add_states_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--states", nargs="+", default=[], help="state codes, 'canada' or 'us'"
    )


def _add_city_filter_arguments(parser: ArgumentParser) -> None:
    _add_states_argument(parser)
    parser.add_argument(
        "--cities", nargs="+", default=[], help="only cities of these names"
    )
    parser.add_argument(
        "--min-businesses", type=positive, default=1, help="skip smaller cities"
    )


def _resolve_states(args: Namespace) -> list[str]:
    return [code for name in args.states for code in _REGIONS.get(name, [name])]


def _build_city_filter(args: Namespace) -> city_split.CityFilter:
    return city_split.CityFilter(
        _resolve_states(args), args.cities, args.min_businesses
    )


def _run_inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files or fields in a raw release."""
    lines_df = read_release(spark, args.release)
    return (
        release.profile_fields(lines_df)
        if args.fields
        else release.summarise_files(lines_df)
    )


def _run_quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine release records that cannot be assigned to a city."""
    rejected_df = stored_tables.quarantine(
        read_numbered_release(spark, args.release), args.output
    )
    return rejected_df.groupBy("entity", "reason").count()


def _run_split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a raw release into one directory per city."""
    return city_split.split_release(
        spark, args.release, args.output, _build_city_filter(args)
    )


def _run_convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert city directories to partitioned Parquet."""
    return city_conversion.convert_cities(
        spark, args.cities, args.output, _resolve_states(args), args.declared_reviews
    ).outcomes()


def _detect_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect new or changed businesses by comparing a release with the stored table."""
    stored_df = read_as_table(spark, args.businesses, "businesses")
    return release.detect_business_changes(
        read_numbered_release(spark, args.release), stored_df
    )


def _store_businesses(spark: SparkSession, args: Namespace) -> None:
    """Write businesses partitioned by city."""
    stored_tables.store_businesses(
        read_as_table(spark, args.businesses, "businesses"), args.table
    )


def _refresh_cities(spark: SparkSession, args: Namespace) -> None:
    """Overwrite selected city partitions of the businesses table with data from a release."""
    stored_tables.refresh_cities(
        read_release(spark, args.release), args.table, _build_city_filter(args)
    )


def _store_reviews(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate reviews and write them partitioned by year."""
    stored_tables.store_reviews(
        read_as_table(spark, args.reviews, "reviews"), args.table
    )


def _merge_reviews(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert reviews from a release into the reviews table."""
    merged_df = stored_tables.merge_reviews(
        read_numbered_release(spark, args.release), args.table
    )
    return merged_df.groupBy("origin").count()


def _partition_reviews(spark: SparkSession, args: Namespace) -> None:
    """Write reviews of known businesses partitioned by state, city and year."""
    reviews_df = read_as_table(spark, args.reviews, "reviews")
    businesses_df = read_as_table(spark, args.businesses, "businesses")
    stored_tables.store_reviews_by_market(reviews_df, businesses_df, args.table)
