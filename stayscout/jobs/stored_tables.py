"""Build the stored Parquet tables and update them from newer releases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from stayscout.functions.dates import partition_year
from stayscout.functions.places import city_or_unknown
from stayscout.jobs.city_split import CityFilter, assign_business_cities
from stayscout.operators import release
from stayscout.operators.cities import assign_review_markets
from stayscout.operators.inference import infer_schemas, parse_inferred_fields
from stayscout.operators.joins import join_lookup
from stayscout.scratch import temporary_folder
from stayscout.sources import downloads, partitioned
from stayscout.sources.city_folders import CITY_FOLDER
from stayscout.sources.keyed import KeyedTable
from stayscout.sources.tables import SCHEMAS, conform_to_schema


def quarantine(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the lines that no city split can route, unchanged and partitioned by rejection reason."""
    return partitioned.replace_table(
        release.find_rejected_lines(lines), output_dir, ["reason"]
    )


def store_business_lines(lines: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table with the release's valid business records, partitioned by state.

    Columns in the businesses schema use their declared types. All other fields are kept with
    inferred types, including ``attributes`` and ``hours`` as structs. Two nested fields used by
    reports are also exposed as top-level columns: ``monday_hours`` and ``parking_lot``.
    """
    nested_schema = (
        "hours struct<Monday string>, attributes struct<Parking struct<lot boolean>>"
    )
    business_lines = release.filter_entity_lines(lines, ["business"])
    declared_cols = StructType.fromDDL(SCHEMAS["businesses"]).names
    parsed = release.parse_valid_records(
        business_lines, f"{SCHEMAS['businesses']}, {nested_schema}"
    ).select(
        "line_id",
        *(col("record")[name].alias(name) for name in declared_cols),
        col("record.hours.Monday").alias("monday_hours"),
        col("record.attributes.Parking.lot").alias("parking_lot"),
        "line",
    )
    base_cols = parsed.drop("line").columns
    inferred = parse_inferred_fields(
        infer_schemas(business_lines)[()], skip=declared_cols, taken=base_cols
    )
    businesses = parsed.withColumn("others", inferred).select(*base_cols, "others.*")
    return partitioned.replace_table(businesses, table_path, ["state"])


def store_listings(files: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table with typed records parsed from the downloaded listing files."""
    listings = downloads.parse_listings(files)
    listings.write.parquet(table_path, mode="overwrite")
    return partitioned.read_table(files.sparkSession, table_path, listings.schema)


def store_lodging_reviews(files: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table with downloaded reviews, conformed to the ``lodging_reviews`` schema."""
    parsed = downloads.parse_lodging_reviews(files).withColumnRenamed(
        "review_date", "date"
    )
    reviews = conform_to_schema(parsed, SCHEMAS["lodging_reviews"])
    reviews.write.parquet(table_path, mode="overwrite")
    return partitioned.read_table(files.sparkSession, table_path, reviews.schema)


def store_reviews_by_market(
    reviews: DataFrame, businesses: DataFrame, table_path: str
) -> DataFrame:
    """Overwrite the table with reviews of known businesses, partitioned by state, city and year."""
    market_reviews = _with_year(assign_review_markets(reviews, businesses))
    return partitioned.replace_table(
        market_reviews, table_path, ["state", "city", "year"]
    )


def store_businesses(businesses: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table with businesses partitioned by city, setting ``origin`` to "stored"."""
    extra_cols = {"origin": lit("stored"), CITY_FOLDER: city_or_unknown(col("city"))}
    return partitioned.replace_table(
        businesses.withColumns(extra_cols), table_path, [CITY_FOLDER]
    )


def refresh_cities(
    lines: DataFrame, table_path: str, city_filter: CityFilter
) -> DataFrame:
    """Overwrite the selected city partitions of a :func:`store_businesses` table from a release.

    The new rows have ``origin`` set to "release". Other city partitions are not read or written.
    """
    spark = lines.sparkSession
    parsed = release.parse_typed_records(lines, "business", "businesses")
    with_city = join_lookup(
        parsed, assign_business_cities(lines, city_filter), "business_id"
    )
    incoming = with_city.withColumn("origin", lit("release"))
    partition_cols = [CITY_FOLDER]
    with partitioned.partitioned_io_settings(spark):
        partitioned.replace_partitions(
            partitioned.rebalance_by_partition(incoming, partition_cols),
            table_path,
            partition_cols,
        )
        return partitioned.read_table(spark, table_path, incoming.schema)


def store_reviews(reviews: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table with distinct reviews partitioned by year, setting ``origin`` to "stored"."""
    deduplicated = _with_year(reviews.distinct()).withColumn("origin", lit("stored"))
    return partitioned.replace_table(deduplicated, table_path, ["year"])


def merge_reviews(lines: DataFrame, table_path: str) -> DataFrame:
    """Upsert a release's reviews into a :func:`store_reviews` table, keeping the last line per ID.

    A merged row's ``origin`` is "updated" if its ID was in the table's initial load and "inserted"
    otherwise, which makes the merge idempotent.
    """
    spark = lines.sparkSession
    latest = release.get_latest_records(release.parse_reviews(lines), "review_id")
    schema = latest.withColumn("origin", lit("")).schema
    target = KeyedTable(table_path, key=["review_id"], partition="year", keys_move=True)
    target.recover(spark)
    existing = partitioned.read_table(spark, table_path, schema).select(
        "review_id", "origin"
    )
    origin = when(col("origin") != "inserted", "updated").otherwise("inserted")
    incoming = latest.join(existing, "review_id", "left").withColumn("origin", origin)
    with temporary_folder(spark) as staging_dir:
        incoming.write.parquet(f"{staging_dir}/incoming")
        target.upsert(partitioned.read_table(spark, f"{staging_dir}/incoming", schema))
    return partitioned.read_table(spark, table_path, schema)


def _with_year(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("year", partition_year(col("date")))
