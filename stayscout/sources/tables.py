"""Schemas and readers for the library's Parquet tables."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "businesses": (
        "business_id string, name string, city string, state string, latitude double, "
        "longitude double, stars double, review_count bigint, is_open bigint, categories string"
    ),
    "checkins": "business_id string, date string",
    "reviews": (
        "review_id string, user_id string, business_id string, stars double, useful double, "
        "funny double, cool double, text string, date string"
    ),
    "reviewers": (
        "user_id string, name string, review_count bigint, member_since string, friends string"
    ),
    "review_messages": "message_id bigint, arrived_at timestamp, value binary",
    "dump_lines": "line_id bigint, path string, line string",
    "listings": (
        "id bigint, city string, state string, name string, room_type string, "
        "minimum_nights bigint, latitude double, longitude double, price string, "
        "reviews_per_month double"
    ),
    "lodging_reviews": "id bigint, listing_id bigint, date string, comments string",
    "lodging_files": "path string, content binary",
    "catalog_pages": "page_id bigint, url string, html string",
    "lexicon": "token string, kind string, weight double",
    "zone_sites": "zone_id bigint, center_lat double, center_lon double",
}

# An explicit schema would mask missing columns as nulls, and jobs warn about them for this table.
_READ_AS_STORED = {"lodging_reviews"}


@dataclass(frozen=True)
class Tables:
    """A folder with one Parquet file or dataset per table, accessed as ``tables["reviews"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name in _READ_AS_STORED:
            return self.spark.read.parquet(self.path(name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))


def read_as_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read any Parquet path, such as one city's converted table, with the schema of ``name``."""
    return conform_to_schema(spark.read.parquet(path), SCHEMAS[name])


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to a DDL schema. Missing columns and failed casts become null."""
    columns = []
    for field in StructType.fromDDL(schema):
        value = col(field.name) if field.name in df.columns else lit(None)
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return df.select(columns)


def collect_small_table(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table, such as a word list, to the driver. Raise above ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"{description} may have at most {max_rows} rows")
    return rows


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, with exact size statistics for the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
