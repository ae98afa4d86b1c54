"""Convert per-city folders of JSON Lines files to Parquet.

``<entity>/home_city=<name>`` is one city's table, with a schema inferred from that city's data only.
Cities with compatible schemas are written in one job. If all are compatible, ``<entity>`` can be
read as a single table; the declared review columns are always compatible. The input is already
partitioned by city, so the lines are never shuffled.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from stayscout.functions.dates import partition_year
from stayscout.functions.places import first_state
from stayscout.operators import inference
from stayscout.operators.release import ENTITIES, parse_valid_records
from stayscout.session import map_concurrently, run_concurrently
from stayscout.sources.city_folders import CITY_FOLDER, CityFolders
from stayscout.sources.partitioned import (
    MAX_PARTITIONS,
    partitioned_io_settings,
    list_partition_dirs,
    read_table,
    replace_partitions,
)
from stayscout.sources.tables import SCHEMAS, collect_small_table, create_small_df

log = logging.getLogger(__name__)

# Partition column within each city's table. Other entities are partitioned by city only.
PARTITION_COLUMN_BY_ENTITY = {"business": "state", "review": "year", "photo": "label"}

_WRITE_ERRORS = (PySparkException, Py4JJavaError, OSError)
_KEYS_SCHEMA = f"{CITY_FOLDER} string, entity string, partition_value string, id string"
_FIELDS_SCHEMA = (
    f"{CITY_FOLDER} string, entity string, field_name string, field_type string, "
    "row_count bigint, filled_count bigint"
)


@dataclass(frozen=True)
class ConversionResult:
    """Conversion status per city and entity, and each entity's ``tables`` read back from storage."""

    attempts: DataFrame
    tables: Sequence[tuple[str, DataFrame]]

    def partitions(self) -> DataFrame:
        """Count rows and distinct business IDs (user IDs for users) in each written partition."""
        keys = self._gathered(
            [_select_keys(*table) for table in self.tables], _KEYS_SCHEMA
        )
        counts = keys.groupBy(CITY_FOLDER, "entity", "partition_value").agg(
            count("*").alias("row_count"), count_distinct("id").alias("id_count")
        )
        return self._by_city(counts)

    def outcomes(self) -> DataFrame:
        """Return counts and status (``converted``, ``skipped`` or ``failed``) per city and entity."""
        keys = self._gathered(
            [_select_keys(*table) for table in self.tables], _KEYS_SCHEMA
        )
        partition_key = when(
            col("entity").isin(*PARTITION_COLUMN_BY_ENTITY), struct("partition_value")
        )
        counts = keys.groupBy(CITY_FOLDER, "entity").agg(
            count("*").alias("row_count"),
            count_distinct(partition_key).alias("partition_count"),
        )
        joined = self.attempts.join(counts, [CITY_FOLDER, "entity"], "left").fillna(0)
        return joined.select("city", "entity", "status", "row_count", "partition_count")

    def fields(self) -> DataFrame:
        """Return each table's top-level fields that have non-null values, with their stored types."""
        field_stats = self._gathered(
            [_fields(*table) for table in self.tables], _FIELDS_SCHEMA
        )
        return self._by_city(field_stats.filter(col("filled_count") > 0))

    def _gathered(self, dfs: Sequence[DataFrame], schema: str) -> DataFrame:
        return reduce(
            DataFrame.union,
            dfs,
            create_small_df(self.attempts.sparkSession, [], schema),
        )

    def _by_city(self, df: DataFrame) -> DataFrame:
        joined = df.join(self.attempts, [CITY_FOLDER, "entity"])
        return joined.select("city", *df.drop(CITY_FOLDER).columns)


def convert_cities(
    spark: SparkSession,
    cities_dir: str,
    output_dir: str,
    states: Sequence[str] = (),
    declared_reviews: bool = False,
) -> ConversionResult:
    """Convert all data for cities whose first business is in ``states`` (all cities by default).

    ``cities_dir`` contains city split output, or plain folders with files such as ``business.json``.
    All fields are kept. Declared review columns use their declared types; the rest are inferred.
    With ``declared_reviews``, reviews keep only the declared columns, which avoids an inference pass
    over the largest entity. A rerun overwrites the tables it converts and preserves other cities.
    """
    with partitioned_io_settings(spark):
        folders = CityFolders(spark, cities_dir)
        lines = folders.lines()
        cities, full_names = run_concurrently(
            spark, lambda: _select_cities(lines, states), folders.full_names
        )
        if not cities:
            log.warning("There are no city folders to convert in %s", cities_dir)
        entities_to_infer = [
            entity for entity in ENTITIES if entity != "review" or not declared_reviews
        ]
        inference_lines = _filter_by_cities(lines, cities).filter(
            col("entity").isin(entities_to_infer)
        )
        schemas = inference.infer_schemas(inference_lines, ["entity", CITY_FOLDER])
        if declared_reviews:
            schemas |= {("review", city): StructType() for city in cities}

        def convert_entity(entity: str) -> _EntityConverter:
            converter = _EntityConverter(
                lines.filter(col("entity") == entity), entity, output_dir
            )
            converter.run({city: schemas.get((entity, city)) for city in cities})
            return converter

        converters = map_concurrently(spark, convert_entity, ENTITIES)
    attempts = [
        (
            city,
            full_names.get(city, city),
            converter.entity,
            converter.statuses.get(city, "skipped"),
        )
        for converter in converters
        for city in cities
    ]
    attempts_schema = f"{CITY_FOLDER} string, city string, entity string, status string"
    tables = [
        (converter.entity, table)
        for converter in converters
        for table in converter.written
    ]
    return ConversionResult(create_small_df(spark, attempts, attempts_schema), tables)


class _EntityConverter:
    """Writes one entity's tables, tracking each city's status and the tables read back from storage."""

    def __init__(self, lines: DataFrame, entity: str, output_dir: str):
        self.entity = entity
        self.statuses: dict[str, str] = {}
        self.written: list[DataFrame] = []
        self._lines = lines
        self._table = f"{output_dir}/{entity}"
        self._partitions = [
            CITY_FOLDER,
            *filter(None, [PARTITION_COLUMN_BY_ENTITY.get(entity)]),
        ]

    def run(self, schemas_by_city: Mapping[str, StructType | None]) -> None:
        """Convert cities that have a schema. The others have no input, so their output is cleared."""
        spark = self._lines.sparkSession
        empty_cities = [
            city for city, schema in schemas_by_city.items() if schema is None
        ]
        input_schemas = {
            city: schema
            for city, schema in schemas_by_city.items()
            if schema is not None
        }
        groups = inference.group_compatible_schemas(input_schemas)
        output_schemas = [
            self._convert_what_works(schema, cities) for schema, cities in groups
        ]
        if list_partition_dirs(spark, self._table, CITY_FOLDER).keys() & empty_cities:
            self._write(self._no_rows(), empty_cities)
        for output_schema, (_, cities) in zip(output_schemas, groups, strict=True):
            if converted := [
                city for city in cities if self.statuses.get(city) == "converted"
            ]:
                self.written.append(
                    _filter_by_cities(
                        read_table(spark, self._table, output_schema), converted
                    )
                )
                log.info("Converted %s for %d cities", self.entity, len(converted))

    def _convert_what_works(self, schema: StructType, cities: list[str]) -> StructType:
        """Convert the cities, bisecting the list on a write error to isolate those that fail.

        If an empty write also fails, the error is table-level and the write is not retried.
        """
        df = _parse_typed_rows(
            _filter_by_cities(self._lines, cities), self.entity, schema
        )
        try:
            self.statuses |= dict.fromkeys(self._write(df, cities), "converted")
        except _WRITE_ERRORS as error:
            if len(cities) > 1 and self._is_writable():
                self._convert_what_works(schema, cities[: len(cities) // 2])
                self._convert_what_works(schema, cities[len(cities) // 2 :])
            else:
                city_names = ", ".join(map(repr, cities))
                log.error(
                    "Could not convert the %s lines of %s: %s",
                    self.entity,
                    city_names,
                    error,
                )
                self.statuses |= dict.fromkeys(cities, "failed")
        return df.schema

    def _is_writable(self) -> bool:
        try:
            self._write(self._no_rows(), [])
        except _WRITE_ERRORS:
            return False
        return True

    def _no_rows(self) -> DataFrame:
        return _parse_typed_rows(self._lines.limit(0), self.entity, StructType())

    def _write(self, df: DataFrame, cities: Sequence[str]) -> set[str]:
        return replace_partitions(df, self._table, self._partitions, also=cities)


def _select_cities(lines: DataFrame, states: Sequence[str]) -> list[str]:
    cities = lines.select(CITY_FOLDER).distinct()
    if states:
        schema = "business_id string, state string"
        is_selected = first_state(col("record.business_id"), col("record.state")).isin(
            *states
        )
        cities = (
            parse_valid_records(lines.filter(col("entity") == "business"), schema)
            .filter(col("record.business_id").isNotNull())
            .groupBy(CITY_FOLDER)
            .agg(is_selected.alias("is_chosen"))
            .filter("is_chosen")
        )
    return sorted(
        row[0]
        for row in collect_small_table(cities, MAX_PARTITIONS, "The list of cities")
    )


def _parse_typed_rows(lines: DataFrame, entity: str, schema: StructType) -> DataFrame:
    """Parse valid lines into typed rows, including the partition columns."""
    records = parse_valid_records(
        lines, SCHEMAS["reviews"] if entity == "review" else ""
    )
    declared = records.schema["record"].dataType.names
    inferred = inference.parse_inferred_fields(
        schema, skip=declared, taken=[*_derived_column_names(entity), *declared]
    )
    df = records.withColumn("others", inferred).select(
        CITY_FOLDER, "record.*", "others.*"
    )
    partition_col = PARTITION_COLUMN_BY_ENTITY.get(entity)
    if partition_col:
        partition_value = (
            partition_year(col("date"))
            if entity == "review"
            else _text(df, partition_col)
        )
        df = df.withColumn(partition_col, partition_value)
    if set(df.columns) - {CITY_FOLDER, partition_col}:
        return df
    return df.withColumn(inference.PLACEHOLDER_FIELD, lit(None).cast("string"))


def _derived_column_names(entity: str) -> list[str]:
    return [CITY_FOLDER, "year"] if entity == "review" else [CITY_FOLDER]


def _select_keys(entity: str, df: DataFrame) -> DataFrame:
    id_col = "user_id" if entity == "user" else "business_id"
    partition_value = _text(df, PARTITION_COLUMN_BY_ENTITY.get(entity))
    return df.select(CITY_FOLDER, lit(entity), partition_value, _text(df, id_col))


def _fields(entity: str, df: DataFrame) -> DataFrame:
    nested = df.select(CITY_FOLDER, struct("*").alias("row"))
    stat_exprs = (
        struct(
            lit(field.metadata.get(inference.JSON_KEY_METADATA, field.name)).alias(
                "name"
            ),
            lit(field.dataType.simpleString().partition("<")[0]).alias("type"),
            count("*").alias("rows"),
            count(col("row")[field.name]).alias("filled"),
        )
        for field in df.drop(*_derived_column_names(entity)).schema
    )
    field_stats = nested.groupBy(CITY_FOLDER).agg(array(*stat_exprs).alias("fields"))
    return field_stats.select(CITY_FOLDER, lit(entity), inline("fields"))


def _text(df: DataFrame, col_name: str | None) -> Column:
    """Return the column cast to string, or null if it doesn't exist."""
    return (col(col_name) if col_name in df.columns else lit(None)).cast("string")


def _filter_by_cities(df: DataFrame, cities: Sequence[str]) -> DataFrame:
    return df.filter(col(CITY_FOLDER).isin(list(cities)))
