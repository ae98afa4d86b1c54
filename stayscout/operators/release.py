"""Classify, parse, validate and profile the lines of a raw release.

A release is a DataFrame of ``path`` and ``line``, plus a ``line_id`` where lines need a unique
identifier. A line is *valid* if it is exactly one JSON object.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    forall,
    lit,
    map_entries,
    max_by,
    nullif,
    octet_length,
    schema_of_variant,
    size,
    struct,
    substring_index,
    when,
)

from stayscout.functions.dates import partition_year
from stayscout.functions.json_fields import outline_of, with_parsed_record
from stayscout.operators.joins import join_lookup
from stayscout.scratch import checkpoint
from stayscout.sources.tables import SCHEMAS

ENTITIES = ("business", "review", "user", "tip", "checkin", "photo")


def entity_from_path(path: Column) -> Column:
    """Return the entity in the file name's suffix, as in ``open_dataset_review.json``, or null."""
    return coalesce(
        *[when(_is_entity_file(path, entity), entity) for entity in ENTITIES]
    )


def filter_entity_lines(
    lines: DataFrame, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Keep the lines from the given entities' files and add an ``entity`` column."""
    path = col("path")
    entity_lines = lines.filter(
        reduce(or_, (_is_entity_file(path, entity) for entity in entities))
    )
    return entity_lines.withColumn("entity", entity_from_path(path))


def parse_valid_records(lines: DataFrame, schema: str = "") -> DataFrame:
    """Parse lines into a ``record`` struct with the given DDL schema, dropping malformed lines."""
    return with_parsed_record(lines, col("line"), schema).filter(
        col("record").isNotNull()
    )


def parse_typed_records(
    lines: DataFrame, entity: str, table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse an entity's valid lines with the schema of ``table``. ``keep`` columns come first."""
    return parse_valid_records(
        filter_entity_lines(lines, [entity]), SCHEMAS[table]
    ).select(*keep, "record.*")


def extract_line_keys(lines: DataFrame) -> DataFrame:
    """Add ``is_bad``, ``user_id`` and a join ``key`` to the output of :func:`filter_entity_lines`.

    The key is ``user_id`` for user lines and ``business_id`` for all others.
    """
    records = with_parsed_record(
        filter_entity_lines(lines), col("line"), "business_id string, user_id string"
    )
    user_id = col("record.user_id")
    business_id = col("record.business_id")
    join_key = when(col("entity") == "user", user_id).otherwise(business_id)
    derived_cols = {
        "is_bad": col("record").isNull(),
        "user_id": user_id,
        "key": join_key,
    }
    return records.withColumns(derived_cols).drop("record")


def summarise_files(lines: DataFrame) -> DataFrame:
    """Return each file's entity and its counts of lines, malformed lines and bytes."""
    file_stats = (
        with_parsed_record(lines, col("line"))
        .groupBy("path")
        .agg(
            count("*").alias("line_count"),
            count_if(col("record").isNull()).alias("bad_count"),
            F.sum(octet_length("line")).alias("byte_count"),
        )
    )
    entity = entity_from_path(col("path")).alias("entity")
    return file_stats.select("path", entity, "line_count", "bad_count", "byte_count")


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse valid review lines with the reviews schema and add the ``year`` partition column."""
    reviews = parse_typed_records(lines, "review", "reviews", keep=["line_id"])
    return reviews.withColumn("year", partition_year(col("date")))


def get_latest_records(records: DataFrame, key: str) -> DataFrame:
    """Return the record with the highest ``line_id`` per non-null ``key``, dropping ``line_id``."""
    values = struct(*records.drop("line_id", key).columns)
    return (
        records.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(max_by(values, "line_id").alias("last"))
        .select(key, "last.*")
    )


def detect_business_changes(lines: DataFrame, businesses: DataFrame) -> DataFrame:
    """Classify each business in a release as ``new``, ``changed`` or ``unchanged``.

    Only the latest line per id is compared. ``changed_fields`` lists the fields whose incoming
    value matches none of the stored rows for that id.
    """
    records = parse_typed_records(lines, "business", "businesses", keep=["line_id"])
    fields = records.drop("line_id", "business_id").columns
    incoming = checkpoint(
        get_latest_records(records, "business_id").select(
            "business_id", struct(fields).alias("incoming")
        )
    )
    diff_exprs = [
        when(~bool_or(col(name).eqNullSafe(col("incoming")[name])), name)
        for name in fields
    ]
    diffs = (
        join_lookup(businesses, incoming, "business_id")
        .groupBy("business_id")
        .agg(concat_ws(", ", *diff_exprs).alias("changed_fields"))
    )
    changed_fields = col("changed_fields")
    change_type = (
        when(changed_fields.isNull(), "new")
        .when(changed_fields == "", "unchanged")
        .otherwise("changed")
    )
    return incoming.join(diffs, "business_id", "left").select(
        "business_id",
        change_type.alias("change"),
        nullif(changed_fields, lit("")).alias("changed_fields"),
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that can't be assigned to a city split, with the first matching ``reason``.

    Validation uses only the extracted keys; the raw text is joined back for rejected lines only.
    """
    is_user = col("entity") == "user"
    line_keys = checkpoint(
        extract_line_keys(lines).select("line_id", "entity", "is_bad", "key")
    )
    business_keys = line_keys.filter(col("entity") == "business").select(
        "key", lit(True).alias("is_known")
    )
    reason = (
        when(col("is_bad"), "malformed")
        .when(col("key").isNull(), "missing_key")
        .when(~is_user & col("is_known").isNull(), "unknown_business")
    )
    rejected = (
        join_lookup(line_keys, business_keys.distinct(), "key", "left")
        .select("line_id", "entity", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
    return join_lookup(lines, rejected, "line_id").select(
        "line_id", "path", "entity", "reason", "line"
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile each entity's top-level fields: inferred type, non-null count and missing count."""
    variant_type = substring_index(
        substring_index(schema_of_variant("member.value"), "<", 1), "(", 1
    )
    with outline_of(lines.sparkSession, col("line")) as outline:
        entries = map_entries(outline.cast("map<string, variant>"))
        # Append a null sentinel entry to each line to count the lines in the same pass.
        entry = explode(concat(entries, array(lit(None))))
        type_counts = checkpoint(
            parse_valid_records(filter_entity_lines(lines))
            .select("entity", entry.alias("member"))
            .groupBy(
                "entity",
                col("member.key").alias("field_name"),
                variant_type.alias("kind"),
            )
            .count()
        )
    is_non_null = col("kind") != "VOID"
    field_stats = type_counts.groupBy("entity", "field_name").agg(
        collect_set(when(is_non_null, col("kind"))).alias("kinds"),
        F.sum(when(is_non_null, col("count")).otherwise(0)).alias("filled_count"),
        F.sum("count").alias("present_count"),
    )
    line_count = F.max("present_count").over(Window.partitionBy("entity"))
    return field_stats.select(
        "entity",
        "field_name",
        _common_type(col("kinds")).alias("field_type"),
        "filled_count",
        (line_count - col("filled_count")).alias("missing_count"),
    ).filter(col("field_name").isNotNull())


def _common_type(variant_types: Column) -> Column:
    """Return the narrowest column type that can hold all the given variant types."""

    def contains_only(*allowed: str) -> Column:
        return (size(variant_types) > 0) & forall(
            variant_types, lambda t: t.isin(*allowed)
        )

    return (
        when(contains_only("BIGINT"), "bigint")
        .when(contains_only("BIGINT", "DECIMAL", "DOUBLE"), "double")
        .when(contains_only("BOOLEAN"), "boolean")
        .when(contains_only("OBJECT"), "struct")
        .when(contains_only("ARRAY"), "array")
        .otherwise("string")
    )


def _is_entity_file(path: Column, entity: str) -> Column:
    return path.endswith(f"{entity}.json")
