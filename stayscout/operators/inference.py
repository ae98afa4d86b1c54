"""Schema inference and parsing for JSON lines whose fields aren't known in advance.

An inferred type is a struct, array, long, double, boolean, null (no value seen yet) or string
(text or mixed types).
"""

import re
from collections.abc import Collection, Mapping, Sequence
from functools import cache
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    raise_error,
    schema_of_variant_agg,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from stayscout.functions.json_fields import outline_of, parse_json_as
from stayscout.operators.release import parse_valid_records
from stayscout.sources.tables import collect_small_table

MAX_GROUPS = 1_000_000
MAX_SCHEMA_CHARACTERS = 1_000_000

# Parquet can't store a struct without fields, so always-empty objects get this null field.
PLACEHOLDER_FIELD = "_empty"

# Field metadata entry that stores the original JSON key, since the field may have been renamed.
JSON_KEY_METADATA = "json_key"


def infer_schemas(
    lines: DataFrame, group_cols: Sequence[str] = ()
) -> dict[tuple, StructType]:
    """Infer the schema of each group's valid lines in a single aggregation over all of them.

    Dynamic JSON keys, such as ids, make the schema grow with the data, so an oversized schema
    raises an error.
    """
    too_wide_error = raise_error(
        "The lines have too many different keys to be the columns of a table"
    )
    checked_schema = when(
        length("shape") > MAX_SCHEMA_CHARACTERS, too_wide_error
    ).otherwise(col("shape"))
    with outline_of(lines.sparkSession, col("line")) as outline:
        schema_agg = schema_of_variant_agg(outline).alias("shape")
        group_schemas = (
            parse_valid_records(lines)
            .groupBy(*group_cols)
            .agg(schema_agg)
            .select(*group_cols, checked_schema)
        )
        schema_rows = collect_small_table(
            group_schemas, MAX_GROUPS, "A table of shapes"
        )
    parse = cache(_parse_schema)
    return {tuple(group): parse(description) for *group, description in schema_rows}


def group_compatible_schemas[Key](
    schemas: Mapping[Key, StructType],
) -> list[tuple[StructType, list[Key]]]:
    """Group keys with compatible schemas and return each group's merged schema and keys.

    Merging never changes a field's name or type; a member only gains fields that are null for it.
    """
    keys_by_schema = {}
    for key, schema in schemas.items():
        keys_by_schema.setdefault(schema, []).append(key)
    groups = []
    for schema, keys in keys_by_schema.items():
        for index, (group_schema, group_keys) in enumerate(groups):
            if (merged_schema := _merge_types(group_schema, schema)) is not None:
                groups[index] = merged_schema, group_keys + keys
                break
        else:
            groups.append((schema, keys))
    return groups


def parse_inferred_fields(
    inferred_schema: StructType, skip: Collection[str] = (), taken: Sequence[str] = ()
) -> Column:
    """Parse a valid JSON ``line`` into a struct with the inferred schema, including nested fields.

    As with Spark's JSON reader, fields of mixed or unknown type become strings. Top-level fields
    in ``skip`` are excluded. A name that collides case-insensitively with a sibling or a name in
    ``taken`` gets a numeric suffix (``name_2``), because a table can't hold both.
    """
    selected_schema = StructType(
        [field for field in inferred_schema if field.name not in skip]
    )
    if not selected_schema.fields:
        return struct()
    schema = _to_storable_type(selected_schema)
    return parse_json_as(col("line"), schema).cast(
        _deduplicate_field_names(schema, taken)
    )


def _parse_schema(description: str) -> StructType:
    ddl = re.sub(
        r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", description
    )
    data_type = _normalize_type(DataType.fromDDL(ddl))
    return data_type if isinstance(data_type, StructType) else StructType()


def _normalize_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [StructField(f.name, _normalize_type(f.dataType)) for f in data_type]
            )
        case ArrayType():
            return ArrayType(_normalize_type(data_type.elementType))
        case DecimalType():
            return DoubleType()
        case LongType() | DoubleType() | BooleanType() | NullType():
            return data_type
        case _:
            return StringType()


def _merge_types(left: DataType, right: DataType) -> DataType | None:
    """Return a type that holds values of both types unchanged, or ``None`` if they conflict."""
    match left, right:
        case (NullType(), known_type) | (known_type, NullType()):
            return known_type
        case ArrayType(), ArrayType():
            element_type = _merge_types(left.elementType, right.elementType)
            return None if element_type is None else ArrayType(element_type)
        case StructType(), StructType():
            fields = {field.name: field.dataType for field in left}
            for field in right:
                fields[field.name] = _merge_types(
                    fields.get(field.name, NullType()), field.dataType
                )
            requires_rename = (
                len(set(map(str.lower, fields))) < len(fields)
                and left.names != right.names
            )
            if requires_rename or None in fields.values():
                return None
            return StructType(
                [StructField(name, fields[name]) for name in sorted(fields)]
            )
        case _:
            return left if left == right else None


def _to_storable_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType(fields=[]):
            return StructType().add(PLACEHOLDER_FIELD, StringType())
        case StructType():
            return StructType(
                [StructField(f.name, _to_storable_type(f.dataType)) for f in data_type]
            )
        case ArrayType():
            return ArrayType(_to_storable_type(data_type.elementType))
        case NullType():
            return StringType()
        case _:
            return data_type


def _deduplicate_field_names(
    data_type: DataType, taken: Sequence[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {name.lower() for name in taken}
    name_map = {}
    # Lowercase names take priority because they are the ones that jobs reference.
    for name in sorted(data_type.names, key=lambda name: name != name.lower()):
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        name_map[name] = next(
            candidate
            for candidate in candidates
            if candidate and candidate.lower() not in used_names
        )
        used_names.add(name_map[name].lower())
    return StructType(
        [
            StructField(
                name_map[f.name],
                _deduplicate_field_names(f.dataType),
                metadata={JSON_KEY_METADATA: f.name},
            )
            for f in data_type
        ]
    )
