"""Strict JSON parsing: extract a schema's typed fields from an object in one streaming pass.

There is no line length limit. For duplicate keys, the last value is used.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    nullif,
    octet_length,
    parse_json,
    regexp_extract,
    regexp_replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from stayscout.session import session_settings

_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'

# Matches everything up to the next NaN outside a string literal.
_UNQUOTED_NAN_PATTERN = rf'(?s)\G((?:[^"N]++|"{_STRING_BODY_PATTERN}")*+)NaN'

# Matches any string literal, capturing its content only if it is an object key.
_STRING_OR_KEY_PATTERN = (
    rf'"(?:({_STRING_BODY_PATTERN})(?="\s*:)|{_STRING_BODY_PATTERN})"'
)
_LONG_LINE_BYTES = 1 << 20

# Patterns for non-string JSON values that Spark has coerced to strings.
_NON_STRING_TYPE_PATTERNS = {
    DoubleType(): r'-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?\z|"-?Infinity"\z',
    BooleanType(): r"(?:true|false)\z",
    ArrayType(StringType()): r"\[",
    MapType(StringType(), StringType()): r"\{",
}

_SENTINEL_FIELD = "__seal"
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}


def nan_as_null(text: Column) -> Column:
    """Replace unquoted ``NaN``, which some producers emit for missing numbers, with ``null``."""
    sanitized = regexp_replace(text, _UNQUOTED_NAN_PATTERN, "$1null")
    return when(text.contains("NaN"), sanitized).otherwise(text)


def with_parsed_record(df: DataFrame, text: Column, schema: str = "") -> DataFrame:
    """Add a ``record`` struct parsed with a DDL schema; null unless ``text`` is one JSON object.

    Missing or mistyped fields are null, and a ``bigint`` must be a whole number. Spark's parser
    ignores trailing content, so the text is wrapped in an array followed by a sentinel holding its
    hash. The sentinel is parsed as the second element only if the text is one complete value.
    """
    record_schema = StructType.fromDDL(schema) if schema else StructType()
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit("["),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        lit("}]"),
    )
    parsed_array = parse_json_as(
        wrapped_json,
        ArrayType(StructType([*record_schema]).add(_SENTINEL_FIELD, LongType())),
    )
    is_complete = get("record", 1)[_SENTINEL_FIELD] == sentinel
    validated_record = _validate_parsed_value(
        get("record", 0), record_schema, text, path=()
    )
    parsed_df = df.withColumn(
        "record",
        _with_optimizer_barrier(when(text.rlike(_OBJECT_START_PATTERN), parsed_array)),
    )
    return parsed_df.withColumn(
        "record", _with_optimizer_barrier(when(is_complete, validated_record))
    )


def parse_json_as(text: Column, data_type: DataType) -> Column:
    """Parse JSON of any length as ``data_type``. String fields accept values of any JSON type."""
    return from_json(text, data_type, _JSON_PARSER_OPTIONS)


@contextmanager
def outline_of(spark: SparkSession, text: Column) -> Iterator[Column]:
    """Yield a variant with the keys and value types of valid JSON. Evaluate it inside the block.

    Variants are limited to 128 MB, so string values in long inputs are emptied first. If the keys
    and numbers alone exceed the limit, Spark raises ``VARIANT_SIZE_LIMIT``.
    """
    is_long = octet_length(text) > _LONG_LINE_BYTES
    stripped_json = when(
        is_long, regexp_replace(text, _STRING_OR_KEY_PATTERN, '"$1"')
    ).otherwise(text)
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        yield parse_json(stripped_json)


def guess_string_field(text: Column, field_name: str) -> Column:
    """Extract a string field by regex, without parsing. Best effort: for planning, not results."""
    return nullif(regexp_extract(text, rf'"{field_name}"\s*:\s*"([^"]*)', 1), lit(""))


def _validate_parsed_value(
    value: Column, data_type: DataType, text: Column, path: tuple[str, ...]
) -> Column:
    """Correct overly lenient or strict type coercion. Only ambiguous values are reparsed."""

    def reparse_as(target_type: DataType) -> Column:
        schema = reduce(
            lambda acc, name: StructType().add(name, acc), reversed(path), target_type
        )
        return reduce(lambda acc, name: acc[name], path, parse_json_as(text, schema))

    match data_type:
        case StructType():
            fields = ((field.name, field.dataType) for field in data_type)
            return struct(
                *(
                    _validate_parsed_value(
                        value[name], field_type, text, (*path, name)
                    ).alias(name)
                    for name, field_type in fields
                )
            )
        case StringType():
            validated = when(
                ~value.rlike(rf"\A(?:{'|'.join(_NON_STRING_TYPE_PATTERNS.values())})"),
                value,
            )
            for candidate_type, pattern in _NON_STRING_TYPE_PATTERNS.items():
                is_string = reparse_as(candidate_type).isNull()
                validated = validated.when(
                    value.rlike(rf"\A(?:{pattern})") & is_string, value
                )
            return validated
        case LongType():
            double_value = reparse_as(DoubleType())
            is_valid_long = (double_value % 1 == 0) & (F.abs(double_value) < 2.0**63)
            return coalesce(value, when(is_valid_long, double_value.cast("long")))
        case _:
            return value


def _with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so the optimizer won't inline it into later filters."""
    return explode(array(value))
