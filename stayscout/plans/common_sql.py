"""DuckDB SQL expressions shared by the reference queries."""

from stayscout.functions.places import CANADIAN_PROVINCES, US_STATES

IN_CANADA = f"state IN {CANADIAN_PROVINCES}"
IN_US = f"state IN {US_STATES}"
CITY_NAME = "coalesce(nullif(city, ''), 'Unknown')"
HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"

# The string column "date" parsed as a timestamp, or null if invalid.
VALID_TIME = r"""
CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND date >= '0001' THEN try_cast(date AS TIMESTAMP) END
"""

# Start times of the 30 sliding windows that contain the timestamp column "event_time".
WINDOW_STARTS = """
unnest(generate_series(date_trunc('day', event_time)::TIMESTAMP - INTERVAL 29 DAY,
                       date_trunc('day', event_time)::TIMESTAMP, INTERVAL 1 DAY))
"""


def json_object(text: str) -> str:
    """Build SQL that returns ``text`` if it is a single valid JSON object, otherwise null."""
    return rf"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{') THEN {text} END"


def json_number(field: str, sql_type: str = "DOUBLE") -> str:
    """Build SQL that extracts a numeric field from the JSON column ``doc``.

    The result is aliased to the field name and is null on a type mismatch.
    """
    is_integer = f"try_cast(doc ->> '$.{field}' AS DOUBLE) % 1 = 0"
    return f"""
    CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND {is_integer if sql_type == "BIGINT" else "true"}
         THEN try_cast(doc ->> '$.{field}' AS {sql_type}) END AS {field}"""


def json_strings(*fields: str) -> str:
    """Build SQL that extracts string fields from the JSON column ``doc``.

    Each result is aliased to its field name and is null on a type mismatch.
    """
    return ", ".join(
        f"""if(json_type(doc, '$.{field}') = 'VARCHAR', doc ->> '$.{field}', NULL) AS "{field}" """
        for field in fields
    )
