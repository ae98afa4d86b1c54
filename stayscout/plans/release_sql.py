"""DuckDB SQL equivalents of the queries in :mod:`stayscout.plans.release`."""

from stayscout.plans.common_sql import (
    CITY_NAME,
    IN_CANADA,
    IN_US,
    json_number,
    json_object,
    json_strings,
)

_LINES = rf"""
SELECT *, {json_strings("business_id", "user_id")}
FROM (SELECT *, {json_object("line")} AS doc,
             nullif(regexp_extract(path, '(business|review|user|tip|checkin|photo)\.json$', 1), '')
                 AS entity
      FROM dump_lines)
"""


def build_routed_lines_sql(state_filter: str, min_businesses: int = 1) -> str:
    """Build SQL that routes each entity line to its target city, or null if unmatched."""
    return f"""
    WITH lines AS (SELECT * FROM ({_LINES}) WHERE entity IS NOT NULL),
    listed AS (
        SELECT business_id, {CITY_NAME} AS city
        FROM (SELECT business_id, {json_strings("city", "state")}
              FROM lines WHERE entity = 'business' AND business_id IS NOT NULL)
        WHERE {state_filter}),
    homes AS (
        SELECT business_id, min(city) AS city FROM listed
        WHERE city IN (SELECT city FROM listed GROUP BY city
                       HAVING count(DISTINCT business_id) >= {min_businesses})
        GROUP BY business_id),
    placed AS (
        SELECT lines.*, city FROM lines LEFT JOIN homes USING (business_id) WHERE entity <> 'user'),
    visited AS (
        SELECT DISTINCT user_id, city FROM placed WHERE entity = 'review' AND city IS NOT NULL)
    SELECT * FROM placed
    UNION ALL
    SELECT lines.*, city FROM lines LEFT JOIN visited USING (user_id) WHERE entity = 'user'
    """


def _build_split_report_sql(lines_sql: str) -> str:
    return f"""
    SELECT entity, city, count(*) AS line_count, sum(strlen(line))::BIGINT AS byte_count
    FROM ({lines_sql}) GROUP BY entity, city
    """


def _build_converted_lines_sql(state_filter: str) -> str:
    """Build SQL for the lines and partitions of cities whose first business passes the filter."""
    return f"""
    WITH routed AS ({build_routed_lines_sql("true")}),
    firsts AS (
        SELECT city, state
        FROM (SELECT city, business_id, {json_strings("state")} FROM routed WHERE entity = 'business')
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY business_id, state NULLS LAST) = 1)
    SELECT city, entity, CASE entity WHEN 'user' THEN user_id ELSE business_id END AS id,
           nullif(CASE entity WHEN 'business' THEN doc ->> '$.state'
                              WHEN 'review' THEN left(doc ->> '$.date', 4)
                              WHEN 'photo' THEN doc ->> '$.label' END, '') AS partition_value
    FROM routed WHERE city IN (SELECT city FROM firsts WHERE {state_filter})
    """


def build_field_profile_sql(lines_sql: str, group_key: str) -> str:
    """Build SQL for top-level field types and counts per ``group_key``, skipping malformed lines."""
    return f"""
    WITH good AS (SELECT {group_key}, doc FROM ({lines_sql}) WHERE doc IS NOT NULL),
    sizes AS (SELECT {group_key}, count(*) AS line_count FROM good GROUP BY {group_key}),
    members AS (
        SELECT {group_key}, unnest(json_keys(doc)) AS field_name, unnest(doc -> '$.*') AS value
        FROM good),
    kinds AS (
        SELECT {group_key}, field_name,
               CASE WHEN json_type(value) <> 'UBIGINT' THEN nullif(json_type(value), 'NULL')
                    WHEN try_cast(value::VARCHAR AS BIGINT) IS NOT NULL THEN 'BIGINT'
                    WHEN value IS NOT NULL THEN 'DOUBLE' END AS kind
        FROM members)
    SELECT {group_key}, field_name,
           CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
                WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(kind = 'OBJECT') THEN 'struct'
                WHEN bool_and(kind = 'ARRAY') THEN 'array'
                ELSE 'string' END AS field_type,
           count(kind) AS filled_count, line_count - count(kind) AS missing_count
    FROM kinds JOIN sizes USING ({group_key}) GROUP BY {group_key}, field_name, line_count
    """


DUMP_FILE_INVENTORY = f"""
SELECT path, entity, count(*) AS line_count, count(*) - count(doc) AS bad_count,
       sum(strlen(line))::BIGINT AS byte_count
FROM ({_LINES}) GROUP BY path, entity
"""

INFER_DUMP_SCHEMA = build_field_profile_sql(
    f"FROM ({_LINES}) WHERE entity IS NOT NULL", "entity"
)

QUARANTINE_DUMP_LINES = f"""
WITH lines AS (SELECT * FROM ({_LINES}) WHERE entity IS NOT NULL),
known AS (SELECT business_id FROM lines WHERE entity = 'business' AND business_id IS NOT NULL),
judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
                   WHEN if(entity = 'user', user_id, business_id) IS NULL THEN 'missing_key'
                   WHEN entity <> 'user' AND business_id NOT IN (SELECT * FROM known)
                   THEN 'unknown_business' END AS reason
    FROM lines)
SELECT line_id, path, entity, reason, line FROM judged WHERE reason IS NOT NULL
"""

PARSE_REVIEW_LINES = f"""
SELECT line_id, {json_strings("review_id")}, user_id, business_id, {json_number("stars")},
       {json_number("useful")}, {json_number("funny")}, {json_number("cool")},
       {json_strings("text", "date")}, left(doc ->> '$.date', 4) AS year
FROM ({_LINES}) WHERE entity = 'review' AND doc IS NOT NULL
"""

PARSE_BUSINESS_LINES = f"""
SELECT line_id, business_id, {json_strings("name", "city")}, nullif(doc ->> '$.state', '') AS state,
       {json_number("latitude")}, {json_number("longitude")}, {json_number("stars")},
       {json_number("review_count", "BIGINT")}, doc ->> '$.hours.Monday' AS monday_hours,
       CASE WHEN json_type(doc, '$.attributes.Parking.lot') = 'BOOLEAN'
            THEN (doc ->> '$.attributes.Parking.lot') = 'true' END AS parking_lot
FROM ({_LINES}) WHERE entity = 'business' AND doc IS NOT NULL
"""

SPLIT_DUMP_CANADA = _build_split_report_sql(build_routed_lines_sql(IN_CANADA))

SPLIT_DUMP_US = _build_split_report_sql(
    build_routed_lines_sql(IN_US, min_businesses=100)
)

CONVERT_CITY_FOLDERS_CANADA = f"""
WITH converted AS ({_build_converted_lines_sql(IN_CANADA)}),
expected AS (
    SELECT city, unnest(['business', 'review', 'user', 'tip', 'checkin', 'photo']) AS entity
    FROM (SELECT DISTINCT city FROM converted)),
written AS (
    SELECT city, entity, count(*) AS row_count,
           count(DISTINCT coalesce(partition_value, ''))
               FILTER (entity IN ('business', 'review', 'photo')) AS partition_count
    FROM converted GROUP BY city, entity)
SELECT city, entity, if(written.row_count IS NULL, 'skipped', 'converted') AS status,
       coalesce(row_count, 0) AS row_count, coalesce(partition_count, 0) AS partition_count
FROM expected LEFT JOIN written USING (city, entity)
"""

CONVERT_CITY_FOLDERS_US = f"""
SELECT city, entity, partition_value, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM ({_build_converted_lines_sql(IN_US)}) GROUP BY city, entity, partition_value
"""

REFRESH_CITY_TABLES = f"""
WITH incoming AS (
    SELECT city, 'release' AS origin, business_id FROM ({build_routed_lines_sql(IN_CANADA)})
    WHERE entity = 'business' AND city IS NOT NULL),
stored AS (SELECT {CITY_NAME} AS city, 'stored' AS origin, business_id FROM businesses)
SELECT city, origin, count(*) AS row_count, count(DISTINCT business_id) AS business_count
FROM (SELECT * FROM incoming
      UNION ALL SELECT * FROM stored WHERE city NOT IN (SELECT city FROM incoming))
GROUP BY city, origin
"""

MERGE_REVIEW_RELEASE = f"""
WITH incoming AS (
    SELECT * EXCLUDE (line_id, year) FROM ({PARSE_REVIEW_LINES}) WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_id DESC) = 1)
SELECT *, if(review_id IN (SELECT review_id FROM reviews), 'updated', 'inserted') AS origin
FROM incoming
UNION ALL
SELECT DISTINCT *, 'stored' FROM reviews WHERE review_id NOT IN (SELECT review_id FROM incoming)
"""

RELEASED_BUSINESSES = f"""
SELECT line_id, business_id, {json_strings("name", "city", "state", "categories")},
       {json_number("latitude")}, {json_number("longitude")}, {json_number("stars")},
       {json_number("review_count", "BIGINT")}, {json_number("is_open", "BIGINT")}
FROM ({_LINES}) WHERE entity = 'business' AND business_id IS NOT NULL
"""

RELEASED_CHECKINS = f"""
SELECT business_id, {json_strings("date")}
FROM ({_LINES}) WHERE entity = 'checkin' AND business_id IS NOT NULL
"""

_DIFFERING_FIELDS = ", ".join(
    f"if(bool_or(stored.{name} IS NOT DISTINCT FROM incoming.{name}), NULL, '{name}')"
    for name in "name city state latitude longitude stars review_count is_open categories".split()
)

BUSINESS_RELEASE_CHANGES = f"""
WITH incoming AS (
    SELECT * FROM ({RELEASED_BUSINESSES})
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_id DESC) = 1),
compared AS (
    SELECT business_id, concat_ws(', ', {_DIFFERING_FIELDS}) AS fields
    FROM incoming JOIN businesses AS stored USING (business_id) GROUP BY business_id)
SELECT business_id,
       CASE WHEN fields IS NULL THEN 'new' WHEN fields = '' THEN 'unchanged' ELSE 'changed' END
           AS change,
       nullif(fields, '') AS changed_fields
FROM incoming LEFT JOIN compared USING (business_id)
"""
