"""DuckDB reference queries for :mod:`stayscout.plans.cities`."""

from stayscout.plans.common_sql import CITY_NAME, IN_CANADA, IN_US

_REGION = f"CASE WHEN {IN_CANADA} THEN 'Canada' WHEN {IN_US} THEN 'US' ELSE 'Other' END"
_BUSINESS_LOCATIONS = f"SELECT business_id, {CITY_NAME} AS city, coalesce(state, '') AS state FROM businesses"
_CITY_BUSINESS_COUNTS = f"SELECT city, count(DISTINCT business_id) AS business_count FROM ({_BUSINESS_LOCATIONS}) GROUP BY 1"

BUSINESS_HOME_CITY = f"""
SELECT business_id, city, state, count(*) OVER (PARTITION BY business_id) AS place_count
FROM (SELECT DISTINCT * FROM ({_BUSINESS_LOCATIONS}))
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY city, state) = 1
"""

_REVIEWS_WITH_MARKET = f"reviews JOIN ({BUSINESS_HOME_CITY}) USING (business_id)"

CITY_PROFILE = f"""
SELECT city, state, {_REGION} AS region, count(*) AS row_count,
       count(DISTINCT business_id) AS business_count, count(DISTINCT business_id) >= 100 AS is_large
FROM ({_BUSINESS_LOCATIONS}) GROUP BY city, state
"""

TOP_CITIES = f"""
SELECT (row_number() OVER (ORDER BY business_count DESC, city))::INT AS city_rank, *
FROM ({_CITY_BUSINESS_COUNTS}) QUALIFY city_rank <= 10
"""

CITY_FOLDER_NAMES = rf"""
SELECT *, count(*) OVER (PARTITION BY folder) AS cities_in_folder
FROM (SELECT city, replace(replace(city, '/', '_'), '\', '_') AS folder, business_count
      FROM ({_CITY_BUSINESS_COUNTS}))
"""

CITY_REGION_CHECK = f"""
WITH listed AS (
    SELECT business_id, {CITY_NAME} AS city, state, {_REGION} AS region FROM businesses),
firsts AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY business_id, state NULLS LAST) = 1)
SELECT city, firsts.state AS first_state, firsts.region, count(*) AS row_count,
       count(*) FILTER (listed.region <> firsts.region) AS misplaced_count
FROM listed JOIN firsts USING (city) GROUP BY city, firsts.state, firsts.region
"""

CITY_REVIEW_COUNTS = f"""
SELECT city, state, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       count(DISTINCT business_id) AS business_count
FROM {_REVIEWS_WITH_MARKET} GROUP BY city, state
"""

REVIEWERS_BY_CITY = f"""
SELECT city, state, user_id, name, count(*) AS reviews_in_city
FROM {_REVIEWS_WITH_MARKET} JOIN (SELECT DISTINCT user_id, name FROM reviewers) USING (user_id)
GROUP BY city, state, user_id, name
"""

NAMED_CITY_REVIEWS = f"""
SELECT city, state, review_id, user_id, business_id, stars, text, date
FROM {_REVIEWS_WITH_MARKET} WHERE city IN ('Marrowgate', 'Sainte-Orvélie', 'Fairlume')
"""

SPLIT_MATCH_COUNTERS = f"""
WITH known AS (
    SELECT business_id, max(if({IN_CANADA}, 2, 1)) AS standing FROM businesses GROUP BY 1),
authors AS (
    SELECT user_id, max(standing) AS standing FROM reviews JOIN known USING (business_id)
    GROUP BY user_id),
judged AS (
    SELECT 'business' AS entity, standing FROM businesses LEFT JOIN known USING (business_id)
    UNION ALL SELECT 'review', standing FROM reviews LEFT JOIN known USING (business_id)
    UNION ALL SELECT 'checkin', standing FROM checkins LEFT JOIN known USING (business_id)
    UNION ALL SELECT 'user', standing FROM reviewers LEFT JOIN authors USING (user_id))
SELECT entity, count(judged.entity) AS processed_count,
       count(*) FILTER (standing = 2) AS matched_count,
       count(*) FILTER (standing = 1) AS filtered_count,
       count(judged.entity) - count(standing) AS unmatched_count
FROM (SELECT unnest(['business', 'review', 'checkin', 'user']) AS entity)
LEFT JOIN judged USING (entity) GROUP BY entity
"""

WRITE_REVIEWS_BY_CITY_YEAR = f"""
SELECT city, nullif(state, '') AS state, nullif(left(date, 4), '') AS year, count(*) AS row_count,
       count(DISTINCT review_id) AS review_count,
       coalesce(sum(strlen(text)), 0)::BIGINT AS text_bytes
FROM {_REVIEWS_WITH_MARKET} GROUP BY 1, 2, 3
"""

LISTING_MARKETS = """
SELECT id AS listing_id, city, state FROM listings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY city, state) = 1
"""
