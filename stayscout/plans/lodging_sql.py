"""DuckDB reference queries for :mod:`stayscout.plans.lodging`, where expressible in SQL."""

from stayscout.plans.common_sql import HAS_COORDINATES, VALID_TIME

_PRICE = r"""
try_cast(regexp_extract(regexp_replace(price, '[$,]', '', 'g'), '^ *([+-]?\d+(\.\d+)?) *$', 1)
         AS DOUBLE)
"""

PRICED_LISTINGS = f"""
SELECT *, price_clean * reviews_per_month AS est_monthly_revenue
FROM (SELECT * REPLACE (coalesce(reviews_per_month, 0) AS reviews_per_month),
             {_PRICE} AS price_clean
      FROM listings WHERE {HAS_COORDINATES})
"""

CLEAN_LISTINGS = f"""
SELECT id, latitude, longitude, price_clean, reviews_per_month, est_monthly_revenue
FROM ({PRICED_LISTINGS})
"""

LISTING_REVENUE_COVERAGE = f"""
SELECT *, complete_count / row_count AS complete_share
FROM (SELECT city, state, count(*) AS row_count,
             count(*) FILTER (NOT is_located) AS unlocated_count,
             count(*) FILTER (is_located AND NOT has_text) AS unpriced_count,
             count(*) FILTER (is_located AND has_text AND amount IS NULL) AS unreadable_price_count,
             count(amount) FILTER (is_located AND reviews_per_month IS NULL) AS no_pace_count,
             count(amount * reviews_per_month) FILTER (is_located) AS complete_count
      FROM (SELECT *, {HAS_COORDINATES} AS is_located, coalesce(trim(price, ' '), '') <> '' AS has_text,
                   {_PRICE} AS amount
            FROM listings)
      GROUP BY city, state)
"""

LISTING_REVIEW_PACE = f"""
WITH dated AS (
    SELECT DISTINCT listing_id, id, ({VALID_TIME})::DATE AS review_day FROM lodging_reviews),
stated AS (SELECT id AS listing_id, max(reviews_per_month) AS stated_pace FROM listings GROUP BY id)
SELECT listing_id, stated_pace, count(review_day) AS review_count, min(review_day) AS first_day,
       max(review_day) AS last_day,
       30 * count(review_day)
           / greatest(30, (SELECT max(review_day) FROM dated) - min(review_day) + 1)
           AS observed_pace
FROM stated LEFT JOIN dated USING (listing_id) GROUP BY listing_id, stated_pace
"""
