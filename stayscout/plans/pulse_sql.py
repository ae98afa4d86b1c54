"""DuckDB reference queries for :mod:`stayscout.plans.pulse`, where expressible in SQL."""

from stayscout.plans.cities_sql import BUSINESS_HOME_CITY, LISTING_MARKETS
from stayscout.plans.common_sql import VALID_TIME, WINDOW_STARTS
from stayscout.plans.sentiment_sql import build_sentiment_sql, build_valence_sql
from stayscout.plans.zones_sql import BUSINESS_ZONES, LISTING_ZONES

_VENUE_REVIEWS = build_sentiment_sql(
    f"(SELECT *, {VALID_TIME} AS event_time FROM reviews)"
)
_LODGING_REVIEWS = build_sentiment_sql(
    f"(SELECT listing_id, comments AS text, {VALID_TIME} AS event_time FROM lodging_reviews)"
)

_VENUE_REVIEWS_BY_MARKET = f"""
SELECT * FROM ({_VENUE_REVIEWS}) JOIN ({BUSINESS_HOME_CITY}) USING (business_id)
WHERE event_time IS NOT NULL
"""

LODGING_REVIEWS_BY_MARKET = f"""
SELECT * FROM ({_LODGING_REVIEWS}) JOIN ({LISTING_MARKETS}) USING (listing_id)
WHERE event_time IS NOT NULL
"""

_VENUE = "round(venue_avg_sentiment, 9)"
_LODGING = "round(lodging_avg_sentiment, 9)"
_COMPARISON_COLUMNS = f"""
venue_avg_sentiment, lodging_avg_sentiment, venue_review_count, lodging_review_count,
lodging_avg_sentiment - venue_avg_sentiment AS sentiment_gap,
CASE WHEN {_VENUE} >= 0.6 AND {_LODGING} >= 0.6 THEN 'Tourism Booming'
     WHEN {_VENUE} >= 0.6 AND {_LODGING} < 0.5 THEN 'Great Food, Poor Stay'
     WHEN {_LODGING} >= 0.6 AND {_VENUE} < 0.5 THEN 'Great Stay, Bad Food'
     ELSE 'Mixed / Neutral' END AS tourism_status
"""

_SEVERITY = """
CASE WHEN tourism_status LIKE '%Booming%' THEN 'success'
     WHEN tourism_status LIKE '%Poor%' THEN 'warning' ELSE 'info' END AS severity
"""


def _build_lodging_monthly_sql(market_cols: str = "") -> str:
    return f"""
    SELECT {market_cols} strftime(event_time, '%Y-%m') AS year_month,
           avg(sentiment) AS lodging_avg_sentiment, count(*) AS lodging_review_count
    FROM ({LODGING_REVIEWS_BY_MARKET}) GROUP BY ALL
    """


def build_pulse_sql(venue_reviews: str, market_cols: str = "") -> str:
    """Build the pulse query for scored reviews.

    Aggregates overall by default, or per market when ``market_cols`` is ``"city, state,"``.
    """
    return f"""
    SELECT {market_cols} window_start, year_month, {_COMPARISON_COLUMNS}
    FROM (SELECT {market_cols} window_start, strftime(window_start, '%Y-%m') AS year_month,
                 avg(sentiment) AS venue_avg_sentiment, count(*) AS venue_review_count
          FROM (SELECT *, {WINDOW_STARTS} AS window_start FROM ({venue_reviews})) GROUP BY ALL)
    LEFT JOIN ({_build_lodging_monthly_sql(market_cols)}) USING ({market_cols} year_month)
    """


LODGING_MONTHLY_SENTIMENT = _build_lodging_monthly_sql()

PULSE_BACKFILL = build_pulse_sql(_VENUE_REVIEWS)

PULSE_BY_MARKET = build_pulse_sql(_VENUE_REVIEWS_BY_MARKET, "city, state,")

PULSE_LATEST_CARD = f"""
SELECT window_start, year_month, round(venue_avg_sentiment, 2) AS venue_sentiment,
       round(lodging_avg_sentiment, 2) AS lodging_sentiment, tourism_status, {_SEVERITY}
FROM ({PULSE_BACKFILL}) ORDER BY window_start DESC LIMIT 1
"""

PULSE_HISTORY = f"""
SELECT *, (row_number() OVER (ORDER BY window_start DESC))::INT AS recency, {_SEVERITY}
FROM ({PULSE_BACKFILL})
"""

PULSE_TREND = f"""
SELECT year_month, count(*) AS window_count, avg(venue_avg_sentiment) AS venue_avg_sentiment,
       lodging_avg_sentiment, avg(sentiment_gap) AS sentiment_gap
FROM ({PULSE_BACKFILL}) GROUP BY year_month, lodging_avg_sentiment
"""

PULSE_STATUS_SPELLS = f"""
WITH marked AS (
    SELECT city, state, window_start, tourism_status,
           if(lag(tourism_status) OVER by_day = tourism_status
              AND lag(window_start) OVER by_day = window_start - INTERVAL 1 DAY, 0, 1) AS opens
    FROM ({PULSE_BY_MARKET}) WINDOW by_day AS (PARTITION BY city, state ORDER BY window_start))
SELECT city, state, min(window_start)::DATE AS first_day, max(window_start)::DATE AS last_day,
       tourism_status, count(*) AS window_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY city, state ORDER BY window_start) AS spell
      FROM marked)
GROUP BY city, state, tourism_status, spell
"""

SEASONAL_SENTIMENT = f"""
SELECT city, state, side, month(event_time)::INT AS month_of_year, count(*) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY city, state, side) AS review_share,
       avg(sentiment) AS avg_sentiment
FROM (SELECT 'venue' AS side, * FROM ({_VENUE_REVIEWS_BY_MARKET})
      UNION ALL BY NAME SELECT 'lodging' AS side, * FROM ({LODGING_REVIEWS_BY_MARKET}))
GROUP BY city, state, side, month_of_year
"""

ZONE_SENTIMENT_GAP = f"""
WITH sides AS (
    SELECT zone_id, sentiment AS venue
    FROM ({_VENUE_REVIEWS}) JOIN ({BUSINESS_ZONES}) USING (business_id)
    UNION ALL BY NAME
    SELECT zone_id, sentiment AS lodging
    FROM ({_LODGING_REVIEWS}) JOIN ({LISTING_ZONES}) USING (listing_id))
SELECT zone_id, {_COMPARISON_COLUMNS}
FROM (SELECT zone_id, avg(venue) AS venue_avg_sentiment, avg(lodging) AS lodging_avg_sentiment,
             count(venue) AS venue_review_count, count(lodging) AS lodging_review_count
      FROM sides GROUP BY zone_id)
"""

ZONE_LODGING_COMPLAINTS = f"""
WITH comments AS (SELECT listing_id, comments AS text FROM lodging_reviews),
totals AS (
    SELECT zone_id, token, negation_count % 2 = 1 AS is_negated, count(*) AS mention_count,
           sum(valence) AS total_valence
    FROM comments JOIN ({build_valence_sql("comments")}) USING (text)
    JOIN ({LISTING_ZONES}) USING (listing_id)
    WHERE valence < 0 GROUP BY ALL)
SELECT zone_id,
       (row_number() OVER (PARTITION BY zone_id
                           ORDER BY round(total_valence, 9), token, is_negated))::INT
           AS complaint_rank,
       token, is_negated, mention_count, total_valence
FROM totals QUALIFY complaint_rank <= 10
"""

# The exact counts that approx_window_reviewers estimates.
EXACT_WINDOW_REVIEWERS = f"""
SELECT window_start, count(*) AS review_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT business_id) AS business_count
FROM (SELECT *, {WINDOW_STARTS} AS window_start
      FROM (SELECT user_id, business_id, {VALID_TIME} AS event_time FROM reviews))
GROUP BY window_start
"""

MARKET_VISITOR_ORIGINS = f"""
WITH taken AS MATERIALIZED (
    FROM ({_VENUE_REVIEWS}) JOIN ({BUSINESS_HOME_CITY}) USING (business_id)
    WHERE user_id IS NOT NULL),
origins AS (
    SELECT user_id, city AS origin_city, state AS origin_state FROM taken
    GROUP BY user_id, city, state
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city, state) = 1)
SELECT city, state, origin_city, origin_state,
       city = origin_city AND state = origin_state AS is_local,
       count(DISTINCT user_id) AS reviewer_count, count(*) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY city, state) AS review_share,
       avg(sentiment) AS avg_sentiment
FROM taken JOIN origins USING (user_id) GROUP BY city, state, origin_city, origin_state
"""
