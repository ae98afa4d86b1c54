"""DuckDB reference queries for :mod:`stayscout.plans.investment`, where expressible in SQL."""

from stayscout.plans.pulse_sql import ZONE_SENTIMENT_GAP
from stayscout.plans.zones_sql import ZONE_FEATURES, ZONED_LISTINGS

_FEATURES = ["total_businesses", "avg_biz_stars", "total_biz_reviews", "total_checkins"]


def _elimination_step(pivot: int) -> str:
    return f"""
    step{pivot} AS MATERIALIZED (
        SELECT i, j, if(i = {pivot}, above / diagonal, value - beside * above / diagonal) AS value
        FROM (SELECT *, max(value) FILTER (i = {pivot}) OVER (PARTITION BY j) AS above,
                        max(value) FILTER (j = {pivot}) OVER (PARTITION BY i) AS beside,
                        max(value) FILTER (i = {pivot} AND j = {pivot}) OVER () AS diagonal
              FROM step{pivot - 1}))"""


# Solve the ridge normal equations, stored as matrix entries (i, j, value). Variable 5 is revenue.
_RIDGE_MODEL_CTES = f"""
WITH features AS MATERIALIZED ({ZONE_FEATURES}),
cells AS (
    SELECT zone_id, unnest([1, 2, 3, 4, 5]) AS i,
           unnest([{", ".join(_FEATURES)}, avg_actual_revenue]) AS x
    FROM features),
moments AS (
    SELECT a.i, b.i AS j, covar_pop(a.x, b.x) AS covariance,
           min(a.x) = max(a.x) OR min(b.x) = max(b.x) AS is_constant,
           (SELECT stddev_pop(avg_actual_revenue) FROM features) AS revenue_spread
    FROM cells AS a JOIN cells AS b USING (zone_id) WHERE a.i < 5 GROUP BY a.i, b.i),
step0 AS (
    SELECT i, j, CASE WHEN is_constant OR revenue_spread = 0 THEN (i = j)::DOUBLE
                      WHEN i = j THEN covariance * (1 + 0.1 / revenue_spread)
                      ELSE covariance END AS value
    FROM moments),
{",".join(_elimination_step(pivot) for pivot in (1, 2, 3, 4))},
slopes AS (SELECT i, value AS slope FROM step4 WHERE j = 5),
effects AS (SELECT zone_id, sum(slope * x) AS effect FROM cells JOIN slopes USING (i) GROUP BY 1),
fitted AS (
    SELECT *, avg(avg_actual_revenue - effect) OVER () AS intercept
    FROM features JOIN effects USING (zone_id))
"""

RIDGE_COEFFICIENTS = f"""
{_RIDGE_MODEL_CTES}
SELECT DISTINCT 'intercept' AS term, intercept AS coefficient FROM fitted
UNION ALL SELECT {_FEATURES}[i], slope FROM slopes
"""

ZONE_MARKET_STATUS = f"""
{_RIDGE_MODEL_CTES}
SELECT zone_id, center_lat, center_lon,
       CASE WHEN score > 100 THEN 'Hidden Gem (Invest)' WHEN score < -100 THEN 'Saturated (Avoid)'
            ELSE 'Balanced Market' END AS market_status,
       score AS investment_potential_score, intercept + effect AS predicted_revenue_potential,
       avg_actual_revenue, avg_nightly_price, listing_count, total_businesses, total_checkins,
       avg_biz_stars AS avg_biz_rating
FROM (SELECT *, intercept + effect - avg_actual_revenue AS score FROM fitted)
"""

ZONE_MAP_POINTS = f"""
SELECT zone_id, center_lat AS latitude, center_lon AS longitude, market_status,
       round(investment_potential_score, 2) AS investment_potential_score, listing_count,
       total_businesses
FROM ({ZONE_MARKET_STATUS})
"""

LISTING_ZONE_OUTLOOK = f"""
SELECT id, zone_id, market_status, est_monthly_revenue, predicted_revenue_potential,
       CASE WHEN predicted_revenue_potential >= 0.01
            THEN est_monthly_revenue / predicted_revenue_potential END AS revenue_ratio
FROM ({ZONED_LISTINGS}) LEFT JOIN ({ZONE_MARKET_STATUS}) USING (zone_id)
"""

ZONE_OPPORTUNITY_RANKING = f"""
WITH zones AS (
    SELECT zone_id, market_status, investment_potential_score, sentiment_gap,
           coalesce(tourism_status, 'Mixed / Neutral') AS tourism_status
    FROM ({ZONE_MARKET_STATUS}) LEFT JOIN ({ZONE_SENTIMENT_GAP}) USING (zone_id)),
signals AS (
    SELECT *, (market_status = 'Hidden Gem (Invest)')::INT
            + (tourism_status = 'Great Food, Poor Stay')::INT AS signal_count
    FROM zones)
SELECT zone_id,
       (row_number() OVER (ORDER BY signal_count DESC, round(investment_potential_score, 2) DESC,
                                    zone_id))::INT AS opportunity_rank,
       signal_count, market_status, investment_potential_score, tourism_status, sentiment_gap
FROM signals
"""
