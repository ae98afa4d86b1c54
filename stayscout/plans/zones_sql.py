"""DuckDB SQL equivalents of the :mod:`stayscout.plans.zones` queries, where expressible."""

from stayscout.plans.cities_sql import BUSINESS_HOME_CITY, LISTING_MARKETS
from stayscout.plans.common_sql import CITY_NAME, HAS_COORDINATES, VALID_TIME
from stayscout.plans.lodging_sql import PRICED_LISTINGS


def assign_zones_sql(relation: str) -> str:
    """Build SQL selecting rows with coordinates, plus the nearest ``zone_id`` and squared distance."""
    return f"""
    SELECT * EXCLUDE (sites, nearest), nearest.zone_id, nearest.squared_distance
    FROM (SELECT *, list_min([{{
                        'squared_distance': (latitude - site.lat) * (latitude - site.lat)
                                          + (longitude - site.lon) * (longitude - site.lon),
                        'zone_id': site.id}} FOR site IN sites]) AS nearest
          FROM (SELECT *, (SELECT list({{'id': zone_id, 'lat': center_lat, 'lon': center_lon}})
                           FROM zone_sites) AS sites
                FROM {relation} WHERE {HAS_COORDINATES}))
    WHERE sites IS NOT NULL
    """


_BUSINESSES_WITH_CHECKINS = """
SELECT businesses.*, coalesce(pieces, 0)::BIGINT AS checkin_count
FROM businesses LEFT JOIN (
    SELECT business_id, sum(len(string_split(date, ','))) AS pieces FROM checkins GROUP BY 1
) USING (business_id)
"""

BUSINESS_ZONES = f"""
SELECT business_id, min(zone_id) AS zone_id FROM ({assign_zones_sql("businesses")}) GROUP BY business_id
"""

LISTING_ZONES = f"""
SELECT id AS listing_id, min(zone_id) AS zone_id FROM ({assign_zones_sql("listings")}) GROUP BY id
"""

ZONED_LISTINGS = assign_zones_sql(f"({PRICED_LISTINGS})")

_ZONED_BUSINESSES = assign_zones_sql(f"({_BUSINESSES_WITH_CHECKINS})")

BUSINESS_CHECKINS = f"""
SELECT business_id, city, stars, review_count, checkin_count FROM ({_BUSINESSES_WITH_CHECKINS})
"""

MARKET_SUPPLY_DEMAND = f"""
WITH sides AS (
    SELECT city, state, business_id, checkin_count FROM ({_BUSINESSES_WITH_CHECKINS}) WHERE {HAS_COORDINATES}
    UNION ALL BY NAME
    SELECT city, state, id, est_monthly_revenue FROM ({PRICED_LISTINGS}))
SELECT *, total_checkins / nullif(listing_count, 0) AS checkins_per_listing
FROM (SELECT {CITY_NAME} AS city, coalesce(state, '') AS state,
             count(business_id) AS total_businesses,
             coalesce(sum(checkin_count), 0)::BIGINT AS total_checkins,
             count(DISTINCT id) AS listing_count, avg(est_monthly_revenue) AS avg_actual_revenue
      FROM sides GROUP BY 1, 2)
"""

MARKET_REVIEW_GROWTH = f"""
WITH sides AS (
    SELECT city, state, date, 1 AS venue
    FROM reviews JOIN ({BUSINESS_HOME_CITY}) USING (business_id)
    UNION ALL BY NAME
    SELECT city, state, date, 1 AS stay
    FROM lodging_reviews JOIN ({LISTING_MARKETS}) USING (listing_id)),
years AS (
    SELECT city, state, year({VALID_TIME})::INT AS year, sum(venue) AS venues, sum(stay) AS stays
    FROM sides WHERE ({VALID_TIME}) IS NOT NULL GROUP BY ALL)
SELECT *, venue_growth - lodging_growth AS growth_gap
FROM (SELECT city, state, year,
             coalesce(own.venues, 0)::BIGINT AS venue_review_count,
             own.venues / earlier.venues - 1 AS venue_growth,
             coalesce(own.stays, 0)::BIGINT AS lodging_review_count,
             own.stays / earlier.stays - 1 AS lodging_growth
      FROM years AS own
      LEFT JOIN (SELECT * REPLACE (year + 1 AS year) FROM years) AS earlier
      USING (city, state, year))
"""

LISTING_NEARBY_DEMAND = f"""
SELECT id, stay.latitude, stay.longitude, est_monthly_revenue,
       count(business_id) AS nearby_businesses,
       coalesce(sum(review_count), 0)::BIGINT AS nearby_reviews,
       coalesce(sum(checkin_count), 0)::BIGINT AS nearby_checkins
FROM (SELECT *, row_number() OVER () AS row_no FROM ({PRICED_LISTINGS})) AS stay
LEFT JOIN ({_BUSINESSES_WITH_CHECKINS}) AS venue
  ON abs(floor(venue.latitude / 0.01) - floor(stay.latitude / 0.01)) <= 1
 AND abs(floor(venue.longitude / 0.01) - floor(stay.longitude / 0.01)) <= 1
GROUP BY row_no, id, stay.latitude, stay.longitude, est_monthly_revenue
"""

NEAREST_ZONE = assign_zones_sql("""(
    SELECT 'business' AS source, business_id, NULL::BIGINT AS listing_id, latitude, longitude
    FROM businesses
    UNION ALL SELECT 'listing', NULL, id, latitude, longitude FROM listings)""")

_DEMAND_AGGREGATES = """
count(*) AS total_businesses, avg(stars) AS avg_biz_stars,
sum(review_count)::BIGINT AS total_biz_reviews, sum(checkin_count)::BIGINT AS total_checkins
"""

ZONE_DEMAND = (
    f"SELECT zone_id, {_DEMAND_AGGREGATES} FROM ({_ZONED_BUSINESSES}) GROUP BY zone_id"
)

ZONE_CATEGORY_DEMAND = f"""
SELECT zone_id, category, {_DEMAND_AGGREGATES}
FROM (SELECT *, unnest(list_distinct([trim(one, ' ') FOR one IN string_split(categories, ',')]))
                    AS category
      FROM ({_ZONED_BUSINESSES}))
WHERE category <> '' GROUP BY zone_id, category
"""

ZONE_SUPPLY = f"""
SELECT zone_id, count(DISTINCT id) AS listing_count, avg(price_clean) AS avg_nightly_price,
       avg(est_monthly_revenue) AS avg_actual_revenue
FROM ({ZONED_LISTINGS}) GROUP BY zone_id
"""

ZONE_FEATURES = f"""
SELECT zone_id, total_businesses, coalesce(avg_biz_stars, 0) AS avg_biz_stars,
       coalesce(total_biz_reviews, 0) AS total_biz_reviews, total_checkins, listing_count,
       coalesce(avg_nightly_price, 0) AS avg_nightly_price,
       coalesce(avg_actual_revenue, 0) AS avg_actual_revenue, center_lat, center_lon
FROM ({ZONE_DEMAND}) JOIN ({ZONE_SUPPLY}) USING (zone_id) JOIN zone_sites USING (zone_id)
"""

ZONE_MONTHLY_CHECKINS = f"""
SELECT zone_id, left(date, 7) AS year_month, count(*) AS checkin_count,
       count(DISTINCT business_id) AS business_count
FROM (SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS date FROM checkins)
JOIN ({BUSINESS_ZONES}) USING (business_id)
WHERE ({VALID_TIME}) IS NOT NULL GROUP BY 1, 2
"""
