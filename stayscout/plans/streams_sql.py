"""DuckDB SQL equivalents of the final outputs of :mod:`stayscout.plans.streams`, where expressible."""

from stayscout.plans.cities_sql import BUSINESS_HOME_CITY
from stayscout.plans.common_sql import (
    VALID_TIME,
    WINDOW_STARTS,
    json_number,
    json_object,
    json_strings,
)
from stayscout.plans.pulse_sql import build_pulse_sql
from stayscout.plans.sentiment_sql import build_sentiment_sql
from stayscout.plans.zones_sql import BUSINESS_ZONES

STREAM_PARSE_MESSAGES = f"""
SELECT * REPLACE (if(isnan(stars), NULL, stars) AS stars), {VALID_TIME} AS event_time
FROM (SELECT message_id, doc IS NOT NULL AS is_parsed, {json_strings("business_id", "user_id")},
             {json_number("stars")}, {json_strings("text", "date", "stream_timestamp")}
      FROM (SELECT message_id, {json_object("decode(value)")} AS doc FROM review_messages))
"""

_DATED_MESSAGES = (
    f"(SELECT * FROM ({STREAM_PARSE_MESSAGES}) WHERE event_time IS NOT NULL)"
)
_SCORED_MESSAGES = build_sentiment_sql(_DATED_MESSAGES)

# Pair each message with the maximum event time seen before it arrived.
_MESSAGES_IN_ARRIVAL_ORDER = f"""
SELECT event_time,
       max(event_time) OVER (ORDER BY arrived_at, message_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
FROM ({STREAM_PARSE_MESSAGES}) JOIN review_messages USING (message_id)
"""

STREAM_SCORED_ARCHIVE = f"""
SELECT message_id, business_id, user_id, stars, event_time, strftime(event_time, '%Y') AS year,
       sentiment
FROM ({_SCORED_MESSAGES})
"""

STREAM_DROP_RESENT = f"SELECT DISTINCT business_id, user_id, stars, text, event_time FROM {_DATED_MESSAGES}"

STREAM_BUSINESS_TOTALS = f"""
SELECT business_id, count(*) AS review_count, avg(sentiment) AS avg_sentiment,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ({_SCORED_MESSAGES}) WHERE business_id IS NOT NULL GROUP BY business_id
"""

STREAM_TOURISM_PULSE = build_pulse_sql(_SCORED_MESSAGES)

STREAM_MARKET_PULSE = build_pulse_sql(
    f"SELECT * FROM ({_SCORED_MESSAGES}) JOIN ({BUSINESS_HOME_CITY}) USING (business_id)",
    "city, state,",
)

STREAM_ZONE_PULSE = f"""
SELECT zone_id, window_start, count(*) AS venue_review_count, avg(sentiment) AS venue_avg_sentiment
FROM (SELECT *, {WINDOW_STARTS} AS window_start
      FROM ({_SCORED_MESSAGES}) JOIN ({BUSINESS_ZONES}) USING (business_id))
GROUP BY zone_id, window_start
"""

MESSAGE_LATENESS = f"""
SELECT CASE WHEN seconds IS NULL THEN 'no_time' WHEN seconds = 0 THEN 'in_order'
            WHEN seconds <= 7200 THEN 'within_2_hours' WHEN seconds <= 2592000 THEN 'within_30_days'
            ELSE 'over_30_days' END AS lateness,
       count(*) AS message_count, max(seconds) AS max_lag_seconds
FROM (SELECT CASE WHEN newest > event_time THEN date_diff('second', event_time, newest)
                  WHEN event_time IS NOT NULL THEN 0 END AS seconds
      FROM ({_MESSAGES_IN_ARRIVAL_ORDER}))
GROUP BY lateness
"""

# Per-window count bounds for a pulse with a two-hour watermark: messages that arrived while the
# window was open (lower), all its messages (upper), and whether it closed by the end of the stream.
WINDOW_COUNT_BOUNDS = f"""
WITH arrivals AS ({_MESSAGES_IN_ARRIVAL_ORDER})
SELECT window_start,
       count(*) FILTER (newest IS NULL OR closes_at > newest) AS timely_count,
       count(*) AS full_count,
       closes_at <= (SELECT max(event_time) FROM arrivals) AS is_closed
FROM (SELECT *, window_start + INTERVAL '30 days 2 hours' AS closes_at
      FROM (SELECT *, {WINDOW_STARTS} AS window_start FROM arrivals))
GROUP BY window_start, closes_at
"""
