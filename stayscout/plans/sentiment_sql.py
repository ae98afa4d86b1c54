"""DuckDB SQL equivalents of the :mod:`stayscout.plans.sentiment` queries, where expressible."""

import string

_SPACE = r"\t-\r\x{85}\pZ"
_PUNCTUATION = string.punctuation.replace("'", "''")

_CLEAN_TEXT = rf"""
trim(regexp_replace(regexp_replace(regexp_replace(text, '<[^>]+>', ' ', 'g'),
                                   '(http|www\.)[^{_SPACE}]+', ' ', 'g'),
                    '[{_SPACE}]+', ' ', 'g'), ' ')
"""


def build_valence_sql(relation: str) -> str:
    """Build SQL that tokenises each distinct ``text`` in ``relation`` and computes token valence."""
    return f"""
    WITH pieces AS (
        SELECT text, trim(unnest(pieces), '{_PUNCTUATION}') AS written,
               unnest(range(len(pieces))) AS piece_no
        FROM (SELECT text, string_split({_CLEAN_TEXT}, ' ') AS pieces
              FROM (SELECT DISTINCT text FROM {relation}))),
    tokens AS (
        SELECT text, piece_no, written, lower(written) AS token, kind,
               CASE WHEN kind = 'word' THEN weight END AS base_valence,
               if(kind IN ('boost', 'damp'), weight, 0) AS own_step,
               CASE WHEN kind = 'negate' THEN weight END AS own_factor
        FROM pieces LEFT JOIN lexicon ON lexicon.token = lower(written) WHERE written <> '')
    SELECT *, (base_valence + sign(base_valence) * step) * factor AS valence
    FROM (SELECT *, (row_number() OVER in_text)::INT AS token_no,
                 lag(own_step, 1, 0) OVER in_text + 0.95 * lag(own_step, 2, 0) OVER in_text
                     + 0.9 * lag(own_step, 3, 0) OVER in_text AS step,
                 coalesce(product(own_factor) OVER just_before, 1) AS factor,
                 (count(own_factor) OVER just_before)::INT AS negation_count
          FROM tokens
          WINDOW in_text AS (PARTITION BY text ORDER BY piece_no),
                 just_before AS (PARTITION BY text ORDER BY piece_no
                                 ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
    """


def build_sentiment_sql(relation: str) -> str:
    """Build SQL that scores ``text``, adding ``token_count``, ``word_count`` and ``sentiment``."""
    return f"""
    WITH texts AS (SELECT * FROM {relation})
    SELECT texts.*, coalesce(tokens, 0)::INT AS token_count, coalesce(words, 0)::INT AS word_count,
           coalesce(round(total / sqrt(total * total + 15), 4), 0) AS sentiment
    FROM texts LEFT JOIN (
        SELECT text, count(*) AS tokens, count(valence) AS words, sum(valence) AS total
        FROM ({build_valence_sql("texts")}) GROUP BY text
    ) USING (text)
    """


SCORED_REVIEWS = build_sentiment_sql("reviews")

CLEAN_REVIEW_TEXT = f"SELECT review_id, {_CLEAN_TEXT} AS clean_text FROM reviews"

REVIEW_SENTIMENT = (
    f"SELECT review_id, token_count, word_count, sentiment FROM ({SCORED_REVIEWS})"
)

REVIEW_TOKEN_VALENCE = f"""
SELECT review_id, token_no, token, base_valence, negation_count, valence
FROM (SELECT DISTINCT review_id, text FROM reviews) JOIN ({build_valence_sql("reviews")}) USING (text)
WHERE kind = 'word'
"""

REVIEW_SENTIMENT_EMPHASIS = rf"""
WITH cased AS (
    SELECT *, regexp_matches(written, '\p{{Lu}}') AND NOT regexp_matches(written, '\p{{Ll}}')
                  AS in_capitals
    FROM ({build_valence_sql("reviews")})),
stressed AS (
    SELECT *, in_capitals AND NOT bool_and(in_capitals) OVER (PARTITION BY text) AS is_shouted,
           min(token_no) FILTER (token = 'but') OVER (PARTITION BY text) AS turn
    FROM cased),
totals AS (
    SELECT text, len(string_split({_CLEAN_TEXT}, '!')) - 1 AS marks,
           sum((base_valence + sign(base_valence) * (step + if(is_shouted, 0.733, 0))) * factor
               * CASE WHEN token_no < turn THEN 0.5 WHEN token_no > turn THEN 1.5 ELSE 1 END) AS s
    FROM stressed GROUP BY text),
amplified AS (
    SELECT text, s + sign(s) * 0.292 * least(marks, 4) AS total FROM totals WHERE abs(s) > 1e-9)
SELECT review_id, coalesce(round(total / sqrt(total * total + 15), 4), 0) AS sentiment
FROM reviews LEFT JOIN amplified USING (text)
"""

BUSINESS_SENTIMENT = f"""
SELECT business_id, count(review_id) AS review_count, avg(sentiment) AS avg_sentiment,
       min(sentiment) AS min_sentiment, max(sentiment) AS max_sentiment,
       avg(stars) AS avg_review_stars
FROM (SELECT DISTINCT business_id FROM businesses) LEFT JOIN ({SCORED_REVIEWS}) USING (business_id)
GROUP BY business_id
"""

SENTIMENT_BY_STARS = f"""
SELECT stars, count(*) AS review_count, avg(sentiment) AS avg_sentiment,
       count(*) FILTER (sentiment >= 0.6) AS high_count,
       count(*) FILTER (sentiment < 0.5) AS low_count,
       count(*) FILTER (word_count = 0) AS wordless_count
FROM ({SCORED_REVIEWS}) WHERE stars IS NOT NULL GROUP BY stars
"""

LEXICON_GAPS = f"""
SELECT token, sum(occurrences)::BIGINT AS occurrence_count, count(*) AS review_count,
       avg(stars) AS avg_stars
FROM (SELECT text, token, count(*) AS occurrences FROM ({build_valence_sql("reviews")})
      WHERE kind IS NULL GROUP BY text, token)
JOIN (SELECT DISTINCT review_id, stars, text FROM reviews) USING (text)
GROUP BY token
"""
