"""Lexicon-based sentiment scores from -1 to 1, based on VADER (Hutto and Gilbert, ICWSM 2014).

Scoring is a narrow, stateless transformation with no shuffle. It is therefore unaffected by skew,
and works the same on batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    rint,
    row_number,
    signum,
    size,
    sqrt,
    transform,
    when,
)

from stayscout.functions import informal
from stayscout.functions.labels import HIGH_SENTIMENT, LOW_SENTIMENT
from stayscout.functions.text import occurrences, strip_markup
from stayscout.functions.tokens import Lexicon, lexicon_matches, token_counts
from stayscout.operators.joins import join_lookup
from stayscout.sources.tables import collect_small_table

MAX_LEXICON_ENTRIES = 1_000_000

# Scoring rule constants.
NORMALISER = 15
CAPITALS_STEP = 0.733
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_STEP, MAX_EXCLAMATIONS = 0.292, 4
# Indexed by question mark count: 0, 1, 2, 3, and 4 or more.
QUESTION_STEPS = (0.0, 0.0, 0.36, 0.54, 0.96)

_DECIMALS = 4
_POINTS_PER_UNIT = 10**_DECIMALS
_NEUTRAL_WITHIN = 1e-9


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Collect a ``(token, kind, weight)`` table into a dict that can be sent to the executors."""
    entries = lexicon.select("token", "kind", "weight")
    rows = collect_small_table(entries, MAX_LEXICON_ENTRIES, "A lexicon")
    return {token: (kind, weight) for token, kind, weight in rows}


def score(rows: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``token_count``, ``word_count`` and ``sentiment``. All three are 0 without text.

    Each sentiment word adds its weight, adjusted for preceding boosters, dampeners and negations.
    """
    matches = col("_matches")
    total = aggregate(
        matches["words"], lit(0.0), lambda acc, word: acc + _valence(word)
    )
    score_cols = {
        "token_count": matches["token_count"],
        "word_count": size(matches["words"]),
        "sentiment": _normalise_score(col("_total")),
    }
    raw_scores = _with_lexicon_matches(rows, lexicon, text).withColumn("_total", total)
    return raw_scores.withColumns(score_cols).drop("_matches", "_total")


def score_venue_and_lodging_reviews(
    reviews: DataFrame, lodging_reviews: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Union and :func:`score` venue and lodging reviews, each with its ``side`` and id."""
    venue_df = reviews.select(lit("venue").alias("side"), "review_id", "text")
    lodging_df = lodging_reviews.select(
        lit("lodging").alias("side"),
        col("id").alias("lodging_review_id"),
        col("comments").alias("text"),
    )
    return score(
        venue_df.unionByName(lodging_df, allowMissingColumns=True), lexicon
    ).drop("text")


def score_with_emphasis(
    rows: DataFrame, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Add a ``sentiment`` also adjusted for all caps, contrastive "but" and exclamation marks."""
    matches = col("_matches")
    clean_text = col("_text")
    valences = transform(
        matches["words"], lambda word: _emphasised_valence(word, matches)
    )
    return (
        rows.withColumn("_text", strip_markup(col(text)))
        .withColumn("_matches", lexicon_matches(clean_text, lexicon, emphasis=True))
        .withColumn("_total", _array_sum(valences))
        .withColumn(
            "sentiment", _amplify_score(col("_total"), _exclamation_boost(clean_text))
        )
        .drop("_text", "_matches", "_total")
    )


def score_with_all_rules(
    rows: DataFrame, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Score like :func:`score_with_emphasis`, with additional rules for informal text.

    Handles the idioms, emoticons, emoji and special negations of
    :mod:`stayscout.functions.informal`, all-caps boosters and repeated question marks. Also adds
    the positive, neutral and negative shares of the text: a sentiment word is weighted 1 plus its
    absolute valence, any other token 1. All shares are 0 if there are no tokens.
    """
    matches = col("_matches")
    valences = col("_valences")
    clean_text = col("_text")

    def valence(word: Column) -> Column:
        caps_booster_step = (
            _has_caps_emphasis(matches).cast("int")
            * CAPITALS_STEP
            * word["capital_steps"]
        )
        return _emphasised_valence(word, matches, caps_booster_step)

    def polarity_weight(sign: int) -> Column:
        same_sign = F.filter(valences, lambda value: value * sign > 0)
        return aggregate(same_sign, lit(0.0), lambda acc, value: acc + value * sign + 1)

    non_neutral_count = size(F.filter(valences, lambda value: value != 0))
    weights = {
        "positive_share": polarity_weight(1),
        "neutral_share": matches["token_count"] - non_neutral_count,
        "negative_share": polarity_weight(-1),
    }
    total_weight = greatest(sum(col(name) for name in weights), lit(1.0))
    shares = {name: F.round(col(name) / total_weight, 3) for name in weights}
    punctuation_boost = _exclamation_boost(clean_text) + _question_boost(clean_text)
    matches_expr = lexicon_matches(
        informal.normalize_symbols(clean_text),
        {**informal.LEXICON_ENTRIES, **lexicon},
        emphasis=True,
        symbols=informal.EMOTICONS,
        join_phrases=True,
    )
    return (
        rows.withColumn("_text", strip_markup(col(text)))
        .withColumn("_matches", matches_expr)
        .withColumn("_valences", transform(matches["words"], valence))
        .withColumns({"_total": _array_sum(valences), **weights})
        .withColumns(
            {"sentiment": _amplify_score(col("_total"), punctuation_boost), **shares}
        )
        .drop("_text", "_matches", "_valences", "_total")
    )


def explain_scores(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per review and sentiment word, with the valence it adds in :func:`score`."""
    words = lexicon_matches(strip_markup(col("text")), lexicon)["words"]
    word = col("word")
    # A plain explode would match every text twice, as Spark first filters out empty arrays.
    return (
        _deduplicate_reviews(reviews.select("review_id", "text"))
        .select("review_id", explode_outer(words).alias("word"))
        .filter(word.isNotNull())
        .select(
            "review_id",
            "word.token_no",
            "word.token",
            word["weight"].alias("base_valence"),
            word["negations"].alias("negation_count"),
            _valence(word).alias("valence"),
        )
    )


def rank_top_complaints(
    reviews: DataFrame,
    locations: DataFrame,
    key: str,
    lexicon: Lexicon,
    text: str,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` words with the most negative total valence per location, ranked from 1.

    ``locations`` has one row per ``key``; its other columns identify the location. Negated positive
    words such as "not clean" are separate complaints, so the ranking window has at most two rows
    per lexicon word for each location.
    """
    location_cols = [column for column in locations.columns if column != key]
    word = col("word")
    complaint_cols = ("token", "is_negated")
    mentions = (
        _with_lexicon_matches(reviews, lexicon, text)
        .select(key, explode_outer("_matches.words").alias("word"))
        .filter(_valence(word) < 0)
        .groupBy(key, "word.token", (word["negations"] % 2 == 1).alias("is_negated"))
        .agg(count("*").alias("mentions"), F.sum(_valence(word)).alias("valence"))
    )
    totals = (
        mentions.join(locations, key)
        .groupBy(*location_cols, *complaint_cols)
        .agg(
            F.sum("mentions").alias("mention_count"),
            F.sum("valence").alias("total_valence"),
        )
    )
    rank_window = Window.partitionBy(*location_cols).orderBy(
        F.round("total_valence", 9), *complaint_cols
    )
    rank = row_number().over(rank_window).alias("complaint_rank")
    ranked = totals.select(
        *location_cols, rank, *complaint_cols, "mention_count", "total_valence"
    )
    return ranked.filter(col("complaint_rank") <= top_n)


def find_out_of_vocabulary_tokens(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the tokens missing from the lexicon, with their frequency and mean star rating."""
    token_stats = (
        _deduplicate_reviews(reviews.select("review_id", "stars", "text"))
        .select("stars", inline_outer(token_counts(strip_markup(col("text")))))
        .groupBy("token")
        .agg(
            F.sum("occurrences").alias("occurrence_count"),
            count("*").alias("review_count"),
            avg("stars").alias("avg_stars"),
        )
    )
    return token_stats.filter(col("token").isNotNull()).join(lexicon, "token", "anti")


def sentiment_total_aggs() -> list[Column]:
    """Return the aggregate expressions for the ``points`` and ``reviews`` totals of scored rows.

    Points are sentiment scores in integer ten-thousandths. They sum exactly, so means don't depend
    on row order or on micro-batch boundaries.
    """
    return [F.sum(_sentiment_points()).alias("points"), count("*").alias("reviews")]


def merge_total_aggs() -> list[Column]:
    """Return the aggregate expressions that merge partial :func:`sentiment_total_aggs` totals."""
    return [F.sum("points").alias("points"), F.sum("reviews").alias("reviews")]


def mean_sentiment_from_totals() -> Column:
    """Return the mean sentiment for a row of :func:`sentiment_total_aggs` totals."""
    return col("points") / col("reviews") / _POINTS_PER_UNIT


def summarise_businesses(scored_reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Summarise sentiment and ratings for each business. Reviews are aggregated before the join."""
    summaries = scored_reviews.groupBy("business_id").agg(
        count("*").alias("review_count"),
        _mean_sentiment().alias("avg_sentiment"),
        F.min("sentiment").alias("min_sentiment"),
        F.max("sentiment").alias("max_sentiment"),
        avg("stars").alias("avg_review_stars"),
    )
    business_ids = businesses.select("business_id").distinct()
    return business_ids.join(summaries, "business_id", "left").fillna(
        {"review_count": 0}
    )


def compare_with_stars(scored_reviews: DataFrame) -> DataFrame:
    """Compute mean sentiment and high/low counts per star rating, using the pulse thresholds."""
    sentiment = col("sentiment")
    return (
        scored_reviews.filter(col("stars").isNotNull())
        .groupBy("stars")
        .agg(
            count("*").alias("review_count"),
            _mean_sentiment().alias("avg_sentiment"),
            count_if(sentiment >= HIGH_SENTIMENT).alias("high_count"),
            count_if(sentiment < LOW_SENTIMENT).alias("low_count"),
            count_if(col("word_count") == 0).alias("wordless_count"),
        )
    )


def _deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Drop duplicate rows, comparing only those with a repeated or null ``review_id``."""
    duplicate_ids = reviews.groupBy("review_id").count().filter(col("count") > 1)
    joined = join_lookup(reviews, duplicate_ids, "review_id", "left")
    has_unique_id = col("count").isNull() & col("review_id").isNotNull()
    return (
        joined.filter(has_unique_id)
        .union(joined.filter(~has_unique_id).distinct())
        .drop("count")
    )


def _with_lexicon_matches(rows: DataFrame, lexicon: Lexicon, text: str) -> DataFrame:
    return rows.withColumn(
        "_matches", lexicon_matches(strip_markup(col(text)), lexicon)
    )


def _valence(word: Column) -> Column:
    return _adjust_valence(word, word["step"])


def _emphasised_valence(
    word: Column, matches: Column, extra_step: Column | float = 0.0
) -> Column:
    caps_flag = (_has_caps_emphasis(matches) & word["in_capitals"]).cast("int")
    contrast_position = matches["contrast_no"]
    contrast_factor = (
        when(word["token_no"] < contrast_position, BEFORE_CONTRAST)
        .when(
            (contrast_position > 0) & (word["token_no"] > contrast_position),
            AFTER_CONTRAST,
        )
        .otherwise(1.0)
    )
    return (
        _adjust_valence(word, caps_flag * CAPITALS_STEP + word["step"] + extra_step)
        * contrast_factor
    )


def _adjust_valence(word: Column, step: Column) -> Column:
    """Shift the word's weight away from zero by ``step``, then apply its negation factor."""
    return (word["weight"] + signum(word["weight"]) * step) * word["factor"]


def _has_caps_emphasis(matches: Column) -> Column:
    """Return whether capitals count as emphasis, which requires that not all tokens be all caps."""
    return matches["capitals_count"] < matches["token_count"]


def _exclamation_boost(text: Column) -> Column:
    return EXCLAMATION_STEP * _capped_count(text, "!", MAX_EXCLAMATIONS)


def _question_boost(text: Column) -> Column:
    """Return the question mark boost, which starts at two marks and is capped at four."""
    return get(
        lit(list(QUESTION_STEPS)), _capped_count(text, "?", len(QUESTION_STEPS) - 1)
    )


def _capped_count(text: Column, char: str, max_count: int) -> Column:
    return least(coalesce(occurrences(text, char), lit(0)), lit(max_count))


def _amplify_score(total: Column, step: Column) -> Column:
    """Shift ``total`` away from zero by ``step`` and normalise it. A neutral total scores 0."""
    amplified = _normalise_score(total + signum(total) * step)
    return when(F.abs(total) > _NEUTRAL_WITHIN, amplified).otherwise(0.0)


def _normalise_score(total: Column) -> Column:
    return F.round(total / sqrt(total * total + NORMALISER), _DECIMALS)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _sentiment_points() -> Column:
    return rint(col("sentiment") * _POINTS_PER_UNIT).cast("long")


def _mean_sentiment() -> Column:
    return avg(_sentiment_points()) / _POINTS_PER_UNIT
