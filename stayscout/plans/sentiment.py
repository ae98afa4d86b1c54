"""Queries that clean review text, score its sentiment and evaluate the scorer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayscout.functions.text import clean_text
from stayscout.functions.tokens import Lexicon
from stayscout.operators import sentiment
from stayscout.sources.tables import Tables


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags, URLs and extra whitespace from each review's text."""
    reviews_df = Tables(spark, data_dir)["reviews"]
    return reviews_df.select("review_id", clean_text(col("text")).alias("clean_text"))


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's sentiment with the lexicon, adjusting for intensifiers and negation."""
    scored_df = sentiment.score(*_load_reviews_and_lexicon(spark, data_dir))
    return scored_df.select("review_id", "token_count", "word_count", "sentiment")


def review_sentiment_emphasis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's sentiment, also adjusting for all caps, "but" and exclamation marks."""
    return sentiment.score_with_emphasis(
        *_load_reviews_and_lexicon(spark, data_dir)
    ).select("review_id", "sentiment")


def review_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review sentiment and polarity shares using all rules, including idioms and emoji."""
    return sentiment.score_with_all_rules(
        *_load_reviews_and_lexicon(spark, data_dir)
    ).select(
        "review_id", "sentiment", "positive_share", "neutral_share", "negative_share"
    )


def review_token_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each review's score by listing its sentiment words with position and valence."""
    return sentiment.explain_scores(*_load_reviews_and_lexicon(spark, data_dir))


def business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review count, sentiment statistics and mean rating per business."""
    scored_df = sentiment.score(*_load_reviews_and_lexicon(spark, data_dir))
    return sentiment.summarise_businesses(
        scored_df, Tables(spark, data_dir)["businesses"]
    )


def sentiment_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by star rating to validate the scorer and the pulse thresholds."""
    return sentiment.compare_with_stars(
        sentiment.score(*_load_reviews_and_lexicon(spark, data_dir))
    )


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-vocabulary tokens with frequency and mean rating, to help extend the lexicon."""
    tables = Tables(spark, data_dir)
    return sentiment.find_out_of_vocabulary_tokens(tables["reviews"], tables["lexicon"])


def _load_reviews_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lexicon]:
    tables = Tables(spark, data_dir)
    return tables["reviews"], sentiment.load_lexicon(tables["lexicon"])
