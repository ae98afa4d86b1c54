"""Parse review messages and measure how late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, unix_seconds, when

from stayscout.functions.dates import SECONDS_PER_DAY, to_utc_date, valid_time
from stayscout.functions.json_fields import nan_as_null, with_parsed_record
from stayscout.functions.tokens import Lexicon
from stayscout.operators.ordering import with_preceding_max
from stayscout.operators.sentiment import score
from stayscout.scratch import cached

PAYLOAD_SCHEMA = (
    "business_id string, user_id string, stars double, text string, date string, "
    "stream_timestamp string"
)

# Name of the observed metrics that parse_dated_reviews() reports in the query progress.
MESSAGE_COUNTS = "message_counts"

# Lateness buckets and their maximum lag in seconds (inclusive).
_LATENESS_THRESHOLDS = {
    "in_order": 0,
    "within_2_hours": 2 * 3600,
    "within_30_days": 30 * SECONDS_PER_DAY,
}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Replace ``value`` with ``is_parsed``, the payload fields and ``event_time``.

    Values that are not a single JSON object, and fields of the wrong type, are parsed as null.
    """
    json_df = messages.withColumn("value", nan_as_null(col("value").cast("string")))
    return (
        with_parsed_record(json_df, col("value"), PAYLOAD_SCHEMA)
        .select("*", col("record").isNotNull().alias("is_parsed"), "record.*")
        .withColumn("event_time", valid_time(col("date")))
        .drop("value", "record")
    )


def parse_dated_reviews(messages: DataFrame) -> DataFrame:
    """Parse messages and drop those without an event time, counting them in the query progress."""
    is_undated = col("event_time").isNull()
    metrics = (count("*").alias("messages"), count_if(is_undated).alias("undated"))
    return (
        parse_messages(messages).observe(MESSAGE_COUNTS, *metrics).filter(~is_undated)
    )


def score_review_messages(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``sentiment`` and the UTC event ``day`` to the output of :func:`parse_dated_reviews`."""
    return score(parse_dated_reviews(messages), lexicon).withColumn(
        "day", to_utc_date(col("event_time"))
    )


def lateness_profile(message_log: DataFrame) -> DataFrame:
    """Bucket logged messages by their lag behind the maximum event time seen before they arrived."""
    event_times = parse_messages(message_log).select(
        "arrived_at", "message_id", unix_seconds("event_time").alias("second")
    )
    lag = col("lag")
    lateness = when(lag.isNull(), "no_time")
    for bucket, max_lag in _LATENESS_THRESHOLDS.items():
        lateness = lateness.when(lag <= max_lag, bucket)
    # Cache because the sort reads its input twice and parsing is expensive.
    with cached(event_times):
        running_max_df = with_preceding_max(
            event_times, ["arrived_at", "message_id"], "second", "newest"
        )
    return (
        running_max_df.withColumn("lag", greatest("newest", "second") - col("second"))
        .groupBy(lateness.otherwise("over_30_days").alias("lateness"))
        .agg(count("*").alias("message_count"), F.max(lag).alias("max_lag_seconds"))
    )
