"""Streaming queries that maintain Parquet tables of messages, reviews and businesses.

Append queries use Spark's file sink, whose metadata log provides exactly-once output across
restarts. Read their tables with Spark, which respects that log.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayscout.functions.dates import partition_year
from stayscout.functions.tokens import Lexicon
from stayscout.operators.sentiment import (
    mean_sentiment_from_totals,
    sentiment_total_aggs,
)
from stayscout.sources.changes import ChangeTable
from stayscout.streaming.messages import (
    PAYLOAD_SCHEMA,
    parse_dated_reviews,
    parse_messages,
    score_review_messages,
)
from stayscout.streaming.running import LARGE_STATE_SETTINGS, StreamTarget

PARSED_SCHEMA = (
    f"message_id bigint, is_parsed boolean, {PAYLOAD_SCHEMA}, event_time timestamp"
)
SCORED_SCHEMA = (
    "message_id bigint, business_id string, user_id string, stars double, event_time timestamp, "
    "year string, sentiment double"
)
DISTINCT_SCHEMA = "business_id string, user_id string, stars double, text string, event_time timestamp"
BUSINESS_TOTALS_SCHEMA = (
    "business_id string, review_count bigint, avg_sentiment double, first_event_time timestamp, "
    "last_event_time timestamp"
)


def start_parsed_log(messages: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Parse and append every message, including malformed ones."""
    return target.start(
        messages.sparkSession, _build_append_writer(parse_messages(messages), target)
    )


def start_scored_archive(
    messages: DataFrame, lexicon: Lexicon, target: StreamTarget
) -> StreamingQuery:
    """Append every dated message with its sentiment score, partitioned by event year."""
    scored = score_review_messages(messages, lexicon).select(
        "message_id",
        "business_id",
        "user_id",
        "stars",
        "event_time",
        partition_year(col("date")).alias("year"),
        "sentiment",
    )
    return target.start(
        messages.sparkSession, _build_append_writer(scored, target).partitionBy("year")
    )


def start_distinct_reviews(messages: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append deduplicated reviews, no matter how late a duplicate arrives.

    The deduplication key is business, user, stars, text and event time. Without a watermark the
    state is never evicted, so it stores a 32-byte digest instead of the text.
    """
    # Adding zero normalizes -0.0 to 0.0; the two are equal but serialize differently.
    stars = (col("stars") + 0.0).alias("stars")
    reviews = parse_dated_reviews(messages).select(
        "business_id", "user_id", stars, "text", "event_time"
    )
    digest = unhex(sha2(to_json(struct("*"), {"timeZone": "UTC"}), 256))
    hashed = reviews.withColumn("digest", digest)
    locally_deduped = hashed.mapInArrow(_deduplicate_by_digest, hashed.schema)
    deduped = locally_deduped.dropDuplicates(["digest"]).drop("digest")
    return target.start(
        messages.sparkSession,
        _build_append_writer(deduped, target),
        LARGE_STATE_SETTINGS,
    )


def business_totals(folder: str) -> ChangeTable:
    """Return the table that :func:`start_business_totals` maintains in ``folder``."""
    return ChangeTable(folder, ["business_id"], BUSINESS_TOTALS_SCHEMA)


def start_business_totals(
    messages: DataFrame, lexicon: Lexicon, target: StreamTarget
) -> StreamingQuery:
    """Maintain per-business review count, mean sentiment and time range in :func:`business_totals`.

    Each micro-batch upserts new totals only for the businesses it changed, so its cost scales with
    the batch size and the merge is idempotent.
    """
    totals = (
        score_review_messages(messages, lexicon)
        .filter(col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            *sentiment_total_aggs(),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        .select(
            "business_id",
            col("reviews").alias("review_count"),
            mean_sentiment_from_totals().alias("avg_sentiment"),
            "first_event_time",
            "last_event_time",
        )
    )
    table = business_totals(target.output)
    writer = totals.writeStream.outputMode("update").foreachBatch(table.merge)
    return target.start(messages.sparkSession, writer, LARGE_STATE_SETTINGS)


def _deduplicate_by_digest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle.

    This limits skew, since streaming deduplication sends all duplicates of a key to one task.
    """
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))


def _build_append_writer(df: DataFrame, target: StreamTarget) -> DataStreamWriter:
    return df.writeStream.format("parquet").option("path", target.output)
