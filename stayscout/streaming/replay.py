"""Replay stored reviews or a message log into a topic, in order."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    count_if,
    current_timestamp,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from stayscout.operators.ordering import with_row_number
from stayscout.session import get_cluster_parallelism
from stayscout.streaming.messages import MESSAGE_COUNTS
from stayscout.streaming.running import StreamTarget
from stayscout.streaming.topics import FolderTopic, KafkaTopic

log = logging.getLogger(__name__)

# Slightly below the Kafka broker's default maximum message size.
KAFKA_MESSAGE_BYTES = 1_000_000

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class ReplayConfig:
    """Publishing options. Replays are idempotent per topic and ``name``."""

    name: str = "replay"
    messages_per_file: int = 100_000
    pause_seconds: float = 0
    max_message_bytes: int | None = None


def as_messages(reviews: DataFrame) -> DataFrame:
    """Serialize reviews to a JSON ``value`` with a send timestamp, numbered by ``seq`` in date order."""
    numbered_df = with_row_number(reviews, [asc_nulls_last("date"), "review_id"], "seq")
    payload = struct(*reviews.columns, current_timestamp().alias("stream_timestamp"))
    value = to_json(payload, _JSON_OPTIONS).alias("value")
    return numbered_df.select("seq", "review_id", "date", value)


def publish(
    messages: DataFrame, topic: FolderTopic, config: ReplayConfig = ReplayConfig()
) -> int:
    """Publish the output of :func:`as_messages` in order and return the number of messages sent.

    Messages over the configured size limit are logged and quarantined in the topic's
    ``_skipped/<name>`` table, which is hidden from stream readers.
    """
    if config.max_message_bytes is not None:
        is_within_limit = octet_length("value") <= config.max_message_bytes
        skipped_metrics = Observation()
        skipped_path = f"{topic.folder}/_skipped/{config.name}"
        _observe_row_count(
            messages.filter(~is_within_limit), skipped_metrics
        ).write.parquet(skipped_path, mode="overwrite")
        if skipped_metrics.get["n"]:
            log.error(
                "Skipped %d messages that are too large; see %s",
                skipped_metrics.get["n"],
                skipped_path,
            )
        messages = messages.filter(is_within_limit)
    sent_metrics = Observation()
    observed_df = _observe_row_count(
        messages.withColumnRenamed("seq", "message_id"), sent_metrics
    )
    topic.stage(observed_df, config.name, config.messages_per_file)
    topic.release(messages.sparkSession, config.name, config.pause_seconds)
    log.info("Sent %d messages to %s", sent_metrics.get["n"], topic.folder)
    return sent_metrics.get["n"]


def replay_reviews(
    reviews: DataFrame, topic: FolderTopic, config: ReplayConfig = ReplayConfig()
) -> None:
    """Publish the reviews, or resume an interrupted replay with only the unpublished ones."""
    spark = reviews.sparkSession
    if topic.is_staged(spark, config.name):
        log.info("Resuming the replay %r into %s", config.name, topic.folder)
        topic.release(spark, config.name, config.pause_seconds)
    else:
        publish(as_messages(reviews), topic, config)


def replay_log(message_log: DataFrame, folder: str, batch_count: int) -> FolderTopic:
    """Return a topic that replays the message log in arrival order, in ``batch_count`` batches."""
    spark = message_log.sparkSession
    # Give each batch one task per partition of the full log, capped at the cluster parallelism.
    topic = FolderTopic(
        folder,
        min(message_log.rdd.getNumPartitions() or 1, get_cluster_parallelism(spark)),
    )
    if not topic.is_staged(spark, "log"):
        file_count = batch_count * topic.files_per_batch
        partitioned_df = message_log.repartitionByRange(
            file_count, "arrived_at", "message_id"
        )
        topic.stage(partitioned_df, "log", messages_per_file=0)
    topic.release(spark, "log")
    return topic


def forward_to_kafka(
    spark: SparkSession,
    source_topic: FolderTopic,
    kafka_topic: KafkaTopic,
    target: StreamTarget,
    max_message_bytes: int = KAFKA_MESSAGE_BYTES,
) -> StreamingQuery:
    """Forward a folder topic to Kafka, sending batches in order and each batch's files in parallel.

    Messages over ``max_message_bytes`` stay in the folder and are counted as ``too_large``.
    """
    is_too_large = coalesce(octet_length("value") > max_message_bytes, lit(False))
    metrics = (count("*").alias("messages"), count_if(is_too_large).alias("too_large"))
    messages = (
        source_topic.read(spark).observe(MESSAGE_COUNTS, *metrics).filter(~is_too_large)
    )
    return target.start(spark, kafka_topic.writer(messages))


def _observe_row_count(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach a row count metric ``n``, which is collected by the next action."""
    return df.observe(observation, count("*").alias("n"))
