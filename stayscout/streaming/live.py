"""The end-to-end live pipeline: the review replay, the lodging table and the pulse stream."""

import math

from pyspark.sql import DataFrame

from stayscout.functions.tokens import Lexicon
from stayscout.jobs.lodging_months import (
    build_monthly_table,
    parse_downloaded_tables,
    build_monthly_table_or_empty,
)
from stayscout.operators.pulse import PULSE_SCHEMA
from stayscout.session import get_cluster_parallelism
from stayscout.sources.reports import read_report
from stayscout.streaming.pulse import start_dashboard_feed
from stayscout.streaming.replay import ReplayConfig, replay_reviews
from stayscout.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    StreamTarget,
    monitor_stream,
)
from stayscout.streaming.topics import FolderTopic

# Fewer messages than this don't justify the overhead of a separate file and task.
_MIN_MESSAGES_PER_FILE = 2_000


def replay_through_pulse(
    reviews: DataFrame,
    downloads: DataFrame,
    lexicon: Lexicon,
    report_dir: str,
    work_dir: str,
    batch_size: int,
) -> DataFrame:
    """Replay stored reviews in batches of at most ``batch_size`` and return the final pulse report.

    ``work_dir`` holds the topic and the streaming checkpoint. When restarted with the same
    ``work_dir``, the job resumes where it stopped without double-counting reviews.
    """
    spark = reviews.sparkSession
    max_files = math.ceil(batch_size / _MIN_MESSAGES_PER_FILE)
    files_per_batch = min(max_files, get_cluster_parallelism(spark))
    topic = FolderTopic(f"{work_dir}/topic", files_per_batch)
    replay_reviews(
        reviews, topic, ReplayConfig(messages_per_file=batch_size // files_per_batch)
    )
    monthly = build_monthly_table_or_empty(
        spark, lambda: build_monthly_table(*parse_downloaded_tables(downloads), lexicon)
    )
    target = StreamTarget(report_dir, f"{work_dir}/checkpoint", AVAILABLE_NOW_TRIGGER)
    monitor_stream(start_dashboard_feed(topic.read(spark), lexicon, monthly, target))
    return read_report(spark, report_dir, PULSE_SCHEMA)
