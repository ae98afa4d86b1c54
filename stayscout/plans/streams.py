"""Queries that run a streaming job over the stored messages to completion and return its output."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stayscout.functions.tokens import Lexicon
from stayscout.jobs.lodging_months import (
    build_monthly_table,
    build_monthly_table_by_market,
    build_monthly_table_or_empty,
)
from stayscout.operators.cities import get_business_markets
from stayscout.operators.pulse import PULSE_SCHEMA
from stayscout.operators.sentiment import load_lexicon
from stayscout.operators.zones import ZoneMap, resolve_zone_per_key
from stayscout.scratch import create_scratch_dir, temporary_folder
from stayscout.sources.filesystem import FileStore
from stayscout.sources.partitioned import read_table
from stayscout.sources.reports import read_report
from stayscout.sources.tables import Tables, create_small_df
from stayscout.streaming import archives, places, pulse, replay
from stayscout.streaming.live import replay_through_pulse
from stayscout.streaming.messages import lateness_profile
from stayscout.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    StreamTarget,
    monitor_stream,
)
from stayscout.streaming.topics import FolderTopic

# Number of micro-batches to split the backlog into for jobs that exercise cross-batch behaviour.
BATCH_COUNT = 3


def replay_reviews_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored reviews to a topic directory in date order and return the messages."""
    messages_df = replay.as_messages(Tables(spark, data_dir)["reviews"])
    replay.publish(messages_df, FolderTopic(f"{create_scratch_dir(spark)}/topic"))
    return messages_df


def replay_to_pulse(
    spark: SparkSession, data_dir: str, batch_size: int | None = None
) -> DataFrame:
    """Replay the stored reviews through the pulse stream, using the downloaded lodging files."""
    tables = Tables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark)
    reviews_df = tables["reviews"]
    batch_size = batch_size or max(1, math.ceil(reviews_df.count() / BATCH_COUNT))
    with temporary_folder(spark) as work_dir:
        return replay_through_pulse(
            reviews_df,
            tables["lodging_files"],
            _get_lexicon(tables),
            f"{scratch_dir}/pulse",
            work_dir,
            batch_size,
        )


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message lateness to assess the impact of a two-hour watermark."""
    return lateness_profile(Tables(spark, data_dir)["review_messages"])


def stream_parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message and derive its event time; malformed messages yield nulls."""
    target = _create_stream_target(spark)
    query = archives.start_parsed_log(
        _read_message_stream(Tables(spark, data_dir)), target
    )
    return _read_stream_output(spark, query, target, archives.PARSED_SCHEMA)


def stream_scored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score messages with an event time and append them exactly once to a year-partitioned table."""
    tables = Tables(spark, data_dir)
    target = _create_stream_target(spark)
    query = archives.start_scored_archive(
        _read_message_stream(tables), _get_lexicon(tables), target
    )
    return _read_stream_output(spark, query, target, archives.SCORED_SCHEMA)


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed reviews that were republished after a producer restart."""
    target = _create_stream_target(spark)
    query = archives.start_distinct_reviews(
        _read_message_stream(Tables(spark, data_dir)), target
    )
    return _read_stream_output(spark, query, target, archives.DISTINCT_SCHEMA)


def stream_business_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running review totals per business by merging each micro-batch into a table."""
    tables = Tables(spark, data_dir)
    target = _create_stream_target(spark)
    with temporary_folder(spark) as work_dir:
        monitor_stream(
            archives.start_business_totals(
                _stream_in_arrival_order(tables, work_dir), _get_lexicon(tables), target
            )
        )
    return archives.business_totals(target.output).read(spark)


def stream_tourism_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sliding-window pulse, keeping all late data, and read back the dashboard CSV."""
    tables = Tables(spark, data_dir)
    target = _create_stream_target(spark)
    monitor_stream(
        pulse.start_dashboard_feed(
            _read_message_stream(tables), *_load_pulse_inputs(tables), target
        )
    )
    return read_report(spark, target.output, PULSE_SCHEMA)


def stream_pulse_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each pulse window once, after the two-hour watermark closes it."""
    tables = Tables(spark, data_dir)
    target = _create_stream_target(spark)
    with temporary_folder(spark) as work_dir:
        messages_df = _stream_in_arrival_order(tables, work_dir)
        query = pulse.start_closed_windows(
            messages_df, *_load_pulse_inputs(tables), target
        )
        return _read_stream_output(spark, query, target, PULSE_SCHEMA)


def stream_pulse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the pulse current by upserting changed windows, using a two-hour watermark."""
    tables = Tables(spark, data_dir)
    target = _create_stream_target(spark)
    with temporary_folder(spark) as work_dir:
        messages_df = _stream_in_arrival_order(tables, work_dir)
        query = pulse.start_window_upserts(
            messages_df, *_load_pulse_inputs(tables), target
        )
        return _read_stream_output(spark, query, target, PULSE_SCHEMA)


def stream_zone_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming venue sentiment per zone over sliding 30-day windows."""
    tables = Tables(spark, data_dir)
    target = _create_stream_target(spark)
    business_zones_df = resolve_zone_per_key(
        tables["businesses"], "business_id", ZoneMap.of(tables["zone_sites"])
    )
    query = places.start_zone_pulse(
        _read_message_stream(tables), _get_lexicon(tables), business_zones_df, target
    )
    return _read_stream_output(spark, query, target, places.ZONE_PULSE_SCHEMA)


def stream_market_pulse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every city's pulse in one stream, comparing each with its own lodging sentiment."""
    tables = Tables(spark, data_dir)
    target = _create_stream_target(spark)
    lexicon = _get_lexicon(tables)
    business_markets_df = get_business_markets(tables["businesses"])
    monthly_df = build_monthly_table_by_market(
        tables["lodging_reviews"], tables["listings"], lexicon
    )
    query = places.start_market_pulse(
        _read_message_stream(tables), lexicon, business_markets_df, monthly_df, target
    )
    return _read_stream_output(spark, query, target, places.MARKET_PULSE_SCHEMA)


def _read_message_stream(tables: Tables) -> DataFrame:
    """Stream the stored messages directly from their table path, for order-independent jobs."""
    return FolderTopic(tables.path("review_messages")).read(tables.spark)


def _stream_in_arrival_order(tables: Tables, work_dir: str) -> DataFrame:
    """Replay the stored messages in arrival order as a stream of several micro-batches."""
    topic = replay.replay_log(
        tables["review_messages"], f"{work_dir}/topic", BATCH_COUNT
    )
    return topic.read(tables.spark)


def _get_lexicon(tables: Tables) -> Lexicon:
    return load_lexicon(tables["lexicon"])


def _load_pulse_inputs(tables: Tables) -> tuple[Lexicon, DataFrame]:
    lexicon = _get_lexicon(tables)
    monthly_df = build_monthly_table_or_empty(
        tables.spark,
        lambda: build_monthly_table(
            tables["lodging_reviews"], tables["listings"], lexicon
        ),
    )
    return lexicon, monthly_df


def _create_stream_target(spark: SparkSession) -> StreamTarget:
    scratch_dir = create_scratch_dir(spark)
    return StreamTarget(
        f"{scratch_dir}/output", f"{scratch_dir}/checkpoint", AVAILABLE_NOW_TRIGGER
    )


def _read_stream_output(
    spark: SparkSession, query: StreamingQuery, target: StreamTarget, schema: str
) -> DataFrame:
    monitor_stream(query)
    if not FileStore(spark, target.output).exists(target.output):
        return create_small_df(spark, [], schema)
    return read_table(spark, target.output, StructType.fromDDL(schema))
