"""Commands for publishing reviews to a topic and running streaming consumers."""

import logging
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from stayscout.cli.commands import (
    Command,
    CommandRegistry,
    parquet_table_locations,
    positive,
)
from stayscout.cli.lodging import DOWNLOADS
from stayscout.cli.sentiment import (
    add_lexicon_arguments,
    add_lodging_arguments,
    read_lexicon,
    read_lodging,
)
from stayscout.jobs.lodging_months import (
    build_monthly_table,
    build_monthly_table_by_market,
    build_monthly_table_or_empty,
)
from stayscout.operators.cities import get_business_markets
from stayscout.operators.zones import ZoneMap, resolve_zone_per_key
from stayscout.session import get_cluster_parallelism
from stayscout.sources.downloads import read_downloads
from stayscout.sources.tables import read_as_table
from stayscout.streaming import archives, live, places, pulse, replay
from stayscout.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    StreamTarget,
    monitor_stream,
)
from stayscout.streaming.topics import FolderTopic, KafkaTopic

log = logging.getLogger(__name__)

_PULSE_MODES = {
    "complete": pulse.start_dashboard_feed,
    "closed": pulse.start_closed_windows,
    "upsert": pulse.start_window_upserts,
}
_CHECKPOINT = "where the stream keeps its progress; give the same one to resume"


def register(registry: CommandRegistry) -> None:
    """Register the streaming subcommands."""
    _register_producer_commands(registry)
    pulse_parser = _add_stream_command(registry, "pulse", _run_pulse, "lexicon")
    pulse_parser.add_argument(
        "--mode",
        choices=_PULSE_MODES,
        default="complete",
        help="rewrite one CSV file, append closed windows or upsert changed ones",
    )
    add_lodging_arguments(pulse_parser)
    add_lodging_arguments(
        _add_stream_command(
            registry, "market-pulse", _run_market_pulse, "lexicon", "businesses"
        )
    )
    _add_stream_command(
        registry, "zone-pulse", _run_zone_pulse, "lexicon", "businesses", "sites"
    )
    _add_stream_command(registry, "decode", _run_decode)
    _add_stream_command(registry, "archive", _run_archive, "lexicon")
    _add_stream_command(registry, "drop-resent", _run_deduplicate)
    _add_stream_command(registry, "business-totals", _run_business_totals, "lexicon")
    registry.add("show-totals", _show_totals, table="the output of business-totals")


def _register_producer_commands(registry: CommandRegistry) -> None:
    replay_parser = registry.add(
        "replay",
        _run_replay,
        **parquet_table_locations("reviews"),
        folder="the topic folder",
    )
    replay_parser.add_argument(
        "--name", default=replay.ReplayConfig.name, help="a topic takes each name once"
    )
    replay_parser.add_argument(
        "--messages-per-file",
        type=positive,
        default=replay.ReplayConfig.messages_per_file,
    )
    replay_parser.add_argument(
        "--pause", type=float, default=0, help="seconds between batches"
    )
    replay_parser.add_argument(
        "--max-bytes", type=positive, help="set larger messages aside"
    )

    forward_parser = registry.add(
        "forward", _run_forward, folder="the topic folder", checkpoint=_CHECKPOINT
    )
    forward_parser.add_argument(
        "--kafka", required=True, metavar="SERVERS", help="bootstrap servers"
    )
    forward_parser.add_argument("--topic", required=True, help="the Kafka topic")
    forward_parser.add_argument(
        "--max-bytes",
        type=positive,
        default=replay.KAFKA_MESSAGE_BYTES,
        help="the broker's limit",
    )
    _add_trigger_argument(forward_parser)
    for parser in (replay_parser, forward_parser):
        parser.add_argument(
            "--batch-size", type=positive, help="in files; by default one per core"
        )

    live_parser = registry.add(
        "live",
        _run_live,
        **parquet_table_locations("reviews"),
        downloads=DOWNLOADS,
        output="the report to keep current",
        work="where the topic and the progress are kept; give the same one to resume",
    )
    add_lexicon_arguments(live_parser)
    live_parser.add_argument(
        "--batch-size", type=positive, default=1_000_000, help="in messages"
    )


def _add_stream_command(
    registry: CommandRegistry, name: str, run: Command, *tables: str
) -> ArgumentParser:
    input_options = parquet_table_locations(
        *(table for table in tables if table != "lexicon")
    )
    parser = registry.add(
        name, run, **input_options, output="where results go", checkpoint=_CHECKPOINT
    )
    if "lexicon" in tables:
        add_lexicon_arguments(parser)
    parser.add_argument(
        "--topic", required=True, help="a folder, or with --kafka a name"
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    parser.add_argument(
        "--from-start", action="store_true", help="read Kafka's backlog as well"
    )
    parser.add_argument(
        "--batch-size", type=positive, help="in files, or with --kafka in messages"
    )
    _add_trigger_argument(parser)
    return parser


def _add_trigger_argument(parser: ArgumentParser) -> None:
    help_text = f"time between batches, or '{AVAILABLE_NOW_TRIGGER}' to stop when the topic is drained"
    parser.add_argument("--trigger", default=StreamTarget.trigger, help=help_text)


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        starting_offsets = "earliest" if args.from_start else "latest"
        return KafkaTopic(
            args.kafka, args.topic, starting_offsets, args.batch_size
        ).read(spark)
    return FolderTopic(args.topic, args.batch_size or FolderTopic.files_per_batch).read(
        spark
    )


def _build_stream_target(args: Namespace) -> StreamTarget:
    return StreamTarget(args.output, args.checkpoint, args.trigger)


def _build_rate_limited_topic(spark: SparkSession, args: Namespace) -> FolderTopic:
    return FolderTopic(args.folder, args.batch_size or get_cluster_parallelism(spark))


def _run_replay(spark: SparkSession, args: Namespace) -> None:
    """Publish stored reviews to a file-based topic in date order."""
    config = replay.ReplayConfig(
        args.name, args.messages_per_file, args.pause, args.max_bytes
    )
    replay.replay_reviews(
        read_as_table(spark, args.reviews, "reviews"),
        _build_rate_limited_topic(spark, args),
        config,
    )


def _run_forward(spark: SparkSession, args: Namespace) -> None:
    """Forward a file-based topic to Kafka, one batch of files per trigger."""
    topics = _build_rate_limited_topic(spark, args), KafkaTopic(args.kafka, args.topic)
    target = StreamTarget(args.topic, args.checkpoint, args.trigger)
    counts = monitor_stream(
        replay.forward_to_kafka(spark, *topics, target, args.max_bytes)
    )
    if counts["too_large"]:
        log.error(
            "Skipped %d messages that are too large for the broker", counts["too_large"]
        )


def _run_live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay stored reviews through the pulse stream until all are processed."""
    return live.replay_through_pulse(
        read_as_table(spark, args.reviews, "reviews"),
        read_downloads(spark, args.downloads),
        read_lexicon(spark, args),
        args.output,
        args.work,
        args.batch_size,
    )


def _run_pulse(spark: SparkSession, args: Namespace) -> None:
    """Stream the sliding-window tourism pulse from a topic."""
    lexicon = read_lexicon(spark, args)
    monthly_df = build_monthly_table_or_empty(
        spark, lambda: build_monthly_table(*read_lodging(spark, args), lexicon)
    )
    monitor_stream(
        _PULSE_MODES[args.mode](
            _read_messages(spark, args), lexicon, monthly_df, _build_stream_target(args)
        )
    )


def _run_market_pulse(spark: SparkSession, args: Namespace) -> None:
    """Stream the tourism pulse for every market in a single query."""
    lexicon = read_lexicon(spark, args)
    business_markets_df = get_business_markets(
        read_as_table(spark, args.businesses, "businesses")
    )
    monthly_df = build_monthly_table_by_market(*read_lodging(spark, args), lexicon)
    monitor_stream(
        places.start_market_pulse(
            _read_messages(spark, args),
            lexicon,
            business_markets_df,
            monthly_df,
            _build_stream_target(args),
        )
    )


def _run_zone_pulse(spark: SparkSession, args: Namespace) -> None:
    """Stream sliding-window venue sentiment per zone."""
    zone_map = ZoneMap.of(read_as_table(spark, args.sites, "zone_sites"))
    business_zones_df = resolve_zone_per_key(
        read_as_table(spark, args.businesses, "businesses"), "business_id", zone_map
    )
    messages_df = _read_messages(spark, args)
    lexicon = read_lexicon(spark, args)
    monitor_stream(
        places.start_zone_pulse(
            messages_df, lexicon, business_zones_df, _build_stream_target(args)
        )
    )


def _run_decode(spark: SparkSession, args: Namespace) -> None:
    """Decode every message from a topic and append it to a table."""
    monitor_stream(
        archives.start_parsed_log(
            _read_messages(spark, args), _build_stream_target(args)
        )
    )


def _run_archive(spark: SparkSession, args: Namespace) -> None:
    """Append every review from a topic to a table with its sentiment score."""
    messages_df = _read_messages(spark, args)
    lexicon = read_lexicon(spark, args)
    monitor_stream(
        archives.start_scored_archive(messages_df, lexicon, _build_stream_target(args))
    )


def _run_deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate reviews from a topic and append them to a table."""
    monitor_stream(
        archives.start_distinct_reviews(
            _read_messages(spark, args), _build_stream_target(args)
        )
    )


def _run_business_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain running review totals per business."""
    messages_df = _read_messages(spark, args)
    lexicon = read_lexicon(spark, args)
    monitor_stream(
        archives.start_business_totals(messages_df, lexicon, _build_stream_target(args))
    )


def _show_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the current review totals for each business."""
    return archives.business_totals(args.table).read(spark)
