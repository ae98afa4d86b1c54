"""Tests for message replay, late data handling, and stream recovery from checkpoints."""

import json
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, octet_length, spark_partition_id

from stayscout.jobs.lodging_months import (
    build_monthly_table,
    build_monthly_table_by_market,
)
from stayscout.operators.cities import get_business_markets
from stayscout.operators.pulse import MONTHLY_SCHEMA, PULSE_SCHEMA
from stayscout.operators.sentiment import load_lexicon
from stayscout.operators.zones import ZoneMap, resolve_zone_per_key
from stayscout.plans import lodging, pulse_sql, streams, streams_sql
from stayscout.sources.changes import ChangeTable
from stayscout.sources.filesystem import FileStore
from stayscout.sources.reports import read_report
from stayscout.sources.tables import Tables, conform_to_schema, create_small_df
from stayscout.streaming import archives, places, pulse, replay
from stayscout.streaming.live import replay_through_pulse
from stayscout.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    StreamTarget,
    monitor_stream,
)
from stayscout.streaming.topics import MESSAGE_SCHEMA, FolderTopic, KafkaTopic
from tests.support import (
    assert_same_rows,
    to_records,
    run_sql,
    read_table_rows,
    to_tuples,
    write_parquet,
    write_tables,
)


@pytest.fixture
def target(tmp_path):
    return StreamTarget(
        f"{tmp_path}/output", f"{tmp_path}/checkpoint", AVAILABLE_NOW_TRIGGER
    )


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic", files_per_batch=1)


def send_messages(topic: FolderTopic, name: str, messages: list) -> None:
    write_parquet(Path(topic.folder) / f"{name}.parquet", messages, MESSAGE_SCHEMA)


def read_published_messages(topic: FolderTopic) -> list[dict]:
    """Return the topic's messages in consumption order (by file modification time)."""
    files = sorted(
        Path(topic.folder).glob("*.parquet"), key=lambda file: file.stat().st_mtime_ns
    )
    return [message for file in files for message in pq.read_table(file).to_pylist()]


def delete_last_commit(target: StreamTarget) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(target.checkpoint) / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_lexicon(tables: Tables):
    return load_lexicon(tables["lexicon"])


def pulse_inputs(tables: Tables) -> tuple:
    lexicon = get_lexicon(tables)
    return lexicon, build_monthly_table(
        tables["lodging_reviews"], tables["listings"], lexicon
    )


def zone_inputs(tables: Tables) -> tuple:
    zone_map = ZoneMap.of(tables["zone_sites"])
    return get_lexicon(tables), resolve_zone_per_key(
        tables["businesses"], "business_id", zone_map
    )


def market_inputs(tables: Tables) -> tuple:
    lexicon = get_lexicon(tables)
    monthly = build_monthly_table_by_market(
        tables["lodging_reviews"], tables["listings"], lexicon
    )
    return lexicon, get_business_markets(tables["businesses"]), monthly


@pytest.mark.parametrize(
    ("start", "inputs", "schema", "sql"),
    [
        (
            pulse.start_dashboard_feed,
            pulse_inputs,
            PULSE_SCHEMA,
            streams_sql.STREAM_TOURISM_PULSE,
        ),
        (
            places.start_zone_pulse,
            zone_inputs,
            places.ZONE_PULSE_SCHEMA,
            streams_sql.STREAM_ZONE_PULSE,
        ),
        (
            places.start_market_pulse,
            market_inputs,
            places.MARKET_PULSE_SCHEMA,
            streams_sql.STREAM_MARKET_PULSE,
        ),
        (
            archives.start_scored_archive,
            lambda tables: [get_lexicon(tables)],
            archives.SCORED_SCHEMA,
            streams_sql.STREAM_SCORED_ARCHIVE,
        ),
        (
            archives.start_business_totals,
            lambda tables: [get_lexicon(tables)],
            archives.BUSINESS_TOTALS_SCHEMA,
            streams_sql.STREAM_BUSINESS_TOTALS,
        ),
        (
            archives.start_distinct_reviews,
            lambda tables: [],
            archives.DISTINCT_SCHEMA,
            streams_sql.STREAM_DROP_RESENT,
        ),
    ],
    ids=["dashboard", "zones", "markets", "archive", "totals", "distinct"],
)
def test_reprocessing_batch_after_restart_is_idempotent(
    spark, awkward_dir, topic, target, start, inputs, schema, sql
):
    messages = read_table_rows(awkward_dir, "review_messages")
    stream_args = inputs(Tables(spark, awkward_dir))
    send_messages(topic, "a", messages[:20])
    send_messages(topic, "b", messages[20:50])
    monitor_stream(start(topic.read(spark), *stream_args, target))
    delete_last_commit(target)
    send_messages(topic, "c", messages[50:])
    monitor_stream(start(topic.read(spark), *stream_args, target))
    if start is pulse.start_dashboard_feed:
        assert len(list(Path(target.output).glob("*.csv"))) == 1
        actual = read_report(spark, target.output, schema)
    elif start is archives.start_business_totals:
        actual = archives.business_totals(target.output).read(spark)
    else:
        actual = conform_to_schema(spark.read.parquet(target.output), schema)
    assert_same_rows(actual, run_sql(sql, awkward_dir))


def test_batch_overwrites_only_affected_partitions_and_recovers_from_interruption(
    spark, topic, target, monkeypatch
):
    zones = create_small_df(spark, [("b", 1)], "business_id string, zone_id bigint")

    def run_batch(name: str, *dates: str) -> None:
        values = [
            json.dumps({"business_id": "b", "date": date}).encode() for date in dates
        ]
        send_messages(topic, name, [(0, value) for value in values])
        monitor_stream(places.start_zone_pulse(topic.read(spark), {}, zones, target))

    def fail_after_partition_cleared(_store, _moves):
        assert not list(Path(target.output).glob("year_month=2023-06/*.parquet"))
        raise InterruptedError

    run_batch("a", "unknown")
    run_batch("b", "2020-01-30", "2023-06-30")
    unaffected_files = list(Path(target.output).glob("year_month=2020-01/*"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FileStore, "move_all", fail_after_partition_cleared)
        run_batch("c", "2023-06-30")
    run_batch("d", "2023-06-30")
    actual = (
        spark.read.parquet(target.output)
        .groupBy("year_month", "venue_review_count")
        .count()
    )
    assert_same_rows(actual, [("2020-01", 1, 30), ("2023-06", 3, 30)])
    assert unaffected_files and all(file.exists() for file in unaffected_files)


def test_small_business_totals_batch_writes_only_changed_rows(spark, topic, target):
    def run_batch(name: str, count: int) -> set[Path]:
        values = (
            json.dumps({"business_id": str(n), "date": "2023-01-01"})
            for n in range(count)
        )
        send_messages(topic, name, [(0, value.encode()) for value in values])
        monitor_stream(archives.start_business_totals(topic.read(spark), {}, target))
        return set(Path(target.output).rglob("*.parquet"))

    before = run_batch("a", 3000)
    after = run_batch("b", 100)
    assert (
        before < after
        and sum(pq.read_metadata(file).num_rows for file in after - before) == 100
    )
    totals = archives.business_totals(target.output).read(spark)
    assert_same_rows(totals.groupBy("review_count").count(), [(1, 2900), (2, 100)])


def test_change_table_compacts_to_higher_levels_before_reusing_slots(spark, tmp_path):
    table = ChangeTable(str(tmp_path), ["key"], "key bigint, value bigint")
    expected = {}
    for batch_id in [*range(16), 15, 16, 17]:
        changes = {key: batch_id for key in (batch_id + 10, batch_id % 3)}
        table.merge(
            create_small_df(spark, list(changes.items()), table.schema), batch_id
        )
        expected |= changes
    assert dict(to_tuples(table.read(spark))) == expected
    assert len(list(tmp_path.glob("level=*/slot=*"))) == 7


def test_undated_messages_are_counted(spark, awkward_dir, topic, target):
    send_messages(topic, "a", read_table_rows(awkward_dir, "review_messages"))
    counts = monitor_stream(
        archives.start_scored_archive(topic.read(spark), {}, target)
    )
    event_times = run_sql(streams_sql.STREAM_PARSE_MESSAGES, awkward_dir)["event_time"]
    assert counts == {"messages": len(event_times), "undated": event_times.null_count}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", [streams.stream_pulse_closed_windows, streams.stream_pulse_upsert]
)
def test_watermark_drops_only_late_messages(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    rows = to_records(query(spark, data_dir))
    actual = {row["window_start"]: row for row in rows}
    assert len(actual) == len(rows)
    baseline_rows = to_records(run_sql(streams_sql.STREAM_TOURISM_PULSE, data_dir))
    baseline = {row["window_start"]: row for row in baseline_rows}
    assert actual.keys() <= baseline.keys()
    bounds = run_sql(streams_sql.WINDOW_COUNT_BOUNDS, data_dir)
    for start, on_time_count, total_count, is_closed in to_tuples(bounds):
        if query is streams.stream_pulse_closed_windows and not is_closed:
            assert start not in actual
        elif on_time_count == total_count:
            assert_same_rows([actual[start]], [baseline[start]])
        else:
            assert (
                on_time_count
                <= actual.get(start, {}).get("venue_review_count", 0)
                <= total_count
            )


@pytest.mark.parametrize(
    "start", [pulse.start_closed_windows, pulse.start_window_upserts]
)
def test_closed_windows_ignore_late_data_and_are_evicted_from_state(
    spark, topic, target, start
):
    def run_batch(name: str, *dates: str) -> int:
        send_messages(
            topic, name, [(0, json.dumps({"date": date}).encode()) for date in dates]
        )
        query = start(
            topic.read(spark), {}, create_small_df(spark, [], MONTHLY_SCHEMA), target
        )
        monitor_stream(query)
        return query.lastProgress.stateOperators[0].numRowsTotal

    # The second message moves the watermark to close exactly the windows ending by 20 January.
    run_batch("a", "2023-01-10", "2023-01-20 02:00:00")
    delete_last_commit(target)
    open_window_count = run_batch("b", "2023-01-10", "2023-06-01")
    counts = to_tuples(
        spark.read.parquet(target.output).select("window_start", "venue_review_count")
    )
    counts_by_end = {
        window_start + timedelta(days=30): count for window_start, count in counts
    }
    assert len(counts_by_end) == len(counts)
    assert (
        counts_by_end[datetime(2023, 1, 20)] == 1
        and counts_by_end[datetime(2023, 1, 21)] == 3
    )
    assert open_window_count == 30


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_replayed_messages_round_trip_to_reviews_in_date_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reviews = read_table_rows(data_dir, "reviews")
    reviews.sort(
        key=lambda row: (row["date"] is None, row["date"] or "", row["review_id"])
    )
    messages = sorted(to_tuples(streams.replay_reviews_as_messages(spark, data_dir)))
    for seq, (review, message) in enumerate(
        zip(reviews, messages, strict=True), start=1
    ):
        payload = json.loads(message[3])
        assert message[:3] == (seq, review["review_id"], review["date"])
        assert datetime.fromisoformat(
            payload.pop("stream_timestamp")
        ).utcoffset() == timedelta(0)
        assert payload == {
            name: value for name, value in review.items() if value is not None
        }


def test_publish_preserves_order_and_skips_oversized_messages(
    spark, awkward_dir, topic, caplog
):
    messages = replay.as_messages(Tables(spark, awkward_dir)["reviews"])
    sizes = dict(to_tuples(messages.select("seq", octet_length("value"))))
    config = replay.ReplayConfig(messages_per_file=9, max_message_bytes=999)
    sent_count = replay.publish(messages, topic, config)
    valid_ids = sorted(seq for seq, size in sizes.items() if size <= 999)
    assert [
        message["message_id"] for message in read_published_messages(topic)
    ] == valid_ids
    skipped_ids = pq.read_table(f"{topic.folder}/_skipped/replay")["seq"].to_pylist()
    assert (
        sent_count == len(valid_ids)
        and sorted(skipped_ids) == sorted(sizes.keys() - valid_ids) != []
    )
    assert f"Skipped {len(skipped_ids)} messages that are too large" in caplog.text


def test_interrupted_replay_resumes_without_duplicates(
    spark, awkward_dir, topic, monkeypatch
):
    def interrupt(_seconds):
        raise InterruptedError

    reviews = Tables(spark, awkward_dir)["reviews"]
    config = replay.ReplayConfig(messages_per_file=50)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("stayscout.streaming.topics.sleep", interrupt)
        replay.replay_reviews(reviews, topic, config)
    assert len(read_published_messages(topic)) == 50
    for _ in range(2):
        replay.replay_reviews(reviews, topic, config)
        assert [
            message["message_id"] for message in read_published_messages(topic)
        ] == list(range(1, 161))


def compute_batch_pulse_from_downloads(spark, data_dir: str, output_dir: Path):
    """Compute the batch pulse using the downloaded CSVs instead of the typed lodging tables."""
    lodging_reviews = lodging.load_lodging_review_csv(spark, data_dir)
    batch_data_dir = write_tables(
        output_dir,
        reviews=read_table_rows(data_dir, "reviews"),
        lexicon=read_table_rows(data_dir, "lexicon"),
        listings=to_records(lodging.load_listing_csv(spark, data_dir)),
        lodging_reviews=to_records(
            lodging_reviews.withColumn("date", col("review_date").cast("string"))
        ),
    )
    return run_sql(pulse_sql.PULSE_BACKFILL, batch_data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_live_pipeline_matches_batch_pulse(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    expected = compute_batch_pulse_from_downloads(spark, data_dir, tmp_path)
    assert_same_rows(streams.replay_to_pulse(spark, data_dir), expected)


def test_live_pipeline_uses_micro_batches_and_reruns_idempotently(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    inputs = (tables["reviews"], tables["lodging_files"], get_lexicon(tables))
    expected = compute_batch_pulse_from_downloads(
        spark, awkward_dir, tmp_path / "tables"
    )
    dirs = (f"{tmp_path}/pulse", f"{tmp_path}/work")
    for _ in range(2):
        actual = replay_through_pulse(*inputs, *dirs, batch_size=60)
        assert_same_rows(actual, expected)
        assert len(list(tmp_path.glob("work/checkpoint/commits/[0-9]*"))) == 3


def test_files_are_published_in_ordered_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    topic = FolderTopic(str(tmp_path), files_per_batch=6)
    published_counts = []

    def record_count_and_sleep(seconds: float) -> None:
        published_counts.append(len(read_published_messages(topic)))
        time.sleep(seconds)

    monkeypatch.setattr("stayscout.streaming.topics.sleep", record_count_and_sleep)
    reviews = Tables(spark, awkward_dir)["reviews"]
    replay.replay_reviews(reviews, topic, replay.ReplayConfig(messages_per_file=10))
    assert published_counts == [60, 120, 160]
    assert [
        message["message_id"] for message in read_published_messages(topic)
    ] == list(range(1, 161))


def test_forward_to_kafka_sends_ordered_batches_from_multiple_spark_partitions(
    spark, awkward_dir, tmp_path, target
):
    batches = []

    def record_batch(batch_df, _batch_id):
        batches.append(
            dict(batch_df.select("message_id", spark_partition_id()).collect())
        )

    class RecordingTopic(KafkaTopic):
        def writer(self, messages):
            return messages.writeStream.foreachBatch(record_batch)

    topic = FolderTopic(f"{tmp_path}/topic", files_per_batch=4)
    reviews = Tables(spark, awkward_dir)["reviews"]
    replay.replay_reviews(reviews, topic, replay.ReplayConfig(messages_per_file=25))
    oversized_ids = {
        msg["message_id"]
        for msg in read_published_messages(topic)
        if len(msg["value"]) > 999
    }
    kafka = RecordingTopic("broker.example:9092", "reviews")
    counts = monitor_stream(
        replay.forward_to_kafka(spark, topic, kafka, target, max_message_bytes=999)
    )
    expected = [
        set(range(1, 101)) - oversized_ids,
        set(range(101, 161)) - oversized_ids,
    ]
    assert [set(batch) for batch in batches] == expected
    assert all(len(set(batch.values())) > 1 for batch in batches)
    assert (
        counts == {"messages": 160, "too_large": len(oversized_ids)} and oversized_ids
    )


def test_replay_log_delivers_messages_in_arrival_order(spark, sample_dir, tmp_path):
    topic = replay.replay_log(
        Tables(spark, sample_dir)["review_messages"], str(tmp_path), 3
    )
    log_rows = read_table_rows(sample_dir, "review_messages")
    sort_keys = {
        row["message_id"]: (row["arrived_at"], row["message_id"]) for row in log_rows
    }
    files = sorted(tmp_path.glob("*.parquet"), key=lambda file: file.stat().st_mtime_ns)
    ids_per_file = [pq.read_table(file)["message_id"].to_pylist() for file in files]
    assert len(ids_per_file) == 3 * topic.files_per_batch
    delivered_ids = [
        msg_id for ids in ids_per_file for msg_id in sorted(ids, key=sort_keys.get)
    ]
    assert delivered_ids == sorted(sort_keys, key=sort_keys.get)


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    rows = [(0, 5, b"a"), (1, 5, b"b"), (1, 6, None)]
    kafka_records = create_small_df(
        spark, rows, "partition int, offset bigint, value binary"
    )
    messages = to_tuples(KafkaTopic.as_messages(kafka_records))
    assert messages == [(5, b"a"), (2**48 + 5, b"b"), (2**48 + 6, None)]
    assert KafkaTopic(
        "broker.example:9092", "reviews", batch_size=10
    ).reader_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "reviews",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "10",
    }
