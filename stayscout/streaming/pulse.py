"""Streaming queries for the tourism pulse, with three strategies for handling late data.

``monthly`` is the output of :func:`stayscout.jobs.lodging_months.build_monthly_table`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring, window
from pyspark.sql.streaming import StreamingQuery

from stayscout.functions.tokens import Lexicon
from stayscout.operators import pulse
from stayscout.operators.sentiment import merge_total_aggs, sentiment_total_aggs
from stayscout.scratch import cached
from stayscout.sources.keyed import KeyedTable
from stayscout.sources.reports import write_report
from stayscout.streaming.messages import score_review_messages
from stayscout.streaming.running import SMALL_STATE_SETTINGS, StreamTarget

LATENESS_LIMIT = "2 hours"


def start_dashboard_feed(
    messages: DataFrame, lexicon: Lexicon, monthly: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Overwrite a single CSV file with the full pulse after each batch. Late data is never dropped.

    The state holds one total per day; sliding windows are aggregated at write time.
    """

    def write_batch(daily_totals: DataFrame, _batch_id: int) -> None:
        windows = pulse.aggregate_sliding_windows(daily_totals, merge_total_aggs())
        write_report(
            pulse.label_windows(windows, monthly), target.output, "window_start"
        )

    daily_totals = (
        score_review_messages(messages, lexicon)
        .groupBy("day")
        .agg(*sentiment_total_aggs())
    )
    writer = daily_totals.writeStream.outputMode("complete").foreachBatch(write_batch)
    return target.start(messages.sparkSession, writer, SMALL_STATE_SETTINGS)


def start_closed_windows(
    messages: DataFrame,
    lexicon: Lexicon,
    monthly: DataFrame,
    target: StreamTarget,
    lateness: str = LATENESS_LIMIT,
) -> StreamingQuery:
    """Append each window to a Parquet table when the watermark closes it, then evict its state."""
    closed_windows = pulse.label_windows(
        _aggregate_with_watermark(messages, lexicon, lateness), monthly
    )
    writer = closed_windows.writeStream.format("parquet").option("path", target.output)
    return target.start(messages.sparkSession, writer, SMALL_STATE_SETTINGS)


def start_window_upserts(
    messages: DataFrame,
    lexicon: Lexicon,
    monthly: DataFrame,
    target: StreamTarget,
    lateness: str = LATENESS_LIMIT,
) -> StreamingQuery:
    """Upsert each batch's updated windows into a Parquet table partitioned by year."""
    table = KeyedTable(target.output, key=["window_start"], partition="year")

    def upsert_batch(updated_windows: DataFrame, _batch_id: int) -> None:
        updates_df = pulse.label_windows(updated_windows, monthly)
        with cached(
            updates_df.withColumn("year", substring("year_month", 1, 4))
        ) as updates_df:
            table.upsert(updates_df)

    windows = _aggregate_with_watermark(messages, lexicon, lateness)
    writer = windows.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return target.start(messages.sparkSession, writer, SMALL_STATE_SETTINGS)


def _aggregate_with_watermark(
    messages: DataFrame, lexicon: Lexicon, lateness: str
) -> DataFrame:
    """Aggregate sentiment totals per sliding window, with a watermark delay of ``lateness``.

    Daily pre-aggregation won't work here: a message from a closed day still counts in its open windows.
    """
    return (
        score_review_messages(messages, lexicon)
        .select("event_time", "sentiment")
        .withWatermark("event_time", lateness)
        .groupBy(window("event_time", f"{pulse.WINDOW_DAYS} days", "1 day"))
        .agg(*sentiment_total_aggs())
        .select(col("window.start").alias("window_start"), "points", "reviews")
    )
