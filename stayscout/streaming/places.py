"""Streaming sliding-window sentiment per zone or market, without dropping late messages.

The business location table may be too large to broadcast, and a streaming join would then be skewed
by popular businesses. Each micro-batch is therefore pre-aggregated by business and day before the
join, and its totals are merged into a Parquet table instead of the state store. The table is
partitioned by ``year_month``, and each batch rewrites only the affected partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from stayscout.functions.tokens import Lexicon
from stayscout.operators import pulse
from stayscout.operators.cities import MARKET_COLUMNS
from stayscout.operators.sentiment import merge_total_aggs
from stayscout.scratch import cached, written
from stayscout.sources.keyed import KeyedTable
from stayscout.sources.partitioned import replace_table
from stayscout.streaming.messages import score_review_messages
from stayscout.streaming.running import StreamTarget

ZONE_PULSE_SCHEMA = "zone_id bigint, window_start timestamp, venue_review_count bigint, venue_avg_sentiment double"
MARKET_PULSE_SCHEMA = f"city string, state string, {pulse.PULSE_SCHEMA}"

# Extra column in both tables, holding a row's exact running totals and the last merged batch ID.
_RUNNING = "running"


def start_zone_pulse(
    messages: DataFrame,
    lexicon: Lexicon,
    business_zones: DataFrame,
    target: StreamTarget,
) -> StreamingQuery:
    """Start a query that updates venue sentiment per zone. ``business_zones`` has one row per business."""

    def compute_metrics(windows: DataFrame) -> DataFrame:
        return pulse.to_side_metrics(windows, "venue")

    return _start_place_totals(
        score_review_messages(messages, lexicon),
        business_zones,
        compute_metrics,
        target,
    )


def start_market_pulse(
    messages: DataFrame,
    lexicon: Lexicon,
    homes: DataFrame,
    market_months: DataFrame,
    target: StreamTarget,
) -> StreamingQuery:
    """Start a query that updates the pulse for each market.

    ``homes`` maps each ``business_id`` to one market. ``market_months`` holds the lodging sentiment
    per market and month, and is materialized once before the query starts.
    """
    monthly_df = written(market_months)

    def compute_metrics(windows: DataFrame) -> DataFrame:
        return pulse.label_windows(windows, monthly_df, MARKET_COLUMNS, keep=[_RUNNING])

    return _start_place_totals(
        score_review_messages(messages, lexicon), homes, compute_metrics, target
    )


def _start_place_totals(
    scored_reviews: DataFrame,
    business_locations: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    target: StreamTarget,
) -> StreamingQuery:
    """Start a query that upserts totals per location and window, transformed by ``compute_metrics``."""
    locations = written(business_locations)
    location_cols = locations.drop("business_id").columns
    key_cols = [*location_cols, "window_start"]
    table = KeyedTable(target.output, key_cols, partition="year_month")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        def with_merge_columns(totals: DataFrame) -> DataFrame:
            running_totals = struct(
                "points", "reviews", lit(batch_id).cast("long").alias("batch_id")
            )
            return totals.withColumns(
                {"year_month": pulse.window_month(), _RUNNING: running_totals}
            )

        daily_totals = pulse.aggregate_sentiment_by_location(
            batch_df, locations, "business_id", day=col("day")
        )
        batch_totals = with_merge_columns(
            pulse.aggregate_sliding_windows(
                daily_totals, merge_total_aggs(), location_cols
            )
        )
        if batch_id == 0:
            replace_table(
                compute_metrics(batch_totals), table.folder, [table.partition]
            )
            return
        with cached(batch_totals.drop("points", "reviews")) as batch_totals:
            existing_df = table.stored_versions(batch_totals)
            already_merged_df = existing_df.filter(
                col(_RUNNING)["batch_id"] == batch_id
            )
            totals = (
                existing_df.unionByName(
                    batch_totals.join(already_merged_df, key_cols, "anti")
                )
                .select(*key_cols, f"{_RUNNING}.*")
                .groupBy(*key_cols)
                .agg(*merge_total_aggs())
            )
            with cached(compute_metrics(with_merge_columns(totals))) as updates_df:
                table.upsert(updates_df)

    writer = scored_reviews.select(
        "business_id", "day", "sentiment"
    ).writeStream.foreachBatch(merge_batch)
    return target.start(scored_reviews.sparkSession, writer)
