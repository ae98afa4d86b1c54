"""Batch queries that track venue and lodging sentiment over time and by location."""

from pyspark.sql import DataFrame, SparkSession

from stayscout.jobs.lodging_months import build_monthly_table
from stayscout.operators import cities, dashboard, estimates, pulse
from stayscout.operators.sentiment import load_lexicon, score, rank_top_complaints
from stayscout.operators.zones import ZoneMap, resolve_zone_per_key
from stayscout.scratch import create_scratch_dir
from stayscout.sources.reports import read_report, write_report
from stayscout.sources.tables import Tables


def lodging_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean sentiment and review count for lodging reviews of known listings."""
    tables = Tables(spark, data_dir)
    lexicon = load_lexicon(tables["lexicon"])
    return build_monthly_table(tables["lodging_reviews"], tables["listings"], lexicon)


def sampled_monthly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly lodging sentiment from a 10% row sample, for quick initial results."""
    tables = Tables(spark, data_dir)
    sample = estimates.hash_sample(
        tables["lodging_reviews"], estimates.PARQUET_ROW_ID_COLUMNS
    )
    monthly_lodging = build_monthly_table(
        sample, tables["listings"], load_lexicon(tables["lexicon"])
    )
    return monthly_lodging.withColumnRenamed("lodging_review_count", "sample_count")


def pulse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full history of the 30-day sliding-window pulse from the stored reviews."""
    tables = Tables(spark, data_dir)
    venue_reviews, lodging_reviews = _score_review_tables(tables)
    monthly_lodging = pulse.aggregate_lodging_by_month(
        lodging_reviews, pulse.get_distinct_listing_ids(tables["listings"])
    )
    return pulse.compute_overall_pulse(venue_reviews, monthly_lodging)


def approx_window_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reviewer and business counts for each pulse window."""
    return estimates.estimate_window_reviewers(Tables(spark, data_dir)["reviews"])


def pulse_latest_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest window's sentiment, status and severity for the dashboard summary card."""
    return dashboard.latest_card(pulse_backfill(spark, data_dir))


def pulse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pulse report and read it back as the dashboard's window history, newest first."""
    report_dir = f"{create_scratch_dir(spark)}/pulse"
    write_report(pulse_backfill(spark, data_dir), report_dir, "window_start")
    return dashboard.history(read_report(spark, report_dir, pulse.PULSE_SCHEMA))


def pulse_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly venue and lodging sentiment and their gap for the dashboard chart."""
    return dashboard.monthly_trend(pulse_backfill(spark, data_dir))


def pulse_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's sliding-window pulse against its own lodging sentiment."""
    tables = Tables(spark, data_dir)
    venue_reviews, lodging_reviews = _score_review_tables(tables)
    monthly_lodging = pulse.aggregate_lodging_by_month(
        lodging_reviews, cities.get_listing_markets(tables["listings"])
    )
    return pulse.market_pulse(
        venue_reviews,
        cities.get_business_markets(tables["businesses"]),
        monthly_lodging,
    )


def pulse_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and length of each consecutive run of a tourism status per city."""
    return pulse.find_status_runs(pulse_by_market(spark, data_dir))


def seasonal_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's seasonality: review volume and sentiment by month of the year."""
    tables = Tables(spark, data_dir)
    venue_reviews, lodging_reviews = _score_review_tables(tables)
    business_markets = cities.get_business_markets(tables["businesses"])
    return pulse.compute_seasonality(
        venue_reviews, business_markets, "business_id", "venue"
    ).unionByName(
        pulse.compute_seasonality(
            lodging_reviews,
            cities.get_listing_markets(tables["listings"]),
            "listing_id",
            "lodging",
        )
    )


def market_visitor_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each market's reviewers and sentiment by origin, separating locals from tourists."""
    tables = Tables(spark, data_dir)
    scored_reviews = score(
        tables["reviews"].dropna(subset="user_id"), load_lexicon(tables["lexicon"])
    )
    return pulse.compute_visitor_origins(
        cities.assign_review_markets(scored_reviews, tables["businesses"])
    )


def zone_sentiment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare venue and lodging sentiment per zone to find where they diverge."""
    tables = Tables(spark, data_dir)
    venue_reviews, lodging_reviews = _score_review_tables(tables)
    zones = ZoneMap.of(tables["zone_sites"])
    business_zones = resolve_zone_per_key(tables["businesses"], "business_id", zones)
    listing_zones = resolve_zone_per_key(_get_listings(tables), "listing_id", zones)
    return pulse.compare_venue_lodging_sentiment(
        pulse.aggregate_sentiment_by_location(
            venue_reviews, business_zones, "business_id"
        ),
        pulse.aggregate_sentiment_by_location(
            lodging_reviews, listing_zones, "listing_id"
        ),
        "zone_id",
    )


def zone_lodging_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words with the most negative total valence in each zone's lodging reviews."""
    tables = Tables(spark, data_dir)
    listing_zones = resolve_zone_per_key(
        _get_listings(tables), "listing_id", ZoneMap.of(tables["zone_sites"])
    )
    lexicon = load_lexicon(tables["lexicon"])
    return rank_top_complaints(
        tables["lodging_reviews"], listing_zones, "listing_id", lexicon, "comments"
    )


def _score_review_tables(tables: Tables) -> tuple[DataFrame, DataFrame]:
    lexicon = load_lexicon(tables["lexicon"])
    return (
        pulse.score_venue_reviews(tables["reviews"], lexicon),
        pulse.score_lodging_reviews(tables["lodging_reviews"], lexicon),
    )


def _get_listings(tables: Tables) -> DataFrame:
    return tables["listings"].withColumnRenamed("id", "listing_id")
