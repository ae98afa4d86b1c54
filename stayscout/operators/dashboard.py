"""Dashboard views of the pulse table and the zone report.

The pulse table has one row per calendar day regardless of review volume, so sorting it is cheap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number

from stayscout.functions.labels import severity


def latest_card(pulse: DataFrame) -> DataFrame:
    """Return the latest window, with sentiment scores rounded to two decimals."""
    latest_window = pulse.orderBy(desc("window_start")).limit(1)
    return latest_window.select(
        "window_start",
        "year_month",
        F.round("venue_avg_sentiment", 2).alias("venue_sentiment"),
        F.round("lodging_avg_sentiment", 2).alias("lodging_sentiment"),
        "tourism_status",
        _severity(),
    )


def history(pulse: DataFrame) -> DataFrame:
    """Return all windows with their severity and a ``recency`` rank, where 1 is the latest."""
    recency = row_number().over(Window.orderBy(desc("window_start")))
    return pulse.select("*", recency.alias("recency"), _severity())


def monthly_trend(pulse: DataFrame) -> DataFrame:
    """Compute monthly venue and lodging sentiment and their gap, weighting windows equally."""
    monthly_stats = pulse.groupBy("year_month").agg(
        count("*").alias("window_count"),
        avg("venue_avg_sentiment").alias("venue_avg_sentiment"),
        F.max("lodging_avg_sentiment").alias("lodging_avg_sentiment"),
    )
    gap = col("lodging_avg_sentiment") - col("venue_avg_sentiment")
    return monthly_stats.withColumn("sentiment_gap", gap)


def zone_markers(report: DataFrame) -> DataFrame:
    """Return the zones of an investment report as labelled map markers."""
    return report.select(
        "zone_id",
        col("center_lat").alias("latitude"),
        col("center_lon").alias("longitude"),
        "market_status",
        "investment_potential_score",
        "listing_count",
        "total_businesses",
    )


def _severity() -> Column:
    return severity(col("tourism_status")).alias("severity")
