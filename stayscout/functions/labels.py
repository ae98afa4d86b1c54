"""Status labels and thresholds for reports and dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Zone status labels, and the threshold on the gap between predicted and actual monthly revenue.
HIDDEN_GEM = "Hidden Gem (Invest)"
SATURATED = "Saturated (Avoid)"
BALANCED = "Balanced Market"
REVENUE_MARGIN = 100

# Labels comparing venue and lodging sentiment, and the high (>=) and low (<) thresholds.
BOOMING = "Tourism Booming"
POOR_STAY = "Great Food, Poor Stay"
BAD_FOOD = "Great Stay, Bad Food"
MIXED = "Mixed / Neutral"
HIGH_SENTIMENT = 0.6
LOW_SENTIMENT = 0.5


def market_status(score: Column) -> Column:
    """Classify a zone by predicted minus actual revenue. Hidden gems earn *less* than predicted."""
    return (
        when(score > REVENUE_MARGIN, HIDDEN_GEM)
        .when(score < -REVENUE_MARGIN, SATURATED)
        .otherwise(BALANCED)
    )


def tourism_status(venue_mean: Column, lodging_mean: Column) -> Column:
    """Classify mean venue and lodging sentiment.

    Means are rounded to nine decimal places to avoid floating-point error at the thresholds.
    """
    venue_score = F.round(venue_mean, 9)
    lodging_score = F.round(lodging_mean, 9)
    is_venue_high = venue_score >= HIGH_SENTIMENT
    is_lodging_high = lodging_score >= HIGH_SENTIMENT
    return (
        when(is_venue_high & is_lodging_high, BOOMING)
        .when(is_venue_high & (lodging_score < LOW_SENTIMENT), POOR_STAY)
        .when(is_lodging_high & (venue_score < LOW_SENTIMENT), BAD_FOOD)
        .otherwise(MIXED)
    )


def severity(status: Column) -> Column:
    """Map a tourism status to its dashboard severity level."""
    return (
        when(status.contains("Booming"), "success")
        .when(status.contains("Poor"), "warning")
        .otherwise("info")
    )
