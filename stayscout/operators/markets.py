"""Demand (businesses and their check-ins) and supply (lodging listings), by any grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    struct,
    try_divide,
)

from stayscout.functions.dates import valid_day
from stayscout.functions.numbers import dollar_amount
from stayscout.functions.places import non_null_location_columns
from stayscout.functions.text import occurrences
from stayscout.operators.cities import MARKET_COLUMNS
from stayscout.operators.joins import join_lookup

# Grid cell size for nearby-demand metrics: about a kilometre of latitude.
NEARBY_CELL_DEGREES = 0.01


def filter_with_coordinates(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null latitude and longitude."""
    return df.filter(col("latitude").isNotNull() & col("longitude").isNotNull())


def estimate_listing_revenue(listings: DataFrame) -> DataFrame:
    """Return listings that have coordinates, adding ``price_clean`` and ``est_monthly_revenue``.

    Bookings aren't published, so revenue is estimated as the nightly price times the reviews per
    month. An unparseable price makes both columns null; a null ``reviews_per_month`` becomes 0.
    """
    price = dollar_amount(col("price"))
    reviews_per_month = coalesce("reviews_per_month", lit(0.0))
    return (
        filter_with_coordinates(listings)
        .withColumns({"price_clean": price, "reviews_per_month": reviews_per_month})
        .withColumn(
            "est_monthly_revenue", col("price_clean") * col("reviews_per_month")
        )
    )


def count_checkins(checkins: DataFrame) -> DataFrame:
    """Count the comma-separated check-in entries per business, including invalid timestamps."""
    entry_count = coalesce(occurrences(col("date"), ",") + 1, lit(0))
    return checkins.groupBy("business_id").agg(
        F.sum(entry_count).alias("checkin_count")
    )


def with_checkin_count(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Add ``checkin_count`` to every business row, defaulting to 0."""
    joined = join_lookup(businesses, count_checkins(checkins), "business_id", "left")
    return joined.fillna({"checkin_count": 0})


def aggregate_demand(
    businesses: DataFrame, checkins: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate business count, mean rating, reviews and check-ins per group.

    Duplicate business rows all count. They are pre-aggregated before the check-in join, so a
    heavily duplicated business doesn't skew it.
    """
    business_totals = businesses.groupBy("business_id", *group_cols).agg(
        F.count("*").alias("copies"),
        F.sum("stars").alias("stars"),
        F.count("stars").alias("rated"),
        F.sum("review_count").alias("review_count"),
    )
    weighted_checkins = col("copies") * coalesce("checkin_count", lit(0))
    return (
        business_totals.join(count_checkins(checkins), "business_id", "left")
        .groupBy(*group_cols)
        .agg(
            F.sum("copies").alias("total_businesses"),
            try_divide(F.sum("stars"), F.sum("rated")).alias("avg_biz_stars"),
            F.sum("review_count").alias("total_biz_reviews"),
            F.sum(weighted_checkins).alias("total_checkins"),
        )
    )


def aggregate_supply(
    priced_listings: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate distinct listing count, mean price and mean revenue per group.

    ``priced_listings`` is the output of :func:`estimate_listing_revenue`.
    """
    return priced_listings.groupBy(*group_cols).agg(
        count_distinct("id").alias("listing_count"),
        avg("price_clean").alias("avg_nightly_price"),
        avg("est_monthly_revenue").alias("avg_actual_revenue"),
    )


def compare_markets(
    businesses: DataFrame, checkins: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compare demand with supply for every ``(city, state)`` that has either."""
    demand = aggregate_demand(
        filter_with_coordinates(businesses).withColumns(non_null_location_columns()),
        checkins,
        MARKET_COLUMNS,
    )
    supply = aggregate_supply(
        estimate_listing_revenue(listings).withColumns(non_null_location_columns()),
        MARKET_COLUMNS,
    )
    count_cols = ["total_businesses", "total_checkins", "listing_count"]
    return (
        demand.join(supply, list(MARKET_COLUMNS), "full")
        .fillna(0, count_cols)
        .select(
            *MARKET_COLUMNS,
            *count_cols,
            "avg_actual_revenue",
            try_divide("total_checkins", "listing_count").alias("checkins_per_listing"),
        )
    )


def with_nearby_demand(
    priced_listings: DataFrame,
    businesses: DataFrame,
    checkins: DataFrame,
    cell_degrees: float = NEARBY_CELL_DEGREES,
) -> DataFrame:
    """Add business, review and check-in counts for a listing's grid cell and its eight neighbours.

    Unlike zone metrics, these don't jump at zone boundaries. Demand is aggregated per cell before
    it is exploded to neighbouring cells, so listings are never joined to individual businesses.
    """
    cell = _grid_cell(
        *(floor(col(axis) / cell_degrees) for axis in ("latitude", "longitude"))
    )
    offset = explode(lit([-1, 0, 1]))
    neighbour = _grid_cell(
        col("cell.row") + col("north"), col("cell.column") + col("east")
    )
    nearby_aggs = {
        "nearby_businesses": F.sum("total_businesses"),
        "nearby_reviews": F.sum("total_biz_reviews"),
        "nearby_checkins": F.sum("total_checkins"),
    }
    nearby_demand = (
        aggregate_demand(
            filter_with_coordinates(businesses).select("*", cell), checkins, ["cell"]
        )
        .withColumn("north", offset)
        .withColumn("east", offset)
        .groupBy(neighbour)
        .agg(*[agg_expr.alias(name) for name, agg_expr in nearby_aggs.items()])
    )
    joined = join_lookup(
        priced_listings.select("*", cell), nearby_demand, "cell", "left"
    )
    return joined.drop("cell").fillna(0, list(nearby_aggs))


def compute_yearly_review_growth(
    reviews: DataFrame, markets: DataFrame, join_key: str, side: str
) -> DataFrame:
    """Compute one side's review count and year-over-year growth per market and year.

    ``markets`` has one row per ``join_key``. Reviews without a valid date are dropped. Growth is
    null if the previous year has no reviews.
    """
    count = col("count")
    year = F.year(valid_day(col("date"))).alias("year")
    prior_year_window = (
        Window.partitionBy(*MARKET_COLUMNS).orderBy("year").rangeBetween(-1, -1)
    )
    return (
        reviews.groupBy(join_key, year)
        .count()
        .dropna()
        .join(markets, join_key)
        .groupBy(*MARKET_COLUMNS, "year")
        .agg(F.sum(count).alias("count"))
        .withColumn(f"{side}_growth", count / F.sum(count).over(prior_year_window) - 1)
        .withColumnRenamed("count", f"{side}_review_count")
    )


def compare_growth(venue_growth: DataFrame, lodging_growth: DataFrame) -> DataFrame:
    """Join the venue and lodging outputs of :func:`compute_yearly_review_growth`.

    A positive ``growth_gap`` means venue reviews grew faster than lodging reviews.
    """
    return (
        venue_growth.join(lodging_growth, [*MARKET_COLUMNS, "year"], "full")
        .fillna(0, ["venue_review_count", "lodging_review_count"])
        .withColumn("growth_gap", col("venue_growth") - col("lodging_growth"))
    )


def _grid_cell(row: Column, column: Column) -> Column:
    """Build a grid cell struct. Indices are doubles so that neighbour offsets can't overflow."""
    indices = (row.cast("double").alias("row"), column.cast("double").alias("column"))
    return struct(*indices).alias("cell")
