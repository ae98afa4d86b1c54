"""Queries for demand, supply and zones. Predefined zones come from ``zone_sites``."""

from pyspark.sql import DataFrame, SparkSession

from stayscout.operators import cities, clustering, estimates, markets, zones
from stayscout.operators.zones import ZoneMap
from stayscout.sources.tables import Tables


def business_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business with its check-in count."""
    tables = Tables(spark, data_dir)
    businesses_df = tables["businesses"].select(
        "business_id", "city", "stars", "review_count"
    )
    return markets.with_checkin_count(businesses_df, tables["checkins"])


def market_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand with lodging supply per city to identify markets for zone-level analysis."""
    tables = Tables(spark, data_dir)
    return markets.compare_markets(
        tables["businesses"], tables["checkins"], tables["listings"]
    )


def market_review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-over-year growth in venue and lodging review counts per city."""
    tables = Tables(spark, data_dir)
    business_markets_df = cities.get_business_markets(tables["businesses"])
    listing_markets_df = cities.get_listing_markets(tables["listings"])
    return markets.compare_growth(
        markets.compute_yearly_review_growth(
            tables["reviews"], business_markets_df, "business_id", "venue"
        ),
        markets.compute_yearly_review_growth(
            tables["lodging_reviews"], listing_markets_df, "listing_id", "lodging"
        ),
    )


def listing_nearby_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's estimated revenue with nearby business, review and check-in counts."""
    tables = Tables(spark, data_dir)
    revenue_df = markets.estimate_listing_revenue(tables["listings"])
    listings_df = revenue_df.select(
        "id", "latitude", "longitude", "est_monthly_revenue"
    )
    return markets.with_nearby_demand(
        listings_df, tables["businesses"], tables["checkins"]
    )


def nearest_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each business and listing to the nearest zone centroid, with its squared distance."""
    tables = Tables(spark, data_dir)
    return _load_zone_map(tables).assign(_get_map_points(tables))


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate business, review and check-in counts and mean business rating per zone."""
    tables = Tables(spark, data_dir)
    businesses_df = _load_zone_map(tables).assign(tables["businesses"])
    return markets.aggregate_demand(businesses_df, tables["checkins"], ["zone_id"])


def zone_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by zone and venue category."""
    tables = Tables(spark, data_dir)
    return zones.aggregate_category_demand(
        tables["businesses"], tables["checkins"], _load_zone_map(tables)
    )


def zone_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing count, mean nightly price and mean estimated revenue per zone."""
    return markets.aggregate_supply(
        _assign_listing_zones(Tables(spark, data_dir)), ["zone_id"]
    )


def zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build demand, supply and centroid features for zones with both businesses and listings."""
    tables = Tables(spark, data_dir)
    return zones.zone_features(
        tables["businesses"],
        tables["checkins"],
        tables["listings"],
        _load_zone_map(tables),
    )


def zone_monthly_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per zone and month from the comma-separated check-in timestamps."""
    tables = Tables(spark, data_dir)
    return zones.count_monthly_checkins(
        tables["businesses"], tables["checkins"], _load_zone_map(tables)
    )


def approx_zone_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per zone, which are more robust to outliers than the mean."""
    return estimates.estimate_price_quantiles(
        _assign_listing_zones(Tables(spark, data_dir))
    )


def zone_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's silhouette score, a measure of cluster separation from -1 to 1."""
    tables = Tables(spark, data_dir)
    return zones.compute_silhouette_scores(
        _get_map_points(tables), _load_zone_map(tables)
    )


def kmeans_zone_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 35 k-means zones to all coordinates and return each zone's centroid, size and spread."""
    return clustering.fit_zones(_get_map_points(Tables(spark, data_dir))).drop("k")


def zone_count_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering cost for 10, 15, ..., 105 zones, for use with the elbow method."""
    return clustering.compute_cost_curve(_run_elbow_sweep(Tables(spark, data_dir)))


def choose_zone_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted zones for the zone count ``k`` at the elbow of the cost curve."""
    return clustering.select_zones_at_elbow(_run_elbow_sweep(Tables(spark, data_dir)))


def refine_zone_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the predefined centroids to current data, keeping their IDs so reports stay comparable."""
    tables = Tables(spark, data_dir)
    return clustering.refine_sites(_get_map_points(tables), _load_zone_map(tables))


def _load_zone_map(tables: Tables) -> ZoneMap:
    return ZoneMap.of(tables["zone_sites"])


def _get_map_points(tables: Tables) -> DataFrame:
    return zones.union_location_points(tables["businesses"], tables["listings"])


def _assign_listing_zones(tables: Tables) -> DataFrame:
    return _load_zone_map(tables).assign(
        markets.estimate_listing_revenue(tables["listings"])
    )


def _run_elbow_sweep(tables: Tables) -> DataFrame:
    return clustering.fit_zones(_get_map_points(tables), clustering.ELBOW_ZONE_COUNTS)
