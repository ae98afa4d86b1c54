"""Investment analysis job: cluster a market into zones, model revenue and report zone scores."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, octet_length

from stayscout.operators import clustering, investment, release, ridge
from stayscout.operators.cities import MARKET_COLUMNS
from stayscout.operators.joins import join_lookup
from stayscout.operators.markets import (
    filter_with_coordinates,
    estimate_listing_revenue,
)
from stayscout.operators.zones import (
    Site,
    ZoneMap,
    assign_zones_from_arrays,
    union_location_points,
    build_supply_demand_features,
    zone_features,
)
from stayscout.scratch import checkpoint, written
from stayscout.sources import downloads
from stayscout.sources.reports import write_report, write_reports
from stayscout.sources.tables import SCHEMAS, conform_to_schema, read_as_table

log = logging.getLogger(__name__)

# Takes the zone features and adds the predicted revenue.
type RevenueModel = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MarketData:
    """Input DataFrames for a study, each with the schema of the table of the same name."""

    businesses: DataFrame
    checkins: DataFrame
    listings: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        businesses_path: str,
        checkins_path: str,
        listings_path: str,
        listings_format: str = "parquet",
    ) -> Self:
        """Read Parquet tables. For ``csv``, ``listings_path`` is a downloaded file or directory."""
        if listings_format == "csv":
            listings = _parse_downloaded_listings(
                downloads.read_downloads(spark, listings_path)
            )
        else:
            listings = read_as_table(spark, listings_path, "listings")
        businesses = read_as_table(spark, businesses_path, "businesses")
        return cls(
            businesses, read_as_table(spark, checkins_path, "checkins"), listings
        )

    @classmethod
    def from_raw(cls, release_lines: DataFrame, listing_files: DataFrame) -> Self:
        """Parse release lines and downloaded listing files once and materialize the results."""
        businesses, checkins = (
            written(
                release.parse_typed_records(release_lines, entity, table).dropna(
                    subset="business_id"
                )
            )
            for entity, table in (("business", "businesses"), ("checkin", "checkins"))
        )
        return cls(businesses, checkins, _parse_downloaded_listings(listing_files))

    def features(self, zones: ZoneMap) -> DataFrame:
        """Compute features for the given zones and checkpoint them for downstream reuse."""
        return checkpoint(
            zone_features(self.businesses, self.checkins, self.listings, zones)
        )


def linear_model(features: DataFrame) -> DataFrame:
    """Predict revenue with ridge regression and log the intercept and coefficients."""
    model = checkpoint(investment.fit_linear(features))
    for term, coefficient in ridge.explode_coefficients(
        model, investment.DEMAND_FEATURES
    ).collect():
        log.info("Linear revenue model: %s = %.4f", term, coefficient)
    return investment.predict_linear(features, model)


def boosted_model(features: DataFrame) -> DataFrame:
    """Predict revenue with boosted trees and log the feature importances."""
    model = investment.fit_trees(features)
    for feature, importance in (model.importances() if model else {}).items():
        log.info("Boosted revenue model: importance of %s = %.4f", feature, importance)
    return investment.predict_trees(features, model)


def study_zones(
    data: MarketData,
    report_dir: str,
    model: RevenueModel = linear_model,
    zone_count: int = clustering.ZONE_COUNT,
) -> DataFrame:
    """Write the scored zones to a single CSV file and return all zones.

    Zones with no businesses or no listings are excluded from the model fit and the file. They are
    returned with nulls in all columns after the centroid.
    """
    points = union_location_points(data.businesses, data.listings)
    sites = clustering.fit_zones(points, [zone_count]).select(*Site._fields)
    predictions = model(data.features(ZoneMap.of(sites)))
    return _write_report(sites, predictions, report_dir)


def study_markets(
    data: MarketData, report_dir: str, zone_count: int = clustering.ZONE_COUNT
) -> DataFrame:
    """Run the linear study in parallel for every ``(city, state)`` with businesses and listings.

    Each market gets its own zones, model and report under ``city=<city>/state=<state>``. The report
    is header-only if no zone is scored. A market's data is never collected into a single task.
    """
    businesses = _with_market_key(data.businesses)
    listings = _with_market_key(data.listings)
    market_keys = ["area", *MARKET_COLUMNS]
    markets = checkpoint(
        businesses.select(market_keys)
        .distinct()
        .join(listings.select(market_keys).distinct(), market_keys)
    )
    point_columns = ("area", "latitude", "longitude")
    points = businesses.select(*point_columns).union(listings.select(*point_columns))
    fitted_zones = clustering.fit_area_zones(points, [zone_count], areas=markets)
    centroids = fitted_zones.groupBy("area").agg(*clustering.centroid_array_aggs())

    def assign_zones(df: DataFrame) -> DataFrame:
        return assign_zones_from_arrays(
            join_lookup(df, centroids, "area"), "center_lats", "center_lons"
        )

    sites = markets.join(fitted_zones, "area").select(*MARKET_COLUMNS, *Site._fields)
    zone_keys = [*MARKET_COLUMNS, "zone_id"]
    supply_demand = build_supply_demand_features(
        assign_zones(businesses),
        data.checkins,
        assign_zones(estimate_listing_revenue(listings)),
        zone_keys,
    )
    features = checkpoint(supply_demand.join(sites, zone_keys))
    predictions = investment.predict_linear(
        features, investment.fit_linear(features, MARKET_COLUMNS), MARKET_COLUMNS
    )
    return _write_report(sites, predictions, report_dir, MARKET_COLUMNS)


def sweep_zone_counts(
    spark: SparkSession,
    businesses_path: str,
    listings_path: str,
    zone_counts: range = clustering.ELBOW_ZONE_COUNTS,
) -> DataFrame:
    """Cluster the locations in two Parquet tables and return the cost for each zone count."""
    businesses = read_as_table(spark, businesses_path, "businesses")
    listings = read_as_table(spark, listings_path, "listings")
    return clustering.compute_cost_curve(
        clustering.fit_zones(union_location_points(businesses, listings), zone_counts)
    )


def _parse_downloaded_listings(files: DataFrame) -> DataFrame:
    return written(
        conform_to_schema(downloads.parse_listings(files), SCHEMAS["listings"])
    )


def _with_market_key(df: DataFrame) -> DataFrame:
    """Keep rows with coordinates and a market, and add ``area``, a collision-free market key."""
    valid_df = filter_with_coordinates(df).dropna(subset=list(MARKET_COLUMNS))
    return valid_df.withColumn(
        "area", concat_ws(":", octet_length("city"), *MARKET_COLUMNS)
    )


def _write_report(
    sites: DataFrame,
    predictions: DataFrame,
    report_dir: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    scores = checkpoint(
        investment.round_report_values(
            investment.score_zones(predictions, partition_by)
        )
    )
    if partition_by:
        write_reports(scores, sites.select(*partition_by), report_dir, "zone_id")
    else:
        write_report(scores, report_dir, "zone_id")
    return sites.join(
        scores.drop("center_lat", "center_lon"), [*partition_by, "zone_id"], "left"
    )
