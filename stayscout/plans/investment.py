"""Queries that model lodging revenue and identify investment opportunities."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stayscout.jobs import saved_study, zone_study
from stayscout.operators import dashboard, investment, ridge
from stayscout.operators.markets import estimate_listing_revenue
from stayscout.operators.zones import ZoneMap
from stayscout.plans.pulse import zone_sentiment_gap
from stayscout.plans.zones import zone_features
from stayscout.scratch import checkpoint, create_scratch_dir
from stayscout.sources.reports import read_report, write_report
from stayscout.sources.tables import Tables

log = logging.getLogger(__name__)


def zone_investment_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster 35 zones, regress lodging revenue on demand, and write each zone's market status."""
    return zone_study.study_zones(
        _load_market_data(spark, data_dir), _report_dir(spark)
    )


def zone_investment_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`zone_investment_linear`, but predict revenue with gradient-boosted trees."""
    data = _load_market_data(spark, data_dir)
    return zone_study.study_zones(data, _report_dir(spark), zone_study.boosted_model)


def zone_investment_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linear study for all markets at once, each with its own zones, model and report."""
    return zone_study.study_markets(
        _load_market_data(spark, data_dir), _report_dir(spark)
    )


def zone_investment_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linear study directly on a raw release and the downloaded listing files."""
    tables = Tables(spark, data_dir)
    data = zone_study.MarketData.from_raw(tables["dump_lines"], tables["lodging_files"])
    return zone_study.study_zones(data, _report_dir(spark))


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear revenue model's intercept and four coefficients for the predefined zones."""
    model = investment.fit_linear(zone_features(spark, data_dir))
    return ridge.explode_coefficients(model, investment.DEMAND_FEATURES)


def zone_market_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the predefined zones by predicted minus actual revenue and assign a market status."""
    features = _checkpoint_zone_features(spark, data_dir)
    predictions = investment.predict_linear(features, investment.fit_linear(features))
    return investment.score_zones(predictions)


def rescore_zones_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the study of the predefined zones and use it to score the newer release and downloads."""
    tables = Tables(spark, data_dir)
    study_dir = f"{create_scratch_dir(spark)}/study"
    saved_study.save_study(
        _load_market_data(spark, data_dir), tables["zone_sites"], study_dir
    )
    new_data = zone_study.MarketData.from_raw(
        tables["dump_lines"], tables["lodging_files"]
    )
    return saved_study.rescore(spark, study_dir, new_data)


def zone_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored zones to a report and read them back as labelled map points."""
    report_dir = _report_dir(spark)
    write_report(
        investment.round_report_values(zone_market_status(spark, data_dir)),
        report_dir,
        "zone_id",
    )
    return dashboard.zone_markers(
        read_report(spark, report_dir, investment.REPORT_SCHEMA)
    )


def listing_zone_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's zone status and the ratio of its revenue to the zone's prediction."""
    scored_zones = zone_market_status(spark, data_dir)
    return investment.compute_listing_outlook(
        _load_zoned_listings(spark, data_dir), scored_zones
    )


def zone_opportunity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the predefined zones by revenue gap combined with high venue and low lodging sentiment."""
    scored_zones = zone_market_status(spark, data_dir)
    return investment.rank_opportunities(
        scored_zones, zone_sentiment_gap(spark, data_dir)
    )


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the demand features by importance in the boosted-tree model."""
    return investment.rank_feature_importances(
        spark, investment.fit_trees(_checkpoint_zone_features(spark, data_dir))
    )


def compare_revenue_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold zone revenue predictions from three models and log each model's RMSE."""
    predictions = checkpoint(
        investment.predict_out_of_fold(zone_features(spark, data_dir))
    )
    for model, rmse in (
        investment.compute_model_rmse(predictions).first().asDict().items()
    ):
        log.info("Root mean squared error of the %s model: %s", model, rmse)
    return predictions


def listing_revenue_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's revenue with the boosted-tree prediction for similar listings."""
    listings = _load_zoned_listings(spark, data_dir)
    return investment.predict_listing_revenue(listings, zone_features(spark, data_dir))


def _load_market_data(spark: SparkSession, data_dir: str) -> zone_study.MarketData:
    tables = Tables(spark, data_dir)
    return zone_study.MarketData(
        tables["businesses"], tables["checkins"], tables["listings"]
    )


def _checkpoint_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(zone_features(spark, data_dir))


def _load_zoned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return ZoneMap.of(tables["zone_sites"]).assign(
        estimate_listing_revenue(tables["listings"])
    )


def _report_dir(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark)}/report"
