"""Save a linear regression study of given zones and use it to score new data without refitting.

A study is a single Parquet table with one row per zone: its centre, its score and status (if any),
and the model. Storing them together guarantees that they come from the same run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayscout.jobs.zone_study import MarketData
from stayscout.operators import investment
from stayscout.operators.investment import (
    PREDICTION_COLUMN,
    REVENUE_COLUMN,
    SCORE_COLUMN,
)
from stayscout.operators.zones import Site, ZoneMap
from stayscout.scratch import checkpoint


def save_study(data: MarketData, sites: DataFrame, study_dir: str) -> DataFrame:
    """Fit a revenue model on the zones in ``sites``, overwrite the study and return the zone scores."""
    features = data.features(ZoneMap.of(sites))
    model = checkpoint(investment.fit_linear(features))
    scored_zones = investment.score_zones(investment.predict_linear(features, model))
    scores = scored_zones.select("zone_id", SCORE_COLUMN, "market_status")
    study = sites.select(*Site._fields).join(scores, "zone_id", "left")
    study.withColumn("model", model.scalar()).write.parquet(study_dir, mode="overwrite")
    return scored_zones


def rescore(spark: SparkSession, study_dir: str, data: MarketData) -> DataFrame:
    """Score ``data`` with the saved centres and model, and compare each zone to its saved result.

    The saved study is not modified. The result is empty if the study has no model, which happens
    when none of its zones had both businesses and listings.
    """
    study = spark.read.parquet(study_dir)
    saved_zones = study.filter(col("model").isNotNull()).select(
        "zone_id",
        "model",
        col(SCORE_COLUMN).alias("previous_score"),
        col("market_status").alias("previous_status"),
    )
    previous_cols = ["previous_score", "previous_status"]
    features = data.features(ZoneMap.of(study.select(*Site._fields)))
    predictions = investment.predict_linear(
        features, saved_zones.distinct(), ["zone_id"]
    )
    is_unchanged = col("market_status").eqNullSafe(col("previous_status"))
    return investment.score_zones(predictions, previous_cols).select(
        "zone_id",
        REVENUE_COLUMN,
        PREDICTION_COLUMN,
        SCORE_COLUMN,
        "market_status",
        *previous_cols,
        (~is_unchanged).alias("status_changed"),
    )
