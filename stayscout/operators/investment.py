"""Revenue models trained on zone features, and the investment scores derived from them.

A model predicts a zone's lodging revenue from its demand features. Predicted minus actual revenue
is the zone's investment potential. Functions that take ``features`` read that small table several
times, so checkpoint it first.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from stayscout.functions import labels
from stayscout.operators import ridge
from stayscout.operators.boosting import BoostedModel, fit_boosted_trees
from stayscout.operators.joins import join_lookup
from stayscout.scratch import checkpoint
from stayscout.session import map_concurrently
from stayscout.sources.tables import create_small_df

DEMAND_FEATURES = (
    "total_businesses",
    "avg_biz_stars",
    "total_biz_reviews",
    "total_checkins",
)
REVENUE_COLUMN = "avg_actual_revenue"
PREDICTION_COLUMN = "predicted_revenue_potential"
SCORE_COLUMN = "investment_potential_score"

REPORT_SCHEMA = (
    "zone_id bigint, center_lat double, center_lon double, market_status string, "
    "investment_potential_score double, predicted_revenue_potential double, "
    "avg_actual_revenue double, avg_nightly_price double, listing_count bigint, "
    "total_businesses bigint, total_checkins bigint, avg_biz_rating double"
)
_MONEY_COLUMNS = (SCORE_COLUMN, PREDICTION_COLUMN, REVENUE_COLUMN, "avg_nightly_price")
_REPORT_DECIMALS = {**dict.fromkeys(_MONEY_COLUMNS, 2), "avg_biz_rating": 1}

# The revenue ratio is not meaningful when predicted revenue is below one cent.
_MIN_PREDICTION = 0.01
_COMPARED_MODELS = ("mean", "ridge", "boosted")


def fit_linear(features: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Fit a ridge regression of revenue on demand, over all zones or per group."""
    return ridge.fit_ridge(features, DEMAND_FEATURES, REVENUE_COLUMN, group_cols)


def predict_linear(
    features: DataFrame, models: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each zone's predicted revenue using its model from :func:`fit_linear`."""
    if group_cols:
        features_with_model = features.join(models, list(group_cols))
    else:
        features_with_model = features.withColumn("model", models.scalar())
    prediction = ridge.predict(col("model"), DEMAND_FEATURES)
    return features_with_model.withColumn(PREDICTION_COLUMN, prediction).drop("model")


def fit_trees(features: DataFrame) -> BoostedModel | None:
    """Fit a boosted-tree model of revenue on demand, or return ``None`` if there are no zones."""
    return fit_boosted_trees(features, DEMAND_FEATURES, REVENUE_COLUMN)


def predict_trees(
    df: DataFrame, model: BoostedModel | None, output_col: str = PREDICTION_COLUMN
) -> DataFrame:
    """Add the boosted-tree prediction as ``output_col``, which is null if there is no model."""
    if model is None:
        return df.withColumn(output_col, lit(None).cast("double"))
    return model.predict(df, output_col)


def rank_feature_importances(
    spark: SparkSession, model: BoostedModel | None
) -> DataFrame:
    """Rank features by their share of the error reduction."""
    importances = model.importances() if model else {}
    rows = [(*item, rank) for rank, item in enumerate(importances.items(), start=1)]
    return create_small_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def score_zones(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Score and label each zone, returning the investment report columns at full precision."""
    score = col(PREDICTION_COLUMN) - col(REVENUE_COLUMN)
    return predictions.select(
        *group_cols,
        "zone_id",
        "center_lat",
        "center_lon",
        labels.market_status(score).alias("market_status"),
        score.alias(SCORE_COLUMN),
        PREDICTION_COLUMN,
        REVENUE_COLUMN,
        "avg_nightly_price",
        "listing_count",
        "total_businesses",
        "total_checkins",
        col("avg_biz_stars").alias("avg_biz_rating"),
    )


def round_report_values(scored_zones: DataFrame) -> DataFrame:
    """Round monetary columns to two decimals and ratings to one. Labels are not recomputed."""
    return scored_zones.withColumns(
        {name: F.round(name, decimals) for name, decimals in _REPORT_DECIMALS.items()}
    )


def compute_listing_outlook(
    zoned_listings: DataFrame, scored_zones: DataFrame
) -> DataFrame:
    """Compute the ratio of each listing's revenue to its zone's predicted revenue."""
    # Safe to broadcast: there is at most one row per zone, and a ZoneMap's size is validated.
    zone_lookup = broadcast(
        scored_zones.select("zone_id", "market_status", PREDICTION_COLUMN)
    )
    valid_prediction = when(
        col(PREDICTION_COLUMN) >= _MIN_PREDICTION, col(PREDICTION_COLUMN)
    )
    return zoned_listings.join(zone_lookup, "zone_id", "left").select(
        "id",
        "zone_id",
        "market_status",
        "est_monthly_revenue",
        PREDICTION_COLUMN,
        (col("est_monthly_revenue") / valid_prediction).alias("revenue_ratio"),
    )


def rank_opportunities(scored_zones: DataFrame, sentiment_gaps: DataFrame) -> DataFrame:
    """Rank zones by their number of positive investment signals, then by score."""
    zones = scored_zones.join(sentiment_gaps, "zone_id", "left")
    revenue_gap_signal = (col("market_status") == labels.HIDDEN_GEM).cast("int")
    poor_lodging_signal = (col("tourism_status") == labels.POOR_STAY).cast("int")
    signal_count = revenue_gap_signal + poor_lodging_signal
    rank_window = Window.orderBy(
        signal_count.desc(), F.round(SCORE_COLUMN, 2).desc(), "zone_id"
    )
    return zones.fillna({"tourism_status": labels.MIXED}).select(
        "zone_id",
        row_number().over(rank_window).alias("opportunity_rank"),
        signal_count.alias("signal_count"),
        "market_status",
        SCORE_COLUMN,
        "tourism_status",
        "sentiment_gap",
    )


def predict_out_of_fold(features: DataFrame, fold_count: int = 5) -> DataFrame:
    """Return out-of-fold revenue predictions from the mean baseline, ridge and boosted trees.

    Zones are assigned to folds round-robin in id order. A single zone yields no rows.
    """
    row_index = row_number().over(Window.orderBy("zone_id")) - 1
    zones = checkpoint(features.withColumn("fold", row_index % fold_count))
    other_folds = array_remove(lit(list(range(fold_count))), col("fold"))
    training_data = zones.withColumn("fold", explode(other_folds))
    mean_baselines = training_data.groupBy("fold").agg(
        avg(REVENUE_COLUMN).alias("mean_prediction")
    )

    def predict_fold(fold: int) -> DataFrame:
        in_fold = col("fold") == fold
        model = fit_trees(zones.filter(~in_fold))
        return predict_trees(zones.filter(in_fold), model, "boosted_prediction")

    used_folds = range(max(1, min(fold_count, zones.count())))
    boosted_predictions = reduce(
        DataFrame.union, map_concurrently(zones.sparkSession, predict_fold, used_folds)
    )
    return (
        predict_linear(
            boosted_predictions, fit_linear(training_data, ["fold"]), ["fold"]
        )
        .join(mean_baselines, "fold")
        .withColumnRenamed(PREDICTION_COLUMN, "ridge_prediction")
        .select(
            "zone_id",
            "fold",
            REVENUE_COLUMN,
            *[f"{name}_prediction" for name in _COMPARED_MODELS],
        )
    )


def compute_model_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the RMSE of each model in the output of :func:`predict_out_of_fold`."""
    return predictions.select(
        [
            sqrt(avg(F.pow(col(f"{name}_prediction") - col(REVENUE_COLUMN), 2))).alias(
                name
            )
            for name in _COMPARED_MODELS
        ]
    )


def predict_listing_revenue(
    zoned_listings: DataFrame, features: DataFrame
) -> DataFrame:
    """Predict listing revenue from room type, minimum stay and zone demand using boosted trees.

    Listings that share these attributes are aggregated into one training row, weighted by count.
    Under squared error the fit is the same, and its hundreds of passes never scan the listings.
    """
    segment_cols = ("zone_id", "room_type", "minimum_nights")
    listings = zoned_listings.filter(col("est_monthly_revenue").isNotNull()).select(
        "id", *segment_cols, "est_monthly_revenue"
    )
    segments = listings.groupBy(*segment_cols).agg(
        count("*").alias("listings"), avg("est_monthly_revenue").alias("revenue")
    )
    segments = checkpoint(
        segments.join(features.select("zone_id", *DEMAND_FEATURES), "zone_id")
    )
    # Target encoding orders categories by mean label, allowing optimal splits at any cardinality.
    room_encodings = segments.groupBy(col("room_type").alias("room")).agg(
        (F.sum(col("listings") * col("revenue")) / F.sum("listings")).alias(
            "room_level"
        )
    )
    training_data = checkpoint(
        segments.join(
            room_encodings, col("room_type").eqNullSafe(col("room"))
        ).withColumns(
            {
                "nights": coalesce("minimum_nights", lit(0)),
                "nights_unknown": col("minimum_nights").isNull().cast("int"),
            }
        )
    )
    feature_cols = ("room_level", "nights", "nights_unknown", *DEMAND_FEATURES)
    model = fit_boosted_trees(training_data, feature_cols, "revenue", weight="listings")
    # A struct join key is null-safe: it matches even when some of its fields are null.
    join_key = struct(*segment_cols).alias("kind")
    predictions = predict_trees(training_data, model, "predicted_revenue").select(
        join_key, "predicted_revenue"
    )
    return join_lookup(listings.select("*", join_key), predictions, "kind").drop("kind")
