"""Reproducible training of Spark ML gradient-boosted regression trees."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

# 50 trees with a maximum depth of 5, a learning rate of 0.1 and squared error loss.
TREE_SETTINGS = {
    "maxIter": 50,
    "maxDepth": 5,
    "stepSize": 0.1,
    "lossType": "squared",
    "seed": 42,
}

# Use more bins than a study has zones, so that a split can separate any two zones.
_MAX_BINS = 128
_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class BoostedModel:
    """A fitted gradient-boosted tree model and its feature column names."""

    trees: GBTRegressionModel
    features: tuple[str, ...]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as column ``output_col``."""
        predictions = self.trees.transform(
            df.withColumn("features", _feature_vector(self.features))
        )
        return predictions.drop("features").withColumnRenamed("prediction", output_col)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the error reduction, sorted descending, then by name."""
        scores = zip(
            self.features, self.trees.featureImportances.toArray().tolist(), strict=True
        )
        return dict(sorted(scores, key=lambda item: (-item[1], item[0])))


def fit_boosted_trees(
    df: DataFrame, features: Sequence[str], label: str, weight: str | None = None
) -> BoostedModel | None:
    """Fit gradient-boosted trees, or return None if ``df`` is empty. The input must have no nulls.

    Each tree level runs a Spark job, so the data is repartitioned into as few tasks as the row
    count allows. Partitioning and sort order depend only on row values, so the same input always
    produces the same trees.
    """
    row_count = df.count()
    if row_count == 0:
        return None
    examples = df.select(
        *[_to_single_precision(name).alias(name) for name in features],
        _to_single_precision(label).alias("label"),
        (col(weight) if weight else lit(1)).cast("double").alias("weight"),
    )
    training_data = (
        examples.repartition(math.ceil(row_count / _ROWS_PER_TASK), *features, "label")
        .sortWithinPartitions(*examples.columns)
        .select(_feature_vector(features).alias("features"), "label", "weight")
    )
    regressor = GBTRegressor(weightCol="weight", maxBins=_MAX_BINS, **TREE_SETTINGS)
    return BoostedModel(regressor.fit(training_data), tuple(features))


def _to_single_precision(name: str) -> Column:
    """Round to single precision so that floating-point noise in means cannot decide tied splits."""
    return col(name).cast("float").cast("double")


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(array([_to_single_precision(name) for name in features]))
