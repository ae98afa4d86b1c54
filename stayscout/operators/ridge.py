"""Ridge regression for any number of groups in one aggregation.

The model matches Spark ML's ``LinearRegression`` with ``regParam`` as the L2 penalty. It needs
only means and covariances, so a thousand markets cost one shuffle instead of a thousand fits.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    avg,
    col,
    covar_pop,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

REG_PARAM = 0.1

# A column is treated as constant if its standard deviation is below this fraction of its mean,
# since such variation is only floating-point noise.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def fit_ridge(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    group_cols: Sequence[str] = (),
    reg_param: float = REG_PARAM,
) -> DataFrame:
    """Fit one ``model`` per non-empty group, as a struct of ``intercept`` and ``coefficients``.

    With population standard deviations ``s``, it minimises half the mean squared error plus
    ``reg_param / (2 s_label) * sum((coefficient * s_feature) ** 2)``. A constant feature gets
    coefficient 0, and so do all features if the label is constant.
    """
    num_features = len(feature_cols)
    columns = [*feature_cols, label_col]
    covariance = {}
    for col_a, col_b in combinations_with_replacement(columns, 2):
        covariance[col_a, col_b] = covariance[col_b, col_a] = covar_pop(col_a, col_b)
    matrix = [
        array([covariance[col_a, col_b] for col_b in columns]) for col_a in columns
    ]
    moments = df.groupBy(*group_cols).agg(
        array([avg(column) for column in columns]).alias("mean"),
        array(matrix).alias("covariance"),
    )
    mean = col("mean")
    solved = moments.filter(mean[num_features].isNotNull()).withColumn(
        "coefficients",
        _solve_linear_system(_normal_equations(num_features, reg_param), num_features),
    )
    intercept = mean[num_features] - _dot(
        col("coefficients"), F.slice(mean, 1, num_features)
    )
    return solved.select(
        *group_cols, struct(intercept.alias("intercept"), "coefficients").alias("model")
    )


def predict(model: Column, feature_cols: Sequence[str]) -> Column:
    """Return the prediction of a :func:`fit_ridge` model for the row's features."""
    return model["intercept"] + _dot(model["coefficients"], array(*feature_cols))


def explode_coefficients(models: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Explode each model into rows of ``term`` and ``coefficient``, with the intercept first."""
    terms = lit(["intercept", *feature_cols])
    coefficients = array_prepend("model.coefficients", col("model.intercept"))
    pairs = explode(map_from_arrays(terms, coefficients)).alias("term", "coefficient")
    return models.select("*", pairs).drop("model")


def _normal_equations(num_features: int, reg_param: float) -> Column:
    """Build the augmented matrix of the normal equations.

    Each row holds a feature's regularised covariances, then its covariance with the label.
    """
    covariance = col("covariance")

    def stddev(index: Column | int) -> Column:
        return sqrt(F.abs(covariance[index][index]))

    def has_variance(index: Column | int) -> Column:
        return stddev(index) > _CONSTANT_FEATURE_TOLERANCE * F.abs(col("mean")[index])

    def matrix_entry(value: Column, i: Column, j: Column) -> Column:
        return (
            when(
                ~(has_variance(i) & has_variance(j) & has_variance(num_features)),
                (i == j).cast("double"),
            )
            .when(i == j, value * (1 + reg_param / stddev(num_features)))
            .otherwise(value)
        )

    return transform(
        F.slice(covariance, 1, num_features),
        lambda row, i: transform(row, lambda value, j: matrix_entry(value, i, j)),
    )


def _solve_linear_system(augmented_matrix: Column, num_features: int) -> Column:
    """Solve the system by Gauss-Jordan elimination.

    The coefficient matrix is positive definite, so no row swaps are needed.
    """

    def eliminate(matrix: Column, pivot: Column) -> Column:
        pivot_row = transform(matrix[pivot], lambda value: value / matrix[pivot][pivot])
        return transform(
            matrix,
            lambda row, index: when(index == pivot, pivot_row).otherwise(
                zip_with(row, pivot_row, lambda x, y: x - row[pivot] * y)
            ),
        )

    reduced = aggregate(lit(list(range(num_features))), augmented_matrix, eliminate)
    return transform(reduced, lambda row: row[num_features])


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
