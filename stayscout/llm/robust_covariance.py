"""Minimum covariance determinant (MCD) estimation for many groups at once.

Follows Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant
Estimator" (1999). Multiple random starts are tried on a small sample of each group, and the best is
refined on all rows with concentration steps (C-steps). Each C-step refits to the rows with the
smallest distances under the previous estimate.

A C-step is a single aggregation. Moments are summed per narrow distance bin (``ring``), so a task
sees at most a few thousand sums per group, regardless of group size. The bin at the support
boundary is weighted proportionally.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, log1p, pmod

from stayscout.llm.workspace import Workspace, union
from stayscout.operators.joins import join_lookup

_ESTIMATE_SCHEMA = "group string, center array<double>, whitening array<double>, log_det double, gain double"
_INIT_SAMPLE_ROWS = 1000
_RANDOM_STARTS = 20
_INIT_STEPS = 3
_FINAL_INIT_STEPS = 20
_BINS_PER_LOG_UNIT = 64
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class RobustCovarianceEstimator:
    """Fits the ``support`` fraction of each group's rows with the smallest covariance determinant.

    ``floors`` holds the minimum standard deviation of each feature. Their squares are added to the
    covariance diagonal, which keeps it invertible when most rows have the same value.
    """

    floors: Sequence[float]
    support: float

    def fit(self, df: DataFrame, min_rows: int, work: Workspace) -> DataFrame:
        """Fit an estimate to the ``features`` of each ``group`` with at least ``min_rows`` rows.

        ``lot`` is a row hash used to draw the initialization sample. A group has converged once a
        step lowers its determinant by less than 0.1%.
        """
        group_sizes = df.groupBy("group").count().filter(col("count") >= min_rows)
        samples = join_lookup(df, group_sizes, "group").filter(
            pmod("lot", "count") < _INIT_SAMPLE_ROWS
        )

        def initialize(sample: pd.DataFrame) -> pd.DataFrame:
            return self._best_start(sample)

        def run_c_step(bins: pd.DataFrame) -> pd.DataFrame:
            return self._refit_to_inner_rings(bins)

        active = work.save(
            samples.groupBy("group").applyInPandas(initialize, _ESTIMATE_SCHEMA)
        )
        converged = []
        while True:
            bins = self._ring_moments(join_lookup(df, active, "group"))
            updated = work.save(
                bins.groupBy("group").applyInPandas(run_c_step, _ESTIMATE_SCHEMA)
            )
            converged.append(updated.filter(col("gain") < _CONVERGENCE_TOLERANCE))
            active = updated.filter(col("gain") >= _CONVERGENCE_TOLERANCE)
            if active.isEmpty():
                return union(converged).select("group", "center", "whitening")

    def squared_distance(
        self, features: Column, center: Column, whitening: Column
    ) -> Column:
        """Return the squared Mahalanobis distance of a vector under the given estimate."""
        n_dims = len(self.floors)
        centered = [features[i] - center[i] for i in range(n_dims)]
        whitened = (
            sum(whitening[i * n_dims + j] * centered[j] for j in range(i + 1))
            for i in range(n_dims)
        )
        return sum(component * component for component in whitened)

    def _ring_moments(self, df: DataFrame) -> DataFrame:
        features = col("features")
        indexes = range(len(self.floors))
        distance = self.squared_distance(features, col("center"), col("whitening"))
        distance_bin = floor(log1p(distance) * _BINS_PER_LOG_UNIT).alias("ring")
        pairs = combinations_with_replacement(indexes, 2)
        return df.groupBy("group", "log_det", distance_bin).agg(
            count("*").alias("rows"),
            array(*(F.sum(features[i]) for i in indexes)).alias("sums"),
            array(*(F.sum(features[i] * features[j]) for i, j in pairs)).alias(
                "products"
            ),
        )

    def _refit_to_inner_rings(self, bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("ring")
        counts = bins["rows"].to_numpy()
        n_support = math.ceil(self.support * counts.sum())
        weights = (
            np.clip((n_support - (np.cumsum(counts) - counts)) / counts, 0, 1)
            / n_support
        )
        center = weights @ np.stack(bins["sums"].tolist())
        products = np.zeros((len(center), len(center)))
        upper = np.triu_indices(len(center))
        products[upper] = products.T[upper] = weights @ np.stack(
            bins["products"].tolist()
        )
        scatter = self._scatter(
            products - np.outer(center, center), self._consistency()
        )
        return _build_estimate_row(
            bins["group"].iloc[0], center, scatter, bins["log_det"].iloc[0]
        )

    def _best_start(self, sample: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(sample.sort_values("lot")["features"].tolist())
        n_support = math.ceil(self.support * len(points))
        correction = self._consistency()

        def run_c_steps(
            subset: np.ndarray, steps: int
        ) -> tuple[np.ndarray, np.ndarray]:
            scatter = self._scatter(np.cov(subset.T, bias=True), correction)
            for _ in range(steps):
                centered = points - subset.mean(axis=0)
                distances = (centered @ np.linalg.inv(scatter) * centered).sum(axis=1)
                subset = points[np.argsort(distances, kind="stable")[:n_support]]
                scatter = self._scatter(np.cov(subset.T, bias=True), correction)
            return subset, scatter

        rng = np.random.default_rng(0)
        initial_subsets = (
            rng.choice(points, len(self.floors) + 1) for _ in range(_RANDOM_STARTS)
        )
        trials = (run_c_steps(subset, _INIT_STEPS) for subset in initial_subsets)
        best_subset, _ = min(trials, key=lambda trial: np.linalg.det(trial[1]))
        best_subset, scatter = run_c_steps(best_subset, _FINAL_INIT_STEPS)
        return _build_estimate_row(
            sample["group"].iloc[0], best_subset.mean(axis=0), scatter, None
        )

    def _scatter(self, covariance: np.ndarray, correction: float) -> np.ndarray:
        return correction * covariance + np.diag(np.square(self.floors))

    def _consistency(self) -> float:
        """Return the consistency correction for a normal distribution trimmed to ``support``."""
        cutoff = chi_square_quantile(self.support, len(self.floors))
        return self.support / _chi_square_cdf(cutoff, len(self.floors) + 2)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 3 * dof
    while high - low > 1e-7:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_x = dof / 2, x / 2
    total = term = math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
    while term > total * 1e-16:
        shape += 1
        term *= half_x / shape
        total += term
    return total


def _build_estimate_row(
    group: str, center: np.ndarray, scatter: np.ndarray, previous_log_det: float | None
) -> pd.DataFrame:
    """Build an estimate row. Initial estimates only cover a sample, so ``log_det`` is infinite."""
    whitening = np.linalg.inv(np.linalg.cholesky(scatter)).ravel()
    if previous_log_det is None:
        return pd.DataFrame([(group, center, whitening, math.inf, math.inf)])
    log_det = np.linalg.slogdet(scatter).logabsdet
    return pd.DataFrame(
        [(group, center, whitening, log_det, previous_log_det - log_det)]
    )
