"""NumPy helpers for k-means on batches of ``(latitude, longitude)`` points."""

import numpy as np

# Per-zone aggregates. Offsets from the centre are split into coarse and fine parts, each a multiple
# of a power of two. These sum exactly as doubles, so centre updates don't depend on point order.
TOTAL_COLUMNS = (
    "point_count",
    "cost",
    "lat_coarse",
    "lon_coarse",
    "lat_fine",
    "lon_fine",
)
_COARSE_UNIT = 2.0**-20
_FINE_UNIT = 2.0**-44

_CANDIDATES_PER_CENTRE = 6
_MAX_REFINEMENT_STEPS = 30


def compute_zone_totals(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Aggregate points by nearest centre into one row of :data:`TOTAL_COLUMNS` per centre."""
    assignments, distances = _find_nearest_centres(points, centres)
    offsets = points - centres[assignments]
    coarse = np.rint(offsets / _COARSE_UNIT) * _COARSE_UNIT
    fine = np.rint((offsets - coarse) / _FINE_UNIT) * _FINE_UNIT
    bin_weights = (None, distances, *coarse.T, *fine.T)
    return np.column_stack(
        [np.bincount(assignments, values, len(centres)) for values in bin_weights]
    )


def compute_mean_offsets(totals: np.ndarray) -> np.ndarray:
    """Return the offset from each centre to the mean of its points, or zero for empty clusters."""
    return (totals[:, 2:4] + totals[:, 4:6]) / np.maximum(totals[:, :1], 1)


def init_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Initialize up to ``k`` centres from weighted cells, sorted south to north.

    Centres are seeded with greedy k-means++ (Arthur and Vassilvitskii, 2007) and refined with
    Lloyd's algorithm on the cells, so few iterations over the full dataset are needed.
    """
    rng = np.random.default_rng(seed)
    centre_indices = [rng.choice(len(cells), p=weights / weights.sum())]
    distances = _squared_distances(cells, cells[centre_indices[0]])
    while len(centre_indices) < k and (costs := weights * distances).any():
        candidates = rng.choice(
            len(cells), _CANDIDATES_PER_CENTRE, p=costs / costs.sum()
        )
        candidate_distances = np.minimum(
            distances, [_squared_distances(cells, cells[i]) for i in candidates]
        )
        best_index = (candidate_distances * weights).sum(axis=1).argmin()
        centre_indices.append(candidates[best_index])
        distances = candidate_distances[best_index]
    centres, prev_assignments = cells[centre_indices], None
    for _ in range(_MAX_REFINEMENT_STEPS):
        assignments, _ = _find_nearest_centres(cells, centres)
        if np.array_equal(assignments, prev_assignments):
            break
        cluster_weights = np.bincount(assignments, weights, len(centres))[:, None]
        weighted_sums = np.column_stack(
            [np.bincount(assignments, weights * x, len(centres)) for x in cells.T]
        )
        centres, prev_assignments = (
            np.where(
                cluster_weights > 0,
                weighted_sums / np.maximum(cluster_weights, 1),
                centres,
            ),
            assignments,
        )
    return np.unique(centres, axis=0)


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre index and squared distance. Ties use the lowest index."""
    points = np.asfortranarray(points)
    assignments = np.zeros(len(points), np.intp)
    min_distances = np.full(len(points), np.inf)
    for centre_index, centre in enumerate(centres):
        distances = _squared_distances(points, centre)
        np.putmask(assignments, distances < min_distances, centre_index)
        np.minimum(min_distances, distances, out=min_distances)
    return assignments, min_distances


def _squared_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.square(points[:, 0] - centre[0]) + np.square(points[:, 1] - centre[1])
