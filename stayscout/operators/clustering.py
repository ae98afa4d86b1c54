"""Fit k-means zones for multiple areas and zone counts in shared passes over the points.

Spark ML's ``KMeans`` fits one model at a time, and its centres change with the file layout even
under a fixed seed. Here a fit has three steps, none of which depends on row order:

1. Spark counts the points per grid cell, using the finest grid within the per-area cell limit.
2. Each model initializes its centres from these weighted cells using k-means++.
3. Lloyd's iterations over *all* points update the centres until convergence. Each pass is shared
   by all unconverged models, and tasks emit only one partial aggregate per zone.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stayscout.functions.centres import (
    TOTAL_COLUMNS,
    compute_mean_offsets,
    init_centres,
    compute_zone_totals,
)
from stayscout.operators.zones import ZoneMap
from stayscout.scratch import cached, checkpoint
from stayscout.sources.tables import create_small_df

ZONE_COUNT = 35
ELBOW_ZONE_COUNTS = range(10, 110, 5)
SEED = 42

# A model has converged when updating its centres would reduce the cost by at most this fraction.
SETTLED_GAIN = 0.005
_NEGLIGIBLE_COST = 1e-10
_MAX_PASSES = 200

# Maximum number of centres to broadcast at once. Above this, areas are fitted in batches.
MAX_CENTRES_PER_WAVE = 500_000

# Candidate cell sizes in degrees: 0 (no snapping), then from about 20 cm up to 8 degrees.
# At the largest size, the whole globe has fewer than _MIN_CELLS cells.
_CELL_EDGES = (0.0, *(2.0**exponent for exponent in range(-19, 4, 2)))
_MIN_CELLS = 4096
_CELLS_PER_ZONE = 64

_ZONES_SCHEMA = (
    "area string, k int, zone_id int, center_lat double, center_lon double, "
    "point_count bigint, cost double"
)


@dataclass(frozen=True)
class _Model:
    """K-means state for one area and zone count; ``totals`` are computed for the current centres."""

    area: str
    k: int
    centres: np.ndarray
    totals: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return self.totals[:, TOTAL_COLUMNS.index("point_count")]

    @property
    def costs(self) -> np.ndarray:
        return self.totals[:, TOTAL_COLUMNS.index("cost")]

    @property
    def squared_moves(self) -> np.ndarray:
        return np.square(compute_mean_offsets(self.totals)).sum(axis=1)

    @property
    def has_settled(self) -> bool:
        cost_reduction = (self.counts * self.squared_moves).sum()
        return cost_reduction <= SETTLED_GAIN * self.costs.sum() + _NEGLIGIBLE_COST

    def moved(self) -> "_Model":
        return replace(
            self, centres=self.centres + compute_mean_offsets(self.totals), totals=None
        )


def fit_zones(
    points: DataFrame, zone_counts: Sequence[int] = (ZONE_COUNT,), seed: int = SEED
) -> DataFrame:
    """Cluster all points once per zone count ``k`` and return each zone's centre, size and cost.

    With fewer than ``k`` distinct locations, each location gets its own zone.
    """
    return fit_area_zones(points.withColumn("area", lit("")), zone_counts, seed).drop(
        "area"
    )


def fit_area_zones(
    points: DataFrame,
    zone_counts: Sequence[int] = (ZONE_COUNT,),
    seed: int = SEED,
    areas: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`fit_zones`, per value of the string column ``area``, limited to ``areas`` if given.

    Each area's zones depend only on its own points.
    """
    zone_counts = sorted(set(zone_counts))
    if not zone_counts or zone_counts[0] < 1:
        raise ValueError("Give at least one zone count, and only positive ones")
    # Sort so that each Arrow batch holds a few areas instead of a few points from every area.
    sorted_points = points.select("area", "latitude", "longitude").sortWithinPartitions(
        "area"
    )
    with cached(sorted_points) as points:
        grids = _choose_grid_sizes(
            points, max(_MIN_CELLS, _CELLS_PER_ZONE * zone_counts[-1])
        )
        grids = checkpoint(
            grids if areas is None else grids.join(areas, "area", "semi")
        )
        batch_count = max(
            1, math.ceil(grids.count() * sum(zone_counts) / MAX_CENTRES_PER_WAVE)
        )
        if batch_count == 1:
            return _fit_area_batch(points, grids, zone_counts, seed)
        batch_id = pmod(xxhash64("area"), lit(batch_count))
        batches = (grids.filter(batch_id == index) for index in range(batch_count))
        batch_results = [
            checkpoint(_fit_area_batch(points, batch, zone_counts, seed))
            for batch in batches
        ]
        return reduce(DataFrame.unionByName, batch_results)


def refine_sites(
    points: DataFrame, zones: ZoneMap, tolerance: float = 1e-4, max_iterations: int = 20
) -> DataFrame:
    """Refine the given centres with Lloyd's algorithm, preserving their ids.

    Stops when no centre moves more than ``tolerance`` degrees, or after ``max_iterations``.
    """
    spark = points.sparkSession
    schema = "zone_id bigint, center_lat double, center_lon double, point_count bigint, rounds int"
    if not zones.sites:
        return create_small_df(spark, [], schema)
    initial_centres = np.array(
        [(site.center_lat, site.center_lon) for site in zones.sites]
    )
    with cached(
        points.select(lit("").alias("area"), "latitude", "longitude")
    ) as points:
        [model] = _compute_cluster_stats(
            points, [_Model("", len(initial_centres), initial_centres)]
        )
        iterations, max_shift = 0, math.inf
        while iterations < max_iterations and max_shift > tolerance:
            iterations, max_shift = iterations + 1, math.sqrt(model.squared_moves.max())
            [model] = _compute_cluster_stats(points, [model.moved()])
    refined_sites = zip(zones.sites, model.centres.tolist(), model.counts, strict=True)
    rows = [
        (site.zone_id, *centre, int(count), iterations)
        for site, centre, count in refined_sites
    ]
    return create_small_df(spark, rows, schema)


def centroid_array_aggs() -> list[Column]:
    """Return aggregates that collect a model's centres into two arrays ordered by ``zone_id``."""
    centres = sort_array(collect_list(struct("zone_id", "center_lat", "center_lon")))
    return [
        centres["center_lat"].alias("center_lats"),
        centres["center_lon"].alias("center_lons"),
    ]


def compute_cost_curve(fitted_zones: DataFrame) -> DataFrame:
    """Aggregate :func:`fit_zones` output to one row per ``k``, with its total cost and centres."""
    return fitted_zones.groupBy("k").agg(
        F.sum("cost").alias("cost"),
        F.sum("point_count").alias("point_count"),
        *centroid_array_aggs(),
    )


def select_zones_at_elbow(fitted_zones: DataFrame) -> DataFrame:
    """Return the zones for the ``k`` farthest below the line joining the cost curve's endpoints.

    Past this elbow, an extra zone reduces the cost by less than the sweep's average. Ties go to
    the smallest ``k``, so a curve without an elbow yields the first one.
    """
    curve = sorted(fitted_zones.groupBy("k").agg(F.sum("cost")).collect())
    if len(curve) < 2:
        return fitted_zones
    (first_k, first_cost), (last_k, last_cost) = curve[0], curve[-1]
    reduction_per_zone = (first_cost - last_cost) / (last_k - first_k)
    _, elbow_k = min((cost + reduction_per_zone * k, k) for k, cost in curve)
    return fitted_zones.filter(col("k") == elbow_k)


def _clamp_coordinate(coordinate: str) -> Column:
    return least(greatest(coordinate, lit(-180.0)), lit(180.0))


def _snap_to_grid(coordinate: str) -> Column:
    """Snap a coordinate to the cell size in ``edge``. Out-of-range values go to the outermost cells."""
    cell_size = col("edge")
    snapped = rint(_clamp_coordinate(coordinate) / cell_size) * cell_size
    return when(cell_size == 0, col(coordinate)).otherwise(snapped).alias(coordinate)


def _choose_grid_sizes(points: DataFrame, max_cells: int) -> DataFrame:
    """Choose each area's smallest cell size (``edge``) with about ``max_cells`` or fewer occupied."""
    coordinates = [_clamp_coordinate("latitude"), _clamp_coordinate("longitude")]

    def size_if_within_limit(cell_size: float) -> Column:
        cell_hash = xxhash64(
            *[rint(value / cell_size) if cell_size else value for value in coordinates]
        )
        cell_count = approx_count_distinct(cell_hash, rsd=0.1)
        # Halving the size gives about four times the cells, so it needs no separate count.
        return when(cell_count <= max_cells / 4, cell_size / 2).when(
            cell_count <= max_cells, cell_size
        )

    return points.groupBy("area").agg(
        least(*map(size_if_within_limit, _CELL_EDGES)).alias("edge")
    )


def _fit_area_batch(
    points: DataFrame, grids: DataFrame, zone_counts: list[int], seed: int
) -> DataFrame:
    """Fit the areas in ``grids``. The caller must bound the number of areas."""
    active, converged = _init_models(points, grids, zone_counts, seed), []
    area_count = len(active) // len(zone_counts)
    for _ in range(_MAX_PASSES):
        if not active:
            break
        areas = {model.area for model in active}
        evaluated = _compute_cluster_stats(
            points if len(areas) == area_count else _within(points, areas), active
        )
        converged += [model for model in evaluated if model.has_settled]
        active = [model.moved() for model in evaluated if not model.has_settled]
    if active:
        raise RuntimeError(f"The zones have not settled after {_MAX_PASSES} passes")
    rows = [
        (
            model.area,
            model.k,
            zone_id,
            *centre,
            int(model.counts[zone_id]),
            float(model.costs[zone_id]),
        )
        for model in converged
        for zone_id, centre in enumerate(model.centres.tolist())
    ]
    return create_small_df(points.sparkSession, rows, _ZONES_SCHEMA)


def _within(points: DataFrame, areas: set[str]) -> DataFrame:
    """Filter points to the given subset of a batch's areas."""
    selected_areas = create_small_df(
        points.sparkSession, [(area,) for area in areas], "area string"
    )
    return points.join(broadcast(selected_areas), "area", "semi")


def _init_models(
    points: DataFrame, grids: DataFrame, zone_counts: list[int], seed: int
) -> list[_Model]:
    """Initialize centres for every area and zone count, each from a bounded number of cells."""

    def init_group_centres(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("latitude", "ascending"), ("longitude", "ascending")])
        centres = init_centres(
            _to_coordinate_array(cells),
            cells["count"].to_numpy(),
            cells["k"][0].as_py(),
            seed,
        )
        return (
            cells.select(["area", "k"])
            .slice(0, 1)
            .append_column("centres", [[centres.ravel()]])
        )

    # The cells are few but slow to cluster, so set the partition count explicitly, not by data size.
    partition_count = points.sparkSession.sparkContext.defaultParallelism
    initial_centres = (
        points.join(broadcast(grids), "area")
        .groupBy("area", _snap_to_grid("latitude"), _snap_to_grid("longitude"))
        .count()
        .withColumn("k", explode(lit(zone_counts)))
        .repartition(partition_count, "area", "k")
        .groupBy("area", "k")
        .applyInArrow(init_group_centres, "area string, k int, centres array<double>")
    )
    return [
        _Model(area, k, np.reshape(flat_centres, (-1, 2)))
        for area, k, flat_centres in initial_centres.collect()
    ]


def _compute_cluster_stats(points: DataFrame, models: list[_Model]) -> list[_Model]:
    """Assign points to their nearest centres in one pass and return the models with zone totals."""
    centres_by_area: dict[str, dict[int, np.ndarray]] = {}
    for model_index, model in enumerate(models):
        centres_by_area.setdefault(model.area, {})[model_index] = model.centres
    # These offsets give every zone a unique index across all models.
    zone_offsets = np.cumsum([0, *(len(model.centres) for model in models)])
    broadcast_centres = points.sparkSession.sparkContext.broadcast(centres_by_area)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for area, coordinates in _group_coordinates_by_area(batch):
                for model_index, centres in broadcast_centres.value.get(
                    area, {}
                ).items():
                    sums[model_index] = sums.get(model_index, 0) + compute_zone_totals(
                        coordinates, centres
                    )
        if sums:
            zone_indices = [
                np.arange(zone_offsets[model_index], zone_offsets[model_index + 1])
                for model_index in sums
            ]
            columns = [
                np.concatenate(zone_indices),
                *np.concatenate(list(sums.values())).T,
            ]
            yield pa.record_batch(columns, names=["zone", *TOTAL_COLUMNS])

    schema = ", ".join(["zone long", *(f"{name} double" for name in TOTAL_COLUMNS)])
    try:
        partial_totals = points.mapInArrow(aggregate_partition, schema)
        zone_indices, *sum_columns = (
            partial_totals.groupBy("zone").sum(*TOTAL_COLUMNS).toArrow().columns
        )
    finally:
        broadcast_centres.destroy()
    totals = np.zeros((zone_offsets[-1], len(TOTAL_COLUMNS)))
    totals[zone_indices.to_numpy()] = np.column_stack(sum_columns)
    models_with_totals = zip(models, np.split(totals, zone_offsets[1:-1]), strict=True)
    return [
        replace(model, totals=model_totals)
        for model, model_totals in models_with_totals
    ]


def _to_coordinate_array(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [points["latitude"].to_numpy(), points["longitude"].to_numpy()]
    )


def _group_coordinates_by_area(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, np.ndarray]]:
    areas = batch["area"].dictionary_encode()
    codes = areas.indices.to_numpy()
    sorted_coordinates = _to_coordinate_array(batch)[np.argsort(codes, kind="stable")]
    return zip(
        areas.dictionary.to_pylist(),
        np.split(sorted_coordinates, np.bincount(codes).cumsum()[:-1]),
    )
