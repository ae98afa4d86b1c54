"""Tests for zone clustering, validated against brute-force distance calculations."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from stayscout.operators import clustering
from stayscout.operators.zones import Site, ZoneMap
from stayscout.plans import zones
from stayscout.sources.tables import create_small_df
from tests.support import assert_same_rows, to_records, read_table_rows, to_tuples


def load_coordinates(data_dir: str) -> np.ndarray:
    rows = read_table_rows(data_dir, "businesses") + read_table_rows(
        data_dir, "listings"
    )
    coordinates = [(row["latitude"], row["longitude"]) for row in rows]
    return np.array([point for point in coordinates if None not in point])


def create_points_df(spark, points: np.ndarray):
    return create_small_df(spark, points.tolist(), "latitude double, longitude double")


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def recompute_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    labels = squared_distances(points, centres).argmin(axis=1)
    clusters = (points[labels == zone] for zone in range(len(centres)))
    pairs = zip(clusters, centres, strict=True)
    return np.array(
        [cluster.mean(axis=0) if len(cluster) else centre for cluster, centre in pairs]
    )


def extract_centres(rows: list[dict]) -> np.ndarray:
    sorted_rows = sorted(rows, key=lambda row: row["zone_id"])
    return np.array([(row["center_lat"], row["center_lon"]) for row in sorted_rows])


def assert_good_centres(points: np.ndarray, centres: np.ndarray, k: int) -> float:
    """Assert that the centres are distinct, converged and low-cost, and return the k-means cost."""
    distances = squared_distances(points, centres)
    cost = distances.min(axis=1).sum()
    means = recompute_centres(points, centres)
    cost_at_means = ((points - means[distances.argmin(axis=1)]) ** 2).sum()
    assert (
        len(np.unique(centres, axis=0))
        == len(centres)
        == min(k, len(np.unique(points, axis=0)))
    )
    assert cost - cost_at_means <= 0.02 * cost + 1e-9
    assert cost <= 4 / k * ((points - points.mean(axis=0)) ** 2).sum() + 1e-12
    return cost


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_zone_sizes_and_costs_match_fitted_centres(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = to_records(zones.kmeans_zone_centers(spark, data_dir))
    points = load_coordinates(data_dir)
    centres = extract_centres(actual)
    assert_good_centres(points, centres, 35)
    distances = squared_distances(points, centres)
    costs = [distances[distances.argmin(axis=1) == zone, zone] for zone in range(35)]
    assert_same_rows(
        actual, [(z, *centres[z], len(costs[z]), costs[z].sum()) for z in range(35)]
    )


def test_centres_are_independent_of_row_order_and_partitioning_on_skewed_data(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal((40, -83), 0.1, (20_000, 2))
    points = np.vstack(
        [cluster, np.tile((40.1, -83.1), (10_000, 1)), [(0, 0), (999, -999)]]
    )
    shuffled_df = create_points_df(spark, rng.permutation(points)).repartition(5)
    first = to_records(
        clustering.fit_zones(create_points_df(spark, points).coalesce(1))
    )
    second = to_records(clustering.fit_zones(shuffled_df))
    assert np.array_equal(extract_centres(first), extract_centres(second))
    assert_good_centres(points, extract_centres(first), 35)


@pytest.mark.parametrize(
    "points",
    [
        pytest.param(np.tile((40.1, -83.7), (50, 1)), id="one place"),
        pytest.param(
            np.repeat([(1.1, 2.2), (3.3, 4.4), (0.0, 0.0)], 7, axis=0),
            id="three places",
        ),
        pytest.param(40 + 1e-10 * np.indices((20, 20)).reshape(2, -1).T, id="a speck"),
        pytest.param(
            np.column_stack([np.linspace(0, 9, 9000), np.zeros(9000)]), id="a line"
        ),
    ],
)
def test_fit_zones_handles_degenerate_inputs(spark, points):
    actual = to_records(clustering.fit_zones(create_points_df(spark, points)))
    assert_good_centres(points, extract_centres(actual), 35)


def test_area_zones_are_independent_of_batching(spark, monkeypatch):
    df = create_points_df(spark, np.random.default_rng(2).normal(0, 1, (600, 2)))
    areas_df = df.withColumn("area", pmod(xxhash64("latitude"), lit(4)).cast("string"))
    all_zones_df = clustering.fit_area_zones(areas_df, [5])
    single_area_zones_df = clustering.fit_area_zones(areas_df.filter("area = '1'"), [5])
    assert_same_rows(single_area_zones_df, all_zones_df.filter("area = '1'"))
    monkeypatch.setattr(clustering, "MAX_CENTRES_PER_WAVE", 10)
    assert_same_rows(clustering.fit_area_zones(areas_df, [5]), all_zones_df)


def test_elbow_curve_reports_cost_for_each_k(spark, sample_dir):
    points = load_coordinates(sample_dir)
    curve = to_records(zones.zone_count_elbow(spark, sample_dir))
    assert sorted(row["k"] for row in curve) == list(range(10, 110, 5))
    for row in curve:
        centres = np.column_stack([row["center_lats"], row["center_lons"]])
        assert row["cost"] == pytest.approx(
            assert_good_centres(points, centres, row["k"])
        )
        assert row["point_count"] == len(points)


def test_elbow_recovers_true_cluster_count(spark):
    true_centres = 10.0 * np.indices((2, 3)).reshape(2, -1).T
    points = np.random.default_rng(3).normal(np.repeat(true_centres, 100, axis=0), 0.2)
    fitted_df = clustering.fit_zones(create_points_df(spark, points), range(2, 20))
    selected_df = clustering.select_zones_at_elbow(fitted_df)
    assert to_tuples(selected_df.select("k", "point_count")) == [(6, 100)] * 6


def test_selected_zones_cover_all_points(spark, sample_dir):
    actual = to_records(zones.choose_zone_count(spark, sample_dir))
    points = load_coordinates(sample_dir)
    assert 10 < len(actual) == actual[0]["k"] < 105
    assert sum(row["point_count"] for row in actual) == len(points)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_refined_sites_match_lloyds_algorithm(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = load_coordinates(data_dir)
    sites = read_table_rows(data_dir, "zone_sites")
    centres, iterations, max_shift = extract_centres(sites), 0, np.inf
    while iterations < 20 and max_shift > 1e-4:
        prev_centres, centres = centres, recompute_centres(points, centres)
        iterations, max_shift = (
            iterations + 1,
            np.linalg.norm(centres - prev_centres, axis=1).max(),
        )
    counts = np.bincount(
        squared_distances(points, centres).argmin(axis=1), minlength=len(sites)
    )
    ids = sorted(site["zone_id"] for site in sites)
    expected = [
        (ids[z], *centres[z], int(counts[z]), iterations) for z in range(len(ids))
    ]
    assert_same_rows(
        zones.refine_zone_sites(spark, data_dir), expected, tolerance=1e-12
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_silhouette_scores_match_pairwise_calculation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = load_coordinates(data_dir)
    sites = read_table_rows(data_dir, "zone_sites")
    ids = np.sort([site["zone_id"] for site in sites])
    labels = ids[squared_distances(points, extract_centres(sites)).argmin(axis=1)]
    pairwise_distances = squared_distances(points, points)
    expected = []
    for zone in np.unique(labels).tolist():
        distances, size = pairwise_distances[labels == zone], int(
            (labels == zone).sum()
        )
        intra = distances[:, labels == zone].sum(axis=1) / max(size - 1, 1)
        other_means = [
            distances[:, labels == other].mean(axis=1) for other in set(labels) - {zone}
        ]
        inter = np.min(other_means, axis=0)
        score = ((inter - intra) / np.maximum(intra, inter)).mean() if size > 1 else 0.0
        expected.append((zone, size, score))
    assert_same_rows(zones.zone_silhouette(spark, data_dir), expected)


def test_large_zone_map_assigns_points_to_nearest_site(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(0, 1, (300, 2))
    centres = rng.normal(0, 1, (200, 2))
    zone_map = ZoneMap(
        tuple(Site(zone, *centre) for zone, centre in enumerate(centres.tolist()))
    )
    distances = squared_distances(points, centres)
    expected = zip(
        *points.T, distances.argmin(axis=1).tolist(), distances.min(axis=1), strict=True
    )
    assert_same_rows(zone_map.assign(create_points_df(spark, points)), list(expected))


@pytest.mark.parametrize(
    "query",
    [
        zones.kmeans_zone_centers,
        zones.zone_count_elbow,
        zones.choose_zone_count,
        zones.refine_zone_sites,
        zones.zone_silhouette,
    ],
)
def test_empty_input_returns_no_zones(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
