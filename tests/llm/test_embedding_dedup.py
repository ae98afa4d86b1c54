"""Test that similarity links have no false positives, no double counting, and high recall."""

import math

import numpy as np
from pyspark.sql.functions import lit

from stayscout.llm import embedding_dedup
from stayscout.llm.embedding_dedup import group_similar_vectors
from stayscout.llm.projection_forest import ForestConfig
from stayscout.sources.tables import create_small_df
from tests.llm.corpus import CONFLICTING_COLUMNS, find_connected_components
from tests.support import assert_same_rows, to_records

SCHEMA = "vec_id long, embedding array<float>, label int"


def group(spark, vectors: np.ndarray, **kwargs) -> tuple[list[dict], np.ndarray]:
    """Group vectors under one label and return the results with the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = create_small_df(
        spark, [(n, v, 0) for n, v in enumerate(vectors.tolist())], SCHEMA
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return to_records(group_similar_vectors(df, **kwargs).orderBy("vec_id")), adjacency


def test_handles_edge_case_vectors(spark):
    nan, inf = math.nan, math.inf
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    cases = [
        *(
            ((n, vector, 1), (0, n, True))
            for n, vector in enumerate(invalid_vectors, start=100)
        ),
        ((5, [1.0, 0.0], 1), (3, 3, False)),
        ((5, [1.0, 0.0], 1), (3, 3, False)),
        ((None, [1e-40, 0.0], 1), (3, 3, False)),
        ((4, [3e38, 9e37], 1), (4, 3, False)),
        ((3, [1.0, 0.7], 1), (1, 3, True)),
        ((6, [1.0, 0.0], 2), (0, 6, True)),
        ((7, [1.0, 0.0], None), (0, 7, True)),
        ((8, [1.0, 0.0], None), (0, 8, True)),
        ((9, [1.0, 0.0, 0.0], 1), (0, 9, True)),
        ((5, [-1.0, 0.0], 1), (0, 5, True)),
        ((None, [0.0, -1.0], 1), (0, None, True)),
    ]
    extra_cols = [
        lit(name).alias(name)
        for name in (*CONFLICTING_COLUMNS, "kept", "vector", "_digest")
    ]
    df = create_small_df(spark, [row for row, _ in cases], SCHEMA).select(
        "*", *extra_cols
    )
    result_df = group_similar_vectors(df).select(
        "vec_id", "n_links", "component_id", "kept", "node"
    )
    assert_same_rows(
        result_df, [(row[0], *expected, "node") for row, expected in cases]
    )


def test_deep_trees_have_high_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    bases = np.linalg.qr(rng.normal(size=(1500, 48, 2))).Q
    cosines = np.repeat([0.9301, 0.9299], [1000, 500])[:, None]
    neighbors = cosines * bases[:, :, 0] + np.sqrt(1 - cosines**2) * bases[:, :, 1]
    forest = ForestConfig(leaf_size=40, sample_size=1500)
    results, adjacency = group(
        spark, np.vstack([bases[:, :, 0], neighbors]), forest=forest
    )
    n_links = np.array([row["n_links"] for row in results])
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert adjacency.sum() == 2000 and n_links.sum() >= 0.99 * adjacency.sum()


def test_tree_count_adapts_to_maintain_recall_for_anisotropic_vectors(spark):
    rng = np.random.default_rng(3)
    bases = np.linalg.qr(rng.normal(size=(1500, 64, 2))).Q
    baseline_cosine = 0.7
    residual_cosine = (0.9301 - baseline_cosine) / (1 - baseline_cosine)
    neighbors = (
        residual_cosine * bases[:, :, 0]
        + math.sqrt(1 - residual_cosine**2) * bases[:, :, 1]
    )
    residuals = np.vstack([bases[:, :, 0], neighbors]) * math.sqrt(1 - baseline_cosine)
    vectors = np.column_stack(
        [np.full(len(residuals), math.sqrt(baseline_cosine)), residuals]
    )
    results, adjacency = group(
        spark, vectors, forest=ForestConfig(trees=2, leaf_size=64)
    )
    n_links = np.array([row["n_links"] for row in results])
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert adjacency.sum() == 3000 and n_links.sum() >= 0.98 * adjacency.sum()


def test_tiled_comparison_of_dense_cluster_counts_each_link_once(spark):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=24)
    noise_scales = np.repeat([0, 0.002, 0.25, 50], [20, 180, 60, 340])[:, None]
    vectors = centroid + noise_scales * rng.normal(size=(600, 24))
    results, adjacency = group(
        spark, vectors, forest=ForestConfig(leaf_size=64), tile_size=100
    )
    expected_components = find_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    assert [row["n_links"] for row in results] == adjacency.sum(axis=1).tolist()
    assert {
        row["vec_id"]: row["component_id"] for row in results
    } == expected_components


def test_preserves_all_links_between_adjacent_cliques_and_border_points(spark):
    rng = np.random.default_rng(4)
    angles = np.repeat([0, 0.39, 2.0, 0.2], [300, 200, 150, 50])
    noise_scales = np.repeat([0.02, 0.02, 0.001, 0.06], [300, 200, 150, 50])[:, None]
    centroids = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 22))
    )
    vectors = centroids + noise_scales * rng.normal(size=centroids.shape)
    vectors = np.vstack([vectors, vectors[::50]])
    results, adjacency = group(
        spark, vectors, forest=ForestConfig(leaf_size=1000), tile_size=60
    )
    expected_components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert 0 < adjacency[:300, 300:500].mean() < 1
    assert [row["n_links"] for row in results] == adjacency.sum(axis=1).tolist()
    assert {
        row["vec_id"]: row["component_id"] for row in results
    } == expected_components


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    compared_rows = spark.sparkContext.accumulator(0)
    original_compare = embedding_dedup._compare

    def counting_compare(pair, min_cosine):
        compared_rows.add(len(pair))
        return original_compare(pair, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_compare", counting_compare)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(12_000, 32))
    vectors[:4000] = vectors[0] + 0.01 * vectors[:4000]
    df = create_small_df(
        spark, [(n, v, 0) for n, v in enumerate(vectors.tolist())], SCHEMA
    )
    result_df = group_similar_vectors(
        df, forest=ForestConfig(leaf_size=64), tile_size=100
    )
    counts_df = result_df.groupBy("n_links", "kept").count()
    assert_same_rows(counts_df, [(3999, True, 1), (3999, False, 3999), (0, True, 8000)])
    # With pairwise comparison, each of 8 trees would replicate the 4,000 near-duplicates to 40 tile pairs.
    assert 0 < compared_rows.value < 8 * 4000 * 40 / 4
