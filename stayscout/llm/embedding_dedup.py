"""Cluster embeddings by cosine similarity using a random projection forest.

Identical vectors are first deduplicated into one point, and the edges within a large clique of
near-duplicates are counted from its size. Other points that share a leaf are compared exactly. A
pair that shares several leaves is counted only in the first, so a leaf emits one row per linked
point rather than one per pair. Leaves too dense to split are tiled across tasks. Leaves are
processed in batches, so the shuffle files hold only a few copies of the vectors at any time.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from stayscout.llm.cliques import build_clique_edges, with_cliques, with_representatives
from stayscout.llm.components import stars, with_components
from stayscout.llm.documents import join_results
from stayscout.llm.projection_forest import ForestConfig, to_unit_vectors
from stayscout.llm.workspace import (
    Workspace,
    skew_join_aggregate,
    materialize_result,
    union,
    workspace,
)
from stayscout.operators.joins import join_lookup

DEFAULT_FOREST = ForestConfig()
_COPIES_PER_WAVE = 4
_LINKED = "node long, parent long, partners long"


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    forest: ForestConfig = DEFAULT_FOREST,
    tile_size: int = 1024,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id, embedding, label``.

    Two rows are linked if they have the same label, the same vector dimension and a
    double-precision cosine similarity of at least ``min_cosine``. There are no false positives,
    but the forest may miss pairs near the threshold, at a rate controlled by its ``recall``.
    ``n_links`` counts a row's links, ``component_id`` is the minimum id in its connected component,
    and ``kept`` flags the rows with that id.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null
    or non-finite value. Duplicate rows are linked to each other. A row with a null id is linked
    like any other, and is kept only if every id in its component is null. Result columns overwrite
    existing columns of the same name; all others pass through. Empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    digest = unhex(sha2(to_json(struct("label", "embedding")), 256))
    with workspace(embeddings.sparkSession) as work:
        points = work.save(_build_distinct_points(embeddings, digest))
        points = with_cliques(
            points, min_cosine, min(forest.leaf_size, tile_size), work
        )
        matches = _compare_within_leaves(points, min_cosine, forest, tile_size, work)
        matches = matches.unionByName(build_clique_edges(points))
        edges = matches.filter("node != parent").select("node", "parent")
        members = with_components(points.drop("vector"), edges, work)
        min_ids = members.groupBy("component").agg(F.min("least_id").alias("first"))
        degrees = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
        n_links = coalesce("partners", lit(0)) + col("copies") - 1
        point_results = materialize_result(
            skew_join_aggregate(members, min_ids, "component")
            .join(degrees, "node", "left")
            .select("digest", n_links.alias("n_links"), "first")
        )

    def build_result_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result["first"], col("vec_id"))
        return {
            "n_links": coalesce(result["n_links"], lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("vec_id")),
        }

    return join_results(
        embeddings, point_results, build_result_columns, {"digest": digest}
    )


def _build_distinct_points(embeddings: DataFrame, digest: Column) -> DataFrame:
    """Deduplicate valid vectors, giving each a ``node`` id and its row count in ``copies``."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_rows = embeddings.filter(
        col("label").isNotNull() & is_finite & is_nonzero
    ).select(
        digest.alias("digest"),
        xxhash64("label", F.size("embedding")).alias("space"),
        "embedding",
        "vec_id",
    )
    deduplicated = valid_rows.groupBy("digest", "space").agg(
        first("embedding").alias("vector"),
        count("*").alias("copies"),
        F.min("vec_id").alias("least_id"),
    )
    points = deduplicated.withColumn("node", monotonically_increasing_id())
    return points.withColumn("lot", xxhash64("digest"))


def _compare_within_leaves(
    points: DataFrame,
    min_cosine: float,
    forest: ForestConfig,
    tile_size: int,
    work: Workspace,
) -> DataFrame:
    """Apply :func:`_compare` to every leaf of the forest and union the results."""
    spark = points.sparkSession
    with workspace(spark) as compare_work:
        with workspace(spark) as forest_work:
            leaves = forest.leaves(
                with_representatives(points, forest.leaf_size // 2),
                min_cosine,
                forest_work,
            )
            assignments = _assign_tiles(leaves, tile_size)
            assigned_points = compare_work.save(
                points.drop("digest", "least_id").join(assignments, "node")
            )
        n_batches = math.ceil(
            (assigned_points.agg(avg(F.size("homes"))).first()[0] or 1)
            / _COPIES_PER_WAVE
        )

        def compare_batch(batch_id: int) -> DataFrame:
            pairs = _explode_tile_pairs(assigned_points).filter(
                pmod("cell", lit(n_batches)) == batch_id
            )
            grouped = pairs.groupBy("space", "cell", "low", "high")
            return work.save(
                grouped.applyInArrow(lambda pair: _compare(pair, min_cosine), _LINKED)
            )

        return union([compare_batch(batch_id) for batch_id in range(n_batches)])


def _assign_tiles(leaves: DataFrame, size: int) -> DataFrame:
    """Collect each node's leaves and their tile counts, at about ``size`` points per tile.

    A leaf's largest clique (``core``) gets separate tiles, numbered after the ``open_tiles`` that
    hold the remaining points.
    """
    clique_counts = leaves.groupBy("cell", "clique").count()
    largest_clique = F.max(when(col("clique").isNotNull(), struct("count", "clique")))
    leaf_stats = clique_counts.groupBy("cell").agg(
        F.sum("count").alias("total"), largest_clique.alias("largest")
    )
    core_size = coalesce("largest.count", lit(0))
    tile_counts = leaf_stats.select(
        "cell",
        col("largest.clique").alias("core"),
        ceil(core_size / size).alias("core_tiles"),
        ceil((col("total") - core_size) / size).alias("open_tiles"),
    )
    tiled_leaves = skew_join_aggregate(
        leaves, tile_counts.filter("open_tiles > 0"), "cell"
    )
    return tiled_leaves.groupBy("node").agg(
        collect_list(struct(*tile_counts.columns)).alias("homes")
    )


def _explode_tile_pairs(assigned_points: DataFrame) -> DataFrame:
    """Emit a row for each point and tile pair it belongs to, skipping pairs of core tiles.

    ``earlier`` lists where the point's links are already counted: its clique and preceding leaves.
    """
    is_core = col("clique") == col("core")
    n_non_core = col("open_tiles")
    tile = when(is_core, n_non_core + pmod("lot", "core_tiles")).otherwise(
        pmod("lot", n_non_core)
    )
    n_pairs = when(is_core, n_non_core).otherwise(n_non_core + col("core_tiles"))
    prior_leaves = F.filter("homes.cell", lambda leaf_id: leaf_id < col("cell"))
    with_clique = array_append(prior_leaves, col("clique"))
    prior_groups = when(col("clique").isNull(), prior_leaves).otherwise(with_clique)
    return (
        assigned_points.select("*", inline("homes"))
        .withColumn("tile", tile)
        .withColumn("other", explode(sequence(lit(0), n_pairs - 1)))
        .select(
            "space",
            "cell",
            least("tile", "other").alias("low"),
            greatest("tile", "other").alias("high"),
            "tile",
            "node",
            "copies",
            "vector",
            prior_groups.alias("earlier"),
        )
    )


def _compare(pair: pa.Table, min_cosine: float) -> pa.Table:
    """Return a ``parent`` and linked row count for each point with new links in a tile pair."""
    unit_vectors = to_unit_vectors(pair["vector"])
    tiles = pair["tile"].to_numpy()
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
    if pair["low"][0] != pair["high"][0]:
        adjacency &= tiles[:, None] != tiles
    adjacency = adjacency | adjacency.T

    linked_idx = np.flatnonzero(adjacency.any(axis=1))
    pair = pair.select(["node", "copies", "earlier"]).take(linked_idx)
    adjacency = adjacency[np.ix_(linked_idx, linked_idx)] & ~_shared_leaf_mask(
        pair["earlier"].combine_chunks()
    )
    nodes = pair["node"].to_numpy()
    degrees = adjacency @ pair["copies"].to_numpy()
    children, roots = stars(*np.nonzero(np.triu(adjacency)))
    parents = nodes.copy()
    parents[children] = nodes[roots]
    has_links = degrees > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "parent": parents[has_links],
            "partners": degrees[has_links],
        }
    )


def _shared_leaf_mask(leaf_lists: pa.Array) -> np.ndarray:
    """Return a boolean matrix marking the pairs of points whose leaf lists overlap."""
    leaves, columns = np.unique(
        pc.list_flatten(leaf_lists).to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(leaf_lists), len(leaves)), np.float32)
    membership[pc.list_parent_indices(leaf_lists).to_numpy(), columns] = 1
    return membership @ membership.T > 0
