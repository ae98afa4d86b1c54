"""Detect large cliques of near-duplicate vectors so their pairwise comparisons can be skipped.

By the triangle inequality, vectors within half the threshold angle of a centroid all match each
other. Sampling is used only to find candidate centroids; every vector is then checked against them.
Cliques that the sample misses fall back to pairwise comparison, so sampling never affects matches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, when, xxhash64

from stayscout.llm.projection_forest import split_by_space, to_unit_vectors
from stayscout.llm.workspace import Workspace
from stayscout.operators.joins import join_lookup

_SAMPLE_PER_SPACE = 2048
_SAMPLE_PER_CLIQUE = 32
_CENTRES_PER_SPACE = 32
_ROUNDING_TOLERANCE = 1e-9


def with_cliques(
    points: DataFrame, min_cosine: float, min_size: int, workspace: Workspace
) -> DataFrame:
    """Add a ``clique`` id shared only by points that all match each other; null for most points.

    Searches each ``space`` for cliques of roughly ``min_size`` points or more.
    """
    min_centroid_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE

    def find_centroids(sample: pa.Table) -> pa.Table:
        min_samples = max(min_size * len(sample) / sample["count"][0].as_py(), 2)
        centroids = _find_dense_centres(
            to_unit_vectors(sample["vector"]),
            min_cosine,
            min_centroid_cosine,
            min_samples,
        )
        flat_centroids = pa.array(
            [np.concatenate(centroids) if centroids else None], pa.list_(pa.float64())
        )
        return pa.table({"space": sample["space"][:1], "centres": flat_centroids})

    def assign_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_space(batches):
            nearest = pa.nulls(len(batch), pa.int64())
            if (centroids := batch["centres"][0]).is_valid:
                unit_vectors = to_unit_vectors(batch["vector"])
                cosines = (
                    unit_vectors
                    @ centroids.values.to_numpy().reshape(-1, unit_vectors.shape[1]).T
                )
                nearest = pa.array(
                    cosines.argmax(axis=1),
                    mask=cosines.max(axis=1) < min_centroid_cosine,
                )
            yield batch.drop_columns(["centres"]).append_column("clique", nearest)

    large_spaces = points.groupBy("space").count().filter(col("count") > min_size)
    sample_size = least(
        col("count") * _SAMPLE_PER_CLIQUE / min_size, lit(_SAMPLE_PER_SPACE)
    )
    samples = join_lookup(points, large_spaces, "space").filter(
        pmod("lot", "count") < sample_size
    )
    candidate_centroids = workspace.save(
        samples.select("space", "count", "vector")
        .groupBy("space")
        .applyInArrow(find_centroids, "space long, centres array<double>")
        .filter("centres IS NOT NULL")
    )
    if candidate_centroids.isEmpty():
        return points.withColumn("clique", lit(None).cast("long"))
    joined = join_lookup(points, candidate_centroids, "space", "left")
    assigned = joined.mapInArrow(
        assign_cliques, joined.drop("centres").schema.add("clique", "long")
    )
    clique_id = when(
        col("clique").isNotNull(), xxhash64(lit("clique"), "space", "clique")
    )
    return workspace.save(assigned.withColumn("clique", clique_id))


def build_clique_edges(points: DataFrame) -> DataFrame:
    """Link each clique member to the clique's minimum node as ``parent``.

    ``partners`` is the number of rows represented by the clique's other members.
    """
    members = points.filter("clique IS NOT NULL").select("clique", "node", "copies")
    totals = members.groupBy("clique").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("total")
    )
    partner_count = (col("total") - col("copies")).alias("partners")
    return join_lookup(members, totals, "clique").select(
        "node", "parent", partner_count
    )


def with_representatives(points: DataFrame, per_clique: int) -> DataFrame:
    """Add ``is_guide``: true for about ``per_clique`` members per clique and all non-members."""
    clique_sizes = points.filter("clique IS NOT NULL").groupBy("clique").count()
    is_representative = col("clique").isNull() | (pmod("lot", "count") < per_clique)
    joined = join_lookup(points, clique_sizes, "clique", "left")
    return joined.withColumn("is_guide", is_representative).drop("count")


def _find_dense_centres(
    unit_vectors: np.ndarray,
    min_cosine: float,
    min_centroid_cosine: float,
    min_samples: float,
) -> list[np.ndarray]:
    """Return the normalized centroids of the densest neighbourhoods.

    A centroid needs at least ``min_samples`` vectors with similarity above ``min_centroid_cosine``.
    """
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    centroids = []
    for _ in range(_CENTRES_PER_SPACE):
        neighbours = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
        if len(neighbours) < min_samples:
            break
        vector_sum = unit_vectors[neighbours].sum(axis=0)
        norm = np.linalg.norm(vector_sum)
        if (
            np.count_nonzero(
                unit_vectors[neighbours] @ vector_sum > min_centroid_cosine * norm
            )
            >= min_samples
        ):
            centroids.append(vector_sum / norm)
        adjacency[neighbours] = adjacency[:, neighbours] = False
    return centroids
