"""Distributed connected components for graphs that may not fit on a single machine.

Each iteration reduces every partition's edges to star graphs, then runs the large-star and
small-star joins from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from stayscout.llm.workspace import Workspace

EDGE_SCHEMA = "node long, parent long"


def with_components(
    nodes: DataFrame,
    edges: DataFrame,
    workspace: Workspace,
    links_per_task: int = 1 << 20,
) -> DataFrame:
    """Add ``component``, the minimum node id in the connected component of each row's ``node``."""
    edges = workspace.save(edges.distinct())
    while True:
        n_partitions = edges.count() // links_per_task + 1
        edges = workspace.save(
            edges.repartition(n_partitions).mapInArrow(_reduce_to_stars, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            break
        edges = _small_star(_large_star(edges, workspace), workspace)
    joined = nodes.join(edges, "node", "left")
    return workspace.save(
        joined.withColumn("component", coalesce("parent", "node")).drop("parent")
    )


def stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest that links each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(partition).columns
        )
        yield pa.record_batch(list(stars(*endpoints)), ["node", "parent"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    role_count = F.sum("is_child") + F.max(1 - col("is_child"))
    return (
        endpoints.groupBy("end")
        .agg(role_count.alias("roles"))
        .filter("roles > 1")
        .isEmpty()
    )


def _find_min_parents(edges: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.save(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _find_min_parents(edges, workspace).withColumnRenamed(
        "node", "parent"
    )
    joined = edges.join(grandparents, "parent", "left")
    return workspace.save(
        joined.select("node", coalesce("least", "parent").alias("parent"))
    )


def _small_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = edges.join(_find_min_parents(edges, workspace), "node")
    return workspace.save(
        joined.select(child.alias("node"), col("least").alias("parent")).distinct()
    )
