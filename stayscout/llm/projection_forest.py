"""Build a forest of random-projection spill trees on Spark.

Each cell is split at the median of its vectors along a random direction. Vectors within a margin of
the median go to both children, so close pairs are rarely separated. Cells at the same tree level
share a direction, so each vector is projected once and later stages only need its few projections
(``heights``).

Each pass extends every active cell by several levels: medians are estimated from a bounded sample,
then all points are routed through the splits. Each point also tracks the probability (``chance``)
that a neighbour at the similarity threshold shares its cell, which determines how many trees its
space needs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    log,
    pmod,
    size,
    tanh,
    when,
    xxhash64,
)

from stayscout.llm.batches import find_run_starts
from stayscout.llm.workspace import Workspace, union
from stayscout.operators.joins import join_lookup

_LEVELS_PER_PASS = 6
_SPLITS_PER_PASS = 2**_LEVELS_PER_PASS - 1
_MAX_CHILD_FRACTION = 2 / 3
_MIN_GAP = 1e-4
_PASSTHROUGH_COLUMNS = ("space", "node", "lot", "clique", "is_guide")
_PROJECTION_SCHEMA = (
    "space long, node long, lot long, clique long, is_guide boolean, "
    "tree long, heights array<float>"
)
_SPLITS_SCHEMA = "cell long, medians array<float>, unfinished array<byte>"


@dataclass(frozen=True)
class ForestConfig:
    """Parameters of the random-projection forest.

    ``spill`` is the overlap margin, as a fraction of the typical projected distance of a pair at
    the similarity threshold. A cell's medians are estimated from up to about ``sample_size``
    vectors. A cell becomes a leaf at about ``leaf_size`` vectors, or if it is so dense that one
    child would receive over two thirds of them.

    Deep trees and dense data separate more pairs. After the initial ``trees``, each space gets
    enough extra trees for a pair at the threshold to share a leaf with probability ``recall``.
    """

    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.27
    sample_size: int = 4096
    seed: int = 0
    recall: float = 0.99

    def __post_init__(self):
        if min(self.trees, self.leaf_size, self.sample_size) < 1:
            raise ValueError("trees, leaf_size and sample_size must be positive")
        if self.spill < 0 or not 0 <= self.recall < 1:
            raise ValueError(
                "spill and recall must not be negative, and recall must be below 1"
            )

    def leaves(
        self, points: DataFrame, min_cosine: float, work: Workspace
    ) -> DataFrame:
        """Return (node, clique, cell) leaf assignments per ``vector``, with a forest per ``space``.

        All points are assigned, but only those marked ``is_guide`` count toward sizes and medians.
        """
        builder = _ForestBuilder(self, max(math.sqrt(2 - 2 * min_cosine), _MIN_GAP))
        guide_count = greatest(count_if("is_guide"), lit(1))
        space_sizes = points.groupBy("space").agg(guide_count.alias("size"))
        n_trees = when(col("size") > self.leaf_size, self.trees).otherwise(1)
        plan = work.save(
            space_sizes.withColumns({"first_tree": lit(0), "trees": n_trees})
        )
        leaves = builder.grow(points, plan, work)

        probability_sums = (
            leaves.filter("is_guide")
            .groupBy("space")
            .agg(F.sum("chance").alias("chance"))
        )
        miss_rate_per_tree = 1 - col("chance") / col("size") / col("trees")
        required_trees = ceil(math.log1p(-self.recall) / log(miss_rate_per_tree))
        extra_plan = plan.join(probability_sums, "space").select(
            "space",
            "size",
            col("trees").alias("first_tree"),
            required_trees.alias("trees"),
        )
        extra_plan = work.save(extra_plan.filter("trees > first_tree"))
        if not extra_plan.isEmpty():
            leaves = leaves.unionByName(builder.grow(points, extra_plan, work))
        return leaves.select("node", "clique", "cell")


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize equal-length, finite, non-zero vectors into the rows of a float64 matrix."""
    matrix = _to_matrix(column).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def split_by_space(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into one slice per ``space``."""
    for batch in batches:
        batch = batch.sort_by("space")
        for start, stop in pairwise(
            [*find_run_starts(batch["space"].to_numpy()), len(batch)]
        ):
            yield batch[start:stop]


@dataclass(frozen=True)
class _ForestBuilder:
    """Builds trees for finding pairs at distance ``gap``.

    Within a pass, branch ``b`` has children ``2b + 1`` and ``2b + 2``; a null median marks a leaf.
    """

    forest: ForestConfig
    gap: float

    @property
    def margin(self) -> float:
        return self.forest.spill * self.gap

    def grow(self, points: DataFrame, plan: DataFrame, work: Workspace) -> DataFrame:
        """Build trees ``[first_tree, trees)`` for each space in ``plan`` and return the leaves."""
        projected = join_lookup(points, plan, "space").mapInArrow(
            self._project, _PROJECTION_SCHEMA
        )
        root = xxhash64("space", "tree").alias("cell")
        members = projected.select(
            *_PASSTHROUGH_COLUMNS, root, "heights", lit(1.0).alias("chance")
        )
        members, leaves = work.save(members), []
        while True:
            with_splits = join_lookup(members, self._splits(members), "cell", "left")
            assignments = work.save(self._descend(with_splits))
            leaves.append(assignments.filter("heights IS NULL"))
            members = assignments.filter("heights IS NOT NULL")
            if members.isEmpty():
                return union(leaves)

    def _project(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Project onto Gaussian directions, which preserve squared distances in expectation."""
        for batch in split_by_space(batches):
            plan = batch.select(["space", "size", "first_tree", "trees"])[
                :1
            ].to_pylist()[0]
            max_depth = math.log(
                plan["size"] / self.forest.leaf_size, 1 / _MAX_CHILD_FRACTION
            )
            n_levels = max(math.ceil(max_depth), 1)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_levels
            unit_vectors = to_unit_vectors(batch["vector"])
            for tree in range(plan["first_tree"], plan["trees"]):
                rng = np.random.default_rng(
                    [plan["space"] % 2**64, self.forest.seed, tree]
                )
                projections = unit_vectors @ rng.standard_normal(
                    (unit_vectors.shape[1], n_levels)
                )
                projection_lists = pa.ListArray.from_arrays(
                    offsets, projections.astype(np.float32).ravel()
                )
                passthrough = [batch[name] for name in _PASSTHROUGH_COLUMNS]
                yield pa.record_batch(
                    [*passthrough, np.full(len(batch), tree), projection_lists],
                    [*_PASSTHROUGH_COLUMNS, "tree", "heights"],
                )

    def _splits(self, members: DataFrame) -> DataFrame:
        """Compute the next levels' ``medians`` and ``unfinished`` branches for each large cell."""
        guide_points = members.filter("is_guide")
        large_cells = (
            guide_points.groupBy("cell")
            .count()
            .filter(col("count") > self.forest.leaf_size)
        )
        is_sampled = (
            pmod(xxhash64("lot", "cell"), col("count")) < self.forest.sample_size
        )
        return (
            join_lookup(guide_points, large_cells, "cell")
            .filter(is_sampled)
            .select(
                "cell",
                "count",
                F.slice("heights", 1, _LEVELS_PER_PASS).alias("heights"),
            )
            .groupBy("cell")
            .applyInArrow(lambda sample: self._fit(sample), _SPLITS_SCHEMA)
        )

    def _fit(self, sample: pa.Table) -> pa.Table:
        cell_size = sample["count"][0].as_py()
        projections = _to_matrix(sample["heights"])
        medians = [None] * _SPLITS_PER_PASS
        unfinished = []
        stack = [(0, 0, np.arange(len(sample)))]
        while stack:
            level, branch, rows = stack.pop()
            exceeds_leaf_size = len(rows) * cell_size > self.forest.leaf_size * len(
                sample
            )
            if exceeds_leaf_size and level == projections.shape[1]:
                unfinished.append(branch)
            elif exceeds_leaf_size:
                median = np.median(projections[rows, level])
                offsets = projections[rows, level] - median
                left = rows[offsets <= self.margin]
                right = rows[offsets >= -self.margin]
                if max(len(left), len(right)) <= len(rows) * _MAX_CHILD_FRACTION:
                    medians[branch] = float(median)
                    stack += [
                        (level + 1, 2 * branch + 1, left),
                        (level + 1, 2 * branch + 2, right),
                    ]
        return pa.table(
            {
                "cell": sample["cell"][:1],
                "medians": pa.array([medians], pa.list_(pa.float32())),
                "unfinished": pa.array([unfinished], pa.list_(pa.int8())),
            }
        )

    def _descend(self, members: DataFrame) -> DataFrame:
        """Route points down the tree by their cell's ``medians``; ``heights`` is null at a leaf."""
        branch, offset = col("branch"), col("offset")
        left, right = 2 * branch + 1, 2 * branch + 2
        is_leaf = offset.isNull()
        in_margin = F.abs(offset) <= self.margin
        single_child = array(when(offset < 0, left).otherwise(right))
        next_branches = when(is_leaf, array(branch)).when(in_margin, array(left, right))
        same_child_probability = _normal_cdf((F.abs(offset) + self.margin) / self.gap)
        weight = (
            when(is_leaf, 1.0).when(in_margin, 0.5).otherwise(same_child_probability)
        )

        members = members.withColumn("branch", lit(0))
        for level in range(_LEVELS_PER_PASS):
            members = (
                members.withColumn(
                    "offset", get("heights", level) - get("medians", branch)
                )
                .withColumn("chance", col("chance") * weight)
                .withColumn("branch", explode(next_branches.otherwise(single_child)))
            )
        remaining = F.slice("heights", _LEVELS_PER_PASS + 1, size("heights"))
        is_active = array_contains("unfinished", branch.cast("byte")) & (
            size(remaining) > 0
        )
        return members.select(
            *_PASSTHROUGH_COLUMNS,
            xxhash64("cell", "branch").alias("cell"),
            when(is_active, remaining).alias("heights"),
            "chance",
        )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _normal_cdf(x: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002."""
    return (1 + tanh(math.sqrt(2 / math.pi) * (x + 0.044715 * F.pow(x, 3)))) / 2
