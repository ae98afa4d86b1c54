"""Materialize an operator's intermediate tables in a scratch folder shared by all executors."""

import math
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from stayscout.scratch import create_scratch_dir, temporary_folder
from stayscout.session import session_settings

# Clean up shuffle files once a step is materialized. Let joins split skewed keys and reuse existing
# partitioning on a subset of the join key, and cap Arrow batches sent to Python at a few megabytes.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# By default, a task decodes 4,096 texts per batch regardless of their length, allocates
# multi-megabyte read buffers, and buffers up to 128 MB of output.
_SMALL_BUFFER_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "parquet.hadoop.vectored.io.enabled": "false",
    "parquet.read.allocation.size": str(256 << 10),
    "parquet.page.size": str(256 << 10),
    "parquet.block.size": str(8 << 20),
}
_PARTITIONS_PER_FILE = 4


@dataclass(frozen=True)
class Workspace:
    """A scratch folder for intermediate tables that truncate lineage and survive executor loss.

    If ``files`` is set, each table is written to that many files in a separate stage, so no task
    holds both join and writer buffers. Otherwise, each task writes one file.
    """

    folder: str
    files: int | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a Parquet table in this folder and read it back."""
        spark = rows.sparkSession
        table_path = f"{self.folder}/{uuid.uuid4().hex}"
        if self.files:
            rows = rows.repartition(self.files)
        with session_settings(spark, _STEP_SETTINGS):
            rows.write.parquet(table_path)
        return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def workspace(spark: SparkSession, files: int | None = None) -> Iterator[Workspace]:
    """Yield a temporary workspace whose tables are deleted on exit."""
    with temporary_folder(spark) as folder:
        yield Workspace(folder, files)


def materialize_result(rows: DataFrame, files: int | None = None) -> DataFrame:
    """Materialize ``rows`` as a table that is kept until the application ends."""
    return Workspace(create_scratch_dir(rows.sparkSession), files).save(rows)


def use_small_buffers(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small Parquet read and write buffers within the context."""
    return session_settings(spark, _SMALL_BUFFER_SETTINGS)


def estimate_file_count(source: DataFrame) -> int:
    """Estimate the file count for a table that scales with ``source`` but is much smaller.

    Without Hadoop's native library, an executor spawns several processes for each local file.
    """
    return max(1, math.ceil(source.rdd.getNumPartitions() / _PARTITIONS_PER_FILE))


@contextmanager
def in_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary table that is deleted on exit."""
    with workspace(rows.sparkSession) as work:
        yield work.save(rows)


@contextmanager
def on_executor_disks(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``rows`` to executor disks until exit; lost partitions are recomputed."""
    try:
        with session_settings(rows.sparkSession, _STEP_SETTINGS):
            rows.persist(StorageLevel.DISK_ONLY).count()
        yield rows
    finally:
        rows.unpersist()


def skew_join_aggregate(
    rows: DataFrame,
    aggregated: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to an aggregate on its grouping key, enabling Spark's skew join optimization.

    Spark splits skewed partitions only if both sides come directly from a shuffle. Passing the
    aggregate through a generator hides its partitioning, which forces that shuffle.
    """
    return rows.join(
        aggregated.select(inline(array(struct("*")))).hint("merge"), join_key, how
    )


def union(dfs: list[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
