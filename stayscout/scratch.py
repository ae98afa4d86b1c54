"""Scratch storage for intermediate results that must survive executor loss.

Results are stored in the shared directory set by ``spark.checkpoint.dir``. Only a local session
may omit that setting, in which case it falls back to a temporary directory.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import gettempdir

from pyspark.sql import DataFrame, SparkSession

from stayscout.session import is_local
from stayscout.sources.filesystem import FileStore

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it for ``DataFrame.checkpoint`` if needed."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir or _create_temp_dir(spark, Path(gettempdir()).as_uri())
        )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    return FileStore(spark, parent_dir).folder_until_exit(parent_dir)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the application exits."""
    return _create_temp_dir(spark, _ensure_checkpoint_dir(spark))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create an empty directory that is deleted when the context exits."""
    checkpoint_dir = _ensure_checkpoint_dir(spark)
    with FileStore(spark, checkpoint_dir).own_folder(checkpoint_dir) as temp_dir:
        yield temp_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and row order."""
    _ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a scratch Parquet table, enabling size statistics and column pruning."""
    table_path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(table_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the context exits; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
