"""Writers for tables with Hive-style partitioning.

Spark escapes partition values, so distinct values never share a folder, and they round-trip when
the table is read with an explicit schema. Null and empty values are both read back as null.
"""

import logging
from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscout.session import get_cluster_parallelism, session_settings
from stayscout.sources.filesystem import FileStore
from stayscout.sources.tables import create_small_df

log = logging.getLogger(__name__)

MAX_PARTITIONS = 1_000_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGED = "_staged"
_READY = "_READY"
_OVERWRITTEN = "_OVERWRITTEN"
_FINISHED = "_FINISHED"


def partitioned_io_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark for I/O whose cost depends on partition count as much as data size.

    :func:`rebalance_by_partition` needs adaptive query execution, which Spark disables in stateful
    streaming queries.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_cluster_parallelism(spark)
        ),
    }
    return session_settings(spark, settings)


def rebalance_by_partition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns for a write under :func:`partitioned_io_settings`.

    A partition larger than Spark's advisory partition size is split into tasks of about that size.
    """
    return df.hint("rebalance", *partition_cols)


def replace_table(
    df: DataFrame, folder: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Overwrite the Parquet table in ``folder`` with ``df`` and read it back."""
    spark = df.sparkSession
    with partitioned_io_settings(spark):
        writer = rebalance_by_partition(df, partition_cols).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(folder, mode="overwrite", partitionBy=list(partition_cols))
        return read_table(spark, folder, df.schema)


def read_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the types and column order of ``schema``."""
    return spark.read.schema(schema).parquet(folder).to(schema.toNullable())


def replace_partitions(
    df: DataFrame,
    folder: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    also: Collection[str | None] = (),
) -> set[str | None]:
    """Fully overwrite the top-level partitions present in ``df`` and return their values.

    Partitions in ``also`` are overwritten even if they get no rows; no others are touched or
    listed. The data is written once, to the table's ``_staged`` folder, so ``df`` may be derived
    from the table itself, and a failed write changes nothing. An interrupted commit is completed by
    :func:`recover_pending_replacements`. Concurrent writers are not supported.
    """
    spark = df.sparkSession
    partition_col = partition_cols[0]
    store = FileStore(spark, folder)
    writer = df.write.partitionBy(*partition_cols)
    recover_pending_replacements(spark, folder, partition_col)
    existing_dirs = list_partition_dirs(spark, folder, partition_col)
    if not existing_dirs:
        writer.save(folder, file_format, mode="append")
        return set(list_partition_dirs(spark, folder, partition_col))
    with store.own_folder(f"{folder}/{_STAGED}", keep_on_error=True) as staging_dir:
        writer.save(f"{staging_dir}/rows", file_format)
        written_partitions = set(
            list_partition_dirs(spark, f"{staging_dir}/rows", partition_col)
        )
        for value in existing_dirs.keys() & also:
            store.make_folder(f"{staging_dir}/rows/{basename(existing_dirs[value])}")
        store.touch(f"{staging_dir}/{_READY}")
        _commit_staged_partitions(spark, staging_dir, folder, partition_col)
    return written_partitions


def recover_pending_replacements(
    spark: SparkSession, folder: str, partition_col: str
) -> None:
    """Complete any :func:`replace_partitions` call that was interrupted after staging its rows."""
    store = FileStore(spark, folder)
    for name in store.names(f"{folder}/{_STAGED}"):
        staging_dir = f"{folder}/{_STAGED}/{name}"
        if store.exists(f"{staging_dir}/{_READY}") and not store.exists(
            f"{staging_dir}/{_FINISHED}"
        ):
            _commit_staged_partitions(spark, staging_dir, folder, partition_col)
            store.touch(f"{staging_dir}/{_FINISHED}")
            log.warning(
                "Finished an interrupted write; %s is no longer needed", staging_dir
            )


def list_partition_dirs(
    spark: SparkSession, folder: str, partition_col: str
) -> dict[str | None, str]:
    """Map each ``partition_col`` value found directly under ``folder`` to its partition path."""
    partition_dirs = {}
    for name in FileStore(spark, folder).names(folder):
        key, _, value = name.partition("=")
        if key == partition_col:
            partition_dirs[None if value == _NULL_PARTITION else unquote(value)] = (
                f"{folder}/{name}"
            )
    return partition_dirs


def _commit_staged_partitions(
    spark: SparkSession, staging_dir: str, folder: str, partition_col: str
) -> None:
    store = FileStore(spark, folder)
    incoming_dirs = list_partition_dirs(spark, f"{staging_dir}/rows", partition_col)
    stale_partitions = incoming_dirs.keys() & list_partition_dirs(
        spark, folder, partition_col
    )
    if stale_partitions and not store.exists(f"{staging_dir}/{_OVERWRITTEN}"):
        _overwrite_with_markers(spark, folder, partition_col, stale_partitions)
    store.touch(f"{staging_dir}/{_OVERWRITTEN}")
    moves = []
    for value, source in incoming_dirs.items():
        target = f"{folder}/{basename(source)}"
        if value in stale_partitions:
            moves += [
                (f"{source}/{name}", f"{target}/{name}") for name in store.names(source)
            ]
        else:
            moves.append((source, target))
    store.move_all(moves)


def _overwrite_with_markers(
    spark: SparkSession, folder: str, partition_col: str, values: Collection[str | None]
) -> None:
    """Overwrite the given partitions in one job, each with a hidden, timestamped marker file.

    A dynamic overwrite with the actual data would only replace leaf partitions that receive rows.
    """
    now = datetime.now(UTC).isoformat()
    markers = create_small_df(
        spark,
        [(now, value) for value in values],
        f"note string, {partition_col} string",
    )
    options = {
        "partitionOverwriteMode": "dynamic",
        "mapreduce.output.basename": "_replaced",
    }
    markers.write.partitionBy(partition_col).options(**options).mode("overwrite").text(
        folder
    )
