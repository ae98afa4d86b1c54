"""Upserts into a partitioned Parquet table that has one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from stayscout.sources.partitioned import (
    MAX_PARTITIONS,
    rebalance_by_partition,
    recover_pending_replacements,
    partitioned_io_settings,
    list_partition_dirs,
    read_table,
    replace_partitions,
)
from stayscout.sources.tables import collect_small_table


@dataclass(frozen=True)
class KeyedTable:
    """A table stored in ``folder``, keyed by the ``key`` columns, with a string partition column.

    Set ``keys_move`` if an update can change a key's partition value.
    An interrupted upsert is completed by the next one. Concurrent writers are not supported.
    """

    folder: str
    key: Sequence[str]
    partition: str
    keys_move: bool = False

    def upsert(self, changes: DataFrame) -> None:
        """Insert or replace rows, rewriting only the affected partitions.

        ``changes`` must have one row per key and is read more than once. The upsert is idempotent.
        """
        self.recover(changes.sparkSession)
        with partitioned_io_settings(changes.sparkSession):
            self._merge(changes)

    def stored_versions(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key and partition value both appear in ``df``."""
        spark = df.sparkSession
        self.recover(spark)
        existing = self._within(
            read_table(spark, self.folder, df.schema), self._values_in(df)
        )
        return existing.join(df, list(self.key), "semi")

    def recover(self, spark: SparkSession) -> None:
        """Complete any upsert that was interrupted after staging its rows."""
        recover_pending_replacements(spark, self.folder, self.partition)

    def _merge(self, changes: DataFrame) -> None:
        spark = changes.sparkSession
        key_cols = list(self.key)
        partition_cols = [self.partition]
        if not list_partition_dirs(spark, self.folder, self.partition):
            replace_partitions(
                rebalance_by_partition(changes, partition_cols),
                self.folder,
                partition_cols,
            )
            return
        target_partitions = self._values_in(changes)
        previous_partitions = set()
        if not target_partitions:
            return
        existing = read_table(spark, self.folder, changes.schema)
        if self.keys_move:
            previous_partitions = self._values_in(
                existing.join(changes, key_cols, "semi")
            )
        unchanged = self._within(
            existing, target_partitions | previous_partitions
        ).join(changes, key_cols, "anti")
        merged = rebalance_by_partition(unchanged.unionByName(changes), partition_cols)
        replace_partitions(
            merged, self.folder, partition_cols, also=previous_partitions
        )

    def _values_in(self, df: DataFrame) -> set[str | None]:
        """Collect the distinct partition values. Null and empty strings share one partition."""
        rows = collect_small_table(
            df.select(self.partition).distinct(), MAX_PARTITIONS, "Partitions"
        )
        return {value or None for [value] in rows}

    def _within(self, df: DataFrame, partition_values: set[str | None]) -> DataFrame:
        filter_values = [value or "" for value in partition_values]
        return df.filter(coalesce(self.partition, lit("")).isin(filter_values))
