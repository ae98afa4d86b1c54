"""A merge-on-read table that stores per-batch changes and exposes the latest row per key.

A batch writes only its own rows. Every fourth batch also compacts the previous three, every
sixteenth the previous fifteen, and so on (tiered compaction). A row is therefore rewritten only a
logarithmic number of times, and a read scans at most three folders per level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from stayscout.sources.filesystem import FileStore
from stayscout.sources.tables import create_small_df

_BASE = 4


@dataclass(frozen=True)
class ChangeTable:
    """A change table stored in ``folder``, with a DDL ``schema`` and the key columns ``key``.

    Rows are stored under ``level=<n>/slot=<n>`` with the ``batch_id`` that wrote them. A slot is
    overwritten only after its rows have been compacted into a higher level, so a batch can fail at
    any point and be retried safely.
    """

    folder: str
    key: Sequence[str]
    schema: str

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert rows, one per key. Batch IDs count up from 0, and batch 0 resets the table."""
        level, slot = 0, batch_id + 1
        while slot % _BASE == 0:
            level, slot = level + 1, slot // _BASE
        df = changes.withColumn("batch_id", lit(batch_id).cast("long"))
        if batch_id == 0:
            first_batch = df.withColumns({"level": lit(level), "slot": lit(slot)})
            writer = first_batch.write.option("partitionOverwriteMode", "static")
            writer.parquet(self.folder, mode="overwrite", partitionBy=["level", "slot"])
            return
        if level:
            lower_levels = self._versions(df.sparkSession).filter(col("level") < level)
            df = self._latest(df.unionByName(lower_levels.select(df.columns)))
        df.write.parquet(
            f"{self.folder}/level={level}/slot={slot % _BASE}", mode="overwrite"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame before the first batch."""
        if not FileStore(spark, self.folder).exists(self.folder):
            return create_small_df(spark, [], self.schema)
        return self._latest(self._versions(spark)).select(
            StructType.fromDDL(self.schema).names
        )

    def _versions(self, spark: SparkSession) -> DataFrame:
        storage_schema = f"{self.schema}, batch_id bigint, level int, slot int"
        return spark.read.schema(storage_schema).parquet(self.folder)

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_row = max_by(struct(versions.columns), "batch_id").alias("row")
        return versions.groupBy(*self.key).agg(latest_row).select("row.*")
