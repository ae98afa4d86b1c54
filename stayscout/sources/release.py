"""Readers for an unpacked release: a folder tree of JSON-lines files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, shiftleft, struct

from stayscout.operators.joins import join_lookup
from stayscout.operators.ordering import ROW_INDEX_BITS, row_index_in_partition


def read_release(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files as ``path`` and ``line``. A ``path`` filter skips whole files."""
    return _read_text_files(spark, folder).select("path", "line")


def read_numbered_release(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_release`, adding a ``line_id`` ordered by path, then position in the file.

    Tasks read file blocks sequentially, so ranking the blocks (about one per task or file) orders
    all lines without a global sort.
    """
    lines = _read_text_files(spark, folder)
    block_rank = row_number().over(Window.orderBy("block")).cast("long")
    blocks = lines.select("block").distinct().withColumn("rank", block_rank)
    ranked = join_lookup(
        lines.withColumn("place", row_index_in_partition()), blocks, "block"
    )
    line_id = shiftleft("rank", ROW_INDEX_BITS) + col("place")
    return ranked.select(line_id.alias("line_id"), "path", "line")


def _read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
