"""Computations over a global sort order, without moving all rows to a single partition.

The rows are range-partitioned into consecutive blocks. State from preceding blocks comes from one
aggregate value per block, so the driver collects only one row per partition.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from stayscout.scratch import checkpoint
from stayscout.sources.tables import create_small_df

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
ROW_INDEX_BITS = 33


def row_index_in_partition() -> Column:
    """Return a row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << ROW_INDEX_BITS) - 1)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order_by`` and add consecutive row numbers, starting at 1, as ``output_col``."""
    blocks = _with_preceding_block_agg(_sort_into_blocks(df, order_by), count("*"), add)
    row_number = coalesce("_earlier", lit(0)) + col("_place") + 1
    return blocks.select(row_number.alias(output_col), *df.columns)


def with_preceding_max(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the max of integer ``value_col`` over preceding rows, null if none."""
    blocks = _with_preceding_block_agg(
        _sort_into_blocks(df, order_by), F.max(value_col), max
    )
    preceding_window = (
        Window.partitionBy("_block")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = greatest("_earlier", F.max(value_col).over(preceding_window))
    return blocks.select(*df.columns, preceding_max.alias(output_col))


def _sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add their partition id (``_block``) and index within it (``_place``).

    Ties are broken by input partition, so a skewed sort key can span several blocks. Range
    boundaries come from a random sample; the checkpoint fixes them for all downstream steps.
    """
    sorted_df = df.withColumn("_source", spark_partition_id()).orderBy(
        *order_by, "_source"
    )
    position_cols = {"_block": spark_partition_id(), "_place": row_index_in_partition()}
    return checkpoint(sorted_df.drop("_source").withColumns(position_cols))


def _with_preceding_block_agg(
    blocks: DataFrame, agg_expr: Column, combine: Callable[[int, int], int]
) -> DataFrame:
    """Add ``_earlier``: the combined non-null ``agg_expr`` values of all preceding blocks."""
    prefix_rows, acc = [], None
    for block_id, block_value in sorted(
        blocks.groupBy("_block").agg(agg_expr).collect()
    ):
        prefix_rows.append((block_id, acc))
        if block_value is not None:
            acc = block_value if acc is None else combine(acc, block_value)
    prefix_df = create_small_df(
        blocks.sparkSession, prefix_rows, "_block int, _earlier bigint"
    )
    return blocks.join(broadcast(prefix_df), "_block")
