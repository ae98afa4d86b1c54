"""Utilities for processing Arrow batches with NumPy and plain Python inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, arrow_udf, inline, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 1 << 20


def apply_to_rows(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply ``func(*values)`` to each row as an Arrow UDF. Return a tuple to produce a struct.

    Array values are passed as NumPy arrays. Results are yielded in slices covering about 1 MB of
    input each, so task memory usage doesn't scale with Spark's batch size.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows_per_slice = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), rows_per_slice):
                fields = batch.slice(start, rows_per_slice).flatten()
                values = [field.to_numpy(zero_copy_only=False) for field in fields]
                yield pa.array(list(map(func, *values)), arrow_type)

    arguments = struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    return arrow_udf(apply, spark_type)(arguments)


def explode_arrays(arrays: Column, *names: str) -> Column:
    """Zip a struct's equal-length array fields ``names`` and explode them to one row per index."""
    return inline(arrays_zip(*(arrays[name] for name in names))).alias(*names)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` so that no group is split across batches."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        keys = table[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + counts[i])`` into a single array."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets, counts) + np.arange(counts.sum())


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices whose sizes each sum to roughly ``target_size``."""
    starts = find_run_starts(np.cumsum(sizes) // target_size)
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))
