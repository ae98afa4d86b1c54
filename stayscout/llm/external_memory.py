"""Record sequences and priority queues that spill to files when a task's memory budget is exceeded.

Records are NumPy structured arrays transferred in blocks, following Bingmann, Keh and
Sanders, "A Bulk-Parallel Priority Queue in External Memory with STXXL" (2015).
"""

import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
from pyarrow.fs import FileSystem

_BLOCKS_PER_RUN = 16
_MAX_RUNS = 32
_SAMPLES_PER_RUN_HEAD = 128


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array as long as the first given field, with omitted fields set to zero."""
    rows = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        rows[name] = values
    return rows


def concat_records(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate records as raw bytes, which is much faster than NumPy's field-by-field copy."""
    raw_dtype = np.dtype((np.void, arrays[0].itemsize))
    return np.concatenate([array.view(raw_dtype) for array in arrays]).view(
        arrays[0].dtype
    )


class BlockStore:
    """Stores blocks in memory up to ``memory_bytes`` and spills the rest to files in ``folder``."""

    def __init__(self, folder: str, memory_bytes: int, block_rows: int = 1 << 15):
        self.block_rows = block_rows
        self.spilled_bytes = 0
        self._folder = folder
        self._free_bytes = memory_bytes

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", self._folder).removeprefix("file:")
        )

    def put(self, rows: np.ndarray) -> np.ndarray | str:
        """Store a block and return the handle for :meth:`get`."""
        if rows.nbytes <= self._free_bytes:
            self._free_bytes -= rows.nbytes
            return rows
        fs, folder = self._location
        path = f"{folder}/{uuid.uuid4().hex}.block"
        with fs.open_output_stream(path) as file:
            file.write(rows.view(np.uint8))
        self.spilled_bytes += rows.nbytes
        return path

    def get(self, handle: np.ndarray | str, dtype: np.dtype) -> np.ndarray:
        """Remove a block from the store and return it."""
        if isinstance(handle, np.ndarray):
            self._free_bytes += handle.nbytes
            return handle
        fs, _ = self._location
        with fs.open_input_stream(handle) as file:
            content = bytearray(file.read())
        fs.delete_file(handle)
        return np.frombuffer(content, dtype)


class RecordSpool:
    """A write-once, read-once record sequence. Records appended together stay in the same block."""

    def __init__(self, store: BlockStore, dtype: np.dtype):
        self.length = 0
        self._store, self._dtype = store, dtype
        self._handles = deque()
        self._tail, self._tail_rows = [], 0

    def append(self, rows: np.ndarray) -> None:
        """Append records to the spool."""
        if len(rows):
            self._tail.append(rows)
            self._tail_rows += len(rows)
            self.length += len(rows)
            if self._tail_rows >= self._store.block_rows:
                self._flush()

    def read(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Consume the spool block by block, in forward or reverse record order."""
        self._flush()
        next_handle = self._handles.pop if backwards else self._handles.popleft
        blocks = (
            self._store.get(next_handle(), self._dtype)
            for _ in range(len(self._handles))
        )
        return (
            (concat_records([block[::-1]]) for block in blocks) if backwards else blocks
        )

    def _flush(self) -> None:
        if self._tail:
            self._handles.append(self._store.put(concat_records(self._tail)))
            self._tail, self._tail_rows = [], 0


class Cursor:
    """Reads any number of records at a time from a stream of blocks."""

    def __init__(self, blocks: Iterable[np.ndarray], dtype: np.dtype, merges: int = 0):
        self.merges = merges
        self._blocks = iter(blocks)
        self._rows = np.empty(0, dtype)

    def peek(self, count: int) -> np.ndarray:
        """Return up to ``count`` records without advancing the cursor."""
        while (
            len(self._rows) < count and (block := next(self._blocks, None)) is not None
        ):
            self._rows = concat_records([self._rows, block])
        return self._rows[:count]

    def take(self, count: int) -> np.ndarray:
        """Return up to ``count`` records and advance the cursor past them."""
        rows = self.peek(count)
        self._rows = self._rows[count:]
        return rows


class PriorityQueue:
    """An external-memory min-priority queue of records ordered by their ``key`` field.

    Records can be pushed at any time. The smallest, about ``front_rows`` of them, are kept sorted
    in memory. The rest go into a buffer that is flushed as a sorted run when full, and runs are
    merged when there are too many. The ``presorted`` blocks form the initial run.
    """

    def __init__(
        self,
        store: BlockStore,
        dtype: np.dtype,
        presorted: Iterable[np.ndarray] = (),
        front_rows: int | None = None,
    ):
        self._store, self._dtype = store, dtype
        self._front_rows = front_rows or store.block_rows
        self._front = np.empty(0, dtype)
        self._buffer, self._buffer_rows = [], 0
        self._runs = [Cursor(presorted, dtype)]

    def push(self, rows: np.ndarray) -> None:
        """Add records to the queue."""
        if (
            len(self._front)
            and (in_front := rows["key"] < self._front["key"][-1]).any()
        ):
            self._front = _sort_by_key([self._front, rows.compress(in_front)])
            rows = rows.compress(~in_front)
        if len(rows):
            self._buffer.append(rows)
            self._buffer_rows += len(rows)
            if self._buffer_rows >= _BLOCKS_PER_RUN * self._store.block_rows:
                self._store_buffer()

    def peek(self) -> np.ndarray:
        """Return a sorted batch of the smallest records, empty only if the queue is empty."""
        if not len(self._front):
            self._store_buffer()
            self._runs = [run for run in self._runs if len(run.peek(1))]
            if self._runs:
                self._front = _take_smallest(self._runs, self._front_rows)
        return self._front

    def pop(self, count: int) -> np.ndarray:
        """Remove and return the first ``count`` records of the batch from :meth:`peek`."""
        rows, self._front = self._front[:count], self._front[count:]
        return rows

    def pop_below(self, key: int) -> Iterator[np.ndarray]:
        """Remove and yield the records with keys less than ``key``, in sorted blocks."""
        while count := np.searchsorted(self.peek()["key"], key):
            yield self.pop(count)

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all records, in sorted blocks."""
        while count := len(self.peek()):
            yield self.pop(count)

    def _store_buffer(self) -> None:
        if not self._buffer:
            return
        rows = _sort_by_key(self._buffer)
        block_rows = self._store.block_rows
        self._buffer, self._buffer_rows = [], 0
        spool = RecordSpool(self._store, self._dtype)
        for start in range(0, len(rows), block_rows):
            spool.append(rows[start : start + block_rows])
        self._runs.append(Cursor(spool.read(), self._dtype))
        if len(self._runs) > _MAX_RUNS:
            self._merge_short_runs()

    def _merge_short_runs(self) -> None:
        self._runs.sort(key=lambda run: run.merges)
        short_runs, self._runs = (
            self._runs[: _MAX_RUNS // 2],
            self._runs[_MAX_RUNS // 2 :],
        )
        spool = RecordSpool(self._store, self._dtype)
        while len(rows := _take_smallest(short_runs, self._store.block_rows)):
            spool.append(rows)
        self._runs.append(
            Cursor(spool.read(), self._dtype, sum(run.merges + 1 for run in short_runs))
        )


def _sort_by_key(arrays: Sequence[np.ndarray]) -> np.ndarray:
    rows = concat_records(arrays)
    return rows.take(np.argsort(rows["key"], kind="stable"))


def _take_smallest(runs: Sequence[Cursor], count: int) -> np.ndarray:
    """Remove and return approximately the ``count`` smallest records across sorted runs.

    The cutoff key is chosen from evenly spaced samples of each run's head. It never exceeds the
    last key of a head whose run has more records.
    """
    n_samples = min(count, _SAMPLES_PER_RUN_HEAD)
    stride = count // n_samples
    heads = [run.peek(n_samples * stride)["key"] for run in runs]
    samples = np.sort(np.concatenate([keys[stride - 1 :: stride] for keys in heads]))
    if len(samples) >= n_samples:
        heads = [
            keys[: np.searchsorted(keys, samples[n_samples - 1], "right")]
            for keys in heads
        ]
    return _sort_by_key(
        [run.take(len(keys)) for run, keys in zip(runs, heads, strict=True)]
    )
