"""Minimizer-based prefilter that finds the pieces of a corpus that may contain duplicate windows.

A window is a fixed number of consecutive symbols (bytes or words). Its anchor, or minimizer, is the
shorter n-gram within it that has the minimum hash, so identical windows have identical anchors
regardless of position. Consecutive windows sharing an anchor form a piece. If no other piece has
that anchor, all its windows are unique. The filter has no false negatives and shuffles one narrow
row per piece instead of the text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from xxhash import xxh3_64_intdigest

from stayscout.llm.batches import apply_to_rows, find_run_starts, explode_arrays
from stayscout.llm.workspace import Workspace, in_table, skew_join_aggregate

_PIECE_FIELDS = ("start", "windows", "repeats", "anchor", "digest")
_WINDOWS_PER_BATCH = 1 << 17
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Chunker:
    """Splits a text into pieces. ``symbols`` converts its bytes to an array of unsigned integers.

    A piece covers ``windows`` consecutive windows from offset ``start``. Its ``digest`` hashes
    their symbols plus ``margin`` symbols on each side. In periodic text, consecutive identical
    pieces are run-length encoded, with the count in ``repeats``.
    """

    symbols: Callable[[bytes], np.ndarray]
    window: int
    anchor_length: int
    margin: int = 0

    def __call__(self, content: bytes) -> tuple[np.ndarray, ...] | None:
        symbols = self.symbols(content)
        offsets = range(0, len(symbols) - self.window + 1, _WINDOWS_PER_BATCH)
        batches = [self._pieces_from(symbols, offset) for offset in offsets]
        return tuple(map(np.concatenate, zip(*batches, strict=True))) or None

    def _pieces_from(self, symbols: np.ndarray, offset: int) -> tuple[np.ndarray, ...]:
        batch = symbols[offset : offset + _WINDOWS_PER_BATCH + self.window - 1]
        hashes = rolling_hashes(batch, self.anchor_length)
        minimizers = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        for _, step in _doubling_steps(self.window - self.anchor_length + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        starts = find_run_starts(minimizers)
        windows = _segment_lengths(starts, len(minimizers))
        anchors = hashes[minimizers[starts] & _LOW_32_BITS_MASK].view(np.int64)
        starts += offset
        digests = self._digests(symbols, starts, windows)
        run_starts = find_run_starts(digests)
        repeats = _segment_lengths(run_starts, len(digests))
        return (
            starts[run_starts],
            windows[run_starts],
            repeats,
            anchors[run_starts],
            digests[run_starts].view(np.int64),
        )

    def _digests(
        self, symbols: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        left_margins = np.minimum(starts, self.margin)
        stops = starts + windows + (self.window - 1 + self.margin)
        slices = map(slice, (starts - left_margins).tolist(), stops.tolist())
        contents = map(symbols.data.__getitem__, slices)
        seeds = (left_margins << 32 | windows).tolist()
        return np.fromiter(map(xxh3_64_intdigest, contents, seeds), np.uint64)


def rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every ``length`` consecutive symbols."""
    hashes = symbols.astype(np.uint64)
    for width, step in _doubling_steps(length):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
            + hashes[step:]
        )
    return (hashes ^ hashes >> 32) * np.uint64(_HASH_MULTIPLIER)


def find_shared_pieces(
    texts: DataFrame,
    chunker: Chunker,
    workspace: Workspace,
    materialize: Callable = in_table,
) -> DataFrame:
    """Return the pieces of ``content`` whose anchor occurs more than once, with the other columns.

    A piece is ``contested`` if it shares its anchor with a piece that has a different digest.
    The pieces are read twice, so the ``materialize`` context manager persists them for both reads.
    """
    schema = ", ".join(f"{name} array<long>" for name in _PIECE_FIELDS)
    keys = [name for name in texts.columns if name != "content"]
    chunked = texts.select(
        *keys, apply_to_rows(chunker, schema, col("content")).alias("pieces")
    )
    with materialize(
        chunked.select(*keys, explode_arrays(col("pieces"), *_PIECE_FIELDS))
    ) as pieces:
        anchors = pieces.groupBy("anchor").agg(
            F.sum("repeats").alias("count"),
            (F.min("digest") != F.max("digest")).alias("contested"),
        )
        return workspace.save(
            skew_join_aggregate(
                pieces, anchors.filter("count > 1").drop("count"), "anchor"
            )
        )


def deduplicate_pieces(pieces: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Keep each piece's first occurrence by ``keys`` and ``start``, and count its ``copies``."""
    dedup_keys = ("anchor", "digest", "windows", "contested")
    first_occurrence = F.min(struct(*keys, "start")).alias("first")
    deduplicated = pieces.groupBy(*dedup_keys).agg(
        first_occurrence, F.sum("repeats").alias("copies")
    )
    return deduplicated.select("first.*", *dedup_keys, "copies")


def _doubling_steps(length: int) -> Iterator[tuple[int, int]]:
    """Yield (width, step) pairs that grow a window from 1 to ``length``, at most 2x per step."""
    width = 1
    while width < length:
        step = min(width, length - width)
        yield width, step
        width += step


def _segment_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([starts[1:], [end]]) - starts
