"""Removing blocks of lines that the corpus repeats, with built-in functions only.

Each text is cut into chunks of lines where a rolling hash of the line hashes has a local minimum.
A boundary thus depends only on the few lines around it, and a shared block is cut alike wherever
it stands. Hashes of the chunks find those that may repeat; their bytes then decide.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stayscout.llm.documents import DOCUMENT_KEY, join_results, key_columns
from stayscout.llm.workspace import skew_join_aggregate, materialize_result, workspace


def remove_repeated_chunks(
    documents: DataFrame, window_lines: int = 2, min_lines: int = 2
) -> DataFrame:
    """Add ``kept_text``, ``n_removed_chunks`` and ``n_removed_lines``.

    A chunk is removed if the same bytes form a chunk of an earlier document, or an earlier chunk
    of the same one. The remaining chunks are joined by line feeds. A text of fewer than
    ``min_lines`` lines and a chunk of mere white space always stay, and a null text stays null.
    Of two rows with the same id and text neither is earlier. The order of documents and the other
    rules for odd rows are those of :mod:`stayscout.llm.documents`.
    """
    chunks = split_line_chunks(col("text"), window_lines, min_lines)
    removals = _find_duplicate_chunks(documents, chunks, min_lines)

    def without(all_chunks: Column, removed: Column) -> Column:
        kept = array_except(sequence(lit(0), size(all_chunks) - 1), removed)
        return array_join(transform(kept, lambda index: all_chunks[index]), "\n")

    def results(found: Column) -> dict[str, Column]:
        rewritten = _let(
            chunks, lambda all_chunks: without(all_chunks, found["chunks"])
        )
        return {
            "kept_text": when(found.isNull(), col("text")).otherwise(rewritten),
            "n_removed_chunks": coalesce(array_size(found["chunks"]), lit(0)).cast(
                "long"
            ),
            "n_removed_lines": coalesce(found["lines"], lit(0)),
        }

    return join_results(documents, removals, results)


def split_line_chunks(
    text: Column, window_lines: int = 2, min_lines: int = 2
) -> Column:
    """The chunks of a text, which joined by line feeds give the text again.

    The rolling hash covers ``window_lines`` lines. A chunk has at least ``min_lines`` lines, if
    the text has as many, and ``2 * min_lines - 1`` on average.
    """
    if window_lines < 1 or min_lines < 2:
        raise ValueError("window_lines must be at least 1, and min_lines at least 2")

    def cut(lines: Column) -> Column:
        hashes = transform(lines, lambda line: xxhash64(line))
        rolled = _let(hashes, lambda values: _rolling_hashes(values, window_lines))
        stops = _let(rolled, lambda values: _local_minima(values, min_lines))
        return _let(
            concat(stops, array(size(lines))), lambda ends: _join_lines(lines, ends)
        )

    return _let(split(text, "\n"), cut)


def _find_duplicate_chunks(
    documents: DataFrame, chunks: Column, min_lines: int
) -> DataFrame:
    """Per document: the indexes of the ``chunks`` to remove, and the number of their ``lines``."""
    lines = size(split("chunk", "\n"))
    place = struct(*DOCUMENT_KEY, "index")
    candidates = (
        documents.select(*key_columns(), "text")
        .select(*DOCUMENT_KEY, posexplode(chunks).alias("index", "chunk"))
        .filter((lines >= min_lines) & col("chunk").rlike(r"\S"))
        .withColumn("hash", xxhash64("chunk"))
    )
    repeated = candidates.groupBy("hash").count().filter("count > 1").select("hash")
    with workspace(documents.sparkSession) as work:
        suspects = work.save(skew_join_aggregate(candidates, repeated, "hash"))
        originals = suspects.groupBy("chunk").agg(F.min(place).alias("first"))
        copies = skew_join_aggregate(suspects, originals, "chunk").filter(
            place != col("first")
        )
        return materialize_result(
            copies.select(*DOCUMENT_KEY, "index", lines.alias("lines"))
            .distinct()
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_list("index").alias("chunks"), F.sum("lines").alias("lines"))
        )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """A cyclic polynomial: each line's hash, combined with the rotated hashes of those before."""

    def roll(own: Column, index: Column) -> Column:
        for back in range(1, window):
            older = coalesce(get(hashes, index - back), lit(0))
            rotated = shiftleft(older, back).bitwiseOR(
                shiftrightunsigned(older, 64 - back)
            )
            own = own.bitwiseXOR(rotated)
        return own

    return transform(hashes, roll)


def _local_minima(values: Column, spacing: int) -> Column:
    """The positions after the local minima, ``spacing`` or more from each other and the ends."""

    def stop_after(value: Column, index: Column) -> Column:
        has_room = (index + 1).between(spacing, size(values) - spacing)
        is_least = (
            (value < get(values, index - step)) & (value <= get(values, index + step))
            for step in range(1, spacing)
        )
        return when(reduce(lambda both, one: both & one, is_least, has_room), index + 1)

    return F.filter(transform(values, stop_after), lambda stop: stop.isNotNull())


def _join_lines(lines: Column, stops: Column) -> Column:
    def chunk(stop: Column, index: Column) -> Column:
        start = coalesce(get(stops, index - 1), lit(0))
        return array_join(F.slice(lines, start + 1, stop - start), "\n")

    return transform(stops, chunk)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Used directly inside a lambda, it would be evaluated per element."""
    return transform(array(value), body)[0]
