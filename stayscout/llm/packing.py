"""Pack documents into fixed-length training sequences, keeping similar documents apart.

Uses best-fit bin packing with conflicts, placing the hardest pieces first. Open bins are sorted by
remaining capacity and keep bitmasks of the duplicate clusters they contain and the sources that
have reached their limit. Each piece goes into the tightest-fitting bin that has no conflict.

Pieces are hash-partitioned into shards of a few thousand, which are packed independently. Each
shard is a representative sample, so a dominant source or cluster is spread across all shards.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stayscout.llm.workspace import materialize_result

_BINS_PER_SHARD = 1 << 24
_COPIES_PER_ROW = 4096


@dataclass
class _BinState:
    clusters: int = 0
    full_sources: int = 0
    source_counts: Counter = field(default_factory=Counter)


def pack_documents(
    documents: DataFrame,
    length: Column,
    cluster: Column,
    capacity: int = 2048,
    max_per_source: int = 3,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack documents into bins of ``capacity`` tokens, returning one row per document piece.

    ``length`` is a row's token count and ``cluster`` its duplicate cluster. Only documents longer
    than a bin are split, into full-size pieces and a remainder. A bin holds at most one piece per
    cluster and at most ``max_per_source`` pieces per ``source``.

    The result has ``doc_id``, ``source``, ``cluster``, ``start`` (the piece's first token),
    ``n_tokens``, ``bin_id`` and ``bin_offset``; other input columns are dropped. A null, zero or
    negative length yields one empty piece with no bin. Null sources and clusters never conflict.
    Null ids, duplicate ids and duplicate rows are packed normally. Ties go to the bin opened first,
    and the result is independent of input partitioning.
    """
    if (
        min(capacity, max_per_source, shard_pieces) < 1
        or shard_pieces > _BINS_PER_SHARD // 2
    ):
        raise ValueError(
            "capacity, per_source and shard_pieces must be positive and moderate"
        )
    doc_lengths = documents.select(
        "doc_id",
        "source",
        cluster.alias("cluster"),
        greatest(length.cast("long"), lit(0)).alias("length"),
    )
    doc_counts = materialize_result(doc_lengths.groupBy(*doc_lengths.columns).count())
    n_pieces = col("count") * greatest(ceil(col("length") / capacity), lit(1))
    n_shards = (doc_counts.agg(F.sum(n_pieces)).first()[0] or 0) // shard_pieces + 1
    pieces = _split_into_pieces(doc_counts, capacity)
    null_long = lit(None).cast("long")
    output_template = pieces.drop("lot").withColumns(
        {"bin_id": null_long, "bin_offset": null_long}
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        first_bin_id = shard["shard"][0].as_py() * _BINS_PER_SHARD
        orderings = (
            shard.take(order)
            for order in _candidate_orderings(shard, capacity, max_per_source)
        )
        packings = (
            (
                rows,
                list(
                    pack_best_fit(_packing_constraints(rows), capacity, max_per_source)
                ),
            )
            for rows in orderings
        )
        shard, placements = min(
            packings, key=lambda packing: len({index for index, _ in packing[1]})
        )
        padding = [None] * (len(shard) - len(placements))
        bin_ids = pa.array(
            [first_bin_id + index for index, _ in placements] + padding, pa.int64()
        )
        offsets = pa.array([offset for _, offset in placements] + padding, pa.int64())
        shard = shard.drop_columns(["lot", "shard"])
        return shard.append_column("bin_id", bin_ids).append_column(
            "bin_offset", offsets
        )

    sharded = pieces.withColumn("shard", pmod("lot", lit(n_shards)))
    return sharded.groupBy("shard").applyInArrow(
        pack_shard, output_template.schema.toNullable()
    )


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield (bin index, offset) per (size, source mask, cluster mask). Zero masks never conflict."""
    bins: list[_BinState] = []
    open_bins: list[tuple[int, int]] = []
    for size, source_mask, cluster_mask in pieces:
        for position in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            candidate = bins[open_bins[position][1]]
            if not (
                candidate.full_sources & source_mask
                or candidate.clusters & cluster_mask
            ):
                remaining, bin_index = open_bins.pop(position)
                break
        else:
            remaining, bin_index = capacity, len(bins)
            bins.append(_BinState())
        target_bin = bins[bin_index]
        target_bin.clusters |= cluster_mask
        target_bin.source_counts[source_mask] += 1
        if target_bin.source_counts[source_mask] == max_per_source:
            target_bin.full_sources |= source_mask
        if remaining > size:
            insort(open_bins, (remaining - size, bin_index))
        yield bin_index, capacity - remaining


def _split_into_pieces(doc_counts: DataFrame, capacity: int) -> DataFrame:
    """Split documents into pieces, each with a hash ``lot`` that differs even for duplicate rows."""
    last_copy = col("count") - 1
    batch_starts = sequence(lit(0), last_copy, lit(_COPIES_PER_ROW))
    copy_indexes = sequence(
        "first_copy", least(col("first_copy") + _COPIES_PER_ROW - 1, last_copy)
    )
    piece_starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    return (
        doc_counts.withColumn("first_copy", explode(batch_starts))
        .repartition(*doc_counts.columns, "first_copy")
        .withColumn("copy", explode(copy_indexes))
        .withColumn("start", explode(piece_starts))
        .select(
            "doc_id",
            "source",
            "cluster",
            "start",
            least(col("length") - col("start"), lit(capacity)).alias("n_tokens"),
            xxhash64("doc_id", "source", "cluster", "length", "copy", "start").alias(
                "lot"
            ),
        )
    )


def _candidate_orderings(
    shard: pa.Table, capacity: int, max_per_source: int
) -> list[np.ndarray]:
    """Return two orderings: by size, and by size plus the fraction of bins blocked by conflicts.

    Sorting by size alone leaves a dominant source's small pieces until no bin can accept them; the
    second ordering groups similarly sized pieces by source. Empty pieces sort last.
    """
    sizes = shard["n_tokens"].to_numpy()
    blocked_bins = np.zeros(len(shard))
    for name, limit in (("source", max_per_source), ("cluster", 1)):
        codes = _factorize(shard[name])
        blocked_bins += np.bincount(codes)[codes] * (codes > 0) / limit
    difficulty = sizes / capacity + blocked_bins / max(sizes.sum() / capacity, 1)
    return [
        np.lexsort((shard["lot"].to_numpy(), -key, sizes == 0))
        for key in (sizes, difficulty)
    ]


def _packing_constraints(shard: pa.Table) -> Iterator[tuple[int, int, int]]:
    sizes = filter(None, shard["n_tokens"].to_pylist())
    return zip(
        sizes,
        _to_bitmasks(shard["source"]),
        _to_bitmasks(shard["cluster"]),
        strict=False,
    )


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode a shard's distinct values as integers starting at 1, with 0 for null."""
    return pd.factorize(pd.Series(values.to_pylist(), dtype=object))[0] + 1


def _to_bitmasks(values: pa.ChunkedArray) -> list[int]:
    return [1 << code if code else 0 for code in _factorize(values).tolist()]
