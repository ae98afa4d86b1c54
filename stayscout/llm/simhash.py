"""Group near-duplicate texts by the Hamming distance between their SimHash fingerprints.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. The 64 bits are
divided into ``radius + 2`` blocks, so two fingerprints within the radius match on at least two
blocks and share the bucket keyed by those bits. Oversized buckets are split the same way on their
remaining bits until all fit the size limit, without losing any edge. Comparisons within a bucket
are bit-sliced.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from stayscout.llm.batches import apply_to_rows, rebatch_by_key
from stayscout.llm.bit_slices import unpack_bits, find_close_pairs
from stayscout.llm.components import EDGE_SCHEMA, stars, with_components
from stayscout.llm.documents import DOCUMENT_KEY, join_results, key_columns, text_bytes
from stayscout.llm.workspace import (
    Workspace,
    skew_join_aggregate,
    materialize_result,
    union,
    workspace,
)

_HASH_SEED = 42


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Group near-duplicates, adding ``fingerprint``, ``component_id`` and ``is_first``.

    Documents are connected if their fingerprints differ in at most ``radius`` bits.
    ``component_id`` is the minimum id in the connected component, null only if all its ids are
    null. ``is_first`` flags the component's earliest document, including any duplicate rows of it.
    Texts without words, including null texts, have fingerprint 0 and are matched like any others.
    ``bucket_size`` limits the work per bucket and does not affect the result. See
    :mod:`stayscout.llm.documents` for other edge cases.
    """
    groups = _compute_duplicate_groups(documents, shingle_words, radius, bucket_size)
    columns = ("fingerprint", "component_id", "is_first")
    return join_results(
        documents, groups, lambda result: {name: result[name] for name in columns}
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Keep exactly one row per group of :func:`group_near_duplicates`: its earliest document.

    If several rows share that document's id and text, an arbitrary one is kept.
    """
    first_docs = _compute_duplicate_groups(
        documents, shingle_words, radius, bucket_size
    ).filter("is_first")
    unique_docs = documents.select(
        *key_columns(), struct("*").alias("row")
    ).dropDuplicates(list(DOCUMENT_KEY))
    return unique_docs.join(first_docs, list(DOCUMENT_KEY)).select("row.*")


def fingerprint(content: Column, shingle_words: int) -> Column:
    """Compute the SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words joined
    by spaces, or all words if the text is shorter.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        majority = unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        return int.from_bytes(
            np.packbits(majority, bitorder="little"), "little", signed=True
        )

    return apply_to_rows(compute_simhash, "long", content)


def find_near_duplicate_edges(
    nodes: DataFrame, radius: int, bucket_size: int, work: Workspace
) -> DataFrame:
    """Return edges that connect near-duplicate fingerprints (``node``).

    The connected components are the same as if every pair within ``radius`` had an edge.
    """
    if not 0 <= radius <= 12:
        raise ValueError("radius must be between 0 and 12")

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            buckets = batch["bucket"].to_numpy()
            hashes = batch["node"].to_numpy()
            stops = np.searchsorted(buckets, buckets, side="right")
            left, right = find_close_pairs(hashes.view(np.uint64), stops, radius)
            yield pa.record_batch(
                list(stars(hashes[left], hashes[right])), ["node", "parent"]
            )

    # A bucket of more than 2 ** radius fingerprints always has enough unmasked bits to be split.
    entries = _assign_buckets(nodes, radius, max(bucket_size, 1 << radius), work)
    return (
        entries.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_bucket_edges, EDGE_SCHEMA)
    )


def _compute_duplicate_groups(
    documents: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    node = fingerprint(text_bytes(), shingle_words).alias("node")
    with workspace(documents.sparkSession) as work:
        fingerprints = work.save(
            documents.select(*key_columns(), "doc_id", node).distinct()
        )
        edges = find_near_duplicate_edges(
            fingerprints.select("node").distinct(), radius, bucket_size, work
        )
        members = with_components(fingerprints, edges, work)
        first_docs = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id"),
            F.min(struct(*DOCUMENT_KEY)).alias("first"),
        )
        return materialize_result(
            skew_join_aggregate(members, first_docs, "component").select(
                *DOCUMENT_KEY,
                col("node").alias("fingerprint"),
                "component_id",
                (struct(*DOCUMENT_KEY) == col("first")).alias("is_first"),
            )
        )


def _assign_buckets(
    nodes: DataFrame, radius: int, max_size: int, work: Workspace
) -> DataFrame:
    """Return (bucket, node) rows such that any two nodes within ``radius`` share a bucket.

    Each bucket holds 2 to ``max_size`` nodes.
    """
    initial_masks = lit(_expand_masks(0, radius, agreeing=2)).cast("array<long>")
    expand_mask = partial(_expand_masks, radius=radius, agreeing=1)
    entries = nodes.select("node", explode(initial_masks).alias("mask"))
    bucket_key, assignments = ["mask", "bits"], []
    while True:
        entries = entries.withColumn("bits", col("node").bitwiseAND(col("mask")))
        bucket_sizes = entries.groupBy(bucket_key).count().filter("count > 1")
        entries = work.save(skew_join_aggregate(entries, bucket_sizes, bucket_key))
        within_limit = entries.filter(col("count") <= max_size)
        assignments.append(
            within_limit.select(xxhash64(*bucket_key).alias("bucket"), "node")
        )
        oversized = entries.filter(col("count") > max_size)
        if oversized.isEmpty():
            return union(assignments)
        masks = apply_to_rows(expand_mask, "array<long>", col("mask"))
        entries = oversized.select("node", explode(masks).alias("mask")).distinct()


def _expand_masks(mask: int, radius: int, agreeing: int) -> list[int]:
    """Return signed masks that extend ``mask`` by ``agreeing`` blocks of bits.

    Values within ``radius`` that match on ``mask`` also match on at least one returned mask.
    """
    bits = [*(1 << n for n in range(63)), -(1 << 63)]
    unmasked = [bit for bit in bits if not int(mask) & bit]
    blocks = [
        sum(unmasked[offset :: radius + agreeing])
        for offset in range(radius + agreeing)
    ]
    return [int(mask) | sum(selected) for selected in combinations(blocks, agreeing)]
