"""Test SimHash fingerprints, bit-sliced Hamming distances and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from stayscout.llm.bit_slices import find_close_pairs
from stayscout.llm.components import EDGE_SCHEMA, with_components
from stayscout.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)
from stayscout.llm.workspace import workspace
from stayscout.session import session_settings
from stayscout.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    content,
    edited,
    find_connected_components,
    generate_text,
    collect_checked_results,
)
from tests.support import to_tuples

ROWS = [
    *((n, edited(generate_text(n % 3, 1500), n, n // 3)) for n in range(45)),
    (50, "Same  WORDS"),
    (51, "same\nwords"),
    *EDGE_CASE_ROWS,
]


def compute_reference_fingerprint(text: bytes) -> int:
    words = text.lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), seed=42) for i in shingle_starts
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def is_within_hamming_distance(left: int, right: int, radius: int = 3) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= radius


def generate_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(count)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(64), rng.randrange(7)) for _ in range(count))
    return list(
        {rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_pair_search_matches_brute_force_per_bucket(radius):
    fingerprints = generate_clustered_fingerprints(
        200
    ) + generate_clustered_fingerprints(201)
    buckets = np.searchsorted(
        [1, 65, 66, 130], np.arange(len(fingerprints)), side="right"
    )
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    actual = zip(
        *find_close_pairs(np.array(fingerprints, np.uint64), bucket_ends, radius),
        strict=True
    )
    assert sorted(actual) == [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if buckets[i] == buckets[j]
        and is_within_hamming_distance(fingerprints[i], fingerprints[j], radius)
    ]


def test_groups_near_duplicates_and_keeps_first_row_per_group(spark):
    documents_df = create_documents_df(spark, ROWS)
    results = collect_checked_results(group_near_duplicates(documents_df), ROWS)
    fingerprints = [compute_reference_fingerprint(content(row)) for row in results]
    indices = range(len(results))
    edges = [
        (i, j)
        for i, j in combinations(indices, 2)
        if is_within_hamming_distance(fingerprints[i], fingerprints[j])
    ]
    roots = find_connected_components(indices, edges)
    assert any(fingerprints[i] != fingerprints[j] for i, j in edges)
    for index, row in enumerate(results):
        root_row = results[roots[index]]
        assert (row["fingerprint"] % 2**64, row["component_id"]) == (
            fingerprints[index],
            root_row["doc_id"],
        )
        assert row["is_first"] == (row["place"] == root_row["place"])

    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    collect_checked_results(
        deduped_df,
        [(results[i]["doc_id"], results[i]["text"]) for i in set(roots.values())],
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = [value - 2**63 for value in generate_clustered_fingerprints(900)]
    nodes_df = create_small_df(spark, [(value,) for value in fingerprints], "node long")
    small_batch_settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    with workspace(spark) as ws, session_settings(spark, small_batch_settings):
        edges = to_tuples(find_near_duplicate_edges(nodes_df, 3, 40, ws))
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair)
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, reference_edges
    )


def test_finds_connected_components_when_edges_span_multiple_tasks(spark):
    nodes = random.Random(3).sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61], strict=True),
        *((nodes[70], n) for n in nodes[70:180]),
    ]
    nodes_df = create_small_df(spark, [(node,) for node in nodes], "node long")
    with workspace(spark) as ws:
        components_df = with_components(
            nodes_df, create_small_df(spark, edges, EDGE_SCHEMA), ws, links_per_task=25
        )
        assert dict(to_tuples(components_df)) == find_connected_components(nodes, edges)
