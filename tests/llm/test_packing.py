"""Test that packing assigns each token exactly once, to the best-fit bin with no conflicts."""

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stayscout.llm.packing import pack_best_fit, pack_documents
from stayscout.llm.sequences import pack_texts
from stayscout.sources.tables import create_small_df
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, to_records

BITS = st.sampled_from([0, 1, 2, 4])


def validate_bins(pieces: list[dict], capacity: int) -> dict[int, list[dict]]:
    bins = defaultdict(list)
    for piece in pieces:
        assert (piece["bin_id"] is None) == (piece["n_tokens"] == 0)
        if piece["n_tokens"]:
            bins[piece["bin_id"]].append(piece)
    for bin_pieces in bins.values():
        used_tokens = 0
        for piece in sorted(bin_pieces, key=lambda piece: piece["bin_offset"]):
            assert piece["bin_offset"] == used_tokens
            used_tokens += piece["n_tokens"]
        assert used_tokens <= capacity
        for column, limit in (("source", 3), ("cluster", 1)):
            counts = Counter(
                piece[column] for piece in bin_pieces if piece[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return bins


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS)), st.integers(1, 3))
def test_best_fit_selects_fullest_compatible_bin(pieces, max_per_source):
    bins = []
    for piece, assignment in zip(
        pieces, pack_best_fit(pieces, 10, max_per_source), strict=True
    ):
        size, source, cluster = piece
        compatible_bins = [
            (index, sum(other[0] for other in bin_pieces))
            for index, bin_pieces in enumerate(bins)
            if sum(other[0] for other in bin_pieces) + size <= 10
            and sum(other[1] == source != 0 for other in bin_pieces) < max_per_source
            and not any(other[2] == cluster != 0 for other in bin_pieces)
        ]
        assert assignment == max(
            compatible_bins, key=lambda candidate: candidate[1], default=(len(bins), 0)
        )
        bins += [[]] * (not compatible_bins)
        bins[assignment[0]].append(piece)


def test_packing_skewed_sources_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(4)
    rows = [
        (
            n,
            "hot" if n % 3 == 0 else f"s{n % 17}",
            n // 2,
            int(rng.lognormvariate(5, 1)),
        )
        for n in range(6000)
    ]
    documents_df = create_small_df(
        spark, rows, "doc_id long, source string, twin long, tokens long"
    )
    pieces, multi_partition_pieces = (
        to_records(
            pack_documents(
                documents_df.repartition(n), col("tokens"), col("twin"), 1000, 3, 1500
            )
        )
        for n in (1, 7)
    )
    assert_same_rows(pieces, multi_partition_pieces)
    tokens_by_doc = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert (
            piece["start"] == tokens_by_doc[piece["doc_id"]]
            and piece["start"] % 1000 == 0
        )
        tokens_by_doc[piece["doc_id"]] += piece["n_tokens"]
    assert tokens_by_doc == {row[0]: row[3] for row in rows}
    assert tokens_by_doc.total() > 0.97 * 1000 * len(validate_bins(pieces, 1000))


def test_duplicate_rows_are_spread_across_shards_and_nulls_never_conflict(spark):
    rows = [(1, "s", "same", 10)] * 5000 + [(None, None, None, 1)] * 40
    rows += [(2, "s", "c", None), (3, "s", "c", -4)]
    documents_df = create_small_df(
        spark, rows, "doc_id long, source string, twin string, tokens long"
    )
    pieces = to_records(
        pack_documents(documents_df, col("tokens"), col("twin"), 100, shard_pieces=1000)
    )
    assert len(pieces) == len(rows) and len(bins := validate_bins(pieces, 100)) == 5000
    assert max(Counter(bin_id >> 24 for bin_id in bins).values()) < 1000


def test_concatenated_pieces_reconstruct_documents(spark):
    pieces = to_records(pack_texts(create_documents_df(spark, EDGE_CASE_ROWS), 64))
    validate_bins(pieces, 64)
    parts_by_doc = defaultdict(dict)
    doc_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert len(piece["text"].encode().split()) == piece["n_tokens"]
        parts_by_doc[piece["doc_id"], piece["cluster"]][piece["start"]] = piece["text"]
        doc_counts[piece["doc_id"], piece["cluster"]] += piece["start"] == 0
    reconstructed = {
        (key[0], "".join(parts.values())): doc_counts[key]
        for key, parts in parts_by_doc.items()
    }
    assert reconstructed == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
