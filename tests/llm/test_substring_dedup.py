"""Test that deduplication via compacted paths removes exactly the later occurrences of each word window."""

import random

import pytest
from pyspark.sql.functions import col

from stayscout.llm import substring_dedup
from stayscout.llm.documents import select_keyed_texts
from stayscout.llm.substring_dedup import (
    find_path_occurrences,
    remove_repeated_passages,
    find_candidate_pieces,
)
from stayscout.llm.workspace import workspace
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    content,
    edited,
    generate_text,
    collect_checked_results,
    find_true_runs,
)
from tests.support import assert_same_rows


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    first_occurrences = {}
    for row in collect_checked_results(
        remove_repeated_passages(create_documents_df(spark, rows), window), rows
    ):
        words = content(row).split()
        removed_mask = [False] * len(words)
        for i in range(len(words) - window + 1):
            position = (row["place"], i)
            if (
                first_occurrences.setdefault(tuple(words[i : i + window]), position)
                < position
            ):
                removed_mask[i : i + window] = [True] * window
        expected_bytes = b" ".join(
            word
            for word, is_removed in zip(words, removed_mask, strict=True)
            if not is_removed
        )
        assert (row["n_words"], row["removed_spans"]) == (
            len(words),
            find_true_runs(removed_mask),
        )
        assert row["kept_text"] == expected_bytes.decode()


def test_matches_brute_force_on_duplicates_edits_and_edge_cases(spark):
    original = generate_text("original", 600)
    texts = [
        *(edited(original, seed % 8, 10) for seed in range(12)),
        original.replace(" ", " \n\t"),
        *(
            f"{marker} {generate_text('just enough', 20)} {marker} {generate_text('too few', 19)}"
            for marker in "12"
        ),
        " ".join([generate_text("refrain", 25)] * 4),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(reversed(texts)), *EDGE_CASE_ROWS], 20
    )


@pytest.mark.parametrize("window", [1, 9])
def test_matches_brute_force_on_graph_with_branches_and_cycles(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(30)]
    assert_matches_brute_force(spark, rows, window)


def test_shared_passage_is_compacted_into_paths_split_at_branch_point(spark):
    words = generate_text("passage", 300).split()
    texts = [["first", *words], ["a", "b", *words, "c"], [*words[:100], "away"]]
    keyed_df = select_keyed_texts(
        create_documents_df(
            spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
        )
    )
    with workspace(spark) as ws:
        occurrences_df = find_path_occurrences(
            find_candidate_pieces(keyed_df, 20, ws), keyed_df, 20, ws
        )
        assert_same_rows(
            occurrences_df.select(
                "id", "start", "stop", col("source.start").alias("source")
            ),
            [
                (0, 1, 101, 1),
                (1, 2, 102, 1),
                (2, 0, 100, 1),
                (0, 82, 301, 82),
                (1, 83, 302, 82),
            ],
        )


def test_hash_collisions_do_not_remove_distinct_passages(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "xxh3_64_intdigest", len)
    rows = [(1, "a bb ccc dddd"), (2, "w xx yyy zzzz"), (3, "a bb ccc dddd")]
    results = collect_checked_results(
        remove_repeated_passages(create_documents_df(spark, rows), 3), rows
    )
    assert [row["kept_text"] for row in results] == [
        "a bb ccc dddd",
        "w xx yyy zzzz",
        "",
    ]
