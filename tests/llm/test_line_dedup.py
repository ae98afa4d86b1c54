"""Test that line chunks are deduplicated at any offset without running Python on executors."""

import re

import pytest
from pyspark.sql.functions import col, lit

from stayscout.llm import line_dedup
from stayscout.llm.line_dedup import split_line_chunks, remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_checked_results,
)

BLOCK = generate_text("block", 300, words_per_line=5)
SHIFTED = [
    (
        n,
        f"{generate_text(n, 5 * n + 1, words_per_line=5)}\n{BLOCK}\n{generate_text(-n - 1, 9, words_per_line=5)}",
    )
    for n in range(12)
]


@pytest.mark.parametrize(("window_lines", "min_lines"), [(2, 2), (3, 4)])
def test_removes_duplicate_chunks_and_keeps_first_occurrence(
    spark, window_lines, min_lines
):
    rows = [
        *SHIFTED,
        (20, f"{BLOCK}\n{BLOCK}"),
        (21, "\n\n"),
        (22, "\n\n"),
        (23, "one"),
        *EDGE_CASE_ROWS,
    ]
    deduped_df = remove_repeated_chunks(
        create_documents_df(spark, rows), window_lines, min_lines
    )
    chunks_col = split_line_chunks(col("text"), window_lines, min_lines)
    first_occurrences = {}
    for row in collect_checked_results(
        deduped_df.withColumn("chunks", chunks_col), rows
    ):
        if row["text"] is None:
            assert (row["kept_text"], row["n_removed_lines"]) == (None, 0)
            continue
        assert "\n".join(row["chunks"]) == row["text"]
        kept_chunks, removed_chunks = [], []
        for i, chunk in enumerate(row["chunks"]):
            meets_min_lines = chunk.count("\n") + 1 >= min_lines
            assert meets_min_lines or chunk == row["text"]
            is_duplicate = first_occurrences.setdefault(chunk, (row["place"], i)) < (
                row["place"],
                i,
            )
            (
                removed_chunks
                if is_duplicate and meets_min_lines and chunk.strip()
                else kept_chunks
            ).append(chunk)
        assert (row["kept_text"], row["n_removed_chunks"]) == (
            "\n".join(kept_chunks),
            len(removed_chunks),
        )
        assert row["n_removed_lines"] == sum(
            chunk.count("\n") + 1 for chunk in removed_chunks
        )


def test_removes_shifted_block_and_keeps_unique_lines_without_python_udfs(
    spark, capsys
):
    deduped_df = remove_repeated_chunks(create_documents_df(spark, SHIFTED))
    first_row, *later_rows = collect_checked_results(deduped_df, SHIFTED)
    assert first_row["kept_text"] == first_row["text"]
    for row in later_rows:
        removed_lines = set(row["text"].split("\n")) - set(row["kept_text"].split("\n"))
        assert removed_lines <= set(BLOCK.split("\n")) and len(removed_lines) >= 50
    deduped_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup.F, "xxhash64", lambda *_: lit(1).cast("long"))
    rows = [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")]
    results = collect_checked_results(
        remove_repeated_chunks(create_documents_df(spark, rows)), rows
    )
    assert [row["kept_text"] for row in results] == ["a\nb", "c\nd", ""]


def test_deduplicates_documents_with_many_lines(spark):
    text = "\n".join(map(str, range(150_000)))
    rows = [(1, text), (2, text)]
    first, second = collect_checked_results(
        remove_repeated_chunks(create_documents_df(spark, rows)), rows
    )
    assert (first["kept_text"], second["kept_text"]) == (text, "")
