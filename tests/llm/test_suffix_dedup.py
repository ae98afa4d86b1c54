"""Test that deduplication removes exactly the bytes in repeated substrings, regardless of sharding."""

import random
import re
from collections import Counter
from itertools import compress
from operator import not_

import pytest

from stayscout.llm.queries import repeated_byte_removal
from stayscout.llm.suffix_dedup import remove_repeated_strings
from stayscout.llm.workspace import Workspace
from stayscout.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    content,
    edited,
    generate_text,
    collect_checked_results,
    find_true_runs,
)
from tests.support import assert_same_rows, write_parquet

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "1m",
}


@pytest.fixture
def saved_steps(spark, monkeypatch):
    """Apply ``MANY_PARTITIONS_SETTINGS`` and record each saved DataFrame with its output file count."""
    steps, original_save = [], Workspace.save

    def save_and_record(ws, df):
        saved_df = original_save(ws, df)
        steps.append((df, len(saved_df.inputFiles())))
        return saved_df

    monkeypatch.setattr(Workspace, "save", save_and_record)
    with session_settings(spark, MANY_PARTITIONS_SETTINGS):
        yield steps


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **settings
) -> list[dict]:
    results = collect_checked_results(
        remove_repeated_strings(create_documents_df(spark, rows), window, **settings),
        rows,
    )

    def get_windows(text: bytes) -> list[bytes]:
        return [text[i : i + window] for i in range(len(text) - window + 1)]

    counts = Counter(
        substring for row in results for substring in get_windows(content(row))
    )
    for row in results:
        removed_mask = [False] * len(content(row))
        for i, substring in enumerate(get_windows(content(row))):
            if counts[substring] > 1:
                removed_mask[i : i + window] = [True] * window
        assert row["removed_spans"] == find_true_runs(removed_mask)
        assert row["kept_bytes"] == bytes(
            compress(content(row), map(not_, removed_mask))
        )
        assert any(removed_mask) or row["kept_text"] == row["text"]
    return results


def test_matches_brute_force_on_duplicates_edits_and_edge_cases(spark):
    original = generate_text("original", 900)
    ascii_text = generate_text("ascii", 200).encode("ascii", "ignore").decode()
    texts = [
        *(edited(original, seed, 8) for seed in range(6)),
        *(f"{marker}{ascii_text[:400]}{marker}" for marker in "12"),
        *(f"{marker}{ascii_text[401:800]}{marker}" for marker in "34"),
        ascii_text[:200],
        ascii_text[200:400],
    ]
    results = assert_matches_brute_force(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS], 400
    )
    kept_text_by_id = {row["doc_id"]: row["kept_text"] for row in results}
    assert [kept_text_by_id[6], kept_text_by_id[8], kept_text_by_id[10]] == [
        "11",
        texts[8],
        texts[10],
    ]


def test_deduplicates_frequent_passage_with_small_shards_and_disk_spill(spark):
    passage = generate_text("common", 5)
    rows = [
        (n, f"{generate_text(n % 50, 6)} {passage} {generate_text(-n, 6)}")
        for n in range(150)
    ]
    assert_matches_brute_force(
        spark, rows, 48, anchor_pieces=3, shard_bytes=4096, memory_bytes=0
    )


@pytest.mark.parametrize("window", [1, 13])
def test_matches_brute_force_on_binary_alphabet(spark, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(40)]
    assert_matches_brute_force(spark, [*rows, (40, "abcab")], window)


def test_drops_partial_utf8_character_from_kept_text(spark):
    rows = [(1, "a passage é!"), (2, "b passage è?")]
    first, _ = assert_matches_brute_force(spark, rows, 8)
    assert (first["kept_bytes"], first["kept_text"]) == (b"a\xa9!", "a!")


@pytest.mark.parametrize(("parts", "files"), [(1, 1), (8, 2)])
def test_output_file_count_depends_on_input_not_shuffle_partitions(
    spark, tmp_path, saved_steps, parts, files
):
    passages = [generate_text(n // 2, 100) for n in range(80)]
    rows = [(n, f"{n % 2}{passage}{n % 2}") for n, passage in enumerate(passages)]
    for part in range(parts):
        path = tmp_path / f"documents.parquet/{part}.parquet"
        write_parquet(path, rows[part::parts], "doc_id long, text string")
    result_df = repeated_byte_removal(spark, str(tmp_path))
    expected = [(n, len(passage.encode())) for n, passage in enumerate(passages)]
    assert_same_rows(result_df.select("doc_id", "n_removed"), expected)
    assert {file_count for _, file_count in saved_steps} == {files}
    assert result_df.rdd.getNumPartitions() == files


def test_fetching_pieces_shuffles_text_once(spark, tmp_path, saved_steps, capsys):
    rows = [(n, f"{n}{generate_text('common', 20)}{n}") for n in range(4)]
    write_parquet(tmp_path / "documents.parquet", rows, "doc_id long, text string")
    result_df = remove_repeated_strings(spark.read.parquet(str(tmp_path)), 48)
    assert_same_rows(
        result_df.select("doc_id", "kept_text"), [(n, f"{n}{n}") for n in range(4)]
    )
    [content_df] = [df for df, _ in saved_steps if "content" in df.columns]
    content_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        len(
            [
                columns
                for columns in exchange_inputs
                if re.search(r"(content|first)#", columns)
            ]
        )
        == 1
    )
