"""Test that pipeline stages remove bad content, preserve clean documents and handle edge cases."""

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SCHEMA,
    create_documents_df,
    edited,
    generate_text,
)
from tests.support import to_records, write_parquet


def write_labels(data_dir, labels: list[tuple]) -> str:
    write_parquet(data_dir / "labels.parquet", labels, "doc_id long, quality int")
    return str(data_dir)


def test_pipeline_removes_spam_and_duplicates_and_preserves_clean_documents(
    spark, tmp_path
):
    block = generate_text("block", 400, 10)
    passage = generate_text("passage", 51)
    long_text = generate_text("long", 2000)
    clean = {n: generate_text(n, 150, words_per_line=15) for n in range(60)}
    clean |= {100: f"{generate_text('a', 40)}\n{block}", 200: long_text}
    # Synthetic spam generated for this test.
    spam = {
        n: generate_text(n, 150).upper().replace(" ", "!!! ") for n in range(60, 80)
    }
    duplicates = {
        101: clean[100],
        201: edited(long_text, "near copy", 1),
        300: f"one {passage} two",
        301: f"three. {passage} four",
    }
    texts = clean | spam | duplicates
    rows = [(n, text, "xx", f"source{n % 9}", len(text)) for n, text in texts.items()]
    write_parquet(tmp_path / "documents.parquet", rows, SCHEMA)
    data_dir = write_labels(tmp_path, [(n, int(n < 60)) for n in range(0, 80, 2)])
    pieces = to_records(corpus_pipeline.run(spark, data_dir))
    expected_deduped = {300: "onetwo", 301: "three.four"}
    assert {row["doc_id"]: row["text"] for row in pieces} == clean | expected_deduped
    assert len({row["bin_id"] for row in pieces}) == 6


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", dict(PIPELINE_STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, stage, rows):
    result_df = dict(PIPELINE_STAGES)[stage](
        spark, create_documents_df(spark, rows), write_labels(tmp_path, [])
    )
    results = to_records(result_df)
    unique_rows = [row for row in rows if row[0] in (-7, 9003, 9004)]
    assert {(row["doc_id"], row["text"]) for row in results} >= set(unique_rows)
    assert bool(results) == bool(rows)
    if stage != PIPELINE_STAGES[-1][0]:
        assert result_df.schema.toNullable() == spark.createDataFrame([], SCHEMA).schema
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
        assert all(row["n_chars"] == len(row["text"]) for row in results if row["text"])
        assert not rows or (9000, None) in {
            (row["doc_id"], row["text"]) for row in results
        }
