"""Test the predefined queries' results and digests, and their output schemas on empty tables."""

import os
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_hexdigest

from stayscout.llm import queries, queries_sql
from stayscout.llm.tables import read_training_labels
from tests.llm.corpus import SCHEMA
from tests.support import (
    assert_same_rows,
    to_records,
    read_table_rows,
    to_tuples,
    write_parquet,
)

EXPECTED_SCHEMAS = {
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.license_report: (
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
        "base_labels:string,labels:string,score:double"
    ),
    queries.repeated_byte_removal: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    queries.repeated_passage_removal: (
        "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string"
    ),
    queries.quality_outliers: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean,distance:double"
    ),
    queries.sequence_packing: (
        "doc_id:bigint,source:string,cluster:string,start:bigint,n_tokens:bigint,bin_id:bigint,"
        "bin_offset:bigint"
    ),
    queries.similar_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.repeated_line_removal: (
        "doc_id:bigint,n_removed_chunks:bigint,n_removed_lines:bigint,text:string"
    ),
}


def write_corpus(data_dir: Path, texts: list[str | None]) -> str:
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_parquet(data_dir / "documents.parquet", rows, SCHEMA)
    write_parquet(data_dir / "labels.parquet", [], "doc_id long, quality int")
    embeddings_schema = "vec_id long, embedding array<float>, label int"
    write_parquet(data_dir / "embeddings.parquet", [], embeddings_schema)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path, []))
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result_df.collect() == []


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )
    rows = read_table_rows(sample_dir, "documents")
    encodings = tokenizer.encode_batch(
        [row["text"] for row in rows], add_special_tokens=False
    )
    expected = [
        (
            row["doc_id"],
            len(encoding),
            sha256(np.array(encoding.ids, "<u4")).hexdigest(),
            sha256(
                tokenizer.decode(encoding.ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for row, encoding in zip(rows, encodings, strict=True)
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample_dir), expected)


def test_license_report_counts_only_base_phrases(spark, tmp_path):
    texts = [
        None,
        "All rights reserved",
        "So under the MIT license, CC BY-NC, CC BY-SA, cc by nc",
    ]
    expected = [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 3, 0, None, None, "", "all-rights-reserved", 1.0),
        (2, 14, 3, 1, 11, "cc-by-nc,mit", "cc-by-nc,cc-by-sa,mit", 1.0),
    ]
    assert_same_rows(
        queries.license_report(spark, write_corpus(tmp_path, texts)), expected
    )


def test_byte_removal_counts_removed_bytes_and_hashes_remainder(spark, tmp_path):
    texts = [None, f"é{'a' * 401}-{'b' * 400}-{'c' * 500}"]
    expected = [
        (0, 0, 0, 0, sha256().hexdigest()),
        (1, 1305, 901, 2, sha256(f"é-{'b' * 400}-".encode()).hexdigest()),
    ]
    assert_same_rows(
        queries.repeated_byte_removal(spark, write_corpus(tmp_path, texts)), expected
    )


def test_passage_removal_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        expected = conn.sql(queries_sql.REPEATED_PASSAGE_REMOVAL).to_arrow_table()
    assert_same_rows(queries.repeated_passage_removal(spark, sample_dir), expected)
    assert sum(expected["n_removed"].to_pylist()) > 0


def test_fingerprints_are_sixteen_hex_digits(spark, tmp_path):
    words = [f"word{n}" for n in range(40)]
    expected = [
        (n, xxh64_hexdigest(word.encode(), seed=42), n) for n, word in enumerate(words)
    ]
    result_df = queries.simhash_groups(
        spark, write_corpus(tmp_path, [*words, None, " "])
    )
    assert_same_rows(result_df, [*expected, (40, "0" * 16, 40), (41, "0" * 16, 40)])


def test_held_out_labels_are_excluded_from_training_and_predicted_accurately(
    spark, sample_dir
):
    results_by_id = {
        row["doc_id"]: row
        for row in to_records(queries.quality_scores(spark, sample_dir))
    }
    for doc_id, row in results_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert row["predicted"] == (row["score"] >= 0.5)
    training_ids = to_tuples(read_training_labels(spark, sample_dir).select("doc_id"))
    assert not any(results_by_id[doc_id]["held_out"] for [doc_id] in training_ids)
    labeled_rows = [
        row | results_by_id[row["doc_id"]]
        for row in read_table_rows(sample_dir, "labels")
    ]
    is_correct = [
        row["predicted"] == row["quality"] for row in labeled_rows if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.95
