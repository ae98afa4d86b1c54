"""Entry points that take ``(spark, data_dir)`` and run each operator with production settings.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality) and ``embeddings.parquet`` (vec_id, embedding, label). Some
queries return digests of the rewritten texts, which are cheap to store and compare between runs.
"""

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from stayscout.llm import bpe
from stayscout.llm.batches import apply_to_rows
from stayscout.llm.documents import text_bytes
from stayscout.llm.embedding_dedup import group_similar_vectors
from stayscout.llm.licenses import scan_licenses
from stayscout.llm.line_dedup import remove_repeated_chunks
from stayscout.llm.quality_classifier import score_quality, train_classifier
from stayscout.llm.quality_rules import apply_quality_rules
from stayscout.llm.sequences import pack_by_word_count
from stayscout.llm.simhash import group_near_duplicates
from stayscout.llm.substring_dedup import remove_repeated_passages
from stayscout.llm.suffix_dedup import remove_repeated_strings
from stayscout.llm.tables import is_held_out, read_table, read_training_labels
from stayscout.llm.workspace import (
    estimate_file_count,
    materialize_result,
    use_small_buffers,
)

VOCABULARY_FILE = "byte_bpe_50k.json"

# Phrases that the licence report counts separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's token count and the SHA-256 digests of its token ids and decoded text.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.load_vocabulary(os.path.join(vocabulary_dir, VOCABULARY_FILE))
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    digests = bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        apply_to_rows(_hash_token_ids, "string", col("token_ids")).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )
    return materialize_result(digests)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's licences and the count and positions of its ``BASE_PHRASES`` matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_spans = F.filter(
        "license_spans", lambda span: span["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once and report removals per text."""
    documents = read_table(spark, data_dir, "documents")
    digests = remove_repeated_strings(documents, min_bytes=400).select(
        "doc_id",
        octet_length(text_bytes()).cast("long").alias("n_bytes"),
        _total_span_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    with use_small_buffers(spark):
        return materialize_result(digests, estimate_file_count(documents))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all previously seen 20-word passages and report removals per text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's statistics and flag outliers within each language and source."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text piece's placement in 2,048-word sequences, keeping duplicates apart."""
    return pack_by_word_count(read_table(spark, data_dir, "documents"), capacity=2048)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label, at cosine >= 0.93."""
    grouped = group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SimHash of three-word shingles and its group at Hamming distance <= 3."""
    documents = read_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, shingle_words=3, radius=3).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's probability of high quality, excluding held-out labels from training."""
    documents = read_table(spark, data_dir, "documents")
    network = train_classifier(documents, read_training_labels(spark, data_dir))
    return score_quality(documents, network).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line chunks and return each cleaned text with its removal counts."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_removed_chunks", "n_removed_lines", col("kept_text").alias("text")
    )


def _hash_token_ids(ids: np.ndarray) -> str:
    return hashlib.sha256(ids.astype("<u4")).hexdigest()


def _total_span_length(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["stop"] - span["start"]
    )
