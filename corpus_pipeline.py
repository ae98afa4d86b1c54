"""Build training sequences from raw documents: quality filtering, deduplication and packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the full output of the previous stage. All but the last return the ``documents`` columns:
extra columns are dropped, nulls pass through, and empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, when

from stayscout.llm.line_dedup import remove_repeated_chunks
from stayscout.llm.quality_classifier import score_quality, train_classifier
from stayscout.llm.sequences import pack_texts
from stayscout.llm.simhash import drop_near_duplicates
from stayscout.llm.suffix_dedup import remove_repeated_strings
from stayscout.llm.tables import read_table, read_training_labels
from stayscout.llm.workspace import materialize_result, workspace
from stayscout.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SEQUENCE_WORDS = 2048

# Low enough to catch a duplicate passage of 50 three-letter words, including spaces.
MIN_REPEATED_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents scoring below 0.5."""
    model = train_classifier(docs, read_training_labels(spark, sf_dir))
    return (
        score_quality(docs, model)
        .filter("quality_score >= 0.5")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence. Drop documents that become empty."""
    return _apply_cleaned_text(remove_repeated_chunks(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the earliest document in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, radius=3
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all remaining long duplicate substrings. Drop documents that become empty."""
    return _apply_cleaned_text(remove_repeated_strings(docs, MIN_REPEATED_BYTES))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its text and position in a packed sequence."""
    return pack_texts(docs, SEQUENCE_WORDS)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = PIPELINE_STAGES
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir))


def _apply_cleaned_text(cleaned_df: DataFrame) -> DataFrame:
    is_unchanged = col("kept_text").eqNullSafe(col("text"))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(char_length("kept_text"))
    filtered_df = cleaned_df.filter(is_unchanged | (col("kept_text") != ""))
    updated_df = filtered_df.withColumns({"text": col("kept_text"), "n_chars": n_chars})
    return updated_df.select(*DOCUMENT_COLUMNS)


def main() -> None:
    """Run the pipeline on a directory of tables and write the sequences to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
