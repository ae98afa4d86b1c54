"""Readers for saved download pages and the lodging files downloaded from them.

Each ``listings.csv`` and ``reviews.csv.gz`` has its own schema. Spark's CSV reader applies one
column order to all files, alters line breaks inside quoted fields and returns partial data from a
truncated archive. Instead, Spark distributes the files as ``path`` and ``content``, a task streams
each through Python's ``csv`` module, and Spark casts the fields. Neither gzip nor multi-line CSV is
splittable, so each file is processed by a single task either way.

A task logs a warning and continues when a file is unreadable or incomplete. Listing files must be
valid UTF-8. Review files are covered by the gzip checksum, so their invalid bytes are replaced with
U+FFFD and a warning is logged. :func:`audit_files` reports the same findings as a table.
"""

import csv
import gzip
import io
import logging
import zlib
from collections.abc import Iterator
from itertools import batched
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, nvl2, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayscout.functions.dates import valid_day
from stayscout.functions.numbers import decimal_number, whole_number
from stayscout.sources.filesystem import FileStore

log = logging.getLogger(__name__)

LISTINGS_FILE = "listings.csv"
REVIEWS_FILE = "reviews.csv.gz"

# Columns to read from each file type.
_COLUMNS = {
    LISTINGS_FILE: (
        "id name room_type minimum_nights latitude longitude price reviews_per_month".split()
    ),
    REVIEWS_FILE: "listing_id id date comments".split(),
}
_AUDIT_SCHEMA = (
    "path string, record_count bigint, missing_columns string, damage string"
)

_RECORDS_PER_BATCH = 10_000
_CHUNK_CHARACTERS = 1 << 16
_MAX_CELL_CHARACTERS = 2**31 - 1


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``html`` of every page under ``folder``, using the file path as ``page_id``."""
    pages = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return pages.select(
        col("_metadata.file_path").alias("page_id"), col("value").alias("html")
    )


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``path`` and ``content`` of every file under ``folder``, up to 2 GB per file."""
    files = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    return files.select("path", "content")


def list_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``path`` relative to ``folder`` without reading its content."""
    root = FileStore(spark, folder).qualified(folder)
    relative_path = substr("path", lit(len(root) + 2))
    return read_downloads(spark, folder).select(relative_path.alias("path"))


def parse_listings(files: DataFrame) -> DataFrame:
    """Parse listing files into typed records. Invalid values become null; their rows are kept."""
    return _parse_csv_files(files, LISTINGS_FILE).select(
        "path",
        whole_number(col("id")).alias("id"),
        _null_if_empty("name").alias("name"),
        _null_if_empty("room_type").alias("room_type"),
        whole_number(col("minimum_nights")).alias("minimum_nights"),
        decimal_number(col("latitude")).alias("latitude"),
        decimal_number(col("longitude")).alias("longitude"),
        _null_if_empty("price").alias("price"),
        decimal_number(col("reviews_per_month")).alias("reviews_per_month"),
    )


def parse_lodging_reviews(files: DataFrame) -> DataFrame:
    """Parse review files into typed records. A missing comments column yields empty strings."""
    return _parse_csv_files(files, REVIEWS_FILE).select(
        "path",
        whole_number(col("listing_id")).alias("listing_id"),
        whole_number(col("id")).alias("id"),
        valid_day(col("date")).alias("review_date"),
        nvl2("comments", _null_if_empty("comments"), lit("")).alias("comments"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each listing and review file's record count and missing columns, or its read error."""
    return _flat_map_files(
        files, [LISTINGS_FILE, REVIEWS_FILE], _audit_file, _AUDIT_SCHEMA
    )


def _null_if_empty(column: str) -> Column:
    return nullif(column, lit(""))


def _parse_csv_files(files: DataFrame, file_name: str) -> DataFrame:
    """Return ``path`` and the string fields of every readable record. Missing columns are null."""
    schema = ", ".join(f"{name} string" for name in ("path", *_COLUMNS[file_name]))
    return _flat_map_files(files, [file_name], _parse_records, schema)


def _flat_map_files(
    files: DataFrame, file_names: list[str], func, schema: str
) -> DataFrame:
    """Flat-map ``func(path, content)`` over the files whose name is in ``file_names``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path, content in zip(batch["path"], batch["content"], strict=True)
            for row in func(path.as_py(), content.as_py())
        )
        for chunk in batched(rows, _RECORDS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    matches_name = lit(False)
    for name in file_names:
        matches_name |= col("path").endswith(f"/{name}")
    return (
        files.where(matches_name)
        .select("path", "content")
        .mapInArrow(process_batches, schema)
    )


def _parse_records(path: str, content: bytes) -> Iterator[tuple]:
    if read_error := _find_read_error(path, content):
        log.warning("%s: unreadable and skipped (%s)", path, read_error)
        return iter(())
    header, rows = _read_header_and_rows(path, content)
    columns = _get_expected_columns(path)
    if "comments" in columns and "comments" not in header:
        log.warning("%s: no comments column; its reviews count as empty", path)
    # Append nulls for missing fields, then the path, so every value can be selected by index.
    row_suffix = [None] * (len(header) + 1) + [path]
    get_fields = itemgetter(
        -1, *(header.index(name) if name in header else -2 for name in columns)
    )
    return (get_fields(row + row_suffix) for row in rows)


def _audit_file(path: str, content: bytes) -> list[tuple]:
    if read_error := _find_read_error(path, content):
        return [(path, 0, None, read_error)]
    header, rows = _read_header_and_rows(path, content)
    missing = ", ".join(
        name for name in _get_expected_columns(path) if name not in header
    )
    return [(path, sum(1 for _ in rows), missing or None, None)]


def _get_expected_columns(path: str) -> list[str]:
    return _COLUMNS[path.rpartition("/")[2]]


def _open_text(path: str, content: bytes, errors: str = "replace") -> io.TextIOWrapper:
    raw = io.BytesIO(content)
    decompressed = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
    return io.TextIOWrapper(
        decompressed, encoding="utf-8-sig", errors=errors, newline=""
    )


def _find_read_error(path: str, content: bytes, errors: str = "strict") -> str | None:
    """Scan the whole file and return any read error, as a corrupt file must yield no rows."""
    if not content:
        return "the file is empty"
    try:
        with _open_text(path, content, errors) as stream:
            while stream.read(_CHUNK_CHARACTERS):
                pass
    except (OSError, EOFError, zlib.error, UnicodeDecodeError) as error:
        if isinstance(error, UnicodeDecodeError) and path.endswith(REVIEWS_FILE):
            log.warning("%s: bytes that aren't UTF-8 are replaced (%s)", path, error)
            return _find_read_error(path, content, errors="replace")
        return f"{type(error).__name__}: {error}"
    return None


def _read_header_and_rows(
    path: str, content: bytes
) -> tuple[list[str], Iterator[list[str]]]:
    """Return the CSV header and an iterator over the data rows.

    Blank lines are skipped, except in a single-column file, where they are empty values.
    """
    csv.field_size_limit(_MAX_CELL_CHARACTERS)
    rows = csv.reader(_open_text(path, content))
    header = next(rows, [])
    return header, (
        (row or [""] for row in rows) if len(header) == 1 else filter(None, rows)
    )
