"""Input contract for the text operators, and helpers to join their results back to the input.

A document is a row with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
an operator returns every input row exactly once with its result columns appended, and:

- null text is treated as empty, and text is never truncated;
- other columns pass through regardless of name, unless a result column of that name replaces them;
- documents are ordered by ``doc_id`` with nulls last, and ties between different texts with the
  same id are broken by a hash of the text;
- rows with the same id and text get the same result;
- empty input produces empty output.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    xxhash64,
)

DOCUMENT_KEY = ("id", "version")
_MAX_ID = 2**63 - 1


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def key_columns() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns, which identify and order documents even if ids repeat."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_MAX_ID)).alias("id"),
        xxhash64(text_bytes(), doc_id.isNull()).alias("version"),
    ]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and the text as a binary ``content`` column."""
    return documents.select(*key_columns(), text_bytes().alias("content"))


def collect_per_document(
    df: DataFrame, output_column: str, keys: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Group by document and collect the non-key columns into a sorted array of distinct structs."""
    values = struct(*(column for column in df.columns if column not in keys))
    return df.groupBy(*keys).agg(sort_array(collect_set(values)).alias(output_column))


def join_content(
    df: DataFrame, texts: DataFrame, keys: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Join each row to its document's ``content``, deduplicating ``texts`` to avoid fan-out."""
    return df.join(texts.dropDuplicates(list(keys)), list(keys))


def with_results(
    df: DataFrame,
    result: Column,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Evaluate ``result`` once per row and add the columns ``build_columns`` derives from it."""
    temp_name = _unique_column_name(df, "finding")
    return (
        df.withColumn(temp_name, result)
        .withColumns(dict(build_columns(col(temp_name))))
        .drop(temp_name)
    )


def join_results(
    df: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    join_keys: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left join results as a nullable struct and add the columns ``build_columns`` derives from it.

    ``results_df`` must have at most one row per key. ``join_keys`` maps its key columns to the
    matching expressions on ``df`` and defaults to the document key. Results are never broadcast,
    because they grow with the corpus and compress too well for Spark to estimate their size.
    """
    join_keys = join_keys or dict(zip(DOCUMENT_KEY, key_columns(), strict=True))
    key_aliases = {column: _unique_column_name(df, column) for column in join_keys}
    result_alias = _unique_column_name(df, "finding")
    result_structs = results_df.select(
        *(col(column).alias(name) for column, name in key_aliases.items()),
        struct(
            *(column for column in results_df.columns if column not in join_keys)
        ).alias(result_alias),
    )
    return (
        df.withColumns(
            {name: join_keys[column] for column, name in key_aliases.items()}
        )
        .join(result_structs.hint("merge"), list(key_aliases.values()), "left")
        .drop(*key_aliases.values())
        .withColumns(dict(build_columns(col(result_alias))))
        .drop(result_alias)
    )


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans. Requires non-empty input sorted by start."""
    max_stops = np.maximum.accumulate(stops)
    gaps = np.flatnonzero(starts[1:] > max_stops[:-1])
    first_indices = np.append(0, gaps + 1)
    last_indices = np.append(gaps, -1)
    return list(
        zip(
            starts[first_indices].tolist(),
            max_stops[last_indices].tolist(),
            strict=True,
        )
    )


def outside(items: Sequence, spans: Sequence[tuple[int, int]]) -> list[Sequence]:
    """Return the slices of ``items`` before, between and after the sorted, disjoint ``spans``."""
    bounds = [0, *(bound for span in spans for bound in span), len(items)]
    return [
        items[start:stop] for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    ]


def _unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
