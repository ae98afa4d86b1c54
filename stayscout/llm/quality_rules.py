"""Flag texts that are statistical outliers for their language and source.

Two fixed rules reject texts that are too short or too repetitive. The remaining texts' statistics
are transformed into approximately normal features, whose robust centre and covariance are estimated
per language and source. A text is rejected if its squared Mahalanobis distance exceeds a chi-square
cutoff.
"""

import string
from collections import Counter
from itertools import compress, count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    log,
    sqrt,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from stayscout.llm.batches import apply_to_rows
from stayscout.llm.documents import DOCUMENT_KEY, join_results, key_columns, text_bytes
from stayscout.llm.robust_covariance import (
    RobustCovarianceEstimator,
    chi_square_quantile,
)
from stayscout.llm.workspace import materialize_result, workspace
from stayscout.operators.joins import join_lookup

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))

# Minimum standard deviation per feature. Most texts have no symbols or repeats, so without a floor
# a single price tag or repeated phrase would produce an infinite distance.
_MIN_STDDEVS = {
    "word_length": 0.05,
    "symbols": 0.08,
    "capitals": 0.05,
    "lines": 0.2,
    "repeats": 0.15,
}


def apply_quality_rules(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support_fraction: float = 0.6,
    tail_probability: float = 1e-4,
    min_group: int = 50,
) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS``, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` flags texts with fewer than ``min_words`` words (including null and empty texts)
    or over ``max_repeat_percent`` percent repeated words. These have a null distance and are
    excluded from fitting. Other texts are kept unless their distance has a p-value below
    ``tail_probability`` under a normal model. Estimates use the most concentrated
    ``support_fraction`` of each group, so by default they tolerate a third of it being outliers.

    A null ``lang`` or ``source`` is treated as a regular value. A source with fewer than
    ``min_group`` texts in a language falls back to the language-level estimate; if the language is
    also too small, its texts are kept with a null distance. Duplicate rows count once. See
    :mod:`stayscout.llm.documents` for other edge cases.
    """
    if not (
        0.5 <= support_fraction < 1 and 0 < tail_probability < 1 and min_words >= 1
    ):
        raise ValueError("Need 0.5 <= support < 1, 0 < tail < 1 and min_words >= 1")
    estimator = RobustCovarianceEstimator(
        tuple(_MIN_STDDEVS.values()), support_fraction
    )
    cutoff = chi_square_quantile(1 - tail_probability, len(_MIN_STDDEVS))
    source_group = to_json(
        array(col("lang").cast("string"), col("source").cast("string"))
    )
    lang_group = to_json(array(col("lang").cast("string")))
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )

    doc_stats = documents.select(
        *key_columns(),
        source_group.alias("own"),
        lang_group.alias("wide"),
        text_statistics(text_bytes()).alias("statistics"),
    )
    doc_stats = doc_stats.select(
        *DOCUMENT_KEY, "own", "wide", "statistics.*"
    ).distinct()
    with workspace(documents.sparkSession) as work:
        features = when(~base_failed, _build_features())
        df = work.save(
            doc_stats.withColumns({"base_failed": base_failed, "features": features})
        )
        vectors = df.filter(~col("base_failed")).select(
            explode(array("own", "wide")).alias("group"),
            xxhash64(*DOCUMENT_KEY).alias("lot"),
            "features",
        )
        estimates = estimator.fit(vectors, min_group, work)
        distance = estimator.squared_distance(
            col("features"), col("center"), col("whitening")
        )
        for level in ("own", "wide"):
            df = join_lookup(
                df, estimates.withColumnRenamed("group", level), level, "left"
            )
            df = df.withColumn(f"from_{level}", distance).drop("center", "whitening")
        squared_distance = coalesce("from_own", "from_wide")
        is_kept = ~col("base_failed") & coalesce(squared_distance <= cutoff, lit(True))
        output_columns = (*STATISTIC_COLUMNS, "base_failed", "distance", "kept")
        scored = df.withColumns({"distance": sqrt(squared_distance), "kept": is_kept})
        results = materialize_result(
            scored.select(*DOCUMENT_KEY, "own", *output_columns)
        )

    join_keys = dict(
        zip((*DOCUMENT_KEY, "own"), (*key_columns(), source_group), strict=True)
    )
    return join_results(
        documents,
        results,
        lambda row: {name: row[name] for name in output_columns},
        join_keys,
    )


def text_statistics(content: Column) -> Column:
    """Compute a ``STATISTIC_COLUMNS`` struct from UTF-8 bytes, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``#*$%&|<>`` and ``n_capitals``
    counts A-Z. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a word trigram that occurs more than
    once in the text.
    """
    return apply_to_rows(
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTIC_COLUMNS),
        content,
    )


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    repeated = {
        trigram for trigram, frequency in Counter(trigrams).items() if frequency > 1
    }
    repeat_starts = (
        compress(count(), map(repeated.__contains__, trigrams)) if repeated else ()
    )
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(text) - len(text.translate(None, _CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def _build_features() -> Column:
    """Build the feature vector from ratios, using log and sqrt transforms to stabilize variance."""
    features = {
        "word_length": log(try_divide("word_chars", "n_words")),
        "symbols": sqrt(try_divide("n_symbols", "n_words")),
        "capitals": sqrt(try_divide("n_capitals", "word_chars")),
        "lines": sqrt(try_divide("n_dup_lines", "n_lines")),
        "repeats": sqrt(try_divide("n_repeat_words", "n_words")),
    }
    return array(*(features[name] for name in _MIN_STDDEVS))
