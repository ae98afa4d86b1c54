"""Deduplicate word sequences by compacting the corpus's De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1. Edges that occur
only once are dropped, most of them by the anchor prefilter (see :mod:`stayscout.llm.anchors`). A
join finds consecutive, non-branching repeated edges, which are compacted into paths. No text enters
or leaves a path midway, so every occurrence of its first edge is an occurrence of the whole path.
Paths that are consecutive both in a text and at their source (their earliest occurrence) are merged
into one span, whose words are verified against the source before removal.
"""

from functools import partial
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from stayscout.llm.anchors import (
    Chunker,
    deduplicate_pieces,
    find_shared_pieces,
    rolling_hashes,
)
from stayscout.llm.batches import apply_to_rows, concat_ranges, explode_arrays
from stayscout.llm.documents import (
    DOCUMENT_KEY,
    collect_per_document,
    join_results,
    select_keyed_texts,
    merge_spans,
    outside,
    text_bytes,
    join_content,
)
from stayscout.llm.workspace import Workspace, materialize_result, workspace

_EDGE = ["anchor", "kmer"]
_PIECE = ["anchor", "digest"]
_STEP_FIELDS = ("piece", "offset", "length", "kmer", "before", "after")
_REMOVAL = "n_words long, spans array<struct<start long, stop long>>, text string"


def remove_repeated_passages(documents: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove repeated passages, adding ``n_words``, ``removed_spans`` and ``kept_text``.

    Words are split on ASCII whitespace. A word is removed if it falls in a window of
    ``window_words`` consecutive words that also starts earlier in the input, either in an earlier
    document or in the same one. ``removed_spans`` lists the maximal runs of removed words as
    ``start:stop``. ``kept_text`` is the remaining words joined by spaces, and is empty for a null
    text. Rows with the same id and text do not count as earlier occurrences of each other. See
    :mod:`stayscout.llm.documents` for document ordering and other edge cases.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = select_keyed_texts(documents)
    with workspace(documents.sparkSession) as work:
        with workspace(documents.sparkSession) as graph_work:
            pieces = find_candidate_pieces(texts, window_words, graph_work)
            duplicate_spans = _find_maximal_spans(
                find_path_occurrences(pieces, texts, window_words, graph_work),
                window_words,
            )
            spans = work.save(
                duplicate_spans.unionByName(_find_cycle_spans(pieces, window_words))
            )
        spans_by_doc = materialize_result(
            collect_per_document(_verify_spans(spans, texts, work), "spans")
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = result["spans"]
        cleaned = apply_to_rows(
            _remove_spans, _REMOVAL, text_bytes(), spans["start"], spans["stop"]
        )
        return {
            "n_words": cleaned["n_words"],
            "removed_spans": cleaned["spans"],
            "kept_text": cleaned["text"],
        }

    return join_results(documents, spans_by_doc, build_output_columns)


def find_candidate_pieces(texts: DataFrame, window: int, work: Workspace) -> DataFrame:
    """Find pieces that may contain a repeated edge, keyed by their content and adjacent words."""
    chunker = Chunker(_hash_words, window, max(1, 2 * window // 5), margin=1)
    return find_shared_pieces(texts, chunker, work)


def find_path_occurrences(
    pieces: DataFrame, texts: DataFrame, window: int, work: Workspace
) -> DataFrame:
    """Return the occurrences (``start:stop``) of each compacted repeated path, with its ``source``.

    If a text traverses a cycle repeatedly, only the first and last repetitions are returned.
    """
    steps = work.save(
        _extract_edges(deduplicate_pieces(pieces, DOCUMENT_KEY), texts, window)
    )
    paths = work.save(
        _compact_paths(
            work.save(_find_repeated_edges(steps)).repartition(*DOCUMENT_KEY)
        )
    )
    path_offsets = work.save(steps.select(*_PIECE, "kmer", "offset").join(paths, _EDGE))
    last_start = col("start") + (col("repeats") - 1) * col("windows")
    starts = explode(array(col("start"), last_start)).alias("start")
    start = col("start") + col("offset")
    stop = start + col("length") + window - 1
    occurrences = (
        pieces.select(*_PIECE, *DOCUMENT_KEY, starts)
        .distinct()
        .join(path_offsets, _PIECE)
    )
    return occurrences.select(
        *DOCUMENT_KEY, start.alias("start"), stop.alias("stop"), "source"
    )


def _extract_edges(
    unique_pieces: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Extract each distinct piece's edges, with hashes of the words ``before`` and ``after`` them.

    A piece that is not ``contested`` shares no edge with any other piece, so it is emitted already
    compacted, as a single step of ``length`` edges.
    """
    pieces = col("pieces")
    edge_arrays = apply_to_rows(
        partial(_extract_text_edges, window=window),
        ", ".join(f"{name} array<long>" for name in _STEP_FIELDS),
        col("content"),
        *(pieces[name] for name in ("start", "windows", "contested")),
    )
    piece = pieces[col("piece").cast("int")]
    return (
        join_content(collect_per_document(unique_pieces, "pieces"), texts)
        .select(*DOCUMENT_KEY, "pieces", edge_arrays.alias("steps"))
        .select(*DOCUMENT_KEY, "pieces", explode_arrays(col("steps"), *_STEP_FIELDS))
        .select(
            *DOCUMENT_KEY,
            (piece["start"] + col("offset")).alias("start"),
            *(piece[name].alias(name) for name in (*_PIECE, "copies")),
            *_STEP_FIELDS[1:],
        )
    )


def _extract_text_edges(
    content: bytes,
    starts: np.ndarray,
    windows: np.ndarray,
    contested: np.ndarray,
    window: int,
) -> tuple[np.ndarray, ...]:
    word_hashes = _hash_words(content)
    counts = np.where(contested, windows, 1)
    piece_indices = np.repeat(np.arange(len(starts)), counts)
    positions = concat_ranges(starts, counts)
    lengths = (windows // counts)[piece_indices]
    kmers = rolling_hashes(word_hashes, window).view(np.int64)[positions]
    padded = np.concatenate([[0], word_hashes.view(np.int64), [0]])
    before = padded[positions]
    after = padded[positions + lengths + window]
    return (
        piece_indices,
        positions - starts[piece_indices],
        lengths,
        kmers,
        before,
        after,
    )


def _find_repeated_edges(steps: DataFrame) -> DataFrame:
    """Return the earliest occurrence of each repeated edge.

    ``one_way_in`` and ``one_way_out`` flag whether all occurrences share the same preceding word
    and the same following word, respectively.
    """
    edges = steps.groupBy(*_EDGE, "length").agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*DOCUMENT_KEY, "start")).alias("source"),
        (F.min("before") == F.max("before")).alias("one_way_in"),
        (F.min("after") == F.max("after")).alias("one_way_out"),
    )
    repeated = edges.filter("copies > 1")
    return repeated.select("source.*", *_EDGE, "length", "one_way_in", "one_way_out")


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return each maximal non-branching path's first edge, ``length`` in edges and ``source``.

    Two edges that connect without a branch occur in the same texts, so their sources are adjacent.
    Nodes can therefore be identified by source position, which takes one join and one running
    maximum instead of a join for each doubling of the path length.
    """
    successor_starts = edges.filter("one_way_out").select(
        *DOCUMENT_KEY,
        (col("start") + col("length")).alias("start"),
        lit(True).alias("is_led_to"),
    )
    is_path_start = ~col("one_way_in") | col("is_led_to").isNull()
    source_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    path_start = F.max(when(is_path_start, col("start"))).over(source_window)
    return (
        edges.join(successor_starts, [*DOCUMENT_KEY, "start"], "left")
        .withColumn("start", path_start)
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(
            *(F.max(when(is_path_start, col(name))).alias(name) for name in _EDGE),
            F.sum("length").alias("length"),
        )
        .select(*_EDGE, "length", struct(*DOCUMENT_KEY, "start").alias("source"))
    )


def _find_maximal_spans(occurrences: DataFrame, window: int) -> DataFrame:
    """Merge consecutive occurrences that duplicate one contiguous source range into maximal spans.

    ``shift`` is the offset from a span to its source. Within a run of consecutive occurrences,
    ``stop`` minus the cumulative edge count is constant, so it serves as the grouping key.
    """
    duplicates = occurrences.filter(
        struct(*DOCUMENT_KEY, "start") != col("source")
    ).select(
        *DOCUMENT_KEY,
        *(col(f"source.{name}").alias(f"source_{name}") for name in DOCUMENT_KEY),
        (col("source.start") - col("start")).alias("shift"),
        "start",
        "stop",
    )
    alignment_key = duplicates.drop("start", "stop").columns
    edge_count = F.sum(col("stop") - col("start") - window + 1)
    run_id = col("stop") - edge_count.over(
        Window.partitionBy(*alignment_key).orderBy("start")
    )
    runs = duplicates.withColumn("run", run_id).groupBy(*alignment_key, "run")
    return runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop(
        "run"
    )


def _find_cycle_spans(pieces: DataFrame, window: int) -> DataFrame:
    """Return one span per cycle, covering every repetition after the first.

    The span's source starts one period earlier.
    """
    start, period = col("start"), col("windows")
    return pieces.filter("repeats > 1").select(
        *DOCUMENT_KEY,
        *(col(name).alias(f"source_{name}") for name in DOCUMENT_KEY),
        (-period).alias("shift"),
        (start + period).alias("start"),
        (start + period * col("repeats") + window - 1).alias("stop"),
    )


def _verify_spans(spans: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """Keep the spans whose words have the same SHA-256 digest as the words at their source."""
    span = struct(*DOCUMENT_KEY, "start", "stop")
    source = struct(
        *(col(f"source_{name}").alias(name) for name in DOCUMENT_KEY),
        *((col(name) + col("shift")).alias(name) for name in ("start", "stop")),
    )
    ranges = col("asked")
    digests = apply_to_rows(
        _hash_passages, "array<binary>", col("content"), ranges["start"], ranges["stop"]
    )
    hashed_spans = work.save(
        join_content(
            collect_per_document(spans.select(inline(array(span, source))), "asked"),
            texts,
        )
        .select(*DOCUMENT_KEY, "asked", digests.alias("proof"))
        .select(*DOCUMENT_KEY, inline(arrays_zip("asked", "proof")))
        .select(*DOCUMENT_KEY, "asked.*", "proof")
    )
    candidates = spans.select(span.alias("span"), source.alias("source"))
    return (
        candidates.join(hashed_spans.select(span.alias("source"), "proof"), "source")
        .join(
            hashed_spans.select(span.alias("span"), "proof"),
            ["span", "proof"],
            "left_semi",
        )
        .select("span.*")
    )


def _hash_words(content: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, content.split()), np.uint64)


def _hash_passages(
    content: bytes, starts: np.ndarray, stops: np.ndarray
) -> list[bytes]:
    passages = map(
        content.split().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    return [sha256(b" ".join(words)).digest() for words in passages]


def _remove_spans(
    content: bytes, starts: np.ndarray | None, stops: np.ndarray | None
) -> tuple:
    words = content.split()
    merged_spans = [] if starts is None else merge_spans(starts, stops)
    kept_bytes = b" ".join(
        b" ".join(part) for part in outside(words, merged_spans) if part
    )
    return len(words), merged_spans, kept_bytes.decode(errors="replace")
