"""Remove every long byte string that occurs more than once in the corpus, using suffix arrays.

Identical strings have the same anchor (see :mod:`stayscout.llm.anchors`), so sharding by anchor
co-locates all occurrences. Identical pieces are counted and deduplicated before sharding. Each
shard's suffixes are sorted in external memory, and adjacent suffixes with a long enough common
prefix identify duplicates. An anchor with too many distinct pieces is split using longer anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, when

from stayscout.llm.anchors import Chunker, deduplicate_pieces, find_shared_pieces
from stayscout.llm.batches import (
    apply_to_rows,
    concat_ranges,
    find_run_starts,
    slice_by_size,
)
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
from stayscout.llm.external_memory import (
    BlockStore,
    PriorityQueue,
    RecordSpool,
    make_records,
)
from stayscout.llm.induced_sorting import END, TEXT_DTYPE, sort_suffixes
from stayscout.llm.workspace import (
    Workspace,
    estimate_file_count,
    skew_join_aggregate,
    on_executor_disks,
    materialize_result,
    use_small_buffers,
    union,
    workspace,
)
from stayscout.session import get_cluster_parallelism
from stayscout.sources.filesystem import FileStore

_EXCERPT_KEY = (*DOCUMENT_KEY, "base")
_SPAN_SCHEMA = "id long, version long, start long, stop long"
_REMOVAL_SCHEMA = "spans array<struct<start long, stop long>>, kept binary, text string"
_LOCATION_DTYPE = np.dtype(
    [(name, "i8") for name in (*DOCUMENT_KEY, "start", "position", "end")]
)
_MATCH_DTYPE = np.dtype([("key", "i8")])
_FIRST_BYTE = END + 1


def remove_repeated_strings(
    documents: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 16 << 20,
    memory_bytes: int = 256 << 20,
    anchor_pieces: int = 2048,
) -> DataFrame:
    """Remove repeated byte strings, adding ``removed_spans``, ``kept_bytes`` and ``kept_text``.

    A byte of the UTF-8 text is removed if it falls in a substring of length ``min_bytes`` that also
    occurs elsewhere in the input. All occurrences are removed, including the first. Substrings
    never cross document boundaries, but may overlap within a document. ``removed_spans`` lists the
    maximal removed ranges as ``start:stop``. ``kept_text`` is ``kept_bytes`` without any partially
    removed characters, and is null for a null text. Duplicate rows count as separate occurrences.
    See :mod:`stayscout.llm.documents` for other edge cases.

    The remaining arguments do not affect the result. Each task sorts about ``shard_bytes`` of text,
    spills to the shared folder above ``memory_bytes``, and receives at most ``anchor_pieces``
    pieces per anchor.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = documents.sparkSession
    file_count = estimate_file_count(documents)
    with use_small_buffers(spark), workspace(spark, file_count) as work:
        duplicate_spans, candidates = _find_candidates(
            select_keyed_texts(documents), min_bytes, anchor_pieces, work
        )
        total_bytes = candidates.agg(F.sum(col("windows") + min_bytes)).first()[0] or 0
        shards = candidates.repartition(
            max(get_cluster_parallelism(spark), total_bytes // shard_bytes + 1),
            "anchor",
        )
        spill_folder = FileStore(spark, work.folder).qualified(work.folder)
        matched_spans = shards.mapInArrow(
            _ShardDuplicateFinder(min_bytes, spill_folder, memory_bytes).repeats,
            _SPAN_SCHEMA,
        )
        spans_by_doc = materialize_result(
            collect_per_document(matched_spans.unionByName(duplicate_spans), "spans"),
            file_count,
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        affected_text = when(result.isNotNull(), text_bytes())
        spans = result["spans"]
        cleaned = apply_to_rows(
            _remove_spans, _REMOVAL_SCHEMA, affected_text, spans["start"], spans["stop"]
        )
        return {
            "removed_spans": coalesce(cleaned["spans"], array()),
            "kept_bytes": coalesce(cleaned["kept"], text_bytes()),
            "kept_text": coalesce(cleaned["text"], col("text")),
        }

    return join_results(documents, spans_by_doc, build_output_columns)


def _find_candidates(
    texts: DataFrame, window: int, anchor_pieces: int, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact-duplicate pieces, and the distinct pieces that share an anchor."""
    # Exclude the constant base from the key, or Spark would shuffle and sort all texts again.
    excerpts = texts.withColumn("base", lit(0).cast("long"))
    join_key = DOCUMENT_KEY
    start = col("base") + col("start")
    stop = start + col("windows") * col("repeats") + window - 1
    content = col("content").substr(col("start") + 1, col("windows") + window - 1)
    duplicate_spans = []
    candidates = []
    slack = window // 2
    while True:
        chunker = Chunker(_to_byte_array, window, window - slack)
        pieces = find_shared_pieces(excerpts, chunker, work, on_executor_disks)
        unique_pieces = work.save(deduplicate_pieces(pieces, _EXCERPT_KEY))
        duplicates = pieces.join(
            unique_pieces.filter("copies > 1"), ["anchor", "digest"], "left_semi"
        )
        duplicate_spans.append(
            duplicates.select(*DOCUMENT_KEY, start.alias("start"), stop.alias("stop"))
        )

        colliding_pieces = unique_pieces.filter("contested").select(
            *join_key, "start", "windows", "anchor"
        )
        skew_flags = colliding_pieces.groupBy("anchor").agg(
            (count("*") > anchor_pieces).alias("is_crowded")
        )
        grouped_pieces = collect_per_document(
            skew_join_aggregate(colliding_pieces, skew_flags, "anchor"),
            "pieces",
            join_key,
        )
        piece_contents = work.save(
            join_content(grouped_pieces, excerpts, join_key)
            .select(*_EXCERPT_KEY, "content", inline("pieces"))
            .withColumns({"start": start, "content": content})
            .drop("base")
        )
        skewed_pieces = piece_contents.filter("is_crowded")
        if not slack or skewed_pieces.isEmpty():
            return union(duplicate_spans), union([*candidates, piece_contents])
        candidates.append(piece_contents.filter("NOT is_crowded"))
        excerpts = skewed_pieces.select(
            *DOCUMENT_KEY, col("start").alias("base"), "content"
        )
        join_key, slack = _EXCERPT_KEY, slack // 16


@dataclass(frozen=True)
class _ShardDuplicateFinder:
    """Finds the windows that occur more than once among the pieces of one shard."""

    window: int
    spill_folder: str
    memory_bytes: int

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = BlockStore(self.spill_folder, self.memory_bytes)
        text, locations = self._concatenate(batches, store)
        match_queue = PriorityQueue(store, _MATCH_DTYPE)
        prev_position = 0
        for suffixes in sort_suffixes(text, _FIRST_BYTE + 256, store):
            positions = np.append(prev_position, suffixes["position"])
            is_match = suffixes["lcp"] >= self.window
            is_duplicate = np.append(is_match, False) | np.append(False, is_match)
            match_queue.push(make_records(_MATCH_DTYPE, key=positions[is_duplicate]))
            prev_position = positions[-1]
        for pieces in locations.read():
            for matches in match_queue.pop_below(pieces["end"][-1]):
                yield self._spans(matches["key"], pieces)

    def _concatenate(
        self, batches: Iterator[pa.RecordBatch], store: BlockStore
    ) -> tuple[RecordSpool, RecordSpool]:
        """Return the shard's concatenated text and each piece's shard and document offsets."""
        text = RecordSpool(store, TEXT_DTYPE)
        locations = RecordSpool(store, _LOCATION_DTYPE)
        for batch in batches:
            sizes = batch["windows"].to_numpy() + self.window
            for row_slice in slice_by_size(sizes, store.block_rows):
                pieces, ends = batch[row_slice], np.cumsum(sizes[row_slice])
                starts = ends - sizes[row_slice]
                joined = b"\0".join([*pieces["content"].to_pylist(), b""])
                records = make_records(
                    TEXT_DTYPE,
                    symbol=_to_byte_array(joined).astype(np.int32) + _FIRST_BYTE,
                )
                records["symbol"][ends - 1] = END
                records["wanted"][
                    concat_ranges(starts, pieces["windows"].to_numpy())
                ] = True
                source_fields = {
                    name: pieces[name].to_numpy() for name in (*DOCUMENT_KEY, "start")
                }
                offset = text.length
                locations.append(
                    make_records(
                        _LOCATION_DTYPE,
                        **source_fields,
                        position=offset + starts,
                        end=offset + ends
                    )
                )
                text.append(records)
        return text, locations

    def _spans(self, positions: np.ndarray, pieces: np.ndarray) -> pa.RecordBatch:
        """Convert consecutive runs of sorted window positions to document byte ranges."""
        run_starts = find_run_starts(positions - np.arange(len(positions)))
        lengths = np.diff(run_starts, append=len(positions)) + self.window - 1
        run_pieces = pieces.take(
            np.searchsorted(pieces["end"], positions[run_starts], "right")
        )
        starts = run_pieces["start"] + positions[run_starts] - run_pieces["position"]
        columns = [
            *(run_pieces[name].copy() for name in DOCUMENT_KEY),
            starts,
            starts + lengths,
        ]
        return pa.record_batch(columns, [*DOCUMENT_KEY, "start", "stop"])


def _to_byte_array(content: bytes) -> np.ndarray:
    return np.frombuffer(content, np.uint8)


def _remove_spans(
    content: bytes | None, starts: np.ndarray, stops: np.ndarray
) -> tuple | None:
    if content is None:
        return None
    merged_spans = merge_spans(starts, stops)
    parts = outside(content, merged_spans)
    return (
        merged_spans,
        b"".join(parts),
        "".join(part.decode(errors="ignore") for part in parts),
    )
