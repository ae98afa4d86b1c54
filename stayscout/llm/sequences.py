"""Pack training sequences by word count, for corpora whose tokenizer is chosen later."""

import re
from itertools import islice, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode
from xxhash import xxh3_128_hexdigest

from stayscout.llm.batches import apply_to_rows
from stayscout.llm.documents import text_bytes
from stayscout.llm.packing import pack_documents

_WORD_PATTERN = re.compile(rb"\S+")


def pack_by_word_count(documents: DataFrame, capacity: int) -> DataFrame:
    """Run :func:`stayscout.llm.packing.pack_documents` with words as tokens.

    Words are split on ASCII whitespace, and texts with the same words form a duplicate cluster.
    """
    word_stats = apply_to_rows(
        _count_and_digest, "count long, digest string", text_bytes()
    )
    return pack_documents(
        documents, word_stats["count"], word_stats["digest"], capacity
    )


def pack_texts(documents: DataFrame, capacity: int) -> DataFrame:
    """Run :func:`pack_by_word_count` and add each piece's ``text``, preserving whitespace.

    Concatenating a text's pieces in ``start`` order reproduces it; a null text yields an empty
    piece. If texts with the same id differ only in whitespace, they all get the lexicographically
    smallest version of each piece.
    """

    def split_text(content: bytes) -> tuple[str, list[str]]:
        n_words, digest = _count_and_digest(content)
        words = _WORD_PATTERN.finditer(content) if n_words > capacity else ()
        starts = [word.start() for word in islice(words, capacity, None, capacity)]
        bounds = pairwise([0, *starts, len(content)])
        return digest, [
            content[start:stop].decode(errors="replace") for start, stop in bounds
        ]

    parts = apply_to_rows(
        split_text, "cluster string, texts array<string>", text_bytes()
    )
    doc_key = coalesce(col("doc_id").cast("string"), lit("")).alias("owner")
    piece_texts = (
        documents.select(doc_key, parts.alias("parts"))
        .select(
            "owner", "parts.cluster", posexplode("parts.texts").alias("index", "text")
        )
        .groupBy(
            "owner", "cluster", (col("index").cast("long") * capacity).alias("start")
        )
        .agg(F.min("text").alias("text"))
    )
    pieces = pack_by_word_count(documents, capacity)
    joined = pieces.select("*", doc_key).join(
        piece_texts, ["owner", "cluster", "start"]
    )
    return joined.select(*pieces.columns, "text")


def _count_and_digest(content: bytes) -> tuple[int, str]:
    words = content.split()
    return len(words), xxh3_128_hexdigest(b" ".join(words))
