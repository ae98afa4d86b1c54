"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

A word is represented by its token boundaries and a contiguous array with the merge rank of each
adjacent pair. Each merge scans for the lowest rank, deletes its boundary and recomputes the two
neighbouring ranks. Encoding and decoding require no shuffle.
"""

import base64
import heapq
import json
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from stayscout.llm.batches import apply_to_rows
from stayscout.llm.documents import text_bytes

MergeRanks = dict[tuple[bytes, bytes], int]

_NO_MERGE_RANK = 1 << 29
_SHORT_WORD_BYTES = 256
_WORD_CACHE_SIZE = 1 << 19
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

# Byte-level pre-tokenization regex, templated on letters (L), numbers (N) and whitespace (S).
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)


@dataclass(frozen=True)
class Vocabulary:
    """Maps token bytes to ids, token pairs to merge ranks, and special tokens to ids."""

    ids: dict[bytes, int]
    ranks: MergeRanks
    special_ids: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a ``tokenizers`` JSON or ``.tiktoken`` rank file.

    Raises ``ValueError`` for other tokenizer types.
    """
    content = Path(path).read_bytes()
    return (
        _parse_rank_file(content)
        if path.endswith(".tiktoken")
        else _parse_tokenizer_json(content)
    )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` without truncating, padding or adding special tokens.

    Null or empty text produces no tokens. Special tokens in the text map to their ids. Equal pairs
    in a word merge left to right. Rows are encoded independently, so ids, duplicate rows and other
    columns have no effect. An existing ``token_ids`` column is overwritten.
    """
    encoder = _Encoder(
        vocabulary, _compile_word_pattern(0xFFFF), _compile_word_pattern(sys.maxunicode)
    )
    return documents.withColumn(
        "token_ids", apply_to_rows(encoder, "array<int>", text_bytes())
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``, keeping special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    id_to_token = {token_id: token for token, token_id in vocabulary.ids.items()}
    id_to_token |= {
        token_id: text.encode() for text, token_id in vocabulary.special_ids.items()
    }
    lookup = np.array(
        [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)],
        object,
    )

    def decode_ids(ids: np.ndarray | None) -> str:
        if ids is None:
            return ""
        valid_ids = ids[(ids >= 0) & (ids < len(lookup))].astype(np.intp)
        return b"".join(lookup[valid_ids].tolist()).decode(errors="replace")

    return df.withColumn(
        "decoded_text", apply_to_rows(decode_ids, "string", col("token_ids"))
    )


def merge_by_scanning(word: bytes, ranks: MergeRanks) -> list[int]:
    """Return a word's token boundaries. ``pair_ranks[i]`` ranks the pair at boundary ``i + 1``."""
    get_rank = ranks.get
    bounds = list(range(len(word) + 1))
    pair_ranks = [
        get_rank((word[i : i + 1], word[i + 1 : i + 2]), _NO_MERGE_RANK)
        for i in bounds[:-2]
    ]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE_RANK:
        idx = pair_ranks.index(min_rank)
        del pair_ranks[idx], bounds[idx + 1]
        start, stop = bounds[idx], bounds[idx + 1]
        merged = word[start:stop]
        if idx:
            pair_ranks[idx - 1] = get_rank(
                (word[bounds[idx - 1] : start], merged), _NO_MERGE_RANK
            )
        if idx < len(pair_ranks):
            pair_ranks[idx] = get_rank(
                (merged, word[stop : bounds[idx + 2]]), _NO_MERGE_RANK
            )
    return bounds


def merge_by_heap(word: bytes, ranks: MergeRanks) -> list[int]:
    """Return a word's token boundaries using a heap, avoiding quadratic scans on long words."""
    prev_bound = {bound: bound - 1 for bound in range(1, len(word))}
    next_bound = {bound: bound + 1 for bound in prev_bound}

    def make_entry(bound: int) -> tuple[int, int]:
        pair = word[prev_bound[bound] : bound], word[bound : next_bound[bound]]
        return ranks.get(pair, _NO_MERGE_RANK), bound

    heap = sorted(map(make_entry, prev_bound))
    while heap and heap[0][0] != _NO_MERGE_RANK:
        _, bound = entry = heapq.heappop(heap)
        if bound not in prev_bound or make_entry(bound) != entry:
            continue
        left = prev_bound.pop(bound)
        right = next_bound.pop(bound)
        if left in next_bound:
            next_bound[left] = right
            heapq.heappush(heap, make_entry(left))
        if right in prev_bound:
            prev_bound[right] = left
            heapq.heappush(heap, make_entry(right))
    return [0, *prev_bound, len(word)]


class _WordCache(dict):
    """Caches the token ids of recent words as packed 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary

    def __missing__(self, text: str) -> bytes:
        word, ids = text.encode(), self._vocabulary.ids
        is_short = len(word) <= _SHORT_WORD_BYTES
        bounds = (merge_by_scanning if is_short else merge_by_heap)(
            word, self._vocabulary.ranks
        )
        tokens = map(word.__getitem__, map(slice, bounds, bounds[1:]))
        packed = b"".join([ids[token].to_bytes(4, "little") for token in tokens])
        if is_short:
            if len(self) >= _WORD_CACHE_SIZE:
                self.clear()
            self[text] = packed
        return packed


class _Encoder:
    """Encodes a text as token ids, using a faster regex for Basic Multilingual Plane (BMP) text."""

    def __init__(
        self, vocabulary: Vocabulary, bmp_pattern: re.Pattern, full_pattern: re.Pattern
    ):
        self._narrow = bmp_pattern
        self._wide = full_pattern
        self._words = _WordCache(vocabulary)
        self._special_ids = vocabulary.special_ids
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, content: bytes) -> np.ndarray:
        packed = []
        for index, text in enumerate(
            self._special.split(content.decode(errors="replace"))
        ):
            if index % 2:
                packed.append(self._special_ids[text].to_bytes(4, "little"))
            else:
                pattern = self._wide if _NON_BMP_PATTERN.search(text) else self._narrow
                packed.extend(map(self._words.__getitem__, pattern.findall(text)))
        return np.frombuffer(b"".join(packed), "<i4")


def _compile_word_pattern(max_code_point: int) -> re.Pattern:
    max_char = chr(max_code_point)
    char_classes = {
        name: "".join(
            f"{re.escape(low)}-{re.escape(min(high, max_char))}"
            for low, high in _character_ranges(expression)
            if low <= max_char
        )
        for name, expression in (("L", r"\p{L}"), ("N", r"\p{N}"), ("S", r"\s"))
    }
    return re.compile(_WORD_PATTERN.format(**char_classes))


@cache
def _character_ranges(expression: str) -> list[tuple[str, str]]:
    """Return a character class's ranges from ``tokenizers``, which has its own Unicode version."""
    splitter = Split(Regex(f"{expression}+"), "removed", invert=True)
    planes = (
        range(start, start + 0x10000)
        for start in range(0x10000, sys.maxunicode, 0x10000)
    )
    return [
        (run[0], run[-1])
        for code_points in (range(0xD800), range(0xE000, 0x10000), *planes)
        for run, _ in splitter.pre_tokenize_str("".join(map(chr, code_points)))
    ]


def _parse_tokenizer_json(content: bytes) -> Vocabulary:
    spec = json.loads(content)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE without a normalizer is supported")

    # The file stores printable non-space bytes as Latin-1 and maps the rest to U+0100 onward.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    to_latin = dict(enumerate(remapped_bytes, start=256))

    def to_bytes(token: str) -> bytes:
        return token.translate(to_latin).encode("latin-1")

    special_ids = {token["content"]: token["id"] for token in added_tokens}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {
            to_bytes(token): n
            for token, n in model["vocab"].items()
            if token not in special_ids
        },
        {
            (to_bytes(left), to_bytes(right)): rank
            for rank, (left, right) in enumerate(pairs)
        },
        special_ids,
    )


def _parse_rank_file(content: bytes) -> Vocabulary:
    """Parse a tiktoken file. Any pair that concatenates to a token merges, ranked by its id."""
    ids = {
        base64.b64decode(token): int(n)
        for token, n in map(bytes.split, content.splitlines())
    }
    ranks = {
        (token[:split], token[split:]): rank
        for token, rank in ids.items()
        for split in range(1, len(token))
        if token[:split] in ids and token[split:] in ids
    }
    return Vocabulary(ids, ranks, {})
