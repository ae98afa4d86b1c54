"""Test that BPE encoding and decoding match the tokenizers and tiktoken libraries."""

import os
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tiktoken import Encoding
from tokenizers import Tokenizer

from stayscout.llm import bpe
from stayscout.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_checked_results,
)
from tests.support import to_tuples

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY = bpe.load_vocabulary(f"{FOLDER}/byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")

TEXTS = [
    "I'm sure they'll say it's 12,345.67 -- DON'T",
    "  leading   and trailing \n\n spaces   \x85\x1f  ",
    "a<|endoftext|> b <|endoftext|><|endoftext|> <|endoftext",
    "日本語のテキスト ½ ٣ é \U0001f468‍\U0001f469",
    "ab" * 20_000,
    " " * 5000 + "=" * 5000,
    "a1".join(
        chr(code_point)
        for code_point in range(1, sys.maxunicode, 97)
        if not 0xD800 <= code_point < 0xE000
    ),
]
ROWS = [*enumerate(TEXTS), *EDGE_CASE_ROWS]


def test_encode_matches_tokenizers_library_and_round_trips(spark):
    encoded_df = bpe.encode(create_documents_df(spark, ROWS), VOCABULARY)
    for row in collect_checked_results(bpe.decode(encoded_df, VOCABULARY), ROWS):
        text = row["text"] or ""
        assert row["token_ids"] == TOKENIZER.encode(text, add_special_tokens=False).ids
        assert row["decoded_text"] == text


def test_encode_with_rank_file_matches_tiktoken(spark):
    vocabulary = bpe.load_vocabulary(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    reference = Encoding(
        "own", pat_str=pattern, mergeable_ranks=vocabulary.ids, special_tokens={}
    )
    rows = list(enumerate(TEXTS[:4]))
    for row in collect_checked_results(
        bpe.encode(create_documents_df(spark, rows), vocabulary), rows
    ):
        assert row["token_ids"] == reference.encode_ordinary(row["text"])


def test_decode_skips_invalid_ids_and_replaces_incomplete_utf8(spark):
    partial_char_ids = TOKENIZER.encode("\U0001f600").ids[:1]
    rows = [(None,), ([],), ([64, None, 99_999, -1, 65],), (partial_char_ids + [64],)]
    decoded_df = bpe.decode(
        create_small_df(spark, rows, "token_ids array<int>"), VOCABULARY
    )
    assert to_tuples(decoded_df.select("decoded_text")) == [
        ("",),
        ("",),
        ("ab",),
        ("�a",),
    ]


@settings(deadline=None, database=None)
@given(st.text("aeht nos=é", min_size=1, max_size=60))
def test_heap_merge_matches_scanning_merge(text):
    word, ranks = text.encode(), VOCABULARY.ranks
    assert bpe.merge_by_heap(word, ranks) == bpe.merge_by_scanning(word, ranks)


def test_load_vocabulary_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(f"{FOLDER}/word_bpe_49k.json")
